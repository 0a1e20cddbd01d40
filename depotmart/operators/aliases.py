"""Entity resolution that maps misspelled customer names to a single surviving key.

Names are first folded to remove accents, repeated spaces and invisible characters. A folded name is
treated as a typo of another if they are one edit apart and the other is much more frequent. Two
frequent customers with similar names are therefore not merged.

There are no pairwise comparisons. Each name generates blocking keys for its single-character edits
and links to the most frequent name sharing a key, so shuffle size is linear in total name length.
"""

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotmart.errors import SettingError
from depotmart.operators.customers import count_customer_sales
from depotmart.operators.frames import spread
from depotmart.sources.scratch import truncate_lineage

MIN_FREQUENCY_RATIO = 3.0
SHORT_NAME_LENGTH = 10

# Maps each accented lowercase Latin letter to its base letter.
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if letter.islower() and not unicodedata.is_normalized("NFD", letter)
}


def resolve_aliases(
    sales_df: DataFrame,
    dominance: float = MIN_FREQUENCY_RATIO,
    short_name_length: int = SHORT_NAME_LENGTH,
) -> DataFrame:
    """Map each customer to its surviving record, which may be the customer itself.

    As in the star schema, customer types are never merged: the survivor is the record of the same
    type with the most frequent spelling. ``match`` is ``self``, ``formatting`` or ``typo``.

    The correct spelling must be at least ``dominance * (1 + 2 ** (short_name_length - length))``
    times as frequent as its typo, where ``length`` is that of the correct spelling. Short names
    need a higher ratio because a single edit is more likely to produce another real name.
    """
    if dominance <= 1:
        raise SettingError("dominance must be above 1")
    customers_df = count_customer_sales(sales_df).withColumn(
        "folded", fold_name(F.col("nama_pelanggan"))
    )
    customers_df = truncate_lineage(
        customers_df.withColumn("form", F.unhex(F.md5("folded")))
    )
    name_counts_df = customers_df.groupBy("form", "folded").agg(
        F.sum("fact_rows").alias("uses")
    )
    links_df = _find_typo_links(name_counts_df, dominance, short_name_length)
    clustered_df = truncate_lineage(
        customers_df.join(name_counts_df.drop("folded"), "form")
        .join(_resolve_roots(links_df), "form", "left")
        .withColumn("cluster", F.coalesce("parent", "form"))
    )
    sort_key = F.struct("uses", "fact_rows", "nama_pelanggan", "id_pelanggan", "form")
    survivors_df = clustered_df.groupBy("cluster", "jenis_pelanggan").agg(
        F.max(sort_key).alias("survivor")
    )
    match_type = (
        F.when(F.col("nama_pelanggan") == F.col("survivor.nama_pelanggan"), "self")
        .when(F.col("form") == F.col("survivor.form"), "formatting")
        .otherwise("typo")
    )
    return clustered_df.join(survivors_df, ["cluster", "jenis_pelanggan"]).select(
        "id_pelanggan",
        "nama_pelanggan",
        "jenis_pelanggan",
        "fact_rows",
        F.col("survivor.id_pelanggan").alias("surviving_id"),
        F.col("survivor.nama_pelanggan").alias("surviving_name"),
        match_type.alias("match"),
    )


def fold_name(name: Column) -> Column:
    """Strip accents and invisible characters from a normalised name and collapse whitespace."""
    unaccented = F.translate(
        name, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    cleaned = F.regexp_replace(
        unaccented, r"[\p{InCombiningDiacriticalMarks}\p{Cf}]", ""
    )
    return F.trim(F.regexp_replace(cleaned, r"(?U)\s+", " "))


def typo_blocking_keys(name: Column) -> Column:
    """Return hashed blocking keys such that names one edit apart share at least one key.

    An edit is an insertion, deletion, substitution or transposition of adjacent characters.
    """

    def keys_at(position: Column) -> Column:
        prefix = F.left(name, position)
        first_char, second_char = (
            F.substring(name, position + offset, 1) for offset in (1, 2)
        )
        suffixes = [F.substr(name, position + offset) for offset in (1, 2, 3)]
        return F.array(
            F.xxhash64(prefix, position, suffixes[0]),
            F.xxhash64(prefix, position, suffixes[1]),
            F.xxhash64(
                prefix,
                F.least(first_char, second_char),
                F.greatest(first_char, second_char),
                suffixes[2],
            ),
        )

    return F.array_distinct(
        F.flatten(F.transform(F.sequence(F.lit(0), F.length(name)), keys_at))
    )


def _find_typo_links(
    name_counts_df: DataFrame, dominance: float, short_name_length: int
) -> DataFrame:
    """Link each misspelled ``form`` to its ``parent``, the most frequent form one edit away.

    Words containing a digit must match exactly, because ``blok a12`` and ``blok a13`` are different
    addresses. Forms that share a blocking key differ by one character, so the size of each window
    partition is bounded by the alphabet size.
    """
    name = F.col("folded")
    address_tokens = F.filter(F.split(name, " "), lambda word: word.rlike("[0-9]"))
    most_frequent = F.max(F.struct("uses", "size", "form")).over(
        Window.partitionBy("slip", "addresses")
    )
    required_ratio = dominance * (
        1 + F.pow(2.0, short_name_length - F.col("leader.size"))
    )
    return (
        spread(name_counts_df.filter(name != ""), ["form"])
        .withColumns({"size": F.length(name), "addresses": F.xxhash64(address_tokens)})
        .select(
            "form",
            "uses",
            "size",
            "addresses",
            F.explode(typo_blocking_keys(name)).alias("slip"),
        )
        .withColumn("leader", most_frequent)
        .filter(F.col("leader.uses") >= required_ratio * F.col("uses"))
        .groupBy("form")
        .agg(F.max("leader")["form"].alias("parent"))
    )


def _resolve_roots(links_df: DataFrame) -> DataFrame:
    """Resolve each typo to the root of its chain by pointer jumping, halving the depth per pass.

    Every link points to a form several times more frequent, so chains are short and acyclic.
    """
    while True:
        links_df = truncate_lineage(links_df)
        ancestors_df = links_df.select(
            F.col("form").alias("parent"), F.col("parent").alias("ancestor")
        )
        if links_df.join(ancestors_df, "parent", "left_semi").isEmpty():
            return links_df
        links_df = links_df.join(ancestors_df, "parent", "left").select(
            "form", F.coalesce("ancestor", "parent").alias("parent")
        )
