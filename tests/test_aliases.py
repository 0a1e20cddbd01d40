"""Tests for customer alias resolution. All names and misspellings are synthetic."""

from itertools import combinations, product

from pyspark.sql import functions as F

from depotmart.operators import aliases


def resolve_surviving_names(spark, name_counts, customer_types=None):
    customers = [
        (name, (customer_types or {}).get(name, "kos"), count)
        for name, count in name_counts.items()
    ]
    sales_df = spark.createDataFrame(
        customers, "nama_pelanggan string, jenis_pelanggan string, n int"
    )
    resolved = aliases.resolve_aliases(
        sales_df.selectExpr("*", "explode(sequence(1, n))")
    ).collect()
    assert sorted(row.nama_pelanggan for row in resolved) == sorted(name_counts)
    assert {row.surviving_id for row in resolved} == {
        row.id_pelanggan for row in resolved if row.match == "self"
    }
    merged = [row for row in resolved if row.match != "self"]
    return {row.nama_pelanggan: (row.surviving_name, row.match) for row in merged}


def test_typos_and_formatting_variants_resolve_to_canonical_name(spark):
    canonical = "caf\xe9 sari melati"
    typos = [
        "cafe sari melti",
        "cafe sari mellati",
        "cafe sari melato",
        "cafe srai melati",
    ]
    format_variants = [
        "caf\xe9  sari melati",
        "cafe\N{COMBINING ACUTE ACCENT} sari melati\N{BOM}",
    ]
    actual = resolve_surviving_names(
        spark,
        {
            canonical: 40,
            **dict.fromkeys(typos, 2),
            **dict.fromkeys(format_variants, 30),
        },
    )
    assert actual == {
        **dict.fromkeys(typos, (canonical, "typo")),
        **dict.fromkeys(format_variants, (canonical, "formatting")),
    }


def test_chained_typos_resolve_transitively_to_canonical_name(spark):
    name_counts = {
        "warung makmur": 90,
        "warung makmr": 20,
        "warng makmr": 5,
        "wrng makmr": 1,
    }
    assert resolve_surviving_names(spark, name_counts) == dict.fromkeys(
        list(name_counts)[1:], ("warung makmur", "typo")
    )


def test_distinct_customers_are_not_merged(spark):
    name_counts = {
        **{"pak hartono": 30, "pak hartoyo": 20},
        **{"kos mawar blok a12": 50, "kos mawar blok a13": 1, "kos mawar blok b12": 1},
        **{"bu ani": 50, "bu ami": 1},
        **{"toko sumber air": 50, "toko sumber ait": 1},
        **{"": 500, "x": 1},
        **{"umum": 500, "umm": 2},
    }
    assert resolve_surviving_names(spark, name_counts, {"toko sumber ait": "agen"}) == {
        "umm": ("umum", "typo")
    }


def test_names_share_a_blocking_key_iff_edit_distance_is_one(spark):
    def is_one_edit_apart(a, b):
        a, b = sorted([a, b], key=len)
        if len(a) < len(b):
            return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
        transpositions = (
            a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)
        )
        return sum(x != y for x, y in zip(a, b)) == 1 or b in transpositions

    names = [
        "".join(letters)
        for length in range(1, 5)
        for letters in product("abc", repeat=length)
    ]
    names_df = spark.createDataFrame([(name,) for name in names], "name string")
    blocking_keys = dict(
        names_df.select("name", aliases.typo_blocking_keys(F.col("name"))).collect()
    )
    for a, b in combinations(names, 2):
        assert bool(set(blocking_keys[a]) & set(blocking_keys[b])) == is_one_edit_apart(
            a, b
        ), (a, b)
