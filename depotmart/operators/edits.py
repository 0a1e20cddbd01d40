"""Apply edits to the raw ledger and compute the resulting changes to the fact table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotmart.functions.parsing import parse_day_first_date
from depotmart.functions.text import normalize_text
from depotmart.operators.headers import require_columns
from depotmart.operators.sieve import split_duplicate_candidates
from depotmart.operators.skew import join_null_safe, split_by_keys
from depotmart.tables import DATA_COLUMNS, FACT_SALES, LEDGER


def version() -> Column:
    """Return the sort key for a row's edits: edit timestamp, then edit id."""
    return F.struct("edited_at", "edit_id")


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each ``row_id``, regardless of arrival order or redelivery."""
    payload = F.struct(*(name for name in edits.columns if name != "row_id"))
    latest_edits = edits.groupBy("row_id").agg(
        F.max_by(payload, version()).alias("winner")
    )
    return latest_edits.select("row_id", "winner.*")


def get_edited_ids(edits: DataFrame) -> DataFrame:
    """Return the distinct edited ``row_id`` values, so a heavily edited row cannot skew a join."""
    return edits.select("row_id").distinct()


def apply_edits(ledger: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply each row's latest edit to the raw ledger as an upsert or a delete."""
    _, unchanged = _split_by_edits(ledger, edits)
    upserts = get_latest_edits(edits).filter("NOT is_deleted")
    return unchanged.select("row_id", *DATA_COLUMNS).union(
        upserts.select("row_id", *DATA_COLUMNS)
    )


def to_versioned_ledger(ledger: DataFrame) -> DataFrame:
    """Convert a raw ledger to the versioned schema, which tracks each row's latest edit."""
    require_columns(ledger, LEDGER.columns)
    null_version = dict.fromkeys(("edited_at", "edit_id"), F.lit(None))
    return ledger.withColumns(
        {**null_version, "is_deleted": F.lit(False), "origin": F.lit("original")}
    )


def get_newer_versions(stored: DataFrame, edits: DataFrame) -> DataFrame:
    """Return a versioned row for each ``row_id`` whose latest edit is newer than the stored version.

    Deletes are kept as tombstones, so an older, late-arriving edit cannot restore a deleted row.
    """
    stored_versions = stored.join(get_edited_ids(edits), "row_id", "left_semi").select(
        "row_id",
        F.when(F.col("origin") != "inserted", F.col("entered_at")).alias("typed_at"),
        F.when(F.col("edit_id").isNotNull(), version()).alias("stored_version"),
    )
    return (
        get_latest_edits(edits)
        .join(stored_versions, "row_id", "left")
        .filter(
            F.col("stored_version").isNull() | (version() > F.col("stored_version"))
        )
        .withColumn(
            "origin", F.when(F.isnull("typed_at"), "inserted").otherwise("updated")
        )
        .withColumn("entered_at", F.coalesce("typed_at", "edited_at"))
        .select(stored.columns)
    )


def id_scope(sale_date: Column, name: Column) -> Column:
    """Return a hash shared by all sales whose transaction ids can affect each other.

    A scope covers sales with the same date and name, which share a sequence. It also covers names
    that differ only after an underscore, since their hash inputs can be identical. A collision
    between two scopes only causes a few extra sales to be recomputed.
    """
    return F.xxhash64(sale_date, F.substring_index(name, "_", 1))


def raw_id_scope() -> Column:
    """Return the ``id_scope`` of a raw, unparsed row."""
    return id_scope(
        parse_day_first_date(F.col("tanggal")), normalize_text(F.col("nama_pelanggan"))
    )


def get_edited_scopes(ledger: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the distinct ``scope`` values of edited rows, both before and after their edits."""
    scope = raw_id_scope().alias("scope")
    replaced, _ = _split_by_edits(ledger, edits)
    return replaced.select(scope).union(edits.select(scope)).distinct()


def filter_by_scopes(
    df: DataFrame, scope: Column, scopes: DataFrame, *, sifted: bool = False
) -> DataFrame:
    """Return the rows whose ``scope`` is in ``scopes``, which must not contain duplicates.

    ``sifted`` filters out most non-matching rows before the join, at the cost of one extra shuffle
    of the scopes.
    """
    scoped = df.withColumn("scope", scope)
    if sifted:
        matched, _ = split_by_keys(scoped, scopes, ["scope"])
        return matched.drop("scope")
    return join_null_safe(scoped, scopes, ["scope"], how="left_semi").drop("scope")


def fact_changes(old_facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Return one row per changed transaction id, with the ``old`` and ``new`` fact as structs.

    As in a full load, evaluating the result fails if the new facts contain a duplicate id.
    """
    fact = F.struct(*FACT_SALES.columns)
    is_duplicate = F.count("*").over(Window.partitionBy("id_transaksi")) > 1
    duplicate_error = _duplicate_id_error()
    old = old_facts.select("id_transaksi", fact.alias("old"))
    new = new_facts.select(
        "id_transaksi",
        F.when(is_duplicate, duplicate_error).otherwise(fact).alias("new"),
    )
    change_kind = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return (
        old.join(new, "id_transaksi", "full")
        .filter("NOT (old <=> new)")
        .select("id_transaksi", change_kind.alias("change_kind"), "old", "new")
    )


def require_unique_ids(facts: DataFrame) -> None:
    """Raise the same error as ``fact_changes`` if the staged facts contain a duplicate id."""
    candidates = split_duplicate_candidates(facts, FACT_SALES.key).suspects
    candidates.groupBy(*FACT_SALES.key).count().filter("count > 1").select(
        _duplicate_id_error()
    ).collect()


def summarize_changes(changes: DataFrame) -> DataFrame:
    """Return the gallons and revenue before and after each change."""
    return changes.selectExpr(
        "id_transaksi",
        "change_kind",
        "old.jumlah_galon AS old_gallons",
        "new.jumlah_galon AS new_gallons",
        "old.total_pendapatan AS old_revenue",
        "new.total_pendapatan AS new_revenue",
    )


def _split_by_edits(ledger: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_by_keys(ledger, get_edited_ids(edits).dropna(), ["row_id"])


def _duplicate_id_error() -> Column:
    return F.raise_error(F.concat(F.lit("two facts share the id "), "id_transaksi"))
