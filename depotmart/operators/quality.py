"""Data quality checks. Each is a lazy one-row report; ``enforce_checks`` runs them in one action."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotmart.errors import ChecksFailedError, EmptyInputError
from depotmart.functions.numeric import sum_or_zero
from depotmart.operators import ledger
from depotmart.operators.frames import alias_columns, union_all
from depotmart.operators.sieve import split_duplicate_candidates
from depotmart.tables import DIMENSIONS, FACT_SALES, StarSchema


def missing_values(rows: DataFrame) -> dict[str, Column]:
    """Map each column name to a condition that is true when its value is null or NaN."""
    return {
        name: (
            F.isnull(name) | F.isnan(name)
            if dtype in ("double", "float")
            else F.isnull(name)
        )
        for name, dtype in rows.dtypes
    }


def profile_nulls(rows: DataFrame) -> DataFrame:
    """Count missing values in a single scan, returning one row per column."""
    counts = {
        name: F.count_if(is_missing)
        for name, is_missing in missing_values(rows).items()
    }
    return (
        rows.agg(F.count("*").alias("row_count"), *alias_columns(counts))
        .unpivot("row_count", list(counts), "column_name", "null_count")
        .selectExpr(
            "column_name", "row_count", "null_count", "null_count = 0 AS passed"
        )
    )


def count_missing_values(rows: DataFrame) -> Column:
    """Return an aggregate expression counting null or NaN values across all columns."""
    return reduce(add, map(F.count_if, missing_values(rows).values()))


def check_no_nulls(name: str, rows: DataFrame) -> DataFrame:
    """Report one violation per null or NaN value."""
    return _build_check_result(name, rows, count_missing_values(rows))


def check_unique(name: str, rows: DataFrame, key: str) -> DataFrame:
    """Report one violation per extra row for a key. Only duplicate candidates are compared."""
    candidates = split_duplicate_candidates(rows.select(key), [key]).suspects
    return _build_check_result(
        name, candidates.groupBy(key).count(), sum_or_zero(F.col("count") - 1)
    )


def orphan_keys(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Find foreign key values missing from their dimension, with their fact counts and gallons.

    A single scan aggregates the facts for every key, so a hot key is one row before the join.
    """

    def build_key_struct(key: str) -> Column:
        value = F.col(key).cast("string").alias("key_value")
        return F.struct(F.lit(key).alias("key_column"), value)

    fact_keys = (
        facts.select(
            F.inline(F.array(*map(build_key_struct, dimensions))), "jumlah_galon"
        )
        .groupBy("key_column", "key_value")
        .agg(
            F.count("*").alias("fact_rows"),
            sum_or_zero("jumlah_galon").alias("gallons"),
        )
    )
    dimension_keys = union_all(
        df.select(build_key_struct(key).alias("entry"))
        for key, df in dimensions.items()
    )
    return fact_keys.join(
        dimension_keys.select("entry.*"), ["key_column", "key_value"], "left_anti"
    )


def check_foreign_keys(facts: DataFrame, **checks: tuple[str, DataFrame]) -> DataFrame:
    """For each named (foreign key, dimension) pair, report one violation per unmatched fact."""
    orphans = orphan_keys(facts, dict(checks.values()))
    counts = {
        name: sum_or_zero(F.when(F.col("key_column") == key, F.col("fact_rows")))
        for name, (key, _) in checks.items()
    }
    return _build_check_results(orphans, counts)


def check_parse_errors(parsed: DataFrame) -> DataFrame:
    """For each parse error type, report one violation per affected ledger row."""
    return _build_check_results(
        parsed,
        {
            error: F.count_if(condition)
            for error, condition in ledger.build_error_conditions().items()
        },
    )


def build_key_checks(star: StarSchema) -> list[DataFrame]:
    """Build checks for unique transaction and date keys and valid customer and service references.

    Customer and service keys are hashes that may collide, so they are not checked for uniqueness.
    """
    return [
        check_unique("duplicate_transaction", star.facts, "id_transaksi"),
        check_unique("duplicate_date_key", star.dates, "id_waktu"),
        check_foreign_keys(
            star.facts,
            unknown_customer=("id_pelanggan", star.customers),
            unknown_service=("id_layanan", star.services),
        ),
    ]


def violations(checks: Iterable[DataFrame]) -> dict[str, int]:
    """Run the checks in one action and return the violation count for each."""
    return dict(union_all(checks).collect())


def enforce_checks(checks: Iterable[DataFrame], **precomputed_counts: int) -> None:
    """Run all checks, then raise if any violation count is non-zero, including precomputed ones."""
    report = precomputed_counts | violations(checks)
    if any(report.values()):
        raise ChecksFailedError(report)


def require_non_empty(rows: DataFrame, description: str) -> None:
    """Raise ``EmptyInputError`` if the DataFrame is empty. Stops reading at the first row."""
    if rows.isEmpty():
        raise EmptyInputError(f"found no {description}")


def row_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named DataFrame."""
    return union_all(
        df.agg(F.lit(stage).alias("stage"), F.count("*").alias("row_count"))
        for stage, df in stages.items()
    )


def stage_row_counts(raw: DataFrame) -> DataFrame:
    """Compute the row count of each load stage and output table without running the load."""
    readable = ledger.is_readable()
    dimension_counts = {
        table.name: F.count_distinct(F.when(readable, F.struct(*table.key)))
        for table in DIMENSIONS
    }
    counts = {
        "with_keys": sum_or_zero("copies"),
        "validated": F.count("*"),
        "quarantined": F.count_if(~readable),
        FACT_SALES.name: F.count_if(readable),
        **dimension_counts,
    }
    downstream_counts = ledger.parse_columns(ledger.validate_ledger(raw)).agg(
        *alias_columns(counts)
    )
    downstream_counts = downstream_counts.unpivot(
        [], list(counts), "stage", "row_count"
    )
    return row_counts({"extracted": raw}).union(downstream_counts)


def _build_check_result(name: str, rows: DataFrame, violations: Column) -> DataFrame:
    return rows.agg(F.lit(name).alias("check_name"), violations.alias("violations"))


def _build_check_results(rows: DataFrame, counts: Mapping[str, Column]) -> DataFrame:
    return rows.agg(*alias_columns(counts)).unpivot(
        [], list(counts), "check_name", "violations"
    )
