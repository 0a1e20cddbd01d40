"""Full reloads of the star schema from the ledger or a directory of sheet exports.

Each load parses its input once into scratch space, builds the star schema from the staged data and
runs all data quality checks before overwriting the stored tables. Loads are stateless, so a failed
load can simply be rerun.
"""

import logging
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotmart import tables
from depotmart.errors import ChecksFailedError, EmptyInputError, PublishError
from depotmart.functions.keys import DEFAULT_KEY_DIGITS
from depotmart.operators import ledger, quality, sheets, star
from depotmart.operators.headers import require_columns
from depotmart.session import run_concurrently
from depotmart.sources.catalog import Target
from depotmart.sources.scratch import COMPRESSION, ScratchSpace
from depotmart.tables import REQUIRED_COLUMNS, STAR_TABLES, StarSchema

log = logging.getLogger(__name__)


class _StagedStar(NamedTuple):
    """A star schema staged in scratch space, with the metrics collected while writing it."""

    star: StarSchema
    row_counts: dict[str, int]
    missing_values: int


def load_star(
    raw: DataFrame, target: Target, key_digits: int = DEFAULT_KEY_DIGITS
) -> dict[str, int]:
    """Reload the star schema from a ledger, quarantining unparseable rows. Return row counts."""
    with ScratchSpace(target.spark, compression=COMPRESSION) as scratch:
        parsed_df, counts = stage_ledger(raw, scratch)
        if not counts["extracted"]:
            raise EmptyInputError("found no ledger rows")
        staged = _stage_star(
            ledger.select_valid_sales(parsed_df), star.number_sales, scratch, key_digits
        )
        quality.enforce_checks(
            quality.build_key_checks(staged.star), missing_value=staged.missing_values
        )
        _publish_with_quarantine(staged.star, parsed_df, target)
    return _log_counts(counts | staged.row_counts)


def load_star_strictly(
    raw: DataFrame, target: Target, key_digits: int = DEFAULT_KEY_DIGITS
) -> dict[str, int]:
    """Like ``load_star``, but any parse error fails the load and leaves the star schema unchanged.

    All check results are written to ``load_checks``. A rejected load writes no other table.
    """
    with ScratchSpace(target.spark, compression=COMPRESSION) as scratch:
        parsed_df, counts = stage_ledger(raw, scratch)
        staged = _stage_star(
            ledger.select_valid_sales(parsed_df), star.number_sales, scratch, key_digits
        )
        checks = [
            quality.check_parse_errors(parsed_df),
            *quality.build_key_checks(staged.star),
        ]
        report = {
            "empty_input": int(not counts["extracted"]),
            **quality.violations(checks),
        }
        if any(report.values()):
            _write_checks(report, target, published=False)
            raise ChecksFailedError(report)
        _publish_with_quarantine(staged.star, parsed_df, target)
        _write_checks(report, target, published=True)
    return _log_counts(counts | staged.row_counts)


def load_star_from_sheets(
    exports_df: DataFrame, target: Target, key_digits: int = DEFAULT_KEY_DIGITS
) -> dict[str, int]:
    """Reload the star schema from the latest valid export of each sheet.

    Each file is accepted or rejected as a whole. Rejected files are listed in ``refused_sheets``
    with the reason. That table is published with the star schema, or alone if no file is accepted.
    """
    with ScratchSpace(target.spark, compression=COMPRESSION) as scratch:
        parsed_df = scratch.stage(sheets.parse_records(exports_df))
        is_accepted = F.col("verdict") == "ok"
        validation_df = sheets.mark_superseded(sheets.validate_exports(parsed_df))
        validation_df, file_counts = scratch.stage_counting(
            validation_df, taken=F.count_if(is_accepted)
        )
        if not file_counts["taken"]:
            target.overwrite(tables.REJECTED_SHEETS, validation_df)
            raise EmptyInputError("found no sheet export that can be loaded")

        accepted_df = parsed_df.join(
            validation_df.filter(is_accepted), "file_id", "left_semi"
        )
        sales_df = scratch.stage(
            accepted_df.select(*sheets.RECORD_ORDER, *REQUIRED_COLUMNS)
        )
        numbering_fn = partial(
            star.number_sales, order=sheets.RECORD_ORDER, block=sheets.file_block()
        )
        staged = _stage_star(sales_df, numbering_fn, scratch, key_digits)
        quality.enforce_checks(
            quality.build_key_checks(staged.star), missing_value=staged.missing_values
        )
        publish_star(staged.star, target)
        target.overwrite(tables.REJECTED_SHEETS, validation_df.filter(~is_accepted))
    return _log_counts(
        {
            "files": file_counts["rows"],
            "accepted_files": file_counts["taken"],
            **staged.row_counts,
        }
    )


def stage_ledger(
    raw: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, dict[str, int]]:
    """Validate, parse and stage a ledger. Return it with row counts before and after validation."""
    require_columns(raw, ["row_id", *REQUIRED_COLUMNS])
    parsed_df = ledger.parse_columns(
        ledger.validate_ledger(raw, rescan=True).select("row_id", *REQUIRED_COLUMNS)
    )
    tasks = raw.count, partial(scratch.stage_counting, parsed_df)
    extracted_count, (staged_df, staged_counts) = run_concurrently(
        scratch.spark, *tasks
    )
    return staged_df, {"extracted": extracted_count, "validated": staged_counts["rows"]}


def publish_quarantine(parsed_df: DataFrame, target: Target) -> None:
    """Overwrite ``ledger_quarantine`` with the unparseable rows of a staged ledger."""
    target.overwrite(tables.LEDGER_QUARANTINE, ledger.select_invalid_rows(parsed_df))


def publish_star(star_schema: StarSchema, target: Target) -> None:
    """Overwrite the three dimensions before the fact table, so new facts are never orphaned."""
    for index, (table, df) in enumerate(zip(STAR_TABLES, star_schema, strict=True)):
        try:
            target.overwrite(table, df)
        except Exception as error:
            raise PublishError(
                [pending.name for pending in STAR_TABLES[index:]]
            ) from error


def _publish_with_quarantine(
    star_schema: StarSchema, parsed_df: DataFrame, target: Target
) -> None:
    tasks = partial(publish_star, star_schema, target), partial(
        publish_quarantine, parsed_df, target
    )
    run_concurrently(target.spark, *tasks)


def _stage_star(
    sales_df: DataFrame,
    numbering_fn: Callable[[DataFrame], DataFrame],
    scratch: ScratchSpace,
    key_digits: int,
) -> _StagedStar:
    def stage_facts() -> tuple[DataFrame, dict[str, int]]:
        facts_df = star.build_fact_sales(numbering_fn(sales_df), key_digits)
        return scratch.stage_counting(
            facts_df, missing=quality.count_missing_values(facts_df)
        )

    dimension_tasks = (
        partial(scratch.stage_counting, df)
        for df in star.build_dimensions(sales_df, key_digits)
    )
    staged_dfs, counts = zip(
        *run_concurrently(scratch.spark, *dimension_tasks, stage_facts), strict=True
    )
    row_counts = {
        table.name: table_counts["rows"]
        for table, table_counts in zip(STAR_TABLES, counts, strict=True)
    }
    return _StagedStar(StarSchema(*staged_dfs), row_counts, counts[-1]["missing"])


def _log_counts(counts: dict[str, int]) -> dict[str, int]:
    log.info("row counts: %s", counts)
    return counts


def _write_checks(
    report: Mapping[str, int], target: Target, *, published: bool
) -> None:
    checks_map = F.create_map(
        *(F.lit(item) for pair in report.items() for item in pair)
    )
    checks_df = target.spark.tvf.explode(checks_map).toDF("check_name", "violations")
    target.overwrite(
        tables.LOAD_CHECKS, checks_df.withColumn("published", F.lit(published))
    )
