"""Command-line interface. Every command exits with a non-zero status if its job fails."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from depotmart import tables
from depotmart.errors import DepotMartError, SettingError
from depotmart.forecasting.settings import CUSTOMER_DEFAULTS, DEFAULTS, ForecastSettings
from depotmart.functions.keys import DEFAULT_KEY_DIGITS
from depotmart.plans import corrections, forecast, load, mart, models
from depotmart.queries.index import QUERIES
from depotmart.session import get_session
from depotmart.sources.catalog import CATALOG_PREFIX, Catalog, Target
from depotmart.sources.dataset import read_mart
from depotmart.sources.ledger_source import FORMATS, read_ledger
from depotmart.sources.scratch import ScratchSpace
from depotmart.sources.sheet_folder import read_exports
from depotmart.sources.warehouse import Warehouse
from depotmart.streaming import edits, features, ledger, sheets, star
from depotmart.streaming.runner import read_parquet_stream
from depotmart.tables import CUSTOMER_SERIES_KEYS, StarSchema, Table

log = logging.getLogger(__name__)

_OPTIONS = {
    "source": {"required": True, "help": "the input: a file, a folder or a table name"},
    "format": {
        "choices": FORMATS,
        "default": "parquet",
        "help": "format of the ledger",
    },
    "blank-as-null": {
        "action": "store_true",
        "help": "drop rows with an empty date or name",
    },
    "key-digits": {
        "type": int,
        "default": DEFAULT_KEY_DIGITS,
        "help": "hex digits of member keys",
    },
    "strict": {
        "action": "store_true",
        "help": "publish nothing if any cell is unreadable",
    },
    "edits": {"required": True, "help": "Parquet files of ledger edits"},
    "mart": {
        "required": True,
        "help": "a warehouse, a data folder or catalog:<database>",
    },
    "target": {
        "required": True,
        "help": "a warehouse folder to write to, or catalog:<database>",
    },
    "into": {
        "required": True,
        "help": "the catalog database whose tables are replaced",
    },
    "database": {"help": "also list the written tables in this catalog database"},
    "horizon": {"type": int, "help": "weeks to forecast"},
    "closed-days": {"type": int, "help": "days without sales assumed per future week"},
    "interval-width": {
        "type": float,
        "help": "share of weeks that the bounds should cover",
    },
    "train-fraction": {
        "type": float,
        "help": "share of weeks that a backtest trains on",
    },
    "changepoint-scale": {"type": float, "help": "how readily the trend bends"},
    "seasonality-scale": {
        "type": float,
        "help": "how strongly the yearly season may swing",
    },
    "every": {
        "help": "keep running, with a batch at this interval, such as '5 minutes'"
    },
    "files-per-batch": {"type": int, "help": "most files that one batch takes"},
    "name": {
        "required": True,
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "%(choices)s",
    },
    "data": {"required": True, "help": "the data folder"},
    "output": {
        "help": "a new Parquet folder for the result; without it, the first rows are shown"
    },
}
_LEDGER_OPTIONS = ("source", "format", "blank-as-null")
_TARGET_OPTIONS = ("target", "database")
_PRIOR_OPTIONS = ("changepoint-scale", "seasonality-scale")
_FORECAST_OPTIONS = ("horizon", "closed-days", "interval-width")
_STREAM_OPTIONS = (*_TARGET_OPTIONS, "every", "files-per-batch")

Command = Callable[[SparkSession, Namespace], StreamingQuery | None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("depotmart").setLevel(logging.INFO)
    spark = get_session(f"depotmart {args.command}")
    try:
        with ScratchSpace(spark) as args.scratch:
            streaming_query = args.run(spark, args)
    except DepotMartError as error:
        log.error("%s", error, exc_info=error.__cause__)
        return 1
    if streaming_query:
        streaming_query.awaitTermination()
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="depotmart", description="Sales mart and demand forecaster."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


@_register_command(
    "run",
    "source",
    *_TARGET_OPTIONS,
    "key-digits",
    *_FORECAST_OPTIONS,
    *_PRIOR_OPTIONS,
    "train-fraction",
)
def _run(spark, args):
    """Load a folder of sheet exports, then backtest and publish the forecast."""
    exports = read_exports(spark, args.source)
    forecast.load_and_forecast(
        exports,
        _get_overwrite_target(spark, args),
        _build_settings(args),
        args.key_digits,
    )


@_register_command(
    "refresh-catalog",
    "source",
    "into",
    "key-digits",
    *_FORECAST_OPTIONS,
    *_PRIOR_OPTIONS,
    "train-fraction",
)
def _refresh_catalog(spark, args):
    """Like run, but overwrite the managed tables of a catalog database."""
    exports = read_exports(spark, args.source)
    target = Catalog(spark, args.into)
    forecast.load_and_forecast(exports, target, _build_settings(args), args.key_digits)


@_register_command("load", *_LEDGER_OPTIONS, *_TARGET_OPTIONS, "key-digits", "strict")
def _load(spark, args):
    """Rebuild the star schema from a ledger."""
    load_fn = load.load_star_strictly if args.strict else load.load_star
    load_fn(
        _read_source_ledger(spark, args),
        _get_overwrite_target(spark, args),
        args.key_digits,
    )


@_register_command("load-sheets", "source", *_TARGET_OPTIONS, "key-digits")
def _load_sheets(spark, args):
    """Rebuild the star schema from a folder of sheet exports."""
    exports = read_exports(spark, args.source)
    load.load_star_from_sheets(
        exports, _get_overwrite_target(spark, args), args.key_digits
    )


@_register_command(
    "forecast",
    "mart",
    *_TARGET_OPTIONS,
    *_FORECAST_OPTIONS,
    *_PRIOR_OPTIONS,
    "train-fraction",
)
def _forecast(spark, args):
    """Backtest and publish the weekly forecast of total demand."""
    forecast.backtest_and_publish(
        *_read_demand_tables(spark, args),
        _get_overwrite_target(spark, args),
        _build_settings(args),
    )


@_register_command(
    "forecast-customers", "mart", *_TARGET_OPTIONS, *_FORECAST_OPTIONS, *_PRIOR_OPTIONS
)
def _forecast_customers(spark, args):
    """Fit and publish a forecast for every customer."""
    settings = _build_settings(args, CUSTOMER_DEFAULTS)
    forecast.publish_customer_forecast(
        *_read_demand_tables(spark, args), _get_overwrite_target(spark, args), settings
    )


@_register_command("fit-models", "mart", *_TARGET_OPTIONS, *_PRIOR_OPTIONS)
def _fit_models(spark, args):
    """Fit and store a model for every customer."""
    models.fit_customer_models(
        _load_customer_weeks(spark, args),
        _get_warehouse(spark, args),
        _build_settings(args),
    )


@_register_command("refresh-models", "mart", *_TARGET_OPTIONS, *_PRIOR_OPTIONS)
def _refresh_models(spark, args):
    """Add models to the target's model store for customers with a missing or stale model."""
    models.refresh_models(
        _load_customer_weeks(spark, args),
        _get_warehouse(spark, args),
        _build_settings(args),
    )


@_register_command("score-models", "mart", *_TARGET_OPTIONS, *_FORECAST_OPTIONS)
def _score_models(spark, args):
    """Publish customer forecasts from the target's model store, without refitting."""
    target = _get_warehouse(spark, args)
    weekly_df = _load_customer_weeks(spark, args)
    saved_models_df = target.read(tables.SAVED_MODELS)
    forecast.publish_saved_forecast(
        saved_models_df, weekly_df, target, _build_settings(args)
    )


@_register_command("copy-mart", "mart", *_TARGET_OPTIONS)
def _copy_mart(spark, args):
    """Copy a star schema into a warehouse so that ledgers can be merged into it."""
    load.publish_star(_read_star(spark, args), _get_overwrite_target(spark, args))


@_register_command("merge", *_LEDGER_OPTIONS, *_TARGET_OPTIONS, "key-digits")
def _merge(spark, args):
    """Upsert a ledger into the target's star schema, preserving its history and keys."""
    mart.merge_ledger(
        _read_source_ledger(spark, args), _get_warehouse(spark, args), args.key_digits
    )


@_register_command("repair", "mart", *_TARGET_OPTIONS)
def _repair(spark, args):
    """Publish a mart's valid fact rows and quarantine the invalid ones."""
    mart.repair_facts(_read_star(spark, args), _get_warehouse(spark, args))


@_register_command("store-ledger", *_LEDGER_OPTIONS, *_TARGET_OPTIONS)
def _store_ledger(spark, args):
    """Store a raw ledger so that edits can be merged into it."""
    corrections.store_ledger(
        _read_source_ledger(spark, args), _get_warehouse(spark, args)
    )


@_register_command("apply-edits", "edits", *_TARGET_OPTIONS)
def _apply_edits(spark, args):
    """Merge edits into the target's stored ledger."""
    corrections.merge_edits(_read_edits(spark, args), _get_warehouse(spark, args))


@_register_command("correct", "edits", *_TARGET_OPTIONS, "key-digits")
def _apply_corrections(spark, args):
    """Merge edits into the target's stored ledger and the star schema built from it."""
    corrections.merge_edits_into_star(
        _read_edits(spark, args), _get_warehouse(spark, args), args.key_digits
    )


@_register_command("stream-star", "source", *_STREAM_OPTIONS, "key-digits")
def _stream_star(spark, args):
    """Incrementally update the star schema from a stream of ledger rows."""
    ledger_stream = _read_source_stream(spark, args)
    return star.keep_star(
        ledger_stream, _get_warehouse(spark, args), args.every, args.key_digits
    )


@_register_command("stream-sheets", "source", *_STREAM_OPTIONS)
def _stream_sheets(spark, args):
    """Sync each sheet's sales with its latest valid export."""
    target = _get_warehouse(spark, args)
    return sheets.keep_sheet_sales(
        args.source, target, args.every, args.files_per_batch
    )


@_register_command("stream-distinct", "source", *_STREAM_OPTIONS)
def _stream_distinct(spark, args):
    """Deduplicate the ledger stream, appending each distinct row exactly once."""
    return ledger.append_distinct_rows(
        _read_source_stream(spark, args), _get_warehouse(spark, args), args.every
    )


@_register_command("stream-daily", "source", *_STREAM_OPTIONS)
def _stream_daily(spark, args):
    """Maintain sales totals per sale date and service."""
    return ledger.keep_daily_sales(
        _read_source_stream(spark, args), _get_warehouse(spark, args), args.every
    )


@_register_command("stream-quality", "source", *_STREAM_OPTIONS)
def _stream_quality(spark, args):
    """Maintain counts of invalid rows per entry date."""
    return ledger.keep_entry_quality(
        _read_source_stream(spark, args), _get_warehouse(spark, args), args.every
    )


@_register_command("stream-weeks", "source", "mart", *_STREAM_OPTIONS)
def _stream_weeks(spark, args):
    """Incrementally update each service's weekly series from a stream of fact rows."""
    facts_stream = _read_source_stream(spark, args, tables.FACT_SALES)
    dim_date_df = read_mart(spark, args.mart, tables.DIM_DATE)
    return features.start_service_weeks_stream(
        facts_stream, dim_date_df, _get_warehouse(spark, args), args.every
    )


@_register_command("stream-edits", *_LEDGER_OPTIONS, "edits", *_STREAM_OPTIONS)
def _stream_edits(spark, args):
    """Incrementally update a ledger's daily demand from a stream of edits."""
    edits_stream = read_parquet_stream(
        spark, args.edits, tables.EDITS, args.files_per_batch
    )
    raw_ledger_df = _read_source_ledger(spark, args)
    target = _get_warehouse(spark, args)
    return edits.start_edited_demand_stream(
        raw_ledger_df, edits_stream, target, args.every
    )


@_register_command("query", "name", "data", "output")
def _run_query(spark, args):
    """Run a predefined query on a data folder."""
    result_df = QUERIES[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if args.target.startswith(CATALOG_PREFIX):
        raise SettingError(
            f"{args.command} needs a warehouse folder; --database lists its tables"
        )
    return Warehouse(spark, args.target, args.database)


def _get_overwrite_target(spark: SparkSession, args: Namespace) -> Target:
    """Return the warehouse or catalog target for a job that only overwrites whole tables."""
    if args.target.startswith(CATALOG_PREFIX):
        return Catalog(spark, args.target.removeprefix(CATALOG_PREFIX))
    return _get_warehouse(spark, args)


def _read_source_ledger(spark: SparkSession, args: Namespace) -> DataFrame:
    options = {"blank_as_null": args.blank_as_null, "scratch": args.scratch}
    return read_ledger(spark, args.source, args.format, **options)


def _read_edits(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(tables.EDITS.ddl).parquet(args.edits)


def _read_source_stream(
    spark: SparkSession, args: Namespace, table: Table = tables.LEDGER
) -> DataFrame:
    return read_parquet_stream(spark, args.source, table, args.files_per_batch)


def _read_star(spark: SparkSession, args: Namespace) -> StarSchema:
    return StarSchema(
        *(read_mart(spark, args.mart, table) for table in tables.STAR_TABLES)
    )


def _read_demand_tables(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    return [
        read_mart(spark, args.mart, table)
        for table in (tables.FACT_SALES, tables.DIM_DATE)
    ]


def _load_customer_weeks(spark: SparkSession, args: Namespace) -> DataFrame:
    return forecast.require_weekly_demand(
        *_read_demand_tables(spark, args), CUSTOMER_SERIES_KEYS
    )


def _build_settings(
    args: Namespace, defaults: ForecastSettings = DEFAULTS
) -> ForecastSettings:
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(defaults)
    }
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )
