"""Test helpers for comparing results and running SQL against a data directory."""

import io
import math
import os
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout, suppress
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from depotmart.session import configured


def data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(sql: str, directory: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(directory).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=_sort_key)


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextmanager
def shuffling_at_most(spark: SparkSession, max_bytes: int) -> Iterator[None]:
    """Assert that the block writes at most ``max_bytes`` of shuffle data.

    Automatic broadcast joins are disabled so that queries are planned as for large tables.
    """
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in disk_block_manager.localDirsString()]

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    bytes_written = 0
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield
    for path in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            bytes_written += path.stat().st_size
    assert bytes_written <= max_bytes, f"{bytes_written} bytes were shuffled"


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, value types and rows, ignoring row order. Float tolerance is 1e-9."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    actual_rows, expected_rows = (
        sorted(zip(*t.to_pydict().values()), key=_sort_key) for t in tables
    )
    for left, right in zip(actual_rows, expected_rows):
        assert _values_equal(left, right), f"found {left}, wanted {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def _values_equal(left, right) -> bool:
    if type(left) is not type(right):
        return False
    if isinstance(left, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    if value is None:
        return (0,)
    return (2,) if value != value else (1, value)
