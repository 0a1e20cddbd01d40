"""Check that every query with a reference SQL statement returns the same result as that SQL."""

from importlib import import_module

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from depotmart.queries.index import QUERIES
from depotmart.session import configured
from tests.support import assert_same_table, data_dir, run_sql

SQL_STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_sample_tables(spark, name):
    folder = data_dir("sf0.01")
    assert_same_table(
        QUERIES[name](spark, folder), run_sql(SQL_STATEMENTS[name], folder)
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_cases_with_auto_broadcast_disabled(
    spark, awkward_dir, name
):
    expected = run_sql(SQL_STATEMENTS[name], awkward_dir)
    assert expected.num_rows
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_same_table(QUERIES[name](spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in SQL_STATEMENTS]
)
def test_queries_without_sql_return_finite_values_on_edge_cases(
    spark, awkward_dir, name
):
    result = QUERIES[name](spark, awkward_dir).toArrow()
    for column in result.columns:
        if pa.types.is_floating(column.type):
            assert pc.all(pc.is_finite(column), min_count=0).as_py()
