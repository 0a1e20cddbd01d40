"""Readers for the facts and demand series shared by several queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from depotmart.operators import series
from depotmart.sources.dataset import Dataset


def read_dated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored facts joined to their sale dates, dropping facts with no matching date."""
    dataset = Dataset(spark, data_dir)
    return series.join_sale_dates(dataset.facts, dataset.dates)


def read_daily_demand(
    keys: Sequence[str], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Read gallons per series and day, omitting days with no facts."""
    return series.daily_demand(read_dated_facts(spark, data_dir), keys)


def read_weekly_demand(
    keys: Sequence[str], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Read gap-filled weekly demand and regressors for each series."""
    return series.weekly_features(read_daily_demand(keys, spark, data_dir), keys)
