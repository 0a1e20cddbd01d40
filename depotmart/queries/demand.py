"""Demand series and sales reports from the stored mart."""

from pyspark.sql import DataFrame, SparkSession

from depotmart.operators import quality, reports, series, sketches
from depotmart.queries.inputs import (
    read_dated_facts,
    read_daily_demand,
    read_weekly_demand,
)
from depotmart.sources.dataset import Dataset
from depotmart.tables import CUSTOMER_SERIES_KEYS, SERVICE_SERIES_KEYS


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gallons sold per day, ordered by date. Raises if there are no dated facts."""
    dated_facts = read_dated_facts(spark, data_dir)
    quality.require_non_empty(dated_facts, "daily demand")
    return series.daily_demand(dated_facts).orderBy("ds")


def daily_demand_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily demand per customer with closed, open and weekend flags."""
    return series.fill_daily_series(
        read_daily_demand(CUSTOMER_SERIES_KEYS, spark, data_dir), CUSTOMER_SERIES_KEYS
    )


def weekly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total weekly demand with the model's four regressors."""
    return read_weekly_demand([], spark, data_dir)


def weekly_features_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly demand per customer with the model's four regressors."""
    return read_weekly_demand(CUSTOMER_SERIES_KEYS, spark, data_dir)


def weekly_demand_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled weekly gallons, litres and revenue per customer type and service."""
    return reports.aggregate_weekly_by_segment(Dataset(spark, data_dir).mart)


def monthly_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume, revenue, cost and profit by month and service, with yearly and grand totals."""
    return reports.build_monthly_rollup(Dataset(spark, data_dir).mart)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by volume in each year, with their share of annual demand."""
    return reports.top_customers(Dataset(spark, data_dir).mart)


def weekday_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each service's demand by day of the week."""
    return reports.build_weekday_profile(
        read_daily_demand(SERVICE_SERIES_KEYS, spark, data_dir), SERVICE_SERIES_KEYS
    )


def closure_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive closed days per service, to distinguish holidays from missing data."""
    return reports.closure_runs(
        read_daily_demand(SERVICE_SERIES_KEYS, spark, data_dir), SERVICE_SERIES_KEYS
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per week and over a trailing four-week window."""
    return sketches.active_customers(read_dated_facts(spark, data_dir))


def approx_weekly_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of weekly gallons per customer for each service."""
    return sketches.estimate_weekly_demand_quantiles(read_dated_facts(spark, data_dir))
