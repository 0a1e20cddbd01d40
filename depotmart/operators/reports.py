"""Sales reports built from the star schema.

Facts with no match in the date dimension are dropped. Duplicate facts are included in totals.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotmart.functions.dates import day_name, week_end
from depotmart.functions.numeric import sum_or_zero, zero_non_finite
from depotmart.operators import series
from depotmart.operators.frames import alias_columns
from depotmart.operators.skew import join_null_safe
from depotmart.tables import StarSchema

MISSING_LABEL = "(missing)"


def labels(dimension: DataFrame, key: str, label: str) -> DataFrame:
    """Return the minimum label for each key, so key collisions cannot fan out a join."""
    return dimension.groupBy(key).agg(F.min(label).alias(label))


def aggregate_weekly_by_segment(star: StarSchema) -> DataFrame:
    """Sum weekly gallons, litres and revenue by customer type and service, filling gaps with zero."""
    measures = {
        name: _measure_aggregates()[name] for name in ("gallons", "litres", "revenue")
    }
    segment_keys = ["jenis_pelanggan", "jenis_layanan"]
    weekly = (
        series.join_sale_dates(star.facts, star.dates)
        .groupBy("id_pelanggan", "id_layanan", week_end(F.col("ds")).alias("ds"))
        .agg(*alias_columns(measures))
    )
    weekly = _join_dimension_label(
        weekly, star.customers, "id_pelanggan", "jenis_pelanggan"
    )
    weekly = weekly.groupBy("jenis_pelanggan", "id_layanan", "ds").agg(
        *_sum_columns(measures)
    )
    weekly = _join_dimension_label(weekly, star.services, "id_layanan", "jenis_layanan")
    weekly = weekly.groupBy(*segment_keys, "ds").agg(*_sum_columns(measures))
    return series.fill_gaps(
        weekly, segment_keys, dict.fromkeys(measures, 0), step_days=7
    )


def build_monthly_rollup(star: StarSchema) -> DataFrame:
    """Compute monthly, yearly and grand totals, per service and across all services.

    Facts are pre-aggregated by month, so the six grouping sets expand only the monthly totals.
    """
    measures = {"fact_rows": F.count("*"), **_measure_aggregates()}
    monthly = (
        series.join_sale_dates(star.facts, star.dates)
        .groupBy("id_layanan", F.trunc("ds", "month").alias("month"))
        .agg(*alias_columns(measures))
    )
    monthly = _join_dimension_label(
        monthly, star.services, "id_layanan", "jenis_layanan"
    )
    monthly = monthly.withColumns(
        {
            "year": F.date_format("month", "yyyy"),
            "month": F.date_format("month", "yyyy-MM"),
        }
    )
    grouping_sets = [
        [*period, *service]
        for period in (["month"], ["year"], [])
        for service in (["jenis_layanan"], [])
    ]
    totals = monthly.groupingSets(grouping_sets, "year", "month", "jenis_layanan").agg(
        *_sum_columns(measures)
    )
    return totals.select(
        F.coalesce("month", "year", F.lit("all")).alias("period"),
        F.isnull("jenis_layanan").alias("all_services"),
        F.coalesce("jenis_layanan", F.lit("(all)")).alias("service"),
        *measures,
    )


def top_customers(star: StarSchema, top_n: int = 10) -> DataFrame:
    """Return each year's ``top_n`` customers by gallons, with their share of the annual total.

    The rank filter lets Spark keep only ``top_n`` rows per year in each task before the shuffle.
    """
    customer_totals = (
        star.facts.join(star.dates.select("id_waktu", "tahun"), "id_waktu")
        .groupBy("tahun", "id_pelanggan")
        .agg(
            sum_or_zero("jumlah_galon").alias("gallons"),
            sum_or_zero("total_pendapatan").alias("revenue"),
        )
    )
    yearly_totals = (
        star.facts.groupBy("id_waktu")
        .agg(sum_or_zero("jumlah_galon").alias("gallons"))
        .join(star.dates, "id_waktu")
        .groupBy("tahun")
        .agg(F.sum("gallons").alias("year_gallons"))
    )
    rank_window = Window.partitionBy("tahun").orderBy(F.desc("gallons"), "id_pelanggan")
    return (
        customer_totals.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .join(yearly_totals, "tahun")
        .join(
            labels(star.customers, "id_pelanggan", "nama_pelanggan"),
            "id_pelanggan",
            "left",
        )
        .select(
            "tahun",
            F.col("position").cast("bigint"),
            "id_pelanggan",
            "nama_pelanggan",
            "gallons",
            "revenue",
            F.try_divide("gallons", "year_gallons").alias("share"),
        )
    )


def build_weekday_profile(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate each series' demand by day of the week, including days without sales."""
    weekday_stats = (
        series.fill_daily_series(daily, keys)
        .groupBy(*keys, day_name(F.col("ds")).alias("nama_hari"))
        .agg(
            F.count("*").alias("n_days"),
            F.sum("is_libur").alias("zero_days"),
            F.avg("y").alias("mean_gallons"),
            F.sum("y").alias("gallons"),
        )
    )
    share = F.try_divide("gallons", F.sum("gallons").over(Window.partitionBy(*keys)))
    return weekday_stats.withColumn("share", share).drop("gallons")


def closure_runs(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find every maximal run of consecutive zero-demand days in each series."""
    closed_days = series.fill_daily_series(daily, keys).filter("is_libur = 1")
    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    run_key = F.date_sub("ds", F.row_number().over(series.series_window(keys)))
    return (
        closed_days.withColumn("run", run_key)
        .groupBy(*keys, "run")
        .agg(
            F.min("ds").alias("first_date"),
            F.max("ds").alias("last_date"),
            F.count("*").alias("n_days"),
        )
        .drop("run")
    )


def _measure_aggregates() -> dict[str, Column]:
    return {
        "gallons": sum_or_zero("jumlah_galon"),
        "litres": sum_or_zero(zero_non_finite(F.col("liter_terpakai"))),
        "revenue": sum_or_zero("total_pendapatan"),
        "cost": sum_or_zero("total_modal"),
        "profit": sum_or_zero("total_laba"),
    }


def _sum_columns(names: Iterable[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _join_dimension_label(
    df: DataFrame, dimension: DataFrame, key: str, label: str
) -> DataFrame:
    joined = join_null_safe(df, labels(dimension, key, label), [key])
    return joined.withColumn(label, F.coalesce(label, F.lit(MISSING_LABEL)))
