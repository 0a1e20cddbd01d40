"""Customer retention reports: refill due dates and monthly cohort retention.

Facts are pre-aggregated per customer and day or month. This limits skew by capping each customer,
including the walk-in customer, at one row per period.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotmart.functions.numeric import sum_or_zero
from depotmart.operators.frames import alias_columns


def find_refills_due(dated_facts: DataFrame, lapse_factor: float = 2.0) -> DataFrame:
    """Return each customer's median gallons, median purchase interval, due date and refill state.

    A purchase is a day with positive net gallons, and the as-of date is the latest fact date. The
    ``state`` is ``single`` after one purchase, ``lapsed`` when inactive for over ``lapse_factor``
    times the longest interval, ``due`` once the median interval has passed, and otherwise
    ``stocked``.
    """
    as_of_date = dated_facts.agg(F.max("ds")).scalar()
    previous_date = F.lag("ds").over(Window.partitionBy("id_pelanggan").orderBy("ds"))
    due_date = F.date_add("last_date", F.col("usual_gap").cast("int"))
    state = (
        F.when(F.col("purchases") == 1, "single")
        .when(
            F.datediff("today", "last_date") > lapse_factor * F.col("longest_gap"),
            "lapsed",
        )
        .when(due_date <= F.col("today"), "due")
        .otherwise("stocked")
    )
    return (
        dated_facts.groupBy("id_pelanggan", "ds")
        .agg(sum_or_zero("jumlah_galon").alias("gallons"))
        .filter("gallons > 0")
        .withColumn("gap", F.datediff("ds", previous_date).cast("bigint"))
        .groupBy("id_pelanggan")
        .agg(
            F.count("*").alias("purchases"),
            F.max("ds").alias("last_date"),
            _lower_median("gallons").alias("usual_gallons"),
            _lower_median("gap").alias("usual_gap"),
            F.max("gap").alias("longest_gap"),
        )
        .withColumn("today", as_of_date)
        .withColumns({"due_date": due_date, "state": state})
        .drop("longest_gap", "today")
    )


def compute_cohort_retention(dated_facts: DataFrame) -> DataFrame:
    """Compute monthly retention for each customer cohort, through the month of the latest fact.

    A customer is active in any month with a sale of positive gallons, and their ``cohort`` is their
    first active month. ``profit_per_customer`` is the cohort's cumulative profit divided by its size.
    """
    month = F.trunc("ds", "month")
    first_active_month = F.min(F.when(F.col("active"), F.col("month")))
    measure_names = ("active_customers", "gallons", "profit")
    cohort_months = (
        dated_facts.groupBy("id_pelanggan", month.alias("month"))
        .agg(
            F.bool_or(F.col("jumlah_galon") > 0).alias("active"),
            sum_or_zero("jumlah_galon").alias("gallons"),
            sum_or_zero("total_laba").alias("profit"),
        )
        .withColumn(
            "cohort", first_active_month.over(Window.partitionBy("id_pelanggan"))
        )
        .filter("month >= cohort")
        .groupBy("cohort", "month")
        .agg(F.count_if("active"), F.sum("gallons"), F.sum("profit"))
        .toDF("cohort", "month", *measure_names)
        .withColumn("end", F.add_months(dated_facts.agg(F.max(month)).scalar(), 1))
    )

    def months_since_cohort(date_col: Column | str) -> Column:
        return F.months_between(date_col, "cohort").cast("bigint")

    cohort_window = Window.partitionBy("cohort").orderBy("month")
    window_columns = {
        "cohort_size": F.first("active_customers").over(cohort_window),
        "profit_so_far": F.sum("profit").over(cohort_window),
        "until": months_since_cohort(
            F.coalesce(F.lead("month").over(cohort_window), "end")
        )
        - 1,
    }
    # Each month with facts is exploded to fill the empty months after it, which get zero measures.
    is_observed = F.col("months_since") == months_since_cohort("month")
    active_customers, gallons, profit = (
        F.when(is_observed, F.col(name)).otherwise(0) for name in measure_names
    )
    output_columns = {
        "cohort": F.date_format("cohort", "yyyy-MM"),
        "months_since": F.col("months_since"),
        "cohort_size": F.col("cohort_size"),
        "active_customers": active_customers,
        "retention": active_customers / F.col("cohort_size"),
        "gallons": gallons,
        "profit": profit,
        "profit_per_customer": F.col("profit_so_far") / F.col("cohort_size"),
    }
    return (
        cohort_months.withColumns(window_columns)
        .withColumn(
            "months_since", F.explode(F.sequence(months_since_cohort("month"), "until"))
        )
        .select(alias_columns(output_columns))
    )


def _lower_median(name: str) -> Column:
    median_index = F.shiftright(F.count(name) - 1, 1).cast("int")
    return F.get(F.sort_array(F.collect_list(name)), median_index)
