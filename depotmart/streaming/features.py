"""Maintain each service's weekly series and regressors from a stream of facts."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from depotmart.operators import series
from depotmart.sources.warehouse import Warehouse
from depotmart.streaming.runner import start
from depotmart.tables import SERVICE_SERIES_KEYS, SERVICE_WEEKS


def start_service_weeks_stream(
    facts: DataFrame, dates: DataFrame, target: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``service_weeks`` as the weekly features of all facts received so far.

    State is one sum per service and day, regardless of the number of facts. A late fact can change
    its own week, the next week's lag and the series' date range, so each micro-batch recomputes all
    weeks from the daily sums.
    """

    def rebuild_features(daily: DataFrame, batch_id: int) -> None:
        target.overwrite(
            SERVICE_WEEKS, series.weekly_features(daily, SERVICE_SERIES_KEYS)
        )

    daily = series.daily_demand(
        series.join_sale_dates(facts, dates), SERVICE_SERIES_KEYS
    )
    writer = daily.writeStream.outputMode("complete").foreachBatch(rebuild_features)
    return start(writer, target, SERVICE_WEEKS, every)
