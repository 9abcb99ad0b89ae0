"""Request volume forecasts per province, for capacity planning."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.models.training import write_regression_metrics
from airtally.schema import Stage
from airtally.sinks.tables import write_table
from airtally.sources.archive import read_report_facts
from airtally.workspace import materialize, new_folder_path


def hourly_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    forecast_from: str = "20240307",
    days: int = 2,
) -> DataFrame:
    """Return forecast and actual hourly requests per province, starting at ``forecast_from``.

    The forecast is the network's median volume for that hour of day times the province's mean
    daily share, both over all earlier days with records. Pooling the daily seasonality avoids
    fitting noise in small provinces, and the median is robust to one-off spikes.
    """
    output = output or new_folder_path(spark, "forecast")
    requests = read_report_facts(spark, data_dir, Stage.REQUEST)
    counts = requests.groupBy("day", "hour", "province").agg(
        F.expr("count(*) AS orders")
    )
    hourly_counts = materialize(counts, "hourly-requests")

    forecast = _forecast(
        hourly_counts.filter(F.col("day") < forecast_from),
        _hour_labels(forecast_from, days),
    )
    forecast_with_actuals = forecast.join(
        hourly_counts, ["hour", "province"], "left"
    ).selectExpr(
        "hour", "province", "coalesce(orders, 0) AS actual_orders", "forecast_orders"
    )
    table = write_table(forecast_with_actuals, f"{output}/forecast")
    write_regression_metrics(table, "actual_orders", "forecast_orders", output)
    return table


def _forecast(history: DataFrame, hours: list[str]) -> DataFrame:
    """Compute ``forecast_orders`` for each given hour and each province in ``history``."""
    num_days = history.agg(F.count_distinct("day")).scalar()

    network_totals = history.groupBy("hour").agg(F.expr("sum(orders) AS orders"))
    zero_filled = F.expr(
        "explode(concat(volumes, array_repeat(0L, int(days - size(volumes)))))"
    )
    hourly_medians = (
        network_totals.groupBy(F.expr("right(hour, 2) AS hour_of_day"))
        .agg(F.collect_list("orders").alias("volumes"))
        .withColumn("days", num_days)
        .withColumn("orders", zero_filled)
        .groupBy("hour_of_day")
        .agg(F.median("orders").alias("usual_orders"))
    )
    daily_share = F.expr("orders / sum(orders) OVER (PARTITION BY day)")
    return (
        history.withColumn("share", daily_share / num_days)
        .groupBy("province")
        .agg(F.expr("sum(share) AS share"))
        .withColumn("hour", F.explode(F.lit(hours)))
        .join(hourly_medians, F.expr("right(hour, 2) = hour_of_day"), "left")
        .withColumn("forecast_orders", F.expr("coalesce(usual_orders, 0) * share"))
    )


def _hour_labels(first_day: str, days: int) -> list[str]:
    start = datetime.strptime(first_day, "%Y%m%d")
    return [f"{start + timedelta(hours=hours):%Y%m%d%H}" for hours in range(24 * days)]
