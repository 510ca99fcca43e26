"""Hourly request forecasts per web host, based on daily seasonality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import DAY, HOUR, period_start, utc_hour_of_day
from footfall.plans.workspace import materialize_with_metrics
from footfall.sources.access_log import filter_valid_time

# Offsets of the hours sampled for each forecast; the target hour has double weight.
_POOLED_HOUR_OFFSETS = [-1, 0, 0, 1]
# Scale factor, because the weighted median requires integer weights.
_FULL_WEIGHT = 1000


def forecast_last_day(log: DataFrame, half_weight_days: int = 28) -> DataFrame:
    """Forecast the log's last UTC date from the preceding dates, for each host and hour.

    ``predicted_count`` is the weighted median of the host's counts for that hour of day and the
    adjacent hours, over all its earlier dates. Weights decay slowly with age, to one half at
    ``half_weight_days`` and one third at twice that. The median minimizes absolute error and is
    robust to outliers such as past attacks. ``day_before_count`` is the count 24 hours earlier,
    included as a baseline.
    """
    day = F.col("day")
    hour = F.col("hour")
    count = F.col("count")
    second = F.col("second")
    host_days, metrics = materialize_with_metrics(
        filter_valid_time(log)
        .withColumns(
            {"day": period_start(second, DAY), "hour": utc_hour_of_day(second)}
        )
        .groupBy("web_host", day, hour)
        .count()
        .groupBy("web_host", day)
        .agg(F.map_from_entries(F.collect_list(F.struct(hour, count))).alias("counts")),
        last_day=F.max(day),
    )
    test_day = metrics["last_day"] or 0
    weight = F.ceil(_FULL_WEIGHT / (1 + (test_day - day) / (half_weight_days * DAY)))
    is_target_hour = F.col("shift") == 0
    samples = (
        host_days.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("shift", F.explode(F.lit(_POOLED_HOUR_OFFSETS)))
        .withColumn(
            "count", F.try_element_at("counts", F.pmod(hour + F.col("shift"), 24))
        )
        .fillna({"count": 0})
    )
    hour_start = F.timestamp_seconds(hour.cast("bigint") * HOUR + test_day).alias(
        "hour_start"
    )
    return (
        samples.groupBy("web_host", hour_start)
        .agg(
            F.max(F.when(is_target_hour & (day == test_day), count)).alias(
                "actual_count"
            ),
            F.percentile(F.when(day < test_day, count), 0.5, weight).alias(
                "predicted_count"
            ),
            F.max(F.when(is_target_hour & (day == test_day - DAY), count)).alias(
                "day_before_count"
            ),
        )
        .fillna(0)
    )


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecast and of the previous-day baseline."""
    actual = F.col("actual_count")
    return forecast.agg(
        F.avg(F.abs(actual - F.col("predicted_count"))).alias("forecast_error"),
        F.avg(F.abs(actual - F.col("day_before_count"))).alias("day_before_error"),
    )
