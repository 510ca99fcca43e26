"""Metrics for tuning the per-minute threshold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.bots.rate_rule import count_requests_per_minute
from footfall.functions.times import utc_date
from footfall.sources.access_log import filter_valid_ip_and_time
from footfall.sources.tables import create_local_table


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return ``ip``, ``label_id`` and ``is_bot`` for each IP's latest non-null label."""
    return (
        labels.filter(F.col("is_bot").isNotNull())
        .groupBy("ip")
        .agg(F.max(F.struct("labeled_at", "label_id", "is_bot")).alias("latest"))
        .select("ip", "latest.label_id", "latest.is_bot")
    )


def evaluate_thresholds(
    log: DataFrame, labels: DataFrame, max_threshold: int = 60
) -> DataFrame:
    """Compute the confusion matrix, precision and recall for thresholds 1 to ``max_threshold``.

    Thresholds are evaluated on a histogram of per-IP peak rates rather than on individual IPs.
    """
    peak, is_bot = F.col("peak"), F.col("is_bot")
    peaks = (
        count_requests_per_minute(filter_valid_ip_and_time(log), "ip")
        .groupBy("ip")
        .agg(F.least(F.max("request_count"), F.lit(max_threshold)).alias("peak"))
    )
    histogram = (
        peaks.join(get_latest_labels(labels), "ip").groupBy(peak, is_bot).count()
    )
    # A zero-count placeholder row keeps every threshold in the result even if no IP is labelled.
    placeholder = create_local_table(
        log.sparkSession, [(0, False, 0)], histogram.schema.toDDL()
    )
    is_flagged = peak >= F.col("threshold")
    conditions = {
        "true_positives": is_flagged & is_bot,
        "false_positives": is_flagged & ~is_bot,
        "false_negatives": ~is_flagged & is_bot,
        "true_negatives": ~is_flagged & ~is_bot,
    }
    agg_exprs = [
        F.sum(F.when(cond, F.col("count")).otherwise(0)) for cond in conditions.values()
    ]
    confusion_matrix = (
        histogram.union(placeholder)
        .withColumn("threshold", F.explode(F.sequence(F.lit(1), F.lit(max_threshold))))
        .groupBy("threshold")
        .agg(*agg_exprs)
        .toDF("threshold", *conditions)
    )
    tp = F.col("true_positives")
    return confusion_matrix.withColumns(
        {
            "precision_rate": F.try_divide(tp, tp + F.col("false_positives")),
            "recall_rate": F.try_divide(tp, tp + F.col("false_negatives")),
        }
    )


def compute_rate_quantiles(
    log: DataFrame, per_mille: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Compute quantiles of the request count per IP and minute, for each UTC date.

    Rates are integers, and a date with ``n`` requests has fewer than ``sqrt(2 * n)`` distinct
    rates, so their histogram is as compact as a quantile sketch while remaining exact.
    """
    histogram = (
        count_requests_per_minute(filter_valid_ip_and_time(log), "ip")
        .groupBy(
            utc_date(F.col("minute")).alias("log_date"),
            F.col("request_count").alias("rate"),
        )
        .count()
    )
    date_window = Window.partitionBy("log_date")
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("count").over(date_window.orderBy("rate")),
            "total": F.sum("count").over(date_window),
        }
    )
    return (
        cumulative.withColumn("per_mille", F.explode(F.lit(list(per_mille))))
        .filter(F.col("up_to") * 1000 >= F.col("total") * F.col("per_mille"))
        .groupBy("log_date", "per_mille")
        .agg(F.min("rate").alias("rate"), F.max("total").alias("rate_count"))
    )
