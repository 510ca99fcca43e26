"""Traffic volume metrics: totals, counts by status and time series."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.numbers import quotient
from footfall.functions.times import DAY, HOUR, MINUTE, period_start, utc_hour_of_day
from footfall.operators.distinct import deduplicate_requests
from footfall.operators.ranking import top_n
from footfall.sources.access_log import filter_valid_time, with_epoch_second
from footfall.sources.tables import create_local_table

# HTTP status classes and their leading digits.
STATUS_CLASSES = (
    ("informational", 1),
    ("success", 2),
    ("redirect", 3),
    ("client_error", 4),
    ("server_error", 5),
)


def compute_totals(log: DataFrame) -> DataFrame:
    """Return one row with the log's request, distinct IP and byte totals and its time range."""
    sized_count = F.count("bytes_sent")
    total_bytes = F.sum("bytes_sent")
    return with_epoch_second(log).agg(
        F.count("*").alias("request_count"),
        F.count_distinct("ip").alias("ip_count"),
        sized_count.alias("sized_count"),
        total_bytes.alias("total_bytes"),
        quotient(total_bytes, sized_count).alias("mean_bytes"),
        F.timestamp_seconds(F.min("second")).alias("first_seen"),
        F.timestamp_seconds(F.max("second")).alias("last_seen"),
    )


def create_status_class_table(
    spark: SparkSession, rows: Iterable[tuple[str, int]] = STATUS_CLASSES
) -> DataFrame:
    """Create a status class lookup table from ``rows`` with an explicit schema."""
    return create_local_table(spark, rows, "status_name string, status_class int")


def count_requests_by_status_class(
    log: DataFrame, status_classes: DataFrame
) -> DataFrame:
    """Count requests per status class (0 if none), grouping unmatched statuses as ``Unknown``."""
    status = F.col("status")
    first_digit = F.when(status.between(100, 599), (status / 100).cast("int"))
    counts = log.groupBy(first_digit.alias("digit")).count()
    all_classes = status_classes.union(
        create_status_class_table(log.sparkSession, [("Unknown", None)])
    )
    return (
        all_classes.join(counts, F.col("status_class") == F.col("digit"), "full")
        .groupBy(
            F.coalesce("status_name", F.lit("Unknown")).alias("status_name"),
            "status_class",
        )
        .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("request_count"))
    )


def largest_requests(log: DataFrame, limit: int = 100) -> DataFrame:
    """Return the deduplicated requests with the largest responses and their rank as ``place``.

    A first pass reads only the size column to find the ``limit``-th largest distinct size. That
    lower bound is pushed down to the scan, so only a few rows are shuffled for deduplication.
    """
    size = F.col("bytes_sent")
    lower_bound = top_n(log.select(size).dropna().distinct(), limit, "bytes_sent").agg(
        F.min(size)
    )
    candidates = log.filter(size >= F.lit(lower_bound.first()[0]))
    top_requests = top_n(
        deduplicate_requests(candidates, "ip", "uri", "status", "bytes_sent"),
        limit,
        "bytes_sent",
        "request_id",
    )
    # At most ``limit`` rows remain. Bitwise NOT sorts sizes in descending order without overflow.
    request = F.struct(F.bitwise_not(size), "request_id", "ip", "uri", "status", size)
    ranked = top_requests.agg(F.sort_array(F.collect_list(request)).alias("requests"))
    return ranked.select(F.posexplode("requests").alias("before", "request")).select(
        "request.request_id",
        (F.col("before") + 1).alias("place"),
        *(f"request.{name}" for name in ("ip", "uri", "status", "bytes_sent")),
    )


def build_minute_series(log: DataFrame) -> DataFrame:
    """Count requests, IPs and server errors for all 1,440 minutes of each date with requests."""
    minute = F.col("minute")
    active_minutes = (
        filter_valid_time(log)
        .groupBy(period_start(F.col("second"), MINUTE).alias("minute"))
        .agg(
            F.struct(
                F.count("*").alias("request_count"),
                F.count_distinct("ip").alias("ip_count"),
                F.count_if(F.col("status").between(500, 599)).alias("error_count"),
            ).alias("counts")
        )
        .withColumn("day", period_start(minute, DAY))
    )
    # Fill the gap after each active minute, and the gap before the first one of each day.
    day_window = Window.partitionBy("day").orderBy(minute)
    fill_ranges = active_minutes.withColumns(
        {
            "start": F.when(
                F.lag(minute).over(day_window).isNull(), F.col("day")
            ).otherwise(minute),
            "end": F.coalesce(F.lead(minute).over(day_window), F.col("day") + DAY)
            - MINUTE,
        }
    )
    series = fill_ranges.withColumn(
        "tick", F.explode(F.sequence("start", "end", F.lit(MINUTE)))
    )
    return series.select(
        F.timestamp_seconds("tick").alias("minute_start"),
        *(
            F.when(F.col("tick") == minute, F.col("counts")[name])
            .otherwise(0)
            .alias(name)
            for name in ("request_count", "ip_count", "error_count")
        ),
    )


def detect_hourly_spikes(log: DataFrame, spike_factor: float = 2.0) -> DataFrame:
    """Flag hours above ``spike_factor`` times their hour-of-day median, with each hour's top IP."""
    hour = F.col("hour")
    ip = F.col("ip")
    request_count = F.col("request_count")
    hourly_ip_counts = (
        filter_valid_time(log)
        .groupBy(period_start(F.col("second"), HOUR).alias("hour"), ip)
        .count()
    )
    hourly_stats = hourly_ip_counts.groupBy(hour).agg(
        F.sum("count").alias("request_count"),
        F.min_by(ip, F.when(ip.isNotNull(), F.struct(-F.col("count"), ip))).alias(
            "top_ip"
        ),
    )
    baseline = F.median(request_count).over(Window.partitionBy(utc_hour_of_day(hour)))
    return hourly_stats.withColumn("usual_count", baseline).select(
        F.timestamp_seconds(hour).alias("hour_start"),
        request_count,
        "usual_count",
        (request_count > F.col("usual_count") * spike_factor).alias("is_spike"),
        "top_ip",
    )
