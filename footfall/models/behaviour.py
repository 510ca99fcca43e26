"""Client behaviour metrics shared by the models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.bots.accounts import has_account
from footfall.bots.impact import is_declared_bot
from footfall.functions.times import MINUTE, period_start
from footfall.functions.uris import uri_path

# File extensions of the static assets that a browser loads with a page.
ASSET_EXTENSIONS = (
    "css",
    "gif",
    "ico",
    "jpeg",
    "jpg",
    "js",
    "png",
    "svg",
    "webp",
    "woff",
    "woff2",
)

REQUEST_FLAGS = ("error", "asset", "direct", "post", "signed_in", "declared_bot")


def aggregate_behaviour(requests: DataFrame, *keys: str) -> DataFrame:
    """Aggregate requests, peak rate, active minutes, bytes and `REQUEST_FLAGS` counts by ``keys``.

    ``requests`` are log rows with a ``second`` column; rows where it is null are excluded from the
    per-minute metrics. Every metric is a sum or a maximum, so a high-volume client is partially
    aggregated before each shuffle.
    """
    flag_conditions = {
        "error": F.col("status") >= 400,
        "asset": F.substring_index(uri_path(F.col("uri")), ".", -1).isin(
            *ASSET_EXTENSIONS
        ),
        "direct": F.coalesce("referer", F.lit("")).isin("", "-"),
        "post": F.col("http_method").isin("POST", "post"),
        "signed_in": has_account(),
        "declared_bot": is_declared_bot(F.col("user_agent")),
    }
    aggregates = {
        "request_count": F.count("*"),
        "byte_count": F.coalesce(F.sum(F.col("bytes_sent").cast("double")), F.lit(0)),
        **{
            f"{flag}_count": F.count_if(flag_conditions[flag]) for flag in REQUEST_FLAGS
        },
    }
    requests_per_minute = F.when(
        F.col("minute").isNotNull(), F.col("request_count")
    ).otherwise(0)
    return (
        requests.groupBy(*keys, period_start(F.col("second"), MINUTE).alias("minute"))
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .groupBy(*keys)
        .agg(
            F.max(requests_per_minute).alias("peak_count"),
            F.count("minute").alias("minute_count"),
            *(F.sum(name).alias(name) for name in aggregates),
        )
    )
