"""Anomaly detection using empirical tail probabilities (based on Li et al., 2022, "ECOD")."""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import hour_start
from footfall.models.behaviour import aggregate_behaviour
from footfall.plans.workspace import materialize
from footfall.sources.access_log import filter_valid_ip_and_time

# Traffic volume. These signals are correlated, so only the most anomalous one is scored.
VOLUME_SIGNALS = ("request_count", "peak_count", "minute_count", "byte_count")
# Request types, scored as fractions of the client's requests: errors, non-asset requests,
# requests without a referer, and POSTs. These detect bots that keep their volume low.
RATIO_SIGNALS = ("error_count", "page_count", "direct_count", "post_count")
SIGNALS = [*VOLUME_SIGNALS, *RATIO_SIGNALS]

_BINS_PER_DOUBLING = 4
_RATIO_BINS = 20


def compute_anomaly_scores(log: DataFrame) -> DataFrame:
    """Score each IP and UTC hour, and report the most anomalous signal as ``reason``.

    A signal's surprisal is ``-log10`` of the fraction of all IP-hours in its bin or a higher one,
    so 3 means one in a thousand. ``anomaly_score`` is the maximum surprisal of `VOLUME_SIGNALS`
    plus the sum over `RATIO_SIGNALS`. A signal has at most a few hundred bins, so the model is a
    small histogram.
    """
    requests = filter_valid_ip_and_time(log).withColumn(
        "hour_start", hour_start(F.col("second"))
    )
    ip_hours = materialize(
        aggregate_behaviour(requests, "ip", "hour_start")
        .withColumn("page_count", F.col("request_count") - F.col("asset_count"))
        .select("ip", "hour_start", *SIGNALS)
    )
    bins = [*map(_volume_bin, VOLUME_SIGNALS), *map(_ratio_bin, RATIO_SIGNALS)]
    surprisals = F.col("surprises")
    volume_score = F.array_max(F.slice(surprisals, 1, len(VOLUME_SIGNALS)))
    ratio_score = sum(surprisals[SIGNALS.index(signal)] for signal in RATIO_SIGNALS)
    max_surprisal = F.array_max(surprisals)
    reason = F.element_at(
        F.lit(SIGNALS), F.array_position(surprisals, max_surprisal).cast("int")
    )
    surprisal_array = F.array(
        *map(_surprisal, _compute_histograms(ip_hours, bins), bins)
    )
    return ip_hours.withColumn("surprises", surprisal_array).select(
        "ip",
        "hour_start",
        (volume_score + ratio_score).alias("anomaly_score"),
        F.when(max_surprisal > 0, reason).alias("reason"),
        *SIGNALS,
    )


def _volume_bin(signal: str) -> Column:
    return (F.log2(F.greatest(signal, F.lit(0)) + 1) * _BINS_PER_DOUBLING).cast("int")


def _ratio_bin(signal: str) -> Column:
    """Bin the ratio, smoothed by adding 1 to the denominator so that 1/1 ranks below 20/20."""
    return (F.col(signal) * _RATIO_BINS / (F.col("request_count") + 1)).cast("int")


def _compute_histograms(
    ip_hours: DataFrame, bins: list[Column]
) -> list[dict[int, int]]:
    """Return the row count per bin for each signal."""
    signal_bins = ip_hours.select(F.posexplode(F.array(*bins)).alias("signal", "level"))
    histograms = [{} for _ in bins]
    for signal_index, bin_index, count in (
        signal_bins.groupBy("signal", "level").count().collect()
    ):
        histograms[signal_index][bin_index] = count
    return histograms


def _surprisal(histogram: dict[int, int], level: Column) -> Column:
    reversed_counts = [
        histogram.get(i, 0) for i in range(max(histogram, default=-1), -1, -1)
    ]
    tail_counts = list(itertools.accumulate(reversed_counts))[::-1]
    literals = ", ".join(
        f"{math.log10(tail_counts[0] / count)!r}D" for count in tail_counts
    )
    return F.get(F.expr(f"array({literals})").cast("array<double>"), level)
