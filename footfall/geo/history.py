"""Point-in-time country lookups as of each request's timestamp."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.addresses import address_key
from footfall.functions.times import HOUR, period_start
from footfall.operators.intervals import UNBOUNDED_END, join_intervals
from footfall.operators.lookup import Lookup
from footfall.operators.networks import NetworkIndex, longest_prefix_country
from footfall.plans.workspace import materialize
from footfall.sources.access_log import filter_valid_time

_MICROS_PER_SECOND = 1_000_000


def get_validity_intervals(updates: DataFrame) -> DataFrame:
    """Return each update with its validity interval, ``start`` to ``end`` in epoch seconds."""
    deduplicated = updates.groupBy("network", "effective_at").agg(
        F.max(F.struct("update_id", "is_removed", "country")).alias("change")
    )
    start = _ceil_epoch_second(F.col("effective_at"))
    network_window = Window.partitionBy("network").orderBy("effective_at")
    return deduplicated.select(
        "network",
        "change.is_removed",
        F.col("change.country").alias("new_country"),
        start.alias("start"),
        F.lead(start, default=UNBOUNDED_END).over(network_window).alias("end"),
    )


def get_all_blocks(networks: DataFrame, updates: DataFrame) -> DataFrame:
    """Return all blocks in either table, with ``is_original`` and the ``first_update`` second."""
    first_updates = updates.groupBy("network").agg(
        _ceil_epoch_second(F.min("effective_at")).alias("first_update")
    )
    return (
        networks.withColumn("is_original", F.lit(True))
        .join(first_updates, "network", "full")
        .fillna({"is_original": False, "first_update": UNBOUNDED_END})
    )


def count_by_country_as_of(
    log: DataFrame, networks: DataFrame, updates: DataFrame
) -> DataFrame:
    """Count requests by country as of request time, and how many the updates reassigned to each.

    Each address is looked up once per hour. Its requests are rescanned and looked up per second
    only if a matching block changes between its first and last request of that hour.
    """
    index = NetworkIndex(get_all_blocks(networks, updates))
    spans = get_validity_intervals(updates)
    requests = filter_valid_time(log).select(
        "ip", "second", period_start(F.col("second"), HOUR).alias("hour")
    )
    hourly = requests.groupBy("ip", "hour").agg(
        F.min("second").alias("second"),
        F.max("second").alias("last"),
        F.count("*").alias("count"),
    )
    hourly = materialize(_located(hourly, index, spans))
    needs_rescan = F.col("next_change") <= F.col("last")
    located = hourly.filter(~needs_rescan)
    rescan_keys = Lookup.of(hourly.filter(needs_rescan).select("ip", "hour"))
    if rescan_keys.size:
        per_second = (
            rescan_keys.join(requests, ["ip", "hour"], "left_semi")
            .groupBy("ip", "second")
            .count()
        )
        located = located.unionByName(
            _located(per_second, index, spans), allowMissingColumns=True
        )

    is_changed = ~F.col("current").eqNullSafe(F.col("original"))
    return located.groupBy(F.col("current").alias("country")).agg(
        F.sum("count").alias("request_count"),
        F.sum(F.when(is_changed, F.col("count")).otherwise(0)).alias("changed_count"),
    )


def _ceil_epoch_second(timestamp: Column) -> Column:
    """Round a timestamp up to whole epoch seconds, matching the precision of request times."""
    return F.unix_seconds(
        F.timestamp_micros(F.unix_micros(timestamp) + _MICROS_PER_SECOND - 1)
    )


def _located(moments: DataFrame, index: NetworkIndex, spans: DataFrame) -> DataFrame:
    """Add the ``current`` and ``original`` country to rows unique on ``ip`` and ``second``.

    Each address is matched to every block that has ever contained it, and each block is then as-of
    joined to its latest update. Before its first update, a block has its original state, which may
    be absent. ``next_change`` is the epoch second of the next update to any matching block.
    """
    matches = index.matches(moments, address_key(F.col("ip")))
    is_original = F.col("is_original")
    prefix_length = F.col("prefix_length")
    is_before_updates = F.col("second") < F.col("first_update")
    is_active = F.when(is_before_updates, is_original).otherwise(~F.col("is_removed"))
    country = F.when(is_before_updates, F.col("country")).otherwise(
        F.col("new_country")
    )
    valid_until = F.when(is_before_updates, F.col("first_update")).otherwise(
        F.col("end")
    )
    return (
        join_intervals(matches, "second", spans, ["network"])
        .groupBy(*moments.columns)
        .agg(
            longest_prefix_country(F.when(is_active, prefix_length), country).alias(
                "current"
            ),
            longest_prefix_country(F.when(is_original, prefix_length)).alias(
                "original"
            ),
            F.coalesce(F.min(valid_until), F.lit(UNBOUNDED_END)).alias("next_change"),
        )
    )
