"""Load, validate, compact and update the network-to-country table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.addresses import key_number
from footfall.geo.stretches import merge_adjacent_ranges
from footfall.operators.networks import NetworkDataError, NetworkIndex, with_ip_ranges
from footfall.sources.tables import SCHEMAS, read_raw_table
from footfall.sources.versioned import VersionedTable


def read_index(spark: SparkSession, data_dir: str) -> NetworkIndex:
    """Load ``geo_networks`` as a lookup index. Raises if the data is missing or empty."""
    return NetworkIndex(read_raw_table(spark, data_dir, "geo_networks"))


def get_validated_ranges(index: NetworkIndex) -> DataFrame:
    """Return the CIDR blocks as address ranges, with numeric bounds for IPv4.

    Raises `NetworkDataError` if any blocks overlap. CIDR blocks can only overlap by nesting, so it
    is enough to look up each block's first address.
    """
    ranges = index.ranges.rows
    starts = ranges.select(
        F.col("network").alias("inner"), F.col("first_hex").alias("start")
    )
    match_counts = (
        index.matches(starts, F.col("start"))
        .groupBy("inner")
        .agg(F.count("network").alias("count"))
    )
    overlap = match_counts.filter(F.col("count") > 1).agg(F.min("inner")).first()[0]
    if overlap is not None:
        raise NetworkDataError(f"the network {overlap} overlaps another one")
    return ranges.withColumns(
        {"lo": key_number(F.col("first_hex")), "hi": key_number(F.col("last_hex"))}
    )


def merge_network_ranges(networks: DataFrame) -> DataFrame:
    """Merge adjacent CIDR blocks with the same country into single ranges."""
    blocks = with_ip_ranges(networks).select(
        "ip_version", "first_hex", "last_hex", "country", F.lit(1).alias("count")
    )
    return merge_adjacent_ranges(blocks, ["country"]).withColumnRenamed(
        "count", "network_count"
    )


def _to_change_records(networks: DataFrame) -> DataFrame:
    """Convert networks to the change feed schema. Null IDs and times sort before any update."""
    return networks.select(
        F.lit(None).cast("bigint").alias("update_id"),
        "network",
        "country",
        F.lit(False).alias("is_removed"),
        F.lit(None).cast("timestamp").alias("effective_at"),
    )


class NetworkStore:
    """A persistent network table maintained from a change feed of inserts, updates and deletes.

    The latest change per network is retained, including tombstones for deletes. A late-arriving
    update therefore cannot overwrite a newer one, and merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, SCHEMAS["geo_updates"])

    def seed(self, networks: DataFrame) -> None:
        """Write the initial network snapshot, unless the table already exists."""
        if self.table.version == 0:
            self.table.replace(_to_change_records(networks), {})

    def apply(self, updates: DataFrame) -> None:
        """Atomically merge ``updates`` into the table."""
        self.table.merge(updates, latest_changes, {})

    def read(self) -> DataFrame:
        """Return ``network``, ``country`` and the latest ``update_id`` for each active network."""
        active_networks = self.table.read().filter(~F.col("is_removed"))
        return active_networks.select("network", "country", "update_id")


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per network by ``effective_at``, breaking ties by ``update_id``."""
    change = F.struct("effective_at", "update_id", "is_removed", "country")
    return (
        changes.groupBy("network")
        .agg(F.max(change).alias("last"))
        .select("network", "last.*")
    )
