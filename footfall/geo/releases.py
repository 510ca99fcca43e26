"""Network database releases: non-overlapping ranges and the changes that a release introduces."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.addresses import address_key
from footfall.geo.database import latest_changes
from footfall.geo.enrichment import (
    COUNTRY_FUNCTION,
    CountryFunction,
    register_range_function,
)
from footfall.geo.stretches import (
    split_at_block_boundaries,
    build_disjoint_ranges,
    merge_adjacent_ranges,
)
from footfall.operators.lookup import Lookup
from footfall.operators.networks import (
    NetworkDataError,
    NetworkIndex,
    longest_prefix_country,
)
from footfall.sources.versioned import VersionedTable


class Release:
    """A snapshot of ``networks`` with ``updates`` applied, resolved by longest prefix match.

    Empty or malformed networks raise `NetworkDataError`.
    """

    def __init__(self, networks: DataFrame, updates: DataFrame):
        if networks.isEmpty():
            raise NetworkDataError("the network data is empty")
        old = networks.select(
            "network", F.lit(True).alias("in_old"), F.col("country").alias("old")
        )
        is_updated = F.col("is_removed").isNotNull()
        self._blocks = NetworkIndex(
            old.join(latest_changes(updates), "network", "full").select(
                *old.columns,
                (~is_updated | ~F.col("is_removed")).alias("in_new"),
                F.when(is_updated, F.col("country"))
                .otherwise(F.col("old"))
                .alias("new"),
            )
        )

    def ranges(self) -> DataFrame:
        """Return the full release as non-overlapping ranges."""
        return build_disjoint_ranges(self._blocks, _resolve_country("new"))

    def changes(self, log: DataFrame) -> DataFrame:
        """Return the maximal ranges whose country changed, with their request counts in ``log``.

        Each logged address is a split point, like a block boundary, and its count is summed when
        adjacent segments are merged. This avoids a range join against the addresses.
        """
        ip_counts = (
            log.groupBy("ip")
            .count()
            .select(address_key(F.col("ip")).alias("key"), "count")
        )
        countries = {
            f"{version}_country": _resolve_country(version)
            for version in ("old", "new")
        }
        agg_exprs = (country.alias(name) for name, country in countries.items())
        segments = split_at_block_boundaries(self._blocks, *agg_exprs, marks=ip_counts)
        changed = segments.filter("old_country IS DISTINCT FROM new_country")
        return merge_adjacent_ranges(changed, list(countries)).withColumnRenamed(
            "count", "request_count"
        )


class ReleaseStore:
    """Stores the current release under ``path``. Readers always see a consistent snapshot."""

    SCHEMA = "ip_version int, first_hex string, last_hex string, country string"

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, self.SCHEMA)

    def publish(self, release: Release) -> None:
        """Publish ``release`` as the current version."""
        self.table.replace(release.ranges(), {})

    def serve(self, name: str = COUNTRY_FUNCTION) -> CountryFunction:
        """Register the current release as SQL lookup ``name(text)``; return its Column function."""
        if not self.table.version:
            raise NetworkDataError(
                f"no release has been published to {self.table.path}"
            )
        return register_range_function(Lookup.of(self.table.read()), name)


def _resolve_country(version: str) -> Column:
    return longest_prefix_country(
        F.when(F.col(f"in_{version}"), F.col("prefix_length")), version
    )
