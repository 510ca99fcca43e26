"""Range join between IP addresses and the CIDR blocks that contain them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.addresses import address_key, block_last_key, key_version
from footfall.operators.lookup import Lookup, estimate_row_bytes
from footfall.plans.evaluation import evaluate_once
from footfall.plans.workspace import materialize, materialize_with_metrics

# Fallback country for an address that is invalid or matches no network.
UNKNOWN = "Unknown"

_CIDR_PATTERN = r"\A[^/]++/\d{1,3}\z"


class NetworkDataError(ValueError):
    """The network data cannot be used for lookups."""


def with_ip_ranges(networks: DataFrame) -> DataFrame:
    """Add ``ip_version``, ``prefix_length``, ``first_hex`` and ``last_hex`` from ``network``.

    ``last_hex`` is null if the string is not valid CIDR notation or has host bits set.
    """
    network = F.col("network")
    first_hex = F.col("first_hex")
    length = F.when(
        network.rlike(_CIDR_PATTERN), F.substring_index(network, "/", -1).cast("int")
    )
    return (
        networks.withColumns(
            {"base": F.substring_index(network, "/", 1), "prefix_length": length}
        )
        .withColumn("first_hex", evaluate_once(address_key(F.col("base"), unmap=False)))
        .select(
            *networks.columns,
            key_version(first_hex).alias("ip_version"),
            "prefix_length",
            first_hex,
            block_last_key(first_hex, F.col("prefix_length")).alias("last_hex"),
        )
    )


class NetworkIndex:
    """An index of CIDR blocks that supports address lookups with an equi-join.

    Joining on ``first <= address <= last`` alone would compare every address with every block.
    Instead, each block is indexed by the key prefixes (bins) that extend to the middle of the byte
    in which its own prefix ends. This gives at most 8 bins per block and at most 16 disjoint blocks
    per bin, regardless of their distribution. An address probes one bin for each byte in which any
    prefix of its IP version ends: at most 4 for IPv4 and 16 for IPv6.

    ``networks`` must have the columns ``network`` and ``country`` and may have more. Blocks may be
    nested. Empty or malformed data raises `NetworkDataError` instead of resolving every address
    to unknown. A table that already has the columns from `with_ip_ranges` is not parsed again.
    """

    def __init__(self, networks: DataFrame):
        ranges = (
            networks if "last_hex" in networks.columns else with_ip_ranges(networks)
        )
        prefix_length = F.col("prefix_length")
        width = F.greatest(F.shiftright(prefix_length + 7, 3) * 2 - 1, F.lit(1))
        bin_count = F.pow(2, F.greatest(width * 4 - prefix_length, F.lit(0))).try_cast(
            "int"
        )
        is_malformed = F.col("last_hex").isNull()
        row_bytes = estimate_row_bytes(ranges)
        ranges, metrics = materialize_with_metrics(
            ranges,
            size=F.sum(row_bytes),
            binned_size=F.sum((row_bytes + width + 16) * bin_count),
            malformed=F.count_if(is_malformed),
            example=F.min(F.when(is_malformed, F.col("network"))),
            ipv4_widths=F.collect_set(F.when(F.col("ip_version") == 4, width)),
            ipv6_widths=F.collect_set(F.when(F.col("ip_version") == 6, width)),
        )
        if not metrics["size"]:
            raise NetworkDataError("the network data is empty")
        if metrics["malformed"]:
            raise NetworkDataError(
                f"{metrics['malformed']} malformed networks, such as {metrics['example']!r}"
            )
        first_digit = F.conv(F.substring("first_hex", width, 1), 16, 10).cast("int")
        digits = F.explode(F.sequence(first_digit, first_digit + bin_count - 1))
        bin_key = F.concat(F.left("first_hex", width - 1), F.lower(F.hex("digit")))
        bins = (
            ranges.withColumn("digit", digits).withColumn("bin", bin_key).drop("digit")
        )

        self.ranges = Lookup(ranges, metrics["size"])
        self._bins = Lookup(bins, metrics["binned_size"])
        self._widths = {4: metrics["ipv4_widths"], 6: metrics["ipv6_widths"]}

    def matches(
        self, addresses: DataFrame, key: Column, where: Column | None = None
    ) -> DataFrame:
        """Join each row to every block that contains its ``key`` and satisfies ``where``.

        A row may also appear once with null block columns; an unmatched row always does.
        """
        version = F.col("ip_version")
        address = F.col("_address")
        ipv4, ipv6 = (F.lit(sorted(self._widths[v])).cast("array<int>") for v in (4, 6))
        widths = F.when(version == 4, ipv4).when(version == 6, ipv6)
        keyed = addresses.withColumn("_address", evaluate_once(key))
        if not self._bins.is_small:
            # The shuffle join reads its left side twice, first to find the hot bins.
            keyed = materialize(keyed)
        probes = (
            keyed.withColumn("ip_version", key_version(address))
            .select("*", F.posexplode_outer(widths).alias("_probe", "_width"))
            .withColumn("bin", F.left(address, "_width"))
        )
        in_range = address.between(F.col("first_hex"), F.col("last_hex"))
        joined = self._bins.join(
            probes,
            ["ip_version", "bin"],
            "left",
            in_range if where is None else in_range & where,
        )
        is_first_probe = F.coalesce("_probe", F.lit(0)) == 0
        return joined.filter(F.col("prefix_length").isNotNull() | is_first_probe).drop(
            "_address", "_probe", "_width", "bin"
        )

    def locate(self, addresses: DataFrame, ip_col: str = "ip") -> DataFrame:
        """Add ``network`` and ``country`` by longest prefix match on the IP string in ``ip_col``.

        The rows must be distinct. Aggregate by address first, so that each is parsed and looked up
        once regardless of its traffic, and that aggregation is the only shuffle. An invalid or
        unmatched address gets the country ``Unknown``; a block without a country gives null.
        """
        return (
            self.matches(addresses, address_key(F.col(ip_col)))
            .groupBy(*addresses.columns)
            .agg(
                F.max_by("network", "prefix_length").alias("network"),
                longest_prefix_country(F.col("prefix_length")).alias("country"),
            )
        )


def longest_prefix_country(
    prefix_length: Column, country: Column | str = "country"
) -> Column:
    """Aggregate matches to the country of the longest non-null prefix, or ``Unknown`` if none."""
    return F.when(F.count(prefix_length) == 0, UNKNOWN).otherwise(
        F.max_by(country, prefix_length)
    )
