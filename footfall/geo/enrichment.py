"""Shuffle-free country enrichment for rows that are not aggregated by IP address."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.geo.range_search import broadcast_search, mapped_search
from footfall.geo.stretches import build_disjoint_ranges
from footfall.operators.lookup import Lookup
from footfall.operators.networks import NetworkIndex

COUNTRY_FUNCTION = "ip_country"

CountryFunction = Callable[[Column | str], Column]


def with_country(df: DataFrame, index: NetworkIndex, ip_col: str = "ip") -> DataFrame:
    """Add ``network`` and ``country`` to every row, as defined by `NetworkIndex.locate`.

    If the network table is small enough to broadcast, the input is not shuffled. Otherwise its
    distinct addresses are looked up and joined back.
    """
    if not index.ranges.is_small:
        return Lookup.of(index.locate(df.select(ip_col).distinct(), ip_col)).join(
            df, [ip_col]
        )
    search = broadcast_search(index.ranges.rows, ["network", "country"])
    location = F.arrow_udf(search, "struct<network: string, country: string>")(ip_col)
    return df.withColumn("_place", location).select(*df.columns, "_place.*")


def count_partial_by_country(requests: DataFrame, index: NetworkIndex) -> DataFrame:
    """Return partial ``request_count`` aggregates that the caller must sum by ``country``.

    If the network table is small enough to broadcast, requests are pre-aggregated map-side, so the
    shuffle carries only per-country counts, regardless of the number of distinct addresses.
    """
    if not index.ranges.is_small:
        ip_counts = requests.groupBy("ip").agg(F.count("*").alias("request_count"))
        return index.locate(ip_counts).select("country", "request_count")
    search = broadcast_search(index.ranges.rows)

    def count_by_country(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = search(batch.column("ip")).field("country").value_counts()
            yield pa.record_batch(counts.flatten(), ["country", "request_count"])

    return requests.select("ip").mapInArrow(
        count_by_country, "country string, request_count bigint"
    )


def register_country_function(
    index: NetworkIndex, name: str = COUNTRY_FUNCTION
) -> CountryFunction:
    """Register an IP-to-country SQL UDF in this session and return it as a column function.

    The UDF accepts any string, supports network tables of any size and does not shuffle its input.
    """
    ranges = (
        index.ranges
        if index.ranges.is_small
        else Lookup.of(build_disjoint_ranges(index))
    )
    return register_range_function(ranges, name)


def register_range_function(
    ranges: Lookup, name: str = COUNTRY_FUNCTION
) -> CountryFunction:
    """Register the country UDF from ranges with ``first_hex``, ``last_hex`` and ``country``.

    Small range tables are broadcast. Large ones must be disjoint and are searched in files on each
    executor. See `register_country_function`.
    """
    search = (broadcast_search if ranges.is_small else mapped_search)(ranges.rows)

    def lookup_country(ips: pa.Array) -> pa.Array:
        return search(ips).field("country")

    return ranges.rows.sparkSession.udf.register(
        name, F.arrow_udf(lookup_country, "string")
    )
