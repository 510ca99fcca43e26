"""Geolocation queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.text import first_token
from footfall.geo import database, enrichment, history, releases, reports
from footfall.geo.database import read_index
from footfall.plans.workspace import new_work_path
from footfall.sources.access_log import read_log
from footfall.sources.json_logs import parse_json_bodies
from footfall.sources.outputs import publish
from footfall.sources.tables import read_raw_table, read_table


def country_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 countries by request count in the JSON files.

    Invalid or unmatched addresses count as ``Unknown``, and networks without a country as null.
    The ``count-countries`` command prints the same ranking for raw files.
    """
    requests = parse_json_bodies(
        read_raw_table(spark, data_dir, "log_json_files"), "ip"
    )
    return reports.top_countries(requests, read_index(spark, data_dir))


def country_requests_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries using per-partition counts and a shared, prebuilt lookup.

    Avoids shuffling by address, which helps when addresses rarely repeat. The
    ``count-countries-by-partition`` command prints the same ranking for raw files.
    """
    requests = parse_json_bodies(
        read_raw_table(spark, data_dir, "log_json_files"), "ip"
    )
    return reports.top_countries_by_partition(requests, read_index(spark, data_dir))


def geo_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every logged request with its network and country.

    Intended for row-level analysis. Returns exactly one row per log row, and raises if the network
    data is missing or empty.
    """
    requests = read_log(spark, data_dir).select("request_id", "ip")
    return enrichment.with_country(requests, read_index(spark, data_dir))


def geo_lookup_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ``ip_country`` SQL UDF and apply it to the address of every raw log line.

    The UDF stays registered in the session, accepts any string column and supports network tables
    of any size.
    """
    lines = read_table(spark, data_dir, "log_text_lines")
    addresses = lines.select("line_id", first_token(F.col("raw_line")).alias("ip"))
    ip_country = enrichment.register_country_function(read_index(spark, data_dir))
    return addresses.withColumn("country", ip_country("ip"))


def country_requests_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by the country of their address as of request time.

    Blocks get reassigned, so a current snapshot misattributes old requests and vice versa.
    ``changed_count`` is the number of requests whose country would differ without the updates.
    """
    return history.count_by_country_as_of(
        read_log(spark, data_dir),
        read_table(spark, data_dir, "geo_networks"),
        read_table(spark, data_dir, "geo_updates"),
    )


def country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up requests, addresses and bytes by country, by continent and in total.

    ``scope`` identifies each row's aggregation level, because null is also a valid country value.
    """
    countries = read_table(spark, data_dir, "geo_countries")
    return reports.rollup(
        read_log(spark, data_dir), read_index(spark, data_dir), countries
    )


def country_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests for every country and hour of day, including empty combinations.

    Feeds a heat map of when each market is active. Hours are in UTC, and the countries come from
    ``geo_countries``.
    """
    countries = read_table(spark, data_dir, "geo_countries")
    return reports.count_by_country_and_hour(
        read_log(spark, data_dir), read_index(spark, data_dir), countries
    )


def top_ips_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten addresses by request count for each country.

    ``country_share`` shows whether a single client dominates a country's traffic.
    """
    return reports.get_top_addresses_by_country(
        read_log(spark, data_dir), read_index(spark, data_dir)
    )


def geo_unlisted_subnets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subnets that send requests but are missing from the network data.

    Breaks down the valid addresses in the country report's ``Unknown`` row to help prioritize
    coverage gaps.
    """
    return reports.find_unmatched_subnets(
        read_log(spark, data_dir), read_index(spark, data_dir)
    )


def geo_ranges_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the networks and write them as a table of address ranges.

    Raises on empty, malformed or overlapping data before anything is written. Each block's first
    and last address are stored in hexadecimal, and also as integers for IPv4.
    """
    ranges = database.get_validated_ranges(read_index(spark, data_dir))
    return publish(ranges, output or new_work_path(spark, "network-ranges"))


def geo_ranges_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent CIDR blocks with the same country into single ranges.

    Produces a smaller table for downstream systems without changing any address's country.
    """
    return database.merge_network_ranges(read_table(spark, data_dir, "geo_networks"))


def geo_networks_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the change feed into a stored network table and return the active networks.

    The merge is atomic, so readers never see a partial update. Out-of-order and replayed updates
    are safe to apply.
    """
    store = database.NetworkStore(spark, output or new_work_path(spark, "networks"))
    store.seed(read_table(spark, data_dir, "geo_networks"))
    store.apply(read_table(spark, data_dir, "geo_updates"))
    return store.read()


def geo_release_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the updated networks, register the ``released_country`` UDF and return the changes.

    The release is stored as disjoint ranges, and the SQL UDF supports releases of any size. Each
    result row is a range whose country changed, with the number of affected log rows.
    """
    tables = (
        read_table(spark, data_dir, name) for name in ("geo_networks", "geo_updates")
    )
    release = releases.Release(*tables)
    store = releases.ReleaseStore(
        spark, output or new_work_path(spark, "network-releases")
    )
    store.publish(release)
    store.serve("released_country")
    return release.changes(read_log(spark, data_dir))
