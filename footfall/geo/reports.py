"""Traffic reports by country. Requests are pre-aggregated by IP, so each IP is geolocated once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.addresses import address_key, subnet_key, subnet_label
from footfall.functions.times import utc_hour_of_day
from footfall.geo.enrichment import count_partial_by_country
from footfall.operators.networks import UNKNOWN, NetworkIndex
from footfall.operators.ranking import descending_order, top_n, top_n_per_group
from footfall.plans.evaluation import evaluate_once
from footfall.sources.access_log import filter_valid_ip_and_time
from footfall.sources.tables import create_local_table
from footfall.traffic.clients import count_requests_by_ip

# Default number of countries in the ranking.
TOP_COUNTRIES = 100


def top_countries(
    requests: DataFrame, index: NetworkIndex, limit: int = TOP_COUNTRIES
) -> DataFrame:
    """Return ``country`` and ``count`` for the countries with the most requests."""
    geolocated = index.locate(count_requests_by_ip(requests))
    counts = geolocated.groupBy("country").agg(F.sum("request_count").alias("count"))
    return top_n(counts, limit, "count", "country")


def top_countries_by_partition(
    requests: DataFrame, index: NetworkIndex, limit: int = TOP_COUNTRIES
) -> DataFrame:
    """Like `top_countries`, but avoids a shuffle by IP. Suited to logs where IPs rarely repeat."""
    partial_counts = count_partial_by_country(requests, index)
    counts = partial_counts.groupBy("country").agg(
        F.sum("request_count").alias("request_count")
    )
    return top_n(counts, limit, "request_count", "country")


def rollup(log: DataFrame, index: NetworkIndex, countries: DataFrame) -> DataFrame:
    """Aggregate requests, distinct addresses and bytes by country, by continent and in total.

    Each address belongs to one country, so the distinct address counts are additive.
    """
    per_ip = log.groupBy("ip").agg(
        F.count("*").alias("request_count"), F.sum("bytes_sent").alias("total_bytes")
    )
    per_country = (
        index.locate(per_ip)
        .groupBy("country")
        .agg(
            F.sum("request_count").alias("request_count"),
            F.count("ip").alias("ip_count"),
            F.coalesce(F.sum("total_bytes"), F.lit(0)).alias("total_bytes"),
        )
    )
    metric_cols = per_country.columns[1:]
    # Add a zero row because a rollup omits the grand total when its input is empty.
    zero_row = create_local_table(
        log.sparkSession, [(UNKNOWN, 0, 0, 0)], per_country.schema.toDDL()
    )
    level = F.grouping_id()
    scope = (
        F.when(level == 0, "country").when(level == 1, "continent").otherwise("total")
    )
    return (
        per_country.union(zero_row)
        .join(countries, "country", "left")
        .fillna({"continent": UNKNOWN})
        .rollup("continent", "country")
        .agg(scope.alias("scope"), *(F.sum(name).alias(name) for name in metric_cols))
        .filter((F.col("scope") == "total") | (F.col("request_count") > 0))
        .select("scope", "continent", "country", *metric_cols)
    )


def count_by_country_and_hour(
    log: DataFrame, index: NetworkIndex, countries: DataFrame
) -> DataFrame:
    """Count requests for each of ``countries`` and all 24 UTC hours, filling gaps with 0.

    Hours stay pivoted until the end, so each address is geolocated once rather than once per hour.
    """
    hour = utc_hour_of_day(F.col("second"))
    hour_cols = [f"hour_{n}" for n in range(24)]
    per_ip = (
        filter_valid_ip_and_time(log)
        .withColumn("hour", hour)
        .groupBy("ip")
        .agg(
            *(
                F.expr(f"count_if(hour = {n}) AS {name}")
                for n, name in enumerate(hour_cols)
            )
        )
    )
    matched = index.locate(per_ip).filter(F.col("network").isNotNull())
    per_country = matched.groupBy("country").sum(*hour_cols).toDF("country", *hour_cols)
    return (
        countries.join(per_country, "country", "left")
        .select(
            "country",
            F.posexplode(F.array(*hour_cols)).alias("hour_of_day", "request_count"),
        )
        .fillna({"request_count": 0})
    )


def get_top_addresses_by_country(
    log: DataFrame, index: NetworkIndex, limit: int = 10
) -> DataFrame:
    """Return each country's top addresses by request count, with their share of its requests."""
    geolocated = index.locate(count_requests_by_ip(log.filter(F.col("ip").isNotNull())))
    totals = geolocated.groupBy(F.col("country").alias("whole")).agg(
        F.sum("request_count").alias("total")
    )
    return (
        top_n_per_group(
            geolocated, ["country"], limit, descending_order("request_count", "ip")
        )
        .join(totals, F.col("country").eqNullSafe(F.col("whole")))
        .withColumn("country_share", F.col("request_count") / F.col("total"))
        .select("country", "place", "ip", "request_count", "country_share")
    )


def find_unmatched_subnets(log: DataFrame, index: NetworkIndex) -> DataFrame:
    """Find coverage gaps: valid addresses that match no network, grouped by /24 or /64 subnet."""
    key = F.col("key")
    return (
        index.locate(count_requests_by_ip(log))
        .filter(F.col("network").isNull())
        .withColumn("key", evaluate_once(address_key(F.col("ip"))))
        .filter(key.isNotNull())
        .groupBy(subnet_key(key).alias("subnet"))
        .agg(
            F.sum("request_count").alias("request_count"),
            F.count_distinct(key).alias("address_count"),
        )
        .withColumn("subnet", subnet_label(F.col("subnet")))
    )
