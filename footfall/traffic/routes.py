"""Route templates such as ``/catalog/*/*``, learned from the paths in a log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.bots.rate_rule import get_flagged_addresses
from footfall.functions.uris import uri_path
from footfall.operators.lookup import Lookup
from footfall.operators.ranking import top_n_per_group
from footfall.plans.workspace import materialize

WILDCARD = "*"

# Matches numbers and long hexadecimal strings such as hashes and UUIDs.
_IDENTIFIER_PATTERN = r"\A(?:\d++|[\p{XDigit}-]{16,}+)\z"
# A path above this multiple of its shape's geometric mean request count is a standalone page.
_OUTLIER_FACTOR = 20
# Number of 401, 403 or 5xx responses needed to offset one 404 or 410.
_WITHHELD_PER_MISS = 10


def infer_route_templates(
    paths: DataFrame, max_literals: int = 8, max_sections: int = 64
) -> DataFrame:
    """Infer the ``route`` of each distinct ``path`` from its ``requests`` and ``exists`` columns.

    Paths are grouped by first segment and depth. A position in a group is a parameter if existing
    paths have more than ``max_literals`` distinct values there. The first segment is a parameter
    if more than ``max_sections`` values share the same suffix, as in ``/NAME/profile``.
    Identifiers are always parameters, as are values seen only in nonexistent paths. This collapses
    scanner probes into a few routes and keeps them from distorting the real ones.
    """
    position_keys = ["section", "depth", "position"]
    value = F.col("value")
    segments = _with_segments(paths, max_sections).select(
        "path",
        "exists",
        F.array_join(F.slice("segments", 1, 2), "/").alias("section"),
        F.size("segments").alias("depth"),
        F.posexplode("segments").alias("position", "value"),
    )
    candidates = segments.filter(
        F.col("exists") & ~value.rlike(_IDENTIFIER_PATTERN)
    ).select(*position_keys, value)
    # One value over the limit is enough to detect a parameter, regardless of its cardinality.
    capped_values = top_n_per_group(
        candidates.distinct(), position_keys, max_literals + 1, [value]
    )
    literals = capped_values.select(
        *position_keys,
        value,
        (F.max("place").over(Window.partitionBy(position_keys)) <= max_literals).alias(
            "is_literal"
        ),
    )
    classified = Lookup.of(literals.filter("is_literal")).join(
        segments, [*position_keys, "value"], "left"
    )
    route_segment = F.when(F.col("is_literal") | (value == ""), value).otherwise(
        WILDCARD
    )
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("position", route_segment.alias("text")))
    )
    return classified.groupBy("path").agg(
        F.array_join(sorted_segments["text"], "/").alias("route")
    )


def _with_segments(paths: DataFrame, max_sections: int) -> DataFrame:
    """Add ``segments``, replacing a high-cardinality first segment with a wildcard."""
    parts = F.split("path", "/")
    requests = F.col("requests")

    def mask_segment(part: Column, position: Column) -> Column:
        return F.when(
            (position == 1) | part.rlike(_IDENTIFIER_PATTERN), WILDCARD
        ).otherwise(part)

    paths_with_shape = paths.withColumn(
        "shape", F.array_join(F.transform(parts, mask_segment), "/")
    )
    high_cardinality_shapes = (
        paths_with_shape.filter("exists")
        .groupBy("shape")
        .agg(
            F.count_distinct(F.get(parts, 1)).alias("names"),
            F.exp(F.avg(F.log(requests))).alias("typical"),
        )
        .filter(F.col("names") > max_sections)
    )
    is_parameter = requests <= _OUTLIER_FACTOR * F.col("typical")
    segments = F.when(is_parameter, F.split("shape", "/")).otherwise(parts)
    return (
        Lookup.of(high_cardinality_shapes)
        .join(paths_with_shape, ["shape"], "left")
        .withColumn("segments", segments)
    )


def aggregate_route_traffic(log: DataFrame, max_literals: int = 8) -> DataFrame:
    """Count paths, requests, errors, IPs and bots for each inferred route.

    A path exists if it ever returned 2xx or 3xx, or if it repeatedly returned 401, 403 or 5xx and
    rarely 404 or 410. Broken or protected pages thus keep their literal segments, while scanner
    probes become wildcards.
    """
    status = F.col("status")
    requests = F.col("requests")
    is_bot = F.col("is_bot")
    count_conditions = {
        "requests": F.lit(True),
        "errors": status.between(400, 599),
        "served": status.between(200, 399),
        "withheld": status.isin(401, 403) | status.between(500, 599),
        "missing": status.isin(404, 410),
    }
    path_ip_counts = materialize(
        log.filter(F.col("uri").isNotNull())
        .groupBy(uri_path(F.col("uri")).alias("path"), "ip")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    is_denied_or_failing = F.sum("withheld") >= _WITHHELD_PER_MISS * (
        F.sum("missing") + 1
    )
    exists = (F.sum("served") > 0) | is_denied_or_failing
    paths = materialize(
        path_ip_counts.groupBy("path").agg(
            F.sum(requests).alias("requests"),
            F.sum("errors").alias("errors"),
            exists.alias("exists"),
        )
    )
    route_lookup = Lookup.of(infer_route_templates(paths, max_literals))
    bot_lookup = Lookup.of(get_flagged_addresses(log).withColumn("is_bot", F.lit(True)))
    volume_stats = (
        route_lookup.join(paths, ["path"], hot=[])
        .groupBy("route")
        .agg(
            F.min("path").alias("example_path"),
            F.count("*").alias("path_count"),
            F.sum(requests).alias("request_count"),
            F.sum("errors").alias("error_count"),
        )
    )
    counts_with_route = route_lookup.join(path_ip_counts, ["path"])
    route_ip_counts = counts_with_route.groupBy("route", "ip").agg(
        F.sum(requests).alias("requests")
    )
    client_stats = (
        bot_lookup.join(route_ip_counts, ["ip"], "left")
        .groupBy("route")
        .agg(
            F.count("ip").alias("ip_count"),
            F.count(is_bot).alias("bot_count"),
            F.sum(F.when(is_bot, requests).otherwise(0)).alias("bot_request_count"),
        )
    )
    return volume_stats.join(client_stats, "route")
