"""Cart-to-order conversion funnel by traffic source."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.uris import referer_host, uri_path
from footfall.operators.spans import merge_spans, time_slot
from footfall.sources.access_log import filter_valid_ip_and_time
from footfall.traffic.navigation import IDLE_SECONDS

# Paths of the cart, checkout and order confirmation pages.
FUNNEL_STEPS = ("/cart", "/checkout", "/checkout/done")
DIRECT_SOURCE = "(direct)"


def funnel_by_source(
    log: DataFrame,
    steps: tuple[str, str, str] = FUNNEL_STEPS,
    idle_seconds: int = IDLE_SECONDS,
) -> DataFrame:
    """Count visits per source, and those that completed one, two and all three ``steps`` in order.

    A visit converts if its first checkout after its first cart view precedes its last order
    confirmation. This needs only a few events per time slot (30 minutes by default), so a visit's
    requests are never collected into a list, and duplicate records do not affect the result.
    """
    client_keys = ["ip", "user_agent"]
    second = F.col("second")
    source = F.coalesce(referer_host(F.col("referer")), F.lit(DIRECT_SOURCE))
    step_events = {
        name: F.when(_is_path_served(path), F.struct(second, "request_id"))
        for name, path in zip(("cart", "checkout", "done"), steps, strict=True)
    }
    first_event_aggs = [F.min(name).alias(name) for name in ("entry", "cart")]
    last_done, end = (F.max(name).alias(name) for name in ("done", "end"))
    pre_aggregated = (
        filter_valid_ip_and_time(log)
        .withColumns(
            {**step_events, "slot": time_slot(second, idle_seconds), "end": second}
        )
        .withColumn("entry", F.struct(second, "request_id", source.alias("source")))
        .groupBy(*client_keys, "slot", "checkout")
        .agg(*first_event_aggs, last_done, end)
    )
    follows_cart = F.col("checkout") > F.min("cart").over(
        Window.partitionBy(*client_keys, "slot")
    )
    checkout_cols = ["checkout", "after_cart"]
    slots = (
        pre_aggregated.withColumn("after_cart", F.when(follows_cart, F.col("checkout")))
        .groupBy(*client_keys, "slot")
        .agg(
            *first_event_aggs,
            last_done,
            end,
            *(F.min(name).alias(name) for name in checkout_cols)
        )
        .withColumn("start", F.col("entry.second"))
    )
    checkouts = F.concat(*map(F.collect_list, checkout_cols)).alias("checkouts")
    checkout_after_cart = F.array_min(
        F.filter("checkouts", lambda event: event > F.col("cart"))
    )
    return (
        merge_spans(
            slots, client_keys, idle_seconds, checkouts, *first_event_aggs, last_done
        )
        .groupBy("entry.source")
        .agg(
            F.count("*").alias("visit_count"),
            F.count("cart").alias("cart_count"),
            F.count(checkout_after_cart).alias("checkout_count"),
            F.count_if(checkout_after_cart < F.col("done")).alias("order_count"),
        )
        .withColumn("conversion_rate", F.col("order_count") / F.col("visit_count"))
    )


def _is_path_served(path: str) -> Column:
    return (uri_path(F.col("uri")) == path) & F.col("status").between(200, 399)
