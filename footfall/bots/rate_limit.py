"""Simulate a token bucket rate limiter over the access log.

An IP's bucket state is a fold over its entire history, which no single task should hold. Instead,
days are folded in parallel, once for each possible starting credit balance. A second fold then
iterates over each IP's days in order and selects the outcome for the actual balance.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import DAY, period_start
from footfall.operators.distinct import count_requests
from footfall.plans.evaluation import evaluate_once
from footfall.plans.parallelism import get_shuffle_partitions
from footfall.sources.access_log import filter_valid_ip_and_time

# Number of ticks (seconds with requests) after which a day's initial states have mostly converged.
_CONVERGENCE_TICKS = 200
# Target rows per task; sorting this many takes a few tens of megabytes.
_ROWS_PER_TASK = 200_000
# Number of hash slots used to detect hot IPs, regardless of IP cardinality.
_HASH_SLOTS = 4096
# A slot is skewed if it exceeds both _ROWS_PER_TASK and this multiple of the mean slot size.
_SKEW_FACTOR = 4


@dataclass(frozen=True)
class TokenBucket:
    """Token bucket that refills one credit per second up to ``capacity``; requests use ``cost``."""

    capacity: int = 60
    cost: int = 6


def find_throttled_requests(
    log: DataFrame, bucket: TokenBucket = TokenBucket()
) -> DataFrame:
    """Return each throttled IP with its throttled request count and first throttle time."""

    def apply_day(state: Column, day: Column) -> Column:
        deficit = bucket.capacity - _refill_credits(state, day["start"], bucket)
        precomputed_state = _merge_states(
            state, F.get(day["outcomes"], deficit.cast("int"))
        )
        return F.coalesce(_fold_ticks(day["ticks"], state, bucket), precomputed_state)

    unfolded_ticks = F.when(F.col("outcomes").isNull(), F.col("ticks")).alias("ticks")
    sorted_days = F.sort_array(
        F.collect_list(F.struct("start", "outcomes", unfolded_ticks))
    )
    ip_states = (
        _with_outcomes(_build_daily_ticks(log), bucket)
        .groupBy("ip")
        .agg(
            F.sum("request_count").alias("request_count"),
            F.aggregate(sorted_days, _state(bucket.capacity), apply_day).alias("final"),
        )
    )
    return ip_states.filter(F.col("final.excess") > 0).select(
        "ip",
        "request_count",
        F.col("final.excess").alias("excess_count"),
        F.timestamp_seconds("final.first_excess").alias("first_excess_at"),
    )


def _build_daily_ticks(log: DataFrame) -> DataFrame:
    """Return one row per IP and day with ``ticks``, its per-second request counts (at most 86,400).

    Most IPs send about one request per tick, so pre-aggregation barely reduces their rows, which
    are shuffled once by IP and day. A hot IP or a flood of duplicates would overload a single task
    that way, so skewed IPs are first aggregated per second across all tasks.
    """
    is_skewed, num_partitions = _plan_skew_split(log)
    requests = filter_valid_ip_and_time(log)
    day = period_start(F.col("second"), DAY)
    unskewed = (
        requests.filter(~is_skewed)
        .repartition(num_partitions, "ip", day)
        .withColumn("day", day)
    )
    unskewed_counts = count_requests(unskewed, ["ip", "day", "second"], gathered=True)
    skewed_counts = count_requests(
        requests.filter(is_skewed), ["ip", "second"]
    ).withColumn("day", day)
    return _collect_ticks(unskewed_counts).union(_collect_ticks(skewed_counts))


def _plan_skew_split(log: DataFrame) -> tuple[Column, int]:
    """Return a predicate for rows in skewed hash slots, and the partition count for the rest."""
    slot = F.pmod(F.xxhash64("ip"), F.lit(_HASH_SLOTS))
    slot_sizes = dict(log.groupBy(slot).agg(F.count("ip")).collect())
    skew_threshold = max(
        _ROWS_PER_TASK, _SKEW_FACTOR * sum(slot_sizes.values()) // _HASH_SLOTS
    )
    skewed_slots = [
        slot_id for slot_id, size in slot_sizes.items() if size > skew_threshold
    ]
    unskewed_rows = sum(size for size in slot_sizes.values() if size <= skew_threshold)
    return slot.isin(skewed_slots), max(
        math.ceil(unskewed_rows / _ROWS_PER_TASK),
        get_shuffle_partitions(log.sparkSession),
    )


def _collect_ticks(per_second_counts: DataFrame) -> DataFrame:
    second = F.col("second")
    count = F.col("request_count")
    return per_second_counts.groupBy("ip", "day").agg(
        F.min(second).alias("start"),
        F.sum(count).alias("request_count"),
        F.sort_array(F.collect_list(F.struct(second, count))).alias("ticks"),
    )


def _with_outcomes(daily_ticks: DataFrame, bucket: TokenBucket) -> DataFrame:
    """Add ``outcomes``: the day's final state for each initial credit deficit (0, 1, 2, ...).

    A deficit is only possible if the day's first request is shortly after midnight. The leading
    ticks are folded for every initial state, and the rest once per remaining distinct state.
    Days with fewer ticks than initial states get null, because their raw ticks are more compact.
    """
    start = F.col("start")
    capacity = F.lit(bucket.capacity).cast("bigint")
    min_credits = F.least(start - F.col("day") + 1, capacity)
    initial_credits = F.when(
        capacity - min_credits < F.size("ticks"), F.sequence(capacity, min_credits)
    )
    head_ticks = F.slice("ticks", 1, _CONVERGENCE_TICKS)
    tail_ticks = F.slice("ticks", _CONVERGENCE_TICKS + 1, DAY)
    head_states = F.col("heads")
    credit_levels = F.col("levels")
    tail_states = F.col("tails")

    def fold_head(credits: Column) -> Column:
        return _fold_ticks(head_ticks, _state(credits, start), bucket)

    def fold_tail(credits: Column) -> Column:
        return _fold_ticks(
            tail_ticks, _state(credits, head_states[0]["second"]), bucket
        )

    def merge_with_tail(state: Column) -> Column:
        return _merge_states(
            state,
            tail_states[
                (F.array_position(credit_levels, state["credits"]) - 1).cast("int")
            ],
        )

    return (
        daily_ticks.withColumn("heads", F.transform(initial_credits, fold_head))
        .withColumn("levels", F.array_distinct(head_states["credits"]))
        .withColumn("tails", evaluate_once(F.transform(credit_levels, fold_tail)))
        .withColumn("outcomes", F.transform(head_states, merge_with_tail))
    )


def _fold_ticks(ticks: Column, initial_state: Column, bucket: TokenBucket) -> Column:
    def apply_tick(state: Column, tick: Column) -> Column:
        second = tick["second"]
        request_count = tick["request_count"]
        cost = bucket.cost
        credits = _refill_credits(state, second, bucket)
        return _state(
            F.greatest(credits - request_count * cost, credits % cost),
            second,
            state["excess"]
            + F.greatest(request_count - F.floor(credits / cost), F.lit(0)),
            F.coalesce(
                state["first_excess"], F.when(credits < request_count * cost, second)
            ),
        )

    return F.aggregate(ticks, initial_state, apply_tick)


def _state(
    credits: Column | int,
    second: Column | None = None,
    excess: Column | int = 0,
    first_excess: Column | None = None,
) -> Column:
    """Build the state struct: credits at ``second``, throttled count and first throttle time."""
    fields = {
        "credits": credits,
        "second": second,
        "excess": excess,
        "first_excess": first_excess,
    }
    return F.struct(
        *(F.lit(value).cast("bigint").alias(name) for name, value in fields.items())
    )


def _refill_credits(state: Column, second: Column, bucket: TokenBucket) -> Column:
    """Return the credit balance after refilling up to ``second``. The bucket starts full."""
    return F.least(state["credits"] + second - state["second"], F.lit(bucket.capacity))


def _merge_states(earlier: Column, later: Column) -> Column:
    """Merge the states of two adjacent intervals, with ``later`` starting as ``earlier`` ends."""
    return _state(
        later["credits"],
        later["second"],
        earlier["excess"] + later["excess"],
        F.coalesce(earlier["first_excess"], later["first_excess"]),
    )
