"""Test table operators against brute-force results, on skewed inputs and with both plan variants."""

import functools
import itertools
import operator
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from footfall.operators.components import connected_components
from footfall.operators.distinct import count_requests, deduplicate_with_counts
from footfall.operators.folds import compute_subtraction_folds
from footfall.operators.intervals import UNBOUNDED_END, join_intervals
from footfall.operators.lookup import Lookup
from footfall.operators.pagerank import page_rank
from footfall.operators.ranking import rank_all
from footfall.operators.sketches import CountMinSketch, find_heavy_hitters
from footfall.operators.spans import merge_spans
from footfall.session import settings
from footfall.sources.tables import create_local_table
from tests import brute_force
from tests.support import assert_rows_equal, collect_rows

EDGE_SCHEMA = "source string, target string"


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join(spark, either_plan, how):
    facts = list(
        enumerate(["hot"] * 300 + [None] * 200 + [f"k{n}" for n in range(3000)])
    )
    values = {"hot": 1, None: 2, "k7": 3, "absent": 4}
    lookup = Lookup.of(
        create_local_table(spark, values.items(), "key string, value int")
    )
    joined = lookup.join(
        create_local_table(spark, facts, "id int, key string"), ["key"], how
    )
    expected = {
        "inner": [(n, key, values[key]) for n, key in facts if key in values],
        "left": [(n, key, values.get(key)) for n, key in facts],
        "left_semi": [(n, key) for n, key in facts if key in values],
        "left_anti": [(n, key) for n, key in facts if key not in values],
    }
    assert_rows_equal(joined, expected[how])


def test_lookup_join_spreads_hot_key_across_partitions(spark, nothing_fits):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key")
    facts = spark.range(0, 24_000, numPartitions=8).select(key)
    joined = Lookup.of(facts.distinct()).join(facts, ["key"])
    counts_by_partition = joined.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("key") == -1)
    )
    hot_key_counts = [count for _, count in collect_rows(counts_by_partition)]
    assert sum(hot_key_counts) == 8000
    assert max(hot_key_counts) <= 4000


def test_duplicates_are_counted_once_across_full_id_range(spark):
    rng = random.Random(10)
    ids = [
        *range(-130, 130),
        -(2**63),
        2**63 - 1,
        *(rng.getrandbits(62) for _ in range(50)),
    ]
    requests = [(n, rng.choice(["a", "b", None]), rng.choice([None, n])) for n in ids]
    rows = requests + rng.choices(requests, k=200) + requests[:1] * 300
    log = create_local_table(spark, rows, "request_id bigint, key string, value bigint")
    assert_rows_equal(
        deduplicate_with_counts(log),
        [(*row, copies) for row, copies in Counter(rows).items()],
    )
    expected = []
    for key, values in brute_force.group_by_key(row[1:] for row in requests).items():
        non_null_values = [value for value in values if value is not None]
        expected.append((key, len(values), min(non_null_values), max(non_null_values)))
    assert_rows_equal(count_requests(log, ["key"], F.col("value")), expected)


@pytest.mark.parametrize("gathered", [False, True])
def test_request_counts_do_not_depend_on_gathered_flag(spark, gathered):
    rows = [
        (-(2**63), "a", 5),
        (2**63 - 1, "a", None),
        (None, "a", 9),
        (None, "b", None),
    ]
    rows += [(0, None, 2), (1, None, 1), (64, None, 3)]
    log = create_local_table(
        spark, rows + rows[::2], "request_id bigint, key string, value bigint"
    )
    counts = count_requests(log.repartition("key"), ["key"], F.col("value"), gathered)
    assert_rows_equal(
        counts, [("a", 2, 5, 9), ("b", None, None, None), (None, 3, 1, 3)]
    )
    assert_rows_equal(count_requests(log.limit(0), ["key"], gathered=gathered), [])


def test_interval_join_matches_boundary_points_for_varied_lengths(spark, either_plan):
    rng = random.Random(11)
    lengths = [(1 << rng.randrange(24)) + rng.choice([-1, 0, 1]) for _ in range(400)]
    boundaries = [*itertools.accumulate(lengths, initial=-(10**8)), UNBOUNDED_END]
    intervals = [
        (rng.choice("aab"), *bounds) for bounds in itertools.pairwise(boundaries)
    ]
    points = {
        (key, boundary + offset)
        for key in "abc"
        for boundary in boundaries[:-1]
        for offset in (-1, 0, 1)
    }
    joined = join_intervals(
        create_local_table(spark, points, "key string, at bigint"),
        "at",
        create_local_table(spark, intervals, "key string, start bigint, end bigint"),
        ["key"],
    )
    assert_rows_equal(
        joined.groupBy("key", "at").agg(F.collect_list("start")),
        [
            (
                key,
                point,
                [
                    start
                    for k, start, end in intervals
                    if k == key and start <= point < end
                ],
            )
            for key, point in points
        ],
    )


def test_rank_all(spark, either_plan):
    rng = random.Random(3)
    counts = [
        (name, rng.choice([1, 1, 1, rng.randrange(50)]))
        for name in map(str, range(2000))
    ]
    counts += [(None, 1), ("é", 1), ("", 1)]
    sorted_rows = sorted(counts, key=lambda row: (-row[1], row[0] is not None, row[0]))
    running_totals = list(itertools.accumulate(count for _, count in sorted_rows))
    ranking = rank_all(
        create_local_table(spark, counts, "name string, count bigint"), "count", "name"
    )
    assert collect_rows(ranking) == [
        (*row, rank, running_total, running_total / running_totals[-1])
        for rank, (row, running_total) in enumerate(
            zip(sorted_rows, running_totals), start=1
        )
    ]


def test_merge_spans_handles_nested_spans(spark):
    spans = [
        ("a", 0, 100),
        ("a", 0, 1),
        ("a", 5, 6),
        ("a", 110, 110),
        ("a", 121, 130),
        ("b", 5, 6),
    ]
    df = create_local_table(spark, spans, "key string, start bigint, end bigint")
    merged = merge_spans(df, ["key"], 10, F.count("*"))
    assert_rows_equal(merged, [("a", 0, 110, 4), ("a", 121, 130, 1), ("b", 5, 6, 1)])


def test_subtraction_folds_across_full_position_range(spark):
    rng = random.Random(4)
    positions = {
        rng.getrandbits(bits) - (1 << bits - 1) for bits in [9, 23, 44, 64] * 700
    }
    rows = [
        (rng.choice(["a", "a", "b", None]), pos, rng.randrange(-9, 2**40))
        for pos in positions
    ]
    rows += [("one", 0, 5)] + [("huge", pos, 2**62) for pos in (-(2**63), 0, 2**63 - 1)]
    sorted_rows = sorted(rows, key=operator.itemgetter(1))
    expected = [
        (
            key,
            len(values),
            functools.reduce(operator.sub, values),
            functools.reduce(lambda acc, value: value - acc, reversed(values)),
        )
        for key, values in brute_force.group_by_key(
            (k, v) for k, _, v in sorted_rows
        ).items()
    ]
    df = create_local_table(spark, rows, "key string, at bigint, value bigint")
    assert_rows_equal(compute_subtraction_folds(df, "key", "at", "value"), expected)


@pytest.mark.parametrize("chunk_rows", [16, 100_000])
def test_connected_components_with_chain_star_and_random_edges(
    spark, either_plan, chunk_rows
):
    rng = random.Random(5)
    edges = [(f"c{n}", f"c{n + 1}") for n in range(600)] + [
        ("hub", f"s{n}") for n in range(400)
    ]
    edges += [(f"r{rng.randrange(300)}", f"r{rng.randrange(300)}") for _ in range(140)]
    edges += [("loop", "loop"), ("", "é"), ("", "é")]
    rng.shuffle(edges)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        labels = collect_rows(
            connected_components(
                create_local_table(spark, edges, EDGE_SCHEMA), chunk_rows
            )
        )
    groups = brute_force.group_by_key(
        (component, vertex) for vertex, component in labels
    )
    assert set(map(frozenset, groups.values())) == brute_force.find_components(edges)
    assert len(labels) == len(dict(labels))


def test_page_rank_with_dangling_nodes_duplicate_edges_and_self_loops(
    spark, either_plan
):
    rng = random.Random(6)
    edges = [(f"n{rng.randrange(20)}", f"n{rng.randrange(40)}") for _ in range(90)]
    edges += [("n0", f"n{n}") for n in range(50)] + [("loop", "loop"), ("", "n1")]
    scores = page_rank(create_local_table(spark, edges, EDGE_SCHEMA))
    assert_rows_equal(scores, brute_force.page_rank(edges).items())


@pytest.mark.parametrize("frequent_first", [True, False])
def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, frequent_first):
    frequent = [
        f"f{count}" for count in (20_000, 900, 190, 90, 60) for _ in range(count)
    ]
    rare = [f"r{n}" for n in range(190_000 - len(frequent))]
    values = frequent + rare if frequent_first else rare + frequent
    df = create_local_table(spark, zip(values), "value string")
    heavy_hitters = collect_rows(find_heavy_hitters(df, F.col("value"), 0.001))
    assert {value for value, _, _ in heavy_hitters} == {"f20000", "f900", "f190"}
    for value, estimate, total in heavy_hitters:
        assert total == len(values)
        assert abs(estimate - int(value[1:])) <= total * 0.00025


def test_count_min_sketch_with_collisions_never_undercounts(spark):
    counts = Counter({f"w{rank}": 5000 // rank for rank in range(1, 2000)})
    df = create_local_table(spark, counts.items(), "word string, count bigint")
    sketch = CountMinSketch(depth=5, width=256)
    estimates = collect_rows(
        sketch.estimate(sketch.build(df, "word", "count"), df, "word")
    )
    errors = [estimate - counts[word] for word, estimate, _ in estimates]
    assert len(errors) == len(counts) and min(errors) >= 0
    assert (
        sum(error > counts.total() * 3 / 256 for error in errors) <= len(errors) / 100
    )
