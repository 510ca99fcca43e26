"""Test tokenization, Hilbert indexes, prefix sums, star contraction and tiles against brute force."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.llm.hilbert import hilbert_index
from footfall.llm.ordering import with_prefix_sums
from footfall.llm.stars import find_connected_components
from footfall.llm.tiles import (
    deduplicate_groups,
    link_within_groups,
    map_tiles,
    get_tile_slices,
    build_candidate_tiles,
)
from footfall.llm.words import TokenizedTexts
from footfall.session import settings as session_settings
from footfall.sources.tables import create_local_table
from tests.llm.corpus import reference_components
from tests.support import collect_rows


@settings(database=None, deadline=None)
@given(st.lists(st.none() | st.text("ab é\t\n\x0b\x0c\r\x1c\x85\u00a0"), min_size=1))
def test_tokenizes_on_ascii_whitespace(texts):
    words = TokenizedTexts(pa.array(["skipped", *texts], pa.string())[1:])
    vocab, codes = words.encode()
    actual = [
        vocab.take(codes[a:b]).to_pylist() for a, b in itertools.pairwise(words.offsets)
    ]
    assert actual == [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 5), (2, 1), (2, 5), (3, 3), (6, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1)) == {1}


def test_prefix_sums_split_hot_key_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, "hot", "hot", "é", "z"]), n, rng.randint(-5, 99))
        for n in range(4000)
    ]
    df = create_local_table(spark, rows, "key string, number int, value long")
    summed = with_prefix_sums(
        df, ["key", "number"], {"before": F.col("value")}, len(rows)
    )
    actual = collect_rows(summed.withColumn("task", F.spark_partition_id()))
    rows.sort(key=lambda row: (row[0] or "", row[1]))
    totals = itertools.accumulate((value for *_, value in rows), initial=0)
    assert [row[:4] for row in actual] == [
        (*row, total) for row, total in zip(rows, totals)
    ]
    assert max(Counter(row[4] for row in actual).values()) < len(rows) / 5


def test_connected_components_of_chain_star_and_random_graphs(spark, either_plan):
    rng = random.Random(2)
    edges = list(itertools.pairwise(rng.sample(range(-60, 0), 60)))
    edges += [(900, leaf) for leaf in range(500, 900)]
    edges += [tuple(rng.sample(range(300), 2)) for _ in range(150)] * 2
    actual = find_connected_components(
        create_local_table(spark, [*edges, (999, 999)], "one long, other long")
    )
    assert dict(collect_rows(actual.rows)) == reference_components(
        set(itertools.chain(*edges)), edges
    )


def test_tiles_cover_each_candidate_pair_exactly_once(spark):
    rows = [(n % 3, n, 1, n % 3 == 2 or n % 5 == 0) for n in range(150)]
    members = create_local_table(
        spark, rows, "group long, id long, weight int, settled boolean"
    )

    def list_pairs(batch):
        ids = batch["id"].to_pylist()
        for left, right in get_tile_slices(batch):
            all_pairs = itertools.product(ids[left], ids[right])
            pairs = [
                sorted(pair) for pair in all_pairs if left != right or pair[0] < pair[1]
            ]
            yield pa.record_batch({"pair": pa.array(pairs, pa.list_(pa.int64()))})

    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = collect_rows(
            map_tiles(build_candidate_tiles(members, 8), list_pairs, "pair array<long>")
        )
    pairs = itertools.combinations(rows, 2)
    expected = [
        ((a[1], b[1]),) for a, b in pairs if a[0] == b[0] and not (a[3] and b[3])
    ]
    assert sorted(actual) == expected


def make_proximity_matcher(comparisons):
    def matcher(batch):
        values = batch["value"].to_numpy()

        def is_similar(left, right):
            comparisons.add(len(left))
            return abs(values[left] - values[right]) <= 1

        return is_similar

    return matcher


def compute_linked_components(spark, rows, block_rows):
    comparisons = spark.sparkContext.accumulator(0)
    members = create_local_table(spark, rows, "group long, id long, value double")
    members = members.withColumn("weight", F.lit(1))
    edges = collect_rows(
        link_within_groups(members, make_proximity_matcher(comparisons), block_rows)
    )
    return reference_components([row[1] for row in rows], edges), comparisons.value


def test_preserves_connectivity_across_blocks(spark):
    rng = random.Random(3)
    rows = [(min(n % 9, 4), n, rng.uniform(0, 90)) for n in range(400)]
    pairs = itertools.combinations(rows, 2)
    edges = [(a[1], b[1]) for a, b in pairs if a[0] == b[0] and abs(a[2] - b[2]) <= 1]
    assert compute_linked_components(spark, rows, 16)[0] == reference_components(
        range(400), edges
    )


def test_comparison_count_is_linear_for_near_duplicate_cluster(spark):
    rows = [(0, n, 50.0 * (n + 1) if n < 3 else n / 10_000) for n in range(10_000)]
    components, comparisons = compute_linked_components(spark, rows, 100)
    assert set(components.values()) == {0, 1, 2, 3}
    assert comparisons < 10 * len(rows)


def test_deduplicates_only_groups_with_identical_members(spark, either_plan):
    groups = {
        10: [1, 2],
        11: [2, 1],
        12: [1, 2, 3],
        13: [1, 3],
        14: [1, 4, 4],
        15: [1, 5, 5],
    }
    entries = [
        (member, group) for group, members in groups.items() for member in members
    ]
    actual = collect_rows(
        deduplicate_groups(create_local_table(spark, entries, "id long, group long"))
    )
    assert sorted(actual) == sorted(entry for entry in entries if entry[1] != 11)
