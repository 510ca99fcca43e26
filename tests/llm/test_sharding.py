"""Tests that shards are balanced, contain each row once and are clustered on every dimension."""

import bisect
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm.hilbert import hilbert_index
from footfall.llm.queries import hilbert_shards
from footfall.llm.sharding import assign_shards, write_shards
from footfall.sources.tables import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows, read_table_rows


def assert_balanced_and_contiguous(sharded_df, num_shards: int):
    slots = defaultdict(list)
    for shard, slot in sorted(collect_rows(sharded_df.select("shard", "slot"))):
        assert 0 <= shard < num_shards and slot == len(slots[shard])
        slots[shard].append(slot)
    counts = [len(slots[shard]) for shard in range(num_shards)]
    assert max(counts) - min(counts) <= 1


def test_shards_sample_data(spark, sample_dir, tmp_path):
    stored_df = hilbert_shards(spark, sample_dir, str(tmp_path / "shards"))
    texts = [
        (row["doc_id"], row["text"].encode())
        for row in read_table_rows(sample_dir, "documents")
    ]
    expected = [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts]
    assert_rows_equal(stored_df.select("doc_id", "size", "text_crc32"), expected)
    assert_balanced_and_contiguous(stored_df, 40)
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 40


def test_selective_filter_on_any_dimension_prunes_most_shards(spark):
    rng = random.Random(1)
    rows = [
        (n, rng.lognormvariate(0, 3), f"{rng.random():.6f}", rng.randint(0, 999))
        for n in range(6400)
    ]
    df = create_local_table(spark, rows, "n int, x double, y string, z int")
    sharded_df = assign_shards(df, ["x", "y", "z"], 64, ["n"], sample_rows=2000)
    for col_index, col_name in enumerate("xyz", 1):
        bounds = collect_rows(
            sharded_df.groupBy("shard").agg(F.min(col_name), F.max(col_name))
        )
        shards_scanned = [
            sum(low <= row[col_index] <= high for _, low, high in bounds)
            for row in rows[:50]
        ]
        assert sum(shards_scanned) / 50 < 64 * 0.45
    rerun_df = assign_shards(
        df.repartition(3), ["x", "y", "z"], 64, ["n"], sample_rows=2000
    )
    assert_rows_equal(rerun_df, collect_rows(sharded_df))


def test_grid_boundaries_are_exact_quantiles_of_all_rows(spark):
    rng, count = random.Random(3), 2000
    rows = [
        (n, rng.lognormvariate(0, 3), rng.choice([None, 7, rng.randint(0, 10**6)]))
        for n in range(count)
    ]
    cells = []
    for col_index in (1, 2):
        values = [-1 if row[col_index] is None else row[col_index] for row in rows]
        sorted_values = sorted(values)
        boundaries = [sorted_values[bucket * count // 256] for bucket in range(1, 256)]
        cells.append([bisect.bisect_left(boundaries, value) for value in values])
    hilbert_order = np.argsort(
        hilbert_index(np.array(cells).T, 8), kind="stable"
    ).tolist()
    df = create_local_table(spark, rows, "n int, x double, count int")
    sharded_df = assign_shards(df, ["x", "count"], 20, ["n"], sample_rows=100)
    expected = [(n, *divmod(rank, count // 20)) for rank, n in enumerate(hilbert_order)]
    assert_rows_equal(sharded_df.select("n", "shard", "slot"), expected)


def test_shard_weights_are_balanced_despite_skew(spark):
    rng = random.Random(2)
    rows = [
        (n, rng.choice(["hot", "hot", None, f"s{n}"]), rng.randint(1, 100))
        for n in range(3000)
    ]
    df = create_local_table(spark, rows, "n int, source string, bytes int")
    totals = Counter()
    for *_, size, shard, _ in collect_rows(
        assign_shards(df, ["source"], 7, ["n"], F.col("bytes"))
    ):
        totals[shard] += size
    assert all(abs(totals[shard] - totals.total() / 7) < 100 for shard in range(7))


@pytest.mark.parametrize("count", [0, 2, 45])
def test_edge_case_rows_round_trip(spark, tmp_path, count):
    rows = ([(None, None), *enumerate([*EDGE_CASE_TEXTS, "long " * 200_000])] * 5)[
        :count
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows), "tie", "before"
    )
    sharded_df = assign_shards(
        documents_df.withColumn("shard", F.lit("old")),
        ["lang", "n_chars"],
        4,
        ["doc_id"],
    )
    stored_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert_rows_equal(
        stored_df.select(documents_df.columns), collect_rows(documents_df)
    )
    assert_balanced_and_contiguous(stored_df, 4)
