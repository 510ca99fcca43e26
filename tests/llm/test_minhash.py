"""Test MinHash near-duplicate components against an all-pairs comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates
from footfall.llm.queries import minhash_dedup
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_components,
    make_documents_df,
    make_vocabulary,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, read_table_rows


def brute_force_dedup(rows, shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            b" ".join(words[start : start + shingle_size]) for start in starts
        }
    ids_by_size = sorted(
        filter(shingles.get, shingles), key=lambda doc_id: len(shingles[doc_id])
    )
    edges = [
        (a, b)
        for a, b in itertools.combinations(ids_by_size, 2)
        if 5 * len(shingles[a]) >= 4 * len(shingles[b])
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    component = reference_components(shingles, edges)
    return [(n, len(shingles[n]), component[n], component[n] == n) for n, _ in rows]


def mutate_words(rng, words, rate, vocab) -> list[str]:
    return [rng.choice(vocab) if rng.random() < rate else word for word in words]


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    assert_rows_equal(minhash_dedup(spark, sample_dir), brute_force_dedup(rows, 2))


def test_clusters_and_chains_near_threshold_match_brute_force(spark, either_plan):
    rng = random.Random(1)
    vocab = make_vocabulary(rng)
    tight_base, loose_base, chain_words = (rng.choices(vocab, k=120) for _ in range(3))
    texts = [tight_base] * 150 + [
        mutate_words(rng, tight_base, 0.02, vocab) for _ in range(150)
    ]
    texts += [mutate_words(rng, loose_base, 0.06, vocab) for _ in range(200)]
    texts += [
        chain_words := mutate_words(rng, chain_words, 0.04, vocab) for _ in range(60)
    ]
    rows = list(zip(rng.sample(range(-100, 5000), len(texts)), map(" ".join, texts)))
    actual = find_near_duplicates(
        make_documents_df(spark, rows), MinHash(shingle_words=2), block_rows=24
    )
    assert_rows_equal(actual, brute_force_dedup(rows, 2))


def test_handles_exact_threshold_and_edge_case_rows(spark):
    words = [f"w{number}" for number in range(200_000)]
    texts = [" ".join(words[:length]) for length in (104, 84, 67, 200_000, 199_000)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB ",
        "b a",
        "É",
        "é",
        "a a a a a a a",
        "a a a a a",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (1, texts[1])]
    documents = with_conflicting_columns(
        make_documents_df(spark, [*rows, (None, "a b")]), "digest"
    )
    expected = brute_force_dedup(rows, 5)
    assert [row[1:3] for row in expected[:3]] == [(100, 0), (80, 0), (63, 2)]
    assert_rows_equal(
        find_near_duplicates(documents, MinHash()), [*expected, (None, 1, None, True)]
    )


def test_signature_agreement_approximates_jaccard_similarity():
    minhash = MinHash(shingle_words=1, bands=400)
    words = [f"w{number}" for number in range(500)]
    texts = pa.array([" ".join(words[:400]), " ".join(words[100:])])
    signature_a, signature_b = minhash.minima(*minhash.shingle_sets(texts))
    assert np.mean(signature_a == signature_b) == pytest.approx(0.6, abs=0.04)


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (5, "A B"),
        (5, "A B"),
        (3, "c"),
        (4, None),
        (6, None),
        (None, "c"),
    ]
    documents = with_conflicting_columns(make_documents_df(spark, rows))
    deduped = drop_near_duplicates(documents, MinHash())
    assert deduped.columns == documents.columns
    assert_rows_equal(
        deduped.select("doc_id", "kept"), [(n, "extra") for n in (2, 3, 4, 6, None)]
    )


def test_handles_empty_input(spark):
    assert_rows_equal(drop_near_duplicates(make_documents_df(spark, []), MinHash()), [])
