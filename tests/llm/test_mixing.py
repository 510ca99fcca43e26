"""Test that each source meets its target word count and that the output matches the mixture plan."""

import random
from collections import Counter

import pytest

from footfall.llm.mixing import apply_mixture_plan, weights_by_name, plan_mixture
from footfall.llm.queries import source_mixture, standard_mixture
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows, read_table_rows


def word_count(text) -> int:
    return len((text or "").encode().split())


def reference_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[index % 3] for index, name in enumerate(names)}
    capped = {}
    while True:
        budget, uncapped = (
            1.5 * sum(sizes.values()) - sum(capped.values()),
            weights.keys() - capped,
        )
        shares = {
            name: budget * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        if not (
            over_cap := {
                n: 2.0 * sizes[n] for n in uncapped if shares[n] > 2 * sizes[n]
            }
        ):
            return capped | shares
        capped |= over_cap


def assert_meets_targets(plan, texts_and_sources):
    sizes, sampled = Counter(), Counter()
    for text, source in texts_and_sources:
        sizes[source] += word_count(text)
    targets = reference_targets(sizes)
    rows = collect_rows(plan.select("source", "size", "source_size", "target", "taken"))
    assert sorted(row[1] for row in rows) == sorted(
        word_count(text) for text, _ in texts_and_sources
    )
    for source, size, source_size, target, words in rows:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        epochs = round(target) // max(source_size, 1)
        assert epochs * size <= words <= min(epochs + 1, 2) * size
        sampled[source] += words
    assert all(abs(sampled[source] - targets[source]) <= 0.5001 for source in sizes)
    truncated_counts = Counter(
        source for source, size, *_, words in rows if size and words % size
    )
    assert set(truncated_counts.values()) <= {1}


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(1)
    sources = rng.choices(
        [None, "", "Z", "a", "hot", "￿", "😀"], [3, 1, 5, 1, 30, 9, 2], k=2500
    )
    rows = [
        (n, "wörd\t " * rng.randint(0, 40), "en", source)
        for n, source in enumerate(sources)
    ]
    rows += [(None, text, None, "a") for text in EDGE_CASE_TEXTS] + rows[:5]
    return [*rows, (9000, "w\n" * 20_000, "en", "hot"), (9001, None, "en", "empty")]


def test_meets_targets_on_sample_data(spark, sample_dir):
    rows = [
        (row["text"], row["source"]) for row in read_table_rows(sample_dir, "documents")
    ]
    assert_meets_targets(source_mixture(spark, sample_dir), rows)


def test_handles_skew_capped_sources_and_edge_case_rows(
    spark, either_plan, skewed_rows
):
    documents = with_conflicting_columns(
        make_documents_df(spark, skewed_rows), "taken", "document"
    )
    plan = standard_mixture(documents)
    assert_meets_targets(
        plan.select("*", "document.source"), [row[1::2] for row in skewed_rows]
    )
    assert_rows_equal(standard_mixture(documents.repartition(3)), collect_rows(plan))


def test_mixed_documents_match_planned_word_counts(spark, skewed_rows):
    documents = with_conflicting_columns(make_documents_df(spark, skewed_rows))
    plan = standard_mixture(documents)
    expected = Counter()
    actual = Counter()
    for doc_id, planned_words in collect_rows(plan.select("document.doc_id", "taken")):
        expected[doc_id] += planned_words
    mixed = apply_mixture_plan(plan)
    originals = {row[0]: row[1] for row in skewed_rows}
    for doc_id, text in collect_rows(mixed.select("doc_id", "text")):
        assert doc_id is None or originals[doc_id].startswith(text)
        actual[doc_id] += word_count(text)
    assert actual == expected and mixed.dtypes == documents.dtypes


def test_named_weights_upsample_over_multiple_epochs(spark):
    rows = [
        (1, "a b c", None, "small"),
        (2, "x " * 27, None, None),
        (3, "y " * 10, None, "unlisted"),
    ]
    plan = plan_mixture(
        make_documents_df(spark, rows), weights_by_name({"small": 1, None: 1}), 0.5, 9
    )
    expected = [(1, "a b c")] * 3 + [(1, "a"), (2, "x " * 9 + "x")]
    assert_rows_equal(apply_mixture_plan(plan).select("doc_id", "text"), expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_corpus_without_words(spark, rows):
    plan = standard_mixture(make_documents_df(spark, rows))
    assert_rows_equal(plan.drop("document"), [(0, 0, 0.0, 0)] * len(rows))
    assert_rows_equal(apply_mixture_plan(plan), [])
