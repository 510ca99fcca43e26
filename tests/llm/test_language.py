"""Test code lengths against reference PPM, and language identification on held-out documents."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import language
from footfall.llm.language import train_language_model, with_language
from footfall.llm.queries import language_id
from tests.llm.corpus import (
    make_documents_df,
    make_vocabulary,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows, read_table_rows

ALPHABETS = {"aa": "abcdefg", "bb": "defghiß", "cc": "абвгd"}


def reference_code_length(training: list[str], text: str, order: int) -> float:
    def get_context_byte_pairs(string):
        data = b" " * order + string.encode()
        return [(data[i - order : i], data[i]) for i in range(order, len(data))]

    counts = defaultdict(Counter)
    for context, byte in (
        pair for string in training for pair in get_context_byte_pairs(string)
    ):
        for backoff in range(order + 1):
            counts[context[backoff:]][byte] += 1
    bits = 0.0
    for context, byte in get_context_byte_pairs(text):
        excluded = set()
        for backoff in range(order + 1):
            if seen := counts.get(context[backoff:]):
                total = sum(
                    n for symbol, n in seen.items() if symbol not in excluded
                ) + len(seen)
                bits -= math.log2(seen.get(byte, len(seen)) / total)
                if byte in seen:
                    break
                excluded |= seen.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    langs = list(ALPHABETS) * 15
    return [
        (n, " ".join(make_vocabulary(rng, 20, ALPHABETS[lang])), lang)
        for n, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    ignored = [(90, None, "aa"), (91, "", "empty"), (None, "zzz", None)]
    return train_language_model(make_documents_df(spark, training + ignored))


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(spark, training, monkeypatch, order):
    trained = train_language_model(make_documents_df(spark, training), order)
    texts = ["", "a", training[0][1], "", "fed ßig гав xyz 😀", training[1][1][::-1]]
    expected = [
        [
            reference_code_length(
                [row[1] for row in training if row[2] == lang], text, order
            )
            for lang in ALPHABETS
        ]
        for text in texts
    ]
    assert trained.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))
    monkeypatch.setattr(language, "_STRETCH_BYTES", 11)
    assert trained.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("context", [b"   ", b"def", b"xde", b"xyz"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = int.from_bytes(context) * 256 + np.arange(256)
    assert np.exp2(-model.trees["aa"].bits(ngrams)).sum() == pytest.approx(1)


def test_handles_edge_case_texts(spark, model):
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 + 3 😀", "und"),
        ("cab", "aa"),
        ("cab", "aa"),
        ("гав", "cc"),
    ]
    cases.append(("abc " * 1000 + "high " * 600_000, "bb"))
    documents = make_documents_df(spark, [(None, *case) for case in cases])
    actual = with_language(
        with_conflicting_columns(documents, "score", "lang_pred"), model
    )
    for expected, predicted, score in collect_rows(
        actual.select("lang", "lang_pred", "score")
    ):
        assert predicted == expected and (
            score == 0 if predicted == "und" else 0.5 < score <= 1
        )


def test_breaks_ties_alphabetically(spark):
    documents = make_documents_df(spark, [(1, "same", "yy"), (2, "same", "xx")])
    actual = with_language(documents, train_language_model(documents))
    assert_rows_equal(actual.select("lang_pred", "score"), [("xx", 0.5)] * 2)


def test_handles_empty_training_set(spark):
    empty_model = train_language_model(make_documents_df(spark, []))
    assert_rows_equal(
        with_language(make_documents_df(spark, [(1, "a")]), empty_model).select(
            "lang_pred"
        ),
        [("und",)],
    )
    assert_rows_equal(with_language(make_documents_df(spark, []), empty_model), [])


def test_enforces_model_size_limit(spark, training):
    documents = make_documents_df(spark, training)
    pruned = train_language_model(
        documents, grams_per_language=128, max_model_grams=384
    )
    assert list(pruned.trees) == list(ALPHABETS)
    with pytest.raises(ValueError, match="lower grams_per_language"):
        train_language_model(documents, max_model_grams=384)


def test_pruned_tree_preserves_full_counts(spark, either_plan):
    rng = random.Random(2)
    common = " ".join(make_vocabulary(rng, 3000, "abcdefg"))
    documents = make_documents_df(
        spark, [(1, f"{common} z", "aa"), (2, f"{common} y", "bb")]
    )
    pruned = train_language_model(documents, grams_per_language=100)
    assert pruned.predict(pa.array(["z", "y"])).field("lang_pred").to_pylist() == [
        "aa",
        "bb",
    ]
    for context in (b"   ", b"abc", b"g z", b"xyz"):
        ngrams = int.from_bytes(context) * 256 + np.arange(256)
        assert np.exp2(-pruned.trees["aa"].bits(ngrams)).sum() == pytest.approx(1)

    unigram_model = train_language_model(documents, grams_per_language=1)
    expected = reference_code_length([f"{common} z"], "a fez", 0)
    assert unigram_model.code_lengths(pa.array(["a fez"]))[0, 0] == pytest.approx(
        expected
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    predictions = collect_rows(
        language_id(spark, sample_dir).filter("held_out").select("doc_id", "lang_pred")
    )
    assert (
        sum(labels[doc_id] == lang for doc_id, lang in predictions)
        > 0.97 * len(predictions)
        > 200
    )
