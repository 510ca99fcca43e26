"""Tests that the kernel matches its definition and the model detects unseen insult spellings."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm.queries import TOXICITY_THRESHOLD, toxicity_scores
from footfall.llm.string_kernel import ORDERS, KernelMachine, SubsequenceKernel
from footfall.llm.toxicity import train_toxicity_model, with_toxicity
from footfall.sources.tables import create_local_table, table_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_vocabulary,
    with_conflicting_columns,
)
from tests.support import collect_rows, read_table_rows

LABELS_SCHEMA = "doc_id long, toxic int"
# The insults and the surrounding sentences are synthetic test data.
INSULTS = ["idiot", "stupid", "worthless", "dummkopf"]
WORDS = make_vocabulary(random.Random(1), 1500, "aeioudfghklmnprstw")


def make_sentence(rng: random.Random, *inserted_words: str) -> str:
    words = rng.choices(WORDS, k=rng.randint(4, 14))
    words[2:2] = inserted_words
    return " ".join(words).capitalize() + "."


def reference_kernel(left: str, right: str, decay: float) -> float:
    def extract_features(word):
        padded, weights = f" {word} ", Counter()
        for order in ORDERS:
            for indices in itertools.combinations(range(len(padded)), order):
                num_skipped = indices[-1] - indices[0] + 1 - order
                weights["".join(padded[i] for i in indices)] += decay**num_skipped
        norm = sum(value**2 for value in weights.values()) ** 0.5
        return {key: value / norm for key, value in weights.items()}

    right_features = extract_features(right)
    return sum(
        value * right_features.get(key, 0)
        for key, value in extract_features(left).items()
    )


def test_kernel_and_margins_match_reference():
    words = ["a", "idiot", "idxiot", "banana", "aaaaaa", "größe", *WORDS[:30]]
    kernel = SubsequenceKernel(words, 0.7)
    gram = np.array([[reference_kernel(a, b, 0.7) for b in words[:12]] for a in words])
    assert kernel.matrix(words, words[:12]) == pytest.approx(gram, abs=1e-5)
    labels = np.array([1 if "iot" in word else -1 for word in words])
    classifier = KernelMachine.fit(
        kernel, words[:12], words, labels, np.full(len(words), 10.0)
    )
    margins = classifier.margins(words)
    assert margins == pytest.approx(
        gram @ classifier.coefficients + classifier.bias, abs=1e-4
    )
    assert (margins * labels > 0.5).all()


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    texts = [
        make_sentence(rng, *([rng.choice(INSULTS)] if n % 5 == 0 else []))
        for n in range(1500)
    ]
    mislabelled_ids = set(rng.sample(range(1500), 8))
    labels = [(n, int((n % 5 == 0) != (n in mislabelled_ids))) for n in range(1500)]
    labels += [(0, 1), (None, 1), (7, None), (10**9, 1), (2000, 1), (2001, 0)]
    documents_df = make_documents_df(
        spark, [*enumerate(texts), (0, texts[0]), (2000, None), (2001, "")]
    )
    return train_toxicity_model(
        with_conflicting_columns(documents_df, "toxic"),
        create_local_table(spark, labels, LABELS_SCHEMA),
    )


def score_texts(spark, model, texts) -> list[float]:
    documents_df = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts)), "score"
    )
    return [
        row[1]
        for row in sorted(
            collect_rows(with_toxicity(documents_df, model).select("doc_id", "score"))
        )
    ]


def test_detects_obfuscated_insults(spark, model):
    rng = random.Random(3)
    obfuscated = [
        "IDIOT!",
        "i.d.i.o.t",
        "s t u p i d",
        "id\u200biot",
        "stuuuupid",
        "worthxless",
    ]
    obfuscated += ["ｉｄｉｏｔ", "dumm-kopf", "stupids", "stúpid", "w*o*r*t*h*l*e*s*s"]
    texts = [make_sentence(rng, insult) for insult in INSULTS + obfuscated]
    scores = dict(zip(INSULTS + obfuscated, score_texts(spark, model, texts)))
    assert {
        insult for insult, score in scores.items() if score < TOXICITY_THRESHOLD
    } == set()


def test_unseen_words_cause_few_false_positives(spark, model):
    rng = random.Random(4)
    unseen_words = make_vocabulary(rng, 500, "aeioudfghklmnprstw")
    scores = score_texts(
        spark, model, [make_sentence(rng, word) for word in unseen_words]
    )
    assert sum(score >= TOXICITY_THRESHOLD for score in scores) <= 2


def test_detects_insult_at_end_of_long_text(spark, model):
    long_text = " ".join(random.Random(5).choices(WORDS, k=500_000))
    clean_score, toxic_score, long_word_score = score_texts(
        spark, model, [long_text, f"{long_text} idiot", "ha" * 20_000]
    )
    assert max(clean_score, long_word_score) < TOXICITY_THRESHOLD <= toxic_score


def test_edge_case_texts_score_low(spark, model):
    assert all(
        0 <= score < 0.5 for score in score_texts(spark, model, EDGE_CASE_TEXTS * 2)
    )
    assert score_texts(spark, model, []) == []


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0)], [(0, 1), (1, 1)], [(0, 0), (1, 1)]]
)
def test_model_with_too_few_labels_flags_nothing(spark, labels):
    documents_df = make_documents_df(spark, enumerate(["one text", "another"]))
    fallback_model = train_toxicity_model(
        documents_df, create_local_table(spark, labels, LABELS_SCHEMA)
    )
    assert max(score_texts(spark, fallback_model, ["another", None])) <= 0.5


def test_held_out_f1_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    scored_rows = collect_rows(toxicity_scores(spark, data_dir).filter("held_out"))
    confusion = Counter(
        (labels[doc_id], prediction)
        for doc_id, *_, prediction in scored_rows
        if doc_id in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.88
    )


def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path):
    original_dir = str(data_root / "sf0.001")
    flipped_label = F.expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    for name, overrides in (
        ("documents", {"lang": F.lit("xx")}),
        ("labels", {"toxic": flipped_label}),
    ):
        df = spark.read.parquet(table_path(original_dir, name))
        df.withColumns(overrides).write.parquet(table_path(str(tmp_path), name))
    before, after = (
        sorted(collect_rows(toxicity_scores(spark, data_dir)))
        for data_dir in (original_dir, str(tmp_path))
    )
    assert before == after
