"""Tests that line and passage dedup keeps first occurrences and reports original-text offsets."""

import random
import re
import unicodedata

import pytest

from footfall.llm.queries import substring_dedup
from footfall.llm.repeats import remove_duplicate_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_vocabulary,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows, read_table_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_dedup_words(rows, min_words: int, passage_words: int) -> dict:
    """Deduplicate lines and sliding windows in order, returning each document's remaining words."""
    first_end, remaining_words = {}, {}
    for doc_id, text in sorted(rows):
        lines = [WORD_PATTERN.findall(line) for line in re.split(r"[\r\n]", text)]
        words = [word for line in lines for word in line]
        normalized = [unicodedata.normalize("NFKD", word).lower() for word in words]
        spans = [
            ("passage", i, i + passage_words)
            for i in range(len(words) - passage_words + 1)
        ]
        start, removed_indices = 0, set()
        for line in lines:
            spans += [("line", start, start + len(line))] * (len(line) >= min_words)
            start += len(line)
        for span_type, start, end in spans:
            content_hash = hash((span_type, *normalized[start:end]))
            if first_end.setdefault(content_hash, (doc_id, end)) <= (doc_id, start):
                removed_indices.update(range(start, end))
        remaining_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
    return remaining_words


def assert_matches_brute_force(result_df, rows, min_words: int, passage_words: int):
    originals = dict(rows)
    expected = brute_force_dedup_words(rows, min_words, passage_words)
    actual = collect_rows(result_df.select("doc_id", "text", "removed"))
    assert {
        doc_id: WORD_PATTERN.findall(text) for doc_id, text, _ in actual
    } == expected
    for doc_id, text, spans in actual:
        rebuilt = originals[doc_id]
        for start, end, first_doc_id in reversed(spans):
            assert first_doc_id <= doc_id
            rebuilt = rebuilt[:start] + rebuilt[end:]
        assert rebuilt == text


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    assert_matches_brute_force(substring_dedup(spark, sample_dir), rows, 5, 50)


def test_removes_duplicate_passages_at_any_offset(spark, either_plan):
    rng = random.Random(1)
    vocabulary = make_vocabulary(rng, letters="abcdefgé한")
    passages = [rng.choices(vocabulary, k=40) for _ in range(12)]
    rows = []
    for doc_id in rng.sample(range(-50, 1000), 300):
        words = rng.choices(vocabulary, k=rng.randint(0, 60))
        for passage in rng.choices(passages, k=rng.randint(0, 2)):
            position = rng.randint(0, len(words))
            start = rng.randint(0, 25)
            words[position:position] = passage[start : start + rng.randint(8, 30)]
        separators = rng.choices(
            [" ", "  ", "\n", "\r\n", "\n\n"], [30, 2, 3, 1, 1], k=len(words)
        )
        rows.append(
            (
                doc_id,
                "".join(
                    rng.choice([w, w.upper()]) + sep
                    for w, sep in zip(words, separators)
                ),
            )
        )
    result_df = remove_duplicate_spans(
        make_documents_df(spark, rows), min_words=3, passage_words=12
    )
    assert_matches_brute_force(result_df, rows, 3, 12)


def test_removes_duplicate_lines_with_line_endings(spark):
    notice = "All rights reserved by the café"
    rows = [
        (1, f"Hello\n{notice}\nBye"),
        (2, f"{notice.upper()}\nHello"),
        (3, f"Één\n{notice}\n\nNext paragraph\n{notice}"),
        (4, notice.replace(" ", "\t ").replace("é", "e\u0301")),
    ]
    assert_rows_equal(
        remove_duplicate_spans(make_documents_df(spark, rows)).select(
            "doc_id", "text", "removed"
        ),
        [
            (*rows[0], []),
            (2, "Hello", [(0, 32, 1)]),
            (3, "Één\n\nNext paragraph", [(3, 35, 1), (51, 83, 1)]),
            (4, "", [(0, 37, 1)]),
        ],
    )


def test_paragraph_dedup_ignores_line_wrapping(spark):
    rows = [(1, "a b\nc d\n\nx"), (2, "y\n\na b c\r\nd\r\n\r\nz"), (3, "a b\nc d\nx")]
    result_df = remove_duplicate_spans(
        make_documents_df(spark, rows), "paragraph", 2, passage_words=None
    )
    assert_rows_equal(
        result_df.select("doc_id", "text"), [rows[0], (2, "y\n\nz"), rows[2]]
    )


def test_handles_edge_case_rows(spark):
    line = "one two three four five"
    long_text = " ".join(f"w{i}" for i in range(300_000))
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[:5]),
        (20, line),
        (20, line),
        (20, "other text"),
        (30, long_text),
    ]
    documents_df = make_documents_df(
        spark, [*unchanged_rows, (None, line), (31, f"new {long_text}")]
    )
    documents_df = with_conflicting_columns(documents_df, "spans", "variant", "result")
    result_df = remove_duplicate_spans(
        documents_df.withColumn("removed", documents_df.lang)
    )
    assert result_df.columns == [*documents_df.columns, "removed"]
    expected = [(*row, "extra") for row in [*unchanged_rows, (None, ""), (31, "new")]]
    assert_rows_equal(result_df.select("doc_id", "text", "rank"), expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_rows_equal(
        remove_duplicate_spans(make_documents_df(spark, rows)).select("doc_id", "text"),
        rows,
    )
