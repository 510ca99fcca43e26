"""Tests that packing is lossless and about as efficient as sequential best-fit decreasing."""

import bisect
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from footfall.llm.packing import assemble_sequences, pack_pieces
from footfall.llm.queries import SEQUENCE_TOKENS, TOKENIZER_FILE, best_fit_packing
from footfall.llm.tokens import TOKEN_DTYPE, tokenize_pieces
from footfall.sources.tables import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows, read_table_rows


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_pieces(rows, tokenizer_file: str, capacity: int):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            TOKEN_DTYPE,
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, piece, start, len(chunk), chunk.tobytes()


def count_best_fit_bins(lengths, capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_packed(packed_df, capacity: int, max_bin_ratio: float):
    rows = sorted(collect_rows(packed_df.select("sequence_id", "offset", "length")))
    used_tokens = Counter()
    for sequence_id, offset, length in rows:
        assert offset == used_tokens[sequence_id]
        used_tokens[sequence_id] += length
    assert max(used_tokens.values()) <= capacity
    assert (
        len(used_tokens)
        <= max_bin_ratio * count_best_fit_bins([row[2] for row in rows], capacity) + 1
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_full_text_tokenization(spark, name, by_word):
    rng = random.Random(1)
    fragments = [
        *"aAΣσ'sdll9 .-\n\t\x0b\u00a0\u2003\u0301é😀",
        "<|endoftext|>",
        "it's",
        "İ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 30_000,
        *("".join(rng.choices(fragments, k=60)) for _ in range(300)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows), "piece", "length"
    )
    pieces_df = tokenize_pieces(documents_df, tokenizer_path(name), 32, 0, by_word)
    assert_rows_equal(pieces_df, reference_pieces(rows, tokenizer_path(name), 32))


def test_packs_sample_data(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = reference_pieces(rows, tokenizer_path(), SEQUENCE_TOKENS)
    packed_df = best_fit_packing(spark, sample_dir)
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        [(*fields, zlib.crc32(ids)) for *fields, ids in expected],
    )
    assert_packed(packed_df, SEQUENCE_TOKENS, 1.005)


LENGTH_GENERATORS = {
    "any": lambda rng: rng.randint(1, 200),
    "a third are tiny": lambda rng: rng.choice(
        [1, rng.randint(1, 90), rng.randint(1, 90)]
    ),
    "all equal": lambda rng: 70,
    "just over half": lambda rng: rng.choice([101] * 50 + [1]),
}


@pytest.mark.parametrize("name", LENGTH_GENERATORS)
def test_packing_efficiency(spark, side_by_side, name):
    def check(name):
        rng = random.Random(2)
        rows = [(i % 1000, LENGTH_GENERATORS[name](rng)) for i in range(3000)]
        packed_df = pack_pieces(
            create_local_table(spark, rows, "size int, length int"), 200
        )
        assert_rows_equal(packed_df.select("size", "length"), rows)
        assert_packed(packed_df, 200, 1.01)

    side_by_side(check)


def test_packing_is_independent_of_input_partitioning(spark):
    rng = random.Random(3)
    pieces_df = create_local_table(
        spark, [(n, rng.randint(5, 40)) for n in range(900)], "n int, length long"
    )
    conflicting_df = with_conflicting_columns(pieces_df, "offset", "sequence_id")
    assert_rows_equal(
        pack_pieces(conflicting_df.repartition(5), 40),
        collect_rows(pack_pieces(conflicting_df, 40)),
    )


def test_assembled_sequences_preserve_all_pieces(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "one two three " * 9]),
        (3, "x"),
        (3, "same id"),
    ]
    pieces_df = tokenize_pieces(make_documents_df(spark, rows), tokenizer_path(), 16, 0)
    actual = [
        (doc_id, piece, ids[4 * offset : 4 * (offset + length)])
        for _, ids, segments in collect_rows(assemble_sequences(pieces_df, 16))
        for offset, length, doc_id, piece in segments
    ]
    expected = reference_pieces(rows, tokenizer_path(), 16)
    assert sorted(actual) == sorted(
        (doc_id, piece, ids) for doc_id, piece, *_, ids in expected
    )


def test_handles_empty_input(spark):
    assert_rows_equal(
        pack_pieces(
            tokenize_pieces(make_documents_df(spark, []), tokenizer_path(), 8, 0), 8
        ),
        [],
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(create_local_table(spark, [(3,), (length,)], "length int"), 8)
