"""Tokenize documents and split the token ids into chunks that fit in a training sequence."""

import itertools
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from footfall.llm.arrays import (
    Batches,
    to_binary_column,
    rechunk_batches,
    to_list_column,
    lengths_to_offsets,
    offsets_to_row_indices,
    unpack_binary_column,
    ranges,
)
from footfall.llm.words import index_words

TOKEN_DTYPE = np.dtype("<u4")

# Batches of documents, each with its flattened token ids and per-document offsets.
_Encoded = Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]
_WORDS_PER_CALL = 200


def tokenize_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    max_length: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split into chunks of ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (the zero-based chunk index), ``start``, ``length`` and ``ids``,
    the chunk's token ids as little-endian uint32. Only a document's last chunk may be shorter. A
    null or empty text produces only ``end_id``, and duplicate rows each produce their own chunks.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file, whose contents are serialised with the
    tasks. Set ``by_word`` if the tokenizer drops whitespace and encodes words independently: each
    distinct word is then tokenized once per batch, giving the same ids in a quarter of the time.
    """
    if max_length < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    encode = _encode_words if by_word else _encode_texts

    def tokenize_partition(batches: Batches) -> Batches:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        for batch, ids, offsets in (
            encoded
            for input_batch in batches
            for encoded in encode(tokenizer, input_batch)
        ):
            doc_lengths = np.diff(offsets) + 1
            chunk_counts = -(-doc_lengths // max_length)
            rows = offsets_to_row_indices(lengths_to_offsets(chunk_counts))
            chunk_indices = ranges(0, chunk_counts)
            chunk_lengths = np.minimum(
                doc_lengths[rows] - chunk_indices * max_length, max_length
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * max_length,
                    "length": chunk_lengths,
                    "ids": to_binary_column(
                        np.insert(ids, offsets[1:], end_id),
                        lengths_to_offsets(chunk_lengths),
                    ),
                }
            )

    texts = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _encode_texts(tokenizer: Tokenizer, whole: pa.RecordBatch) -> _Encoded:
    for batch in rechunk_batches([whole]):
        texts = batch["text"].fill_null("").to_pylist()
        sequences = [
            seq.ids
            for seq in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        ids = np.fromiter(itertools.chain.from_iterable(sequences), TOKEN_DTYPE)
        yield batch, ids, lengths_to_offsets(np.array([len(seq) for seq in sequences]))


def _encode_words(tokenizer: Tokenizer, whole: pa.RecordBatch) -> _Encoded:
    vocabulary, codes, offsets = index_words(whole["text"])
    tokens = _tokenize_words(tokenizer, vocabulary)
    for batch in rechunk_batches([whole]):
        batch_offsets = offsets[: batch.num_rows + 1]
        offsets = offsets[batch.num_rows :]
        data, byte_offsets = unpack_binary_column(
            tokens.take(codes[batch_offsets[0] : batch_offsets[-1]])
        )
        yield batch, data.view(TOKEN_DTYPE), byte_offsets[
            batch_offsets - batch_offsets[0]
        ] // TOKEN_DTYPE.itemsize


def _tokenize_words(tokenizer: Tokenizer, words: pa.StringArray) -> pa.BinaryArray:
    """Return each word's token ids, encoding in batches and mapping tokens to words by offset."""
    batch_offsets = np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words))
    lines = pc.binary_join(to_list_column(words, batch_offsets), " ")
    word_starts = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
    ids = bytearray()
    counts = np.zeros(len(words), np.int64)
    for line, (start, end) in zip(lines, itertools.pairwise(batch_offsets)):
        encoded = tokenizer.encode(line.as_py(), add_special_tokens=False)
        token_starts = (
            np.array([span[0] for span in encoded.offsets]) + word_starts[start]
        )
        counts[start:end] = np.diff(
            token_starts.searchsorted(word_starts[start : end + 1])
        )
        ids += np.array(encoded.ids, TOKEN_DTYPE).tobytes()
    return to_binary_column(np.frombuffer(ids, TOKEN_DTYPE), lengths_to_offsets(counts))
