"""Vectorized tokenization of text columns into words, splitting on ASCII whitespace."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from footfall.llm.arrays import (
    to_binary_column,
    rechunk_batches,
    gather,
    splitmix64,
    lengths_to_offsets,
    unpack_binary_column,
    release_memory,
)

# A vocabulary, and a ragged array (codes, offsets) of each text's indices into it.
IndexedWords = tuple[pa.StringArray, np.ndarray, np.ndarray]

# Any odd number has an inverse modulo 2**64, which allows position-independent window hashes.
_HASH_BASE = 0xD1342543DE82EF95


class TokenizedTexts:
    """Word boundaries for a batch of texts, as byte offsets into their concatenated UTF-8 ``data``.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` starts at byte ``text_offsets[t]`` and
    contains the words from ``offsets[t]`` up to ``offsets[t + 1]``. A null text has no words.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = unpack_binary_column(texts)
        self._in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._in_word[1:] & self._in_word[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

    def encode(self) -> tuple[pa.StringArray, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        tokens = to_binary_column(
            self.data[self._in_word], lengths_to_offsets(self.ends - self.starts)
        )
        encoded = tokens.dictionary_encode()
        return encoded.dictionary.view(pa.string()), encoded.indices.to_numpy()


def compute_rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Hash the windows of word ``hashes`` at ``starts``, at a cost independent of their width."""
    powers = np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
    inverses = np.cumprod(np.full(len(hashes), pow(_HASH_BASE, -1, 1 << 64), np.uint64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return splitmix64(
        (prefix_sums[starts + widths] - prefix_sums[starts]) * inverses[starts]
    )


def _encode_words(words: TokenizedTexts) -> IndexedWords:
    return *words.encode(), words.offsets


def index_words(
    texts: pa.Array, encode: Callable[[TokenizedTexts], IndexedWords] = _encode_words
) -> IndexedWords:
    """Build one vocabulary for a large column, so that expensive work runs once per distinct word.

    The texts are passed to ``encode`` in batches, and only four bytes are retained per token.
    """
    vocabularies = [pa.array([], pa.string())]
    codes = [np.zeros(0, np.int32)]
    lengths = [[]]
    for batch in rechunk_batches([pa.record_batch({"text": texts})]):
        vocabulary, batch_codes, offsets = encode(TokenizedTexts(batch["text"]))
        codes.append(batch_codes + sum(map(len, vocabularies)))
        vocabularies.append(vocabulary)
        lengths.append(np.diff(offsets))
    merged = pa.chunked_array(vocabularies).dictionary_encode().combine_chunks()
    vocabularies.clear()
    codes = np.concatenate(codes)
    release_memory()
    offsets = lengths_to_offsets(np.concatenate(lengths).astype(np.int64))
    return merged.dictionary, gather(merged.indices.to_numpy(), codes), offsets
