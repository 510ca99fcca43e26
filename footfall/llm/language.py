"""Language identification using byte-level prediction by partial matching (PPM).

Each language has a context tree with static counts. A text is assigned to the language whose tree
encodes it in the fewest bits. A byte n-gram (*gram*) is packed into one integer, with its last
byte in the least significant position.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    Batches,
    rechunk_batches,
    unpack_binary_column,
    reduce_rows,
    run_offsets,
)
from footfall.llm.ordering import sort_key
from footfall.llm.tables import checkpoint_and_count, build_lookup
from footfall.plans.workspace import materialize

UNDETERMINED = "und"

_STRETCH_BYTES = 2 << 20
# N-grams are pruned in log-scale frequency bands, with this many bands per doubling of the count.
_BANDS_PER_DOUBLING = 8


class ContextTree:
    """A variable-order PPM model for one language, using escape method C with exclusion.

    ``ngrams`` holds each ``gram`` with its context length (``depth``), count (``times``) and
    context count (``context_times``). Within a context, a byte is weighted by its count, and the
    escape to the next shorter context by the number of distinct bytes plus the pruned counts.
    Bytes excluded by a longer context are omitted from a shorter context's total. After the empty
    context, the model falls back to a uniform distribution over unseen bytes.
    """

    def __init__(self, ngrams: pa.Table):
        self._levels = []
        for depth in range(pc.max(ngrams["depth"]).as_py() + 1):
            level = ngrams.filter(pc.equal(ngrams["depth"], depth)).sort_by("gram")
            keys = level["gram"].to_numpy()
            counts = level["times"].to_numpy().astype(float)
            offsets = run_offsets(keys >> 8)
            if depth:
                lower_order_keys, lower_order_counts = self._levels[-1][:2]
                suffix_counts = _lookup_sorted(
                    lower_order_keys, lower_order_counts, _ngram_suffix(keys, depth)
                )
            else:
                suffix_counts = np.ones(len(keys))
            totals = reduce_rows(np.add, counts, offsets)
            escapes = (
                np.diff(offsets)
                + level["context_times"].to_numpy()[offsets[:-1]]
                - totals
            )
            context_stats = np.stack(
                [totals, escapes, reduce_rows(np.add, suffix_counts, offsets)]
            )
            self._levels.append((keys, counts, keys[offsets[:-1]] >> 8, context_stats))

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of the last byte of each n-gram."""
        probs = np.ones(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth, (keys, counts, contexts, context_stats) in reversed(
            list(enumerate(self._levels))
        ):
            suffixes = _ngram_suffix(ngrams[pending], depth + 1)
            count = _lookup_sorted(keys, counts, suffixes)
            total, escape, next_excluded = _lookup_sorted(
                contexts, context_stats, suffixes >> 8
            )
            numerator = np.where(count > 0, count, escape)
            denominator = total - excluded + escape
            probs[pending] *= np.divide(
                numerator, denominator, np.ones(len(numerator)), where=escape > 0
            )
            pending = pending[count == 0]
            excluded = next_excluded[count == 0]
        probs[pending] /= 256 - excluded
        return -np.log2(probs)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one `ContextTree` per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits for each text (rows) and language (columns)."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for ngrams, offsets in _iter_ngrams(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            distinct, inverse = np.unique(
                encoded.dictionary.to_numpy(), return_inverse=True
            )
            indices = inverse[encoded.indices.to_numpy()]
            for column, tree in enumerate(self.trees.values()):
                lengths[:, column] += reduce_rows(
                    np.add, tree.bits(distinct)[indices], offsets
                )
        return lengths

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text, with its probability and code length."""
        labels = np.array([*self.trees, UNDETERMINED])
        best_idx = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        bits = np.zeros(len(texts))
        if self.trees:
            has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
            rows = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
            lengths = self.code_lengths(texts)[rows]
            best_idx[rows], bits[rows] = lengths.argmin(axis=1), lengths.min(axis=1)
            scores[rows] = 1 / np.exp2(bits[rows, None] - lengths).sum(axis=1)
        columns = [
            pa.array(labels[best_idx]),
            pa.array(scores),
            pa.array(bits, mask=best_idx < 0),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "bits"])


def train_language_model(
    training_df: DataFrame,
    order: int = 3,
    grams_per_language: int = 256_000,
    max_model_grams: int = 20_000_000,
) -> LanguageModel:
    """Train a model with contexts of up to ``order`` bytes on every ``text`` that has a ``lang``.

    Every byte of every row is counted. If a tree would exceed ``grams_per_language``, its least
    frequent n-grams are pruned and back off to shorter contexts, whose counts are unchanged.
    Unigrams are never pruned. Raises `ValueError` if the total across languages still exceeds
    ``max_model_grams``. Null and empty texts are ignored, and duplicate rows are counted each
    time they occur.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be between 0 and 6")

    def count_ngrams(batches: Batches) -> Batches:
        for batch in rechunk_batches(batches, 8 * _STRETCH_BYTES):
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for ngrams, _ in _iter_ngrams(texts, order):
                    distinct, frequencies = pc.value_counts(ngrams).flatten()
                    labels = pa.repeat(language, len(distinct))
                    yield pa.record_batch(
                        {"lang": labels, "gram": distinct, "times": frequencies}
                    )

    suffixes = F.array(
        *(F.col("gram") % (256 << 8 * depth) for depth in range(order + 1))
    )
    counts = (
        training_df.select("lang", "text")
        .dropna()
        .mapInArrow(count_ngrams, "lang string, gram long, times long")
        .groupBy("lang", "gram")
        .agg(F.sum("times").alias("times"))
        .select("lang", "times", F.posexplode(suffixes).alias("depth", "gram"))
        .groupBy("lang", "depth", "gram")
        .agg(F.sum("times").alias("times"))
    )
    # A context has at most 256 n-grams, which bounds the window partition size.
    context_window = Window.partitionBy("lang", "depth", F.shiftright("gram", 8))
    counts = counts.withColumn("context_times", F.sum("times").over(context_window))
    top_ngrams, num_ngrams = checkpoint_and_count(
        _select_top_ngrams(counts, grams_per_language)
    )
    if num_ngrams > max_model_grams:
        raise ValueError(
            f"the model would have {num_ngrams} grams; lower grams_per_language"
        )

    table, trees = top_ngrams.toArrow(), {}
    for language in sorted(table["lang"].unique().to_pylist()):
        trees[language] = ContextTree(table.filter(pc.equal(table["lang"], language)))
    return LanguageModel(order, trees)


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and the total code length ``bits`` of ``text``.

    Ties are broken by language name. Texts that are null or contain no letters get `UNDETERMINED`,
    score 0 and null bits, as do all texts if the model has no languages. Existing columns with
    these names are overwritten. Does not trigger a shuffle.
    """

    @F.arrow_udf("lang_pred string, score double, bits double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    prediction = predict_language("text")
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "bits")}
    )


def _select_top_ngrams(counts: DataFrame, limit: int) -> DataFrame:
    """Keep all unigrams, plus the most frequent longer n-grams that fit ``limit`` per language.

    An n-gram's suffix is shorter and at least as frequent, so it is kept whenever the n-gram is.
    """
    is_higher_order = F.col("depth") > 0
    frequency_band = F.floor(F.log2("times") * _BANDS_PER_DOUBLING)
    rarity = sort_key(is_higher_order, -frequency_band, "depth")
    counts = materialize(counts)
    cumulative_count = F.sum("count").over(Window.partitionBy("lang").orderBy("rarity"))
    cutoffs = build_lookup(
        counts.groupBy("lang", rarity.alias("rarity"))
        .count()
        .withColumn("fits", cumulative_count <= limit)
        .groupBy("lang")
        .agg(F.max(F.when(F.col("fits"), F.col("rarity"))).alias("rarest"))
    )
    top_ngrams = cutoffs.join(counts, ["lang"]).filter(
        ~is_higher_order | (rarity <= F.col("rarest"))
    )
    return top_ngrams.drop("rarest")


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte, in bounded chunks, with each chunk's text offsets.

    Each text is treated as left-padded with spaces.
    """
    data, offsets = unpack_binary_column(texts)
    for start in range(0, len(data), _STRETCH_BYTES):
        context_start = max(start - order, 0)
        chunk = data[context_start : start + _STRETCH_BYTES]
        text_starts = (
            offsets[(offsets >= context_start) & (offsets < context_start + len(chunk))]
            - context_start
        )
        ngrams = chunk.astype(np.int64)
        lagged_bytes = chunk
        for lag in range(1, order + 1):
            lagged_bytes = np.roll(lagged_bytes, 1)
            lagged_bytes[text_starts] = ord(" ")
            ngrams |= np.left_shift(lagged_bytes, 8 * lag, dtype=np.int64)
        ngrams = ngrams[start - context_start :]
        yield ngrams, np.clip(offsets - start, 0, len(ngrams))


def _ngram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & ((1 << 8 * length) - 1)


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Find ``query_keys`` in sorted ``keys`` and return their values (last axis), 0 if absent."""
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return values[..., indices] * (keys[indices] == query_keys)
