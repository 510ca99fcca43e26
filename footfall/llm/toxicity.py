"""Toxicity scoring with a string-kernel support vector machine (SVM).

An insult is a small part of a sentence, so word scores are max-pooled per sentence and sentence
scores per text. The SVM is trained on labelled sentences with multiple-instance learning (Andrews
et al., 2002): each sentence is represented by one word. For a clean sentence that is the word with
the highest current margin, and training alternates between hard negative mining and refitting.

Labels may apply to single sentences or to longer texts. All sentences of a clean text are clean.
In a toxic text, the toxic sentences are those containing the most discriminative words.
"""

import collections
import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    to_binary_column,
    gather,
    lengths_to_offsets,
    offsets_to_row_indices,
    unpack_binary_column,
    reduce_rows,
    release_memory,
    run_offsets,
)
from footfall.llm.string_kernel import KernelMachine, SubsequenceKernel
from footfall.llm.words import IndexedWords, TokenizedTexts, index_words
from footfall.sources.tables import create_local_table

# Longer words are scored in sliding windows of this size with 50% overlap.
_WINDOW = 16
_SPACED_LETTERS = 4
_WORD_BATCH_SIZE = 50_000
_STEM_LENGTHS = (4, 5, 6, 7)
# Expected fraction of texts with an insult that are labelled toxic. Allows for label noise.
_INSULT_PRECISION = 0.9
_STEMS_PER_TEXT = 5
_MINING_ROUNDS = 3
_MINED_PER_ROUND = 1000
_COST = 30.0
_NUM_AUGMENTATIONS = 10
_AUGMENTATION_COST = 5.0
# The margin of a text without letters. Lower margins are clipped to this value.
_MIN_MARGIN = -1.0
# The fraction of toxic words at which the density feature saturates.
_DENSE = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """An SVM, plus a logistic curve (intercept, slope) for each feature of `_extract_features`.

    ``doubtful`` holds the prefixes of ambiguous toxic words, which sometimes occur in clean texts.
    These are scored by density, while a single occurrence of any other toxic word is enough. The
    final score is the maximum of the two curves.
    """

    machine: KernelMachine | None
    doubtful: list[str]
    curves: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a toxicity score from 0 to 1 for each full text."""
        words, tokens, offsets = _tokenize_and_normalize(texts)
        margins = (
            _score_words(self.machine, words)[1]
            if self.machine
            else np.full(len(words), _MIN_MARGIN)
        )
        features = _extract_features((words, tokens, offsets), margins, self.doubtful)
        margin_scores, density_scores = _logistic(
            self.curves[:, :1] + self.curves[:, 1:] * features
        )
        return np.maximum(margin_scores, density_scores * (features[1] > 0))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    sample_bytes: int = 12 << 20,
    num_landmarks: int = 768,
    decay: float = 0.8,
) -> ToxicityModel:
    """Train on the ``text`` of documents or sentences whose ``doc_id`` has a ``toxic`` label.

    Each class is sampled by a hash of the id, up to ``sample_rows`` texts and ``sample_bytes`` in
    total. Null labels and null texts are ignored, texts are deduplicated, and an id with several
    labels is toxic if any of them is. If either class is missing, the model scores every text with
    the smoothed fraction of toxic texts, capped at 0.5.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sort_keys = [F.xxhash64("doc_id"), F.col("doc_id")]
    sampled_labels = doc_labels.filter("toxic").orderBy(sort_keys).limit(sample_rows)
    sampled_labels = sampled_labels.union(
        doc_labels.filter("NOT toxic").orderBy(sort_keys).limit(sample_rows)
    )
    texts = documents.select("doc_id", "text").filter(
        F.octet_length("text") <= sample_bytes
    )
    # These ids are bounded by sample_rows, so they are safe to broadcast and collect.
    sizes = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(*sort_keys, "toxic")
        .agg(F.max(F.octet_length("text")))
    )
    selected_rows = []
    bytes_by_class = collections.Counter()
    for _, doc_id, toxic, size in sorted(sizes.collect()):
        bytes_by_class[toxic] += size
        if bytes_by_class[toxic] <= sample_bytes:
            selected_rows.append((doc_id, toxic))
    selected_labels = create_local_table(
        documents.sparkSession, selected_rows, "doc_id long, toxic boolean"
    )
    sample = (
        texts.join(F.broadcast(selected_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.make_valid_utf8(F.min("text")).alias("text"))
        .toArrow()
    )
    deduplicated = sample.group_by("text").aggregate([("toxic", "any")]).sort_by("text")
    is_toxic = deduplicated["toxic_any"].to_numpy()
    model = fit_toxicity_model(
        deduplicated["text"].combine_chunks(), is_toxic, num_landmarks, decay
    )
    release_memory()
    return model


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, from 0 to 1, computed over the full ``text`` without a shuffle.

    A text that is null or has no letters gets the model's lowest score.
    """

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        scores = model.scores(texts)
        release_memory()
        return pa.array(scores)

    # Mark the UDF nondeterministic so that a downstream filter on the score does not re-evaluate it.
    return documents.withColumn(
        "score", toxicity.asNondeterministic()(F.make_valid_utf8("text"))
    )


def fit_toxicity_model(
    texts: pa.Array, is_toxic: np.ndarray, num_landmarks: int, decay: float
) -> ToxicityModel:
    """Fit a model to a sample of labelled texts."""
    sample = _Sentences(texts, is_toxic)
    toxic_word_ids = sample.telling_words()[: num_landmarks // 2]
    if not len(toxic_word_ids):
        num_toxic = int(is_toxic.sum())
        odds = min((num_toxic + 1) / (len(texts) - num_toxic + 1), 1)
        return ToxicityModel(None, [], np.array([[math.log(odds), 0]] * 2))

    positives = sample.words.take(toxic_word_ids).to_pylist()
    augmented = _augment_with_typos(positives)
    negatives = []
    windows = _get_prefixes(sample.words, _WINDOW)
    kernel = SubsequenceKernel(windows.to_pylist(), decay)
    margins = np.random.default_rng(0).random(len(windows), np.float32)
    for _ in range(_MINING_ROUNDS):
        hard_negatives = windows.take(sample.worst_of_clean_sentences(margins)).unique()
        seen = {"", *positives, *negatives}
        new_negatives = (word for word in map(str, hard_negatives) if word not in seen)
        negatives = _interleave(
            list(itertools.islice(new_negatives, _MINED_PER_ROUND)), negatives
        )
        release_memory()
        counts = [len(positives), len(augmented), len(negatives)]
        svm = KernelMachine.fit(
            kernel,
            (positives + negatives)[:num_landmarks],
            positives + augmented + negatives,
            np.repeat([1, 1, -1], counts),
            np.repeat([_COST, _AUGMENTATION_COST, _COST], counts),
        )
        windows, margins = _score_words(svm, sample.words)

    ambiguous_prefixes = sample.doubtful_beginnings(margins)
    max_margin, density = _extract_features(
        (sample.words, sample.tokens, sample.text_offsets), margins, ambiguous_prefixes
    )
    # Fit each curve without the texts that only the other feature can explain.
    feature_masks = [
        (max_margin, (max_margin > 0) | (density == 0)),
        (density, max_margin <= 0),
    ]
    curves = [
        _fit_platt_scaling(feature[mask], is_toxic[mask])
        for feature, mask in feature_masks
    ]
    return ToxicityModel(svm, ambiguous_prefixes, np.array(curves))


class _Sentences:
    """Labelled texts split into sentences. ``tokens`` are indices into the vocabulary ``words``."""

    def __init__(self, texts: pa.Array, is_toxic: np.ndarray):
        self._is_toxic = is_toxic
        self.words, self.tokens, self.text_offsets = _tokenize_and_normalize(texts)
        raw_words, codes, _ = index_words(texts)
        sentence_ends = np.flatnonzero(_matches(raw_words, r"[.!?]\P{L}*$")[codes]) + 1
        self._offsets = np.union1d(self.text_offsets, sentence_ends)

    def worst_of_clean_sentences(self, margins: np.ndarray) -> np.ndarray:
        """Return the ids of the highest-margin words of clean sentences, by descending margin."""
        token_margins = margins[self.tokens]
        sentence_max = np.repeat(
            reduce_rows(np.maximum, token_margins, self._offsets),
            np.diff(self._offsets),
        )
        is_clean = np.repeat(~self._is_toxic, np.diff(self.text_offsets))
        word_ids = np.unique(self.tokens[is_clean & (token_margins == sentence_max)])
        return word_ids[np.argsort(-margins[word_ids], kind="stable")]

    def doubtful_beginnings(self, margins: np.ndarray) -> list[str]:
        """Return the prefixes of toxic words that occur in too many clean texts to be reliable."""
        prefixes = _get_prefixes(self.words).dictionary_encode()
        is_flagged = (margins > 0)[self.tokens]
        prefix_ids = prefixes.indices.to_numpy()[self.tokens[is_flagged]]
        text_ids, prefix_ids = _distinct_pairs(
            offsets_to_row_indices(self.text_offsets)[is_flagged], prefix_ids
        )
        excess_toxic = np.bincount(
            prefix_ids, self._is_toxic[text_ids] - _INSULT_PRECISION
        )
        return prefixes.dictionary.take(np.flatnonzero(excess_toxic < 0)).to_pylist()

    def telling_words(self) -> np.ndarray:
        """Return the ids of the words that indicate toxicity, strongest evidence first.

        A *stem* is a word or a prefix of it. Its evidence is the log-likelihood ratio (LLR) of
        being an insult versus being independent of the label, over the texts that contain it. The
        top stems of each toxic text are selected, and their words are kept if their own LLR is
        positive.
        """
        token_counts = np.diff(self.text_offsets)
        if (
            not token_counts[self._is_toxic].sum()
            or not token_counts[~self._is_toxic].sum()
        ):
            return np.zeros(0, np.int64)
        base_rate = min(
            max(
                self._is_toxic.mean(),
                token_counts[self._is_toxic].sum() / token_counts.sum(),
            ),
            0.9,
        )
        label_llr = np.log(
            [(1 - _INSULT_PRECISION) / (1 - base_rate), _INSULT_PRECISION / base_rate]
        )
        text_ids, word_ids = _distinct_pairs(
            offsets_to_row_indices(self.text_offsets), self.tokens
        )
        text_llr = label_llr[self._is_toxic.astype(int)] * _compute_uniqueness_weights(
            text_ids, word_ids, len(token_counts)
        )

        word_llr = np.bincount(word_ids, text_llr[text_ids], len(self.words))
        stem_ids = np.arange(len(self.words))
        stem_llr = word_llr.copy()
        for length in _STEM_LENGTHS:
            prefix_ids = (
                _get_prefixes(self.words, length).dictionary_encode().indices.to_numpy()
            )
            pair_text_ids, pair_prefix_ids = _distinct_pairs(
                text_ids, prefix_ids[word_ids]
            )
            prefix_llr = np.bincount(
                pair_prefix_ids, text_llr[pair_text_ids], len(self.words)
            )[prefix_ids]
            # A stem must outscore its best word, or that word would pull in others with its prefix.
            max_word_llr = np.zeros(len(self.words))
            np.maximum.at(max_word_llr, prefix_ids, word_llr)
            is_better = (prefix_llr > stem_llr) & (
                prefix_llr > 1.5 * max_word_llr[prefix_ids]
            )
            stem_ids[is_better] = length * len(self.words) + prefix_ids[is_better]
            stem_llr[is_better] = prefix_llr[is_better]

        lengths = pc.utf8_length(self.words).to_numpy()
        is_eligible = (word_llr > 0) & (lengths > 0) & (lengths <= _WINDOW)
        is_candidate = is_eligible[word_ids] & self._is_toxic[text_ids]
        text_ids = text_ids[is_candidate]
        word_ids = word_ids[is_candidate]
        selected_stems = set()
        for start, end in itertools.pairwise(run_offsets(text_ids)):
            ranked = word_ids[start:end][
                np.argsort(-stem_llr[word_ids[start:end]], kind="stable")
            ]
            top_word_ids = ranked[
                stem_llr[ranked] > max(stem_llr[ranked[0]] / 2, 2.5 * label_llr[1])
            ]
            selected_stems.update(
                list(dict.fromkeys(stem_ids[top_word_ids].tolist()))[:_STEMS_PER_TEXT]
            )
        toxic_word_ids = np.flatnonzero(
            is_eligible & np.isin(stem_ids, list(selected_stems))
        )
        return toxic_word_ids[np.argsort(-word_llr[toxic_word_ids], kind="stable")]


def _tokenize_and_normalize(texts: pa.Array) -> IndexedWords:
    """Tokenize the texts and apply rule-based normalization to undo simple obfuscation."""
    raw_words, codes, offsets = index_words(texts, _join_spaced_letters)
    normalized = pa.chunked_array(map(_letters, _batch_words(raw_words)))
    encoded = normalized.dictionary_encode().combine_chunks()
    return encoded.dictionary, encoded.indices.take(codes).to_numpy(), offsets


def _join_spaced_letters(words: TokenizedTexts) -> IndexedWords:
    """Replace the last token in each run of s p a c e d letters with the whole run."""
    vocabulary, codes = words.encode()
    letter_indices = np.flatnonzero(_matches(vocabulary, r"^\P{L}*\p{L}\P{L}*$")[codes])
    # Gaps and islands: index minus rank is constant for consecutive single letters in a text.
    text_ids = words.offsets.searchsorted(letter_indices, "right")
    runs = run_offsets(letter_indices - np.arange(len(letter_indices)) + text_ids)
    long_runs = np.flatnonzero(np.diff(runs) >= _SPACED_LETTERS)
    last_indices = letter_indices[runs[long_runs + 1] - 1]
    starts = words.starts[letter_indices[runs[long_runs]]]
    ends = words.ends[last_indices]
    joined = [words.data[start:end].tobytes() for start, end in zip(starts, ends)]
    codes = codes.copy()
    codes[last_indices] = len(vocabulary) + np.arange(len(last_indices))
    return (
        pa.concat_arrays([vocabulary, pa.array(joined, pa.string())]),
        codes,
        words.offsets,
    )


def _matches(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


def _letters(tokens: pa.Array) -> pa.Array:
    """Lowercase each token, strip non-letters and cap runs of the same ASCII letter at two.

    Accents are decomposed into separate combining marks, which act as inserted characters.
    """
    normalized = pc.utf8_lower(pc.utf8_normalize(tokens, "NFKD"))
    data, offsets = unpack_binary_column(
        pc.replace_substring_regex(normalized, r"[^\p{L}\p{M}]+", "")
    )
    keep_mask = np.ones(len(data) + 2, bool)
    keep_mask[2:-2] = (
        (data[2:] != data[1:-1]) | (data[2:] != data[:-2]) | (data[2:] > 0x7F)
    )
    keep_mask[offsets] = keep_mask[offsets + 1] = True
    dropped_before = np.flatnonzero(~keep_mask).searchsorted(offsets)
    return to_binary_column(data[keep_mask[:-2]], offsets - dropped_before).view(
        pa.string()
    )


def _score_words(
    svm: KernelMachine, words: pa.Array
) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Return each word's highest-margin window and its margin. A short word is a single window."""
    release_memory()
    windows, margins = zip(
        *(_score_word_batch(svm, batch) for batch in _batch_words(words))
    )
    return pa.chunked_array(windows), np.concatenate(margins)


def _batch_words(words: pa.Array) -> list[pa.Array]:
    return [
        words.slice(start, _WORD_BATCH_SIZE)
        for start in range(0, len(words) + 1, _WORD_BATCH_SIZE)
    ]


def _score_word_batch(
    svm: KernelMachine, words: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    segments = words.to_numpy(zero_copy_only=False)
    lengths = pc.utf8_length(words).to_numpy()
    margins = np.full(len(words), _MIN_MARGIN, np.float32)
    is_short = (lengths > 0) & (lengths <= _WINDOW)
    margins[is_short] = svm.margins(segments[is_short].tolist())

    long_indices = np.flatnonzero(lengths > _WINDOW)
    stride = _WINDOW // 2
    windows = [
        word[start : start + _WINDOW]
        for word in segments[long_indices]
        for start in range(0, len(word) - stride, stride)
    ]
    offsets = lengths_to_offsets((lengths[long_indices] - 1) // stride)
    window_margins = svm.margins(windows)
    max_indices = np.lexsort((window_margins, offsets_to_row_indices(offsets)))[
        offsets[1:] - 1
    ]
    segments[long_indices], margins[long_indices] = [
        windows[i] for i in max_indices
    ], window_margins[max_indices]
    return pa.array(segments, pa.string()), np.maximum(margins, _MIN_MARGIN)


def _augment_with_typos(words: list[str]) -> list[str]:
    """Generate variants of the words with one letter doubled or one random letter inserted."""
    rng = np.random.default_rng(0)
    alphabet = sorted(set("".join(words)))
    variants = []
    for word, variant_index in itertools.product(words, range(_NUM_AUGMENTATIONS)):
        position = rng.integers(1, max(2, len(word)))
        letter = rng.choice(alphabet) if variant_index % 2 else word[position - 1]
        variants.append(word[:position] + letter + word[position:])
    return variants


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.left_shift(first, 32, dtype=np.int64)
    packed |= second
    packed.sort()
    packed = packed[run_offsets(packed)[:-1]]
    return (packed >> 32).astype(np.int32), packed.astype(np.int32)


def _compute_uniqueness_weights(
    text_ids: np.ndarray, words: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return weights of about 1 for a unique text and ``1 / n`` for each of ``n`` near-duplicates."""
    rarity = np.bincount(text_ids, 1 / np.bincount(words)[words], num_texts)
    rarity /= np.maximum(np.bincount(text_ids, minlength=num_texts), 1)
    return np.minimum(rarity / np.quantile(rarity[rarity > 0], 0.25), 1)


def _interleave(first: list[str], second: list[str]) -> list[str]:
    return [
        word for pair in itertools.zip_longest(first, second) for word in pair if word
    ]


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _get_prefixes(words: pa.Array, length: int = _STEM_LENGTHS[0]) -> pa.Array:
    return pc.utf8_slice_codeunits(words, 0, length)


def _extract_features(
    texts: IndexedWords, margins: np.ndarray, ambiguous_prefixes: list[str]
) -> np.ndarray:
    """Return each text's maximum margin over unambiguous words and density of ambiguous toxic words."""
    words, tokens, offsets = texts
    prefix_matches = pc.is_in(
        _get_prefixes(words), pa.array(ambiguous_prefixes, pa.string())
    )
    is_ambiguous = prefix_matches.to_numpy(zero_copy_only=False)
    margins = np.minimum(margins, 1)
    unambiguous_margins = np.where(is_ambiguous, _MIN_MARGIN, margins)
    ambiguous_margins = is_ambiguous * np.maximum(margins, 0)
    max_margin = reduce_rows(
        np.maximum, gather(unambiguous_margins, tokens), offsets, _MIN_MARGIN
    )
    ambiguous_sum = reduce_rows(np.add, gather(ambiguous_margins, tokens), offsets)
    return np.stack(
        [
            max_margin,
            np.minimum(ambiguous_sum / np.maximum(np.diff(offsets), 1) / _DENSE, 1),
        ]
    )


def _fit_platt_scaling(feature: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic calibration curve, smoothing the 0/1 targets according to the class sizes."""
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    inputs = np.column_stack([np.ones(len(feature)), feature])
    coefficients, ridge = np.zeros(2), 0.1 * np.eye(2)
    for _ in range(30):
        probs = _logistic(inputs @ coefficients)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + ridge
        coefficients += np.linalg.solve(
            hessian, inputs.T @ (targets - probs) - ridge @ coefficients
        )
    return coefficients
