"""Deduplicate lines, paragraphs and passages by hash, keeping the first occurrence.

A *unit* is a span of consecutive words in a document, such as a line or paragraph. Units are
normalised, hashed and grouped by digest across the corpus, and all later occurrences are removed.

A duplicate passage can start mid-line, so sliding windows of ``passage_words`` words are also
units. Shuffling one window per word would be too expensive, so consecutive windows with the same
*anchor* (their minimum-hash n-gram) are merged into a single unit, called a *stretch*. Identical
windows have identical anchors, so a duplicate window is either in a duplicate stretch or in one of
several distinct stretches that share an anchor. Only those few are expanded into individual windows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.llm.arrays import (
    Batches,
    to_binary_column,
    rechunk_batches,
    hash_rows,
    to_list_column,
    lengths_to_offsets,
    offsets_to_row_indices,
    unpack_binary_column,
    ranges,
    reduce_rows,
    run_offsets,
)
from footfall.llm.tables import build_lookup, scratch_table
from footfall.llm.words import TokenizedTexts, compute_rolling_hashes
from footfall.plans.workspace import materialize

# Minimum number of line breaks that delimit each unit type.
_LINE_BREAKS_BY_UNIT = {"line": 1, "paragraph": 2}
_TEXT_BOUNDARY = 1 << 30
_MAX_RANK = (1 << 63) - 1

# Documents are keyed by id and text hash. Unit content is keyed by two 64-bit hashes.
_DOCUMENT_KEYS = ["rank", "variant"]
_CONTENT_KEYS = ["anchor", "digest"]
_UNITS_SCHEMA = "rank long, variant int, start int, end int, anchor long, digest long"
_REWRITTEN_SCHEMA = (
    "text string, removed array<struct<start: int, end: int, first_doc_id: long>>"
)


class _WordLayout(TokenizedTexts):
    """`TokenizedTexts` with the count of line ``breaks`` before each word and after the last."""

    def __init__(self, texts: pa.Array):
        super().__init__(texts)
        is_break = self.data == 0x0A
        is_break[:-1] |= (self.data[:-1] == 0x0D) & ~is_break[1:]
        next_words = self.starts.searchsorted(np.flatnonzero(is_break))
        self.breaks = np.bincount(next_words, minlength=len(self.starts) + 1)
        self.breaks[self.offsets] = _TEXT_BOUNDARY

    def hashes(self) -> np.ndarray:
        """Hash each word after Unicode NFKD normalisation and lowercasing."""
        vocabulary, codes = self.encode()
        return hash_rows(
            *unpack_binary_column(pc.utf8_lower(pc.utf8_normalize(vocabulary, "NFKD")))
        )[codes]

    def locate(self, spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index and batch-relative start and end word indices of each span."""
        rows = offsets_to_row_indices(
            lengths_to_offsets(pc.list_value_length(spans).fill_null(0).to_numpy())
        )
        starts, ends = (
            spans.flatten().field(name).to_numpy() for name in ("start", "end")
        )
        return rows, self.offsets[rows] + starts, self.offsets[rows] + ends

    def units(
        self, batch: pa.RecordBatch, starts, ends, anchors, digests
    ) -> pa.RecordBatch:
        """Build one row per unit from the batch-relative word indices ``starts`` and ``ends``."""
        rows = self.offsets.searchsorted(starts, "right") - 1
        return pa.record_batch(
            {
                **{name: batch[name].take(rows) for name in _DOCUMENT_KEYS},
                "start": (starts - self.offsets[rows]).astype(np.int32),
                "end": (ends - self.offsets[rows]).astype(np.int32),
                "anchor": anchors.view(np.int64),
                "digest": digests.view(np.int64),
            }
        )


@dataclass(frozen=True)
class _UnitSplitter:
    """Splits batches of documents into hashed units."""

    breaks: int
    min_words: int
    passage_words: int | None

    def lines_and_stretches(self, batches: Batches) -> Batches:
        for batch in rechunk_batches(batches):
            words = _WordLayout(batch["text"])
            hashes = words.hashes()
            boundaries = np.flatnonzero(words.breaks >= self.breaks)
            lines = np.flatnonzero(np.diff(boundaries) >= self.min_words)
            digests = (hash_rows(hashes, boundaries, seed)[lines] for seed in (1, 2))
            yield words.units(batch, boundaries[lines], boundaries[lines + 1], *digests)
            if self.passage_words:
                yield words.units(batch, *self._stretches(hashes, words.offsets))

    def windows(self, batches: Batches) -> Batches:
        """Expand the stretches in each document's ``spans`` into individual sliding windows."""
        for batch in rechunk_batches(batches):
            words = _WordLayout(batch["text"])
            _, starts, ends = words.locate(batch["spans"])
            counts = ends - starts - self.passage_words + 1
            starts = ranges(starts, counts)
            anchors = np.repeat(
                batch["spans"].flatten().field("anchor").to_numpy(), counts
            )
            digests = compute_rolling_hashes(words.hashes(), starts, self.passage_words)
            yield words.units(
                batch, starts, starts + self.passage_words, anchors, digests
            )

    def _stretches(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        ngram_size = max(1, self.passage_words // 3)
        ngram_hashes = compute_rolling_hashes(
            hashes, np.arange(len(hashes) - ngram_size + 1), ngram_size
        )
        # Compute the sliding-window minimum by doubling. The low 32 bits hold the minimum's index.
        index_mask = np.uint64(0xFFFFFFFF)
        minima = (ngram_hashes & ~index_mask) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        width = 1
        while step := min(width, self.passage_words - ngram_size + 1 - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        windows = ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - self.passage_words + 1, 0)
        )
        anchor_indices = minima[windows] & index_mask
        runs = run_offsets(anchor_indices)
        starts = windows[runs[:-1]]
        ends = windows[runs[1:] - 1] + self.passage_words
        digests = compute_rolling_hashes(hashes, starts, ends - starts)
        return starts, ends, ngram_hashes[anchor_indices[runs[:-1]]], digests


def remove_duplicate_spans(
    documents: DataFrame,
    unit: str = "line",
    min_words: int = 5,
    passage_words: int | None = 50,
) -> DataFrame:
    """Remove duplicate spans from ``text`` and list them in a ``removed`` column.

    Keeps only the first occurrence of each ``unit`` ("line" or "paragraph") with at least
    ``min_words`` words; shorter units are ignored because they repeat by chance. Passages of
    ``passage_words`` or more words are also deduplicated at any position; pass None to disable
    this. Matching ignores case, whitespace and Unicode compatibility forms. An occurrence is
    earlier if it has a smaller ``doc_id`` or, within a document, ends before the other starts.
    Each removed span has zero-based ``start`` and ``end`` character offsets into the original text,
    and ``first_doc_id``, the first document containing any part of it.

    All rows are returned, even if their text becomes empty. Null and blank texts are unchanged.
    Rows with the same id and text are treated as one document and get the same result. A null id
    sorts last, as the largest id. An existing ``removed`` column is replaced.
    """
    if unit not in _LINE_BREAKS_BY_UNIT:
        raise ValueError(f"unit must be one of {', '.join(_LINE_BREAKS_BY_UNIT)}")
    splitter = _UnitSplitter(_LINE_BREAKS_BY_UNIT[unit], min_words, passage_words)
    keyed_df = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_RANK)).alias("rank"),
        F.hash("text").alias("variant"),
        F.make_valid_utf8("text").alias("text"),
        F.struct("*").dropFields("text").alias("rest"),
    )
    texts = keyed_df.drop("rest")
    with scratch_table(
        texts.mapInArrow(splitter.lines_and_stretches, _UNITS_SCHEMA)
    ) as units:
        candidates = materialize(_filter_shared_anchors(units))
    candidates = materialize(_with_first_rank(candidates))
    duplicates = candidates.filter("first_rank IS NOT NULL").drop(*_CONTENT_KEYS)
    if passage_words:
        is_long = F.col("end") - F.col("start") >= passage_words
        unresolved_df = _filter_shared_anchors(
            candidates.filter(F.col("first_rank").isNull() & is_long)
        )
        candidate_docs, _ = _join_spans(
            texts, unresolved_df.select(*_DOCUMENT_KEYS, "start", "end", "anchor")
        )
        candidate_docs = candidate_docs.filter("spans IS NOT NULL")
        with scratch_table(
            candidate_docs.mapInArrow(splitter.windows, _UNITS_SCHEMA)
        ) as windows:
            duplicate_windows = _with_first_rank(windows).filter(
                "first_rank IS NOT NULL"
            )
            duplicates = duplicates.unionByName(
                materialize(duplicate_windows.drop(*_CONTENT_KEYS))
            )

    # Mark the UDF nondeterministic so that a downstream filter does not evaluate it a second time.
    rewrite_udf = F.arrow_udf(_rewrite_texts, _REWRITTEN_SCHEMA).asNondeterministic()
    unchanged_result = F.struct("text", F.array()).cast(
        StructType.fromDDL(_REWRITTEN_SCHEMA)
    )
    joined_df, unmatched_df = _join_spans(keyed_df, duplicates)
    output_cols = [name for name in documents.columns if name.lower() != "removed"]
    return (
        joined_df.select("rest", rewrite_udf("text", "spans").alias("result"))
        .union(unmatched_df.select("rest", unchanged_result))
        .select(
            *(
                F.col("result" if name == "text" else "rest")[name].alias(name)
                for name in output_cols
            ),
            "result.removed",
        )
    )


def _filter_shared_anchors(units: DataFrame) -> DataFrame:
    """Filter materialized units to those whose anchor occurs more than once.

    Both sides of this join, and of the one in `_with_first_rank`, are plain scans. This lets
    adaptive query execution split partitions skewed by a very common line or passage.
    """
    shared_anchors = materialize(
        units.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    return units.join(shared_anchors.hint("merge"), "anchor", "left_semi")


def _with_first_rank(units: DataFrame) -> DataFrame:
    """Add ``first_rank``, the rank of the first document with each materialized unit's content.

    The value is null unless the first occurrence ends before the unit starts.
    """
    first_occurrence = F.min(F.struct(*_DOCUMENT_KEYS, "end")).alias("first")
    content_stats = units.groupBy(_CONTENT_KEYS).agg(
        first_occurrence, F.count("*").alias("count")
    )
    duplicates = materialize(content_stats.filter("count > 1").drop("count"))
    is_after_first = F.col("first") <= F.struct(
        *_DOCUMENT_KEYS, F.col("start").alias("end")
    )
    return units.join(duplicates.hint("merge"), _CONTENT_KEYS, "left").select(
        *units.columns, F.when(is_after_first, F.col("first.rank")).alias("first_rank")
    )


def _join_spans(documents: DataFrame, spans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return documents joined to a nullable ``spans`` array, and documents that skip the join.

    If the join keys are small enough to broadcast, documents without spans are split off to avoid
    shuffling them. Otherwise all documents are joined and the second DataFrame is empty.
    """
    span = F.struct(*spans.drop(*_DOCUMENT_KEYS).columns)
    spans_by_doc = materialize(
        spans.groupBy(_DOCUMENT_KEYS).agg(F.collect_set(span).alias("spans"))
    )
    key_lookup = build_lookup(spans_by_doc.select(_DOCUMENT_KEYS))
    unmatched_df = documents.limit(0)
    if key_lookup.is_small:
        unmatched_df = key_lookup.join(documents, _DOCUMENT_KEYS, "left_anti")
        documents = key_lookup.join(documents, _DOCUMENT_KEYS, "left_semi")
    return (
        documents.join(spans_by_doc.hint("merge"), _DOCUMENT_KEYS, "left"),
        unmatched_df,
    )


def _rewrite_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    batches = rechunk_batches([pa.record_batch({"text": texts, "spans": spans})])
    return pa.concat_arrays(
        [_remove_spans(batch["text"], batch["spans"]) for batch in batches]
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    """Merge overlapping or adjacent word spans, and remove each with the whitespace on one side."""
    words = _WordLayout(texts)
    rows, starts, ends = words.locate(spans)
    order = np.argsort(starts)
    rows, starts, max_ends = (
        rows[order],
        starts[order],
        np.maximum.accumulate(ends[order]),
    )
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (rows[1:] != rows[:-1])
    boundaries = np.flatnonzero(is_boundary)
    first_doc_ids = reduce_rows(
        np.minimum, spans.flatten().field("first_rank").to_numpy()[order], boundaries
    )
    rows, starts, ends = (
        rows[boundaries[:-1]],
        starts[boundaries[:-1]],
        max_ends[boundaries[1:] - 1],
    )

    # Keep the side with more line breaks to preserve line and paragraph boundaries.
    breaks_before = words.breaks[starts]
    breaks_after = words.breaks[ends]
    trim_after = (breaks_after <= breaks_before) & (breaks_after != _TEXT_BOUNDARY)
    span_starts = np.where(
        breaks_before < breaks_after, words.ends[starts - 1], words.starts[starts]
    )
    span_ends = np.where(
        trim_after, words.starts[ends - ~trim_after], words.ends[ends - 1]
    )

    keep_mask = np.ones(len(words.data), bool)
    keep_mask[ranges(span_starts, span_ends - span_starts)] = False
    list_offsets = rows.searchsorted(np.arange(len(texts) + 1))
    cleaned_bytes = to_binary_column(
        words.data[keep_mask],
        words.text_offsets - lengths_to_offsets(span_ends - span_starts)[list_offsets],
    )
    text = pc.if_else(texts.is_valid(), cleaned_bytes.view(pa.string()), None)

    continuation_offsets = np.flatnonzero((words.data & 0xC0) == 0x80)
    text_starts, span_starts, span_ends = (
        (byte_offsets - continuation_offsets.searchsorted(byte_offsets)).astype(
            np.int32
        )
        for byte_offsets in (words.text_offsets[rows], span_starts, span_ends)
    )
    removed_spans = pa.StructArray.from_arrays(
        [span_starts - text_starts, span_ends - text_starts, first_doc_ids],
        ["start", "end", "first_doc_id"],
    )
    return pa.StructArray.from_arrays(
        [text, to_list_column(removed_spans, list_offsets)], ["text", "removed"]
    )
