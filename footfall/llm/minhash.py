"""Near-duplicate document detection with MinHash LSH.

Documents with identical shingle sets are deduplicated first. The rest are hashed into LSH buckets,
one per signature band. Within a bucket, documents with similar signatures are linked into candidate
clusters. Pairs within a cluster are then verified on the full shingle sets, so each text is
shuffled once rather than once per band. Both the candidate clusters and the final components are
computed with the large-star/small-star connected components algorithm.
"""

import functools
import itertools
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    Batches,
    to_binary_column,
    rechunk_batches,
    hash_rows,
    to_list_column,
    splitmix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    unpack_binary_column,
    ranges,
    reduce_rows,
)
from footfall.llm.stars import find_connected_components
from footfall.llm.tables import build_lookup
from footfall.llm.tiles import (
    SimilarityPredicate,
    link_within_groups,
    find_shared_buckets,
)
from footfall.llm.words import TokenizedTexts, compute_rolling_hashes
from footfall.plans.workspace import materialize

# When sizing blocks, this many bytes of text count as one additional row.
_ROW_BYTES = 4 << 10
# Standard deviations by which a true match's signature similarity may fall below the threshold.
_SIGNATURE_SLACK = 4.5


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A shingle is
    ``shingle_words`` consecutive words. A shorter text has one shingle, and a text without words
    has none and never matches. A pair with similarity ``s`` shares no bucket with probability
    ``(1 - s**band_rows)**bands``: by default 0.00006 at 0.8, and 0.0000003 at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 6
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each text as a ragged array."""
        words = TokenizedTexts(pc.ascii_lower(texts))
        vocabulary, codes = words.encode()
        word_counts = np.diff(words.offsets)
        shingle_widths = np.minimum(word_counts, self.shingle_words)
        shingle_counts = word_counts - shingle_widths + (word_counts > 0)
        hashes = compute_rolling_hashes(
            hash_rows(*unpack_binary_column(vocabulary))[codes],
            ranges(words.offsets[:-1], shingle_counts),
            np.repeat(shingle_widths, shingle_counts),
        )
        offsets = lengths_to_offsets(shingle_counts)
        for start, end in itertools.pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = hashes[1:] != hashes[:-1]
        is_first[offsets[:-1][shingle_counts > 0]] = True
        return hashes[is_first], lengths_to_offsets(is_first)[offsets]

    def minima(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash values using a multiply-add-shift universal hash family."""
        num_hashes = self.bands * self.band_rows
        hash_params = splitmix64(np.arange(2 * num_hashes) + (self.seed << 32)).reshape(
            num_hashes, 2
        )
        keys = hashes >> np.uint64(32)
        values = np.empty_like(hashes)
        min_hashes = np.empty((len(offsets) - 1, num_hashes), np.uint64)
        for column, (multiplier, addend) in enumerate(hash_params):
            np.multiply(keys, multiplier, out=values)
            values += addend
            min_hashes[:, column] = reduce_rows(np.minimum, values, offsets)
        return min_hashes >> np.uint64(32)

    def sketch(self, batches: Batches) -> Batches:
        """Yield each text's shingle count, shingle set digest, LSH buckets and signature.

        The signature keeps one byte of each MinHash value.
        """
        for batch in rechunk_batches(batches, 512 << 10):
            hashes, offsets = self.shingle_sets(batch["text"])
            min_hashes = self.minima(hashes, offsets).ravel()
            band_hashes = hash_rows(
                min_hashes, np.arange(0, len(min_hashes) + 1, self.band_rows)
            )
            buckets = band_hashes.view(np.int64) ^ np.tile(
                np.arange(self.bands), batch.num_rows
            )
            checksums = [
                reduce_rows(np.add, terms, offsets)
                for terms in (hashes, splitmix64(hashes))
            ]
            row_offsets = np.arange(batch.num_rows + 1)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_shingles": np.diff(offsets),
                    "digest": to_binary_column(
                        np.column_stack(checksums).ravel(), 2 * row_offsets
                    ),
                    "buckets": to_list_column(buckets, self.bands * row_offsets),
                    "signature": to_binary_column(
                        min_hashes.astype(np.uint8),
                        self.bands * self.band_rows * row_offsets,
                    ),
                }
            )

    def match_signatures(self, batch: pa.RecordBatch) -> SimilarityPredicate:
        """Build a predicate that selects candidate pairs by signature similarity."""
        signatures = unpack_binary_column(batch["signature"])[0].reshape(
            batch.num_rows, -1
        )
        expected = signatures.shape[1] * self.threshold
        min_matches = expected - _SIGNATURE_SLACK * math.sqrt(
            expected * (1 - self.threshold)
        )
        return (
            lambda left, right: (signatures[left] == signatures[right]).sum(axis=1)
            >= min_matches
        )

    def match_sets(self, batch: pa.RecordBatch) -> SimilarityPredicate:
        """Build a predicate that checks exact Jaccard similarity using integer arithmetic."""
        hashes, offsets = self.shingle_sets(batch["text"])
        sizes = np.diff(offsets)
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        # Salt shingles by tile so that the left rows of all tiles can share one membership mask.
        salts = splitmix64(batch["tile"].to_numpy())[offsets_to_row_indices(offsets)]
        encoded = pa.array(hashes ^ salts).dictionary_encode()
        shingle_ids = encoded.indices.to_numpy()
        mask = np.zeros(len(encoded.dictionary), np.int32)

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            pivots = np.unique(left)
            pivot_shingles = shingle_ids[ranges(offsets[pivots], sizes[pivots])]
            mask[pivot_shingles] = 1
            hits = mask[shingle_ids[ranges(offsets[right], sizes[right])]]
            mask[pivot_shingles] = 0
            intersection = reduce_rows(
                np.add, hits, lengths_to_offsets(sizes[right])
            ).astype(np.int64)
            union = sizes[left] + sizes[right] - intersection
            return intersection * threshold.denominator >= union * threshold.numerator

        return is_similar


def find_near_duplicates(
    documents: DataFrame, minhash: MinHash, block_rows: int = 1024
) -> DataFrame:
    """Group documents into connected components of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row. The
    component id is its smallest document id, and that document is the one kept. Tasks compare at
    most two blocks of about ``block_rows`` documents at a time; larger buckets are split, never
    truncated.

    A null or blank text forms its own component. A row with a null id never matches, has a null
    component and is kept. Rows that share an id count as one document, and all are returned.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    schema = (
        "id long, n_shingles long, digest binary, buckets array<long>, signature binary"
    )
    sketches = materialize(texts.mapInArrow(minhash.sketch, schema))
    is_eligible = F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    canonical_lookup = build_lookup(
        sketches.filter(is_eligible)
        .groupBy("digest")
        .agg(F.min("id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    annotated = canonical_lookup.join(sketches, ["digest"], "left", is_eligible)
    canonical_id = F.coalesce("original", "id")
    # Duplicate rows share a digest, so only canonical rows with copies need the distinct() shuffle.
    deduplicated = annotated.filter(is_eligible & F.col("original").isNull()).union(
        annotated.filter("id = original").distinct()
    )
    deduplicated = materialize(deduplicated.select("id", "buckets", "signature"))

    find_edges = functools.partial(link_within_groups, block_rows=block_rows)
    bucketed = find_shared_buckets(deduplicated).join(
        deduplicated.drop("buckets"), "id"
    )
    clusters = find_connected_components(
        find_edges(bucketed.withColumn("weight", F.lit(1)), minhash.match_signatures)
    )
    weight = 1 + F.floor(F.octet_length("text") / _ROW_BYTES)
    candidates = (
        clusters.join(
            texts.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]")), ["id"], hot=[]
        )
        .select(F.col("component").alias("group"), "id", "text", weight.alias("weight"))
        .distinct()
    )
    components = find_connected_components(find_edges(candidates, minhash.match_sets))

    id_mapping = annotated.select(
        F.col("id").alias("doc_id"), "n_shingles", canonical_id.alias("id")
    )
    component_id = F.coalesce("component", "id")
    return components.join(id_mapping, ["id"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep one full row per `find_near_duplicates` component, even if that row is duplicated."""
    dedup_status = (
        find_near_duplicates(documents, minhash)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    )
    duplicate_ids = build_lookup(
        dedup_status.filter("NOT kept OR rows > 1").drop("rows")
    )
    repeated_canonical_ids = build_lookup(duplicate_ids.rows.filter("kept"))
    unique_docs = duplicate_ids.join(documents, ["doc_id"], "left_anti", hot=[])
    if not repeated_canonical_ids.size:
        return unique_docs
    repeated_docs = repeated_canonical_ids.join(
        documents, ["doc_id"], "left_semi", hot=[]
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id"]))
