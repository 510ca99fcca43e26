"""Near-duplicate embedding detection using random-hyperplane LSH (Charikar, 2002).

Identical vectors are deduplicated first. In each of several hash tables, the distinct vectors are
bucketed by the signs of their random projections. Exact cosine similarity within each bucket
determines the edges of a graph, which is split into connected components. Each vector's degree is
then computed within its component, so a pair is counted once however many buckets it shares.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import Batches, to_list_column, splitmix64
from footfall.llm.stars import find_connected_components
from footfall.llm.tables import checkpoint_and_count, build_lookup
from footfall.llm.tiles import (
    SimilarityPredicate,
    deduplicate_groups,
    link_within_groups,
    map_tiles,
    find_shared_buckets,
    get_tile_slices,
    build_candidate_tiles,
)
from footfall.llm.vectors import cosine_similarity, to_unit_vectors, is_valid_vector
from footfall.plans.workspace import materialize

_MIN_BITS = 16
# A vector is shuffled to every bucket it shares. 32 buckets per row keep random collisions rare.
_EXTRA_BITS = 5
_HASH_BATCH_ROWS = 1024


def choose_lsh_params(
    num_rows: int, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Return table and bit counts that give far more buckets than rows and meet ``miss_rate``."""
    num_bits = max(_MIN_BITS, num_rows.bit_length() + _EXTRA_BITS)
    collision_prob = (1 - math.acos(threshold) / math.pi) ** num_bits
    return math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)), num_bits


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float,
    within: str | None = None,
    miss_rate: float = 1e-6,
    block_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``embeddings``.

    Two rows match if their ``embedding`` cosine similarity is at least ``threshold`` and, when
    ``within`` is given, they have the same non-null value in that column. There are no false
    positives, and a pair exactly at the threshold is missed with probability ``miss_rate``
    regardless of table size. Each component is identified by its smallest id, which is the one
    kept. Tasks compare at most two blocks of about ``block_rows`` vectors at a time; larger buckets
    are split, never truncated.

    Null vectors, zero vectors and vectors with null or non-finite elements never match. Neither do
    rows with a null id, whose component is null. Vectors of different lengths never match each
    other. Duplicate rows are all returned and count as matches of one another.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must be between 0 and 1")
    blocking_key = F.col(within) if within else F.lit(0)
    vector = F.col("embedding")
    is_eligible = (
        is_valid_vector(vector) & blocking_key.isNotNull() & F.col("vec_id").isNotNull()
    )
    hashed_df = embeddings.select(
        F.col("vec_id").cast("long"),
        vector.alias("vector"),
        F.xxhash64(blocking_key, F.array_size(vector)).alias("scope"),
        F.when(is_eligible, F.xxhash64(blocking_key, vector)).alias("digest"),
        F.xxhash64(F.reverse(vector)).alias("check"),
    )
    distinct_df, num_distinct = checkpoint_and_count(
        hashed_df.filter("digest IS NOT NULL")
        .groupBy("digest", "check", "scope", "vector")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )
    points = distinct_df.select(
        "id", "scope", "vector", "copies", F.lit(1).alias("weight")
    )

    def build_similarity_predicate(batch: pa.RecordBatch) -> SimilarityPredicate:
        unit_vectors = to_unit_vectors(batch["vector"])
        return (
            lambda left, right: np.einsum(
                "ij,ij->i", unit_vectors[left], unit_vectors[right]
            )
            >= threshold
        )

    buckets = _lsh_buckets(*choose_lsh_params(num_distinct, threshold, miss_rate), seed)
    shared_buckets = find_shared_buckets(
        materialize(points.select("id", buckets.alias("buckets")))
    )
    candidates = build_lookup(deduplicate_groups(shared_buckets)).join(
        points, ["id"], hot=[]
    )
    components = find_connected_components(
        link_within_groups(candidates, build_similarity_predicate, block_rows)
    )
    clustered_df = components.join(points, ["id"], hot=[]).withColumnRenamed(
        "component", "group"
    )
    degrees = _count_links(materialize(clustered_df), threshold, block_rows)

    duplicate_lookup = build_lookup(
        distinct_df.join(degrees, "id", "left")
        .filter("copies > 1 OR links > 0")
        .select(
            "digest",
            "check",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("group", "id").alias("component"),
        )
    )
    component_id = F.coalesce("component", "vec_id")
    return duplicate_lookup.join(
        hashed_df.drop("vector"), ["digest", "check"], "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _lsh_buckets(num_tables: int, num_bits: int, seed: int) -> Column:
    """Return one bucket key per table from its index, ``scope`` and ``vector`` projection signs."""

    @F.arrow_udf("array<long>")
    def compute_bucket_keys(vectors: pa.Array, scopes: pa.Array) -> pa.Array:
        unit_vectors = to_unit_vectors(vectors)
        # Sample one dimension at a time so that a vector's hyperplanes do not depend on its batch.
        planes = np.random.RandomState(seed).standard_normal(
            (unit_vectors.shape[1], num_tables * num_bits)
        )
        signatures = [
            (chunk @ planes > 0).reshape(-1, num_tables, num_bits)
            @ (1 << np.arange(num_bits))
            for chunk in np.split(
                unit_vectors,
                range(_HASH_BATCH_ROWS, len(unit_vectors), _HASH_BATCH_ROWS),
            )
        ]
        keys = splitmix64(
            np.concatenate(signatures) * num_tables + np.arange(num_tables)
        ).view(np.int64)
        keys ^= scopes.to_numpy()[:, None]
        return to_list_column(
            keys.ravel(), num_tables * np.arange(len(unit_vectors) + 1)
        )

    return compute_bucket_keys("vector", "scope")


def _count_links(
    clustered_df: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return each ``id`` with its ``group`` and ``links``, the total copies of its neighbors.

    By the triangle inequality, vectors within half the threshold angle of their component's
    representative all match each other, so this dense core needs no pairwise comparisons.
    """
    representatives = clustered_df.filter("id = `group`").select(
        "group", F.col("vector").alias("centre")
    )
    similarity = cosine_similarity(F.col("vector"), F.col("centre"))
    is_core = similarity.between(math.cos(math.acos(threshold) / 2) + 1e-12, 1 + 1e-12)
    members = materialize(
        build_lookup(representatives.dropDuplicates(["group"]))
        .join(clustered_df, ["group"])
        .select(
            *clustered_df.columns, F.coalesce(is_core, F.lit(False)).alias("settled")
        )
    )
    core_df = members.filter("settled")
    core_sizes = build_lookup(
        core_df.groupBy("group").agg(F.sum("copies").alias("crowd"))
    )
    core_degrees = core_sizes.join(core_df, ["group"]).select(
        "id", "group", F.col("crowd") - F.col("copies")
    )

    def count_tile_links(batch: pa.RecordBatch) -> Batches:
        unit_vectors = to_unit_vectors(batch["vector"])
        copies = batch["copies"].to_numpy()
        degrees = np.zeros(batch.num_rows, np.int64)
        for left, right in get_tile_slices(batch):
            is_match = unit_vectors[left] @ unit_vectors[right].T >= threshold
            if left == right:
                is_match = np.triu(is_match, 1)
            degrees[left] += is_match @ copies[right]
            degrees[right] += copies[left] @ is_match
        yield batch.select(["id", "group"]).append_column("links", pa.array(degrees))

    tiles = build_candidate_tiles(members, block_rows)
    tile_degrees = map_tiles(tiles, count_tile_links, "id long, group long, links long")
    return (
        tile_degrees.union(core_degrees)
        .groupBy("id")
        .agg(F.min("group").alias("group"), F.sum("links").alias("links"))
    )
