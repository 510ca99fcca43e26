"""Compare rows within arbitrarily large groups in bounded-size tasks, without materializing pairs.

*Members* are rows with a ``group``, an ``id``, a ``weight`` (1 for a row of typical size) and any
columns the comparison needs. Groups are split into blocks of bounded weight. A *tile* is one unit
of comparison work: a block against itself (``side`` 0), or one block (-1) against another (1).
"""

import itertools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import Batches, offsets_to_row_indices, run_offsets
from footfall.llm.tables import build_lookup
from footfall.plans.workspace import materialize

# Returns a similarity mask for pairs of row indices. In each call, a tile's pairs share a left row.
SimilarityPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
Matcher = Callable[[pa.RecordBatch], SimilarityPredicate]

_BATCH_BYTES = 1 << 20
_NUM_REPRESENTATIVES = 4


def find_shared_buckets(bucketed_df: DataFrame) -> DataFrame:
    """Explode ``buckets`` into (``id``, ``group``) rows, keeping buckets with more than one row."""
    memberships = bucketed_df.select("id", F.explode("buckets").alias("group"))
    shared_buckets = build_lookup(
        memberships.groupBy("group").count().filter("count > 1").select("group")
    )
    return shared_buckets.join(memberships, ["group"], "left_semi")


def deduplicate_groups(memberships: DataFrame) -> DataFrame:
    """Filter (``id``, ``group``) rows to one group per distinct set of ids.

    Near-duplicates collide in many buckets but only need to be compared in one.
    """
    memberships = materialize(memberships)
    digest = F.sum(F.xxhash64("id").cast("decimal(20)")).alias("digest")
    fingerprints = memberships.groupBy("group").agg(F.min("id").alias("first"), digest)
    unique_groups = fingerprints.groupBy("first", "digest").agg(
        F.min("group").alias("group")
    )
    return build_lookup(unique_groups.select("group")).join(
        memberships, ["group"], "left_semi"
    )


def link_within_groups(
    members: DataFrame, matcher: Matcher, block_rows: int
) -> DataFrame:
    """Return (``id``, ``root``) edges with the same components as all similar pairs within groups.

    The first pass clusters each block independently, with a few representatives replicated to every
    block of their group. Members linked to the group's most frequent root are already connected, so
    the second pass, across blocks, skips pairs of those members. A large group of near-duplicates
    therefore takes linear work, and no pair that could merge two components is missed.
    """
    members = materialize(members)
    representatives = (
        F.min_by("id", F.xxhash64(F.lit(seed), "id"))
        for seed in range(_NUM_REPRESENTATIVES)
    )
    large_groups = build_lookup(
        members.groupBy("group")
        .agg(
            _blocks(F.lit(True), block_rows).alias("blocks"),
            F.array(*representatives).alias("envoys"),
        )
        .filter("blocks > 1")
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    is_representative = F.coalesce(
        F.array_contains("envoys", F.col("id")), F.lit(False)
    )
    block_ids = F.when(
        is_representative, F.sequence(F.lit(0), num_blocks - 1)
    ).otherwise(F.array(_assign_block(num_blocks)))
    diagonal_tiles = (
        large_groups.join(members, ["group"], "left")
        .select(
            *members.columns,
            (~is_representative).alias("is_local"),
            F.explode(block_ids).alias("block"),
        )
        .withColumns(
            {
                "tile": F.xxhash64("group", "block"),
                "side": F.lit(0),
                "root": F.col("id"),
            }
        )
    )
    edges = _link_within_tiles(diagonal_tiles, matcher, "is_local", "id")
    if not large_groups.size:
        return edges.select("id", "root")

    edges = materialize(edges)
    top_roots = build_lookup(
        large_groups.join(edges, ["group"], "left_semi")
        .groupBy("group", "root")
        .count()
        .groupBy("group")
        .agg(F.max_by("root", "count").alias("popular"))
    )
    candidates = large_groups.join(members, ["group"], "left_semi").join(
        edges, ["group", "id"], "left"
    )
    root = F.coalesce("root", "id")
    candidates = top_roots.join(candidates, ["group"], "left").select(
        *members.columns,
        root.alias("root"),
        root.eqNullSafe(F.col("popular")).alias("settled"),
    )
    cross_block_edges = _link_within_tiles(
        build_candidate_tiles(materialize(candidates), block_rows), matcher, "id"
    )
    return edges.union(cross_block_edges).select("id", "root")


def build_candidate_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Build tiles covering each pair in a group exactly once, unless both rows are ``settled``."""
    is_settled = F.col("settled")
    num_unsettled_blocks = F.col("loose_blocks")
    block_counts = build_lookup(
        members.groupBy("group")
        .agg(
            _blocks(~is_settled, block_rows).alias("loose_blocks"),
            _blocks(is_settled, block_rows).alias("settled_blocks"),
        )
        .filter(num_unsettled_blocks > 0)
    )
    settled_block_id = num_unsettled_blocks + _assign_block(F.col("settled_blocks"))
    block_id = F.when(is_settled, settled_block_id).otherwise(
        _assign_block(num_unsettled_blocks)
    )
    num_paired_blocks = num_unsettled_blocks + F.when(is_settled, 0).otherwise(
        F.col("settled_blocks")
    )
    return (
        block_counts.join(members, ["group"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)))
        .select(
            *members.columns,
            F.xxhash64(
                "group", F.least(block_id, "other"), F.greatest(block_id, "other")
            ).alias("tile"),
            F.signum(block_id - F.col("other")).cast("int").alias("side"),
        )
    )


def map_tiles(
    tiles: DataFrame,
    func: Callable[[pa.RecordBatch], Batches],
    schema: str,
    *sort_cols: str
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles, each sorted by ``side`` and ``sort_cols``."""

    def process_partition(batches: Batches) -> Batches:
        buffer = []
        for batch in batches:
            tile_ids = batch["tile"].to_numpy()
            starts = run_offsets(tile_ids)[:-1]
            if buffer and buffer[-1]["tile"][-1].as_py() == tile_ids[0]:
                starts = starts[1:]
            target_rows = max(1, _BATCH_BYTES * batch.num_rows // batch.nbytes)
            offset = 0
            for start in starts[run_offsets(starts // target_rows)[:-1]]:
                if buffer or start:
                    yield from func(
                        pa.concat_batches(
                            [*buffer, batch.slice(offset, start - offset)]
                        )
                    )
                buffer, offset = [], start
            buffer.append(batch.slice(offset))
        if buffer:
            yield from func(pa.concat_batches(buffer))

    partitioned_df = tiles.repartition("tile").sortWithinPartitions(
        "tile", "side", *sort_cols
    )
    return partitioned_df.mapInArrow(process_partition, schema)


def get_tile_slices(batch: pa.RecordBatch) -> list[tuple[slice, slice]]:
    """Return each tile's left and right row slices, which are equal for a single-block tile."""
    sides = batch["side"].to_numpy()
    slices = []
    for start, end in itertools.pairwise(run_offsets(batch["tile"].to_numpy())):
        right_start, left_end = start + sides[start:end].searchsorted([0, 1])
        slices.append((slice(start, left_end), slice(right_start, end)))
    return slices


def _blocks(condition: Column, block_rows: int) -> Column:
    return F.ceil(F.sum(F.when(condition, F.col("weight")).otherwise(0)) / block_rows)


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), F.greatest(num_blocks, F.lit(1)))


def _link_within_tiles(
    tiles: DataFrame, matcher: Matcher, *sort_cols: str
) -> DataFrame:
    """Link each row to the first row of its connected component within the tile."""

    def build_edges(batch: pa.RecordBatch) -> Batches:
        roots = _find_local_roots(batch, matcher(batch))
        non_root_rows = np.flatnonzero(roots != np.arange(len(roots)))
        edges = batch.select(["group", "id"]).take(non_root_rows)
        yield edges.append_column("root", batch["id"].take(roots[non_root_rows]))

    return map_tiles(tiles, build_edges, "group long, id long, root long", *sort_cols)


def _find_local_roots(
    batch: pa.RecordBatch, is_similar: SimilarityPredicate
) -> np.ndarray:
    """Run union-find on all tiles at once. Rows of a tile with the same ``root`` start connected.

    Each left row in turn is compared with the subsequent right rows outside its component.
    """
    sides = batch["side"].to_numpy()
    offsets = run_offsets(batch["tile"].to_numpy())
    tile_starts = offsets[offsets_to_row_indices(offsets)]
    root_codes = np.unique(batch["root"].to_numpy(), return_inverse=True)[1]
    labels = np.unique(tile_starts * batch.num_rows + root_codes, return_inverse=True)[
        1
    ]
    candidates = np.flatnonzero(sides >= 0)
    for pivot_offset in itertools.count():
        pivots = np.minimum(tile_starts[candidates] + pivot_offset, candidates)
        is_active = (pivots < candidates) & (sides[pivots] <= 0)
        pivots = pivots[is_active]
        candidates = candidates[is_active]
        if not len(candidates):
            break
        is_disconnected = labels[pivots] != labels[candidates]
        if is_disconnected.any():
            left = pivots[is_disconnected]
            right = candidates[is_disconnected]
            matches = is_similar(left, right)
            label_map = np.arange(batch.num_rows)
            label_map[labels[right[matches]]] = labels[left[matches]]
            labels = label_map[labels]
    _, first_rows, inverse = np.unique(labels, return_index=True, return_inverse=True)
    return first_rows[inverse]
