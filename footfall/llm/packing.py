"""Best-fit bin packing of pieces into sequences, in bulk-synchronous steps.

Each step range-sorts all pending pieces together with the gaps (remaining capacity) of all open
sequences, largest first. In that order, each piece is assigned the smallest free gap that fits it.
Pieces competing for a gap are assigned by rank, with later ones taking the next larger gaps. This
is equivalent to bracket matching: gaps are opening brackets, pieces are closing brackets, and a
matched pair has the same nesting depth. Depth is a prefix sum, so the scan need not run in a single
task. The largest unassigned pieces then open new sequences and the gaps are updated for the next
step. The number of steps is logarithmic in the input size.
"""

import functools
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.ordering import long_array, with_prefix_sums
from footfall.plans.workspace import materialize

# Each step opens this fraction of the lower bound on new sequences. Deferring the rest leaves
# pieces of many sizes for the new gaps, which packs about as tightly as sequential best-fit.
_NEW_SEQUENCE_FRACTION = 0.8


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and a contiguous ``offset`` to narrow rows that have a ``length``.

    No sequence exceeds ``capacity``. Every column is shuffled in every step, so omit the token ids
    and join them back with `assemble_sequences`. Duplicate rows are packed separately, the result
    is deterministic, and empty input returns an empty result. Existing ``sequence_id`` and
    ``offset`` columns are replaced. Raises `ValueError` if a length is null or not between 1 and
    ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    pending = materialize(
        pieces.select(
            F.col("length").cast("long").alias("size"),
            F.lit(None).cast("long").alias("sequence_id"),
            F.struct("*").alias("piece"),
        )
    )
    gaps = pending.drop("piece").limit(0)
    assigned = [pending.limit(0)]
    num_sequences = 0
    while (step := _PackingStep(pending, gaps, capacity)).pieces.any():
        new_sequence_idx, num_new_sequences = step.new_sequences()
        slot_assignments = _assign_slots(pending, step.slots(gaps), step.rows)
        sequence_id = F.coalesce("sequence_id", num_sequences + new_sequence_idx).alias(
            "sequence_id"
        )
        step_result = materialize(slot_assignments.select("size", sequence_id, "piece"))
        pending = step_result.filter("sequence_id IS NULL")
        assigned.append(step_result.filter("sequence_id IS NOT NULL"))
        gaps = materialize(
            _update_gaps(gaps, assigned[-1], num_sequences, capacity, step.smallest)
        )
        num_sequences += num_new_sequences

    window = Window.partitionBy("sequence_id").orderBy(
        F.desc("size"), F.xxhash64("piece")
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return functools.reduce(DataFrame.unionByName, assigned).select(
        "piece.*",
        "sequence_id",
        (F.sum("size").over(running_window) - F.col("size")).alias("offset"),
    )


def assemble_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack the output of `tokenize_pieces` into one row per sequence.

    Returns ``sequence_id``, its token ``ids`` as bytes, and ``parts``: the ``offset``, ``length``,
    ``doc_id`` and ``piece`` of each piece, in order, from which attention masks can be built.
    """
    join_key = F.monotonically_increasing_id().alias("key")
    keyed = materialize(pieces.select("doc_id", "piece", "length", "ids", join_key))
    assignments = pack_pieces(keyed.drop("ids"), capacity).select(
        "key", "sequence_id", "offset"
    )
    part_struct = F.struct("offset", "length", "doc_id", "piece", "ids")
    return (
        keyed.join(assignments, "key")
        .groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(part_struct)).alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.transform("parts", lambda part: part.dropFields("ids")).alias("parts"),
        )
    )


class _PackingStep:
    """Plans one step's slots and new sequences from histograms of piece and gap sizes."""

    def __init__(self, pending: DataFrame, gaps: DataFrame, capacity: int):
        self.capacity = capacity
        self.sizes = np.arange(capacity + 1)
        self.pieces, self.gaps = histograms = np.zeros((2, capacity + 1), np.int64)
        combined = pending.select(F.lit(0).alias("kind"), "size").union(
            gaps.select(F.lit(1), "size")
        )
        size = F.when(F.col("size").between(1, capacity), F.col("size")).otherwise(0)
        for kind, length, count in combined.groupBy("kind", size).count().collect():
            histograms[kind, length] = count
        if self.pieces[0]:
            raise ValueError(f"every length must be between 1 and {capacity}")
        piece_sizes = np.flatnonzero(self.pieces)
        self.smallest = int(piece_sizes.min(initial=capacity))
        self.largest = int(piece_sizes.max(initial=1))

        # Split large gaps into slots that fit any piece, so a gap can take several pieces per step.
        # Stop raising the number of slots per gap once there are enough for every piece.
        slots_per_gap = self.sizes // self.largest
        max_slots = 1
        while (
            max_slots < slots_per_gap[-1]
            and self.gaps @ np.minimum(slots_per_gap, max_slots) < self.pieces.sum()
        ):
            max_slots *= 2
        self._extra_slots = np.clip(slots_per_gap, 1, max_slots) - 1
        self._slots = np.zeros(capacity + 1, np.int64)
        np.add.at(self._slots, self.sizes - self._extra_slots * self.largest, self.gaps)
        self._slots[self.largest] += self.gaps @ self._extra_slots
        self.rows = int(self.pieces.sum() + self._slots.sum())

    def slots(self, gaps: DataFrame) -> DataFrame:
        """Split each gap into slots that hold one piece each."""
        num_extra = long_array(self._extra_slots.tolist())[F.col("size")].cast("int")
        extra_sizes = F.array_repeat(F.lit(self.largest).cast("long"), num_extra)
        slot_sizes = F.array_append(
            extra_sizes, F.col("size") - num_extra * self.largest
        )
        return gaps.select(F.explode(slot_sizes).alias("size"), "sequence_id")

    def new_sequences(self) -> tuple[Column, int]:
        """Return each unassigned piece's new sequence index and the number of sequences opened.

        The index is 0-based, or null if the piece stays pending. The largest pieces go first.
        Groups of ``n`` pieces with consecutive ``rank`` share a sequence if all are in the size
        class between ``capacity / (n + 1)`` and ``capacity / n``.
        """
        slot_deficit = np.maximum(
            _reverse_cumsum(self.pieces) - _reverse_cumsum(self._slots), 0
        )
        cum_unassigned = np.append(np.maximum.accumulate(slot_deficit[::-1])[::-1], 0)
        pieces_per_sequence = self.capacity // np.maximum(self.sizes, 1)
        first_rank = cum_unassigned[self.capacity // pieces_per_sequence + 1]
        class_counts = np.bincount(
            pieces_per_sequence, -np.diff(cum_unassigned)
        ).astype(np.int64)
        sequence_counts = -(-class_counts // np.maximum(self.sizes, 1))
        first_sequence = (np.cumsum(sequence_counts) - sequence_counts)[
            pieces_per_sequence
        ]
        num_new = int(
            min(
                sequence_counts[1]
                or math.ceil(_NEW_SEQUENCE_FRACTION * self._needed()),
                sequence_counts.sum(),
            )
        )

        def get_by_size(values: np.ndarray) -> Column:
            return long_array(values.tolist())[F.col("size")]

        idx_in_class = F.call_function(
            "div",
            F.col("rank") - get_by_size(first_rank),
            get_by_size(pieces_per_sequence),
        )
        sequence_idx = get_by_size(first_sequence) + idx_in_class
        return F.when(sequence_idx < num_new, sequence_idx), num_new

    def _needed(self) -> int:
        """Return a lower bound on new sequences from the piece volume and count above each size."""
        volume_bound = (
            _reverse_cumsum((self.pieces - self.gaps) * self.sizes).max()
            / self.capacity
        )
        cum_pieces = _reverse_cumsum(self.pieces)
        cum_gaps = _reverse_cumsum(self.gaps)
        count_bounds = (
            (cum_pieces[size] - cum_gaps[size::size].sum()) / (self.capacity // size)
            for size in np.flatnonzero(self.pieces)
        )
        return math.ceil(max(0, volume_bound, *count_bounds))


def _reverse_cumsum(counts: np.ndarray) -> np.ndarray:
    """Return suffix sums: for each size, the total for that size and all larger ones."""
    return np.cumsum(counts[::-1])[::-1]


def _assign_slots(pending: DataFrame, slots: DataFrame, row_count: int) -> DataFrame:
    """Assign each piece its slot's ``sequence_id``, or else a ``rank`` among unassigned pieces."""
    events = slots.unionByName(pending, allowMissingColumns=True)
    is_piece = F.col("sequence_id").isNull()
    order = [-F.col("size"), is_piece]
    delta = F.when(is_piece, -1).otherwise(1)
    with_depth = with_prefix_sums(
        events,
        [*order, F.xxhash64("sequence_id", "piece")],
        {"depth": delta},
        row_count,
    )
    # At a given depth, slots and pieces alternate, with at most one of each per size.
    depth_window = Window.partitionBy(
        F.col("depth") + F.greatest(delta, F.lit(0))
    ).orderBy(order)
    return with_depth.select(
        "size",
        "piece",
        F.lag("sequence_id").over(depth_window).alias("sequence_id"),
        (-F.col("depth")).alias("rank"),
    ).filter(F.col("piece").isNotNull())


def _update_gaps(
    gaps: DataFrame,
    assigned: DataFrame,
    first_new_id: int,
    capacity: int,
    min_piece_size: int,
) -> DataFrame:
    """Return each sequence's remaining capacity, dropping gaps smaller than ``min_piece_size``."""
    deltas = gaps.union(assigned.select(-F.col("size"), "sequence_id"))
    new_capacity = F.when(F.col("sequence_id") >= first_new_id, capacity).otherwise(0)
    remaining = deltas.groupBy("sequence_id").agg(
        (F.sum("size") + new_capacity).alias("size")
    )
    return remaining.filter(F.col("size") >= min_piece_size).select(
        "size", "sequence_id"
    )
