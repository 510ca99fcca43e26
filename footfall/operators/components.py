"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.lookup import Lookup, estimate_row_bytes
from footfall.plans.workspace import materialize, materialize_with_metrics

Batches = Iterator[pa.RecordBatch]


def connected_components(edges: DataFrame, chunk_rows: int = 500_000) -> DataFrame:
    """Return ``vertex`` and ``component`` for the non-null strings in ``source`` and ``target``.

    A component is identified by one of its vertices. Each iteration runs union-find locally on
    chunks of about ``chunk_rows`` edges, then merges every vertex into its local root with the
    lowest hash. The graph shrinks by a constant factor per iteration even along chains, and the
    edges of a high-degree vertex never have to be processed in a single task.
    """
    mappings = []
    for seed in itertools.count():
        ranked = edges.select(
            "source", "target", _hash_rank("source", seed), _hash_rank("target", seed)
        )
        # Chunks depend on row order, so materialize to avoid mixing output across task retries.
        roots = materialize(
            ranked.mapInArrow(
                _make_root_finder(chunk_rows), "vertex string, root string"
            )
        )
        assignments = roots.groupBy("vertex").agg(
            F.min_by("root", F.struct(_hash_rank("root", seed), "root")).alias(
                "component"
            ),
            (F.min("root") != F.max("root")).alias("is_bridge"),
        )
        assignments, metrics = materialize_with_metrics(
            assignments,
            size=F.sum(estimate_row_bytes(assignments)),
            bridges=F.count_if("is_bridge"),
        )
        mappings.append(Lookup(assignments.drop("is_bridge"), metrics["size"] or 0))
        if not metrics["bridges"]:
            break
        edges = _contract_edges(roots, mappings[-1])

    # Propagate labels from the final, smallest graph back to the original vertices.
    labels = mappings.pop()
    while mappings:
        previous_mapping = mappings.pop().rows.toDF("member", "vertex")
        resolved = labels.join(previous_mapping, ["vertex"], "left")
        labels = Lookup.of(
            resolved.select("member", F.coalesce("component", "vertex")).toDF(
                "vertex", "component"
            )
        )
    return labels.rows


def _hash_rank(vertex_col: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), vertex_col).alias(f"{vertex_col}_rank")


def _contract_edges(roots: DataFrame, mapping: Lookup) -> DataFrame:
    """Map both endpoints of each edge to their components, dropping self-loops and duplicates."""
    source_mapped = (
        mapping.join(roots, ["vertex"])
        .select("component", "root")
        .toDF("source", "vertex")
    )
    contracted = mapping.join(source_mapped, ["vertex"]).filter(
        F.col("source") != F.col("component")
    )
    return contracted.select("source", F.col("component").alias("target")).distinct()


def _make_root_finder(chunk_rows: int) -> Callable[[Batches], Batches]:
    """Build a self-contained ``mapInArrow`` function that finds each vertex's root per chunk."""

    def find_roots(chunk: pa.Table) -> Batches:
        endpoints = pa.chunked_array(chunk["source"].chunks + chunk["target"].chunks)
        encoded = endpoints.combine_chunks().dictionary_encode()
        codes = encoded.indices.to_numpy()
        ranks = np.empty(len(encoded.dictionary), np.int64)
        ranks[codes] = np.concatenate([chunk["source_rank"], chunk["target_rank"]])
        rank_order = np.argsort(ranks)
        pairs = np.argsort(rank_order)[codes].reshape(2, -1)
        # Vectorized union-find: link each root to a smaller neighbour, then compress paths.
        parent = np.arange(len(ranks))
        while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
            np.minimum.at(parent, pairs.max(axis=0), pairs.min(axis=0))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            pairs = parent[pairs]
        vertices = encoded.dictionary.take(rank_order)
        yield pa.record_batch({"vertex": vertices, "root": vertices.take(parent)})

    def process_partition(batches: Batches) -> Batches:
        buffer, row_count = [], 0
        for batch in batches:
            buffer.append(batch)
            row_count += batch.num_rows
            if row_count >= chunk_rows:
                yield from find_roots(pa.Table.from_batches(buffer))
                buffer, row_count = [], 0
        if row_count:
            yield from find_roots(pa.Table.from_batches(buffer))

    return process_partition
