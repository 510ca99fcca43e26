"""Approximate nearest neighbours on shifted Hilbert curves (Liao, Lopez and Leutenegger, 2001).

Each curve uses its own random projection of the vectors and a randomly shifted grid. All vectors
are range-sorted along every curve. A query is compared with a window of vectors around its position
on each curve, and the top candidates from all windows are merged and ranked by exact distance.

The required window size depends on the data: small for clustered or intrinsically low-dimensional
vectors, large for near-random ones. It is therefore calibrated against a brute-force search on a
sample of the queries.
"""

import itertools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    Batches,
    to_list_column,
    unpack_list_column,
    ranges,
    run_offsets,
)
from footfall.llm.hilbert import hilbert_index
from footfall.llm.ordering import with_prefix_sums
from footfall.llm.tables import build_lookup
from footfall.llm.tiles import map_tiles, get_tile_slices
from footfall.llm.vectors import is_valid_vector, matrix
from footfall.operators.ranking import top_n, top_n_per_group
from footfall.plans.workspace import materialize, materialize_with_metrics
from footfall.sources.tables import create_local_table

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_AXES = 15
_KEY_BITS = 60
_MAX_AXIS_BITS = 12
# Maximum grid shift, as a fraction of the vectors along an axis.
_SHIFT = 0.25
_MIN_WINDOW = 16
_MAX_PAGE_ROWS = 4096
_QUERIES_PER_TILE = 4096
_QUERY_BATCH_SIZE = 128


class ShiftedCurves:
    """Hilbert curves with grid boundaries at sample quantiles, so that cells are balanced."""

    def __init__(self, sample: np.ndarray, count: int, seed: int):
        rng = np.random.default_rng(seed)
        num_axes = min(_AXES, sample.shape[1])
        self._bits = min(_KEY_BITS // num_axes, _MAX_AXIS_BITS)
        quantiles = np.arange(1, 1 << self._bits) / (1 << self._bits) * (1 + _SHIFT)
        self._curves = []
        for _ in range(count):
            projection = np.linalg.qr(rng.standard_normal((sample.shape[1], num_axes)))[
                0
            ].T
            grid = [
                np.quantile(values, np.clip(quantiles - rng.uniform(0, _SHIFT), 0, 1))
                for values in projection @ sample.T
            ]
            self._curves.append((projection, grid))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert index of each vector (rows) on each curve (columns)."""
        keys = []
        for projection, grid in self._curves:
            cells = list(map(np.searchsorted, grid, projection @ vectors.T))
            keys.append(hilbert_index(np.stack(cells, axis=1), self._bits))
        return np.stack(keys, axis=1)


def find_nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 10,
    num_curves: int = 16,
    recall: float = 0.96,
    probes: int = 256,
    sample_rows: int = 5000,
    seed: int = 0,
) -> DataFrame:
    """Find up to ``k`` approximate nearest neighbours of each ``is_query`` row, excluding itself.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact Euclidean distance
    between the ``embedding`` values in double precision. Ties are broken by the smaller id. Every
    row is indexed; the grids are fitted on up to ``sample_rows`` vectors. The search uses the
    smallest window that achieves the target ``recall`` on up to ``probes`` sampled queries.

    A row is ignored if its id is null, or its vector is null, zero, has a null or non-finite
    component or does not have the most common dimension. Duplicate rows count once. The result is
    empty if there are no queries.
    """
    valid_df = embeddings.filter(
        is_valid_vector(F.col("embedding")) & F.col("vec_id").isNotNull()
    ).select(
        F.col("vec_id").cast("long"),
        F.col("embedding").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    )
    dim_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
    most_common_dim = [
        row.length for row in top_n(dim_counts, 1, "count", "length").collect()
    ]
    distinct_df = valid_df.filter(F.size("vector").isin(most_common_dim)).distinct()

    # Collapse identical vectors into one point. A search can only return their first k + 1 ids.
    points, metrics = materialize_with_metrics(
        top_n_per_group(distinct_df, ["vector", "is_query"], k + 1, [F.col("vec_id")])
        .groupBy("vector")
        .agg(
            F.slice(F.sort_array(F.collect_list("vec_id")), 1, k + 1).alias("ids"),
            F.max("is_query").alias("is_query"),
        )
        .withColumn("point", F.monotonically_increasing_id()),
        points=F.count("*"),
        queries=F.count_if("is_query"),
    )
    if not metrics["queries"]:
        return create_local_table(distinct_df.sparkSession, [], _RESULT_SCHEMA)

    sample = matrix(_sample_points(points, sample_rows)["vector"])
    index = _build_index(
        points, metrics["points"], ShiftedCurves(sample, num_curves, seed), num_curves
    )
    window = max(
        _calibrate_window(
            index, _sample_points(index.filter("is_query"), probes), k, recall
        ),
        k,
    )
    candidates = _search(index, metrics["points"], metrics["queries"], window, k + 1)

    order = [F.col("score"), F.col("vec_id")]
    query_points = build_lookup(points.filter("is_query").select("vector", "point"))
    queries = distinct_df.filter("is_query").select(
        F.col("vec_id").alias("query_id"), "vector"
    )
    neighbours = build_lookup(
        top_n_per_group(candidates, ["point"], k + 1, order).drop("place")
    )
    pairs = neighbours.join(
        query_points.join(queries, ["vector"]).drop("vector"), ["point"]
    )
    return top_n_per_group(
        pairs.filter("vec_id != query_id"), ["query_id"], k, order
    ).select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _sample_points(points: DataFrame, limit: int) -> pa.RecordBatch:
    """Collect a deterministic sample of up to ``limit`` points."""
    table = points.orderBy(F.xxhash64("ids"), "ids").limit(limit).toArrow()
    return pa.concat_batches(table.to_batches())


def _build_index(
    points: DataFrame, count: int, curves: ShiftedCurves, num_curves: int
) -> DataFrame:
    """Add ``places``: the point's position on each curve, numbered consecutively across curves."""

    @F.arrow_udf("array<long>")
    def compute_keys(vectors: pa.Array) -> pa.Array:
        keys = curves.keys(matrix(vectors))
        return to_list_column(keys.ravel(), num_curves * np.arange(len(keys) + 1))

    keyed = materialize(
        points.select(
            "point", F.col("ids")[0].alias("id"), compute_keys("vector").alias("keys")
        )
    )
    entries = keyed.select("point", "id", F.posexplode("keys").alias("curve", "key"))
    ranked = with_prefix_sums(
        entries, ["curve", "key", "id"], {"place": F.lit(1)}, count * num_curves
    )
    positions = ranked.groupBy("point").agg(
        F.sort_array(F.collect_list("place")).alias("places")
    )
    return materialize(points.join(positions, "point"))


def _calibrate_window(
    index: DataFrame, probes: pa.RecordBatch, k: int, recall: float
) -> int:
    """Return the window radius needed to achieve ``recall`` on the probe queries.

    Each true neighbour's offset is measured on the curve where it is closest to the probe.
    """
    probe_vectors = matrix(probes["vector"])
    probe_points = probes["point"].to_numpy()
    probe_positions = unpack_list_column(probes["places"])[0].reshape(
        probes.num_rows, -1
    )

    def search_brute_force(batches: Batches) -> Batches:
        for batch in batches:
            ids = pc.list_element(batch["ids"], 0).to_numpy()
            is_not_self = probe_points[:, None] != batch["point"].to_numpy()
            probe_idx, row_idx, scores = _select_top_k(
                probe_vectors, matrix(batch["vector"]), ids, is_not_self, k
            )
            positions = unpack_list_column(batch["places"])[0].reshape(
                batch.num_rows, -1
            )
            radius = np.abs(probe_positions[probe_idx] - positions[row_idx]).min(axis=1)
            yield pa.record_batch(
                {
                    "probe": probe_idx,
                    "id": ids[row_idx],
                    "score": scores,
                    "reach": radius,
                }
            )

    candidates = index.mapInArrow(
        search_brute_force, "probe long, id long, score double, reach long"
    )
    ground_truth = top_n_per_group(
        candidates, ["probe"], k, [F.col("score"), F.col("id")]
    ).select("reach")
    radii = [row.reach for row in ground_truth.collect()] or [0]
    return max(int(np.quantile(radii, recall, method="higher")), _MIN_WINDOW)


def _search(
    index: DataFrame, count: int, num_queries: int, window: int, k: int
) -> DataFrame:
    """Return ``point``, ``vec_id`` and ``score`` of the top ``k`` per page of a query's windows."""
    page_rows = min(2 * window, _MAX_PAGE_ROWS)
    num_blocks = math.ceil(
        num_queries * min(1, (2 * window + page_rows) / count) / _QUERIES_PER_TILE
    )
    entries = index.select(
        "point", "ids", "vector", "is_query", F.explode("places").alias("place")
    )
    position = F.col("place")

    def get_page(rank: Column) -> Column:
        return F.call_function("div", rank, F.lit(page_rows))

    curve = F.call_function("div", position, F.lit(count))
    rank = position % count
    pages = F.sequence(
        get_page(F.greatest(rank - window, F.lit(0))),
        get_page(F.least(rank + window, F.lit(count - 1))),
    )
    queries = (
        entries.filter("is_query")
        .withColumn("page", F.explode(pages))
        .withColumns(
            {"block": F.pmod(F.hash("point"), F.lit(num_blocks)), "side": F.lit(-1)}
        )
    )
    candidates = entries.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    candidates = candidates.withColumns({"page": get_page(rank), "side": F.lit(1)})
    tile = F.xxhash64(curve, "page", "block").alias("tile")
    tiles = queries.unionByName(candidates).select(
        "point", "ids", "vector", "place", "side", tile
    )

    def rerank(batch: pa.RecordBatch) -> Batches:
        vectors = matrix(batch["vector"])
        positions = batch["place"].to_numpy()
        ids = pc.list_element(batch["ids"], 0).to_numpy()
        for left, right in get_tile_slices(batch):
            centres = positions[left, None]
            in_window = (positions[right] >= centres - window) & (
                positions[right] <= centres + window
            )
            query_idx, row_idx, scores = _select_top_k(
                vectors[left], vectors[right], ids[right], in_window, k
            )
            query_points = batch["point"][left].take(query_idx)
            neighbour_ids = batch["ids"][right].take(row_idx)
            yield pa.record_batch(
                {"point": query_points, "ids": neighbour_ids, "score": scores}
            )

    top_matches = map_tiles(tiles, rerank, "point long, ids array<long>, score double")
    exploded = top_matches.select("point", F.explode("ids").alias("vec_id"), "score")
    return exploded.groupBy("point", "vec_id").agg(F.min("score").alias("score"))


def _select_top_k(
    queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, mask: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Select each query's ``k`` nearest vectors among the pairs allowed by ``mask``.

    Returns query indices, vector indices and exact distances. A matrix product first shortlists
    the candidates that are at least as close as the ``k``-th nearest, allowing for rounding error.
    """
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    squared_norms = (vectors**2).sum(axis=1)
    kth = min(k, len(vectors)) - 1
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        scale = (queries[batch] ** 2).sum(axis=1, keepdims=True) + squared_norms
        approx_sq_dist = scale - 2 * queries[batch] @ vectors.T
        tolerance = 1e-12 * scale
        bound = np.partition(
            np.where(mask[batch], approx_sq_dist + tolerance, np.inf), kth
        )[:, kth, None]
        query_idx, row_idx = np.nonzero(
            mask[batch] & (approx_sq_dist - tolerance <= bound)
        )
        distances = np.empty(len(row_idx))
        for run_start, run_end in itertools.pairwise(run_offsets(query_idx)):
            differences = (
                vectors[row_idx[run_start:run_end]]
                - queries[start + query_idx[run_start]]
            )
            distances[run_start:run_end] = np.sqrt((differences**2).sum(axis=1))
        order = np.lexsort((ids[row_idx], distances, query_idx))
        top_k = order[ranges(0, np.diff(run_offsets(query_idx))) < k]
        results.append((start + query_idx[top_k], row_idx[top_k], distances[top_k]))
    return tuple(map(np.concatenate, zip(*results)))
