"""PageRank (Page, Brin, Motwani and Winograd, 1999) over weighted links."""

import contextlib
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.lookup import Lookup, find_hot_keys, estimate_row_bytes
from footfall.plans.parallelism import get_shuffle_partitions
from footfall.plans.workspace import materialize, materialize_with_metrics

_STEPS_PER_CHECKPOINT = 5
_POOL_NODE = -1
_SCORE_BYTES = 32


def page_rank(links: DataFrame, steps: int = 20, damping: float = 0.85) -> DataFrame:
    """Return ``node`` and ``score`` for links between non-null strings ``source`` and ``target``.

    Duplicate links add to the edge weight, and a dangling node (one with no outgoing links)
    distributes its score evenly across all nodes. Dangling scores are pooled in one virtual node,
    so each iteration is a single join and aggregation with no total to collect on the driver.
    Iterations use numeric node IDs, which are much smaller than the names.
    """
    weighted = materialize(
        links.groupBy("source", "target").agg(F.count("*").alias("weight"))
    )
    endpoints = weighted.select("source", "weight").union(
        weighted.select("target", F.lit(0))
    )
    out_degrees = (
        endpoints.groupBy(F.col("source").alias("node"))
        .agg(F.sum("weight").alias("outgoing"))
        .withColumn("number", F.monotonically_increasing_id())
    )
    out_degrees, metrics = materialize_with_metrics(
        out_degrees,
        count=F.count("*"),
        dead_ends=F.count_if(F.col("outgoing") == 0),
        size=F.sum(estimate_row_bytes(out_degrees)),
    )
    nodes = Lookup(out_degrees, metrics["size"] or 0)
    uniform_prob = 1 / max(metrics["count"], 1)
    edges = materialize(_build_transitions(weighted, nodes, uniform_prob))

    initial = (
        F.when(F.col("target") == _POOL_NODE, metrics["dead_ends"]).otherwise(1)
        * uniform_prob
    )
    next_score = (
        initial * (1 - damping) + F.sum(F.col("share") * F.col("score")) * damping
    )
    initial_scores = edges.select("target").distinct().withColumn("score", initial)
    scores = Lookup(
        initial_scores.toDF("number", "score"), metrics["count"] * _SCORE_BYTES
    )
    with _edge_score_joiner(edges, scores.is_small) as join_scores:
        for step in range(1, steps + 1):
            updated_scores = join_scores(scores.rows).groupBy("target").agg(next_score)
            if step % _STEPS_PER_CHECKPOINT == 0 or step == steps:
                updated_scores = materialize(updated_scores)
            scores = Lookup(updated_scores.toDF("number", "score"), scores.size)
    return scores.join(out_degrees, ["number"], hot=[]).select("node", "score")


@contextlib.contextmanager
def _edge_score_joiner(
    edges: DataFrame, broadcast: bool
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins each edge to its source's score without reshuffling the edges.

    Unless the scores can be broadcast, the edges are repartitioned, sorted and persisted once. A
    hot node's edges are salted deterministically, and its score is replicated for each salt.
    """
    if broadcast:
        yield lambda scores: edges.join(F.broadcast(scores), "number")
        return
    num_partitions = get_shuffle_partitions(edges.sparkSession)
    keys = ["number", "salt"]
    num_salts = F.when(
        F.xxhash64("number").isin(find_hot_keys(edges, ["number"])), num_partitions
    ).otherwise(1)
    salted = edges.withColumn("salt", F.pmod(F.hash("target"), num_salts))
    cached = (
        salted.repartition(num_partitions, *keys).sortWithinPartitions(keys).persist()
    )
    try:
        cached.count()
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
        yield lambda scores: cached.join(
            scores.withColumn("salt", all_salts).hint("merge"), keys
        )
    finally:
        cached.unpersist()


def _build_transitions(
    weighted: DataFrame, nodes: Lookup, uniform_prob: float
) -> DataFrame:
    """Return the transition probability (``share``) from each node ``number`` to ``target``."""
    link_edges = nodes.join(
        weighted.withColumnRenamed("source", "node"), ["node"]
    ).select(
        F.col("number").alias("giver"),
        (F.col("weight") / F.col("outgoing")).alias("share"),
        F.col("target").alias("node"),
    )
    pool_edges = nodes.rows.withColumns(
        {"giver": F.lit(_POOL_NODE), "share": F.lit(uniform_prob)}
    )
    transitions = nodes.join(link_edges, ["node"]).unionByName(pool_edges)
    # Contributions to a dangling node are also added to the pool node.
    dangling_targets = F.when(
        F.col("outgoing") == 0, F.array("number", F.lit(_POOL_NODE))
    )
    targets = F.explode(dangling_targets.otherwise(F.array("number"))).alias("target")
    return transitions.select(F.col("giver").alias("number"), targets, "share")
