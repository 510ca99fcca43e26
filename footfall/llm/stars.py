"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.tables import build_lookup
from footfall.operators.lookup import Lookup
from footfall.plans.workspace import materialize


def find_connected_components(input_edges: DataFrame) -> Lookup:
    """Map each ``id`` in a two-column edge list to its ``component``, the smallest reachable id.

    Neighbourhoods are reduced to their minimum with partial aggregation, so a high-degree vertex's
    edges are never collected in one task. Each iteration is checkpointed. Self-loops are ignored.
    """
    vertex_cols = input_edges.columns
    edges = input_edges.select(
        F.greatest(*vertex_cols).alias("high"), F.least(*vertex_cols).alias("low")
    )
    while True:
        edges = materialize(edges.filter("high > low").distinct())
        symmetric_edges = edges.toDF("id", "other").union(edges.select("low", "high"))
        min_neighbours = build_lookup(
            symmetric_edges.groupBy("id").agg(
                F.least(F.min("other"), "id").alias("component"),
                F.count("*").alias("degree"),
            )
        )
        # The graph has converged to a star forest once all vertices with a smaller neighbour are leaves.
        if min_neighbours.rows.filter("component < id AND degree > 1").isEmpty():
            return Lookup(min_neighbours.rows.drop("degree"), min_neighbours.size)
        edges = _small_star(_large_star(edges, min_neighbours))


def _large_star(edges: DataFrame, min_neighbours: Lookup) -> DataFrame:
    """Connect every vertex's larger neighbours to the minimum of its neighbourhood."""
    joined_df = min_neighbours.join(edges.withColumnRenamed("low", "id"), ["id"])
    return joined_df.select("high", F.col("component").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every vertex and its smaller neighbours to the smallest of them."""
    min_neighbours = build_lookup(
        edges.groupBy("high").agg(F.min("low").alias("lowest"))
    )
    source = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return min_neighbours.join(edges, ["high"]).select(
        source.alias("high"), F.col("lowest").alias("low")
    )
