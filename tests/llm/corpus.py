"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.tables import SCHEMAS
from footfall.sources.tables import create_local_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "123 456",
    "ÉÉ é\u00a0ß İ 한글 😀",
    "a\x0bb\x0cc\x1cd\x00e",
]
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "id group size row rest rank curve weight draw place tile left target kept".split()
)


def make_vocabulary(
    rng: random.Random, size: int = 3000, letters: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(size)]


def make_documents_df(spark, rows) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) tuples with optional language and source."""
    padded = ([*row, None, None][:4] for row in rows)
    full_rows = [(*row, None if row[1] is None else len(row[1])) for row in padded]
    return create_local_table(spark, full_rows, SCHEMAS["documents"])


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, *extra_columns]}
    )


def reference_components(ids, edges) -> dict:
    """Map each id to the smallest id in its connected component, using union-find."""
    parent = {vertex: vertex for vertex in ids}

    def find(vertex):
        while parent[vertex] != vertex:
            parent[vertex] = vertex = parent[parent[vertex]]
        return vertex

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {vertex: find(vertex) for vertex in parent}
