"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT

Each stage reads the previous stage's output and is persisted as Parquet. All stages but the last
preserve every column, including extra columns of any name. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.minhash import MinHash, drop_near_duplicates
from footfall.llm.mixing import apply_mixture_plan
from footfall.llm.queries import TOXICITY_THRESHOLD, standard_mixture, standard_packing
from footfall.llm.repeats import remove_duplicate_spans
from footfall.llm.tables import read_corpus_table
from footfall.llm.toxicity import train_toxicity_model, with_toxicity
from footfall.plans.workspace import new_work_path
from footfall.session import build_session
from footfall.sources import filesystem
from footfall.sources.outputs import publish


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Each text is scored as a whole. Null and empty texts are kept, and duplicate rows are either
    all kept or all dropped.
    """
    corpus, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    rows = docs.select("text", F.struct("*").alias("row"))
    scored = with_toxicity(rows, train_toxicity_model(corpus, labels))
    return scored.filter(F.col("score") < TOXICITY_THRESHOLD).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, using MinHash.

    Keeps one row with the smallest id per group, even if that row is duplicated. Documents with no
    words or a null id are never treated as duplicates.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and passages, and drop documents that become blank as a result.

    Keeps the occurrence with the smallest id. Null and blank texts pass through unchanged, and
    duplicate rows have the same spans removed.
    """
    other_columns = F.struct("*").withField("text", F.lit(""))
    cleaned = remove_duplicate_spans(
        docs.select("doc_id", "text", other_columns.alias("row"))
    )
    filtered = cleaned.filter((F.size("removed") == 0) | F.col("text").rlike(r"\S"))
    rows = filtered.select(F.col("row").withField("text", F.col("text")).alias("row"))
    return _recompute_n_chars(rows.select("row.*"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each document once per epoch.

    Copies keep their id, and one document per source is truncated. Null is treated as its own
    source, duplicate rows count separately, and documents with no words are excluded.
    """
    return _recompute_n_chars(apply_mixture_plan(standard_mixture(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk a position in a training sequence.

    Long texts are split into chunks, null or empty texts yield only the end token, and rows that
    share an id are packed independently.
    """
    return standard_packing(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_dedup", drop_near_copies),
    ("substring_dedup", cut_repeats),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run `STAGES` on the documents in ``sf_dir`` and return the last stage's output.

    Results are written to numbered directories under ``output``, which defaults to a new directory
    in the shared workspace. Rerunning with the same output resumes after the last completed stage.
    """
    output = output or new_work_path(spark, "pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        stage_dir = f"{output}/{stage_number}_{name}"
        if not filesystem.exists(spark, stage_dir):
            publish(stage(spark, docs, sf_dir), stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Update ``n_chars`` to the current text length, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.coalesce(F.char_length("text"), "n_chars"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="folder for the result of every stage")
    arguments = parser.parse_args()
    with build_session("corpus-pipeline") as session:
        run(session, arguments.data, arguments.output)
