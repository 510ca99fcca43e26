"""Per-file line and word indexes for DataFrames with ``file_id`` and ``body`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import split_lines
from footfall.operators.lookup import Lookup
from footfall.operators.ranking import descending_order, rank_all, top_n_per_group
from footfall.plans.workspace import materialize
from footfall.text.counts import words


def explode_numbered_lines(files: DataFrame) -> DataFrame:
    """Explode each file into lines numbered from 1, keeping empty lines."""
    exploded = files.select(
        "file_id", F.posexplode(split_lines(F.col("body"))).alias("before", "text")
    )
    return exploded.select(
        "file_id",
        (F.col("before").cast("bigint") + 1).alias("line_no"),
        F.col("text").alias("line_text"),
    )


def count_words_by_file(files: DataFrame) -> DataFrame:
    """Return the occurrence ``count`` for each ``file_id`` and ``word``."""
    return words(files, F.col("body"), "file_id").groupBy("file_id", "word").count()


def build_vocabulary(files: DataFrame) -> DataFrame:
    """Rank all words by frequency and count the files that contain each."""
    totals = (
        count_words_by_file(files)
        .groupBy("word")
        .agg(F.sum("count").alias("count"), F.count("*").alias("file_count"))
    )
    return rank_all(totals, "count", "word").select(
        "word", "count", "file_count", "place"
    )


def build_inverted_index(files: DataFrame) -> DataFrame:
    """Return the ``count`` and ascending ``line_numbers`` for each word and file.

    Rows are sorted by word to enable data skipping on the output files. Including ``file_id`` in
    the sort key lets a very common word span several partitions.
    """
    postings = (
        words(explode_numbered_lines(files), F.col("line_text"), "file_id", "line_no")
        .groupBy("word", "file_id")
        .agg(
            F.count("*").alias("count"),
            F.sort_array(F.collect_set("line_no")).alias("line_numbers"),
        )
    )
    # Materialize because a global sort reads its input twice, first to sample partition bounds.
    return materialize(postings).orderBy("word", "file_id")


def extract_keywords(files: DataFrame, limit: int = 10) -> DataFrame:
    """Return each file's top words by TF-IDF, compared to six decimals with ties broken by word."""
    term_counts = materialize(count_words_by_file(files))
    doc_frequencies = Lookup.of(
        term_counts.groupBy("word").agg(F.count("*").alias("file_count"))
    )
    score = F.col("count") * F.log(files.count() / F.col("file_count"))
    scored = doc_frequencies.join(term_counts, ["word"]).withColumn("score", score)
    keywords = top_n_per_group(
        scored, ["file_id"], limit, descending_order(F.round("score", 6), "word")
    )
    return keywords.select("file_id", "place", "word", "count", "file_count", "score")
