"""Word frequencies.

Unless stated otherwise, a word is a lowercased sequence of ASCII letters, digits and underscores.
All other characters are delimiters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import (
    ascii_tokens,
    label,
    split_lines,
    unicode_lower,
    unicode_tokens,
)
from footfall.functions.uris import decode_ascii, query_parameter
from footfall.operators.ranking import descending_order, top_n, top_n_per_group
from footfall.plans.evaluation import evaluate_once

# Default number of words in a top-N ranking.
TOP_WORDS = 50


def words(df: DataFrame, text: Column, *keep_cols: str) -> DataFrame:
    """Tokenize ``text`` into one row per ``word`` occurrence, retaining ``keep_cols``."""
    tokens = df.select(*keep_cols, F.explode(ascii_tokens(text)).alias("word"))
    return tokens.withColumn("word", F.lower("word"))


def count_words(df: DataFrame, text: Column) -> DataFrame:
    """Return the ``count`` of each ``word`` in ``text``."""
    return words(df, text).groupBy("word").count()


def top_words(df: DataFrame, text: Column, limit: int = TOP_WORDS) -> DataFrame:
    """Return the most frequent words, each with a display ``label``."""
    top_df = top_n(count_words(df, text), limit, "count", "word")
    return top_df.withColumn("label", label(word=F.col("word"), count=F.col("count")))


def top_words_by_language(documents: DataFrame, limit: int = TOP_WORDS) -> DataFrame:
    """Return the most frequent words per language, using Unicode-aware tokenization."""
    counts = (
        documents.select(
            "lang", F.explode(unicode_tokens(F.col("text"))).alias("token")
        )
        .groupBy("lang", "token")
        .count()
        .groupBy("lang", unicode_lower(F.col("token")).alias("word"))
        .agg(F.sum("count").alias("count"))
    )
    top_df = top_n_per_group(counts, ["lang"], limit, descending_order("count", "word"))
    return top_df.select("lang", "place", "word", "count")


def top_bigrams(df: DataFrame, text: Column, limit: int = 100) -> DataFrame:
    """Return the most frequent bigrams (pairs of adjacent words within a line)."""
    tokens = F.col("tokens")
    num_bigrams = F.size(tokens) - 1
    bigrams = F.arrays_zip(
        F.slice(tokens, 1, num_bigrams), F.slice(tokens, 2, num_bigrams)
    )
    counts = (
        df.select(F.explode(split_lines(text)).alias("line"))
        .select(evaluate_once(ascii_tokens(F.col("line"))).alias("tokens"))
        .filter(num_bigrams > 0)
        .select(F.inline(bigrams).alias("first", "second"))
        .groupBy(
            F.lower("first").alias("first_word"), F.lower("second").alias("second_word")
        )
        .count()
    )
    return top_n(counts, limit, "count", "first_word", "second_word")


def top_search_words(
    log: DataFrame, path: str = "/search", parameter: str = "q", limit: int = TOP_WORDS
) -> DataFrame:
    """Return the most frequent words in the given query parameter of requests to ``path``."""
    searches = log.filter(F.col("uri").startswith(f"{path}?"))
    counts = count_words(
        searches, decode_ascii(query_parameter(F.col("uri"), parameter))
    )
    return top_n(counts, limit, "count", "word")
