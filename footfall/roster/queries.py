"""Queries over the ``learners`` table. Only the per-class aggregation requires a shuffle."""

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions import arrays, numbers
from footfall.functions.text import label
from footfall.plans.evaluation import evaluate_once
from footfall.sources.tables import read_table

# Minimum score for each grade and verdict, and the fallback for scores below every threshold.
GRADES, LOWEST_GRADE = {"A": 90, "B": 80}, "C"
VERDICTS = {"Good": 80}
LOWEST_VERDICT = "Needs Improvement"
# Defaults for a null name and a null nickname (Korean for "anonymous").
DEFAULT_NAME = "Unknown"
DEFAULT_NICKNAME = "익명"


def _read_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "learners")


def score_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the letter grade and verdict for each score; both are null for a null score.

    ``A`` starts at 90 and ``B`` at 80; lower scores get ``C``. The verdict is ``Good`` from 80.
    """
    score = F.col("score")
    return _read_learners(spark, data_dir).select(
        "learner_id",
        score,
        numbers.bucketize(score, GRADES, LOWEST_GRADE).alias("grade"),
        numbers.bucketize(score, VERDICTS, LOWEST_VERDICT).alias("verdict"),
    )


def display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each learner's display name, nickname, greeting and printable label.

    Only nulls are replaced with defaults; empty and padded names are left unchanged.
    """
    name = F.coalesce("full_name", F.lit(DEFAULT_NAME))
    return _read_learners(spark, data_dir).select(
        "learner_id",
        name.alias("display_name"),
        F.coalesce("nickname", F.lit(DEFAULT_NICKNAME)).alias("display_nickname"),
        F.concat(F.lit("Hello, "), name, F.lit("!")).alias("greeting"),
        label(name=name, age=F.col("age")).alias("label"),
    )


def score_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply integer arithmetic to score and attempts, avoiding overflow and division by zero.

    Results are 64-bit. The quotient is truncated towards zero. Both quotient and remainder are
    null if there are no attempts.
    """
    score = numbers.to_long(F.col("score"))
    attempts = F.col("attempts")
    return _read_learners(spark, data_dir).select(
        "learner_id",
        (score + attempts).alias("added"),
        (score - attempts).alias("subtracted"),
        (score * attempts).alias("multiplied"),
        numbers.quotient(score, attempts).alias("quotient"),
        numbers.remainder(score, attempts).alias("remainder"),
        attempts.eqNullSafe(0).alias("is_zero_divisor"),
    )


def even_score_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score and its square for learners with an even score."""
    score = F.col("score")
    even_df = _read_learners(spark, data_dir).filter(numbers.is_even(score))
    return even_df.select("learner_id", score, numbers.square(score).alias("square"))


def class_score_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, sum and product of the scores in each class.

    Null scores are ignored. The product is floating-point, so it overflows to infinity instead
    of wrapping around.
    """
    score = F.col("score")
    return (
        _read_learners(spark, data_dir)
        .groupBy("class_id")
        .agg(
            F.count(score).alias("score_count"),
            F.sum(score).alias("score_sum"),
            numbers.group_product(score).alias("score_product"),
        )
    )


def scores_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode ``scores`` into one row per mark, with its zero-based position."""
    marks = F.posexplode("scores").alias("element_no", "mark")
    return _read_learners(spark, data_dir).select("learner_id", marks)


def scores_map_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each learner's squared marks and even marks, preserving array order."""
    return _read_learners(spark, data_dir).select(
        "learner_id",
        F.transform("scores", numbers.square).alias("squares"),
        F.filter("scores", numbers.is_even).alias("evens"),
    )


def scores_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum, product and left/right subtraction folds of each learner's non-null marks.

    All four are null if there are no marks. The product is also null if it overflows 64 bits.
    """
    marks = F.col("marks")
    return (
        _read_learners(spark, data_dir)
        .withColumn("marks", F.coalesce(F.array_compact("scores"), F.array()))
        .select(
            "learner_id",
            F.size(marks).alias("mark_count"),
            arrays.reduce_left(marks, operator.add).alias("mark_sum"),
            arrays.exact_product(marks).alias("mark_product"),
            arrays.reduce_left(marks, operator.sub).alias("fold_left"),
            arrays.reduce_right(marks, operator.sub).alias("fold_right"),
        )
    )


def scores_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return marks with the first set to 10, marks with 100 appended, and ``[score, attempts]``."""
    return _read_learners(spark, data_dir).select(
        "learner_id",
        arrays.replace_at(F.col("scores"), 0, F.lit(10)).alias("replaced"),
        F.array_append("scores", 100).alias("appended"),
        F.array("score", "attempts").alias("score_pair"),
    )


def capitals_map_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each learner's country-to-city map, keeping the last entry for duplicate keys."""
    cities = evaluate_once(
        arrays.map_from_entries_keep_last(F.col("capitals"), "country")
    )
    return (
        _read_learners(spark, data_dir)
        .withColumn("cities", cities)
        .select(
            "learner_id",
            F.explode("cities").alias("country", "city"),
            F.size("cities").alias("entry_count"),
        )
    )
