"""Random forest classifier for bot IPs, trained on analyst labels."""

import math

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.bots.rate_rule import THRESHOLD
from footfall.bots.tuning import get_latest_labels
from footfall.models.behaviour import REQUEST_FLAGS, aggregate_behaviour
from footfall.sources.access_log import with_epoch_second

_TEST_SPLIT_MODULUS = 5
_EXAMPLES_PER_TASK = 250_000
_SCORE_DECIMALS = 4


def build_ip_examples(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each IP's behaviour metrics, ``is_bot`` label (if any) and ``split_name``.

    Labels whose ID is divisible by five are held out for testing.
    """
    split = (
        F.when(F.col("label_id").isNull(), "unlabeled")
        .when(F.col("label_id") % _TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    ip_metrics = aggregate_behaviour(
        with_epoch_second(log.filter(F.col("ip").isNotNull())), "ip"
    )
    return ip_metrics.join(get_latest_labels(labels), "ip", "left").withColumn(
        "split_name", split
    )


def _feature_vector() -> Column:
    requests = F.col("request_count")
    minutes = F.col("minute_count")
    ratios = [F.col(f"{flag}_count") / requests for flag in REQUEST_FLAGS]
    request_rate = requests / F.greatest(minutes, F.lit(1))
    return array_to_vector(
        F.array(requests, minutes, "peak_count", request_rate, *ratios)
    )


def train(examples: DataFrame, model_path: str, seed: int = 0) -> bool:
    """Fit the model on the training split and save it. Return False if that split is empty.

    Partitioning and row order depend only on the number of training examples and their IPs. The
    forest's random sampling, and therefore every score, is independent of the cluster
    configuration and the test labels.
    """
    train_examples = examples.filter(F.col("split_name") == "train")
    num_partitions = math.ceil(train_examples.count() / _EXAMPLES_PER_TASK)
    if not num_partitions:
        return False
    train_df = (
        train_examples.repartition(num_partitions, "ip")
        .sortWithinPartitions("ip")
        .select(
            _feature_vector().alias("features"),
            F.col("is_bot")
            .cast("double")
            .alias("label", metadata={"ml_attr": {"type": "binary"}}),
        )
    )
    estimator = RandomForestClassifier(
        numTrees=30, maxDepth=6, minInstancesPerNode=3, seed=seed
    )
    estimator.fit(train_df).save(model_path)
    return True


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Add ``bot_score``, the saved model's predicted probability that the IP is a bot."""
    model = RandomForestClassificationModel.load(model_path)
    predicted = model.transform(examples.withColumn("features", _feature_vector()))
    return predicted.select(
        *examples.columns, vector_to_array("probability")[1].alias("bot_score")
    )


def evaluate_on_test_split(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC, precision and recall on the test split for the model and the rate rule.

    AUC is computed from a histogram of the scores, with ties counting as one half.
    """
    score_col = F.col("score")
    bots = F.col("bots")
    humans = F.col("humans")
    method_scores = F.stack(
        F.lit(2),
        F.lit("model"),
        F.round("bot_score", _SCORE_DECIMALS),
        F.lit("rate_rule"),
        (F.col("peak_count") >= THRESHOLD).cast("double"),
    )
    histogram = (
        scored.filter(F.col("split_name") == "test")
        .select(method_scores.alias("method", "score"), "is_bot")
        .groupBy("method", score_col)
        .agg(
            F.count_if("is_bot").alias("bots"),
            F.count_if(~F.col("is_bot")).alias("humans"),
        )
    )
    humans_below = (
        F.sum(humans).over(Window.partitionBy("method").orderBy(score_col)) - humans / 2
    )
    true_pos = F.sum(F.when(score_col >= 0.5, bots).otherwise(0))
    return (
        histogram.withColumn("outranked", humans_below)
        .groupBy("method")
        .agg(
            F.sum(bots).alias("bot_count"),
            F.sum(humans).alias("human_count"),
            F.try_divide(
                F.sum(bots * F.col("outranked")),
                F.sum(bots).cast("double") * F.sum(humans),
            ).alias("roc_area"),
            F.try_divide(
                true_pos, F.sum(F.when(score_col >= 0.5, bots + humans))
            ).alias("precision"),
            F.try_divide(true_pos, F.sum(bots)).alias("recall"),
        )
    )
