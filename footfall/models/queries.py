"""Model queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.models import anomalies, classifier, forecast
from footfall.models.clusters import BehaviourClusters, build_ip_profiles
from footfall.plans.workspace import materialize, new_work_path
from footfall.sources.access_log import read_log
from footfall.sources.outputs import publish
from footfall.sources.tables import read_table


def bot_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a bot classifier, score every IP, and report test metrics.

    The model is trained on analyst labels and also detects bots that never trigger the rate rule.
    A fifth of the labels is held out, and test metrics are printed for both the model and the rule.
    """
    output = output or new_work_path(spark, "bot-classifier")
    labels = read_table(spark, data_dir, "ip_labels")
    examples = materialize(
        classifier.build_ip_examples(read_log(spark, data_dir), labels)
    )
    if classifier.train(examples, f"{output}/model"):
        scored = classifier.score(examples, f"{output}/model")
    else:
        scored = examples.withColumn("bot_score", F.lit(0.5))
    publish(classifier.evaluate_on_test_split(scored), f"{output}/quality").show()
    return scored.select("ip", "split_name", "bot_score")


def ip_behaviour_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group all IPs into five behaviour clusters, and save the scaling parameters and centres.

    Requires no labels. IPs are clustered by request count, peak requests per minute and error
    rate. Cluster 0 has the least traffic.
    """
    output = output or new_work_path(spark, "behaviour-clusters")
    profiles = materialize(build_ip_profiles(read_log(spark, data_dir)))
    model = BehaviourClusters.fit(profiles)
    model.save(spark, f"{output}/clusters.json")
    return model.assign(profiles)


def ip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every IP and hour.

    Requires no labels, so it can surface types of bots that have not been labelled yet. Review the
    highest ``anomaly_score`` first; ``reason`` names the most anomalous signal.
    """
    return anomalies.compute_anomaly_scores(read_log(spark, data_dir))


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each host's hourly requests on the log's last day, and report the error.

    Only earlier days are used for training. The error is printed next to that of a naive
    previous-day baseline, which a useful forecast must beat.
    """
    hourly_forecast = materialize(forecast.forecast_last_day(read_log(spark, data_dir)))
    forecast.evaluate_forecast(hourly_forecast).show()
    return hourly_forecast.drop("day_before_count")
