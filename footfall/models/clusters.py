"""Unsupervised k-means clustering of client behaviour."""

import dataclasses
import json

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.models.behaviour import aggregate_behaviour
from footfall.plans.workspace import materialize_with_metrics
from footfall.sources import filesystem
from footfall.sources.access_log import filter_valid_ip_and_time

FEATURE_EXPRESSIONS = ("ln(request_count)", "ln(peak_count)", "error_share")


def build_ip_profiles(log: DataFrame) -> DataFrame:
    """Return each IP's request count, peak requests per minute and error rate."""
    error_share = (F.col("error_count") / F.col("request_count")).alias("error_share")
    return aggregate_behaviour(filter_valid_ip_and_time(log), "ip").select(
        "ip", "request_count", "peak_count", error_share
    )


@dataclasses.dataclass(frozen=True)
class BehaviourClusters:
    """Scaling parameters for `FEATURE_EXPRESSIONS`, and cluster centres in standardized units."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, profiles: DataFrame, k: int = 5, num_runs: int = 3
    ) -> "BehaviourClusters":
        """Run k-means several times and keep the lowest-cost model, with centres sorted by traffic.

        Most IPs share their feature vector with many others, so k-means runs on the distinct
        vectors only, each weighted by its IP count.
        """
        features = [F.expr(expr) for expr in FEATURE_EXPRESSIONS]
        means, stddevs = profiles.agg(
            F.array(*map(F.avg, features)), F.array(*map(F.stddev_pop, features))
        ).first()
        scaler = cls(
            [mean or 0.0 for mean in means], [stddev or 1.0 for stddev in stddevs], []
        )
        points, metrics = materialize_with_metrics(
            profiles.groupBy(F.array(*scaler._scaled()).alias("point")).count(),
            count=F.count("*"),
        )
        if metrics["count"] <= k:
            centres = sorted(row.point for row in points.collect())
            return dataclasses.replace(scaler, centres=centres)
        train_df = points.select(array_to_vector("point").alias("features"), "count")
        models = [
            KMeans(k=k, weightCol="count", maxIter=100, tol=5e-3, seed=seed).fit(
                train_df
            )
            for seed in range(num_runs)
        ]
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centres = sorted(centre.tolist() for centre in best_model.clusterCenters())
        return dataclasses.replace(scaler, centres=centres)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BehaviourClusters":
        """Load a model from a JSON file written by `save`."""
        return cls(**json.loads(filesystem.read_text(spark, path)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scaling parameters and cluster centres to a new JSON file."""
        filesystem.write_text(
            spark, path, json.dumps(dataclasses.asdict(self), indent=1)
        )

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add ``cluster_no``, the index of the nearest cluster centre."""
        features = self._scaled()
        distances = [
            F.struct(
                sum((x - c) ** 2 for x, c in zip(features, centre)),
                F.lit(index).alias("no"),
            )
            for index, centre in enumerate(self.centres or [[0.0] * len(features)])
        ]
        return profiles.withColumn("cluster_no", F.array_min(F.array(*distances))["no"])

    def _scaled(self) -> list[Column]:
        feature_stats = zip(FEATURE_EXPRESSIONS, self.means, self.deviations)
        return [(F.expr(expr) - mean) / stddev for expr, mean, stddev in feature_stats]
