"""Cluster video learners into segments with similar study behavior using k-means."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studylake.sources.messages import plays
from studylake.storage.location import Location
from studylake.storage.scratch import materialize
from studylake.storage.versioned import VersionedTable

FEATURE_COLUMNS = ("plays", "videos", "active_days", "totaltime")
NUM_SEGMENTS = 5
_LOG_MEAN_SQL = "coalesce(avg(log1p({0})), 0)"
_SCALE_FACTOR_SQL = (
    "if(min({0}) < max({0}), coalesce(try_divide(1, stddev_pop(log1p({0}))), 0), 0)"
)


def build_learner_features(messages: DataFrame) -> DataFrame:
    """Aggregate play count, distinct videos, active days and seconds played per learner."""
    daily_video_stats = (
        plays(messages, "uid", "cwareid", "videoid", "arrived_at", "seconds")
        .groupBy("uid", "cwareid", "videoid", F.to_date("arrived_at").alias("day"))
        .agg(F.count("*").alias("plays"), F.sum("seconds").alias("totaltime"))
    )
    return daily_video_stats.groupBy("uid").agg(
        F.sum("plays").alias("plays"),
        F.count_distinct("cwareid", "videoid").alias("videos"),
        F.count_distinct("day").alias("active_days"),
        F.sum("totaltime").alias("totaltime"),
    )


def _standardize_features(means: list[float], factors: list[float]) -> list[Column]:
    return [
        (F.log1p(feature) - mean) * factor
        for feature, mean, factor in zip(FEATURE_COLUMNS, means, factors)
    ]


class SegmentModel:
    """Persisted k-means model: the cluster centers and the parameters that standardize the log-transformed features."""

    def __init__(self, model_dir: Location):
        self.centers = VersionedTable(
            model_dir / "centers",
            "segment int, center array<double>, means array<double>, factors array<double>",
        )

    def train(self, features: DataFrame, num_segments: int = NUM_SEGMENTS) -> None:
        """Fit and save the model. Segments are numbered from the least active to the most active."""
        scaling_exprs = (
            f"array({', '.join(map(template.format, FEATURE_COLUMNS))})"
            for template in (_LOG_MEAN_SQL, _SCALE_FACTOR_SQL)
        )
        means, factors = features.selectExpr(*scaling_exprs).first()
        centers = [np.zeros(len(FEATURE_COLUMNS))]
        if any(factors):
            vectors = features.select(
                array_to_vector(F.array(*_standardize_features(means, factors))).alias(
                    "features"
                )
            )
            # Only the row solver handles fewer distinct feature vectors than clusters.
            centers = (
                KMeans(k=num_segments, solver="row", seed=1, maxIter=100, tol=0.01)
                .fit(vectors)
                .clusterCenters()
            )
        rows = [
            {
                "segment": segment_id,
                "center": list(center),
                "means": means,
                "factors": factors,
            }
            for segment_id, center in enumerate(sorted(centers, key=sum))
        ]
        self.centers.replace(
            features.sparkSession.createDataFrame(pa.Table.from_pylist(rows)).hint(
                "rebalance"
            )
        )

    def assign(self, features: DataFrame) -> DataFrame:
        """Add a ``segment`` column identifying the nearest saved cluster center."""
        centers = self.centers.read().collect()
        scaled_features = _standardize_features(centers[0].means, centers[0].factors)
        distances = [
            F.struct(
                sum(
                    F.pow(feature - value, 2)
                    for feature, value in zip(scaled_features, row.center)
                ).alias("distance"),
                F.lit(row.segment).alias("segment"),
            )
            for row in centers
        ]
        return features.withColumn(
            "segment", F.array_min(F.array(*distances))["segment"]
        )


def segment_learners(messages: DataFrame, model: SegmentModel) -> DataFrame:
    """Train the model on all learners and return their features and assigned segments."""
    features = materialize(build_learner_features(messages))
    model.train(features)
    return model.assign(features)
