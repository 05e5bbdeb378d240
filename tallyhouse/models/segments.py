"""Cluster recipients into peer groups with similar payment behaviour using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import total
from tallyhouse.functions.payments import (
    has_known_recipient,
    has_positive_amount,
    is_high_scrutiny,
)
from tallyhouse.sources.tables import Table
from tallyhouse.workspace import materialize_and_measure, map_concurrently

SEGMENTS = 6

# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 40
CONVERGENCE_TOLERANCE = 0.02


def build_recipient_features(payments_df: DataFrame) -> DataFrame:
    """Compute payment count, total amount, manufacturer count and high-scrutiny share per known recipient."""
    return (
        payments_df.where(has_positive_amount() & has_known_recipient())
        .groupBy("recipient_key")
        .agg(
            F.count("*").alias("payments"),
            total().alias("total_usd"),
            F.count_distinct("manufacturer_name_norm").alias("manufacturers"),
            (F.count_if(is_high_scrutiny()) / F.count("*")).alias(
                "high_scrutiny_share"
            ),
        )
    )


def segment_recipients(
    features_df: DataFrame, model_path: str, num_segments: int = SEGMENTS
) -> DataFrame:
    """Add ``segment`` and save each segment's size, centroid and unscaled feature means."""
    features = {
        "log_payments": F.log("payments"),
        "log_total_usd": F.log("total_usd"),
        "log_manufacturers": F.log1p("manufacturers"),
        "high_scrutiny_share": F.col("high_scrutiny_share"),
    }
    moments = {
        name: F.array(F.avg(feature), F.round(F.stddev_pop(feature), 12))
        for name, feature in features.items()
    }
    distinct_count = F.approx_count_distinct(F.array(*features.values()))
    recipients_df, metrics = materialize_and_measure(
        features_df, "behaviour", variety=distinct_count, **moments
    )
    scaled_features = [
        _standardize(feature, *metrics[name]) for name, feature in features.items()
    ]
    scaled_df = recipients_df.withColumn("point", F.array(*scaled_features))

    centroids = _fit_centroids(scaled_df, num_segments, metrics["variety"]) or [
        [0.0] * len(features)
    ]
    segmented_df = scaled_df.withColumn("segment", _nearest_centroid(centroids))
    summary_df = segmented_df.groupBy("segment").agg(
        F.count("*").alias("recipients"),
        *[
            F.avg(F.col("point")[axis]).alias(f"centre_{name}")
            for axis, name in enumerate(features)
        ],
        *[
            F.avg(F.col(name).cast("double")).alias(f"mean_{name}")
            for name in features_df.columns[1:]
        ],
    )
    Table(features_df.sparkSession, model_path).write(summary_df)
    return segmented_df.drop("point")


def _standardize(feature: Column, mean: float | None, stddev: float | None) -> Column:
    return (feature - mean) / stddev if stddev else F.lit(0.0)


def _fit_centroids(
    scaled_df: DataFrame, num_segments: int, distinct_count: int
) -> list[list[float]]:
    """Fit centroids. With at most ``num_segments`` distinct points, return those, as Spark's k-means can fail."""
    if distinct_count <= 2 * num_segments:
        points = sorted(
            row.point
            for row in scaled_df.select("point").distinct().head(num_segments + 1)
        )
        if len(points) <= num_segments:
            return points
    features_df = scaled_df.select(array_to_vector("point").alias("features"))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, maxIter=MAX_ITERATIONS, tol=CONVERGENCE_TOLERANCE
        ).fit(features_df)

    best_model = min(
        map_concurrently(scaled_df.sparkSession, fit, SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (F.col("point")[axis] - value) ** 2 for axis, value in enumerate(centroid)
        )

    candidates = [
        F.struct(squared_distance(centroid), F.lit(index).alias("segment"))
        for index, centroid in enumerate(centroids)
    ]
    return F.array_min(F.array(*candidates))["segment"]
