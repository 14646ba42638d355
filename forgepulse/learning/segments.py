"""Cluster repositories into segments with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit

from forgepulse.learning.classifier import event_type_shares, share_where
from forgepulse.session import cut_lineage

PROFILE_FEATURES = (
    "push_share",
    "pr_share",
    "comment_share",
    "watch_share",
    "fork_share",
    "ai_share",
)


def build_repo_profiles(staged_df: DataFrame, min_events: int = 10) -> DataFrame:
    """Compute event type shares and the AI share for each repository with at least ``min_events`` events."""
    shares = {**event_type_shares(), "ai_share": share_where(col("is_ai_agent"))}
    return (
        staged_df.filter("is_valid_repo")
        .groupBy("repo_name")
        .agg(
            count("*").alias("events"),
            *[shares[name].alias(name) for name in PROFILE_FEATURES],
        )
        .filter(col("events") >= min_events)
    )


def segment_repos(
    profiles_df: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Assign each repository a ``segment``. All features are proportions, so no scaling is needed."""
    profiles_df = cut_lineage(profiles_df)
    if profiles_df.isEmpty():
        return profiles_df.withColumn("segment", lit(0))
    features_df = profiles_df.withColumn(
        "features", array_to_vector(array(*PROFILE_FEATURES))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=1e-3, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def describe_segments(segmented_df: DataFrame) -> DataFrame:
    """Return the repository count and centroid (mean profile) of each segment."""
    centroid_columns = [avg(name).alias(name) for name in PROFILE_FEATURES]
    return segmented_df.groupBy("segment").agg(
        count("*").alias("repos"), *centroid_columns
    )
