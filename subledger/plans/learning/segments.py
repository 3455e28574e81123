"""Clusters of accounts that use a similar mix of features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions.measures import null_to_zero, sum_columns
from subledger.plans.learning.training import repartition_deterministically
from subledger.plans.models.activity import with_account_id
from subledger.session import checkpoint
from subledger.sources.tables import Tables

MIN_USAGE_ROWS = 20

# K-means can converge to a poor local optimum, so keep the best of several seeded runs.
_NUM_RESTARTS = 3


def build_usage_profiles(tables: Tables) -> DataFrame:
    """Compute each plan feature's share of usage rows (`shares`) per account with enough usage."""
    feature_names = tables.plan_features.agg(
        F.sort_array(F.collect_set("feature_name"))
    ).scalar()
    usage_counts = (
        tables.raw("feature_usage")
        .groupBy("subscription_id", "feature_name")
        .agg(F.count("*").alias("usage_rows"))
        .join(tables.plan_features, "feature_name", "left_semi")
    )
    counts_by_feature = F.map_from_entries(
        F.collect_list(F.struct("feature_name", "usage_rows"))
    )
    shares = F.transform(
        "listed",
        lambda name: null_to_zero(F.try_element_at("by_feature", name))
        / F.col("usage_rows"),
    )
    return (
        with_account_id(usage_counts, tables.subscriptions)
        .groupBy("account_id", "feature_name")
        .agg(*sum_columns("usage_rows"))
        .groupBy("account_id")
        .agg(*sum_columns("usage_rows"), counts_by_feature.alias("by_feature"))
        .where(F.col("usage_rows") >= MIN_USAGE_ROWS)
        .withColumn("listed", feature_names)
        .select("account_id", "usage_rows", shares.alias("shares"))
    )


def cluster_profiles(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Cluster the output of `build_usage_profiles`, adding `segment` and centroid `distance`."""
    profiles = checkpoint(profiles).withColumn("features", array_to_vector("shares"))
    num_profiles = profiles.count()
    if num_profiles == 0:
        return profiles.withColumns({"segment": F.lit(0), "distance": F.lit(0.0)})

    examples = repartition_deterministically(
        profiles, num_profiles, "account_id"
    ).persist()
    try:
        models = [
            KMeans(k=num_segments, seed=seed).fit(examples)
            for seed in range(_NUM_RESTARTS)
        ]
    finally:
        examples.unpersist()
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    # Number segments by sorted centroid so that IDs do not depend on which run found the clusters.
    centroids = [tuple(centroid.round(9)) for centroid in best_model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    assigned = best_model.transform(profiles).withColumn(
        "segment", segment_ids[F.col("prediction")]
    )
    segment_means = assigned.groupBy("segment").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean")
    )
    squared_diffs = F.zip_with(
        "shares", "mean", lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assigned.join(F.broadcast(segment_means), "segment").withColumn(
        "distance", distance
    )


def account_usage_segments(
    spark: SparkSession, data_dir: str, segments: int = 6
) -> DataFrame:
    """Segment accounts by their feature usage distribution.

    Includes accounts with at least 20 usage rows for features in `plan_features`. `distance` is the
    Euclidean distance between an account's feature shares and the mean of its segment.
    """
    clustered = cluster_profiles(
        build_usage_profiles(Tables(spark, data_dir)), segments
    )
    return clustered.select("account_id", "usage_rows", "segment", "distance")
