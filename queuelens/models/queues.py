"""Models of daily queue patterns: next-day depth forecasting and clustering by hourly load profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuelens.functions.times import epoch_hour, hour_start, pst_hour
from queuelens.models.medians import predict_by_medians
from queuelens.sinks.workspace import checkpoint_rows
from queuelens.sources.history import QUEUE_KEY, sized_polls
from queuelens.sources.tables import read_table

FORECAST_HOURS = 24
MIN_TRAINING_HOURS = 48
FORECAST_FALLBACK_LEVELS = (
    (*QUEUE_KEY, "hour_of_day", "is_weekend"),
    (*QUEUE_KEY, "hour_of_day"),
    QUEUE_KEY,
)
FORECAST_MIN_EXAMPLES = 8
# Smoothing window: each hour is also a training example for this many hours of the day on either side.
FORECAST_WINDOW_HOURS = 2

NUM_SHAPE_CLUSTERS = 4
CLUSTERING_SEED = 7


def depth_forecast(snapshots: DataFrame) -> DataFrame:
    """Return predicted and actual hourly depth for each queue's last day, training on earlier days.

    The prediction is the queue's median depth around that time of day. Weekdays and weekends are
    modelled separately when there are enough examples.
    """
    queue_window = Window.partitionBy(*QUEUE_KEY)
    hourly_depths = checkpoint_rows(
        sized_polls(snapshots)
        .groupBy(*QUEUE_KEY, epoch_hour("taken_at").alias("hour"))
        .agg(F.expr("avg(total_prs) AS actual_prs"))
        .withColumn(
            "is_training",
            F.col("hour") <= F.max("hour").over(queue_window) - FORECAST_HOURS,
        )
        .withColumn("training_hours", F.count_if("is_training").over(queue_window))
        .filter(F.col("training_hours") >= MIN_TRAINING_HOURS)
        .withColumn("hour_start", hour_start("hour"))
        .selectExpr(
            *QUEUE_KEY,
            "hour_start",
            "actual_prs",
            "is_training",
            "weekday(hour_start) >= 5 AS is_weekend",
        )
    )
    train_df = (
        hourly_depths.filter("is_training")
        .withColumn(
            "shift",
            F.expr(
                f"explode(sequence(-{FORECAST_WINDOW_HOURS}, {FORECAST_WINDOW_HOURS}))"
            ),
        )
        .withColumn("hour_of_day", F.expr("pmod(hour(hour_start) + shift, 24)"))
    )
    test_df = hourly_depths.filter("NOT is_training").withColumn(
        "hour_of_day", F.hour("hour_start")
    )
    return predict_by_medians(
        train_df, test_df, "actual_prs", FORECAST_FALLBACK_LEVELS, FORECAST_MIN_EXAMPLES
    ).selectExpr(
        *QUEUE_KEY,
        "hour_start",
        "actual_prs",
        "greatest(prediction, 0) AS predicted_prs",
    )


def build_hourly_profiles(snapshots: DataFrame) -> DataFrame:
    """Return each queue's `peak_hour` and `profile`: its 24 hourly mean depths, normalised to sum to 1."""
    return (
        sized_polls(snapshots)
        .filter("total_prs >= 0")
        .groupBy(*QUEUE_KEY, pst_hour("taken_at").alias("hour"))
        .agg(F.expr("avg(total_prs) AS mean"))
        .groupBy(*QUEUE_KEY)
        .agg(F.expr("map_from_entries(collect_list(struct(hour, mean))) AS by_hour"))
        .withColumn(
            "means",
            F.expr(
                "transform(sequence(0, 23), hour -> coalesce(try_element_at(by_hour, hour), 0))"
            ),
        )
        .withColumn(
            "total", F.expr("aggregate(means, 0D, (total, mean) -> total + mean)")
        )
        .filter("total > 0")
        .selectExpr(
            *QUEUE_KEY,
            "int(array_position(means, array_max(means))) - 1 AS peak_hour",
            "transform(means, mean -> mean / total) AS profile",
        )
    )


def queue_shape_clusters(
    snapshots: DataFrame, clusters: int = NUM_SHAPE_CLUSTERS
) -> DataFrame:
    """Cluster queues by hourly profile with k-means, to show which need runners at the same hours."""
    profiles = checkpoint_rows(build_hourly_profiles(snapshots)).withColumn(
        "features", array_to_vector("profile")
    )
    # MLlib's k-means fails with fewer than two distinct points.
    if profiles.select("profile").distinct().limit(2).count() < 2:
        assignments = profiles.withColumn("cluster_id", F.lit(0))
    else:
        kmeans = KMeans(
            k=clusters, seed=CLUSTERING_SEED, maxIter=50, predictionCol="cluster_id"
        )
        assignments = kmeans.fit(profiles).transform(profiles)

    # Safe to broadcast: one row per cluster, regardless of the number of queues.
    centroids = assignments.groupBy("cluster_id").agg(
        F.array(*(F.expr(f"avg(profile[{hour}])") for hour in range(24))).alias(
            "centre"
        )
    )
    squared_diffs = (
        "zip_with(profile, centre, (own, mean) -> (own - mean) * (own - mean))"
    )
    return assignments.join(F.broadcast(centroids), "cluster_id").selectExpr(
        *QUEUE_KEY,
        "peak_hour",
        "cluster_id",
        f"aggregate({squared_diffs}, 0D, (total, square) -> total + square) AS distance",
    )


def run_depth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return depth_forecast(read_table(spark, data_dir, "queue_snapshots"))


def run_queue_shape_clusters(
    spark: SparkSession, data_dir: str, clusters: int = NUM_SHAPE_CLUSTERS
) -> DataFrame:
    return queue_shape_clusters(
        read_table(spark, data_dir, "queue_snapshots"), clusters
    )
