"""Models that predict a pull request's remaining wait and CI failure risk from its first observation."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.checks import is_failure
from queuelens.functions.times import seconds_between
from queuelens.models.medians import predict_by_medians
from queuelens.operators.joins import lookup_join
from queuelens.sinks.workspace import checkpoint_rows
from queuelens.sources.history import (
    QUEUE_KEY,
    STAY_KEY,
    filter_stay_entries,
    observation_struct,
)
from queuelens.sources.tables import read_table

WAIT_FALLBACK_LEVELS = (
    (*QUEUE_KEY, "progress", "place_band", "waited_band"),
    (*QUEUE_KEY, "progress", "place_band"),
    ("progress", "place_band", "estimate_band"),
    ("progress", "estimate_band"),
    ("place_band",),
    (),
)
WAIT_MIN_EXAMPLES = 8

FAILURE_NUM_FEATURES = 2**16
# Precision of the Gaussian prior on each weight: an author needs a few dozen stays to get a meaningful weight.
FAILURE_PRIOR = 5.0
FAILURE_ITERATIONS = 20


def split_train_test(
    entries: DataFrame, *first_entry_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Split stays by time: training stays end before their queue's cutoff, test stays start at or after it.

    The cutoff is three quarters of the way through the queue's history. Each stay has the given columns
    from its first entry, its `first_seen` time, and the targets `actual_seconds` and `failed`.
    """
    stays = (
        filter_stay_entries(entries)
        .groupBy(*STAY_KEY)
        .agg(
            F.min(observation_struct(*first_entry_cols)).alias("first"),
            F.expr("max(taken_at) AS last_seen"),
            F.bool_or(is_failure("overall_state")).alias("failed"),
        )
        .select(*STAY_KEY, "first.*", "last_seen", "failed")
        .withColumnRenamed("taken_at", "first_seen")
    )
    history_bounds = entries.groupBy(*QUEUE_KEY).agg(
        F.expr("min(taken_at) AS since"), F.expr("max(taken_at) AS until")
    )
    stays_with_bounds = checkpoint_rows(
        lookup_join(
            stays, history_bounds, QUEUE_KEY, ["pr_number", "enqueued_at"]
        ).withColumn(
            "actual_seconds", seconds_between("first_seen", "last_seen").cast("double")
        )
    )
    return (
        stays_with_bounds.filter("(last_seen - since) * 4 < (until - since) * 3"),
        stays_with_bounds.filter("(first_seen - since) * 4 >= (until - since) * 3"),
    )


def _with_wait_features(stays: DataFrame) -> DataFrame:
    """Bucket positions and estimates on a log scale (factor 1.4), and elapsed wait in ten-minute steps."""
    return stays.withColumn(
        "waited", seconds_between("enqueued_at", "first_seen")
    ).selectExpr(
        *STAY_KEY,
        "actual_seconds",
        "struct(upper(state) AS state, upper(overall_state) AS verdict) AS progress",
        "floor(2 * log2(entry_index + 1D)) AS place_band",
        "floor(2 * log2(estimated_time_to_merge_seconds)) AS estimate_band",
        "least(greatest(waited, 0), 3600) div 600 AS waited_band",
    )


def remaining_wait_model(entries: DataFrame) -> DataFrame:
    """Return the predicted and actual remaining queue time for newly observed pull requests."""
    train_df, test_df = split_train_test(
        entries, "state", "overall_state", "estimated_time_to_merge_seconds"
    )
    return predict_by_medians(
        _with_wait_features(train_df),
        _with_wait_features(test_df),
        "actual_seconds",
        WAIT_FALLBACK_LEVELS,
        WAIT_MIN_EXAMPLES,
    ).selectExpr(*STAY_KEY, "actual_seconds", "prediction AS predicted_seconds")


def _with_failure_features(stays: DataFrame) -> DataFrame:
    """Build hashed indicator features. Hashing needs no vocabulary, and unseen values have negligible effect."""
    title_tokens = F.regexp_extract_all(
        F.expr("lower(coalesce(pr_title, ''))"), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    terms_expr = """
        array_compact(array(
            'repository:' || repository, 'branch:' || branch, 'author:' || author, 'opening:' || get(words, 0)
        )) || array_distinct(words) AS terms"""
    terms_df = stays.withColumn("words", title_tokens).selectExpr(
        *STAY_KEY, "failed", "double(failed) AS label", terms_expr
    )
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=FAILURE_NUM_FEATURES
    ).transform(terms_df)


def ci_failure_model(entries: DataFrame) -> DataFrame:
    """Predict in-queue CI failure probability by logistic regression on repository, branch, author and title."""
    train_df, test_df = split_train_test(entries, "author", "pr_title")
    num_examples, num_failures = train_df.selectExpr(
        "count(*)", "count_if(failed)"
    ).first()
    if num_failures in (0, num_examples):
        return test_df.select(
            *STAY_KEY, "failed", F.lit(float(num_failures > 0)).alias("failure_score")
        )

    classifier = LogisticRegression(
        maxIter=FAILURE_ITERATIONS,
        regParam=FAILURE_PRIOR / num_examples,
        standardization=False,
    )
    predictions = classifier.fit(_with_failure_features(train_df)).transform(
        _with_failure_features(test_df)
    )
    return predictions.select(
        *STAY_KEY, "failed", vector_to_array("probability")[1].alias("failure_score")
    )


def run_remaining_wait_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return remaining_wait_model(read_table(spark, data_dir, "queue_entries"))


def run_ci_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return ci_failure_model(read_table(spark, data_dir, "queue_entries"))
