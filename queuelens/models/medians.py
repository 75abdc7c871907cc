"""Regression by conditional medians, which minimise the absolute error and train in one aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.operators.joins import lookup_join
from queuelens.operators.quantiles import summarise_distribution


def predict_by_medians(
    train_df: DataFrame,
    inference_df: DataFrame,
    target_col: str,
    feature_sets: Sequence[Sequence[str]],
    min_examples: int,
) -> DataFrame:
    """Add a `prediction` to each distinct row of `inference_df`: the median target of the best-matching training rows.

    `feature_sets` lists sets of feature columns in fallback order, from most specific to most general. Each row
    uses the first set with at least `min_examples` matching training rows; the last set needs only one. With no
    match, the prediction is 0. The medians are exact, so the model does not depend on how the rows are partitioned.
    """
    group_hashes = F.array(
        *(
            F.xxhash64(F.to_json(F.struct(F.lit(level), *features)))
            for level, features in enumerate(feature_sets)
        )
    )
    group_cols = ["rung", "cell"]
    examples = train_df.select(
        target_col, F.posexplode(group_hashes).alias(*group_cols)
    )
    model = (
        summarise_distribution(examples, group_cols, target_col, {"median": 50})
        .filter(f"n >= {min_examples} OR rung = {len(feature_sets) - 1}")
        .select(*group_cols, "median")
    )
    lookups = inference_df.select(
        F.struct("*").alias("subject"), F.posexplode(group_hashes).alias(*group_cols)
    )
    return (
        lookup_join(lookups, model, group_cols, ["subject"], "left")
        .groupBy("subject")
        .agg(
            F.expr(
                "coalesce(double(min_by(median, rung) FILTER (WHERE median IS NOT NULL)), 0) AS prediction"
            )
        )
        .select("subject.*", "prediction")
    )
