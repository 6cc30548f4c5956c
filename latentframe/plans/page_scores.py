"""Jobs that evaluate raw page features as binary classification scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, try_divide

from latentframe.functions.rates import (
    above_threshold,
    confusion_counts,
    confusion_rates,
    format_ratio_as_percent,
)
from latentframe.operators.evaluation import (
    approximate_roc_areas,
    curve_areas,
    curve_points,
    score_counts,
)
from latentframe.sources.inputs import Inputs
from latentframe.sources.pages import N_FEATURES, read_examples


def score_curve_points(
    spark: SparkSession,
    inputs: Inputs,
    *,
    feature: int = 0,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Return all points on a feature's ROC and precision-recall curves, for threshold selection."""
    examples = read_examples(spark, inputs, n_features)
    counts = score_counts(
        examples.select("label", col("features")[feature].alias("score"))
    )
    n_positive, n_negative = counts.agg(
        F.sum("positives"), F.sum("negatives")
    ).collect()[0]
    tp, fp = col("tp"), col("fp")
    return curve_points(counts).select(
        col("score").alias("threshold"),
        tp,
        fp,
        try_divide(tp, lit(n_positive)).alias("recall"),
        try_divide(fp, lit(n_negative)).alias("false_positive_rate"),
        (tp / (tp + fp)).alias("precision"),
    )


def feature_curve_areas(
    spark: SparkSession, inputs: Inputs, *, n_features: int = N_FEATURES
) -> DataFrame:
    """Compute the exact ROC AUC and precision-recall AUC of each feature."""
    examples = read_examples(spark, inputs, n_features)
    scored = examples.select(
        "label", posexplode("features").alias("feature_idx", "score")
    )
    return curve_areas(scored, by=["feature_idx"])


def approx_curve_areas(
    spark: SparkSession,
    inputs: Inputs,
    *,
    error: float = 0.004,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Estimate each feature's ROC AUC to within `error`, without sorting scores."""
    return approximate_roc_areas(
        read_examples(spark, inputs, n_features), n_features, error
    )


def threshold_report_by_category(
    spark: SparkSession,
    inputs: Inputs,
    *,
    feature: int = 0,
    threshold: float = 0.5,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Return confusion counts and accuracy per page category.

    The prediction is 1 where the selected feature exceeds `threshold`.
    """
    prediction = above_threshold(col("features")[feature], threshold)
    by_category = read_examples(spark, inputs, n_features).groupBy("category")
    counts = by_category.agg(*confusion_counts(prediction, col("label")))
    metrics = confusion_rates()
    accuracy_text = format_ratio_as_percent(
        col("tp") + col("tn"), metrics["n_examples"]
    )
    return counts.withColumns(
        {"accuracy": metrics["accuracy"], "accuracy_text": accuracy_text}
    )
