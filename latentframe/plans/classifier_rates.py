"""Evaluation metrics and reporting helpers shared by the classifier jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from latentframe import report
from latentframe.frames import create_local_dataframe
from latentframe.functions.rates import confusion_rates, format_percent
from latentframe.operators.blocks import Blocks
from latentframe.operators.evaluation import Classifier, Trial, count_outcomes
from latentframe.operators.splits import SPLIT_NAMES

CONFUSION_COLUMNS = ["tp", "fp", "fn", "tn"]
METRIC_COLUMNS = ["accuracy", "area_pr", "area_roc"]


def evaluate_trials(
    spark: SparkSession,
    examples: Blocks,
    key_schema: str,
    trials: Mapping[tuple, Trial],
    pr_starts_at_one: bool = False,
) -> DataFrame:
    """Evaluate all trials in one pass, returning each trial's key, confusion counts and metrics."""
    rows = [(*key, *counts) for key, counts in count_outcomes(examples, trials).items()]
    confusion_df = create_local_dataframe(
        spark, rows, f"{key_schema}, tp bigint, fp bigint, fn bigint, tn bigint"
    )
    return add_and_report_metrics(confusion_df, pr_starts_at_one)


def add_and_report_metrics(
    confusion_df: DataFrame, pr_starts_at_one: bool = False
) -> DataFrame:
    """Add and log metrics derived from the confusion counts, dropping rows with no examples."""
    metrics_df = confusion_df.withColumns(confusion_rates(pr_starts_at_one)).filter(
        col("n_examples") > 0
    )
    percent_cols = [
        format_percent(col(metric)).alias(metric) for metric in METRIC_COLUMNS
    ]
    report.log_table(
        "rates",
        metrics_df.select(
            *confusion_df.drop(*CONFUSION_COLUMNS).columns, *percent_cols
        ),
    )
    return metrics_df


def build_train_test_trials(models: Mapping[tuple, Classifier]) -> dict[tuple, Trial]:
    """Build a train and a test trial for each model, appending the split name to its key."""
    return {
        (*key, split_name): Trial(model, (part,))
        for key, model in models.items()
        for part, split_name in enumerate(SPLIT_NAMES)
    }
