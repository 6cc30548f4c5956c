"""Streaming jobs on labelled pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from latentframe.operators.naive_bayes import NaiveBayes, feature_totals
from latentframe.operators.scaling import column_summary
from latentframe.sources.inputs import Inputs, table_path
from latentframe.sources.merge_table import MergeTable
from latentframe.sources.pages import (
    N_FEATURES,
    select_valid_examples,
    parse_page_lines,
    read_examples,
    rejected_pages,
)
from latentframe.sources.sinks import write_table
from latentframe.storage import is_write_complete, output_folder, persisted
from latentframe.streaming.runner import (
    Pace,
    append_batch,
    arriving,
    follow,
    read_appended,
)

MODEL_TABLE = "naive_bayes_model"
STATE_PARTITIONS = 2


def stream_classify_pages(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output: str | None = None,
    n_features: int = N_FEATURES,
    pace: Pace = Pace(),
) -> DataFrame:
    """Train naive Bayes on the pages available on the first run, then classify incoming pages.

    Restarts reuse the saved model. Appends to the `predictions` and `quarantine` tables.
    """
    output_dir = output_folder(spark, output)
    if not is_write_complete(spark, table_path(output_dir, MODEL_TABLE)):
        write_table(
            feature_totals(read_examples(spark, inputs, n_features)),
            output_dir,
            MODEL_TABLE,
        )
    model = NaiveBayes.from_frame(
        spark.read.parquet(table_path(output_dir, MODEL_TABLE)), n_features
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        with persisted(parse_page_lines(lines, n_features)) as parsed:
            predictions = model.transform(
                select_valid_examples(parsed).drop("category")
            )
            append_batch(predictions, output_dir, "predictions", batch_id)
            append_batch(rejected_pages(parsed), output_dir, "quarantine", batch_id)

    follow(spark, inputs, "page_lines", output_dir, pace, process_batch)
    return read_appended(
        spark,
        output_dir,
        "predictions",
        "line_no bigint, label int, log_odds double, prediction int",
    )


def stream_feature_summary(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output: str | None = None,
    n_features: int = N_FEATURES,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each feature's running mean and variance per label for drift monitoring.

    The running moments are kept in streaming state, with one row per label and feature.
    """
    output_dir = output_folder(spark, output)
    table = MergeTable(
        spark,
        f"{output_dir}/summary",
        "label int, feature_idx int, n_examples bigint, mean double, variance double",
        ["label", "feature_idx"],
    )
    lines = arriving(spark, inputs, "page_lines", pace).select(
        lit(None).alias("line_no"), "line"
    )
    summary = column_summary(
        select_valid_examples(parse_page_lines(lines, n_features)), by=["label"]
    )
    pace.run(
        summary, output_dir, lambda changes, _: table.upsert(changes), STATE_PARTITIONS
    )
    return table.read()
