"""Streaming jobs on ratings. Late-arriving rows are never dropped, so no watermark is needed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, floor, lit, sqrt, try_divide

from latentframe.frames import repartition_across_cores
from latentframe.operators.factors import build_pair_predictor
from latentframe.operators.ordering import top_k_per_group
from latentframe.sources.inputs import Inputs
from latentframe.sources.merge_table import MergeTable, add_up
from latentframe.sources.ratings import (
    DELIVERY,
    as_ratings,
    current_ratings_table,
    to_current_ratings_rows,
    is_valid_rating,
    parse_rating_lines,
    rejected_lines,
)
from latentframe.sources.vectors import DEFAULT_RANK, read_factors
from latentframe.storage import output_folder
from latentframe.streaming.runner import Pace, append_batch, follow

SECONDS_PER_DAY = 86_400
MAX_EPOCH_SECONDS = 253_402_300_799


def stream_latest_ratings(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert incoming raw ratings, keeping the latest rating per user and movie.

    Invalid lines are appended to the `quarantine` table.
    """
    output_dir = output_folder(spark, output)
    table = current_ratings_table(spark, output_dir)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        parsed = parse_rating_lines(lines)
        append_batch(rejected_lines(parsed), output_dir, "quarantine", batch_id)
        table.upsert(to_current_ratings_rows(parsed, DELIVERY))

    follow(spark, inputs, "rating_lines", output_dir, pace, process_batch)
    return table.read().drop("source", "origin")


def stream_user_holdout(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output: str | None = None,
    n_held_out: int = 10,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain a holdout set of each user's first `n_held_out` ratings by `line_no`.

    A late-arriving row can evict a row with a higher `line_no`.
    """
    output_dir = output_folder(spark, output)
    table = MergeTable(
        spark,
        f"{output_dir}/holdout",
        "user_id bigint, nth int, line_no bigint, movie_id bigint, rating double",
        ["user_id"],
        lambda rows, keys: top_k_per_group(rows, keys, ["line_no"], n_held_out, "nth"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(as_ratings(batch_df).filter(col("user_id").isNotNull()), batch_id)

    follow(spark, inputs, "ratings", output_dir, pace, process_batch)
    return table.read()


def stream_daily_rating_error(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output: str | None = None,
    rank: int = DEFAULT_RANK,
    pace: Pace = Pace(),
) -> DataFrame:
    """Track the supplied factors' prediction coverage and RMSE on incoming ratings per UTC day.

    The table stores running sums, so a late-arriving rating is added to its event date's totals.
    """
    output_dir = output_folder(spark, output)
    predict = build_pair_predictor(read_factors(spark, inputs, rank))
    table = MergeTable(
        spark,
        f"{output_dir}/daily_error",
        "rated_on date, n_ratings bigint, n_scored bigint, squared_error double",
        ["rated_on"],
        add_up,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        has_valid_date = col("rated_at").between(0, MAX_EPOCH_SECONDS)
        epoch_day = floor(col("rated_at") / SECONDS_PER_DAY).cast("int")
        ratings = repartition_across_cores(
            as_ratings(batch_df).filter(is_valid_rating() & has_valid_date), "line_no"
        )
        row_metrics = predict(ratings).select(
            date_from_unix_date(epoch_day).alias("rated_on"),
            lit(1).alias("n_ratings"),
            col("prediction").isNotNull().cast("int").alias("n_scored"),
            F.pow(col("prediction") - col("rating"), 2).alias("squared_error"),
        )
        table.upsert(row_metrics, batch_id)

    follow(spark, inputs, "ratings", output_dir, pace, process_batch)
    rmse = sqrt(try_divide("squared_error", "n_scored"))
    return table.read().select("rated_on", "n_ratings", "n_scored", rmse.alias("rmse"))
