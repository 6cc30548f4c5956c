"""The rating log, raw rating deliveries, the current ratings table and user profiles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    get,
    lit,
    max_by,
    size,
    when,
)

from latentframe import report
from latentframe.functions.columns import with_columns_evaluated_once
from latentframe.functions.text import split_fields, to_integer, to_number
from latentframe.sources.inputs import Inputs, is_table, locate, read_table
from latentframe.sources.lines import read_lines
from latentframe.sources.merge_table import MergeTable, keep_first

LOWEST_RATING, HIGHEST_RATING = 1, 5
RATING_FIELDS = ["user_id", "movie_id", "rating", "rated_at"]
CURRENT_RATINGS = "current_ratings"
LOG, DELIVERY = "log", "delivery"


def is_valid_rating() -> Column:
    """Return a predicate that checks for non-null IDs and a rating within the allowed range."""
    has_ids = col("user_id").isNotNull() & col("movie_id").isNotNull()
    return has_ids & col("rating").between(LOWEST_RATING, HIGHEST_RATING)


def read_ratings(
    spark: SparkSession, inputs: Inputs, in_order: bool = True
) -> DataFrame:
    """Read the full rating log from a table, TSV files or a `current_ratings` merge table."""
    parent_dir, _, name = locate(inputs, "ratings").rstrip("/").rpartition("/")
    if name == CURRENT_RATINGS:
        return as_ratings(current_ratings_table(spark, parent_dir or ".").read())
    return as_ratings(read_lines(spark, inputs, "ratings", in_order))


def as_ratings(df: DataFrame) -> DataFrame:
    """Select the rating log columns, parsing raw lines if needed. Malformed fields become null."""
    parsed = _with_rating_fields(df) if "line" in df.columns else df
    return parsed.select("line_no", *RATING_FIELDS)


def read_training_ratings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the valid ratings in no particular order, and log the number of invalid rows."""
    ratings = read_ratings(spark, inputs, in_order=False)
    n_rows, n_valid = ratings.agg(count("*"), count_if(is_valid_rating())).collect()[0]
    report.log_value("unusable ratings", n_rows - n_valid)
    return ratings.filter(is_valid_rating())


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse TSV lines, adding a validation `status` and typed fields that are null unless 'ok'."""
    n_fields = size("fields")
    status = (
        when(n_fields == 0, "empty")
        .when(n_fields < 3, "short")
        .when(col("user_id").isNull() | col("movie_id").isNull(), "bad_id")
        .when(is_valid_rating(), "ok")
        .otherwise("bad_rating")
    )
    fields = [when(is_valid_rating(), col(name)).alias(name) for name in RATING_FIELDS]
    return _with_rating_fields(lines).select(
        *lines.columns, status.alias("status"), *fields
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the distinct invalid lines with their raw text and status."""
    return parsed.filter(col("status") != "ok").drop(*RATING_FIELDS).distinct()


def current_ratings_table(spark: SparkSession, base_dir: str) -> MergeTable:
    """Return the table that holds the latest rating per user and movie.

    Conflicts are resolved by the latest `rated_at` (nulls last), then deliveries over the log,
    then the greatest `origin` (the source file path), then the highest `line_no`. Upserts are
    idempotent and independent of arrival order.
    """
    schema = (
        "user_id bigint, movie_id bigint, rating double, rated_at bigint, "
        "line_no bigint, source string, origin string"
    )
    precedence = ["rated_at", col("source") == DELIVERY, "origin", "line_no", "rating"]
    merge_fn = keep_first(*map(desc_nulls_last, precedence))
    return MergeTable(
        spark,
        f"{base_dir}/{CURRENT_RATINGS}",
        schema,
        ["user_id", "movie_id"],
        merge_fn,
    )


def quarantine_table(spark: SparkSession, base_dir: str) -> MergeTable:
    """Return the table of `rejected_lines`, deduplicated across all deliveries."""
    schema = (
        "line_no bigint, file_name string, line string, status string, origin string"
    )
    return MergeTable(
        spark, f"{base_dir}/quarantine", schema, ["origin", "file_name", "line_no"]
    )


def to_current_ratings_rows(ratings: DataFrame, source: str) -> DataFrame:
    """Filter to valid ratings and project them onto the current ratings schema."""
    origin = col("origin") if "origin" in ratings.columns else lit("").alias("origin")
    valid_ratings = ratings.filter(is_valid_rating())
    return valid_ratings.select(
        *RATING_FIELDS, "line_no", lit(source).alias("source"), origin
    )


def read_profiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read user profiles from a table, or from pipe-delimited text using each user's last line."""
    if is_table(inputs, "user_profiles"):
        return read_table(spark, inputs, "user_profiles")
    lines = with_columns_evaluated_once(
        read_lines(spark, inputs, "user_profiles"),
        fields=split_fields(col("line"), "|"),
    )
    latest = lines.groupBy(to_integer(get("fields", 0)).alias("user_id")).agg(
        max_by("fields", "line_no").alias("fields")
    )
    return latest.filter(col("user_id").isNotNull()).select(
        "user_id",
        to_integer(get("fields", 1)).try_cast("int").alias("age"),
        get("fields", 2).alias("gender"),
        get("fields", 3).alias("occupation"),
        get("fields", 4).alias("zip_code"),
    )


def _with_rating_fields(lines: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        lines.withColumn("fields", split_fields(col("line"), "\t")),
        user_id=to_integer(get("fields", 0)),
        movie_id=to_integer(get("fields", 1)),
        rating=to_number(get("fields", 2)),
        rated_at=to_integer(get("fields", 3)),
    )
