"""Jobs that load, merge, clean and summarize ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    trim,
    when,
)

from latentframe import report
from latentframe.frames import combine_summaries
from latentframe.operators.joins import lookup_join
from latentframe.operators.ordering import top_k_per_group
from latentframe.sources.catalog import read_catalog, read_entries, with_titles
from latentframe.sources.deliveries import append_new_lines
from latentframe.sources.inputs import Inputs, locate, table_path
from latentframe.sources.lines import read_deliveries
from latentframe.sources.ratings import (
    DELIVERY,
    LOG,
    RATING_FIELDS,
    current_ratings_table,
    to_current_ratings_rows,
    is_valid_rating,
    parse_rating_lines,
    quarantine_table,
    read_profiles,
    read_ratings,
    rejected_lines,
)
from latentframe.sources.sinks import write_table
from latentframe.storage import materialize, output_folder, qualify_path

MIN_MOVIES = 20


def ingest_rating_lines(
    spark: SparkSession, inputs: Inputs, *, output: str | None = None
) -> DataFrame:
    """Parse raw deliveries into the `ratings` table and write invalid lines to `quarantine`.

    Later runs with the same `output` append their deliveries, deduplicating redelivered lines.
    Returns every line stored so far with its status.
    """
    folder = output_folder(spark, output)
    parsed = materialize(
        parse_rating_lines(read_deliveries(spark, inputs, "rating_lines"))
    )
    valid = parsed.filter(is_valid_rating()).drop("line", "status").distinct()
    valid, rejected = append_new_lines(
        {"ratings": valid, "quarantine": rejected_lines(parsed)}, folder
    )
    report.log_value("quarantined lines", rejected.count())
    all_lines = valid.withColumn("status", lit("ok")).unionByName(
        rejected, allowMissingColumns=True
    )
    return all_lines.select("line_no", "file_name", "status", *RATING_FIELDS)


def merge_rating_deliveries(
    spark: SparkSession, inputs: Inputs, *, output: str | None = None
) -> DataFrame:
    """Upsert deliveries into the table of latest ratings per user and movie, and return it.

    The first run bootstraps the table from the rating log. Later runs with the same `output` write
    only their deliveries and are idempotent. Invalid lines accumulate in `quarantine`.
    Training jobs can use `<output>/current_ratings` as their ratings input.
    """
    folder = output_folder(spark, output)
    table = current_ratings_table(spark, folder)
    if table.version < 0:
        table.upsert(to_current_ratings_rows(read_ratings(spark, inputs), LOG))
    lines = read_deliveries(spark, inputs, "rating_lines").withColumn(
        "line_no", col("position")
    )
    parsed = materialize(parse_rating_lines(lines))
    quarantine = quarantine_table(spark, folder)
    quarantine.upsert(rejected_lines(parsed))
    report.log_value("lines in quarantine", quarantine.read().count())
    table.upsert(to_current_ratings_rows(parsed, DELIVERY))
    return table.read().drop("line_no", "origin")


def ratings_dataset_info(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count rows, users, movies and user-movie pairs, and check IDs against profiles and catalog."""
    id_columns = [
        when(is_valid_rating(), col(name)).alias(name)
        for name in ("user_id", "movie_id")
    ]
    pair_counts = materialize(
        read_ratings(spark, inputs, in_order=False).groupBy(*id_columns).count()
    )
    is_valid_pair = col("user_id").isNotNull()
    pairs = pair_counts.filter(is_valid_pair)
    known_users = read_profiles(spark, inputs).select(
        "user_id", lit(True).alias("is_known")
    )
    known_movies = read_entries(spark, inputs).select(
        "movie_id", lit(True).alias("is_known")
    )
    n_unknown = count_if(col("is_known").isNull())

    n_valid = F.sum(when(is_valid_pair, col("count")))
    row_stats = pair_counts.agg(
        F.sum("count").alias("n_rows"), n_valid.alias("n_usable")
    )
    user_counts = pairs.groupBy("user_id").agg(count("*").alias("n_rated"))
    user_stats = user_counts.join(known_users, "user_id", "left").agg(
        count("*").alias("n_users"),
        F.sum("n_rated").alias("n_pairs"),
        count_if(col("n_rated") < MIN_MOVIES).alias("users_under_20"),
        n_unknown.alias("users_without_profile"),
    )
    movie_stats = (
        pairs.select("movie_id").distinct().join(known_movies, "movie_id", "left")
    )
    movie_stats = movie_stats.agg(
        count("*").alias("n_movies"), n_unknown.alias("movies_without_entry")
    )

    summary = combine_summaries([row_stats, user_stats, movie_stats]).fillna(0)
    count_columns = ["n_rows", "n_usable", "n_users", "n_movies", "n_pairs"]
    return summary.select(
        *count_columns,
        "users_under_20",
        "users_without_profile",
        "movies_without_entry"
    )


def keep_active_complete_users(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output: str | None = None,
    min_movies: int = MIN_MOVIES
) -> DataFrame:
    """Write `ratings` for users with at least `min_movies` rated movies and a complete profile."""
    folder = output_folder(spark, output)
    source = locate(inputs, "ratings")
    target = table_path(folder, "ratings")
    if qualify_path(spark, source) == qualify_path(spark, target):
        raise ValueError("the output would replace the ratings that are being read")
    valid_ratings = read_ratings(spark, inputs).filter(is_valid_rating())
    is_complete = col("age").isNotNull()
    for field in ("gender", "occupation", "zip_code"):
        is_complete &= trim(field) != ""
    complete_profiles = read_profiles(spark, inputs).filter(is_complete)
    user_counts = valid_ratings.groupBy("user_id").agg(
        count_distinct("movie_id").alias("n_rated")
    )
    active_users = user_counts.filter(col("n_rated") >= min_movies).select("user_id")
    eligible_users = materialize(
        active_users.join(complete_profiles, "user_id", "semi")
    )
    filtered = lookup_join(valid_ratings, eligible_users, ["user_id"], "semi").select(
        "line_no", *RATING_FIELDS
    )
    return write_table(filtered, folder, "ratings")


def user_top_rated(spark: SparkSession, inputs: Inputs, *, k: int = 10) -> DataFrame:
    """Return each user's top `k` ratings with titles, breaking ties by lowest movie ID."""
    valid_ratings = (
        read_ratings(spark, inputs).filter(is_valid_rating()).drop("rated_at")
    )
    top_ratings = top_k_per_group(
        valid_ratings, ["user_id"], [desc("rating"), "movie_id", "line_no"], k
    )
    enriched = with_titles(top_ratings, read_entries(spark, inputs))
    return enriched.select("user_id", "rank", "movie_id", "rating", "line_no", "title")


def ratings_with_titles_and_genres(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Enrich every row of the rating log with the movie title and space-separated genre names."""
    ratings = read_ratings(spark, inputs).drop("rated_at")
    catalog = read_catalog(spark, inputs).withColumn(
        "genres", array_join("genres", " ")
    )
    enriched = lookup_join(ratings, materialize(catalog), ["movie_id"])
    return enriched.select(*ratings.columns, "title", "genres")
