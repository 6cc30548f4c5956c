"""Jobs that build and maintain the movie catalogue from raw input files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, max_by, size, when

from latentframe import report
from latentframe.frames import total
from latentframe.sources.catalog import (
    flagged_genres,
    latest_entries,
    parse_movie_lines,
    read_entries,
    read_genre_names,
    titles_table,
)
from latentframe.sources.inputs import Inputs
from latentframe.sources.lines import read_lines
from latentframe.sources.sinks import write_table
from latentframe.storage import materialize, output_folder


def read_movie_titles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build the ID-to-title lookup from raw catalogue lines, keeping the last line per movie ID."""
    lines_df = read_lines(spark, inputs, "movie_lines")
    by_movie = parse_movie_lines(lines_df).groupBy("movie_id")
    titles_df = materialize(
        by_movie.agg(
            max_by("title", "line_no").alias("title"), count("*").alias("n_lines")
        )
    )
    report.log_value("skipped lines", lines_df.count() - total(titles_df, "n_lines"))
    return titles_df.drop("n_lines")


def read_movie_catalog(
    spark: SparkSession, inputs: Inputs, *, output: str | None = None
) -> DataFrame:
    """Parse raw catalogue lines, map genre flags to names and write the `catalog` table."""
    lines_df = read_lines(spark, inputs, "movie_lines")
    movies_df = parse_movie_lines(lines_df)
    genres = flagged_genres(movies_df, read_genre_names(spark, inputs))
    catalog_df = movies_df.select(
        "line_no",
        "movie_id",
        "title",
        size("flags").alias("n_flags"),
        genres.alias("genres"),
    )
    catalog_df = write_table(catalog_df, output_folder(spark, output), "catalog")
    report.log_value("skipped lines", lines_df.count() - catalog_df.count())
    return catalog_df


def merge_title_deliveries(
    spark: SparkSession, inputs: Inputs, *, output: str | None = None
) -> DataFrame:
    """Upsert a raw batch into the titles table and return the merge action for each movie.

    The first run initializes the table from the catalogue. Only inserted and updated titles are
    written. The merge is idempotent: reapplying a batch reports every movie as 'unchanged'.
    """
    table = titles_table(spark, output_folder(spark, output))
    if table.version < 0:
        table.replace(
            read_entries(spark, inputs).select("movie_id", "title"), version=0
        )
    existing_df = table.read().select(
        "movie_id", col("title").alias("old_title"), lit(True).alias("is_stored")
    )
    incoming_df = latest_entries(
        parse_movie_lines(read_lines(spark, inputs, "movie_lines"))
    )

    title = coalesce("title", "old_title")
    action = (
        when(col("is_stored").isNull(), "inserted")
        .when(title.eqNullSafe(col("old_title")), "unchanged")
        .otherwise("updated")
    )
    joined_df = existing_df.join(incoming_df, "movie_id", "full")
    merged_df = materialize(
        joined_df.select(
            "movie_id", title.alias("title"), "old_title", action.alias("action")
        )
    )
    table.upsert(
        merged_df.filter(col("action") != "unchanged").select("movie_id", "title")
    )
    return merged_df
