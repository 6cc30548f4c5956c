"""Idempotent appends for tables that ingest lines which may be delivered more than once."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from latentframe.sources.inputs import table_path
from latentframe.sources.lines import LINE_ID_COLUMNS
from latentframe.sources.sinks import read_table_or_empty
from latentframe.storage import claim_output_path

LINE_KEY = ["file_name", *LINE_ID_COLUMNS]


def append_new_lines(tables: Mapping[str, DataFrame], folder: str) -> list[DataFrame]:
    """Append the lines not already stored in each named table, and return the full tables.

    Writes are append-only, so an interrupted run can be completed by rerunning it. Line numbers
    for text files continue from the highest `line_no` across all the tables.
    """
    spark = next(iter(tables.values())).sparkSession
    paths = [claim_output_path(spark, table_path(folder, name)) for name in tables]

    def read_tables() -> list[DataFrame]:
        return [
            read_table_or_empty(spark, location, df.schema)
            for location, df in zip(paths, tables.values())
        ]

    existing_tables = read_tables()
    next_line_no = max(
        existing.agg(F.max("line_no") + 1).first()[0] or 0
        for existing in existing_tables
    )
    line_no = col("line_no") + when(col("origin") == "", 0).otherwise(next_line_no)
    for path, incoming, existing in zip(paths, tables.values(), existing_tables):
        # Filter on the file name range so the scan can skip files from other deliveries.
        file_name_range = incoming.agg(F.min("file_name"), F.max("file_name")).first()
        existing_keys = existing.filter(
            col("file_name").between(*file_name_range)
        ).select(*LINE_KEY)
        new_lines = incoming.join(existing_keys, LINE_KEY, "anti").select(
            *incoming.columns
        )
        new_lines.withColumn("line_no", line_no).write.mode("append").parquet(path)
    return read_tables()
