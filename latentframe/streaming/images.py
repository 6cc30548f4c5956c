"""Streaming jobs on image files."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from latentframe.operators.images import ImageConversion, ImageSize
from latentframe.operators.scaling import Scaler
from latentframe.sources.images import (
    decode_table,
    decode_directory_tree,
    pixel_vectors,
    unreadable_files,
)
from latentframe.sources.inputs import Inputs, is_table, locate
from latentframe.sources.trees import (
    ReadableFiles,
    list_directory_tree,
    stage_hidden_files,
)
from latentframe.storage import materialize, output_folder
from latentframe.streaming.runner import (
    Pace,
    append_batch,
    append_unbatched,
    arriving,
    read_appended,
    read_unbatched,
)

OUTPUT_TABLES = ("image_vectors", "unreadable")
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def stream_image_vectors(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output: str | None = None,
    size: ImageSize = ImageSize(50, 50),
    pace: Pace = Pace(),
) -> DataFrame:
    """Append each incoming image's grayscale pixel vector to the `image_vectors` table.

    Unreadable files are recorded in the `unreadable` table with their path and failure reason.
    For directory inputs, empty files and names starting with `_` or `.` do not trigger a
    micro-batch. They are ingested with the next micro-batch or at job startup.
    """
    output_dir = output_folder(spark, output)
    conversion = ImageConversion(size, gray=True)

    def build_outputs(images: DataFrame) -> dict[str, DataFrame]:
        images = materialize(images)
        vectors = Scaler.identity(size.n_pixels).transform(pixel_vectors(images))
        return dict(zip(OUTPUT_TABLES, (vectors, unreadable_files(images))))

    def append_outputs(images: DataFrame, batch_id: int) -> None:
        for table_name, df in build_outputs(images).items():
            append_batch(df, output_dir, table_name, batch_id)

    def process_table_batch(files: DataFrame, batch_id: int) -> None:
        append_outputs(decode_table(files, conversion), batch_id)

    def process_file_batch(files: DataFrame, batch_id: int) -> None:
        append_outputs(
            decode_directory_tree(_get_batch_files(files), conversion), batch_id
        )
        if pace.interval:
            ingest_skipped_files()

    def ingest_skipped_files() -> None:
        skipped = list_directory_tree(spark, locate(inputs, "face_files")).filter(
            "is_hidden OR n_bytes = 0"
        )
        for table_name in OUTPUT_TABLES:
            ingested = read_unbatched(spark, output_dir, table_name, "file_path string")
            skipped = skipped.join(ingested, "file_path", "anti")
        if not (skipped := materialize(skipped)).isEmpty():
            for table_name, df in build_outputs(
                decode_directory_tree(stage_hidden_files(skipped, []), conversion)
            ).items():
                append_unbatched(df, output_dir, table_name)

    if is_table(inputs, "face_files"):
        pace.run(
            arriving(spark, inputs, "face_files", pace), output_dir, process_table_batch
        )
    else:
        ingest_skipped_files()
        reader = (
            pace.reader(spark).format("binaryFile").option("recursiveFileLookup", True)
        )
        file_stream = reader.schema(BINARY_FILE_SCHEMA).load(
            locate(inputs, "face_files")
        )
        pace.run(file_stream.select("path", "length"), output_dir, process_file_batch)
    return read_appended(
        spark, output_dir, "image_vectors", "file_path string, features array<double>"
    )


def _get_batch_files(files: DataFrame) -> ReadableFiles:
    """Collect glob-escaped paths of a micro-batch's non-empty files. `Pace` bounds their count."""
    files = files.filter(col("length") > 0)
    files = materialize(
        files.selectExpr("path file_path", "length n_bytes", "path read_path")
    )
    escaped_paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", row.file_path) for row in files.collect()
    ]
    return ReadableFiles(files, escaped_paths)
