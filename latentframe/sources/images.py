"""Readers for image files stored in a table or a directory tree."""

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    decode,
    encode,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    spark_partition_id,
    substring_index,
    url_decode,
    when,
)

from latentframe.frames import get_parallelism, repartition_across_cores
from latentframe.functions.text import matches_fully
from latentframe.limits import PIXEL_BYTES
from latentframe.operators.images import (
    MAX_CHANNELS,
    ImageConversion,
    convert_pixels,
    decode_files,
)
from latentframe.operators.joins import lookup_join
from latentframe.sources import image_formats as formats
from latentframe.sources.inputs import Inputs, is_table, locate, read_table
from latentframe.sources.trees import (
    ReadableFiles,
    list_directory_tree,
    stage_hidden_files,
)
from latentframe.storage import materialize


def read_images(
    spark: SparkSession, inputs: Inputs, conversion: ImageConversion = ImageConversion()
) -> DataFrame:
    """Return one row per file: `file_path` and the converted image, or the error in `problem`."""
    if is_table(inputs, "face_files"):
        return decode_table(read_table(spark, inputs, "face_files"), conversion)
    pattern = locate(inputs, "face_files")
    return decode_directory_tree(
        stage_hidden_files(list_directory_tree(spark, pattern), [pattern]), conversion
    )


def is_readable() -> Column:
    """Return a predicate that is true for successfully decoded files."""
    return col("pixels").isNotNull()


def unreadable_files(images: DataFrame) -> DataFrame:
    """Return `file_path` and `problem` for files that could not be decoded."""
    return images.filter(~is_readable()).select("file_path", "problem")


def pixel_vectors(images: DataFrame) -> DataFrame:
    """Return `file_path` and pixel `features` (one byte per sample) for readable images."""
    return images.filter(is_readable()).select(
        "file_path", col("pixels").alias("features")
    )


def decode_table(files: DataFrame, conversion: ImageConversion) -> DataFrame:
    """Run `decode_files` with partitions sized for the resized images.

    These are much larger than the encoded files. Spark splits a scan by stored bytes, so a single
    partition may hold most of the files.
    """
    if conversion.size:
        bytes_per_image = conversion.size.n_pixels * (
            1 if conversion.gray else MAX_CHANNELS
        )
        max_images_per_task = max(PIXEL_BYTES.of(files) / bytes_per_image, 1)
        partition_sizes = [
            count for _, count in files.groupBy(spark_partition_id()).count().collect()
        ]
        if max(partition_sizes, default=0) > max_images_per_task:
            n_partitions = max(
                math.ceil(sum(partition_sizes) / max_images_per_task),
                get_parallelism(files),
            )
            return decode_files(
                files.repartition(n_partitions, "file_path"), conversion
            )
    return decode_files(repartition_across_cores(files, "file_path"), conversion)


def decode_directory_tree(
    tree: ReadableFiles, conversion: ImageConversion
) -> DataFrame:
    """Decode JPEG, PNG and BMP files with Spark's image source, returning a row for every file.

    The image source silently pads truncated files, so truncation is checked separately.
    """

    def load(source_format: str) -> DataFrame:
        reader = tree.files.sparkSession.read.format(source_format)
        return reader.option("recursiveFileLookup", True).load(tree.paths)

    content = decode("content", "ISO-8859-1")
    checks = (
        load("binaryFile")
        .select("path", _detect_file_problem(content))
        .toDF("read_path", "flaw")
    )
    file_problem = when(col("n_bytes") == 0, formats.EMPTY).otherwise(col("flaw"))
    files = materialize(
        tree.files.join(checks, "read_path", "left").withColumn("flaw", file_problem)
    )
    is_incomplete = col("flaw").isin(formats.EMPTY, formats.DAMAGED).eqNullSafe(True)

    origin = url_decode(replace("image.origin", lit("+"), lit("%2B")))
    decoded = load("image").select(
        regexp_replace(origin, "^file:/+", "file:/").alias("read_path"),
        "image.height",
        "image.width",
        col("image.nChannels").alias("n_channels"),
        col("image.data").alias("pixels"),
    )
    images = materialize(convert_pixels(decoded, conversion))
    images = lookup_join(images, files.filter(~is_incomplete), ["read_path"], "inner")
    images = images.withColumn(
        "problem", when(~is_readable(), coalesce("flaw", "problem"))
    )
    incomplete_files = files.filter(is_incomplete).withColumn("problem", col("flaw"))
    all_files = images.unionByName(incomplete_files, allowMissingColumns=True)
    return all_files.drop("read_path", "n_bytes", "flaw")


def list_files(spark: SparkSession, inputs: Inputs, pattern: str) -> DataFrame:
    """List each file's `file_path`, `local_path` and `n_bytes` without decoding it.

    `pattern` only filters table inputs. Directory inputs use their own path pattern.
    """
    local_path = regexp_replace("file_path", r"\Afile:", "").alias("local_path")
    if is_table(inputs, "face_files"):
        files = read_table(spark, inputs, "face_files").filter(
            _matches_glob(local_path, pattern)
        )
        files = files.withColumn("n_bytes", length("file_bytes").cast("bigint"))
    else:
        files = list_directory_tree(spark, locate(inputs, "face_files"), descend=False)
    return files.select("file_path", local_path, "n_bytes")


def _detect_file_problem(content: Column) -> Column:
    """Return a failure reason if Latin-1 decoded content is truncated or not an image, else null."""

    def decode_latin1(marker: bytes) -> str:
        return marker.decode("latin-1")

    declared_size = conv(
        F.hex(encode(reverse(content.substr(3, 4)), "ISO-8859-1")), 16, 10
    )
    last_scan = substring_index(content, decode_latin1(formats.JPEG_SCAN), -1)
    completeness_checks = {
        formats.PNG_SIGNATURE: content.contains(decode_latin1(formats.PNG_END)),
        formats.JPEG_SIGNATURE: last_scan.contains(decode_latin1(formats.JPEG_END)),
        formats.BMP_SIGNATURE: length(content) >= declared_size.cast("bigint"),
    }
    problem = lit(formats.NOT_AN_IMAGE)
    for signature, is_complete in completeness_checks.items():
        has_signature = content.startswith(decode_latin1(signature))
        problem = when(has_signature, when(~is_complete, formats.DAMAGED)).otherwise(
            problem
        )
    return problem


def _matches_glob(path: Column, pattern: str) -> Column:
    """Match a path against a glob where `*` is one or more characters within a path segment."""
    return matches_fully(path, "[^/]+".join(map(re.escape, pattern.split("*"))))
