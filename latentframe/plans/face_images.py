"""Jobs that list, decode and convert face image files. Unreadable files never fail a job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import element_at, lit, split, try_element_at

from latentframe import report
from latentframe.operators.images import ImageConversion, ImageSize
from latentframe.sources.images import (
    is_readable,
    list_files,
    read_images,
    unreadable_files,
)
from latentframe.sources.inputs import Inputs
from latentframe.sources.sinks import write_table
from latentframe.storage import output_folder, persisted


def list_face_files(
    spark: SparkSession, inputs: Inputs, *, pattern: str = "/data/faces/*/*"
) -> DataFrame:
    """List the files that match a glob pattern, with their folder, name and size."""
    path_parts = split("local_path", "/")
    return list_files(spark, inputs, pattern).select(
        "file_path",
        "local_path",
        try_element_at(path_parts, lit(-2)).alias("folder"),
        element_at(path_parts, -1).alias("file_name"),
        "n_bytes",
    )


def decode_face_images(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Decode each file into dimensions, channel count and raw pixels, flagging unreadable files."""
    images = read_images(spark, inputs)
    return images.select(
        "file_path",
        is_readable().alias("readable"),
        "width",
        "height",
        "n_channels",
        "pixels",
    )


def grayscale_images(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Convert each readable image to 8-bit grayscale without resizing."""
    grayscale = read_images(spark, inputs, ImageConversion(gray=True)).filter(
        is_readable()
    )
    return grayscale.select("file_path", "width", "height", "pixels")


def resize_images(
    spark: SparkSession, inputs: Inputs, *, size: ImageSize = ImageSize(50, 50)
) -> DataFrame:
    """Resize each readable image by nearest neighbour, preserving channels but not aspect ratio."""
    resized = read_images(spark, inputs, ImageConversion(size)).filter(is_readable())
    return resized.select(
        "file_path", "source_width", "source_height", "n_channels", "pixels"
    )


def write_gray_image_table(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output: str | None = None,
    size: ImageSize = ImageSize(100, 100)
) -> DataFrame:
    """Write resized grayscale images to `gray_images` and record failed files in `unreadable`."""
    folder = output_folder(spark, output)
    with persisted(
        read_images(spark, inputs, ImageConversion(size, gray=True))
    ) as images:
        unreadable = write_table(unreadable_files(images), folder, "unreadable")
        report.log_value("unreadable files", unreadable.count())
        grayscale = images.select(
            "file_path", "width", "height", "n_channels", "pixels"
        )
        return write_table(grayscale.filter(is_readable()), folder, "gray_images")
