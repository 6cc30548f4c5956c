"""Single-pass decoding, grayscale conversion and resizing of image DataFrames.

An image is a row with `width`, `height`, `n_channels` and `pixels`: one byte per sample, rows from
top to bottom, channels in BGRA order. Images are converted band by band as they are decoded, so
full-resolution pixels never leave the task unless requested.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from latentframe.functions.arrow import to_batch
from latentframe.operators.blocks import Batches
from latentframe.sources.image_formats import (
    UNSUPPORTED,
    Raster,
    UnreadableImageError,
    open_image,
)

# RGB luminance weights, scaled by 256.
RED_WEIGHT = 77
GREEN_WEIGHT = 150
BLUE_WEIGHT = 29
MAX_CHANNELS = 4

IMAGE_COLUMNS = ("height", "width", "n_channels", "pixels")
CONVERTED_SCHEMA = (
    "problem string, source_height int, source_width int, "
    "height int, width int, n_channels int, pixels binary"
)
# Decoded images can be hundreds of times larger than their files, so split batches by output size.
BATCH_BYTES = 2 * 1024 * 1024
# Each converted image must fit in a single row. Larger images can be resized to fit.
MAX_RESULT_BYTES = 1024 * 1024 * 1024
TOO_LARGE = "too_large"


@dataclass(frozen=True)
class ImageSize:
    """Image dimensions in pixels."""

    width: int
    height: int

    @property
    def n_pixels(self) -> int:
        return self.width * self.height


@dataclass(frozen=True)
class ImageConversion:
    """Optional nearest-neighbour resize to `size` and optional grayscale conversion."""

    size: ImageSize | None = None
    gray: bool = False

    def apply(self, image: Raster) -> np.ndarray:
        """Return the converted image, sampling the source at the centre of each output pixel."""
        size = self.size or ImageSize(image.width, image.height)
        if size.n_pixels * (1 if self.gray else image.n_channels) > MAX_RESULT_BYTES:
            raise UnreadableImageError(TOO_LARGE)
        bands = _resize_nearest(image, size) if self.size else image.bands
        return np.concatenate(list(map(_to_grayscale, bands) if self.gray else bands))


def decode_files(
    files_df: DataFrame, conversion: ImageConversion = ImageConversion()
) -> DataFrame:
    """Replace `file_bytes` (PNG or BMP) with the converted image and its source dimensions.

    If a file cannot be decoded or converted, those columns are null and `problem` holds the reason.
    """
    return _convert(files_df, ["file_bytes"], open_image, conversion)


def convert_pixels(images_df: DataFrame, conversion: ImageConversion) -> DataFrame:
    """Convert decoded images as in `decode_files`, marking rows without pixels as unsupported."""
    return _convert(images_df, IMAGE_COLUMNS, _as_raster, conversion)


def convert_images(
    images_df: DataFrame, size: ImageSize | None = None, gray: bool = False
) -> DataFrame:
    """Resize and/or grayscale decoded images, keeping other columns and rows without pixels."""
    return convert_pixels(images_df, ImageConversion(size, gray)).select(
        *images_df.columns
    )


def _convert(
    df: DataFrame,
    input_cols: Sequence[str],
    open_raster: Callable[..., Raster],
    conversion: ImageConversion,
) -> DataFrame:
    image_schema = StructType.fromDDL(CONVERTED_SCHEMA)
    output_schema = StructType([*df.drop(*input_cols).schema, *image_schema])
    arrow_schema = to_arrow_schema(output_schema)

    def convert_row(values: tuple) -> tuple:
        try:
            source = open_raster(*values)
            image = conversion.apply(source)
        except UnreadableImageError as exc:
            return str(exc), *[None] * (len(image_schema) - 1)
        return None, source.height, source.width, *image.shape, image.tobytes()

    def convert_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, n_bytes = [], 0
            for end, cells in enumerate(zip(*(batch[name] for name in input_cols)), 1):
                results.append(convert_row(tuple(cell.as_py() for cell in cells)))
                n_bytes += len(results[-1][-1] or b"")
                if n_bytes > BATCH_BYTES or end == len(batch):
                    passthrough = dict(
                        zip(batch.schema.names, batch[end - len(results) : end].columns)
                    )
                    yield to_batch(
                        passthrough | dict(zip(image_schema.names, zip(*results))),
                        arrow_schema,
                    )
                    results, n_bytes = [], 0

    return df.mapInArrow(convert_batches, output_schema)


def _as_raster(
    height: int, width: int, n_channels: int, pixels: bytes | None
) -> Raster:
    if not pixels:
        raise UnreadableImageError(UNSUPPORTED)
    samples = np.frombuffer(pixels, np.uint8).reshape(height, width, n_channels)
    return Raster(*samples.shape, [samples])


def _resize_nearest(image: Raster, size: ImageSize) -> Iterator[np.ndarray]:
    row_indices = (2 * np.arange(size.height) + 1) * image.height // (2 * size.height)
    col_indices = (2 * np.arange(size.width) + 1) * image.width // (2 * size.width)
    for band in image.bands:
        yield band.take(row_indices[row_indices < len(band)], axis=0).take(
            col_indices, axis=1
        )
        row_indices = row_indices[row_indices >= len(band)] - len(band)


def _to_grayscale(image: np.ndarray) -> np.ndarray:
    if image.shape[2] == 1:
        return image
    blue, green, red = (
        image[:, :, channel, None].astype(np.uint16) for channel in range(3)
    )
    weighted_sum = RED_WEIGHT * red + GREEN_WEIGHT * green + BLUE_WEIGHT * blue
    return ((weighted_sum + 128) >> 8).astype(np.uint8)
