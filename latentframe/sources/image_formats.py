"""Decoders for lossless images stored as bytes in a table column.

Spark's image source only decodes files on a file system. This module supports the formats found
in such tables: non-interlaced 8-bit grayscale, RGB and RGBA PNG, and uncompressed 24-bit BMP.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
BMP_SIGNATURE = b"BM"
JPEG_SIGNATURE = b"\xff\xd8\xff"
PNG_END = b"IEND\xaeB`\x82"
JPEG_SCAN = b"\xff\xda"
JPEG_END = b"\xff\xd9"
# For each PNG colour type, the sample indices that put a pixel in grayscale, BGR or BGRA order.
PNG_CHANNELS = {0: [0], 2: [2, 1, 0], 6: [2, 1, 0, 3]}
NONE, SUB, UP, AVERAGE, PAETH = range(5)
BAND_BYTES = 16 * 1024 * 1024

# Decode failure reasons. An unsupported file may be a valid image in a format not handled here.
EMPTY = "empty"
NOT_AN_IMAGE = "not_an_image"
DAMAGED = "damaged"
UNSUPPORTED = "unsupported"


class UnreadableImageError(Exception):
    """Raised when a file cannot be decoded. The message is the failure reason."""


class Raster(NamedTuple):
    """An image as top-down `bands` of rows, each shaped (row, column, channel) in BGR(A) order."""

    height: int
    width: int
    n_channels: int
    bands: Iterable[np.ndarray]


def open_image(data: bytes | None) -> Raster:
    """Open an image from bytes. Opening it or reading its bands may raise `UnreadableImageError`."""
    if not data:
        raise UnreadableImageError(EMPTY)
    if data.startswith(JPEG_SIGNATURE):
        raise UnreadableImageError(
            UNSUPPORTED if JPEG_END in data.rpartition(JPEG_SCAN)[2] else DAMAGED
        )
    try:
        if data.startswith(PNG_SIGNATURE):
            return _decode_png(data)
        if data.startswith(BMP_SIGNATURE):
            return _decode_bmp(data)
    except struct.error as error:
        raise UnreadableImageError(DAMAGED) from error
    raise UnreadableImageError(NOT_AN_IMAGE)


def decode_image(data: bytes | None) -> np.ndarray | None:
    """Decode an entire image into one array, or return None if it is unreadable."""
    try:
        return np.concatenate(list(open_image(data).bands))
    except UnreadableImageError:
        return None


def _decode_bmp(data: bytes) -> Raster:
    header = struct.unpack_from("<I4xIIiiHHI", data, offset=2)
    file_size, pixel_offset, header_size, width, height, _, bit_depth, compression = (
        header
    )
    stride = (3 * width + 3) // 4 * 4
    if header_size < 40 or bit_depth != 24 or compression:
        raise UnreadableImageError(UNSUPPORTED if len(data) >= file_size else DAMAGED)
    if width <= 0 or height == 0 or len(data) < pixel_offset + stride * abs(height):
        raise UnreadableImageError(DAMAGED)
    rows = np.frombuffer(data, np.uint8, stride * abs(height), pixel_offset).reshape(
        -1, stride
    )
    image = rows[:, : 3 * width].reshape(-1, width, 3)
    return Raster(*image.shape, [image[::-1] if height > 0 else image])


def _decode_png(data: bytes) -> Raster:
    chunks = _parse_png_chunks(data)
    width, height, bit_depth, colour_type, *methods = struct.unpack(
        ">IIBBBBB", b"".join(chunks[b"IHDR"])
    )
    if not width or not height:
        raise UnreadableImageError(DAMAGED)
    if bit_depth != 8 or colour_type not in PNG_CHANNELS or any(methods):
        raise UnreadableImageError(UNSUPPORTED)
    bands = _iter_png_bands(
        b"".join(chunks[b"IDAT"]), height, width, PNG_CHANNELS[colour_type]
    )
    return Raster(height, width, len(PNG_CHANNELS[colour_type]), bands)


def _parse_png_chunks(data: bytes) -> dict[bytes, list[bytes]]:
    chunks = {b"IHDR": [], b"IDAT": []}
    offset = len(PNG_SIGNATURE)
    while b"IEND" not in chunks:
        size, chunk_type = struct.unpack_from(">I4s", data, offset)
        (checksum,) = struct.unpack_from(">I", data, offset + 8 + size)
        body = data[offset + 8 : offset + 8 + size]
        if zlib.crc32(body, zlib.crc32(chunk_type)) != checksum:
            raise UnreadableImageError(DAMAGED)
        chunks.setdefault(chunk_type, []).append(body)
        offset += size + 12
    return chunks


def _iter_png_bands(
    compressed: bytes, height: int, width: int, channels: list[int]
) -> Iterator[np.ndarray]:
    """Decompress one band of rows at a time, unfiltering it using the previous band's last row."""
    decompressor = zlib.decompressobj()
    stride = 1 + width * len(channels)
    previous_row = b""
    rows_per_band = max(BAND_BYTES // stride, 1)
    for start_row in range(0, height, rows_per_band):
        n_rows = min(rows_per_band, height - start_row)
        try:
            raw = decompressor.decompress(
                decompressor.unconsumed_tail if start_row else compressed,
                n_rows * stride,
            )
        except zlib.error as error:
            raise UnreadableImageError(DAMAGED) from error
        if len(raw) < n_rows * stride or max(raw[::stride]) > PAETH:
            raise UnreadableImageError(DAMAGED)
        rows = np.frombuffer(previous_row + raw, np.uint8).reshape(-1, stride)
        filters = rows[:, 0]
        deltas = rows[:, 1:].reshape(len(rows), width, -1)
        unfilter = _unfilter_by_sums if filters.max() <= UP else _unfilter_by_diagonals
        band = unfilter(filters, deltas)
        previous_row = bytes([NONE]) + band[-1].tobytes()
        yield band[-n_rows:].take(channels, axis=2)


def _unfilter_by_sums(filters: np.ndarray, deltas: np.ndarray) -> np.ndarray:
    """Reverse the Sub and Up filters with cumulative sums along rows, then down runs of Up rows."""
    image = deltas.copy()
    image[filters == SUB] = deltas[filters == SUB].cumsum(1, dtype=np.uint8)
    if not (filters == UP).any():
        return image
    run_start = np.maximum.accumulate(np.arange(len(filters)) * (filters != UP))
    cumulative_sums = image.cumsum(0, dtype=np.uint8)
    return cumulative_sums - (cumulative_sums - image)[run_start]


def _unfilter_by_diagonals(filters: np.ndarray, deltas: np.ndarray) -> np.ndarray:
    """Reverse any PNG filters, vectorized per anti-diagonal as each depends only on earlier ones."""
    height, width, n_channels = deltas.shape
    padded = np.zeros((height + 1, width + 1, n_channels), np.int16)
    padded[1:, 1:] = deltas
    flat = padded.reshape(-1, n_channels)
    row_masks = {
        int(filter_type): (filters == filter_type)[:, None]
        for filter_type in np.unique(filters[filters != NONE])
    }
    for diagonal in range(height + width - 1):
        first_row = max(diagonal - width + 1, 0)
        last_row = min(diagonal, height - 1)
        start, stop = diagonal + first_row * width, diagonal + last_row * width + 1
        upper_left, up, left, current = (
            flat[start + offset : stop + offset : width]
            for offset in (0, 1, width + 1, width + 2)
        )
        for filter_type, mask in row_masks.items():
            np.add(
                current,
                _png_filter_predictor(filter_type, left, up, upper_left),
                out=current,
                where=mask[first_row : last_row + 1],
            )
        current &= 255
    return padded[1:, 1:].astype(np.uint8)


def _png_filter_predictor(
    kind: int, left: np.ndarray, up: np.ndarray, upper_left: np.ndarray
) -> np.ndarray:
    if kind in (SUB, UP):
        return left if kind == SUB else up
    if kind == AVERAGE:
        return (left + up) >> 1
    up_diff = up - upper_left
    left_diff = left - upper_left
    dist_left = np.abs(up_diff)
    dist_up = np.abs(left_diff)
    dist_upper_left = np.abs(up_diff + left_diff)
    fallback = np.where(dist_up <= dist_upper_left, up, upper_left)
    return np.where(dist_left <= np.minimum(dist_up, dist_upper_left), left, fallback)
