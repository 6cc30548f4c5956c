"""Minimal PNG and BMP encoders for building test files from known pixel values."""

import struct
import zlib
from collections.abc import Sequence

import numpy as np

COLOUR_TYPES = {1: 0, 3: 2, 4: 6}


def random_image(seed: int, height: int, width: int, n_channels: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.integers(256, size=(height, width, n_channels), dtype=np.uint8)


def png(image: np.ndarray, filters: Sequence[int] = (0,)) -> bytes:
    """Encode a grayscale, BGR or BGRA image as PNG, cycling through `filters` by scanline."""
    height, width, n_channels = image.shape
    pixels = image if n_channels == 1 else image[:, :, [2, 1, 0, 3][:n_channels]]
    padded = np.pad(pixels.astype(int), ((1, 0), (1, 0), (0, 0)))
    scanlines = bytearray()
    for y in range(height):
        filter_type = filters[y % len(filters)]
        scanlines.append(filter_type)
        for x, channel in np.ndindex(width, n_channels):
            (up_left, up), (left, current) = padded[
                y : y + 2, x : x + 2, channel
            ].tolist()
            paeth = min(
                (left, up, up_left), key=lambda value: abs(left + up - up_left - value)
            )
            scanlines.append(
                (current - (0, left, up, (left + up) // 2, paeth)[filter_type]) % 256
            )
    header = struct.pack(
        ">IIBBBBB", width, height, 8, COLOUR_TYPES[n_channels], 0, 0, 0
    )
    compressed = zlib.compress(scanlines)
    chunks = [
        (b"IHDR", header),
        (b"IDAT", compressed[:5]),
        (b"IDAT", compressed[5:]),
        (b"IEND", b""),
    ]
    return build_png_from_chunks(chunks)


def build_png_from_chunks(chunks: Sequence[tuple[bytes, bytes]]) -> bytes:
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
        for chunk_type, data in chunks
    )


def bmp(image: np.ndarray, top_down: bool = False) -> bytes:
    """Encode a BGR image as a 24-bit BMP."""
    height, width, _ = image.shape
    rows = image if top_down else image[::-1]
    pixel_data = b"".join(row.tobytes() + bytes(-3 * width % 4) for row in rows)
    signed_height = -height if top_down else height
    info_header = struct.pack(
        "<IiiHHIIiiII", 40, width, signed_height, 1, 24, 0, len(pixel_data), 0, 0, 0, 0
    )
    return (
        b"BM"
        + struct.pack("<IHHI", 54 + len(pixel_data), 0, 0, 54)
        + info_header
        + pixel_data
    )
