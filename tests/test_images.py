"""Tests for image decoding, grayscale conversion and resizing."""

import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_array_equal

from latentframe.frames import create_local_dataframe
from latentframe.operators.images import ImageConversion, ImageSize, convert_images
from latentframe.plans import face_images
from latentframe.plans.face_components import eigenface_analysis
from latentframe.sources import image_formats
from latentframe.sources.image_formats import (
    UnreadableImageError,
    decode_image,
    open_image,
)
from latentframe.sources.images import read_images
from latentframe.streaming.images import stream_image_vectors
from tests import brute_force, odd_tables
from tests.helpers import query_duckdb
from tests.image_files import bmp, png, build_png_from_chunks, random_image

SIDE_LENGTHS = st.integers(1, 9)


@settings(deadline=None, database=None)
@given(
    SIDE_LENGTHS,
    SIDE_LENGTHS,
    st.sampled_from([1, 3, 4]),
    st.lists(st.integers(0, 4), min_size=1, max_size=5),
)
def test_png_round_trip(height, width, n_channels, filters):
    image = random_image(height + width, height, width, n_channels)
    assert_array_equal(decode_image(png(image, filters)), image)


@settings(deadline=None, database=None)
@given(SIDE_LENGTHS, SIDE_LENGTHS, st.booleans())
def test_bmp_round_trip(height, width, top_down):
    image = random_image(height + width, height, width, 3)
    assert_array_equal(decode_image(bmp(image, top_down)), image)


@pytest.mark.parametrize("encode", [png, bmp])
def test_truncated_files_are_unreadable(encode):
    data = encode(random_image(0, 3, 3, 3))
    assert all(decode_image(data[:length]) is None for length in range(len(data)))


def test_png_with_corrupted_byte_is_unreadable():
    data = png(random_image(0, 3, 3, 3))
    # Deliberately corrupt a different byte in each copy.
    corrupted_copies = (
        data[:i] + bytes([data[i] ^ 1]) + data[i + 1 :] for i in range(len(data))
    )
    assert all(decode_image(copy) is None for copy in corrupted_copies)


@pytest.mark.parametrize(
    ("width", "expected"), [(4, [77, 149, 29, 84]), (2, [149, 84]), (3, [77, 29, 84])]
)
def test_grayscale_and_resize_produce_expected_pixels(spark, width, expected):
    pixels = bytes([0, 0, 255, 0, 255, 0, 255, 0, 0, 200, 100, 10])
    images_df = create_local_dataframe(
        spark,
        [(4, 1, 3, pixels)],
        "width int, height int, n_channels int, pixels binary",
    )
    assert convert_images(images_df, ImageSize(width, 1), gray=True).collect() == [
        (width, 1, 1, bytes(expected))
    ]


def test_image_jobs_convert_every_readable_file(spark, odd, tmp_path, reports):
    images = brute_force.load_images(odd)
    decoded = sorted(face_images.decode_face_images(spark, odd).collect())
    assert [row[1:] for row in decoded if not row.readable] == [
        (False, None, None, None, None)
    ] * 6

    expected = {name: [] for name in ("decoded", "gray", "resized", "stored")}
    for path, image in images.items():
        height, width, n_channels = image.shape
        original_gray, resized_gray = (
            brute_force.gray(pixels).astype(np.uint8)
            for pixels in (image, brute_force.resized(image, 100))
        )
        expected["decoded"].append(
            (path, True, width, height, n_channels, image.tobytes())
        )
        expected["gray"].append((path, width, height, original_gray.tobytes()))
        expected["resized"].append(
            (path, width, height, n_channels, brute_force.resized(image, 50).tobytes())
        )
        expected["stored"].append((path, 100, 100, 1, resized_gray.tobytes()))
    assert [row for row in decoded if row.readable] == expected["decoded"]
    assert (
        sorted(face_images.grayscale_images(spark, odd).collect()) == expected["gray"]
    )
    assert (
        sorted(face_images.resize_images(spark, odd).collect()) == expected["resized"]
    )
    for _ in range(2):
        stored_df = face_images.write_gray_image_table(spark, odd, output=str(tmp_path))
        assert sorted(stored_df.collect()) == expected["stored"]
    assert "unreadable files: 6" in reports()


def test_directory_and_table_inputs_decode_identically(spark, medium, tmp_path):
    for row in query_duckdb(medium, "FROM face_files").to_pylist():
        path = tmp_path / row["file_path"].removeprefix("file:/")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(row["file_bytes"] or b"")

    def collect_by_path(df):
        return {
            row.file_path.replace(str(tmp_path), ""): row[2:] for row in df.collect()
        }

    dir_inputs = {"face_files": f"{tmp_path}/data/faces/*"}
    dir_df, table_df = (
        face_images.decode_face_images(spark, inputs) for inputs in (dir_inputs, medium)
    )
    assert collect_by_path(dir_df) == collect_by_path(table_df)
    listing_df = face_images.list_face_files(
        spark, {"face_files": f"{tmp_path}/data/faces/*/*"}
    )
    assert collect_by_path(listing_df) == collect_by_path(
        face_images.list_face_files(spark, medium).fillna(0)
    )


def test_jpeg_files_are_read_from_directory(spark, tmp_path):
    (tmp_path / "flat.png").write_bytes(
        png(np.full((8, 6, 3), [10, 100, 200], np.uint8))
    )
    image_io = spark._jvm.javax.imageio.ImageIO
    java_file = spark._jvm.java.io.File
    image_io.write(
        image_io.read(java_file(f"{tmp_path}/flat.png")),
        "jpg",
        java_file(f"{tmp_path}/a+b c.jpg"),
    )
    (row,) = face_images.decode_face_images(
        spark, {"face_files": f"{tmp_path}/*.jpg"}
    ).collect()
    assert row[:5] == (f"file:{tmp_path}/a+b c.jpg", True, 6, 8, 3)
    assert (
        np.abs(
            np.frombuffer(row.pixels, np.uint8).reshape(-1, 3) - [10, 100, 200]
        ).max()
        <= 2
    )


def make_simple_png(width, height, colour_type, scanlines, *chunks):
    header = struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0)
    compressor = zlib.compressobj(1)
    compressed = b"".join(map(compressor.compress, scanlines)) + compressor.flush()
    return build_png_from_chunks(
        [(b"IHDR", header), *chunks, (b"IDAT", compressed), (b"IEND", b"")]
    )


@pytest.mark.parametrize("band_bytes", [1, 70])
def test_decoded_pixels_are_independent_of_band_height(monkeypatch, band_bytes):
    monkeypatch.setattr(image_formats, "BAND_BYTES", band_bytes)
    image = random_image(1, 23, 7, 3)
    data = png(image, [4, 2, 3, 1, 0, 2, 4])
    assert_array_equal(decode_image(data), image)
    converted = ImageConversion(ImageSize(5, 5), gray=True).apply(open_image(data))
    assert_array_equal(
        converted[:, :, 0], brute_force.gray(brute_force.resized(image, 5))
    )


def test_oversized_png_can_be_downsampled_but_not_fully_decoded():
    side = 16_400
    data = make_simple_png(
        side, side, 0, (b"\0" + bytes([row % 251]) * side for row in range(side))
    )
    downsampled = ImageConversion(ImageSize(50, 50), gray=True).apply(open_image(data))
    assert_array_equal(
        downsampled[:, 7, 0], (2 * np.arange(50) + 1) * side // 100 % 251
    )
    with pytest.raises(UnreadableImageError, match="too_large"):
        ImageConversion().apply(open_image(make_simple_png(10**6, 10**6, 0, [])))


@pytest.fixture
def untidy_tree(spark, tmp_path):
    """Write a directory of valid and invalid image files, some deliberately truncated.

    Return the root directory and a mapping from file URI to (content, expected error
    when read from a directory, expected error when read from a table).
    """
    image = random_image(0, 64, 64, 3)
    root_dir = tmp_path / "tree"
    valid_png = png(image)
    jpeg = spark._jvm.java.io.ByteArrayOutputStream()
    image_io = spark._jvm.javax.imageio.ImageIO
    image_io.write(
        image_io.read(spark._jvm.java.io.ByteArrayInputStream(valid_png)), "jpg", jpeg
    )
    jpeg = bytes(jpeg.toByteArray())
    files = {
        "a/whole [1].jpg": (jpeg, None, "unsupported"),
        "a/half.jpg": (jpeg[: len(jpeg) // 2], "damaged", "damaged"),
        "a/endless.png": (valid_png[:-12], "damaged", "damaged"),
        "a/short.bmp": (bmp(image)[:-1], "damaged", "damaged"),
        "a/palette.png": (
            make_simple_png(1, 1, 3, [b"\0\0"], (b"PLTE", b"abc")),
            None,
            "unsupported",
        ),
        "a/empty.png": (b"", "empty", "empty"),
        "a/notes.png": (b"no picture", "not_an_image", "not_an_image"),
        "a/_x.png": (valid_png, None, None),
        "a/.cut.png": (valid_png[:-1], "damaged", "damaged"),
        "_b/y.bmp": (bmp(image), None, None),
    }
    for name, (data, *_) in files.items():
        (root_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / name).write_bytes(data)
    return root_dir, {
        f"file:{root_dir / name}": file_info for name, file_info in files.items()
    }


@pytest.mark.parametrize("pattern", ["", "/*", "/*/*"])
def test_read_images_returns_one_row_per_file(spark, untidy_tree, pattern):
    root_dir, files = untidy_tree
    images = read_images(spark, {"face_files": f"{root_dir}{pattern}"}).collect()
    assert sorted(
        (row.file_path, row.problem, row.pixels is None) for row in images
    ) == sorted(
        (path, error, error is not None) for path, (_, error, _) in files.items()
    )


def test_file_listing_and_table_input_handle_invalid_files(
    spark, untidy_tree, tmp_path
):
    root_dir, files = untidy_tree
    listing = face_images.list_face_files(
        spark, {"face_files": f"{root_dir}/*/*"}
    ).collect()
    assert {row.file_path: row.n_bytes for row in listing} == {
        path: len(data) for path, (data, *_) in files.items()
    }
    table_path = tmp_path / "files.parquet"
    odd_tables.write_parquet_file(
        table_path, "face_files", [(path, data) for path, (data, *_) in files.items()]
    )
    decoded_df = read_images(spark, {"face_files": table_path}).select(
        "file_path", "problem"
    )
    assert dict(decoded_df.collect()) == {
        path: error for path, (*_, error) in files.items()
    }


def test_stream_ingests_each_file_exactly_once(spark, untidy_tree, tmp_path):
    root_dir, files = untidy_tree
    for _ in range(2):
        vectors_df = stream_image_vectors(
            spark, {"face_files": root_dir}, output=f"{tmp_path}/out"
        )
    unreadable = spark.read.parquet(f"{tmp_path}/out/unreadable.parquet").collect()
    actual = [(row.file_path, None) for row in vectors_df.collect()] + [
        row[:2] for row in unreadable
    ]
    assert sorted(actual) == sorted(
        (path, error) for path, (_, error, _) in files.items()
    )


def test_all_unreadable_files_are_reported_and_stored(spark, tmp_path, reports):
    files = [(f"file:/{i}.png", b"no picture") for i in range(150)]
    odd_tables.write_parquet_file(tmp_path / "face_files.parquet", "face_files", files)
    eigenface_analysis(
        spark, str(tmp_path), output=f"{tmp_path}/out", size=ImageSize(4, 4)
    )
    assert sum(line.startswith("unreadable: ") for line in reports()) == 150
    assert spark.read.parquet(f"{tmp_path}/out/unreadable.parquet").count() == 150
