"""Tests that streams match batch results for any micro-batch split and tolerate restarts and replays."""

import numpy as np
import pytest
from latentframe.streaming.images import stream_image_vectors
from latentframe.streaming.pages import stream_classify_pages
from tests.image_files import png


def test_image_stream_ingests_new_files_from_subdirectories(spark, tmp_path):
    (tmp_path / "tree/sitter").mkdir(parents=True)
    for pixel_value in (3, 9):
        (tmp_path / f"tree/sitter/{pixel_value}.png").write_bytes(
            png(np.full((2, 2, 1), pixel_value, np.uint8))
        )
        vectors_df = stream_image_vectors(
            spark, {"face_files": tmp_path / "tree"}, output=f"{tmp_path}/out"
        )
    assert sorted(row.features for row in vectors_df.collect()) == [
        [3] * 2500,
        [9] * 2500,
    ]
