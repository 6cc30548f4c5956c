"""Tests for k-means and the user and movie segmentation jobs."""

import numpy as np
import pytest

from latentframe.frames import create_local_dataframe
from latentframe.operators.als import AlsConfig
from latentframe.operators.centres import nearest_centre

SMALL_ALS = AlsConfig(rank=4, iterations=2)


def make_points_df(spark, points):
    return create_local_dataframe(spark, zip(points), "features array<double>")


def test_nearest_centre_is_exact_far_from_the_origin():
    centres = 1e9 + np.array([[0.0], [2.0], [2.0]])
    assert nearest_centre(1e9 + np.array([[0.9], [1.0], [1.1]]), centres).tolist() == [
        0,
        0,
        1,
    ]
