"""Tests that search tasks use little memory beyond their candidates. Vectors are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from latentframe.operators.factors import recommend
from latentframe.sources.vectors import read_factors


def random_vectors(n_vectors, n_dims=50):
    return np.random.default_rng(n_vectors).standard_normal((n_vectors, n_dims))


def test_index_is_not_serialized_in_task_closure(spark, small, medium, task_functions):
    def measure_closure_size(data_dir):
        recommend(read_factors(spark, data_dir, 50), k=10)
        return len(cloudpickle.dumps(task_functions[-1]))

    assert measure_closure_size(medium) < measure_closure_size(small) + 1000
