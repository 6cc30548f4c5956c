"""Tests for demand regression on rental logs."""

from datetime import date

import numpy as np
import pytest
from numpy.testing import assert_allclose

from latentframe.plans.rentals import (
    rental_demand_regression,
    rental_season_index,
    rental_unusual_days,
)
from tests import brute_force, odd_tables
from tests.helpers import SQL_STATEMENTS, to_column_arrays, query_duckdb


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_predictions_match_dense_ridge_regression(spark, request, tables, reports):
    data_dir = request.getfixturevalue(tables)
    examples = query_duckdb(data_dir, SQL_STATEMENTS["rental_feature_vectors"])
    line_numbers, labels, features = to_column_arrays(
        examples, "line_no", "label", "features"
    )
    is_train = brute_force.is_train(line_numbers)
    n_features = features.shape[1]
    augmented = np.vstack(
        [features[is_train], np.sqrt(0.001 * is_train.sum()) * np.eye(n_features)]
    )
    weights = np.linalg.lstsq(
        augmented, np.append(labels[is_train], np.zeros(n_features))
    )[0]

    result_df = rental_demand_regression(spark, data_dir)
    expected = [
        line_numbers[~is_train],
        labels[~is_train],
        features[~is_train] @ weights,
    ]
    assert_allclose(
        to_column_arrays(result_df, "line_no", "cnt", "prediction"), expected, atol=1e-6
    )
    assert f"rmse={brute_force.rmse(expected[2] - expected[1])}"[:10] in reports()[-1]


def test_any_field_can_be_indexed(spark, odd, reports):
    assert rental_season_index(spark, odd, field=6).collect() == [("0", 0, 165)]
    assert reports() == ["skipped lines: 5"]


def write_rentals(data_dir, records):
    """Write (date, hour, weather, rental count) records as rental lines and return the directory."""
    lines = [
        ("area", f"1,{day},1,0,1,{hour},0,5,1,{weather},0,0,0,0,0,{count},{count}")
        for day, hour, weather, count in records
    ]
    rows = [(line_no, *line) for line_no, line in enumerate(lines)]
    odd_tables.write_parquet_file(
        data_dir / "rental_lines.parquet", "rental_lines", rows
    )
    return str(data_dir)


def test_regression_fits_high_cardinality_feature(spark, tmp_path):
    categories = np.arange(60_000) % 10_000
    counts = categories % 97 + np.arange(60_000) % 7
    data_dir = write_rentals(
        tmp_path, [("2021-01-01", 0, *pair) for pair in zip(categories, counts)]
    )

    # Seven indicators are always 1 and act as one intercept, so the solution has a closed form.
    is_train = brute_force.is_train(np.arange(60_000))
    n_samples, label_sums = (
        np.bincount(categories[is_train], weights, 10_000)
        for weights in (None, counts[is_train])
    )
    regularized_n = n_samples + 0.001 * is_train.sum()
    intercept = (label_sums / regularized_n).sum() / (
        1 / 7 + (n_samples / regularized_n).sum()
    )
    expected = (
        intercept
        + ((label_sums - n_samples * intercept) / regularized_n)[categories[~is_train]]
    )
    actual = to_column_arrays(
        rental_demand_regression(spark, data_dir), "line_no", "prediction"
    )[1]
    assert_allclose(actual, expected, atol=1e-6)


def test_demand_spike_is_flagged_as_outlier_among_similar_days(spark, tmp_path):
    baseline = [
        (f"2021-01-{day:02}", hour, 1, 10) for day in range(1, 17) for hour in (8, 9)
    ]
    data_dir = write_rentals(tmp_path, [*baseline, ("2021-01-05", 9, 1, 170)])
    (outlier,) = rental_unusual_days(spark, data_dir).filter("is_unusual").collect()
    assert outlier[:4] == ("area", date(2021, 1, 5), 2, 180)
    assert outlier[4:6] == pytest.approx((30.0, 3.75))
