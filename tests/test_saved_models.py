"""Tests for saving models, reloading them and running inference."""

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from latentframe.plans import page_features, page_models
from latentframe.plans.face_recognition import name_faces, recognise_faces
from tests import brute_force, odd_tables
from tests.helpers import assert_same_rows, to_column_arrays


def write_pages(data_dir, lines):
    odd_tables.write_parquet_file(
        data_dir / "page_lines.parquet", "page_lines", list(enumerate(lines))
    )
    return str(data_dir)


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_saved_classifiers_label_pages(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    model_dir = str(tmp_path)
    _, _, labels, features = brute_force.examples(data_dir)
    result_df = page_models.label_pages_from_saved_models(
        spark, data_dir, output=model_dir
    )
    _, _, bayes_predictions, leaf_ids, tree_predictions = to_column_arrays(
        result_df, *result_df.columns
    )

    smoothed_counts = np.array(
        [features[labels == label].clip(0).sum(0) + 1 for label in (0, 1)]
    )
    scores = np.log(np.bincount(labels) + 1) + features.clip(0) @ np.log(
        smoothed_counts.T / smoothed_counts.sum(1)
    )
    assert_array_equal(bayes_predictions, scores.argmax(1))

    tree_df = spark.read.parquet(f"{model_dir}/tree_model.parquet")
    nodes = {row.node_id: row for row in tree_df.collect()}
    for row, leaf_id, prediction in zip(features, leaf_ids, tree_predictions):
        node = nodes[1]
        while node.feature_idx is not None:
            node = nodes[2 * node.node_id + (row[node.feature_idx] > node.threshold)]
        assert (leaf_id, prediction) == (
            node.node_id,
            labels[leaf_ids == leaf_id].mean() > 0.5,
        )
    assert np.mean(tree_predictions == labels) > 0.64

    for model_type in ("bayes", "tree"):
        single_model_df = page_models.label_pages(
            spark, data_dir, model=model_dir, kinds=[model_type]
        )
        assert_same_rows(
            single_model_df.toArrow(),
            result_df.select(single_model_df.columns).toArrow(),
        )


def test_label_absent_from_training_is_never_predicted(spark, tmp_path):
    lines = [
        odd_tables.make_page_line(features, 1)
        for features in ([900, 0], [900, 0], [0, 20])
    ]
    predictions_df = page_models.label_pages_from_saved_models(
        spark, write_pages(tmp_path, lines), n_features=2
    )
    assert [row[1:] for row in predictions_df.collect()] == [(1, 1, 1, 1)] * 3


def test_classifiers_train_with_inferred_feature_count(spark, tmp_path):
    examples = [
        ([1, "?"], 0),
        ([3, 4], 1),
        ([1, 2, 3], 1),
        ([3, 2, 1], 1),
        ([9], 0),
        ([], 1),
    ]
    data_dir = write_pages(
        tmp_path, [odd_tables.make_page_line(*example) for example in examples]
    )
    widths_df = page_features.infer_page_width(
        spark, data_dir, output=f"{data_dir}/out"
    )
    assert sorted(widths_df.collect()) == [
        (1, 1, 0, [9.0], False),
        (2, 2, 1, [2.0, 2.0], False),
        (3, 2, 2, [2.0, 2.0, 2.0], True),
    ]
    table_paths = (
        f"{data_dir}/out/{name}.parquet" for name in ("examples", "quarantine")
    )
    assert [spark.read.parquet(path).count() for path in table_paths] == [2, 4]
    assert page_models.logistic_weights(spark, data_dir, n_features=3).count() == 3


def sitter(path):
    return path.split("/")[3] if path.startswith("file:/data/faces/") else None


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_unseen_faces_match_nearest_training_image(
    spark, request, tables, tmp_path, reports
):
    data_dir = request.getfixturevalue(tables)
    paths = np.array(list(brute_force.load_images(data_dir)))
    pixels = brute_force.pixel_matrix(data_dir)
    is_train = brute_force.is_train(paths)
    components = brute_force.principal_components(pixels[is_train], 10)[2]
    projections = (pixels - pixels[is_train].mean(0)) @ components.T
    distances = np.sqrt(
        brute_force.squared_distances(projections, projections[is_train])
    )

    predictions = sorted(
        recognise_faces(spark, data_dir, output=str(tmp_path)).collect()
    )
    assert [row.file_path for row in predictions] == list(paths[~is_train])
    for row, row_distances in zip(predictions, distances[~is_train]):
        match_distance = row_distances[paths[is_train] == row.match_path].item()
        assert (row.distance, match_distance) == pytest.approx(
            (row_distances.min(),) * 2, abs=0.01
        )
        assert [row.sitter, row.predicted_sitter] == [
            sitter(row.file_path),
            sitter(row.match_path),
        ]
    accuracy = np.mean(
        [row.sitter == row.predicted_sitter is not None for row in predictions]
    )
    assert f"share named correctly: {accuracy}" in reports()

    inference_df = name_faces(spark, data_dir, model=str(tmp_path))
    assert_allclose(
        to_column_arrays(inference_df, "file_path", "distance")[1],
        distances.min(1),
        atol=0.01,
    )
