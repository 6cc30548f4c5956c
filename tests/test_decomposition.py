"""Test principal components, projections and spectra against a dense SVD reference."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from latentframe.frames import create_local_dataframe
from latentframe.operators.blocks import Blocks
from latentframe.operators.decomposition import ScatterMatrix, normalize_signs
from latentframe.operators.images import ImageSize
from latentframe.plans import face_components, matrices, page_features
from tests import brute_force, odd_tables
from tests.helpers import to_column_arrays, query_duckdb, read_output_lines
from tests.image_files import png, random_image


@pytest.fixture(params=["medium", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def dense(folder):
    return brute_force.principal_components(brute_force.pixel_matrix(folder), 10)


def test_analysis_returns_and_writes_components_and_spectrum(
    spark, folder, tmp_path, reports
):
    centred, spectrum, components = brute_force.principal_components(
        brute_force.pixel_matrix(folder), 300
    )
    result_df = face_components.eigenface_analysis(spark, folder, output=str(tmp_path))
    _, singular_values, loadings, n_images = to_column_arrays(
        result_df, *result_df.columns
    )
    assert_allclose(singular_values, spectrum[:10])
    assert_allclose(loadings, components[:10], atol=1e-9)
    assert set(n_images) == {len(centred)}
    assert_allclose(
        np.loadtxt(read_output_lines(tmp_path / "components.csv"), delimiter=","),
        loadings.T,
    )
    assert_allclose(
        np.loadtxt(
            read_output_lines(tmp_path / "spectrum.csv"), delimiter=",", ndmin=2
        ),
        [spectrum],
    )
    assert reports()[-4:] == [
        f"shape of U: {len(centred)} x 10",
        "shape of s: 10",
        "shape of V: 2500 x 10",
        "V equals the components up to sign: True",
    ]


def test_centred_vectors_match_dense_reference(spark, folder, dense):
    _, features = to_column_arrays(
        face_components.centred_pixel_vectors(spark, folder), "file_path", "features"
    )
    assert_allclose(features, dense[0], atol=1e-10)


def test_eigenface_grids_use_row_major_order(spark, folder, dense):
    grids = np.zeros((10, 50, 50))
    for *index, value in face_components.eigenface_grids(spark, folder).collect():
        grids[*index] = value
    assert_allclose(grids.reshape(10, -1), dense[2], atol=1e-9)


def test_projections_and_reconstruction_errors_match_dense_reference(
    spark, folder, dense
):
    centred, _, components = dense
    result_df = face_components.face_projections(spark, folder)
    _, coordinates, residuals = to_column_arrays(result_df, *result_df.columns)
    assert_allclose(coordinates, centred @ components.T, atol=1e-5)
    assert_allclose(
        residuals, np.square(centred - coordinates @ components).sum(1), atol=1e-2
    )


def test_truncated_svd(spark, folder, dense):
    centred, singular_values, components = dense
    svd_rows = {
        row[:2]: row.cells
        for row in face_components.face_truncated_svd(spark, folder).collect()
    }
    assert len(svd_rows) == len(centred) + 1 + 2500
    assert_allclose(svd_rows["s", "0"], singular_values)
    assert_allclose(
        [svd_rows["V", str(pixel)] for pixel in range(2500)], components.T, atol=1e-9
    )
    u_matrix = [svd_rows["U", path] for path in brute_force.load_images(folder)]
    assert_allclose(u_matrix, centred @ components.T / singular_values, atol=1e-9)


def test_spectrum_omits_numerically_zero_singular_values(spark, folder):
    _, expected, _ = brute_force.principal_components(
        brute_force.pixel_matrix(folder), 300
    )
    result_df = face_components.face_singular_spectrum(spark, folder)
    assert_allclose(
        to_column_arrays(result_df, *result_df.columns),
        [range(len(expected)), expected, expected.cumsum()],
    )


def test_approximate_spectrum_is_within_one_percent(spark, folder):
    _, expected, _ = brute_force.principal_components(
        brute_force.pixel_matrix(folder, 100), 10
    )
    _, singular_values = to_column_arrays(
        face_components.approx_face_spectrum(spark, folder),
        "component",
        "singular_value",
    )
    assert_allclose(singular_values, expected, rtol=0.01)


def test_stored_basis_maps_one_line_to_each_pixel(spark, medium):
    _, lines = to_column_arrays(
        query_duckdb(medium, "FROM basis_lines"), "line_no", "line"
    )
    assert_projection_matches(spark, medium, np.loadtxt(lines, delimiter=","))


def test_stored_basis_treats_missing_values_and_empty_lines_as_zero(spark, odd):
    basis = np.zeros((2500, 10))
    basis[[0, 4], :3], basis[3, 5], basis[5] = [1, 0.2, -3], 7, 4
    assert_projection_matches(spark, odd, basis)


def assert_projection_matches(spark, folder, basis):
    pixels = brute_force.pixel_matrix(folder)
    result_df = face_components.project_on_stored_basis(spark, folder)
    _, coordinates = to_column_arrays(result_df, "file_path", "coordinates")
    assert_allclose(coordinates, (pixels - pixels.mean(0)) @ basis, atol=1e-8)


def test_similar_faces_are_ranked_by_cosine_similarity(spark, folder, dense):
    points = dense[0] @ dense[2].T
    paths = list(brute_force.load_images(folder))
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    rows = sorted(face_components.similar_faces(spark, folder).collect())
    actual = [row.similarity for row in rows]
    assert_allclose(actual, -np.sort(-similarities)[:, :10].ravel(), atol=1e-7)
    assert_allclose(
        actual,
        [similarities[paths.index(row[0]), paths.index(row[2])] for row in rows],
        atol=1e-7,
    )


def test_face_centroids_converge_to_cluster_means(spark, folder, dense):
    points = dense[0] @ dense[2].T
    _, clusters, distances = to_column_arrays(
        face_components.cluster_faces(spark, folder), "file_path", "cluster", "distance"
    )
    centroids = np.array([points[clusters == cluster].mean(0) for cluster in range(5)])
    assert_allclose(
        distances, brute_force.squared_distances(points, centroids).min(1), atol=1e-2
    )
    assert distances.sum() < 0.7 * np.square(points).sum()


def test_identical_images_have_no_components(spark, tmp_path):
    duplicates = [
        (f"file:/{name}.png", png(random_image(0, 4, 4, 3))) for name in "abc"
    ]
    data_dir = odd_tables.write(tmp_path, {"face_files": duplicates})
    size = ImageSize(4, 4)
    assert face_components.eigenface_analysis(spark, data_dir, size=size).isEmpty()
    assert [
        row[1:]
        for row in face_components.face_projections(
            spark, data_dir, size=size
        ).collect()
    ] == [([], 0)] * 3
    assert [
        row.similarity
        for row in face_components.similar_faces(spark, data_dir, size=size).collect()
    ] == [None] * 9
    assert [
        row[1:]
        for row in face_components.cluster_faces(spark, data_dir, size=size).collect()
    ] == [(0, 0)] * 3
    assert face_components.approx_face_spectrum(spark, data_dir).collect() == [
        (0, 0, 3),
        (1, 0, 3),
    ]


def test_user_vectors_are_projected_onto_principal_components(
    spark, folder, any_limits
):
    centred, _, components = brute_force.principal_components(
        brute_force.load_valid_vectors(folder, "user")[1], 10
    )
    _, coordinates = to_column_arrays(
        matrices.reduce_user_vectors(spark, folder), "user_id", "coordinates"
    )
    assert_allclose(coordinates, centred @ components.T, atol=1e-9)


def test_pca_and_svd_agree_on_page_features(spark, folder):
    features = brute_force.examples(folder)[3]
    _, spectrum, components = brute_force.principal_components(
        brute_force.standardize(features, features), 10
    )
    result_df = page_features.pca_svd_agreement(spark, folder)
    _, variances, singular_values, pca_vectors, svd_vectors, agrees = to_column_arrays(
        result_df, *result_df.columns
    )
    assert_allclose(
        [variances * (len(features) - 1), singular_values**2], [spectrum**2] * 2
    )
    assert_allclose(
        [pca_vectors, normalize_signs(svd_vectors)], [components] * 2, atol=1e-9
    )
    assert agrees.all()


def test_krylov_solver_converges_on_a_flat_spectrum(spark, any_limits):
    noise = np.random.default_rng(0).normal(size=(2000, 900))
    df = create_local_dataframe(spark, zip(noise), "features array<double>")
    basis = ScatterMatrix(Blocks(df, 900)).components(3)
    _, singular_values, components = brute_force.principal_components(noise, 3)
    assert_allclose(basis.singular_values, singular_values)
    assert_allclose(basis.components, components, atol=1e-8)
