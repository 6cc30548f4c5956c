"""Jobs for principal component analysis of face images ("eigenfaces").

Each readable image is flattened to a row-major grayscale vector and mean-centred. Components
have unit length and a positive largest entry. Those that are only numerical noise are dropped.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, posexplode

from latentframe import report
from latentframe.frames import create_local_dataframe, union_with_label
from latentframe.functions.vectors import equal_up_to_sign
from latentframe.operators.blocks import Blocks
from latentframe.operators.decomposition import (
    Basis,
    ScatterMatrix,
    fit_pca,
    project,
    compute_right_singular_vectors,
)
from latentframe.operators.images import ImageConversion, ImageSize
from latentframe.operators.kmeans import KMeans, assign_clusters, fit_centres
from latentframe.operators.neighbours import most_similar
from latentframe.operators.scaling import Scaler, column_mean
from latentframe.sources.images import pixel_vectors, read_images, unreadable_files
from latentframe.sources.inputs import Inputs
from latentframe.sources.lines import read_lines
from latentframe.sources.matrices import (
    parse_matrix_lines,
    to_local_matrix,
    write_local_matrix,
)
from latentframe.sources.sinks import write_table
from latentframe.storage import materialize, materialize_step, output_folder

FACE_SIZE = ImageSize(50, 50)


def eigenface_analysis(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output: str | None = None,
    k: int = 10,
    n_values: int = 300,
    size: ImageSize = FACE_SIZE,
) -> DataFrame:
    """Compute the top `k` principal components, image projections and singular value spectrum.

    Writes `components.csv` (one line per pixel), `spectrum.csv` (one line) and the tables
    `projections` and `unreadable`. Logs the shapes of the SVD factors and whether V matches the
    components up to sign.
    """
    folder = output_folder(spark, output)
    faces, blocks = load_faces(spark, inputs, size, folder)
    scatter = ScatterMatrix(blocks)
    basis = scatter.components(k).significant()
    n_components = len(basis.components)
    write_local_matrix(spark, basis.components.T, folder, "components")
    write_local_matrix(spark, scatter.spectrum(n_values)[None], folder, "spectrum")
    projections = write_table(basis.project(faces), folder, "projections")

    v = compute_right_singular_vectors(blocks, basis)
    report.shape("the projections", projections.count(), n_components)
    report.shape("U", basis.n_rows, n_components)
    report.shape("s", n_components)
    report.shape("V", *v.T.shape)
    pairs = create_local_dataframe(
        spark, zip(basis.components, v), "component array<double>, v array<double>"
    )
    mismatches = pairs.filter(~equal_up_to_sign(col("component"), col("v")))
    report.log_value("V equals the components up to sign", mismatches.isEmpty())
    return _components_to_df(spark, basis)


def centred_pixel_vectors(
    spark: SparkSession, inputs: Inputs, *, size: ImageSize = FACE_SIZE
) -> DataFrame:
    """Convert each readable image to a grayscale pixel vector and subtract the mean image."""
    faces, blocks = load_faces(spark, inputs, size)
    return _fit_centring_scaler(blocks).transform(faces)


def project_on_stored_basis(
    spark: SparkSession, inputs: Inputs, *, k: int = 10, size: ImageSize = FACE_SIZE
) -> DataFrame:
    """Project each centred image onto `k` basis vectors read from a CSV with one line per pixel.

    Missing lines, missing fields and non-numeric fields are treated as 0.
    """
    faces, blocks = load_faces(spark, inputs, size)
    cells = parse_matrix_lines(read_lines(spark, inputs, "basis_lines"))
    matrix = to_local_matrix(cells, size.n_pixels, k)
    return materialize_step(project(faces, _fit_centring_scaler(blocks), matrix.T))


def eigenface_grids(
    spark: SparkSession, inputs: Inputs, *, k: int = 10, size: ImageSize = FACE_SIZE
) -> DataFrame:
    """Reshape each of the top `k` components into a pixel grid for display."""
    basis = fit_pca(load_faces(spark, inputs, size)[1], k)
    components = _components_to_df(spark, basis)
    cells = components.select(
        "component", posexplode("loadings").alias("pixel", "value")
    )
    return cells.select(
        "component",
        floor(col("pixel") / size.width).cast("int").alias("grid_row"),
        (col("pixel") % size.width).alias("grid_col"),
        "value",
    )


def face_projections(
    spark: SparkSession, inputs: Inputs, *, k: int = 10, size: ImageSize = FACE_SIZE
) -> DataFrame:
    """Project each image onto `k` components and compute its squared reconstruction error."""
    faces, blocks = load_faces(spark, inputs, size)
    return fit_pca(blocks, k).project(faces)


def face_truncated_svd(
    spark: SparkSession, inputs: Inputs, *, k: int = 10, size: ImageSize = FACE_SIZE
) -> DataFrame:
    """Compute the rank-`k` SVD of the centred images: U by file, V by pixel and one row of s."""
    faces, blocks = load_faces(spark, inputs, size)
    basis = fit_pca(blocks, k)

    def to_indexed_df(matrix: np.ndarray) -> DataFrame:
        rows = ((str(row_idx), cells) for row_idx, cells in enumerate(matrix))
        return create_local_dataframe(
            spark, rows, "row_key string, cells array<double>"
        )

    matrices = {
        "U": basis.left_vectors(faces).toDF("row_key", "cells"),
        "s": to_indexed_df(basis.singular_values[None]),
        "V": to_indexed_df(basis.components.T),
    }
    return union_with_label("matrix", matrices)


def face_singular_spectrum(
    spark: SparkSession,
    inputs: Inputs,
    *,
    n_values: int = 300,
    size: ImageSize = FACE_SIZE,
) -> DataFrame:
    """Return the largest singular values and their cumulative sum, for rank selection."""
    values = ScatterMatrix(load_faces(spark, inputs, size)[1]).spectrum(n_values)
    rows = zip(range(n_values), values, values.cumsum())
    return create_local_dataframe(
        spark, rows, "component int, singular_value double, running_sum double"
    )


def approx_face_spectrum(
    spark: SparkSession,
    inputs: Inputs,
    *,
    k: int = 10,
    error: float = 0.01,
    size: ImageSize = ImageSize(100, 100),
) -> DataFrame:
    """Estimate the top `k` singular values of large images, each to relative tolerance `error`."""
    with load_faces(spark, inputs, size)[1].cached() as blocks:
        # Tighten the tolerance to avoid premature convergence where the spectrum is nearly flat.
        basis = ScatterMatrix(blocks).components(k, tolerance=error / 10)
    values = basis.singular_values[: max(basis.n_rows - 1, 0)]
    rows = [(*value, basis.n_rows) for value in enumerate(values)]
    return create_local_dataframe(
        spark, rows, "component int, singular_value double, n_images bigint"
    )


def similar_faces(
    spark: SparkSession,
    inputs: Inputs,
    *,
    k: int = 10,
    n_components: int = 10,
    size: ImageSize = FACE_SIZE,
) -> DataFrame:
    """Find each image's top `k` neighbours by cosine similarity in PCA space, including itself."""
    points, _ = _compute_pca_features(spark, inputs, size, n_components)
    return most_similar(points, "file_path", k).select(
        col("query_id").alias("file_path"),
        "rank",
        col("candidate_id").alias("neighbour_path"),
        col("rounded_score").alias("similarity"),
    )


def cluster_faces(
    spark: SparkSession,
    inputs: Inputs,
    *,
    k: int = 5,
    n_components: int = 10,
    size: ImageSize = FACE_SIZE,
    kmeans: KMeans = KMeans(),
) -> DataFrame:
    """Group the images into `k` clusters by running k-means on their PCA features."""
    points, n_features = _compute_pca_features(spark, inputs, size, n_components)
    return assign_clusters(points, fit_centres(points, n_features, k, kmeans))


def load_faces(
    spark: SparkSession, inputs: Inputs, size: ImageSize, folder: str | None = None
) -> tuple[DataFrame, Blocks]:
    """Decode images once and return pixel vectors as a DataFrame with paths and as `Blocks`.

    Unreadable files are logged and, if `folder` is given, written to its `unreadable` table.
    """
    images = materialize_step(
        read_images(spark, inputs, ImageConversion(size, gray=True))
    )
    faces = pixel_vectors(images)
    unreadable = unreadable_files(images)
    if folder:
        write_table(unreadable, folder, "unreadable")
    report.log_value("unreadable files", unreadable.count())
    report.log_table("unreadable", unreadable)
    return faces, Blocks(faces.select("features"), size.n_pixels)


def _compute_pca_features(
    spark: SparkSession, inputs: Inputs, size: ImageSize, k: int
) -> tuple[DataFrame, int]:
    """Return each image's PCA projection as `features`, along with the number of components."""
    faces, blocks = load_faces(spark, inputs, size)
    basis = fit_pca(blocks, k)
    points = basis.project(faces).select(
        "file_path", col("coordinates").alias("features")
    )
    return materialize(points), len(basis.components)


def _fit_centring_scaler(blocks: Blocks) -> Scaler:
    return Scaler.centring(column_mean(blocks).vector)


def _components_to_df(spark: SparkSession, basis: Basis) -> DataFrame:
    components = enumerate(zip(basis.singular_values, basis.components))
    rows = [(idx, *component, basis.n_rows) for idx, component in components]
    return create_local_dataframe(
        spark,
        rows,
        "component int, singular_value double, loadings array<double>, n_images bigint",
    )
