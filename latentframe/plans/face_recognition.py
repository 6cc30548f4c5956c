"""Face recognition jobs using nearest-neighbour search in eigenface space."""

import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, regexp_extract, try_divide, when

from latentframe import report
from latentframe.frames import create_local_dataframe
from latentframe.operators.blocks import Blocks
from latentframe.operators.decomposition import fit_pca, project
from latentframe.operators.images import ImageSize
from latentframe.operators.neighbours import nearest_by_distance
from latentframe.operators.scaling import Scaler
from latentframe.operators.splits import RandomSplit
from latentframe.plans.face_components import FACE_SIZE, load_faces
from latentframe.sources.inputs import Inputs, table_path
from latentframe.sources.sinks import write_table
from latentframe.storage import materialize, output_folder

# Each folder directly under this path holds the images of one subject.
DEFAULT_FACES_ROOT = "file:/data/faces/"
EIGENFACES_SCHEMA = (
    "width int, height int, mean array<double>, components array<array<double>>"
)


def recognise_faces(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output: str | None = None,
    k: int = 10,
    size: ImageSize = FACE_SIZE,
    split: RandomSplit = RandomSplit(),
    root: str = DEFAULT_FACES_ROOT,
) -> DataFrame:
    """Fit eigenfaces on the training set and predict the subject of each test image.

    The model is saved as the tables `eigenfaces` (mean image and `k` components) and `known_faces`
    (training image projections). Use `name_faces` to apply it to other images.
    """
    folder = output_folder(spark, output)
    train, test = split.sides(load_faces(spark, inputs, size, folder)[0], "file_path")
    basis = fit_pca(Blocks(train.select("features"), size.n_pixels), k)
    model_row = (size.width, size.height, basis.scaler.mean, basis.components.tolist())
    write_table(
        create_local_dataframe(spark, [model_row], EIGENFACES_SCHEMA),
        folder,
        "eigenfaces",
    )
    write_table(project(train, basis.scaler, basis.components), folder, "known_faces")
    return _match_nearest_known_face(test, folder, root)


def name_faces(
    spark: SparkSession, inputs: Inputs, *, model: str, root: str = DEFAULT_FACES_ROOT
) -> DataFrame:
    """Predict each image's subject from its nearest known face in a saved model."""
    model_row = spark.read.parquet(table_path(model, "eigenfaces")).first()
    faces, _ = load_faces(spark, inputs, ImageSize(model_row.width, model_row.height))
    return _match_nearest_known_face(faces, model, root)


def _match_nearest_known_face(faces: DataFrame, model: str, root: str) -> DataFrame:
    read_parquet = faces.sparkSession.read.parquet
    model_row = read_parquet(table_path(model, "eigenfaces")).first()
    components = np.reshape(model_row.components, (-1, len(model_row.mean)))
    points = materialize(
        project(faces, Scaler.centring(np.array(model_row.mean)), components)
    )
    known_faces = read_parquet(table_path(model, "known_faces")).toDF(
        "candidate_id", "features"
    )

    def extract_subject(path_col: str) -> Column:
        pattern = rf"\A{re.escape(root)}([^/]*)/"
        return when(col(path_col).rlike(pattern), regexp_extract(path_col, pattern, 1))

    predictions = materialize(
        nearest_by_distance(points.toDF("query_id", "features"), known_faces).select(
            col("query_id").alias("file_path"),
            extract_subject("query_id").alias("sitter"),
            col("candidate_id").alias("match_path"),
            extract_subject("candidate_id").alias("predicted_sitter"),
            "distance",
        )
    )
    n_correct = count_if(col("sitter") == col("predicted_sitter"))
    report.log_value(
        "share named correctly",
        predictions.agg(try_divide(n_correct, count("*"))).first()[0],
    )
    return predictions
