"""Tests that image tasks have bounded memory usage and input size."""

import numpy as np
import pyarrow as pa

from latentframe.frames import create_local_dataframe
from latentframe.limits import BATCH_BYTES, PIXEL_BYTES
from latentframe.operators.decomposition import project
from latentframe.operators.images import ImageConversion, ImageSize, decode_files
from latentframe.operators.scaling import Scaler
from latentframe.plans.face_components import load_faces, project_on_stored_basis
from latentframe.plans.face_images import write_gray_image_table
from latentframe.sources.images import decode_table
from latentframe.sources.inputs import SCHEMAS, read_table
from tests.helpers import measure_peak_memory
from tests.image_files import bmp


def measure_task_peak_memory(task_function, batch):
    """Return a task's peak memory, excluding its input batch, and assert it preserves row count."""
    n_rows, peak_bytes = measure_peak_memory(
        lambda: sum(map(len, task_function([batch])))
    )
    assert n_rows == len(batch)
    return peak_bytes


def make_blank_face_batch():
    return pa.record_batch({"features": [bytes(2500)] * 4000})


def test_pixels_are_upcast_in_chunks(spark, task_functions):
    Scaler.identity(2500).transform(
        create_local_dataframe(spark, [], "features binary")
    )
    assert (
        measure_task_peak_memory(task_functions[-1], make_blank_face_batch())
        < make_blank_face_batch().nbytes
    )


def test_images_are_centred_and_projected_in_chunks(spark, task_functions):
    faces_df = create_local_dataframe(spark, [], "features binary")
    project(faces_df, Scaler.centring(np.ones(2500)), np.ones((10, 2500)))
    assert (
        measure_task_peak_memory(task_functions[-1], make_blank_face_batch())
        < make_blank_face_batch().nbytes
    )


def test_decoding_copies_one_file_at_a_time(spark, small, task_functions):
    files_df = read_table(spark, small, "face_files")
    decode_files(files_df)
    # Synthetic data: large non-image files.
    batch = pa.record_batch(
        {"file_path": ["a"] * 200, "file_bytes": [bytes(100_000)] * 200}
    )
    assert measure_task_peak_memory(task_functions[-1], batch) < batch.nbytes / 10


def test_grayscale_table_is_written_in_bounded_partitions(spark, small, set_limit):
    limit = read_table(spark, small, "face_files").count() * 10_000 // 12
    set_limit(PIXEL_BYTES, limit)
    assert len(write_gray_image_table(spark, small).inputFiles()) > 8


def test_larger_images_are_stored_in_more_partitions(spark, small, set_limit):
    set_limit(PIXEL_BYTES, read_table(spark, small, "face_files").count() * 625)
    face_dfs = [
        load_faces(spark, small, ImageSize(side, side))[0] for side in (50, 100)
    ]
    assert [df.rdd.getNumPartitions() for df in face_dfs] == [4, 16]
    assert face_dfs[0].count() == face_dfs[1].count() > 0


def test_projection_bounds_arrow_batch_size_in_every_pass(
    spark, tmp_path, set_limit, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def check_batch_size(batch):
        assert batch.nbytes < 20_000
        return batch

    def map_with_size_check(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    black_bmp = bmp(np.zeros((16, 16, 3), np.uint8))
    tables = {
        "face_files": [(str(n), black_bmp) for n in range(400)],
        "basis_lines": [(1, "1")],
    }
    for name, rows in tables.items():
        create_local_dataframe(spark, rows, SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    set_limit(BATCH_BYTES, 10_000)
    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_with_size_check)
    assert len(project_on_stored_basis(spark, str(tmp_path)).collect()) == 400


def test_skewed_input_is_repartitioned(spark, set_limit):
    # Synthetic data: non-image files, all in the first of ten partitions.
    skewed_df = spark.range(0, 4000, 1, 10).filter("id < 400")
    files_df = skewed_df.selectExpr("string(id) file_path", "binary('text') file_bytes")
    set_limit(PIXEL_BYTES, 100 * 10_000)
    images_df = decode_table(files_df, ImageConversion(ImageSize(100, 100), gray=True))
    rows_per_partition = np.bincount(
        images_df.selectExpr("spark_partition_id()").toArrow()[0]
    )
    assert rows_per_partition.sum() == 400 and rows_per_partition.max() < 150
