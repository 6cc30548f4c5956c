"""Tests that the number of rating rows sorted per task is bounded."""

from pyspark.sql.functions import spark_partition_id

from latentframe.limits import SORT_ROWS
from latentframe.plans.rating_splits import (
    write_five_fold_splits,
    write_per_user_holdouts,
)
from tests.helpers import assert_matches_sql, read_output_lines


def max_lines_per_task(output_dir):
    lines_by_task = {}
    for part_file in output_dir.rglob("part-*"):
        task_id = part_file.name.split("-")[1]
        lines_by_task[task_id] = lines_by_task.get(task_id, 0) + len(
            part_file.read_text().splitlines()
        )
    return max(lines_by_task.values())


def test_folds_are_written_by_tasks_of_bounded_size(spark, small, tmp_path, set_limit):
    set_limit(SORT_ROWS, 2000)
    folds_df = write_five_fold_splits(spark, small, output=str(tmp_path))
    assert max_lines_per_task(tmp_path) < 4000
    assert_matches_sql(folds_df, "write_five_fold_splits", small)
    user_ids = [
        line.split("\t")[0]
        for line in read_output_lines(tmp_path / "folds/fold=2/split=train")
    ]
    user_ids = [int(user_id) for user_id in user_ids if user_id]
    assert user_ids and user_ids == sorted(user_ids)


def test_holdouts_are_written_by_tasks_of_bounded_size(
    spark, small, tmp_path, set_limit
):
    set_limit(SORT_ROWS, 800)
    holdouts_df = write_per_user_holdouts(spark, small, output=str(tmp_path))
    assert max_lines_per_task(tmp_path) < 1600
    partition_counts = holdouts_df.groupBy(spark_partition_id()).count().collect()
    assert max(n_rows for _, n_rows in partition_counts) < 1600
    assert_matches_sql(holdouts_df, "write_per_user_holdouts", small)
