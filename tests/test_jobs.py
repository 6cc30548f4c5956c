"""Tests for the CLI and behaviour shared by all jobs."""

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

import latentframe
from latentframe import cli
from latentframe.jobs import get_all_jobs
from latentframe.storage import shared_folder
from tests.helpers import assert_matches_sql

JOBS = get_all_jobs()
JOBS_REQUIRING_MODEL = {"score_pages", "label_pages", "name_faces"}


def test_cli_passes_paths_and_parameters(spark, odd, tmp_path):
    cli.main(["user_top_rated", "--data", odd, "--result", f"{tmp_path}/all"])
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/all"), "user_top_rated", odd)

    args = [
        "--page-lines",
        f"{odd}/page_lines.parquet",
        "--result",
        f"{tmp_path}/tuned",
    ]
    cli.main(
        [
            "logistic_holdout_validation",
            *args,
            "--l2s",
            "0.5",
            "2",
            "--split-train-share",
            "1",
        ]
    )
    tuning_df = spark.read.parquet(f"{tmp_path}/tuned").select("l2", "split")
    assert sorted(tuning_df.collect()) == [(0.5, "train"), (2.0, "train")]


def test_help_and_documentation_list_every_job():
    repo_root = Path(latentframe.__file__).parent.parent
    command = [sys.executable, "-m", "latentframe", "--help"]
    assert set(JOBS) <= set(
        subprocess.check_output(command, cwd=repo_root, text=True).split()
    )
    assert set(JOBS) <= set((repo_root / "docs/jobs.md").read_text().split("`"))


def test_missing_input_error_includes_input_name(spark):
    with pytest.raises(ValueError, match="'ratings'"):
        JOBS["random_split_ratings"](spark, {})


def test_cluster_requires_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
