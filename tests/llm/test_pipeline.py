"""Tests for the corpus pipeline stages and the invariants shared by all corpus jobs."""

import re

import pytest
from pyspark.sql.functions import col, concat, left, length, lit, when

import corpus_pipeline
from latentframe.llm import jobs
from latentframe.llm.__main__ import JOBS, main
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, in_order, read_table_rows
from tests.test_executor_loss import with_executor_loss


@pytest.fixture(scope="module")
def no_rows(spark, small, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_rows")
    for name in ("documents", "labels", "embeddings"):
        df = spark.read.parquet(f"{small}/{name}.parquet")
        df.limit(0).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("job", [*JOBS.values(), corpus_pipeline.run])
def test_empty_input_returns_empty_result(spark, no_rows, job):
    assert job(spark, no_rows).collect() == []


@pytest.fixture(scope="module")
def odd_rows(spark, small, tmp_path_factory):
    """Write tables with duplicate rows, a null in each column, and deliberately invalid UTF-8."""
    data_dir = tmp_path_factory.mktemp("odd_rows")
    for name in ("documents", "labels", "embeddings"):
        source_df = spark.read.parquet(f"{small}/{name}.parquet")
        rows = [tuple(row) for row in source_df.take(40)]
        rows += rows[:3] + [
            (*row[:i], None, *row[i + 1 :]) for i, row in enumerate(rows[:5])
        ]
        df = make_df(
            spark, [row[: len(source_df.columns)] for row in rows], source_df.schema
        )
        if name == "documents":
            corrupt_text = concat(
                left("text", lit(90)), lit(b"\xff\xc3").cast("string")
            )
            df = df.withColumn(
                "text", when(df.doc_id == 9, corrupt_text).otherwise(df.text)
            )
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("job", JOBS.values())
def test_every_edge_case_row_produces_a_result(spark, odd_rows, job):
    rows = job(spark, odd_rows).collect()
    assert sum(row.asDict().get("start", 0) == 0 for row in rows) == 48
    assert all(None not in row for row in rows if row[0] is not None)


@pytest.mark.parametrize(
    "job", [jobs.source_mix, jobs.personal_data_spans, jobs.quality_verdicts]
)
def test_native_jobs_use_no_python_udfs(spark, small, monkeypatch, job):
    plans, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    job(spark, small).checkpoint()
    assert not re.search("Python|Pandas|Arrow", "".join(plans))


@pytest.mark.parametrize("job", [jobs.near_duplicate_documents, jobs.source_mix])
def test_result_is_unchanged_after_executor_loss(spark, small, monkeypatch, job):
    expected = job(spark, small).collect()
    df_class = type(spark.range(0))
    for action in ("checkpoint", "collect", "count"):
        monkeypatch.setattr(
            df_class, action, with_executor_loss(getattr(df_class, action))
        )
    assert in_order(job(spark, small).collect()) == in_order(expected)


def test_pipeline_applies_each_stage_to_edge_case_rows(spark, small, tmp_path):
    rows = read_table_rows(
        small, "documents", "doc_id", "text", "lang", "source", "n_chars"
    )
    article = max(
        (row for row in rows if row[2] == "en"),
        key=lambda row: len(set(row[1].split())),
    )
    # The email address is synthetic test data.
    injected_texts = {
        -1: f"{article[1]} ann@example.com",
        9001: article[1].replace("the", "that", 1),
        9002: "совсем другой язык " * 20,
    }
    rows += [
        (doc_id, text, None, None, None) for doc_id, text in injected_texts.items()
    ] * 2
    rows += [(None, text, None, None, None) for text in EDGE_CASE_TEXTS]
    docs_df = make_df(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    chunks_df = corpus_pipeline.run(spark, str(tmp_path), output=f"{tmp_path}/out")
    filtered_df, deduped_df, masked_df, mixed_df, _ = stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES
    ]

    def get_ids(df):
        return sorted(row.doc_id for row in df.dropna(subset="doc_id").collect())

    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    assert 9002 not in get_ids(filtered_df) and len(get_ids(filtered_df)) > 190
    assert get_ids(deduped_df).count(-1) == 1 and not {9001, article[0]} & set(
        get_ids(deduped_df)
    )
    assert get_ids(masked_df) == get_ids(deduped_df)
    assert masked_df.where("doc_id = -1").first().text.endswith(" [EMAIL]")
    assert masked_df.where(col("n_chars") != length("text")).count() == 0
    assert set(get_ids(mixed_df)) < set(get_ids(masked_df)) and len(
        set(get_ids(mixed_df))
    ) < len(get_ids(mixed_df))
    assert get_ids(chunks_df.where("start = 0")) == get_ids(mixed_df)


def test_cli_runs_job(spark, small, tmp_path):
    main(
        [
            "quality_verdicts",
            "--data",
            small,
            "--stratum",
            "source",
            "--result",
            f"{tmp_path}/r",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/r").count() == len(
        read_table_rows(small, "documents", "doc_id")
    )
