"""Tests for raw file ingestion and the files and tables written by jobs."""

import pytest

from latentframe.jobs import get_all_jobs
from latentframe.plans import catalog, rating_splits, rating_tables
from latentframe.sources.lines import read_text
from latentframe.sources.ratings import (
    quarantine_table,
    read_ratings,
    read_training_ratings,
)
from tests import odd_tables
from tests.helpers import (
    SQL_STATEMENTS,
    assert_matches_sql,
    assert_same_rows,
    query_duckdb,
    read_output_lines,
)

JOBS = get_all_jobs()


def join_fields(fields, separator):
    return separator.join("" if field is None else str(field) for field in fields)


@pytest.fixture(scope="module")
def raw_and_tables(small, tmp_path_factory):
    """Return raw file paths by input name and equivalent tables with zero-based line numbers."""
    data_dir = tmp_path_factory.mktemp("raw")
    line_formatters = {
        "ratings": lambda row: join_fields(row[1:], "\t"),
        "movies": lambda row: join_fields(
            [*row[1:3], "date", "", "url", *(row[3] or [])], "|"
        ),
        "user_profiles": lambda row: join_fields(row, "|"),
    }
    paths, tables = {}, {}
    for name, schema in odd_tables.SCHEMAS.items():
        if name in line_formatters or "line" in schema:
            where_clause = "WHERE title NOT LIKE '%|%'" if name == "movies" else ""
            query = f"SELECT {', '.join(schema)} FROM {name} {where_clause} ORDER BY 1"
            records = query_duckdb(small, query).to_pylist()
            numbered_records = (
                {**record, "line_no": n, "file_name": name}
                for n, record in enumerate(records)
            )
            tables[name] = [
                tuple(record[column] for column in schema)
                for record in numbered_records
            ]
            lines = [
                line_formatters.get(name, lambda row: row[-1] or "")(row)
                for row in tables[name]
            ]
            encoded = [
                line if isinstance(line, bytes) else line.encode() for line in lines
            ]
            (data_dir / name).write_bytes(b"\n".join(encoded) + b"\n")
            paths[name] = str(data_dir / name)
    return paths, odd_tables.write(data_dir, tables)


def test_line_numbers_follow_file_order_across_splits(spark, tmp_path, any_limits):
    lines = [f"line {line_no}" for line_no in range(3000)]
    for name, file_lines in (
        ("a", lines[:100]),
        ("b", []),
        ("c", lines[100:2900]),
        ("d", lines[2900:]),
    ):
        (tmp_path / name).write_text("\n".join(file_lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        lines_df = read_text(spark, str(tmp_path)).select("line_no", "line")
        assert sorted(lines_df.collect()) == list(enumerate(lines))
        assert lines_df.filter("line = 'line 1234'").collect() == [(1234, "line 1234")]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def expected_split_lines(data_dir, job_name, condition):
    query = f"""
        SELECT user_id, movie_id, rating, rated_at FROM ratings
        WHERE line_no IN (SELECT line_no FROM ({SQL_STATEMENTS[job_name]}) WHERE {condition})
        ORDER BY user_id NULLS FIRST, movie_id NULLS FIRST, line_no
    """
    return [
        join_fields(row.values(), "\t").replace("nan", "NaN")
        for row in query_duckdb(data_dir, query).to_pylist()
    ]


def test_fold_files_are_sorted_and_overwrite_previous_output(spark, odd, tmp_path):
    rating_splits.write_five_fold_splits(spark, odd, output=str(tmp_path), n_folds=6)
    stale_file = tmp_path / "folds/fold=6/split=test/part-half"
    stale_file.write_text("half-written")
    rating_splits.write_five_fold_splits(spark, odd, output=str(tmp_path))
    assert not stale_file.parent.exists()
    for fold in range(1, 6):
        for split, condition in (
            ("test", f"fold = {fold}"),
            ("train", f"fold <> {fold}"),
        ):
            actual = read_output_lines(tmp_path / f"folds/fold={fold}/split={split}")
            assert actual == expected_split_lines(
                odd, "write_five_fold_splits", condition
            )


def test_holdout_output_is_globally_sorted(spark, odd, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rating_splits.write_per_user_holdouts(spark, odd, output=str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for holdout in "ab":
        for split in ("test", "train"):
            split_dir = tmp_path / f"holdouts/holdout={holdout}/split={split}"
            assert len(list(split_dir.glob("part-*"))) > 1
            condition = f"split_{holdout} = '{split}'"
            assert read_output_lines(split_dir) == expected_split_lines(
                odd, "write_per_user_holdouts", condition
            )


def test_capped_holdout_writes_splits_when_output_is_set(spark, odd, tmp_path):
    rating_splits.capped_user_holdout(spark, odd, output=str(tmp_path))
    for split in ("test", "train"):
        (split_dir,) = tmp_path.glob(f"caps/cap=*/split={split}")
        assert read_output_lines(split_dir) == expected_split_lines(
            odd, "capped_user_holdout", f"split = '{split}'"
        )


def test_jobs_do_not_overwrite_unrelated_data_or_inputs(spark, odd, tmp_path):
    with pytest.raises(FileExistsError):
        rating_tables.ingest_rating_lines(spark, odd, output=odd)
    rating_tables.keep_active_complete_users(spark, odd, output=str(tmp_path))
    inputs = {
        "ratings": f"{tmp_path}/ratings.parquet",
        "user_profiles": f"{odd}/user_profiles.parquet",
    }
    with pytest.raises(ValueError, match="being read"):
        rating_tables.keep_active_complete_users(spark, inputs, output=str(tmp_path))
    rerun_df = rating_tables.keep_active_complete_users(spark, inputs)
    assert_matches_sql(rerun_df, "keep_active_complete_users", odd)


@pytest.mark.parametrize(
    ("name", "n_rejected"), [("ingest_rating_lines", 21), ("ingest_rental_records", 12)]
)
def test_ingestion_is_idempotent(spark, odd, tmp_path, name, n_rejected):
    JOBS[name](spark, odd, output=str(tmp_path))
    assert_matches_sql(JOBS[name](spark, odd, output=str(tmp_path)), name, odd)
    assert (
        spark.read.parquet(f"{tmp_path}/quarantine.parquet").select("line").count()
        == n_rejected
    )


def test_delivery_merge_is_order_independent_and_idempotent(spark, odd, tmp_path):
    lines = odd_tables.rows()["rating_lines"]
    for index, delivery in enumerate((lines[1::2], lines[::2], lines[1::2])):
        path = tmp_path / f"delivery-{index}.parquet"
        odd_tables.write_parquet_file(path, "rating_lines", delivery)
        inputs = {"ratings": f"{odd}/ratings.parquet", "rating_lines": path}
        merged_df = rating_tables.merge_rating_deliveries(
            spark, inputs, output=str(tmp_path)
        )
    assert_matches_sql(merged_df, "merge_rating_deliveries", odd)
    assert quarantine_table(spark, str(tmp_path)).read().count() == 21


def test_training_reads_merged_ratings(spark, odd, tmp_path):
    merged_df = rating_tables.merge_rating_deliveries(spark, odd, output=str(tmp_path))
    ratings_df = read_training_ratings(spark, {"ratings": tmp_path / "current_ratings"})
    assert_same_rows(
        ratings_df.drop("line_no").toArrow(), merged_df.drop("source").toArrow()
    )


def test_title_merge_is_idempotent(spark, odd, tmp_path):
    first_df, second_df = (
        catalog.merge_title_deliveries(spark, odd, output=str(tmp_path))
        for _ in range(2)
    )
    assert set(second_df.collect()) == {
        (row.movie_id, row.title, row.title, "unchanged") for row in first_df.collect()
    }


@pytest.mark.parametrize(
    "name", ["write_five_fold_splits", "read_matrix_csv", "write_matrix_csv"]
)
def test_line_numbers_are_stable_when_parallelism_changes(
    spark, raw_and_tables, small, name
):
    inputs, tables = (small, small) if name == "write_matrix_csv" else raw_and_tables
    conf_overrides = {
        "spark.sql.files.openCostInBytes": 1,
        "spark.sql.leafNodeDefaultParallelism": 7,
    }
    try:
        for key, value in conf_overrides.items():
            spark.conf.set(key, value)
        result_df = JOBS[name](spark, inputs)
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", 2)
        assert_matches_sql(result_df, name, tables)
    finally:
        for key in conf_overrides:
            spark.conf.unset(key)


def test_raw_log_is_read_only_once(spark, tmp_path):
    log_path = tmp_path / "log.tsv"
    log_path.write_text("1\t2\t3\t4\n5\t6\t1\t8\n")
    ratings_df = read_ratings(spark, {"ratings": log_path})
    log_path.write_text("")
    assert sorted(ratings_df.collect()) == [(0, 1, 2, 3.0, 4), (1, 5, 6, 1.0, 8)]


@pytest.fixture
def raw_deliveries(tmp_path):
    """Return two files rating the same user-movie pair at the same second, then their directory."""
    input_dir = tmp_path / "deliveries"
    input_dir.mkdir()
    (input_dir / "d1.tsv").write_text(
        "7001\t1\t2\t50\n7001\t2\t2\t50\n7000\t9\t1\t50\n"
    )
    (input_dir / "d2.tsv").write_text("7000\t9\t5\t50\nbad line\n")
    return [input_dir / "d1.tsv", input_dir / "d2.tsv", input_dir]


def test_incremental_merge_of_raw_deliveries_matches_bulk_merge(
    spark, odd, tmp_path, raw_deliveries
):
    def merge(path, output):
        inputs = {"ratings": f"{odd}/ratings.parquet", "rating_lines": path}
        merged_df = rating_tables.merge_rating_deliveries(spark, inputs, output=output)
        return (
            sorted(merged_df.collect()),
            quarantine_table(spark, output).read().collect(),
        )

    _, incremental, replayed = (
        merge(path, f"{tmp_path}/singly") for path in raw_deliveries
    )
    assert incremental == replayed == merge(raw_deliveries[-1], f"{tmp_path}/together")
    assert (7000, 9, 5.0, 50, "delivery") in replayed[0] and len(replayed[1]) == 1


def test_rating_ingestion_preserves_previous_deliveries(
    spark, tmp_path, raw_deliveries
):
    for path in raw_deliveries:
        inputs = {"rating_lines": path}
        lines_df = rating_tables.ingest_rating_lines(
            spark, inputs, output=str(tmp_path)
        )
    assert sorted(lines_df.collect()) == [
        (0, "d1.tsv", "ok", 7001, 1, 2.0, 50),
        (1, "d1.tsv", "ok", 7001, 2, 2.0, 50),
        (2, "d1.tsv", "ok", 7000, 9, 1.0, 50),
        (3, "d2.tsv", "ok", 7000, 9, 5.0, 50),
        (4, "d2.tsv", "short", None, None, None, None),
    ]


def test_rental_ingestion_preserves_previous_deliveries(spark, tmp_path):
    for day in ("01", "02", "01"):
        path = tmp_path / day / "area.csv"
        path.parent.mkdir(exist_ok=True)
        path.write_text(f"1,2021-01-{day},1,0,1,0,0,5,1,1,0.2,0.2,0.8,0,3,13,16\n")
        records_df = JOBS["ingest_rental_records"](
            spark, {"rental_lines": path}, output=str(tmp_path)
        )
    assert sorted((row.line_no, row.dteday.day) for row in records_df.collect()) == [
        (0, 1),
        (1, 2),
    ]


def test_job_reports_default_output_directory(spark, odd, reports):
    n_movies = catalog.read_movie_catalog(spark, odd).count()
    (output_dir,) = (
        line.split(": ")[1] for line in reports() if line.startswith("output folder")
    )
    assert spark.read.parquet(f"{output_dir}/catalog.parquet").count() == n_movies
