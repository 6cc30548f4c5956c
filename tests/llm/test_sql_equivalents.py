"""Test the deduplication jobs against equivalent DuckDB queries on the same tables."""

import math
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from latentframe.llm import jobs, sql_equivalents
from tests.helpers import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, apply_random_edits, prose

SQL_STATEMENTS = {
    jobs.embedding_duplicates: sql_equivalents.EMBEDDING_DUPLICATES_SQL,
    jobs.near_duplicate_documents: sql_equivalents.NEAR_DUPLICATE_DOCUMENTS_SQL,
    jobs.repeated_bytes: sql_equivalents.REPEATED_BYTES_SQL,
    jobs.repeated_passages: sql_equivalents.REPEATED_PASSAGES_SQL,
}


@pytest.fixture(scope="module")
def odd_copies(tmp_path_factory):
    """Write tables with exact and near duplicates, null and duplicate IDs, and unmatched values."""
    data_dir = tmp_path_factory.mktemp("odd_copies")
    rng = random.Random(12)
    text = prose(rng, 200, "abcdéü")
    texts = [
        text,
        text,
        text,
        apply_random_edits(rng, text, 2),
        text.replace("a", "A"),
        text[:300],
    ]
    vectors = [[1.0, 0.0]] * 3 + [
        [1.0, 0.4],
        [1.0, 0.9],
        [1.0, 0.0, 0.0],
        [0.0, 0.0],
        [],
        None,
    ]
    vectors += [[1.0, None], [math.inf, 0.0], [math.nan, 0.0]]
    ids = [None, 7, 7, 3, *range(10, 30)]
    tables = {
        "documents": [
            {"doc_id": doc_id, "text": doc}
            for doc_id, doc in zip(ids, texts + EDGE_CASE_TEXTS * 2)
        ],
        "embeddings": [
            {"vec_id": vec_id, "embedding": vec} for vec_id, vec in zip(ids, vectors)
        ],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("tables", ["small", "odd_copies"])
@pytest.mark.parametrize("job", SQL_STATEMENTS)
def test_job_matches_sql_equivalent(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        expected = pa.table(connection.sql(SQL_STATEMENTS[job]))
    assert_same_rows(job(spark, data_dir).toArrow(), expected)
