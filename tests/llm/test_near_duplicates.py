"""Test document and embedding near-duplicate detection against brute-force pairwise comparison."""

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from latentframe.frames import create_local_dataframe
from latentframe.llm import jobs, near_duplicates, similar_vectors
from latentframe.llm.components import connected_components
from latentframe.llm.directions import normalize_rows
from latentframe.llm.minhash import MinHash
from latentframe.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from latentframe.llm.similar_vectors import Cells, find_similar_vectors
from tests.llm import corpora
from tests.llm.corpora import (
    component_ids,
    documents,
    apply_random_edits,
    in_order,
    prose,
)


def near_duplicates_by_brute_force(rows, shingle_size):
    def build_shingles(text):
        tokens = [word.encode().lower() for word in corpora.words(text)]
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        return {tuple(tokens[start : start + shingle_size]) for start in starts}

    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [build_shingles(text) for _, text in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b)) and 100 * overlap >= 80 * (len(a) + len(b) - overlap)
    ]
    labeled = zip(ids, shingle_sets, component_ids(ids, edges))
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for doc_id, shingles, min_id in labeled
    ]


def make_corpus():
    rng = random.Random(4)
    article = prose(rng, 120)
    passage = prose(rng, 60)
    chain = [prose(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *corpora.EDGE_CASE_TEXTS * 2,
        *chain,
        article,
        article,
        article.upper(),
        "ÉA b",
        "éa b",
    ]
    texts += [apply_random_edits(rng, article, rng.randint(1, 6)) for _ in range(50)]
    texts += [f"{passage} {prose(rng, rng.randint(1, 30))}" for _ in range(25)]
    texts += ["a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"]
    texts += ["one two", "One\ttwo", "one two three", "no " * 4, "no " * 40, "no " * 3]
    long_text = prose(rng, 60_000)
    texts += [long_text, apply_random_edits(rng, long_text, 100)]
    rows = list(zip(rng.sample(range(-9, 999), len(texts)), texts))
    unrelated_text = prose(rng, 20)
    return [
        *rows,
        (None, article),
        (None, prose(rng, 9)),
        (-20, unrelated_text),
        (-20, unrelated_text),
    ]


def test_documents_match_brute_force(spark, any_tasks):
    result_df = find_near_duplicates(
        documents(spark, make_corpus()), MinHash(shingle_words=4)
    )
    assert in_order(result_df.collect()) == in_order(
        near_duplicates_by_brute_force(make_corpus(), 4)
    )


def test_job_matches_brute_force(spark, small):
    rows = corpora.read_table_rows(small, "documents", "doc_id", "text")
    expected = near_duplicates_by_brute_force(rows, 4)
    assert in_order(jobs.near_duplicate_documents(spark, small).collect()) == in_order(
        expected
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_schema(spark):
    docs_df = documents(spark, make_corpus())
    deduped_df = drop_near_duplicates(docs_df)
    labeled_rows = zip(make_corpus(), near_duplicates_by_brute_force(make_corpus(), 5))
    assert deduped_df.dtypes == docs_df.dtypes
    assert in_order(row[:2] for row in deduped_df.collect()) == in_order(
        {row for row, (*_, is_kept) in labeled_rows if is_kept}
    )


def test_large_duplicate_cluster_avoids_pairwise_block_joins(
    spark, tiny_tasks, monkeypatch
):
    rng = random.Random(5)
    join_tiles = near_duplicates._join_tiles
    assignment_counts = []
    article = prose(rng, 200)

    def spy_join_tiles(texts_df, assignments_df, minhash):
        assignment_counts.append(assignments_df.count())
        return join_tiles(texts_df, assignments_df, minhash)

    monkeypatch.setattr(near_duplicates, "_join_tiles", spy_join_tiles)
    docs_df = documents(
        spark, [(doc_id, apply_random_edits(rng, article, 1)) for doc_id in range(200)]
    )
    assert {row.component_id for row in find_near_duplicates(docs_df).collect()} == {0}
    assert sum(assignment_counts) < 2 * 200


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_signatures_within_max_distance_share_an_index_key(errors):
    minhash = MinHash(chunks=5, chunk_errors=errors)
    signature = np.arange(minhash.n_symbols, dtype=np.uint16)
    round_robin_indices = (
        np.arange(minhash.n_symbols).reshape(minhash.chunks, -1).T.ravel()
    )
    for distance, should_match in [
        (minhash.max_distance, True),
        (minhash.max_distance + 1, False),
    ]:
        perturbed = signature.copy()
        perturbed[round_robin_indices[:distance]] += 1000
        keys = minhash.index_keys(np.stack([signature, perturbed]))
        assert (keys[0] == keys[1]).any() == should_match


def test_signatures_estimate_jaccard_similarity_with_low_false_negative_rate():
    rng = random.Random(6)
    minhash = MinHash(shingle_words=1)
    prefixes = [
        prose(rng, 400, "abcdefghijklmnopqrstuvwxyz0123456789") for _ in range(200)
    ]
    pairs = [f"{prefix} {prose(rng, 50)}" for prefix in prefixes for _ in range(2)]
    signatures = minhash.sign(pa.array(pairs))[1]
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(0.2 * minhash.n_symbols, rel=0.05)
    assert distances.std() == pytest.approx(
        math.sqrt(0.16 * minhash.n_symbols), rel=0.2
    )
    assert minhash.miss_probability() < 2e-4


def test_connected_components_on_path_and_star_graphs(spark):
    rng = random.Random(7)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(500, 600)],
        (700, 700),
    ]
    actual = connected_components(
        create_local_dataframe(spark, edges, "node long, root long")
    ).collect()
    expected = [(node, 0) for node in range(1, 300)] + [
        (n, 500) for n in (*range(501, 600), 999)
    ]
    assert sorted(map(tuple, actual)) == expected


def similar_vectors_by_brute_force(rows, min_cosine):
    def is_valid_vector(vector):
        return (
            vector and None not in vector and np.isfinite(vector).all() and any(vector)
        )

    ids = [vec_id for vec_id, _ in rows]
    valid_vectors = [
        (idx, np.array(vector))
        for idx, (_, vector) in enumerate(rows)
        if is_valid_vector(vector)
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(valid_vectors, 2)
        if len(a) == len(b) and a @ b / math.sqrt((a @ a) * (b @ b)) >= min_cosine
    ]
    degrees = np.bincount(np.ravel(edges).astype(int), minlength=len(rows)).tolist()
    labeled = zip(ids, degrees, component_ids(ids, edges))
    return [
        (vec_id, degree, min_id, vec_id == min_id) for vec_id, degree, min_id in labeled
    ]


@pytest.mark.parametrize("min_cosine", [0.9, 0.98])
def test_vectors_match_brute_force(spark, any_tasks, min_cosine):
    rng = np.random.default_rng(8)
    cluster = rng.normal(size=5) + 0.05 * rng.normal(size=(100, 5))
    vectors = [
        *rng.normal(size=(250, 5)).tolist(),
        *cluster.tolist(),
        *[cluster[0].tolist()] * 20,
    ]
    vectors += [
        None,
        [],
        [0.0] * 5,
        [0.0] * 5,
        [1.0, None],
        [1.0, None],
        [math.nan, 1.0],
    ]
    vectors += [
        [math.inf, 1.0],
        [3.0, 1.0, 0.0],
        [3.0, 0.0, 1.0],
        [3.0, 1.0],
        [6.0, 2.0],
    ]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    rows += [rows[0], (None, vectors[1]), (None, None)]
    result_df = find_similar_vectors(
        corpora.make_df(spark, rows, "vec_id long, embedding array<double>"), min_cosine
    )
    assert in_order(result_df.collect()) == in_order(
        similar_vectors_by_brute_force(rows, min_cosine)
    )


def test_cosine_similarity_handles_extreme_magnitudes(spark):
    rows = [(1, [1e300, 2e300]), (2, [1e-300, 2e-300])]
    result_df = find_similar_vectors(
        create_local_dataframe(spark, rows, "vec_id long, embedding array<double>")
    )
    assert sorted(result_df.collect()) == [(1, 1, 1, True), (2, 1, 1, False)]


def test_vector_job_matches_brute_force(spark, small):
    rows = corpora.read_table_rows(small, "embeddings", "vec_id", "embedding")
    result_df = jobs.embedding_duplicates(spark, small, min_cosine=0.4)
    assert in_order(result_df.collect()) == in_order(
        similar_vectors_by_brute_force(rows, 0.4)
    )


def test_clustered_vectors_probe_few_cells():
    rng = np.random.default_rng(9)
    centroids = rng.normal(size=(40, 64))
    unit_vectors = normalize_rows(
        centroids[rng.integers(40, size=4000)] + 0.7 * rng.normal(size=(4000, 64))
    )
    probe_mask = Cells.around(unit_vectors[:1024], 64, 0.9).locate(unit_vectors)[1]
    assert probe_mask.sum(axis=1).mean() < 6


def test_unclustered_vectors_probe_half_the_cells_without_skew():
    unit_vectors = normalize_rows(np.random.default_rng(10).normal(size=(4000, 64)))
    cells = Cells.around(unit_vectors[:1024], 64, 0.9).tuned_to(unit_vectors[1024:1280])
    probe_mask = cells.locate(unit_vectors[1280:])[1]
    assert probe_mask.mean() < 0.52 and probe_mask.mean(axis=0).max() < 0.6


@pytest.mark.parametrize("share", similar_vectors.SHARES)
def test_edges_are_counted_once_for_every_share_setting(
    spark, tiny_tasks, monkeypatch, share
):
    monkeypatch.setattr(similar_vectors, "SHARES", (share,))
    rows = list(enumerate(np.random.default_rng(11).integers(-3, 4, (200, 3)).tolist()))
    result_df = find_similar_vectors(
        create_local_dataframe(spark, rows, "vec_id long, embedding array<int>")
    )
    assert in_order(result_df.collect()) == in_order(
        similar_vectors_by_brute_force(rows, 0.9)
    )
