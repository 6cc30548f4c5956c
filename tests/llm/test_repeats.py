"""Test byte and passage deduplication against a brute-force n-gram index."""

import hashlib
import os
import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from latentframe.llm import jobs, suffix_tree
from latentframe.llm.suffix_array import HASH_BASES, SuffixArray, remove_repeated_bytes
from latentframe.llm.suffix_tree import (
    PrefixPartition,
    SuffixTree,
    remove_repeated_passages,
)
from latentframe.llm.texts import WordTokens, flatten
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    in_order,
    prose,
    read_table_rows,
    words,
)


def removed_by_brute_force(rows, tokenize, length):
    """Yield each row's document ID, its tokens, and a boolean mask of the tokens to remove."""
    keyed_rows = [
        (2**63 - 1 if doc_id is None else doc_id, doc_id, tokenize(text))
        for doc_id, text in rows
    ]
    first_seen = {}
    for sort_key, _, tokens in sorted(keyed_rows, key=lambda row: row[0]):
        for start in range(len(tokens) - length + 1):
            first_seen.setdefault(tokens[start : start + length], sort_key)
    for sort_key, doc_id, tokens in keyed_rows:
        removed = [False] * len(tokens)
        for start in range(len(tokens) - length + 1):
            if first_seen[tokens[start : start + length]] < sort_key:
                removed[start : start + length] = [True] * length
        yield doc_id, tokens, removed


def as_bytes(text):
    return (text or "").encode()


def as_words(text):
    return tuple(words(text))


def kept(tokens, removed):
    return [token for token, is_removed in zip(tokens, removed) if not is_removed]


def spans(removed):
    runs = [
        list(run)
        for flag, run in groupby(range(len(removed)), removed.__getitem__)
        if flag
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def normalize_row(row, tokenize):
    return row[0], row[1], [tuple(span) for span in row.spans], tokenize(row[3])


def make_corpus():
    rng = random.Random(1)
    passage = prose(rng, 40)
    article = prose(rng, 150)
    long_text = prose(rng, 4000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        article,
        article,
        long_text,
        long_text[3000:9000],
    ]
    texts += [apply_random_edits(rng, article, n_edits) for n_edits in range(1, 12)]
    texts += [f"{prose(rng, n)} {passage} {prose(rng, 9 - n)}" for n in range(10)]
    texts += [
        "a" * 300,
        "a" * 50,
        "a" * 49,
        "b" + "a " * 60,
        "a " * 13,
        "é😀 " * 40,
        "é😀\n" * 20,
    ]
    texts += [
        article[:30],
        article[30:60],
        passage.replace(" ", " \t"),
        prose(rng, 30) * 2,
    ]
    texts += ["".join(rng.choices(["a ", "b "], [9, 1], k=80)) for _ in range(8)]
    ids = rng.sample(range(-5, 500), len(texts))
    duplicate = prose(rng, 30)
    edge_case_rows = [
        (None, article),
        (None, duplicate),
        (900, duplicate),
        (900, duplicate),
        (900, f"so {duplicate}"),
    ]
    return [*zip(ids, texts), *edge_case_rows, (2**62, passage)]


@pytest.mark.parametrize("length", [50, 7])
def test_byte_deduplication_matches_brute_force(spark, any_tasks, length):
    actual = remove_repeated_bytes(documents(spark, make_corpus()), length).collect()
    expected = removed_by_brute_force(make_corpus(), as_bytes, length)
    assert in_order(normalize_row(row, bytes) for row in actual) == in_order(
        (doc_id, len(tokens), spans(removed), bytes(kept(tokens, removed)))
        for doc_id, tokens, removed in expected
    )


@pytest.mark.parametrize("length", [13, 1])
def test_passage_deduplication_matches_brute_force(spark, any_tasks, length):
    actual = remove_repeated_passages(documents(spark, make_corpus()), length).collect()
    expected = removed_by_brute_force(make_corpus(), as_words, length)
    assert in_order(normalize_row(row, words) for row in actual) == in_order(
        (doc_id, len(tokens), spans(removed), kept(tokens, removed))
        for doc_id, tokens, removed in expected
    )


def test_jobs_match_brute_force(spark, small):
    rows = read_table_rows(small, "documents", "doc_id", "text")

    def sha256(content):
        return hashlib.sha256(content).hexdigest()

    assert in_order(jobs.repeated_bytes(spark, small).collect()) == in_order(
        (
            doc_id,
            len(tokens),
            sum(removed),
            len(spans(removed)),
            sha256(bytes(kept(tokens, removed))),
        )
        for doc_id, tokens, removed in removed_by_brute_force(rows, as_bytes, 50)
    )
    assert in_order(jobs.repeated_passages(spark, small).collect()) == in_order(
        (
            doc_id,
            len(tokens),
            sum(removed),
            sha256(" ".join(kept(tokens, removed)).encode()),
        )
        for doc_id, tokens, removed in removed_by_brute_force(rows, as_words, 13)
    )


def test_removes_duplicate_at_end_of_long_text(spark):
    rng = random.Random(2)
    long_text = prose(rng, 200_000)
    suffix = prose(rng, 20)
    docs_df = documents(spark, [(1, suffix), (2, f"{long_text} {suffix}")])
    deduped_row = remove_repeated_bytes(docs_df).filter("doc_id = 2").first()
    assert bytes(deduped_row.kept) == f"{long_text} ".encode()
    assert (
        remove_repeated_passages(docs_df).filter("doc_id = 2").first().text
        == f"{long_text} "
    )


def test_deduplicates_long_runs_of_one_token(spark):
    docs_df = documents(spark, [(1, "a " * 300_000), (2, "b " + "a " * 400_000)])
    assert [row.spans for row in sorted(remove_repeated_bytes(docs_df).collect())] == [
        [],
        [(1, 800_002)],
    ]
    assert remove_repeated_passages(docs_df).filter("doc_id = 2").first().spans == [
        (1, 400_001)
    ]


def test_texts_are_shuffled_once(spark, small):
    deduped_df = remove_repeated_bytes(spark.read.parquet(f"{small}/documents.parquet"))
    deduped_df.collect()
    final_plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("MapInArrow _without_repeated_rows") == 1


BYTE_STRING_LISTS = st.lists(
    st.lists(st.sampled_from(b"\0ab\xff"), max_size=9).map(bytes), max_size=70
)


@given(BYTE_STRING_LISTS)
@settings(deadline=None)
def test_suffix_array_has_stable_order_and_correct_lcp(strings):
    data, offsets = flatten(pa.array(strings, pa.binary()))
    array = SuffixArray.build(data, offsets[:-1], offsets[1:])
    assert array.order.tolist() == sorted(range(len(strings)), key=strings.__getitem__)
    adjacent_pairs = zip(sorted(strings), sorted(strings)[1:])
    assert array.common.tolist() == [
        len(os.path.commonprefix(pair)) for pair in adjacent_pairs
    ]


def test_hash_collisions_are_detected():
    # With base 1, the hash of a string is the sum of its bytes, so anagrams collide.
    data, offsets = flatten(pa.array([b"ba", b"ab"]))
    with pytest.raises(ArithmeticError):
        SuffixArray.build(data, offsets[:-1], offsets[1:], bases=[1])
    array = SuffixArray.build(data, offsets[:-1], offsets[1:], bases=[1, *HASH_BASES])
    assert (array.order.tolist(), array.common.tolist()) == ([1, 0], [0])


@given(BYTE_STRING_LISTS, st.integers(1, 6))
@settings(deadline=None)
def test_deep_nodes_group_suffixes_by_common_prefix(strings, length):
    data, offsets = flatten(pa.array(strings, pa.binary()))
    nodes = SuffixTree.build(data, offsets[:-1], offsets[1:]).deep_nodes(length)
    for string, node in zip(strings, nodes):
        matches = [
            len(other) >= length and other[:length] == string[:length]
            for other in strings
        ]
        assert (nodes == node).tolist() == matches if sum(matches) > 1 else node == -1


def test_suffix_tree_finds_repeated_substrings_of_banana():
    tree = SuffixTree.build(
        np.frombuffer(b"banana", np.uint8), np.arange(6), np.full(6, 6)
    )
    assert sorted(tree.depth) == [0, len("a"), len("na"), len("ana")]


@pytest.mark.parametrize("most_listed", [1000, 2])
def test_skewed_prefixes_are_extended_to_split_large_groups(
    spark, tiny_tasks, monkeypatch, most_listed
):
    monkeypatch.setattr(suffix_tree, "MAX_CROWDED_PREFIXES", most_listed)
    rng = random.Random(3)
    texts = [f"it was the same {prose(rng, 20)}" for _ in range(30)]
    partition = PrefixPartition.plan(documents(spark, enumerate(texts)), 13)
    tokens = WordTokens(pa.array(texts))
    assert len(set(partition.route(tokens, tokens.offsets[:-1], 4))) == 1
    assert len(set(partition.route(tokens, tokens.offsets[:-1], 13))) > 25
