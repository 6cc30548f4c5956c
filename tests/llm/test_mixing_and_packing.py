"""Test source mixing against exact fractions and sequence packing by round-tripping token ids."""

import os
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from latentframe.llm import jobs, tokenizing
from latentframe.llm.mixing import Mixture, mix_sources, plan_mix
from latentframe.llm.packing import assemble_sequences, first_fit, pack_documents
from latentframe.llm.tokenizing import Encoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    in_order,
    prose,
    read_table_rows,
    words,
)

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"


def make_rows_with_source():
    rng = random.Random(1)
    counts = {
        "big": 300,
        "Zed": 2,
        "": 30,
        "null": 9,
        "é": 20,
        "😀": 12,
        "～": 8,
        None: 15,
    }
    docs = [
        (prose(rng, rng.randint(1, 60)), source)
        for source in Counter(counts).elements()
    ]
    docs += [
        (None, "wordless"),
        (" ", "wordless"),
        *[(text, "big") for text in EDGE_CASE_TEXTS],
    ]
    rows = [(doc_id, *doc) for doc_id, doc in enumerate(docs)]
    return [*rows, rows[0], rows[0], (None, "no id", "big")]


def targets_by_redistribution(rows, weights):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    source_weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name or "")), cycle(weights))
    )
    capped = {}
    while True:
        uncapped = [name for name in sizes if name not in capped]
        scale = Fraction(
            sizes.total() - sum(capped.values()),
            sum(source_weights[name] for name in uncapped),
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if scale * source_weights[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return sizes, capped | {
                name: scale * source_weights[name] for name in uncapped
            }
        capped |= newly_capped


def test_mix_plan_meets_source_targets(spark, any_tasks):
    plan = plan_mix(
        make_df(spark, make_rows_with_source(), SOURCE_DOCS_SCHEMA), Mixture((5, 2, 1))
    ).collect()
    sizes, targets = targets_by_redistribution(make_rows_with_source(), (5, 2, 1))
    assert in_order(row[:3] for row in plan) == in_order(
        (doc_id, source, len(words(text)))
        for doc_id, text, source in make_rows_with_source()
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [float(target)] * len(source_rows)
        )
        assert all(
            abs(row.copies - target / (sizes[source] or 1)) < 1 for row in source_rows
        )
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows)


def test_mix_matches_planned_copies_after_repartitioning(spark):
    docs_df = make_df(spark, make_rows_with_source(), SOURCE_DOCS_SCHEMA)
    mixture = Mixture((5, 2, 1), seed=3)
    planned_copies = Counter()
    for row in plan_mix(docs_df, mixture).collect():
        planned_copies[row.doc_id] += row.copies
    mixed_df = mix_sources(docs_df.repartition(7), mixture)
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == +planned_copies


def test_named_weights_with_excess_budget_are_capped_at_max_epochs(spark):
    mixture = Mixture({"é": 1, None: 2}, budget=50, max_epochs=2)
    plan = plan_mix(
        make_df(spark, make_rows_with_source(), SOURCE_DOCS_SCHEMA), mixture
    ).collect()
    assert all(row.copies == 2 * (row.source in ("é", None)) for row in plan)


def test_mixing_job_computes_exact_targets(spark, small):
    rows = read_table_rows(small, "documents", "doc_id", "text", "source")
    targets = targets_by_redistribution(rows, (5, 2, 1))[1]
    mix = sorted(jobs.source_mix(spark, small).collect())
    assert [row.target for row in mix] == pytest.approx(
        [targets[row[2]] for row in sorted(rows)]
    )
    assert all(row.taken in range(0, 3 * row.size + 1, row.size or 1) for row in mix)


def tokenizer_path(name=jobs.TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(tokenizer_path()).read_text())


def assert_same_token_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0 　'sé😀日1.,\0à×",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
]


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
@settings(deadline=None, max_examples=300)
def test_encoder_matches_reference_tokenizer(encoder, tokenizer, texts):
    assert_same_token_ids(encoder, tokenizer, texts)


def test_encoder_is_correct_after_cache_eviction(encoder, tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 0)
    for _ in range(2):
        assert_same_token_ids(encoder, tokenizer, EDGE_CASE_TEXTS)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = tokenizer_path("word_bpe_49k.json")
    assert_same_token_ids(
        Encoder(Path(path).read_text()), Tokenizer.from_file(path), EDGE_CASE_TEXTS
    )


@given(st.lists(st.integers(1, 20), max_size=60))
def test_first_fit_tournament_tree_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_idx = next(idx for idx, load in enumerate(bin_loads) if load + length <= 20)
        expected.append((bin_idx, bin_loads[bin_idx]))
        bin_loads[bin_idx] += length
    assert first_fit(lengths, 20) == expected


def sequence_lengths(pieces):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def expected_pieces(rows, tokenizer, capacity):
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), capacity):
            yield doc_id, len(ids), start, ids[start : start + capacity].tobytes()


def test_every_token_is_packed_exactly_once(spark, any_tasks, tokenizer):
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, prose(rng, 20_000), " a" * 63, " a" * 64]
    rows = list(enumerate(texts + [prose(rng, rng.randint(1, 40)) for _ in range(200)]))
    rows += [(None, "no id"), *[(7, "the same row again")] * 50]
    packed_df = pack_documents(documents(spark, rows), tokenizer_path(), 1, capacity=64)
    pieces = packed_df.collect()
    actual = [(*piece[:3], bytes(piece.ids)) for piece in pieces]
    assert in_order(actual) == in_order(expected_pieces(rows, tokenizer, 64))
    assert max(sequence_lengths(pieces)) == 64

    unpacked = []
    for sequence in assemble_sequences(
        packed_df, padding_id=50256, capacity=64
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        unpacked += [
            (doc_id, ids[offset : offset + n].tobytes())
            for offset, n, doc_id in sequence.pieces
        ]
        assert len(ids) == 64 and set(ids[sum(n for _, n, _ in sequence.pieces) :]) <= {
            50256
        }
    assert in_order(unpacked) == in_order((piece[0], piece[3]) for piece in actual)


def test_packing_job_has_low_padding_overhead(spark, medium, tokenizer):
    pieces = jobs.packed_pieces(spark, medium).collect()
    expected = expected_pieces(
        read_table_rows(medium, "documents", "doc_id", "text"), tokenizer, 2048
    )
    assert in_order(
        (p.doc_id, p.doc_tokens, p.start, p.ids_crc32) for p in pieces
    ) == in_order((*metadata, zlib.crc32(ids)) for *metadata, ids in expected)
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 2048 and np.mean(lengths) > 0.99 * 2048


def test_duplicate_rows_do_not_skew_packing_groups(spark, tiny_tasks):
    packed_df = pack_documents(
        documents(spark, [(7, "again " * 100)] * 400), tokenizer_path(), 1
    )
    assert (
        max(Counter(row.sequence_id >> 32 for row in packed_df.collect()).values()) < 80
    )
