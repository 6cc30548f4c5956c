"""Test quality signals against reference counts and the risk guarantee of calibrated thresholds."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from latentframe.frames import create_local_dataframe
from latentframe.llm import jobs, quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    prose,
    read_table_rows,
    words,
)


def reference_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def exact_binomial_tail(successes, trials):
    """Return the binomial CDF for p = 0.05, summing the terms with exact integer arithmetic."""
    numerator = sum(
        math.comb(trials, k) * 19 ** (trials - k) for k in range(successes + 1)
    )
    return numerator / 20**trials


def test_signals_match_reference_counts(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b ", "\n", "\r\n", "é😀\t", "#<", "\x0b"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 90))) for _ in range(500)]
    long_text = prose(rng, 100_000)
    texts += [*EDGE_CASE_TEXTS, "a " * 8, "a " * 9, f"{long_text} {long_text[:500]}"]
    signals_df = quality.measure_quality(documents(spark, enumerate(texts)))
    actual = sorted(signals_df.select("doc_id", "signals").collect())
    assert [signals[:5] for _, signals in actual] == [
        reference_counts(text) for text in texts
    ]


def test_binomial_tail_is_exact(spark):
    cases = [(0, 1), (0, 90), (3, 200), (40, 40), (900, 20_000)]
    tail = quality.binomial_tail(col("k"), col("n"), 0.05)
    actual = (
        create_local_dataframe(spark, cases, "k long, n long").select(tail).collect()
    )
    assert [value for (value,) in actual] == pytest.approx(
        [exact_binomial_tail(*case) for case in cases]
    )


def test_calibration_selects_strictest_certified_level_per_stratum(spark, any_tasks):
    rng = random.Random(2)
    risk_control = quality.RiskControl()

    def make_text(n_symbols):
        return prose(rng, 100) + "#" * n_symbols

    symbol_counts = {
        "prose": [0] * 300,
        None: [rng.randint(0, 100) for _ in range(400)],
        "rare": [0] * 20,
    }
    calibration_rows = [
        (make_text(n), stratum)
        for stratum, counts in symbol_counts.items()
        for n in counts
    ]
    calibration_rows += [("too short ####", "prose")] * 50
    schema = "text string, kind string"
    levels_df = quality.calibrate(
        quality.measure_quality(make_df(spark, calibration_rows, schema)), "kind"
    )

    def get_certified_level(counts):
        thresholds = [3.0 * (0.1 / 3.0) ** (level / 20) for level in range(21)]
        rejection_counts = [
            sum(n / 100 > threshold for n in counts) for threshold in thresholds
        ]
        return (
            sum(
                exact_binomial_tail(k, len(counts)) <= 0.05 / len(symbol_counts)
                for k in rejection_counts
            )
            - 1
        )

    assert {row.stratum: row.level for row in levels_df.collect()} == {
        "prose": risk_control.top_level,
        None: get_certified_level(symbol_counts[None]),
    }
    test_rows = [
        (make_text(50), stratum) for stratum in ("prose", None, "rare", "unseen")
    ] + [(None, "rare")]
    verdicts_df = quality.apply_quality_rules(
        quality.measure_quality(make_df(spark, test_rows, schema)), levels_df, "kind"
    )
    verdicts = {
        (row.text, row.kind): (row.kept, row.broken_rules)
        for row in verdicts_df.collect()
    }
    expected = [(False, ["symbols"]), *[(True, [])] * 3, (False, [])]
    assert [verdicts[row] for row in test_rows] == expected


def test_job_keeps_high_quality_and_drops_low_quality_documents(spark, medium):
    verdicts = {
        row.doc_id: row for row in jobs.quality_verdicts(spark, medium).collect()
    }
    for doc_id, text in read_table_rows(medium, "documents", "doc_id", "text"):
        n_words, *_, n_repeated = counts = reference_counts(text)
        assert verdicts[doc_id][1:7] == (
            *counts,
            n_words < 20 or 100 * n_repeated > 30 * n_words,
        )
    labels = read_table_rows(medium, "labels", "doc_id", "quality")
    confusion = Counter(
        (label, verdicts[doc_id].kept)
        for doc_id, label in labels
        if not verdicts[doc_id].base_failed
    )
    assert confusion[1, False] <= 0.05 * confusion[1, True]
    assert confusion[0, False] > confusion[0, True]
