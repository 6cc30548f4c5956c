"""Tests for toxicity scoring and language identification. Texts and insults are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from latentframe.llm import jobs
from latentframe.llm.language import (
    fit_language_model,
    identify_language,
    filter_known_languages,
)
from latentframe.llm.sampling import sample_training_texts
from latentframe.llm.string_kernel import SubsequenceKernel, _LandmarkIndex
from latentframe.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    in_order,
    prose,
    read_table_rows,
)

INSULTS = ["numbskull", "blockhead", "dimwit"]


def score_texts(spark, model, texts):
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model, "score")
    return [row.score for row in scored_df.orderBy("doc_id").collect()]


@pytest.fixture(scope="module")
def insult_model(spark):
    rng = random.Random(1)
    rows = [(prose(rng, 12), 0) for _ in range(600)]
    rows += [(f"{prose(rng, 5)} {word} {prose(rng, 5)}", 1) for word in INSULTS * 40]
    rows += [(None, 1), ("", 1), ("?!", 1), ("dimwit", None), ("dimwit", 7)]
    return fit_toxicity_model(make_df(spark, rows, "text string, toxic int"))


def test_kernel_matches_brute_force():
    kernel = SubsequenceKernel()
    strings = ["dimwit", "dimxwit", "banana", "é", "midwit"]

    def compute_subsequence_weights(string):
        padded, weights = f"^{string}$", Counter()
        for length in kernel.lengths:
            for indices in combinations(range(len(padded)), length):
                if (gap := indices[-1] - indices[0] + 1 - length) <= kernel.max_gap:
                    weights["".join(padded[idx] for idx in indices)] += (
                        kernel.decay**gap
                    )
        return weights

    features = [compute_subsequence_weights(string) for string in strings]
    gram = np.array(
        [[sum(a[key] * b[key] for key in a) for a in features] for b in features]
    )
    actual = _LandmarkIndex(kernel, pa.array(strings)).kernel_matrix(pa.array(strings))
    assert actual == pytest.approx(
        gram / np.sqrt(np.outer(gram.diagonal(), gram.diagonal()))
    )


def test_detects_obfuscated_insults(spark, insult_model):
    obfuscated = [
        "DIMWIT!",
        "d.i.m.w.i.t",
        "d i m w i t",
        "numb5skull",
        "numbxskull",
        "blockheaad",
    ]
    assert (
        min(
            score_texts(
                spark,
                insult_model,
                [f"what a {insult} you are" for insult in obfuscated],
            )
        )
        > 0.7
    )


def test_clean_and_edge_case_texts_score_low_and_long_texts_are_not_truncated(
    spark, insult_model
):
    long_text = "the harbour was calm " * 200_000
    texts = [*EDGE_CASE_TEXTS, "z" * 100_000, long_text, f"{long_text} blockhead"]
    *clean_scores, toxic_score = score_texts(spark, insult_model, texts)
    assert 0 <= min(clean_scores) and max(clean_scores) < 0.3 and 0.7 < toxic_score <= 1


@pytest.mark.parametrize(
    "rows", [[], [("fine", 0)], [("dimwit", 1)], [("fine", 0), ("!", 1)]]
)
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, rows):
    model = fit_toxicity_model(make_df(spark, rows, "text string, toxic int"))
    assert all(
        0 < score <= 0.5 for score in score_texts(spark, model, ["dimwit", None])
    )


def test_conflicting_labels_give_neutral_score(spark):
    model = fit_toxicity_model(
        make_df(spark, [("a", 0), ("a", 1)], "text string, toxic int")
    )
    assert score_texts(spark, model, ["a"]) == pytest.approx([0.5], abs=0.05)


def test_toxicity_on_held_out_documents(spark, medium):
    labels = dict(read_table_rows(medium, "labels", "doc_id", "toxic"))
    scored_rows = jobs.toxicity_scores(spark, medium).collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    )
    assert len(scored_rows) == len(read_table_rows(medium, "documents", "doc_id"))
    assert confusion_matrix[1, 1] >= 0.7 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]


def test_detects_single_insult_when_trained_on_multi_insult_texts(spark, medium):
    docs_df, labels_df = (
        spark.read.parquet(f"{medium}/{name}.parquet")
        for name in ("documents", "labels")
    )
    train_df = docs_df.join(labels_df, "doc_id")
    clean_text = (
        train_df.filter("toxic = 0 AND lang = 'en'").orderBy("doc_id").first().text
    )
    texts = [clean_text, f"{clean_text} What an idiot.", "you are scum"]
    clean_score, *toxic_scores = score_texts(spark, fit_toxicity_model(train_df), texts)
    assert clean_score < 0.3 and min(toxic_scores) > 0.7


def test_held_out_labels_do_not_leak_into_predictions(spark, small, tmp_path):
    is_held_out = jobs.is_held_out()
    relabeled_dir = str(tmp_path)
    for name, column, wrong_label in [
        ("labels", "toxic", 1),
        ("documents", "lang", "xx"),
    ]:
        df = spark.read.parquet(f"{small}/{name}.parquet")
        df = df.withColumn(
            column, when(is_held_out, wrong_label).otherwise(col(column))
        )
        df.repartition(5).write.parquet(f"{relabeled_dir}/{name}.parquet")
    for job in (jobs.toxicity_scores, jobs.document_languages):
        assert in_order(job(spark, relabeled_dir).collect()) == in_order(
            job(spark, small).collect()
        )


def test_training_sample_respects_size_limits(spark):
    rows = [(f"text {number:04}", "many") for number in range(100)] + [
        ("x" * 60, "long")
    ]
    rows += [
        ("y" * 60, "long"),
        ("z" * 200, "long"),
        ("twice", "few"),
        ("twice", "few"),
    ]
    sample_df = sample_training_texts(
        make_df(spark, rows, "text string, kind string"), "kind", 5, 100
    )
    assert Counter(row.label for row in sample_df.collect()) == {
        "many": 5,
        "long": 1,
        "few": 1,
    }


def test_identifies_languages_of_held_out_documents(spark, medium):
    lang_by_id = dict(read_table_rows(medium, "documents", "doc_id", "lang"))
    quality_by_id = dict(read_table_rows(medium, "labels", "doc_id", "quality"))
    held_out = jobs.document_languages(spark, medium).filter("held_out").collect()
    assert np.mean([row.lang_pred == lang_by_id[row.doc_id] for row in held_out]) > 0.98
    assert (
        np.mean([row.rejected for row in held_out if quality_by_id.get(row.doc_id)])
        < 0.02
    )


def test_unknown_languages_are_rejected(spark, medium):
    docs_df = spark.read.parquet(f"{medium}/documents.parquet")
    model = fit_language_model(docs_df.filter("lang != 'es'"))
    assert model.languages == ["de", "en", "fr"] and model.centroids.shape[1] > 3
    output_counts = Counter(
        row.lang for row in filter_known_languages(docs_df, model).collect()
    )
    input_counts = Counter(row.lang for row in docs_df.collect())
    assert (
        output_counts["es"] < 0.1 * input_counts["es"]
        and output_counts["fr"] > 0.95 * input_counts["fr"]
    )


def test_language_identification_handles_edge_case_texts(spark):
    rng = random.Random(2)
    alphabets = {"latin": "abcde", "greek": "αβγδε", None: "xyz"}
    rows = [
        (prose(rng, 60, alphabet), lang)
        for lang, alphabet in list(alphabets.items()) * 20
    ]
    rows += [(None, "textless"), ("1", "letterless")]
    model = fit_language_model(make_df(spark, rows, "text string, lang string"))
    prefixed_greek = prose(rng, 500, "xyz") + " " + prose(rng, 200_000, "ΑΒΓΔΕ")
    texts = [None, "", "12 ½ 😀", prose(rng, 50, "abcde"), prefixed_greek, "ж"]
    result_df = identify_language(documents(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    predictions = [row.language for row in result_df.collect()]
    assert predictions[:3] == [("und", 0.0, True)] * 3
    assert [
        (prediction.lang, prediction.rejected) for prediction in predictions[3:]
    ] == [
        ("latin", False),
        ("greek", False),
        ("greek", True),
    ]
    assert all(0 <= prediction.score <= 1 for prediction in predictions)
