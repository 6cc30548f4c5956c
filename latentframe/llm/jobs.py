"""Jobs that run each corpus operator on a table directory and return compact, auditable results.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic)
and `embeddings` (vec_id, embedding). Models are trained on two thirds of the documents, and the
`held_out` column flags the remainder for evaluation.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    transform,
)

from latentframe.llm import quality
from latentframe.llm.expressions import split_words
from latentframe.llm.language import fit_language_model, identify_language
from latentframe.llm.minhash import MinHash
from latentframe.llm.mixing import Mixture, plan_mix
from latentframe.llm.near_duplicates import find_near_duplicates
from latentframe.llm.packing import pack_documents
from latentframe.llm.personal_data import RECOGNIZERS, find_personal_data
from latentframe.llm.sampling import downsample_by_label
from latentframe.llm.similar_vectors import find_similar_vectors
from latentframe.llm.suffix_array import remove_repeated_bytes
from latentframe.llm.suffix_tree import remove_repeated_passages
from latentframe.llm.tables import (
    materialize_and_join_lookup,
    read_documents,
    checkpoint_and_release_shuffles,
)
from latentframe.llm.toxicity import (
    ToxicityTrainingConfig,
    fit_toxicity_model,
    score_toxicity,
)
from latentframe.sources.inputs import Inputs, locate

SOURCE_MIXTURE = Mixture(weights=(5, 2, 1))
TOKENIZER_NAME = "byte_bpe_50k.json"


def is_held_out() -> Column:
    """Check whether a document is in the one-third holdout set. False for a null ID."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def toxicity_scores(
    spark: SparkSession, inputs: Inputs, *, threshold: float = 0.7
) -> DataFrame:
    """Train the toxicity model on labelled documents and score every document."""
    labels = spark.read.parquet(locate(inputs, "labels")).select("doc_id", "toxic")
    labels = labels.dropna().filter(~is_held_out())
    sampled_labels = downsample_by_label(
        labels, "toxic", "doc_id", ToxicityTrainingConfig().max_texts
    )
    docs = read_documents(spark, inputs).select("doc_id", "text")
    scored = score_toxicity(
        docs,
        fit_toxicity_model(
            checkpoint_and_release_shuffles(
                materialize_and_join_lookup(docs, sampled_labels, ["doc_id"])
            )
        ),
        "score",
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def document_languages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Train a language identifier on tagged documents and predict every document's language."""
    docs = read_documents(spark, inputs)
    return identify_language(
        docs, fit_language_model(docs.filter(~is_held_out()))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
        "language.rejected",
    )


def embedding_duplicates(
    spark: SparkSession, inputs: Inputs, *, min_cosine: float = 0.9
) -> DataFrame:
    """Cluster embeddings by cosine similarity and flag one representative per cluster."""
    return find_similar_vectors(
        spark.read.parquet(locate(inputs, "embeddings")), min_cosine
    )


def near_duplicate_documents(
    spark: SparkSession, inputs: Inputs, *, minhash: MinHash = MinHash(shingle_words=4)
) -> DataFrame:
    """Cluster documents by shingle similarity and flag one representative per cluster."""
    return find_near_duplicates(read_documents(spark, inputs), minhash)


def source_mix(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Weight the sources 5, 2 and 1 in turn and return the sampled word count per document."""
    plan = plan_mix(read_documents(spark, inputs), SOURCE_MIXTURE)
    n_sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "copies"
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return segments of 2,048-token sequences. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(docs, os.path.join(directory, TOKENIZER_NAME), separator_id=1)


def packed_pieces(
    spark: SparkSession, inputs: Inputs, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences and return each segment's position and checksum."""
    segments = pack_for_training(read_documents(spark, inputs), tokenizer_dir)
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def personal_data_spans(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the PII spans in each document, with counts and a digest of the base spans."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return array_size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    pii_df = find_personal_data(read_documents(spark, inputs), name="found")
    base_spans = F.filter("found", lambda span: span["is_base"])
    return pii_df.select(
        "doc_id",
        *[count_spans(r.kind).alias(f"n_{r.kind}") for r in RECOGNIZERS if r.is_base],
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def quality_verdicts(
    spark: SparkSession, inputs: Inputs, *, stratum: str = "lang"
) -> DataFrame:
    """Calibrate quality rules per stratum on documents labelled good, then evaluate all of them."""
    signals_df = quality.measure_quality(read_documents(spark, inputs))
    signals_df = checkpoint_and_release_shuffles(
        signals_df.select("doc_id", col(stratum).alias("stratum"), "signals")
    )
    labels = spark.read.parquet(locate(inputs, "labels"))
    calibration_df = signals_df.join(
        labels.filter(col("quality") == 1), "doc_id", "semi"
    ).distinct()
    evaluated_df = quality.apply_quality_rules(
        signals_df, quality.calibrate(calibration_df, "stratum"), "stratum"
    )
    count_fields = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = array_join("broken_rules", ",").alias("broken_rules")
    return evaluated_df.select(
        "doc_id",
        *[f"signals.{name}" for name in count_fields],
        "base_failed",
        "kept",
        failed_rules,
    )


def repeated_bytes(
    spark: SparkSession, inputs: Inputs, *, min_bytes: int = 50
) -> DataFrame:
    """Remove byte strings seen in earlier documents and return counts and a digest of the rest."""
    return remove_repeated_bytes(read_documents(spark, inputs), min_bytes).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        array_size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(
    spark: SparkSession, inputs: Inputs, *, min_words: int = 13
) -> DataFrame:
    """Remove passages seen in earlier documents and return counts and a digest of kept words."""
    n_removed = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_passages(read_documents(spark, inputs), min_words).select(
        "doc_id",
        "n_words",
        n_removed.alias("n_removed"),
        sha2(concat_ws(" ", split_words(col("text"))), 256).alias("kept_sha256"),
    )
