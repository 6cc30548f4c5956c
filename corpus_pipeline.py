"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve their input columns. Null and malformed rows are handled as
documented by each stage's operator, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from latentframe.llm.jobs import SOURCE_MIXTURE, is_held_out, pack_for_training
from latentframe.llm.language import fit_language_model, filter_known_languages
from latentframe.llm.mixing import mix_sources
from latentframe.llm.near_duplicates import drop_near_duplicates
from latentframe.llm.personal_data import mask_personal_data
from latentframe.llm.tables import read_documents
from latentframe.sources.sinks import write_table
from latentframe.storage import output_folder


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or match none of the languages in the `lang` column.

    If the model learns no languages, there is nothing to match against and all documents are kept.
    """
    model = fit_language_model(docs.filter(~is_held_out()))
    return filter_known_languages(docs, model) if model.languages else docs


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingle similarity >= 80%)."""
    return drop_near_duplicates(docs)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` if present."""
    masked = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Copies keep their ID."""
    return mix_sources(docs, SOURCE_MIXTURE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including copies, and return the packed segments with their token IDs."""
    return pack_for_training(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", filter_languages),
    ("minhash_near_dedup", deduplicate),
    ("pii", mask),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing a table named after each stage under `output`."""
    docs = read_documents(spark, sf_dir)
    output_dir = output_folder(spark, output)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs
