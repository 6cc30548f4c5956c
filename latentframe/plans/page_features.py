"""Jobs that preprocess and profile the features of labelled pages."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    collect_list,
    count,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
)

from latentframe import report
from latentframe.frames import create_local_dataframe
from latentframe.functions.vectors import clip_negative, equal_up_to_sign
from latentframe.operators.categories import with_one_hot
from latentframe.operators.decomposition import ScatterMatrix, tall_skinny_svd
from latentframe.operators.scaling import column_summary, fit_scaler
from latentframe.sources.inputs import Inputs
from latentframe.sources.lines import read_lines
from latentframe.sources.pages import (
    EXAMPLE_FIELDS,
    N_FEATURES,
    cached_examples,
    example_blocks,
    select_valid_examples,
    parse_page_lines,
    read_examples,
    rejected_pages,
    materialize_examples,
)
from latentframe.sources.sinks import write_table
from latentframe.storage import materialize, output_folder, persisted


def load_labeled_pages(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output: str | None = None,
    transform: Callable[[Column], Column] = clip_negative,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Parse page lines, writing valid records to `examples` and invalid ones to `quarantine`.

    `clipped_features` holds each feature after `transform`, which by default clips negative
    values to 0 as required by naive Bayes. Returns every line with its status.
    """
    folder = output_folder(spark, output)
    with persisted(
        parse_page_lines(read_lines(spark, inputs, "page_lines"), n_features)
    ) as parsed:
        transformed = F.transform("features", transform).alias("clipped_features")
        examples = write_table(
            select_valid_examples(parsed).select("*", transformed), folder, "examples"
        )
        rejected = write_table(rejected_pages(parsed), folder, "quarantine")
    report.log_value("quarantined lines", rejected.count())
    accepted = examples.withColumn("status", lit("ok"))
    all_records = accepted.unionByName(rejected, allowMissingColumns=True)
    return all_records.select("line_no", "status", *EXAMPLE_FIELDS, "clipped_features")


def infer_page_width(
    spark: SparkSession, inputs: Inputs, *, output: str | None = None
) -> DataFrame:
    """Infer the feature count of page lines and return summary statistics for each count found.

    The most frequent count is selected, with ties going to the largest. Matching records are
    written to `examples` and all other lines to `quarantine`. The selected count is logged; pass
    it to the classifier jobs as `n_features`.
    """
    folder = output_folder(spark, output)
    lines = read_lines(spark, inputs, "page_lines")
    examples = materialize(select_valid_examples(parse_page_lines(lines, None)))
    width = array_size("features").alias("n_features")
    exploded = examples.select(width, "label", posexplode("features"))
    feature_stats = exploded.groupBy("n_features", "pos").agg(
        count("*").alias("n_examples"),
        F.sum("label").alias("n_positive"),
        avg("col").alias("mean"),
    )
    means = sort_array(collect_list(struct("pos", "mean")))["mean"].alias("means")
    width_stats = materialize(
        feature_stats.groupBy("n_features", "n_examples", "n_positive").agg(means)
    )
    inferred_width = width_stats.agg(
        max_by("n_features", struct("n_examples", "n_features"))
    ).first()[0]

    write_table(examples.filter(width == lit(inferred_width)), folder, "examples")
    rejected = write_table(
        rejected_pages(parse_page_lines(lines, inferred_width)), folder, "quarantine"
    )
    report.log_value("chosen number of features", inferred_width)
    report.log_value("quarantined lines", rejected.count())
    return width_stats.withColumn("is_chosen", col("n_features") == lit(inferred_width))


def feature_column_summary(
    spark: SparkSession, inputs: Inputs, *, n_features: int = N_FEATURES
) -> DataFrame:
    """Compute the mean and sample variance of every page feature."""
    return column_summary(read_examples(spark, inputs, n_features))


def standardize_features(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output: str | None = None,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Standardize each feature to zero mean and unit sample variance; constant features become 0.

    Means and standard deviations are written to the `scaler` table. Load it with
    `Scaler.from_frame` to apply the same scaling to other data.
    """
    examples = materialize_examples(spark, inputs, n_features)
    scaler = fit_scaler(example_blocks(examples, n_features))
    write_table(
        scaler.to_frame(spark).coalesce(1), output_folder(spark, output), "scaler"
    )
    return scaler.transform(examples.select("line_no", "label", "features"))


def page_category_one_hot(
    spark: SparkSession, inputs: Inputs, *, n_features: int = N_FEATURES
) -> DataFrame:
    """Index the page categories in byte order and add a dense one-hot vector to each example."""
    examples = read_examples(spark, inputs, n_features, in_order=True)
    return with_one_hot(materialize(examples.select("line_no", "category")), "category")


def pca_svd_agreement(
    spark: SparkSession,
    inputs: Inputs,
    *,
    k: int = 10,
    tolerance: float = 1e-6,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Check that principal components and right singular vectors of the features agree up to sign.

    Both use the standardized features but are computed independently: PCA from the covariance
    matrix, and SVD from a QR factorization of the rows.
    """
    with cached_examples(spark, inputs, n_features) as blocks:
        scaler = fit_scaler(blocks)
        basis = ScatterMatrix(blocks, scaler).components(k).significant()
        singular_values, right_vectors = tall_skinny_svd(blocks, scaler)
    variances = basis.singular_values**2 / max(basis.n_rows - 1, 1)
    comparison = create_local_dataframe(
        spark,
        zip(range(k), variances, singular_values, basis.components, right_vectors),
        "component int, variance double, singular_value double, "
        "pca_loadings array<double>, svd_loadings array<double>",
    )
    loadings_match = equal_up_to_sign(
        col("pca_loadings"), col("svd_loadings"), tolerance
    )
    return comparison.withColumn("agrees", loadings_match)
