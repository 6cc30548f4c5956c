"""Jobs that train one page classifier and return its parameters or predictions."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from latentframe.frames import create_local_dataframe
from latentframe.operators.blocks import Block, Blocks, map_blocks
from latentframe.operators.linear import (
    LOGISTIC,
    SVM,
    Descent,
    LinearModel,
    Run,
    fit_descents,
    fit_logistic_optimum,
)
from latentframe.operators.naive_bayes import NaiveBayes, feature_totals
from latentframe.operators.scaling import fit_scaler
from latentframe.operators.trees import Tree, fit_tree
from latentframe.sources.inputs import Inputs, table_path
from latentframe.sources.pages import (
    N_FEATURES,
    cached_examples,
    read_examples,
    materialize_examples,
)
from latentframe.sources.sinks import write_table
from latentframe.storage import output_folder

MODEL_TABLES = {
    "logistic": "logistic_model",
    "bayes": "naive_bayes_model",
    "tree": "tree_model",
}
PREDICTION_SCHEMAS = {
    "bayes": "bayes_prediction int",
    "tree": "tree_leaf int, tree_prediction int",
}


def logistic_weights(
    spark: SparkSession,
    inputs: Inputs,
    *,
    descent: Descent = LOGISTIC,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Train logistic regression with full-batch gradient descent on standardized features."""
    return _train_linear_weights(spark, inputs, descent, n_features)


def svm_weights(
    spark: SparkSession,
    inputs: Inputs,
    *,
    descent: Descent = SVM,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Train a linear SVM with full-batch gradient descent on standardized features."""
    return _train_linear_weights(spark, inputs, descent, n_features)


def logistic_optimum(
    spark: SparkSession,
    inputs: Inputs,
    *,
    l2: float = 0.01,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Train L2-regularized logistic regression to convergence, with no step size to tune."""
    with cached_examples(spark, inputs, n_features) as blocks:
        model, objective = fit_logistic_optimum(blocks, fit_scaler(blocks), l2)
    rows = [
        (*weight, objective, blocks.n_rows)
        for weight in enumerate(model.weights)
        if blocks.n_rows
    ]
    return create_local_dataframe(
        spark,
        rows,
        "feature_idx int, weight double, objective double, n_examples bigint",
    )


def naive_bayes_model(
    spark: SparkSession,
    inputs: Inputs,
    *,
    smoothing: float = 1.0,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Train multinomial naive Bayes and return the prior and likelihoods of each observed label."""
    totals = feature_totals(read_examples(spark, inputs, n_features))
    model = NaiveBayes.from_frame(totals, n_features, smoothing)
    labels = model.counts.nonzero()[0]
    rows = [
        (
            label,
            feature_idx,
            model.counts[label],
            model.priors(len(labels))[label],
            likelihood,
        )
        for label in labels
        for feature_idx, likelihood in enumerate(model.likelihoods[label])
    ]
    return create_local_dataframe(
        spark,
        rows,
        "label int, feature_idx int, n_examples bigint, prior double, likelihood double",
    )


def decision_tree_model(
    spark: SparkSession, inputs: Inputs, *, depth: int = 5, n_features: int = N_FEATURES
) -> DataFrame:
    """Train a decision tree with entropy impurity on unscaled features and return its nodes."""
    return fit_tree(materialize_examples(spark, inputs, n_features), depth).to_frame(
        spark
    )


def predict_page_labels(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output: str | None = None,
    descent: Descent = LOGISTIC,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Train a logistic model, save it as `logistic_model`, and apply it with `score_pages`."""
    folder = output_folder(spark, output)
    with cached_examples(spark, inputs, n_features) as blocks:
        model = _fit_standardized(blocks, descent)
    write_table(model.to_frame(spark).coalesce(1), folder, MODEL_TABLES["logistic"])
    return score_pages(spark, inputs, model=folder)


def score_pages(spark: SparkSession, inputs: Inputs, *, model: str) -> DataFrame:
    """Predict each page's probability and 0/1 label using the logistic model saved at `model`."""
    classifier = LinearModel.from_frame(
        spark.read.parquet(table_path(model, MODEL_TABLES["logistic"]))
    )
    examples = read_examples(spark, inputs, classifier.encoder.width, in_order=True)
    return classifier.transform(examples.drop("category"))


def label_pages_from_saved_models(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output: str | None = None,
    depth: int = 5,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Train naive Bayes and a decision tree, save both, and apply them with `label_pages`."""
    folder = output_folder(spark, output)
    examples = materialize_examples(spark, inputs, n_features)
    write_table(feature_totals(examples), folder, MODEL_TABLES["bayes"])
    nodes = (
        fit_tree(examples, depth)
        .to_frame(spark)
        .withColumn("n_features", lit(n_features))
    )
    write_table(nodes.coalesce(1), folder, MODEL_TABLES["tree"])
    return label_pages(spark, inputs, model=folder)


def label_pages(
    spark: SparkSession,
    inputs: Inputs,
    *,
    model: str,
    kinds: Sequence[str] = ("bayes", "tree"),
) -> DataFrame:
    """Classify each page using the naive Bayes model, decision tree or both saved at `model`.

    Pages must have the same feature count as the training data. Ties predict 0.
    """
    model_dfs = {
        kind: spark.read.parquet(table_path(model, MODEL_TABLES[kind]))
        for kind in kinds
    }
    n_features_exprs = {"bayes": F.max("feature_idx") + 1, "tree": F.max("n_features")}
    n_features = model_dfs[kinds[0]].agg(n_features_exprs[kinds[0]]).first()[0] or 0
    bayes = (
        NaiveBayes.from_frame(model_dfs["bayes"], n_features)
        if "bayes" in kinds
        else None
    )
    tree = Tree.from_frame(model_dfs["tree"]) if "tree" in kinds else None

    def predict(block: Block) -> dict[str, np.ndarray]:
        columns = {}
        if bayes:
            columns["bayes_prediction"] = bayes.likeliest_seen_label(block)
        if tree:
            columns["tree_leaf"] = tree.leaves(block)
            columns["tree_prediction"] = (tree.score(block) > 0).astype(int)
        return columns

    examples = read_examples(spark, inputs, n_features, in_order=True).filter(
        lit(n_features > 0)
    )
    return map_blocks(
        examples.drop("category"),
        predict,
        ", ".join(PREDICTION_SCHEMAS[kind] for kind in model_dfs),
    )


def _fit_standardized(blocks: Blocks, descent: Descent) -> LinearModel:
    return fit_descents(blocks, {descent: Run(descent, fit_scaler(blocks))})[descent]


def _train_linear_weights(
    spark: SparkSession, inputs: Inputs, descent: Descent, n_features: int
) -> DataFrame:
    with cached_examples(spark, inputs, n_features) as blocks:
        model = _fit_standardized(blocks, descent)
    rows = [
        (*weight, model.iterations)
        for weight in enumerate(model.weights)
        if blocks.n_rows
    ]
    return create_local_dataframe(
        spark, rows, "feature_idx int, weight double, iterations int"
    )
