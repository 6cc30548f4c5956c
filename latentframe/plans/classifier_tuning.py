"""Hyperparameter tuning and validation jobs for page classifiers.

All configurations in a sweep share each pass over the examples. AUC metrics are computed from
hard 0/1 predictions.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from latentframe.frames import create_local_dataframe
from latentframe.operators.evaluation import Trial, count_outcomes
from latentframe.operators.linear import LOGISTIC, Descent, Run, fit_descents
from latentframe.operators.naive_bayes import NaiveBayes, feature_totals
from latentframe.operators.scaling import fit_scaler, fit_scalers
from latentframe.operators.splits import (
    TRAIN,
    RandomSplit,
    assign_contiguous_folds,
    training_folds,
)
from latentframe.operators.trees import fit_tree
from latentframe.plans.classifier_rates import (
    METRIC_COLUMNS,
    build_train_test_trials,
    evaluate_trials,
)
from latentframe.sources.inputs import Inputs
from latentframe.sources.pages import (
    N_FEATURES,
    cached_examples,
    example_blocks,
    materialize_examples,
)

SWEEP_VALUES = (0.001, 0.01, 0.1, 1.0, 10.0)
VALIDATION_L2S = (0.0, 0.001, 0.0025, 0.005, 0.01)
FOLD_SCHEMA = "l2 double, fold int, n_test bigint, accuracy double, is_best boolean"


def tune_logistic_parameters(
    spark: SparkSession,
    inputs: Inputs,
    *,
    iterations: Sequence[int] = (1, 5, 10, 50),
    steps: Sequence[float] = SWEEP_VALUES,
    l2s: Sequence[float] = SWEEP_VALUES,
    descent: Descent = LOGISTIC,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Sweep iterations, step size and L2 penalty one at a time, and evaluate each configuration."""
    sweeps = {"iterations": iterations, "step": steps, "l2": l2s}
    with cached_examples(spark, inputs, n_features) as blocks:
        scaler = fit_scaler(blocks)
        runs = {
            (name, float(value)): Run(replace(descent, **{name: value}), scaler)
            for name, values in sweeps.items()
            for value in values
        }
        trials = {
            setting: Trial(model)
            for setting, model in fit_descents(blocks, runs).items()
        }
        metrics = evaluate_trials(spark, blocks, "sweep string, setting double", trials)
    return metrics.select("sweep", "setting", *METRIC_COLUMNS)


def logistic_holdout_validation(
    spark: SparkSession,
    inputs: Inputs,
    *,
    l2s: Sequence[float] = VALIDATION_L2S,
    scale_on_train: bool = False,
    split: RandomSplit = RandomSplit(),
    descent: Descent = LOGISTIC,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Compute logistic regression train and test metrics for each L2 penalty on a random split.

    The scaler is fitted on all examples by default; `scale_on_train` excludes the test set.
    """
    with cached_examples(
        spark, inputs, n_features, part=split.part("line_no")
    ) as blocks:
        scaler = fit_scaler(blocks, (TRAIN,) if scale_on_train else None)
        runs = {(l2,): Run(replace(descent, l2=l2), scaler, (TRAIN,)) for l2 in l2s}
        trials = build_train_test_trials(fit_descents(blocks, runs))
        metrics = evaluate_trials(spark, blocks, "l2 double, split string", trials)
    return metrics.select("l2", "split", "n_examples", *METRIC_COLUMNS)


def logistic_five_fold_validation(
    spark: SparkSession,
    inputs: Inputs,
    *,
    l2s: Sequence[float] = VALIDATION_L2S,
    n_folds: int = 5,
    descent: Descent = LOGISTIC,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Cross-validate L2 penalties over contiguous folds, fitting scalers on training folds only.

    `is_best` marks the penalty with the most correct predictions. Ties go to the smallest penalty.
    """
    examples = materialize_examples(spark, inputs, n_features)
    if examples.count() < n_folds:
        return create_local_dataframe(spark, [], FOLD_SCHEMA)

    fold_col = assign_contiguous_folds(examples, "line_no", n_folds)
    folds = training_folds(n_folds)
    with example_blocks(examples, n_features, part=fold_col).cached() as blocks:
        scalers = fit_scalers(blocks, folds.values())
        runs = {
            (l2, fold): Run(replace(descent, l2=l2), scalers[train_folds], train_folds)
            for fold, train_folds in folds.items()
            for l2 in l2s
        }
        models = fit_descents(blocks, runs)
        trials = {
            (l2, fold): Trial(model, (fold,)) for (l2, fold), model in models.items()
        }
        outcomes = count_outcomes(blocks, trials)

    best_l2 = max(
        sorted(l2s), key=lambda l2: sum(outcomes[l2, fold].n_correct for fold in folds)
    )
    rows = [
        (l2, fold, sum(counts), counts.n_correct / sum(counts), l2 == best_l2)
        for (l2, fold), counts in outcomes.items()
    ]
    return create_local_dataframe(spark, rows, FOLD_SCHEMA)


def tree_depth_holdout(
    spark: SparkSession,
    inputs: Inputs,
    *,
    depths: Sequence[int] = (1, 2, 3, 4, 5, 10),
    split: RandomSplit = RandomSplit(),
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Compare decision tree train and test accuracy across maximum depths.

    Only the deepest tree is trained; the others are derived by truncating it.
    """
    examples = materialize_examples(spark, inputs, n_features)
    train, _ = split.sides(examples, "line_no")
    full_tree = fit_tree(train, max(depths))
    trees = {depth: full_tree.cut(depth) for depth in depths} if full_tree.nodes else {}
    trials = build_train_test_trials(
        {(depth, tree.n_leaves): tree for depth, tree in trees.items()}
    )
    blocks = example_blocks(examples, n_features, part=split.part("line_no"))
    metrics = evaluate_trials(
        spark, blocks, "max_depth int, n_leaves int, split string", trials
    )
    return metrics.select("max_depth", "split", "n_examples", "n_leaves", "accuracy")


def naive_bayes_smoothing_holdout(
    spark: SparkSession,
    inputs: Inputs,
    *,
    smoothings: Sequence[float] = (0.01, 1.0, 100.0, 10_000.0, 1_000_000.0),
    split: RandomSplit = RandomSplit(),
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Compute naive Bayes train and test metrics for each smoothing value on a random split.

    The grid is wide because smoothing acts relative to feature totals, which grow with the data.
    """
    examples = materialize_examples(spark, inputs, n_features)
    train, _ = split.sides(examples, "line_no")
    model = NaiveBayes.from_frame(feature_totals(train), n_features)
    models = {
        (smoothing,): replace(model, smoothing=smoothing) for smoothing in smoothings
    }
    trials = build_train_test_trials(models if model.counts.any() else {})
    blocks = example_blocks(examples, n_features, part=split.part("line_no"))
    metrics = evaluate_trials(spark, blocks, "smoothing double, split string", trials)
    return metrics.select("smoothing", "split", "n_examples", *METRIC_COLUMNS)
