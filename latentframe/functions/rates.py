"""Column expressions for thresholding, confusion matrix metrics and percentage formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    try_divide,
    when,
)


def above_threshold(score: Column, threshold: float = 0.5) -> Column:
    """Return 1 where the score is strictly above the threshold, else 0."""
    return (score > threshold).cast("int")


def confusion_counts(prediction: Column, label: Column) -> list[Column]:
    """Build the aggregates `tp`, `fp`, `fn` and `tn`, with 1 as the positive label."""
    outcomes = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
    return [
        count_if((prediction == predicted) & (label == actual)).alias(name)
        for name, (predicted, actual) in outcomes.items()
    ]


def confusion_rates(pr_starts_at_one: bool = False) -> dict[str, Column]:
    """Compute `n_examples`, `accuracy`, `area_pr` and `area_roc` from the confusion counts.

    With hard predictions, each curve has one interior point. The precision-recall curve starts at
    that point's precision or, with `pr_starts_at_one`, at 1 as in early Spark releases. Areas are
    null unless both classes are present.
    """
    tp, fp, fn, tn = (col(name) for name in ("tp", "fp", "fn", "tn"))
    n_examples = tp + fp + fn + tn
    recall = try_divide(tp, tp + fn)
    specificity = try_divide(tn, tn + fp)
    prevalence = try_divide(tp + fn, n_examples)
    precision = coalesce(try_divide(tp, tp + fp), prevalence)
    start = lit(1.0) if pr_starts_at_one else precision
    interior = when(tp + fp > 0, precision).otherwise(start)
    area_pr = (
        recall * (start + interior) / 2 + (1 - recall) * (interior + prevalence) / 2
    )
    return {
        "n_examples": n_examples,
        "accuracy": try_divide(tp + tn, n_examples),
        "area_pr": when(tn + fp > 0, area_pr),
        "area_roc": (recall + specificity) / 2,
    }


def format_percent(rate: Column) -> Column:
    """Format a rate as a percentage with four decimal places, e.g. '70.0000%'."""
    return concat((rate * 100).cast("decimal(18,4)").cast("string"), lit("%"))


def format_ratio_as_percent(numerator: Column, denominator: Column) -> Column:
    """Apply `format_percent` to a count ratio, rounding half up without floating-point error."""
    numerator = numerator.cast("decimal(20,0)")
    denominator = denominator.cast("decimal(20,0)")
    millionths = call_function(
        "div", numerator * 2_000_000 + denominator, denominator * 2
    )
    return format_percent(millionths / 1_000_000)
