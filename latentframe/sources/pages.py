"""Labelled web pages: quoted, tab-separated lines with a category, features and a 0/1 label."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    left,
    length,
    lit,
    replace,
    split,
    substring_index,
    when,
)

from latentframe import report
from latentframe.functions.columns import with_columns_evaluated_once
from latentframe.functions.text import (
    NUMBER_PATTERN,
    matches_fully,
    split_fields,
    unquote,
)
from latentframe.functions.vectors import is_finite
from latentframe.operators.blocks import Blocks
from latentframe.sources.inputs import Inputs
from latentframe.sources.lines import read_lines
from latentframe.storage import materialize

# Field order: URL, page number, text, category, features, label.
CATEGORY_FIELD_INDEX = 3
N_FEATURES = 22
MISSING_VALUE_MARKER = "?"
EXAMPLE_FIELDS = ["category", "label", "features"]


def parse_page_lines(
    lines: DataFrame, n_features: int | None = N_FEATURES
) -> DataFrame:
    """Parse lines into `category`, `label` and `features`, with a validation `status`.

    Rows whose status is not 'ok' keep their raw text instead. Quotes are stripped and do not
    escape delimiters. Missing features (`?`) are imputed as 0. If `n_features` is None, any
    nonzero number of features is accepted.
    """
    # The page text can be long, so only parse the short tail after the category.
    head = split_fields(col("line"), "\t", limit=CATEGORY_FIELD_INDEX + 2)
    parsed = lines.withColumn("head", head)
    parsed = with_columns_evaluated_once(
        parsed,
        category=unquote(get("head", CATEGORY_FIELD_INDEX)),
        tail=unquote(get("head", CATEGORY_FIELD_INDEX + 1)),
    )
    tail = col("tail")
    label = substring_index(tail, "\t", -1)
    raw_features = left(tail, length(tail) - length(label) - 1)
    quantifier = "++" if n_features is None else f"{{{n_features}}}+"
    is_numeric = matches_fully(
        tail, rf"(?:(?:{NUMBER_PATTERN}|\{MISSING_VALUE_MARKER})\t){quantifier}[^\t]*"
    )
    features = split(
        replace(raw_features, lit(MISSING_VALUE_MARKER), lit("0")), "\t"
    ).cast("array<double>")
    parsed = with_columns_evaluated_once(
        parsed,
        features=when(is_numeric, features),
        label=when(label.isin("0", "1"), label.cast("int")),
    )
    has_valid_features = col("features").isNotNull() & is_finite(col("features"))
    status = (
        when(
            has_valid_features, when(col("label").isNull(), "bad_label").otherwise("ok")
        )
        .when(matches_fully(tail, rf"(?:[^\t]*+\t){quantifier}[^\t]*"), "bad_feature")
        .otherwise("bad_width")
    )
    is_valid = col("status") == "ok"
    fields = [when(is_valid, col(name)).alias(name) for name in EXAMPLE_FIELDS]
    rejected_text = when(~is_valid, col("line")).alias("line")
    return with_columns_evaluated_once(parsed, status=status).select(
        "line_no", "status", *fields, rejected_text
    )


def rejected_pages(parsed: DataFrame) -> DataFrame:
    """Return the line number, status and raw text of each malformed line."""
    return parsed.filter(col("status") != "ok").select("line_no", "status", "line")


def select_valid_examples(parsed: DataFrame) -> DataFrame:
    """Return the line number, category, label and features of each valid line."""
    return parsed.filter(col("status") == "ok").select("line_no", *EXAMPLE_FIELDS)


def read_examples(
    spark: SparkSession, inputs: Inputs, n_features: int, in_order: bool = False
) -> DataFrame:
    """Read the valid examples for single-pass jobs. See `read_lines` for `in_order`."""
    lines = read_lines(spark, inputs, "page_lines", in_order)
    return select_valid_examples(parse_page_lines(lines, n_features))


def materialize_examples(
    spark: SparkSession, inputs: Inputs, n_features: int
) -> DataFrame:
    """Parse and checkpoint the valid examples, and log the number of skipped lines."""
    lines = read_lines(spark, inputs, "page_lines")
    examples = materialize(select_valid_examples(parse_page_lines(lines, n_features)))
    report.log_value("skipped lines", lines.count() - examples.count())
    return examples


@contextmanager
def cached_examples(
    spark: SparkSession, inputs: Inputs, n_features: int, **columns: Column
) -> Iterator[Blocks]:
    """Yield the valid examples as cached blocks, and log the number of skipped lines."""
    lines = read_lines(spark, inputs, "page_lines")
    examples = select_valid_examples(parse_page_lines(lines, n_features))
    with example_blocks(examples, n_features, **columns).cached() as blocks:
        report.log_value("skipped lines", lines.count() - blocks.n_rows)
        yield blocks


def example_blocks(examples: DataFrame, n_features: int, **columns: Column) -> Blocks:
    """Build `Blocks` of the label, features and any extra columns for training and tuning."""
    return Blocks(
        examples.withColumns(columns).select("label", "features", *columns), n_features
    )
