"""Jobs for hourly bicycle rental logs, from parsing to demand regression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    max_by,
    stddev_samp,
    struct,
    try_add,
    try_sum,
    when,
)

from latentframe import report
from latentframe.frames import create_local_dataframe, total
from latentframe.functions.columns import with_columns_evaluated_once
from latentframe.functions.text import split_fields
from latentframe.operators.blocks import Blocks
from latentframe.operators.categories import (
    category_index,
    collect_category_levels,
    level_index,
    one_hot,
)
from latentframe.operators.joins import lookup_join
from latentframe.operators.regression import (
    MixedInputs,
    error_metrics,
    fit_ridge,
    with_prediction,
)
from latentframe.operators.splits import RandomSplit
from latentframe.sources.deliveries import append_new_lines
from latentframe.sources.inputs import Inputs
from latentframe.sources.lines import (
    LINE_COLUMNS,
    LINE_ID_COLUMNS,
    read_deliveries,
    read_lines,
)
from latentframe.sources.rentals import (
    CATEGORY_FIELDS,
    READING_FIELDS,
    RENTAL_FIELDS,
    parse_rental_lines,
)
from latentframe.sources.sinks import write_table
from latentframe.storage import materialize, output_folder

# A standard deviation of daily residuals below this value is only rounding error.
MIN_DEVIATION = 1e-6


def rental_season_index(
    spark: SparkSession, inputs: Inputs, *, field: int = 2
) -> DataFrame:
    """Index the distinct values of a field (season by default) in byte order, with line counts.

    Raw values are read from every line that has enough fields, whether or not it is valid.
    """
    field_name = RENTAL_FIELDS[field]
    lines = read_lines(spark, inputs, "rental_lines", in_order=False)
    values = with_columns_evaluated_once(
        lines, **{field_name: get(split_fields(col("line"), ","), field)}
    )
    index = category_index(values.filter(col(field_name).isNotNull()), field_name)
    report.log_value("skipped lines", lines.count() - total(index, "n_rows"))
    return index.select(field_name, "category_index", col("n_rows").alias("n_lines"))


def ingest_rental_records(
    spark: SparkSession, inputs: Inputs, *, output: str | None = None
) -> DataFrame:
    """Parse rental lines into the `rentals` table and write invalid lines to `quarantine`.

    `total_matches` indicates whether a record's casual and registered rentals sum to its total.
    Later runs with the same `output` append only new lines. Returns all records stored so far.
    """
    folder = output_folder(spark, output)
    parsed = materialize(
        parse_rental_lines(read_deliveries(spark, inputs, "rental_lines"))
    )
    rejected = parsed.filter(~col("is_valid")).select(*LINE_COLUMNS, *LINE_ID_COLUMNS)
    total_matches = try_add("casual", "registered").eqNullSafe(col("cnt"))
    records = parsed.filter("is_valid").select(
        "line_no",
        "file_name",
        *RENTAL_FIELDS,
        total_matches.alias("total_matches"),
        *LINE_ID_COLUMNS
    )
    records, rejected = append_new_lines(
        {"rentals": records, "quarantine": rejected}, folder
    )
    report.log_value("quarantined lines", rejected.count())
    return records.drop(*LINE_ID_COLUMNS)


def rental_feature_vectors(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build a feature vector for each valid record, labelled with its total rentals.

    The features are the one-hot encoded calendar and weather categories, followed by the four
    weather readings.
    """
    records = _load_valid_records(spark, inputs)
    one_hot_vectors = [
        one_hot(level_index(col(name), levels, "bigint"), len(levels))
        for name, levels in collect_category_levels(records, CATEGORY_FIELDS).items()
    ]
    features = concat(*one_hot_vectors, array(*READING_FIELDS)).alias("features")
    return records.select("line_no", col("cnt").cast("double").alias("label"), features)


def rental_demand_regression(
    spark: SparkSession,
    inputs: Inputs,
    *,
    l2: float = 0.001,
    split: RandomSplit = RandomSplit()
) -> DataFrame:
    """Fit a ridge regression on calendar and weather features and predict test set rentals."""
    numeric_features = array(*READING_FIELDS).alias("features")
    records = _load_valid_records(spark, inputs).select(
        "line_no", "cnt", numeric_features, *CATEGORY_FIELDS
    )
    train, test = split.sides(records, "line_no")
    encoding = MixedInputs.from_counts(
        len(READING_FIELDS), collect_category_levels(train, CATEGORY_FIELDS)
    )
    with Blocks(
        train.withColumnRenamed("cnt", "label"), len(RENTAL_FIELDS)
    ).cached() as train_blocks:
        if not train_blocks.n_rows:
            return create_local_dataframe(
                spark, [], "line_no bigint, cnt bigint, prediction double"
            )
        weights = fit_ridge(train_blocks, encoding, l2)
    predictions = materialize(with_prediction(test, encoding, weights))
    report.log_table(
        "test error", predictions.agg(*error_metrics(col("prediction"), col("cnt")))
    )
    return predictions


def rental_unusual_days(
    spark: SparkSession,
    inputs: Inputs,
    *,
    output: str | None = None,
    threshold: float = 3.0
) -> DataFrame:
    """Write the `rental_days` table, flagging days of unusually high or low demand in each area.

    Each file represents one area, and duplicate hours keep the last line. Expected hourly demand
    is the mean for that hour over days with the same year, season and working-day flag. A day's
    `z_score` is its residual (actual minus expected) divided by the standard deviation of the
    area's daily residuals, or null if they have no variance.
    """
    lines = read_lines(spark, inputs, "rental_lines")
    parsed = parse_rental_lines(lines).filter("is_valid")
    latest = max_by(struct("yr", "season", "workingday", "cnt"), "line_no").alias(
        "latest"
    )
    hourly = parsed.groupBy("file_name", "dteday", "hr").agg(
        latest, count("*").alias("n_lines")
    )
    hourly = materialize(
        hourly.select("file_name", "dteday", "hr", "latest.*", "n_lines")
    )
    report.log_value("skipped lines", lines.count() - total(hourly, "n_lines"))

    baseline_keys = ["file_name", "yr", "season", "workingday", "hr"]
    baselines = materialize(
        hourly.groupBy(*baseline_keys).agg(avg("cnt").alias("expected"))
    )
    daily = lookup_join(hourly, baselines, baseline_keys).groupBy("file_name", "dteday")
    sums = [try_sum(name).alias(name) for name in ("cnt", "expected")]
    daily = materialize(daily.agg(count("*").alias("n_hours"), *sums))

    residual = col("cnt") - col("expected")
    stddev = col("deviation")
    area_stddevs = daily.groupBy("file_name").agg(
        stddev_samp(residual).alias("deviation")
    )
    z_score = when(stddev >= MIN_DEVIATION, residual / stddev)
    is_unusual = coalesce(F.abs(z_score) > threshold, lit(False))
    flagged = lookup_join(daily, area_stddevs, ["file_name"])
    flagged = flagged.withColumns({"z_score": z_score, "is_unusual": is_unusual}).drop(
        "deviation"
    )
    return write_table(flagged, output_folder(spark, output), "rental_days")


def _load_valid_records(spark: SparkSession, inputs: Inputs) -> DataFrame:
    records = parse_rental_lines(read_lines(spark, inputs, "rental_lines")).filter(
        "is_valid"
    )
    return materialize(
        records.select("line_no", "cnt", *CATEGORY_FIELDS, *READING_FIELDS)
    )
