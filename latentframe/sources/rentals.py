"""Hourly bicycle rental logs: headerless CSV records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, greatest, split, when

from latentframe.functions.columns import with_columns_evaluated_once
from latentframe.functions.text import (
    DATE_PATTERN,
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    matches_fully,
)

# Record fields, in file order.
CATEGORY_FIELDS = [
    "season",
    "yr",
    "mnth",
    "hr",
    "holiday",
    "weekday",
    "workingday",
    "weathersit",
]
READING_FIELDS = ["temp", "atemp", "hum", "windspeed"]
RENTAL_FIELDS = [
    "instant",
    "dteday",
    *CATEGORY_FIELDS,
    *READING_FIELDS,
    "casual",
    "registered",
    "cnt",
]

# (regex, SQL type) pairs. Fields not listed in FIELD_TYPES default to INTEGER.
INTEGER = INTEGER_PATTERN, "bigint"
NUMBER = NUMBER_PATTERN, "double"
DATE = DATE_PATTERN, "date"
FIELD_TYPES = {"dteday": DATE, **dict.fromkeys(READING_FIELDS, NUMBER)}


def parse_rental_lines(lines: DataFrame) -> DataFrame:
    """Add typed columns and `is_valid`, which is true if all fields parse and none are extra."""
    field_specs = [FIELD_TYPES.get(name, INTEGER) for name in RENTAL_FIELDS]
    # One regex for the whole line is several times cheaper than one per field.
    is_well_formed = matches_fully(
        col("line"), ",".join(pattern for pattern, _ in field_specs) + ",*"
    )
    typed_columns = {
        name: get("fields", index).try_cast(sql_type)
        for index, (name, (_, sql_type)) in enumerate(zip(RENTAL_FIELDS, field_specs))
    }
    parsed = with_columns_evaluated_once(
        lines.withColumn("fields", when(is_well_formed, split("line", ","))),
        **typed_columns
    )
    is_valid = greatest(*map(F.abs, READING_FIELDS)) < float("inf")
    for name in RENTAL_FIELDS:
        is_valid &= col(name).isNotNull()
    return parsed.withColumn("is_valid", is_valid).drop("fields")
