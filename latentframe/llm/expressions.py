"""Column expressions for texts and arrays that run without Python."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    call_function,
    coalesce,
    col,
    floor,
    get,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    transform,
    when,
)

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """A text column in which null is the empty text."""
    return coalesce(col(column), lit(""))


def sanitize_utf8(column: str = "text") -> Column:
    """A text column with U+FFFD in place of bytes that are not UTF-8, for code that decodes it."""
    return make_valid_utf8(column).alias(column)


def split_words(text: Column) -> Column:
    """The words of a text, unchanged and in order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` evaluated once, however often array functions in `body` use it."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running result of an associative operation over an array, in O(n log n) steps."""

    def widen(partial: Column, power: Column) -> Column:
        reach = call_function("shiftleft", lit(1), power)
        return transform(
            partial,
            lambda value, at: when(at < reach, value).otherwise(
                combine(get(partial, at - reach), value)
            ),
        )

    last_power = floor(log2(array_size(values) + 1)).cast("int")
    return aggregate(sequence(lit(0), last_power), values, widen)
