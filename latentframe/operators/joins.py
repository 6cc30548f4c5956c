"""Joins between a large, skewed fact table and a lookup table with one row per join key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, FloatType, StringType

from latentframe.frames import create_local_dataframe, total
from latentframe.limits import BROADCAST_BYTES, HOT_KEY_ROWS

MAX_HOT_KEYS = 100_000
SAMPLES_PER_SALT = 50
ROW_OVERHEAD_BYTES = 32


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join `fact_df` to `lookup_df`; `how` is 'left', 'inner', 'semi' or 'anti'.

    The lookup is broadcast only if its measured size is small enough. Otherwise both sides are
    shuffled, and hot keys are salted with a hash of the fact row to spread them across tasks.
    Detecting hot keys requires an extra scan, so materialize `fact_df` first if it is expensive.
    """
    return LookupStrategy.choose(fact_df, join_keys, can_broadcast(lookup_df)).join(
        fact_df, lookup_df, how
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of `df` is within the broadcast threshold."""
    return measure_size_bytes(df) <= BROADCAST_BYTES.of(df)


@dataclass(frozen=True)
class LookupStrategy:
    """Planning and execution of `lookup_join`, split so callers can plan on cheaper DataFrames.

    `hot_keys` is None when the lookup is small enough to broadcast.
    """

    keys: list[str]
    hot_keys: DataFrame | None

    @classmethod
    def choose(
        cls, fact_df: DataFrame, join_keys: Sequence[str], use_broadcast: bool
    ) -> "LookupStrategy":
        """Choose a broadcast or salted join, given the result of `can_broadcast` for the lookup."""
        return cls(
            list(join_keys),
            None if use_broadcast else _find_hot_keys(fact_df, join_keys),
        )

    def join(self, fact_df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        """Apply a broadcast join or a salted sort-merge join."""
        if self.hot_keys is None:
            return fact_df.join(broadcast(lookup_df), self.keys, how)
        hash_cols = [
            to_json(name) if "map<" in dtype else name for name, dtype in fact_df.dtypes
        ]
        salt = pmod(xxhash64(*hash_cols), col("_salts"))
        all_salts = explode(sequence(lit(0), col("_salts") - 1))
        salted_df = self._with_salt(fact_df, salt)
        replicated_df = self._with_salt(lookup_df, all_salts)
        return salted_df.join(
            replicated_df.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        join_condition = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in self.keys]
        joined_df = df.join(broadcast(self.hot_keys), join_condition, "left").fillna(
            {"_salts": 1}
        )
        return joined_df.select(*df.columns, salt.alias("_salt"))


def measure_size_bytes(df: DataFrame) -> int:
    """Compute the in-memory size of `df` by scanning its rows instead of using plan estimates."""
    column_sizes = [
        _value_bytes(col(field.name), field.dataType) for field in df.schema
    ]
    return total(df, sum(column_sizes, lit(ROW_OVERHEAD_BYTES).cast("bigint")))


def _value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StringType
    ):
        payload_bytes = octet_length(array_join(value, "")) + 16 * array_size(value)
    elif isinstance(data_type, ArrayType):
        payload_bytes = (4 if data_type.elementType == FloatType() else 8) * array_size(
            value
        )
    else:
        payload_bytes = lit(0)
    return 8 + coalesce(payload_bytes, lit(0))


def _find_hot_keys(fact_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the hot keys and their salt counts, collected so both join sides see the same values.

    Keys beyond `MAX_HOT_KEYS` each cover a tiny fraction of the fact rows and are not salted.
    """
    rows_per_salt = HOT_KEY_ROWS.of(fact_df)
    fraction = min(1.0, SAMPLES_PER_SALT / rows_per_salt)
    counts_df = (
        fact_df.select(*join_keys).sample(fraction, seed=0).groupBy(*join_keys).count()
    )
    n_salts = ceil(col("count") / (fraction * rows_per_salt)).alias("_salts")
    hot_keys_df = counts_df.select(
        *[col(key).alias(f"_hot_{key}") for key in join_keys], n_salts
    )
    hot_keys_df = (
        hot_keys_df.filter(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(MAX_HOT_KEYS)
    )
    return create_local_dataframe(
        fact_df.sparkSession, hot_keys_df.collect(), hot_keys_df.schema
    )
