"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from latentframe.frames import create_local_dataframe

# Column names the operators use internally, added to inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "row key digest size node root label shard home first copies place draw score signals level "
    "stratum group kept language spans"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34",
    "naïve café 😀 日本語",
    "a b c",
    "\0 \0",
]


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a multi-partition DataFrame, adding columns with edge-case names and types."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    extra_columns["odd.name"] = create_map(lit("a"), lit(1))
    return (
        create_local_dataframe(spark, rows, schema)
        .repartition(3)
        .withColumns(extra_columns)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string")


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    word_chars = (rng.choices(alphabet, k=rng.randint(2, 7)) for _ in range(n_words))
    return " ".join(map("".join, word_chars))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split(" ")
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = prose(rng, 1)
    return " ".join(tokens)


def component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null id in each row's connected component. Edges use row indices."""
    components = [{idx} for idx in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            for idx in components[left]:
                components[idx] = components[left]
    non_null_ids = [
        [ids[idx] for idx in component if ids[idx] is not None]
        for component in components
    ]
    return [min(member_ids, default=None) for member_ids in non_null_ids]


def in_order(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
