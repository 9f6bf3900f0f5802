"""Small corpora for the tests. All their texts are made up."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for columns of their own.
CONFLICTING_COLUMNS = (
    "doc row file _key _rank _id count start size term position kept n_hit _sieve_hash _sieve_word0 text_hash features"
).split()


def make_df(rows: Iterable[tuple], schema: str) -> DataFrame:
    struct = StructType.fromDDL(schema)
    arrow = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return SparkSession.getActiveSession().createDataFrame(arrow, struct)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            name: lit(f"own {name}")
            for name in CONFLICTING_COLUMNS
            if name not in rows.columns
        }
    )


def documents(rows: Iterable[tuple]) -> DataFrame:
    """Rows of (doc_id, text), with extra columns whose names clash."""
    return with_conflicting_columns(make_df(rows, "doc_id long, text string"))


def random_text(random: Random, words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{random.randrange(vocabulary)}" for _ in range(words))


def edge_case_rows(random: Random) -> list[tuple]:
    """Null, empty and very long texts; null and shared ids; a repeated row."""
    repeated = (9003, random_text(random, 60))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n\x0b\x0c\r "),
        repeated,
        repeated,
        (9004, random_text(random, 50)),
        (9004, random_text(random, 70)),
        (None, random_text(random, 40)),
        (None, None),
        (9005, "ÉCOLE école Straße İ 漢字 🙂 a_b it's"),
        (-9006, random_text(random, 30_000, vocabulary=50_000)),
    ]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """The rows in any order."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
