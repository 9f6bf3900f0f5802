"""DataFrame helpers shared by the corpus operators. All of them execute entirely in the JVM."""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Iterable, Sequence
from contextvars import copy_context
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    from_json,
    inline,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from backhaul.operators.relational import lookup_join
from backhaul.operators.sieve import BloomFilter
from backhaul.runtime import stage, staging_scope

DOC_KEY_SCHEMA = "struct<doc_id: long, text_hash: long>"


def doc_key() -> Column:
    """Build the `doc` key from the document id and a text hash, which disambiguates null and duplicate ids.

    The fields are nullable to match the schema of materialized keys. Otherwise a join with those keys would add
    a cast and reshuffle text that is already partitioned by the key.
    """
    return struct("doc_id", xxhash64("text")).cast(DOC_KEY_SCHEMA).alias("doc")


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Add the `doc` key and nest the original columns in a `row` struct to avoid name collisions."""
    return docs.select(doc_key(), struct("*").alias("row"))


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return coalesce("text", lit("")).cast("binary").alias("text")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small table embedded in the query plan. Unlike `createDataFrame`, this starts no Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(struct_type.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(struct_type)))
    )


def prefilter_by_key(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Keep rows whose key may be in the materialized `lookup_df`, using a Bloom filter to avoid a shuffle.

    False positives are possible, so an exact join must follow.
    """
    return BloomFilter.measured(lookup_df, join_key).passed(df)


def left_join_sparse(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left-join wide rows to a materialized `lookup_df` that matches few of them, without shuffling the rest.

    If `lookup_df` is too large for a Bloom filter, all rows are read and shuffled once.
    """
    bloom_filter = BloomFilter.measured(lookup_df, join_key)
    return lookup_join(bloom_filter.passed(df), lookup_df, [join_key]).unionByName(
        bloom_filter.held_back(df), allowMissingColumns=True
    )


def staged_result(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame function to stage its result and clean up any intermediate data it staged."""

    @wraps(compute)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with staging_scope(df.sparkSession):
            return caller_context.run(stage, compute(df, *args, **kwargs))

    return wrapper
