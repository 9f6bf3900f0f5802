"""Tests that the Bloom filter has no false negatives and is sized by key count, up to a byte limit."""

import pytest
from pyspark.sql.functions import struct

from backhaul.operators.sieve import MAX_BYTES_CONFIG_KEY, BloomFilter
from tests.builders import make_df, rows
from tests.support import configured

NON_MEMBER_COUNT = 200_000


def keys(spark, count, start=0):
    return spark.range(start, start + count).toDF("key")


def false_positive_rate(spark, bloom_filter):
    return (
        bloom_filter.passed(
            keys(spark, NON_MEMBER_COUNT, start=-NON_MEMBER_COUNT)
        ).count()
        / NON_MEMBER_COUNT
    )


@pytest.mark.parametrize("count", [1, 1_000, 2_000_000])
def test_size_scales_with_key_count_and_false_positive_rate_stays_low(spark, count):
    bloom_filter = BloomFilter.measured(keys(spark, count), "key")
    assert bloom_filter.held_back(keys(spark, count)).count() == 0
    assert false_positive_rate(spark, bloom_filter) < 0.001
    assert bloom_filter.blocks.count() <= count / 10 + 1


def test_duplicate_keys_do_not_increase_size(spark):
    assert (
        BloomFilter.measured(
            spark.range(100_000).selectExpr("id % 3 AS key"), "key"
        ).size
        == 1
    )


@pytest.mark.parametrize("count, most_passed", [(48_000, 0.04), (96_000, 0.25)])
def test_size_is_capped_at_byte_limit_with_higher_false_positive_rate(
    spark, count, most_passed
):
    with configured(spark, {MAX_BYTES_CONFIG_KEY: "80000"}):
        bloom_filter = BloomFilter.of(keys(spark, count), "key", count)
    assert bloom_filter.blocks.count() == 1_000
    assert bloom_filter.held_back(keys(spark, count)).count() == 0
    assert false_positive_rate(spark, bloom_filter) < most_passed


def test_filter_is_a_noop_when_key_count_exceeds_capacity(spark):
    with configured(spark, {MAX_BYTES_CONFIG_KEY: "80000"}):
        bloom_filter = BloomFilter.measured(keys(spark, 200_000), "key")
    df = keys(spark, 10, start=-5)
    assert bloom_filter.passed(df) is df
    assert bloom_filter.held_back(df).isEmpty()


def test_byte_limit_applies_when_key_count_is_unknown(spark):
    with configured(spark, {MAX_BYTES_CONFIG_KEY: "8000"}):
        bloom_filter = BloomFilter.of(keys(spark, 200_000), "key")
    assert bloom_filter.blocks.count() == 100
    assert bloom_filter.held_back(keys(spark, 200_000)).count() == 0


def test_composite_keys_with_nulls_match_and_empty_filter_rejects_all_rows():
    df = make_df(
        "shop string, number int, note string",
        ("a", 1, "x"),
        ("a", None, "y"),
        ("b", 2, "z"),
    )
    key = struct("shop", "number")
    bloom_filter = BloomFilter.measured(df.filter("shop = 'a'"), key)
    assert bloom_filter.passed(df).columns == df.columns
    assert (
        rows(bloom_filter.passed(df), "note"),
        rows(bloom_filter.held_back(df), "note"),
    ) == (["x", "y"], ["z"])
    empty_filter = BloomFilter.measured(df.limit(0), key)
    assert (empty_filter.passed(df).count(), empty_filter.held_back(df).count()) == (
        0,
        3,
    )
