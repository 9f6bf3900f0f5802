"""Resolve manually entered SKUs to warehouse articles and their shop SKUs."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    when,
)

from backhaul import codes
from backhaul.functions.numbers import zero_if_null, parse_integer
from backhaul.functions.times import timestamp_literal
from backhaul.operators.relational import lookup_join
from backhaul.runtime import materialize

_ARTICLE_COLUMNS = ("article_no", "shop_sku", "ean", "product_name")


def resolve_skus(items: DataFrame, stock: DataFrame) -> DataFrame:
    """Match each reported SKU against a daily stock snapshot, first exactly and then by integer value.

    Spreadsheets drop leading zeros, so 30016 may mean article 030016. This fallback is accepted only if a
    single article has that value. An exact match yields one row per matching stock row. Confidence is
    high if the matched article's EAN is unique.
    """
    articles = _build_article_lookup(stock)
    return _with_confidence(
        _match_skus(_union_distinct_skus(reported=items, stocked=articles), articles),
        articles,
    )


def refresh_mapping(
    mapping: DataFrame,
    items: DataFrame,
    stock: DataFrame,
    as_of: datetime,
    with_confidence: bool = True,
) -> DataFrame:
    """Return the mapping with all reported SKUs re-resolved, except manual overrides, which are preserved."""
    articles = _build_article_lookup(stock)
    is_manual = col("match_method").eqNullSafe(codes.MATCH_MANUAL)
    overrides = mapping.filter(is_manual)
    skus = _union_distinct_skus(reported=items, stocked=articles, manual=overrides)
    unreported = lookup_join(
        mapping.filter(~is_manual),
        skus.filter("reported"),
        ["sku_reported"],
        "left_anti",
    )
    matches = _match_skus(skus.filter("NOT manual"), articles)
    matches = (
        _with_confidence(matches, articles) if with_confidence else matches
    ).withColumn("resolved_at", timestamp_literal(as_of))
    return overrides.unionByName(unreported).unionByName(
        matches, allowMissingColumns=True
    )


def build_shop_sku_lookup(mapping: DataFrame) -> DataFrame:
    """Return the smallest shop SKU per reported SKU, so duplicate mappings cannot fan out a join with items."""
    return (
        mapping.filter("shop_sku != ''")
        .groupBy("sku_reported")
        .agg(F.min("shop_sku").alias("shop_sku"))
    )


def needs_manual_mapping() -> Column:
    """Return a predicate for mapping rows that are unmatched or ambiguous."""
    return isnull("article_no") | col("is_ambiguous")


def unresolved_skus(mapping: DataFrame, items: DataFrame) -> DataFrame:
    """Return mapping rows that need manual resolution, each with its number of affected item rows."""
    item_counts = items.groupBy("sku_reported").agg(count("*").alias("item_rows"))
    return (
        lookup_join(
            mapping.filter(needs_manual_mapping()), item_counts, ["sku_reported"]
        )
        .withColumn("item_rows", zero_if_null("item_rows"))
        .select(
            "sku_reported",
            "article_no",
            "match_method",
            "is_ambiguous",
            "resolved_at",
            "item_rows",
        )
        .orderBy("sku_reported")
    )


def _build_article_lookup(stock: DataFrame) -> DataFrame:
    renamed = stock.withColumnRenamed("description", "product_name")
    return materialize(
        renamed.selectExpr("article_no AS sku_reported", *_ARTICLE_COLUMNS)
    )


def _union_distinct_skus(**sources: DataFrame) -> DataFrame:
    """Return the distinct non-empty SKUs across all sources, with a boolean presence column per source."""
    tagged_dfs = [
        df.select("sku_reported", lit(name).alias("source"))
        for name, df in sources.items()
    ]
    flags = [bool_or(col("source") == name).alias(name) for name in sources]
    return materialize(
        reduce(DataFrame.union, tagged_dfs)
        .filter("sku_reported != ''")
        .groupBy("sku_reported")
        .agg(*flags)
    )


def _match_skus(skus: DataFrame, articles: DataFrame) -> DataFrame:
    exact_matches = lookup_join(
        articles, skus.filter("reported"), ["sku_reported"], "left_semi"
    )
    numeric_lookup = articles.groupBy(parse_integer("article_no").alias("value")).agg(
        when(count("*") == 1, any_value(struct(*_ARTICLE_COLUMNS))).alias("article"),
        when(count("*") == 1, codes.MATCH_ZERO_PADDED)
        .otherwise(codes.MATCH_AMBIGUOUS)
        .alias("method"),
    )
    unmatched_skus = skus.filter("reported AND NOT stocked").withColumn(
        "value", parse_integer("sku_reported")
    )
    fallback_matches = lookup_join(unmatched_skus, numeric_lookup, ["value"]).select(
        "sku_reported",
        "article.*",
        coalesce("method", lit(codes.MATCH_NONE)).alias("match_method"),
    )
    matches = fallback_matches.unionByName(
        exact_matches.withColumn("match_method", lit(codes.MATCH_EXACT))
    )
    return matches.withColumn(
        "is_ambiguous", col("match_method") == codes.MATCH_AMBIGUOUS
    )


def _with_confidence(matches: DataFrame, articles: DataFrame) -> DataFrame:
    ean_uniqueness = articles.groupBy("ean").agg((count("*") == 1).alias("unique_ean"))
    confidence = (
        when(col("unique_ean"), "high").otherwise("medium").alias("match_confidence")
    )
    joined = lookup_join(matches, ean_uniqueness, ["ean"])
    return joined.select(
        "sku_reported", *_ARTICLE_COLUMNS, "match_method", confidence, "is_ambiguous"
    )
