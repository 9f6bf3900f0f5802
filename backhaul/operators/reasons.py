"""Count return reason tokens and merge them into the staff-curated reason mapping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit

from backhaul import codes
from backhaul.config import DEFAULTS, ReasonRule
from backhaul.functions.reasons import reason_tokens
from backhaul.functions.text import lookup_value
from backhaul.functions.times import utc_date


def compute_reason_statistics(
    receipts: DataFrame, rules: Sequence[ReasonRule] = DEFAULTS.reason_rules
) -> DataFrame:
    """Return each token's rule-based cause and condition hint, occurrence count, and first and last seen times."""
    return aggregate_token_counts(_explode_tokens(receipts), rules)


def count_tokens_by_day(receipts: DataFrame) -> DataFrame:
    """Count occurrences per token and UTC ingestion `day`, with the first and last seen times."""
    return (
        _explode_tokens(receipts)
        .groupBy("token", utc_date("first_seen_at").alias("day"))
        .agg(*_occurrence_aggregates())
    )


def aggregate_token_counts(
    partial_counts: DataFrame, rules: Sequence[ReasonRule] = DEFAULTS.reason_rules
) -> DataFrame:
    """Aggregate partial token counts into the same result as `compute_reason_statistics`."""
    token = col("token")
    cause = lookup_value(token, {rule.token: rule.cause_category for rule in rules})
    hint = lookup_value(token, {rule.token: rule.condition_hint for rule in rules})
    return partial_counts.groupBy("token").agg(
        coalesce(cause, lit(codes.UNKNOWN_CAUSE)).alias("cause_category"),
        hint.alias("condition_hint"),
        *_occurrence_aggregates(),
    )


def merge_reasons(mapping: DataFrame, statistics: DataFrame) -> DataFrame:
    """Upsert statistics into the mapping: insert new tokens as unreviewed and update the counts of existing ones.

    An existing token keeps its category, hint and reviewed flag even if they are null.
    """
    joined = mapping.alias("old").join(
        statistics.alias("new"), expr("old.reason_normalized = new.token"), "full"
    )
    return joined.selectExpr(
        "coalesce(old.reason_normalized, new.token) AS reason_normalized",
        *[
            f"if(old.reason_normalized IS NULL, new.{name}, old.{name}) AS {name}"
            for name in ("cause_category", "condition_hint", "first_seen_at")
        ],
        "coalesce(new.last_seen_at, old.last_seen_at) AS last_seen_at",
        "coalesce(new.occurrence_count, old.occurrence_count) AS occurrence_count",
        "if(old.reason_normalized IS NULL, false, old.reviewed) AS reviewed",
    )


def find_reasons_to_review(mapping: DataFrame) -> DataFrame:
    """Return the tokens that are flagged as unreviewed or have the unknown cause category."""
    return mapping.filter(
        ~col("reviewed") | (col("cause_category") == codes.UNKNOWN_CAUSE)
    )


def _explode_tokens(receipts: DataFrame) -> DataFrame:
    tokens = receipts.withColumn("token", explode(reason_tokens("reason_raw")))
    return tokens.selectExpr(
        "token",
        "1L AS occurrence_count",
        "ingested_at AS first_seen_at",
        "ingested_at AS last_seen_at",
    )


def _occurrence_aggregates() -> list[Column]:
    agg_funcs = {
        "occurrence_count": F.sum,
        "first_seen_at": F.min,
        "last_seen_at": F.max,
    }
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
