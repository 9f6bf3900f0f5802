"""Worklists and metrics for the service team, computed from the stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    size,
    substring,
    trunc,
)

from backhaul import codes
from backhaul.config import DEFAULTS, Settings
from backhaul.functions.numbers import (
    MONEY_TOTAL_TYPE,
    clamp_non_negative,
    sum_as_decimal,
    zero_if_null,
    sum_as_bigint,
)
from backhaul.functions.reasons import reason_tokens
from backhaul.functions.text import (
    is_name_mismatch,
    normalize_email,
    full_name,
    to_word_set,
)
from backhaul.functions.times import timestamp_literal, utc_month
from backhaul.operators.intake import get_latest_receipts
from backhaul.operators.relational import lookup_join
from backhaul.operators.skus import build_shop_sku_lookup


def check_receipt_quantities(receipts: DataFrame, items: DataFrame) -> DataFrame:
    """Deduplicate receipts and recompute items_qty_sum and qty_check_ok from the stored items.

    A sum that overflows bigint becomes null and fails the check.
    """
    item_totals = items.groupBy("receipt_id").agg(
        sum_as_decimal("quantity").alias("stored_units")
    )
    return (
        get_latest_receipts(receipts)
        .join(item_totals, "receipt_id", "left")
        .withColumn("items_qty_sum", zero_if_null("stored_units").try_cast("bigint"))
        .withColumn("qty_check_ok", expr("(summary_qty = items_qty_sum) IS TRUE"))
    )


def quantity_mismatches(receipts: DataFrame, items: DataFrame) -> DataFrame:
    """Return receipts whose item quantities don't sum to the reported total, usually due to a misparsed form."""
    return (
        check_receipt_quantities(receipts, items)
        .filter("NOT qty_check_ok")
        .select(
            "receipt_id", "return_number", "summary_qty", "items_qty_sum", "ingested_at"
        )
        .orderBy(desc("ingested_at"), "receipt_id")
    )


def count_rows_per_receipt(
    receipts: DataFrame, items: DataFrame, cases: DataFrame
) -> DataFrame:
    """Return per-table row counts, total units and last write time for each receipt ID in any of the three tables."""
    tagged_rows = (
        items.selectExpr(
            "receipt_id", "'item' AS kind", "quantity", "ingested_at AS written_at"
        )
        .union(receipts.selectExpr("receipt_id", "'receipt'", "0", "ingested_at"))
        .union(cases.selectExpr("receipt_id", "'case'", "0", "created_at"))
    )
    return tagged_rows.groupBy("receipt_id").agg(
        *[
            count_if(col("kind") == kind).alias(f"{kind}_rows")
            for kind in ("receipt", "item", "case")
        ],
        sum_as_bigint("quantity").alias("units"),
        F.max("written_at").alias("written_at"),
    )


def find_orphaned_receipt_ids(
    receipts: DataFrame, items: DataFrame, cases: DataFrame
) -> DataFrame:
    """Return receipt IDs that have items or a case but no receipt row."""
    orphans = count_rows_per_receipt(receipts, items, cases).filter("receipt_rows = 0")
    return orphans.selectExpr(
        "receipt_id", "item_rows", "case_rows > 0 AS has_case", "written_at"
    )


def find_unknown_channel_cases(cases: DataFrame) -> DataFrame:
    """Return cases whose order reference matched no channel rule."""
    return cases.filter(col("channel") == codes.UNKNOWN_CHANNEL).select(
        "receipt_id", "order_reference"
    )


def enrichment_by_channel(cases: DataFrame) -> DataFrame:
    """Count cases by channel and enrichment status."""
    counts = cases.groupBy("channel", "enrichment_status").agg(
        count("*").alias("case_count")
    )
    return counts.orderBy("channel", desc("case_count"))


def find_cases_without_order(cases: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return cases with no matching order, including the sender's name for manual lookup."""
    return (
        cases.filter("enrichment_status = 'not_found'")
        .join(get_latest_receipts(receipts), "receipt_id")
        .select("receipt_id", "channel", "order_reference", "sender_name")
    )


def find_sender_mismatches(cases: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return enriched cases where the parcel's sender does not match the order's customer."""
    buyer_name = full_name("order_snapshot.first_name", "order_snapshot.last_name")
    buyers = cases.filter("order_snapshot IS NOT NULL").select(
        "receipt_id", "order_name", buyer_name.alias("buyer")
    )
    sender_words = to_word_set("sender_name")
    buyer_words = to_word_set("buyer")
    shared_word_count = size(array_intersect(sender_words, buyer_words))
    return (
        buyers.join(get_latest_receipts(receipts), "receipt_id")
        .filter(is_name_mismatch(sender_words, buyer_words))
        .select(
            "receipt_id",
            "order_name",
            "sender_name",
            "buyer",
            shared_word_count.alias("shared_words"),
        )
    )


def count_selection_reasons(cases: DataFrame) -> DataFrame:
    """Count cases that went through ticket search, by ticket selection reason."""
    return (
        cases.filter("ticket_snapshot IS NOT NULL")
        .groupBy("ticket_snapshot.selection_reason")
        .agg(count("*").alias("case_count"))
        .orderBy(desc("case_count"))
    )


def find_multi_ticket_cases(cases: DataFrame) -> DataFrame:
    """Return cases whose ticket was selected from multiple candidates."""
    return cases.filter("ticket_snapshot.tickets_found > 1").select(
        "receipt_id", "ticket_id", "ticket_status", "ticket_snapshot.tickets_found"
    )


def find_overdue_followups(
    cases: DataFrame, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return cases still awaiting a customer reply after the follow-up period."""
    cutoff = timestamp_literal(as_of - timedelta(days=settings.followup_days))
    is_overdue = (col("status") == codes.CASE_CUSTOMER_CONTACTED) & (
        col("ticket_updated_at") < cutoff
    )
    return cases.filter(is_overdue).select(
        "receipt_id", "ticket_id", "ticket_status", "ticket_updated_at"
    )


def partial_refunds(cases: DataFrame) -> DataFrame:
    """Return proposed refunds that differ from a full refund of the opened pack, largest first."""
    return (
        cases.filter("proposed_refund != refund_options.full_amount")
        .select(
            "receipt_id",
            "order_name",
            "proposed_refund",
            "refund_options.full_amount",
            "refund_options.maximum",
        )
        .orderBy(desc("proposed_refund"), "receipt_id")
    )


def summarize_monthly_quality(
    cases: DataFrame, receipts: DataFrame, items: DataFrame
) -> DataFrame:
    """Summarize data quality issues that never trigger an alert, by goods receipt month and channel."""
    return (
        cases.join(check_receipt_quantities(receipts, items), "receipt_id")
        .groupBy(trunc("goods_received_date", "month").alias("goods_month"), "channel")
        .agg(
            count("*").alias("case_count"),
            sum_as_bigint("stored_units").alias("received_units"),
            count_if(~col("qty_check_ok")).alias("mismatched"),
            count_if(
                col("enrichment_status").isin("not_found", "order_unresolved")
            ).alias("order_missing"),
            count_if(col("enrichment_status") == "error").alias("order_errors"),
            count_if(isnotnull("ticket_snapshot") & isnull("ticket_id")).alias(
                "without_ticket"
            ),
            count_if(col("status") != codes.CASE_CLOSED).alias("still_open"),
            F.sum(zero_if_null("proposed_refund"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("proposed_total"),
        )
    )


def count_causes_by_product(
    receipts: DataFrame, items: DataFrame, sku_mapping: DataFrame, reasons: DataFrame
) -> DataFrame:
    """Count receipts, items and units by shop SKU and cause. An item counts once for each cause on its receipt."""
    tokens = get_latest_receipts(receipts).select(
        "receipt_id",
        explode_outer(reason_tokens("reason_raw")).alias("reason_normalized"),
    )
    causes = (
        lookup_join(tokens, reasons, ["reason_normalized"])
        .groupBy("receipt_id")
        .agg(
            collect_set(coalesce("cause_category", lit(codes.UNKNOWN_CAUSE))).alias(
                "causes"
            )
        )
    )
    item_totals = (
        lookup_join(items, build_shop_sku_lookup(sku_mapping), ["sku_reported"])
        .groupBy("receipt_id", "shop_sku")
        .agg(
            count("*").alias("item_rows"),
            sum_as_decimal(clamp_non_negative("quantity")).alias("units"),
        )
    )
    return (
        item_totals.join(causes, "receipt_id")
        .withColumn("cause_category", explode("causes"))
        .groupBy("shop_sku", "cause_category")
        .agg(
            count("*").alias("receipt_count"),
            F.sum("item_rows").alias("item_rows"),
            sum_as_bigint("units").alias("units"),
        )
    )


def estimate_turnaround_quantiles(
    cases: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of open-to-close time in seconds by channel and month, using mergeable sketches."""
    handled_cases = cases.filter(
        (col("status") == codes.CASE_CLOSED)
        & ~col("resolution").eqNullSafe(codes.RESOLVED_BEFORE_START)
        & (col("closed_at") >= col("created_at"))
    )
    turnaround_seconds = expr(
        "(unix_micros(closed_at) - unix_micros(created_at)) div 1000000"
    )
    quantiles = percentile_approx(
        turnaround_seconds,
        [percentile / 100 for percentile in percentiles],
        accuracy=10_000,
    )
    return handled_cases.groupBy(
        "channel", utc_month("closed_at").alias("closed_month")
    ).agg(
        count("*").alias("case_count"),
        *[
            quantiles[index].alias(f"p{percentile}_seconds")
            for index, percentile in enumerate(percentiles)
        ],
    )


def estimate_distinct_customers(cases: DataFrame) -> DataFrame:
    """Count cases and estimate distinct customers by channel and month, with subtotals and a grand total.

    HyperLogLog sketches are built once and merged for the totals. The standard error is below 1%.
    """
    customers = cases.select(
        "channel",
        substring(utc_month("created_at").cast("string"), 1, 7).alias("created_month"),
        normalize_email("customer_email").alias("email"),
    )
    return (
        customers.filter("email IS NOT NULL")
        .groupBy("channel", "created_month")
        .agg(count("*").alias("cases"), hll_sketch_agg("email", 14).alias("sketch"))
        .cube("channel", "created_month")
        .agg(
            F.sum("cases").alias("case_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
    )


def find_frequent_skus(items: DataFrame, one_in_n: int = 500) -> DataFrame:
    """Return SKUs that appear in at least 1 / `one_in_n` of the item rows with a SKU.

    The counts are exact: partial aggregation already limits the shuffle to one count per SKU and task.
    """
    items_with_sku = items.filter("sku_reported != ''")
    return (
        items_with_sku.groupBy("sku_reported")
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", items_with_sku.agg(count("*")).scalar())
        .filter(col("estimated_rows") * one_in_n >= col("total_rows"))
    )
