"""Queries for shop orders and the enrichment job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, isnotnull, posexplode, when

from backhaul.config import DEFAULTS, Settings
from backhaul.functions.numbers import entry_count
from backhaul.operators import orders, quotes
from backhaul.operators.orders import ORDER_KEY
from backhaul.operators.relational import take_numbered_rows
from backhaul.plans.enrichment import run_enrichment
from backhaul.queries import AS_OF
from backhaul.sources.tables import CASES, ORDER_RESPONSES, REFUND_QUOTES
from backhaul.sources.warehouse import Warehouse


def order_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each requested name matched exactly one shop order, along with that order's header."""
    return orders.parse_order_lookups(ORDER_RESPONSES.read(spark, data_dir)).select(
        *ORDER_KEY,
        "outcome",
        "order_gid",
        "order_created_at",
        "customer_email",
        "financial_status",
        "fulfillment_status",
        *orders.TOTALS,
    )


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of matched orders with their estimated value after discounts."""
    return orders.order_lines(_load_found_orders(spark, data_dir)).drop("taxes")


def order_line_taxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tax on each line of matched orders, as stored in the order snapshot."""
    taxes = orders.order_lines(_load_found_orders(spark, data_dir)).select(
        "*", posexplode("taxes").alias("index", "tax")
    )
    return taxes.selectExpr(
        *ORDER_KEY, "line_no", "index + 1 AS tax_no", "tax.percent", "tax.amount"
    )


def order_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracking numbers and URLs of matched orders."""
    return orders.explode_shipments(_load_found_orders(spark, data_dir))


def buyer_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag matched orders whose recipient differs from the buyer, since our emails would go to the buyer."""
    checked_orders = orders.with_buyer_check(_load_found_orders(spark, data_dir))
    return checked_orders.select(*ORDER_KEY, "buyer", "recipient", "buyer_differs")


def discount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often line totals already include their discount, and measure the error in our estimates."""
    return orders.count_discount_patterns(_load_found_orders(spark, data_dir))


def refund_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile our estimate of each matched order's remaining refundable value against the shop's quote."""
    quote_outcomes = quotes.get_latest_quote_outcomes(
        REFUND_QUOTES.read(spark, data_dir)
    )
    compared_orders = quotes.with_comparison(
        orders.with_lines(_load_found_orders(spark, data_dir)), quote_outcomes
    )
    return compared_orders.select(*ORDER_KEY, "comparison.*").drop("error")


def enrichment_queue(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    limit: int = 500,
    retry: bool = False,
) -> DataFrame:
    """Return the oldest cases pending enrichment and the order names to request; `retry` includes failed lookups."""
    pending_cases = orders.get_pending_cases(
        CASES.read(spark, data_dir), settings, retry
    )
    return take_numbered_rows(
        pending_cases, orders.OLDEST_CASE_FIRST, limit
    ).selectExpr(
        "receipt_id",
        "queue_no",
        "channel",
        "order_reference",
        "requested_name AS order_name",
        "created_at",
    )


def order_enrichment(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the enrichment job and return the order columns of every case."""
    warehouse = Warehouse.trial(spark, data_dir)
    run_enrichment(warehouse, ORDER_RESPONSES.read(spark, data_dir), as_of, settings)
    line_count = when(
        isnotnull("order_snapshot"), entry_count("order_snapshot.lines.line_gid")
    )
    return warehouse.read(CASES).select(
        "receipt_id",
        "enrichment_status",
        "order_gid",
        "order_name",
        "order_created_at",
        "customer_email",
        "order_total_net",
        line_count.cast("bigint").alias("line_count"),
        "enriched_at",
        "updated_at",
        "updated_by",
    )


def order_enrichment_retry_compare(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the cases updated by an enrichment run that retries failures and compares our totals with the shop's."""
    warehouse = Warehouse.trial(spark, data_dir)
    order_responses = ORDER_RESPONSES.read(spark, data_dir)
    quote_responses = REFUND_QUOTES.read(spark, data_dir)
    result = run_enrichment(
        warehouse,
        order_responses,
        as_of,
        settings,
        retry=True,
        compare_with=quote_responses,
    )
    previous_statuses = CASES.read(spark, data_dir).selectExpr(
        "receipt_id", "enrichment_status AS previous_status"
    )
    updated_cases = previous_statuses.join(
        result.changes.select("receipt_id"), "receipt_id", "left_semi"
    )
    return updated_cases.join(warehouse.read(CASES), "receipt_id").select(
        "receipt_id",
        "previous_status",
        "enrichment_status",
        "order_gid",
        "order_snapshot.buyer_differs",
        array_size("order_snapshot.shipments").cast("bigint").alias("shipment_count"),
        col("order_snapshot.comparison.outcome").alias("comparison"),
        "order_snapshot.comparison.own_sum",
        "order_snapshot.comparison.difference",
    )


def _load_found_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.get_found_orders(ORDER_RESPONSES.read(spark, data_dir))
