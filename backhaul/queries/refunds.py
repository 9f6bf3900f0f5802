"""Queries for allocation, quotes and the refund job. The catalogue is built from the landed feeds.

With `reprice`, cases that already have a proposal are also due for pricing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from backhaul.config import DEFAULTS, Settings
from backhaul.operators import allocation, quotes, refunds
from backhaul.operators.relational import prefilter_by_keys
from backhaul.plans.master_data import Catalogue, build_catalogue_from_feed
from backhaul.plans.refunds import run_allocation, run_refunds
from backhaul.queries import AS_OF
from backhaul.sources.tables import (
    CASE_ALLOCATION,
    CASES,
    FEED_PAGES,
    ITEMS,
    REFUND_QUOTES,
    SKU_MAPPING,
)
from backhaul.sources.warehouse import Warehouse

_REQUEST_COLUMNS = (
    "receipt_id",
    "request_kind",
    "channel",
    "order_gid",
    "request_key",
    "line_count",
)


def quote_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop's latest quote outcome per order and requested set of lines."""
    return _load_quote_outcomes(spark, data_dir).drop("error")


def return_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allocated order line and refundable units for each returned item."""
    return _allocate_items(spark, data_dir, CASES.read(spark, data_dir)).select(
        "receipt_id",
        "item_index",
        "shop_sku",
        "line_gid",
        "line_sku",
        "units_per_pack",
        "units",
        "kind",
    )


def case_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how much of each case's return was matched to its order, as stored for the service app."""
    warehouse = Warehouse.trial(spark, data_dir)
    run_allocation(warehouse, _load_catalogue(spark, data_dir))
    return warehouse.read(CASE_ALLOCATION)


def double_refund_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines where the combined claims of multiple receipts exceed what is refundable."""
    cases = CASES.read(spark, data_dir)
    return allocation.find_overclaimed_lines(
        _allocate_items(spark, data_dir, cases), cases
    )


def refund_queue(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    limit: int = 300,
    reprice: bool = False,
) -> DataFrame:
    """Return all refundable items of the first `limit` cases due for a refund proposal."""
    return refunds.limit_lines_by_case(
        _get_due_lines(spark, data_dir, settings, reprice), limit
    ).selectExpr(
        "receipt_id",
        "item_index",
        "order_gid",
        "line_gid",
        "units",
        "units_per_pack",
        "kind",
        "units / units_per_pack AS packs",
        "ordered_quantity",
        "refundable_quantity",
        "line_value",
    )


def refund_requests(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    reprice: bool = False,
) -> DataFrame:
    """Build the quote requests for each due case: all its whole packs, and a single pack of an opened line."""
    claims = refunds.build_claims(_get_due_lines(spark, data_dir, settings, reprice))
    return refunds.build_quote_requests(claims).select(*_REQUEST_COLUMNS)


def open_quote_requests(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    reprice: bool = False,
) -> DataFrame:
    """Return requests with a missing or failed quote, as a work queue for the client that calls the shop."""
    return refunds.get_pending_requests(
        _price_due_claims(spark, data_dir, settings, reprice)
    ).select(*_REQUEST_COLUMNS)


def partial_pack_refunds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Price each opened pack pro rata from the shop's single-pack quote."""
    return (
        _price_due_claims(spark, data_dir, settings)
        .filter("pack.outcome = 'quoted'")
        .select("receipt_id", "opened_pack.*")
    )


def refund_proposals(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    reprice: bool = False,
) -> DataFrame:
    """Return the status, pro-rata amount and goodwill amount for each due case."""
    priced_claims = _price_due_claims(spark, data_dir, settings, reprice)
    return priced_claims.select(
        "receipt_id", "status", "pro_rata", "full_amount", "maximum"
    )


def refund_breakdown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Preview the breakdown stored with each proposal, which shows staff how the amount was calculated."""
    return refunds.build_refund_patch(
        _price_due_claims(spark, data_dir, settings), AS_OF
    ).selectExpr(
        "receipt_id",
        "proposed_refund",
        "refund_options.whole_packs.line_count AS whole_lines",
        "refund_options.whole_packs.amount AS whole_amount",
        "refund_options.opened_pack.line_sku AS opened_sku",
        "refund_options.opened_pack.pack_share AS opened_share",
        "refund_options.opened_pack.amount AS opened_amount",
    )


def refund_proposal_run(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the refund job and return the refund columns of every case."""
    warehouse = Warehouse.trial(spark, data_dir)
    run_refunds(
        warehouse,
        REFUND_QUOTES.read(spark, data_dir),
        as_of,
        settings,
        catalogue=_load_catalogue(spark, data_dir),
    )
    return warehouse.read(CASES).selectExpr(
        "receipt_id",
        "proposed_refund",
        "refund_options.full_amount",
        "refund_options.maximum",
        "refund_options.status AS refund_status",
        "updated_at",
        "updated_by",
    )


def refund_reprice(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare existing refund proposals before and after repricing with the latest quotes."""
    warehouse = Warehouse.trial(spark, data_dir)
    quote_responses = REFUND_QUOTES.read(spark, data_dir)
    catalogue = _load_catalogue(spark, data_dir)
    result = run_refunds(
        warehouse, quote_responses, as_of, settings, catalogue=catalogue, reprice=True
    )
    previous_refunds = (
        CASES.read(spark, data_dir)
        .selectExpr("receipt_id", "proposed_refund AS previous_refund")
        .dropna()
    )
    return (
        previous_refunds.join(
            result.changes.selectExpr("receipt_id", "status AS outcome"), "receipt_id"
        )
        .join(warehouse.read(CASES), "receipt_id")
        .selectExpr(
            "receipt_id",
            "previous_refund",
            "outcome",
            "proposed_refund",
            "refund_options.full_amount",
            "refund_options.status AS refund_status",
            "updated_at",
        )
    )


def _load_catalogue(spark: SparkSession, data_dir: str) -> Catalogue:
    feed_pages = FEED_PAGES.read(spark, data_dir)
    sku_mapping = SKU_MAPPING.read(spark, data_dir)
    return build_catalogue_from_feed(
        feed_pages, sku_mapping, ITEMS.read(spark, data_dir), AS_OF
    )


def _allocate_items(spark: SparkSession, data_dir: str, cases: DataFrame) -> DataFrame:
    return allocation.allocate_items(
        ITEMS.read(spark, data_dir), cases, *_load_catalogue(spark, data_dir)
    )


def _get_due_lines(
    spark: SparkSession, data_dir: str, settings: Settings, reprice: bool = False
) -> DataFrame:
    """Return the refundable lines of due cases. Receipts are allocated independently, so others can be skipped."""
    cases = refunds.get_cases_to_price(CASES.read(spark, data_dir), settings, reprice)
    items = prefilter_by_keys(ITEMS.read(spark, data_dir), cases, "receipt_id")
    return refunds.get_refundable_lines(
        allocation.allocate_items(items, cases, *_load_catalogue(spark, data_dir)),
        cases,
    )


def _load_quote_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.get_latest_quote_outcomes(REFUND_QUOTES.read(spark, data_dir))


def _price_due_claims(
    spark: SparkSession, data_dir: str, settings: Settings, reprice: bool = False
) -> DataFrame:
    claims = refunds.build_claims(_get_due_lines(spark, data_dir, settings, reprice))
    return refunds.price_claims(claims, _load_quote_outcomes(spark, data_dir))
