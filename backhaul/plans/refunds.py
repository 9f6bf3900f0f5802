"""Refund job: allocate returned units, price them and store refund proposals. It never issues payments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, expr

from backhaul import codes
from backhaul.config import DEFAULTS, Settings
from backhaul.operators import refunds
from backhaul.operators.allocation import allocate_items, summarize_cases
from backhaul.operators.quotes import get_latest_quote_outcomes
from backhaul.operators.relational import take_first_rows
from backhaul.plans.master_data import Catalogue, read_catalogue
from backhaul.plans.result import (
    LOG,
    JobResult,
    compute_deferred_metrics,
    compute_metrics,
    report,
    collect_counts,
)
from backhaul.runtime import run_concurrently, stage
from backhaul.sources import tables
from backhaul.sources.warehouse import Warehouse


def run_refunds(
    warehouse: Warehouse,
    quotes: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
    *,
    catalogue: Catalogue | None = None,
    dry_run: bool = False,
    reprice: bool = False,
    limit: int | None = None,
) -> JobResult:
    """Price all eligible cases using the landed quotes; `reprice` includes cases that are already priced.

    `limit` caps the number of changed proposals written; the rest are counted as deferred. Requests still
    awaiting a quote and cases that need manual review are written to separate tables. `catalogue` defaults
    to the one stored by the master data job.
    """
    allocation = run_allocation(warehouse, catalogue, dry_run=dry_run)
    cases = refunds.get_cases_to_price(warehouse.read(tables.CASES), settings, reprice)
    claims = refunds.build_claims(
        refunds.get_refundable_lines(allocation.changes, cases)
    )
    observation = Observation()
    status = col("status")
    priced_claims = stage(
        refunds.price_claims(claims, get_latest_quote_outcomes(quotes)).observe(
            observation,
            count_if(~status.isin(*refunds.UNPRICED_STATUSES)).alias("priced"),
            count_if(~expr("pro_rata <=> full_amount")).alias("pro_rata"),
            count_if(status == codes.REFUND_ALREADY_PAID).alias("already_refunded"),
            count_if(status == codes.REFUND_MANUAL_REVIEW).alias("manual_review"),
            count_if(status == codes.REFUND_PENDING).alias("pending"),
            count_if(status == codes.REFUND_ERROR).alias("errors"),
        )
    )
    counts, patch = allocation.counts | observation.get, refunds.build_refund_patch(
        priced_claims, as_of
    )
    if limit is not None:
        changed_proposals = stage(refunds.filter_changed_proposals(patch, cases))
        counts |= collect_counts(*compute_deferred_metrics(changed_proposals, limit))
        patch = stage(take_first_rows(changed_proposals, ["receipt_id"], limit))

    if not dry_run:
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.rebuild(
                tables.OPEN_QUOTE_REQUESTS, refunds.get_pending_requests(priced_claims)
            ),
            lambda: warehouse.rebuild(
                tables.MANUAL_REFUND_REVIEWS,
                priced_claims.filter(status == codes.REFUND_MANUAL_REVIEW),
            ),
            lambda: warehouse.update(tables.CASES, "receipt_id", patch),
        )
    return report("refunds", counts, priced_claims)


def run_allocation(
    warehouse: Warehouse, catalogue: Catalogue | None = None, *, dry_run: bool = False
) -> JobResult:
    """Rebuild the item and case allocation tables so that the service app only needs a lookup per case.

    Both tables are computed before either is swapped in. On failure, both keep their existing rows.
    """
    cases = warehouse.read(tables.CASES)
    try:
        items = stage(
            allocate_items(
                warehouse.read(tables.ITEMS),
                cases,
                *(catalogue or read_catalogue(warehouse)),
            )
        )
        if dry_run:
            counts = collect_counts(
                compute_metrics(items, allocated_items=count("*")),
                compute_metrics(cases, allocated_cases=count("*")),
            )
            return report("allocation", counts, items)
        case_count, item_count = warehouse.rebuild_together(
            (tables.CASE_ALLOCATION, summarize_cases(items, cases)),
            (tables.ITEM_ALLOCATION, items),
        )
    except Exception:
        LOG.error("allocation: the rebuild failed and was abandoned")
        raise
    return report(
        "allocation",
        {"allocated_items": item_count, "allocated_cases": case_count},
        items,
    )
