"""Enrichment job: add the shop order and customer email to pending cases."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from backhaul.config import DEFAULTS, Settings
from backhaul.operators import orders
from backhaul.operators.quotes import get_latest_quote_outcomes, with_comparison
from backhaul.operators.relational import take_first_rows
from backhaul.plans.result import (
    JobResult,
    compute_deferred_metrics,
    compute_metrics,
    report,
    collect_counts,
)
from backhaul.runtime import materialize, stage
from backhaul.sources import tables
from backhaul.sources.warehouse import Warehouse


def run_enrichment(
    warehouse: Warehouse,
    responses: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
    *,
    dry_run: bool = False,
    retry: bool = False,
    compare_with: DataFrame | None = None,
    limit: int | None = None,
) -> JobResult:
    """Merge the landed order responses into the pending cases.

    `retry` also includes cases whose previous lookup failed. If the landed refund quotes are passed as
    `compare_with`, each snapshot records how the computed total compares with the shop's. `limit` processes
    only the oldest N cases that have a new response and counts the rest as deferred.
    """
    pending_cases = orders.get_pending_cases(
        warehouse.read(tables.CASES), settings, retry
    )
    pending_cases = materialize(
        pending_cases.select(
            "receipt_id", "created_at", *orders.ORDER_KEY, "order_version"
        )
    )
    lookups = orders.with_lines(
        orders.parse_order_lookups(
            orders.filter_responses_for_cases(responses, pending_cases)
        )
    )
    if compare_with is not None:
        lookups = with_comparison(lookups, get_latest_quote_outcomes(compare_with))
    full_patch = stage(
        orders.build_enrichment_patch(
            pending_cases,
            orders.select_enrichment_columns(lookups),
            as_of,
            newer_only=limit is not None,
        )
    )
    patch = full_patch
    if limit is not None:
        with_sort_keys = full_patch.join(
            pending_cases.select(*orders.OLDEST_CASE_FIRST), "receipt_id"
        )
        patch = stage(
            take_first_rows(with_sort_keys, orders.OLDEST_CASE_FIRST, limit).select(
                full_patch.columns
            )
        )

    status = col("enrichment_status")
    counts = collect_counts(
        compute_metrics(pending_cases, waiting=count("*")),
        *compute_deferred_metrics(full_patch, limit),
        compute_metrics(
            patch,
            found=count_if(status == "ok"),
            not_found=count_if(status == "not_found"),
            errors=count_if(status == "error"),
        ),
    )
    if not dry_run:
        warehouse.update(
            tables.CASES,
            "receipt_id",
            patch.withColumn("follows_responses", lit(False)),
        )
    return report("enrichment", counts, patch)
