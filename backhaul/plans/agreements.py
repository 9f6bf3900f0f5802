"""Agreement job: suggest resolutions from agreements reached in ticket conversations, without modifying cases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from backhaul import codes
from backhaul.config import DEFAULTS, Settings
from backhaul.operators.agreements import agreements, suggested_resolutions
from backhaul.operators.relational import prefilter_by_keys
from backhaul.operators.ticket_links import audit_links
from backhaul.plans.result import JobResult, compute_metrics, report, collect_counts
from backhaul.runtime import run_concurrently, stage
from backhaul.sources import tables
from backhaul.sources.warehouse import Warehouse


def run_agreements(
    warehouse: Warehouse,
    polls: DataFrame,
    messages: DataFrame,
    settings: Settings = DEFAULTS,
    *,
    dry_run: bool = False,
) -> JobResult:
    """Rebuild the suggested resolutions table for all unresolved cases that have a ticket."""
    cases = warehouse.read(tables.CASES)
    messages = prefilter_by_keys(
        messages, cases.filter("resolution IS NULL"), "ticket_id"
    )
    links, ticket_agreements = run_concurrently(
        warehouse.spark,
        lambda: audit_links(cases, polls, messages, settings),
        lambda: agreements(messages),
    )
    suggestions = suggested_resolutions(cases, links, ticket_agreements)
    if dry_run:
        suggestions = stage(suggestions)
    else:
        warehouse.rebuild(tables.SUGGESTED_RESOLUTIONS, suggestions)
        suggestions = warehouse.read(tables.SUGGESTED_RESOLUTIONS)
    link_counts = {
        link: count_if(col("link") == link)
        for link in ("usable", "shared", "unconfirmed")
    }
    resolution_counts = {
        name: count_if(col("suggested_resolution") == name)
        for name in codes.RESOLUTIONS.values()
    }
    return report(
        "agreements",
        collect_counts(
            compute_metrics(suggestions, **link_counts, **resolution_counts)
        ),
        suggestions,
    )
