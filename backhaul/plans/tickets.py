"""Ticket job: refresh linked ticket statuses, close finished cases, and link unsearched cases to tickets."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit

from backhaul.config import DEFAULTS, Settings
from backhaul.operators import ticket_search, tickets
from backhaul.operators.relational import take_first_rows
from backhaul.plans.result import (
    JobResult,
    compute_deferred_metrics,
    compute_metrics,
    report,
    collect_counts,
)
from backhaul.runtime import materialize, run_concurrently, stage
from backhaul.sources import tables
from backhaul.sources.warehouse import Warehouse


def run_tickets(
    warehouse: Warehouse,
    polls: DataFrame,
    feed_pages: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
    *,
    dry_run: bool = False,
    retry: bool = False,
    refresh: bool = True,
    limit: int | None = None,
) -> JobResult:
    """Refresh linked cases and close finished ones, then link all unsearched cases or the `limit` most recently received.

    `retry` searches again for every case without a ticket; with a `limit`, the longest-waiting cases go first.
    `refresh=False` only links. The refresh uses the links from before the run, so a case is never closed based
    on a ticket that staff have had no chance to review. The result's `changes` contains the new links.
    """
    cases = warehouse.read(tables.CASES)
    cases_to_refresh = materialize(
        tickets.get_open_linked_cases(cases.filter(lit(refresh)))
    )
    cases_to_search = ticket_search.get_cases_to_search(
        cases, warehouse.read(tables.RECEIPTS), retry
    )
    queue = stage(
        take_first_rows(
            cases_to_search, ["last_tried", *ticket_search.latest_goods_first()], limit
        )
    )
    polls = ticket_search.filter_polls_for_cases(polls, queue, cases_to_refresh)
    labelled_tickets = materialize(
        tickets.get_labelled_tickets(polls, feed_pages, settings)
    )

    def refresh_cases() -> DataFrame:
        return stage(
            tickets.refresh_open_cases(
                cases_to_refresh,
                warehouse.read(tables.ACTIONS),
                labelled_tickets,
                all_cases=cases,
            )
        )

    def link_cases() -> DataFrame:
        return stage(
            ticket_search.build_link_patch(
                ticket_search.search_tickets(queue, labelled_tickets, as_of, settings),
                as_of,
            )
        )

    refreshed_cases, link_patch = run_concurrently(
        warehouse.spark, refresh_cases, link_cases
    )
    counts = collect_counts(
        compute_metrics(
            refreshed_cases,
            refreshed=count_if(col("refresh") == "updated"),
            unchanged=count_if(col("refresh") == "unchanged"),
            closed=count_if(col("decision") == "close"),
            blocked=count_if(col("decision").startswith("blocked")),
            errors=count_if(col("refresh") == "missing"),
        ),
        compute_metrics(
            link_patch,
            linked=count("ticket_id"),
            without_ticket=count_if(isnull("ticket_id")),
        ),
        *compute_deferred_metrics(cases_to_search, limit),
    )
    if not dry_run:
        if counts["closed"]:
            record_closures(warehouse, refreshed_cases, as_of)
        status_patch = tickets.build_status_patch(
            refreshed_cases.filter(tickets.is_case_changed()), as_of
        )
        warehouse.update(tables.CASES, "receipt_id", status_patch, link_patch)
    return report("tickets", counts, link_patch)


def record_closures(
    warehouse: Warehouse, refreshed_cases: DataFrame, as_of: datetime
) -> None:
    """Append closure actions to the audit log. Call this before closing cases, as closed cases are never reprocessed."""
    warehouse.append_new(
        tables.ACTIONS,
        tickets.build_closure_actions(refreshed_cases, as_of),
        "action_id",
    )
