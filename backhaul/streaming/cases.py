"""Streaming queries that create and update cases from incoming mail, orders and ticket changes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from backhaul import codes
from backhaul.config import DEFAULTS, Settings
from backhaul.operators import orders, ticket_links, tickets
from backhaul.operators.keys import KeySet
from backhaul.operators.mail import WorkbookDecoder
from backhaul.operators.orders import ORDER_KEY
from backhaul.operators.relational import prefilter_by_keys
from backhaul.plans.case_views import refresh_replies
from backhaul.plans.ingest import run_ingest
from backhaul.plans.tickets import record_closures
from backhaul.runtime import stage
from backhaul.sources import tables
from backhaul.sources.warehouse import Warehouse
from backhaul.streaming.feed import Clock, FileFeed, wall_clock


def stream_notices(
    warehouse: Warehouse,
    feed: FileFeed,
    settings: Settings = DEFAULTS,
    clock: Clock = wall_clock,
    decoder: WorkbookDecoder | None = None,
) -> StreamingQuery:
    """Start a stream that runs a live ingest on each micro-batch of mail messages."""
    return feed.start(
        feed.read(warehouse.spark, tables.MAIL_MESSAGES),
        lambda messages: run_ingest(
            warehouse, messages, clock(), settings, decoder=decoder
        ),
    )


def stream_order_responses(
    warehouse: Warehouse,
    feed: FileFeed,
    settings: Settings = DEFAULTS,
    clock: Clock = wall_clock,
) -> StreamingQuery:
    """Start a stream that enriches cases from each micro-batch of shop order responses."""
    return feed.start(
        feed.read(warehouse.spark, tables.ORDER_RESPONSES),
        lambda responses: apply_order_responses(
            warehouse, responses, clock(), settings
        ),
    )


def stream_ticket_changes(
    warehouse: Warehouse,
    feed: FileFeed,
    landing: str,
    settings: Settings = DEFAULTS,
    clock: Clock = wall_clock,
) -> StreamingQuery:
    """Start a stream that updates and closes cases from ticket polls, reloading status names from `landing` per batch."""
    spark = warehouse.spark
    return feed.start(
        feed.read(spark, tables.HELPDESK_TICKETS),
        lambda polls: apply_ticket_changes(
            warehouse, polls, tables.FEED_PAGES.read(spark, landing), clock(), settings
        ),
    )


def stream_customer_replies(warehouse: Warehouse, feed: FileFeed) -> StreamingQuery:
    """Start a stream over helpdesk messages that tracks which open cases have an unanswered customer reply."""
    return feed.start(
        feed.read(warehouse.spark, tables.HELPDESK_MESSAGES),
        lambda messages: apply_messages(warehouse, messages),
    )


def apply_order_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
) -> None:
    """Enrich pending cases, and update cases previously enriched by this stream when a newer response arrives.

    The latter are flagged with `follows_responses`. Cases enriched by the batch job are never modified.
    """
    cases = orders.get_shop_cases(warehouse.read(tables.CASES), settings)
    eligible = prefilter_by_keys(
        cases.filter("enrichment_status IS NULL OR follows_responses"),
        responses,
        struct(*ORDER_KEY),
    )
    enrichment = orders.select_enrichment_columns(
        orders.with_lines(orders.parse_order_lookups(responses))
    )
    patch = orders.build_enrichment_patch(eligible, enrichment, as_of, newer_only=True)
    warehouse.update(
        tables.CASES,
        "receipt_id",
        stage(patch.withColumn("follows_responses", lit(True))),
    )


def apply_ticket_changes(
    warehouse: Warehouse,
    polls: DataFrame,
    feed_pages: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
) -> None:
    """Apply each ticket's latest version in the batch to the cases that have an older version.

    The applied version is stored in `ticket_version`. Closed cases keep receiving updates, so staff can see when
    a ticket is reopened, but a case is closed only once. Cases are looked up by the batch's ticket IDs and
    actions by those cases' receipt IDs, so a small batch reads only the files that contain them.
    """
    polls = polls.filter("updated_at IS NOT NULL")
    affected_cases = warehouse.find(
        tables.CASES, KeySet.of(stage(polls.select("ticket_id").distinct()))
    )
    receipt_ids = KeySet.of(stage(affected_cases.select("receipt_id")))
    if not receipt_ids.count:
        return
    changes = tickets.get_labelled_tickets(polls, feed_pages, settings)
    linked_cases = tickets.get_linked_cases(
        affected_cases, warehouse.find(tables.ACTIONS, receipt_ids)
    )
    is_open = col("status") != codes.CASE_CLOSED
    version = struct("ticket.updated_at", "ticket.fetched_at")
    case_updates = stage(
        tickets.compare_with_tickets(
            linked_cases.filter(is_open | isnotnull("ticket_version")), changes
        )
        .filter(
            "ticket IS NOT NULL AND (ticket.updated_at < ticket_updated_at) IS NOT TRUE"
        )
        .filter(isnull("ticket_version") | (version > col("ticket_version")))
        .withColumns(
            {
                "ticket_version": version,
                "decision": when(is_open, col("decision")).otherwise("keep"),
            }
        )
    )
    record_closures(warehouse, case_updates, as_of)
    warehouse.update(
        tables.CASES, "receipt_id", tickets.build_status_patch(case_updates, as_of)
    )


def apply_messages(warehouse: Warehouse, messages: DataFrame) -> None:
    """Append new messages as timestamped dialogue turns and refresh the customer replies for the batch's tickets."""
    turns = stage(ticket_links.dialogue_turns(messages))
    warehouse.append_new(tables.DIALOGUE_TURNS, turns, ["ticket_id", "turn"])
    refresh_replies(warehouse, KeySet.of(turns.select("ticket_id").distinct()))
