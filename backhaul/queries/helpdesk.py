"""Queries for helpdesk tickets and the ticket job."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, posexplode_outer

from backhaul.config import DEFAULTS, Settings
from backhaul.operators import (
    agreements,
    conversations,
    suggestions,
    ticket_links,
    ticket_search,
    tickets,
)
from backhaul.operators.relational import take_numbered_rows
from backhaul.plans.agreements import run_agreements
from backhaul.plans.result import report
from backhaul.plans.tickets import record_closures, run_tickets
from backhaul.queries import AS_OF
from backhaul.runtime import materialize, stage
from backhaul.sources.tables import (
    ACTIONS,
    CASES,
    CONVERSATIONS,
    FEED_PAGES,
    HELPDESK_MESSAGES,
    HELPDESK_TICKETS,
    RECEIPTS,
    SUGGESTED_RESOLUTIONS,
)
from backhaul.sources.warehouse import Warehouse


def current_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each ticket and the number of polls it appeared in."""
    polls = HELPDESK_TICKETS.read(spark, data_dir)
    return (
        tickets.get_current_tickets(polls)
        .drop("fetched_at")
        .join(tickets.count_polls(polls), "ticket_id")
    )


def status_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each ticket's helpdesk status label and whether that status counts as done."""
    return _load_labelled_tickets(spark, data_dir, settings).select(
        "ticket_id", "status_code", "label", "is_done"
    )


def ticket_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's full message history in order."""
    return conversations.build_transcripts(CONVERSATIONS.read(spark, data_dir))


def ticket_message_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's full message history in pages of 50, for histories too long to display at once."""
    return conversations.paginate_messages(CONVERSATIONS.read(spark, data_dir))


def agreement_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ticket's last proposal as agreed, refused or open, and extract the supporting sentence.

    Logs the precision and recall of `agreed` on tickets labelled by staff.
    """
    extracted_agreements = stage(
        agreements.agreements(HELPDESK_MESSAGES.read(spark, data_dir))
    )
    metrics = (
        agreements.evaluate_agreements(
            extracted_agreements, CASES.read(spark, data_dir)
        )
        .filter("remedy = 'all'")
        .first()
    )
    return report(
        "agreements",
        metrics.asDict() if metrics else {"recorded": 0},
        extracted_agreements,
    ).changes


def agreement_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of extracted agreements against staff records."""
    extracted_agreements = agreements.agreements(
        HELPDESK_MESSAGES.read(spark, data_dir)
    )
    return agreements.evaluate_agreements(
        extracted_agreements, CASES.read(spark, data_dir)
    )


def ticket_link_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether each case's ticket references its order or another one. Logs verdict counts per selection reason."""
    cases, polls, messages = (
        table.read(spark, data_dir)
        for table in (CASES, HELPDESK_TICKETS, HELPDESK_MESSAGES)
    )
    links = stage(ticket_links.audit_links(cases, polls, messages, settings))
    counts = links.groupBy("selection_reason", "verdict").count().collect()
    return report(
        "ticket_links",
        {f"{reason} {verdict}": count for reason, verdict, count in counts},
        links,
    ).changes


def case_agreement_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the agreement job and return its suggested resolution for each unresolved case with a trusted ticket link."""
    warehouse = Warehouse.trial(spark, data_dir)
    run_agreements(
        warehouse,
        HELPDESK_TICKETS.read(spark, data_dir),
        HELPDESK_MESSAGES.read(spark, data_dir),
        settings,
    )
    return warehouse.read(SUGGESTED_RESOLUTIONS)


def ticket_queue(
    spark: SparkSession, data_dir: str, limit: int = 300, retry: bool = False
) -> DataFrame:
    """Return the most recently received cases that have not been searched or, with `retry`, still have no ticket."""
    return take_numbered_rows(
        _load_cases_to_search(spark, data_dir, retry),
        ticket_search.latest_goods_first(),
        limit,
    ).select(
        "receipt_id",
        "queue_no",
        "customer_email",
        "order_reference",
        "goods_received_date",
        "sender_name",
    )


def ticket_selection(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the best-matching ticket and the selection reason for each unsearched case."""
    return _search_case_tickets(spark, data_dir, as_of, settings).select(
        "receipt_id",
        "searched_from",
        "tickets_found",
        "selection_reason",
        "chosen.ticket_id",
    )


def top_ticket_candidates(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the latest candidate tickets for each unsearched case, so staff can review alternative matches."""
    ticket_fields = (
        "ticket_id",
        "subject",
        "ticket_type",
        "label",
        "created_at",
        "updated_at",
        "url",
        "chosen",
    )
    return (
        _search_case_tickets(spark, data_dir, as_of, settings)
        .select("receipt_id", posexplode_outer("candidates").alias("index", "ticket"))
        .filter("index IS NOT NULL")
        .selectExpr(
            "receipt_id",
            "index + 1 AS candidate_no",
            *[f"ticket.{name}" for name in ticket_fields],
        )
    )


def ticket_status_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each open case with its ticket's current status and determine whether it can be auto-closed."""
    return _refresh_open_cases(spark, data_dir, settings).select(
        "receipt_id",
        "ticket_id",
        "mail_sent",
        "cases_on_ticket",
        "ticket.label",
        "refresh",
        tickets.refreshed_ticket_time(),
        "decision",
    )


def auto_close_audit(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the audit actions added by automatic closures, recording them twice to exercise idempotency."""
    warehouse = Warehouse.trial(spark, data_dir)
    closures = materialize(
        _refresh_open_cases(spark, data_dir, settings).filter("decision = 'close'")
    )
    record_closures(warehouse, closures, as_of)
    record_closures(warehouse, closures, as_of)
    payload = from_json("request_payload", "ticket_id bigint, ticket_status string")
    new_actions = warehouse.read(ACTIONS).join(
        ACTIONS.read(spark, data_dir), "action_id", "left_anti"
    )
    return new_actions.select(
        "receipt_id",
        "action_id",
        "action_type",
        "external_id",
        "success",
        "executed_by",
        "executed_at",
        payload["ticket_id"].alias("payload_ticket_id"),
        payload["ticket_status"].alias("payload_ticket_status"),
    )


def ticket_sync(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the ticket job and return the status and ticket columns of every case."""
    warehouse = Warehouse.trial(spark, data_dir)
    run_tickets(
        warehouse,
        HELPDESK_TICKETS.read(spark, data_dir),
        FEED_PAGES.read(spark, data_dir),
        as_of,
        settings,
    )
    return warehouse.read(CASES).select(
        "receipt_id",
        "status",
        "resolution",
        "closed_at",
        "waiting_since",
        "ticket_id",
        "ticket_status",
        "ticket_updated_at",
        "ticket_snapshot.selection_reason",
        "ticket_snapshot.tickets_found",
        "updated_at",
        "updated_by",
    )


def ticket_sync_retry(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Retry the ticket search for all cases without a ticket and return their resulting state."""
    warehouse = Warehouse.trial(spark, data_dir)
    polls = HELPDESK_TICKETS.read(spark, data_dir)
    pages = FEED_PAGES.read(spark, data_dir)
    result = run_tickets(
        warehouse, polls, pages, as_of, settings, retry=True, refresh=False
    )
    previous_state = CASES.read(spark, data_dir).selectExpr(
        "receipt_id", "ticket_snapshot IS NOT NULL AS searched_before"
    )
    searched_cases = previous_state.join(
        result.changes.select("receipt_id"), "receipt_id", "left_semi"
    )
    return searched_cases.join(warehouse.read(CASES), "receipt_id").select(
        "receipt_id",
        "searched_before",
        "ticket_id",
        "ticket_status",
        "ticket_updated_at",
        "ticket_snapshot.selection_reason",
        "ticket_snapshot.tickets_found",
        "updated_by",
    )


def ticket_type_prediction(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, held_out_days: int = 92
) -> DataFrame:
    """Predict types for untyped and recent tickets using a model trained on the subjects of older typed tickets.

    Logs the accuracy on typed tickets from the last `held_out_days` days.
    """
    latest_tickets = tickets.get_current_tickets(HELPDESK_TICKETS.read(spark, data_dir))
    latest_tickets = materialize(
        latest_tickets.select("ticket_id", "subject", "ticket_type", "created_at")
    )
    predictions = materialize(
        suggestions.predict_ticket_types(
            latest_tickets, as_of - timedelta(days=held_out_days)
        )
    )
    return report(
        "ticket_types",
        suggestions.accuracy(predictions, "actual_type", "predicted_type"),
        predictions,
    ).changes


def _load_labelled_tickets(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return tickets.get_labelled_tickets(
        HELPDESK_TICKETS.read(spark, data_dir),
        FEED_PAGES.read(spark, data_dir),
        settings,
    )


def _load_cases_to_search(
    spark: SparkSession, data_dir: str, retry: bool = False
) -> DataFrame:
    return ticket_search.get_cases_to_search(
        CASES.read(spark, data_dir), RECEIPTS.read(spark, data_dir), retry
    )


def _search_case_tickets(
    spark: SparkSession, data_dir: str, as_of: datetime, settings: Settings
) -> DataFrame:
    labelled_tickets = _load_labelled_tickets(spark, data_dir, settings)
    return ticket_search.search_tickets(
        _load_cases_to_search(spark, data_dir), labelled_tickets, as_of, settings
    )


def _refresh_open_cases(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    cases = CASES.read(spark, data_dir)
    actions = ACTIONS.read(spark, data_dir)
    return tickets.refresh_open_cases(
        cases, actions, _load_labelled_tickets(spark, data_dir, settings)
    )
