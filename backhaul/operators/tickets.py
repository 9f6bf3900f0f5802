"""Derive the current state of helpdesk tickets and sync it to their linked cases."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    expr,
    flatten,
    format_string,
    isnotnull,
    isnull,
    lit,
    map_entries,
    max_by,
    posexplode,
    sha2,
    struct,
    to_json,
    transform,
    try_variant_get,
    unix_micros,
    when,
)

from backhaul import codes
from backhaul.config import DEFAULTS, Settings
from backhaul.functions.documents import parse_json, parse_object
from backhaul.functions.numbers import zero_if_null
from backhaul.functions.text import normalize_email
from backhaul.functions.times import timestamp_literal
from backhaul.operators.feeds import latest_fetch_first
from backhaul.operators.relational import first_per_key, lookup_join

_CASE_STATE_COLUMNS = (
    "receipt_id",
    "status",
    "closed_at",
    "waiting_since",
    "updated_at",
    "updated_by",
)
_TICKET_STATE_COLUMNS = (
    "ticket_id",
    "ticket_status",
    "ticket_updated_at",
    "ticket_version",
)


def get_current_tickets(polls: DataFrame) -> DataFrame:
    """Return the latest version of each ticket, with its email normalized."""
    latest = first_per_key(
        polls, ["ticket_id"], [desc_nulls_last("updated_at"), desc("fetched_at")]
    )
    return latest.withColumn("email", normalize_email("email"))


def count_polls(polls: DataFrame) -> DataFrame:
    """Count the distinct polls per ticket."""
    return polls.groupBy("ticket_id").agg(
        count_distinct("fetched_at").alias("poll_count")
    )


def parse_status_names(feed_pages: DataFrame) -> DataFrame:
    """Parse `status_code` and `status_name` from the latest ticket field metadata; return no rows if it is malformed.

    All rows come from a single page, which bounds the result size. For duplicate codes, the last name is kept.
    """
    body = parse_object(format_string('{"fields": %s}', "body"), "fields array<string>")
    latest_page = (
        feed_pages.filter("feed = 'ticket_fields'")
        .orderBy(*latest_fetch_first())
        .limit(1)
    )
    fields = transform(
        body["fields"],
        lambda field: parse_json(field, "name string, choices map<string, variant>"),
    )
    status_fields = F.filter(fields, lambda field: field["name"] == "status")
    choices = flatten(
        array_compact(
            transform(status_fields, lambda field: map_entries(field["choices"]))
        )
    )
    status_name = coalesce(
        try_variant_get("choice.value", "$[0]", "variant"), "choice.value"
    ).try_cast("string")
    return (
        latest_page.select(posexplode(choices).alias("index", "choice"))
        .filter(col("choice.key").rlike(r"\A\d+\z"))
        .groupBy(col("choice.key").try_cast("int").alias("status_code"))
        .agg(max_by(status_name, "index").alias("status_name"))
    )


def with_labels(
    tickets: DataFrame, status_names: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add `label` and `is_done` to each ticket. The label falls back to the status code if there is no status name."""
    return (
        tickets.join(broadcast(status_names), "status_code", "left")
        .withColumn("label", coalesce("status_name", col("status_code").cast("string")))
        .withColumn(
            "is_done", coalesce(col("label").isin(*settings.done_labels), lit(False))
        )
        .drop("status_name")
    )


def get_labelled_tickets(
    polls: DataFrame, feed_pages: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the current tickets with their status labels."""
    return with_labels(
        get_current_tickets(polls), parse_status_names(feed_pages), settings
    )


def get_open_linked_cases(cases: DataFrame) -> DataFrame:
    """Return the state of cases that have a ticket and aren't closed."""
    return _select_linked_state(cases).filter(col("status") != codes.CASE_CLOSED)


def get_linked_cases(
    cases: DataFrame, actions: DataFrame, all_cases: DataFrame | None = None
) -> DataFrame:
    """Return the state of cases that have a ticket, with `mail_sent` and `cases_on_ticket` (counting every status).

    If `cases` is a subset, pass `all_cases` to count the cases per ticket over the full dataset.
    """
    linked_cases = _select_linked_state(cases)
    all_linked_cases = (
        linked_cases if all_cases is None else _select_linked_state(all_cases)
    )
    case_counts = all_linked_cases.groupBy("ticket_id").agg(
        count("*").alias("cases_on_ticket")
    )
    sent_mails = actions.filter(
        (col("action_type") == codes.ACTION_MAIL_SENT) & col("success")
    )
    mail_flags = sent_mails.select(
        "receipt_id", lit(True).alias("mail_sent")
    ).distinct()
    with_mail_flag = linked_cases.join(mail_flags, "receipt_id", "left").fillna(
        {"mail_sent": False}
    )
    return lookup_join(with_mail_flag, case_counts, ["ticket_id"])


def compare_with_tickets(linked_cases: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add the labelled `ticket`, the status `refresh` outcome and the closure `decision` to linked cases.

    A done ticket closes its case only if staff emailed the customer, which shows that the case was worked
    on, and if no other case is linked to the ticket, since it would be ambiguous which one was resolved.
    """
    ticket_states = tickets.select(
        "ticket_id",
        struct("label", "is_done", "updated_at", "fetched_at").alias("ticket"),
    )
    refresh = (
        when(isnull("ticket"), "missing")
        .when(expr("ticket.label <=> ticket_status"), "unchanged")
        .otherwise("updated")
    )
    decision = _closure_decision(col("ticket.is_done"))
    return lookup_join(linked_cases, ticket_states, ["ticket_id"]).withColumns(
        {"refresh": refresh, "decision": decision}
    )


def refresh_open_cases(
    cases: DataFrame,
    actions: DataFrame,
    tickets: DataFrame,
    all_cases: DataFrame | None = None,
) -> DataFrame:
    """Compare each linked case that isn't closed with its ticket. See `get_linked_cases` for `all_cases`."""
    linked_cases = get_linked_cases(cases, actions, all_cases)
    return compare_with_tickets(
        linked_cases.filter(col("status") != codes.CASE_CLOSED), tickets
    )


def refreshed_ticket_time() -> Column:
    """Return a compared case's `ticket_updated_at`, which is updated only when the label changes."""
    return expr("if(refresh = 'updated', ticket.updated_at, ticket_updated_at)").alias(
        "ticket_updated_at"
    )


def is_case_changed() -> Column:
    """Return whether a compared case gets a new label or is being closed."""
    return expr("refresh = 'updated' OR decision = 'close'")


def build_status_patch(compared_cases: DataFrame, as_of: datetime) -> DataFrame:
    """Build the patch that syncs compared cases with their tickets. Audit columns are updated only for changed cases.

    The resolution is not set, because a ticket's status doesn't distinguish a refund from a replacement.
    """
    should_close = col("decision") == "close"
    is_changed = is_case_changed()
    actor = when(should_close, codes.ACTOR_AUTO_CLOSE).when(
        is_changed, codes.ACTOR_TICKETS
    )
    return compared_cases.filter("ticket IS NOT NULL").select(
        "receipt_id",
        "ticket_version",
        col("ticket.label").alias("ticket_status"),
        refreshed_ticket_time(),
        when(should_close, codes.CASE_CLOSED).otherwise(col("status")).alias("status"),
        when(should_close, timestamp_literal(as_of))
        .otherwise(col("closed_at"))
        .alias("closed_at"),
        when(~should_close, col("waiting_since")).alias("waiting_since"),
        when(is_changed, timestamp_literal(as_of))
        .otherwise(col("updated_at"))
        .alias("updated_at"),
        coalesce(actor, "updated_by").alias("updated_by"),
    )


def build_closure_actions(compared_cases: DataFrame, as_of: datetime) -> DataFrame:
    """Build one audit action for each compared case that is being closed.

    The action ID is a hash of the case's state before closure. A replay therefore produces the same ID,
    while a case that staff reopened gets a new one.
    """
    action_type = lit(codes.ACTION_AUTO_CLOSED)
    idempotency_key = concat_ws(
        "|", action_type, "receipt_id", "ticket_id", unix_micros("updated_at")
    )
    payload = struct(
        "ticket_id",
        col("ticket.label").alias("ticket_status"),
        lit("the ticket is done in the helpdesk").alias("reason"),
        lit("the resolution can't be derived from the ticket").alias("note"),
    )
    return compared_cases.filter("decision = 'close'").select(
        sha2(idempotency_key, 256).alias("action_id"),
        "receipt_id",
        action_type.alias("action_type"),
        to_json(payload).alias("request_payload"),
        col("ticket_id").cast("string").alias("external_id"),
        lit(True).alias("success"),
        lit("system (ticket sync)").alias("executed_by"),
        timestamp_literal(as_of).alias("executed_at"),
    )


def get_streamed_state(
    linked_cases: DataFrame, audits: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ticket stream's progress per linked case: latest ticket version, closure state and audit row count."""
    label = when(isnotnull("ticket_version"), col("ticket_status"))
    return linked_cases.join(
        audits.groupBy("receipt_id").count(), "receipt_id", "left"
    ).select(
        "receipt_id",
        "ticket_id",
        label.alias("latest_label"),
        col("ticket_version.updated_at").alias("latest_updated_at"),
        (_closure_decision(label.isin(*settings.done_labels)) == "close").alias(
            "close_due"
        ),
        (col("status") == codes.CASE_CLOSED).alias("closed"),
        zero_if_null("count").alias("audit_rows"),
    )


def _select_linked_state(cases: DataFrame) -> DataFrame:
    return cases.filter("ticket_id IS NOT NULL").select(
        *_CASE_STATE_COLUMNS, *_TICKET_STATE_COLUMNS
    )


def _closure_decision(is_done: Column) -> Column:
    return (
        when(~is_done.eqNullSafe(True), "keep")
        .when(~col("mail_sent"), "blocked_no_mail")
        .when(col("cases_on_ticket") > 1, "blocked_shared_ticket")
        .otherwise("close")
    )
