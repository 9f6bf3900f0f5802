"""Match return cases to helpdesk tickets.

A case's candidates are all tickets with its email address that were updated on or after the search start date.
Most addresses have few enough tickets to fit in a shortlist, so the match is selected directly from that list.

A shared internal address can account for a large share of both cases and tickets. Because of this skew,
candidates beyond the shortlist are never enumerated. Results come from per-address aggregates instead:

* the candidate count and the best ticket created on or before the goods received date, from running
  aggregates over one row per address and day;
* the best tickets that mention the order, from the same aggregates per address and order reference;
* the shortlist, from the address's latest tickets, since the search window has no upper bound.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    date_add,
    date_sub,
    desc,
    desc_nulls_last,
    expr,
    get,
    isnotnull,
    length,
    lit,
    sort_array,
    split,
    stack,
    struct,
    substring,
    transform,
    when,
)

from backhaul import codes
from backhaul.config import DEFAULTS, Settings
from backhaul.functions.numbers import entry_count, zero_if_null
from backhaul.functions.text import normalize_email, null_if_empty, strip
from backhaul.functions.times import utc_date
from backhaul.operators.intake import audit_columns, get_latest_receipts
from backhaul.operators.relational import (
    first_per_key,
    lookup_join,
    prefilter_by_keys,
    with_join_hint,
    with_column_no_pushdown,
)
from backhaul.runtime import materialize

_TICKET_FIELDS = (
    "ticket_id",
    "subject",
    "ticket_type",
    "status_code",
    "label",
    "created_at",
)


def latest_goods_first() -> list[Column]:
    """Return the sort order for unsearched cases: latest goods received date first."""
    return [desc_nulls_last("goods_received_date"), asc("receipt_id")]


def get_cases_to_search(
    cases: DataFrame, receipts: DataFrame, retry: bool = False
) -> DataFrame:
    """Return cases with an email that were never searched or, with `retry`, that still have no ticket.

    For previously searched cases, `last_tried` is the case's last update time.
    """
    pending_cases = cases.filter(
        f"customer_email IS NOT NULL AND {'ticket_id' if retry else 'ticket_snapshot'} IS NULL"
    )
    last_tried = when(isnotnull("ticket_snapshot"), col("updated_at")).alias(
        "last_tried"
    )
    return pending_cases.join(get_latest_receipts(receipts), "receipt_id").select(
        "receipt_id",
        "customer_email",
        "order_reference",
        "goods_received_date",
        "sender_name",
        last_tried,
    )


def search_reference_date(as_of: datetime) -> Column:
    """Return the date the lookback is measured from: the goods received date, or the UTC date of `as_of` if null."""
    return coalesce("goods_received_date", lit(as_of.astimezone(UTC).date()))


def filter_polls_for_cases(
    polls: DataFrame, cases_to_search: DataFrame, linked_cases: DataFrame
) -> DataFrame:
    """Keep all polls of tickets that ever had an email in `cases_to_search` or are referenced by `linked_cases`.

    Nearly all other polls are filtered out during the scan, before any shuffle.
    """
    emails = cases_to_search.select(normalize_email("customer_email").alias("email"))
    email_matches = prefilter_by_keys(
        polls.withColumn("email", normalize_email("email")), emails, "email"
    )
    return prefilter_by_keys(
        polls,
        email_matches.select("ticket_id").union(linked_cases.select("ticket_id")),
        "ticket_id",
    )


def search_tickets(
    cases: DataFrame, tickets: DataFrame, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each case's `searched_from`, `tickets_found`, `selection_reason`, `chosen` ticket and `candidates`.

    Tickets are ranked by whether they mention the order, then by whether they were created on or before the
    goods received date, then by latest update. `candidates` lists the latest tickets regardless of this ranking.
    """
    join_keys = {
        "email": normalize_email("customer_email"),
        "mention": null_if_empty(strip("order_reference")),
    }
    cases = materialize(
        cases.withColumns(join_keys | {"day": search_reference_date(as_of)})
    )
    cases = cases.withColumn(
        "searched_from", date_sub("day", settings.ticket_lookback_days)
    )
    tickets = materialize(_prepare_tickets(tickets))

    skewed_emails = (
        tickets.groupBy("email")
        .count()
        .filter(col("count") > settings.ticket_shortlist)
    )
    skewed_emails = with_join_hint(materialize(skewed_emails.select("email")))
    shortlist_matches = _choose_from_shortlists(
        lookup_join(cases, skewed_emails, ["email"], "left_anti"), tickets, settings
    )
    skewed_cases = materialize(
        lookup_join(cases, skewed_emails, ["email"], "left_semi")
    )
    timeline_matches = _choose_from_timelines(
        skewed_cases,
        lookup_join(tickets, skewed_emails, ["email"], "left_semi"),
        settings,
    )

    def format_candidate(ticket: Column) -> Column:
        return (
            ticket.dropFields("tiebreak", "updated_on")
            .withField(
                "url",
                concat(lit(settings.ticket_url), ticket["ticket_id"].cast("string")),
            )
            .withField("chosen", ticket["ticket_id"] == col("chosen.ticket_id"))
        )

    def select_result_columns(matches: DataFrame) -> DataFrame:
        return matches.select(
            "receipt_id",
            "customer_email",
            "order_reference",
            "searched_from",
            "tickets_found",
            coalesce("choice.reason", lit(codes.TICKET_NONE)).alias("selection_reason"),
            "chosen",
            coalesce(
                transform(F.filter("shortlist", _is_candidate), format_candidate),
                array(),
            ).alias("candidates"),
        )

    return select_result_columns(shortlist_matches).union(
        select_result_columns(timeline_matches)
    )


def build_link_patch(search_results: DataFrame, as_of: datetime) -> DataFrame:
    """Build the patch for searched cases. Unmatched cases also get a snapshot, so they aren't searched again."""
    snapshot = struct(
        "selection_reason",
        "chosen.ticket_type",
        "chosen.subject",
        "tickets_found",
        "searched_from",
        col("customer_email").alias("searched_email"),
        col("order_reference").alias("searched_reference"),
        "candidates",
    )
    return search_results.select(
        "receipt_id",
        "chosen.ticket_id",
        col("chosen.label").alias("ticket_status"),
        col("chosen.updated_at").alias("ticket_updated_at"),
        snapshot.alias("ticket_snapshot"),
        *audit_columns(codes.ACTOR_TICKETS, as_of),
    )


def _prepare_tickets(tickets: DataFrame) -> DataFrame:
    """Return searchable tickets as `email` and a `details` struct that compares greater for preferred tickets."""
    sort_fields = (
        "updated_at",
        bitwise_not("ticket_id").alias("tiebreak"),
        utc_date("updated_at").alias("updated_on"),
    )
    valid_tickets = tickets.filter("updated_at IS NOT NULL AND email IS NOT NULL")
    return valid_tickets.select(
        "email", struct(*sort_fields, *_TICKET_FIELDS).alias("details")
    )


def _choose_from_shortlists(
    cases: DataFrame, tickets: DataFrame, settings: Settings
) -> DataFrame:
    """Add `shortlist`, `tickets_found`, `choice` and `chosen` where all of an address's tickets fit in the shortlist."""

    def mentions_order(ticket: Column) -> Column:
        return ticket["subject"].contains(col("mention"))

    def is_early(ticket: Column) -> Column:
        return coalesce(
            utc_date(ticket["created_at"]) <= col("goods_received_date"), lit(True)
        )

    subject_matches = F.filter("shortlist", mentions_order)
    tiers = (
        F.filter(subject_matches, is_early),
        subject_matches,
        F.filter("shortlist", is_early),
        col("shortlist"),
    )
    return (
        lookup_join(
            cases, _build_shortlists(tickets, settings.ticket_shortlist), ["email"]
        )
        .withColumn(
            "tickets_found",
            entry_count(F.filter("shortlist", _is_candidate)).cast("bigint"),
        )
        .withColumn("choice", _choose_ticket(*[get(tier, 0) for tier in tiers]))
        .withColumn(
            "chosen", when(isnotnull("choice.ticket.ticket_id"), col("choice.ticket"))
        )
    )


def _choose_from_timelines(
    cases: DataFrame, tickets: DataFrame, settings: Settings
) -> DataFrame:
    """Add `shortlist`, `tickets_found`, `choice` and `chosen` for addresses with any number of tickets."""
    tickets = materialize(_get_searchable_tickets(tickets, cases))
    lookback_days = settings.ticket_lookback_days
    email_keys = ["email"]
    mention_keys = ["email", "mention"]
    email_timeline = _build_timeline(tickets, cases, email_keys, lookback_days, "any")
    email_timeline = email_timeline.join(
        _build_shortlists(tickets, settings.ticket_shortlist), email_keys
    )
    mention_timeline = _build_timeline(
        _find_order_mentions(tickets, cases),
        cases,
        mention_keys,
        lookback_days,
        "naming",
    )
    choice = _choose_ticket(
        _best_early_ticket("naming"),
        col("naming.best"),
        _best_early_ticket("any"),
        col("any.best"),
    )
    matches = (
        lookup_join(
            lookup_join(cases, mention_timeline, [*mention_keys, "day"]),
            email_timeline,
            [*email_keys, "day"],
        )
        .withColumn("tickets_found", zero_if_null("any.candidates"))
        .withColumn("choice", choice)
        .withColumn("ticket_id", col("choice.ticket.ticket_id"))
    )
    return lookup_join(
        matches,
        tickets.selectExpr("ticket.ticket_id", "details AS chosen"),
        ["ticket_id"],
    )


def _choose_ticket(
    early_subject_match: Column, subject_match: Column, early: Column, latest: Column
) -> Column:
    """Given each tier's best ticket, return the first `ticket` that is a candidate, with its tier's `reason`."""
    tiers = (
        (codes.TICKET_SUBJECT_MATCH_BEFORE_RECEIPT, early_subject_match),
        (codes.TICKET_SUBJECT_MATCH_AFTER_RECEIPT, subject_match),
        (codes.TICKET_BEFORE_RECEIPT, early),
        (codes.TICKET_AFTER_RECEIPT, latest),
    )
    return coalesce(
        *[
            when(
                _is_candidate(ticket),
                struct(lit(reason).alias("reason"), ticket.alias("ticket")),
            )
            for reason, ticket in tiers
        ]
    )


def _get_searchable_tickets(tickets: DataFrame, cases: DataFrame) -> DataFrame:
    """Return tickets for the cases' addresses, with `details` and a narrow `ticket` struct for ranking (greatest first).

    Each row also carries the distinct `initials` and `lengths` of its address's order references. These
    sets stay small regardless of how many cases the address has.
    """
    reference_stats = cases.groupBy("email").agg(
        collect_set(substring("mention", 1, 1)).alias("initials"),
        collect_set(length("mention")).alias("lengths"),
    )
    ticket = col("details").dropFields("subject", "ticket_type", "status_code", "label")
    return lookup_join(tickets, reference_stats, ["email"], "inner").withColumn(
        "ticket", ticket
    )


def _find_order_mentions(tickets: DataFrame, cases: DataFrame) -> DataFrame:
    """Return one row per ticket and order reference in its subject, considering only cases with the same address.

    Extracting every substring with a matching first character and length turns the substring test into an equi-join.
    Substrings are deduplicated and the subject is dropped before the join.
    """
    substrings_sql = """flatten(transform(starts, start -> transform(
        filter(lengths, length -> start + length - 1 <= size(letters)),
        length -> array_join(slice(letters, start, length), ''))))"""
    starts_sql = "array_compact(transform(letters, (letter, at) -> if(array_contains(initials, letter), at + 1, NULL)))"
    candidate_mentions = (
        with_column_no_pushdown(tickets, "letters", split("details.subject", ""))
        .withColumn("starts", expr(starts_sql))
        .selectExpr(
            "email", "ticket", f"explode(array_distinct({substrings_sql})) AS mention"
        )
    )
    return lookup_join(
        candidate_mentions,
        cases.select("email", "mention").distinct(),
        ["email", "mention"],
        "left_semi",
    )


def _build_timeline(
    tickets: DataFrame,
    cases: DataFrame,
    keys: Sequence[str],
    lookback_days: int,
    summary_col: str,
) -> DataFrame:
    """Compute the candidate count, best ticket overall and best ticket created so far for each case key and day.

    Each ticket emits a start event on its creation date (nulls sort first) and an end event on the last day
    whose lookback includes its update. Events are pre-aggregated, so the window processes one row per key and day.
    """
    start_event = (utc_date("ticket.created_at"), col("ticket"), lit(False))
    end_event = (date_add("ticket.updated_on", lookback_days), lit(None), lit(True))
    events = tickets.select(
        *keys, stack(lit(2), *start_event, *end_event).alias("day", "ticket", "ends")
    )
    search_days = cases.dropna(subset=list(keys)).select(
        *keys, "day", lit(True).alias("asked")
    )
    daily_events = (
        events.unionByName(search_days, allowMissingColumns=True)
        .groupBy(*keys, "day")
        .agg(
            F.max("ticket").alias("ticket"),
            count_if("ends").alias("ends"),
            bool_or("asked").alias("asked"),
        )
    )
    full_window = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    running_window = full_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    summary = struct(
        (
            F.sum("ends").over(full_window)
            - F.sum("ends").over(running_window)
            + col("ends")
        ).alias("candidates"),
        F.max("ticket").over(full_window).alias("best"),
        F.max("ticket").over(running_window).alias("best_so_far"),
    )
    return (
        daily_events.withColumn(summary_col, summary)
        .filter(f"asked AND {summary_col}.best IS NOT NULL")
        .select(*keys, "day", summary_col)
    )


def _build_shortlists(tickets: DataFrame, size: int) -> DataFrame:
    latest = first_per_key(
        tickets, ["email"], [desc("details.updated_at"), "details.ticket_id"], size
    )
    return latest.groupBy("email").agg(
        sort_array(collect_list("details"), asc=False).alias("shortlist")
    )


def _best_early_ticket(summary_col: str) -> Column:
    """Return the best ticket created on or before the goods received date, or the best overall if that date is null."""
    return expr(
        f"if(goods_received_date IS NULL, {summary_col}.best, {summary_col}.best_so_far)"
    )


def _is_candidate(ticket: Column) -> Column:
    return ticket["updated_on"] >= col("searched_from")
