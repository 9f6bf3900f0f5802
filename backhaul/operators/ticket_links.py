"""Use ticket messages to validate case-to-ticket links and determine who needs to reply."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    when,
)

from backhaul import codes
from backhaul.config import DEFAULTS, Settings
from backhaul.functions.numbers import zero_if_null
from backhaul.functions.text import null_if_empty
from backhaul.operators.keys import KeySet
from backhaul.operators.relational import lookup_join, prefilter_by_keys
from backhaul.operators.tickets import get_current_tickets
from backhaul.runtime import stage

_WORD_PATTERN = "[A-Za-z0-9]+"


def audit_links(
    cases: DataFrame,
    polls: DataFrame,
    messages: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """For each linked case, report where the ticket mentions its order number and how many other orders it mentions.

    The verdict is `confirmed` if the subject or a message mentions the number, `other_order` if only other
    cases' numbers are mentioned, and `unproven` otherwise. A shop case's order number is the first word of
    its order reference.
    """
    order_number = null_if_empty(
        lower(regexp_extract("order_reference", _WORD_PATTERN, 0))
    )
    cases = cases.withColumn(
        "number", when(col("channel").isin(settings.shops), order_number)
    )
    linked_cases = cases.filter("ticket_id IS NOT NULL")
    order_numbers = cases.select("number").dropna()

    polls, messages = (
        prefilter_by_keys(df, linked_cases, "ticket_id") for df in (polls, messages)
    )
    subjects = get_current_tickets(polls).selectExpr(
        "ticket_id", "subject AS text", "true AS is_subject"
    )
    texts = subjects.union(messages.selectExpr("ticket_id", "text", "false"))
    words = texts.withColumn(
        "word", explode(regexp_extract_all("text", lit(_WORD_PATTERN), 0))
    )
    candidates = prefilter_by_keys(
        words.withColumn("number", lower("word")), order_numbers, "number"
    ).groupBy("ticket_id", "number")
    locations = candidates.agg(
        expr("any(is_subject) AS in_subject"),
        expr("any(NOT is_subject) AS in_messages"),
    )
    mentions = stage(
        lookup_join(locations, order_numbers.distinct(), ["number"], "left_semi")
    )

    is_confirmed = col("in_subject") | col("in_messages")
    other_order_count = zero_if_null("count") - is_confirmed.cast("bigint")
    verdict = (
        when(is_confirmed, "confirmed")
        .when(other_order_count > 0, "other_order")
        .otherwise("unproven")
    )
    return (
        lookup_join(
            lookup_join(linked_cases, mentions, ["ticket_id", "number"]),
            mentions.groupBy("ticket_id").count(),
            ["ticket_id"],
        )
        .fillna({"in_subject": False, "in_messages": False})
        .select(
            "receipt_id",
            "ticket_id",
            "ticket_snapshot.selection_reason",
            "in_subject",
            "in_messages",
            other_order_count.alias("other_orders"),
            verdict.alias("verdict"),
        )
    )


def dialogue_turns(messages: DataFrame) -> DataFrame:
    """Return each ticket's deduplicated customer and agent turns, with timestamps but no message text."""
    dialogue_messages = messages.filter(
        col("role").isin(codes.ROLE_CUSTOMER, codes.ROLE_AGENT)
    )
    return dialogue_messages.select("ticket_id", "turn", "role", "sent_at").distinct()


def get_watched_cases(cases: DataFrame, *extra_columns: str) -> DataFrame:
    """Return open cases with a ticket. `contacted_at` is `waiting_since` for cases in customer-contacted status."""
    contacted_at = when(
        col("status") == codes.CASE_CUSTOMER_CONTACTED, col("waiting_since")
    )
    watched_cases = cases.filter(
        isnotnull("ticket_id") & (col("status") != codes.CASE_CLOSED)
    )
    return watched_cases.select(
        "receipt_id", "ticket_id", contacted_at.alias("contacted_at"), *extra_columns
    )


def with_reply_status(
    watched_cases: DataFrame, turns: DataFrame, ticket_ids: KeySet
) -> DataFrame:
    """Add the last agent and customer message times, and the count and start time of unanswered customer messages.

    `replied` is true if a contacted customer has written since `contacted_at`. `turns` must be limited to
    `ticket_ids`, a key set whose size has been measured. Turns are shuffled only if that set is very large.
    """
    is_agent = col("role") == codes.ROLE_AGENT
    last_agent_replies = (
        turns.filter(is_agent)
        .groupBy("ticket_id")
        .agg(F.max("sent_at").alias("last_agent_at"))
    )
    customer_sent_at = when(~is_agent, col("sent_at"))
    unanswered_sent_at = when(
        expr("(sent_at <= last_agent_at) IS NOT TRUE"), customer_sent_at
    )
    ticket_stats = (
        lookup_join(turns, ticket_ids.hinted(last_agent_replies), ["ticket_id"])
        .groupBy("ticket_id", "last_agent_at")
        .agg(
            F.max(customer_sent_at).alias("last_customer_at"),
            count(unanswered_sent_at).alias("unanswered"),
            F.min(unanswered_sent_at).alias("unanswered_since"),
        )
    )
    has_replied = expr("(last_customer_at > contacted_at) IS TRUE")
    return lookup_join(
        watched_cases, ticket_ids.hinted(ticket_stats), ["ticket_id"]
    ).withColumns({"unanswered": zero_if_null("unanswered"), "replied": has_replied})
