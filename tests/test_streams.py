"""Tests for streaming jobs across restarts, late data and replays. All log lines are synthetic."""

from datetime import timedelta
from functools import partial

import pytest

from backhaul.plans.enrichment import run_enrichment
from backhaul.sources import tables
from backhaul.streaming.alerts import stream_job_logs
from backhaul.streaming.cases import (
    stream_notices,
    stream_order_responses,
    stream_ticket_changes,
)
from backhaul.streaming.feed import FileFeed
from tests.builders import (
    NOW,
    STATUS_FIELDS,
    ago,
    collect_by_key,
    case,
    make_df,
    message,
    notice,
    response,
    rows,
    sent_mail,
    shop_order,
    ticket,
)


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes one file per batch and restarts the stream from its checkpoint after each."""
    feed = FileFeed(str(tmp_path / "landing"), str(tmp_path / "progress"))

    def run_batches(table, start_stream, *batches):
        for batch in batches:
            make_df(table, *batch).coalesce(1).write.mode("append").parquet(feed.folder)
            start_stream(feed).awaitTermination()

    return run_batches


def test_receipts_are_deduplicated_across_overlapping_polls_and_late_mail(
    warehouse, deliver
):
    first = [
        notice("m1", "A", [("Oil", 7)], B7="Widerruf"),
        message("broken", {"filename": "a.pdf"}),
    ]
    second = [
        *first,
        notice("m2", "A"),
        notice("m3", "B", at=ago(days=400), B7="Widerruf"),
    ]
    deliver(
        tables.MAIL_MESSAGES,
        lambda feed: stream_notices(warehouse, feed, clock=lambda: NOW),
        first,
        second,
    )

    assert collect_by_key(
        warehouse.read(tables.RECEIPTS), "receipt_id", "source_message_id"
    ) == {"wh|A": "m1", "wh|B": "m3"}
    assert collect_by_key(warehouse.read(tables.CASES), "receipt_id", "assignee") == {
        "wh|A": "agent_a",
        "wh|B": "agent_b",
    }
    assert rows(warehouse.read(tables.ITEMS), "sku_reported") == ["7"]
    assert rows(warehouse.read(tables.REJECTED_NOTICES), "message_id") == ["broken"]
    assert rows(warehouse.read(tables.REASON_MAPPING), "occurrence_count") == [2]


def test_only_a_newer_response_replaces_an_order(warehouse, deliver):
    cases = [case(name, order_reference=name) for name in "123"]
    cases.append(case("4", order_reference="1", enrichment_status="ok"))
    warehouse.append(tables.CASES, make_df(tables.CASES, *cases))
    first = [response(5, "#1", shop_order("#1")), response(6, "#2", shop_order("#2"))]
    second = [response(4, "#1", error="late"), response(7, "#2", error="newer")]
    deliver(
        tables.ORDER_RESPONSES,
        lambda feed: stream_order_responses(warehouse, feed),
        first,
        second,
        first,
    )

    assert collect_by_key(
        warehouse.read(tables.CASES), "receipt_id", "enrichment_status", "order_gid"
    ) == {
        "1": ("ok", "order#1"),
        "2": ("error", None),
        "3": (None, None),
        "4": ("ok", None),
    }


def test_newer_failure_clears_stream_enrichment_but_preserves_batch_enrichment(
    warehouse, deliver
):
    success = response(1, "#1", shop_order("#1"))
    warehouse.append(
        tables.CASES, make_df(tables.CASES, case("first parcel", order_reference="1"))
    )
    run_enrichment(warehouse, make_df(tables.ORDER_RESPONSES, success), NOW)
    warehouse.append(
        tables.CASES,
        make_df(tables.CASES, case("second parcel", order_reference="1_02")),
    )

    failure = response(2, "#1", error="timeout")
    deliver(
        tables.ORDER_RESPONSES,
        lambda feed: stream_order_responses(warehouse, feed),
        [success],
        [failure],
    )

    assert collect_by_key(
        warehouse.read(tables.CASES), "receipt_id", "enrichment_status", "order_gid"
    ) == {
        "first parcel": ("ok", "order#1"),
        "second parcel": ("error", None),
    }


def test_ticket_stream_closes_cases_once_and_ignores_stale_versions(
    warehouse, deliver, tmp_path
):
    names = {1: "done", 2: "reopened", 3: "late done", 4: "known newer"}
    cases = [
        case(name, ticket_id=key, ticket_updated_at=NOW if key == 4 else None)
        for key, name in names.items()
    ]
    warehouse.append(tables.CASES, make_df(tables.CASES, *cases))
    warehouse.append(
        tables.ACTIONS, make_df(tables.ACTIONS, *map(sent_mail, names.values()))
    )
    make_df(tables.FEED_PAGES, STATUS_FIELDS).write.parquet(
        tables.FEED_PAGES.path(tmp_path)
    )
    first = [
        ticket(1, 4, ago(days=2)),
        ticket(2, 4, ago(days=2)),
        ticket(3, 2, ago(days=2)),
        ticket(4, 4, None),
    ]
    second = [
        ticket(1, 4, NOW),
        ticket(2, 2, NOW),
        ticket(3, 4, ago(days=3)),
        ticket(4, 4, ago(days=1)),
    ]
    deliver(
        tables.HELPDESK_TICKETS,
        partial(stream_ticket_changes, warehouse, landing=tmp_path),
        first,
        second,
        first,
    )

    assert collect_by_key(
        warehouse.read(tables.CASES), "receipt_id", "status", "ticket_status"
    ) == {
        "done": ("abgeschlossen", "Resolved"),
        "reopened": ("abgeschlossen", "Open"),
        "late done": ("offen", "Open"),
        "known newer": ("offen", None),
    }
    audits = warehouse.read(tables.ACTIONS).filter(
        "action_type = 'fall_auto_geschlossen'"
    )
    assert rows(audits, "receipt_id") == ["done", "reopened"]


def log_row(
    log_id, offset_seconds, code=1, job_name="rma-intake-1", resource_type="batch_job"
):
    text = f"Container called exit({code})."
    return (
        log_id,
        NOW + timedelta(seconds=offset_seconds),
        resource_type,
        job_name,
        "run",
        "ERROR",
        text,
    )


def test_late_failure_counts_in_event_time_window_and_merges_incidents_across_months(
    warehouse, deliver
):
    ignored = [
        log_row(7, 0, code=0),
        log_row(8, 0, code=12),
        log_row(9, 0, job_name="old-rma-1"),
        log_row(10, 0, resource_type=None),
    ]
    first = [
        log_row(1, -3600),
        log_row(2, 3600),
        log_row(2, 3600),
        log_row(3, 3899, code=2),
        log_row(4, 7500),
        *ignored,
    ]
    deliver(tables.JOB_LOGS, lambda feed: stream_job_logs(warehouse, feed), first)
    assert warehouse.read(tables.INCIDENTS).count() == 3

    deliver(
        tables.JOB_LOGS,
        lambda feed: stream_job_logs(warehouse, feed),
        [log_row(5, 0), log_row(3, 3899, code=2)],
    )

    def offset_expr(column):
        return f"unix_seconds({column}) - {int(NOW.timestamp())}"

    windows = rows(
        warehouse.read(tables.FAILURE_WINDOWS), offset_expr("window_start"), "failures"
    )
    assert windows == [(-3600, 1), (0, 1), (3600, 2), (7500, 1)]
    incidents = rows(
        warehouse.read(tables.INCIDENTS),
        offset_expr("opened_at"),
        offset_expr("closes_at"),
        "failures",
    )
    assert incidents == [(-3600, 7499, 4), (7500, 11100, 1)]


def test_notifications_include_updated_windows_and_late_failures_but_skip_duplicates(
    warehouse, deliver
):
    notifications = []

    def notify(windows):
        notifications.append(rows(windows, "window_start", "failures"))

    start_stream = partial(
        stream_job_logs, warehouse, with_incidents=False, notify=notify
    )
    first = [log_row(1, 0), log_row(4, 600)]
    deliver(
        tables.JOB_LOGS,
        start_stream,
        first,
        [log_row(1, 0), log_row(2, 299), log_row(3, -7 * 86_400)],
        first,
    )
    assert notifications == [
        [(NOW, 1), (ago(minutes=-10), 1)],
        [(ago(days=7), 1), (NOW, 2)],
    ]
