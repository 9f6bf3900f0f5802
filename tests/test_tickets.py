"""Tests for ticket status labels, case-to-ticket matching and the ticket job."""

import json
from datetime import UTC, date, datetime, timedelta
from random import Random

import pytest

from backhaul import Warehouse
from backhaul.operators import tickets
from backhaul.operators.ticket_search import search_tickets
from backhaul.plans.tickets import run_tickets
from backhaul.sources.tables import (
    ACTIONS,
    CASES,
    FEED_PAGES,
    HELPDESK_TICKETS,
    RECEIPTS,
)
from tests.builders import (
    NOW,
    STATUS_FIELDS,
    ago,
    collect_by_key,
    case,
    list_data_files,
    make_df,
    page,
    receipt,
    rows,
    sent_mail,
    ticket,
)

SEARCHES_SCHEMA = "receipt_id int, customer_email string, order_reference string, goods_received_date date"
SELECTION_REASONS = {
    (True, True): "bestellnummer_im_betreff",
    (True, False): "bestellnummer_im_betreff_nach_eingang",
    (False, True): "aktuellstes_vor_wareneingang",
    (False, False): "nur_nach_wareneingang",
}


def labels(*pages):
    polls = make_df(
        HELPDESK_TICKETS, *[ticket(code or 0, code) for code in (None, 2, 4, 5, 6)]
    )
    return list(
        collect_by_key(
            tickets.get_labelled_tickets(polls, make_df(FEED_PAGES, *pages)),
            "ticket_id",
            "label",
        ).values()
    )


def test_labels_use_latest_metadata_or_fall_back_to_status_code():
    choices = {
        "02": ["Open", "x"],
        "4": "[Resolved]",
        "5": 7,
        "-6": "negative",
        "x": "text",
    }
    fields = [
        None,
        {"name": "type", "choices": ["a"]},
        {"name": "status", "choices": choices},
    ]
    assert labels(page("ticket_fields", 2, fields)) == [
        None,
        "Open",
        "[Resolved]",
        "7",
        "6",
    ]
    truncated_page = page("ticket_fields", 3, json.dumps(fields)[:-1])
    assert (
        labels(page("ticket_fields", 2, fields), truncated_page)
        == labels()
        == [None, "2", "4", "5", "6"]
    )


def test_current_tickets_keep_latest_version_regardless_of_fetch_order():
    polls = make_df(
        HELPDESK_TICKETS,
        ticket(1, 2, None),
        ticket(1, 3, ago(days=1)),
        ticket(1, 4, ago(days=1), fetched_at=ago(hours=1), email=" KIM@example.org\t"),
        ticket(1, 5, ago(days=2), fetched_at=ago(minutes=1)),
    )
    assert rows(tickets.get_current_tickets(polls), "status_code", "email") == [
        (4, "kim@example.org")
    ]


def reference_ticket_search(search, polls):
    _, email, order_reference, received_date = search
    cutoff_date = (received_date or NOW.date()) - timedelta(days=120)
    customer_tickets = [
        t for t in polls if t["email"] and t["email"] == email.strip().lower()
    ]
    candidates = [
        t
        for t in customer_tickets
        if t["updated_at"] and t["updated_at"].date() >= cutoff_date
    ]
    candidates.sort(key=lambda t: (-t["updated_at"].timestamp(), t["ticket_id"]))
    order_reference = (order_reference or "").strip()

    def get_priority(t):
        is_before_receipt = (
            not received_date
            or not t["created_at"]
            or t["created_at"].date() <= received_date
        )
        return (
            bool(order_reference) and order_reference in (t["subject"] or ""),
            is_before_receipt,
        )

    best = max(candidates, key=get_priority, default=None)
    selection = (
        (SELECTION_REASONS[get_priority(best)], best["ticket_id"])
        if best
        else ("kein_ticket", None)
    )
    return len(candidates), *selection, [t["ticket_id"] for t in candidates[:10]]


def test_ticket_search_matches_brute_force_reference():
    rng = Random(5)
    order_refs = [
        "12",
        "121",
        "1212",
        "12_02",
        "G12",
        "g12",
        " 21 ",
        "",
        None,
        "\\E(",
        "E.",
        "\N{GRINNING FACE}1",
        "a\nb",
    ]

    def random_email():
        return rng.choice(
            ["house@example.org", f"c{rng.randrange(40)}@example.org", ""]
        )

    def random_ts():
        return rng.choice(
            [None, *[ago(days=10 * rng.randrange(30), seconds=rng.choice([0, 1]))] * 9]
        )

    polls = [
        ticket(
            key,
            2,
            random_ts(),
            email=random_email(),
            created_at=random_ts(),
            subject=subject and f"Re: {subject}1",
        )
        for key, subject in enumerate(rng.choices(order_refs, k=400), -200)
    ]
    searches = [
        (
            key,
            f" {random_email().upper()}",
            rng.choice(order_refs),
            (ts := random_ts()) and ts.date(),
        )
        for key in range(600)
    ]
    labelled_tickets = tickets.get_labelled_tickets(
        make_df(HELPDESK_TICKETS, *polls), make_df(FEED_PAGES)
    )
    result = search_tickets(make_df(SEARCHES_SCHEMA, *searches), labelled_tickets, NOW)
    result_columns = (
        "tickets_found",
        "selection_reason",
        "chosen.ticket_id",
        "candidates.ticket_id",
    )
    actual = collect_by_key(result, "receipt_id", *result_columns)
    assert actual == {
        search[0]: reference_ticket_search(search, polls) for search in searches
    }
    assert {row[1] for row in actual.values()} == {
        *SELECTION_REASONS.values(),
        "kein_ticket",
    }


@pytest.fixture
def helpdesk(warehouse):
    cases = make_df(
        CASES,
        case(
            "closes",
            ticket_id=1,
            ticket_status="Resolved",
            ticket_updated_at=ago(days=5),
            waiting_since=ago(days=5),
        ),
        case("no mail", ticket_id=2, ticket_status="Open"),
        case("shared", ticket_id=3),
        case("closed before", ticket_id=3, status="abgeschlossen"),
        case("archived", ticket_id=4, ticket_status="Open"),
        case("new link", customer_email="new@example.org", order_reference="77"),
        case(
            "searched in vain",
            customer_email="new@example.org",
            ticket_snapshot={"tickets_found": 0},
        ),
    )
    warehouse.append(CASES, cases)
    warehouse.append(
        RECEIPTS, make_df(RECEIPTS, receipt("new link"), receipt("searched in vain"))
    )
    mails = [sent_mail(name) for name in ("closes", "shared", "new link")] + [
        sent_mail("no mail", success=None)
    ]
    warehouse.append(ACTIONS, make_df(ACTIONS, *mails))
    polls = [
        ticket(1, 4),
        ticket(2, 4),
        ticket(3, 4),
        ticket(5, 4, email="new@example.org", subject="Order 77"),
    ]
    return make_df(HELPDESK_TICKETS, *polls), make_df(FEED_PAGES, STATUS_FIELDS)


def test_job_closes_only_contacted_cases_and_leaves_newly_linked_cases_open(
    warehouse, helpdesk
):
    counts = run_tickets(warehouse, *helpdesk, NOW).counts

    assert [
        counts[name] for name in ("refreshed", "closed", "blocked", "errors", "linked")
    ] == [2, 1, 2, 1, 1]
    cases = warehouse.read(CASES)
    assert collect_by_key(
        cases,
        "receipt_id",
        "status",
        "ticket_status",
        "ticket_updated_at",
        "updated_by",
    ) == {
        "closes": ("abgeschlossen", "Resolved", ago(days=5), "auto_ticket_geschlossen"),
        "no mail": ("offen", "Resolved", NOW, "tickets"),
        "shared": ("offen", "Resolved", NOW, "tickets"),
        "closed before": ("abgeschlossen", None, None, "staff"),
        "archived": ("offen", "Open", None, "staff"),
        "new link": ("offen", "Resolved", NOW, "tickets"),
        "searched in vain": ("offen", None, None, "staff"),
    }
    assert rows(
        cases.filter("receipt_id = 'closes'"), "closed_at", "waiting_since"
    ) == [(NOW, None)]
    (snapshot,) = rows(cases.filter("receipt_id = 'new link'"), "ticket_snapshot")
    assert (snapshot["searched_from"], snapshot["searched_reference"]) == (
        date(2026, 7, 4),
        "77",
    )
    assert [(c["url"], c["chosen"]) for c in snapshot["candidates"]] == [
        ("https://desk.example/a/tickets/5", True)
    ]


def test_rerun_after_failed_case_update_does_not_duplicate_audit_action(
    warehouse, helpdesk, monkeypatch
):
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(Warehouse, "update", lambda *_: 1 / 0)
        run_tickets(warehouse, *helpdesk, NOW)
    run_tickets(warehouse, *helpdesk, datetime(2026, 12, 5, tzinfo=UTC))

    audits = warehouse.read(ACTIONS).filter("action_type = 'fall_auto_geschlossen'")
    assert rows(audits, "receipt_id", "external_id") == [("closes", "1")]
    assert (
        collect_by_key(warehouse.read(CASES), "receipt_id", "status")["closes"]
        == "abgeschlossen"
    )


def test_dry_run_retry_includes_previously_unmatched_cases_and_writes_nothing(
    warehouse, helpdesk
):
    files_before = list_data_files(warehouse.root)
    result = run_tickets(warehouse, *helpdesk, NOW, dry_run=True, retry=True, limit=2)
    assert collect_by_key(result.changes, "receipt_id", "ticket_id") == {
        "new link": 5,
        "searched in vain": 5,
    }
    assert list_data_files(warehouse.root) == files_before


def test_retries_with_limit_rotate_through_unmatched_cases(warehouse):
    warehouse.append(
        CASES,
        make_df(CASES, *[case(name, customer_email="x@example.org") for name in "ab"]),
    )
    warehouse.append(RECEIPTS, make_df(RECEIPTS, receipt("a"), receipt("b")))
    empty_inputs = make_df(HELPDESK_TICKETS), make_df(FEED_PAGES)
    results = [
        run_tickets(warehouse, *empty_inputs, NOW, retry=True, limit=1)
        for _ in range(2)
    ]
    actual = [
        (rows(result.changes, "receipt_id"), result.counts["deferred"])
        for result in results
    ]
    assert actual == [(["a"], 1), (["b"], 1)]
