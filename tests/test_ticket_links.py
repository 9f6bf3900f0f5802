"""Tests for ticket link audits, suggested resolutions and reply tracking. All messages are synthetic."""

from decimal import Decimal

from backhaul.operators.ticket_links import audit_links
from backhaul.plans.agreements import run_agreements
from backhaul.sources.tables import (
    CASES,
    CUSTOMER_REPLIES,
    HELPDESK_MESSAGES,
    HELPDESK_TICKETS,
    SUGGESTED_RESOLUTIONS,
)
from backhaul.streaming.cases import apply_messages
from tests.builders import ago, collect_by_key, case, list_data_files, make_df, ticket


def test_link_is_confirmed_only_by_whole_word_match_on_case_order_number():
    cases = make_df(
        CASES,
        case("subject", ticket_id=1, order_reference="G4183_02", channel="shop_b"),
        case("message", ticket_id=2, order_reference="100001"),
        case("other", ticket_id=2, order_reference="100002"),
        case("part of a word", ticket_id=3, order_reference="100003"),
        case("marketplace", ticket_id=3, order_reference="ABC123", channel="market_b"),
        case("archived", ticket_id=9, order_reference="#"),
        case("unlinked", order_reference="100004"),
    )
    polls = (
        ticket(1, subject="Order #g4183"),
        ticket(3, subject="ABC123"),
        ticket(3, 2, ago(days=1), subject="100003"),
    )
    messages = (
        (2, 1, "note", "> Nr.100001/100004, 100004"),
        (3, 1, "customer", "x100003 999999"),
        (3, 2, None, None),
    )
    audited = audit_links(
        cases,
        make_df(HELPDESK_TICKETS, *polls),
        make_df(HELPDESK_MESSAGES, *messages * 2),
    )
    assert collect_by_key(
        audited, "receipt_id", "in_subject", "in_messages", "other_orders", "verdict"
    ) == {
        "subject": (True, False, 0, "confirmed"),
        "message": (False, True, 1, "confirmed"),
        "other": (False, False, 2, "other_order"),
        "part of a word": (False, False, 0, "unproven"),
        "marketplace": (False, False, 0, "unproven"),
        "archived": (False, False, 0, "unproven"),
    }


def test_suggested_resolution_requires_confirmed_ticket_linked_to_single_case(
    warehouse,
):
    fields = {
        "order_reference": "7",
        "proposed_refund": 25,
        "refund_options": {"maximum": 28},
    }
    cases = [
        case(name, ticket_id=key, **fields)
        for key, name in enumerate(["refund", "voucher", "shared", "offered"])
    ]
    cases += [
        case("resolved", ticket_id=2, resolution="erstattet"),
        case("unconfirmed", ticket_id=4),
    ]
    warehouse.append(CASES, make_df(CASES, *cases))
    polls = make_df(
        HELPDESK_TICKETS, *[ticket(key, subject="Order 7") for key in range(5)]
    )
    offers = [
        (key, 1, "agent", f"A {'voucher' if key == 1 else 'refund'} of 30 €?")
        for key in range(5)
    ]
    messages = make_df(
        HELPDESK_MESSAGES,
        *offers,
        *[(key, 2, "customer", "Yes.") for key in (0, 1, 2, 4)],
    )
    files_before = list_data_files(warehouse.root)

    counts = run_agreements(warehouse, polls, messages, dry_run=True).counts
    assert counts == {
        "usable": 3,
        "shared": 1,
        "unconfirmed": 1,
        "erstattet": 1,
        "neuversand": 0,
        "gutschein": 1,
    }
    assert list_data_files(warehouse.root) == files_before

    run_agreements(warehouse, polls, messages)
    assert collect_by_key(
        warehouse.read(SUGGESTED_RESOLUTIONS),
        "receipt_id",
        *SUGGESTED_RESOLUTIONS.schema.names[2:],
    ) == {
        "refund": ("usable", "erstattet", 30, "Yes.", Decimal(5), True),
        "voucher": ("usable", "gutschein", 30, "Yes.", None, None),
        "offered": ("usable", *[None] * 5),
        "shared": ("shared", *[None] * 5),
        "unconfirmed": ("unconfirmed", *[None] * 5),
    }
    assert files_before < list_data_files(warehouse.root)


def test_replies_stay_pending_until_later_agent_message_regardless_of_arrival_order(
    warehouse,
):
    contacted = {"status": "kunde_kontaktiert", "waiting_since": ago(days=2)}
    cases = [
        case(name, ticket_id=key, **contacted)
        for key, name in enumerate(["replied", "never answered", "silent"])
    ]
    cases += [
        case("open", ticket_id=0),
        case("closed", ticket_id=0, status="abgeschlossen"),
        case("unlinked"),
    ]
    warehouse.append(CASES, make_df(CASES, *cases))
    first = [(0, days, "customer", None, ago(days=days)) for days in (1, 3, 4)] + [
        (1, 1, "customer", "", ago(days=2))
    ]
    late = [
        (0, 9, "agent", "Hello", ago(days=3)),
        (0, 10, "note", "", ago(hours=1)),
        (2, 1, "system", "", ago(days=1)),
    ]

    for batch in (first * 2, late, first):
        apply_messages(warehouse, make_df(HELPDESK_MESSAGES, *batch))

    assert collect_by_key(
        warehouse.read(CUSTOMER_REPLIES),
        "receipt_id",
        *CUSTOMER_REPLIES.schema.names[2:7],
    ) == {
        "replied": (ago(days=3), ago(days=1), 1, ago(days=1), True),
        "open": (ago(days=3), ago(days=1), 1, ago(days=1), False),
        "never answered": (None, ago(days=2), 1, ago(days=2), False),
        "silent": (None, None, 0, None, False),
    }
