"""Tests for retrying rejected notices and reparsing stored forms. All failures and corrupt records are synthetic."""

import json
from dataclasses import replace
from datetime import timedelta

import pytest

from backhaul import Warehouse
from backhaul.cli import main
from backhaul.config import DEFAULTS
from backhaul.plans.ingest import retry_rejected, run_ingest
from backhaul.plans.reparse import run_reparse
from backhaul.sources.tables import (
    CASES,
    ITEMS,
    MAIL_MESSAGES,
    REASON_MAPPING,
    RECEIPTS,
    REJECTED_NOTICES,
)
from tests.builders import (
    NOW,
    ago,
    collect_by_key,
    list_data_files,
    file_part,
    make_df,
    item,
    message,
    notice,
    receipt,
    rows,
)

LATER = NOW + timedelta(days=40)


def list_table_files(warehouse, *tables):
    return [list_data_files(table.path(warehouse.root)) for table in tables]


@pytest.fixture
def mailbox(warehouse):
    """Messages ingested with a decoder that fails on every form containing a return reason."""

    def failing_decoder(content):
        if b"Widerruf" in content:
            raise OSError("out of order")
        return json.loads(content)

    messages = [
        notice("fine", "A"),
        notice("resent", "A", B7="Widerruf"),
        notice("recent", "B", [("Oil", 7)], B7="Widerruf"),
        notice("older copy", "B", at=ago(days=1), B7="Widerruf"),
        notice("old", "C", at=ago(days=400), B7="Widerruf"),
        message("broken", file_part("D.xls", b"garbage")),
        message("photo", {"filename": "a.jpg"}),
    ]
    run_ingest(
        warehouse, make_df(MAIL_MESSAGES, *messages), NOW, decoder=failing_decoder
    )
    return make_df(
        MAIL_MESSAGES, *messages * 2, notice("not rejected", "E", at=ago(days=9))
    )


def test_retry_processes_only_quarantined_notices_and_releases_readable_ones(
    warehouse, mailbox, tmp_path
):
    result = retry_rejected(warehouse, mailbox, LATER)

    assert [
        result.counts[name] for name in ("retried", "recovered", "still_rejected")
    ] == [6, 4, 2]
    assert collect_by_key(result.changes, "message_id", "first_outcome", "outcome") == {
        "resent": ("unreadable", "already_stored"),
        "recent": ("unreadable", "new"),
        "older copy": ("unreadable", "duplicate"),
        "old": ("unreadable", "new"),
        "broken": ("unreadable", "unreadable"),
        "photo": ("no_spreadsheet", "no_spreadsheet"),
    }
    expected_assignees = {"wh|A": "agent_a", "wh|B": "agent_b", "wh|C": "agent_c"}
    assert (
        collect_by_key(warehouse.read(CASES), "receipt_id", "assignee")
        == expected_assignees
    )
    assert rows(warehouse.read(REJECTED_NOTICES), "message_id", "rejected_at") == [
        ("broken", NOW),
        ("photo", NOW),
    ]
    assert rows(warehouse.read(REASON_MAPPING), "occurrence_count") == [2]

    files_before = list_table_files(warehouse, RECEIPTS, ITEMS, CASES, REJECTED_NOTICES)
    mailbox.write.parquet(MAIL_MESSAGES.path(tmp_path))
    main(["retry-rejected", "--landing", str(tmp_path), "--warehouse", warehouse.root])
    assert (
        list_table_files(warehouse, RECEIPTS, ITEMS, CASES, REJECTED_NOTICES)
        == files_before
    )


def test_ingest_retries_within_lookback_and_recovers_from_failed_quarantine_cleanup(
    warehouse, mailbox, monkeypatch
):
    def failing_remove(*_):
        raise OSError("stopped for the test")

    with monkeypatch.context() as patcher, pytest.raises(OSError, match="stopped"):
        patcher.setattr(Warehouse, "remove", failing_remove)
        run_ingest(warehouse, mailbox, NOW, days=3)
    counts = run_ingest(warehouse, mailbox, NOW, days=3).counts

    assert [
        counts[name] for name in ("receipts", "retried", "recovered", "errors")
    ] == [0, 5, 3, 2]
    assert rows(warehouse.read(RECEIPTS), "receipt_id") == ["wh|A", "wh|B"]
    assert rows(warehouse.read(REJECTED_NOTICES), "message_id") == [
        "broken",
        "old",
        "photo",
    ]


def test_reparse_repairs_parsed_data_idempotently_and_preserves_staff_edits(warehouse):
    messages = make_df(
        MAIL_MESSAGES,
        notice(
            "m1",
            "two",
            [("Oil", 7, None, "2,0"), ("Bar", "007", None, 1)],
            E14=3,
            B12="30.10.2026",
        ),
        notice("m2", "footer only", [(None,), ("Signed", None, None, 5)], E14=0),
        notice("m3", "right anyway", E14=0),
    )
    faulty_settings = replace(
        DEFAULTS, layout=replace(DEFAULTS.layout, first_item_row=17)
    )
    run_ingest(warehouse, messages, NOW, faulty_settings)
    warehouse.update(
        CASES,
        "receipt_id",
        make_df("receipt_id string, assignee string", ("wh|two", "kim")),
    )
    invalid_json = {
        "no copy": None,
        "cut": '[["a"',
        "trailing": "[[]]]",
        "flat": '["a"]',
        "boolean": "[[true]]",
    }
    warehouse.append(
        RECEIPTS,
        make_df(
            RECEIPTS,
            *[receipt(name, cells_json=text) for name, text in invalid_json.items()]
        ),
    )
    warehouse.append(
        ITEMS, make_df(ITEMS, *[item(name, 1, "kept") for name in invalid_json])
    )
    files_before = list_data_files(warehouse.root)

    dry_run_result = run_reparse(warehouse, LATER, parser_version="2", dry_run=True)
    assert list_data_files(warehouse.root) == files_before
    assert rows(dry_run_result.changes.filter("NOT readable"), "receipt_id") == [
        "boolean",
        "cut",
        "flat",
        "trailing",
    ]
    assert dry_run_result.counts == {
        "reparsed": 3,
        "unreadable_copies": 4,
        "mismatches_before": 2,
        "mismatches_after": 0,
        "cases_changed": 2,
        "receipts_changed": 3,
        "item_lists_changed": 2,
    }

    main(["reparse", "--warehouse", warehouse.root, "--parser-version", "2"])
    assert rows(warehouse.read(ITEMS), "sku_reported", "item_index") == [
        ("007", 2),
        ("7", 1),
        *[("kept", 1)] * 5,
    ]
    assert collect_by_key(
        warehouse.read(CASES), "receipt_id", "received_units", "assignee", "updated_by"
    ) == {
        "wh|two": (3, "kim", "reparse"),
        "wh|footer only": (0, "agent_b", "reparse"),
        "wh|right anyway": (0, "agent_c", "ingest"),
    }
    assert (
        rows(warehouse.read(RECEIPTS), "layout_version", "qty_check_ok")
        == [("2", True)] * 3 + [(None, None)] * 5
    )

    files_before = list_data_files(warehouse.root)
    run_reparse(warehouse, LATER, parser_version="2")
    assert list_data_files(warehouse.root) == files_before


def test_only_parsed_receipt_columns_can_be_updated(warehouse):
    warehouse.append(RECEIPTS, make_df(RECEIPTS, receipt("a")))
    with pytest.raises(ValueError, match="append-only"):
        warehouse.update(
            RECEIPTS,
            "receipt_id",
            make_df("receipt_id string, cells_json string", ("a", "[]")),
        )
