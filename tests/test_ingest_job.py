"""Tests for the ingest job against persisted warehouse tables."""

import json
from datetime import date, timedelta
from pathlib import Path

import pytest

from backhaul import Warehouse
from backhaul.cli import main
from backhaul.operators.intake import build_mail_ledger
from backhaul.plans.ingest import IngestMode, refresh_reasons, run_ingest
from backhaul.sources.tables import (
    CASES,
    ITEMS,
    MAIL_MESSAGES,
    REASON_MAPPING,
    RECEIPTS,
    REJECTED_NOTICES,
    SETTLED_MESSAGES,
)
from tests.builders import (
    NOW,
    ago,
    collect_by_key,
    case,
    list_data_files,
    file_part,
    make_df,
    item,
    message,
    notice,
    receipt,
    rows,
)


@pytest.fixture
def mailbox():
    header = {
        "B5": "DE-01067 Velau",
        "B7": "Widerruf: zu groß",
        "B9": "#100001",
        "B12": "30.10.2026",
        "E14": 3,
    }
    return make_df(
        MAIL_MESSAGES,
        notice("m1", "A", [("Oil", 7, "A-1", 2), ("Bar", 8, "A-2", 1)], **header),
        notice("m2", "A", [("Older version", 9)], at=ago(hours=1)),
        notice("m3", "B", at=ago(days=40)),
        message("m4", file_part("C.xls", b"made-up garbage")),
    )


def test_live_run_deduplicates_receipts_and_is_idempotent(warehouse, mailbox):
    warehouse.append(
        ITEMS, make_df(ITEMS, item("wh|B", 1, "leftover"), item("wh|other", 1, "kept"))
    )
    warehouse.append(CASES, make_df(CASES, case("wh|B", assignee="agent_a")))

    counts = run_ingest(warehouse, mailbox, NOW).counts

    zero_counts = {"unreadable_payloads": 0, "retried": 0, "recovered": 0}
    assert counts == {
        "receipts": 2,
        "items": 2,
        "cases": 2,
        "quantity_mismatches": 1,
        "errors": 1,
        **zero_counts,
    }
    assert rows(warehouse.read(ITEMS), "sku_reported") == ["7", "8", "kept"]
    assert collect_by_key(
        warehouse.read(CASES), "receipt_id", "assignee", "received_units"
    ) == {
        "wh|A": ("agent_b", 3),
        "wh|B": ("agent_c", 0),
    }
    stored = collect_by_key(
        warehouse.read(RECEIPTS),
        "source_message_id",
        "goods_received_date",
        "city",
        "reason_note",
    )
    assert stored == {
        "m1": (date(2026, 10, 30), "Velau", "zu groß"),
        "m3": (None, None, None),
    }
    assert Path(
        RECEIPTS.path(warehouse.root), "goods_received_date=2026-10-30"
    ).is_dir()

    files = {
        table: list_data_files(table.path(warehouse.root))
        for table in (RECEIPTS, ITEMS, CASES)
    }
    assert run_ingest(warehouse, mailbox, NOW).counts["receipts"] == 0
    assert files == {
        table: list_data_files(table.path(warehouse.root)) for table in files
    }
    assert rows(warehouse.read(REJECTED_NOTICES), "message_id", "stage") == [
        ("m4", "workbook")
    ]
    assert rows(
        warehouse.read(REASON_MAPPING), "reason_normalized", "occurrence_count"
    ) == [("widerruf", 1)]


def test_rerun_a_month_later_recovers_from_failed_receipts_write(
    warehouse, mailbox, monkeypatch
):
    original_append = Warehouse.append

    def fail_on_receipts(self, table, df):
        if table is RECEIPTS:
            raise OSError("stopped for the test")
        original_append(self, table, df)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(Warehouse, "append", fail_on_receipts)
        run_ingest(warehouse, mailbox, NOW)
    assert (warehouse.read(CASES).count(), warehouse.read(RECEIPTS).count()) == (2, 0)

    rerun_at = NOW + timedelta(days=31)
    run_ingest(warehouse, mailbox, rerun_at)

    assert rows(warehouse.read(ITEMS), "ingested_at") == [rerun_at, rerun_at]
    assert collect_by_key(warehouse.read(CASES), "receipt_id", "created_at") == {
        "wh|A": rerun_at,
        "wh|B": rerun_at,
    }
    assert rows(warehouse.read(RECEIPTS), "receipt_id") == ["wh|A", "wh|B"]


def test_recovers_from_shuffle_and_cache_loss_before_each_write(
    warehouse, mailbox, monkeypatch
):
    jsc = warehouse.spark._jsc
    spark_env = jsc.sc().env()

    def with_executor_loss(write):
        def wrapper(*args):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in jsc.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            write(*args)

        return wrapper

    for name in ("append", "replace_by_key", "rebuild"):
        monkeypatch.setattr(
            Warehouse, name, with_executor_loss(getattr(Warehouse, name))
        )
    run_ingest(warehouse, mailbox, NOW)

    assert collect_by_key(warehouse.read(CASES), "receipt_id", "assignee") == {
        "wh|A": "agent_a",
        "wh|B": "agent_b",
    }
    assert rows(warehouse.read(RECEIPTS), "receipt_id") == ["wh|A", "wh|B"]


def test_backfill_writes_closed_cases_within_lookback_window(warehouse, mailbox):
    run_ingest(warehouse, mailbox, NOW, mode=IngestMode.BACKFILL, days=30)
    cases = rows(
        warehouse.read(CASES),
        "receipt_id",
        "status",
        "resolution",
        "assignee",
        "closed_at",
    )
    assert cases == [("wh|A", "abgeschlossen", "vor_tool_start", None, NOW)]


def test_limit_ingests_latest_receipts_first_and_defers_the_rest(warehouse, mailbox):
    results = [
        run_ingest(warehouse, mailbox, NOW, mode=IngestMode.BACKFILL, limit=1)
        for _ in range(2)
    ]
    assert [
        (rows(result.changes, "message_id"), result.counts["deferred"])
        for result in results
    ] == [
        (["m1"], 1),
        (["m3"], 0),
    ]


def test_cli_ingests_late_and_undated_mail_without_overwriting_existing_cases(
    warehouse, tmp_path
):
    warehouse.append(
        RECEIPTS,
        make_df(RECEIPTS, receipt("wh|old", goods_received_date=date(2020, 1, 1))),
    )
    warehouse.append(
        CASES, make_df(CASES, case("wh|old", status="abgeschlossen", ticket_id=7))
    )
    messages = (
        notice("m1", "late", at=ago(days=9)),
        notice("m2", "undated") | {"internal_date": None},
        notice("m3", "old"),
    )
    make_df(MAIL_MESSAGES, *messages).write.parquet(MAIL_MESSAGES.path(tmp_path))

    main(
        [
            "ingest",
            "--landing",
            str(tmp_path),
            "--warehouse",
            warehouse.root,
            "--as-of",
            "2026-11-01",
        ]
    )

    assert rows(warehouse.read(RECEIPTS), "receipt_id") == [
        "wh|late",
        "wh|old",
        "wh|undated",
    ]
    assert collect_by_key(warehouse.read(CASES), "receipt_id", "status", "ticket_id")[
        "wh|old"
    ] == ("abgeschlossen", 7)


def test_settled_messages_are_reprocessed_only_on_rescan(warehouse, mailbox):
    decode_count = warehouse.spark.sparkContext.accumulator(0)

    def decode(content):
        decode_count.add(1)
        return json.loads(content)

    run_ingest(warehouse, mailbox, NOW)
    updated_mailbox = mailbox.union(make_df(MAIL_MESSAGES, notice("m5", "D")))
    # Two messages are decoded: the new one and the rejected one, which is not marked as settled.
    assert (
        run_ingest(warehouse, updated_mailbox, NOW, decoder=decode).counts["receipts"],
        decode_count.value,
    ) == (1, 2)
    assert (
        run_ingest(warehouse, updated_mailbox, NOW, decoder=decode, rescan=True).counts[
            "receipts"
        ],
        decode_count.value,
    ) == (0, 7)


def test_records_every_message_in_ledger_and_counts_unreadable_payloads(
    warehouse, mailbox
):
    def make_modified_notice(name, old, new):
        base_notice = notice(name, name)
        return base_notice | {"payload": base_notice["payload"].replace(old, new)}

    extra_messages = make_df(
        MAIL_MESSAGES,
        make_modified_notice(
            "deep", '"parts"', f'"trace": {"[" * 2000}{"]" * 2000}, "parts"'
        ),
        make_modified_notice("escaped", '"parts"', r'"\u0070arts"'),
        make_modified_notice("cut", "}]}", ""),
        make_modified_notice("stranger", "depot.example", "example.org"),
        make_modified_notice("newsletter", "Return booked", "News"),
        message("bare"),
    )
    assert (
        run_ingest(
            warehouse, mailbox.union(extra_messages).union(extra_messages), NOW
        ).counts["unreadable_payloads"]
        == 1
    )
    ledger = build_mail_ledger(
        warehouse.read(SETTLED_MESSAGES), warehouse.read(REJECTED_NOTICES)
    )
    assert collect_by_key(ledger, "message_id", "outcome") == {
        **dict.fromkeys(["m1", "m3", "deep", "escaped"], "ingested"),
        "m2": "already_stored",
        "m4": "unreadable",
        "cut": "unreadable_payload",
        "stranger": "other_sender",
        "newsletter": "other_subject",
        "bare": "no_attachment",
    }
    assert rows(ledger.dropna(), "receipt_id") == rows(
        warehouse.read(RECEIPTS), "receipt_id"
    )


def test_incremental_reason_refresh_starts_at_last_aggregated_day(warehouse):
    def append_receipt(receipt_id, days_ago):
        record = receipt(
            receipt_id, reason_raw="Widerruf", ingested_at=ago(days=days_ago)
        )
        warehouse.append(RECEIPTS, make_df(RECEIPTS, record))

    def refresh_and_get_stats(as_of):
        refresh_reasons(warehouse, as_of=as_of)
        return rows(warehouse.read(REASON_MAPPING), "occurrence_count", "last_seen_at")

    append_receipt("first", 9)
    append_receipt("second", 5)
    assert refresh_and_get_stats(ago(days=5)) == [(2, ago(days=5))]
    append_receipt("of a run that stopped before its reasons", 3)
    append_receipt("slipped in under a counted day", 8)
    assert refresh_and_get_stats(NOW) == [(3, ago(days=3))]
    assert refresh_and_get_stats(None) == [(4, ago(days=3))]


def test_dry_run_parses_without_writing(warehouse, mailbox):
    result = run_ingest(warehouse, mailbox, NOW, mode=IngestMode.DRY_RUN, days=30)
    assert result.counts == {"checked": 3, "unreadable": 1}
    assert rows(result.changes, "message_id") == ["m1"]
    assert not Path(warehouse.root).exists()
