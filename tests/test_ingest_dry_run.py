"""Tests for shuffle volume and edge cases in the ingest dry run. All messages are synthetic."""

from random import Random

import pytest

from backhaul.operators import relational
from backhaul.plans.ingest import IngestMode, run_ingest
from backhaul.queries.receipts import receipt_ingest_dry_run
from backhaul.sources.tables import MAIL_MESSAGES
from tests.builders import NOW, ago, file_part, make_df, message, notice, rows
from tests.support import work_done


@pytest.fixture
def dry_run(warehouse):
    def run(*messages, limit=None):
        mailbox = make_df(MAIL_MESSAGES, *messages).coalesce(1)
        return run_ingest(warehouse, mailbox, NOW, mode=IngestMode.DRY_RUN, limit=limit)

    return run


def broken(message_id):
    return message(message_id, file_part("broken.xls", b"no workbook"))


def test_cell_grids_and_item_lists_are_not_shuffled(spark, tmp_path, monkeypatch):
    # Skip the initial repartition across cores, as happens with a large mailbox.
    monkeypatch.setattr(relational, "_SPREAD_BYTES_PER_CORE", 0)
    description = Random(1).randbytes(50_000).hex()
    mailbox = make_df(
        MAIL_MESSAGES, *[notice("m1", "r1", [(description, "sku", None, 2)])] * 2
    )
    mailbox.write.parquet(MAIL_MESSAGES.path(tmp_path))
    with work_done(spark) as metrics:
        (form,) = receipt_ingest_dry_run(spark, str(tmp_path)).collect()
    assert (form.receipt_id, form.item_count, form.items_qty_sum) == ("wh|r1", 1, 2)
    assert metrics["shuffleBytesWritten"] < len(description) / 10


@pytest.mark.parametrize(
    ("limit", "expected"), [(None, [("m1", "Kim"), ("m4", None)]), (1, [("m1", "Kim")])]
)
def test_deduplicates_messages_and_keeps_latest_notice_per_receipt(
    dry_run, limit, expected
):
    resent = [
        notice("m2", "r1", B3="tie"),
        notice("m1", "r1", B3="Kim"),
        notice("m0", "r1", at=ago(days=1)),
    ]
    other_messages = [
        broken("m3"),
        notice("m4", "r2", at=ago(days=2)),
        message("m5") | {"payload": None},
    ]
    result = dry_run(*(resent + other_messages) * 2, limit=limit)
    assert result.counts == {"checked": 5, "unreadable": 1}
    assert rows(result.changes, "message_id", "sender_name") == expected


@pytest.mark.parametrize(
    ("messages", "counts", "expected"),
    [
        ([notice("m", "r1"), notice("m", "r2")], (1, 0), [("wh|r1", "m")]),
        ([notice(None, "r1"), notice(None, "r2")], (1, 0), [("wh|r1", None)]),
        ([broken("m"), notice("m", "r1")], (1, 1), []),
        (
            [notice("m", "r1", at=ago(days=2)), notice("m", "r1"), notice("n", "r1")],
            (2, 0),
            [("wh|r1", "n")],
        ),
    ],
)
def test_conflicting_notices_are_deduplicated_by_message_id(
    dry_run, messages, counts, expected
):
    result = dry_run(*messages)
    assert result.counts == dict(zip(("checked", "unreadable"), counts))
    assert rows(result.changes, "receipt_id", "message_id") == expected


def test_empty_mailbox_returns_no_forms(dry_run):
    result = dry_run()
    assert result.counts == {"checked": 0, "unreadable": 0} and result.changes.isEmpty()
