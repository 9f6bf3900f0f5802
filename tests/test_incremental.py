"""Tests that batch cost scales with new data rather than table size. All historical data is synthetic."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, lit

from backhaul import codes
from backhaul.operators import intake, keys
from backhaul.operators.keys import KeySet
from backhaul.plans.case_views import assignee_counts
from backhaul.plans.ingest import refresh_reasons, run_ingest
from backhaul.sources import tables
from backhaul.sources.changes import changed_partitions
from backhaul.sources.tables import CASES, CUSTOMER_REPLIES, HELPDESK_MESSAGES, RECEIPTS
from backhaul.sources.warehouse import Warehouse
from backhaul.streaming.cases import apply_messages, apply_ticket_changes
from tests.builders import (
    NOW,
    STATUS_FIELDS,
    ago,
    collect_by_key,
    case,
    list_data_files,
    make_df,
    notice,
    rows,
    ticket,
)
from tests.support import LARGE_DATA_CONF, configured, work_done


def history(spark, num_rows, per_day):
    """Generate rows usable as receipts, items, cases or settled messages, with hashed, unordered IDs."""
    timestamp = lit(ago(days=40)) - expr(f"make_dt_interval(int(id DIV {per_day}))")
    return spark.range(num_rows).select(
        expr("'wh|' || md5(string(id))").alias("receipt_id"),
        expr("md5(string(-id))").alias("message_id"),
        expr("'agent_' || chr(97 + id % 3)").alias("assignee"),
        col("id").alias("ticket_id"),
        lit("offen").alias("status"),
        timestamp.cast("date").alias("goods_received_date"),
        *[
            timestamp.alias(name)
            for name in ("ingested_at", "created_at", "settled_at")
        ],
    )


def patch(receipt_id, **values):
    columns = ", ".join(
        f"{name} {CASES.schema[name].dataType.simpleString()}" for name in values
    )
    return make_df(f"receipt_id string, {columns}", (receipt_id, *values.values()))


@pytest.mark.parametrize("limits", [{}, {"LISTED_KEYS": 1}, {"BROADCAST_BYTES": 1}])
@pytest.mark.parametrize("names", [["name"], ["number"], ["number", "name"]])
def test_all_key_lookup_strategies_return_same_rows(monkeypatch, limits, names):
    for limit, value in limits.items():
        monkeypatch.setattr(keys, limit, value)
    matched = [("it's\\ ü", -7), ("", 2**62)]
    unmatched = [("b", 3), ("it's", 0), (None, None)]
    df = make_df("name string, number long", *matched, *matched, *unmatched)
    key_set = KeySet.of(
        make_df(
            "name string, number long", *matched, ("absent", 9), (None, None)
        ).select(names)
    )
    assert rows(key_set.among(df), "name", "number") == sorted(matched * 2)
    assert rows(key_set.others(df), "name", "number") == unmatched


def test_small_key_lookup_skips_files_without_matches(spark, warehouse):
    warehouse.append(RECEIPTS, history(spark, 30_000, per_day=1000))
    lookup_keys = KeySet.of(
        spark.range(29_998, 30_500).selectExpr("'wh|' || md5(string(id)) AS receipt_id")
    )
    with work_done(spark) as metrics:
        assert len(warehouse.find(RECEIPTS, lookup_keys).collect()) == 2
    assert metrics["recordsRead"] <= 2 * 1000


def test_mail_batch_cost_is_independent_of_history_size(spark, tmp_path):
    def measure_batch(num_rows):
        warehouse = Warehouse(spark, str(tmp_path / str(num_rows)), buckets=2)
        for table in (RECEIPTS, tables.ITEMS, CASES, tables.SETTLED_MESSAGES):
            warehouse.append(table, history(spark, num_rows, per_day=num_rows // 3))
        refresh_reasons(warehouse)
        assignee_counts(warehouse)
        batch = make_df(
            tables.MAIL_MESSAGES,
            *[notice(f"{n}m", f"{n}r", [("Oil", 7)], B7="Widerruf") for n in range(9)],
        )
        with configured(spark, LARGE_DATA_CONF), work_done(spark) as metrics:
            assert run_ingest(warehouse, batch, NOW).counts["receipts"] == 9
        return metrics

    small = measure_batch(600)
    large = measure_batch(60_000)
    assert large["shuffleRecordsWritten"] <= small["shuffleRecordsWritten"] + 20
    assert large["shuffleBytesWritten"] < 1.1 * small["shuffleBytesWritten"]
    assert large["recordsWritten"] == small["recordsWritten"]


def test_ticket_change_reads_only_matching_case_and_action_files(spark, warehouse):
    # Scatter ticket IDs so that min/max statistics cannot prune any file.
    history_df = history(spark, 32_000, per_day=200).withColumn(
        "ticket_id", expr("2 * (ticket_id * 7919 % 32000)")
    )
    mail_sent_columns = {
        "action_type": lit(codes.ACTION_MAIL_SENT),
        "success": lit(True),
        "executed_at": col("created_at"),
    }
    warehouse.append(CASES, history_df)
    warehouse.append(
        tables.ACTIONS,
        history_df.withColumnRenamed("message_id", "action_id").withColumns(
            mail_sent_columns
        ),
    )
    labels = make_df(tables.FEED_PAGES, STATUS_FIELDS)
    files = list_data_files(warehouse.root)

    with work_done(spark) as unmatched_metrics:
        apply_ticket_changes(
            warehouse,
            make_df(tables.HELPDESK_TICKETS, ticket(30_001, 4, NOW)),
            labels,
            NOW,
        )
    assert (
        unmatched_metrics["recordsRead"] < 10
        and list_data_files(warehouse.root) == files
    )

    with work_done(spark) as matched_metrics:
        apply_ticket_changes(
            warehouse,
            make_df(tables.HELPDESK_TICKETS, ticket(30_000, 4, NOW)),
            labels,
            NOW,
        )
    assert rows(
        warehouse.read(CASES).filter(col("status") == codes.CASE_CLOSED), "ticket_id"
    ) == [30_000]
    assert matched_metrics["recordsRead"] < 12_000


def test_case_update_reads_only_its_bucket_after_bucket_count_increase(
    spark, warehouse
):
    replace(warehouse, buckets=4).append(
        CASES, make_df(CASES, *[case(f"early{n}") for n in range(40)])
    )
    warehouse.append(CASES, make_df(CASES, *[case(f"late{n}") for n in range(200)]))
    (key_hash,) = rows(spark.sql("SELECT xxhash64('early7')"))
    bucket_suffixes = f"_{key_hash % 4}of4", f"_{key_hash % 16}of16"
    # Corrupt the files in all other buckets so that the update fails if it opens one.
    other_files = [
        file
        for file in list_data_files(warehouse.root)
        if not file.parent.name.endswith(bucket_suffixes)
    ]
    for file in other_files:
        file.write_bytes(b"garbage")

    warehouse.update(CASES, "receipt_id", patch("early7", status="patched"))

    updated = warehouse.find(
        CASES, KeySet.of(make_df("receipt_id string", ("early7",)))
    )
    assert len(other_files) == 18 and rows(updated, "receipt_id", "status") == [
        ("early7", "patched")
    ]


def test_update_handles_partition_without_valid_bucket_suffix(warehouse):
    make_df(CASES, case("a"), case("b")).write.parquet(
        f"{CASES.path(warehouse.root)}/created_month=2026-10-01_3"
    )
    warehouse.append(CASES, make_df(CASES, case("c")))
    warehouse.update(CASES, "receipt_id", patch("a", status="patched"))
    assert collect_by_key(warehouse.read(CASES), "receipt_id", "status") == {
        "a": "patched",
        "b": "offen",
        "c": "offen",
    }


def test_only_changed_partitions_are_recounted_including_external_writes(
    spark, warehouse
):
    def measure_recount():
        with work_done(spark) as metrics:
            counts = assignee_counts(warehouse)
        assignees = ("agent_a", "agent_b", "agent_c")
        full_scan_counts = intake.count_cases_by_assignee(warehouse.read(CASES))
        assert rows(intake.compute_assignee_load(counts, assignees)) == rows(
            intake.compute_assignee_load(full_scan_counts, assignees)
        )
        return metrics["recordsRead"]

    warehouse.append(CASES, history(spark, 16_000, per_day=4000))
    assert measure_recount() >= 16_000
    assert measure_recount() < 100
    warehouse.update(
        CASES,
        "receipt_id",
        history(spark, 1, 1).selectExpr("receipt_id", "'agent_c' AS assignee"),
    )
    assert 900 < measure_recount() < 1300
    partition_dir = next(Path(CASES.path(warehouse.root)).glob("created_month=*"))
    make_df(
        CASES, case("by staff", assignee="agent_b", status="abgeschlossen")
    ).write.parquet(str(partition_dir), "overwrite")
    assert measure_recount() < 200


def test_changes_replay_after_failure_and_migrated_base_counts_as_removed(
    spark, tmp_path
):
    def consume_changes(fail=False):
        with changed_partitions(warehouse, CASES, CUSTOMER_REPLIES) as changed:
            if fail:
                raise OSError("stopped for the test")
            return changed

    make_df(CASES, case("a")).write.parquet(CASES.path(tmp_path))
    warehouse = Warehouse.trial(spark, str(tmp_path))
    with pytest.raises(OSError, match="stopped"):
        consume_changes(fail=True)
    assert (consume_changes(), consume_changes()) == (["base"], [])
    warehouse.append(CASES, make_df(CASES, case("b")))
    assert (consume_changes(), consume_changes()) == (["2026-10-01_0of1", "base"], [])


def test_message_batch_writes_and_shuffles_are_independent_of_history_size(
    spark, tmp_path
):
    def measure_batch(num_cases):
        warehouse = Warehouse(spark, str(tmp_path / str(num_cases)), buckets=1)
        warehouse.append(CASES, history(spark, num_cases, per_day=10))
        prior_messages = spark.range(30 * num_cases).selectExpr(
            f"if(id % 3 = 0, 0, id % {num_cases}) AS ticket_id", "id AS turn"
        )
        apply_messages(
            warehouse,
            prior_messages.withColumns(
                {"role": lit("customer"), "sent_at": lit(ago(days=5))}
            ),
        )
        with configured(spark, LARGE_DATA_CONF), work_done(spark) as metrics:
            apply_messages(
                warehouse, make_df(HELPDESK_MESSAGES, (0, -1, "customer", "", NOW))
            )
        assert rows(
            warehouse.read(CUSTOMER_REPLIES), "count(*)", "sum(unanswered)"
        ) == [(num_cases, 30 * num_cases + 1)]
        return metrics

    small = measure_batch(300)
    large = measure_batch(4500)
    assert large["recordsWritten"] == small["recordsWritten"] < 300
    assert large["shuffleRecordsWritten"] <= small["shuffleRecordsWritten"] + 40


def test_replies_reflect_cases_closed_relinked_or_added_between_batches(warehouse):
    warehouse.append(
        CASES,
        make_df(
            CASES, *[case(name, ticket_id=1) for name in ("closed", "relinked", "same")]
        ),
    )
    apply_messages(
        warehouse,
        make_df(
            HELPDESK_MESSAGES, (1, 1, "agent", "", NOW), (2, 1, "customer", "", NOW)
        ),
    )

    waiting_fields = {
        "ticket_id": 2,
        "status": "kunde_kontaktiert",
        "waiting_since": ago(days=1),
    }
    warehouse.update(
        CASES,
        "receipt_id",
        patch("closed", status="abgeschlossen"),
        patch("relinked", **waiting_fields),
    )
    warehouse.append(CASES, make_df(CASES, case("added", ticket_id=2)))
    apply_messages(warehouse, make_df(HELPDESK_MESSAGES))

    assert collect_by_key(
        warehouse.read(CUSTOMER_REPLIES),
        "receipt_id",
        "ticket_id",
        "unanswered",
        "replied",
    ) == {
        "same": (1, 0, False),
        "relinked": (2, 1, True),
        "added": (2, 1, False),
    }
