"""Tests for write operations on warehouse tables."""

import pytest
from pyspark.sql.functions import raise_error

from backhaul import Warehouse
from backhaul.plans import refunds
from backhaul.sources.tables import (
    ACTIONS,
    CASE_ALLOCATION,
    CASES,
    ITEM_ALLOCATION,
    ITEMS,
    PACK_COMPONENTS,
    SKU_MAPPING,
)
from tests.builders import (
    NOW,
    ago,
    collect_by_key,
    case,
    list_data_files,
    make_df,
    item,
    rows,
    sent_mail,
)
from tests.support import work_done


def keys(*receipt_ids):
    return make_df("receipt_id string", *[(receipt_id,) for receipt_id in receipt_ids])


def test_unwritten_table_reads_as_empty(warehouse):
    assert warehouse.read(CASES).columns == CASES.schema.names
    assert warehouse.read(CASES).isEmpty()


def test_update_rewrites_only_affected_partitions(warehouse):
    warehouse.append(
        CASES,
        make_df(
            CASES,
            case("old", assignee="a", created_at=ago(days=99)),
            case("new", assignee="a"),
        ),
    )
    old_files = {
        file
        for file in list_data_files(warehouse.root)
        if "created_month=2026-07-01" in str(file)
    }

    first_patch = make_df(
        "receipt_id string, assignee string, status string",
        ("new", None, "first"),
        ("unknown", "b", "x"),
    )
    warehouse.update(
        CASES,
        "receipt_id",
        first_patch,
        make_df("receipt_id string, status string", ("new", "second")),
    )

    stored = collect_by_key(warehouse.read(CASES), "receipt_id", "assignee", "status")
    assert stored == {"old": ("a", "offen"), "new": (None, "second")}
    assert old_files and old_files < list_data_files(warehouse.root)


def test_single_case_update_rewrites_only_one_bucket_of_month_partition(warehouse):
    warehouse.append(CASES, make_df(CASES, *[case(f"r{i}") for i in range(200)]))
    files_before = list_data_files(warehouse.root)

    warehouse.update(
        CASES,
        "receipt_id",
        make_df("receipt_id string, status string", ("r7", "patched")),
    )

    assert len({file.parent for file in files_before}) == warehouse.buckets
    assert (
        len({file.parent for file in files_before ^ list_data_files(warehouse.root)})
        == 1
    )
    assert rows(warehouse.read(CASES).groupBy("status").count()) == [
        ("offen", 199),
        ("patched", 1),
    ]


def test_replace_by_key_appends_new_keys_and_can_empty_a_partition(warehouse):
    warehouse.append(
        ITEMS,
        make_df(
            ITEMS,
            item("a", 1, "july", ingested_at=ago(days=99)),
            item("b", 1, "october"),
        ),
    )
    files_before = list_data_files(warehouse.root)

    warehouse.replace_by_key(ITEMS, keys("c"), make_df(ITEMS, item("c", 1, "added")))
    assert files_before < list_data_files(warehouse.root)

    warehouse.replace_by_key(
        ITEMS, keys("a", "c"), make_df(ITEMS, item("a", 1, "november", ingested_at=NOW))
    )
    assert rows(warehouse.read(ITEMS), "sku_reported") == ["november", "october"]


def test_failed_write_leaves_table_unchanged(warehouse):
    warehouse.append(SKU_MAPPING, make_df(SKU_MAPPING, {"sku_reported": "by hand"}))
    failing_df = warehouse.read(SKU_MAPPING).withColumn(
        "ean", raise_error("lost for the test").cast("string")
    )
    with pytest.raises(Exception, match="lost for the test"):
        warehouse.replace_partitions(SKU_MAPPING, failing_df)
    assert rows(warehouse.read(SKU_MAPPING), "sku_reported") == ["by hand"]


def test_failed_rebuild_preserves_rows_and_empty_rebuild_truncates_table(warehouse):
    assert warehouse.rebuild(CASE_ALLOCATION, keys("a", "b")) == 2
    failing_df = (
        keys("c")
        .repartition(2)
        .withColumn("verdict", raise_error("lost for the test").cast("string"))
    )
    with pytest.raises(Exception, match="lost for the test"):
        warehouse.rebuild(CASE_ALLOCATION, failing_df)
    assert rows(warehouse.read(CASE_ALLOCATION), "receipt_id") == ["a", "b"]

    for empty_df in (keys("a").join(keys("b").distinct(), "receipt_id"), keys()):
        assert warehouse.rebuild(CASE_ALLOCATION, empty_df) == 0
        assert CASE_ALLOCATION.read(warehouse.spark, warehouse.root).isEmpty()


@pytest.mark.parametrize(
    "failing", [CASE_ALLOCATION, ITEM_ALLOCATION], ids=lambda table: table.name
)
def test_failure_in_either_allocation_table_leaves_both_unchanged(
    warehouse, monkeypatch, failing
):
    def allocate(receipt_id):
        warehouse.append(CASES, make_df(CASES, case(receipt_id)))
        warehouse.append(ITEMS, make_df(ITEMS, item(receipt_id, 1, "7")))
        refunds.run_allocation(warehouse)

    def rebuild_with_task_failure(self, table, df):
        failing_df = df.withColumn(
            "received_units", raise_error("lost for the test").cast("bigint")
        )
        return original_rebuild(self, table, failing_df if table is failing else df)

    allocate("old")
    original_rebuild = Warehouse.rebuild
    monkeypatch.setattr(Warehouse, "rebuild", rebuild_with_task_failure)
    with pytest.raises(Exception, match="lost for the test"):
        allocate("new")
    assert [
        rows(warehouse.read(table), "receipt_id")
        for table in (ITEM_ALLOCATION, CASE_ALLOCATION)
    ] == [["old"]] * 2


def test_append_ignores_leftover_task_output_from_aborted_write(warehouse):
    leftover_path = f"{ACTIONS.path(warehouse.root)}/_temporary/0/task_0001/executed_month=2026-10-01"
    make_df(ACTIONS, sent_mail("a")).write.parquet(leftover_path)
    warehouse.append_new(ACTIONS, make_df(ACTIONS, sent_mail("a")), "action_id")
    assert rows(warehouse.read(ACTIONS), "receipt_id") == ["a"]


def test_trial_warehouse_inherits_base_tables_without_modifying_them(spark, tmp_path):
    base = str(tmp_path / "base")
    make_df(ACTIONS, sent_mail("a")).write.parquet(ACTIONS.path(base))
    make_df(CASES, case("a")).drop("case_type").write.parquet(CASES.path(base))
    make_df(ITEMS, item("a", 1, "leftover")).write.parquet(ITEMS.path(base))
    make_df(PACK_COMPONENTS, {"source": "manual"}, {"source": "catalog"}).write.parquet(
        PACK_COMPONENTS.path(base)
    )
    files_before = list_data_files(base)
    warehouse = Warehouse.trial(spark, base)

    warehouse.append_new(
        ACTIONS, make_df(ACTIONS, sent_mail("a"), sent_mail("b")), "action_id"
    )
    warehouse.append(CASES, make_df(CASES, case("b", case_type="kundenfall")))
    warehouse.replace_by_key(ITEMS, keys("a"), make_df(ITEMS))
    warehouse.replace_partitions(
        PACK_COMPONENTS, make_df(PACK_COMPONENTS, {"source": "catalog", "amount": 2})
    )

    assert rows(warehouse.read(ACTIONS), "receipt_id") == ["a", "b"]
    assert collect_by_key(warehouse.read(CASES), "receipt_id", "case_type") == {
        "a": None,
        "b": "kundenfall",
    }
    assert warehouse.read(ITEMS).isEmpty()
    assert collect_by_key(warehouse.read(PACK_COMPONENTS), "source", "amount") == {
        "manual": None,
        "catalog": 2,
    }
    assert list_data_files(base) == files_before


@pytest.mark.parametrize("next_change", ["patch", "batch"])
def test_first_batch_defers_copying_base_table_until_next_write(
    spark, tmp_path, next_change
):
    expected = {f"r{i}": "offen" for i in range(500)}
    make_df(CASES, *map(case, expected)).write.parquet(CASES.path(tmp_path))
    warehouse = Warehouse.trial(spark, str(tmp_path))
    versions_before = warehouse.versions(CASES)

    with work_done(spark) as metrics:
        warehouse.replace_by_key(
            CASES,
            keys("r1", "r2", "new"),
            make_df(CASES, case("r1", status="again"), case("new")),
        )

    del expected["r2"]
    expected |= {"r1": "again", "new": "offen"}
    assert (
        metrics["recordsWritten"] < 10 and warehouse.versions(CASES) != versions_before
    )
    assert collect_by_key(warehouse.read(CASES), "receipt_id", "status") == expected

    if next_change == "patch":
        warehouse.update(
            CASES,
            "receipt_id",
            make_df("receipt_id string, status string", ("new", "changed")),
        )
    else:
        warehouse.replace_by_key(
            CASES, keys("new"), make_df(CASES, case("new", status="changed"))
        )
    assert warehouse.holds(CASES)
    assert collect_by_key(warehouse.read(CASES), "receipt_id", "status") == expected | {
        "new": "changed"
    }


def test_importing_existing_tables_is_idempotent(warehouse, tmp_path):
    make_df(ACTIONS, sent_mail("a")).write.parquet(ACTIONS.path(tmp_path))
    assert warehouse.adopt(tmp_path) == [ACTIONS]
    assert warehouse.adopt(tmp_path) == []
    assert rows(
        ACTIONS.scan(warehouse.spark, warehouse.root),
        "receipt_id",
        "month(executed_month)",
    ) == [("a", 10)]
    assert ACTIONS.read(warehouse.spark, warehouse.root).columns == ACTIONS.schema.names


def test_reading_unpartitioned_table_raises_instead_of_returning_empty(warehouse):
    make_df(CASES, case("a")).write.parquet(CASES.path(warehouse.root))
    with pytest.raises(ValueError, match="not partitioned"):
        warehouse.read(CASES)


def test_append_only_and_state_tables_reject_overwrites(warehouse):
    with pytest.raises(ValueError, match="append-only"):
        warehouse.replace_partitions(ACTIONS, make_df(ACTIONS))
    with pytest.raises(ValueError, match="holds state"):
        warehouse.rebuild(CASES, make_df(CASES))
