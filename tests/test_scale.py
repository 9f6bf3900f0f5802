"""Tests for the query plan properties that let jobs scale to large, skewed tables."""

import re
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, spark_partition_id

from backhaul.operators import tickets
from backhaul.operators.quotes import get_latest_quote_outcomes, with_quote
from backhaul.operators.relational import (
    first_per_key,
    with_running_max,
    lookup_join,
    number_rows,
    salted_lookup_join,
    prefilter_by_keys,
    with_join_hint,
)
from backhaul.operators.ticket_search import search_tickets
from backhaul.queries import overview, receipts, refunds, shop
from backhaul.runtime import stage
from backhaul.sources.tables import FEED_PAGES, HELPDESK_TICKETS, REFUND_QUOTES
from tests.builders import NOW, make_df, quote, rows, ticket
from tests.support import LARGE_DATA_CONF, configured, work_done


def get_executed_plan(df):
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "100000"}):
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )


@pytest.fixture
def skewed(spark):
    return spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


def test_lookup_join_splits_skewed_partition_when_joined_to_aggregate(spark, skewed):
    with configured(spark, LARGE_DATA_CONF):
        joined = lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
        assert "skew=true" in get_executed_plan(joined)
        assert rows(joined.groupBy("count").agg(F.count("id"))) == [
            (1, 40_000),
            (20_000, 20_000),
        ]


def test_salted_join_distributes_hot_key_without_adaptive_skew_handling(spark, skewed):
    with configured(spark, LARGE_DATA_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined = salted_lookup_join(
            skewed, skewed.groupBy("key").count(), ["key"], "id", rows_per_copy=100
        )
        partition_counts = joined.groupBy(spark_partition_id(), "count").agg(
            F.count("id").alias("size")
        )
        sizes = rows(partition_counts, "count", "size")
    hot_key_sizes = [size for count, size in sizes if count > 1]
    assert (sum(size for _, size in sizes), sum(hot_key_sizes)) == (60_000, 20_000)
    assert max(hot_key_sizes) < 5_000


def test_join_hint_skips_broadcast_when_uncompressed_size_exceeds_limit(spark, skewed):
    patch = stage(spark.range(2_000).selectExpr("id", "repeat('x', 1000) AS snapshot"))
    assert "BroadcastHashJoin" in get_executed_plan(
        skewed.join(with_join_hint(patch), "id")
    )
    assert "Broadcast" not in get_executed_plan(
        skewed.join(with_join_hint(patch, max_bytes=2**20), "id")
    )


def test_prefilter_keeps_all_matches_with_few_false_positives(spark, skewed):
    keys = spark.range(1, 60_000, 30).toDF("key")
    candidates = prefilter_by_keys(skewed, keys, "key")
    excluded = prefilter_by_keys(skewed, keys, "key", "left_anti")
    assert excluded.join(keys, "key").isEmpty()
    assert (
        candidates.count() < 2_050 and candidates.count() + excluded.count() == 60_000
    )


def test_order_lines_are_not_broadcast_despite_underestimated_explode_size(
    spark, sample_dir
):
    assert "BuildLeft" not in get_executed_plan(
        refunds.return_allocation(spark, sample_dir)
    )


def test_lookup_join_does_not_match_null_keys():
    lookup = make_df("key int, value string", (None, "null"), (1, "one"))
    keys = make_df("key int", (None,), (1,))
    assert rows(lookup_join(keys, lookup, ["key"])) == [(1, "one"), (None, None)]
    assert rows(lookup_join(keys, lookup, ["key"], "inner")) == [(1, "one")]
    assert rows(lookup_join(keys, lookup, ["key"], "left_anti")) == [None]


def test_first_per_key_applies_group_limit_before_shuffle(skewed):
    plan = get_executed_plan(first_per_key(skewed, ["key"], ["id"]))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_row_numbers_are_global_across_partitions_with_skewed_sort_key(spark, skewed):
    with configured(spark, LARGE_DATA_CONF):
        numbered = number_rows(skewed, ["key", desc("id")], "place")
        assert numbered.rdd.getNumPartitions() > 4
    expected = sorted(
        range(60_000), key=lambda value: (value if value % 3 else 0, -value)
    )
    assert rows(numbered, "place", "id") == list(enumerate(expected))


def test_running_max_handles_key_spanning_multiple_partitions(spark, skewed):
    with configured(spark, LARGE_DATA_CONF):
        result = with_running_max(
            skewed, "key", "id", {"mark": expr("if(id % 27000 = 0, id, NULL)")}
        )
    expected = [
        (n, (n - 1) // 27_000 * 27_000 if n and n % 3 == 0 else None)
        for n in range(60_000)
    ]
    assert rows(result, "id", "mark") == expected


def test_ticket_search_avoids_join_explosion_on_skewed_email(spark):
    row_count = 50_000
    ids = spark.range(100_000, 100_000 + row_count)
    cases = ids.selectExpr(
        "id AS receipt_id",
        "'house@example.org' AS customer_email",
        "string(id) AS order_reference",
        "DATE '2026-10-01' AS goods_received_date",
    )
    polls = ids.selectExpr(
        "id AS ticket_id",
        "'house@example.org' AS email",
        "concat('Order #', id) AS subject",
    )
    polls = polls.withColumn("updated_at", lit(NOW)).to(HELPDESK_TICKETS.schema)
    result = search_tickets(
        cases, tickets.get_labelled_tickets(polls, make_df(FEED_PAGES)), NOW
    )
    assert (
        result.where(
            f"chosen.ticket_id = receipt_id AND tickets_found = {row_count}"
        ).count()
        == row_count
    )


def test_ticket_search_bounds_shuffle_size_for_long_subject(spark):
    def list_shuffle_files():
        local_dirs = spark._jsc.sc().env().blockManager().diskBlockManager().localDirs()
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir.getPath()).rglob("shuffle_*.data")
        }

    subject = "".join(Random(4).choices("1112345", k=40_000)) + "100001"
    polls = make_df(HELPDESK_TICKETS, ticket(1, subject=subject))
    schema = "receipt_id string, customer_email string, order_reference string, goods_received_date date"
    cases = make_df(schema, ("r", "kim@example.org", "100001", None))
    with configured(spark, LARGE_DATA_CONF):
        files_before = list_shuffle_files()
        result = search_tickets(
            cases, tickets.get_labelled_tickets(polls, make_df(FEED_PAGES)), NOW
        )
        assert rows(result, "selection_reason", "chosen.subject") == [
            ("bestellnummer_im_betreff", subject)
        ]
        assert (
            0
            < sum(file.stat().st_size for file in list_shuffle_files() - files_before)
            < 20 * len(subject)
        )


def test_ticket_search_bounds_shuffle_size_for_long_subject_when_email_has_many_tickets(
    spark,
):
    subject = "".join(Random(4).choices("1112345", k=40_000)) + "100001"
    polls = make_df(
        HELPDESK_TICKETS, ticket(1, subject=subject), *map(ticket, range(2, 20))
    )
    schema = "receipt_id string, customer_email string, order_reference string, goods_received_date date"
    cases = make_df(schema, ("r", "kim@example.org", "100001", None))
    with configured(spark, LARGE_DATA_CONF), work_done(spark) as metrics:
        result = search_tickets(
            cases, tickets.get_labelled_tickets(polls, make_df(FEED_PAGES)), NOW
        )
        assert rows(result, "selection_reason", "chosen.subject") == [
            ("bestellnummer_im_betreff", subject)
        ]
    assert metrics["shuffleBytesWritten"] < 20 * len(subject)


def test_ticket_search_skips_running_totals_for_emails_with_few_tickets(spark):
    row_count = 5_000
    customers = spark.range(100_000, 100_000 + row_count).withColumn(
        "email", expr("id || '@example.org'")
    )
    cases = customers.selectExpr(
        "id AS receipt_id",
        "email AS customer_email",
        "string(id) AS order_reference",
        "DATE '2026-10-01' AS goods_received_date",
    )
    polls = customers.selectExpr(
        "id AS ticket_id", "email", "concat('Order #', id) AS subject"
    )
    polls = polls.withColumn("updated_at", lit(NOW)).to(HELPDESK_TICKETS.schema)
    with configured(spark, LARGE_DATA_CONF), work_done(spark) as metrics:
        result = stage(
            search_tickets(
                cases, tickets.get_labelled_tickets(polls, make_df(FEED_PAGES)), NOW
            )
        )
    assert (
        result.where("chosen.ticket_id = receipt_id AND tickets_found = 1").count()
        == row_count
    )
    assert metrics["shuffleRecordsWritten"] < 6 * row_count


def test_null_request_keys_match_no_quote_and_cause_no_partition_skew(spark):
    claims = spark.range(8_000).selectExpr(
        "'shop_a' AS channel",
        "string(id) AS order_gid",
        "if(id = 0, 'a:1', NULL) AS pack_key",
    )
    quotes = get_latest_quote_outcomes(
        make_df(REFUND_QUOTES, quote("0", {"a": 1}, "5"), quote("1", {}, "5"))
    )
    with configured(spark, LARGE_DATA_CONF | {"spark.sql.adaptive.enabled": "false"}):
        quoted = with_quote(claims, quotes, "pack_key", "pack")
        assert rows(quoted.where("pack IS NOT NULL"), "order_gid") == ["0"]
        partition_sizes = rows(quoted.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 8_000 and max(partition_sizes) < 2_000


@pytest.mark.parametrize(
    "query",
    [receipts.receipt_headers, shop.refund_reconciliation, refunds.refund_proposals],
)
def test_core_queries_stay_in_the_jvm_and_use_only_equi_joins(spark, sample_dir, query):
    plan = get_executed_plan(query(spark, sample_dir))
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_each_workbook_is_decoded_once(spark, sample_dir):
    assert (
        get_executed_plan(receipts.receipt_items(spark, sample_dir)).count("unbase64(")
        == 1
    )


def test_scans_use_predicate_pushdown_and_nested_column_pruning(spark, sample_dir):
    assert "EqualTo(status,kunde_kontaktiert)" in get_executed_plan(
        overview.overdue_followups(spark, sample_dir)
    )
    (read_schema,) = re.findall(
        "ReadSchema: .*", get_executed_plan(shop.order_lookup(spark, sample_dir))
    )
    assert "currentTotalPriceSet" in read_schema and "lineItems" not in read_schema
