"""Tests for the full daily pipeline against its DuckDB equivalent, and for the CLI."""

import logging
from pathlib import Path

import pytest

from backhaul import Warehouse
from backhaul.cli import main
from backhaul.queries import overview, sql
from backhaul.queries.sql.day import DAILY_RUN_SQL
from backhaul.sources.tables import CASES, ORDER_RESPONSES, SKU_MAPPING
from tests.builders import NOW, rows
from tests.support import assert_matches_sql, connect_duckdb


def test_daily_run_matches_chained_sql_statements(spark, rough_dir):
    connection = connect_duckdb(rough_dir)
    connection.execute(DAILY_RUN_SQL.format(**sql.load_statements()))
    assert_matches_sql(
        overview.scheduled_day_run(spark, rough_dir).toArrow(), connection, "FROM day"
    )


@pytest.fixture
def job(sample_dir, tmp_path):
    path_args = [
        "--landing",
        sample_dir,
        "--base",
        sample_dir,
        "--warehouse",
        str(tmp_path / "tables"),
    ]
    return lambda command: main([*command.split(), *path_args, "--as-of", "2026-11-01"])


@pytest.mark.parametrize(
    "command",
    [
        "ingest --mode dry-run --days 2",
        "tickets --dry-run --link-only --limit 3",
        "master-data --dry-run --day 2026-10-31",
    ],
)
def test_dry_run_prints_changes_without_writing(job, tmp_path, capsys, command):
    job(command)
    assert "RECORD 0" in capsys.readouterr().out
    assert not Path(tmp_path, "tables").exists()


def test_jobs_and_queries_share_warehouse_tables(spark, job, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "backhaul"):
        job("master-data")
        job("enrich --limit 7 --retry --compare")
        job("refunds --limit 20")
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    assert (
        '"deferred"' in caplog.text
        and warehouse.read(CASES).filter("order_version IS NOT NULL").count() == 7
    )
    assert not warehouse.read(SKU_MAPPING).isEmpty()
    assert (
        0
        < warehouse.read(CASES).filter("refund_options.source IS NOT NULL").count()
        <= 20
    )

    main(
        [
            "query",
            "enrichment_by_channel",
            "--data",
            warehouse.root,
            "--out",
            str(tmp_path / "report"),
        ]
    )
    assert rows(spark.read.parquet(str(tmp_path / "report")), "sum(case_count)") == [
        warehouse.read(CASES).count()
    ]


def test_stream_updates_adopted_warehouse_using_as_of_timestamp(
    spark, sample_dir, tmp_path
):
    landing = str(tmp_path / "landing")
    root = str(tmp_path / "tables")
    ORDER_RESPONSES.read(spark, sample_dir).write.parquet(ORDER_RESPONSES.path(landing))

    main(["adopt", "--landing", sample_dir, "--warehouse", root])
    path_args = [
        "--landing",
        landing,
        "--warehouse",
        root,
        "--progress",
        str(tmp_path / "progress"),
    ]
    main(["stream", "order_responses", *path_args, "--as-of", "2026-11-01T01:00+01:00"])

    assert rows(CASES.read(spark, root), "max(enriched_at)") == [NOW]
    assert CASES.read(spark, root).count() == CASES.read(spark, sample_dir).count()
