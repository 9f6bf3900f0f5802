"""Tests for settings, the checkpoint directory and concurrent execution."""

import threading
from datetime import datetime
from unittest.mock import Mock

import pytest

from backhaul import Settings
from backhaul.functions.times import timestamp_literal
from backhaul.runtime import get_checkpoint_dir, run_concurrently, stage, staging_scope
from tests.builders import list_data_files


def test_stage_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = stage(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir in file for file in files)


def test_staging_scope_cleans_up_only_its_own_files(spark):
    outer_df = stage(spark.range(3))
    files_before = list_data_files(spark.conf.get("spark.checkpoint.dir"))
    with staging_scope(spark):
        assert run_concurrently(spark, lambda: stage(spark.range(2)).count()) == [2]
    assert list_data_files(spark.conf.get("spark.checkpoint.dir")) <= files_before
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)


def test_step_error_is_raised_after_other_steps_finish(spark):
    barrier = threading.Barrier(2, timeout=30)
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: barrier.wait() / 0, lambda: completed.append(barrier.wait())
        )
    assert completed


def test_settings_are_read_from_toml(tmp_path):
    config_path = tmp_path / "settings.toml"
    config_path.write_text("""
        roster = ["kim"]
        layout = {address_lines = ["A1", "A2"]}
        channel_rules = [{channel = "outlet", pattern = 'R\\d+'}]
        """)
    settings = Settings.from_toml(config_path)
    assert (settings.roster, settings.layout.address_lines, settings.shops) == (
        ("kim",),
        ("A1", "A2"),
        ["outlet"],
    )


@pytest.mark.parametrize(
    "wrong", [{"roster": ()}, {"roster": ("a", "a")}, {"alert_window_seconds": 7}]
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        timestamp_literal(datetime(2026, 11, 1))
