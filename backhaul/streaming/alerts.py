"""Streaming queries that derive failure alerts and incidents from job logs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from backhaul.config import DEFAULTS, Settings
from backhaul.operators import monitoring
from backhaul.runtime import materialize, stage
from backhaul.sources import tables
from backhaul.sources.warehouse import Warehouse
from backhaul.streaming.feed import FileFeed

# Callback that sends an alert for the given failure windows.
Notifier = Callable[[DataFrame], object]


def stream_job_logs(
    warehouse: Warehouse,
    feed: FileFeed,
    settings: Settings = DEFAULTS,
    with_incidents: bool = True,
    notify: Notifier | None = None,
) -> StreamingQuery:
    """Start a stream that updates failure windows and incidents from each micro-batch of job logs."""
    failures = monitoring.job_failures(
        feed.read(warehouse.spark, tables.JOB_LOGS), settings
    )
    return feed.start(
        failures,
        lambda batch_df: apply_failures(
            warehouse, batch_df, settings, with_incidents, notify
        ),
    )


def apply_failures(
    warehouse: Warehouse,
    failures: DataFrame,
    settings: Settings = DEFAULTS,
    with_incidents: bool = True,
    notify: Notifier | None = None,
) -> None:
    """Append new failures, recompute the window counts for their months, and rebuild the affected incidents.

    Recomputing instead of incrementing makes replays idempotent and lets a late failure merge two incidents.
    `notify` receives the windows that are new or have a higher count, however late the data arrives. It is
    called before the windows are written, so notifications are delivered at least once.
    """
    failures = materialize(failures.distinct())
    months = warehouse.partitions_of(tables.JOB_FAILURES, failures)
    if not months:
        return
    existing_failures = warehouse.read(tables.JOB_FAILURES, months)
    warehouse.append(
        tables.JOB_FAILURES, failures.join(existing_failures, "log_id", "left_anti")
    )
    windows = monitoring.count_failures_by_window(
        warehouse.read(tables.JOB_FAILURES, months), settings
    )
    if notify is not None:
        existing_windows = warehouse.read(tables.FAILURE_WINDOWS, months)
        changed_windows = stage(
            windows.join(
                existing_windows, ["job_name", "window_start", "failures"], "left_anti"
            )
        )
        if not changed_windows.isEmpty():
            notify(changed_windows)
    warehouse.replace_partitions(tables.FAILURE_WINDOWS, windows)
    if with_incidents:
        _rebuild_incidents(warehouse, failures, settings)


def _rebuild_incidents(
    warehouse: Warehouse, failures: DataFrame, settings: Settings
) -> None:
    """Rebuild incidents that close at or after the batch's earliest failure. Older incidents cannot change."""
    min_ts = timestamp_micros(lit(failures.agg(F.min(unix_micros("ts"))).first()[0]))
    is_affected = col("closes_at") >= min_ts
    stale_keys = (
        warehouse.read(tables.INCIDENTS)
        .filter(is_affected)
        .select("job_name", "opened_at")
    )
    rebuild_from = least(min_ts, stale_keys.agg(F.min("opened_at")).scalar())
    windows = warehouse.read(tables.FAILURE_WINDOWS).filter(
        col("last_failure_at") >= rebuild_from
    )
    incidents = materialize(
        monitoring.sessionize_incidents(windows, settings).filter(is_affected)
    )
    warehouse.replace_by_key(tables.INCIDENTS, stale_keys, incidents)
