"""Job monitoring: detect failed runs, group them into incidents and find silent outages."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    get,
    inline,
    lag,
    lit,
    regexp_extract,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    weekday,
    window,
)

from backhaul.config import DEFAULTS, Settings
from backhaul.functions.text import null_if_empty
from backhaul.functions.times import timestamp_literal, local_date

# Patterns for the job platform's exit log lines: any exit code, and exit code 1 or 2.
EXIT_PATTERN = r"Container called exit\((\d+)\)"
FAILED_EXIT_PATTERN = r"Container called exit\([12]\)"


def job_failures(logs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the log lines that report a failed run of a monitored job. Errors within a run raise no alert."""
    return logs.filter(
        _is_monitored_job(settings) & col("message").rlike(FAILED_EXIT_PATTERN)
    ).select("log_id", "job_name", "ts")


def count_failures_by_window(
    failures: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count already deduplicated failures per job and tumbling window, with the first and last failure times."""
    return (
        failures.groupBy(
            "job_name", window("ts", f"{settings.alert_window_seconds} seconds")
        )
        .agg(
            count("*").alias("failures"),
            F.min("ts").alias("first_failure_at"),
            F.max("ts").alias("last_failure_at"),
        )
        .selectExpr("*", "window.start AS window_start", "window.end AS window_end")
        .drop("window")
    )


def sessionize_incidents(
    failure_windows: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sessionize each job's failure windows into incidents that close after an inactivity gap.

    A window is shorter than the gap, so it never spans two incidents. Using pre-aggregated windows bounds
    a job's row count by the time range, regardless of how often it failed.
    """
    session_gap = lit(timedelta(seconds=settings.incident_quiet_seconds))
    window_spec = Window.partitionBy("job_name").orderBy("window_start")
    is_new_incident = (
        col("first_failure_at") > lag("last_failure_at").over(window_spec) + session_gap
    )
    return (
        failure_windows.withColumn("opens", is_new_incident)
        .withColumn("incident", count_if("opens").over(window_spec))
        .groupBy("job_name", "incident")
        .agg(
            F.min("first_failure_at").alias("opened_at"),
            F.max("last_failure_at").alias("last_failure_at"),
            (F.max("last_failure_at") + session_gap).alias("closes_at"),
            F.sum("failures").alias("failures"),
        )
        .drop("incident")
    )


def find_unalerted_runs(
    logs: DataFrame, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return failed runs that raised no alert: they exited with another code or stopped logging without exiting."""
    exit_code = null_if_empty(regexp_extract("message", EXIT_PATTERN, 1)).try_cast(
        "int"
    )
    runs = (
        logs.filter(_is_monitored_job(settings))
        .groupBy("job_name", "run_id")
        .agg(
            F.min("ts").alias("first_line_at"),
            F.max("ts").alias("last_line_at"),
            F.max(exit_code).alias("exit_code"),
            count_if(col("message").rlike(FAILED_EXIT_PATTERN)).alias("alerts"),
        )
    )
    is_stale = col("last_line_at") < timestamp_literal(
        as_of - timedelta(seconds=settings.incident_quiet_seconds)
    )
    return runs.filter(
        (col("alerts") == 0) & coalesce(col("exit_code") > 0, is_stale)
    ).drop("alerts")


def find_notice_gaps(
    receipts: DataFrame, until: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the date ranges before `until` in which no return notice arrived.

    Active days are collected into a single array, whose size is bounded by the number of calendar days.
    """
    days = receipts.select(
        local_date("source_received_at", settings.warehouse_zone).alias("day")
    )
    active_days = days.filter(col("day") < until).agg(
        sort_array(collect_set("day")).alias("days")
    )
    gaps = transform(
        "days",
        lambda day, index: struct(
            date_add(day, 1).alias("first_day"),
            date_sub(coalesce(get("days", index + 1), lit(until)), 1).alias("last_day"),
        ),
    )
    weekdays = F.filter(sequence("first_day", "last_day"), lambda day: weekday(day) < 5)
    return (
        active_days.select(inline(gaps))
        .filter("first_day <= last_day")
        .withColumn("day_count", (datediff("last_day", "first_day") + 1).cast("bigint"))
        .withColumn("weekday_count", size(weekdays).cast("bigint"))
    )


def _is_monitored_job(settings: Settings) -> Column:
    return (col("resource_type") == "batch_job") & col("job_name").startswith(
        settings.job_prefix
    )
