"""Job results and helpers for computing and logging job metrics."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

LOG = logging.getLogger("backhaul")


@dataclass(frozen=True)
class JobResult:
    """A job's outcome counts and the rows it changed or, in a dry run, would have changed."""

    job: str
    counts: dict[str, object]
    changes: DataFrame


def report(job: str, counts: Mapping[str, object], changes: DataFrame) -> JobResult:
    """Log a job's counts and return its JobResult."""
    LOG.info("%s: %s", job, json.dumps(counts, default=str))
    return JobResult(job, dict(counts), changes)


def compute_metrics(df: DataFrame, /, **aggregates: Column) -> DataFrame:
    """Aggregate a DataFrame into a single row of named metrics."""
    return df.agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])


def compute_deferred_metrics(
    eligible_rows: DataFrame, limit: int | None
) -> list[DataFrame]:
    """Return the `deferred` metric, the number of eligible rows left for the next run, if `limit` is set."""
    return (
        []
        if limit is None
        else [
            compute_metrics(
                eligible_rows, deferred=greatest(F.count("*") - limit, lit(0))
            )
        ]
    )


def combine_metrics(*metrics: DataFrame) -> DataFrame:
    """Combine single-row metric DataFrames with distinct column names into one row."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), metrics
    )
    return unioned.selectExpr(*[f"max({name}) AS {name}" for name in unioned.columns])


def collect_counts(*metrics: DataFrame) -> dict[str, int]:
    """Collect distinctly named counts into a dict in one action. Nulls, such as a sum over no rows, become 0."""
    return {
        name: count or 0
        for name, count in combine_metrics(*metrics).first().asDict().items()
    }
