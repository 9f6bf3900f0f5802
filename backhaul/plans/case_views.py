"""Materialized views over the cases table: workload per assignee and unanswered customer replies.

Both track each row's source partition in the cases table, so a refresh reads only the changed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from backhaul.operators import intake, ticket_links
from backhaul.operators.keys import KeySet
from backhaul.runtime import stage
from backhaul.sources.changes import changed_partitions
from backhaul.sources.tables import (
    ASSIGNEE_COUNTS,
    CASES,
    CUSTOMER_REPLIES,
    DIALOGUE_TURNS,
)
from backhaul.sources.warehouse import Warehouse

_SOURCE_PARTITION_COLUMN = "case_partition"


def assignee_counts(warehouse: Warehouse) -> DataFrame:
    """Refresh and return `case_count` and `open_count` as partial aggregates that sum to each assignee's workload.

    Cases that are still read from the base dataset have no partitions yet and are counted directly.
    """
    if not warehouse.holds(CASES):
        return intake.count_cases_by_assignee(warehouse.read(CASES))
    with changed_partitions(warehouse, CASES, ASSIGNEE_COUNTS) as stale_partitions:
        if stale_partitions:
            unchanged_counts = warehouse.read(ASSIGNEE_COUNTS).filter(
                ~col(_SOURCE_PARTITION_COLUMN).isin(stale_partitions)
            )
            refreshed_counts = intake.count_cases_by_assignee(
                warehouse.read_partitions(
                    CASES, stale_partitions, _SOURCE_PARTITION_COLUMN
                ),
                _SOURCE_PARTITION_COLUMN,
            )
            warehouse.rebuild(
                ASSIGNEE_COUNTS,
                unchanged_counts.unionByName(refreshed_counts).repartition(1),
            )
    return warehouse.read(ASSIGNEE_COUNTS)


def refresh_replies(warehouse: Warehouse, updated_ticket_ids: KeySet) -> None:
    """Recompute the reply rows for tickets with new messages and for cases in changed partitions."""
    with changed_partitions(warehouse, CASES, CUSTOMER_REPLIES) as stale_partitions:
        reloaded_cases = ticket_links.get_watched_cases(
            warehouse.read_partitions(
                CASES, stale_partitions, _SOURCE_PARTITION_COLUMN
            ),
            _SOURCE_PARTITION_COLUMN,
        )
        existing_replies = warehouse.find(CUSTOMER_REPLIES, updated_ticket_ids).filter(
            ~col(_SOURCE_PARTITION_COLUMN).isin(stale_partitions)
        )
        watched_cases = stage(
            reloaded_cases.unionByName(existing_replies.select(reloaded_cases.columns))
        )
        target_partitions = set(
            warehouse.partitions_of(CUSTOMER_REPLIES, watched_cases)
        )

        ticket_ids = KeySet.of(watched_cases.select("ticket_id").distinct())
        refreshed_replies = ticket_links.with_reply_status(
            watched_cases, warehouse.find(DIALOGUE_TURNS, ticket_ids), ticket_ids
        )
        unchanged_replies = updated_ticket_ids.others(
            warehouse.read(
                CUSTOMER_REPLIES, sorted(target_partitions - set(stale_partitions))
            )
        )
        warehouse.replace_partitions(
            CUSTOMER_REPLIES, unchanged_replies.unionByName(refreshed_replies)
        )
        warehouse.clear_partitions(
            CUSTOMER_REPLIES, set(stale_partitions) - target_partitions
        )
