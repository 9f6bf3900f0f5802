"""Build full or paginated transcripts from ticket messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    collect_list,
    concat_ws,
    count,
    element_at,
    isnull,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from backhaul.operators.relational import lookup_join, number_rows

_MESSAGE_ORDER = ("turn", "role", "text")


def build_transcripts(messages: DataFrame) -> DataFrame:
    """Return one row per ticket with its full message history as text.

    A transcript is a single value, so it must fit in one task's memory. `paginate_messages` has no such limit.
    """
    return _aggregate_messages(
        messages.withColumnRenamed("conv_id", "ticket_id"), "ticket_id"
    )


def paginate_messages(messages: DataFrame, page_size: int = 50) -> DataFrame:
    """Split each ticket's history into pages of `page_size` messages, numbered from 1.

    Messages are numbered across partitions, so a ticket skewed by a mail loop is spread over many tasks.
    The source partition id breaks ties between identical messages.
    """
    sort_order = [
        "conv_id",
        *[asc_nulls_last(name) for name in _MESSAGE_ORDER],
        "origin",
    ]
    numbered = number_rows(
        messages.withColumn("origin", spark_partition_id()), sort_order, "place"
    )
    start_offsets = numbered.groupBy("conv_id").agg(F.min("place").alias("start"))
    paginated = lookup_join(numbered, start_offsets, ["conv_id"]).selectExpr(
        "conv_id AS ticket_id",
        f"(place - start) div {page_size:d} + 1 AS page_no",
        *_MESSAGE_ORDER,
    )
    return _aggregate_messages(paginated, "ticket_id", "page_no")


def _aggregate_messages(messages: DataFrame, *group_keys: str) -> DataFrame:
    nulls_last_fields = [
        field
        for name in _MESSAGE_ORDER
        for field in (isnull(name).alias(f"no_{name}"), name)
    ]
    histories = messages.groupBy(*group_keys).agg(
        count("*").alias("message_count"),
        sort_array(collect_list(struct(*nulls_last_fields))).alias("history"),
    )
    lines = transform(
        "history",
        lambda message: concat_ws("", message["role"], lit(": "), message["text"]),
    )
    return histories.select(
        *group_keys,
        "message_count",
        element_at("history", 1)["role"].alias("first_role"),
        element_at("history", -1)["role"].alias("last_role"),
        array_join(lines, "\n").alias("transcript"),
    )
