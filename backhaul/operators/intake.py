"""Select the notices to ingest and convert their forms into receipt, item and case rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    format_string,
    get,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from backhaul import codes
from backhaul.config import DEFAULTS, Settings
from backhaul.functions.numbers import zero_if_null
from backhaul.functions.order_keys import (
    normalize_reference,
    order_name,
    classify_sales_channel,
    extract_shipment_number,
)
from backhaul.functions.text import null_if_empty, lookup_value
from backhaul.functions.times import timestamp_literal
from backhaul.operators.keys import KeySet
from backhaul.operators.relational import first_per_key, lookup_join, number_rows
from backhaul.runtime import stage


def newest_first() -> list[Column]:
    """Return the sort order for notices: newest first, with message_id as the tiebreaker."""
    return [desc("received_at"), asc("message_id")]


def get_latest_receipts(receipts: DataFrame) -> DataFrame:
    """Return the most recently ingested row for each receipt."""
    return first_per_key(receipts, ["receipt_id"], [desc("ingested_at")])


def deduplicate_by_receipt(messages: DataFrame) -> DataFrame:
    """Keep the latest parsed message per receipt. Messages without a form are deduplicated by message_id."""
    keyed_messages = messages.withColumn(
        "_alone", when(isnull("receipt_id"), col("message_id"))
    )
    return first_per_key(keyed_messages, ["receipt_id", "_alone"], newest_first()).drop(
        "_alone"
    )


def find_new_notices(notices: DataFrame, receipts: DataFrame) -> DataFrame:
    """Given readable notices, return the latest one for each receipt that isn't stored yet.

    Only the receipt table determines what is stored, since an interrupted run may leave orphaned items and cases.
    Resent forms are deduplicated first, so a mail loop can't skew the lookup of stored ids.
    """
    return exclude_stored_receipts(stage(deduplicate_by_receipt(notices)), receipts)


def exclude_stored_receipts(batch: DataFrame, receipts: DataFrame) -> DataFrame:
    """Drop already stored receipts from a staged batch with at most one row per receipt.

    Stored ids are filtered by the batch's keys, so only the few matches are shuffled. The matches are
    staged too, since recomputing them after the next write would treat the new receipts as already stored.
    """
    batch_keys = KeySet.of(batch.select("receipt_id"))
    return KeySet.of(
        stage(batch_keys.among(receipts.select("receipt_id")).distinct())
    ).others(batch)


def classify_notices(notices: DataFrame, receipts: DataFrame) -> DataFrame:
    """Classify each readable notice as already_stored, duplicate or new. Expects distinct notices."""
    readable = notices.filter("outcome = 'ok'").select(
        "receipt_id", "message_id", "received_at"
    )
    new_notices = find_new_notices(readable, receipts).select(
        "receipt_id", col("message_id").alias("winner")
    )
    outcome = (
        when(col("outcome") != "ok", col("outcome"))
        .when(isnull("winner"), "already_stored")
        .when(col("winner") != col("message_id"), "duplicate")
        .otherwise("new")
    )
    return lookup_join(notices, new_notices, ["receipt_id"]).select(
        "message_id", "received_at", "receipt_id", outcome.alias("outcome")
    )


def rejected_notices(notices: DataFrame, as_of: datetime) -> DataFrame:
    """Build quarantine rows for notices without a readable form."""
    failed_stage = when(col("outcome") == "unreadable", "workbook").otherwise(
        "attachment"
    )
    return notices.filter("error IS NOT NULL").select(
        "message_id",
        "received_at",
        failed_stage.alias("stage"),
        "error",
        timestamp_literal(as_of).alias("rejected_at"),
    )


def quarantine_outcome() -> Column:
    """Derive a quarantine row's rejection outcome from its stage and error."""
    return when(col("stage") == "workbook", "unreadable").otherwise(col("error"))


def with_message_outcomes(message_ids: DataFrame, new_messages: DataFrame) -> DataFrame:
    """Add each message's outcome, receipt_id and, if it was rejected, error.

    A form missing from `new_messages` is already_stored, whether by an earlier run or from a newer message.
    """
    outcome = when(col("outcome") == "ok", "ingested").otherwise(
        coalesce("outcome", lit("already_stored"))
    )
    joined = message_ids.join(
        new_messages.select("message_id", "receipt_id", "outcome", "error"),
        "message_id",
        "left",
    )
    return joined.withColumn("outcome", outcome)


def build_mail_ledger(processed: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return the latest outcome, receipt_id and quarantined flag per message. Quarantine rows take precedence."""
    quarantined = quarantine.select(
        "message_id",
        quarantine_outcome().alias("outcome"),
        lit(True).alias("quarantined"),
    )
    entries = processed.withColumn("quarantined", lit(False)).unionByName(
        quarantined, allowMissingColumns=True
    )
    order = [desc("quarantined"), desc("settled_at"), desc("receipt_id")]
    return first_per_key(entries, ["message_id"], order).select(
        "message_id", "outcome", "receipt_id", "quarantined"
    )


def with_channel(forms: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add channel, order_reference, shipment_no and order_name, derived from order_reference_raw."""
    raw_reference = col("order_reference_raw")
    classified = forms.withColumns(
        {
            "channel": classify_sales_channel(raw_reference, settings.channel_rules),
            "order_reference": normalize_reference(raw_reference),
            "shipment_no": extract_shipment_number(raw_reference),
        }
    )
    shop_order_name = order_name("order_reference", settings.order_name_prefix)
    return classified.withColumn(
        "order_name", when(col("channel").isin(settings.shops), shop_order_name)
    )


def receipt_rows(
    forms: DataFrame, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the receipt table's provenance columns to parsed forms."""
    renamed = forms.withColumnsRenamed(
        {
            "message_id": "source_message_id",
            "received_at": "source_received_at",
            "file_name": "source_file",
        }
    )
    return renamed.withColumns(
        {
            "source_system": lit(settings.source_system),
            "layout_version": lit(settings.layout.version),
            "ingested_at": timestamp_literal(as_of),
        }
    )


def item_rows(forms: DataFrame, as_of: datetime) -> DataFrame:
    """Explode parsed forms to one item table row per line item."""
    return forms.select(
        "receipt_id", inline("items"), timestamp_literal(as_of).alias("ingested_at")
    )


def create_cases(
    forms: DataFrame, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Create an open, unassigned case per parsed form, keeping message_id and received_at for assignment order."""
    channel = col("channel")
    shipment_no = col("shipment_no")
    status_by_channel = {
        rule.channel: rule.enrichment_status for rule in settings.channel_rules
    }
    status_by_channel |= {
        codes.WAREHOUSE_CHANNEL: "not_applicable",
        codes.UNKNOWN_CHANNEL: "not_found",
    }
    channel_note = lookup_value(
        channel, {rule.channel: rule.note for rule in settings.channel_rules}
    )
    shipment_note = when(
        shipment_no > 1,
        format_string("This parcel was shipment %d of its order.", shipment_no),
    )
    case_type = when(
        channel == codes.WAREHOUSE_CHANNEL, codes.WAREHOUSE_CASE
    ).otherwise(codes.CUSTOMER_CASE)
    return with_channel(forms, settings).select(
        "receipt_id",
        "message_id",
        "received_at",
        "channel",
        "order_reference",
        case_type.alias("case_type"),
        lookup_value(channel, status_by_channel).alias("enrichment_status"),
        null_if_empty(concat_ws(" ", channel_note, shipment_note)).alias(
            "internal_note"
        ),
        col("items_qty_sum").alias("received_units"),
        lit("unknown").alias("quantity_match"),
        lit(codes.CASE_OPEN).alias("status"),
        timestamp_literal(as_of).alias("created_at"),
        *audit_columns(codes.ACTOR_INGEST, as_of),
    )


def close_backfilled_cases(cases: DataFrame, as_of: datetime) -> DataFrame:
    """Close new cases from a backfill, marking them as resolved before the pipeline existed."""
    return cases.withColumns(
        {
            "status": lit(codes.CASE_CLOSED),
            "resolution": lit(codes.RESOLVED_BEFORE_START),
            "closed_at": timestamp_literal(as_of),
        }
    )


def audit_columns(actor: Column | str, as_of: datetime) -> list[Column]:
    """Return the updated_at and updated_by columns that are set on every case update."""
    return [
        timestamp_literal(as_of).alias("updated_at"),
        lit(actor).alias("updated_by"),
    ]


def count_cases_by_assignee(cases: DataFrame, *group_keys: str) -> DataFrame:
    """Compute case_count and open_count, grouped by assignee and any additional `group_keys`."""
    open_count = count_if(col("status") != codes.CASE_CLOSED).alias("open_count")
    return cases.groupBy("assignee", *group_keys).agg(
        count("*").alias("case_count"), open_count
    )


def compute_assignee_load(counts: DataFrame, roster: Sequence[str]) -> DataFrame:
    """Return each roster member's position, case_count and open_count, flagging the least loaded as is_next."""

    def sum_for_assignee(name: str, count_column: str) -> Column:
        return zero_if_null(
            F.sum(when(col("assignee") == name, col(count_column)))
        ).alias(count_column)

    members = [
        struct(
            sum_for_assignee(name, "case_count"),
            lit(position).alias("position"),
            lit(name).alias("assignee"),
            sum_for_assignee(name, "open_count"),
        )
        for position, name in enumerate(roster)
    ]
    return (
        counts.agg(array(*members).alias("members"))
        .select(
            inline("members"), array_min("members")["position"].alias("next_position")
        )
        .selectExpr(
            "assignee",
            "position",
            "case_count",
            "open_count",
            "position = next_position AS is_next",
        )
    )


def assign_round_robin(
    new_cases: DataFrame, counts: DataFrame, roster: Sequence[str]
) -> DataFrame:
    """Assign cases round-robin, newest notice first, adding the turn and assignee columns.

    Assignment starts at the least loaded roster member, so repeated small runs don't always favour the first one.
    """
    offset = compute_assignee_load(counts, roster).filter("is_next").first()["position"]
    position = ((col("turn") + offset) % len(roster)).cast("int")
    return number_rows(new_cases, newest_first(), "turn").withColumn(
        "assignee", get(lit(list(roster)), position)
    )
