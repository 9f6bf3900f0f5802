"""Queries for mail, return forms, return reasons and the ingest job.

Queries that open workbooks take a `decoder` for formats other than workbook JSON.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    inline,
    octet_length,
    sha2,
    size,
)

from backhaul.config import DEFAULTS, Settings
from backhaul.operators import forms, intake, mail, reasons, resent_forms
from backhaul.plans.ingest import (
    IngestMode,
    decode_notices,
    refresh_reasons,
    run_ingest,
)
from backhaul.plans.result import JobResult
from backhaul.queries import AS_OF, Decoder
from backhaul.runtime import materialize
from backhaul.sources.tables import (
    CASES,
    ITEMS,
    MAIL_MESSAGES,
    REASON_MAPPING,
    RECEIPTS,
    REJECTED_NOTICES,
    SETTLED_MESSAGES,
)
from backhaul.sources.warehouse import Warehouse


def mail_search(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find the warehouse's return notices in the mailbox and flag those in the live and backfill windows."""
    notices = mail.find_notices(MAIL_MESSAGES.read(spark, data_dir), settings)
    return notices.select(
        "message_id",
        "subject",
        "received_at",
        mail.received_within(settings.live_days, as_of).alias("in_live_window"),
        mail.received_within(settings.backfill_days, as_of).alias("in_backfill_window"),
    ).distinct()


def mail_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, size and checksum of each message's first spreadsheet, or the reason it has none."""
    return (
        mail.extract_spreadsheets(
            mail.parse_messages(MAIL_MESSAGES.read(spark, data_dir))
        )
        .select(
            "message_id",
            "outcome",
            "file_name",
            octet_length("content").cast("bigint").alias("size_bytes"),
            sha2("content", 256).alias("sha256"),
        )
        .distinct()
    )


def workbook_cells(
    spark: SparkSession, data_dir: str, decoder: Decoder = None
) -> DataFrame:
    """Return the non-empty cells of each attached workbook's first sheet as text, number and integer."""
    return forms.list_cells(
        _load_readable_workbooks(spark, data_dir, decoder).dropDuplicates(
            ["message_id"]
        )
    )


def receipt_headers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    decoder: Decoder = None,
) -> DataFrame:
    """Parse each form's header and validate its reported total against the sum of its item quantities."""
    headers = forms.with_header(
        _load_readable_workbooks(spark, data_dir, decoder, settings), settings.layout
    )
    checked_headers = forms.with_quantity_check(
        forms.with_items(headers, settings.layout)
    )
    return checked_headers.select(
        "message_id",
        "receipt_id",
        "return_number",
        "sender_name",
        "reason_raw",
        "order_reference_raw",
        "processed_by",
        "package_count",
        "summary_qty",
        "items_qty_sum",
        "qty_check_ok",
    ).distinct()


def receipt_times(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    decoder: Decoder = None,
) -> DataFrame:
    """Return each form's report timestamp and the date its goods were received."""
    forms_with_times = forms.with_times(
        _load_readable_workbooks(spark, data_dir, decoder, settings), settings
    )
    return forms_with_times.select(
        "message_id", "reported_at", "goods_received_date"
    ).distinct()


def receipt_items(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    decoder: Decoder = None,
) -> DataFrame:
    """Return one row per line item of each form."""
    forms_with_items = forms.with_items(
        _load_readable_workbooks(spark, data_dir, decoder, settings), settings.layout
    )
    return forms_with_items.dropDuplicates(["message_id"]).select(
        "message_id", inline("items")
    )


def receipt_audit_copy(
    spark: SparkSession, data_dir: str, decoder: Decoder = None
) -> DataFrame:
    """Return each form's full cell grid as JSON for debugging parsing problems."""
    audit_copies = forms.with_audit_copy(
        _load_readable_workbooks(spark, data_dir, decoder)
    )
    return audit_copies.select(
        "message_id", "row_count", "col_count", "cells_json"
    ).distinct()


def channel_classification(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    decoder: Decoder = None,
) -> DataFrame:
    """Derive the sales channel, shipment number and shop order name from each form's order reference."""
    headers = forms.with_header(
        _load_readable_workbooks(spark, data_dir, decoder, settings), settings.layout
    )
    classified_headers = intake.with_channel(
        headers.select("message_id", "order_reference_raw").distinct(), settings
    )
    return classified_headers.drop("order_reference_raw")


def receipt_triage(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
    decoder: Decoder = None,
) -> DataFrame:
    """Classify each notice as rejected, already stored, duplicate or new, and quarantine the rejected ones."""
    notices = materialize(
        mail.get_notice_outcomes(MAIL_MESSAGES.read(spark, data_dir), settings, decoder)
    )
    Warehouse.trial(spark, data_dir).append_new(
        REJECTED_NOTICES, intake.rejected_notices(notices, as_of), "message_id"
    )
    return intake.classify_notices(notices, RECEIPTS.read(spark, data_dir))


def rejected_notices(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
    decoder: Decoder = None,
) -> DataFrame:
    """Return notices with no readable form and the stage that failed, so the warehouse can resend them."""
    return intake.rejected_notices(
        mail.get_notice_outcomes(
            MAIL_MESSAGES.read(spark, data_dir), settings, decoder
        ),
        as_of,
    )


def resent_form_changes(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    decoder: Decoder = None,
) -> DataFrame:
    """Diff resent forms against their stored receipts to show the corrections that the ingest job skips."""
    notices = decode_notices(MAIL_MESSAGES.read(spark, data_dir), settings, decoder)
    return resent_forms.diff_resent_forms(
        notices, RECEIPTS.read(spark, data_dir), ITEMS.read(spark, data_dir), settings
    )


def round_robin_assignment(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    decoder: Decoder = None,
) -> DataFrame:
    """Return the round-robin assignee for each new case."""
    notices = decode_notices(MAIL_MESSAGES.read(spark, data_dir), settings, decoder)
    readable_notices = notices.filter("error IS NULL").select(
        "receipt_id", "message_id", "received_at"
    )
    new_notices = intake.find_new_notices(
        readable_notices, RECEIPTS.read(spark, data_dir)
    )
    assignments = intake.assign_round_robin(
        new_notices,
        intake.count_cases_by_assignee(CASES.read(spark, data_dir)),
        settings.roster,
    )
    return assignments.select("receipt_id", "turn", "assignee")


def assignee_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the cases per roster member and identify the next assignee."""
    return intake.compute_assignee_load(
        intake.count_cases_by_assignee(CASES.read(spark, data_dir)), settings.roster
    ).drop("position")


def sender_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the country, postal code and city from each stored receipt's address lines."""
    return forms.with_place(
        intake.get_latest_receipts(RECEIPTS.read(spark, data_dir))
    ).select(
        "receipt_id",
        size("sender_lines").alias("line_count"),
        "country_code",
        "postal_code",
        "city",
    )


def reason_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each stored receipt's reason text into normalised tokens and a note."""
    return forms.with_reasons(
        intake.get_latest_receipts(RECEIPTS.read(spark, data_dir))
    ).select(
        "receipt_id",
        array_join("reason_tokens", ";").alias("tokens"),
        size("reason_tokens").alias("token_count"),
        col("reason_note").alias("note"),
    )


def reason_statistics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each reason token with its count and rule-based cause."""
    return reasons.compute_reason_statistics(
        RECEIPTS.read(spark, data_dir), settings.reason_rules
    )


def reason_mapping_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the reason mapping table after upserting new tokens and updated counts."""
    warehouse = Warehouse.trial(spark, data_dir)
    refresh_reasons(warehouse, settings)
    return warehouse.read(REASON_MAPPING)


def reasons_to_review(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return reasons that are unreviewed or have no known cause, including new tokens."""
    statistics = reason_statistics(spark, data_dir, settings)
    return reasons.find_reasons_to_review(
        reasons.merge_reasons(REASON_MAPPING.read(spark, data_dir), statistics)
    )


def receipt_ingest_live(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
    decoder: Decoder = None,
) -> DataFrame:
    """Return the open, assigned cases created by a live ingest of the whole mailbox."""
    warehouse = Warehouse.trial(spark, data_dir)
    result = run_ingest(
        warehouse, MAIL_MESSAGES.read(spark, data_dir), as_of, settings, decoder=decoder
    )
    return _filter_to_new_receipts(warehouse.read(CASES), result).select(
        "receipt_id",
        "case_type",
        "channel",
        "order_reference",
        "enrichment_status",
        "internal_note",
        "received_units",
        "quantity_match",
        "assignee",
        "status",
        "created_at",
        "updated_by",
    )


def mail_ledger(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
    decoder: Decoder = None,
) -> DataFrame:
    """Return the outcome a live ingest records for each message, to help trace missing returns."""
    warehouse = Warehouse.trial(spark, data_dir)
    run_ingest(
        warehouse, MAIL_MESSAGES.read(spark, data_dir), as_of, settings, decoder=decoder
    )
    return intake.build_mail_ledger(
        warehouse.read(SETTLED_MESSAGES), warehouse.read(REJECTED_NOTICES)
    )


def receipt_ingest_backfill(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
    decoder: Decoder = None,
) -> DataFrame:
    """Return the historical receipts written by a backfill, with their item counts and closed cases."""
    warehouse = Warehouse.trial(spark, data_dir)
    messages = MAIL_MESSAGES.read(spark, data_dir)
    result = run_ingest(
        warehouse,
        messages,
        as_of,
        settings,
        mode=IngestMode.BACKFILL,
        days=settings.backfill_days,
        decoder=decoder,
    )
    item_counts = (
        _filter_to_new_receipts(warehouse.read(ITEMS), result)
        .groupBy("receipt_id")
        .agg(count("*").alias("item_count"))
    )
    return (
        _filter_to_new_receipts(warehouse.read(RECEIPTS), result)
        .join(warehouse.read(CASES), "receipt_id")
        .join(item_counts, "receipt_id", "left")
        .fillna({"item_count": 0})
        .select(
            "receipt_id",
            "source_message_id",
            "source_received_at",
            "reported_at",
            "goods_received_date",
            "qty_check_ok",
            "item_count",
            "channel",
            "status",
            "resolution",
            "assignee",
            "closed_at",
        )
    )


def receipt_ingest_dry_run(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
    decoder: Decoder = None,
) -> DataFrame:
    """Return the forms the ingest job parses in the backfill window, without accessing any stored table."""
    warehouse = Warehouse.trial(spark)
    messages = MAIL_MESSAGES.read(spark, data_dir)
    result = run_ingest(
        warehouse,
        messages,
        as_of,
        settings,
        mode=IngestMode.DRY_RUN,
        days=settings.backfill_days,
        decoder=decoder,
    )
    return result.changes.select(
        "receipt_id",
        "message_id",
        "return_number",
        "sender_name",
        "postal_code",
        "reported_at",
        "goods_received_date",
        array_join("reason_tokens", ";").alias("tokens"),
        col("reason_note").alias("note"),
        "item_count",
        "items_qty_sum",
        "qty_check_ok",
    )


def _load_readable_workbooks(
    spark: SparkSession, data_dir: str, decoder: Decoder, settings: Settings = DEFAULTS
) -> DataFrame:
    return mail.get_readable_workbooks(
        MAIL_MESSAGES.read(spark, data_dir), settings, decoder
    )


def _filter_to_new_receipts(stored: DataFrame, result: JobResult) -> DataFrame:
    return stored.join(result.changes.select("receipt_id"), "receipt_id", "left_semi")
