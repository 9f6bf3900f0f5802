"""Parse mailbox messages and decode their workbook attachments. Every step is a row-level transform in the JVM."""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_replace,
    size,
    struct,
    try_validate_utf8,
    udf,
    when,
)

from backhaul.config import DEFAULTS, Settings
from backhaul.functions import mime
from backhaul.functions.documents import evaluate_once, parse_object
from backhaul.functions.numbers import entry_count
from backhaul.functions.times import from_epoch_millis, timestamp_literal
from backhaul.operators.relational import (
    repartition_small_scan,
    with_column_no_pushdown,
)

WORKBOOK_SCHEMA = "date_mode int, sheets array<array<array<struct<kind: string, text: string, number: double>>>>"

# Decodes a file's bytes into a dict matching WORKBOOK_SCHEMA, or raises.
WorkbookDecoder = Callable[[bytes], dict]


def with_received_at(messages: DataFrame) -> DataFrame:
    """Add received_at, defaulting to the epoch if the timestamp is missing or invalid."""
    message_ts = from_epoch_millis(col("internal_date").try_cast("bigint"))
    return messages.withColumn(
        "received_at",
        coalesce(message_ts, timestamp_literal(datetime.fromtimestamp(0, UTC))),
    )


def received_within(days: int, as_of: datetime) -> Column:
    """Return a predicate for notices received after `as_of` minus `days`."""
    return col("received_at") > timestamp_literal(as_of - timedelta(days=days))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each payload into `regular`, falling back to `tree`, and add its first `spreadsheet` node, if any.

    Both `regular` and `tree` are null for an unreadable payload. A spreadsheet node without a body is an
    empty placeholder and is skipped along with its descendants.
    """
    with_regular = with_column_no_pushdown(
        repartition_small_scan(messages, "message_id"),
        "regular",
        _parse_regular_payload(),
    )
    with_tree = with_column_no_pushdown(with_regular, "tree", _parse_payload_tree())
    return with_column_no_pushdown(
        with_tree.drop("payload"), "spreadsheet", _find_first_spreadsheet()
    )


def screen_messages(messages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse messages and add subject, received_at and the skip reason `passed_over`, which is null for notices.

    A notice has the configured sender, the subject phrase and at least one attachment. The skip reason is the
    first match among unreadable_payload, other_sender, other_subject and no_attachment.
    """
    screening = _screening(settings.notice_sender, settings.notice_subject)
    screened = with_column_no_pushdown(
        parse_messages(messages), "_screening", screening
    )
    return with_received_at(screened.select("*", "_screening.*").drop("_screening"))


def find_notices(messages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse messages and keep the warehouse's return notices, with their subject and received_at."""
    return (
        screen_messages(messages, settings)
        .filter("passed_over IS NULL")
        .drop("passed_over")
    )


def extract_spreadsheets(parsed_messages: DataFrame) -> DataFrame:
    """Replace each parsed message's body with its spreadsheet's file_name, content and an outcome.

    The outcome is ok, no_spreadsheet, body_missing or bad_base64; content is null unless it is ok.
    """
    attachment_id = col("spreadsheet.body.attachmentId")
    attachment_data = get(
        F.filter("attachments", lambda entry: entry["attachment_id"] == attachment_id),
        0,
    )["data"]
    data = when(attachment_id != "", attachment_data).otherwise(
        col("spreadsheet.body.data")
    )
    outcome = (
        when(isnotnull("content"), "ok")
        .when(isnull("spreadsheet"), "no_spreadsheet")
        .when(data.isNull(), "body_missing")
        .otherwise("bad_base64")
    )
    return (
        with_column_no_pushdown(parsed_messages, "content", mime.decode_body(data))
        .withColumns({"file_name": col("spreadsheet.filename"), "outcome": outcome})
        .drop("attachments", "regular", "tree", "spreadsheet")
    )


def open_workbooks(
    files: DataFrame, decoder: WorkbookDecoder | None = None
) -> DataFrame:
    """Replace content with date_mode, sheet_count, grid (the first sheet) and error.

    Unreadable files keep their row, with error set and the workbook columns null. Without a decoder the
    bytes must be workbook JSON and are parsed entirely in the JVM.
    """
    error_message = lit("not a workbook with at least one sheet")
    if decoder is None:
        files = files.withColumn(
            "_json", try_validate_utf8(col("content").cast("string"))
        )
    else:
        files = with_column_no_pushdown(
            files, "_decoded", _decoder_udf(decoder)("content")
        )
        files = files.withColumn("_json", col("_decoded.json"))
        error_message = coalesce("_decoded.error", error_message)
    is_readable = entry_count("_book.sheets") > 0
    return (
        with_column_no_pushdown(files, "_book", parse_object("_json", WORKBOOK_SCHEMA))
        .withColumns(
            {
                "date_mode": when(is_readable, col("_book.date_mode")),
                "sheet_count": when(is_readable, size("_book.sheets")),
                "grid": when(is_readable, coalesce(get("_book.sheets", 0), array())),
                "error": when(~is_readable, error_message),
            }
        )
        .drop("content", "_decoded", "_json", "_book")
    )


def decode_attached_workbooks(
    parsed_messages: DataFrame,
    settings: Settings = DEFAULTS,
    decoder: WorkbookDecoder | None = None,
) -> DataFrame:
    """Add the decoded workbook and receipt_id to each parsed message, or the failure reason.

    Extends the outcomes of `extract_spreadsheets` with unreadable. The receipt id is derived from the
    file name, which is stable when the warehouse resends a form.
    """
    workbooks = open_workbooks(extract_spreadsheets(parsed_messages), decoder)
    is_extracted = col("outcome") == "ok"
    is_readable = isnull("error")
    stem = regexp_replace("file_name", r"\.[^.]*\z", "")
    return workbooks.withColumns(
        {
            "receipt_id": when(
                is_readable, concat(lit(f"{settings.source_system}|"), stem)
            ),
            "outcome": when(is_extracted & ~is_readable, "unreadable").otherwise(
                col("outcome")
            ),
            "error": when(is_extracted, col("error")).otherwise(col("outcome")),
        }
    )


def decode_messages(
    messages: DataFrame,
    settings: Settings = DEFAULTS,
    decoder: WorkbookDecoder | None = None,
) -> DataFrame:
    """Return every message with its outcome: from `decode_attached_workbooks` for notices, otherwise the skip reason.

    Only the attachments of notices are decoded, and only a rejected notice has an error.
    """
    is_notice = isnull("passed_over")
    screened = screen_messages(messages, settings).withColumn(
        "spreadsheet", when(is_notice, col("spreadsheet"))
    )
    return (
        decode_attached_workbooks(screened, settings, decoder)
        .withColumns(
            {
                "outcome": coalesce("passed_over", "outcome"),
                "error": when(is_notice, col("error")),
            }
        )
        .drop("thread_id", "internal_date", "subject", "passed_over", "sheet_count")
    )


def get_readable_workbooks(
    messages: DataFrame,
    settings: Settings = DEFAULTS,
    decoder: WorkbookDecoder | None = None,
) -> DataFrame:
    """Return the messages with a readable workbook, regardless of sender.

    Duplicates are kept: it is cheaper to deduplicate after the required fields are extracted from the grid.
    """
    workbooks = decode_attached_workbooks(
        parse_messages(messages), settings, decoder
    ).filter("error IS NULL")
    return workbooks.select(
        "message_id", "receipt_id", "file_name", "date_mode", "grid"
    )


def get_notice_outcomes(
    messages: DataFrame,
    settings: Settings = DEFAULTS,
    decoder: WorkbookDecoder | None = None,
) -> DataFrame:
    """Return one narrow row per distinct notice: its receipt_id, or its outcome and error if it has no form."""
    notices = decode_attached_workbooks(
        find_notices(messages, settings), settings, decoder
    )
    return notices.select(
        "message_id", "received_at", "receipt_id", "outcome", "error"
    ).distinct()


@cache
def _parse_regular_payload() -> Column:
    return mime.parse_regular_payload(col("payload"))


@cache
def _parse_payload_tree() -> Column:
    return when(isnull("regular"), mime.parse_tree(col("payload")))


def _find_first_node(
    predicate: mime.NodePredicate, should_prune: mime.NodePredicate
) -> Column:
    regular_match = mime.find_first_regular_node(
        col("regular"), predicate, should_prune
    )
    return when(isnotnull("regular"), regular_match).otherwise(
        mime.find_first_node(col("tree"), predicate, should_prune)
    )


@cache
def _find_first_spreadsheet() -> Column:
    def is_spreadsheet(node: Column) -> Column:
        return node["filename"].rlike(r"(?i)\.xlsx?\z")

    return _find_first_node(
        lambda node: is_spreadsheet(node) & mime.has_body(node), is_spreadsheet
    )


@cache
def _screening(sender: str, subject_phrase: str) -> Column:
    def has_filename(node: Column) -> Column:
        return node["filename"] != ""

    def classify(headers: Column) -> Column:
        subject = mime.header(headers, "Subject")
        skip_reason = (
            when(regular.isNull() & tree.isNull(), "unreadable_payload")
            .when(
                ~mime.extract_email_address(mime.header(headers, "From")).eqNullSafe(
                    sender.lower()
                ),
                "other_sender",
            )
            .when(
                ~lower(subject).contains(subject_phrase.lower()).eqNullSafe(True),
                "other_subject",
            )
            .when(
                isnull("spreadsheet")
                & _find_first_node(has_filename, has_filename).isNull(),
                "no_attachment",
            )
        )
        return struct(subject.alias("subject"), skip_reason.alias("passed_over"))

    regular, tree = col("regular"), col("tree")
    return when(
        regular.isNotNull(), evaluate_once(regular.headers, classify)
    ).otherwise(evaluate_once(mime.headers(tree), classify))


def _decoder_udf(decoder: WorkbookDecoder) -> Callable[[str], Column]:
    """Wrap the user's decoder in an Arrow-optimized UDF that captures exceptions in an error field."""

    def decode(content: bytes | None) -> tuple[str | None, str | None]:
        if content is None:
            return None, None
        try:
            return json.dumps(decoder(bytes(content)), allow_nan=False), None
        except Exception as exc:
            return None, f"{type(exc).__name__}: {exc}"

    return udf(decode, "json string, error string", useArrow=True)
