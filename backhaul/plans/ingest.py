"""Ingest job: load emailed return forms into the receipts, items and cases tables.

The receipt row is written last and is the only commit marker. Partial writes that an interrupted run left in
the other tables are overwritten when its notices are reprocessed. The run then records each message's outcome,
marking it as settled so that later runs skip it. Rejected notices are not settled: they stay in quarantine
until a later run can parse them.
"""

from __future__ import annotations

from datetime import UTC, datetime, time
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnotnull, size, struct

from backhaul.config import DEFAULTS, Settings
from backhaul.functions.times import timestamp_literal
from backhaul.operators import intake, mail, reasons
from backhaul.operators.forms import parse_forms
from backhaul.operators.keys import KeySet
from backhaul.operators.relational import first_per_key, take_first_rows
from backhaul.plans.case_views import assignee_counts
from backhaul.plans.result import (
    JobResult,
    compute_deferred_metrics,
    compute_metrics,
    report,
    collect_counts,
)
from backhaul.runtime import materialize, run_concurrently, stage
from backhaul.sources import tables
from backhaul.sources.warehouse import Warehouse


class IngestMode(StrEnum):
    """Ingest mode: `LIVE` creates and assigns cases, `BACKFILL` stores them as closed, and `DRY_RUN` only parses."""

    LIVE = "live"
    BACKFILL = "backfill"
    DRY_RUN = "dry-run"


def run_ingest(
    warehouse: Warehouse,
    messages: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
    *,
    mode: IngestMode = IngestMode.LIVE,
    days: int | None = None,
    limit: int | None = None,
    decoder: mail.WorkbookDecoder | None = None,
    rescan: bool = False,
) -> JobResult:
    """Ingest the return notices in `messages`, optionally restricted to a lookback of `days`.

    Previously rejected notices in that range are retried. `limit` stores only the latest N new receipts
    and counts the rest as deferred to the next run. `rescan` also reprocesses settled messages, which is
    needed after the sender or subject filter changes.
    """
    if days is not None:
        messages = mail.with_received_at(messages).filter(
            mail.received_within(days, as_of)
        )
    if IngestMode(mode) is IngestMode.DRY_RUN:
        return _dry_run_ingest(
            decode_notices(messages, settings, decoder), settings, limit
        )

    message_states = _get_message_states(warehouse, messages)
    if warehouse.has(tables.SETTLED_MESSAGES) and not rescan:
        message_states = message_states.filter("quarantined OR NOT settled")
        messages = KeySet.of(message_states.select("message_id")).among(messages)
    counts, forms = _store_messages(
        warehouse,
        message_states,
        mail.decode_messages(messages, settings, decoder),
        as_of,
        settings,
        mode,
        limit,
    )
    return report("ingest", counts, forms)


def retry_rejected(
    warehouse: Warehouse,
    messages: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
    *,
    decoder: mail.WorkbookDecoder | None = None,
) -> JobResult:
    """Reprocess only the quarantined notices, regardless of age, and release those that now parse.

    The result's `changes` contain each notice's `first_outcome` and its current `outcome` and `receipt_id`.
    A notice that is no longer in `messages` stays quarantined and has no new outcome.
    """
    quarantine = warehouse.read(tables.REJECTED_NOTICES)
    pending_notices = stage(
        quarantine.select(
            "message_id", intake.quarantine_outcome().alias("first_outcome")
        )
    )
    messages = KeySet.of(pending_notices.select("message_id")).among(messages)
    decoded_messages = stage(
        first_per_key(
            mail.decode_messages(messages, settings, decoder), ["message_id"], ["error"]
        )
    )
    classified_notices = stage(
        intake.classify_notices(decoded_messages, warehouse.read(tables.RECEIPTS))
    )

    counts, _ = _store_messages(
        warehouse,
        _get_message_states(warehouse, decoded_messages),
        decoded_messages,
        as_of,
        settings,
    )
    counts["still_rejected"] = pending_notices.count() - counts["recovered"]
    return report(
        "retry",
        counts,
        pending_notices.join(
            classified_notices.drop("received_at"), "message_id", "left"
        ),
    )


def decode_notices(
    messages: DataFrame,
    settings: Settings = DEFAULTS,
    decoder: mail.WorkbookDecoder | None = None,
) -> DataFrame:
    """Return the notices in `messages`, each with its decoded workbook or the reason it has none."""
    notices = mail.find_notices(messages, settings).drop(
        "thread_id", "internal_date", "subject"
    )
    return mail.decode_attached_workbooks(notices, settings, decoder).drop(
        "sheet_count"
    )


def parse_new_forms(
    decoded_messages: DataFrame, receipts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the parsed forms of new receipts (outcome `ok`) and the messages without a form, in a single pass."""
    return intake.exclude_stored_receipts(
        stage(parse_forms(intake.deduplicate_by_receipt(decoded_messages), settings)),
        receipts,
    )


def store_items_and_cases(
    warehouse: Warehouse,
    forms: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
    mode: IngestMode = IngestMode.LIVE,
) -> None:
    """Write the items and then the cases for new receipts, replacing any existing rows with the same receipt IDs."""
    unassigned_cases = materialize(intake.create_cases(forms, as_of, settings))
    receipt_ids = KeySet.of(unassigned_cases.select("receipt_id"))

    def build_cases() -> DataFrame:
        if mode == IngestMode.BACKFILL:
            return intake.close_backfilled_cases(unassigned_cases, as_of)
        return intake.assign_round_robin(
            unassigned_cases, assignee_counts(warehouse), settings.roster
        )

    cases, _ = run_concurrently(
        warehouse.spark,
        build_cases,
        lambda: warehouse.replace_by_key(
            tables.ITEMS, receipt_ids, intake.item_rows(forms, as_of)
        ),
    )
    warehouse.replace_by_key(tables.CASES, receipt_ids, cases)


def refresh_reasons(
    warehouse: Warehouse, settings: Settings = DEFAULTS, as_of: datetime | None = None
) -> None:
    """Refresh the reason mapping from token counts per ingestion day.

    Daily counts are recomputed rather than incremented, so reruns are idempotent. After an ingest at `as_of`,
    only the last counted day and later days are recomputed; without `as_of`, this is a full refresh.
    """
    receipts = warehouse.read(tables.RECEIPTS)
    existing_counts = warehouse.read(tables.REASON_COUNTS)
    last_counted_day = (
        as_of
        and warehouse.has(tables.REASON_COUNTS)
        and existing_counts.agg(F.max("day")).first()[0]
    )
    if last_counted_day:
        start_day = min(last_counted_day, as_of.astimezone(UTC).date())
        recent_receipts = receipts.filter(
            col("ingested_at")
            >= timestamp_literal(datetime.combine(start_day, time.min, UTC))
        )
        counts = existing_counts.filter(col("day") < start_day).unionByName(
            reasons.count_tokens_by_day(recent_receipts)
        )
    else:
        counts = reasons.count_tokens_by_day(receipts)
    warehouse.rebuild(tables.REASON_COUNTS, counts)
    statistics = reasons.aggregate_token_counts(
        warehouse.read(tables.REASON_COUNTS), settings.reason_rules
    )
    warehouse.rebuild(
        tables.REASON_MAPPING,
        reasons.merge_reasons(warehouse.read(tables.REASON_MAPPING), statistics),
    )


def _store_messages(
    warehouse: Warehouse,
    message_states: DataFrame,
    decoded_messages: DataFrame,
    as_of: datetime,
    settings: Settings,
    mode: IngestMode = IngestMode.LIVE,
    limit: int | None = None,
) -> tuple[dict[str, int], DataFrame]:
    """Store the forms, rejections and outcomes of decoded messages. Return the counts and the new forms."""
    parsed_messages = parse_new_forms(
        decoded_messages, warehouse.read(tables.RECEIPTS), settings
    )
    new_forms = parsed_messages.filter("outcome = 'ok'").drop("outcome", "error")
    forms = take_first_rows(new_forms, intake.newest_first(), limit)
    processed_messages = intake.with_message_outcomes(
        message_states, parsed_messages
    ).filter("error IS NULL")
    recovered_ids = processed_messages.filter("quarantined").select("message_id")
    is_unreadable = col("outcome") == "unreadable_payload"
    counts = collect_counts(
        _compute_form_metrics(forms),
        compute_metrics(
            parsed_messages,
            errors=count("error"),
            unreadable_payloads=count_if(is_unreadable),
        ),
        compute_metrics(message_states.filter("quarantined"), retried=count("*")),
        compute_metrics(recovered_ids, recovered=count("*")),
        *compute_deferred_metrics(new_forms, limit),
    )

    def store_forms() -> None:
        if counts["receipts"]:
            store_items_and_cases(warehouse, forms, as_of, settings, mode)
            warehouse.append(
                tables.RECEIPTS, intake.receipt_rows(forms, as_of, settings)
            )

    def quarantine_rejected() -> None:
        if counts["errors"] > counts["retried"] - counts["recovered"]:
            rejected = intake.rejected_notices(parsed_messages, as_of).join(
                message_states.filter("quarantined"), "message_id", "left_anti"
            )
            warehouse.append(tables.REJECTED_NOTICES, rejected)

    def record_outcomes() -> None:
        if counts.get("deferred"):
            return
        new_outcomes = processed_messages.filter("outcome = 'ingested' OR NOT settled")
        warehouse.append(
            tables.SETTLED_MESSAGES,
            new_outcomes.withColumn("settled_at", timestamp_literal(as_of)),
        )
        if counts["recovered"]:
            warehouse.remove(tables.REJECTED_NOTICES, stage(recovered_ids))

    run_concurrently(warehouse.spark, store_forms, quarantine_rejected)
    run_concurrently(
        warehouse.spark,
        record_outcomes,
        lambda: refresh_reasons(warehouse, settings, as_of),
    )
    return counts, forms


def _get_message_states(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Return each distinct `message_id` with its `settled` and `quarantined` flags from previous runs."""
    message_ids = messages.select("message_id").distinct()
    default_state_exprs = "message_id", "false AS settled", "false AS quarantined"
    if not warehouse.has(tables.SETTLED_MESSAGES) and not warehouse.has(
        tables.REJECTED_NOTICES
    ):
        return message_ids.selectExpr(*default_state_exprs)
    keys = KeySet.of(stage(message_ids))
    state_flags = (
        keys.rows.selectExpr(*default_state_exprs)
        .union(
            warehouse.find(tables.SETTLED_MESSAGES, keys).selectExpr(
                "message_id", "true", "false"
            )
        )
        .union(
            warehouse.find(tables.REJECTED_NOTICES, keys).selectExpr(
                "message_id", "false", "true"
            )
        )
    )
    return stage(
        state_flags.groupBy("message_id").agg(
            *[bool_or(name).alias(name) for name in state_flags.columns[1:]]
        )
    )


def _dry_run_ingest(
    notices: DataFrame, settings: Settings, limit: int | None
) -> JobResult:
    """Count the distinct notices and return each receipt's latest form with its `item_count`.

    Forms are parsed before deduplicating by receipt, so the shuffle carries only the fields the caller selects
    instead of whole grids. That step also removes duplicate messages. An extra shuffle to deduplicate by
    `message_id` is needed only when different notices share an ID.
    """
    notices = materialize(notices)
    counts = collect_counts(_compute_notice_metrics(notices))
    if counts.pop("shared_ids"):
        return _dry_run_ingest(notices.dropDuplicates(["message_id"]), settings, limit)
    forms = parse_forms(
        notices.filter("outcome = 'ok'").drop("outcome", "error"), settings
    )
    forms = forms.withColumn("item_count", size("items").cast("bigint"))
    latest_forms = first_per_key(forms, ["receipt_id"], intake.newest_first())
    return report(
        "ingest", counts, take_first_rows(latest_forms, intake.newest_first(), limit)
    )


def _compute_notice_metrics(notices: DataFrame) -> DataFrame:
    """Count the message IDs that were checked, are unreadable, or have conflicting receipt IDs or timestamps."""
    notice_key = struct("receipt_id", "received_at")
    message_flags = notices.groupBy("message_id").agg(
        bool_or(isnotnull("error")).alias("failed"),
        (F.min(notice_key) != F.max(notice_key)).alias("shared"),
    )
    return compute_metrics(
        message_flags,
        checked=count("*"),
        unreadable=count_if("failed"),
        shared_ids=count_if("shared"),
    )


def _compute_form_metrics(forms: DataFrame) -> DataFrame:
    return compute_metrics(
        forms,
        receipts=count("*"),
        items=F.sum(size("items")),
        cases=count("*"),
        quantity_mismatches=count_if(~col("qty_check_ok")),
    )
