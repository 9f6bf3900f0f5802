"""Reparse job: reprocess the stored audit copies after a parser or layout fix and correct any differences.

The source emails are not needed. Receipts are updated last, so a receipt with the new parser version is fully repaired.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from backhaul.config import DEFAULTS, FormLayout
from backhaul.operators import repairs
from backhaul.operators.keys import KeySet
from backhaul.plans.result import JobResult, compute_metrics, report, collect_counts
from backhaul.runtime import run_concurrently, stage
from backhaul.sources.tables import CASES, ITEMS, RECEIPTS
from backhaul.sources.warehouse import Warehouse


def run_reparse(
    warehouse: Warehouse,
    as_of: datetime,
    layout: FormLayout = DEFAULTS.layout,
    *,
    parser_version: str | None = None,
    dry_run: bool = False,
) -> JobResult:
    """Replace the items of every receipt that has an audit copy, then update its quantity check and case.

    Each receipt's layout_version is set to `parser_version`, which defaults to the layout's version. On cases,
    only received_units is corrected. Unchanged rows are not written, so the job is idempotent.
    The result's `changes` has one row per audit copy; if a copy is not `readable`, its receipt is left unchanged.
    The base folder is read-only, so its receipts are skipped until they are adopted into the warehouse.
    """
    writable_warehouse = replace(warehouse, base=None)
    reparsed_copies = stage(
        repairs.reparse_audit_copies(
            writable_warehouse.read(RECEIPTS), layout, parser_version or layout.version
        )
    )
    readable_forms = reparsed_copies.filter("readable")
    receipt_ids = KeySet.of(readable_forms.select("receipt_id"))

    def find_misparsed_ids() -> KeySet:
        return KeySet.of(
            stage(
                repairs.find_misparsed_receipts(
                    readable_forms, warehouse.find(ITEMS, receipt_ids)
                )
            )
        )

    def stage_case_patch() -> DataFrame:
        return stage(
            repairs.build_case_patch(
                readable_forms, warehouse.find(CASES, receipt_ids), as_of
            )
        )

    misparsed_ids, case_patch = run_concurrently(
        warehouse.spark, find_misparsed_ids, stage_case_patch
    )
    receipt_patch = repairs.build_receipt_patch(readable_forms)
    counts = collect_counts(
        compute_metrics(
            reparsed_copies,
            reparsed=count_if("readable"),
            unreadable_copies=count_if(~col("readable")),
        ),
        compute_metrics(
            readable_forms,
            mismatches_before=count_if(expr("before.qty_check_ok IS NOT TRUE")),
            mismatches_after=count_if(~col("after.qty_check_ok")),
        ),
        compute_metrics(case_patch, cases_changed=count("*")),
        compute_metrics(receipt_patch, receipts_changed=count("*")),
    )
    if not dry_run:
        if misparsed_ids.count:
            warehouse.replace_by_key(
                ITEMS,
                misparsed_ids,
                repairs.item_rows(misparsed_ids.among(readable_forms)),
            )
        if counts["cases_changed"]:
            warehouse.update(CASES, "receipt_id", case_patch)
        if counts["receipts_changed"]:
            writable_warehouse.update(RECEIPTS, "receipt_id", receipt_patch)
    return report(
        "reparse", counts | {"item_lists_changed": misparsed_ids.count}, reparsed_copies
    )
