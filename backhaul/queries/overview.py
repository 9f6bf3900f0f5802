"""Queries for worklists, metrics and runs that span multiple jobs."""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, lit

from backhaul.config import DEFAULTS, Settings
from backhaul.operators import (
    calls,
    customers,
    intake,
    mail,
    monitoring,
    orders,
    reasons,
    reports,
    suggestions,
)
from backhaul.operators.relational import lookup_join
from backhaul.plans.result import report
from backhaul.plans.schedule import run_daily_jobs
from backhaul.queries import AS_OF, Decoder, helpdesk, refunds
from backhaul.runtime import materialize, run_concurrently
from backhaul.sources.tables import (
    CASES,
    ITEMS,
    JOB_LOGS,
    MAIL_MESSAGES,
    ORDER_RESPONSES,
    REASON_MAPPING,
    RECEIPTS,
)
from backhaul.sources.warehouse import Warehouse


def quantity_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipts whose item quantities don't sum to the reported total, latest first."""
    return reports.quantity_mismatches(
        RECEIPTS.read(spark, data_dir), ITEMS.read(spark, data_dir)
    )


def half_stored_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipt IDs orphaned by interrupted ingest runs. Only re-ingesting the source email repairs them."""
    receipts = RECEIPTS.read(spark, data_dir)
    items = ITEMS.read(spark, data_dir)
    return reports.find_orphaned_receipt_ids(
        receipts, items, CASES.read(spark, data_dir)
    )


def unknown_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases whose order reference matches no channel rule, so that the rules can be extended."""
    return reports.find_unknown_channel_cases(CASES.read(spark, data_dir))


def enrichment_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases per sales channel and enrichment status."""
    return reports.enrichment_by_channel(CASES.read(spark, data_dir))


def orders_not_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases without an order, including the sender's name for manual lookup."""
    return reports.find_cases_without_order(
        CASES.read(spark, data_dir), RECEIPTS.read(spark, data_dir)
    )


def sender_buyer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases where the parcel's sender differs from the order's customer, suggesting an incorrect order match."""
    return reports.find_sender_mismatches(
        CASES.read(spark, data_dir), RECEIPTS.read(spark, data_dir)
    )


def ticket_selection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searched cases per ticket selection reason, to assess the match rate."""
    return reports.count_selection_reasons(CASES.read(spark, data_dir))


def multi_ticket_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases for which the helpdesk search returned more than one ticket."""
    return reports.find_multi_ticket_cases(CASES.read(spark, data_dir))


def overdue_followups(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find cases where the customer's reply is overdue."""
    return reports.find_overdue_followups(CASES.read(spark, data_dir), as_of, settings)


def partial_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored refund proposals that differ from the full pack amount, largest first."""
    return reports.partial_refunds(CASES.read(spark, data_dir))


def monthly_quality_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize data quality issues that trigger no alert, per month and sales channel."""
    receipts = RECEIPTS.read(spark, data_dir)
    items = ITEMS.read(spark, data_dir)
    return reports.summarize_monthly_quality(
        CASES.read(spark, data_dir), receipts, items
    )


def silent_days(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find past date ranges with no return notices, to detect outages that cause no job failure."""
    today = as_of.astimezone(ZoneInfo(settings.warehouse_zone)).date()
    return monitoring.find_notice_gaps(RECEIPTS.read(spark, data_dir), today, settings)


def unalerted_job_runs(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find job runs that were killed or never finished, which the failure alert doesn't detect."""
    return monitoring.find_unalerted_runs(
        JOB_LOGS.read(spark, data_dir), as_of, settings
    )


def customer_case_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cases linked by email, account or ticket, to identify customers with repeat returns."""
    return customers.group_linked_cases(CASES.read(spark, data_dir))


def case_turnaround_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the time to close a case, per channel and month."""
    return reports.estimate_turnaround_quantiles(CASES.read(spark, data_dir))


def distinct_returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers with returns, per channel and month and in total."""
    return reports.estimate_distinct_customers(CASES.read(spark, data_dir))


def frequent_returned_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent SKUs on return forms."""
    return reports.find_frequent_skus(ITEMS.read(spark, data_dir))


def reason_category_suggestion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest causes for misspelt and new reasons using a model trained on reviewed ones. Logs the held-out accuracy."""
    statistics = reasons.compute_reason_statistics(
        RECEIPTS.read(spark, data_dir), settings.reason_rules
    )
    mapping = materialize(
        reasons.merge_reasons(REASON_MAPPING.read(spark, data_dir), statistics)
    )
    predictions = materialize(suggestions.suggest_causes(mapping))
    return report(
        "reason_causes",
        suggestions.accuracy(predictions, "label", "suggested_category"),
        predictions,
    ).changes


def retry_work_list(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
    retry_orders: bool = True,
    retry_tickets: bool = True,
    reprice: bool = True,
) -> DataFrame:
    """List the shop and helpdesk API calls whose responses are needed before the retry and repricing runs."""
    cases = CASES.read(spark, data_dir)
    return calls.build_work_list(
        calls.plan_order_calls(cases, settings, retry_orders),
        calls.plan_ticket_calls(
            cases, RECEIPTS.read(spark, data_dir), as_of, settings, retry_tickets
        ),
        calls.plan_quote_calls(
            cases, refunds.refund_requests(spark, data_dir, settings, reprice)
        ),
    )


def run_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
    decoder: Decoder = None,
) -> DataFrame:
    """Count the outcomes each job would produce from the current tables, without writing any table."""

    def select_outcomes(df: DataFrame, job: str, outcome: Column | str) -> DataFrame:
        return df.select(lit(job), outcome).toDF("job", "outcome")

    def preview_ingest() -> DataFrame:
        notices = materialize(
            mail.get_notice_outcomes(
                MAIL_MESSAGES.read(spark, data_dir), settings, decoder
            )
        )
        return select_outcomes(
            intake.classify_notices(notices, RECEIPTS.read(spark, data_dir)),
            "ingest",
            "outcome",
        )

    def preview_enrichment() -> DataFrame:
        pending_cases = orders.get_pending_cases(
            CASES.read(spark, data_dir), settings
        ).select(*orders.ORDER_KEY)
        lookup_results = lookup_join(
            pending_cases,
            orders.parse_order_lookups(ORDER_RESPONSES.read(spark, data_dir)),
            orders.ORDER_KEY,
        )
        return select_outcomes(
            lookup_results, "enrichment", coalesce("outcome", lit("pending"))
        )

    def preview_ticket_refresh() -> DataFrame:
        unpivot_expr = "stack(2, 'ticket_refresh', refresh, 'ticket_close', decision) AS (job, outcome)"
        return helpdesk.ticket_status_refresh(spark, data_dir, settings).selectExpr(
            unpivot_expr
        )

    def preview_ticket_links() -> DataFrame:
        return select_outcomes(
            helpdesk.ticket_selection(spark, data_dir, as_of, settings),
            "ticket_link",
            "selection_reason",
        )

    def preview_refunds() -> DataFrame:
        return select_outcomes(
            refunds.refund_proposals(spark, data_dir, settings), "refund", "status"
        )

    job_outcomes = run_concurrently(
        spark,
        preview_ingest,
        preview_enrichment,
        preview_ticket_refresh,
        preview_ticket_links,
        preview_refunds,
    )
    return (
        reduce(DataFrame.union, job_outcomes)
        .groupBy("job", "outcome")
        .agg(count("*").alias("row_count"))
    )


def scheduled_day_run(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
    decoder: Decoder = None,
) -> DataFrame:
    """Run all five jobs in their scheduled order and return the resulting state of every case."""
    warehouse = Warehouse.trial(spark, data_dir)
    run_daily_jobs(warehouse, data_dir, as_of, settings, decoder=decoder)
    return warehouse.read(CASES).selectExpr(
        "receipt_id",
        "channel",
        "assignee",
        "status",
        "enrichment_status",
        "order_gid",
        "ticket_id",
        "ticket_status",
        "ticket_snapshot.selection_reason",
        "proposed_refund",
        "refund_options.status AS refund_status",
        "updated_by",
    )
