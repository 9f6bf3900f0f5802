"""Command-line interface with one subcommand per job, plus streams, folder loads and named queries."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from backhaul.config import DEFAULTS, Settings
from backhaul.plans import loads, schedule
from backhaul.plans.agreements import run_agreements
from backhaul.plans.enrichment import run_enrichment
from backhaul.plans.ingest import IngestMode, retry_rejected, run_ingest
from backhaul.plans.master_data import run_master_data
from backhaul.plans.refunds import run_refunds
from backhaul.plans.reparse import run_reparse
from backhaul.plans.result import LOG, JobResult
from backhaul.plans.tickets import run_tickets
from backhaul.queries.index import get_query_registry
from backhaul.runtime import build_session, staging_scope
from backhaul.sources import tables
from backhaul.sources.warehouse import Warehouse
from backhaul.streaming.alerts import stream_job_logs
from backhaul.streaming.cases import (
    stream_customer_replies,
    stream_notices,
    stream_order_responses,
    stream_ticket_changes,
)
from backhaul.streaming.feed import FileFeed, wall_clock

Options = argparse.Namespace

_STREAMABLE_TABLES = (
    "mail_messages",
    "order_responses",
    "helpdesk_tickets",
    "helpdesk_messages",
    "job_logs",
)
_QUERY_FLAGS = ("retry", "retry_orders", "retry_tickets", "reprice")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. The exit code is non-zero if the job fails; rejected records don't count as a failure."""
    options = _build_parser().parse_args(argv)
    fixed_time = options.as_of
    options.clock = wall_clock if fixed_time is None else lambda: fixed_time
    options.as_of = options.clock()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    LOG.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with staging_scope(spark):
        options.run(spark, options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="backhaul", description="Returns analytics on Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Options], None],
        is_job: bool = True,
        reads_landing: bool = True,
    ) -> argparse.ArgumentParser:
        sub = subcommands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        sub.add_argument(
            "--settings",
            type=Settings.from_toml,
            default=DEFAULTS,
            help="TOML file of overrides",
        )
        sub.add_argument(
            "--as-of",
            type=_parse_run_time,
            help="ISO run time instead of the clock; UTC unless zoned",
        )
        if is_job and reads_landing:
            sub.add_argument(
                "--landing", required=True, help="folder of the landed input"
            )
        if is_job:
            sub.add_argument(
                "--warehouse", required=True, help="folder of the stored tables"
            )
            sub.add_argument(
                "--base", help="read-only folder with the tables' starting state"
            )
            sub.add_argument(
                "--buckets",
                type=int,
                default=Warehouse.buckets,
                help="partitions per month of new cases",
            )
        return sub

    master_data = add_command("master-data", _run_master_data)
    master_data.add_argument(
        "--day", type=date.fromisoformat, help="load only this snapshot day"
    )

    ingest = add_command("ingest", _run_ingest)
    ingest.add_argument(
        "--mode", type=IngestMode, choices=list(IngestMode), default=IngestMode.LIVE
    )
    lookback_group = ingest.add_mutually_exclusive_group()
    lookback_group.add_argument(
        "--days",
        type=int,
        help="look-back; by default none when live, else backfill_days",
    )
    lookback_group.add_argument(
        "--any-age", action="store_true", help="take notices of any age"
    )
    ingest.add_argument(
        "--rescan",
        action="store_true",
        help="open the messages that earlier runs settled again",
    )

    retry = add_command("retry-rejected", _run_retry_rejected)

    reparse = add_command("reparse", _run_reparse, reads_landing=False)
    reparse.add_argument(
        "--parser-version",
        help="what the receipts record; by default the layout's version",
    )

    enrich = add_command("enrich", _run_enrich)
    enrich.add_argument(
        "--retry", action="store_true", help="include cases whose lookup failed"
    )
    enrich.add_argument(
        "--compare",
        action="store_true",
        help="compare our refund sum with the shop's quote",
    )

    tickets = add_command("tickets", _run_tickets)
    tickets.add_argument(
        "--retry",
        action="store_true",
        help="search again for all cases without a ticket",
    )
    tickets.add_argument(
        "--link-only",
        action="store_true",
        help="neither refresh nor close linked cases",
    )

    refunds = add_command("refunds", _run_refunds)
    refunds.add_argument(
        "--reprice", action="store_true", help="include cases that have a proposal"
    )

    agreements = add_command("agreements", _run_agreements)

    day = add_command("day", _run_daily_jobs)
    day.add_argument(
        "--start-at",
        choices=schedule.JOBS,
        default=schedule.JOBS[0],
        help="resume with this job",
    )

    add_command("adopt", _run_migration)
    add_command("load-orders", _run_load_orders)
    load_workbooks = add_command("load-workbooks", _run_load_workbooks)

    stream = add_command("stream", _run_stream)
    stream.add_argument("source", choices=_STREAMABLE_TABLES)
    stream.add_argument(
        "--progress",
        required=True,
        help="shared folder in which the stream keeps its position",
    )
    stream.add_argument(
        "--interval",
        help='keep running, with batches this far apart, such as "1 minute"',
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--notify",
        type=pkgutil.resolve_name,
        help="module:function that gets new failure windows",
    )

    query = add_command("query", _run_query, is_job=False)
    query.add_argument("name", choices=sorted(get_query_registry()), metavar="NAME")
    query.add_argument(
        "--data", required=True, help="folder of the landed and stored tables"
    )
    query.add_argument("--sku", help="for components_by_sku: look up this set only")
    for flag_name in _QUERY_FLAGS:
        flag = f"--{flag_name.replace('_', '-')}"
        query.add_argument(
            flag,
            action=argparse.BooleanOptionalAction,
            help="for work lists: include such cases",
        )
    query.add_argument(
        "--out",
        help="write the whole result to this new Parquet folder instead of showing its start",
    )

    for sub in (master_data, reparse, enrich, tickets, refunds, agreements):
        sub.add_argument(
            "--dry-run", action="store_true", help="show changes without writing them"
        )
    for sub in (ingest, enrich, tickets, refunds):
        sub.add_argument("--limit", type=int, help="work on at most so many cases")
    for sub in (ingest, retry, day, load_workbooks, stream, query):
        sub.add_argument(
            "--decoder",
            type=pkgutil.resolve_name,
            help="such as backhaul.sources.xls:decode",
        )
    return parser


def _run_master_data(spark: SparkSession, options: Options) -> None:
    """Load the stock and product snapshots, the bill of materials and the SKU mapping."""
    pages_df = tables.FEED_PAGES.read(spark, options.landing)
    result = run_master_data(
        _open_warehouse(spark, options),
        pages_df,
        options.as_of,
        day=options.day,
        dry_run=options.dry_run,
    )
    _preview_changes(result, options.dry_run)


def _run_ingest(spark: SparkSession, options: Options) -> None:
    """Ingest emailed return forms into receipts, items and cases."""
    settings = options.settings
    mode = options.mode
    days = options.days
    if days is None and mode is not IngestMode.LIVE and not options.any_age:
        days = settings.backfill_days
    result = run_ingest(
        _open_warehouse(spark, options),
        tables.MAIL_MESSAGES.read(spark, options.landing),
        options.as_of,
        settings,
        mode=mode,
        days=days,
        limit=options.limit,
        decoder=options.decoder,
        rescan=options.rescan,
    )
    _preview_changes(result, mode is IngestMode.DRY_RUN)


def _run_retry_rejected(spark: SparkSession, options: Options) -> None:
    """Retry only the quarantined notices."""
    messages_df = tables.MAIL_MESSAGES.read(spark, options.landing)
    retry_rejected(
        _open_warehouse(spark, options),
        messages_df,
        options.as_of,
        options.settings,
        decoder=options.decoder,
    )


def _run_reparse(spark: SparkSession, options: Options) -> None:
    """Reparse the stored audit copies with the configured layout to repair items and quantity checks."""
    result = run_reparse(
        _open_warehouse(spark, options),
        options.as_of,
        options.settings.layout,
        parser_version=options.parser_version,
        dry_run=options.dry_run,
    )
    _preview_changes(result, options.dry_run)
    if result.counts["unreadable_copies"]:
        result.changes.filter("NOT readable").selectExpr(
            "receipt_id AS unreadable_copy"
        ).show(truncate=False)


def _run_enrich(spark: SparkSession, options: Options) -> None:
    """Enrich pending cases with shop orders."""
    result = run_enrichment(
        _open_warehouse(spark, options),
        tables.ORDER_RESPONSES.read(spark, options.landing),
        options.as_of,
        options.settings,
        dry_run=options.dry_run,
        retry=options.retry,
        compare_with=(
            tables.REFUND_QUOTES.read(spark, options.landing)
            if options.compare
            else None
        ),
        limit=options.limit,
    )
    _preview_changes(result, options.dry_run)


def _run_tickets(spark: SparkSession, options: Options) -> None:
    """Refresh linked tickets, close finished cases and link tickets to cases not yet looked up."""
    result = run_tickets(
        _open_warehouse(spark, options),
        tables.HELPDESK_TICKETS.read(spark, options.landing),
        tables.FEED_PAGES.read(spark, options.landing),
        options.as_of,
        options.settings,
        dry_run=options.dry_run,
        retry=options.retry,
        refresh=not options.link_only,
        limit=options.limit,
    )
    _preview_changes(result, options.dry_run)


def _run_refunds(spark: SparkSession, options: Options) -> None:
    """Allocate returned units and store refund proposals."""
    result = run_refunds(
        _open_warehouse(spark, options),
        tables.REFUND_QUOTES.read(spark, options.landing),
        options.as_of,
        options.settings,
        dry_run=options.dry_run,
        reprice=options.reprice,
        limit=options.limit,
    )
    _preview_changes(result, options.dry_run)


def _run_agreements(spark: SparkSession, options: Options) -> None:
    """Suggest a resolution for each unresolved case from what was agreed on its ticket."""
    result = run_agreements(
        _open_warehouse(spark, options),
        tables.HELPDESK_TICKETS.read(spark, options.landing),
        tables.HELPDESK_MESSAGES.read(spark, options.landing),
        options.settings,
        dry_run=options.dry_run,
    )
    _preview_changes(result, options.dry_run)


def _run_daily_jobs(spark: SparkSession, options: Options) -> None:
    """Run all five jobs in their scheduled order."""
    warehouse = _open_warehouse(spark, options)
    schedule.run_daily_jobs(
        warehouse,
        options.landing,
        options.as_of,
        options.settings,
        start_at=options.start_at,
        decoder=options.decoder,
    )


def _run_migration(spark: SparkSession, options: Options) -> None:
    """Copy existing receipts, cases and mappings from the landing folder into a new warehouse."""
    migrated_tables = Warehouse(
        spark, options.warehouse, buckets=options.buckets
    ).adopt(options.landing)
    LOG.info(
        "adopted: %s", ", ".join(table.name for table in migrated_tables) or "nothing"
    )


def _run_load_orders(spark: SparkSession, options: Options) -> None:
    """Load a folder of JSON-lines order responses into the order table."""
    loads.load_order_files(_open_warehouse(spark, options), options.landing)


def _run_load_workbooks(spark: SparkSession, options: Options) -> None:
    """Load a folder of workbook files into the grid table."""
    loads.load_workbook_folder(
        _open_warehouse(spark, options), options.landing, options.decoder
    )


def _run_stream(spark: SparkSession, options: Options) -> None:
    """Process the files of one landing table as they arrive."""
    warehouse = _open_warehouse(spark, options)
    settings = options.settings
    clock = options.clock
    source_path = f"{options.landing}/{options.source}.parquet"
    feed = FileFeed(
        source_path, options.progress, options.files_per_batch, options.interval
    )
    stream_factories = {
        "mail_messages": lambda: stream_notices(
            warehouse, feed, settings, clock, options.decoder
        ),
        "order_responses": lambda: stream_order_responses(
            warehouse, feed, settings, clock
        ),
        "helpdesk_tickets": lambda: stream_ticket_changes(
            warehouse, feed, options.landing, settings, clock
        ),
        "helpdesk_messages": lambda: stream_customer_replies(warehouse, feed),
        "job_logs": lambda: stream_job_logs(
            warehouse, feed, settings, notify=options.notify
        ),
    }
    stream_factories[options.source]().awaitTermination()


def _run_query(spark: SparkSession, options: Options) -> None:
    """Run a named query."""
    query: Callable[..., DataFrame] = get_query_registry()[options.name]
    param_names = inspect.signature(query).parameters.keys() & {
        "as_of",
        "settings",
        "sku",
        "decoder",
        *_QUERY_FLAGS,
    }
    query_kwargs = {
        name: value
        for name, value in vars(options).items()
        if name in param_names and value is not None
    }
    result_df = query(spark, options.data, **query_kwargs)
    if options.out:
        result_df.write.parquet(options.out)
    else:
        result_df.show(truncate=False)


def _open_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.base, options.buckets)


def _preview_changes(result: JobResult, dry_run: bool) -> None:
    if dry_run:
        result.changes.show(5, truncate=False, vertical=True)


def _parse_run_time(text: str) -> datetime:
    run_time = datetime.fromisoformat(text)
    return run_time if run_time.tzinfo else run_time.replace(tzinfo=UTC)
