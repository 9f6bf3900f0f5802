"""Daily schedule: run all five jobs in order."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from backhaul.config import DEFAULTS, Settings
from backhaul.operators.mail import WorkbookDecoder
from backhaul.plans.enrichment import run_enrichment
from backhaul.plans.ingest import run_ingest
from backhaul.plans.master_data import run_master_data
from backhaul.plans.refunds import run_refunds
from backhaul.plans.result import JobResult
from backhaul.plans.tickets import run_tickets
from backhaul.sources import tables
from backhaul.sources.warehouse import Warehouse

JOBS = ("master_data", "ingest", "enrichment", "tickets", "refunds")


def run_daily_jobs(
    warehouse: Warehouse,
    landing: str,
    as_of: datetime,
    settings: Settings = DEFAULTS,
    *,
    start_at: str = JOBS[0],
    decoder: WorkbookDecoder | None = None,
) -> list[JobResult]:
    """Run the daily jobs on the responses in the `landing` folder.

    Jobs share state only through warehouse tables, so an interrupted run can be resumed with `start_at`.
    """

    def read_landing(table: tables.Table) -> DataFrame:
        return table.read(warehouse.spark, landing)

    steps = {
        "master_data": lambda: run_master_data(
            warehouse, read_landing(tables.FEED_PAGES), as_of
        ),
        "ingest": lambda: run_ingest(
            warehouse,
            read_landing(tables.MAIL_MESSAGES),
            as_of,
            settings,
            decoder=decoder,
        ),
        "enrichment": lambda: run_enrichment(
            warehouse, read_landing(tables.ORDER_RESPONSES), as_of, settings
        ),
        "tickets": lambda: run_tickets(
            warehouse,
            read_landing(tables.HELPDESK_TICKETS),
            read_landing(tables.FEED_PAGES),
            as_of,
            settings,
        ),
        "refunds": lambda: run_refunds(
            warehouse, read_landing(tables.REFUND_QUOTES), as_of, settings
        ),
    }
    return [steps[job]() for job in JOBS[JOBS.index(start_at) :]]
