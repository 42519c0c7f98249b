"""Streaming job entry points. Each backfills from a table in ``data_dir``, restarting the query between batches.

Job output and state are written to ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from ledger_sync.entities import EXPENSES, INVOICES, Entity
from ledger_sync.plans.loading import LoadOptions
from ledger_sync.schemas import RAW_LOG, TOKEN_RESPONSES
from ledger_sync.sources.tables import Tables
from ledger_sync.sources.warehouse import Warehouse
from ledger_sync.streaming.invoices import OpenReceivables, StatusEvents
from ledger_sync.streaming.ledgers import LedgerSync
from ledger_sync.streaming.pages import FeedHealthMonitor, PageRouter
from ledger_sync.streaming.tokens import TokenTracker


def sync_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    actor: str = "loader",
) -> DataFrame:
    """Stream the raw log into the invoice ledger and return the ledger."""
    return _sync_ledger(Tables(spark, data_dir), out_dir, INVOICES, actor)


def sync_incremental_expenses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    actor: str = "loader",
) -> DataFrame:
    """Stream the raw log into the expense ledger and return the ledger."""
    return _sync_ledger(Tables(spark, data_dir), out_dir, EXPENSES, actor)


def stream_route_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Route the raw pages and return each page's destination and staged row count."""
    tables = Tables(spark, data_dir)
    job = PageRouter(Warehouse.continuing(tables, out_dir).store("page_router"))
    job.catch_up(tables.table("raw_imports", RAW_LOG))
    return job.outcomes()


def stream_feed_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return hourly feed metrics: data volume, empty pages and malformed responses."""
    tables = Tables(spark, data_dir)
    job = FeedHealthMonitor(Warehouse.continuing(tables, out_dir).store("feed_health"))
    job.catch_up(tables.table("raw_imports", RAW_LOG))
    return job.hours.read()


def stream_latest_token(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest token and refresh failure counts for each account."""
    tables = Tables(spark, data_dir)
    job = TokenTracker(Warehouse.continuing(tables, out_dir).store("token_tracker"))
    job.catch_up(tables.table("token_responses", TOKEN_RESPONSES))
    return job.newest_tokens()


def stream_status_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return all status events for the staged invoices."""
    tables = Tables(spark, data_dir)
    job = StatusEvents(Warehouse.continuing(tables, out_dir).store("status_events"))
    job.catch_up(tables.table("invoice_staging", INVOICES.staging_schema))
    return job.events.read()


def stream_open_receivables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the outstanding total per account and currency."""
    tables = Tables(spark, data_dir)
    job = OpenReceivables(
        Warehouse.continuing(tables, out_dir).store("open_receivables")
    )
    job.catch_up(tables.table("invoice_staging", INVOICES.staging_schema))
    return job.totals.read()


def _sync_ledger(
    tables: Tables, out_dir: str | None, entity: Entity, actor: str
) -> DataFrame:
    ledger = Warehouse.continuing(tables, out_dir).ledger(entity)
    LedgerSync(ledger, LoadOptions(actor)).catch_up(
        tables.table("raw_imports", RAW_LOG)
    )
    return ledger.read()
