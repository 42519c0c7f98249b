"""Sync invoices and expenses from a paginated JSON API into typed, audited ledgers with Spark."""

from ledger_sync.entities import EXPENSES, INVOICES
from ledger_sync.plans.download import (
    Feed,
    IncompleteLoad,
    require_complete,
    sync,
    sync_everything,
)
from ledger_sync.plans.housekeeping import compact_ledger
from ledger_sync.plans.landing import refresh_tokens
from ledger_sync.plans.loading import (
    LoadOptions,
    load_pages,
    merge_staged,
    recover_pages,
)
from ledger_sync.session import build_session
from ledger_sync.sources.service import HttpService, RecordedService
from ledger_sync.sources.tables import Tables
from ledger_sync.sources.warehouse import Warehouse

__all__ = [
    "EXPENSES",
    "INVOICES",
    "Feed",
    "HttpService",
    "IncompleteLoad",
    "LoadOptions",
    "RecordedService",
    "Tables",
    "Warehouse",
    "build_session",
    "compact_ledger",
    "load_pages",
    "merge_staged",
    "recover_pages",
    "refresh_tokens",
    "require_complete",
    "sync",
    "sync_everything",
]
