"""Batch jobs that run against a directory of tables.

Each job treats the tables in ``data_dir`` as read-only input. Output is written to ``out_dir``, which defaults
to a new directory under ``spark.checkpoint.dir``.
"""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_sync.entities import ENTITIES, EXPENSES, INVOICES, RESOURCES, Entity
from ledger_sync.functions.casts import timestamp_literal
from ledger_sync.operators.keyed import union_all
from ledger_sync.operators.lines import extract_line_items
from ledger_sync.operators.tokens import with_latest_token
from ledger_sync.operators.validate import cast_and_validate_rows
from ledger_sync.plans import (
    backfill,
    download,
    history,
    housekeeping,
    landing,
    loading,
    preview,
    repair,
)
from ledger_sync.plans.loading import LoadOptions
from ledger_sync.quality.reconcile import find_deleted_ids
from ledger_sync.schemas import ARRIVAL_ORDER
from ledger_sync.session import (
    materialize,
    run_concurrently,
    make_temporary_path,
    temporary_tables,
)
from ledger_sync.sources import service
from ledger_sync.sources.ledger import Ledger
from ledger_sync.sources.service import DEFAULT_PAGES, RecordedService
from ledger_sync.sources.store import SnapshotTable
from ledger_sync.sources.tables import Tables
from ledger_sync.sources.warehouse import Warehouse

# A fixed load time and actor keep the results deterministic.
LOAD_TIME = datetime(2025, 7, 1)
DEFAULT_ACTOR = "loader"


def sync_invoices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    accounts: DataFrame | None = None,
    pages: int = DEFAULT_PAGES,
    now: datetime = LOAD_TIME,
    actor: str = DEFAULT_ACTOR,
) -> DataFrame:
    """Sync each account's recorded invoice pages and return the updated invoice ledger."""
    tables, warehouse = _open(spark, data_dir, out_dir)
    download.sync(
        warehouse,
        _build_recorded_feed(tables, accounts, pages),
        INVOICES,
        now,
        LoadOptions(actor),
    )
    return warehouse.ledger(INVOICES).read()


def sync_expenses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    accounts: DataFrame | None = None,
    pages: int = DEFAULT_PAGES,
    now: datetime = LOAD_TIME,
    actor: str = DEFAULT_ACTOR,
) -> DataFrame:
    """Sync each account's recorded expense pages and return the updated expense ledger."""
    tables, warehouse = _open(spark, data_dir, out_dir)
    download.sync(
        warehouse,
        _build_recorded_feed(tables, accounts, pages),
        EXPENSES,
        now,
        LoadOptions(actor),
    )
    return warehouse.ledger(EXPENSES).read()


def sync_all(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = LOAD_TIME,
    actor: str = DEFAULT_ACTOR,
) -> DataFrame:
    """Run the complete nightly load and return the outcome for each account and resource."""
    tables, warehouse = _open(spark, data_dir, out_dir)
    feed = _build_recorded_feed(tables)
    return download.sync_everything(
        warehouse, feed, tables.token_responses(), now, LoadOptions(actor)
    )


def download_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    accounts: DataFrame | None = None,
    pages: int = DEFAULT_PAGES,
    now: datetime = LOAD_TIME,
) -> DataFrame:
    """Ingest each account's recorded pages without merging them and return the download progress per resource."""
    tables, warehouse = _open(spark, data_dir, out_dir)
    accounts = tables.accounts() if accounts is None else accounts
    recorded_service = RecordedService(
        tables.recorded_pages(),
        valid_tokens=with_latest_token(accounts, tables.token_log()),
    )
    return download.download(
        warehouse, download.Feed(recorded_service, accounts, pages), now=now
    )


def refresh_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = LOAD_TIME,
    actor: str = DEFAULT_ACTOR,
) -> DataFrame:
    """Request a token for each account from the recorded endpoint, log the responses, and return the outcomes."""
    tables, warehouse = _open(spark, data_dir, out_dir)
    endpoint = RecordedService(token_replies=tables.recorded_token_replies())
    return landing.refresh_tokens(
        warehouse.token_log, endpoint, tables.credentials(), actor, now
    )


def paged_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page the accounts request, with the size and hash of its body."""
    tables = Tables(spark, data_dir)
    recorded_service = RecordedService(tables.recorded_pages())
    pages = union_all(
        service.download_pages(recorded_service, tables.accounts(), resource)
        for resource in RESOURCES
    )
    return pages.select(
        "account",
        "resource",
        "page",
        "http_status",
        "ok",
        *_build_fingerprint_columns("body"),
    )


def land_raw(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = LOAD_TIME,
) -> DataFrame:
    """Ingest all successful recorded pages and return the raw log with the size and hash of each body."""
    tables, warehouse = _open(spark, data_dir, out_dir)
    landing.land_pages(warehouse.raw_log, tables.recorded_pages(), now)
    raw_df = warehouse.raw_log.read()
    return raw_df.select(
        "import_id",
        "imported_at",
        "account",
        "resource",
        "page",
        *_build_fingerprint_columns("response_json"),
    )


def token_log_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    actor: str = DEFAULT_ACTOR,
) -> DataFrame:
    """Append all pending token responses and return the updated token log."""
    tables, warehouse = _open(spark, data_dir, out_dir)
    return landing.append_token_log(
        warehouse.token_log, tables.token_responses(), actor
    )


def select_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw pages of each account's latest invoice download and latest expense download."""
    raw_df = Tables(spark, data_dir).raw_log()
    pages = union_all(
        landing.get_latest_downloads(raw_df, resource) for resource in RESOURCES
    )
    return pages.select(
        "import_id",
        "imported_at",
        "account",
        "resource",
        "page",
        *_build_fingerprint_columns("response_json"),
    )


@temporary_tables()
def stage_reload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the expense staging table with each account's latest download and return it."""
    tables, warehouse = _open(spark, data_dir, out_dir)
    pages = landing.get_latest_downloads(tables.raw_log(), EXPENSES.resource)
    return landing.reload_staging(warehouse.staging(EXPENSES), pages, EXPENSES)


def merge_invoices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    actor: str = DEFAULT_ACTOR,
) -> DataFrame:
    """Merge the staged invoices and return the updated ledger."""
    return _merge(spark, data_dir, out_dir, INVOICES, actor)


def merge_expenses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    actor: str = DEFAULT_ACTOR,
) -> DataFrame:
    """Merge the staged expenses and return the updated ledger."""
    return _merge(spark, data_dir, out_dir, EXPENSES, actor)


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge of staged expenses and return the effect on each key."""
    tables = Tables(spark, data_dir)
    return preview.preview_merge(
        tables.ledger(EXPENSES), tables.staging(EXPENSES), EXPENSES
    )


def merge_touched_months(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    actor: str = DEFAULT_ACTOR,
) -> DataFrame:
    """Write the invoice ledger partitioned by month, merge the staged rows, and return the changes per partition."""
    tables, warehouse = _open(spark, data_dir, out_dir)
    ledger = warehouse.ledger(INVOICES)
    ledger.overwrite(ledger.read())
    before_df = ledger.read_with_layout()
    loading.merge_staged(ledger, tables.staging(INVOICES), LoadOptions(actor))
    return preview.compare_month_partitions(
        before_df, ledger.read_with_layout(), INVOICES
    )


def replay_invoices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    actor: str = DEFAULT_ACTOR,
) -> DataFrame:
    """Replay the raw log, skipping invalid pages, and return the invoice ledger."""
    return _replay_raw_log(spark, data_dir, out_dir, INVOICES, actor)


def replay_expenses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    actor: str = DEFAULT_ACTOR,
) -> DataFrame:
    """Replay the raw log, skipping invalid pages, and return the expense ledger."""
    return _replay_raw_log(spark, data_dir, out_dir, EXPENSES, actor)


def resume_after_stop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a load that stops at invalid pages, resume with one that skips them, and return the invoice ledger."""
    tables, warehouse = _open(spark, data_dir, out_dir)
    ledger = warehouse.ledger(INVOICES)
    loading.load_pages(
        ledger, tables.raw_log(), LoadOptions(DEFAULT_ACTOR), on_error="stop"
    )
    warehouse.save("invoice_stops", accounts=loading.get_stopped_accounts(ledger))
    # The second run restores the ledger and each account's progress from the warehouse directory alone.
    return _replay_raw_log(spark, data_dir, warehouse.root, INVOICES, "resumer")


def recover_passed_over_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    actor: str = DEFAULT_ACTOR,
) -> DataFrame:
    """Load the raw log run by run, recover the pages skipped by stopped loads, and return each page's state."""
    tables, warehouse = _open(spark, data_dir, out_dir)

    def load_and_recover(entity: Entity) -> DataFrame:
        loading.load_by_runs(
            warehouse.ledger(entity), tables.raw_log(), LoadOptions(actor)
        )
        # Reopen the ledger so that recovery relies only on persisted state.
        ledger = warehouse.ledger(entity)
        loading.recover_pages(ledger, tables.raw_log(), LoadOptions(actor))
        return ledger.page_states.read()

    return union_all(
        run_concurrently(
            spark, *(partial(load_and_recover, entity) for entity in ENTITIES)
        )
    )


def rebuild_as_of(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = datetime(2025, 6, 25),
    actor: str = DEFAULT_ACTOR,
) -> DataFrame:
    """Rebuild a point-in-time invoice ledger from the raw log alone, stored separately from the live ledger."""
    tables, warehouse = _open(spark, data_dir, out_dir)
    rebuilt_ledger = Ledger(
        warehouse.store(f"invoice_ledger_as_of_{as_of:%Y%m%dT%H%M%S}"), INVOICES
    )
    loading.rebuild(rebuilt_ledger, tables.raw_log(), as_of, LoadOptions(actor))
    return rebuilt_ledger.read()


def ledger_layout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start_date: date = date(2024, 2, 15),
    end_date: date = date(2024, 11, 14),
) -> DataFrame:
    """Write both ledgers laid out by month and key, then read one accounting period back from both."""
    _, warehouse = _open(spark, data_dir, out_dir)
    invoices, expenses = (warehouse.ledger(entity) for entity in ENTITIES)
    run_concurrently(
        spark,
        lambda: invoices.overwrite(invoices.read()),
        lambda: expenses.overwrite(expenses.read()),
    )

    def select_period(ledger: Ledger, issuer_expr: str, party_prefix: str) -> DataFrame:
        return ledger.read_period(start_date, end_date).selectExpr(
            f"'{ledger.entity.resource}' AS resource",
            f"{ledger.entity.surrogate} AS row_id",
            "id_source",
            f"{issuer_expr} AS your_name",
            "num",
            "issued_on",
            f"{party_prefix}_name AS party_name",
            f"{party_prefix}_ic AS party_ic",
            "subtotal",
            "upd_dt",
        )

    return select_period(invoices, "your_name", "client").union(
        select_period(expenses, "NULL", "supplier")
    )


@temporary_tables()
def repair_refused_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair rejected invoice rows, save the repaired and quarantined rows, and return the validation results."""
    tables, warehouse = _open(spark, data_dir, out_dir)
    attempts_df = repair.attempt_repairs(tables.staging(INVOICES), INVOICES)
    result_exprs = [
        "variable_symbol",
        "issued_on",
        "subtotal",
        "failed_fields AS still_failing",
        "NOT refused AS repaired",
    ]
    saved_tables = warehouse.save(
        "invoice_repairs",
        repaired=repair.get_repaired_rows(attempts_df, INVOICES),
        quarantine=repair.get_unrepaired_rows(attempts_df, INVOICES),
        verdicts=cast_and_validate_rows(attempts_df, INVOICES).selectExpr(
            *ARRIVAL_ORDER, *result_exprs
        ),
    )
    return saved_tables["verdicts"]


@temporary_tables()
def backfill_tags(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = LOAD_TIME,
    actor: str = "backfill",
) -> DataFrame:
    """Backfill the invoice tags dropped by the single-tag rule, save the ledger, and return each row's outcome."""
    tables, warehouse = _open(spark, data_dir, out_dir)
    ledger = warehouse.ledger(INVOICES)
    version = ledger.store.next_version()
    backfilled_df = materialize(
        backfill.backfill_ledger_tags(
            ledger.read(), tables.raw_log(), INVOICES, now, actor
        )
    )
    changes_df = backfilled_df.select(
        "invoice_id", "tags", "upd_dt", "upd_by", "outcome"
    )
    outcomes_table = SnapshotTable(
        ledger.store, "tag_backfill", dict(changes_df.dtypes)
    )
    ledger.overwrite(backfilled_df, outcomes_table.writing(changes_df), version=version)
    return outcomes_table.read()


def backfill_currency(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add currency and home-currency amount columns to the expense ledger, save it, and return the new columns."""
    tables, warehouse = _open(spark, data_dir, out_dir)
    enriched_df = backfill.add_currency_columns(
        tables.ledger(EXPENSES), tables.raw_log(), EXPENSES
    )
    saved_df = warehouse.save("expense_currencies", ledger=enriched_df)["ledger"]
    added_columns = (
        name for name in saved_df.columns if name not in EXPENSES.ledger_schema
    )
    return saved_df.select("expense_id", "id_source", "subtotal", *added_columns)


def invoice_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save and return the line items of each invoice's latest version in the raw log."""
    return _save_line_items(spark, data_dir, out_dir, INVOICES)


def expense_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save and return the line items of each expense's latest version in the raw log."""
    return _save_line_items(spark, data_dir, out_dir, EXPENSES)


def invoice_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save and return every version of the staged invoices with its validity period."""
    tables, warehouse = _open(spark, data_dir, out_dir)
    versions_df = history.build_version_history(tables.staging(INVOICES), INVOICES)
    return warehouse.save("invoice_history", versions=versions_df)["versions"]


@temporary_tables()
def ledger_dedupe(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Move duplicate invoice rows to an archive and map each id to the id of the retained row."""
    _, warehouse = _open(spark, data_dir, out_dir)
    flagged_df = housekeeping.remove_duplicates(warehouse.ledger(INVOICES))
    return warehouse.save(
        "ledger_dedupe",
        ids=flagged_df.select("invoice_id", "kept_id", "group_size", "removed"),
    )["ids"]


@temporary_tables()
def retire_vanished_expenses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = LOAD_TIME,
    actor: str = "cleanup",
) -> DataFrame:
    """Soft-delete expenses the service no longer lists, save the ledger, and return each row's deletion status."""
    tables, warehouse = _open(spark, data_dir, out_dir)
    deleted_ids_df = find_deleted_ids(
        tables.raw_log(), tables.recorded_pages(), EXPENSES.resource
    )
    flagged_df = housekeeping.apply_soft_delete(
        warehouse.ledger(EXPENSES), deleted_ids_df, "vanished", now, actor
    )
    return warehouse.save(
        "expense_retirement", marks=flagged_df.drop(*EXPENSES.payload)
    )["marks"]


@temporary_tables()
def raw_log_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the raw log with unchanged response bodies deduplicated and return each retained body's metadata."""
    tables, warehouse = _open(spark, data_dir, out_dir)
    bodies_df, occurrences_df = housekeeping.compact_log(tables.raw_log())
    saved_tables = warehouse.save(
        "compacted_raw_log", bodies=bodies_df, sightings=occurrences_df
    )
    return saved_tables["bodies"].drop("response_json", "imported_at", "stretch_no")


def ledger_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    versions_to_keep: int = 2,
    batch_cutoffs: Sequence[datetime] = (datetime(2025, 4, 1), datetime(2025, 5, 1)),
    actor: str = DEFAULT_ACTOR,
) -> DataFrame:
    """Merge staged rows into the invoice ledger in batches, compact it, and return the retained versions.

    Each batch ends at the last import with a row before its cutoff, and a final batch merges the rest. The versions
    are read back after this job's temporary, uncompacted store has been deleted.
    """
    tables, warehouse = _open(spark, data_dir, out_dir)
    staged_df = tables.staging(INVOICES)
    import_id = F.col("import_id")
    max_id_exprs = (
        F.max(F.when(F.col("imported_at") < timestamp_literal(cutoff), import_id))
        for cutoff in batch_cutoffs
    )
    with temporary_tables():
        ledger = Warehouse.continuing(
            tables, make_temporary_path(spark, "history")
        ).ledger(INVOICES)
        ledger.overwrite(ledger.read())
        for max_import_id in staged_df.agg(*max_id_exprs, F.max(import_id)).first():
            in_batch = (
                F.lit(False) if max_import_id is None else import_id <= max_import_id
            )
            loading.merge_staged(ledger, staged_df.filter(in_batch), LoadOptions(actor))
            staged_df = staged_df.filter(~in_batch)
        compacted_ledger = housekeeping.compact_ledger(
            ledger, warehouse.ledger(INVOICES).store, versions_to_keep
        )
    versions = compacted_ledger.store.versions()
    return union_all(
        compacted_ledger.as_of(version).read().selectExpr(f"{version} AS version", "*")
        for version in versions
    )


def _open(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[Tables, Warehouse]:
    tables = Tables(spark, data_dir)
    return tables, Warehouse.continuing(tables, out_dir)


def _build_recorded_feed(
    tables: Tables, accounts: DataFrame | None = None, pages: int = DEFAULT_PAGES
) -> download.Feed:
    recorded_service = RecordedService(tables.recorded_pages())
    return download.Feed(
        recorded_service, tables.accounts() if accounts is None else accounts, pages
    )


def _merge(
    spark: SparkSession, data_dir: str, out_dir: str | None, entity: Entity, actor: str
) -> DataFrame:
    tables, warehouse = _open(spark, data_dir, out_dir)
    ledger = warehouse.ledger(entity)
    loading.merge_staged(ledger, tables.staging(entity), LoadOptions(actor))
    return ledger.read()


def _replay_raw_log(
    spark: SparkSession, data_dir: str, out_dir: str | None, entity: Entity, actor: str
) -> DataFrame:
    tables, warehouse = _open(spark, data_dir, out_dir)
    ledger = warehouse.ledger(entity)
    loading.load_pages(
        ledger, tables.raw_log(), LoadOptions(actor), on_error="skip_page"
    )
    return ledger.read()


def _save_line_items(
    spark: SparkSession, data_dir: str, out_dir: str | None, entity: Entity
) -> DataFrame:
    tables, warehouse = _open(spark, data_dir, out_dir)
    return warehouse.save(
        f"{entity.name}_lines", lines=extract_line_items(tables.raw_log(), entity)
    )["lines"]


def _build_fingerprint_columns(body_column: str) -> list:
    return [
        F.octet_length(body_column).cast("bigint").alias("body_bytes"),
        F.sha2(body_column, 256).alias("body_sha256"),
    ]
