"""Read-only entry points that run the data quality checks on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from ledger_sync.entities import ENTITIES, EXPENSES, INVOICES
from ledger_sync.operators.keyed import union_resources, union_all
from ledger_sync.quality import feed, ledgers, reconcile, staging
from ledger_sync.sources.tables import Tables


def page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON shape and document counts of every stored invoice and expense page."""
    raw = Tables(spark, data_dir).raw_log()
    return union_all(feed.audit_pages(raw, entity) for entity in ENTITIES)


def download_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the download runs in the raw log, including their missing pages."""
    return feed.summarize_download_runs(Tables(spark, data_dir).raw_log())


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the keys and JSON types returned by the API with the staged fields."""
    raw = Tables(spark, data_dir).raw_log()
    return union_all(feed.detect_schema_drift(raw, entity) for entity in ENTITIES)


def lost_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that become null during flattening, per account, field and cause."""
    raw = Tables(spark, data_dir).raw_log()
    return union_all(feed.count_lost_values(raw, entity) for entity in ENTITIES)


def line_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices and expenses whose line items do not sum to their subtotal."""
    raw = Tables(spark, data_dir).raw_log()
    return union_resources(lambda entity: feed.find_line_total_mismatches(raw, entity))


def token_at_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest token and its age as of each page's import time."""
    tables = Tables(spark, data_dir)
    return feed.get_token_at_import(tables.raw_log(), tables.token_log())


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged values that fail ledger validation, and the page where each account's load would stop."""
    tables = Tables(spark, data_dir)
    return union_resources(
        lambda entity: staging.find_rejected_values(tables.staging(entity), entity)
    )


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices for which the merge would keep a stale version."""
    return staging.find_stale_overwrites(
        Tables(spark, data_dir).staging(INVOICES), INVOICES
    )


def supplier_bank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find expenses where the supplier's bank account changed."""
    return staging.find_bank_account_changes(Tables(spark, data_dir).staging(EXPENSES))


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, maximum length and cardinality of all staged fields."""
    tables = Tables(spark, data_dir)
    return union_resources(
        lambda entity: staging.profile_fields(tables.staging(entity), entity)
    )


def approx_distinct_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct documents downloaded, per week and overall."""
    tables = Tables(spark, data_dir)
    return union_resources(
        lambda entity: staging.estimate_weekly_distinct_documents(
            tables.staging(entity)
        )
    )


def ledger_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows in both ledgers with invalid keys, audit columns or soft-delete flags."""
    tables = Tables(spark, data_dir)
    return union_resources(
        lambda entity: ledgers.find_integrity_violations(tables.ledger(entity), entity)
    )


def issuer_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find issuer renames that created duplicate invoices in the ledger."""
    return ledgers.issuer_renames(Tables(spark, data_dir).ledger(INVOICES))


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each issuer's invoice numbers."""
    return ledgers.find_number_gaps(Tables(spark, data_dir).ledger(INVOICES))


def reused_invoice_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices that reuse the number of an earlier invoice from the same issuer."""
    return ledgers.find_reused_numbers(Tables(spark, data_dir).ledger(INVOICES))


def download_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of documents beyond each account's page limit, and the limit needed to fetch them all."""
    tables = Tables(spark, data_dir)
    return reconcile.compute_download_coverage(
        tables.accounts(), tables.recorded_pages()
    )


def vanished_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find previously downloaded documents that the API no longer lists."""
    tables = Tables(spark, data_dir)
    return reconcile.find_missing_documents(tables.raw_log(), tables.recorded_pages())


def reconcile_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the invoice ledger with the current API listings, per issuer."""
    tables = Tables(spark, data_dir)
    return reconcile.reconcile_invoices(
        tables.ledger(INVOICES), tables.recorded_pages()
    )
