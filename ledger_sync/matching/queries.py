"""Entry points that run the matching jobs on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from ledger_sync.entities import EXPENSES, INVOICES
from ledger_sync.matching import bills, links, names
from ledger_sync.sources.tables import Tables


def duplicate_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supplier bills that an account entered more than once."""
    return bills.duplicate_expenses(Tables(spark, data_dir).staging(EXPENSES))


def match_invoices_to_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match expenses to invoices issued by other accounts and report any difference in amount."""
    tables = Tables(spark, data_dir)
    return bills.match_invoices_to_expenses(
        tables.staging(INVOICES), tables.staging(EXPENSES)
    )


def document_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the proformas, final invoices and corrections that belong to the same transaction."""
    return links.find_document_families(Tables(spark, data_dir).staging(INVOICES))


def correction_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each correction back to its root invoice."""
    return links.resolve_correction_chains(Tables(spark, data_dir).staging(INVOICES))


def supplier_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve supplier records from all accounts into distinct suppliers."""
    return links.resolve_suppliers(Tables(spark, data_dir).staging(EXPENSES))


def similar_client_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of an issuer's client names that likely refer to the same client."""
    return names.find_similar_client_names(Tables(spark, data_dir).ledger(INVOICES))
