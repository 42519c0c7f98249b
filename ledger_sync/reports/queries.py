"""Entry points that run the reports on the tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledger_sync.entities import EXPENSES, INVOICES
from ledger_sync.operators.keyed import union_resources
from ledger_sync.reports import amounts, receivables, revenue, spending
from ledger_sync.sources.tables import Tables


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issuer's monthly revenue, with year-to-date and prior-year values."""
    return revenue.compute_monthly_revenue(Tables(spark, data_dir).ledger(INVOICES))


def top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issuer's top five clients by revenue."""
    return revenue.top_clients(Tables(spark, data_dir).ledger(INVOICES))


def monthly_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's monthly income, costs, profit or loss, and tax."""
    tables = Tables(spark, data_dir)
    return revenue.monthly_result(tables.staging(INVOICES), tables.staging(EXPENSES))


def turnover_by_vat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's sales and purchases per month, currency and VAT rate."""
    return revenue.compute_turnover_by_vat_rate(Tables(spark, data_dir).raw_log())


def expense_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up non-deleted expenses by year, tag and supplier, with subtotals."""
    return spending.expense_rollup(Tables(spark, data_dir).ledger(EXPENSES))


def approx_frequent_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suppliers that appear on at least 0.5% of expenses, using approximate counts."""
    return spending.find_frequent_suppliers(Tables(spark, data_dir).ledger(EXPENSES))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly minimum, maximum and approximate quantiles of invoice and expense amounts."""
    tables = Tables(spark, data_dir)
    return union_resources(
        lambda entity: amounts.estimate_monthly_quantiles(tables.ledger(entity))
    )


def receivables_aging(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 6, 1)
) -> DataFrame:
    """Summarize each account's unpaid invoices by aging bucket."""
    return receivables.compute_aging(Tables(spark, data_dir).staging(INVOICES), as_of)


def receivables_rollforward(
    spark: SparkSession, data_dir: str, last_month: date = date(2025, 5, 1)
) -> DataFrame:
    """Return each account's monthly receivables: opening balance, invoiced and settled amounts, closing balance."""
    return receivables.compute_rollforward(
        Tables(spark, data_dir).staging(INVOICES), last_month
    )


def payables_aging(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 6, 1)
) -> DataFrame:
    """Summarize each account's unpaid expenses by aging bucket."""
    return receivables.compute_aging(
        Tables(spark, data_dir).staging(EXPENSES), as_of, EXPENSES
    )


def payment_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment delay statistics for each client."""
    return receivables.compute_payment_behaviour(
        Tables(spark, data_dir).staging(INVOICES)
    )
