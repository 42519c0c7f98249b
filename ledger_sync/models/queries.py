"""Entry points that run the models on the tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledger_sync.entities import EXPENSES, INVOICES
from ledger_sync.models.cash_forecast import forecast_receipts
from ledger_sync.models.expense_tags import suggest_tags
from ledger_sync.models.late_payment import predict_late_payment
from ledger_sync.models.unusual_expenses import rank_unusual_expenses
from ledger_sync.sources.tables import Tables


def late_payment_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 2, 1)
) -> DataFrame:
    """Predict the probability of late payment for each invoice issued on or after the cutoff."""
    return predict_late_payment(Tables(spark, data_dir).staging(INVOICES), cutoff)


def expense_tag_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 3, 1)
) -> DataFrame:
    """Suggest a tag for each expense that is untagged or was issued on or after the cutoff."""
    return suggest_tags(Tables(spark, data_dir).staging(EXPENSES), cutoff)


def unusual_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each account's expenses for review, most anomalous first."""
    tables = Tables(spark, data_dir)
    return rank_unusual_expenses(tables.staging(EXPENSES), tables.ledger(EXPENSES))


def cash_inflow_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2025, 6, 2)
) -> DataFrame:
    """Forecast each account's weekly receipts for the thirteen weeks from ``start``."""
    return forecast_receipts(Tables(spark, data_dir).staging(INVOICES), start)
