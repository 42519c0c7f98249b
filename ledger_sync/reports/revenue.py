"""Revenue reports. The ledger has no currency column, so its amounts are summed without conversion."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_sync.entities import EXPENSES, INVOICES
from ledger_sync.functions import money
from ledger_sync.functions.casts import to_date, to_number
from ledger_sync.operators.current import get_latest_documents, get_latest_entries
from ledger_sync.operators.keyed import union_all
from ledger_sync.operators.lines import extract_line_items
from ledger_sync.reports.receivables import normalize_currency_code
from ledger_sync.session import checkpoint

# A proforma is only a payment request; revenue is recognized on the final invoice.
_IS_REVENUE = "document_type IS DISTINCT FROM 'proforma'"
_IS_INCOME = f"{_IS_REVENUE} AND status IS DISTINCT FROM 'cancelled'"


def compute_monthly_revenue(ledger: DataFrame) -> DataFrame:
    """Compute each issuer's monthly revenue, year-to-date total, and revenue for the same month of the prior year."""
    invoices = get_latest_entries(
        ledger, INVOICES, ["document_type", "issued_on", "subtotal"]
    )
    monthly_totals = (
        invoices.filter(f"{_IS_REVENUE} AND issued_on IS NOT NULL")
        .groupBy("your_name", F.trunc("issued_on", "month").alias("month"))
        .agg(F.count("*").alias("invoices"), money.total("subtotal").alias("revenue"))
    )
    ytd_window = Window.partitionBy("your_name", F.year("month")).orderBy("month")
    month_index = F.year("month") * 12 + F.month("month")
    prior_year_window = (
        Window.partitionBy("your_name").orderBy(month_index).rangeBetween(-12, -12)
    )
    return (
        monthly_totals.withColumn(
            "revenue_year_before", F.max("revenue").over(prior_year_window)
        )
        .withColumn("year_to_date", F.sum("revenue").over(ytd_window))
        .select(*monthly_totals.columns, "year_to_date", "revenue_year_before")
    )


def top_clients(ledger: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each issuer's ``top_n`` clients by revenue, with their ``share`` of the issuer's total revenue."""
    columns = ["invoice_id", "document_type", "client_ic", "client_name", "subtotal"]
    client_totals = checkpoint(
        get_latest_entries(ledger, INVOICES, columns)
        .filter(_IS_REVENUE)
        .groupBy("your_name", "client_ic")
        .agg(
            F.max_by("client_name", "invoice_id").alias("client_name"),
            F.count("*").alias("invoices"),
            money.total("subtotal").alias("revenue"),
        )
    )
    issuer_totals = client_totals.groupBy("your_name").agg(
        F.sum("revenue").alias("total")
    )
    # Spark also applies the rank limit before the shuffle, so each task shuffles few rows even for a large issuer.
    rank = F.row_number().over(
        Window.partitionBy("your_name").orderBy(F.desc("revenue"), "client_ic")
    )
    top_ranked = (
        client_totals.filter("client_ic IS NOT NULL")
        .withColumn("rank", rank)
        .filter(F.col("rank") <= top_n)
    )
    share = F.expr("if(total > 0, double(revenue) / double(total), NULL) AS share")
    return top_ranked.join(issuer_totals, "your_name").select(
        "your_name", "rank", "client_ic", "client_name", "invoices", "revenue", share
    )


def monthly_result(staged_invoices: DataFrame, staged_expenses: DataFrame) -> DataFrame:
    """Compute each account's monthly income, costs, profit or loss, and tax charged and paid, in its home currency."""
    fields = ["issued_on", "native_subtotal", "native_total"]
    invoices = get_latest_documents(
        staged_invoices, [*fields, "document_type", "status"]
    )
    income_and_costs = [
        _get_booked_amounts(invoices.filter(_IS_INCOME), "income", "tax_charged"),
        _get_booked_amounts(
            get_latest_documents(staged_expenses, fields), "costs", "tax_paid"
        ),
    ]
    return (
        union_all(income_and_costs)
        .groupBy("account", "month")
        .agg(
            F.count("income").alias("invoices"),
            F.count("costs").alias("expenses"),
            money.total("income").alias("income"),
            money.total("costs").alias("costs"),
            money.subtract(money.total("income"), money.total("costs")).alias("result"),
            money.total("tax_charged").alias("tax_charged"),
            money.total("tax_paid").alias("tax_paid"),
        )
    )


def compute_turnover_by_vat_rate(raw: DataFrame) -> DataFrame:
    """Compute each account's ``sales`` and ``purchases`` per month, currency and VAT rate, for tax returns.

    The VAT rate is only available on line items. Documents are assigned to a month by taxable supply date, falling
    back to the issue date.
    """
    fields = ["taxable_fulfillment_due", "issued_on", "currency"]
    sales = extract_line_items(
        raw, INVOICES, [*fields, "document_type", "status"]
    ).filter(_IS_INCOME)
    purchases = extract_line_items(raw, EXPENSES, fields)
    month = F.trunc(
        F.coalesce(to_date("taxable_fulfillment_due"), to_date("issued_on")), "month"
    )
    return (
        union_all(
            [
                sales.withColumnRenamed("amount", "sales"),
                purchases.withColumnRenamed("amount", "purchases"),
            ]
        )
        .groupBy(
            "account",
            month.alias("month"),
            normalize_currency_code().alias("currency"),
            "vat_rate",
        )
        .agg(
            F.count("*").alias("lines"),
            *(money.total(name).alias(name) for name in ("sales", "purchases")),
        )
    )


def _get_booked_amounts(
    documents: DataFrame, net_column: str, tax_column: str
) -> DataFrame:
    amounts = documents.select(
        "account",
        F.trunc(to_date("issued_on"), "month").alias("month"),
        to_number("native_subtotal").alias(net_column),
        to_number("native_total").alias("gross"),
    )
    return amounts.dropna(subset=["month", net_column]).withColumn(
        tax_column, money.subtract(F.col("gross"), F.col(net_column))
    )
