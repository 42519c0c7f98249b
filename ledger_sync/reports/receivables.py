"""Reports on receivables, payables and client payment behaviour."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_sync.entities import INVOICES, Entity
from ledger_sync.functions import money
from ledger_sync.functions.casts import to_date, to_instant, to_number
from ledger_sync.operators.current import get_latest_documents

UNPAID_STATUSES = ("open", "sent", "overdue")


def get_outstanding_amount(field: str = "remaining_amount") -> Column:
    """Return a staged document's outstanding amount, which may be negative, or null if nothing is outstanding."""
    return F.when(
        F.col("status").isin(*UNPAID_STATUSES), F.nullifzero(to_number(field))
    )


def normalize_currency_code() -> Column:
    return F.expr("coalesce(upper(currency), 'unknown')")


def compute_aging(
    staged: DataFrame, as_of: date, entity: Entity = INVOICES
) -> DataFrame:
    """Aggregate outstanding documents by account, currency and aging bucket (days overdue on ``as_of``).

    Expenses have no remaining amount field, so the full total of an unpaid expense is used instead.
    """
    amount_field = (
        "remaining_amount" if "remaining_amount" in entity.fields else "total"
    )
    documents = get_latest_documents(
        staged, ["status", amount_field, "currency", "due_on"]
    ).select(
        "account",
        normalize_currency_code().alias("currency"),
        get_outstanding_amount(amount_field).alias("remaining"),
        to_date("due_on").alias("due_on"),
    )
    aging_bucket = F.expr(
        """CASE WHEN days IS NULL THEN 'unknown' WHEN days <= 0 THEN 'not_due' WHEN days <= 30 THEN '1_30'
           WHEN days <= 60 THEN '31_60' WHEN days <= 90 THEN '61_90' ELSE 'over_90' END"""
    )
    return (
        documents.filter("remaining IS NOT NULL")
        .withColumn("days", F.datediff(F.lit(as_of), "due_on"))
        .groupBy("account", "currency", aging_bucket.alias("band"))
        .agg(
            F.count("*").alias(entity.resource),
            F.sum("remaining").alias("remaining"),
            F.min("due_on").alias("oldest_due_on"),
        )
    )


def compute_rollforward(staged: DataFrame, last_month: date) -> DataFrame:
    """Compute each account's monthly receivables roll-forward, from its first invoice through ``last_month``.

    Amounts are in home currency and exclude proformas. An invoice is outstanding in full from its issue date until
    it is paid, cancelled or written off, whichever comes first. Invoices are aggregated by month before any sort.
    """
    end_month = F.trunc(F.lit(last_month), "month")
    close_dates = {
        "paid": to_date("paid_on"),
        "cancelled": to_instant("cancelled_at").cast("date"),
        "written_off": to_instant("uncollectible_at").cast("date"),
    }
    fields = [
        "document_type",
        "issued_on",
        "native_total",
        "paid_on",
        "cancelled_at",
        "uncollectible_at",
    ]
    invoices = (
        get_latest_documents(staged, fields)
        .filter("document_type IS DISTINCT FROM 'proforma'")
        .withColumns(
            {
                "issued_on": to_date("issued_on"),
                "amount": to_number("native_total"),
                **close_dates,
            }
        )
        .dropna(subset=["issued_on", "amount"])
        .withColumn("ended_on", F.least(*close_dates))
        .withColumn(
            "ended_as",
            F.coalesce(
                *(
                    F.when(F.col(cause) == F.col("ended_on"), cause)
                    for cause in close_dates
                )
            ),
        )
    )
    movements = invoices.selectExpr(
        "account",
        "amount",
        "stack(2, issued_on, 'invoiced', 1, greatest(ended_on, issued_on), ended_as, -1) AS (day, cause, sign)",
    )
    causes = ["invoiced", *close_dates]
    monthly_movements = (
        movements.withColumn("active_month", F.trunc("day", "month"))
        .filter(F.isnotnull("cause") & (F.col("active_month") <= end_month))
        .groupBy("account", "active_month")
        .agg(
            *(
                money.total(F.when(F.col("cause") == cause, F.col("amount"))).alias(
                    cause
                )
                for cause in causes
            ),
            F.expr("sum(if(sign > 0, amount, -amount)) AS change"),
            F.sum("sign").alias("opened"),
        )
    )
    account_window = Window.partitionBy("account").orderBy("active_month")
    balances = {
        "opening": F.zeroifnull(
            F.sum("change").over(
                account_window.rowsBetween(Window.unboundedPreceding, -1)
            )
        ),
        "closing": F.sum("change").over(account_window),
        "open_invoices": F.sum("opened").over(account_window),
        "until": F.coalesce(
            F.add_months(F.lead("active_month").over(account_window), -1), end_month
        ),
    }
    # Forward-fill the closing balance into months with no movements.
    all_months = monthly_movements.withColumns(balances).selectExpr(
        "*",
        "posexplode(sequence(active_month, until, interval 1 month)) AS (quiet, month)",
    )
    movement_exprs = (f"if(quiet = 0, {cause}, 0) AS {cause}" for cause in causes)
    opening_expr = "if(quiet = 0, opening, closing) AS opening"
    return all_months.selectExpr(
        "account", "month", opening_expr, *movement_exprs, "closing", "open_invoices"
    )


def compute_payment_behaviour(staged: DataFrame) -> DataFrame:
    """Compute each client's payment delay statistics, in days past due, across all accounts that invoice it.

    The percentiles are exact. Their aggregation buffer holds one count per distinct delay, regardless of how many
    invoices a client has.
    """
    client_key = "client_registration_no"
    delays = get_latest_documents(staged, [client_key, "due_on", "paid_on"]).select(
        client_key,
        "account",
        F.datediff(to_date("paid_on"), to_date("due_on")).alias("delay"),
    )
    return (
        delays.dropna()
        .groupBy(client_key)
        .agg(
            F.count("*").alias("invoices"),
            F.count_distinct("account").alias("accounts"),
            F.expr("count_if(delay > 0) AS late_invoices"),
            F.avg("delay").alias("mean_delay"),
            F.expr(
                "int(percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)) AS median_delay"
            ),
            F.expr(
                "int(percentile_disc(0.9) WITHIN GROUP (ORDER BY delay)) AS p90_delay"
            ),
        )
    )
