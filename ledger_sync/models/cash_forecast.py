"""Forecast each account's weekly receipts from its open invoices.

Clients are bucketed by ``pace``, their typical payment delay in weeks. For each bucket, a Kaplan-Meier estimate gives
the probability that an invoice still open in a given week, relative to its due date, is paid that week. Unpaid
invoices are right-censored at their last observation, so the estimates account for invoices that are never paid.
Buckets with few invoices are shrunk towards the pooled estimate for all clients.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_sync.functions import money
from ledger_sync.models.payments import get_dated_invoices, with_smoothed_client_means
from ledger_sync.operators.keyed import join_per_key, union_all
from ledger_sync.reports.receivables import UNPAID_STATUSES
from ledger_sync.session import checkpoint

# Pseudo-count of open invoices, paid at the pooled rate, added to each pace bucket in each week.
POOLED_INVOICES = 10

# Open invoices with the same cohort key have the same payment probabilities.
_COHORT_KEY = ["pace", "last_week", "start_week"]


def forecast_receipts(staged: DataFrame, start: date, weeks: int = 13) -> DataFrame:
    """Forecast weekly receipts from ``start`` for each account with open invoices, in the account's home currency.

    ``expected_receipts`` and ``expected_invoices`` weight each open invoice by its probability of payment in that
    week, ``receipts_stddev`` is the standard deviation, and ``falling_due`` is the amount due that week.
    Payments on or after ``start`` are excluded from training, so an earlier start can be used for backtesting.
    """
    invoices = _invoices_as_of(staged, start)
    open_invoices = invoices.filter("owed > 0").withColumn(
        "pace", F.expr("int(round(delay / 7))")
    )
    probabilities = _weekly_payment_probabilities(
        invoices, open_invoices.select(*_COHORT_KEY).distinct(), weeks
    )
    return (
        join_per_key(open_invoices, probabilities, _COHORT_KEY)
        .withColumn(
            "week_start", F.date_add(F.lit(start), F.expr("(week - start_week) * 7"))
        )
        .groupBy("account", "week_start")
        .agg(
            F.count("*").alias("open_invoices"),
            money.total(
                F.expr("if(datediff(due_on, week_start) BETWEEN 0 AND 6, owed, NULL)")
            ).alias("falling_due"),
            F.expr("round(sum(chance), 4) AS expected_invoices"),
            F.expr("round(sum(chance * double(owed)), 2) AS expected_receipts"),
            F.expr(
                "round(sqrt(sum(chance * (1 - chance) * pow(owed, 2))), 2) AS receipts_stddev"
            ),
        )
    )


def _weeks_since_due(day: Column) -> Column:
    return F.floor(F.datediff(day, "due_on") / 7).cast("int")


def _invoices_as_of(staged: DataFrame, start: date) -> DataFrame:
    """Snapshot invoices issued before ``start``: ``paid`` flag, weeks observed open and amount ``owed`` at the time."""
    is_paid = F.coalesce(F.col("paid_on") < start, F.lit(False))
    is_paid_later = F.col("paid_on") >= start
    is_open = ~is_paid & F.col("status").isin(*UNPAID_STATUSES)
    outstanding = F.when(is_paid_later, F.col("native_total")).when(
        is_open, F.col("remaining_native_amount")
    )
    last_seen_open = F.least(
        F.coalesce("paid_on", F.col("imported_at").cast("date")), F.lit(start)
    )
    invoices = get_dated_invoices(staged).filter(
        (F.col("issued_on") < start)
        & F.expr("coalesce(native_total, remaining_native_amount) > 0")
        & F.expr("paid_on IS NOT NULL OR status NOT IN ('cancelled', 'paid')")
    )
    with_history = with_smoothed_client_means(
        invoices, delay=F.when(is_paid, F.datediff("paid_on", "due_on"))
    )
    return checkpoint(
        with_history.select(
            "account",
            "due_on",
            is_paid.alias("paid"),
            outstanding.alias("owed"),
            F.expr("int(round(delay)) AS delay"),
            _weeks_since_due(F.least("issued_on", last_seen_open)).alias("first_week"),
            _weeks_since_due(last_seen_open).alias("last_week"),
            _weeks_since_due(F.lit(start)).alias("start_week"),
        )
    )


def _weekly_payment_probabilities(
    invoices: DataFrame, cohorts: DataFrame, weeks: int
) -> DataFrame:
    """Return the payment probability per cohort and forecast ``week``, allowing for payment since ``last_week``."""
    horizon = cohorts.withColumn(
        "week", F.expr(f"explode(sequence(last_week, start_week + {weeks - 1}))")
    )
    with_rates = join_per_key(
        horizon,
        _payment_rates(invoices, horizon.select("pace", "week")),
        ["pace", "week"],
    )
    preceding_weeks = (
        Window.partitionBy(*_COHORT_KEY)
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    survival = F.exp(F.zeroifnull(F.sum(F.log1p(-F.col("rate"))).over(preceding_weeks)))
    return with_rates.withColumn("chance", F.col("rate") * survival).filter(
        "week >= start_week"
    )


def _payment_rates(invoices: DataFrame, required_keys: DataFrame) -> DataFrame:
    """Estimate the hazard ``rate`` (fraction of open invoices paid) for at least the required ``(pace, week)`` keys.

    Counts are in sevenths, so a delay between two pace buckets is split across both. Windows see one row per week.
    """
    spans = invoices.groupBy("delay", "first_week", "last_week", "paid").count()
    weighted = spans.withColumns(
        {"below": F.expr("int(floor(delay / 7))"), "days": F.expr("pmod(delay, 7)")}
    ).selectExpr(
        "*",
        "stack(3, below, (7 - days) * count, below + 1, days * count, NULL, 7 * count) AS (pace, n)",
    )
    events = weighted.selectExpr(
        "pace",
        """stack(3, first_week, n, 0L, last_week + int(paid), -n, 0L, last_week, 0L, if(paid, n, 0L))
           AS (week, opened, payments)""",
    )
    # A null pace marks the pooled bucket of all clients.
    weekly = (
        union_all(
            [
                events,
                required_keys.selectExpr("explode(array(pace, NULL)) AS pace", "week"),
            ]
        )
        .groupBy("pace", "week")
        .agg(
            F.expr("zeroifnull(sum(opened)) AS opened"),
            F.expr("zeroifnull(sum(payments)) / 7 AS payments"),
        )
        .withColumn(
            "open", F.sum("opened").over(Window.partitionBy("pace").orderBy("week")) / 7
        )
    )
    weekly = checkpoint(weekly)
    # Add one extra open invoice, split across the pace buckets, so a sparse week cannot produce a rate of 1.
    pooled = weekly.filter("pace IS NULL").selectExpr(
        "week", "open AS all_open", "payments / (open + 1) AS usual"
    )
    at_risk = F.expr("open + zeroifnull(try_divide(open, all_open))") + POOLED_INVOICES
    rate = (F.col("payments") + POOLED_INVOICES * F.col("usual")) / at_risk
    return join_per_key(weekly.filter("pace IS NOT NULL"), pooled, ["week"]).select(
        "pace", "week", rate.alias("rate")
    )
