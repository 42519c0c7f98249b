"""Typed current invoices and client history features for the payment models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_sync.functions.casts import to_date, to_number
from ledger_sync.operators.current import DOCUMENT_KEY, get_latest_documents
from ledger_sync.operators.keyed import join_per_key

# Smoothing pseudo-count. With this many invoices, a client's history has the same weight as the prior.
PRIOR_INVOICES = 2


def get_dated_invoices(staged: DataFrame) -> DataFrame:
    """Return the current invoices that have both an issue date and a due date.

    ``client`` is the registration number, which is stable across accounts, falling back to ``account/subject_id``.
    """
    passthrough_cols = ["imported_at", "status", "document_type", "payment_method"]
    date_cols = ["issued_on", "due_on", "paid_on"]
    amount_cols = ["native_total", "remaining_native_amount"]
    latest = get_latest_documents(
        staged,
        [
            *passthrough_cols,
            *date_cols,
            *amount_cols,
            "client_registration_no",
            "subject_id",
        ],
    )
    typed = latest.select(
        *DOCUMENT_KEY,
        F.expr(
            "coalesce(client_registration_no, concat_ws('/', account, subject_id)) AS client"
        ),
        *passthrough_cols,
        *(to_date(name).alias(name) for name in date_cols),
        *(to_number(name).alias(name) for name in amount_cols),
    )
    return typed.dropna(subset=["issued_on", "due_on"])


def with_smoothed_client_means(invoices: DataFrame, **measures: Column) -> DataFrame:
    """Add each measure's leave-one-out mean per client, shrunk towards 0 for clients with few invoices.

    A measure must be null for invoices excluded from training. Leaving each invoice out of its own mean
    prevents target leakage.
    """
    with_measures = invoices.withColumns(measures)
    totals = (
        F.struct(F.sum(name).alias("sum"), F.count(name).alias("n")).alias(
            f"all_{name}"
        )
        for name in measures
    )
    joined = join_per_key(
        with_measures, with_measures.groupBy("client").agg(*totals), ["client"]
    )

    def leave_one_out_mean(name: str) -> Column:
        other_count = F.expr(f"all_{name}.n - nvl2({name}, 1, 0)")
        return F.expr(f"zeroifnull(all_{name}.sum) - zeroifnull({name})") / (
            other_count + PRIOR_INVOICES
        )

    return joined.withColumns(
        {name: leave_one_out_mean(name) for name in measures}
    ).select(*with_measures.columns)
