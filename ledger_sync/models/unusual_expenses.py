"""Rank each account's expenses by anomaly score for review.

Four signals are measured as surprisal in bits, so they can be summed and still be interpreted individually. Each
expense is compared with the *other* expenses (leave-one-out), so an outlier cannot skew its own baseline.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_sync.entities import EXPENSES
from ledger_sync.functions.casts import to_date, to_number
from ledger_sync.operators.current import (
    DOCUMENT_KEY,
    get_latest_documents,
    get_latest_entries,
)
from ledger_sync.operators.ids import assign_ids
from ledger_sync.operators.keyed import join_per_key, union_all
from ledger_sync.session import checkpoint

# Prior variance and its weight in rows, used to regularize the variance estimate of small groups.
_PRIOR_VARIANCE = 1.0
_PRIOR_ROWS = 3
# Degrees of freedom of the Student's t-distribution. Heavy tails keep one extreme value from dominating the score.
_TAIL = 4


def rank_unusual_expenses(staged_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return each current expense with its ``score``, ``rank`` within the account, and top signal as ``reason``.

    * ``amount``: deviates from both the account's spending and the supplier's historical charges.
    * ``supplier``: rare for the account; halved if the supplier appears in the ledger's historical expenses.
    * ``bank_account``: differs from the supplier's usual bank account, across all accounts.
    * ``timing``: the received or due date is unusually close to or far from the issue date.
    """
    expenses = _typed_expenses(staged_df)
    history = (
        get_latest_entries(ledger_df, EXPENSES, ["supplier_ic", "subtotal", "del_flg"])
        .filter("supplier_ic IS NOT NULL AND del_flg IS DISTINCT FROM 'Y'")
        .join(expenses.select("id_source").distinct(), "id_source", "left_anti")
        .select(
            F.col("supplier_ic").alias("supplier"),
            _signed_log(F.col("subtotal")).alias("charged"),
        )
    )
    account_stats = expenses.groupBy("account").agg(
        F.count("*").alias("account_expenses"),
        *(_moments(name) for name in ("size", "receipt_lag", "terms")),
    )
    supplier_stats = (
        union_all([history, expenses.select("supplier", "payee")])
        .groupBy("supplier")
        .agg(_moments("charged"), F.count("payee").alias("supplier_payments"))
    )
    account_supplier_counts = expenses.groupBy("account", "supplier").agg(
        F.count("*").alias("dealings")
    )
    payee_counts = expenses.groupBy("supplier", "payee").agg(
        F.count("payee").alias("payee_payments")
    )

    enriched = join_per_key(expenses, account_stats, ["account"])
    enriched = join_per_key(enriched, supplier_stats, ["supplier"])
    enriched = join_per_key(enriched, account_supplier_counts, ["account", "supplier"])
    enriched = join_per_key(enriched, payee_counts, ["supplier", "payee"])
    signals = {
        "amount": F.least(
            _relative_surprisal("size"),
            _relative_surprisal("charged", among_them=False),
        ),
        "supplier": F.expr(
            "log2(account_expenses / dealings) / if(charged_moments.n > 0, 4, 2)"
        ),
        "bank_account": F.expr(
            "2 * log2(try_divide(supplier_payments, payee_payments))"
        ),
        "timing": F.greatest(
            _relative_surprisal("receipt_lag"), _relative_surprisal("terms")
        ),
    }
    scores = {
        f"{signal}_score": F.round(F.zeroifnull(surprisal), 3)
        for signal, surprisal in signals.items()
    }
    top_signal = F.greatest(
        *(
            F.expr(f"struct({signal}_score AS bits, '{signal}' AS signal)")
            for signal in signals
        )
    )
    display_columns = ["supplier_name", "issued_on", "native_subtotal"]
    scored = enriched.withColumns(scores).select(
        *DOCUMENT_KEY,
        F.round(F.expr(" + ".join(scores)), 3).alias("score"),
        F.when(top_signal.bits > 0, top_signal.signal).alias("reason"),
        *scores,
        *display_columns,
    )
    return _rank_within_account(scored).select(
        *DOCUMENT_KEY, "rank", "score", "reason", *scores, *display_columns
    )


def _typed_expenses(staged_df: DataFrame) -> DataFrame:
    supplier_fields = [
        "supplier_name",
        "supplier_registration_no",
        "subject_id",
        "iban",
        "bank_account",
    ]
    date_fields = ["issued_on", "received_on", "due_on"]
    amount_fields = ["subtotal", "native_subtotal"]
    typed = get_latest_documents(
        staged_df, [*supplier_fields, *date_fields, *amount_fields]
    ).withColumns(
        {
            **{name: to_date(name) for name in date_fields},
            **{name: to_number(name) for name in amount_fields},
        }
    )
    return checkpoint(
        typed.select(
            *DOCUMENT_KEY,
            "supplier_name",
            "issued_on",
            "native_subtotal",
            F.expr(
                "coalesce(supplier_registration_no, concat_ws('/', account, subject_id)) AS supplier"
            ),
            F.coalesce("iban", "bank_account").alias("payee"),
            _signed_log(F.col("native_subtotal")).alias("size"),
            _signed_log(F.col("subtotal")).alias("charged"),
            _signed_log(F.datediff("received_on", "issued_on")).alias("receipt_lag"),
            _signed_log(F.datediff("due_on", "issued_on")).alias("terms"),
        )
    )


def _signed_log(value: Column) -> Column:
    """Apply a log-like transform (asinh) that is also defined for zero and negative values."""
    return F.asinh(value.cast("double") / 2)


def _moments(name: str) -> Column:
    return F.expr(
        f"struct(count({name}) AS n, sum({name}) AS sum, sum({name} * {name}) AS squares) AS {name}_moments"
    )


def _relative_surprisal(name: str, among_them: bool = True) -> Column:
    """Return a value's surprisal relative to its group mean, in bits, or null if the group has no other value."""
    self_count = int(among_them)
    n = f"nullifzero({name}_moments.n - {self_count})"
    mean = f"(({name}_moments.sum - {self_count} * {name}) / {n})"
    sum_sq_dev = f"({name}_moments.squares - {self_count} * {name} * {name} - {n} * {mean} * {mean})"
    variance = f"({sum_sq_dev} + {_PRIOR_ROWS * _PRIOR_VARIANCE}) / ({n} - 1 + {_PRIOR_ROWS}) * (1 + 1 / {n})"
    return (
        (_TAIL + 1)
        / 2
        * F.log2(1 + F.expr(f"pow({name} - {mean}, 2) / ({variance})") / _TAIL)
    )


def _rank_within_account(scored_df: DataFrame) -> DataFrame:
    """Rank rows using a range-partitioned sort and per-account offsets, so large accounts do not cause skew."""
    numbered = assign_ids(scored_df, ["account", F.desc("score"), "id_source"], "place")
    account_offsets = numbered.groupBy("account").agg(F.min("place").alias("start"))
    return join_per_key(numbered, account_offsets, ["account"]).withColumn(
        "rank", F.expr("place - start + 1")
    )
