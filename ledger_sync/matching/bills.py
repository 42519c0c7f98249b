"""Detect duplicate expenses within an account and match invoices to expenses across accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_sync.functions import money
from ledger_sync.functions.casts import to_date, to_number, to_whole_number
from ledger_sync.operators.current import DOCUMENT_KEY, get_latest_documents
from ledger_sync.operators.keyed import join_per_key, union_all
from ledger_sync.session import checkpoint

_PAYMENT_KEY = ("issuer", "symbol")
_PAYMENT_DAY_KEY = (*_PAYMENT_KEY, "day")


def duplicate_expenses(staged: DataFrame) -> DataFrame:
    """Return expenses that duplicate an earlier entry in the same account, with that entry's id as ``original_id``.

    Duplicates share a supplier, total, currency and supplier document number. The last two are trimmed and
    compared case-insensitively.
    """
    match_cols = ["supplier_registration_no", "total", "currency", "original_number"]
    normalized = {
        name: F.lower(F.trim(name)) for name in ("currency", "original_number")
    }
    expenses = (
        get_latest_documents(staged, match_cols)
        .withColumns({**normalized, "total": to_number("total")})
        .dropna()
    )
    dedup_key = ["account", *match_cols]
    bills = expenses.groupBy(*dedup_key).agg(
        F.min("id_source").alias("original_id"), F.count("*").alias("entries")
    )
    duplicates = join_per_key(expenses, bills.filter("entries > 1"), dedup_key).filter(
        "id_source != original_id"
    )
    return duplicates.select(*DOCUMENT_KEY, "original_id", "entries", "total")


def match_invoices_to_expenses(
    staged_invoices: DataFrame, staged_expenses: DataFrame, max_days: int = 30
) -> DataFrame:
    """Match each expense to the most likely invoice issued by another account.

    Candidates share the issuer's registration number and the payment symbol, and are at most ``max_days`` apart.
    The closest by date is selected, with ties broken by lowest id, then account.

    Expense-candidate pairs are never generated. Both sides are aggregated by day and matched with window functions,
    so a heavily skewed symbol does not increase the cost per expense.
    """
    expenses = checkpoint(
        _select_matchable_documents(staged_expenses, "supplier_registration_no")
    )
    expense_keys = expenses.select(*_PAYMENT_KEY).distinct()
    invoices = join_per_key(
        _select_matchable_documents(staged_invoices, "your_registration_no"),
        expense_keys,
        _PAYMENT_KEY,
        "left_semi",
    )
    invoice_structs = invoices.withColumn(
        "invoice", F.struct("id_source", "account", "total", "currency", "day")
    )
    account_days = checkpoint(
        union_all([invoice_structs, expenses])
        .groupBy(*_PAYMENT_DAY_KEY, "account")
        .agg(F.count("invoice").alias("invoices"), F.min("invoice").alias("invoice"))
    )
    date_window = (
        Window.partitionBy(*_PAYMENT_KEY, "account")
        .orderBy("day")
        .rangeBetween(-max_days, max_days)
    )
    own_counts = account_days.select(
        *_PAYMENT_DAY_KEY, "account", F.sum("invoices").over(date_window).alias("own")
    ).filter("own > 0")

    with_nearest = join_per_key(
        expenses, _find_nearest_invoices(account_days, max_days), _PAYMENT_DAY_KEY
    )
    matches = (
        join_per_key(with_nearest, own_counts, [*_PAYMENT_DAY_KEY, "account"], "left")
        .withColumn(
            "chosen", F.expr("if(best.invoice.account = account, runner_up, best)")
        )
        .filter("chosen IS NOT NULL")
    )
    difference = money.subtract(F.col("total"), F.col("chosen.invoice.total"))
    return matches.select(
        F.col("account").alias("expense_account"),
        F.col("id_source").alias("expense_id_source"),
        F.col("chosen.invoice.account").alias("invoice_account"),
        F.col("chosen.invoice.id_source").alias("invoice_id_source"),
        F.expr("nearby - zeroifnull(own) AS candidates"),
        "chosen.days_apart",
        F.when(F.expr("currency = chosen.invoice.currency"), difference).alias(
            "total_difference"
        ),
    )


def _select_matchable_documents(staged: DataFrame, issuer_col: str) -> DataFrame:
    documents = get_latest_documents(
        staged, [issuer_col, "variable_symbol", "issued_on", "total", "currency"]
    ).select(
        *DOCUMENT_KEY,
        F.col(issuer_col).alias("issuer"),
        to_whole_number("variable_symbol").alias("symbol"),
        F.unix_date(to_date("issued_on")).alias("day"),
        to_number("total").alias("total"),
        "currency",
    )
    return documents.dropna(subset=["issuer", "symbol", "day"])


def _find_nearest_invoices(account_days: DataFrame, max_days: int) -> DataFrame:
    """Return the ``nearby`` invoice count and the ``best`` and ``runner_up`` matches per issuer, symbol and day.

    The runner-up is the best match from any other account, used for expenses of the account that issued the best.
    Only each day's top two accounts can supply either, so a window holds at most two invoices per day.
    """
    rank = F.row_number().over(
        Window.partitionBy(*_PAYMENT_DAY_KEY).orderBy("invoice.id_source", "account")
    )
    top_accounts = (
        account_days.filter("invoices > 0")
        .withColumn("place", rank)
        .filter("place <= 2")
    )
    daily = (
        union_all([account_days.drop("invoice"), top_accounts.drop("invoices")])
        .groupBy(*_PAYMENT_DAY_KEY)
        .agg(
            F.sum("invoices").alias("invoices"),
            F.collect_list("invoice").alias("leaders"),
        )
    )
    date_window = (
        Window.partitionBy(*_PAYMENT_KEY)
        .orderBy("day")
        .rangeBetween(-max_days, max_days)
    )
    ranked_sql = "sort_array(transform(flatten(leaders), it -> struct(abs(it.day - day) AS days_apart, it AS invoice)))"
    return (
        daily.withColumns(
            {
                "nearby": F.sum("invoices").over(date_window),
                "leaders": F.collect_list("leaders").over(date_window),
            }
        )
        .filter("nearby > 0")
        .withColumn("ranked", F.expr(ranked_sql))
        .selectExpr(
            *_PAYMENT_DAY_KEY,
            "nearby",
            "get(ranked, 0) AS best",
            "get(filter(ranked, it -> it.invoice.account != ranked[0].invoice.account), 0) AS runner_up",
        )
    )
