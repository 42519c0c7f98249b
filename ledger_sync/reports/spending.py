"""Expense and supplier reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_sync.entities import EXPENSES
from ledger_sync.functions import money
from ledger_sync.operators.current import get_latest_entries


def expense_rollup(ledger: DataFrame) -> DataFrame:
    """Roll up non-deleted expenses by year, tag and supplier, with subtotals and an ``unchecked`` count.

    ``level`` is the number of columns a row is grouped by, which distinguishes a subtotal from a null tag or supplier.
    """
    columns = [
        "issued_on",
        "tags",
        "supplier_ic",
        "subtotal",
        "del_flg",
        "client_checked_flg",
    ]
    pre_aggregated = (
        get_latest_entries(ledger, EXPENSES, columns)
        .filter("del_flg IS DISTINCT FROM 'Y' AND issued_on IS NOT NULL")
        .groupBy(F.year("issued_on").alias("year"), "tags", "supplier_ic")
        .agg(
            F.count("*").alias("expenses"),
            money.total("subtotal").alias("amount"),
            F.expr("count_if(client_checked_flg IS DISTINCT FROM 'Y') AS unchecked"),
        )
    )
    dimensions = ["year", "tags", "supplier_ic"]
    measures = ["expenses", "amount", "unchecked"]
    level = len(dimensions) - F.bit_count(F.grouping_id())
    rollup = pre_aggregated.rollup(*dimensions).agg(
        level.alias("level"), *(F.sum(name).alias(name) for name in measures)
    )
    return rollup.select("level", *dimensions, *measures)


def find_frequent_suppliers(ledger: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find suppliers that appear on at least ``min_share`` of expenses, with approximate counts.

    Suppliers below ``min_share / 2`` are never returned. Each task builds one frequent-items sketch, so supplier
    rows are never shuffled. The sketch is sized for an error below ``min_share / 20``, and the cutoff is midway
    between ``min_share / 2`` and ``min_share``.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(100 / min_share)
    summary = ledger.filter("supplier_ic IS NOT NULL").agg(
        F.expr(f"approx_top_k(supplier_ic, {top_k}, {max_items_tracked}) AS top"),
        F.count("*").alias("total"),
    )
    suppliers = summary.select(
        F.inline("top").alias("supplier_ic", "expenses"), "total"
    )
    return suppliers.filter(F.col("expenses") >= 0.75 * min_share * F.col("total"))
