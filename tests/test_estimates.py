"""Check the sketch-based approximate queries against exact results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledger_sync.quality import duckdb_sql
from ledger_sync.quality.queries import approx_distinct_documents, staging_profile
from ledger_sync.reports.amounts import QUANTILES, estimate_monthly_quantiles
from ledger_sync.reports.queries import (
    approx_amount_quantiles,
    approx_frequent_suppliers,
)
from ledger_sync.reports.spending import find_frequent_suppliers
from tests.awkward_tables import generate_edge_case_tables
from tests.support import run_sql, values, write_tables


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, data_root, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.1")
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=3)
    )


def assert_quantiles(row, amounts: list) -> None:
    assert (row.n, row.smallest, row.largest) == (len(amounts), amounts[0], amounts[-1])
    for name, quantile in QUANTILES.items():
        min_rank = bisect_left(amounts, row[name]) + 1
        max_rank = bisect_right(amounts, row[name])
        tolerance = 0.005 * row.n + 1
        assert min_rank <= max_rank, "the estimate is not one of the amounts"
        assert min_rank - tolerance <= quantile * row.n <= max_rank + tolerance


@pytest.mark.parametrize(
    "query, exact_sql, estimated",
    [
        pytest.param(
            staging_profile, duckdb_sql.EXACT_STAGING_PROFILE, 1, id="profile"
        ),
        pytest.param(
            approx_distinct_documents,
            duckdb_sql.EXACT_DISTINCT_DOCUMENTS,
            2,
            id="documents",
        ),
    ],
)
def test_distinct_counts_are_within_five_percent_and_other_columns_exact(
    spark, folder, query, exact_sql, estimated
):
    result = query(spark, folder)
    columns, expected_rows = run_sql(folder, exact_sql)
    assert result.columns == columns
    for row, expected in zip(values(result), sorted(expected_rows), strict=True):
        assert row[:-estimated] == expected[:-estimated]
        assert row[-estimated:] == pytest.approx(expected[-estimated:], rel=0.05, abs=2)


def test_quantiles_are_input_values_within_rank_tolerance(spark, folder):
    amounts = {}
    for name in ("invoice", "expense"):
        sql = f"""SELECT date_trunc('month', issued_on)::DATE, list(subtotal ORDER BY subtotal) FROM {name}_ledger
            WHERE issued_on IS NOT NULL AND subtotal IS NOT NULL GROUP BY ALL"""
        amounts |= {
            (f"{name}s", month): subtotals
            for month, subtotals in run_sql(folder, sql)[1]
        }
    rows = approx_amount_quantiles(spark, folder).collect()
    assert len(rows) == len(amounts)
    for row in rows:
        assert_quantiles(row, amounts[row.resource, row.month])


def test_quantiles_preserve_decimal_precision_for_large_month(spark):
    ledger = spark.range(100_000).selectExpr(
        "date '2025-01-01' AS issued_on",
        "cast(concat(9876543210 + id, '.0123456789') AS decimal(38,10)) AS subtotal",
    )
    amounts = [
        Decimal(f"{9876543210 + offset}.0123456789") for offset in range(100_000)
    ]
    assert_quantiles(estimate_monthly_quantiles(ledger).first(), amounts)


def test_finds_frequent_suppliers_and_excludes_rare_ones(spark, folder):
    sql = "SELECT supplier_ic, count(*) FROM expense_ledger WHERE supplier_ic IS NOT NULL GROUP BY ALL"
    counts = dict(run_sql(folder, sql)[1])
    total = sum(counts.values())
    rows = approx_frequent_suppliers(spark, folder).collect()
    assert {row.supplier_ic for row in rows} >= {
        name for name, count in counts.items() if count >= 0.005 * total
    }
    for supplier, estimate, reported_total in rows:
        assert reported_total == total
        assert counts[supplier] >= 0.0025 * total >= abs(estimate - counts[supplier])


def test_finds_frequent_suppliers_when_cardinality_exceeds_sketch_capacity(spark):
    supplier = F.expr(
        "CASE WHEN id % 200 = 0 THEN 'frequent' WHEN id % 402 = 1 THEN 'rare' ELSE string(id) END"
    )
    result = find_frequent_suppliers(
        spark.range(600_000).select(supplier.alias("supplier_ic"))
    )
    assert values(result) == [("frequent", pytest.approx(3000, abs=1500), 600_000)]
