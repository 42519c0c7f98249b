"""Boundary tests for the data quality checks and reports. The invalid values are synthetic."""

from datetime import date, timedelta
from decimal import Decimal

from ledger_sync import EXPENSES, INVOICES, schemas
from ledger_sync.quality import feed, ledgers, reconcile, staging
from ledger_sync.reports import receivables, revenue
from tests.support import JUNE, make_df, page, raw_log, staged, values


def invoice_ledger(spark, rows):
    rows_with_ids = (
        {"invoice_id": i, "id_source": i, "your_name": "A", **row}
        for i, row in enumerate(rows)
    )
    return make_df(spark, INVOICES.ledger_schema, rows_with_ids)


def test_repeated_page_counts_as_retry_only_within_ten_minutes(spark):
    imports = [
        (1, 0, []),
        (3, 1, []),
        (3, 601, [{}] * 40),
        (3, 0.9, []),
        (1, 1, {"error": "x"}),
    ]
    pages = (
        page(i * 3000, body, number=page_number)
        | {"imported_at": JUNE + timedelta(seconds=offset_seconds)}
        for i, (page_number, offset_seconds, body) in enumerate(imports)
    )
    runs = feed.summarize_download_runs(raw_log(spark, *pages))
    assert values(
        runs, "first_import_id", "responses", "missing_pages", "documents", "cut_off"
    ) == [
        (0, 3, 1, 40, True),
        (9000, 1, 2, 0, False),
        (12000, 1, 0, 1, False),
    ]


def test_counts_lost_values_by_reason_and_ignores_empty_values(spark):
    body = """[{"id": "x", "number": {"a": 1}, "tags": ["a", "b"], "total": 1e600},
               {"id": 1e3, "number": "", "tags": [], "note": null, "total": 1e6, "unstaged": [1]}]"""
    assert values(
        feed.count_lost_values(raw_log(spark, page(1, body)), INVOICES),
        "field",
        "reason",
        "lost",
    ) == [
        ("id", "bad_id", 1),
        ("num", "not_scalar", 1),
        ("tags", "many_tags", 1),
        ("total", "too_long", 1),
    ]


def test_schema_drift_uses_last_value_of_duplicate_json_key(spark):
    raw = raw_log(
        spark,
        page(
            1,
            f'[{{"num": {"1" * 3000}, "number": "a", "number": null, "Total": 1e3}}, 7]',
        ),
    )
    assert values(
        feed.detect_schema_drift(raw, INVOICES),
        "json_key",
        "json_type",
        "documents",
        "staged",
    ) == [
        ("Total", "number", 1, False),
        ("num", "number", 1, False),
        ("number", "null", 1, True),
    ]


def test_token_matches_imports_at_or_after_its_timestamp(spark):
    token_rows = [
        (1, "made-up", None, JUNE + timedelta(minutes=2), None, "acme"),
        (2, None, None, None, None, "acme"),
    ]
    raw = raw_log(spark, page(1, "[]"), page(2, "[]"), page(6002, "[]"))
    assert values(
        feed.get_token_at_import(
            raw, make_df(spark, schemas.TOKEN_LOG, token_rows)
        ).drop("account")
    ) == [
        (1, None, None, False),
        (2, 1, 0, True),
        (6002, 1, 360_000, True),
    ]


def test_versions_are_compared_as_timestamps_not_strings(spark):
    timestamps = [
        "2025-01-01T10:00:00Z",
        "2025-01-01T10:30:00+01:00",
        "2025-01-01T10:00:00Z",
        "2025-01-01T11:00+01:00",
    ]
    rows = [
        staged(i, id=i // 2, your_name="A", updated_at=timestamp)
        for i, timestamp in enumerate(timestamps)
    ]
    stale_df = staging.find_stale_overwrites(
        make_df(spark, INVOICES.staging_schema, rows), INVOICES
    )
    assert values(stale_df, "id_source", "winner_import_id", "freshest_import_id") == [
        (0, 1, 0)
    ]


def test_number_gaps_are_detected_per_series(spark):
    numbers = [
        "P-0001",
        "P-1",
        "P-4",
        "P-5",
        "Q-9",
        "P-" + "9" * 18,
        "P-" + "9" * 19,
        "P-",
        None,
    ]
    gaps = ledgers.find_number_gaps(
        invoice_ledger(spark, ({"num": num} for num in numbers))
    )
    assert values(gaps, "series", "gap_from", "gap_to") == [
        ("P-", 2, 3),
        ("P-", 6, 10**18 - 2),
    ]


def test_missing_documents_are_reported_only_for_valid_listings(spark):
    documents = [{"id": id_source} for id_source in (1, 2, 3, 4, 5)]
    raw = raw_log(spark, page(1, documents), page(2, documents, account="brno"))
    valid_pages = [
        (f"{account}/1", account, "invoices", 1, 200, '[{"id":2},{"id":4}]')
        for account in ("acme", "brno")
    ]
    responses = make_df(
        spark,
        schemas.PAGE_RESPONSES,
        [*valid_pages, ("brno/2", "brno", "invoices", 2, 200, "{}")],
    )
    assert values(
        reconcile.find_missing_documents(raw, responses), "account", "id_source"
    ) == [("acme", 3)]


def test_prior_year_revenue_handles_missing_months(spark):
    issue_dates = [
        date(2024, 1, 31),
        date(2024, 12, 1),
        date(2025, 1, 1),
        date(2025, 3, 1),
    ]
    rows = [
        {"issued_on": issued_on, "subtotal": Decimal(10**i)}
        for i, issued_on in enumerate(issue_dates)
    ]
    report = revenue.compute_monthly_revenue(
        invoice_ledger(spark, [*rows, rows[0] | {"document_type": "proforma"}])
    )
    assert values(report, "revenue", "year_to_date", "revenue_year_before") == [
        (1, 1, None),
        (10, 11, None),
        (100, 100, 1),
        (1000, 1100, None),
    ]


def test_aging_band_upper_bounds_are_inclusive(spark):
    today = date(2025, 6, 1)
    due_dates = [today - timedelta(days) for days in (0, 1, 30, 31, 60, 61, 90, 91)] + [
        "on receipt"
    ]
    rows = [
        staged(i, id=i, status="open", remaining_amount=-1, due_on=due_on)
        for i, due_on in enumerate(due_dates)
    ]
    bands = dict(
        values(
            receivables.compute_aging(
                make_df(spark, INVOICES.staging_schema, rows), today
            ),
            "band",
            "invoices",
        )
    )
    assert bands == {
        "not_due": 1,
        "1_30": 2,
        "31_60": 2,
        "61_90": 2,
        "over_90": 1,
        "unknown": 1,
    }


def test_delay_percentiles_use_nearest_rank_for_any_group_size(spark):
    due_on = date(2025, 1, 1)
    delays = [(count, delay) for count in range(1, 61) for delay in range(1, count + 1)]
    rows = [
        staged(
            i,
            id=i,
            client_registration_no=count,
            due_on=due_on,
            paid_on=due_on + timedelta(delay),
        )
        for i, (count, delay) in enumerate(delays)
    ]
    report = receivables.compute_payment_behaviour(
        make_df(spark, INVOICES.staging_schema, rows)
    )
    assert values(report, "invoices", "median_delay", "p90_delay") == [
        (count, (count + 1) // 2, (9 * count + 9) // 10) for count in range(1, 61)
    ]


def test_subtotal_check_tolerates_one_cent_per_line(spark):
    line = {"quantity": 3, "unit_price": "3.335"}
    documents = [
        {"id": 1, "subtotal": "20.00", "lines": [line, line]},
        {"id": 2, "subtotal": "19.99", "lines": [line, line]},
        {"id": 3, "subtotal": "20.02", "lines": [line, {"quantity": "many"}]},
        {"id": 4, "subtotal": "20.02", "lines": []},
        {"id": 5, "subtotal": "-", "lines": [line]},
    ]
    mismatches = feed.find_line_total_mismatches(
        raw_log(spark, page(1, documents)), INVOICES
    )
    assert values(mismatches, "id_source", "unreadable_lines", "difference") == [
        (2, 0, Decimal("-0.03")),
        (3, 1, Decimal("10.01")),
    ]


def test_bank_account_change_detection_skips_null_ibans(spark):
    expenses = [
        (1, "A"),
        (20, None),
        (3 * 10**12, "A"),
        (4 * 10**12, "B"),
        (5 * 10**17, "A"),
    ]
    rows = [
        staged(9 - i, id=key, supplier_registration_no=1, iban=iban)
        for i, (key, iban) in enumerate(expenses)
    ]
    other_account_row = staged(
        10, 0, "brno", id=2, supplier_registration_no=1, iban="C"
    )
    changes = staging.find_bank_account_changes(
        make_df(spark, EXPENSES.staging_schema, [*rows, other_account_row])
    )
    assert values(changes, "id_source", "previous_iban", "iban") == [
        (4 * 10**12, "A", "B"),
        (5 * 10**17, "B", "A"),
    ]


def test_number_reuse_requires_distinct_invoices_from_same_issuer(spark):
    rows = [
        {"num": "1"},
        {"num": "1", "id_source": 0},
        {"num": "1"},
        {"num": "1", "your_name": "B"},
        {},
        {},
    ]
    reused_df = ledgers.find_reused_numbers(invoice_ledger(spark, rows))
    assert values(reused_df, "id_source", "first_id_source", "uses") == [(2, 0, 2)]


def test_coverage_counts_documents_beyond_page_limit(spark):
    rows = [
        (1, 200, "[1,2]"),
        (3, 200, "[3]"),
        (4, 200, "[4,5]"),
        (5, 200, "[]"),
        (6, 500, "[6]"),
        (7, 200, "{}"),
    ]
    responses = make_df(
        spark,
        schemas.PAGE_RESPONSES,
        [(str(row), "acme", "invoices", *row) for row in rows],
    )
    coverage = reconcile.compute_download_coverage(
        make_df(spark, schemas.ACCOUNTS, [("acme",), ("idle",)]), responses
    )
    assert values(coverage) == [("acme", "invoices", 3, 4, 5, 2)]


def test_turnover_is_grouped_by_month_of_taxable_supply(spark):
    lines = [
        {"quantity": 1, "unit_price": "100", "vat_rate": rate}
        for rate in (21, "21.0", 12)
    ]
    document = {"issued_on": "2025-02-03", "currency": "czk", "lines": lines}
    invoices = [
        document | {"id": 1, "taxable_fulfillment_due": "2025-01-31"},
        document | {"id": 2, "status": "cancelled"},
        document | {"id": 3, "document_type": "proforma"},
    ]
    raw = raw_log(
        spark,
        page(1, invoices),
        page(2, [document | {"id": 1, "lines": lines[:1]}], resource="expenses"),
    )
    assert values(
        revenue.compute_turnover_by_vat_rate(raw),
        "month",
        "currency",
        "vat_rate",
        "sales",
        "purchases",
    ) == [
        (date(2025, 1, 1), "CZK", 12, 100, 0),
        (date(2025, 1, 1), "CZK", 21, 200, 0),
        (date(2025, 2, 1), "CZK", 21, 0, 100),
    ]
