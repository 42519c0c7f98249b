"""Tests for reports and data quality checks, using small synthetic datasets and hand-calculated results."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from ledger_sync.cli import discover_queries
from tests.support import JUNE, page, staged, values, write_tables

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, *columns: str, **tables) -> list:
        return values(
            discover_queries()[name](spark, write_tables(tmp_path, **tables)), *columns
        )

    return run_query


def invoice(
    row_id: int, id_source: int | None, your_name: str | None = "A", **columns
) -> dict:
    return {
        "invoice_id": row_id,
        "id_source": id_source,
        "your_name": your_name,
        **columns,
    }


def expense(row_id: int, id_source: int | None, **columns) -> dict:
    return {"expense_id": row_id, "id_source": id_source, **columns}


def make_page_row(
    account: str,
    number: int,
    documents: list,
    status: int = 200,
    resource: str = "expenses",
) -> tuple:
    return (
        f"{account}/{number}",
        account,
        resource,
        number,
        status,
        json.dumps(documents),
    )


def test_top_clients_ranks_by_current_invoices_and_computes_share_of_total_revenue(run):
    ledger = [
        *(
            invoice(i, i, client_ic=client_ic, subtotal=10)
            for i, client_ic in enumerate("fedcb")
        ),
        invoice(10, 10, client_ic="z", client_name="Old", subtotal=999),
        invoice(11, 10, client_ic="z", client_name="Old", subtotal=30),
        invoice(12, 12, client_ic="z", client_name="New"),
        invoice(13, 13, client_ic="f", subtotal=500, document_type="proforma"),
        invoice(14, 14, subtotal=20),
        invoice(15, 15, "B", client_ic="b", subtotal=-5),
    ]
    assert run("top_clients", invoice_ledger=ledger) == [
        ("A", 1, "z", "New", 2, 30, 0.3),
        *(
            ("A", rank, client_ic, None, 1, 10, 0.1)
            for rank, client_ic in enumerate("bcde", 2)
        ),
        ("B", 1, "b", None, 1, -5, None),
    ]


def test_monthly_result_subtracts_expenses_from_revenue(run):
    def make_row(import_id, id_source, net, gross, issued_on="2025-01-31", **fields):
        return staged(
            import_id,
            id=id_source,
            native_subtotal=net,
            native_total=gross,
            issued_on=issued_on,
            **fields,
        )

    invoices = [
        *(
            make_row(1, 1, 1, 1),
            make_row(2, 1, 100, 121),
            make_row(3, 2, 50, "unknown"),
        ),
        *(
            make_row(4, 3, 7, 7, status="cancelled"),
            make_row(5, 4, 7, 7, document_type="proforma"),
        ),
    ]
    expenses = [
        make_row(1, 1, 40, 44),
        make_row(2, 2, 10, 12, "2025-2-1"),
        make_row(3, 3, None, 9),
    ]
    assert run(
        "monthly_result", invoice_staging=invoices, expense_staging=expenses
    ) == [
        ("acme", JANUARY, 2, 1, 150, 40, 110, 21, 4),
        ("acme", FEBRUARY, 0, 1, 0, 10, -10, 0, 2),
    ]


def test_expense_rollup_distinguishes_null_groups_from_subtotals(run):
    ledger = [
        expense(
            1,
            1,
            issued_on=JANUARY,
            tags="rent",
            supplier_ic="7",
            subtotal=10,
            client_checked_flg="Y",
        ),
        expense(2, 2, issued_on=FEBRUARY, subtotal=5, del_flg="y"),
        expense(3, 3, issued_on=JANUARY, subtotal=100),
        expense(4, 3, issued_on=JANUARY, subtotal=100, del_flg="Y"),
        expense(5, 5, subtotal=100),
        expense(6, None, issued_on=JANUARY, subtotal=100),
    ]
    assert run("expense_rollup", expense_ledger=ledger) == [
        (0, None, None, None, 2, 15, 1),
        (1, 2025, None, None, 2, 15, 1),
        (2, 2025, None, None, 1, 5, 1),
        (2, 2025, "rent", None, 1, 10, 0),
        (3, 2025, None, None, 1, 5, 1),
        (3, 2025, "rent", "7", 1, 10, 0),
    ]


def test_ledger_integrity_reports_violation_for_each_invalid_row(run):
    valid_fields = {
        "num": "1",
        "crtd_dt": JUNE,
        "upd_dt": JUNE,
        "crtd_by": "ann",
        "upd_by": "ann",
    }
    cases = [
        {"num": None},
        {"upd_by": None},
        {"upd_dt": JUNE - timedelta(1)},
        {"upd_by": "bob"},
        {"del_flg": "Y"},
        {},
    ]
    invoices = [
        invoice(i, 1, name, **valid_fields)
        for i, name in enumerate(["A", "A", "a", None, None])
    ]
    expenses = [
        expense(i, i, **valid_fields | override) for i, override in enumerate(cases)
    ]
    violations = [
        "blank",
        "unstamped",
        "stamps_reversed",
        "other_updater",
        "deletion_mismatch",
    ]
    assert run(
        "ledger_integrity", invoice_ledger=invoices, expense_ledger=expenses
    ) == [
        *(
            ("expenses", row_id, violation)
            for row_id, violation in enumerate(violations)
        ),
        *(("invoices", row_id, "repeated_key") for row_id in (0, 1)),
        *(("invoices", row_id, "null_key") for row_id in (3, 4)),
    ]


def test_issuer_renames_counts_transitions_between_issuer_names(run):
    ledger = [
        *(
            invoice(1, 1, subtotal=10),
            invoice(2, 1, "B", subtotal=11, crtd_dt=JUNE),
            invoice(3, 1),
            invoice(4, 1, "b"),
        ),
        *(
            invoice(5, 2, subtotal=5),
            invoice(6, 2, None),
            invoice(7, 2, "B"),
            invoice(8, 3),
        ),
    ]
    assert run("issuer_renames", invoice_ledger=ledger) == [
        ("A", "B", 2, 15, JUNE),
        ("B", "b", 1, 11, None),
    ]


def test_reconcile_ledger_counts_keys_by_match_status(run):
    records = [
        {"id": i, "your_name": "A", "subtotal": amount}
        for i, amount in [(1, "10.0"), (2, 1), (2, 25), (3, 9)]
    ]
    pages = [
        make_page_row("acme", 1, records, 200, "invoices"),
        make_page_row("acme", 2, [records[0] | {"id": 4}], 500, "invoices"),
    ]
    ledger = [
        invoice(1, 1, subtotal=3),
        invoice(2, 1, subtotal=10),
        invoice(3, 2, subtotal=20),
        invoice(4, 4),
    ]
    assert run("reconcile_ledger", api_pages=pages, invoice_ledger=ledger) == [
        ("A", 1, 1, 1, 1, 5)
    ]


def test_page_audit_classifies_response_bodies(run):
    # The malformed response bodies are synthetic.
    documents = [
        {"id": 1, "your_name": "A"},
        {"id": 1.5, "your_name": "A"},
        {"id": 2},
        7,
    ]
    bodies = [None, "<html>", " [ ] ", documents, {"error": "busy"}]
    assert [
        row[3:]
        for row in run(
            "page_audit", raw_imports=[page(i, body) for i, body in enumerate(bodies)]
        )
    ] == [
        ("missing", 0, 0, 0, None),
        ("malformed", 0, 0, 0, None),
        ("empty", 0, 0, 0, None),
        ("array", 4, 1, 3, None),
        ("single", 1, 0, 1, "busy"),
    ]


def test_invoice_history_creates_version_on_each_value_change(run):
    rows = [
        staged(i, id=1, your_name="A", subtotal=text)
        for i, text in enumerate(["1.5", "1.50", "x", "2", "1.5"])
    ]
    v2_valid_from = JUNE + timedelta(minutes=3)
    v3_valid_from = JUNE + timedelta(minutes=4)
    columns = ["version", "subtotal", "valid_from", "valid_to", "sightings"]
    assert run("invoice_history", *columns, invoice_staging=rows + rows[:1]) == [
        (1, Decimal("1.5"), JUNE, v2_valid_from, 2),
        (2, 2, v2_valid_from, v3_valid_from, 1),
        (3, Decimal("1.5"), v3_valid_from, None, 1),
    ]


def test_merge_preview_reports_actions_and_changed_columns(run):
    ledger = [
        expense(1, 1, subtotal=5),
        expense(2, 2, subtotal=5, del_flg="Y"),
        expense(3, 2, tags="car"),
    ]
    rows = [
        staged(i, id=key, subtotal=text)
        for i, (key, text) in enumerate([(1, "5.0"), (1, "x"), (2, 8), (3, 4)])
    ]
    assert run("merge_preview", expense_ledger=ledger, expense_staging=rows) == [
        (1, "same", 1, None, False, 0),
        (2, "change", 2, "subtotal,tags", True, 11),
        (3, "insert", 0, None, False, 4),
    ]


def test_duplicate_expenses_reference_original_expense(run):
    base_fields = {
        "supplier_registration_no": "7",
        "total": "10",
        "currency": "CZK",
        "original_number": "F 1",
    }
    overrides = [
        {},
        {"total": "10.00", "currency": " czk"},
        {"original_number": "f 1 "},
        {"original_number": "F  1"},
    ]
    overrides += [{"currency": None}, {"currency": None}, {"account": "brno"}]
    rows = [
        staged(i, id=i, **base_fields | override)
        for i, override in enumerate(overrides)
    ]
    assert run("duplicate_expenses", expense_staging=rows) == [
        ("acme", 1, 0, 3, 10),
        ("acme", 2, 0, 3, 10),
    ]


def test_payables_aging_bucket_boundaries(run):
    due_dates = [
        "2025-06-01",
        "2025-05-31",
        "2025-05-02",
        "2025-05-01",
        "soon",
        "2020-01-01",
    ]
    rows = [
        staged(i, id=i, status="open", total=10, currency="czk", due_on=day)
        for i, day in enumerate(due_dates)
    ]
    assert [
        row[1:]
        for row in run(
            "payables_aging", expense_staging=[*rows, staged(9, id=5, status="paid")]
        )
    ] == [
        ("CZK", "1_30", 2, 20, date(2025, 5, 2)),
        ("CZK", "31_60", 1, 10, date(2025, 5, 1)),
        ("CZK", "not_due", 1, 10, date(2025, 6, 1)),
        ("CZK", "unknown", 1, 10, None),
    ]


def test_receivables_roll_forward_through_months_without_activity(run):
    cases = [
        (1, {"paid_on": "2024-12-01"}),
        (20, {"paid_on": "2025-04-02", "cancelled_at": "2025-04-01T00:30:00+02:00"}),
        (300, {"paid_on": "2025-04-09", "uncollectible_at": "2025-04-09T00:00:00Z"}),
        (4000, {"uncollectible_at": "2025-04-30T12:00:00Z"}),
        (50000, {"paid_on": "2025-06-01"}),
        (7, {"document_type": "proforma"}),
    ]
    rows = [
        staged(total, id=total, issued_on="2025-01-15", native_total=total, **fields)
        for total, fields in cases
    ]
    assert [
        (row[1].month, *row[2:])
        for row in run("receivables_rollforward", invoice_staging=rows)
    ] == [
        (1, 0, 54321, 1, 0, 0, 54320, 4),
        (2, 54320, 0, 0, 0, 0, 54320, 4),
        (3, 54320, 0, 0, 20, 0, 54300, 3),
        (4, 54300, 0, 300, 0, 4000, 50000, 1),
        (5, 50000, 0, 0, 0, 0, 50000, 1),
    ]


def test_soft_deletes_only_expenses_confirmed_missing_from_source(run):
    accounts = [
        "sound",
        "junk id",
        "null id",
        "missing page",
        "moved",
        "failed",
        "shared",
    ]
    raw_imports = [
        page(i, [{"id": 10 * i + 5}], account, "expenses")
        for i, account in enumerate(accounts)
    ]
    pages = [
        make_page_row(account, 1, [{"id": 10 * i + 9}, {"id": 10 * i + 1}])
        for i, account in enumerate(accounts)
    ]
    pages += [
        make_page_row("junk id", 2, [{"id": "x15"}]),
        make_page_row("null id", 2, [{"id": None}]),
    ]
    pages += [
        make_page_row("missing page", 3, []),
        make_page_row("new owner", 2, [{"id": 45}]),
        make_page_row("failed", 2, [], 503),
    ]
    raw_imports.append(page(9, [{"id": 65}], "unheard-from", "expenses"))
    ledger = [expense(i, 10 * i + 5) for i in range(len(accounts))]
    tables = {"raw_imports": raw_imports, "api_pages": pages, "expense_ledger": ledger}
    assert [
        key
        for key, flag in run(
            "retire_vanished_expenses", "id_source", "del_flg", **tables
        )
        if flag
    ] == [5]
