from datetime import date
from decimal import Decimal

import pytest

from ledger_sync import EXPENSES, INVOICES
from ledger_sync.operators.pages import flatten
from ledger_sync.operators.validate import (
    validate_pages,
    validate_staged_rows,
    failures,
    cast_and_validate_rows,
)
from tests.support import make_df, page, raw_log, staged, values

# Each case is (document, expected failed invoice fields, expected failed expense fields).
VALIDATION_CASES = [
    ({}, None, None),
    ({"id": "x"}, None, "id"),
    ({"id": 1.5}, "id", "id"),
    (
        {"variable_symbol": "AB1", "issued_on": "2024-02-30"},
        "issued_on,variable_symbol",
        "issued_on,variable_symbol",
    ),
    ({"subtotal": "1,5"}, "subtotal", "subtotal"),
    ({"client_registration_no": "ž" * 20, "tags": ["t" * 90]}, None, None),
    ({"client_registration_no": "1" * 21}, "client_registration_no", None),
    ({"supplier_registration_no": "1" * 21}, None, "supplier_registration_no"),
    ({"client_registration_no": "1" * 501}, None, None),
    ({"tags": ["t" * 91]}, "tags", "tags"),
    ({"document_type": "d" * 81}, "document_type", None),
    ({"total": "n/a", "due_on": "on receipt"}, None, None),
]


@pytest.mark.parametrize("entity, column", [(INVOICES, 1), (EXPENSES, 2)])
def test_row_and_page_validation_report_same_failed_fields(spark, entity, column):
    pages = (
        page(i, [{"id": 1}, case[0]], resource=entity.resource)
        for i, case in enumerate(VALIDATION_CASES)
    )
    raw_df = raw_log(spark, *pages)
    expected = [(i, case[column]) for i, case in enumerate(VALIDATION_CASES)]
    rows_df = validate_staged_rows(flatten(raw_df, entity), entity).filter("pos = 1")
    assert values(rows_df, "import_id", "failed_fields", "refused") == [
        (*row, row[1] is not None) for row in expected
    ]
    assert (
        values(validate_pages(raw_df, entity), "import_id", "failed_fields") == expected
    )


def test_cast_and_validate_renames_and_casts_without_truncating(spark):
    too_long = "9" * 30
    row = staged(
        1,
        id="007",
        issued_on="2024-1-5",
        subtotal="1e3",
        variable_symbol="x",
        client_registration_no=too_long,
    )
    typed_df = cast_and_validate_rows(
        make_df(spark, INVOICES.staging_schema, [row]), INVOICES
    )
    assert values(
        typed_df, "id_source", "issued_on", "subtotal", "variable_symbol", "client_ic"
    ) == [(7, date(2024, 1, 5), Decimal(1000), None, too_long)]


def test_each_invalid_value_is_reported_with_its_reason(spark):
    rows = [
        staged(1, id="1.5", subtotal="-", issued_on="5.1.2024", tags="t" * 91),
        staged(2, id=2),
    ]
    assert values(
        failures(make_df(spark, EXPENSES.staging_schema, rows), EXPENSES),
        "field",
        "value",
        "reason",
    ) == [
        ("id", "1.5", "not_whole"),
        ("issued_on", "5.1.2024", "not_date"),
        ("subtotal", "-", "not_number"),
        ("tags", "t" * 91, "too_wide"),
    ]
