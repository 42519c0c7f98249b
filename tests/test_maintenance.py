"""Test the data persisted by the repair, backfill and housekeeping jobs, beyond their query results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from ledger_sync import EXPENSES, INVOICES, Tables, Warehouse, merge_staged
from ledger_sync.plans import queries
from ledger_sync.plans.housekeeping import (
    compact_log,
    mark_duplicates,
    remove_duplicates,
    restore_log,
    apply_soft_delete,
    soft_delete,
)
from ledger_sync.plans.repair import (
    attempt_repairs,
    get_repaired_rows,
    get_unrepaired_rows,
)
from tests.awkward_tables import generate_edge_case_tables
from tests.support import JUNE, to_multiset, make_df, staged, values, write_tables


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> Tables:
    return Tables(
        spark,
        write_tables(
            tmp_path_factory.mktemp("tables"), **generate_edge_case_tables(seed=2)
        ),
    )


def test_repaired_rows_can_be_merged_and_unrepaired_rows_are_unchanged(
    spark, warehouse
):
    repairable = staged(
        1,
        id=1,
        subtotal="1 250,50",
        issued_on="5.1.2024T10:00",
        variable_symbol="VS007",
    )
    rows = [
        repairable,
        repairable,
        staged(2, id=2, subtotal="1,5", variable_symbol="VS"),
        staged(3, id=3, subtotal=" 7 "),
    ]
    attempts = attempt_repairs(make_df(spark, INVOICES.staging_schema, rows), INVOICES)

    assert values(
        get_unrepaired_rows(attempts, INVOICES),
        "id",
        "subtotal",
        "variable_symbol",
        "failed_fields",
    ) == [("2", "1,5", "VS", "variable_symbol")]
    ledger = warehouse.ledger(INVOICES)
    merge_staged(ledger, get_repaired_rows(attempts, INVOICES))
    assert values(ledger.read(), "subtotal", "issued_on", "variable_symbol") == [
        (Decimal("1250.5"), date(2024, 1, 5), 7)
    ]


def test_log_compaction_round_trips(tables):
    raw = tables.raw_log()
    bodies, occurrences = compact_log(raw)
    assert bodies.count() < raw.count()
    assert values(restore_log(bodies, occurrences)) == values(raw)


def test_deduplication_archives_removed_rows_and_leaves_no_duplicates(
    spark, tables, warehouse
):
    queries.ledger_dedupe(spark, tables.folder, warehouse.root)
    ledger = warehouse.ledger(INVOICES)
    deduped_df = ledger.read()
    archived_df = ledger.archive.read()

    assert (
        set()
        < set(values(archived_df, "kept_id"))
        <= set(values(deduped_df, "invoice_id"))
    )
    assert values(deduped_df.union(archived_df.drop("kept_id"))) == values(
        tables.ledger(INVOICES)
    )
    assert not any(values(mark_duplicates(deduped_df, INVOICES), "removed"))


def test_tag_backfill_persists_changes_and_preserves_other_columns(
    spark, tables, warehouse
):
    result = queries.backfill_tags(spark, tables.folder, warehouse.root)
    stored_df = warehouse.ledger(INVOICES).read()
    updated_columns = ["tags", "upd_dt", "upd_by"]
    assert set(values(result, "outcome")) == {"changed", "same", "too_wide", "not_seen"}
    assert values(stored_df, "invoice_id", *updated_columns) == values(
        result, "invoice_id", *updated_columns
    )
    assert values(stored_df.drop(*updated_columns)) == values(
        tables.ledger(INVOICES).drop(*updated_columns)
    )


def test_currency_backfill_persists_full_ledger(spark, tables, tmp_path):
    queries.backfill_currency(spark, tables.folder, str(tmp_path))
    stored_df = Warehouse(spark, str(tmp_path)).saved("expense_currencies", "ledger")
    assert "currency" in stored_df.columns
    assert to_multiset(
        stored_df.select(*EXPENSES.ledger_schema).collect()
    ) == to_multiset(tables.ledger(EXPENSES).collect())


def test_soft_delete_preserves_earlier_deletions_and_is_idempotent(spark):
    rows = [
        {"expense_id": 1, "id_source": 7, "del_flg": "N", "crtd_by": "ann"},
        {"expense_id": 2, "id_source": 7, "del_flg": "Y", "deletion_type": "manual"},
        {"expense_id": 3, "id_source": 8},
        {"expense_id": 4},
    ]
    delete_keys = make_df(spark, {"id_source": "bigint"}, [(7,), (7,), (9,), (None,)])
    result = soft_delete(
        make_df(spark, EXPENSES.ledger_schema, rows),
        delete_keys,
        "vanished",
        JUNE,
        "cleanup",
    ).drop("retired")
    assert values(
        result,
        "expense_id",
        "deletion_type",
        "del_flg",
        "deleted_dt",
        "upd_by",
        "crtd_by",
    ) == [
        (1, "vanished", "Y", JUNE, "cleanup", "ann"),
        (2, "manual", "Y", None, None, None),
        (3, None, None, None, None, None),
        (4, None, None, None, None, None),
    ]
    assert values(
        soft_delete(result, delete_keys, "again", JUNE + timedelta(1), "other").drop(
            "retired"
        )
    ) == values(result)


def test_housekeeping_rewrites_only_affected_month_partitions(spark, warehouse):
    def get_row_versions() -> list:
        return values(ledger.read_with_layout(), "expense_id", "del_flg", "version")

    rows = [
        {"expense_id": month, "id_source": key, "issued_on": date(2025, month, 1)}
        for month, key in enumerate([7, 7, 8, 9], 1)
    ]
    ledger = warehouse.ledger(EXPENSES)
    ledger.overwrite(make_df(spark, EXPENSES.ledger_schema, rows))

    remove_duplicates(ledger)
    assert get_row_versions() == [(1, None, 0), (3, None, 0), (4, None, 0)]
    apply_soft_delete(
        ledger, make_df(spark, {"id_source": "bigint"}, [(8,)]), "vanished", JUNE
    )
    remove_duplicates(ledger)
    assert get_row_versions() == [(1, None, 0), (3, "Y", 2), (4, None, 0)]
    assert values(ledger.archive.read(), "expense_id", "kept_id") == [(2, 1)]
