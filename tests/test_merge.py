from datetime import datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledger_sync import EXPENSES, INVOICES
from ledger_sync.operators.audit import stamp_insert, stamp_update
from ledger_sync.operators.merge import upsert
from ledger_sync.operators.validate import get_valid_rows
from tests.support import JUNE, make_df, staged, values

EARLIER = datetime(2024, 1, 1)
COMPARED_COLUMNS = (
    "invoice_id",
    "id_source",
    "your_name",
    "num",
    "upd_dt",
    "upd_by",
    "crtd_dt",
    "crtd_by",
)

INVOICE = st.tuples(
    st.sampled_from([1, 2, 3, 4, 5, 6, None]),
    st.sampled_from(["A", "a", None]),
    st.sampled_from(["x", "y", None]),
)


def booked(invoices) -> list[dict]:
    """Build ledger rows from ``(id_source, your_name, num)`` with ids 10, 20, etc. Every third has a null creator."""
    return [
        dict(
            zip(
                COMPARED_COLUMNS,
                (10 * i, *invoice, EARLIER, "bob", EARLIER, "ann" if i % 3 else None),
            )
        )
        for i, invoice in enumerate(invoices, 1)
    ]


def make_staged_rows(invoices) -> list[dict]:
    """Build staged rows, three per page, with decreasing ``imported_at`` timestamps."""
    return [
        staged(i // 3, i % 3, id=id_source, your_name=name, num=num)
        | {"imported_at": JUNE - timedelta(seconds=1.5 * (i // 3))}
        for i, (id_source, name, num) in enumerate(invoices)
    ]


def run_upsert(spark, ledger, batch, entity=INVOICES, **options):
    ledger = (
        make_df(spark, entity.ledger_schema, ledger)
        if isinstance(ledger, list)
        else ledger
    )
    valid_df = get_valid_rows(
        make_df(spark, entity.staging_schema, batch).repartition(3), entity
    )
    return upsert(ledger, valid_df, entity, "loader", **options)


def merge_row_by_row(ledger: list[dict], batch: list[dict]) -> list[tuple]:
    ledger = [dict(row) for row in ledger]
    for row in batch:
        key = (row["id"] and int(row["id"]), row["your_name"])
        now = row["imported_at"].replace(microsecond=0)
        matches = [
            target
            for target in ledger
            if None not in key and (target["id_source"], target["your_name"]) == key
        ]
        if not matches:
            next_id = max((target["invoice_id"] for target in ledger), default=0) + 1
            matches = [
                dict(
                    zip(COMPARED_COLUMNS, (next_id, *key, None, None, None, now, None))
                )
            ]
            ledger += matches
        for target in matches:
            creator = target["crtd_by"] or "loader"
            target.update(num=row["num"], upd_dt=now, upd_by=creator, crtd_by=creator)
    return [tuple(row[name] for name in COMPARED_COLUMNS) for row in ledger]


@pytest.mark.parametrize(
    "before, batch, after",
    [
        pytest.param(
            [],
            [(1, "A", "x"), (1, "A", "y")],
            [(1, 1, "A", "y")],
            id="last-arrival-wins",
        ),
        pytest.param(
            [(1, "A", "x")],
            [(1, "A", None)],
            [(10, 1, "A", None)],
            id="null-overwrites",
        ),
        pytest.param(
            [(1, "A", "x")],
            [(1, "B", "x")],
            [(10, 1, "A", "x"), (11, 1, "B", "x")],
            id="renamed-issuer",
        ),
        pytest.param(
            [(1, "A", "x"), (1, "A", "y")],
            [(1, "A", "z")],
            [(10, 1, "A", "z"), (20, 1, "A", "z")],
            id="repeated-key",
        ),
        pytest.param(
            [(1, None, "x")],
            [(1, None, "x")] * 2,
            [(row_id, 1, None, "x") for row_id in (10, 11, 12)],
            id="null-key",
        ),
    ],
)
def test_merge_rules(spark, before, batch, after):
    assert (
        values(
            run_upsert(spark, booked(before), make_staged_rows(batch)),
            *COMPARED_COLUMNS[:4]
        )
        == after
    )


def test_empty_batch_is_noop(spark):
    ledger = booked([(1, "A", "x"), (None, None, None), (2, "A", "y")])
    assert values(run_upsert(spark, ledger, []), *COMPARED_COLUMNS) == [
        tuple(row.values()) for row in ledger
    ]


@given(
    st.lists(INVOICE, max_size=12),
    st.lists(INVOICE, min_size=30, max_size=40),
    st.integers(1, 29),
)
def test_upsert_in_one_or_two_batches_matches_row_by_row_merge(
    spark, before, batch, split_at
):
    ledger = booked(before)
    rows = make_staged_rows(batch)
    expected = merge_row_by_row(ledger, rows)
    assert values(run_upsert(spark, ledger, rows[::-1]), *COMPARED_COLUMNS) == expected
    assert (
        values(
            run_upsert(
                spark, run_upsert(spark, ledger, rows[:split_at]), rows[split_at:]
            ),
            *COMPARED_COLUMNS
        )
        == expected
    )


def test_local_columns_are_preserved_on_update_and_null_on_insert(spark):
    local_fields = {
        "deletion_type": "manual",
        "del_flg": "Y",
        "deleted_dt": EARLIER,
        "client_checked_flg": "Y",
    }
    ledger = [{"expense_id": 5, "id_source": 7, "num": "old", **local_fields}]
    merged = run_upsert(
        spark,
        ledger,
        [staged(1, id="007", num="new"), staged(2, id=8, num="other")],
        EXPENSES,
    )
    assert merged.dtypes == list(EXPENSES.ledger_schema.items())
    assert values(merged, "expense_id", "num", *local_fields) == [
        (5, "new", *local_fields.values()),
        (6, "other", *[None] * 4),
    ]


def test_upd_by_can_record_actor_instead_of_creator(spark):
    merged = run_upsert(
        spark,
        booked([(1, "A", "x")]),
        make_staged_rows([(1, "A", "x")]),
        upd_by="actor",
    )
    assert values(merged, *COMPARED_COLUMNS[4:]) == [(JUNE, "loader", EARLIER, "ann")]
    with pytest.raises(ValueError, match="upd_by"):
        stamp_update(merged, F.col("upd_dt"), "loader", upd_by="nobody")


def test_creator_falls_back_to_actor_then_session_user(spark):
    df = make_df(
        spark,
        {"crtd_by": "string", "now": "timestamp_ntz"},
        [("ann", JUNE), (None, JUNE)],
    )
    user = spark.sparkContext.sparkUser()
    assert values(stamp_insert(df, F.col("now"), "bob"), "crtd_by", "upd_by") == [
        ("ann", "ann"),
        ("bob", "bob"),
    ]
    assert set(values(stamp_insert(df, F.col("now"), None), "crtd_by")) == {"ann", user}
