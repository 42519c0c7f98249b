"""Skew handling: regular keys are shuffled once, and hot keys are split into blocks with the same result. All data is synthetic."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ledger_sync import EXPENSES, INVOICES, Tables
from ledger_sync.operators.sequences import split_hot_keys, with_previous
from ledger_sync.plans.duckdb_sql import INVOICE_HISTORY
from ledger_sync.plans.history import build_version_history
from ledger_sync.quality.duckdb_sql import ISSUER_RENAMES
from ledger_sync.quality.ledgers import issuer_renames
from tests.support import (
    JUNE,
    to_multiset,
    get_executed_plan,
    make_df,
    run_sql,
    staged,
    values,
    write_tables,
)


def at_minute(minute: int) -> datetime:
    return JUNE + timedelta(minutes=minute)


def booking(
    row_id: int, id_source: int | None, your_name: str | None, **columns
) -> dict:
    return {
        "invoice_id": row_id,
        "id_source": id_source,
        "your_name": your_name,
        **columns,
    }


@pytest.mark.parametrize("hot_key", [0, None])
def test_isolates_hot_key_and_partitions_other_keys_evenly(spark, configure, hot_key):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(50_000).withColumn(
        "key", F.when(F.col("id") % 5 == 0, hot_key).otherwise(F.col("id"))
    )
    regular_df, hot_df = split_hot_keys(df, ["key"])
    assert (
        hot_df.filter(F.col("key").eqNullSafe(hot_key)).count() == 10_000
        and hot_df.count() < 11_000
    )
    assert values(regular_df.union(hot_df), "id") == list(range(50_000))
    assert (
        max(values(regular_df.groupBy(F.spark_partition_id()).count(), "count")) < 5_500
    )


@pytest.mark.parametrize("size", [0, 10, 1_000_000])
def test_uniform_keys_are_not_hot_at_any_table_size(spark, size):
    regular_df, hot_df = split_hot_keys(
        spark.range(size).selectExpr("id div 5 AS key"), ["key"]
    )
    assert (regular_df.count(), hot_df.count()) == (size, 0)


def test_history_of_regular_keys_uses_one_shuffle(spark, monkeypatch):
    # A checkpoint would truncate the lineage and hide upstream shuffles from the plan.
    monkeypatch.setattr("ledger_sync.plans.history.checkpoint", lambda df: df)
    rows = [
        staged(5000 * i, id=i % 7, your_name="A", subtotal=i // 10) for i in range(50)
    ]
    plan = get_executed_plan(
        build_version_history(make_df(spark, INVOICES.staging_schema, rows), INVOICES)
    )
    assert (
        plan.count("Exchange") == 1
        and "Join" not in plan
        and "HashAggregate" not in plan
    )


def test_hot_key_history_continues_across_blocks(spark, tmp_path):
    choice = random.Random(1).choice
    amounts = [1, 2, None]
    rows = [
        staged(
            3 * i, id=choice(["1", "01"]), your_name="A", subtotal=amounts[i // 900 % 3]
        )
        for i in range(6000)
    ]
    rows += [
        staged(9 * i, 1, id=2 + i % 300, your_name="A", tags=choice(["car", None]))
        for i in range(2000)
    ]
    folder = write_tables(tmp_path, invoice_staging=rows + rows[::7])
    history = build_version_history(Tables(spark, folder).staging(INVOICES), INVOICES)
    assert "Join" in get_executed_plan(history)
    assert to_multiset(history.collect()) == to_multiset(
        run_sql(folder, INVOICE_HISTORY)[1]
    )


@pytest.mark.parametrize("entity", [INVOICES, EXPENSES], ids=lambda entity: entity.name)
@pytest.mark.parametrize("copies", [0, 2, 1000])
def test_history_preserves_null_values_and_ignores_duplicates_and_null_keys(
    spark, entity, copies
):
    key = {"id": 1, "your_name": "A"}
    rows = [
        staged(0, **key) | {"import_id": None, "pos": None, "imported_at": None},
        staged(1, **key),
        staged(2, **key, num=""),
        staged(2, 1, **key, num=""),
        staged(3, your_name="A", num="no id"),
        staged(9000, **key) | {"imported_at": at_minute(1)},
        staged(9001, **key),
        staged(9001, **key) | {"imported_at": None},
    ]
    history = build_version_history(
        make_df(spark, entity.staging_schema, rows * copies), entity
    )
    expected = [
        (1, None, None, at_minute(2), 2),
        (2, "", at_minute(2), at_minute(1), 2),
        (3, None, at_minute(1), None, 3),
    ]
    assert values(history, "version", "num", "valid_from", "valid_to", "sightings") == (
        expected if copies else []
    )


def test_renames_shuffle_ledger_once_and_scan_only_renamed_invoices(spark, monkeypatch):
    rows = [*(booking(i, i % 25, "A") for i in range(50)), booking(9000, 3, "B")]
    ledger = make_df(spark, INVOICES.ledger_schema, rows)
    scanned_dfs = []
    monkeypatch.setattr(type(ledger), "checkpoint", lambda df: df)
    monkeypatch.setattr(
        "ledger_sync.quality.ledgers.with_previous",
        lambda *args: scanned_dfs.append(args[0]) or with_previous(*args),
    )
    assert values(issuer_renames(ledger)) == [("A", "B", 1, 0, None)]
    assert values(scanned_dfs[0], "id_source", "your_name") == [(3, "A"), (3, "B")]
    assert get_executed_plan(scanned_dfs[0]).count("Exchange") == 1


def test_hot_key_renames_are_tracked_across_blocks(spark, tmp_path):
    choice = random.Random(1).choice
    ledger = [
        booking(3 * i, 1, f"Name {i % 5000}", subtotal=i, crtd_dt=at_minute(i))
        for i in range(6000)
    ]
    ledger += [
        booking(9 * i + 1, 2 + i % 900, f"Name {choice(range(3))}", subtotal=i)
        for i in range(2000)
    ]
    folder = write_tables(tmp_path, invoice_ledger=ledger)
    renames = issuer_renames(Tables(spark, folder).ledger(INVOICES))
    assert to_multiset(renames.collect()) == to_multiset(
        run_sql(folder, ISSUER_RENAMES)[1]
    )


@pytest.mark.parametrize("copies", [0, 2, 1000])
def test_renames_preserve_null_values_and_ignore_duplicates_and_null_keys(
    spark, copies
):
    ledger = [
        *(
            booking(1, 1, "A"),
            booking(2, 1, None, subtotal=7),
            booking(3, 1, "A", subtotal=8),
        ),
        *(
            booking(9000, 1, "", subtotal=5),
            booking(9001, 1, "A"),
            booking(9002, 1, "a", crtd_dt=JUNE),
        ),
        *(booking(4, None, "A"), booking(5, None, "B")),
        *(booking(6, 2, "A"), booking(7, 2, "A")),
        *(booking(8, 3, "", subtotal=-2), booking(9, 3, "a")),
    ]
    renames = issuer_renames(make_df(spark, INVOICES.ledger_schema, ledger * copies))
    assert values(renames) == (
        [("", "a", 2, 3, JUNE), ("A", "", 1, 0, None)] if copies else []
    )
