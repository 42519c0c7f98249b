import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ledger_sync import (
    INVOICES,
    LoadOptions,
    Tables,
    Warehouse,
    compact_ledger,
    merge_staged,
)
from ledger_sync.cli import discover_queries
from ledger_sync.session import materialize, get_shared_dir, temporary_tables
from ledger_sync.sources.files import glob, locate
from ledger_sync.sources.store import LogTable, SnapshotTable, Store
from tests.support import get_executed_plan, make_df, staged, values, write_tables

NUMBERS_SCHEMA = {"n": "bigint"}

ISSUE_DATES = [
    date(2025, 1, 31),
    date(2025, 2, 1),
    date(2025, 3, 1),
    date(2025, 3, 9),
    None,
]
EXISTING_INVOICES = [
    {
        "invoice_id": row_id,
        "id_source": row_id,
        "your_name": "A",
        "issued_on": issued_on,
    }
    for row_id, issued_on in enumerate(ISSUE_DATES, 1)
]


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "a store"))


@pytest.fixture
def ledger(spark, warehouse):
    ledger = warehouse.ledger(INVOICES)
    ledger.overwrite(make_df(spark, INVOICES.ledger_schema, EXISTING_INVOICES))
    return ledger


def test_commit_appends_to_log_and_overwrites_snapshot(spark, store):
    log = LogTable(store, "log", NUMBERS_SCHEMA)
    snapshot = SnapshotTable(store, "snapshot", NUMBERS_SCHEMA)
    assert values(log.read()) == values(snapshot.read()) == []
    for version in (9, 10):
        df = make_df(spark, NUMBERS_SCHEMA, [(version,)])
        store.commit(log.writing(df), snapshot.writing(df), version=version)
    assert values(log.read(), "n") == [9, 10]
    assert values(snapshot.read(), "n") == [10]
    assert values(snapshot.overwrite(make_df(spark, NUMBERS_SCHEMA))) == []


def test_failed_write_aborts_entire_commit(spark, store):
    first = SnapshotTable(store, "first", NUMBERS_SCHEMA)
    second = SnapshotTable(store, "second", NUMBERS_SCHEMA)
    first.overwrite(make_df(spark, NUMBERS_SCHEMA, [(1,)]))
    failing_df = spark.range(1).select(
        F.raise_error("disk full").cast("bigint").alias("n")
    )
    with pytest.raises(Exception, match="disk full"):
        store.commit(
            first.writing(make_df(spark, NUMBERS_SCHEMA, [(2,)])),
            second.writing(failing_df),
        )
    assert values(first.read(), "n") == [1]
    assert values(first.overwrite(first.read().selectExpr("n + 2 AS n")), "n") == [3]


def test_commit_rejects_existing_version(spark, store):
    log = LogTable(store, "log", NUMBERS_SCHEMA)
    log.append(make_df(spark, NUMBERS_SCHEMA, [(1,)]))
    with pytest.raises(FileExistsError):
        store.commit(log.writing(make_df(spark, NUMBERS_SCHEMA, [(2,)])), version=0)
    assert values(log.read(), "n") == [1]


def test_commit_fails_on_concurrent_version_conflict(spark, store, monkeypatch):
    def rename_after_concurrent_commit(src, dst) -> bool:
        Path(dst.toString()).mkdir()
        return bool(shutil.move(src.toString(), dst.toString()))

    def locate_with_conflict(session, path):
        fs, hadoop_path = locate(session, path)
        return (
            SimpleNamespace(exists=fs.exists, rename=rename_after_concurrent_commit),
            hadoop_path,
        )

    log = LogTable(store, "log", NUMBERS_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(
        FileExistsError, match="another job"
    ):
        patch.setattr("ledger_sync.sources.files.locate", locate_with_conflict)
        store.commit(log.writing(make_df(spark, NUMBERS_SCHEMA, [(1,)])), version=0)
    assert values(log.read()) == []


def test_read_period_prunes_month_partitions(ledger):
    for month in ("2025-01", "none"):
        for file in Path(ledger.store.root).glob(f"*/*/issued_month={month}/*.parquet"):
            file.write_text("spoiled on purpose, so that reading this file fails")
    assert values(
        ledger.read_period(date(2025, 2, 1), date(2025, 3, 1)), "invoice_id"
    ) == [2, 3]


def test_lookup_filter_is_pushed_down(ledger, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    result_df = ledger.lookup(5, "A")
    assert values(result_df, "invoice_id") == [5]
    assert "EqualTo(id_source,5)" in get_executed_plan(result_df)


def test_merge_rewrites_only_affected_partitions_and_can_empty_one(spark, ledger):
    before = ledger.month_folders()
    updated_row = staged(1, id=1, your_name="A", issued_on="2025-03-20")
    merge_staged(
        ledger,
        make_df(spark, INVOICES.staging_schema, [updated_row]),
        LoadOptions("loader"),
    )

    after = ledger.month_folders()
    assert {month for month in after if after[month] == before[month]} == {
        "2025-02",
        "none",
    }
    assert values(ledger.read_with_layout(), "issued_month", "invoice_id") == [
        ("2025-02", 2),
        ("2025-03", 1),
        ("2025-03", 3),
        ("2025-03", 4),
        ("none", 5),
    ]


def merge_invoice(spark, ledger, id_source: int, issued_on: str) -> None:
    row = staged(id_source, id=id_source, your_name="A", issued_on=issued_on)
    merge_staged(
        ledger,
        make_df(spark, INVOICES.staging_schema, [row, staged(0, id=0, subtotal="-")]),
    )


def test_compaction_retains_latest_versions_with_constant_file_count(
    spark, ledger, tmp_path
):
    file_counts = []
    for merge_count in (2, 3):
        for _ in range(merge_count - 1):
            merge_invoice(spark, ledger, 9, "2025-04-01")
        merge_invoice(spark, ledger, 9, "2025-05-01")
        compacted = compact_ledger(
            ledger, Store(spark, str(tmp_path / f"after {merge_count} more")), keep=2
        )
        file_counts.append(len(list(Path(compacted.store.root).rglob("*"))))
    assert file_counts[0] == file_counts[1] and compacted.store.versions() == [4, 5]
    assert all(
        values(compacted.as_of(version).read()) == values(ledger.as_of(version).read())
        for version in (4, 5)
    )
    assert values(compacted.as_of(4).read()) != values(compacted.read())
    assert compacted.refused_rows.read().count() == 5 and compacted.last_id() == 6
    merge_invoice(spark, compacted, 10, "2025-01-01")
    assert values(compacted.lookup(10, "A"), "invoice_id") == [7]


def test_read_and_merge_do_not_scan_old_versions(spark, ledger, monkeypatch):
    merge_invoice(spark, ledger, 9, "2025-04-01")
    patterns = []
    monkeypatch.setattr(
        "ledger_sync.sources.files.glob",
        lambda *args: patterns.append(args[1]) or glob(*args),
    )
    monkeypatch.setattr("ledger_sync.operators.ids.largest_id", None)
    merge_invoice(spark, ledger, 10, "2025-04-01")
    assert values(ledger.read(), "invoice_id") == [1, 2, 3, 4, 5, 6, 7]
    assert {pattern for pattern in patterns if "version=*" in pattern} == {
        f"{ledger.store.root}/version=*/"
    }


@pytest.mark.parametrize(
    "name",
    ["backfill_tags", "ledger_dedupe", "raw_log_compaction", "stream_latest_token"],
)
def test_job_with_stored_output_cleans_up_intermediate_tables(
    spark, data_root, tmp_path, name
):
    before = set(glob(spark, f"{get_shared_dir(spark)}/{{table,stream}}-*"))
    assert (
        discover_queries()[name](
            spark, str(data_root / "sf0.001"), str(tmp_path)
        ).count()
        > 0
    )
    assert set(glob(spark, f"{get_shared_dir(spark)}/{{table,stream}}-*")) == before


def test_ledger_overwrite_drops_stale_partitions(ledger):
    ledger.overwrite(ledger.read().filter("invoice_id = 3"))
    assert values(ledger.read(), "invoice_id") == [3]


def test_warehouse_extends_initial_tables_without_modifying_them(spark, tmp_path):
    folder = write_tables(tmp_path / "old", invoice_ledger=EXISTING_INVOICES)
    original_contents = {file: file.read_bytes() for file in Path(folder).iterdir()}
    ledger = Warehouse.continuing(Tables(spark, folder), str(tmp_path / "new")).ledger(
        INVOICES
    )
    rows = [staged(1, id=9, your_name="A"), staged(2, id=10, subtotal="1,5")]
    merge_staged(ledger, make_df(spark, INVOICES.staging_schema, rows))

    assert values(ledger.read(), "invoice_id", "id_source")[-2:] == [(5, 5), (6, 9)]
    assert values(ledger.refused_rows.read(), "id", "subtotal", "failed_fields") == [
        ("10", "1,5", "subtotal")
    ]
    assert {
        file: file.read_bytes() for file in Path(folder).iterdir()
    } == original_contents


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_temporary_tables_deletes_only_tables_created_in_context(spark):
    outer_df = materialize(spark.range(3))
    before = glob(spark, f"{get_shared_dir(spark)}/table-*")
    with temporary_tables():
        assert materialize(outer_df).count() == 3
    assert glob(spark, f"{get_shared_dir(spark)}/table-*") == before
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
