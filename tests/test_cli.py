"""CLI tests that stub the service with local files. The token is a dummy value."""

import json

import pyarrow.parquet as pq
import pytest

from ledger_sync import INVOICES, Warehouse, schemas
from ledger_sync.cli import main
from tests.support import make_arrow_table, page, raw_log, values, write_tables


@pytest.fixture
def tables(tmp_path) -> str:
    bodies = [
        [{"id": 1, "your_name": "A"}],
        [{"id": 2, "subtotal": "-"}],
        [{"id": 3, "your_name": "A"}],
    ]
    return write_tables(
        tmp_path / "tables",
        api_accounts=[("acme",)],
        api_pages=[
            (str(page_number), "acme", "invoices", page_number, 200, json.dumps(body))
            for page_number, body in enumerate(bodies, 1)
        ],
        token_log=[{"token_id": 1, "token": "made-up", "account": "acme"}],
    )


@pytest.fixture
def stored(warehouse, tables) -> list[str]:
    return [
        "--warehouse",
        warehouse.root,
        "--start-from",
        tables,
        "--actor",
        "ann",
        "--resource",
        "invoices",
    ]


@pytest.fixture
def recorded(tables) -> list[str]:
    return [
        "--accounts",
        f"{tables}/api_accounts.parquet",
        "--recorded",
        f"{tables}/api_pages.parquet",
    ]


def test_sync_and_replay_fail_until_invalid_page_is_skipped(
    warehouse, stored, recorded, capsys
):
    assert main(["sync", *stored, *recorded]) == 1
    assert "invoices: 1 refused" in capsys.readouterr().err
    assert main(["replay", *stored]) == 1
    assert main(["replay", *stored, "--on-error", "skip_page"]) == 0
    assert values(warehouse.ledger(INVOICES).read(), "id_source", "crtd_by") == [
        (1, "ann"),
        (3, "ann"),
    ]


def test_follow_streams_downloaded_pages_into_ledger(warehouse, stored, recorded):
    assert main(["download", *stored, *recorded]) == 0
    assert main(["follow", *stored]) == 0
    assert values(warehouse.ledger(INVOICES).read(), "id_source") == [1, 3]


def test_download_with_failures_saves_report_and_exits_nonzero(
    warehouse, stored, recorded, tables, capsys
):
    pq.write_table(
        make_arrow_table(schemas.ACCOUNTS, [("acme",), ("brno",)]),
        f"{tables}/api_accounts.parquet",
    )
    assert main(["download", *stored, *recorded]) == 1
    assert "invoices: 1 no_token" in capsys.readouterr().err
    report = warehouse.saved("download", "report")
    assert values(report, "outcome", "pages_landed") == [
        ("complete", 3),
        ("no_token", 0),
    ]


def test_compact_preserves_ledger_rows_and_progress(
    spark, warehouse, stored, recorded, tmp_path
):
    main(["sync", *stored, *recorded])
    original = warehouse.ledger(INVOICES)
    compacted = Warehouse(spark, str(tmp_path / "compacted")).ledger(INVOICES)
    assert (
        main(
            [
                "compact",
                "--resource",
                "invoices",
                "--ledger",
                original.store.root,
                "--out",
                compacted.store.root,
            ]
        )
        == 0
    )
    assert values(compacted.read()) == values(original.read()) and values(
        compacted.progress.read()
    ) == [("acme", 1, 2)]


def test_tokens_are_fetched_from_service(warehouse, tmp_path):
    (tmp_path / "oauth").mkdir()
    (tmp_path / "oauth" / "token").write_text('{"access_token":"made-up"}')
    pq.write_table(
        make_arrow_table(schemas.CREDENTIALS, [("acme", "id", "secret")]),
        tmp_path / "credentials.parquet",
    )
    service_args = [
        "--base-url",
        tmp_path.as_uri(),
        "--credentials",
        str(tmp_path / "credentials.parquet"),
    ]
    assert main(["tokens", "--warehouse", warehouse.root, *service_args]) == 0
    assert values(warehouse.token_log.read(), "account", "token") == [
        ("acme", "made-up")
    ]


def test_named_query_writes_result(spark, tables, tmp_path):
    assert (
        main(
            [
                "query",
                "latest_token",
                "--tables",
                tables,
                "--out",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert values(
        spark.read.parquet(str(tmp_path / "result")), "account", "outcome"
    ) == [("acme", "ok")]


def test_named_job_writes_tables_to_specified_warehouse(warehouse, tables, tmp_path):
    path_args = [
        "--tables",
        tables,
        "--out",
        str(tmp_path / "result"),
        "--warehouse",
        warehouse.root,
    ]
    assert main(["query", "land_raw", *path_args]) == 0
    assert values(warehouse.raw_log.read(), "import_id") == [1, 2, 3]


def test_point_in_time_rebuild_does_not_modify_live_ledger(
    spark, warehouse, stored, tmp_path
):
    warehouse.raw_log.append(
        raw_log(
            spark,
            *(
                page(import_id, [{"id": import_id, "your_name": "A"}])
                for import_id in (1, 2)
            ),
        )
    )
    audit_warehouse = Warehouse(spark, str(tmp_path / "audit"))
    assert (
        main(
            [
                "rebuild",
                *stored,
                "--as-of",
                "2025-06-01T02:02+02:00",
                "--out",
                audit_warehouse.root,
            ]
        )
        == 0
    )
    assert values(audit_warehouse.ledger(INVOICES).read(), "id_source") == [1]
    assert values(warehouse.ledger(INVOICES).read()) == []
