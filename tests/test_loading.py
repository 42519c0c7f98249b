from datetime import timedelta

import pytest
from pyspark import TaskContext

from ledger_sync import EXPENSES, INVOICES, LoadOptions, Tables, Warehouse, load_pages
from ledger_sync.operators.validate import TOO_DEEP_MARKER
from ledger_sync.plans import loading
from ledger_sync.plans.loading import rebuild, get_stopped_accounts
from ledger_sync.sources import files
from tests.support import JUNE, page, raw_log, values

# The invalid date is synthetic and makes the page fail validation.
BAD_PAGE = page(
    2,
    [
        {"id": 2, "your_name": "A"},
        {"id": 3, "your_name": "A", "issued_on": "2024-02-30"},
    ],
)


@pytest.fixture
def raw(spark):
    return raw_log(
        spark,
        page(1, [{"id": 1, "your_name": "A"}, {"id": 10}]),
        BAD_PAGE,
        page(3, [{"id": 3, "your_name": "A"}, {"id": 1, "your_name": "A"}]),
        page(4, [{"id": 4, "your_name": "B"}], account="brno"),
        page(5, [{"id": 5}], resource="expenses"),
    )


@pytest.fixture
def ledger(warehouse):
    return warehouse.ledger(INVOICES)


def test_stopped_load_resumes_without_reapplying_pages(ledger, raw):
    load_pages(ledger, raw, LoadOptions("first"), on_error="stop")
    assert values(ledger.read(), "id_source") == [1, 4, 10]
    assert values(get_stopped_accounts(ledger)) == [("acme", 1, 2)]

    load_pages(ledger, raw, LoadOptions("again"), on_error="stop")
    assert values(ledger.read(), "id_source") == [1, 4, 10]
    assert values(get_stopped_accounts(ledger)) == [("acme", 1, 2)]

    load_pages(ledger, raw, LoadOptions("second"), on_error="skip_page")
    assert values(ledger.read(), "invoice_id", "id_source", "upd_by") == [
        (1, 1, "first"),
        (2, 10, "first"),
        (3, 4, "first"),
        (4, 3, "second"),
    ]
    assert values(get_stopped_accounts(ledger)) == []
    assert values(ledger.quarantined_pages.read()) == [
        (*BAD_PAGE.values(), "issued_on")
    ]

    versions = ledger.store.versions()
    load_pages(ledger, raw, LoadOptions("third"), on_error="skip_page")
    assert ledger.store.versions() == versions


def test_crash_before_commit_leaves_ledger_and_progress_unchanged(
    ledger, raw, monkeypatch
):
    def fail_rename(*_):
        raise OSError("lost the connection")

    load_pages(ledger, raw.filter("import_id = 1"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "rename", fail_rename)
        load_pages(ledger, raw, on_error="skip_page")
    assert values(ledger.read(), "id_source") == [1, 10]
    assert values(ledger.progress.read()) == [("acme", 1, None)]

    load_pages(ledger, raw, on_error="skip_page")
    assert values(ledger.read(), "id_source") == [1, 3, 4, 10]
    assert values(ledger.quarantined_pages.read(), "import_id") == [2]


def test_task_retries_do_not_lose_or_duplicate_rows(ledger, raw):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost the executor")

    load_pages(
        ledger,
        raw.repartition(2).mapInArrow(fail_on_first_attempt, raw.schema),
        on_error="skip_page",
    )
    assert values(ledger.read(), "invoice_id", "id_source") == [
        (1, 1),
        (2, 10),
        (3, 3),
        (4, 4),
    ]


def test_concurrent_load_that_commits_second_fails(ledger, raw, monkeypatch):
    original_plan_merge = loading.plan_merge

    def plan_after_concurrent_load(*args):
        monkeypatch.undo()
        load_pages(ledger, raw)
        return original_plan_merge(*args)

    monkeypatch.setattr(loading, "plan_merge", plan_after_concurrent_load)
    with pytest.raises(FileExistsError, match="another job"):
        load_pages(ledger, raw)
    assert values(ledger.read(), "id_source") == [1, 4, 10]


def test_rebuild_stops_before_cutoff_and_requires_empty_ledger(ledger, raw):
    rebuild(ledger, raw, JUNE + timedelta(minutes=4))
    assert values(ledger.read(), "invoice_id", "id_source") == [(1, 1), (2, 10), (3, 3)]
    with pytest.raises(ValueError, match="empty ledger"):
        rebuild(ledger, raw, JUNE)


def test_rejects_unknown_on_error_mode(ledger, raw):
    with pytest.raises(ValueError, match="on_error"):
        load_pages(ledger, raw, on_error="ignore")


def test_quarantines_too_deeply_nested_page_but_not_truncated_page(spark, ledger):
    def make_nested_json(depth: int) -> str:
        return f'[{{"id": {depth}, "your_name": "A", "note": "]]", "lines": {"[" * depth}{"]" * depth}}}]'

    raw = raw_log(
        spark,
        page(1, make_nested_json(1100)),
        page(2, make_nested_json(1100)[:-5]),
        page(3, make_nested_json(50)),
    )
    load_pages(ledger, raw, on_error="skip_page")
    assert values(ledger.quarantined_pages.read(), "import_id", "failed_fields") == [
        (1, TOO_DEEP_MARKER)
    ]
    assert values(ledger.read(), "id_source") == [50]


@pytest.mark.parametrize("entity", [INVOICES, EXPENSES], ids=lambda entity: entity.name)
def test_recovery_matches_full_replay(spark, data_root, entity):
    tables = Tables(spark, str(data_root / "sf0.01"))
    recovered, replayed = (
        Warehouse.continuing(tables).ledger(entity) for _ in range(2)
    )
    loading.load_by_runs(recovered, tables.raw_log())
    assert recovered.passed_over.read().count() > 0
    for _ in range(2):
        loading.recover_pages(recovered, tables.raw_log())
    load_pages(replayed, tables.raw_log(), on_error="skip_page")

    columns = [*entity.key, *entity.payload, *entity.local_columns]
    assert values(recovered.read(), *columns) == values(replayed.read(), *columns)
    assert values(recovered.quarantined_pages.read()) == values(
        replayed.quarantined_pages.read()
    )
    assert recovered.store.versions() == [0, 1]
