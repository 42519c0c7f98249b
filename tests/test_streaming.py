"""Tests for streaming restarts and batch replay. Tokens and malformed response bodies are synthetic."""

from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ledger_sync import EXPENSES, INVOICES, schemas
from ledger_sync.streaming.invoices import OpenReceivables, StatusEvents
from ledger_sync.streaming.ledgers import LedgerSync
from ledger_sync.streaming.pages import FeedHealthMonitor, PageRouter
from ledger_sync.streaming.tokens import TokenTracker
from tests.support import JUNE, make_df, page, raw_log, staged, values


def fail_before_checkpoint_commit(job, stream) -> None:
    """Fail a job after it writes a batch but before Spark commits the checkpoint, forcing a replay on restart."""
    original_process = job.process

    def process_and_crash(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise OSError("lost the connection")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the connection"
    ):
        patch.setattr(job, "process", process_and_crash)
        job.start(stream).awaitTermination()


def process_batches_twice(spark, job, schema, *batches) -> None:
    """Process each batch twice with the same batch ID to simulate a replay."""
    for batch_id, rows in enumerate(batches):
        for _ in range(2):
            job.process(
                job.prepare(job.relevant(make_df(spark, schema, rows))), batch_id
            )


def test_ledger_sync_processes_raw_log_exactly_once_after_crash(spark, warehouse):
    ledger = warehouse.ledger(EXPENSES)
    log = warehouse.raw_log
    LedgerSync(ledger).start(log.read_stream()).awaitTermination()
    bodies = [
        [{"id": 1, "number": "old"}, {"number": "keyless"}],
        [{"id": "x"}],
        [{"id": 2}, {"id": 1, "number": "new"}],
    ]
    pages = [page(i, body, resource="expenses") for i, body in enumerate(bodies, 1)]

    log.append(raw_log(spark, *pages[:2]))
    fail_before_checkpoint_commit(LedgerSync(ledger), log.read_stream())
    log.append(raw_log(spark, pages[2]))
    LedgerSync(ledger).start(log.read_stream()).awaitTermination()

    assert values(ledger.read(), "expense_id", "id_source", "num") == [
        (1, 1, "new"),
        (2, None, "keyless"),
        (3, 2, None),
    ]
    assert values(ledger.quarantined_pages.read(), "import_id", "failed_fields") == [
        (2, "id")
    ]


def test_batches_are_merged_with_adaptive_execution(spark, warehouse, monkeypatch):
    job = LedgerSync(warehouse.ledger(INVOICES))
    aqe_settings = []
    aqe_key = "spark.sql.adaptive.enabled"
    monkeypatch.setattr(
        job,
        "commit",
        lambda batch_df, _: aqe_settings.append(
            batch_df.sparkSession.conf.get(aqe_key)
        ),
    )
    warehouse.raw_log.append(raw_log(spark, page(1, "[]")))
    job.catch_up(warehouse.raw_log)
    assert aqe_settings == ["true"]


def test_hourly_counts_recover_from_crash_and_include_late_pages(spark, warehouse):
    job = FeedHealthMonitor(warehouse.store("health"))
    log = warehouse.raw_log
    log.append(raw_log(spark, page(1, "[1,2]"), page(60_000, "[]")))
    fail_before_checkpoint_commit(job, log.read_stream())
    log.append(raw_log(spark, page(60_001, None) | {"imported_at": JUNE}))
    job.start(log.read_stream()).awaitTermination()

    assert values(job.hours.read()) == [
        ("invoices", JUNE, 2, 0, 1, 2, 5),
        ("invoices", JUNE + timedelta(hours=1000), 1, 1, 0, 0, 2),
    ]


def test_hourly_counts_compute_each_page_once(spark, warehouse):
    job = FeedHealthMonitor(warehouse.store("health"))
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    pages_df = job.prepare(
        raw_log(spark, page(1, "[1,2]"), page(2, "[]"), page(60_000, None))
    )
    job.commit(
        pages_df.mapInArrow(count_rows, pages_df.schema), job.store.noting("batch", {})
    )
    assert values(job.hours.read(), "pages") == [1, 2] and row_counter.value == 3


def test_catch_up_is_incremental_without_copying_and_rejects_out_of_order_rows(
    spark, warehouse
):
    job = FeedHealthMonitor(warehouse.store("health"))
    log = warehouse.raw_log
    log.append(raw_log(spark, *(page(import_id, "[]") for import_id in (1, 2, 50))))
    job.catch_up(log, slices=2)
    assert sorted(path.name for path in Path(job.store.root).iterdir()) == [
        "version=0",
        "version=1",
    ]
    log.append(raw_log(spark, page(51, "[]")))
    job.catch_up(log)
    assert values(job.hours.read(), "pages") == [4]
    log.append(raw_log(spark, page(3, "[]")))
    with pytest.raises(ValueError, match="already processed"):
        job.catch_up(log)


@pytest.mark.parametrize("live", [False, True])
def test_large_backlog_is_processed_in_bounded_chunks_and_resumes_after_crash(
    spark, warehouse, monkeypatch, live
):
    job = FeedHealthMonitor(warehouse.store("health"))
    log = warehouse.raw_log
    chunk_sizes = []
    log.append(
        raw_log(spark, *(page(i**3, "[]") | {"imported_at": JUNE} for i in range(40)))
    )
    original_commit = job.commit

    def commit_and_crash_once(chunk_df, progress):
        original_commit(chunk_df, progress)
        chunk_sizes.append(chunk_df.count())
        if len(chunk_sizes) == 2:
            raise OSError("lost the connection")

    def run_job():
        return (
            job.start(log.read_stream()).awaitTermination()
            if live
            else job.catch_up(log, slices=1)
        )

    monkeypatch.setattr(job, "step_rows", 10)
    monkeypatch.setattr(job, "commit", commit_and_crash_once)
    with pytest.raises(StreamingQueryException, match="lost the connection"):
        run_job()
    run_job()
    assert chunk_sizes == [10] * 4 and values(job.hours.read(), "pages") == [40]


def test_page_routing_is_idempotent_and_preserves_all_fields(spark, warehouse):
    job = PageRouter(warehouse.store("router"))
    pages = [
        page(1, [{"id": 1, "iban": "X1"}, None]),
        page(2, [{"id": 1}, {"subtotal": "-"}]),
        page(3, '{"error":"x"}', resource="expenses"),
        page(4, [{"id": 1, "description": "Rent"}], resource="expenses"),
        page(5, "<html>", resource="subjects"),
    ]
    process_batches_twice(spark, job, schemas.RAW_LOG, pages)

    assert values(job.staging[INVOICES].read(), "pos", "iban") == [(0, "X1"), (1, None)]
    assert values(job.staging[EXPENSES].read(), "description") == ["Rent"]
    assert values(job.quarantine.read(), "import_id", "response_json", "reason") == [
        (2, pages[1]["response_json"], "refused"),
        (3, pages[2]["response_json"], "not_array"),
    ]
    assert values(job.outcomes())[-1] == (5, "ignored", None, 0)


def test_late_token_success_is_ordered_between_failures_by_event_time(spark, warehouse):
    def make_response(response_id, offset_seconds, body=None):
        return response_id, "acme", body, JUNE + timedelta(seconds=offset_seconds)

    job = TokenTracker(warehouse.store("tokens"))
    late_success = make_response(4, 15, '{"access_token":"made-up"}')
    failures = [make_response(1, 10), make_response(2, 20), make_response(3, 30)]
    process_batches_twice(
        spark,
        job,
        schemas.TOKEN_RESPONSES,
        failures,
        [late_success, make_response(5, 5)],
    )
    assert values(job.newest_tokens()) == [("acme", 3, None, 5, 4, 2)]


def test_status_events_continue_when_page_is_split_across_batches(spark, warehouse):
    job = StatusEvents(warehouse.store("events"))
    rows = [
        staged(1, pos, id=7, status=status)
        for pos, status in enumerate(["open", "paid", "paid", None, "open"])
    ]
    process_batches_twice(spark, job, INVOICES.staging_schema, rows[:2], rows[2:] * 2)
    assert values(job.events.read(), "event_no", "old_status", "new_status") == [
        (1, None, "open"),
        (2, "open", "paid"),
        (3, "paid", "open"),
    ]


def test_status_events_ignore_duplicates_across_batches_and_keep_one_state_row(
    spark, warehouse
):
    job = StatusEvents(warehouse.store("events"))
    first, second, third = (
        staged(1, pos, id=7, status=status)
        for pos, status in enumerate(["open", "paid", "paid"])
    )
    process_batches_twice(
        spark,
        job,
        INVOICES.staging_schema,
        [first, second],
        [first],
        [third],
        [first, second],
    )
    assert values(job.events.read(), "event_no", "new_status") == [
        (1, "open"),
        (2, "paid"),
    ]
    assert values(job.statuses.read(), "pos", "status", "event_no") == [(2, "paid", 2)]


def test_open_receivables_retract_superseded_versions_and_ignore_stale_updates(
    spark, warehouse
):
    def make_row(import_id, id_source, status, currency):
        return staged(
            import_id,
            id=id_source,
            status=status,
            currency=currency,
            remaining_amount="10.5",
        )

    job = OpenReceivables(warehouse.store("receivables"))
    first_batch = [
        make_row(2, 1, "open", "czk"),
        make_row(3, 2, "open", "EUR"),
        make_row(4, 3, "open", None),
    ]
    second_batch = [
        make_row(5, 1, "paid", "czk"),
        make_row(6, 2, "overdue", "usd"),
        make_row(1, 3, "paid", None),
    ]
    process_batches_twice(
        spark, job, INVOICES.staging_schema, first_batch, second_batch
    )
    balance = Decimal("10.5")
    assert values(job.totals.read()) == [
        ("acme", "USD", 1, balance, balance),
        ("acme", "unknown", 1, balance, 0),
    ]
    assert values(job.balances.read(), "id_source", "import_id") == [
        (1, 5),
        (2, 6),
        (3, 4),
    ]
