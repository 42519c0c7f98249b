"""Tests for the nightly load using recorded API responses. Tokens and malformed bodies are synthetic."""

import json
from datetime import timedelta

import pytest

from ledger_sync import (
    EXPENSES,
    INVOICES,
    Feed,
    IncompleteLoad,
    LoadOptions,
    RecordedService,
    Warehouse,
    load_pages,
    require_complete,
    schemas,
    sync,
    sync_everything,
)
from ledger_sync.plans.download import download
from ledger_sync.plans.landing import (
    land_pages,
    get_latest_downloads,
    append_token_log,
    reload_staging,
)
from ledger_sync.plans.loading import get_stopped_accounts
from tests.support import JUNE, make_df, page, raw_log, staged, values


def response(
    account: str,
    page_number: int,
    body,
    status: int | None = 200,
    resource: str = "invoices",
) -> tuple:
    body_text = json.dumps(body) if isinstance(body, list) else body
    return (
        f"{account}/{resource}/{page_number}",
        account,
        resource,
        page_number,
        status,
        body_text,
    )


def invoice(id_source: int, **fields) -> dict:
    return {"id": id_source, "your_name": "A", **fields}


def token_responses(spark, *accounts: str):
    rows = [
        (i, account, '{"access_token":"made-up"}', JUNE)
        for i, account in enumerate(accounts)
    ]
    return make_df(spark, schemas.TOKEN_RESPONSES, rows)


class CountingService:
    """Test spy that wraps ``RecordedService`` and records the ``pause`` argument of each fetch."""

    def __init__(self, spark, responses):
        self.recorded = RecordedService(
            make_df(spark, schemas.PAGE_RESPONSES, responses)
        )
        self.pauses = []

    def fetch_pages(self, requests_df, resource, pause):
        self.pauses.append(pause)
        return self.recorded.fetch_pages(requests_df, resource, pause)


def make_feed(spark, *responses) -> Feed:
    accounts_df = make_df(spark, schemas.ACCOUNTS, {(row[1],) for row in responses})
    return Feed(CountingService(spark, responses), accounts_df)


@pytest.fixture(scope="module")
def night(spark, tmp_path_factory):
    feed = make_feed(
        spark,
        response("fine", 1, [invoice(1), invoice(1, note="again")]),
        response("fine", 3, "<html>"),
        response("fine", 4, [invoice(2)]),
        response("fine", 1, [{"id": 1}], resource="expenses"),
        response("limited", 1, [invoice(3)]),
        response("limited", 2, '{"error":"too_many_requests"}', 429),
        response("limited", 3, [invoice(4)]),
        response("locked", 1, [invoice(5)]),
        response("sloppy", 1, [invoice(6), invoice(7, issued_on="soon")]),
        response("sloppy", 2, [invoice(8)]),
        response("sloppy", 1, [{"id": 2}], resource="expenses"),
    )
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("night")))
    tokens_df = token_responses(spark, "fine", "limited", "sloppy")
    return (
        warehouse,
        feed,
        sync_everything(warehouse, feed, tokens_df, JUNE, LoadOptions("loader")),
    )


def test_report_shows_outcome_and_progress_per_account(night):
    _, _, report = night
    assert values(report) == [
        ("fine", "expenses", "complete", None, 1, 1, 0),
        ("fine", "invoices", "complete", None, 2, 1, 1),
        ("limited", "expenses", "complete", None, 0, 0, 0),
        ("limited", "invoices", "http_error", 2, 1, 1, 0),
        ("locked", "expenses", "no_token", None, 0, 0, 0),
        ("locked", "invoices", "no_token", None, 0, 0, 0),
        ("sloppy", "expenses", "complete", None, 1, 1, 0),
        ("sloppy", "invoices", "refused", 1, 0, 0, 0),
    ]
    require_complete(report.filter("account = 'fine'"))
    with pytest.raises(IncompleteLoad, match="invoices: 1 http_error"):
        require_complete(report)


def test_merges_only_pages_before_stop_condition(night):
    warehouse, _, _ = night
    invoice_ledger = warehouse.ledger(INVOICES)
    assert values(invoice_ledger.read(), "invoice_id", "id_source", "crtd_dt") == [
        (1, 1, JUNE),
        (2, 3, JUNE),
    ]
    assert values(warehouse.ledger(EXPENSES).read(), "id_source") == [1, 2]
    assert values(get_stopped_accounts(invoice_ledger), "account") == ["sloppy"]


def test_successful_responses_land_in_shared_raw_log_and_are_staged_without_deduplication(
    night,
):
    warehouse, _, _ = night
    raw_rows = values(
        warehouse.raw_log.read(), "import_id", "resource", "account", "page"
    )
    assert [row[0] for row in raw_rows] == list(range(1, 9))
    assert [row[2:] for row in raw_rows if row[1] == "invoices"] == [
        ("fine", 1),
        ("fine", 3),
        ("limited", 1),
        ("limited", 3),
        ("sloppy", 1),
        ("sloppy", 2),
    ]
    assert values(
        warehouse.staging(INVOICES).read().filter("account = 'fine'"), "note"
    ) == [None, "again"]


def test_only_expenses_are_throttled_and_tokens_are_not_leaked(night):
    warehouse, feed, report = night
    assert feed.service.pauses == [0.0, 0.5]
    assert "made-up" not in str(warehouse.raw_log.read().collect() + report.collect())


def test_second_sync_upserts_and_replay_is_idempotent(spark, warehouse):
    append_token_log(warehouse.token_log, token_responses(spark, "acme"))
    next_day = JUNE + timedelta(days=1)
    sync(
        warehouse,
        make_feed(spark, response("acme", 1, [invoice(1), {"number": "keyless"}])),
        INVOICES,
        JUNE,
    )
    second_feed = make_feed(
        spark, response("acme", 1, [invoice(2), invoice(1, tags=["a", "b"])])
    )
    sync(warehouse, second_feed, INVOICES, next_day, LoadOptions(tags="join"))

    ledger = warehouse.ledger(INVOICES)
    load_pages(ledger, warehouse.raw_log.read())
    assert values(
        ledger.read(), "invoice_id", "id_source", "tags", "crtd_dt", "upd_dt"
    ) == [
        (1, 1, "a,b", JUNE, next_day),
        (2, None, None, JUNE, JUNE),
        (3, 2, None, next_day, next_day),
    ]
    assert values(warehouse.staging(INVOICES).read(), "import_id") == [2, 2]


def test_pages_skipped_by_later_sync_stay_pending_until_replay(spark, warehouse):
    append_token_log(warehouse.token_log, token_responses(spark, "acme"))
    invalid_response = response("acme", 1, [invoice(1, issued_on="soon")])
    valid_response = response(
        "acme", 2, [invoice(2, number="only"), invoice(3, number="older")]
    )
    sync(warehouse, make_feed(spark, invalid_response, valid_response), INVOICES, JUNE)
    sync(
        warehouse,
        make_feed(spark, response("acme", 1, [invoice(3, number="newer")])),
        INVOICES,
        JUNE,
    )
    ledger = warehouse.ledger(INVOICES)
    assert values(ledger.passed_over.read(), "import_id") == [1, 2]

    load_pages(ledger, warehouse.raw_log.read(), on_error="skip_page")
    assert values(ledger.read(), "id_source", "num") == [(2, "only"), (3, "newer")]
    assert values(ledger.quarantined_pages.read(), "import_id", "failed_fields") == [
        (1, "issued_on")
    ]
    assert [row[3:] for row in values(ledger.page_states.read())] == [
        ("quarantined", 0, 0, 0),
        ("recovered", 1, 0, 1),
    ]
    assert values(ledger.passed_over.read()) == []


def test_recorded_service_rejects_invalid_tokens(spark, warehouse):
    append_token_log(warehouse.token_log, token_responses(spark, "current", "expired"))
    feed = make_feed(spark, response("current", 1, "[]"), response("expired", 1, "[]"))
    valid_tokens_df = make_df(
        spark,
        {"account": "string", "token": "string"},
        [("current", "made-up"), ("expired", "newer")],
    )
    service = RecordedService(feed.service.recorded.pages, valid_tokens_df)
    assert values(download(warehouse, Feed(service, feed.accounts), [INVOICES])) == [
        ("current", "invoices", 1, "complete", None, None, 1, 2, 1, 1),
        ("expired", "invoices", 2, "http_error", 1, 401, 0, 0, None, None),
    ]


def test_landing_preserves_bodies_and_continues_import_id_sequence(spark, warehouse):
    responses = [
        response("b", 1, None),
        response("a", 10, " [ ]\n"),
        response("a", 9, ""),
        response("a", 1, "x", None),
    ]
    pages_df = make_df(spark, schemas.PAGE_RESPONSES, responses)
    land_pages(warehouse.raw_log, pages_df, JUNE)
    land_pages(warehouse.raw_log, pages_df.repartition(3))
    raw_rows = values(warehouse.raw_log.read(), "import_id", "response_json")
    assert raw_rows == list(enumerate(["", " [ ]\n", None] * 2, 1))


def test_staging_contains_only_latest_downloads(spark, warehouse):
    staging = warehouse.staging(INVOICES)
    staging.overwrite(make_df(spark, INVOICES.staging_schema, [staged(0, id=99)]))
    page_numbers = {1: 1, 2: 2, 3: 1, 4: 2}
    pages = [
        page(import_id, [invoice(import_id)], number=page_number)
        for import_id, page_number in page_numbers.items()
    ]
    raw_df = raw_log(
        spark, *pages, page(5, [invoice(5)], account="no-first-page", number=2)
    )

    assert values(
        reload_staging(staging, get_latest_downloads(raw_df, "invoices"), INVOICES),
        "id",
    ) == ["3", "4"]
    empty_df = reload_staging(staging, raw_log(spark, page(6, [])), INVOICES)
    assert (empty_df.count(), empty_df.dtypes) == (
        0,
        list(INVOICES.staging_schema.items()),
    )
