"""Offline tests for the HTTP source. Pages come from local files or a fake opener.

All tokens and client secrets are dummy values.
"""

import base64
import http.client
import io
import json
import time
import urllib.error
import urllib.request
from itertools import pairwise

import pytest
from pyspark import TaskContext

from ledger_sync import INVOICES, Feed, HttpService, refresh_tokens, schemas, sync
from ledger_sync.sources.service import download_pages
from tests.support import get_executed_plan, make_df, values

BASE_URL = "https://books.invalid/api"


class FakeResponse(io.BytesIO):
    status = 200


def echo(request: urllib.request.Request, timeout: float) -> FakeResponse:
    """Return the request details as a JSON response."""
    request_details = {
        "url": request.full_url,
        "headers": dict(request.header_items()),
        "redirected": list(request.headers),
        "time": time.monotonic(),
        "task": TaskContext.get().partitionId(),
    }
    return FakeResponse(json.dumps(request_details).encode())


def unreliable(request: urllib.request.Request, timeout: float) -> FakeResponse:
    errors_by_page = {
        "1": urllib.error.HTTPError(
            request.full_url, 429, "slow down", {}, io.BytesIO(b'{"error":"busy"}')
        ),
        "2": http.client.IncompleteRead(b"[{"),
        "3": ValueError(f"Invalid header value {request.get_header('Authorization')}"),
    }
    page_number = request.full_url[-1]
    if page_number in errors_by_page:
        raise errors_by_page[page_number]
    return FakeResponse(b"\xff" if page_number == "4" else b"[]")


def token_endpoint(request: urllib.request.Request, timeout: float) -> FakeResponse:
    """Issue an access token derived from the client ID if the client secret is valid."""
    assert (request.get_method(), request.full_url) == (
        "POST",
        f"{BASE_URL}/oauth/token",
    )
    assert json.loads(request.data) == {"grant_type": "client_credentials"}
    assert request.get_header("Content-type") == "application/json"
    encoded_credentials = request.get_header("Authorization").removeprefix("Basic ")
    client_id, client_secret = (
        base64.b64decode(encoded_credentials, validate=True).decode().split(":")
    )
    if client_secret != "right" * 20:
        raise urllib.error.HTTPError(request.full_url, 401, "denied", {}, io.BytesIO())
    return FakeResponse(f'{{"access_token":"for-{client_id}"}}'.encode())


def whole_service(request: urllib.request.Request, timeout: float) -> FakeResponse:
    """Issue tokens and serve one invoice per page. Page requests require the bearer token of client ``new``."""
    if request.data:
        return token_endpoint(request, timeout)
    if request.get_header("Authorization") != "Bearer for-new":
        raise urllib.error.HTTPError(request.full_url, 401, "denied", {}, io.BytesIO())
    return FakeResponse(
        json.dumps([{"id": int(request.full_url[-1]), "your_name": "Žluť"}]).encode()
    )


@pytest.fixture
def accounts(spark):
    rows = [
        ("a & b", 2, "books (it@example.invalid)", "own-token"),
        ("brno",),
        ("idle", 0),
    ]
    return make_df(spark, {**schemas.ACCOUNTS, "token": "string"}, rows)


def fetch_echoed_requests(
    accounts, service=HttpService(BASE_URL, 2, opener=echo), **options
) -> dict:
    pages = download_pages(service, accounts, "expenses", **options)
    return {
        (account, page_number): json.loads(body)
        for account, page_number, body in values(pages, "account", "page", "body")
    }


def test_requests_have_expected_url_and_headers(accounts):
    requests = fetch_echoed_requests(accounts, token="shared-token")
    assert list(requests) == [
        ("a & b", 1),
        ("a & b", 2),
        ("brno", 1),
        ("brno", 2),
        ("brno", 3),
    ]
    assert (
        requests["a & b", 2]["url"]
        == f"{BASE_URL}/accounts/a%20%26%20b/expenses.json?page=2"
    )
    assert requests["a & b", 2]["headers"] == {
        "Authorization": "Bearer own-token",
        "Accept": "application/json",
        "User-agent": "books (it@example.invalid)",
    }
    assert requests["brno", 1]["headers"]["Authorization"] == "Bearer shared-token"
    assert requests["brno", 1]["headers"]["User-agent"] == "ledger-sync"
    assert "Authorization" not in requests["brno", 1]["redirected"]


def test_requests_are_throttled_per_account_in_page_order(accounts):
    requests = fetch_echoed_requests(accounts, pause=0.1)
    request_times = [requests["brno", page_number]["time"] for page_number in (1, 2, 3)]
    assert all(later - earlier >= 0.1 for earlier, later in pairwise(request_times))


def test_unthrottled_account_uses_exactly_the_configured_parallelism(accounts):
    requests = fetch_echoed_requests(
        accounts.filter("account = 'brno'"),
        HttpService(BASE_URL, 3, opener=echo),
        pages=300,
    )
    assert len(requests) == 300
    assert {request["task"] for request in requests.values()} == {0, 1, 2}


def test_failed_pages_have_null_body_and_do_not_abort_download(accounts):
    service = HttpService(BASE_URL, 1, opener=unreliable)
    pages = download_pages(
        service,
        accounts.filter("account = 'brno'"),
        "invoices",
        pages=5,
        token="secret-token",
    )
    assert values(pages, "page", "http_status", "ok", "body") == [
        (1, 429, False, None),
        (2, None, False, None),
        (3, None, False, None),
        (4, None, False, None),
        (5, 200, True, "[]"),
    ]
    assert "secret-token" not in str(pages.collect()) + get_executed_plan(pages)


def test_file_url_bodies_are_downloaded_intact(accounts, tmp_path):
    body = json.dumps([{"client_name": "Žlutý kůň 🙂"}] * 5000, ensure_ascii=False)
    (tmp_path / "brno-invoices-2.json").write_text(body, encoding="utf-8")
    service = HttpService(
        tmp_path.as_uri(), 2, page_address="{account}-{resource}-{page}.json"
    )
    pages = download_pages(service, accounts, "invoices")
    assert values(pages.filter("ok"), "account", "page", "body") == [("brno", 2, body)]


def test_tokens_are_obtained_and_logged_per_account(spark, warehouse):
    credentials = make_df(
        spark,
        schemas.CREDENTIALS,
        [("brno", "b", "wrong"), ("acme", "a", "right" * 20)],
    )
    report = refresh_tokens(
        warehouse.token_log,
        HttpService(BASE_URL, 2, opener=token_endpoint),
        credentials,
        "ann",
    )
    assert values(report, "account", "outcome", "http_status") == [
        ("acme", "ok", 200),
        ("brno", "null_token", 401),
    ]
    assert values(
        warehouse.token_log.read(), "token_id", "account", "token", "crtd_by"
    ) == [
        (1, "acme", "for-a", "ann"),
        (2, "brno", None, "ann"),
    ]


def test_sync_uses_latest_token_and_loads_responses_into_ledger(spark, warehouse):
    service = HttpService(BASE_URL, 2, opener=whole_service)
    for client_ids in (["old", "new"], ["new", "old"]):
        rows = [
            (account, client_id, "right" * 20)
            for account, client_id in zip(["acme", "brno"], client_ids)
        ]
        refresh_tokens(
            warehouse.token_log, service, make_df(spark, schemas.CREDENTIALS, rows)
        )
    report = sync(
        warehouse,
        Feed(service, make_df(spark, schemas.ACCOUNTS, [("acme", 2), ("brno",)])),
        INVOICES,
    )
    assert values(report, "account", "outcome", "inserted") == [
        ("acme", "complete", 2),
        ("brno", "http_error", 0),
    ]
    assert values(warehouse.ledger(INVOICES).read(), "id_source", "your_name") == [
        (1, "Žluť"),
        (2, "Žluť"),
    ]
