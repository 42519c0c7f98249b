"""Data source for the paginated JSON API.

Accounts are DataFrame rows, so request planning and fetching scale out across executors. :class:`HttpService` calls
the live API, and :class:`RecordedService` replays recorded responses from tables.
"""

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_sync.operators.keyed import join_per_key, latest_per_key
from ledger_sync.session import ship_package

DEFAULT_PAGES = 3
DEFAULT_USER_AGENT = "ledger-sync"

# Endpoints relative to the API base URL, and the body of an OAuth client-credentials request.
PAGE_ENDPOINT = "accounts/{account}/{resource}.json?page={page}"
TOKEN_ENDPOINT = "oauth/token"
TOKEN_GRANT = '{"grant_type":"client_credentials"}'

# Request-only columns. They contain credentials, so they are dropped from responses.
_REQUEST_COLUMNS = ("headers", "payload")
# Batch size for distributing an account's pages across tasks and for returning response bodies to Spark.
_PAGE_BATCH_SIZE = 32


class Service(Protocol):
    def fetch_pages(
        self, accounts: DataFrame, resource: str, pause: float
    ) -> DataFrame:
        """Fetch pages 1 to ``last_page`` for each ``(account, last_page, headers)`` row, ``pause`` seconds apart."""

    def fetch_tokens(self, requests: DataFrame) -> DataFrame:
        """Return ``account``, ``http_status`` and ``body`` for each request from :func:`build_token_requests`."""


def is_success() -> Column:
    """Return whether ``http_status`` is 2xx. A null status (connection error) counts as a failure."""
    return F.expr("coalesce(http_status BETWEEN 200 AND 299, false)")


def download_pages(
    service: Service,
    accounts: DataFrame,
    resource: str,
    *,
    pages: int = DEFAULT_PAGES,
    token: str | None = None,
    pause: float = 0.0,
) -> DataFrame:
    """Fetch a resource's pages for each account. Pagination continues past empty and failed pages.

    Per-account ``pages_to_request`` and ``token`` values override the arguments. Each row has ``http_status``,
    ``ok`` and the full ``body``, which is null unless ``ok`` so that error responses are never treated as data.
    Every Spark action on the result calls the API again.
    """
    row_token = (
        F.col("token") if "token" in accounts.columns else F.lit(None).cast("string")
    )
    requests = accounts.select(
        "account",
        F.coalesce("pages_to_request", F.lit(pages)).alias("last_page"),
        _build_headers(
            "Bearer",
            (
                row_token
                if token is None
                else F.coalesce(row_token, _hide_from_query_plan(token))
            ),
        ),
    )
    responses = service.fetch_pages(requests.filter("last_page > 0"), resource, pause)
    return responses.withColumns(
        {"ok": is_success(), "body": F.when(is_success(), F.col("body"))}
    )


def build_token_requests(credentials: DataFrame) -> DataFrame:
    """Build the POST ``headers`` and ``payload`` for each ``(account, client_id, client_secret, user_agent)`` row."""
    basic_auth = F.expr(
        r"replace(base64(concat(client_id, ':', client_secret)), '\r\n')"
    )
    headers = F.map_concat(
        _build_headers("Basic", basic_auth),
        F.expr("map('Content-Type', 'application/json')"),
    )
    return credentials.select(
        "account", headers.alias("headers"), F.lit(TOKEN_GRANT).alias("payload")
    )


@dataclass(frozen=True)
class RecordedService:
    """Replays recorded responses from tables, without rate limiting.

    Pages missing from ``pages`` produce no row. If ``valid_tokens`` is set (one ``token`` per ``account``), any other
    bearer token gets a 401. Token requests whose ``Authorization`` is not in ``token_replies`` also get a 401.
    """

    pages: DataFrame | None = None
    valid_tokens: DataFrame | None = None
    token_replies: DataFrame | None = None

    def fetch_pages(
        self, accounts: DataFrame, resource: str, pause: float
    ) -> DataFrame:
        authorized = F.lit(True)
        if self.valid_tokens is not None:
            accounts = accounts.join(
                self.valid_tokens.select("account", "token"), "account", "left"
            )
            authorized = F.expr("headers['Authorization'] = 'Bearer ' || token")
        recorded = self.pages.filter(F.col("resource") == resource)
        joined = join_per_key(
            recorded,
            accounts.select("account", "last_page", authorized.alias("allowed")),
            ["account"],
        )
        overrides = {
            "http_status": F.expr("if(allowed, http_status, 401)"),
            "body": F.expr("if(allowed, body, NULL)"),
        }
        return (
            joined.filter("page BETWEEN 1 AND last_page")
            .withColumns(overrides)
            .drop("last_page", "allowed")
        )

    def fetch_tokens(self, requests: DataFrame) -> DataFrame:
        latest = latest_per_key(
            self.token_replies,
            ["auth_header"],
            ["reply_id"],
            ["reply_id", "http_status", "body"],
        )
        auth_headers = requests.selectExpr(
            "account", "headers['Authorization'] AS auth_header"
        )
        responses = join_per_key(auth_headers, latest, ["auth_header"], "left")
        return responses.selectExpr(
            "account", "nvl2(reply_id, http_status, 401) AS http_status", "body"
        )


@dataclass(frozen=True)
class HttpService:
    """Sends HTTP requests from the executors, at most ``parallelism`` at a time.

    Connection errors and successful responses with invalid UTF-8 produce a null status instead of raising,
    because the exception message could leak a header.
    """

    base_url: str
    parallelism: int = 8
    page_address: str = PAGE_ENDPOINT
    token_address: str = TOKEN_ENDPOINT
    timeout: float = 60.0
    opener: Callable = urllib.request.urlopen

    def fetch_pages(
        self, accounts: DataFrame, resource: str, pause: float
    ) -> DataFrame:
        ranges = accounts.withColumn(
            "first_page", F.expr(f"explode(sequence(1, last_page, {_PAGE_BATCH_SIZE}))")
        )
        # Rate limiting requires all of an account's requests to be in one task. Otherwise, partition round-robin.
        partitioned = (
            ranges.repartition(self.parallelism, "account")
            if pause
            else ranges.repartition(self.parallelism)
        )
        page = F.expr(
            f"explode(sequence(first_page, least(first_page + {_PAGE_BATCH_SIZE - 1}, last_page)))"
        )
        template = self.page_address.replace("%", "%%").format(
            account="%1$s", resource="%2$s", page="%3$s"
        )
        url = F.format_string(
            template,
            F.expr("replace(url_encode(account), '+', '%20')"),
            "resource",
            "page",
        )
        requests = (
            partitioned.sortWithinPartitions("account", "first_page")
            .withColumns({"resource": F.lit(resource), "page": page})
            .select(url.alias("url"), "account", "resource", "page", "headers")
        )
        return self._exchange(requests, pause)

    def fetch_tokens(self, requests: DataFrame) -> DataFrame:
        partitioned = requests.repartition(self.parallelism, "account").withColumn(
            "url", F.lit(self.token_address)
        )
        return self._exchange(partitioned, pause=0.0)

    def _exchange(self, requests: DataFrame, pause: float) -> DataFrame:
        ship_package(requests.sparkSession)
        schema = (
            requests.drop(*_REQUEST_COLUMNS)
            .schema.add("http_status", "integer")
            .add("body", "string")
        )
        return requests.mapInArrow(lambda batches: self._answer(batches, pause), schema)

    def _answer(
        self, batches: Iterator[pa.RecordBatch], pause: float
    ) -> Iterator[pa.RecordBatch]:
        previous_account = None
        for batch in batches:
            for offset in range(0, batch.num_rows, _PAGE_BATCH_SIZE):
                requests = batch.slice(offset, _PAGE_BATCH_SIZE)
                responses = []
                for request in requests.to_pylist():
                    if request["account"] == previous_account:
                        time.sleep(pause)
                    previous_account = request["account"]
                    responses.append(
                        self._send(
                            request["url"],
                            dict(request["headers"]),
                            request.get("payload"),
                        )
                    )
                statuses, bodies = zip(*responses)
                output_batch = requests.select(
                    [
                        name
                        for name in requests.schema.names
                        if name not in _REQUEST_COLUMNS
                    ]
                )
                output_batch = output_batch.append_column(
                    "http_status", pa.array(statuses, pa.int32())
                )
                yield output_batch.append_column("body", pa.array(bodies, pa.string()))

    def _send(
        self, url: str, headers: dict[str, str], payload: str | None
    ) -> tuple[int | None, str | None]:
        authorization = headers.pop("Authorization")
        request = urllib.request.Request(
            f"{self.base_url.rstrip('/')}/{url}", payload and payload.encode(), headers
        )
        if authorization:
            request.add_unredirected_header("Authorization", authorization)
        try:
            with self._open(request) as response:
                is_error = isinstance(response, urllib.error.HTTPError)
                # ``file:`` URLs, such as a directory of exported pages, have no status code, so default to 200.
                return response.status or 200, response.read().decode(
                    "utf-8", "replace" if is_error else "strict"
                )
        except (OSError, ValueError, http.client.HTTPException):
            return None, None

    def _open(self, request: urllib.request.Request):
        """Send the request and return the response, even for HTTP error statuses."""
        try:
            return self.opener(request, timeout=self.timeout)
        except urllib.error.HTTPError as error:
            return error


def _build_headers(scheme: str, credential: Column) -> Column:
    headers = {
        "Authorization": F.concat(F.lit(f"{scheme} "), credential),
        "Accept": F.lit("application/json"),
        "User-Agent": F.coalesce("user_agent", F.lit(DEFAULT_USER_AGENT)),
    }
    return F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
        "headers"
    )


def _hide_from_query_plan(secret: str) -> Column:
    """Return ``secret`` as a constant column via a UDF, since a literal would leak into query plans and logs."""
    return F.arrow_udf(lambda accounts: pa.repeat(secret, len(accounts)), "string")(
        "account"
    )
