"""Persist API responses: pages to the raw log, tokens to the token log, and documents to staging."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_sync.entities import Entity
from ledger_sync.functions.casts import to_utc_ntz, timestamp_literal
from ledger_sync.operators.ids import assign_ids_range_partitioned
from ledger_sync.operators.keyed import all_not_null, join_per_key, union_all
from ledger_sync.operators.pages import TagRule, flatten, select_imports
from ledger_sync.operators.tokens import build_token_log_entries
from ledger_sync.schemas import TOKEN_REQUESTS
from ledger_sync.session import materialize, temporary_tables
from ledger_sync.sources.service import Service, is_success, build_token_requests
from ledger_sync.sources.store import LogTable, SnapshotTable

_PAGE_REQUEST_COLUMNS = ("account", "resource", "page", "url")


def land_pages(
    raw_log: LogTable, responses: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Append the 2xx responses to the raw log unchanged, and return the new rows as stored.

    Ids continue the existing sequence, ordered by account, resource and page. The bodies are shuffled once, into files
    of consecutive ids, so reads of an id range can skip the other files. The remaining columns of ``responses`` are
    evaluated more than once and must be deterministic.
    """
    version = raw_log.store.next_version()
    pages = responses.filter(is_success()).selectExpr(
        *_PAGE_REQUEST_COLUMNS, "body AS response_json"
    )
    rows = assign_ids_range_partitioned(
        pages, _PAGE_REQUEST_COLUMNS, "import_id", after=raw_log.read()
    )
    return raw_log.append(
        rows.withColumn("imported_at", _get_load_timestamp(now)), version
    )


def append_token_log(
    token_log: LogTable, responses: DataFrame, actor: str | None = None
) -> DataFrame:
    """Append one entry per token response to the log, and return the whole log."""
    version = token_log.store.next_version()
    token_log.append(
        build_token_log_entries(responses, token_log.read(), actor), version
    )
    return token_log.read()


@temporary_tables()
def refresh_tokens(
    token_log: LogTable,
    service: Service,
    credentials: DataFrame,
    actor: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Request a new token for each account in ``credentials``, log every response, and return a per-account report.

    The ``outcome`` is ``ok``, ``null_token`` for a response without a token, ``no_reply`` for a connection failure, or
    ``no_credentials``. The report identifies each logged token by its id and SHA-256 hash, and contains no secrets.
    """
    version = token_log.store.next_version()
    has_credentials = all_not_null(["client_id", "client_secret"])
    # Materialize so the API is called only once; another call could return a different response.
    responses = materialize(
        service.fetch_tokens(build_token_requests(credentials.filter(has_credentials)))
    )
    metadata_cols = {
        "response_id": F.col("account"),
        "received_at": _get_load_timestamp(now),
        "app_user": F.lit(None).cast("string"),
    }
    entries = build_token_log_entries(
        responses.filter("http_status IS NOT NULL").withColumns(metadata_cols),
        token_log.read(),
        actor,
    )

    outcome_sql = "CASE WHEN http_status IS NULL THEN 'no_reply' WHEN token IS NULL THEN 'null_token' ELSE 'ok' END"
    requested = responses.join(entries, "account", "left").withColumn(
        "outcome", F.expr(outcome_sql)
    )
    skipped = credentials.filter(~has_credentials).selectExpr(
        "account", "'no_credentials' AS outcome"
    )
    requests_table = SnapshotTable(token_log.store, "requests", TOKEN_REQUESTS)
    token_log.store.commit(
        token_log.writing(entries),
        requests_table.writing(union_all([requested, skipped])),
        version=version,
    )

    logged_tokens = token_log.read().select(
        "token_id", F.sha2("token", 256).alias("token_sha256"), "crtd_dt", "crtd_by"
    )
    return join_per_key(requests_table.read(), logged_tokens, ["token_id"], "left")


def get_latest_downloads(raw: DataFrame, resource: str) -> DataFrame:
    """Return the pages of each account's latest download of a resource, starting at its most recent page 1."""
    first_pages = select_imports(raw, resource).filter("page = 1")
    start_ids = materialize(
        first_pages.groupBy("account").agg(F.max("import_id").alias("start_id"))
    )
    recent_pages = select_imports(
        raw, resource, first=start_ids.agg(F.min("start_id")).first()[0]
    )
    return (
        join_per_key(recent_pages, start_ids, ["account"])
        .filter("import_id >= start_id")
        .drop("start_id")
    )


def reload_staging(
    staging: SnapshotTable, pages: DataFrame, entity: Entity, tags: TagRule = "single"
) -> DataFrame:
    """Overwrite the staging table with the documents in ``pages``, and return the stored rows."""
    return staging.overwrite(flatten(pages, entity, tags=tags))


def _get_load_timestamp(now: datetime | None) -> Column:
    return to_utc_ntz(F.current_timestamp()) if now is None else timestamp_literal(now)
