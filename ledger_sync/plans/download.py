"""Nightly load from the service, through the raw log and staging, into the ledgers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_sync.entities import ENTITIES, Entity
from ledger_sync.functions.json_values import exceeds_max_depth
from ledger_sync.operators.keyed import join_per_key, union_all
from ledger_sync.operators.tokens import with_latest_token
from ledger_sync.operators.validate import validate_staged_rows, cast_and_validate_rows
from ledger_sync.plans.landing import land_pages, append_token_log, reload_staging
from ledger_sync.plans.loading import (
    LoadOptions,
    advance_progress,
    get_skipped_pages,
    plan_merge,
)
from ledger_sync.session import materialize, temporary_tables
from ledger_sync.sources.service import DEFAULT_PAGES, Service, download_pages
from ledger_sync.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Feed:
    """Source configuration for a download.

    ``accounts`` has one row per ``account``, with ``pages_to_request`` and ``user_agent``; ``pages`` is the default
    when the page count is null. ``pauses`` maps each resource to the delay in seconds between an account's requests.
    """

    service: Service
    accounts: DataFrame
    pages: int = DEFAULT_PAGES
    pauses: Mapping[str, float] = field(default_factory=lambda: {"expenses": 0.5})


class IncompleteLoad(RuntimeError):
    """Raised when some accounts were not fully loaded. Data loaded before each failure is persisted."""


@temporary_tables()
def download(
    warehouse: Warehouse,
    feed: Feed,
    entities: Sequence[Entity] = ENTITIES,
    now: datetime | None = None,
) -> DataFrame:
    """Fetch pages into the raw log without merging them, and return the persisted report.

    For each account and resource, only pages before the first failed page are written. The report has one row per
    account and resource, with load metrics and an ``outcome`` of ``complete``, ``no_token`` or ``http_error``.
    """
    keys = ["account", "resource"]
    accounts, responses = _fetch_responses(warehouse, feed, entities)
    first_error = F.expr("min(struct(page AS stop_page, http_status)) AS stop")
    first_errors = materialize(
        responses.filter("NOT ok").groupBy(*keys).agg(first_error)
    )
    pages = join_per_key(responses, first_errors, keys, "left").filter(
        "stop IS NULL OR page < stop.stop_page"
    )
    landed = land_pages(warehouse.raw_log, pages, now).groupBy(*keys)
    metrics = landed.agg(
        F.count("*").alias("pages"),
        F.sum(F.octet_length("response_json")).alias("bytes"),
        F.min("import_id").alias("first_import_id"),
        F.max("import_id").alias("last_import_id"),
    )
    requested = accounts.withColumn(
        "resource", F.explode(F.lit([entity.resource for entity in entities]))
    )
    report = requested.join(first_errors, keys, "left").join(metrics, keys, "left")
    report = report.selectExpr(
        *keys,
        "token_id",
        "CASE WHEN token IS NULL THEN 'no_token' WHEN stop IS NULL THEN 'complete' ELSE 'http_error' END AS outcome",
        "stop.*",
        "zeroifnull(pages) AS pages_landed",
        "zeroifnull(bytes) AS body_bytes",
        "first_import_id",
        "last_import_id",
    )
    return warehouse.save("download", report=report)["report"]


@temporary_tables()
def sync(
    warehouse: Warehouse,
    feed: Feed,
    entity: Entity,
    now: datetime | None = None,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Download one resource for every account with a token, merge it, and return the persisted run report.

    An account's pages are merged up to, but excluding, the first that failed or contains a rejected document. All
    successful responses stay in the raw log, and failures are isolated per account. The report has one row per
    account, with an ``outcome`` of ``complete``, ``no_token``, ``http_error`` or ``refused``. Unmerged pages
    from earlier downloads that this run skips past are recorded in ``ledger.passed_over`` for recovery by a replay.
    """
    ledger = warehouse.ledger(entity)
    version = ledger.store.next_version()
    accounts, responses = _fetch_responses(warehouse, feed, [entity])
    existing_pages = warehouse.raw_log.read()
    landed = land_pages(warehouse.raw_log, responses, now)
    staged = reload_staging(warehouse.staging(entity), landed, entity, options.tags)

    pages = materialize(
        _get_page_outcomes(responses, landed, validate_staged_rows(staged, entity))
    )
    first_errors = _get_first_page_errors(pages)
    pages_to_merge = join_per_key(pages, first_errors, ["account"], "left").filter(
        "stop_page IS NULL OR page < stop_page"
    )

    changes = plan_merge(
        ledger,
        cast_and_validate_rows(
            staged.join(pages_to_merge, "import_id", "left_semi"), entity
        ),
        options,
    )
    report = _build_run_report(
        accounts, first_errors, pages_to_merge, changes.inserts
    ).withColumn("resource", F.lit(entity.resource))
    ledger.apply(
        changes,
        ledger.progress.writing(
            advance_progress(ledger.progress.read(), pages_to_merge, first_errors)
        ),
        ledger.passed_over.writing(
            get_skipped_pages(ledger, existing_pages, pages_to_merge)
        ),
        ledger.run_report.writing(report),
        version=version,
    )
    return ledger.run_report.read()


def sync_everything(
    warehouse: Warehouse,
    feed: Feed,
    token_responses: DataFrame | None = None,
    now: datetime | None = None,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Log any new tokens, sync invoices and then expenses, and return the union of their run reports."""
    if token_responses is not None:
        append_token_log(warehouse.token_log, token_responses, options.actor)
    return union_all(
        [sync(warehouse, feed, entity, now, options) for entity in ENTITIES]
    )


def require_complete(report: DataFrame) -> None:
    """Raise :class:`IncompleteLoad` if any account in the run report has no token or stopped on an error."""
    failure_counts = (
        report.filter("outcome != 'complete'")
        .groupBy("resource", "outcome")
        .count()
        .collect()
    )
    if failure_counts:
        messages = (
            f"{resource}: {count} {outcome}"
            for resource, outcome, count in sorted(failure_counts)
        )
        raise IncompleteLoad("; ".join(messages))


def _fetch_responses(
    warehouse: Warehouse, feed: Feed, entities: Sequence[Entity]
) -> tuple[DataFrame, DataFrame]:
    """Return accounts with their latest tokens and all responses, materialized because a refetch could differ."""
    accounts = with_latest_token(feed.accounts, warehouse.token_log.read())
    accounts_with_token = accounts.filter("token IS NOT NULL")
    pages = (
        download_pages(
            feed.service,
            accounts_with_token,
            resource,
            pages=feed.pages,
            pause=feed.pauses.get(resource, 0.0),
        )
        for resource in (entity.resource for entity in entities)
    )
    return accounts, materialize(union_all(pages))


def _get_page_outcomes(
    responses: DataFrame, landed: DataFrame, validated: DataFrame
) -> DataFrame:
    """Return one row per response, with its document count in ``documents`` and any error in ``problem``."""
    page_stats = validated.groupBy("import_id").agg(
        F.count("*").alias("documents"),
        F.when(F.bool_or("refused"), "refused").alias("problem"),
    )
    http_errors = responses.filter("NOT ok").selectExpr(
        "account", "page", "'http_error' AS problem"
    )
    pages = landed.select(
        "import_id",
        "account",
        "page",
        exceeds_max_depth(F.col("response_json")).alias("unreadable"),
    )
    pages = pages.join(page_stats, "import_id", "left")
    return union_all(
        [
            pages.withColumn("problem", F.expr("if(unreadable, 'refused', problem)")),
            http_errors,
        ]
    )


def _get_first_page_errors(pages: DataFrame) -> DataFrame:
    first_error = F.expr(
        "min(struct(page AS stop_page, problem AS stop_reason, import_id AS stop_import_id)) AS stop"
    )
    return (
        pages.filter("problem IS NOT NULL")
        .groupBy("account")
        .agg(first_error)
        .select("account", "stop.*")
    )


def _build_run_report(
    accounts: DataFrame,
    first_errors: DataFrame,
    merged_pages: DataFrame,
    inserts: DataFrame,
) -> DataFrame:
    """Summarize the run per account. Merged documents that insert no row count as updates, even of same-run inserts."""
    insert_counts = inserts.groupBy(F.col("first.import_id").alias("import_id")).agg(
        F.count("*").alias("inserted")
    )
    report_inputs = [
        accounts.selectExpr(
            "account", "if(token IS NULL, 'no_token', NULL) AS stop_reason"
        ),
        first_errors,
        merged_pages.select("account", "import_id", "documents").join(
            insert_counts, "import_id", "left"
        ),
    ]
    return (
        union_all(report_inputs)
        .groupBy("account")
        .agg(
            F.expr("coalesce(max(stop_reason), 'complete') AS outcome"),
            F.expr("max(stop_page) AS stop_page"),
            F.expr("count(import_id) AS pages_merged"),
            F.expr("zeroifnull(sum(inserted)) AS inserted"),
            F.expr("zeroifnull(sum(documents)) - zeroifnull(sum(inserted)) AS updated"),
        )
    )
