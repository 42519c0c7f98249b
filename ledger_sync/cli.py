"""Command-line interface: ``python -m ledger_sync <command> --help``."""

import argparse
import importlib
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ledger_sync import schemas
from ledger_sync.entities import ENTITIES, RESOURCES, Entity
from ledger_sync.operators.keyed import union_all
from ledger_sync.plans.download import (
    Feed,
    IncompleteLoad,
    download,
    require_complete,
    sync,
)
from ledger_sync.plans.housekeeping import compact_ledger
from ledger_sync.plans.landing import refresh_tokens
from ledger_sync.plans.loading import (
    LoadOptions,
    load_pages,
    rebuild,
    get_stopped_accounts,
)
from ledger_sync.session import build_session
from ledger_sync.sources.files import read_parquet
from ledger_sync.sources.ledger import Ledger
from ledger_sync.sources.service import DEFAULT_PAGES, HttpService, RecordedService
from ledger_sync.sources.store import Store
from ledger_sync.sources.tables import Tables
from ledger_sync.sources.warehouse import Warehouse
from ledger_sync.streaming.ledgers import LedgerSync

QUERY_PACKAGES = (
    "plans",
    "operators",
    "streaming",
    "quality",
    "reports",
    "matching",
    "models",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module by name. Each takes a table directory."""
    modules = (
        importlib.import_module(f"ledger_sync.{package}.queries")
        for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status, which is 1 if the load is incomplete for any account."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.run(SparkSession.getActiveSession() or build_session(), arguments)
    except IncompleteLoad as error:
        print(f"incomplete load: {error}", file=sys.stderr)
        return 1
    return 0


def _tokens(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Obtain a new access token for each account and log it."""
    credentials = read_parquet(spark, schemas.CREDENTIALS, [arguments.credentials])
    service = HttpService(arguments.base_url, arguments.parallelism)
    report = refresh_tokens(
        _build_warehouse(spark, arguments).token_log,
        service,
        credentials,
        arguments.actor,
    )
    if failed_count := report.filter("outcome != 'ok'").count():
        raise IncompleteLoad(f"tokens: {failed_count} missing")


def _sync(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Download pages and merge them into the ledgers."""
    warehouse = _build_warehouse(spark, arguments)
    feed = _build_feed(spark, arguments)
    options = _build_load_options(arguments)
    require_complete(
        union_all(
            [
                sync(warehouse, feed, entity, options=options)
                for entity in _select_entities(arguments)
            ]
        )
    )


def _download(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Download pages into the raw log only."""
    require_complete(
        download(
            _build_warehouse(spark, arguments),
            _build_feed(spark, arguments),
            _select_entities(arguments),
        )
    )


def _replay(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Merge the raw log's pages that the ledgers have not seen."""
    warehouse = _build_warehouse(spark, arguments)
    errors = []
    for entity in _select_entities(arguments):
        ledger = warehouse.ledger(entity)
        load_pages(
            ledger,
            warehouse.raw_log.read(),
            _build_load_options(arguments),
            arguments.on_error,
        )
        if stopped_count := get_stopped_accounts(ledger).count():
            errors.append(f"{entity.resource}: {stopped_count} refused")
        if skipped_count := ledger.passed_over.read().count():
            errors.append(f"{entity.resource}: {skipped_count} pages passed over")
    if errors:
        raise IncompleteLoad("; ".join(errors))


def _follow(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Stream the raw log into the ledgers."""
    warehouse = _build_warehouse(spark, arguments)
    options = _build_load_options(arguments)
    jobs = (
        LedgerSync(warehouse.ledger(entity), options)
        for entity in _select_entities(arguments)
    )
    active_queries = [
        job.start(warehouse.raw_log.read_stream(), arguments.interval) for job in jobs
    ]
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(1)
        ]


def _rebuild(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Build ledgers from the raw log alone as of a moment, apart from the live ones."""
    raw_pages = _build_warehouse(spark, arguments).raw_log.read()
    target = Warehouse(spark, arguments.out)
    for entity in _select_entities(arguments):
        rebuild(
            target.ledger(entity),
            raw_pages,
            arguments.as_of,
            _build_load_options(arguments),
        )


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Rewrite a ledger's newest versions into a new folder that can take the place of the old one."""
    (entity,) = _select_entities(arguments)
    compact_ledger(
        Ledger(Store(spark, arguments.ledger), entity),
        Store(spark, arguments.out),
        arguments.keep,
    )


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a job, check or report on a folder of tables and write its result."""
    query = discover_queries()[arguments.name]
    options = (
        {"out_dir": arguments.warehouse}
        if "out_dir" in inspect.signature(query).parameters
        else {}
    )
    query(spark, arguments.tables, **options).write.parquet(arguments.out)


def _build_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark,
        arguments.warehouse,
        arguments.start_from and Tables(spark, arguments.start_from),
    )


def _build_feed(spark: SparkSession, arguments: argparse.Namespace) -> Feed:
    if arguments.recorded:
        service = RecordedService(
            read_parquet(spark, schemas.PAGE_RESPONSES, [arguments.recorded])
        )
    else:
        service = HttpService(arguments.base_url, arguments.parallelism)
    return Feed(
        service,
        read_parquet(spark, schemas.ACCOUNTS, [arguments.accounts]),
        arguments.pages,
    )


def _build_load_options(arguments: argparse.Namespace) -> LoadOptions:
    return LoadOptions(arguments.actor, arguments.tags, arguments.upd_by)


def _select_entities(arguments: argparse.Namespace) -> list[Entity]:
    return [
        entity for entity in ENTITIES if arguments.resource in (None, entity.resource)
    ]


def _utc_moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _build_parser() -> argparse.ArgumentParser:
    warehouse_args, resource_args, load_args, feed_args, http_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    warehouse_args.add_argument(
        "--start-from", help="folder of existing tables that the warehouse continues"
    )
    warehouse_args.add_argument(
        "--actor", help="name for the audit stamps; by default the Spark user"
    )
    resource_args.add_argument("--resource", choices=RESOURCES, help="by default both")
    load_args.add_argument(
        "--tags",
        choices=("single", "join"),
        default="single",
        help="keep a sole tag, or all tags",
    )
    load_args.add_argument(
        "--upd-by",
        choices=("creator", "actor"),
        default="creator",
        help="whom upd_by names",
    )
    http_args.add_argument(
        "--parallelism", type=int, default=8, help="most requests at a time"
    )
    feed_args.add_argument(
        "--accounts",
        required=True,
        help="Parquet with account, pages_to_request and user_agent",
    )
    feed_args.add_argument(
        "--pages",
        type=int,
        default=DEFAULT_PAGES,
        help="pages for accounts that set no number",
    )
    source_group = feed_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--base-url", help="address of the service")
    source_group.add_argument(
        "--recorded",
        help="Parquet with recorded responses, to use instead of the service",
    )

    parser = argparse.ArgumentParser(prog="ledger-sync")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    tokens_parser = add_command("tokens", _tokens, warehouse_args, http_args)
    tokens_parser.add_argument(
        "--base-url", required=True, help="address of the service"
    )
    tokens_parser.add_argument(
        "--credentials",
        required=True,
        help=f"Parquet with {', '.join(schemas.CREDENTIALS)}",
    )
    add_command(
        "sync", _sync, warehouse_args, resource_args, feed_args, http_args, load_args
    )
    add_command(
        "download", _download, warehouse_args, resource_args, feed_args, http_args
    )
    replay_parser = add_command(
        "replay", _replay, warehouse_args, resource_args, load_args
    )
    replay_parser.add_argument(
        "--on-error",
        choices=("stop", "skip_page"),
        default="stop",
        help="what a bad page does",
    )
    follow_parser = add_command(
        "follow", _follow, warehouse_args, resource_args, load_args
    )
    follow_parser.add_argument(
        "--interval",
        help="such as '5 minutes'; without it, stop when the ledgers are current",
    )
    rebuild_parser = add_command(
        "rebuild", _rebuild, warehouse_args, resource_args, load_args
    )
    rebuild_parser.add_argument(
        "--as-of",
        type=_utc_moment,
        required=True,
        help="ISO 8601 moment; in UTC without an offset",
    )
    rebuild_parser.add_argument(
        "--out", required=True, help="folder of a new warehouse for the rebuilt ledgers"
    )
    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument(
        "--resource", choices=RESOURCES, required=True, help="what the ledger holds"
    )
    compact_parser.add_argument(
        "--ledger",
        required=True,
        help="the ledger's folder, such as <warehouse>/invoice_ledger",
    )
    compact_parser.add_argument(
        "--keep", type=int, default=2, help="number of versions to keep"
    )
    compact_parser.add_argument(
        "--out", required=True, help="new folder for the compacted ledger"
    )
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--tables", required=True, help="folder of <table>.parquet"
    )
    query_parser.add_argument("--out", required=True, help="new folder for the result")
    query_parser.add_argument(
        "--warehouse",
        help="folder for the tables that the job stores; by default a temporary one",
    )
    return parser
