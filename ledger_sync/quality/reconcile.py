"""Reconciliation of loaded data against the current API listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_sync.entities import INVOICES, RESOURCES
from ledger_sync.functions import money
from ledger_sync.functions.casts import to_whole_number
from ledger_sync.functions.json_values import array_length
from ledger_sync.operators import pages
from ledger_sync.operators.current import get_latest_entries, filter_valid_ids
from ledger_sync.operators.keyed import all_not_null, join_per_key, latest_per_key
from ledger_sync.operators.validate import cast_and_validate_rows
from ledger_sync.schemas import ARRIVAL_ORDER
from ledger_sync.session import checkpoint
from ledger_sync.sources.service import DEFAULT_PAGES, is_success

_LISTING_KEY = ["account", "resource"]
_DOCUMENT_KEY = [*_LISTING_KEY, "id_source"]


def find_missing_documents(
    raw: DataFrame, responses: DataFrame, resources: Sequence[str] = RESOURCES
) -> DataFrame:
    """Find documents in the raw log that the API no longer lists. The merge never deletes these.

    A document is only reported if every page of the listing was returned successfully as a JSON array and its id
    is within the listing's id range.
    """
    listed = _extract_listed_ids(responses, resources)
    return (
        join_per_key(
            _get_last_seen_documents(raw, resources),
            _summarize_listings(listed).filter("sound"),
            _LISTING_KEY,
        )
        .filter("id_source BETWEEN lowest AND highest")
        .join(
            listed.select(
                *_LISTING_KEY, F.explode("ids").alias("id_source")
            ).distinct(),
            _DOCUMENT_KEY,
            "left_anti",
        )
        .selectExpr(
            *_DOCUMENT_KEY,
            "import_id AS last_import_id",
            "imported_at AS last_seen_at",
            "num",
        )
    )


def find_deleted_ids(raw: DataFrame, responses: DataFrame, resource: str) -> DataFrame:
    """Return the ``id_source`` of confirmed source deletions, which are safe to apply to a ledger.

    A deletion is confirmed when no account lists the id any more, and every account that previously did has a
    listing that covers the id, has no invalid or missing pages, and contains no missing or unparseable ids.
    """
    listed = _extract_listed_ids(responses, [resource])
    documents = join_per_key(
        _get_last_seen_documents(raw, [resource]),
        _summarize_listings(listed),
        _LISTING_KEY,
        "left",
    )
    is_covered = F.expr(
        "every((sound AND complete AND id_source BETWEEN lowest AND highest) IS TRUE) AS proven"
    )
    covered_ids = (
        documents.groupBy("id_source")
        .agg(is_covered)
        .filter("proven")
        .select("id_source")
    )
    return covered_ids.join(
        listed.select(F.explode("ids").alias("id_source")).distinct(),
        "id_source",
        "left_anti",
    )


def reconcile_invoices(ledger: DataFrame, responses: DataFrame) -> DataFrame:
    """Count source-only, ledger-only, matching and mismatched invoices per issuer.

    ``subtotal_gap`` is the source subtotal minus the ledger subtotal, over the keys present on both sides.
    """
    key = list(INVOICES.key)
    payload = INVOICES.payload
    order = ("account", "page", "pos")
    staged = pages.flatten(
        _to_raw_pages(responses.filter(is_success())),
        INVOICES,
        INVOICES.ledger_fields,
        keep=order,
    )
    source = latest_per_key(
        cast_and_validate_rows(staged, INVOICES, order).filter(all_not_null(key)),
        key,
        order,
        payload,
    )
    joined = source.select(*key, F.struct(*payload).alias("listed")).join(
        get_latest_entries(ledger, INVOICES, payload).select(
            *key, F.struct(*payload).alias("booked")
        ),
        key,
        "full",
    )
    source_sum, ledger_sum = (
        money.total(
            F.when(all_not_null(["listed", "booked"]), F.col(f"{side}.subtotal"))
        )
        for side in ("listed", "booked")
    )
    return joined.groupBy("your_name").agg(
        F.expr("count_if(booked IS NULL) AS source_only"),
        F.expr("count_if(listed IS NULL) AS ledger_only"),
        F.expr("count_if(listed = booked) AS agreeing"),
        F.expr("count_if(listed != booked) AS differing"),
        money.subtract(source_sum, ledger_sum).alias("subtotal_gap"),
    )


def compute_download_coverage(
    accounts: DataFrame, responses: DataFrame, default_pages: int = DEFAULT_PAGES
) -> DataFrame:
    """Count the documents that downloads silently skip because of each account's page limit.

    Returns one row per account and resource with a non-empty listing: the total ``documents``, the
    ``documents_missed`` beyond ``pages_requested``, and the ``pages_needed`` to fetch them all. Only successful
    responses that are JSON arrays are counted.
    """
    successful_responses = responses.filter(
        is_success() & F.col("resource").isin(*RESOURCES)
    )
    page_sizes = pages.parse_pages(_to_raw_pages(successful_responses)).withColumn(
        "size", array_length(F.col("parsed"))
    )
    page_limits = accounts.select(
        "account",
        F.coalesce("pages_to_request", F.lit(default_pages)).alias("pages_requested"),
    )
    return (
        join_per_key(
            page_sizes.select("account", "resource", "page", "size"),
            page_limits,
            ["account"],
        )
        .groupBy("account", "resource", "pages_requested")
        .agg(
            F.expr("max(if(size > 0, page, NULL)) AS pages_needed"),
            F.expr("sum(size) AS documents"),
            F.expr("sum(if(page > pages_requested, size, 0)) AS documents_missed"),
        )
        .filter("documents > 0")
    )


def _extract_listed_ids(responses: DataFrame, resources: Sequence[str]) -> DataFrame:
    """Extract each page's document ``ids`` (null if unparseable). ``sound`` flags successful JSON array responses."""
    parsed_pages = pages.read_fields(
        _to_raw_pages(responses.filter(F.col("resource").isin(*resources))), ["id"]
    )
    ids = F.transform("content", lambda row: to_whole_number(row[0]))
    is_valid = is_success() & F.isnotnull("elements")
    return checkpoint(
        parsed_pages.select(
            *_LISTING_KEY, "page", ids.alias("ids"), is_valid.alias("sound")
        )
    )


def _summarize_listings(listed: DataFrame) -> DataFrame:
    return listed.groupBy(*_LISTING_KEY).agg(
        F.every("sound").alias("sound"),
        F.expr(
            "every(ids = array_compact(ids)) AND min(page) = 1 AND max(page) = count(DISTINCT page) AS complete"
        ),
        F.min(F.array_min("ids")).alias("lowest"),
        F.max(F.array_max("ids")).alias("highest"),
    )


def _get_last_seen_documents(raw: DataFrame, resources: Sequence[str]) -> DataFrame:
    parsed_pages = pages.read_fields(
        raw.filter(F.col("resource").isin(*resources)), ["id", "num"]
    )
    documents = filter_valid_ids(
        pages.explode_content(parsed_pages).selectExpr(
            "*", "content[0] AS id", "content[1] AS num"
        )
    )
    return latest_per_key(
        documents, _DOCUMENT_KEY, ARRIVAL_ORDER, ["import_id", "imported_at", "num"]
    )


def _to_raw_pages(responses: DataFrame) -> DataFrame:
    return responses.withColumnRenamed("body", "response_json").drop("url")
