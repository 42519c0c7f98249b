"""Data quality checks for the raw log."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_sync.entities import Entity, json_key
from ledger_sync.functions import json_values as J
from ledger_sync.functions import money
from ledger_sync.functions.casts import to_number
from ledger_sync.operators import pages
from ledger_sync.operators.current import DOCUMENT_KEY
from ledger_sync.operators.keyed import all_not_null, join_per_key, union_all
from ledger_sync.operators.lines import extract_line_items
from ledger_sync.operators.runs import number_download_runs
from ledger_sync.operators.sequences import with_previous
from ledger_sync.operators.validate import cast_and_validate_rows
from ledger_sync.session import checkpoint

# Maximum number of documents the service returns per page.
PAGE_SIZE = 40

LOSS_REASONS = ("many_tags", "not_scalar", "too_long", "bad_id")


def audit_pages(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the ``shape``, ``error`` message and document counts for each of the entity's pages.

    The shape is ``missing``, ``malformed``, ``empty``, ``array``, or ``single`` for any other JSON value. The
    counts are ``documents`` (total), ``refused`` (failed validation) and ``keyless`` (null key, so every load
    would insert them again).
    """
    fields = ("error", *entity.ledger_fields)
    shape = F.expr(
        """CASE WHEN nvl(response_json, '') = '' THEN 'missing' WHEN content IS NULL THEN 'malformed'
           WHEN elements = 0 THEN 'empty' WHEN elements > 0 THEN 'array' ELSE 'single' END"""
    )
    classified_df = pages.read_fields(
        pages.select_imports(raw_df, entity.resource), fields
    ).withColumns(
        {
            "shape": shape,
            "page_error": F.expr("if(elements IS NULL, content[0][0], NULL)"),
        }
    )
    page_columns = ["import_id", "account", "resource", "shape", "page_error"]
    documents_df = classified_df.select(
        *page_columns, F.posexplode_outer("content").alias("pos", "content")
    )
    validated_df = cast_and_validate_rows(
        pages.expand_fields(documents_df, entity, fields, [*page_columns, "pos"]),
        entity,
        [*page_columns, "pos"],
    )
    counts_df = validated_df.groupBy(*page_columns).agg(
        F.count("pos").alias("documents"),
        F.count_if("refused").alias("refused"),
        F.count_if(F.isnotnull("pos") & ~all_not_null(entity.key)).alias("keyless"),
    )
    return counts_df.withColumn("error", F.col("page_error")).drop("page_error")


def summarize_download_runs(raw_df: DataFrame) -> DataFrame:
    """Summarize each download run, including its ``missing_pages`` and whether the page limit truncated it."""
    feed_key = ["account", "resource"]
    document_count = F.coalesce(
        J.array_length(F.col("parsed")), F.isnotnull("parsed").cast("int")
    )
    page_sizes_df = pages.parse_pages(raw_df).select(
        *feed_key, "import_id", "imported_at", "page", document_count.alias("documents")
    )
    runs_df = number_download_runs(checkpoint(page_sizes_df))
    metrics = {
        "started_at": F.min("imported_at"),
        "ended_at": F.max("imported_at"),
        "responses": F.count("*"),
        "last_page": F.max("page"),
        "missing_pages": F.max("page") - F.count_distinct("page"),
        "documents": F.sum("documents"),
        "cut_off": F.max_by("documents", "import_id") >= PAGE_SIZE,
    }
    summary_df = runs_df.groupBy(*feed_key, "run_no").agg(
        F.min("import_id").alias("first_import_id"),
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return summary_df.select("first_import_id", *feed_key, *metrics)


def detect_schema_drift(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Profile each top-level key and JSON type: counts, first and last seen times, and whether it is ``staged``."""
    parsed_df = pages.parse_pages(pages.select_imports(raw_df, entity.resource))
    page_columns = ["resource", "account", "imported_at"]
    documents_df = parsed_df.select(
        *page_columns, F.explode(J.documents(F.col("parsed"))).alias("document")
    )
    members_df = documents_df.select(
        *page_columns, F.explode(F.col("document").try_cast("map<string,variant>"))
    )
    per_account_df = members_df.groupBy(
        "resource",
        F.col("key").alias("json_key"),
        J.json_type(F.col("value")).alias("json_type"),
        "account",
    ).agg(
        F.count("*").alias("n"),
        F.min("imported_at").alias("first"),
        F.max("imported_at").alias("last"),
    )
    return per_account_df.groupBy("resource", "json_key", "json_type").agg(
        F.sum("n").alias("documents"),
        F.count("*").alias("accounts"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        F.array_contains(
            _build_string_array(map(json_key, entity.fields)), F.col("json_key")
        ).alias("staged"),
    )


def count_lost_values(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Count the values that flattening converts to null, per account, field and ``reason``.

    Each value is counted under the first matching reason in ``LOSS_REASONS``. Missing, null and empty values
    do not count as lost.
    """
    id_index = entity.fields.index("id")

    def classify_loss(value: Column, text: Column) -> Column:
        # Propagate the wide-number marker so that the page is re-parsed losslessly.
        return F.when(F.isnull(text), _get_loss_reason(value)).when(
            text == J.WIDE_NUMBER_MARKER, text
        )

    def summarize_document(values: Column, tags: Column) -> Column:
        return F.struct(
            F.zip_with(values, J.texts_of(values), classify_loss).alias("losses"),
            J.field_text(values[id_index]).alias("id"),
            J.array_length(tags).alias("n_tags"),
        )

    def summarize_page(page: Column) -> Column:
        return F.zip_with(
            pages.field_values(page, entity.fields),
            J.extract_document_fields(page, ["tags"]).tags,
            summarize_document,
        )

    documents_df = pages.explode_content(
        pages.read_pages(pages.select_imports(raw_df, entity.resource), summarize_page)
    )
    has_invalid_id = (
        F.lit(entity.numeric_id)
        & F.isnotnull("content.id")
        & F.isnull(to_number("content.id"))
    )
    field_losses_df = (
        documents_df.withColumn("bad_id", has_invalid_id)
        .select(
            "account",
            "resource",
            "import_id",
            "bad_id",
            "content.n_tags",
            F.posexplode("content.losses"),
        )
        .withColumnRenamed("col", "loss")
        .withColumn("field", _build_string_array(entity.fields)[F.col("pos")])
    )
    reason = F.expr(
        """CASE WHEN field = 'tags' AND n_tags > 1 THEN 'many_tags' WHEN field = 'tags' AND n_tags = 0 THEN NULL
           WHEN field = 'id' AND bad_id THEN 'bad_id' ELSE loss END"""
    )
    return (
        field_losses_df.withColumn("reason", reason)
        .filter(F.col("reason").isin(*LOSS_REASONS))
        .groupBy("account", "resource", "field", "reason")
        .agg(
            F.count("*").alias("lost"),
            F.min("import_id").alias("first_import_id"),
            F.max("import_id").alias("last_import_id"),
        )
    )


def find_line_total_mismatches(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the documents whose line items do not sum to the booked subtotal, with the ``difference``.

    The rounding tolerance is one cent per line. Lines without a parsable amount are excluded from the sum and
    counted in ``unreadable_lines``. Documents without line items or a parsable subtotal cannot be checked.
    """
    totals_df = (
        extract_line_items(raw_df, entity, ["subtotal"])
        .groupBy(*DOCUMENT_KEY, "import_id", "subtotal")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.isnull("amount")).alias("unreadable_lines"),
            money.total("amount").alias("lines_total"),
        )
        .withColumn("subtotal", to_number("subtotal"))
    )
    differences_df = totals_df.withColumn(
        "difference", money.subtract(F.col("subtotal"), F.col("lines_total"))
    )
    return differences_df.filter("abs(difference) > lines * 0.01")


def get_token_at_import(raw_df: DataFrame, token_log_df: DataFrame) -> DataFrame:
    """Return the id, age and ``usable`` flag of the account's latest token as of each page's import time.

    The as-of join unions token and import timestamps into one timeline per account and forward-fills the tokens.
    """
    token_entry = F.struct(
        "token_id", "crtd_dt", F.isnotnull("token").alias("usable")
    ).alias("entry")
    tokens_df = token_log_df.filter("crtd_dt IS NOT NULL").select(
        "account", F.col("crtd_dt").alias("imported_at"), token_entry
    )
    join_keys = ["account", "imported_at"]
    timeline_df = (
        union_all([tokens_df, raw_df.select(*join_keys)])
        .groupBy(*join_keys)
        .agg(F.max("entry").alias("entry"))
    )
    # Bucket the timeline by minute, since a large account's entire download can arrive within one hour.
    minute_bucket = F.expr(
        "(imported_at - timestamp_ntz '1970-01-01') div interval 1 minute"
    )
    with_previous_df = with_previous(
        timeline_df, ["account"], ["imported_at"], minute_bucket, F.col("entry")
    )
    effective_tokens_df = with_previous_df.select(
        *join_keys, F.coalesce("entry", "previous").alias("entry")
    )
    return join_per_key(raw_df, effective_tokens_df, join_keys).selectExpr(
        "import_id",
        "account",
        "entry.token_id",
        "(imported_at - entry.crtd_dt) div interval 1 second AS age_seconds",
        "coalesce(entry.usable, false) AS usable",
    )


def _get_loss_reason(value: Column) -> Column:
    """Return the reason a JSON value was flattened to null, or null if the value was already null or empty."""
    reason = F.when(J.json_type(value).isin("object", "array"), "not_scalar").otherwise(
        "too_long"
    )
    return F.when(value.try_cast("string") != "", reason)


def _build_string_array(names: Iterable[str]) -> Column:
    return F.split(F.lit(",".join(names)), ",")
