"""Standalone queries that each run one load step on the tables in ``data_dir``. Results are not persisted."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_sync.entities import EXPENSES, INVOICES, RESOURCES, Entity
from ledger_sync.functions import casts, json_values, tokens
from ledger_sync.operators import audit, ids, merge, pages
from ledger_sync.operators.keyed import join_per_key, union_resources
from ledger_sync.operators.tokens import with_latest_token
from ledger_sync.operators.validate import get_valid_rows, cast_and_validate_rows
from ledger_sync.schemas import ARRIVAL_ORDER, AUDIT
from ledger_sync.sources.tables import Tables


def latest_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token that each account's next download would use, or the reason it is missing."""
    tables = Tables(spark, data_dir)
    return with_latest_token(tables.accounts().select("account"), tables.token_log())


def extract_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the token from each token response, or null if it is missing."""
    responses = Tables(spark, data_dir).token_responses()
    return responses.select(
        "response_id", "account", tokens.extract_token("body").alias("token")
    )


def explode_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the raw log into one row per document, with its JSON text, type and key count."""
    documents = pages.explode_pages(Tables(spark, data_dir).raw_log())
    return documents.select(
        *ARRIVAL_ORDER, "account", "resource", "kind", "n_keys", "document"
    )


def json_scalar(spark: SparkSession, data_dir: str, key: str = "subtotal") -> DataFrame:
    """Return the source JSON type and staged string value of ``key`` for each raw document."""

    def extract_field(document: Column) -> Column:
        value = document[key]
        return F.struct(
            json_values.json_type(value).alias("json_type"),
            json_values.field_text(value).alias("text"),
        )

    raw_log = Tables(spark, data_dir).raw_log()
    return pages.read_documents(raw_log, [key], extract_field).select(
        *ARRIVAL_ORDER, "resource", "content.*"
    )


def single_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged tag and the full tag list for each raw invoice and expense."""

    def extract_tags(document: Column) -> Column:
        tags = document.tags
        return F.struct(
            json_values.single_tag(tags).alias("tag"),
            json_values.joined_tags(tags).alias("all_tags"),
        )

    raw_log = (
        Tables(spark, data_dir).raw_log().filter(F.col("resource").isin(*RESOURCES))
    )
    return pages.read_documents(raw_log, ["tags"], extract_tags).select(
        *ARRIVAL_ORDER, "resource", "content.*"
    )


def flatten_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw invoices into the 82 string fields of the invoice staging table."""
    return pages.flatten(Tables(spark, data_dir).raw_log(), INVOICES)


def flatten_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw expenses into the 47 string fields of the expense staging table."""
    return pages.flatten(Tables(spark, data_dir).raw_log(), EXPENSES)


def to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all staged ids, payment symbols and amounts to numbers. Unparseable values become null."""
    integers = [
        casts.to_whole_number(name).alias(name) for name in ("id", "variable_symbol")
    ]
    amounts = [
        casts.to_number(name).alias(name)
        for name in ("subtotal", "total", "exchange_rate")
    ]
    return _union_staging_tables(Tables(spark, data_dir), *integers, *amounts)


def to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date fields of all staged rows. Unparseable values become null."""
    date_cols = ("issued_on", "taxable_fulfillment_due", "due_on", "paid_on")
    return _union_staging_tables(
        Tables(spark, data_dir),
        *(casts.to_date(name).alias(name) for name in date_cols),
    )


def type_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast staged invoices to their ten ledger columns and flag rows that fail validation."""
    return _select_typed_rows(Tables(spark, data_dir), INVOICES)


def type_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast staged expenses to their eight ledger columns and flag rows that fail validation."""
    return _select_typed_rows(Tables(spark, data_dir), EXPENSES)


def last_write_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged invoices to one change per merge key, with its first and last arrival positions."""
    changes = merge.last_write_wins(
        get_valid_rows(Tables(spark, data_dir).staging(INVOICES), INVOICES), INVOICES
    )
    arrival_exprs = (
        f"{prefix}.{name} AS {prefix}_{name}"
        for prefix in ("first", "last")
        for name in ARRIVAL_ORDER
    )
    return changes.selectExpr(
        *INVOICES.key, *INVOICES.payload, *arrival_exprs, "arrivals"
    )


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate ids to staged invoice rows in arrival order, starting after the ledger's maximum id."""
    tables = Tables(spark, data_dir)
    df = tables.staging(INVOICES).select(
        *ARRIVAL_ORDER, "account", F.spark_partition_id().alias("split")
    )
    return ids.assign_ids(
        df, [*ARRIVAL_ORDER, "split"], INVOICES.surrogate, after=tables.ledger(INVOICES)
    ).drop("split")


def stamp_insert(
    spark: SparkSession, data_dir: str, actor: str = "loader"
) -> DataFrame:
    """Return the audit column values that each staged invoice would get on insert."""
    staged = Tables(spark, data_dir).staging(INVOICES)
    return audit.stamp_insert(staged, F.col("imported_at"), actor).select(
        *ARRIVAL_ORDER, *AUDIT
    )


def stamp_update(
    spark: SparkSession, data_dir: str, actor: str = "loader"
) -> DataFrame:
    """Return the audit columns of every expense ledger row, updated where a valid staged row matches."""
    tables = Tables(spark, data_dir)
    changes = merge.last_write_wins(
        get_valid_rows(tables.staging(EXPENSES), EXPENSES), EXPENSES
    )
    update_times = changes.select(*EXPENSES.key, "last.imported_at")
    joined = join_per_key(tables.ledger(EXPENSES), update_times, EXPENSES.key, "left")
    updated = audit.stamp_update(joined, F.col("imported_at"), actor)
    return updated.select(
        EXPENSES.surrogate, F.isnotnull("imported_at").alias("touched"), *AUDIT
    )


def _select_typed_rows(tables: Tables, entity: Entity) -> DataFrame:
    return cast_and_validate_rows(tables.staging(entity), entity).select(
        *ARRIVAL_ORDER, *entity.key, *entity.payload, "refused"
    )


def _union_staging_tables(tables: Tables, *columns: Column) -> DataFrame:
    return union_resources(
        lambda entity: tables.staging(entity).select(*ARRIVAL_ORDER, *columns)
    )
