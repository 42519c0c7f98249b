"""Backfill data from the raw log that flattening and the ledger schemas omit."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_sync.entities import Entity
from ledger_sync.functions import json_values as J
from ledger_sync.functions.casts import timestamp_literal, to_number
from ledger_sync.operators.keyed import all_not_null, join_per_key, latest_per_key
from ledger_sync.operators.pages import (
    explode_content,
    field_texts,
    flatten,
    expand_fields,
    read_pages,
    select_imports,
)
from ledger_sync.operators.validate import get_valid_rows, cast_and_validate_rows
from ledger_sync.schemas import ARRIVAL_ORDER


def backfill_ledger_tags(
    ledger: DataFrame, raw_log: DataFrame, entity: Entity, now: datetime, actor: str
) -> DataFrame:
    """Backfill each ledger row with all tags from the latest valid document for its key, and add an ``outcome``.

    ``outcome`` is ``changed``, ``same``, ``too_wide`` (exceeds the column width) or ``not_seen`` (no raw log match).
    Only changed rows are updated, with their update audit columns set to ``now`` and ``actor``.
    """
    fields = entity.ledger_fields

    def extract_fields_and_tags(page: Column) -> Column:
        all_tags = F.transform(
            J.extract_document_fields(page, ["tags"]).tags, J.joined_tags
        )
        return F.zip_with(
            field_texts(page, fields),
            all_tags,
            lambda values, tags: F.concat(values, F.array(tags)),
        )

    documents = explode_content(
        read_pages(select_imports(raw_log, entity.resource), extract_fields_and_tags)
    )
    staged = expand_fields(documents, entity, (*fields, "all_tags"), ARRIVAL_ORDER)
    valid_rows = get_valid_rows(staged, entity, (*ARRIVAL_ORDER, "all_tags")).filter(
        all_not_null(entity.key)
    )
    latest = latest_per_key(
        valid_rows, entity.key, ARRIVAL_ORDER, ["import_id", "all_tags"]
    )

    max_length = next(value.width for value in entity.values if value.column == "tags")
    outcome = (
        F.when(F.isnull("import_id"), "not_seen")
        .when(F.length("all_tags") > max_length, "too_wide")
        .when(F.equal_null("all_tags", "tags"), "same")
        .otherwise("changed")
    )
    is_changed = F.col("outcome") == "changed"
    updates = {
        "tags": F.col("all_tags"),
        "upd_dt": timestamp_literal(now),
        "upd_by": F.lit(actor),
    }
    return (
        join_per_key(ledger, latest, entity.key, "left")
        .withColumn("outcome", outcome)
        .withColumns(
            {
                name: F.when(is_changed, value).otherwise(F.col(name))
                for name, value in updates.items()
            }
        )
        .drop("import_id", "all_tags")
    )


def add_currency_columns(
    ledger: DataFrame, raw_log: DataFrame, entity: Entity
) -> DataFrame:
    """Enrich the ledger with the currency, exchange rate and home-currency amount of each key's latest raw document.

    ``amount_agrees`` flags whether that document's subtotal matches the ledger's, and thus whether these values apply.
    """
    currency_cols = ("currency", "exchange_rate", "native_subtotal")
    staged = flatten(
        raw_log, entity, (*entity.ledger_fields, *currency_cols), keep=ARRIVAL_ORDER
    )
    typed_rows = cast_and_validate_rows(
        staged, entity, (*ARRIVAL_ORDER, *currency_cols)
    ).filter(all_not_null(entity.key))
    latest = latest_per_key(
        typed_rows, entity.key, ARRIVAL_ORDER, ["import_id", "subtotal", *currency_cols]
    ).select(
        *entity.key,
        F.col("import_id").alias("source_import_id"),
        "currency",
        to_number("exchange_rate").alias("exchange_rate"),
        to_number("native_subtotal").alias("native_subtotal"),
        F.col("subtotal").alias("source_subtotal"),
    )
    subtotals_match = F.when(
        F.isnotnull("source_import_id"), F.equal_null("source_subtotal", "subtotal")
    )
    return (
        join_per_key(ledger, latest, entity.key, "left")
        .withColumn("amount_agrees", subtotals_match)
        .drop("source_subtotal")
    )
