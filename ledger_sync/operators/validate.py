"""Cast staged strings to the ledger schema and flag rows that fail validation."""

from collections.abc import Sequence
from functools import lru_cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_sync.entities import Entity, LedgerColumn
from ledger_sync.functions.casts import to_date, to_number, to_whole_number
from ledger_sync.functions.json_values import exceeds_max_depth
from ledger_sync.operators.pages import (
    TagRule,
    read_fields,
    select_imports,
    staged_text,
)
from ledger_sync.schemas import AMOUNT_TYPE, LINEAGE

TOO_DEEP_MARKER = "(nested too deeply)"

_PARSERS_BY_TYPE = {"bigint": to_whole_number, AMOUNT_TYPE: to_number, "date": to_date}
_REJECTION_REASONS = {
    "bigint": "not_whole",
    AMOUNT_TYPE: "not_number",
    "date": "not_date",
    "string": "too_wide",
}


def cast_and_validate_rows(
    staged: DataFrame, entity: Entity, keep: Sequence[str] = tuple(LINEAGE)
) -> DataFrame:
    """Return the ``keep`` columns, typed ledger columns and the validation columns of :func:`validate_staged_rows`.

    Unparseable values become null; strings are never truncated.
    """
    value_exprs = (
        f"{_get_typed_column_name(value)} AS {value.column}" for value in entity.values
    )
    return _with_validation_columns(staged, entity).selectExpr(
        *keep, *value_exprs, "refused", "failed_fields"
    )


def validate_staged_rows(staged: DataFrame, entity: Entity) -> DataFrame:
    """Add the ``refused`` flag and ``failed_fields``, a sorted, comma-separated list of invalid fields.

    A row is rejected if a typed field is non-null but unparseable, or a string exceeds its ledger column's width.
    """
    return _with_validation_columns(staged, entity).drop(
        *map(_get_typed_column_name, _get_values_to_cast(entity))
    )


def get_valid_rows(
    staged: DataFrame, entity: Entity, keep: Sequence[str] = tuple(LINEAGE)
) -> DataFrame:
    """Return the rows that pass validation, cast to the ledger's types."""
    return (
        cast_and_validate_rows(staged, entity, keep)
        .filter("NOT refused")
        .drop("refused", "failed_fields")
    )


def failures(staged: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per invalid field of each staged row, with the ``field``, its ``value`` and the ``reason``."""
    field_errors = (
        F.when(
            _is_invalid_field(value),
            F.struct(
                F.lit(value.field).alias("field"),
                F.col(value.field).alias("value"),
                F.lit(_REJECTION_REASONS[value.dtype]).alias("reason"),
            ),
        )
        for value in _get_values_to_validate(entity)
    )
    rejected = _with_validation_columns(staged, entity).filter("refused")
    return rejected.select(
        "import_id", "pos", "account", F.inline(F.array_compact(F.array(*field_errors)))
    )


def validate_pages(
    pages: DataFrame,
    entity: Entity,
    fields: Sequence[str] | None = None,
    tags: TagRule = "single",
) -> DataFrame:
    """Validate the entity's pages before exploding them into documents, which avoids a shuffle.

    Adds ``failed_fields`` across the page's documents, null for a valid page; ``elements``, null unless the body is a
    JSON array; and ``content``, each document's string values for ``fields`` (the ledger fields by default).
    A page that is nested too deeply to parse may still contain documents, so it fails with ``TOO_DEEP_MARKER``.
    """
    fields = tuple(fields or entity.ledger_fields)
    parsed = read_fields(select_imports(pages, entity.resource), fields, tags)
    validated = parsed.withColumn(
        "failed_fields", _get_page_failed_fields(entity, fields)
    )
    depth_error = F.when(
        F.isnull("content") & exceeds_max_depth(F.col("response_json")), TOO_DEEP_MARKER
    )
    return validated.withColumn(
        "failed_fields", depth_error.otherwise(F.expr("nullif(failed_fields, '')"))
    )


def _get_values_to_cast(entity: Entity) -> list[LedgerColumn]:
    return [value for value in entity.values if value.dtype in _PARSERS_BY_TYPE]


def _get_values_to_validate(entity: Entity) -> list[LedgerColumn]:
    to_validate = (
        value
        for value in entity.values
        if value.dtype in _PARSERS_BY_TYPE or value.width
    )
    return sorted(to_validate, key=lambda value: value.field)


def _get_typed_column_name(value: LedgerColumn) -> str:
    return f"_typed_{value.field}" if value.dtype in _PARSERS_BY_TYPE else value.field


def _is_invalid_value(value: LedgerColumn, text: Column, parsed: Column) -> Column:
    return F.isnotnull(text) & (
        F.length(text) > value.width if value.width else F.isnull(parsed)
    )


def _is_invalid_field(value: LedgerColumn) -> Column:
    return _is_invalid_value(
        value, F.col(value.field), F.col(_get_typed_column_name(value))
    )


def _with_validation_columns(staged: DataFrame, entity: Entity) -> DataFrame:
    typed_cols, validation_cols = _build_validation_columns(entity)
    return staged.withColumns(typed_cols).withColumns(validation_cols)


@lru_cache
def _build_validation_columns(
    entity: Entity,
) -> tuple[dict[str, Column], dict[str, Column]]:
    typed_cols = {
        _get_typed_column_name(value): _PARSERS_BY_TYPE[value.dtype](value.field)
        for value in _get_values_to_cast(entity)
    }
    invalid_flags = {
        value.field: _is_invalid_field(value)
        for value in _get_values_to_validate(entity)
    }
    is_rejected = reduce(or_, invalid_flags.values())
    failed_fields = F.concat_ws(
        ",", *(F.when(is_invalid, field) for field, is_invalid in invalid_flags.items())
    )
    return typed_cols, {
        "refused": is_rejected,
        "failed_fields": F.when(is_rejected, failed_fields),
    }


@lru_cache
def _get_page_failed_fields(entity: Entity, fields: tuple[str, ...]) -> Column:
    def has_invalid_value(value: LedgerColumn) -> Column:
        index = fields.index(value.field)
        parse = _PARSERS_BY_TYPE.get(value.dtype, lambda text: text)
        staged_values = F.transform(
            "content",
            lambda document: staged_text(entity, value.field, document[index]),
        )
        return F.exists(
            staged_values, lambda text: _is_invalid_value(value, text, parse(text))
        )

    return F.concat_ws(
        ",",
        *(
            F.when(has_invalid_value(value), value.field)
            for value in _get_values_to_validate(entity)
        ),
    )
