"""Repair rows that were rejected only because their numbers or dates use locale-specific formats."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_sync.entities import Entity
from ledger_sync.operators.validate import validate_staged_rows
from ledger_sync.schemas import ARRIVAL_ORDER
from ledger_sync.session import materialize


def _build_repair_expressions() -> dict[str, Column]:
    """Build per-field expressions that normalize values like ``1 250,50``, ``31.12.2024``, timestamps and ``VS123``."""
    date_part = F.substring_index("issued_on", "T", 1)
    return {
        "subtotal": F.translate("subtotal", ", ", "."),
        "issued_on": F.regexp_replace(
            date_part, r"^(\d{1,2})\.(\d{1,2})\.(\d{4})\z", "$3-$2-$1"
        ),
        "variable_symbol": F.regexp_replace("variable_symbol", "^[A-Za-z]+", ""),
    }


def attempt_repairs(staged_df: DataFrame, entity: Entity) -> DataFrame:
    """Deduplicate the rejected rows, normalize their invalid fields, and revalidate them.

    ``refused`` and ``failed_fields`` hold the new validation result. The ``original`` struct holds the raw values.
    """
    repair_exprs = _build_repair_expressions()
    failed_fields = F.split("failed_fields", ",")
    rejected_df = (
        validate_staged_rows(staged_df, entity)
        .filter("refused")
        .distinct()
        .withColumn("original", F.struct(*repair_exprs))
    )
    normalized_df = rejected_df.withColumns(
        {
            name: F.when(F.array_contains(failed_fields, name), expr).otherwise(
                F.col(name)
            )
            for name, expr in repair_exprs.items()
        }
    )
    return materialize(
        validate_staged_rows(normalized_df, entity).sortWithinPartitions(*ARRIVAL_ORDER)
    )


def get_repaired_rows(attempts_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the rows that now pass validation, in the staging schema and ready to merge."""
    return attempts_df.filter("NOT refused").selectExpr(*entity.staging_schema)


def get_unrepaired_rows(attempts_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the rows that still fail validation, with their original values and remaining ``failed_fields``."""
    restored_df = attempts_df.filter("refused").withColumns(
        {name: F.col(f"original.{name}") for name in _build_repair_expressions()}
    )
    return restored_df.selectExpr(*entity.staging_schema, "failed_fields")
