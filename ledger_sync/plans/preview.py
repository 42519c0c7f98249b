"""Preview a ledger merge and report its effect on month partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_sync.entities import Entity
from ledger_sync.functions import money
from ledger_sync.operators.keyed import join_per_key, union_all
from ledger_sync.operators.merge import last_write_wins
from ledger_sync.operators.validate import get_valid_rows
from ledger_sync.session import materialize


def preview_merge(
    ledger_df: DataFrame, staged_df: DataFrame, entity: Entity
) -> DataFrame:
    """Dry-run a merge and return the action for each staged key: ``insert``, ``change`` or ``same``.

    The result also includes the matched row count (``ledger_rows``), the ``changed_columns``, whether any match
    is ``soft_deleted``, and the net change to the ledger total (``subtotal_change``).
    """
    key_columns = list(entity.key)
    latest_df = last_write_wins(get_valid_rows(staged_df, entity), entity)
    changes_df = materialize(
        latest_df.select(*key_columns, F.struct(*entity.payload).alias("new"))
    )

    changed_columns = (
        F.when(F.expr(f"bool_or(NOT {name} <=> new.{name})"), name)
        for name in sorted(entity.payload)
    )
    is_deleted = (
        F.expr("del_flg <=> 'Y'") if "del_flg" in entity.local_columns else F.lit(False)
    )
    matches_df = (
        join_per_key(ledger_df, changes_df, key_columns)
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("ledger_rows"),
            F.nullif(F.concat_ws(",", *changed_columns), F.lit("")).alias(
                "changed_columns"
            ),
            F.bool_or(is_deleted).alias("soft_deleted"),
            money.subtract(money.total("new.subtotal"), money.total("subtotal")).alias(
                "subtotal_change"
            ),
        )
    )
    return changes_df.join(matches_df, key_columns, "left").selectExpr(
        *key_columns,
        "CASE WHEN ledger_rows IS NULL THEN 'insert' WHEN changed_columns IS NULL THEN 'same' ELSE 'change' END action",
        "zeroifnull(ledger_rows) AS ledger_rows",
        "changed_columns",
        "coalesce(soft_deleted, false) AS soft_deleted",
        "coalesce(subtotal_change, new.subtotal, 0) AS subtotal_change",
    )


def compare_month_partitions(
    before_df: DataFrame, after_df: DataFrame, entity: Entity
) -> DataFrame:
    """Compare two ``Ledger.read_with_layout`` snapshots by month partition.

    A partition is ``rewritten`` if any of its current or former rows is now stored in a different ledger version.
    """
    old_layout_df = before_df.selectExpr(
        entity.surrogate, "issued_month AS old_month", "version AS old_version"
    )
    joined_df = after_df.select(
        entity.surrogate, "issued_month", "version", "subtotal"
    ).join(old_layout_df, entity.surrogate, "left")
    transitions_df = joined_df.groupBy("old_month", "issued_month").agg(
        F.count("*").alias("n"),
        F.sum("subtotal").alias("subtotal"),
        F.expr("bool_or(NOT version <=> old_version) AS rewritten"),
    )
    transitions_df = materialize(transitions_df)
    source_months_df = transitions_df.filter("old_month IS NOT NULL").selectExpr(
        "old_month AS month",
        "n AS rows_before",
        "if(old_month = issued_month, 0, n) AS moved_out",
        "rewritten",
    )
    target_months_df = transitions_df.selectExpr(
        "issued_month AS month", "n AS rows_after", "subtotal", "rewritten"
    )
    return (
        union_all([source_months_df, target_months_df])
        .groupBy(F.col("month").alias("issued_month"))
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("rows_before", "rows_after", "moved_out")
            ),
            money.total("subtotal").alias("subtotal_after"),
            F.bool_or("rewritten").alias("rewritten"),
        )
    )
