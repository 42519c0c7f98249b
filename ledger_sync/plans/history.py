"""Build a type 2 slowly changing dimension of the document versions that the upsert overwrites."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_sync.entities import Entity
from ledger_sync.operators.keyed import all_not_null
from ledger_sync.operators.sequences import (
    get_id_block,
    assign_run_numbers,
    split_hot_keys,
)
from ledger_sync.operators.validate import get_valid_rows
from ledger_sync.schemas import ARRIVAL_ORDER
from ledger_sync.session import checkpoint


def build_version_history(staged: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per key and payload ``version``, effective from ``valid_from`` until ``valid_to``.

    A new version starts whenever the typed payload differs from the previous one in arrival order, even if it
    reverts to earlier values. ``sightings`` counts the downloads that contained the version.
    """
    key_cols = list(entity.key)
    valid_rows = checkpoint(
        get_valid_rows(staged, entity, (*ARRIVAL_ORDER, "imported_at")).filter(
            all_not_null(key_cols)
        )
    )
    regular_rows, hot_rows = split_hot_keys(valid_rows, key_cols)
    versions = _build_regular_key_history(regular_rows, entity).unionByName(
        _build_hot_key_history(hot_rows, entity)
    )
    return versions.select(
        *key_cols, "version", *entity.payload, "valid_from", "valid_to", "sightings"
    )


def _build_regular_key_history(rows: DataFrame, entity: Entity) -> DataFrame:
    """Build the history for rows already partitioned by key, without another shuffle."""
    key_window = Window.partitionBy(*entity.key)
    # Detect duplicates as ties in the sort that run numbering already needs. ``distinct`` would also build hash tables.
    dedup_window = key_window.orderBy(*ARRIVAL_ORDER, "imported_at", *entity.payload)
    is_duplicate = F.row_number().over(dedup_window) > F.rank().over(dedup_window)
    versions = _aggregate_versions(
        rows.withColumn("_copy", is_duplicate).filter("NOT _copy"), entity, block=None
    )
    return versions.withColumn(
        "valid_to", F.lead("valid_from").over(key_window.orderBy("version"))
    )


def _build_hot_key_history(rows: DataFrame, entity: Entity) -> DataFrame:
    """Build the history for hot keys without sending all of a key's rows or versions to a single task."""
    versions = checkpoint(
        _aggregate_versions(rows.distinct(), entity, get_id_block("import_id"))
    )
    next_versions = versions.selectExpr(
        *entity.key, "version - 1 AS version", "valid_from AS valid_to"
    )
    return versions.join(next_versions, [*entity.key, "version"], "left")


def _aggregate_versions(
    rows: DataFrame, entity: Entity, block: Column | None
) -> DataFrame:
    runs = assign_run_numbers(rows, entity.key, ARRIVAL_ORDER, block, entity.payload)
    return runs.groupBy(
        *entity.key, F.col("run_no").cast("int").alias("version"), *entity.payload
    ).agg(
        F.min_by("imported_at", F.struct(*ARRIVAL_ORDER)).alias("valid_from"),
        F.count("*").alias("sightings"),
    )
