"""Maintenance after repeated loads: deduplicate and soft-delete ledger rows, and compact ledgers and the raw log."""

import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_sync.entities import EXPENSES, Entity
from ledger_sync.functions.casts import timestamp_literal
from ledger_sync.operators.audit import stamp_update
from ledger_sync.operators.keyed import all_not_null, join_per_key
from ledger_sync.operators.sequences import get_id_block, assign_run_numbers
from ledger_sync.schemas import RAW_LOG
from ledger_sync.session import materialize
from ledger_sync.sources import files
from ledger_sync.sources.ledger import Ledger
from ledger_sync.sources.store import Store

_PAGE_KEY = ("account", "resource", "page")
_PAGE_RUN_KEY = (*_PAGE_KEY, "stretch_no")


def mark_duplicates(ledger_df: DataFrame, entity: Entity) -> DataFrame:
    """Annotate each ledger row with its duplicate group's ``kept_id`` and ``group_size``, and a ``removed`` flag.

    Rows with a complete key are duplicates if their keys match; rows with a null key column must also match on the
    full payload. The row with the latest ``upd_dt`` is kept, with ties broken by the lowest surrogate key.
    """
    return _join_duplicate_groups(
        ledger_df, _find_duplicate_groups(ledger_df, entity), entity
    )


def remove_duplicates(ledger: Ledger) -> DataFrame:
    """Move a stored ledger's duplicates to ``ledger.archive`` and return all rows with their duplicate flags.

    Month partitions without duplicates are not rewritten.
    """
    version = ledger.store.next_version()
    flag_duplicates = partial(
        _join_duplicate_groups,
        groups=_find_duplicate_groups(ledger.read(), ledger.entity),
        entity=ledger.entity,
    )
    flagged_rows = flag_duplicates(ledger.read())
    duplicates = flagged_rows.filter("removed")
    archive_write = ledger.archive.writing(duplicates)
    ledger.rewrite_months(
        duplicates,
        lambda rows: flag_duplicates(rows).filter("NOT removed"),
        archive_write,
        version=version,
    )
    return flagged_rows


def soft_delete(
    expenses: DataFrame, gone: DataFrame, reason: str, now: datetime, actor: str | None
) -> DataFrame:
    """Soft-delete the expenses whose ``id_source`` is in ``gone``, flagging newly deleted rows as ``retired``.

    Rows that are already deleted keep their reason and timestamp, so the job is idempotent.
    """
    delete_keys = gone.select(*EXPENSES.key, F.lit(True).alias("retired")).distinct()
    flagged_rows = join_per_key(
        expenses, delete_keys.filter(all_not_null(EXPENSES.key)), EXPENSES.key, "left"
    ).withColumn(
        "retired", F.expr("retired IS NOT NULL AND del_flg IS DISTINCT FROM 'Y'")
    )
    deleted_at = F.when(F.col("retired"), timestamp_literal(now))
    updates = {
        "deletion_type": F.lit(reason),
        "del_flg": F.lit("Y"),
        "deleted_dt": F.col("upd_dt"),
    }
    audited_rows = stamp_update(flagged_rows, deleted_at, actor, upd_by="actor")
    return audited_rows.withColumns(
        {name: F.nvl2(deleted_at, value, name) for name, value in updates.items()}
    )


def apply_soft_delete(
    ledger: Ledger,
    gone: DataFrame,
    reason: str,
    now: datetime,
    actor: str | None = None,
) -> DataFrame:
    """Commit a :func:`soft_delete` and return all rows with their flags. Only affected months are rewritten."""
    version = ledger.store.next_version()
    flag_deleted = partial(
        soft_delete,
        gone=materialize(gone.select(*EXPENSES.key)),
        reason=reason,
        now=now,
        actor=actor,
    )
    flagged_rows = flag_deleted(ledger.read())
    ledger.rewrite_months(flagged_rows.filter("retired"), flag_deleted, version=version)
    return flagged_rows


def compact_ledger(ledger: Ledger, target: Store, keep: int) -> Ledger:
    """Rewrite a ledger's latest ``keep`` versions into an empty replacement store, preserving version numbers.

    The oldest retained version is written as a full snapshot and later ones as their changed month partitions. This
    drops data that only expired versions need and makes the file count independent of the number of past merges. The
    latest version also gets the last id, the progress and the other side tables, so loads can resume from it. The new
    store is published atomically. The old store is left unchanged and can be deleted once it has no readers.
    """
    versions = ledger.store.versions()[-keep:]
    if keep < 1 or not versions:
        raise ValueError("at least one stored version must be kept")
    temp_ledger = Ledger(
        Store(target.spark, f"{target.root}.pending-{uuid.uuid4().hex}"), ledger.entity
    )
    previous_folders = {}
    for version in versions:
        snapshot = ledger.as_of(version)
        folders = snapshot.month_folders()
        changed_months = {
            month for month, _ in folders.items() ^ previous_folders.items()
        }
        rows, replaced_months = (
            (snapshot.months.read(changed_months), changed_months)
            if previous_folders
            else (snapshot.read(), None)
        )
        writes = [temp_ledger.months.writing(rows, replaced_months)]
        if version == versions[-1]:
            writes += [
                table.writing(table.read().hint("rebalance"))
                for table in snapshot.side_tables()
                if table.exists()
            ]
        temp_ledger.store.commit(
            *writes, temp_ledger.noting_last_id(snapshot.last_id()), version=version
        )
        previous_folders = folders
    files.rename(target.spark, temp_ledger.store.root, target.root)
    return Ledger(target, ledger.entity)


def compact_log(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw log into ``(bodies, occurrences)``, from which :func:`restore_log` rebuilds it.

    Consecutive imports of a page with the same body form a run, numbered by ``stretch_no``. ``bodies`` holds the first
    row of each run, with ``copies`` and ``bytes_saved``; ``occurrences`` holds every row's id and timestamp. Bodies
    are compared by SHA-256, so only digests are sorted.
    """
    digests = materialize(
        raw.withColumn("digest", F.sha2("response_json", 256)).drop("response_json")
    )
    runs = assign_run_numbers(
        digests, _PAGE_KEY, ["import_id"], get_id_block("import_id"), ["digest"]
    )
    occurrences = materialize(
        runs.selectExpr("import_id", "imported_at", *_PAGE_KEY, "run_no AS stretch_no")
    )
    run_stats = occurrences.groupBy(*_PAGE_RUN_KEY).agg(
        F.min("import_id").alias("import_id"),
        F.max("import_id").alias("last_import_id"),
        F.count("*").alias("copies"),
        F.max("imported_at").alias("last_seen_at"),
    )
    bytes_saved = F.expr("zeroifnull(octet_length(response_json)) * (copies - 1)")
    return (
        raw.join(run_stats.drop(*_PAGE_KEY), "import_id").withColumn(
            "bytes_saved", bytes_saved
        ),
        occurrences,
    )


def restore_log(bodies: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Rebuild the full raw log from the two tables returned by :func:`compact_log`."""
    return join_per_key(
        occurrences, bodies.select(*_PAGE_RUN_KEY, "response_json"), _PAGE_RUN_KEY
    ).select(*RAW_LOG)


def _with_content_key(ledger_df: DataFrame, entity: Entity) -> DataFrame:
    return ledger_df.withColumn(
        "_content", F.when(~all_not_null(entity.key), F.struct(*entity.payload))
    )


def _find_duplicate_groups(ledger_df: DataFrame, entity: Entity) -> DataFrame:
    row_id = F.col(entity.surrogate)
    kept_id = F.max_by(row_id, F.struct("upd_dt", F.bitwise_not(row_id))).alias(
        "kept_id"
    )
    grouped = _with_content_key(ledger_df, entity).groupBy(*entity.key, "_content")
    return materialize(
        grouped.agg(kept_id, F.count("*").alias("group_size")).filter("group_size > 1")
    )


def _join_duplicate_groups(
    rows: DataFrame, groups: DataFrame, entity: Entity
) -> DataFrame:
    row_id = F.col(entity.surrogate)
    return (
        join_per_key(
            _with_content_key(rows, entity), groups, [*entity.key, "_content"], "left"
        )
        .withColumns(
            {
                "kept_id": F.coalesce("kept_id", row_id),
                "group_size": F.coalesce("group_size", F.lit(1)),
            }
        )
        .withColumn("removed", F.col("kept_id") != row_id)
        .drop("_content")
    )
