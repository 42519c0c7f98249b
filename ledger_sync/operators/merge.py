"""Set-based upsert, equivalent to applying typed rows to a ledger one at a time.

* A row overwrites the full payload, including with nulls, of every ledger row with its key. The last write wins.
* An unmatched row is inserted with the next id, in order of first arrival.
* A row with a null in any key column never matches, so it is inserted each time it arrives.
* Rows are never deleted, and the ledger's local columns are never modified.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_sync.entities import Entity
from ledger_sync.operators.audit import UpdaterRule, stamp_insert, stamp_update
from ledger_sync.operators.ids import assign_ids_with_last_id
from ledger_sync.operators.keyed import all_not_null, join_per_key, look_up, union_all
from ledger_sync.schemas import ARRIVAL_ORDER
from ledger_sync.session import materialize

_ARRIVAL_METADATA_COLUMNS = (*ARRIVAL_ORDER, "imported_at")


def last_write_wins(rows: DataFrame, entity: Entity) -> DataFrame:
    """Deduplicate to the latest payload per fully non-null key, with the key's row count as ``arrivals``.

    ``first`` and ``last`` hold arrival metadata as structs of ``import_id``, ``pos`` and ``imported_at``.
    """
    arrival = F.struct(*_ARRIVAL_METADATA_COLUMNS)
    changes = (
        rows.filter(all_not_null(entity.key))
        .groupBy(*entity.key)
        .agg(
            F.min(arrival).alias("first"),
            F.max(F.struct(arrival.alias("last"), *entity.payload)).alias("_winner"),
            F.count("*").alias("arrivals"),
        )
    )
    return changes.select(*entity.key, "first", "_winner.*", "arrivals")


def get_existing_issue_dates(ledger: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the given merge keys that exist in the ledger, with their distinct issue dates."""
    return look_up(ledger.select(*keys_df.columns, "issued_on"), keys_df).distinct()


@dataclass(frozen=True)
class MergePlan:
    """The changes a batch makes to a ledger. Planning reads only the ledger's keys, ids and dates.

    ``updates`` has one row per fully non-null key in the batch, ``overwritten`` holds the keys and current issue
    dates of the matched ledger rows, and ``inserts`` holds the new ledger rows with their ``first`` arrival metadata.
    ``last_id`` is the last assigned surrogate id.
    """

    entity: Entity
    actor: str | None
    upd_by: UpdaterRule
    updates: DataFrame
    overwritten: DataFrame
    inserts: DataFrame
    last_id: int

    def applied_to(self, ledger: DataFrame) -> DataFrame:
        """Return the ledger with the plan applied. ``ledger`` may be any subset containing all overwritten rows."""
        entity = self.entity
        new_values = self.updates.select(
            *entity.key, F.struct("last", *entity.payload).alias("_new")
        )
        joined = join_per_key(ledger, new_values, entity.key, "left")
        updated = joined.withColumns(
            {name: F.nvl2("_new", f"_new.{name}", name) for name in entity.payload}
        )
        with_audit = stamp_update(
            updated, F.col("_new.last.imported_at"), self.actor, self.upd_by
        )
        return with_audit.selectExpr(*entity.ledger_schema).union(
            self.inserts.selectExpr(*entity.ledger_schema)
        )


def plan_changes(
    ledger: DataFrame,
    rows: DataFrame,
    entity: Entity,
    actor: str | None,
    upd_by: UpdaterRule = "creator",
    last_id: int | None = None,
) -> MergePlan:
    """Build the merge plan for validated, typed ``rows``, using ``imported_at`` as each row's audit timestamp.

    New ids continue from ``last_id``, which defaults to the ledger's maximum id.
    """
    keys = list(entity.key)
    arrival = F.struct(*_ARRIVAL_METADATA_COLUMNS)
    null_key_df = rows.filter(~all_not_null(keys)).select(
        *keys, arrival.alias("first"), arrival.alias("last"), *entity.payload
    )
    # Duplicate null-key rows tie on arrival order. The source partition id breaks the tie when sorting to assign ids.
    null_key_df = null_key_df.withColumn("split", F.spark_partition_id())
    changes = materialize(
        union_all([last_write_wins(rows, entity).drop("arrivals"), null_key_df])
    )

    updates = changes.filter(all_not_null(keys))
    overwritten = materialize(get_existing_issue_dates(ledger, updates.select(*keys)))
    unmatched = join_per_key(
        changes, overwritten.select(*keys).distinct(), keys, "left_anti"
    )

    order_by = ["first.import_id", "first.pos", "split"]
    after = ledger if last_id is None else last_id
    numbered, last_id = assign_ids_with_last_id(
        unmatched, order_by, entity.surrogate, after
    )
    with_defaults = numbered.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in entity.local_columns.items()}
    )
    with_audit = stamp_insert(with_defaults, F.col("first.imported_at"), actor)
    inserts = stamp_update(with_audit, F.col("last.imported_at"), actor, upd_by)
    return MergePlan(entity, actor, upd_by, updates, overwritten, inserts, last_id)


def upsert(
    ledger: DataFrame,
    rows: DataFrame,
    entity: Entity,
    actor: str | None,
    upd_by: UpdaterRule = "creator",
) -> DataFrame:
    """Return the full ledger after upserting the validated, typed ``rows``."""
    return plan_changes(ledger, rows, entity, actor, upd_by).applied_to(ledger)
