"""Ledger storage, partitioned by issue month with each file sorted by merge key.

Date range reads use partition pruning, key lookups skip Parquet row groups and pages using min/max statistics, and
merges rewrite only the affected partitions.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_sync import schemas
from ledger_sync.entities import Entity
from ledger_sync.operators.keyed import union_all
from ledger_sync.operators.merge import MergePlan
from ledger_sync.sources import files
from ledger_sync.sources.store import (
    LogTable,
    PartitionedTable,
    SnapshotTable,
    Store,
    Table,
    Write,
)

_ISSUED_MONTH = "coalesce(date_format(issued_on, 'yyyy-MM'), 'none')"


def issued_month() -> Column:
    """Return the month of ``issued_on``, such as ``2025-03``, or ``none`` if the date is null."""
    return F.expr(_ISSUED_MONTH)


class Ledger:
    """An entity's ledger and its auxiliary tables, which are committed together to stay consistent.

    ``opening`` is the path of a read-only seed ledger. The first write copies all of its data into the store.
    """

    def __init__(self, store: Store, entity: Entity, opening: str | None = None):
        self.store = store
        self.entity = entity
        self.opening = opening
        self.months = PartitionedTable(
            store,
            "ledger",
            entity.ledger_schema,
            entity.key,
            "issued_month",
            _ISSUED_MONTH,
        )
        self.progress = SnapshotTable(store, "progress", schemas.LOAD_PROGRESS)
        self.passed_over = SnapshotTable(store, "passed_over", schemas.SKIPPED_PAGES)
        self.run_report = SnapshotTable(store, "run_report", schemas.RUN_REPORT)
        self.page_states = LogTable(store, "page_states", schemas.PAGE_STATES)
        self.quarantined_pages = LogTable(
            store, "quarantined_pages", schemas.QUARANTINED_PAGES
        )
        self.refused_rows = LogTable(
            store, "refused_rows", {**entity.staging_schema, "failed_fields": "string"}
        )
        self.archive = LogTable(
            store, "archive", {**entity.ledger_schema, "kept_id": "bigint"}
        )

    def side_tables(self) -> list[Table]:
        return [table for table in vars(self).values() if isinstance(table, Table)]

    def as_of(self, version: int) -> "Ledger":
        """Return the ledger and its auxiliary tables as of ``version``, for time travel reads."""
        return Ledger(replace(self.store, as_of=version), self.entity, self.opening)

    def read(self) -> DataFrame:
        return self._rows(self.read_with_layout())

    def read_with_layout(self) -> DataFrame:
        """Read the ledger with each row's ``issued_month`` and the ``version`` that last wrote that partition."""
        if self.opening and not self.months.exists():
            seed_df = files.read_parquet(
                self.store.spark, self.entity.ledger_schema, [self.opening]
            )
            return seed_df.withColumns(
                {"version": F.lit(None).cast("bigint"), "issued_month": issued_month()}
            )
        return self.months.read_with_layout()

    def read_period(self, start: date, end: date) -> DataFrame:
        """Read the rows issued between ``start`` and ``end``, inclusive."""
        partition_filter = F.col("issued_month").between(
            start.isoformat()[:7], end.isoformat()[:7]
        )
        return self._rows(
            self.read_with_layout().filter(
                partition_filter & F.col("issued_on").between(start, end)
            )
        )

    def lookup(self, *key_values: int | str) -> DataFrame:
        """Return the rows matching a merge key, with values given in ``entity.key`` order."""
        df = self.read()
        for name, value in zip(self.entity.key, key_values, strict=True):
            df = df.filter(F.col(name) == value)
        return df

    def month_folders(self) -> dict[str, str]:
        """Map each month to its current partition directory. Superseded directories are no longer read."""
        return self.months.folders()

    def last_id(self) -> int | None:
        """Return the last surrogate id assigned by a merge since the last full overwrite, if any."""
        return self.store.note("ids").get("last")

    def noting_last_id(self, last_id: int | None) -> Write:
        return self.store.noting("ids", {"last": last_id})

    def overwrite(
        self, df: DataFrame, *extra_writes: Write, version: int | None = None
    ) -> None:
        """Overwrite the entire ledger in the same commit as ``extra_writes``."""
        self.store.commit(
            self.months.writing(df),
            self.noting_last_id(None),
            *extra_writes,
            version=version
        )

    def apply(self, plan: MergePlan, *extra_writes: Write, version: int) -> None:
        """Apply a merge plan in the same commit as ``extra_writes``. Unaffected partitions are not rewritten."""
        dates = union_all(
            df.select("issued_on")
            for df in (plan.overwritten, plan.updates, plan.inserts)
        )
        self.rewrite_months(
            dates,
            plan.applied_to,
            self.noting_last_id(plan.last_id),
            *extra_writes,
            version=version
        )

    def rewrite_months(
        self,
        dates: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        *extra_writes: Write,
        version: int
    ) -> None:
        """Rewrite the affected month partitions using ``transform``, in the same commit as ``extra_writes``.

        ``dates`` must contain both the old and the new ``issued_on`` of every changed row.
        """
        partitions = self.months.parts_of(dates) if self.months.exists() else None
        affected_df = (
            self.read() if partitions is None else self.months.read(partitions)
        )
        self.store.commit(
            self.months.writing(transform(affected_df), partitions),
            *extra_writes,
            version=version
        )

    def _rows(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self.entity.ledger_schema)
