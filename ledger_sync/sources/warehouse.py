"""Access to all tables managed by the jobs, under a single root directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledger_sync import schemas
from ledger_sync.entities import Entity
from ledger_sync.session import make_scratch_path
from ledger_sync.sources.ledger import Ledger
from ledger_sync.sources.store import LogTable, SnapshotTable, Store
from ledger_sync.sources.tables import Tables


@dataclass(frozen=True)
class Warehouse:
    """The tables under ``root``, optionally seeded from the read-only tables in ``opening``."""

    spark: SparkSession
    root: str
    opening: Tables | None = None

    @classmethod
    def continuing(cls, tables: Tables, root: str | None = None) -> "Warehouse":
        """Create a warehouse seeded from ``tables``. ``root`` defaults to a new path in the shared directory."""
        return cls(
            tables.spark, root or make_scratch_path(tables.spark, "warehouse"), tables
        )

    @property
    def raw_log(self) -> LogTable:
        return LogTable(
            self.store("raw_log"),
            "pages",
            schemas.RAW_LOG,
            self._opening("raw_imports"),
        )

    @property
    def token_log(self) -> LogTable:
        return LogTable(
            self.store("token_log"),
            "tokens",
            schemas.TOKEN_LOG,
            self._opening("token_log"),
        )

    def staging(self, entity: Entity) -> SnapshotTable:
        name = f"{entity.name}_staging"
        return SnapshotTable(
            self.store(name), "staging", entity.staging_schema, self._opening(name)
        )

    def ledger(self, entity: Entity) -> Ledger:
        name = f"{entity.name}_ledger"
        return Ledger(self.store(name), entity, self._opening(name))

    def store(self, name: str) -> Store:
        return Store(self.spark, f"{self.root}/{name}")

    def save(self, job: str, **results: DataFrame) -> dict[str, DataFrame]:
        """Overwrite a job's result tables in a single commit and read them back from storage."""
        store = self.store(job)
        tables = {
            name: SnapshotTable(store, name, dict(df.dtypes))
            for name, df in results.items()
        }
        store.commit(*(tables[name].writing(df) for name, df in results.items()))
        return {name: table.read() for name, table in tables.items()}

    def saved(self, job: str, name: str) -> DataFrame:
        """Read the latest version of a job's result table."""
        paths = self.store(job).find(f"table={name}")
        if not paths:
            raise FileNotFoundError(
                f"{job} has saved no table {name} under {self.root}"
            )
        return self.spark.read.parquet(paths[-1])

    def _opening(self, name: str) -> str | None:
        return self.opening.path(name) if self.opening else None
