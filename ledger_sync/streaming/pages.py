"""Streaming jobs that route and monitor pages arriving in the raw log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_sync import schemas
from ledger_sync.entities import ENTITIES, Entity
from ledger_sync.functions.casts import whole_hours
from ledger_sync.functions.json_values import array_length
from ledger_sync.operators.keyed import union_all
from ledger_sync.operators.pages import expand_fields, parse_pages
from ledger_sync.operators.validate import validate_pages
from ledger_sync.session import materialize
from ledger_sync.sources.store import LogTable, PartitionedTable, Store, Write
from ledger_sync.streaming.job import CommittingJob

_QUARANTINE_REASON_EXPR = "CASE WHEN elements IS NULL THEN 'not_array' WHEN failed_fields IS NOT NULL THEN 'refused' END"

HOURLY_HEALTH: schemas.Schema = {
    "resource": "string",
    "hour_start": "timestamp_ntz",
    "pages": "bigint",
    "empty_pages": "bigint",
    "broken_pages": "bigint",
    "documents": "bigint",
    "body_bytes": "bigint",
}


class PageRouter(CommittingJob):
    """Appends each page's documents to the staging table for its resource, or quarantines the page.

    A page is quarantined as ``not_array``, or as ``refused`` if any of its documents fails ledger validation.
    Pages for other resources are ignored.
    """

    def __init__(self, store: Store):
        super().__init__(store)
        self.staging = {
            entity: LogTable(store, f"{entity.name}_staging", entity.staging_schema)
            for entity in ENTITIES
        }
        self.quarantine = LogTable(
            store, "quarantine", {**schemas.QUARANTINED_PAGES, "reason": "string"}
        )
        self.seen = LogTable(
            store, "seen", {"import_id": "bigint", "resource": "string"}
        )

    def writes(self, batch_df: DataFrame) -> list[Write]:
        routed_df = union_all(self._routed(batch_df, entity) for entity in ENTITIES)
        # Populate all three tables in one partitioned write so that each page is parsed only once.
        writer = routed_df.write.mode("append").partitionBy("table")
        return [writer.parquet, self.seen.writing(batch_df)]

    def outcomes(self) -> DataFrame:
        """Return each page's ``destination``, ``reason`` and ``staged_rows`` count from the stored tables."""
        staged_df = union_all(
            table.read().select("import_id") for table in self.staging.values()
        )
        destination = F.when(F.isnotnull("reason"), self.quarantine.name)
        for entity, table in self.staging.items():
            destination = destination.when(
                F.col("resource") == entity.resource, table.name
            )
        return (
            self.seen.read()
            .join(
                self.quarantine.read().select("import_id", "reason"),
                "import_id",
                "left",
            )
            .join(staged_df.groupBy("import_id").count(), "import_id", "left")
            .withColumn("destination", destination.otherwise("ignored"))
            .selectExpr(
                "import_id", "destination", "reason", "zeroifnull(count) AS staged_rows"
            )
        )

    def _routed(self, pages_df: DataFrame, entity: Entity) -> DataFrame:
        """Return one row per document of a valid page and one per invalid page, tagged with the target ``table``."""
        validated_df = validate_pages(pages_df, entity, entity.fields).withColumn(
            "reason", F.expr(_QUARANTINE_REASON_EXPR)
        )
        routed_df = validated_df.withColumns(
            {
                "content": F.expr("nvl2(reason, NULL, content)"),
                "response_json": F.expr("nvl2(reason, response_json, NULL)"),
                "table": F.nvl2(
                    "reason",
                    F.lit(self.quarantine.name),
                    F.lit(self.staging[entity].name),
                ),
            }
        )
        page_cols = [*self.quarantine.schema, "`table`"]
        exploded_df = routed_df.selectExpr(
            *page_cols, "posexplode_outer(content) AS (pos, content)"
        )
        return expand_fields(
            exploded_df.filter("pos IS NOT NULL OR reason IS NOT NULL"),
            entity,
            entity.fields,
            [*page_cols, "pos"],
        )


class FeedHealthMonitor(CommittingJob):
    """Counts pages, empty pages, malformed responses and data volume per resource and hour.

    The hourly metrics are partitioned by month, and a batch updates only the partitions that it has pages for.
    """

    def __init__(self, store: Store):
        super().__init__(store)
        month_expr = "date_format(hour_start, 'yyyy-MM')"
        self.hours = PartitionedTable(
            store,
            "hours",
            HOURLY_HEALTH,
            ["resource", "hour_start"],
            "month",
            month_expr,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            parse_pages(stream_df)
            .withColumns(
                {
                    "elements": array_length(F.col("parsed")),
                    "hour_start": whole_hours("imported_at"),
                }
            )
            .selectExpr(
                "import_id",
                *self.hours.key,
                "1L AS pages",
                "if(elements = 0, 1L, 0L) AS empty_pages",
                "nvl2(elements, 0L, 1L) AS broken_pages",
                "zeroifnull(elements) AS documents",
                "zeroifnull(octet_length(response_json)) AS body_bytes",
            )
        )

    def writes(self, batch_df: DataFrame) -> list[Write]:
        # Every action on the batch reparses its pages, so materialize the hourly aggregates first.
        hourly_df = materialize(self._totals(batch_df))
        partitions = self.hours.parts_of(hourly_df)
        return [
            self.hours.writing(
                self._totals(union_all([self.hours.read(partitions), hourly_df])),
                partitions,
            )
        ]

    def _totals(self, df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in HOURLY_HEALTH
            if name not in self.hours.key
        )
        return df.groupBy(*self.hours.key).agg(*sums)
