"""Streaming jobs that track invoice changes across the snapshots staged by repeated downloads.

State is stored as one row per invoice in a table partitioned by id range. Downloads contain recent invoices,
so each micro-batch reads and rewrites only a few partitions, and state is never evicted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_sync.functions import money
from ledger_sync.operators.current import DOCUMENT_KEY, filter_valid_ids
from ledger_sync.operators.keyed import join_per_key, latest_per_key, union_all
from ledger_sync.operators.sequences import get_id_block, assign_run_numbers
from ledger_sync.reports.receivables import (
    normalize_currency_code,
    get_outstanding_amount,
)
from ledger_sync.schemas import AMOUNT_TYPE, ARRIVAL_ORDER, LINEAGE, Schema
from ledger_sync.session import materialize
from ledger_sync.sources.store import (
    LogTable,
    PartitionedTable,
    SnapshotTable,
    Store,
    Write,
)
from ledger_sync.streaming.job import CommittingJob

STATUS_EVENTS: Schema = {
    "account": "string",
    "id_source": "bigint",
    "event_no": "int",
    "old_status": "string",
    "new_status": "string",
    "import_id": "bigint",
    "imported_at": "timestamp_ntz",
}

INVOICE_STATUSES: Schema = {
    "account": "string",
    "id_source": "bigint",
    "import_id": "bigint",
    "pos": "int",
    "status": "string",
    "event_no": "int",
}

INVOICE_BALANCES: Schema = {
    "account": "string",
    "id_source": "bigint",
    "import_id": "bigint",
    "pos": "int",
    "currency": "string",
    "remaining": AMOUNT_TYPE,
    "overdue": "boolean",
}

RECEIVABLE_TOTALS: Schema = {
    "account": "string",
    "currency": "string",
    "invoices": "bigint",
    "remaining": AMOUNT_TYPE,
    "overdue_remaining": AMOUNT_TYPE,
}


class StatusEvents(CommittingJob):
    """Appends an event for each invoice's initial status and every transition, including to an earlier status.

    Batches must be processed in arrival order. Rows at or before an invoice's last seen row are dropped as duplicates.
    """

    def __init__(self, store: Store):
        super().__init__(store)
        self.events = LogTable(store, "events", STATUS_EVENTS)
        self.statuses = _create_invoice_state_table(store, "statuses", INVOICE_STATUSES)

    def relevant(self, df: DataFrame) -> DataFrame:
        return df.select(*LINEAGE, "id", "status")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_ids(stream.filter("status IS NOT NULL")).drop("id")

    def writes(self, batch: DataFrame) -> list[Write]:
        partitions = self.statuses.parts_of(batch)
        state = self.statuses.read(partitions)
        lookup = state.select(
            *DOCUMENT_KEY,
            F.struct(*ARRIVAL_ORDER).alias("last_seen"),
            F.struct("*").alias("last"),
        )
        incoming = join_per_key(batch.distinct(), lookup, DOCUMENT_KEY, "left")
        incoming = materialize(
            incoming.filter(
                F.isnull("last") | (F.struct(*ARRIVAL_ORDER) > F.col("last_seen"))
            )
        )

        # An invoice's first run of equal statuses in the batch emits no event if it matches the stored status.
        runs = assign_run_numbers(
            incoming, DOCUMENT_KEY, ARRIVAL_ORDER, get_id_block("import_id"), ["status"]
        )
        runs = materialize(
            runs.withColumn("old_status", F.coalesce("previous.status", "last.status"))
        )
        unchanged = runs.filter("previous IS NULL AND status = old_status").select(
            *DOCUMENT_KEY, F.lit(1).alias("carried")
        )
        event_no = F.expr(
            "int(zeroifnull(last.event_no) + run_no - zeroifnull(carried))"
        )
        numbered = join_per_key(runs, unchanged, DOCUMENT_KEY, "left").withColumn(
            "event_no", event_no
        )
        events = numbered.filter(
            "status IS DISTINCT FROM old_status"
        ).withColumnRenamed("status", "new_status")
        return [
            self.events.writing(events),
            self.statuses.writing(_get_latest_records(state, numbered), partitions),
        ]


class OpenReceivables(CommittingJob):
    """Maintains outstanding totals per account and currency, retracting the amounts of superseded invoice versions."""

    def __init__(self, store: Store):
        super().__init__(store)
        self.balances = _create_invoice_state_table(store, "balances", INVOICE_BALANCES)
        self.totals = SnapshotTable(store, "totals", RECEIVABLE_TOTALS)

    def relevant(self, df: DataFrame) -> DataFrame:
        return df.select(*LINEAGE, "id", "status", "currency", "remaining_amount")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_ids(stream).select(
            *DOCUMENT_KEY,
            *ARRIVAL_ORDER,
            normalize_currency_code().alias("currency"),
            get_outstanding_amount().alias("remaining"),
            F.expr("status = 'overdue' AS overdue"),
        )

    def writes(self, batch: DataFrame) -> list[Write]:
        value_columns = [name for name in INVOICE_BALANCES if name not in DOCUMENT_KEY]
        incoming = materialize(
            latest_per_key(batch, DOCUMENT_KEY, ARRIVAL_ORDER, value_columns)
        )
        partitions = self.balances.parts_of(incoming)
        state = self.balances.read(partitions)
        matched_state = state.join(incoming, list(DOCUMENT_KEY), "left_semi")

        balance = F.struct(*value_columns)
        deltas = (
            union_all([matched_state.withColumn("known", F.lit(True)), incoming])
            .groupBy(*DOCUMENT_KEY)
            .agg(
                F.max(F.when(F.col("known"), balance)).alias("old"),
                F.max(balance).alias("new"),
            )
            .selectExpr("account", "stack(2, -1L, old, 1L, new) AS (invoices, balance)")
            .filter("balance.remaining IS NOT NULL")
            .withColumn(
                "remaining",
                F.expr("if(invoices > 0, balance.remaining, -balance.remaining)"),
            )
            .withColumn(
                "overdue_remaining", F.expr("if(balance.overdue, remaining, 0)")
            )
            .select(
                "account",
                "balance.currency",
                "invoices",
                "remaining",
                "overdue_remaining",
            )
        )
        totals = (
            union_all([self.totals.read(), deltas])
            .groupBy("account", "currency")
            .agg(
                *(
                    money.total(name).alias(name)
                    for name in ("invoices", "remaining", "overdue_remaining")
                )
            )
        )
        balances_write = self.balances.writing(
            _get_latest_records(state, incoming), partitions
        )
        return [balances_write, self.totals.writing(totals.filter("invoices > 0"))]


def _create_invoice_state_table(
    store: Store, name: str, schema: Schema
) -> PartitionedTable:
    """Create a state table that assigns ranges of 2**24 ids round-robin to at most 1,024 partitions."""
    return PartitionedTable(
        store,
        name,
        schema,
        DOCUMENT_KEY,
        "id_range",
        "pmod(shiftright(id_source, 24), 1024)",
    )


def _get_latest_records(state: DataFrame, incoming: DataFrame) -> DataFrame:
    value_columns = [name for name in state.columns if name not in DOCUMENT_KEY]
    return latest_per_key(
        union_all([state, incoming]), DOCUMENT_KEY, ARRIVAL_ORDER, value_columns
    )
