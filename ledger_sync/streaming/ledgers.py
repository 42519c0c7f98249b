"""Incremental ledger sync from pages arriving in the raw log."""

from pyspark.sql import DataFrame

from ledger_sync.operators.pages import select_imports
from ledger_sync.plans.loading import LoadOptions, load_new_pages
from ledger_sync.sources.ledger import Ledger
from ledger_sync.sources.store import Write
from ledger_sync.streaming.job import StreamJob


class LedgerSync(StreamJob):
    """Merges each micro-batch of raw pages like a batch load, so the result is independent of batch boundaries.

    Invalid pages go to the ledger's quarantine, since a single one would otherwise block the stream indefinitely.
    Replays are idempotent because the stored progress already covers the replayed batch.
    """

    def __init__(self, ledger: Ledger, options: LoadOptions = LoadOptions()):
        super().__init__(ledger.store)
        self.ledger = ledger
        self.options = options

    def relevant(self, df: DataFrame) -> DataFrame:
        return select_imports(df, self.ledger.entity.resource)

    def commit(self, df: DataFrame, progress_write: Write) -> None:
        load_new_pages(self.ledger, df, self.options, "skip_page", progress_write)
