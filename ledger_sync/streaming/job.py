"""Base classes for streaming jobs that commit bounded chunks atomically with their progress."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledger_sync.functions.json_values import allow_duplicate_keys
from ledger_sync.session import make_temporary_path, temporary_tables
from ledger_sync.sources.store import Store, Write


class Source(Protocol):
    def read(self) -> DataFrame:
        """Read the table's current rows as a batch DataFrame."""

    def read_stream(self) -> DataFrame:
        """Read the same rows as a streaming DataFrame."""


class StreamJob(ABC):
    """A streaming query that persists its progress and output in the same store.

    Rows are committed in ascending ``order``, in chunks of up to roughly ``step_rows`` rows, so a failure loses only
    one chunk of work. Rows with the same ``order`` value are never split across chunks.
    """

    order = "import_id"
    step_rows = 1_000_000

    def __init__(self, store: Store):
        self.store = store

    def relevant(self, df: DataFrame) -> DataFrame:
        """Select the source rows and columns that the job needs, without transforming them."""
        return df

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan. Must preserve the ``order`` column."""
        return stream_df

    @abstractmethod
    def commit(self, df: DataFrame, progress_write: Write) -> None:
        """Commit the output for one chunk of prepared rows atomically with the progress update."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint, triggering every ``interval`` (e.g. ``"5 minutes"``) or with ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self._writer(stream_df, self.process, f"{self.store.root}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a prepared micro-batch. If Spark replays it after a failure, committed chunks are skipped."""
        progress = self.store.note("batch")
        high_water_mark = (
            progress["through"] if progress.get("id") == batch_id else None
        )
        for chunk_filter, upper_bound in self._steps(batch_df, high_water_mark, 1):
            with temporary_tables():
                self.commit(
                    batch_df.filter(chunk_filter),
                    self.store.noting(
                        "batch", {"id": batch_id, "through": upper_bound}
                    ),
                )

    def catch_up(self, source: Source, slices: int = 3) -> None:
        """Backfill directly from a stored table, in at least ``slices`` batches if it has enough rows.

        Each batch streams one range of ``order`` from the table. The query then stops, and the next one starts from
        the committed state. A later call resumes after the last range, and fails if new rows have appeared at or
        below the high-water mark.
        """
        backlog_df = self.relevant(source.read())
        order_col = F.col(self.order)
        progress = self.store.note("backlog")
        if (
            progress
            and backlog_df.filter(order_col <= progress["through"]).count()
            > progress["rows"]
        ):
            raise ValueError(
                f"new rows lie at or below {self.order} {progress['through']}, which is already processed"
            )

        def commit_batch(progress_write: Write, batch_df: DataFrame, _: int) -> None:
            with temporary_tables():
                self.commit(batch_df, progress_write)

        for chunk_filter, upper_bound in self._steps(
            backlog_df, progress.get("through"), slices
        ):
            progress = {
                "through": upper_bound,
                "rows": progress.get("rows", 0)
                + backlog_df.filter(chunk_filter).count(),
            }
            progress_write = self.store.noting("backlog", progress)
            with temporary_tables():
                checkpoint_dir = make_temporary_path(self.store.spark, "stream")
                writer = self._writer(
                    source.read_stream().filter(chunk_filter),
                    partial(commit_batch, progress_write),
                    checkpoint_dir,
                )
                writer.trigger(availableNow=True).start().awaitTermination()

    def _writer(
        self,
        stream_df: DataFrame,
        batch_fn: Callable[[DataFrame, int], None],
        checkpoint_dir: str,
    ) -> DataStreamWriter:
        allow_duplicate_keys(self.store.spark)
        writer = self.prepare(self.relevant(stream_df)).writeStream
        return writer.foreachBatch(batch_fn).option(
            "checkpointLocation", checkpoint_dir
        )

    def _steps(
        self, df: DataFrame, high_water_mark: int | None, min_chunks: int
    ) -> Iterator[tuple[Column, int]]:
        """Split rows above ``high_water_mark`` into ``order`` ranges and yield each range's filter and upper bound."""
        order_col = F.col(self.order)
        is_pending = (
            F.lit(True) if high_water_mark is None else order_col > high_water_mark
        )
        row_count, max_order = (
            df.filter(is_pending).agg(F.count(order_col), F.max(order_col)).first()
        )
        if not row_count:
            return
        num_chunks = max(min_chunks, -(-row_count // self.step_rows))
        quantiles = F.percentile_approx(
            order_col, [i / num_chunks for i in range(1, num_chunks)], 100 * num_chunks
        )
        boundaries = (
            df.filter(is_pending).agg(quantiles).first()[0] if num_chunks > 1 else []
        )
        for upper_bound in sorted({*boundaries, max_order}):
            yield is_pending & (order_col <= upper_bound), upper_bound
            is_pending = order_col > upper_bound


class CommittingJob(StreamJob):
    """A streaming job that commits each chunk as a list of table writes."""

    @abstractmethod
    def writes(self, batch_df: DataFrame) -> list[Write]:
        """Return the table writes for one chunk of prepared rows."""

    def commit(self, df: DataFrame, progress_write: Write) -> None:
        version = self.store.next_version()
        self.store.commit(*self.writes(df), progress_write, version=version)
