"""Shared helpers for corpus operators: size-bounded batching of whole texts and joining results back to documents."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_sync.session import ship_package

# Target bytes of text per batch in Python tasks. Intermediate arrays use several times this much memory.
BATCH_BYTES = 4 << 20

# Maximum row count for broadcasting a narrow table.
BROADCAST_ROWS = 500_000

# Composite key that identifies rows even with null or duplicate ids. Rows with the same key are duplicates.
ROW_KEY = ("doc_id", "text_hash")


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def texts(docs: DataFrame) -> DataFrame:
    """Select the row key and ``text``, replacing null text with an empty string."""
    return docs.select(*row_key(), text_or_empty().alias("text"))


def pack_rows(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Pack each document into a ``row`` struct alongside its row key to avoid column name collisions in joins."""
    return docs.select(F.struct("*").alias("row"), *row_key(), *columns)


def broadcast_if_small(table: DataFrame, rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it is small enough. Larger tables use a shuffle join."""
    return (
        F.broadcast(table)
        if (table.count() if rows is None else rows) <= BROADCAST_ROWS
        else table
    )


def configure_arrow_batches(spark: SparkSession) -> None:
    """Ship the package to executors and limit Arrow batches to ``BATCH_BYTES`` for Python text-processing tasks.

    Each task holds several batches off-heap, and by default each batch can be up to 64 MB.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into roughly equal chunks of about ``BATCH_BYTES`` of ``text``."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        chunk_ids = offsets[:-1] * round(offsets[-1] / BATCH_BYTES) // (offsets[-1] + 1)
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def map_texts(
    rows: DataFrame, func: Callable[[pa.Array], dict[str, pa.Array]], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch of texts and replace ``text`` with its output columns, declared in ``schema``."""
    configure_arrow_batches(rows.sparkSession)
    passthrough_columns = {name: dtype for name, dtype in rows.dtypes if name != "text"}

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_columns}
                | func(batch["text"])
            )

    return rows.mapInArrow(
        map_batches,
        ", ".join(
            [
                *(f"{name} {dtype}" for name, dtype in passthrough_columns.items()),
                schema,
            ]
        ),
    )


def python_values(array: pa.Array) -> list:
    """Convert a string or binary Arrow array to a Python list, several times faster than ``to_pylist``."""
    return array.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
