"""Exact deduplication using a cuckoo filter index over the digests of live documents.

Texts are duplicates if they are identical after removing ASCII whitespace. Digests are hash-partitioned into buckets,
each with its own filter. A document whose digest misses the filter is new, and its text is never shuffled. Content is
fetched and compared only on a filter hit, so neither a false positive nor a key collision can merge different texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_sync.llm import corpus
from ledger_sync.llm.cuckoo import CuckooFilter, RefCountedFilter
from ledger_sync.operators.keyed import join_per_key, latest_per_key
from ledger_sync.session import materialize, ship_package
from ledger_sync.sources.files import read_parquet

WHITE_SPACE = r"[\x20\x09-\x0D]+"

# Each task holds one bucket in memory, at about 20 bytes per key.
KEYS_PER_BUCKET = 2_000_000

# ``hits`` holds the live keys that hit the filter on insert; only their documents can have duplicates.
_FILTERS = {
    "bucket": "int",
    "cells": "binary",
    "keys": "binary",
    "counts": "binary",
    "hits": "array<bigint>",
}
_ENTRIES = {
    "doc_id": "bigint",
    "length": "int",
    "text_sha256": "string",
    "key": "bigint",
}
_CONTENT = {**_ENTRIES, "content": "string"}
_KEYS_PER_STEP = 1 << 16


@dataclass(frozen=True)
class DigestIndex:
    """An immutable index of the live documents in a corpus. Inserts and deletes return a new index.

    ``filters`` has one row per bucket, ``entries`` has one metadata row per document, and ``content`` adds the
    normalised text to those rows. Until the index is saved, content is computed lazily from the inserted DataFrames
    when a filter hit needs verifying.
    """

    buckets: int
    filters: DataFrame
    entries: DataFrame
    content: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, expected_rows: int) -> "DigestIndex":
        """Create an empty index with enough buckets for ``expected_rows``. Filters start small and grow on overflow."""
        num_buckets = max(
            spark.sparkContext.defaultParallelism, -(-expected_rows // KEYS_PER_BUCKET)
        )
        return cls(
            num_buckets,
            *(
                read_parquet(spark, schema, [])
                for schema in (_FILTERS, _ENTRIES, _CONTENT)
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DigestIndex":
        num_buckets = spark.read.parquet(f"{path}/layout").first().buckets
        content = read_parquet(spark, _CONTENT, [f"{path}/content"])
        return cls(
            num_buckets,
            read_parquet(spark, _FILTERS, [f"{path}/filters"]),
            content.select(*_ENTRIES),
            content,
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory, with content sorted by bucket and key. The layout is written last."""
        self.filters.write.parquet(f"{path}/filters")
        self._bucketed(self.content).orderBy("bucket", "key", "doc_id").write.parquet(
            f"{path}/content"
        )
        self.filters.sparkSession.range(1).select(
            F.lit(self.buckets).alias("buckets")
        ).write.parquet(f"{path}/layout")

    def insert(self, docs: DataFrame) -> "DigestIndex":
        content = _digested(docs)
        entries = materialize(content.select(*_ENTRIES))
        return replace(
            self,
            filters=self._changed_filters(entries, _insert_into_bucket),
            entries=self.entries.unionByName(entries),
            content=self.content.unionByName(content),
        )

    def delete(self, doc_ids: DataFrame) -> "DigestIndex":
        """Remove all rows with one of the given ``doc_id`` values. Ids that are not in the index are ignored."""
        doc_ids = doc_ids.select(F.col("doc_id").cast("long"))
        deleted_entries = join_per_key(self.entries, doc_ids, ["doc_id"], "left_semi")
        return replace(
            self,
            filters=self._changed_filters(deleted_entries, _delete_from_bucket),
            entries=join_per_key(self.entries, doc_ids, ["doc_id"], "left_anti"),
            content=join_per_key(self.content, doc_ids, ["doc_id"], "left_anti"),
        )

    def groups(self) -> DataFrame:
        """Map each live row to the row kept for its duplicate group. See :func:`find_exact_duplicates`."""
        hits = self.filters.select(F.explode("hits").alias("key"))
        verified = self._verified(hits).select(
            "text_sha256", "keep_id", "group_size", "longest"
        )
        rows = join_per_key(self.entries, verified, ["text_sha256"], "left")
        return rows.selectExpr(
            "doc_id",
            "nvl2(group_size, keep_id, doc_id) AS keep_id",
            "coalesce(group_size, 1L) AS group_size",
            "group_size IS NULL OR (doc_id <=> keep_id AND length = longest) AS kept",
            "text_sha256",
        )

    def look_up(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and matching ``keep_id`` of each document whose text is already in the index."""
        ship_package(docs.sparkSession)
        probes = _digested(docs)
        filters = self.filters.select("bucket", "cells").groupBy("bucket")
        hits = materialize(
            filters.cogroup(self._keys_by_bucket(probes)).applyInArrow(
                _probe_bucket, "key long"
            )
        )
        candidates = join_per_key(
            probes, corpus.broadcast_if_small(hits), ["key"], "left_semi"
        )
        indexed_content = self._verified(hits).select("content", "keep_id")
        return join_per_key(candidates, indexed_content, ["content"]).select(
            "doc_id", "keep_id"
        )

    def _verified(self, hits: DataFrame) -> DataFrame:
        """Return one row per distinct live text for the given keys, using partial aggregation before the shuffle."""
        candidate_ids = materialize(
            join_per_key(self.entries, hits, ["key"], "left_semi").select("doc_id")
        )
        content = join_per_key(
            self.content,
            corpus.broadcast_if_small(candidate_ids),
            ["doc_id"],
            "left_semi",
        )
        return content.groupBy("text_sha256", "content").agg(
            F.expr("min(struct(-length, doc_id IS NULL, doc_id)).doc_id AS keep_id"),
            F.count("*").alias("group_size"),
            F.max("length").alias("longest"),
        )

    def _changed_filters(self, entries: DataFrame, update_fn) -> DataFrame:
        ship_package(entries.sparkSession)
        cogrouped = self.filters.groupBy("bucket").cogroup(
            self._keys_by_bucket(entries)
        )
        return materialize(cogrouped.applyInArrow(update_fn, self.filters.schema))

    def _keys_by_bucket(self, entries: DataFrame):
        return self._bucketed(
            entries.select("key").mapInArrow(_count_keys, "key long, rows long")
        ).groupBy("bucket")

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "bucket", F.pmod(F.xxhash64("key"), F.lit(self.buckets)).cast("int")
        )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Assign each input row to a group of exact duplicates.

    The output columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised text's ``text_sha256``.

    Texts are compared in full. Each group keeps the row with the most code points, breaking ties by the smallest id
    (nulls last). Null, empty and blank texts are treated as equal. Identical rows each count towards the group size
    and get the same result. Other columns are ignored, and empty input returns no rows.
    """
    return DigestIndex.empty(docs.sparkSession, docs.count()).insert(docs).groups()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, preserving all columns. Identical rows are kept once."""
    keys = ["doc_id", "text_sha256"]
    grouped = find_exact_duplicates(docs).filter("group_size > 1").groupBy(*keys)
    key_stats = materialize(
        grouped.agg(F.bool_or("kept").alias("kept"), F.count("*").alias("repeats"))
    )
    drop_keys = corpus.broadcast_if_small(key_stats.filter("repeats > 1 OR NOT kept"))
    dedup_keys = corpus.broadcast_if_small(key_stats.filter("repeats > 1 AND kept"))

    length = F.length(corpus.text_or_empty()).alias("length")
    rows = corpus.pack_rows(docs, length, F.sha2(_content(), 256).alias("text_sha256"))
    deduped = latest_per_key(
        join_per_key(rows, dedup_keys, keys, "left_semi"),
        keys,
        ["length", "text_hash"],
        ["row"],
    )
    return (
        join_per_key(rows, drop_keys, keys, "left_anti")
        .select("row")
        .union(deduped.select("row"))
        .select("row.*")
    )


def _content() -> Column:
    return F.regexp_replace(corpus.text_or_empty(), WHITE_SPACE, "")


def _digested(docs: DataFrame) -> DataFrame:
    rows = corpus.texts(docs).select(
        "doc_id", F.length("text").alias("length"), _content().alias("content")
    )
    rows = rows.withColumn("text_sha256", F.sha2("content", 256))
    return rows.withColumn(
        "key", F.conv(F.substring("text_sha256", 1, 16), 16, -10).cast("long")
    )


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate key counts within each batch so that a heavily duplicated text does not skew its bucket."""
    for batch in batches:
        keys, counts = np.unique(batch["key"].to_numpy(), return_counts=True)
        yield pa.record_batch({"key": keys, "rows": counts})


def _steps(changes: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, len(changes), _KEYS_PER_STEP):
        chunk = changes.slice(start, _KEYS_PER_STEP)
        keys, inverse = np.unique(chunk["key"].to_numpy(), return_inverse=True)
        yield keys, np.bincount(inverse, chunk["rows"].to_numpy()).astype(np.int64)


def _deserialize_bucket(stored: pa.Table) -> tuple[RefCountedFilter, np.ndarray]:
    if not len(stored):
        return RefCountedFilter(), np.empty(0, np.int64)
    state = RefCountedFilter(
        *(stored[name][0].as_py() for name in ("cells", "keys", "counts"))
    )
    return state, stored["hits"][0].values.to_numpy()


def _serialize_bucket(
    bucket: tuple[pa.Scalar], state: RefCountedFilter, hits: np.ndarray
) -> pa.Table:
    binary_columns = [
        [values.tobytes()] for values in (state.filter.nests, state.keys, state.counts)
    ]
    return pa.table(
        [pa.array(bucket), *binary_columns, pa.array([hits], pa.list_(pa.int64()))],
        list(_FILTERS),
    )


def _insert_into_bucket(
    bucket: tuple[pa.Scalar], stored: pa.Table, changes: pa.Table
) -> pa.Table:
    state, hits = _deserialize_bucket(stored)
    hits = np.unique(
        np.concatenate(
            [hits, *(state.add(keys, counts) for keys, counts in _steps(changes))]
        )
    )
    return _serialize_bucket(bucket, state, hits)


def _delete_from_bucket(
    bucket: tuple[pa.Scalar], stored: pa.Table, changes: pa.Table
) -> pa.Table:
    state, hits = _deserialize_bucket(stored)
    for keys, counts in _steps(changes):
        state.remove(keys, counts)
    return _serialize_bucket(bucket, state, hits[state.filter.contains(hits)])


def _probe_bucket(stored: pa.Table, probes: pa.Table) -> pa.Table:
    cuckoo_filter = (
        CuckooFilter.from_bytes(stored["cells"][0].as_py())
        if len(stored)
        else CuckooFilter.empty()
    )
    keys = np.unique(probes["key"].to_numpy())
    return pa.table({"key": keys[cuckoo_filter.contains(keys)]})
