"""Store a corpus as range-coded token ids, in blocks that can be verified and decoded independently.

Documents never span blocks. Block layout (little-endian)::

    4 bytes "TOK1"     uint32  crc32 of the rest of the block
    uint32  crc32 of the token ids as uint32      uint32  directory size in bytes
    bytes   directory: three zlib-compressed int64 columns (doc_id deltas, doc_id null flags, token counts)
    bytes   token ids, encoded by :mod:`range_coder`

Blocks are stored in document order as rows of uncompressed Parquet files. This lets Spark's commit protocol handle
executor loss and works on any file system. Each block's metadata columns let readers locate it by document id or
token offset without decoding.
"""

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledger_sync.llm import corpus, range_coder
from ledger_sync.llm.pretokens import CachedEncoder, TokenizerFile, encoder_for
from ledger_sync.session import materialize

_MAGIC = b"TOK1"
_ENVELOPE = struct.Struct("<4sI")
_HEADER = struct.Struct("<II")

# ``offset`` is the block's token offset within its ``part``, a range partition of the documents.
_BLOCK_COLUMNS = (
    "offset long, n_ids long, first_doc_id long, last_doc_id long, block binary"
)

# Limit row groups to a few blocks, since a task reads one row group at a time.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


def pack_block(doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    deltas = np.diff(doc_ids.fill_null(0).to_numpy(), prepend=0)
    columns = np.stack(
        [deltas, doc_ids.is_null().to_numpy(zero_copy_only=False), lengths]
    )
    directory = zlib.compress(columns.astype("<i8").tobytes())
    body = (
        _HEADER.pack(zlib.crc32(ids.astype("<u4")), len(directory))
        + directory
        + range_coder.encode(ids)
    )
    return _ENVELOPE.pack(_MAGIC, zlib.crc32(body)) + body


def unpack_block(block: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Verify and decode a block, returning its document ids, document lengths and token ids."""
    body = block[_ENVELOPE.size :]
    if block[: _ENVELOPE.size] != _ENVELOPE.pack(_MAGIC, zlib.crc32(body)):
        raise CorruptBlockError("the block's bytes do not match their checksum")
    checksum, directory_bytes = _HEADER.unpack_from(body)
    ids_pos = _HEADER.size + directory_bytes
    deltas, null_flags, lengths = np.frombuffer(
        zlib.decompress(body[_HEADER.size : ids_pos]), "<i8"
    ).reshape(3, -1)
    ids = range_coder.decode(body[ids_pos:])
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return pa.array(np.cumsum(deltas), mask=null_flags > 0), lengths, ids


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: TokenizerFile,
    eos_id: int,
    tokens_per_block: int = 1 << 21,
) -> None:
    """Tokenize each full text, append ``eos_id``, and write to a new directory in ascending ``doc_id`` order.

    A block is flushed at the first document boundary at or after ``tokens_per_block``, so a very long text produces
    a larger block. Null or empty texts are written as just ``eos_id``. Null ids sort first, rows with the same id are
    ordered by text hash, and duplicate rows are preserved. Other columns are ignored, and empty input produces a
    directory with no blocks.
    """
    spark = docs.sparkSession
    corpus.configure_arrow_batches(spark)
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for doc_ids, lengths, ids in _fill_blocks(
            batches, encoder_for(tokenizer_bc.value), eos_id, tokens_per_block
        ):
            index = {
                "offset": [offset],
                "n_ids": [len(ids)],
                "first_doc_id": doc_ids[:1],
                "last_doc_id": doc_ids[-1:],
            }
            yield pa.record_batch(
                index | {"block": [pack_block(doc_ids, lengths, ids)]}
            )
            offset += len(ids)

    sorted_df = (
        corpus.texts(docs)
        .repartitionByRange(*corpus.ROW_KEY)
        .sortWithinPartitions(*corpus.ROW_KEY)
    )
    blocks_df = sorted_df.mapInArrow(encode_partition, _BLOCK_COLUMNS).withColumn(
        "part", F.spark_partition_id()
    )
    blocks_df.write.options(**_WRITE_OPTIONS).parquet(path)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored blocks and add ``start``, each block's global token offset in the corpus."""
    blocks_df = spark.read.schema(f"{_BLOCK_COLUMNS}, part int").parquet(path)
    # The unpartitioned window only processes one row per write task.
    part_sizes_df = blocks_df.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    part_start = F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")
    offsets_df = corpus.broadcast_if_small(
        materialize(part_sizes_df.select("part", part_start.alias("part_start")))
    )
    return blocks_df.join(offsets_df, "part").selectExpr(
        "part_start + offset AS start", "n_ids", "first_doc_id", "last_doc_id", "block"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (little-endian uint32) per document.

    A corrupt block fails the job with :class:`CorruptBlockError`.
    """
    corpus.configure_arrow_batches(spark)
    blocks_df = read_blocks(spark, path).select("start", "block")
    return blocks_df.mapInArrow(
        _decode_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )


def _fill_blocks(
    batches: Iterator[pa.RecordBatch],
    encoder: CachedEncoder,
    eos_id: int,
    tokens_per_block: int,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    doc_ids = pa.array([], pa.int64())
    lengths = np.empty(0, np.int64)
    ids = np.empty(0, np.uint32)
    for batch in corpus.split_batches(batches):
        encoded, offsets = encoder.encode_texts(batch["text"])
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        lengths = np.concatenate([lengths, np.diff(offsets) + 1])
        ids = np.concatenate([ids, np.insert(encoded, offsets[1:], eos_id)])
        while len(ids) >= tokens_per_block:
            end_offsets = np.cumsum(lengths)
            last_doc = int(np.searchsorted(end_offsets, tokens_per_block))
            yield doc_ids[: last_doc + 1], lengths[: last_doc + 1], ids[
                : end_offsets[last_doc]
            ]
            doc_ids = doc_ids[last_doc + 1 :]
            lengths = lengths[last_doc + 1 :]
            ids = ids[end_offsets[last_doc] :]
    if len(ids):
        yield doc_ids, lengths, ids


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, block in zip(batch["start"], batch["block"]):
            doc_ids, lengths, ids = unpack_block(block.as_py())
            offsets = corpus.lengths_to_offsets(lengths)
            buffers = [
                None,
                pa.py_buffer((4 * offsets).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            packed_ids = pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": packed_ids,
                }
            )
