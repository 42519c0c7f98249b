"""Exact token counting without a shuffle, using a two-tier lookup of pre-token lengths.

The first tier is a compact hash table of frequent pre-tokens, broadcast to every executor. Misses fall back to the
worker's cached encoder. Both tiers return the same counts and differ only in speed.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledger_sync.llm import corpus
from ledger_sync.llm.pretokens import TokenizerFile, encoder_for

# Maximum number of tasks that each sample one batch of texts for frequent pre-tokens.
_SAMPLING_TASKS = 8
_MAX_ENTRY_LENGTH = 48


class TokenCountTable:
    """An open-addressing hash table mapping pre-tokens to token counts, with vectorized linear probing."""

    def __init__(self, lengths: Mapping[str, int]) -> None:
        self._pieces = pa.array(list(lengths), pa.string())
        self._lengths = np.array(list(lengths.values()), np.uint16)
        self._slots = np.full(2 << len(lengths).bit_length(), -1, np.int32)
        pending = np.arange(len(lengths))
        positions = self._homes(self._pieces)
        while len(pending):
            is_free = self._slots[positions] < 0
            self._slots[positions[is_free]] = pending[is_free]
            has_collision = self._slots[positions] != pending
            pending = pending[has_collision]
            positions = (positions[has_collision] + 1) % len(self._slots)

    def look_up(self, pretokens: pa.Array) -> np.ndarray:
        """Return each pre-token's token count, or -1 on a miss. Full keys are compared, not just hashes."""
        lengths = np.full(len(pretokens), -1)
        pending = np.arange(len(pretokens))
        positions = self._homes(pretokens)
        while (is_occupied := self._slots[positions] >= 0).any():
            pending = pending[is_occupied]
            positions = positions[is_occupied]
            entries = self._slots[positions]
            is_match = pc.equal(
                self._pieces.take(entries), pretokens.take(pending)
            ).to_numpy(zero_copy_only=False)
            lengths[pending[is_match]] = self._lengths[entries[is_match]]
            pending = pending[~is_match]
            positions = (positions[~is_match] + 1) % len(self._slots)
        return lengths

    def _homes(self, pretokens: pa.Array) -> np.ndarray:
        keys = corpus.python_values(pretokens.cast(pa.binary()))
        return (
            np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))
            % len(self._slots)
        ).astype(np.int64)


def build_token_count_table(
    docs: DataFrame, tokenizer: TokenizerFile, max_entries: int = 1 << 16
) -> TokenCountTable:
    """Build a lookup table of up to ``max_entries`` frequent pre-tokens, reusable for any corpus.

    A few tasks each sample one batch of texts and return up to ``max_entries`` pre-tokens with their token counts.
    """
    spark = docs.sparkSession
    corpus.configure_arrow_batches(spark)
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)

    def sample_frequent_pretokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_bc.value)
        for batch in islice(corpus.split_batches(batches), 1):
            pretokens = encoder.pretokens(batch["text"])
            freq = np.bincount(pretokens.indices)
            eligible = np.flatnonzero(
                (freq > 1)
                & (pc.utf8_length(pretokens.distinct).to_numpy() <= _MAX_ENTRY_LENGTH)
            )
            top_indices = eligible[
                np.argsort(-freq[eligible], kind="stable")[:max_entries]
            ]
            top_pretokens = pretokens.distinct.take(top_indices)
            lengths = encoder.lengths(top_pretokens)
            yield pa.record_batch(
                {"piece": top_pretokens, "length": lengths, "uses": freq[top_indices]}
            )

    texts_df = corpus.texts(docs).select("text").coalesce(_SAMPLING_TASKS)
    candidates = texts_df.mapInArrow(
        sample_frequent_pretokens, "piece string, length long, uses long"
    ).toArrow()
    totals = Counter()
    for pretoken, length, freq in zip(*map(corpus.python_values, candidates.columns)):
        totals[pretoken, length] += freq
    return TokenCountTable(dict(entry for entry, _ in totals.most_common(max_entries)))


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    limit: int = 2048,
    table: TokenCountTable | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (``n_tokens > limit``) for each row.

    Counts match the tokenizer library's output for the full text at any length, without added special tokens,
    truncation or padding. Null or empty texts have zero bytes and tokens. Duplicate rows are counted separately, null
    ids are preserved, other columns are ignored, and empty input produces no rows.
    """
    lookup_bc = docs.sparkSession.sparkContext.broadcast(
        (table or build_token_count_table(docs, tokenizer), tokenizer)
    )

    def count_batch(texts: pa.Array) -> dict[str, pa.Array]:
        count_table = lookup_bc.value[0]
        encoder = encoder_for(lookup_bc.value[1])
        pretokens = encoder.pretokens(texts)
        lengths = count_table.look_up(pretokens.distinct)
        misses = np.flatnonzero(lengths < 0)
        lengths[misses] = encoder.lengths(pretokens.distinct.take(misses))
        token_counts = np.diff(
            corpus.lengths_to_offsets(lengths[pretokens.indices])[pretokens.offsets]
        )
        return {
            "n_bytes": pc.binary_length(texts).cast(pa.int64()),
            "n_tokens": pa.array(token_counts),
        }

    df = corpus.map_texts(
        corpus.texts(docs).select("doc_id", "text"),
        count_batch,
        "n_bytes long, n_tokens long",
    )
    return df.withColumn("over_limit", F.col("n_tokens") > limit)
