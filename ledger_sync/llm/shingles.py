"""Convert texts to sets of hashed word shingles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from ledger_sync.llm.corpus import lengths_to_offsets, python_values

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C13)


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """Yield the sorted, deduplicated 64-bit hashes of each text's ``width``-word shingles.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than ``width`` words
    produces a single shingle of all its words, and a text with no words produces none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    indices = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[indices]
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(tokens.value_lengths().to_numpy())
    ].tolist()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, python_values(encoded.dictionary)), np.uint64
    )[indices[is_word]]

    shingle_hashes = _hash_shingles(word_hashes, width)
    for start, end in zip(offsets, offsets[1:]):
        if end - start < width:
            yield _hash_shingles(word_hashes[start:end], max(end - start, 1))
        else:
            text_shingles = np.sort(shingle_hashes[start : end - width + 1])
            yield text_shingles[run_starts(text_shingles)]


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    num_shingles = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:num_shingles].copy()
    for offset in range(1, width):
        hashes *= _MULTIPLIER
        hashes += word_hashes[offset : offset + num_shingles]
    return hashes.view(np.int64)
