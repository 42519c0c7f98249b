"""A text quality classifier that compares compressed sizes using dictionaries trained on good and bad text."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from ledger_sync.llm.training import (
    Calibration,
    Sample,
    SampleLimits,
    fit_on_sample,
    score_column,
)

_COMPRESSION_LEVEL = 3

# Compress in chunks, because in longer inputs back-references to the text itself would outweigh the dictionary.
_CHUNK_BYTES = 2048

# Zstandard frame overhead without a magic number, content size or dictionary id.
_FRAME_BYTES = 5

# Zstandard's trainer needs at least this many chunks. With fewer, the raw chunks are used as the dictionary.
_MIN_CHUNKS = 16

# Smoothing term added to the text length, to shrink the noisy features of very short texts towards zero.
_PRIOR_BYTES = 200


@dataclass(frozen=True)
class Dictionaries:
    bad: bytes
    good: bytes

    @classmethod
    def train(cls, sample: Sample, size: int, train_mask: np.ndarray) -> "Dictionaries":
        return cls(
            *(
                _train_dictionary(
                    sample.texts[train_mask & (sample.labels == label)], size
                )
                for label in (0, 1)
            )
        )

    def measure(self, texts: Sequence[str]) -> np.ndarray:
        """Compute two compression features per text, both normalized by its length in bytes.

        The first is the bytes saved by the good dictionary relative to the bad one. The second is the bytes saved by
        the better dictionary relative to the raw text; it separates repetitive text from prose when the first is
        near zero.
        """
        parameters = zstandard.ZstdCompressionParameters.from_level(
            _COMPRESSION_LEVEL,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=0,
            write_dict_id=0,
        )
        chunked = [_pieces(text) for text in texts]

        def get_compressed_sizes(dictionary: bytes) -> np.ndarray:
            zstd_dict = zstandard.ZstdCompressionDict(dictionary)
            compress = zstandard.ZstdCompressor(
                dict_data=zstd_dict, compression_params=parameters
            ).compress
            return np.array(
                [
                    sum(len(compress(chunk)) - _FRAME_BYTES for chunk in chunks)
                    for chunks in chunked
                ],
                float,
            )

        bad = get_compressed_sizes(self.bad)
        good = get_compressed_sizes(self.good)
        raw_sizes = np.array([sum(map(len, chunks)) for chunks in chunked], float)
        return (
            np.column_stack([bad - good, raw_sizes - np.minimum(bad, good)])
            / (raw_sizes + _PRIOR_BYTES)[:, None]
        )


@dataclass(frozen=True)
class QualityClassifier:
    dictionaries: Dictionaries
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        dictionary_bytes: int = 64 << 10,
    ) -> "QualityClassifier":
        """Train on a sample of the documents in ``labels`` (``doc_id``, ``label``), capped by ``limits``.

        Label 1 means good quality. Calibration uses out-of-fold features. If only one class is labelled, similar
        texts are assigned that class. With no labels, every text scores 0.5.
        """
        return fit_on_sample(
            docs,
            labels,
            limits,
            lambda sample: cls.from_sample(sample, dictionary_bytes),
        )

    @classmethod
    def from_sample(cls, sample: Sample, dictionary_bytes: int) -> "QualityClassifier":
        train = partial(Dictionaries.train, sample, dictionary_bytes)
        features = sample.cross_fit(
            lambda train_mask, texts: train(train_mask).measure(texts)
        )
        return cls(
            train(sample.whole()),
            Calibration.fit(np.reshape(features, (-1, 2)), sample.labels),
        )

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability that each full text is good quality. Empty texts are unusable and score 0."""
        return self.calibration(self.dictionaries.measure(texts)) * np.array(
            [bool(text) for text in texts]
        )


def filter_by_quality(
    docs: DataFrame, classifier: QualityClassifier, threshold: float
) -> DataFrame:
    """Keep rows whose full text scores at least ``threshold``, preserving duplicates and all columns."""
    return docs.filter(score_column(docs.sparkSession, classifier) >= threshold)


def _pieces(text: str) -> list[bytes]:
    """Split the UTF-8 encoded text into chunks of near-equal size."""
    data = text.encode()
    n_chunks = -(-len(data) // _CHUNK_BYTES)
    return [
        data[len(data) * index // n_chunks : len(data) * (index + 1) // n_chunks]
        for index in range(n_chunks)
    ]


def _train_dictionary(texts: Sequence[str], size: int) -> bytes:
    chunks = [chunk for text in texts for chunk in _pieces(text)]
    if len(chunks) < _MIN_CHUNKS or sum(map(len, chunks)) <= size:
        return b"\n".join(chunks)[-size:]
    return zstandard.train_dictionary(
        size, chunks, k=200, d=8, split_point=1.0, level=_COMPRESSION_LEVEL
    ).as_bytes()
