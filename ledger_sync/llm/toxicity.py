"""A toxicity classifier that compresses each text window with a toxic and a benign dictionary.

Toxic texts consist mostly of benign words, so Zstandard dictionaries built from the most frequent strings would be
nearly identical for both classes. They are trained discriminatively instead: the toxic dictionary holds words that
indicate toxicity, and the benign (``ordinary``) dictionary holds similar words that could cause false positives. A
window's compression gain is the number of bytes the toxic dictionary saves over the benign one. Two calibrated gain
thresholds flag a window as possibly or clearly toxic.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest, xxh32_digest

from ledger_sync.llm import corpus
from ledger_sync.llm.compression import CompressionMeter
from ledger_sync.llm.corpus import lengths_to_offsets, python_values
from ledger_sync.llm.training import (
    Calibration,
    Sample,
    SampleLimits,
    fit_on_sample,
    score_column,
)

WINDOW_WORDS = 12

_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_WORD_PATTERN = re.compile(rf"[^\s{re.escape(string.punctuation)}]+", re.ASCII)
_MIN_MATCH = 7
_THRESHOLDS = list(combinations(range(6, 20, 2), 2))
_SPAN_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "saved_bytes": pa.int64(),
        "passage": pa.string(),
    }
)

# Length of the prefix used as a word's stem. Rare word forms fall back on the pooled counts for their stem.
_STEM_BYTES = 6

# Minimum log-likelihood ratio and odds ratio for a word or stem to count as a toxicity indicator.
_MIN_EVIDENCE = 10.0
_ODDS_RATIO = 10.0


@dataclass(frozen=True)
class Dictionaries:
    toxic: bytes
    ordinary: bytes

    def gains(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the bytes saved by the toxic dictionary over the benign one, for each window of each text."""
        toxic = CompressionMeter(self.toxic, _MIN_MATCH)
        benign = CompressionMeter(self.ordinary, _MIN_MATCH)
        return [
            benign.sizes(windows) - toxic.sizes(windows)
            for windows in map(_split_into_windows, texts)
        ]


class _DictionaryTrainer:
    """Indexes the distinct words in each sample text so that dictionaries can be trained on any subset."""

    def __init__(self, sample: Sample, dictionary_bytes: int) -> None:
        self._labels = sample.labels
        self._size = dictionary_bytes
        words_per_text = [
            pa.array(list(dict.fromkeys(_words(text))), pa.binary())
            for text in sample.texts
        ]
        encoded = (
            pa.chunked_array(words_per_text, pa.binary())
            .combine_chunks()
            .dictionary_encode()
        )
        self._words = encoded.dictionary
        self._uses = encoded.indices.to_numpy()
        self._lengths = [len(words) for words in words_per_text]
        self._stems = (
            pc.binary_slice(self._words, 0, _STEM_BYTES)
            .dictionary_encode()
            .indices.to_numpy()
        )

    def train(self, train_mask: np.ndarray) -> Dictionaries:
        toxic, benign = (
            self._texts_per_word(train_mask & (self._labels == label))
            for label in (1, 0)
        )
        odds = (toxic.sum() + 1) / (benign.sum() + 1)
        stem_mask = _is_toxic_indicator(
            self._per_stem(toxic), self._per_stem(benign), odds
        ) & (toxic > 2 * odds * benign)
        toxic_mask = _is_toxic_indicator(toxic, benign, odds) | stem_mask
        confusable_mask = (self._per_stem(toxic_mask) > 0) & (toxic < odds * benign)
        return Dictionaries(
            self._dictionary(toxic_mask, toxic),
            self._dictionary(confusable_mask, benign),
        )

    def _texts_per_word(self, text_mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._uses[np.repeat(text_mask, self._lengths)], minlength=len(self._words)
        )

    def _per_stem(self, counts: np.ndarray) -> np.ndarray:
        """Sum ``counts`` by stem and return each word's stem total."""
        return np.bincount(self._stems, counts)[self._stems]

    def _dictionary(self, word_mask: np.ndarray, counts: np.ndarray) -> bytes:
        """Build a dictionary from the most frequent words in ``word_mask``, truncated to the size limit."""
        sorted_indices = np.flatnonzero(word_mask)[
            np.argsort(counts[word_mask], kind="stable")
        ]
        return b"".join(
            map(_prefix_with_checksums, python_values(self._words.take(sorted_indices)))
        )[-self._size :]


@dataclass(frozen=True)
class ToxicityClassifier:
    dictionaries: Dictionaries
    thresholds: tuple[int, int]
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        dictionary_bytes: int = 48 << 10,
    ) -> "ToxicityClassifier":
        """Train on a sample, bounded by ``limits``, of the documents in ``labels`` (``doc_id``, ``label``).

        Label 1 means toxic. The window thresholds and the score are calibrated on out-of-fold gains, constrained so
        that a flagged window never lowers a score. With single-class labels every text is assigned that class, and
        with no labels every text scores 0.5.
        """
        return fit_on_sample(
            docs,
            labels,
            limits,
            lambda sample: cls.from_sample(sample, dictionary_bytes),
        )

    @classmethod
    def from_sample(cls, sample: Sample, dictionary_bytes: int) -> "ToxicityClassifier":
        trainer = _DictionaryTrainer(sample, dictionary_bytes)
        gains = sample.cross_fit(
            lambda train_mask, texts: trainer.train(train_mask).gains(texts)
        )
        calibrations = {
            pair: _calibrate(_compute_features(gains, pair), sample.labels)
            for pair in _THRESHOLDS
        }
        thresholds = min(calibrations, key=lambda pair: calibrations[pair].loss)
        return cls(trainer.train(sample.whole()), thresholds, calibrations[thresholds])

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's toxicity probability, based on all its windows. Texts with no words score 0."""
        gains = self.dictionaries.gains(texts)
        return self.calibration(_compute_features(gains, self.thresholds)) * np.array(
            [len(row) > 0 for row in gains]
        )

    def toxic_windows(self, text: str) -> list[str]:
        """Return the text's flagged windows, lowercased and with punctuation removed."""
        return [
            b" ".join(_words(passage)).decode() for *_, passage in self.spans([text])[0]
        ]

    def spans(self, texts: Sequence[str]) -> list[list[tuple[int, int, int, str]]]:
        """Return ``(start, end, gain, passage)`` for each flagged window of each text."""
        gains = self.dictionaries.gains(texts)
        return [
            _extract_spans(text, text_gains, min(self.thresholds))
            for text, text_gains in zip(texts, gains)
        ]


def find_toxic_spans(docs: DataFrame, classifier: ToxicityClassifier) -> DataFrame:
    """Return one row per flagged window, for review or redaction.

    The columns are ``doc_id``, ``start`` and ``end`` (code point offsets), ``saved_bytes`` and the verbatim
    ``passage``. Texts are scanned in full, and null or empty texts produce no rows. Duplicate rows each produce their
    own spans, null ids are preserved, other columns are ignored, and empty input produces no rows.
    """
    classifier_bc = docs.sparkSession.sparkContext.broadcast(classifier)

    def find_batch_spans(texts: pa.Array) -> dict[str, pa.Array]:
        return {
            "spans": pa.array(
                classifier_bc.value.spans(python_values(texts)), pa.list_(_SPAN_TYPE)
            )
        }

    schema = "spans array<struct<start: long, end: long, saved_bytes: long, passage: string>>"
    spans_df = corpus.map_texts(
        corpus.texts(docs).select("doc_id", "text"), find_batch_spans, schema
    )
    return spans_df.selectExpr("doc_id", "inline(spans)")


def drop_toxic(
    docs: DataFrame, classifier: ToxicityClassifier, threshold: float
) -> DataFrame:
    """Keep rows scoring below ``threshold``, including duplicates and null or empty texts, with all their columns."""
    return docs.filter(score_column(docs.sparkSession, classifier) < threshold)


def _extract_spans(
    text: str, gains: np.ndarray, min_gain: int
) -> list[tuple[int, int, int, str]]:
    flagged_windows = np.flatnonzero(gains >= min_gain).tolist()
    word_offsets = (
        [word.span() for word in _WORD_PATTERN.finditer(text)]
        if flagged_windows
        else []
    )
    spans = []
    for window in flagged_windows:
        window_offsets = word_offsets[
            window * WINDOW_WORDS : (window + 1) * WINDOW_WORDS
        ]
        start = window_offsets[0][0]
        end = window_offsets[-1][1]
        spans.append((start, end, int(gains[window]), text[start:end]))
    return spans


def _calibrate(features: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit a calibration that is non-decreasing in every feature except the first (text length).

    Those features are evidence of toxicity, so letting one lower the score could mask toxic words.
    """
    return Calibration.fit_rising(features, labels, np.arange(features.shape[1]) > 0)


def _compute_features(
    gains: Sequence[np.ndarray], thresholds: tuple[int, int]
) -> np.ndarray:
    """Compute each text's window count, and the count and fraction of windows that meet each threshold.

    Counts are scaled with ``log1p`` and fractions with ``sqrt``.
    """
    num_windows = np.array([len(text_gains) for text_gains in gains], np.int64)
    threshold_masks = (
        np.concatenate([np.empty(0), *gains]) >= np.array(thresholds)[:, None]
    )
    counts = np.array(
        [
            np.diff(lengths_to_offsets(mask)[lengths_to_offsets(num_windows)])
            for mask in threshold_masks
        ]
    )
    return np.column_stack(
        [np.log1p(num_windows), *np.log1p(counts), *np.sqrt(counts / (num_windows + 1))]
    )


def _is_toxic_indicator(
    toxic_counts: np.ndarray, benign_counts: np.ndarray, prior_odds: float
) -> np.ndarray:
    """Return a mask of terms significantly overrepresented in toxic texts relative to ``prior_odds``."""
    is_indicator = (toxic_counts > 0) & (
        toxic_counts >= _ODDS_RATIO * prior_odds * benign_counts
    )
    observed = np.stack([toxic_counts[is_indicator], benign_counts[is_indicator]])
    expected = np.outer([prior_odds, 1], observed.sum(axis=0)) / (prior_odds + 1)
    is_indicator[is_indicator] = (
        observed * np.log(np.maximum(observed, 1) / expected)
    ).sum(axis=0) >= _MIN_EVIDENCE
    return is_indicator


def _words(text: str) -> list[bytes]:
    return text.lower().encode().translate(_PUNCTUATION_TO_SPACES).split()


@lru_cache(maxsize=1 << 17)
def _prefix_with_checksums(word: bytes) -> bytes:
    """Prefix a word with checksums of itself and its stem, giving known words a long match and stems a short one.

    With plain space delimiters, a short toxic word would save no more bytes than a chance match on a common suffix.
    """
    return xxh3_128_digest(word) + xxh32_digest(word[:_STEM_BYTES]) + word


def _split_into_windows(text: str) -> list[bytes]:
    prefixed = list(map(_prefix_with_checksums, _words(text)))
    return [
        b"".join(prefixed[start : start + WINDOW_WORDS])
        for start in range(0, len(prefixed), WINDOW_WORDS)
    ]
