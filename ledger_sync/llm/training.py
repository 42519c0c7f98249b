"""Shared utilities for the compression classifiers: bounded sampling, cross-fitting and logistic calibration."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_sync.llm import corpus
from ledger_sync.llm.shingles import shingle_sets
from ledger_sync.session import materialize, temporary_tables

FOLDS = 4

# Bottom-k sketch size. A text is a near-duplicate if at least half of its k smallest shingle hashes were already seen.
_SKETCH_SIZE = 8


class Classifier(Protocol):
    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability of label 1 for each text."""


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text size, in bytes, of a classifier's training sample."""

    rows: int = 16_000
    text_bytes: int = 32 << 20


@dataclass(frozen=True)
class Sample:
    texts: np.ndarray
    labels: np.ndarray

    def whole(self) -> np.ndarray:
        """Return a mask that selects all texts."""
        return np.ones(len(self.texts), bool)

    def cross_fit(
        self, score_fold: Callable[[np.ndarray, list[str]], Sequence]
    ) -> list:
        """Return each text's out-of-fold result from ``score_fold(train_mask, held_out_texts)``."""
        fold_ids = np.arange(len(self.texts)) % FOLDS
        results = [None] * len(self.texts)
        for fold in range(FOLDS):
            results[fold::FOLDS] = score_fold(
                fold_ids != fold, self.texts[fold::FOLDS].tolist()
            )
        return results


@temporary_tables()
def fit_on_sample[Model](
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits,
    fit: Callable[[Sample], Model],
) -> Model:
    """Fit a model on a deterministic sample of full texts and their ``label`` (0 or 1), limited by ``bound``.

    Fitting runs in a Spark task, and only the model is collected to the driver.

    Null labels, ids with conflicting labels and labels without a document are dropped. So are near-duplicates of an
    earlier text, which would leak held-out data into the training folds.
    """
    corpus.configure_arrow_batches(docs.sparkSession)
    valid_labels = labels.filter(F.col("label").isin(0, 1)).groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    )
    valid_labels = valid_labels.agg(F.avg("label").alias("label")).filter(
        F.col("label").isin(0, 1)
    )
    texts = corpus.texts(docs)
    sort_key = F.xxhash64("doc_id")
    sampled_labels = (
        valid_labels.join(texts, "doc_id", "left_semi")
        .orderBy(sort_key)
        .limit(bound.rows)
    )
    rows = texts.join(F.broadcast(sampled_labels), "doc_id")
    rows = materialize(
        rows.withColumns(
            {"order": F.xxhash64(*corpus.ROW_KEY), "size": F.octet_length("text")}
        )
    )
    rows = rows.filter(F.col("size") <= bound.text_bytes)

    sizes = (
        rows.select("order", "size")
        .distinct()
        .orderBy("order")
        .limit(bound.rows)
        .toArrow()
    )
    keys_in_budget = sizes["order"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy(), dtype=np.int64) <= bound.text_bytes
    ]
    selected = rows.filter(
        F.col("order") <= int(keys_in_budget[-1])
        if len(keys_in_budget)
        else F.lit(False)
    )

    def fit_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"model": [pickle.dumps(fit(_drop_near_duplicates(batches)))]}
        )

    sample = (
        selected.select("order", "text", "label")
        .distinct()
        .repartition(1)
        .sortWithinPartitions("order")
    )
    model_rows = sample.mapInArrow(fit_in_task, "model binary").collect()
    return (
        pickle.loads(model_rows[0].model)
        if model_rows
        else fit(_drop_near_duplicates([]))
    )


def _drop_near_duplicates(batches: Iterable[pa.RecordBatch]) -> Sample:
    seen_hashes, texts, labels = set(), [], []
    for batch in corpus.split_batches(batches):
        for shingles, text, label in zip(
            shingle_sets(batch["text"]), batch["text"], batch["label"]
        ):
            sketch = shingles[:_SKETCH_SIZE].tolist()
            if 2 * len(seen_hashes.intersection(sketch)) < max(len(sketch), 1):
                texts.append(text.as_py())
                labels.append(label.as_py())
            seen_hashes.update(sketch)
    return Sample(np.array(texts, object), np.array(labels, int))


@dataclass(frozen=True)
class Calibration:
    """A logistic model that maps a few features to a probability, with its training ``loss``."""

    intercept: float
    slopes: np.ndarray
    loss: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, penalty: float = 0.05
    ) -> "Calibration":
        """Fit by maximum likelihood. The L2 penalty keeps weights finite for one class and gives 0.5 for no rows."""
        scale = np.sqrt((features**2).sum(axis=0) / max(len(features), 1)) + 1e-9
        design = np.column_stack([np.ones(len(features)), features / scale])

        def loss(weights: np.ndarray) -> float:
            return (
                np.logaddexp(0, (1 - 2 * labels) * (design @ weights)).sum()
                + penalty / 2 * weights @ weights
            )

        weights = np.zeros(design.shape[1])
        for _ in range(50):
            probabilities = _logistic(design @ weights)
            hessian = (
                design.T * probabilities * (1 - probabilities)
            ) @ design + penalty * np.eye(len(weights))
            step = np.linalg.solve(
                hessian, design.T @ (probabilities - labels) + penalty * weights
            )
            if np.abs(step).max() < 1e-6:
                break
            weights = min(
                (weights - step / 4**exponent for exponent in range(4)), key=loss
            )
        return cls(weights[0], weights[1:] / scale, loss(weights))

    @classmethod
    def fit_rising(
        cls, features: np.ndarray, labels: np.ndarray, monotonic_mask: Sequence[bool]
    ) -> "Calibration":
        """Fit a model that is non-decreasing in the ``monotonic_mask`` features, dropping violators one at a time."""
        active_mask = np.ones(features.shape[1], bool)
        while True:
            calibration = cls.fit(features * active_mask, labels)
            effects = (
                calibration.slopes * np.linalg.norm(features, axis=0) * monotonic_mask
            )
            if effects.min() >= 0:
                return calibration
            active_mask[effects.argmin()] = False

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return _logistic(self.intercept + (features * self.slopes).sum(axis=1))


def score_column(spark: SparkSession, classifier: Classifier) -> Column:
    """Return a column that scores the full ``text``. The model's parameters fix its size, so it is broadcast."""
    corpus.configure_arrow_batches(spark)
    broadcast_model = spark.sparkContext.broadcast(classifier)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = corpus.split_batches(pa.table({"text": texts}).to_batches())
        scores = [
            broadcast_model.value.scores(corpus.python_values(batch["text"]))
            for batch in batches
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return score(corpus.text_or_empty())


def classify(docs: DataFrame, classifier: Classifier, threshold: float) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least ``threshold``) for each row.

    Only the text is scored, without truncation, and null is treated as empty. Duplicate rows get the same score,
    null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    scored = docs.select(
        F.col("doc_id").cast("long"),
        score_column(docs.sparkSession, classifier).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
