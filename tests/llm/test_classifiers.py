import random
import zlib

import numpy as np
import pytest

from ledger_sync.llm import corpus, queries
from ledger_sync.llm.quality import QualityClassifier, filter_by_quality
from ledger_sync.llm.toxicity import ToxicityClassifier, drop_toxic, find_toxic_spans
from ledger_sync.llm.training import Calibration, SampleLimits, classify, fit_on_sample
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    labels,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, values

# These insults and the junk text below are synthetic test data.
INSULTS = ["grobnik", "zwurf", "quaddle", "blorft"]


def junk(seed: int) -> str:
    words = generate_text(seed).split()
    return (
        " | ".join(words)
        if seed % 2
        else " ".join(f"{word.upper()}!!" for word in words)
    )


def insulting(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    tokens = generate_text(seed, words).split()
    for position in rng.sample(range(words), max(3, words // 50)):
        tokens[position] = rng.choice(INSULTS)
    return " ".join(tokens)


def get_labelled_sample(docs_df, labels_df, limits: SampleLimits):
    return fit_on_sample(docs_df, labels_df, limits, lambda sample: sample)


def fit_classifier(spark, classifier_cls, make_minority_text, minority_label: int):
    rows = [
        (seed, make_minority_text(seed) if seed % 5 == 0 else generate_text(seed))
        for seed in range(100, 400)
    ]
    labels_df = labels(
        spark,
        [
            (seed, minority_label if seed % 5 == 0 else 1 - minority_label)
            for seed, _ in rows
        ],
    )
    return classifier_cls.fit(documents(spark, rows), labels_df)


@pytest.fixture(scope="module")
def quality(spark):
    return fit_classifier(spark, QualityClassifier, junk, 0)


@pytest.fixture(scope="module")
def toxicity(spark):
    return fit_classifier(spark, ToxicityClassifier, insulting, 1)


def test_quality_separates_unseen_junk_from_prose(quality):
    assert quality.scores([generate_text(seed) for seed in range(20)]).min() >= 0.7
    assert quality.scores([junk(seed) for seed in range(20)]).max() < 0.3


def test_quality_detects_junk_after_clean_prefix(quality):
    assert (
        quality.scores([generate_text(1, 400) + " ".join(map(junk, range(60)))])[0]
        < 0.3
    )


def test_toxicity_detects_unseen_toxic_text_case_insensitively(toxicity):
    assert toxicity.scores([insulting(seed).title() for seed in range(20)]).min() >= 0.5
    assert (
        toxicity.scores(
            [generate_text(seed, 20 * seed + 1) for seed in range(50)]
        ).max()
        < 0.1
    )


def test_toxicity_reports_toxic_windows_at_end_of_long_text(toxicity):
    text = f"{generate_text(1, 30_000)} {insulting(2, 1000)}"
    assert toxicity.scores([text])[0] >= 0.5
    windows = toxicity.toxic_windows(text)
    assert len(windows) > 10 and all(
        set(window.split()) & set(INSULTS) for window in windows
    )


def test_toxic_span_offsets_match_original_text(spark, toxicity, no_docs):
    text = f"İ 😀\u00a0x, {generate_text(1, 30)} -- GROBNIK! {generate_text(2, 40)}\n(zwurf)"
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (20, text), (20, text), (None, text)])
    )
    spans = find_toxic_spans(docs_df, toxicity).collect()
    assert all(span.passage == text[span.start : span.end] for span in spans)
    actual = [
        (span.doc_id, "GROBNIK" in span.passage, span.end == len(text) - 1)
        for span in spans
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, is_first, not is_first)
        for doc_id in (20, 20, None)
        for is_first in (True, False)
    )
    assert find_toxic_spans(no_docs, toxicity).collect() == []


def test_drop_toxic_removes_only_toxic_rows(spark, toxicity, no_docs):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (1, insulting(1)), (None, insulting(2))])
    )
    filtered_df = drop_toxic(docs_df, toxicity, 0.5)
    assert filtered_df.columns == docs_df.columns and to_multiset(
        values(filtered_df, "doc_id", "text", "source")
    ) == to_multiset(EDGE_CASE_ROWS)
    assert drop_toxic(no_docs, toxicity, 0.5).collect() == []


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_edge_case_scores_depend_only_on_text(request, odd_docs, no_docs, name):
    classifier = request.getfixturevalue(name)
    scores = [
        (row[0], float(classifier.scores([row[1] or ""])[0])) for row in EDGE_CASE_ROWS
    ]
    assert (
        all(0 <= score <= 1 for _, score in scores)
        and dict(scores)[2] == dict(scores)[3] == 0
    )
    threshold = scores[0][1]
    expected = to_multiset(
        (doc_id, score, int(score >= threshold)) for doc_id, score in scores
    )
    assert to_multiset(classify(odd_docs, classifier, threshold).collect()) == expected
    assert classify(no_docs, classifier, 0.5).collect() == []


def test_quality_filter_preserves_columns_and_duplicates(odd_docs, quality):
    filtered_df = filter_by_quality(odd_docs, quality, 0.7)
    assert filtered_df.columns == odd_docs.columns
    assert sorted(
        row.doc_id for row in filtered_df.filter("doc_id IN (1, 2, 3, 5, 7)").collect()
    ) == [1, 5, 7, 7]


@pytest.mark.parametrize("kind", [QualityClassifier, ToxicityClassifier])
def test_fit_handles_empty_and_single_class_data(spark, odd_docs, no_docs, kind):
    assert kind.fit(no_docs, labels(spark, [])).scores(["some text"]).tolist() == [0.5]
    single_class_model = kind.fit(
        odd_docs, labels(spark, [(row[0], 1) for row in EDGE_CASE_ROWS])
    )
    assert single_class_model.scores([generate_text(99)])[0] > 0.7


def test_sample_excludes_invalid_labels_and_near_duplicates(spark):
    rows = [(seed, generate_text(seed)) for seed in range(5)] + [
        (5, apply_random_edits(generate_text(0), 1, 1)),
        (1, generate_text(1)),
    ]
    labels_df = labels(
        spark,
        [(0, 1), (1, 0), (1, 0), (2, None), (3, 0), (3, 1), (None, 1), (99, 1), (5, 1)],
    )
    sample = get_labelled_sample(documents(spark, rows), labels_df, SampleLimits())
    assert sorted(sample.labels) == [0, 1] and sample.texts[
        sample.labels == 0
    ].tolist() == [generate_text(1)]


def test_sample_respects_limits_without_truncating_texts(spark):
    rows = [(seed, generate_text(seed)) for seed in range(50)]
    docs_df = documents(spark, rows)
    labels_df = labels(spark, [(seed, seed % 2) for seed in range(50)])
    assert len(get_labelled_sample(docs_df, labels_df, SampleLimits(rows=7)).texts) == 7
    texts = get_labelled_sample(docs_df, labels_df, SampleLimits(text_bytes=5000)).texts
    assert 3500 < sum(len(text.encode()) for text in texts) <= 5000 and set(texts) < {
        text for _, text in rows
    }


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 1)) / 100
    true_probs = 1 / (1 + np.exp(1 - 200 * features[:, 0]))
    calibration = Calibration.fit(
        features, (rng.random(len(true_probs)) < true_probs).astype(int)
    )
    assert np.abs(calibration(features) - true_probs).max() < 0.03


def test_monotonic_calibration_keeps_constrained_slopes_non_negative():
    features = np.random.default_rng(0).normal(size=(2000, 3))
    targets = (features @ [-1, 2, -1] > 0).astype(int)
    assert np.sign(Calibration.fit(features, targets).slopes).tolist() == [-1, 1, -1]
    assert np.sign(
        Calibration.fit_rising(features, targets, [False, True, True]).slopes
    ).tolist() == [-1, 1, 0]


@pytest.mark.parametrize(
    "query, column, folds, fold",
    [
        (queries.quality_scores, "quality", 4, 2),
        (queries.toxicity_scores, "toxic", 5, 0),
    ],
)
def test_held_out_accuracy_on_sample_data(spark, data_root, query, column, folds, fold):
    data_dir = str(data_root / "sf0.1")
    rows = (
        query(spark, data_dir)
        .join(corpus.read(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    held_out = np.array([(row[column], row.predicted) for row in rows if row.held_out])
    assert np.mean(held_out[:, 0] == held_out[:, 1]) > 0.98
    assert all(
        np.mean(held_out[held_out[:, 0] == label, 1] == label) > 0.9 for label in (0, 1)
    )


@pytest.mark.parametrize("target", [queries.QUALITY, queries.TOXICITY])
def test_training_labels_exclude_held_out_fold(spark, samples, target):
    train_ids = [row.doc_id for row in target.training_labels(spark, samples).collect()]
    assert train_ids and all(
        zlib.crc32(str(doc_id).encode()) % target.folds != target.held_out_fold
        for doc_id in train_ids
    )
