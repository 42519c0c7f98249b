import math
import re
from collections import defaultdict

import pytest

from ledger_sync.llm import corpus, queries
from ledger_sync.llm.mixing import WORD_PATTERN, cyclic_weights, mix_corpus, plan_mix
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import to_multiset, values


def compute_expected_targets(sizes: dict, weights: dict, word_budget: float) -> dict:
    targets = {}
    while remaining := [source for source in sizes if source not in targets]:
        words_per_weight = (word_budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped_targets = {
            source: 3 * sizes[source]
            for source in remaining
            if words_per_weight * weights[source] > 3 * sizes[source]
        }
        targets |= capped_targets or {
            source: words_per_weight * weights[source] for source in remaining
        }
    return targets


def check_plan(rows: list) -> dict:
    """Validate target and sampled word counts under cyclic weights, and return the rows grouped by source."""
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_expected_targets(
        sizes,
        {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)},
        sum(sizes.values()),
    )
    for source, source_rows in by_source.items():
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(targets[source])
            for row in source_rows
        )
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 3
            for row in source_rows
        )
        max_size = max(row.size * source_rows.count(row) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source]) <= max_size / 2
        )
    return by_source


def test_sampling_rates_are_exponential_in_size_and_meet_targets_near_cap(spark):
    doc_counts = {"B": 600, "a": 3, "b": 104, "é": 40, "😀": 150, "￿": 20, None: 90}
    rows = [
        ("w " * (1 + i**2 % 97), source)
        for source, count in doc_counts.items()
        for i in range(count)
    ]
    docs = documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    plan = plan_mix(docs, cyclic_weights(docs)).collect()
    for source_rows in check_plan(plan).values():
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=2e-4
        )
        assert all(abs(row.copies - row.rate) < 1 for row in source_rows)
        log_rates_per_word = [
            math.log(row.rate) / row.size for row in source_rows if row.rate < 3
        ]
        assert log_rates_per_word == pytest.approx(
            log_rates_per_word[:1] * len(log_rates_per_word)
        )
    assert {row.copies for row in plan if row.source == "a"} == {3}
    assert to_multiset(
        plan_mix(docs.repartition(7), cyclic_weights(docs)).collect()
    ) == to_multiset(plan)


def test_mix_matches_plan_for_edge_cases_with_broadcast_disabled(odd_docs, monkeypatch):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", -1)
    weights = cyclic_weights(odd_docs)
    plan = plan_mix(odd_docs, weights).collect()
    check_plan(plan)
    expected_sizes = [
        (row[0], len(re.findall(WORD_PATTERN, row[1] or ""))) for row in EDGE_CASE_ROWS
    ]
    assert to_multiset((row.doc_id, row.size) for row in plan) == to_multiset(
        expected_sizes
    )
    assert {row.copies for row in plan if row.size == 0} == {1}
    mixed_df = mix_corpus(odd_docs, weights)
    assert mixed_df.columns == odd_docs.columns
    assert to_multiset(values(mixed_df, "doc_id", "source")) == to_multiset(
        row[:2] for row in plan for _ in range(row.copies)
    )


def test_redistributes_budget_from_zero_weight_and_empty_sources(spark):
    docs = documents(
        spark,
        [
            (1, "a b", "kept"),
            (2, "c " * 30, "unlisted"),
            (3, "d", "zero"),
            (4, None, "wordless"),
        ],
    )
    weights = spark.sql(
        "VALUES ('kept', 1), ('zero', 0), ('wordless', 5), ('absent', 9) AS t(source, weight)"
    )
    assert values(plan_mix(docs, weights), "doc_id", "target", "copies") == [
        (1, 6, 3),
        (2, 0, 0),
        (3, 0, 0),
        (4, 0, 1),
    ]


def test_empty_input_returns_empty_plan(no_docs):
    assert plan_mix(no_docs, cyclic_weights(no_docs)).collect() == []


def test_sample_plan_meets_source_targets(spark, samples, sample_texts):
    plan = queries.source_mix(spark, samples).collect()
    check_plan(plan)
    assert sorted(row.doc_id for row in plan) == sorted(sample_texts)
