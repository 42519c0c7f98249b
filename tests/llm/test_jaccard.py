import random
import re
from itertools import combinations

import duckdb
import numpy as np
import pytest

from ledger_sync.llm import corpus, duckdb_sql, queries, signature_tree
from ledger_sync.llm.jaccard import JaccardJoin, SimilarityConfig, SubtreeLimits
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, values


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_components(
    texts: dict[int, str], similarity: SimilarityConfig
) -> tuple[list, list]:
    """Return the connected component rows and the edges between distinct shingle sets, identified by lowest doc ID."""
    shingle_sets = {
        doc_id: shingles(text, similarity.width)
        for doc_id, text in sorted(texts.items())
    }
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    representatives = {
        shingle_set: doc_id for doc_id, shingle_set in reversed(shingle_sets.items())
    }
    edges = []
    for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2):
        if set_a and 100 * len(set_a & set_b) >= similarity.percent * len(
            set_a | set_b
        ):
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
            if (representatives[set_a], representatives[set_b]) == (a, b):
                edges.append(
                    (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
                )
    return [
        (doc_id, len(shingle_sets[doc_id]), min(members), len(members))
        for doc_id, members in components.items()
    ], edges


def generate_similar_texts() -> dict[int, str]:
    """Generate duplicates, borderline near-duplicates, sliding windows, prefixes and texts sharing a long passage."""
    texts = [
        apply_random_edits(generate_text(seed % 3), seed, seed % 6)
        for seed in range(90)
    ]
    texts += [
        " ".join(generate_text(50, 400).split()[start : start + 100])
        for start in range(0, 300, 10)
    ]
    texts += [generate_text(51, num_words) for num_words in range(1, 40)]
    texts += [
        f"{generate_text(52, 60)} {generate_text(seed, seed % 25)}"
        for seed in range(100, 150)
    ]
    texts += [generate_text(seed) for seed in range(200, 220)]
    texts += ["a b", "A\tB\n", "É b", "é b", "x " * 9, "x " * 50, "", None]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("percent", [30, 75, 100])
@pytest.mark.parametrize("two_sided", [False, True])
def test_traversal_matches_brute_force(percent, two_sided):
    rng = np.random.default_rng(percent)
    sets = [
        np.unique(rng.integers(12, size=rng.integers(1, 30)) + 9 * rng.integers(20))
        for _ in range(200)
    ]
    labels = rng.integers(5, size=200)
    sides = rng.random(200) < 0.1 if two_sided else None
    pairs = zip(*signature_tree.find_similar_pairs(sets, labels, percent, sides))
    overlaps = {
        (a, b): len(set(sets[a]) & set(sets[b])) for a, b in combinations(range(200), 2)
    }
    assert to_multiset(
        (min(a, b), max(a, b), overlap) for a, b, overlap in pairs
    ) == to_multiset(
        (a, b, overlap)
        for (a, b), overlap in overlaps.items()
        if labels[a] != labels[b] and (sides is None or sides[a] != sides[b])
        if 100 * overlap >= percent * (len(sets[a]) + len(sets[b]) - overlap)
    )


def test_traversal_prunes_most_pairs_at_internal_nodes(monkeypatch):
    pair_counts = []
    traverse = signature_tree._traverse

    def traverse_spy(left_tree, right_tree, left, right, height, percent):
        pair_counts.append(len(left))
        return traverse(left_tree, right_tree, left, right, height, percent)

    monkeypatch.setattr(signature_tree, "_traverse", traverse_spy)
    sets = [np.arange(40 + i % 2) + 100 * (i // 2) for i in range(1000)]
    assert len(signature_tree.find_similar_pairs(sets, np.arange(1000), 75)[0]) == 500
    assert sum(pair_counts) < 5000


@pytest.mark.parametrize(
    "similarity, bound",
    [
        (SimilarityConfig(), SubtreeLimits()),
        (SimilarityConfig(), SubtreeLimits(4)),
        (SimilarityConfig(50, 2), SubtreeLimits(16)),
    ],
)
def test_components_and_links_match_brute_force(spark, similarity, bound):
    expected_components, expected_links = brute_force_components(
        generate_similar_texts(), similarity
    )
    join = JaccardJoin(
        documents(spark, generate_similar_texts().items()), similarity, bound
    )
    assert to_multiset(join.components().collect()) == to_multiset(expected_components)
    assert to_multiset(join.links().collect()) == to_multiset(expected_links)


def test_link_counts_match_brute_force_over_all_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id + 100, text) for doc_id, text in generate_similar_texts().items()),
    ]
    shingle_sets = [shingles(row[1]) for row in rows]
    match_counts = [
        sum(
            4 * len(set_a & set_b) >= 3 * len(set_a | set_b) > 0
            for set_b in shingle_sets
        )
        for set_a in shingle_sets
    ]
    counts_df = JaccardJoin(
        with_conflicting_columns(documents(spark, rows))
    ).link_counts()
    assert counts_df.columns == ["doc_id", "class_id", "n_links"]
    assert to_multiset(values(counts_df, "doc_id", "n_links")) == to_multiset(
        (row[0], max(n - 1, 0)) for row, n in zip(rows, match_counts)
    )


def test_similarity_threshold_is_inclusive(spark):
    docs = documents(
        spark,
        [
            (1, generate_text(1, 304)),
            (2, generate_text(1, 404)),
            (3, generate_text(3, 303)),
            (4, generate_text(3, 404)),
        ],
    )
    assert values(JaccardJoin(docs).components()) == [
        (1, 300, 1, 2),
        (2, 400, 1, 2),
        (3, 299, 3, 1),
        (4, 400, 4, 1),
    ]


def test_handles_edge_cases_with_broadcast_disabled(odd_docs, monkeypatch, configure):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    join = JaccardJoin(odd_docs)
    expected_classes = [
        (row[0], 1 if row[0] == 6 else row[0]) for row in EDGE_CASE_ROWS
    ]
    assert to_multiset(join.classes().collect()) == to_multiset(expected_classes)
    assert to_multiset(join.components().collect()) == to_multiset(
        (doc_id, len(shingles(row[1])), class_id, 2 if class_id in (1, 7) else 1)
        for (doc_id, class_id), row in zip(expected_classes, EDGE_CASE_ROWS)
    )
    deduplicated_df = join.one_of_each()
    assert deduplicated_df.columns == odd_docs.columns
    assert to_multiset(
        values(deduplicated_df, "doc_id", "text", "source")
    ) == to_multiset({row for row in EDGE_CASE_ROWS if row[0] != 6})


def test_empty_input_has_no_components(no_docs):
    join = JaccardJoin(no_docs)
    assert (
        join.components().collect()
        == join.links().collect()
        == join.link_counts().collect()
        == []
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    tile_sizes, traverse = [], JaccardJoin._traverse

    def traverse_spy(self, tiles, spanning):
        tile_sizes.extend(
            row[-1] for row in tiles.groupBy("tree", "low", "high").count().collect()
        )
        return traverse(self, tiles, spanning)

    monkeypatch.setattr(JaccardJoin, "_traverse", traverse_spy)
    docs = documents(
        spark,
        [(seed, apply_random_edits(generate_text(0), seed, 1)) for seed in range(4000)],
    )
    assert set(
        values(JaccardJoin(docs, bound=SubtreeLimits(64)).components(), "component_id")
    ) == {0}
    assert max(tile_sizes) < 200 and sum(tile_sizes) < 8 * 4000


def test_sample_results_match_duckdb(spark, samples):
    connection = duckdb.connect()
    connection.read_parquet(f"{samples}/documents.parquet").create_view("documents")
    expected = connection.sql(duckdb_sql.NEAR_COPIES)
    actual_df = queries.near_copies(spark, samples)
    assert actual_df.columns == expected.columns and to_multiset(
        actual_df.collect()
    ) == to_multiset(expected.fetchall())
