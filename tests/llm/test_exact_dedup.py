import duckdb
import numpy as np
from pyspark.sql import functions as F

from ledger_sync.llm import duckdb_sql, exact_dedup, queries
from ledger_sync.llm.cuckoo import CuckooFilter, RefCountedFilter
from ledger_sync.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import to_multiset, values


def generate_random_keys(seed: int, count: int) -> np.ndarray:
    return np.sort(np.random.default_rng(seed).integers(-(2**63), 2**63, size=count))


def find_duplicates_with_duckdb(docs) -> list[tuple]:
    return (
        duckdb.connect()
        .register("documents", docs.toArrow())
        .sql(duckdb_sql.EXACT_COPIES)
        .fetchall()
    )


def test_cuckoo_filter_reaches_high_load_factor_before_overflow():
    assert CuckooFilter.empty(1024).insert(generate_random_keys(0, 3600))
    assert not CuckooFilter.empty(1024).insert(generate_random_keys(0, 4096))


def test_resize_preserves_keys_and_removal_frees_slots():
    key_filter = RefCountedFilter()
    batches = [generate_random_keys(seed, 5000) for seed in range(6)]
    ref_counts = np.ones(5000, np.int64)
    initial_capacity = key_filter.filter.nests.size
    assert sum(len(key_filter.add(keys, ref_counts)) for keys in batches) < 15
    assert initial_capacity < key_filter.filter.nests.size <= 4 * 30_000
    assert np.array_equal(key_filter.add(batches[0], ref_counts), batches[0])
    for keys in batches[:3]:
        key_filter.remove(keys, ref_counts)
    hit_rates = [key_filter.filter.contains(keys).mean() for keys in batches]
    assert [hit_rates[0], *hit_rates[3:]] == [1] * 4 and max(hit_rates[1:3]) < 0.002
    assert np.count_nonzero(key_filter.filter.nests) == len(key_filter.keys) == 20_000


def test_removal_preserves_other_key_with_same_fingerprint():
    key_filter = RefCountedFilter()
    ref_counts = np.ones(1, np.int64)
    key = np.array([77 << 48 | 5])
    colliding_key = np.array([77 << 48 | 1 << 40 | 5])
    assert (
        len(key_filter.add(key, ref_counts)) == 0
        and len(key_filter.add(colliding_key, ref_counts)) == 1
    )
    key_filter.remove(key, ref_counts)
    assert key_filter.filter.contains(colliding_key).all()


def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (1, "ab"),
        (2, "a b"),
        (3, "a\tb"),
        (4, "a b"),
        (5, "AB"),
        (6, "😀"),
        (7, "😀\n"),
    ]
    assert values(
        find_exact_duplicates(documents(spark, rows)),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    ) == [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 7, 2, False),
        (7, 7, 2, True),
    ]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert to_multiset(find_exact_duplicates(odd_docs).collect()) == to_multiset(
        find_duplicates_with_duckdb(odd_docs)
    )
    assert find_exact_duplicates(no_docs).collect() == []


def test_drop_duplicates_keeps_one_full_row_per_text(spark, no_docs):
    longest_row = (30, "x  y", "b")
    docs = with_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_ROWS, (29, "xy", "a"), (30, "x y", "a"), longest_row]
        )
    )
    deduplicated_df = drop_exact_duplicates(docs)
    expected = {row for row in EDGE_CASE_ROWS if row[1] and row[0] != 6} | {longest_row}
    assert deduplicated_df.columns == docs.columns and to_multiset(
        values(deduplicated_df, "doc_id", "text", "source")
    ) == to_multiset(expected)
    assert drop_exact_duplicates(no_docs).collect() == []


def test_key_collisions_are_resolved_by_content(spark, monkeypatch):
    compute_digests = exact_dedup._digested
    monkeypatch.setattr(
        exact_dedup,
        "_digested",
        lambda docs: compute_digests(docs).withColumn("key", F.col("key") % 3),
    )
    docs = documents(spark, [(doc_id, f"text {doc_id % 40}") for doc_id in range(60)])
    index = DigestIndex.empty(spark, 60).insert(docs)
    assert to_multiset(index.groups().collect()) == to_multiset(
        find_duplicates_with_duckdb(docs)
    )
    assert values(
        index.look_up(documents(spark, [(100, "text5"), (101, "other")]))
    ) == [(100, 5)]


def test_index_supports_inserts_and_deletes_after_save_and_load(spark, tmp_path):
    initial_docs = documents(
        spark, [(doc_id, f"text {doc_id}") for doc_id in range(5000)]
    )
    DigestIndex.empty(spark, 10).insert(initial_docs).save(str(tmp_path / "index"))
    index = DigestIndex.load(spark, str(tmp_path / "index")).insert(
        documents(spark, [(9001, "text1"), (9002, "new")])
    )
    assert values(index.groups().filter("group_size > 1"), "doc_id", "keep_id") == [
        (1, 1),
        (9001, 1),
    ]

    query_docs = documents(
        spark, [(-1, " text 1"), (-2, "text 2"), (-3, "n e w"), (-4, "absent")]
    )
    assert values(index.look_up(query_docs)) == [(-3, 9002), (-2, 2), (-1, 1)]
    updated_index = index.delete(documents(spark, [(1,), (2,), (2,), (777_777,)]))
    assert values(updated_index.look_up(query_docs)) == [(-3, 9002), (-1, 9001)]
    assert values(updated_index.groups().groupBy("kept").count()) == [(True, 5000)]


def test_sample_results_match_duckdb(spark, samples):
    expected = find_duplicates_with_duckdb(
        spark.read.parquet(f"{samples}/documents.parquet")
    )
    assert to_multiset(queries.exact_copies(spark, samples).collect()) == to_multiset(
        expected
    )
