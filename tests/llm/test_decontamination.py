import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledger_sync.llm import decontamination, queries
from ledger_sync.llm.decontamination import (
    WIDTHS,
    SearchConfig,
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    benchmark,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import to_multiset, get_executed_plan, values


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def simhash(hashes: list[int]) -> int:
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hash_words(spark, rows):
    words_df = documents(spark, rows).select(
        "doc_id", F.split("text", " ").alias("words")
    )
    return words_df, dict(
        words_df.select(
            "doc_id", F.transform("words", lambda word: F.xxhash64(word))
        ).collect()
    )


def brute_force_matches(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    """Return each document-item pair's best similarity over all item-length windows, if it is at least 0.75."""

    def get_shingles(words: list[str]) -> set:
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }

    item_frequencies = Counter(
        shingle for _, text in items for shingle in get_shingles(tokenize_words(text))
    )
    idf_weights = {
        shingle: math.ceil(1000 * math.log1p(len(items) / count))
        for shingle, count in item_frequencies.items()
    }
    matches = []
    for item_id, item_text in items:
        item_shingles, item_length = get_shingles(tokenize_words(item_text)), len(
            tokenize_words(item_text)
        )
        for doc_id, text in docs:
            if item_shingles & get_shingles(words := tokenize_words(text)):
                overlaps = (
                    item_shingles & get_shingles(words[start : start + item_length])
                    for start in range(len(words))
                )
                max_similarity = max(
                    sum(map(idf_weights.get, overlap)) for overlap in overlaps
                ) / sum(map(idf_weights.get, item_shingles))
                matches += [(doc_id, item_id, max_similarity)] * (
                    max_similarity >= 0.75
                )
    return matches


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each intermediate DataFrame that the search materializes."""
    plans = []
    original_materialize = decontamination.materialize

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df)

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    return plans


def test_simhashes_match_reference_and_codegen_stays_within_jit_limit(spark):
    words_df, hashes = hash_words(spark, [(1, generate_text(1, 60))])
    windows_df = decontamination.compute_simhashes(words_df, WIDTHS).drop("words")
    for row in windows_df.collect():
        for width in (width for width in WIDTHS if row.position + width <= 60):
            assert row[f"print_{width}"] % 2**64 == simhash(
                hashes[1][row.position : row.position + width]
            )
    generated_code = spark._jvm.PythonSQLUtils.explainString(
        windows_df._jdf.queryExecution(), "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000


@pytest.mark.parametrize("radius", [3, 9])
def test_all_fingerprints_within_hamming_radius_are_candidates(spark, radius):
    item_text = generate_text(0, 11)
    rows = [
        (
            seed,
            f"{apply_random_edits(item_text, seed, min(seed, 1))} {generate_text(seed, 5)}",
        )
        for seed in range(300)
    ]
    docs_df, hashes = hash_words(spark, rows)
    items_df = hash_words(spark, [(0, item_text)])[0].withColumnRenamed(
        "doc_id", "item"
    )
    candidates_df = decontamination._candidates(
        docs_df.withColumn("text_hash", F.lit(0)),
        items_df,
        SearchConfig(1.0, radius=radius),
    )
    fingerprints = {
        (doc_id, start): simhash(word_hashes[start : start + 11])
        for doc_id, word_hashes in hashes.items()
        for start in range(6)
    }
    expected = {
        window
        for window, value in fingerprints.items()
        if (value ^ fingerprints[0, 0]).bit_count() <= radius
    }
    assert set(values(candidates_df, "doc_id", "first_word")) == expected


@pytest.mark.parametrize("search", [SearchConfig(), SearchConfig(index_rows=4000)])
def test_find_contamination_matches_brute_force(spark, search, stored_plans):
    items = [
        (length, generate_text(length, length))
        for length in (5, 8, 13, 14, 20, 31, 45, 59, 200)
    ]
    items += [
        (item_id, f"{generate_text(999, 12)} {generate_text(item_id, 20)}")
        for item_id in (300, 301, 302)
    ]
    passages = [
        apply_random_edits(text, num_edits, num_edits)
        for _, text in items
        for num_edits in range(4)
    ]
    passages += [text.upper().replace(" ", " |\n") for _, text in items]
    passages += [
        text[: len(text) * tenths // 10] for _, text in items for tenths in (5, 9)
    ]
    docs = [
        (
            seed,
            f"{generate_text(seed, seed % 4 * 9)} {text} {generate_text(seed + 500, seed % 3 * 9)}",
        )
        for seed, text in enumerate(passages, 1000)
    ]
    matches_df = find_contamination(
        documents(spark, docs), benchmark(spark, items), search
    )
    expected = brute_force_matches(docs, items)
    assert to_multiset(
        values(matches_df, "doc_id", "item_id", "similarity")
    ) == to_multiset(expected)
    assert sum(similarity < 1 for *_, similarity in expected) > 10
    assert max(plan.count("BroadcastExchange") for plan in stored_plans) == 1


def test_handles_edge_case_documents_and_benchmark_items(spark, odd_docs):
    suffix = " ".join(generate_text(5, 60_000).split()[-30:])
    prefix = generate_text(7, 20)
    rows = [
        (1, suffix),
        (3, prefix),
        (2, prefix),
        (2, prefix),
        (None, generate_text(9, 15)),
        (4, generate_text(10, 40)),
    ]
    items_df = benchmark(spark, [*rows, (5, "One!"), (6, None), (7, ""), (8, "?!")])
    expected_matches = {
        generate_text(5, 60_000): (1, 1),
        generate_text(7): (2, 2),
        generate_text(9): (1, None),
        generate_text(10): (1, 4),
        "one": (1, 5),
    }
    assert to_multiset(flag_contaminated(odd_docs, items_df).collect()) == to_multiset(
        (
            doc_id,
            text in expected_matches,
            *expected_matches.get(text, (0, None)),
            float(text in expected_matches),
        )
        for doc_id, text, _ in EDGE_CASE_ROWS
    )
    clean_df = drop_contaminated(odd_docs, items_df)
    assert clean_df.columns == odd_docs.columns
    assert to_multiset(values(clean_df, "doc_id", "text", "source")) == to_multiset(
        row for row in EDGE_CASE_ROWS if row[1] not in expected_matches
    )


def test_handles_empty_tables(spark, no_docs):
    assert (
        flag_contaminated(
            no_docs, benchmark(spark, [(1, generate_text(1, 14))])
        ).collect()
        == []
    )
    assert values(
        flag_contaminated(
            documents(spark, [(1, generate_text(1))]), benchmark(spark, [])
        ),
        "contaminated",
    ) == [False]


def test_detects_contamination_in_sample_data_without_python_udfs(
    spark, samples, sample_texts, stored_plans
):
    items = [
        " ".join(tokenize_words(text))
        for text in pq.read_table(f"{samples}/benchmark.parquet")["text"].to_pylist()
    ]
    texts = {
        doc_id: f" {' '.join(tokenize_words(text))} "
        for doc_id, text in sample_texts.items()
    }
    flags_df = queries.benchmark_leaks(spark, samples)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop",
        get_executed_plan(flags_df) + "".join(stored_plans),
    )
    expected = {
        doc_id: any(f" {item} " in text for item in items)
        for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: row.contaminated for row in flags_df.collect()
    } == expected and any(expected.values())
