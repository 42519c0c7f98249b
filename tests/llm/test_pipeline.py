from collections import Counter

import pytest

import corpus_pipeline
from ledger_sync.llm import corpus
from tests.llm.support import (
    EDGE_CASE_ROWS,
    benchmark,
    documents,
    apply_random_edits,
    labels,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_classifiers import junk
from tests.support import to_multiset, values

CLEAN = {seed: generate_text(seed) for seed in range(100, 260)}
JUNK = {seed: junk(seed) for seed in range(300, 340)}
DUPLICATES = {400: CLEAN[100], 401: apply_random_edits(CLEAN[101], 1, 2)}
CONTAMINATED = {
    500: f"{generate_text(500)} {generate_text(999, 30)} {generate_text(501)}"
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "abc"[doc_id % 3])
        for doc_id, text in (CLEAN | JUNK | DUPLICATES | CONTAMINATED).items()
    ]
    with_conflicting_columns(documents(spark, rows + EDGE_CASE_ROWS)).write.parquet(
        f"{path}/documents.parquet"
    )
    labels_df = labels(
        spark, [(doc_id, int(doc_id in CLEAN)) for doc_id in CLEAN | JUNK]
    )
    labels_df.withColumnRenamed("label", "quality").write.parquet(
        f"{path}/labels.parquet"
    )
    benchmark(spark, [(1, generate_text(999, 30))]).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_transforms_previous_stage_output(spark, folder, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        def wrapper(session, docs, sf_dir):
            stage_inputs.append(docs)
            return stage(session, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    sharded_df = corpus_pipeline.run(spark, folder)
    assert all(
        docs.dtypes == corpus.read(spark, folder, "documents").dtypes
        for docs in stage_inputs
    )
    raw, filtered, deduplicated, decontaminated, mixed = (
        Counter(values(docs, "doc_id")) for docs in stage_inputs
    )

    assert {*JUNK, 2, 3} <= set(raw - filtered) and {
        *CLEAN,
        *DUPLICATES,
        *CONTAMINATED,
        5,
    } <= set(filtered)
    assert filtered - deduplicated == Counter([*DUPLICATES, 6, 7])
    assert deduplicated - decontaminated == Counter(list(CONTAMINATED))
    assert (
        set(mixed) <= set(decontaminated)
        and max(mixed[doc_id] for doc_id in CLEAN) == 3
    )
    assert to_multiset(values(sharded_df, "doc_id", "text", "row")) == to_multiset(
        values(stage_inputs[-1], "doc_id", "text", "row")
    )
    assert set(values(sharded_df, "shard")) == set(range(24))


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_empty_input(spark, folder, no_docs, tmp_path, stage):
    no_docs.write.parquet(str(tmp_path / "empty"))
    result_df = stage(spark, spark.read.parquet(str(tmp_path / "empty")), folder)
    assert result_df.columns[:3] == no_docs.columns and result_df.collect() == []
