"""Build training shards from raw documents: filter by quality, deduplicate, decontaminate, mix and shard.

Each stage consumes the full output of the previous one. All but the last preserve the input columns, regardless of
their names, and every stage returns an empty table for empty input. Texts are never truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ledger_sync.llm import corpus, decontamination, mixing, quality, sharding
from ledger_sync.llm.jaccard import JaccardJoin
from ledger_sync.llm.queries import QUALITY, SHARDS
from ledger_sync.session import build_session, make_scratch_path, temporary_tables
from ledger_sync.sources import files

# Keep row groups small for parallelism: a task reads at least one, and a stage takes seconds per megabyte of text.
ROW_GROUP_BYTES = 2 << 20


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that the quality classifier rejects, including null and empty texts. Duplicates get the same result.

    The classifier is trained on ``documents`` and ``labels`` in ``sf_dir``. If there are no labels, no row passes.
    """
    training_docs = corpus.read(spark, sf_dir, "documents")
    classifier = quality.QualityClassifier.fit(
        training_docs, QUALITY.training_labels(spark, sf_dir)
    )
    return quality.filter_by_quality(docs, classifier, QUALITY.threshold)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per group of exact or near duplicates. Texts without words are all kept."""
    return JaccardJoin(docs).one_of_each()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a ``benchmark`` item, including duplicates. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, corpus.read(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to weight the sources (nulls last) 1, 2, 3, 1, ... by word count.

    Rows without words are kept once, and duplicate rows get the same number of copies.
    """
    return mixing.mix_corpus(docs, mixing.cyclic_weights(docs))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``size``, ``virtual_slot``, ``shard`` and ``position`` columns. No row is dropped."""
    return sharding.assign_shards(
        docs,
        sharding.SlotMapStore(spark, make_scratch_path(spark, "slot-maps")),
        SHARDS,
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed to shared storage, so losing an executor recomputes at most one stage.
    A stage's intermediate tables are deleted when it finishes, and its output when the application exits.
    """
    docs = corpus.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = make_scratch_path(spark, name)
        with temporary_tables():
            stage(spark, docs, sf_dir).write.option(
                "parquet.block.size", ROW_GROUP_BYTES
            ).parquet(path)
        files.remove_on_exit(spark, path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("out", help="new folder for the shards")
    arguments = parser.parse_args()
    sharding.write_shards(run(build_session(), arguments.tables), arguments.out)


if __name__ == "__main__":
    main()
