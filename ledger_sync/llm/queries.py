"""Queries that run the corpus operators with production parameters on a directory of tables.

``documents`` has ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id``, ``quality`` and ``toxic``; and
``benchmark`` has ``item_id`` and ``text``. Output is written to ``out_dir``, by default the shared scratch directory.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_sync.llm import (
    corpus,
    decontamination,
    exact_dedup,
    mixing,
    sharding,
    token_files,
)
from ledger_sync.llm.jaccard import JaccardJoin
from ledger_sync.llm.licenses import scan_licenses
from ledger_sync.llm.pretokens import TokenizerFile
from ledger_sync.llm.quality import QualityClassifier
from ledger_sync.llm.token_counts import count_tokens
from ledger_sync.llm.toxicity import ToxicityClassifier
from ledger_sync.llm.training import classify
from ledger_sync.session import make_scratch_path

TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
END_ID = 2
SHARDS = 24


@dataclass(frozen=True)
class Target:
    """A classification target: its column in ``labels``, decision threshold and holdout fold."""

    column: str
    threshold: float
    folds: int
    held_out_fold: int

    def held_out(self) -> Column:
        return (F.crc32(F.col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.held_out_fold
        )

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        labels = corpus.read(spark, data_dir, "labels").filter(~self.held_out())
        return labels.select("doc_id", F.col(self.column).alias("label"))


QUALITY = Target("quality", threshold=0.7, folds=4, held_out_fold=2)
TOXICITY = Target("toxic", threshold=0.5, folds=5, held_out_fold=0)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    tokenizer = TokenizerFile.read(TOKENIZER, tokenizer_dir)
    return count_tokens(
        corpus.read(spark, data_dir, "documents"), tokenizer, CONTEXT_TOKENS
    )


def token_ids(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as range-coded token ids, then read back each document's offset, length and checksum."""
    path = out_dir or make_scratch_path(spark, "token-ids")
    tokenizer = TokenizerFile.read(TOKENIZER, tokenizer_dir)
    token_files.write_token_files(
        corpus.read(spark, data_dir, "documents"), path, tokenizer, END_ID
    )
    tokenized_docs = token_files.read_token_files(spark, path)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    return _score_documents(spark, data_dir, QualityClassifier, QUALITY)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    return _score_documents(spark, data_dir, ToxicityClassifier, TOXICITY)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with sources weighted 1, 2, 3, 1, ... in name order."""
    docs = corpus.read(spark, data_dir, "documents")
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(docs))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each document to one of 24 shards balanced by byte size. ``slot`` is its position within the shard."""
    docs = corpus.read(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("text_crc32", F.crc32(corpus.text_or_empty()))
    slot_map_store = sharding.SlotMapStore(
        spark, out_dir or make_scratch_path(spark, "slot-maps")
    )
    return sharding.assign_shards(docs, slot_map_store, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "CAST(NULL AS int) AS grown_shard",
        "virtual_slot",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return exact_dedup.find_exact_duplicates(corpus.read(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components, linking documents that share 75% of their 5-word shingles."""
    return JaccardJoin(corpus.read(spark, data_dir, "documents")).components()


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the offsets and match details of its first notice."""
    scanned = scan_licenses(corpus.read(spark, data_dir, "documents")).withColumn(
        "first", F.get("notices", 0)
    )
    return scanned.selectExpr(
        "doc_id",
        "first.license",
        "array_join(licenses, ',') AS licenses",
        "size(notices) AS n_notices",
        "first.start AS notice_start",
        "first.end AS notice_end",
        "first.saved_bytes",
        "first.similarity",
        "array_join(first.differences, '; ') AS differences",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the closest match."""
    docs, benchmark = (
        corpus.read(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def _score_documents(
    spark: SparkSession,
    data_dir: str,
    classifier_cls: type[QualityClassifier | ToxicityClassifier],
    target: Target,
) -> DataFrame:
    docs = corpus.read(spark, data_dir, "documents")
    scored = classify(
        docs,
        classifier_cls.fit(docs, target.training_labels(spark, data_dir)),
        target.threshold,
    )
    return scored.select(
        "doc_id", target.held_out().alias("held_out"), "score", "predicted"
    )
