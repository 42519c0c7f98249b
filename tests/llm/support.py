"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ka lo mi ren tu vas po the an ing er st é ü".split()
_VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row text_hash size score predicted n_tokens key content words position item shard weight rate copies digest"
    " label tree set_id notices count _key_doc_id"
).split()


def generate_text(seed: int, num_words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice(_VOCABULARY) + rng.choice([""] * 9 + ["."]) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


# Covers nulls in every column, empty, blank and very long texts, ties, duplicate rows, and an ID with two texts.
EDGE_CASE_ROWS = [
    (1, generate_text(1), "a"),
    (2, None, "a"),
    (3, "", None),
    (4, " \t\n\x0b\x0c\r", "b"),
    (5, generate_text(5, 60_000), "b"),
    (6, generate_text(1), "c"),
    (7, generate_text(7), None),
    (7, generate_text(7), None),
    (8, generate_text(8), "a"),
    (8, generate_text(9), "a"),
    (None, generate_text(10), "c"),
    (None, generate_text(11), "c"),
    (None, None, None),
    (-(2**63), "Ünï ÇÖDÉ ΣΑΣ 𝔘 漢字 é \x00 it's", "c"),
    (2**63 - 1, "one", "a"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from tuples of ``doc_id``, ``text`` and an optional ``source``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def benchmark(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return documents(spark, rows, 1).selectExpr("doc_id AS item_id", "text")
