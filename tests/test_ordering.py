"""Test that id assignment and ordered scans are independent of partitioning."""

from itertools import groupby

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledger_sync.operators.ids import assign_ids
from ledger_sync.operators.sequences import assign_run_numbers, with_previous
from tests.support import make_df, values

STEP_SCHEMA = {"key": "string", "step": "int", "value": "string"}
SEQUENCES = st.lists(
    st.tuples(st.sampled_from("aaab"), st.sampled_from(["x", "y", None, None])),
    min_size=60,
    max_size=80,
)


def steps(sequence) -> list[tuple]:
    return sorted((key, step, value) for step, (key, value) in enumerate(sequence))


def test_ids_continue_from_max_id_without_gaps_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(5000).selectExpr("(id * 7919) % 5000 AS rank").repartition(5)
    result = assign_ids(
        df,
        ["rank"],
        "row_id",
        after=make_df(spark, {"row_id": "bigint"}, [(3,), (2**40,)]),
    )
    assert values(result, "rank", "row_id") == [
        (rank, 2**40 + 1 + rank) for rank in range(5000)
    ]
    assert result.select(F.spark_partition_id()).distinct().count() == 8


def test_duplicate_rows_get_unique_ids(spark):
    assert values(
        assign_ids(spark.range(4).selectExpr("1 AS rank"), ["rank"], "row_id"), "row_id"
    ) == [1, 2, 3, 4]


@given(SEQUENCES, st.integers(1, 6))
def test_previous_value_propagates_across_blocks(spark, sequence, block_size):
    expected, last_value_by_key = [], {}
    for key, step, value in steps(sequence):
        expected.append((key, step, last_value_by_key.get(key)))
        last_value_by_key[key] = value or last_value_by_key.get(key)

    block = F.floor(F.col("step") / block_size)
    result = with_previous(
        make_df(spark, STEP_SCHEMA, steps(sequence)),
        ["key"],
        ["step"],
        block,
        F.col("value"),
    )
    assert values(result, "key", "step", "previous") == expected


@given(SEQUENCES, st.integers(1, 6))
def test_runs_are_numbered_across_blocks(spark, sequence, block_size):
    expected = [
        (key, step, run_no)
        for key, rows in groupby(steps(sequence), lambda row: row[0])
        for run_no, (_, run) in enumerate(groupby(rows, lambda row: row[2]), 1)
        for _, step, _ in run
    ]
    block = F.floor(F.col("step") / block_size)
    runs = assign_run_numbers(
        make_df(spark, STEP_SCHEMA, steps(sequence)),
        ["key"],
        ["step"],
        block,
        ["value"],
    )
    assert values(runs, "key", "step", "run_no") == expected
