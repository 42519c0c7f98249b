"""Assign gapless, deterministic surrogate ids without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_sync.session import checkpoint, run_concurrently

# Number of low bits in which ``monotonically_increasing_id`` stores the row's position within its partition.
_POSITION_BITS = 33
_SAMPLE_PER_RANGE = 20


def largest_id(df: DataFrame, id_column: str) -> int:
    """Return the maximum value of ``id_column``, or 0 if there are no rows."""
    return df.agg(F.zeroifnull(F.max(id_column))).first()[0]


def assign_ids(
    df: DataFrame,
    order_by: Sequence[Column | str],
    id_column: str,
    after: DataFrame | int = 0,
) -> DataFrame:
    """Assign sequential ids by ``order_by``, continuing from ``after``: an id, or a table with ids in ``id_column``.

    Rows are range-partitioned and numbered within each partition; only the partition counts are collected. The
    numbering is checkpointed, so ids are stable across actions. Rows that tie on ``order_by`` should be identical.
    """
    return assign_ids_with_last_id(df, order_by, id_column, after)[0]


def assign_ids_with_last_id(
    df: DataFrame,
    order_by: Sequence[Column | str],
    id_column: str,
    after: DataFrame | int,
) -> tuple[DataFrame, int]:
    """Return the result of :func:`assign_ids` and the last assigned id."""
    (indexed_df, partition_counts), last_id = run_concurrently(
        df.sparkSession,
        lambda: _index_within_ranges(df, order_by),
        lambda: after if isinstance(after, int) else largest_id(after, id_column),
    )
    return _add_sequential_ids(
        indexed_df, id_column, partition_counts, last_id
    ), last_id + sum(partition_counts.values())


def assign_ids_range_partitioned(
    df: DataFrame, order_by: Sequence[str], id_column: str, after: DataFrame
) -> DataFrame:
    """Assign ids like :func:`assign_ids`, but shuffle wide rows only once, into partitions of consecutive ids.

    Partition bounds and counts are computed from the ``order_by`` columns alone, which must be strings or integers.
    Nothing is checkpointed, so ``df`` must return the same rows each time it is evaluated.
    """
    (indexed_df, partition_counts), last_id = run_concurrently(
        df.sparkSession,
        lambda: _partition_by_sampled_bounds(df, order_by),
        lambda: largest_id(after, id_column),
    )
    return _add_sequential_ids(indexed_df, id_column, partition_counts, last_id)


def _add_sequential_ids(
    indexed_df: DataFrame,
    id_column: str,
    partition_counts: dict[int, int],
    last_id: int,
) -> DataFrame:
    offsets = []
    for partition_id in range(max(partition_counts, default=0) + 1):
        offsets.append(f"{last_id + 1 - (partition_id << _POSITION_BITS)}L")
        last_id += partition_counts.get(partition_id, 0)
    numbered = indexed_df.withColumn(
        id_column, F.expr(f"_place + array({', '.join(offsets)})[_range]")
    )
    return numbered.drop("_range", "_place")


def _partition_by_sampled_bounds(
    df: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, dict[int, int]]:
    """Split rows into one range per shuffle partition by binary search over bounds from a fixed-size sample."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = df.select(*order_by)
    key_hash = F.xxhash64(*order_by)
    sample_size = num_partitions * _SAMPLE_PER_RANGE
    sample = (
        keys.filter(key_hash % max(keys.count() // sample_size, 1) == 0)
        .orderBy(key_hash)
        .limit(sample_size)
    )
    sorted_keys = F.sort_array(F.collect_list(F.struct(*order_by)))
    quantiles = F.filter(
        sorted_keys, lambda _, index: (index > 0) & (index % _SAMPLE_PER_RANGE == 0)
    )
    bounds = F.from_json(
        F.lit(sample.agg(F.to_json(quantiles)).first()[0]),
        f"array<{keys.schema.simpleString()}>",
    )

    def bisect_step(low: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, low + step - 1) <= F.struct(*order_by), low + step
        ).otherwise(low)

    steps = F.lit([1 << bit for bit in reversed(range(num_partitions.bit_length()))])
    bucketed_df = df.withColumn("_range", F.aggregate(steps, F.lit(0), bisect_step))
    partitioned_df = bucketed_df.repartitionById(
        num_partitions, "_range"
    ).sortWithinPartitions(*order_by)
    partition_counts = dict(bucketed_df.groupBy("_range").count().collect())
    return (
        partitioned_df.withColumn("_place", F.monotonically_increasing_id()),
        partition_counts,
    )


def _index_within_ranges(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, dict[int, int]]:
    index_columns = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    indexed_df = checkpoint(df.orderBy(*order_by).withColumns(index_columns))
    return indexed_df, dict(indexed_df.groupBy("_range").count().collect())
