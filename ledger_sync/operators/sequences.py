"""Skew-resistant window operations that spread a hot key across multiple tasks.

A window partitioned by key alone sorts a hot key in a single task. Here the ordered rows are split into blocks:
one window runs per key and block, and a second, over one row per block, propagates results across block boundaries.
``block`` must be non-decreasing in ``order_by`` order, and keys must not be null. The input is scanned twice.

The second window only pays off for hot keys: a key with few rows has nearly as many blocks as rows, and they are all
shuffled again. Use :func:`split_hot_keys` to separate hot keys from the rest.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledger_sync.operators.ids import assign_ids

BLOCK_BITS = 12
_BUCKETS_PER_PARTITION = 16


def get_id_block(column: str) -> Column:
    """Map ids to blocks of 4,096 consecutive values. A key spanning ten billion ids has at most 2.5 million blocks."""
    return F.shiftright(column, BLOCK_BITS)


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(regular, hot)``: keys that fit in one task, and keys that must be processed in blocks.

    The regular rows are repartitioned by key, so all downstream per-key steps reuse that shuffle.

    Eagerly counts rows by key hash bucket and collects the counts to the driver. A bucket's keys are hot if its row
    count exceeds both the block size and twice the average bucket size (equivalent to an eighth of a partition).
    """
    num_buckets = _BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = F.pmod(F.xxhash64(*keys), num_buckets)
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    skew_threshold = max(1 << BLOCK_BITS, 2 * sum(bucket_sizes.values()) / num_buckets)
    is_hot = bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold]
    )
    return df.filter(~is_hot).repartition(*keys), df.filter(is_hot)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    value: Column,
) -> DataFrame:
    """Add ``previous``: the last non-null ``value`` among the preceding rows with the same key."""
    with_blocks = df.withColumns({"_block": block, "_value": value})
    block_window, key_window = _build_block_windows(keys, order_by)

    def previous_non_null(column: str, window: WindowSpec) -> Column:
        return F.last(column, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    last_value = F.max_by("_value", F.when(F.isnotnull("_value"), F.struct(*order_by)))
    blocks = with_blocks.groupBy(*keys, "_block").agg(last_value.alias("_tail"))
    carryover = blocks.select(
        *keys, "_block", previous_non_null("_tail", key_window).alias("_carried")
    ).dropna(subset="_carried")
    return (
        with_blocks.withColumn("previous", previous_non_null("_value", block_window))
        .join(carryover, [*keys, "_block"], "left")
        .withColumn("previous", F.coalesce("previous", "_carried"))
        .drop("_block", "_value", "_carried")
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add the preceding row's ``value_cols`` as the struct ``previous``, dropping the first row of each key.

    Use this when the sort values may be too sparse to group into blocks. Rows are numbered in one range-partitioned
    sort, which can spread a hot key across partitions, and then self-joined on the preceding row number.
    """
    numbered = assign_ids(df, [*keys, *order_by], "_number")
    lagged = numbered.select(
        (F.col("_number") + 1).alias("_number"),
        *keys,
        F.struct(*value_cols).alias("previous")
    )
    return numbered.join(lagged, ["_number", *keys]).drop("_number")


def assign_run_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column | None,
    value_cols: Sequence[str],
    is_new_run: Callable[[Column, Column], Column] = lambda previous, current: previous
    != current,
) -> DataFrame:
    """Group each key's rows into runs, adding a 1-based ``run_no`` and the prior row's ``value_cols`` as ``previous``.

    ``is_new_run`` receives the values of two consecutive rows as structs and returns whether the second starts a
    run. By default any change does, using null-safe equality. If ``block`` is None, each key is processed in one task.
    """
    block_window, key_window = _build_block_windows(keys, order_by)
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    value = F.col("_value")
    previous = F.col("previous")
    carryover = F.col("_carried")

    def count_run_boundaries(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        return (
            input_df.withColumn("_value", F.struct(*value_cols))
            .withColumn("previous", F.lag(value).over(window))
            .withColumn(
                "_breaks",
                F.count_if(previous.isNotNull() & is_new_run(previous, value)).over(
                    window.rowsBetween(*running_frame)
                ),
            )
        )

    if block is None:
        counted_by_key = count_run_boundaries(
            df, Window.partitionBy(*keys).orderBy(*order_by)
        )
        return counted_by_key.withColumn("run_no", F.col("_breaks") + 1).drop(
            "_value", "_breaks"
        )

    counted_by_block = count_run_boundaries(
        df.withColumn("_block", block), block_window
    )
    boundary_cols = {
        "_head": F.first(value).over(block_window.rowsBetween(*running_frame)),
        "_followed": F.lead(F.lit(True)).over(block_window),
    }
    last_rows = counted_by_block.withColumns(boundary_cols).filter("_followed IS NULL")
    blocks = last_rows.selectExpr(
        *keys, "_block", "_head", "_value AS _tail", "_breaks AS _inner_breaks"
    )
    new_run_count = (carryover.isNull() | is_new_run(carryover, F.col("_head"))).cast(
        "int"
    ) + F.col("_inner_breaks")
    first_run_no = F.sum(new_run_count).over(
        key_window.rowsBetween(*running_frame)
    ) - F.col("_inner_breaks")
    block_offsets = blocks.withColumn(
        "_carried", F.lag("_tail").over(key_window)
    ).select(*keys, "_block", "_carried", first_run_no.alias("_head_run"))
    return (
        counted_by_block.join(
            block_offsets.dropna(subset="_carried"), [*keys, "_block"], "left"
        )
        .withColumns(
            {
                "run_no": F.expr("coalesce(_head_run, 1) + _breaks"),
                "previous": F.coalesce(previous, carryover),
            }
        )
        .drop("_block", "_value", "_breaks", "_carried", "_head_run")
    )


def _build_block_windows(
    keys: Sequence[str], order_by: Sequence[str]
) -> tuple[WindowSpec, WindowSpec]:
    return Window.partitionBy(*keys, "_block").orderBy(*order_by), Window.partitionBy(
        *keys
    ).orderBy("_block")
