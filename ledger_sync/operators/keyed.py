"""Per-key DataFrame helpers that stay parallel under key skew."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_sync.entities import ENTITIES, Entity


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all the columns are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_resources(build_df: Callable[[Entity], DataFrame]) -> DataFrame:
    """Union the results for invoices and expenses, with a leading ``resource`` column."""
    return union_all(
        build_df(entity).select(F.lit(entity.resource).alias("resource"), "*")
        for entity in ENTITIES
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Deduplicate to one row per key, keeping ``columns`` from the latest row by ``order_by``.

    Uses an aggregate rather than a window, so each task can partially aggregate before the shuffle.
    """
    latest = F.max_by(F.struct(*columns), F.struct(*order_by)).alias("_last")
    return df.groupBy(*keys).agg(latest).select(*keys, "_last.*")


def join_per_key(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a summary that has few rows per key, using null-safe equality.

    Adaptive query execution cannot split a skewed partition if an adjacent aggregate or window relies on the same
    partitioning. Starting the condition with a hash of the join keys gives the join its own shuffle, which can be
    split, and a sort key that is cheap to compare.
    """
    df_types = dict(df.dtypes)
    summary_types = dict(summary_df.dtypes)
    if mismatched_keys := [key for key in keys if df_types[key] != summary_types[key]]:
        raise TypeError(
            f"keys of different types never hash alike: {', '.join(mismatched_keys)}"
        )
    key_aliases = {key: f"_key_{key}" for key in keys}
    hash_condition = f"xxhash64({', '.join(key_aliases)}) = xxhash64({', '.join(key_aliases.values())})"
    condition = F.expr(
        " AND ".join(
            [
                hash_condition,
                *(f"{key} <=> {alias}" for key, alias in key_aliases.items()),
            ]
        )
    )
    return df.join(summary_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def look_up(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join a large table to a batch's keys. ``keys_df`` must contain only the key columns.

    A download contains recent documents, so filtering on its ``id_source`` range lets the scan skip most older files.
    """
    min_id, max_id = keys_df.agg(F.min("id_source"), F.max("id_source")).first()
    return join_per_key(
        df.filter(F.col("id_source").between(min_id, max_id)),
        keys_df,
        keys_df.columns,
        "left_semi",
    )
