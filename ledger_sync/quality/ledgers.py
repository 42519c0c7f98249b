"""Data quality checks for the ledger tables, which do not enforce constraints."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_sync.entities import INVOICES, Entity
from ledger_sync.functions import money
from ledger_sync.operators.current import get_latest_entries
from ledger_sync.operators.keyed import all_not_null, join_per_key
from ledger_sync.operators.sequences import (
    get_id_block,
    split_hot_keys,
    with_previous_row,
    with_previous,
)
from ledger_sync.schemas import AUDIT
from ledger_sync.session import checkpoint


def find_integrity_violations(ledger: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per integrity violation, with the surrogate key (``row_id``) and failed check (``problem``)."""
    checks = {
        "null_key": ~all_not_null(entity.key),
        "blank": F.expr(" AND ".join(f"{name} IS NULL" for name in entity.payload)),
        "unstamped": ~all_not_null(list(AUDIT)),
        "stamps_reversed": F.expr("upd_dt < crtd_dt"),
        "other_updater": F.expr("upd_by != crtd_by"),
    }
    if "del_flg" in entity.local_columns:
        checks["deletion_mismatch"] = F.expr(
            "(del_flg <=> 'Y') != (deleted_dt IS NOT NULL)"
        )
    row_id = F.col(entity.surrogate).alias("row_id")
    failed_checks = F.array(
        *(F.when(condition, check_name) for check_name, condition in checks.items())
    )
    row_violations = ledger.select(
        row_id, F.explode(failed_checks).alias("problem")
    ).filter("problem IS NOT NULL")

    keyed_rows = ledger.filter(all_not_null(entity.key))
    duplicate_keys = keyed_rows.groupBy(*entity.key).count().filter("count > 1")
    duplicate_rows = join_per_key(keyed_rows, duplicate_keys, entity.key, "left_semi")
    return row_violations.union(duplicate_rows.select(row_id, F.lit("repeated_key")))


def issuer_renames(invoices: DataFrame) -> DataFrame:
    """Find issuer renames that created duplicate invoices because the name is part of the merge key.

    Returns each ``old_name`` and ``new_name`` pair with the number of affected ``invoices``, their
    ``doubled_subtotal``, and the ``first_seen`` timestamp of the new name.
    """
    booking = F.struct("invoice_id", "your_name", "subtotal", "crtd_dt")

    def get_first_bookings(df: DataFrame) -> DataFrame:
        return df.groupBy(*INVOICES.key).agg(F.min(booking).alias("booking"))

    regular_rows, hot_key_rows = split_hot_keys(
        invoices.filter(all_not_null(INVOICES.key)), ["id_source"]
    )
    # Invoices with a single issuer name have no rename, so filter them out before the ordered scan and its shuffles.
    name_count = F.count("*").over(Window.partitionBy("id_source"))
    renamed = (
        get_first_bookings(regular_rows)
        .withColumn("_names", name_count)
        .filter("_names > 1")
        .drop("_names")
    )
    bookings = checkpoint(renamed.unionByName(get_first_bookings(hot_key_rows)))
    order_column = "booking.invoice_id"
    lagged = with_previous(
        bookings,
        ["id_source"],
        [order_column],
        get_id_block(order_column),
        F.col("booking"),
    )
    return (
        lagged.filter("previous IS NOT NULL")
        .groupBy(
            F.col("previous.your_name").alias("old_name"),
            F.col("booking.your_name").alias("new_name"),
        )
        .agg(
            F.count("*").alias("invoices"),
            money.total("previous.subtotal").alias("doubled_subtotal"),
            F.min("booking.crtd_dt").alias("first_seen"),
        )
    )


def find_number_gaps(invoices: DataFrame) -> DataFrame:
    """Find gaps in each issuer's invoice numbers. ``P2024-0017`` is parsed as number 17 in ``series`` ``P2024-``."""
    numbers = (
        invoices.filter("your_name IS NOT NULL")
        .withColumn("series", F.expr("trim(TRAILING '0123456789' FROM num)"))
        .filter("length(num) - length(series) BETWEEN 1 AND 18")
        .selectExpr(
            "your_name",
            "series",
            "try_cast(substr(num, length(series) + 1) AS bigint) AS counter",
        )
        .distinct()
    )
    lagged = with_previous_row(
        numbers, ["your_name", "series"], ["counter"], ["counter"]
    )
    gaps = lagged.selectExpr(
        "your_name",
        "series",
        "previous.counter + 1 AS gap_from",
        "counter - 1 AS gap_to",
    )
    return gaps.withColumn("missing", F.expr("gap_to - gap_from + 1")).filter(
        "missing > 0"
    )


def find_reused_numbers(invoices: DataFrame) -> DataFrame:
    """Find invoices that reuse the number of an earlier invoice (``first_id_source``) from the same issuer."""
    number_key = ["your_name", "num"]
    numbered = get_latest_entries(
        invoices, INVOICES, ["invoice_id", "num", "issued_on"]
    ).filter("num IS NOT NULL")
    counts = numbered.groupBy(*number_key).agg(
        F.min("id_source").alias("first_id_source"), F.count("*").alias("uses")
    )
    duplicates = join_per_key(numbered, counts.filter("uses > 1"), number_key).filter(
        "id_source != first_id_source"
    )
    return duplicates.select(
        "invoice_id", *number_key, "id_source", "issued_on", "first_id_source", "uses"
    )
