"""Data quality checks and profiling for the staging tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_sync.entities import Entity
from ledger_sync.functions.casts import to_date, to_instant, to_number
from ledger_sync.operators.current import DOCUMENT_KEY, get_latest_documents
from ledger_sync.operators.keyed import all_not_null, join_per_key
from ledger_sync.operators.sequences import with_previous_row
from ledger_sync.operators.validate import get_valid_rows, failures
from ledger_sync.schemas import ARRIVAL_ORDER
from ledger_sync.session import checkpoint

# 2^14 registers give distinct counts a relative standard error of 0.8% with an 8 KB sketch.
HLL_LG_CONFIG_K = 14


def find_rejected_values(staged: DataFrame, entity: Entity) -> DataFrame:
    """Return each value that fails ledger validation, with the page where its account's load would stop."""
    rejected = checkpoint(failures(staged, entity).distinct())
    first_failures = rejected.groupBy("account").agg(
        F.min("import_id").alias("stop_import_id")
    )
    return join_per_key(rejected, first_failures, ["account"]).select(
        *ARRIVAL_ORDER, "field", "account", "value", "reason", "stop_import_id"
    )


def find_stale_overwrites(staged: DataFrame, entity: Entity) -> DataFrame:
    """Find keys for which the merge would keep a stale version.

    The merge keeps the last version to arrive (``winner``), which may be older than the version with the latest
    ``updated_at`` (``freshest``).
    """
    valid_rows = (
        get_valid_rows(staged, entity, (*ARRIVAL_ORDER, "updated_at", "status"))
        .filter(all_not_null(entity.key))
        .withColumn("updated_at", to_instant("updated_at"))
    )
    version_columns = ("import_id", "updated_at", "status", "subtotal")
    versions = valid_rows.groupBy(*entity.key).agg(
        F.max_by(F.struct(*version_columns), F.struct(*ARRIVAL_ORDER)).alias("winner"),
        F.max_by(
            F.struct(*version_columns), F.struct("updated_at", *ARRIVAL_ORDER)
        ).alias("freshest"),
    )
    output_exprs = (
        f"{side}.{name} AS {side}_{name}"
        for side in ("winner", "freshest")
        for name in version_columns
    )
    return versions.filter("winner.updated_at < freshest.updated_at").selectExpr(
        *entity.key, *output_exprs
    )


def find_bank_account_changes(staged_expenses: DataFrame) -> DataFrame:
    """Find expenses whose IBAN differs from the previous one for the same account and supplier.

    A changed IBAN is usually the only sign of a forged bill, so verify each change with the supplier before paying.
    """
    supplier_key = ["account", "supplier_registration_no"]
    expenses = get_latest_documents(
        staged_expenses, ["supplier_registration_no", "iban", "status"]
    )
    lagged = with_previous_row(
        expenses.filter(all_not_null([*supplier_key, "iban"])),
        supplier_key,
        ["id_source"],
        ["id_source", "iban"],
    )
    return lagged.filter("iban != previous.iban").selectExpr(
        *DOCUMENT_KEY,
        "supplier_registration_no",
        "status",
        "iban",
        "previous.iban AS previous_iban",
        "previous.id_source AS previous_id_source",
    )


def profile_fields(staged: DataFrame, entity: Entity) -> DataFrame:
    """Profile each field in one scan: completeness, parseable numbers and dates, max length and estimated cardinality."""
    value = F.col("value")
    # Numbers and dates start with a character that sorts before ":", so most text skips pattern matching.
    may_be_numeric = value < ":"
    unpivoted = staged.selectExpr(
        f"posexplode(array({', '.join(entity.fields)})) AS (index, value)"
    )
    field_stats = unpivoted.groupBy("index").agg(
        F.count(value).alias("filled"),
        F.count_if(F.isnull(value)).alias("missing"),
        F.count(F.when(may_be_numeric, to_number(value))).alias("numbers"),
        F.count(F.when(may_be_numeric, to_date(value))).alias("dates"),
        F.max(F.length(value)).alias("max_length"),
        F.hll_sketch_estimate(
            _build_hll_sketch(F.when(F.isnotnull(value), F.xxhash64(value)))
        ).alias("distinct_values"),
    )
    fields = staged.sparkSession.tvf.posexplode(
        F.split(F.lit(",".join(entity.fields)), ",")
    ).toDF("index", "field")
    count_columns = ["filled", "missing", "numbers", "dates", "distinct_values"]
    return (
        fields.join(F.broadcast(field_stats), "index", "left")
        .fillna(0, count_columns)
        .drop("index")
    )


def estimate_weekly_distinct_documents(staged: DataFrame) -> DataFrame:
    """Count staged rows and estimate distinct documents and accounts, per week and overall (period ``all``).

    The overall estimates merge the weekly HLL sketches, so the input rows are scanned once and never shuffled.
    """
    week_start = F.trunc(F.col("imported_at").cast("date"), "week")
    weekly_sketches = (
        staged.filter("id IS NOT NULL")
        .groupBy(week_start.alias("week"))
        .agg(
            F.count("*").alias("staged_rows"),
            _build_hll_sketch(F.xxhash64("account", "id")).alias("documents"),
            _build_hll_sketch(F.xxhash64("account")).alias("accounts"),
        )
    )
    periods = weekly_sketches.withColumn(
        "period", F.expr("explode(array(string(week), 'all'))")
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("documents", "accounts")
    )
    return periods.groupBy("period").agg(
        F.sum("staged_rows").alias("staged_rows"), *estimates
    )


def _build_hll_sketch(value: Column) -> Column:
    return F.hll_sketch_agg(value, HLL_LG_CONFIG_K)
