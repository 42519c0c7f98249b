"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from ledger_sync import INVOICES, Tables
from ledger_sync.operators.keyed import join_per_key, look_up
from ledger_sync.operators.merge import get_existing_issue_dates, plan_changes
from ledger_sync.operators.pages import flatten, select_imports
from ledger_sync.operators.queries import last_write_wins, type_invoices
from ledger_sync.operators.validate import get_valid_rows, validate_pages
from ledger_sync.plans.landing import land_pages
from ledger_sync.reports.queries import top_clients
from ledger_sync.schemas import RAW_LOG
from ledger_sync.sources.files import read_parquet
from ledger_sync.sources.store import LogTable
from ledger_sync.streaming.pages import PageRouter
from tests.support import get_executed_plan, values


@pytest.fixture
def tables(spark, data_root, configure) -> Tables:
    configure(
        {
            "spark.sql.maxMetadataStringLength": "5000",
            "spark.sql.debug.maxToStringFields": "500",
        }
    )
    return Tables(spark, str(data_root / "sf0.001"))


@pytest.fixture
def raw(spark, tables):
    return read_parquet(spark, RAW_LOG, [tables.path("raw_imports")])


@pytest.fixture
def small_partitions(configure):
    """Disable auto-broadcast and lower AQE thresholds so a few thousand rows behave like a large, skewed table."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )


def test_page_filters_are_pushed_down(raw):
    plan = get_executed_plan(flatten(select_imports(raw, "invoices", 5, 9), INVOICES))
    for predicate in (
        "EqualTo(resource,invoices)",
        "GreaterThanOrEqual(import_id,5)",
        "LessThanOrEqual(import_id,9)",
    ):
        assert predicate in plan


def test_page_validation_uses_one_stage_and_one_fast_path_parse(raw):
    for df in (
        get_valid_rows(flatten(raw, INVOICES), INVOICES),
        validate_pages(raw, INVOICES),
    ):
        plan = get_executed_plan(df)
        assert "Exchange" not in plan and "Python" not in plan
        assert plan.count("parseJson(response_json") == 1
        # The two fallback parses of a rewritten body run only for rejected pages and pages with wide numbers.
        assert plan.count("parseJson") == 3


def test_type_casting_prunes_scan_to_ledger_columns(spark, tables):
    read_schema = get_executed_plan(type_invoices(spark, tables.folder)).split(
        "ReadSchema: "
    )[1]
    assert read_schema.count(":string") == len(INVOICES.values)


def test_deduplication_partially_aggregates_before_single_shuffle(spark, tables):
    plan = get_executed_plan(last_write_wins(spark, tables.folder))
    assert (
        plan.count("Exchange") == 1 and "partial_max" in plan and "Window" not in plan
    )


def test_top_clients_applies_window_limit_before_shuffle(spark, tables):
    assert "row_number(), 5, Partial" in get_executed_plan(
        top_clients(spark, tables.folder)
    )


def test_merge_avoids_ledger_shuffle_for_small_batch_and_broadcast_for_large_batch(
    tables, configure
):
    ledger = tables.ledger(INVOICES)
    changes = plan_changes(
        ledger, get_valid_rows(tables.staging(INVOICES), INVOICES), INVOICES, "loader"
    )
    lookup_plan = get_executed_plan(
        get_existing_issue_dates(ledger, changes.updates.select(*INVOICES.key))
    )
    assert (
        "Exchange hashpartitioning"
        not in lookup_plan[lookup_plan.index("BroadcastHashJoin") :]
    )

    merged_df = changes.applied_to(ledger)
    assert "Exchange hashpartitioning" not in get_executed_plan(merged_df)
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    assert "Broadcast" not in get_executed_plan(merged_df.select("*"))


def test_planned_changes_do_not_rescan_ledger(tables):
    ledger = tables.ledger(INVOICES)
    changes = plan_changes(
        ledger, get_valid_rows(tables.staging(INVOICES), INVOICES), INVOICES, "loader"
    )
    for df in (changes.updates, changes.overwritten, changes.inserts):
        assert not set(df.inputFiles()) & set(ledger.inputFiles())


def test_batch_id_range_is_pushed_down_to_ledger_scan(spark, tables):
    keys_df = spark.range(3_000_000_000, 3_000_000_100).toDF("id_source")
    assert "LessThanOrEqual(id_source,3000000099)" in get_executed_plan(
        look_up(tables.ledger(INVOICES), keys_df)
    )


def test_join_with_own_aggregate_splits_skewed_partition(spark, small_partitions):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS text"
    )
    joined_df = join_per_key(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(F.max("text"), F.max("count"))
    )


def test_mismatched_join_key_types_raise_type_error(spark):
    with pytest.raises(TypeError, match="id"):
        join_per_key(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_skewed_month_partition_is_written_by_multiple_tasks(
    spark, warehouse, small_partitions
):
    null_columns = {
        name: F.lit(None).cast(dtype) for name, dtype in INVOICES.ledger_schema.items()
    }
    df = spark.range(60_000, numPartitions=8).withColumns(
        null_columns | {"invoice_id": F.col("id")}
    )
    ledger = warehouse.ledger(INVOICES)
    ledger.overwrite(df)
    assert list(ledger.month_folders()) == ["none"]
    assert len(ledger.read().inputFiles()) > 1


def test_large_batch_shuffles_ledger_keys_once(tables, small_partitions):
    ledger = tables.ledger(INVOICES)
    plan = get_executed_plan(
        get_existing_issue_dates(
            ledger,
            get_valid_rows(tables.staging(INVOICES), INVOICES).select(*INVOICES.key),
        )
    )
    assert plan[plan.index("SortMergeJoin") :].count("Exchange") == 2


def test_landing_shuffles_once_and_writes_contiguous_id_ranges(
    tables, warehouse, small_partitions, monkeypatch
):
    appended_dfs = []
    original_append = LogTable.append
    monkeypatch.setattr(
        LogTable,
        "append",
        lambda log, df, version: appended_dfs.append(df)
        or original_append(log, df, version),
    )
    landed_df = land_pages(warehouse.raw_log, tables.recorded_pages())
    assert re.findall(
        "Exchange|Join|ExistingRDD", get_executed_plan(appended_dfs[0])
    ) == ["Exchange"]

    id_ranges = values(
        landed_df.groupBy(F.input_file_name()).agg(
            F.min("import_id"), F.max("import_id")
        )
    )
    assert len(id_ranges) > 1 and all(
        previous[2] + 1 == current[1] for previous, current in pairwise(id_ranges)
    )


def test_router_parses_each_page_once(raw, warehouse):
    plan = get_executed_plan(
        PageRouter(warehouse.store("router"))._routed(raw, INVOICES)
    )
    assert plan.count("parseJson(response_json") == 1 and "Exchange" not in plan
