"""Test that sort tasks for large stores are sized by uncompressed cell size, not file size."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyrail.jobs.lookup_service import benchmark_layouts
from tallyrail.layouts import BY_ID
from tallyrail.operators import partitioning
from tallyrail.operators.ranking import with_running_totals
from tallyrail.plans import expected_sql
from tallyrail.plans.catalog import QUERIES
from tallyrail.reports.latency import SUCCESS
from tallyrail.sources.inputs import read_table
from tests.helpers import assert_matches_sql, physical_plan, collect_sorted_rows

TASK_BYTES = 2**18

SIZED_QUERIES = [
    "cells_page_per_row",
    "customer_history_latest_status",
    "assemble_store_rows",
    "bulk_upsert_store",
    "export_payments_from_cells",
    "retention_sweep",
    "bulk_load_layouts",
    "row_column_inventory",
    "lookup_by_cell_values",
]


@pytest.fixture(autouse=True)
def make_small_tables_count_as_large(monkeypatch):
    limits = {"TASK_BYTES": TASK_BYTES, "SMALL_SOURCE_BYTES": 0, "SIZE_SAMPLE": 0.5}
    for name, value in limits.items():
        monkeypatch.setitem(vars(partitioning), name, value)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plans of a job's intermediate Parquet writes."""
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return plans


def assert_cells_repartitioned_before_sort(plans):
    """Assert each cell scan is repartitioned to an explicit count before any sort or aggregate."""
    first_operators = []
    for plan in plans:
        path = []
        for indent, node in re.findall(r"^([ :+-]*)(\w.*)", plan, re.MULTILINE):
            path = [
                *(entry for entry in path if entry[0] < len(indent)),
                (len(indent), node),
            ]
            if re.match(r"FileScan parquet \[[^]]*qualifier#", node):
                ancestors = [
                    op for _, op in path if re.match(r"Sort|\w*Aggregate|Exchange", op)
                ]
                first_operators += ancestors[-1:]
    assert first_operators
    assert [op for op in first_operators if "REPARTITION_BY_NUM" not in op] == []


@pytest.mark.parametrize("name", SIZED_QUERIES)
def test_query_repartitions_scanned_cells_before_sorting(
    spark, sample_dir, written_plans, name
):
    result_df = QUERIES[name](spark, sample_dir)
    assert_cells_repartitioned_before_sort([*written_plans, physical_plan(result_df)])
    assert_matches_sql(result_df, expected_sql(QUERIES[name]), sample_dir)


@pytest.mark.parametrize("count", [100_000, 400_000])
def test_task_size_stays_bounded_as_rows_and_hot_keys_grow(spark, count):
    df = spark.range(count).selectExpr(
        "nullif(if(id % 4 < 2, id % 4, id % 999), 0) AS key", "id"
    )

    def apply_bounded(transform):
        return partitioning.apply_in_bounded_tasks(df, ["key"], ["id"], transform)

    def aggregate_by_key(subset_df):
        return subset_df.groupBy("key").agg(F.count("*"), F.sum("id"))

    partition_counts_df = (
        apply_bounded(lambda subset_df: subset_df)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] * 32 < 2 * TASK_BYTES
    assert collect_sorted_rows(apply_bounded(aggregate_by_key)) == collect_sorted_rows(
        aggregate_by_key(df)
    )


def test_conditional_scan_avoids_sort_when_matches_are_too_large_to_broadcast(
    spark, sample_dir, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    query = QUERIES["cells_detail_if_premium"]
    result_df = query(spark, sample_dir)
    assert "Sort" not in physical_plan(result_df)
    assert_matches_sql(result_df, expected_sql(query), sample_dir)


def test_date_range_scan_repartitions_matching_cells(spark, sample_dir, monkeypatch):
    monkeypatch.setitem(vars(partitioning), "TASK_BYTES", TASK_BYTES // 8)
    query = QUERIES["date_range_by_id_scan"]
    result_df = query(spark, sample_dir)
    assert_cells_repartitioned_before_sort([physical_plan(result_df)])
    assert_matches_sql(result_df, expected_sql(query), sample_dir)


def test_lookup_benchmark_repartitions_cells_without_changing_counts(
    spark, sample_dir, written_plans, tmp_path, monkeypatch
):
    tables = [
        read_table(spark, sample_dir, name)
        for name in ("lookup_requests", "payment_cells")
    ]

    def run_benchmark():
        ranked_df = benchmark_layouts(*tables, str(tmp_path / "log"), [BY_ID], passes=1)
        return ranked_df.select("status", "row_count", "cell_count").first()

    repartitioned_result = run_benchmark()
    assert_cells_repartitioned_before_sort(written_plans)
    monkeypatch.undo()
    assert repartitioned_result.status == SUCCESS
    assert repartitioned_result == run_benchmark()


@pytest.mark.parametrize("count", [150_000, 450_000])
def test_running_total_partitions_stay_bounded_as_rows_grow(spark, count):
    df = spark.range(count).selectExpr("nullif(id % 2, 0) AS key", "id")
    totals_df = with_running_totals(df, ["key"], ["id"], {"through": F.lit(3)})
    is_correct = F.expr("through = 3 * (id div 2 + 1)")
    partition_stats = (
        totals_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count_if(is_correct))
        .collect()
    )
    _, sizes, correct_counts = zip(*partition_stats, strict=True)
    assert max(sizes) * 32 < 2 * TASK_BYTES
    assert sum(sizes) == sum(correct_counts) == count
