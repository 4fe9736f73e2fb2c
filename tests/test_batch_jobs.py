"""Tests for batch job side outputs and idempotency."""

import logging

import pytest
from pyspark.sql import functions as F

from tallyrail.jobs import bulk_load, lookup_service, maintenance
from tallyrail.layouts import BULK_LAYOUTS, BY_ID, STATUS
from tallyrail.plans import (
    REPORTING_TIME,
    customers,
    expected_sql,
    lookups,
    run_logs,
    store_jobs,
    warehouse,
)
from tallyrail.reports.latency import fastest_and_slowest_layouts
from tallyrail.sources.inputs import read_table
from tallyrail.sources.tables import CurrentPayments, error_table, warehouse_table
from tests.builders import make_dataframe
from tests.helpers import assert_matches_sql, collect_sorted_rows


def read_csv(spark, path):
    return spark.read.option("recursiveFileLookup", True).csv(str(path), header=True)


def keys_in_file_order(spark, cells_df):
    """Return row keys in file order, asserting they are globally sorted across multiple files."""
    files = sorted(cells_df.inputFiles())
    keys = [row.row_key for file in files for row in spark.read.parquet(file).collect()]
    assert len(files) > 1 and keys == sorted(keys)
    return keys


def read_error_table(spark, output_dir):
    return error_table(spark, output_dir / "errors").read()


@pytest.mark.parametrize(
    "query",
    [
        store_jobs.bulk_load_layouts,
        store_jobs.bulk_upsert_store,
        store_jobs.retention_sweep,
        store_jobs.cells_newest_versions,
        store_jobs.export_payments_from_cells,
        warehouse.warehouse_file_load,
    ],
    ids=lambda query: query.__name__,
)
def test_batch_job_is_idempotent(spark, odd_dir, tmp_path, query):
    query(spark, odd_dir, tmp_path)
    assert_matches_sql(query(spark, odd_dir, tmp_path), expected_sql(query), odd_dir)


@pytest.mark.parametrize(
    "query", [store_jobs.bulk_load_layouts, warehouse.warehouse_merge_updates]
)
def test_handles_input_exceeding_cache_limit(spark, odd_dir, monkeypatch, query):
    monkeypatch.setattr("tallyrail.sources.workspace.CACHED_BYTES_PER_CORE", 0)
    assert_matches_sql(query(spark, odd_dir), expected_sql(query), odd_dir)


def test_retention_sweep_reports_expired_cell_counts(spark, odd_dir, tmp_path):
    retained_df = store_jobs.retention_sweep(spark, odd_dir, tmp_path)
    expired_df = read_table(spark, odd_dir, "payment_cells").exceptAll(retained_df)
    expected_df = expired_df.groupBy("layout", "column_family").agg(
        F.count("*").cast("string")
    )
    assert (
        collect_sorted_rows(read_csv(spark, tmp_path / "expired"))
        == collect_sorted_rows(expected_df)
        != []
    )
    assert retained_df.filter(
        maintenance.is_expired(REPORTING_TIME, BULK_LAYOUTS)
    ).isEmpty()


def test_merge_is_idempotent(spark, odd_dir, tmp_path):
    def run_merge():
        result_df = warehouse.warehouse_merge_updates(spark, odd_dir, tmp_path)
        table = CurrentPayments(spark, tmp_path / "current")
        state = (
            collect_sorted_rows(table.read()),
            table.loads(),
            read_error_table(spark, tmp_path).count(),
        )
        return {
            change_type
            for (change_type,) in collect_sorted_rows(result_df, "change_type")
        }, state

    (first_changes, first_state), (second_changes, second_state) = (
        run_merge(),
        run_merge(),
    )
    assert (first_changes, second_changes) == (
        {"inserted", "updated", "kept"},
        {"kept"},
    )
    assert first_state == second_state and first_state[2] > 0


def test_error_replay_is_idempotent(spark, odd_dir, tmp_path):
    def run_replay():
        outcomes_df = warehouse.replay_error_table(spark, odd_dir, tmp_path)
        return dict(collect_sorted_rows(outcomes_df.groupBy("outcome").count()))

    first_counts = run_replay()
    second_counts = run_replay()
    warehouse_df = warehouse_table(spark, tmp_path / "warehouse").read()
    assert (
        warehouse_df.count()
        == read_table(spark, odd_dir, "payments").count() + first_counts["recovered"]
    )
    assert second_counts.keys() == {"already_stored", "still_invalid"}
    assert read_error_table(spark, tmp_path).count() == first_counts["still_invalid"]


def test_invalid_requests_are_quarantined_with_reason(spark, odd_dir, tmp_path):
    lookups.serve_lookup_requests(spark, odd_dir, tmp_path)
    invalid_df = spark.read.parquet(f"{tmp_path}/invalid_requests")
    outcomes_df = lookups.lookup_request_outcomes(spark, odd_dir).filter(
        "outcome != 'ok'"
    )
    assert collect_sorted_rows(
        invalid_df, "request_id", "reason"
    ) == collect_sorted_rows(outcomes_df, "request_id", "outcome")


def test_cold_start_does_not_affect_benchmark_ranking(spark, tmp_path, monkeypatch):
    seconds_by_layout = {"by_customer": 1, "by_date": 2, "by_transaction": 3}
    now, call_order = [0], []

    def fake_count_answers(requests, cells, layout):
        call_order.append(layout.name)
        # All three warm-up runs are slow, and so is the first timed run.
        now[0] += seconds_by_layout[layout.name] + 100 * (len(call_order) <= 4)
        return 0, 0

    monkeypatch.setattr(lookup_service, "_count_answers", fake_count_answers)
    requests_df = make_dataframe(spark, "lookup_requests", [])
    cells_df = make_dataframe(spark, "payment_cells", [])
    ranked_df = lookup_service.benchmark_layouts(
        requests_df, cells_df, str(tmp_path), BULK_LAYOUTS[:3], clock=lambda: now[0]
    )
    expected = [
        (1, "by_customer", 1000),
        (2, "by_date", 2000),
        (3, "by_transaction", 3000),
    ]
    assert (
        collect_sorted_rows(ranked_df, "speed_rank", "layout", "execution_time_ms")
        == expected
    )
    assert call_order[3::3] == list(seconds_by_layout)
    assert spark.read.parquet(str(tmp_path)).count() == 9


def test_failed_layout_is_logged_and_ranked_last(spark, odd_dir, tmp_path):
    cells_df = read_table(spark, odd_dir, "payment_cells").withColumn(
        "row_key",
        F.expr("if(layout = 'by_customer', raise_error('bad block'), row_key)"),
    )
    requests_df = read_table(spark, odd_dir, "lookup_requests")
    runs_df = lookup_service.benchmark_layouts(
        requests_df, cells_df, str(tmp_path), BULK_LAYOUTS[:2]
    )
    expected = [(1, "by_date", "success"), (2, "by_customer", "error")]
    assert collect_sorted_rows(runs_df, "speed_rank", "layout", "status") == expected


def test_latency_reports_are_written_as_csv(spark, odd_dir, tmp_path, caplog):
    report_df = run_logs.latency_report(spark, odd_dir, tmp_path)
    (summary,) = run_logs.latency_summary(spark, odd_dir, tmp_path).collect()
    assert "'never' has no timed success" in caplog.text
    csv_df = read_csv(spark, tmp_path / "latency_report")
    assert csv_df.columns == report_df.columns
    assert collect_sorted_rows(csv_df, "query_type") == collect_sorted_rows(
        report_df, "query_type"
    )
    metrics = dict(
        collect_sorted_rows(
            read_csv(spark, tmp_path / "latency_summary"), "metric", "value"
        )
    )
    assert metrics == {name: str(value) for name, value in summary.asDict().items()}


def test_order_lines_are_written_to_both_branches(spark, odd_dir, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "tallyrail"):
        order_lines_df = customers.order_lines_with_lookup(spark, odd_dir, tmp_path)
    assert (
        f"{order_lines_df.filter('NOT part_found').count()} order lines found no part"
        in caplog.text
    )
    for branch in ("heavy", "light"):
        processed_df = spark.read.parquet(f"{tmp_path}/{branch}").filter(
            f"{branch}_processed"
        )
        assert processed_df.count() == order_lines_df.count()
