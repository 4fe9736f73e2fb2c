"""Tests that every query that writes output can be safely rerun against the same folder."""

from concurrent.futures import ThreadPoolExecutor
from inspect import signature
from pathlib import Path

import pytest

from tallyrail.plans import messages, store_jobs
from tallyrail.plans.catalog import QUERIES
from tallyrail.sources.outputs import FolderInUseError
from tallyrail.sources.tables import error_table
from tests.builders import add_file, make_cell, make_message, make_payment, write_tables
from tests.helpers import assert_same_rows, collect_sorted_rows

WRITE_QUERIES = [
    name for name, query in QUERIES.items() if "folder" in signature(query).parameters
]
# These return per-run metrics (duration or pending work), so results can differ between runs.
RUN_REPORT_QUERIES = (
    "layout_lookup_benchmark",
    "warehouse_merge_updates",
    "replay_error_table",
)
INPUT_BOUND_QUERIES = {
    "export_payments_from_cells": "payment_cells",
    "cells_newest_versions": "payment_cells",
    "retention_sweep": "payment_cells",
    "repair_missing_copies": "payment_cells",
    "serve_lookup_requests": "lookup_requests",
    "latency_report": "query_log",
    "latency_summary": "query_log",
}


def get_data_file_sizes(folder):
    return {file: file.stat().st_size for file in Path(folder).rglob("part-*")}


def run_twice(spark, name, data_dir, folder):
    session = spark.newSession()
    first_result = QUERIES[name](session, data_dir, folder).collect()
    initial_file_sizes = get_data_file_sizes(folder)
    second_result = QUERIES[name](session, data_dir, folder).collect()
    assert len(second_result) == len(first_result)
    if name not in RUN_REPORT_QUERIES:
        assert_same_rows(second_result, first_result)
        assert get_data_file_sizes(folder) == initial_file_sizes


@pytest.fixture(scope="module")
def reruns(spark, data_root, tmp_path_factory):
    """Run all rerun checks concurrently, since each one leaves most cores idle."""
    data_dir = str(data_root / "sf0.001")
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                run_twice, spark, name, data_dir, str(tmp_path_factory.mktemp("job"))
            )
            for name in WRITE_QUERIES
        }


@pytest.mark.parametrize("name", WRITE_QUERIES)
def test_rerun_is_idempotent(reruns, name):
    reruns[name].result()


@pytest.mark.parametrize("name", INPUT_BOUND_QUERIES)
def test_reusing_output_folder_with_changed_input_raises(spark, tmp_path, name):
    data_dir = write_tables(
        tmp_path / "data", payment_cells=[], lookup_requests=[], query_log=[]
    )
    QUERIES[name](spark, data_dir, tmp_path / "job")
    add_file(data_dir, INPUT_BOUND_QUERIES[name], [{}])
    with pytest.raises(FolderInUseError, match="name a new folder"):
        QUERIES[name](spark, data_dir, tmp_path / "job")


def test_reusing_output_folder_with_changed_parameters_raises(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", payment_cells=[make_cell("P1", "metadata:note", "a")]
    )
    store_jobs.cells_newest_versions(spark, data_dir, tmp_path / "job", versions=1)
    with pytest.raises(FolderInUseError):
        store_jobs.cells_newest_versions(spark, data_dir, tmp_path / "job", versions=2)


def test_new_input_appends_rejected_and_published_messages(spark, tmp_path):
    for i in (1, 2):
        # The truncated payload is synthetic test data.
        tables = {
            "rail_messages": [make_message(i, '{"cut')],
            "payments": [make_payment(f"T{i}")],
        }
        data_dir = write_tables(tmp_path / f"data{i}", **tables)
        messages.parse_and_stamp_messages(spark, data_dir, f"{tmp_path}/job")
        messages.publish_payment_messages(spark, data_dir, f"{tmp_path}/job")
    errors_df = error_table(spark, f"{tmp_path}/job/errors").read()
    assert collect_sorted_rows(errors_df, "message_id") == [(1,), (2,)]
    assert spark.read.text(f"{tmp_path}/job/messages").count() == 2
