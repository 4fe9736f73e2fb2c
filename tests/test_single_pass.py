"""Test that multi-output jobs read and encode input once and edge-case rows reach every output."""

import json

import pytest
from pyspark.sql import functions as F

from tallyrail.operators import partitioning
from tallyrail.operators.cell_encoding import validate_records
from tallyrail.plans import expected_sql, store_jobs, streams
from tallyrail.sources.inputs import read_table
from tallyrail.sources.tables import error_table, fingerprint
from tallyrail.sources.workspace import reusable
from tests.builders import (
    at,
    make_message,
    make_payment,
    rail_fields,
    make_record,
    write_tables,
)
from tests.helpers import assert_matches_sql, physical_plan, collect_sorted_rows

# The malformed metadata is synthetic test data.
PAYMENTS = [
    make_payment("T1"),
    make_payment("T1"),
    make_payment(
        "T2", customer_id=None, amount=None, metadata='{"note": null, "rate": 1.50}'
    ),
    make_payment("T3", status="", metadata='{"cut'),
    {},
]
RECORDS = [
    make_record(1),
    make_record(1),
    make_record(2, status=None, value=None),
    make_record(3, party_id=None),
    {"record_id": 4},
]
# The truncated payload is synthetic test data.
MESSAGES = [
    make_message(1, json.dumps(rail_fields("ACH", memo=None))),
    make_message(1, json.dumps(rail_fields("ACH", memo=None))),
    make_message(2, json.dumps(rail_fields("WIRE", amount=1.25e7)), at(120)),
    make_message(3, json.dumps(rail_fields("RTP", customer_id=None))),
    make_message(4, json.dumps(rail_fields("RTP")), publish_time=None),
    make_message(5, '{"cut'),
    make_message(6, None),
]


@pytest.fixture(params=["cached", "written out"])
def either_size(request, monkeypatch):
    if request.param == "written out":
        monkeypatch.setattr("tallyrail.sources.workspace.CACHED_BYTES_PER_CORE", 0)


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Return an accumulator counting the rows that store jobs read from their input tables."""
    row_count = spark.sparkContext.accumulator(0)

    def count_row():
        row_count.add(1)
        return True

    count_row_udf = F.udf(count_row, "boolean").asNondeterministic()
    monkeypatch.setattr(
        store_jobs,
        "read_table",
        lambda *args: read_table(*args).filter(count_row_udf()),
    )
    return row_count


@pytest.fixture
def sampled_files(monkeypatch):
    """Treat small stores as large and record the files sampled for task sizing."""
    files = []
    original_sample = partitioning._size_sample

    def sample_spy(df, **kwargs):
        files.extend(df.inputFiles())
        return original_sample(df, **kwargs)

    limits = {"TASK_BYTES": 2**18, "SMALL_SOURCE_BYTES": 0, "SIZE_SAMPLE": 0.5}
    for name, value in {**limits, "_size_sample": sample_spy}.items():
        monkeypatch.setattr(partitioning, name, value)
    return files


def test_subset_of_reusable_dataframe_is_not_rematerialized(spark, either_size):
    with reusable(spark.range(9).selectExpr("id", "id * 2 AS twice")) as df:
        subset_df = df.filter("id > 3").select("twice")
        computed_df = df.selectExpr("-id AS minus")
        with reusable(subset_df) as reused_df, reusable(computed_df) as materialized_df:
            assert reused_df is subset_df and not reused_df.is_cached
            assert (
                materialized_df.is_cached
                or materialized_df.inputFiles() != df.inputFiles()
            )


def test_fan_out_reads_each_payment_once(spark, tmp_path, rows_read, either_size):
    keys_df = store_jobs.fanout_key_layouts(
        spark, write_tables(tmp_path, payments=PAYMENTS)
    )
    assert len(keys_df.collect()) == 5 * len(PAYMENTS)
    assert rows_read.value == len(PAYMENTS)


def test_bulk_load_reads_each_record_once(spark, tmp_path, rows_read, either_size):
    store_jobs.bulk_load_layouts(
        spark, write_tables(tmp_path, payment_records=RECORDS)
    ).collect()
    assert rows_read.value == len(RECORDS)


def test_bulk_load_accounts_for_duplicate_incomplete_and_blank_records(
    spark, tmp_path, either_size
):
    data_dir = write_tables(tmp_path / "data", payment_records=RECORDS)
    cells_df = store_jobs.bulk_load_layouts(spark, data_dir, tmp_path)
    assert_matches_sql(cells_df, expected_sql(store_jobs.bulk_load_layouts), data_dir)
    records_df = read_table(spark, data_dir, "payment_records")
    errors = error_table(spark, tmp_path / "errors")
    rejected_records = [
        json.loads(text) for (text,) in collect_sorted_rows(errors.read(), "raw_data")
    ]
    assert rejected_records == [
        row.asDict(recursive=True) for row in records_df.sort("record_id").tail(2)
    ]
    input_fingerprint = fingerprint(
        validate_records(records_df), F.count_if(F.isnull("rejection"))
    )
    assert errors.loads() == [input_fingerprint.name]


def test_task_sizing_samples_store_only_if_it_has_prior_loads(
    spark, tmp_path, sampled_files
):
    records = [make_record(i, "P1" if i % 2 else f"P{i}") for i in range(400)]
    first_dir = write_tables(tmp_path / "first", payment_records=records)
    cells_df = store_jobs.bulk_load_layouts(spark, first_dir, tmp_path)
    assert not any("layout=" in file for file in sampled_files)
    assert "Union" in physical_plan(
        cells_df
    ), "hot rows are dealt apart from the others"
    assert_matches_sql(cells_df, expected_sql(store_jobs.bulk_load_layouts), first_dir)

    second_dir = write_tables(
        tmp_path / "second", payment_records=[make_record(400, status="NEW")]
    )
    cells_df = store_jobs.bulk_load_layouts(spark, second_dir, tmp_path)
    assert set(cells_df.inputFiles()) <= set(sampled_files)
    status_df = cells_df.filter("row_key = 'P1' AND qualifier = 'status'")
    assert collect_sorted_rows(status_df, "cell_value", "versions") == [("NEW", 201)]


@pytest.mark.parametrize("action", ["persist", "collect"])
def test_rail_micro_batch_is_persisted_and_collected_once(
    spark, tmp_path, monkeypatch, action
):
    dataframe_cls, calls = type(spark.range(0)), []
    original_action = getattr(dataframe_cls, action)

    def action_spy(df):
        calls.append(df.columns)
        return original_action(df)

    monkeypatch.setattr(dataframe_cls, action, action_spy)
    streams.stream_rail_normalize(spark, write_tables(tmp_path, rail_messages=MESSAGES))
    assert len(calls) == 1
