"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import os
import random
from pathlib import Path

import pytest

from tallyrail.plans import expected_sql, streams
from tallyrail.schemas import MESSAGES, PAYMENTS
from tallyrail.sources.inputs import stream_parquet, stream_table
from tallyrail.sources.tables import (
    SchemaMismatchError,
    Table,
    error_table,
    stream_warehouse,
    warehouse_table,
)
from tallyrail.streaming import message_counts, payment_state
from tallyrail.streaming.file_load import export_payments, load_payment_files
from tests.builders import (
    add_file,
    at,
    flat_payload,
    make_dataframe,
    make_message,
    make_payment,
)
from tests.helpers import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.odd_tables import generate_edge_case_tables

INPUTS = {
    streams.stream_ingest_validated: "payment_messages",
    streams.stream_ingest_enriched: "payment_messages",
    streams.stream_dual_write: "payment_messages",
    streams.stream_dedup_transactions: "payment_messages",
    streams.stream_counts_10s: "payment_messages",
    streams.stream_early_panes: "payment_messages",
    streams.stream_late_payments: "payment_messages",
    streams.stream_rail_normalize: "rail_messages",
    streams.stream_dead_letters: "rail_messages",
    streams.stream_customer_type_state: "payments",
    streams.stream_monitor_by_minute: "payments",
    streams.stream_count_panes: "payments",
    streams.stream_customer_sessions: "payments",
    streams.stream_traffic_bursts: "payments",
    streams.stream_sliding_mean: "events",
}


def random_split_in_half(table):
    rows = generate_edge_case_tables()[table]
    random.Random(1).shuffle(rows)
    return rows[::2], rows[1::2]


def remove_last_commit(job_dir):
    """Delete the last checkpoint commit to simulate a crash just after a micro-batch is written."""
    commits_dir = next(Path(job_dir).rglob("checkpoint")) / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_to_parquet(stream_df, job_dir):
    writer = stream_df.writeStream.option("checkpointLocation", f"{job_dir}/checkpoint")
    writer.trigger(availableNow=True).start(f"{job_dir}/output").awaitTermination()
    return stream_df.sparkSession.read.parquet(f"{job_dir}/output")


@pytest.mark.parametrize("query", INPUTS, ids=lambda query: query.__name__)
def test_restart_handles_replayed_micro_batch_and_late_data(
    spark, odd_dir, tmp_path, query
):
    data_dir = str(tmp_path / "data")
    job_dir = str(tmp_path / "job")
    first_batch, second_batch = random_split_in_half(INPUTS[query])
    add_file(data_dir, INPUTS[query], first_batch)
    query(spark, data_dir, job_dir)
    remove_last_commit(job_dir)
    add_file(data_dir, INPUTS[query], second_batch)

    resumed_df = query(spark, data_dir, job_dir)
    if expected_sql(query):
        assert_matches_sql(resumed_df, expected_sql(query), data_dir)
    else:
        assert_same_rows(resumed_df.collect(), query(spark, odd_dir).collect())


def test_row_counts_are_current_after_each_micro_batch(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    job_dir = str(tmp_path / "job")
    for rows in random_split_in_half("payments"):
        add_file(data_dir, "payments", rows)
        job = payment_state.keep_row_counts(
            stream_table(spark, data_dir, "payments"), job_dir
        )
        assert_matches_sql(
            job.finish(), expected_sql(streams.stream_running_count), data_dir
        )
        remove_last_commit(job_dir)


def test_throughput_counters_account_for_every_delivery(spark, odd_dir):
    (counters,) = streams.stream_throughput_counters(spark, odd_dir).collect()
    assert counters.received == len(generate_edge_case_tables()["payment_messages"])
    assert (
        counters.received
        == counters.processed + counters.rejected + counters.redelivered
    )


def test_ingest_fails_on_warehouse_schema_mismatch(spark, odd_dir, tmp_path):
    Table(spark, tmp_path / "warehouse", "transaction_id string, amount bigint")
    with pytest.raises(SchemaMismatchError, match="amount:bigint"):
        streams.stream_ingest_validated(spark, odd_dir, tmp_path)


def test_row_counts_track_appends_to_initially_empty_warehouse(spark, tmp_path):
    warehouse = warehouse_table(spark, tmp_path / "warehouse")
    payments_df = stream_warehouse(spark, tmp_path / "warehouse")
    job = payment_state.keep_row_counts(
        payments_df, tmp_path / "state", poll_seconds=0.2
    )
    try:
        for load_id in ("first", "second"):
            warehouse.append(
                make_dataframe(spark, "payments", [make_payment()]), load_id
            )
            job.query.processAllAvailable()
    finally:
        job.query.stop()
    assert collect_sorted_rows(job.result(), "scope", "row_count") == [
        ("all", 2),
        ("type", 2),
    ]


def test_file_load_ingests_each_file_once_and_rejects_incomplete_rows(spark, tmp_path):
    source_dir = tmp_path / "files"
    warehouse = warehouse_table(spark, tmp_path / "warehouse")
    errors = error_table(spark, tmp_path / "errors")

    def run_load():
        return load_payment_files(
            str(source_dir), warehouse, errors, tmp_path / "state"
        ).finish()

    export_payments(
        make_dataframe(
            spark, "payments", [make_payment(), make_payment("T2", status=None)]
        ),
        str(source_dir),
    )
    run_load()
    remove_last_commit(tmp_path)
    export_payments(
        make_dataframe(spark, "payments", [make_payment("T3", payment_ts=at(1e-6))]),
        str(source_dir),
    )
    # Synthetic test data: a truncated line in a file with a very old modification time.
    (source_dir / "cut.json").write_text('{"transaction_id": "T4", "amo\n')
    os.utime(source_dir / "cut.json", (1e9, 1e9))

    assert collect_sorted_rows(run_load(), "transaction_id", "payment_ts") == [
        ("T1", at(0)),
        ("T3", at(1e-6)),
    ]
    assert collect_sorted_rows(errors.read(), "error_type", "error_message") == [
        ("parse", "line doesn't fit the columns"),
        ("validation", "missing or invalid: status"),
    ]


def test_watermark_drops_late_rows_for_closed_windows(spark, tmp_path):
    for seconds in ((0, 600), (1, 601)):
        add_file(
            tmp_path,
            "events",
            [{"event_id": 1, "ts": at(s), "value": 1.0} for s in seconds],
        )
        events_df = stream_table(spark, tmp_path, "events")
        job = payment_state.start_sliding_mean(
            events_df, tmp_path / "job", slide=60, lateness=10
        )
        means_df = job.finish()
    assert collect_sorted_rows(means_df, "window_start", "event_count") == [
        (at(0), 1),
        (at(600), 2),
    ]


def test_sessions_are_emitted_after_closing(spark, tmp_path):
    rows = [make_payment(payment_ts=at(seconds)) for seconds in (0, 29.5, 59.5, 500)]
    payments_df = stream_parquet(spark, add_file(tmp_path, "payments", rows), PAYMENTS)
    sessions_df = run_to_parquet(
        payment_state.closed_sessions(payments_df, 10, gap_seconds=30), tmp_path
    )
    assert collect_sorted_rows(sessions_df) == [
        ("CU1", at(0), at(59.5), 2, 0),
        ("CU1", at(59.5), at(89.5), 1, 0),
    ]


def test_duplicates_within_watermark_are_dropped(spark, tmp_path):
    for i, transaction_id in enumerate(("T1", "T1", "T2")):
        rows = [make_message(i, flat_payload(transaction_id), at(i))]
        source_dir = add_file(tmp_path, "payment_messages", rows)
        deduplicated_df = message_counts.deduplicate_within_watermark(
            stream_parquet(spark, source_dir, MESSAGES), 60
        )
        result_df = run_to_parquet(deduplicated_df, tmp_path)
    assert collect_sorted_rows(result_df, "message_id", "transaction_id") == [
        (0, "T1"),
        (2, "T2"),
    ]
