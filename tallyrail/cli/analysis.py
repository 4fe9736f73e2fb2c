"""Monitoring, reporting and query commands."""

import time
from datetime import UTC, datetime, timedelta
from typing import Annotated, Literal

from pyspark.sql import SparkSession

from tallyrail.cli.options import (
    CurrentTime,
    OutputPath,
    PaymentsPath,
    PollInterval,
    StateDir,
    write_or_show,
)
from tallyrail.jobs.latency_report import write_report, write_summary
from tallyrail.plans.catalog import QUERIES
from tallyrail.reports.monitoring import recent_payments_snapshot
from tallyrail.schemas import MESSAGES, QUERY_LOG
from tallyrail.sources.inputs import read_parquet, stream_parquet
from tallyrail.sources.outputs import output_folder
from tallyrail.sources.tables import read_warehouse, stream_warehouse
from tallyrail.streaming import message_counts, payment_state
from tallyrail.streaming.minute_statistics import keep_minute_statistics

_MESSAGE_SUMMARIES = {
    "counts": message_counts.count_per_window,
    "lateness": message_counts.count_late_payments,
    "panes": message_counts.count_in_timed_panes,
    "transactions": message_counts.keep_first_per_transaction,
}
_PAYMENT_SUMMARIES = {
    "counts": payment_state.keep_row_counts,
    "latest": payment_state.keep_latest_by_type,
    "minutes": keep_minute_statistics,
    "panes": payment_state.count_in_panes,
    "sessions": payment_state.keep_sessions,
}


def monitor(
    spark: SparkSession,
    table: PaymentsPath,
    now: CurrentTime = None,
    polls: Annotated[int, "how many times to look"] = 1,
    poll_seconds: Annotated[float, "the pause between two looks"] = 5.0,
) -> None:
    """Show traffic, amounts, status breakdown and retries for the last minute of warehouse data."""
    start_time = now or datetime.now(UTC)
    monotonic_start = time.monotonic()
    snapshot_time = start_time
    for poll in range(polls):
        if poll:
            time.sleep(poll_seconds)
            snapshot_time = start_time + timedelta(
                seconds=time.monotonic() - monotonic_start
            )
        recent_payments_snapshot(read_warehouse(spark, table), snapshot_time).show(
            truncate=False, vertical=True
        )


def track_messages(
    spark: SparkSession,
    summary: Annotated[Literal[*_MESSAGE_SUMMARIES], "what to keep up to date"],
    source: Annotated[
        str, "folder that receives Parquet files of flat payment messages"
    ],
    state: StateDir,
    poll_seconds: PollInterval = None,
    output: OutputPath = None,
) -> None:
    """Maintain a streaming summary of the queue and output it when the stream ends.

    'counts' counts messages per ten-second window, 'lateness' counts late payments per minute,
    'panes' emits early counts for 30-second windows, and 'transactions' keeps the first message
    per transaction.
    """
    messages = stream_parquet(spark, source, MESSAGES)
    job = _MESSAGE_SUMMARIES[summary](messages, state, poll_seconds=poll_seconds)
    write_or_show(job.finish(), output)


def track_payments(
    spark: SparkSession,
    summary: Annotated[Literal[*_PAYMENT_SUMMARIES], "what to keep up to date"],
    source: PaymentsPath,
    state: StateDir,
    poll_seconds: PollInterval = None,
    output: OutputPath = None,
) -> None:
    """Maintain a streaming summary of the warehouse and output it when the stream ends.

    'counts' counts rows per payment type, 'latest' keeps the latest payment per customer and type,
    'minutes' computes per-minute monitoring metrics, 'panes' emits counts every ten payments, and
    'sessions' groups each customer's payments into sessions.
    """
    payments = stream_warehouse(spark, source)
    job = _PAYMENT_SUMMARIES[summary](payments, state, poll_seconds=poll_seconds)
    write_or_show(job.finish(), output)


def latency_report(
    spark: SparkSession,
    log: Annotated[str, "the query log"],
    output: Annotated[
        str, "folder that gets 'latency_report' and 'latency_summary' as CSV"
    ],
) -> None:
    """Report success rates and latencies per query type and overall."""
    query_log_df = read_parquet(spark, log, QUERY_LOG)
    report_df = write_report(
        query_log_df, output_folder(output, "latency-report", query_log_df)
    )
    write_or_show(report_df.orderBy("query_type"))
    write_or_show(write_summary(report_df, output))


def query(
    spark: SparkSession,
    name: Annotated[Literal[*QUERIES], "the query"],
    data: Annotated[str, "folder that holds the tables as <name>.parquet"],
    output: OutputPath = None,
) -> None:
    """Run one of the named queries with its default parameters."""
    write_or_show(QUERIES[name](spark, data), output)
