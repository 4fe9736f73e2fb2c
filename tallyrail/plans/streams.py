"""Streaming jobs that each process all available data in their source table.

Rerunning a job with the same ``folder`` resumes it and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyrail.operators.enrichment import unpack_delay_sections
from tallyrail.sources.inputs import read_table, stream_in_micro_batches, stream_table
from tallyrail.sources.outputs import output_folder
from tallyrail.sources.workspace import new_run_folder
from tallyrail.streaming import ingest, message_counts, payment_state
from tallyrail.streaming.counters import Counters
from tallyrail.streaming.ingest import IngestPaths
from tallyrail.streaming.minute_statistics import keep_minute_statistics


def stream_ingest_validated(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Append valid flat payment messages to the warehouse and return its contents."""
    paths = IngestPaths.under(folder or new_run_folder(spark, "ingest-validated"))
    job = ingest.ingest_validated(
        stream_table(spark, data_dir, "payment_messages"), paths
    )
    return job.finish().select(
        "message_id",
        "transaction_id",
        "payment_type",
        "customer_id",
        "amount",
        "currency",
        "sender_account",
        "receiver_account",
        "payment_ts",
        "payment_date",
        "status",
        "error_message",
        "metadata",
    )


def stream_ingest_enriched(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Append enriched payments to the warehouse and return them with their derived columns."""
    paths = IngestPaths.under(folder or new_run_folder(spark, "ingest-enriched"))
    job = ingest.ingest_enriched(
        stream_table(spark, data_dir, "payment_messages"), paths
    )
    return unpack_delay_sections(job.finish()).select(
        "message_id",
        "transaction_id",
        "customer_id",
        "amount",
        "payment_ts",
        "error_message",
        "processing_delay_ms",
        "amount_category",
        "amount_cents",
        "is_high_value",
        "accounts_match",
        "account_prefix",
        "is_internal",
        "metadata",
    )


def stream_dual_write(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write enriched payments to the warehouse and the cell store, and return the cells."""
    paths = IngestPaths.under(folder or new_run_folder(spark, "dual-write"))
    cells = ingest.ingest_to_both(
        stream_table(spark, data_dir, "payment_messages"), paths
    ).finish()
    return cells.selectExpr(
        "write_id AS message_id", "row_key", "column_family", "qualifier", "cell_value"
    )


def stream_rail_normalize(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write rail messages as canonical payments to the warehouse and five layouts; return them."""
    paths = IngestPaths.under(folder or new_run_folder(spark, "ingest-rails"))
    payments = ingest.ingest_rails(
        stream_table(spark, data_dir, "rail_messages"), paths
    ).finish()
    return payments.drop("error_message", "payment_date")


def stream_dead_letters(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the dead-letter table of rail messages that can't be parsed or normalised."""
    paths = IngestPaths.under(folder or new_run_folder(spark, "dead-letters"))
    return ingest.screen_rails(
        stream_table(spark, data_dir, "rail_messages"), paths
    ).finish()


def stream_throughput_counters(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the validated ingest and return its counts and rates, one row per micro-batch."""
    paths = IngestPaths.under(folder or new_run_folder(spark, "throughput"))
    job = ingest.ingest_validated(
        stream_table(spark, data_dir, "payment_messages"), paths
    )
    job.query.awaitTermination()
    return Counters(spark, paths.state).read()


def stream_dedup_transactions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate by transaction, keeping the earliest message and the message count."""
    folder = folder or new_run_folder(spark, "dedup")
    messages = stream_table(spark, data_dir, "payment_messages")
    return message_counts.keep_first_per_transaction(messages, folder).finish()


def stream_counts_10s(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    window_seconds: int = 10,
) -> DataFrame:
    """Count total and parseable queue messages per tumbling window of publish time."""
    folder = folder or new_run_folder(spark, "message-counts")
    messages = stream_table(spark, data_dir, "payment_messages")
    return message_counts.count_per_window(messages, folder, window_seconds).finish()


def stream_early_panes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count complete messages per 30-second window, in non-accumulating five-second panes."""
    folder = folder or new_run_folder(spark, "timed-panes")
    messages = stream_table(spark, data_dir, "payment_messages")
    return message_counts.count_in_timed_panes(messages, folder).finish()


def stream_late_payments(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    allowed_lateness: int = 0,
) -> DataFrame:
    """Count on-time and late payments per one-minute event-time window."""
    folder = folder or new_run_folder(spark, "late-payments")
    messages = stream_table(spark, data_dir, "payment_messages")
    job = message_counts.count_late_payments(
        messages, folder, allowed_lateness=allowed_lateness
    )
    return job.finish()


def stream_running_count(
    spark: SparkSession, data_dir: str, folder: str | None = None, increments: int = 3
) -> DataFrame:
    """Maintain running row counts per payment type and overall, updated every micro-batch."""
    folder = output_folder(
        folder, "row-counts", read_table(spark, data_dir, "payments")
    )
    payments = stream_in_micro_batches(spark, data_dir, "payments", increments, folder)
    return payment_state.keep_row_counts(payments, folder).finish()


def stream_customer_type_state(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the latest payment per customer and payment type, and return the state."""
    folder = folder or new_run_folder(spark, "latest-by-type")
    payments = stream_table(spark, data_dir, "payments")
    return payment_state.keep_latest_by_type(payments, folder).finish()


def stream_monitor_by_minute(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute monitoring statistics for every minute that has payments."""
    folder = folder or new_run_folder(spark, "minute-statistics")
    return keep_minute_statistics(
        stream_table(spark, data_dir, "payments"), folder
    ).finish()


def stream_count_panes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count payments in one-minute windows, with an early trigger every ten payments."""
    folder = folder or new_run_folder(spark, "count-panes")
    return payment_state.count_in_panes(
        stream_table(spark, data_dir, "payments"), folder
    ).finish()


def stream_sliding_mean(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute the mean event value over one-minute windows that slide every 30 seconds."""
    folder = folder or new_run_folder(spark, "sliding-mean")
    return payment_state.start_sliding_mean(
        stream_table(spark, data_dir, "events"), folder
    ).finish()


def stream_customer_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sessionize each customer's payments with a 30-minute inactivity gap."""
    folder = folder or new_run_folder(spark, "customer-sessions")
    payments = stream_table(spark, data_dir, "payments")
    return payment_state.keep_sessions(payments, folder).finish()


def stream_traffic_bursts(
    spark: SparkSession, data_dir: str, folder: str | None = None, gap_seconds: int = 30
) -> DataFrame:
    """Sessionize payments across all customers, with a failure count per session."""
    folder = folder or new_run_folder(spark, "traffic-bursts")
    payments = stream_table(spark, data_dir, "payments")
    return payment_state.keep_sessions(payments, folder, [], gap_seconds).finish()
