"""Monitoring, loading and analysing the payments warehouse."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail.jobs import failure_model
from tallyrail.jobs.warehouse import get_latest_payments, merge_messages, replay_errors
from tallyrail.operators.partitioning import repartition_small_input
from tallyrail.plans import REPORTING_TIME
from tallyrail.reports import fraud, monitoring
from tallyrail.sources.files import Location, publish_atomically
from tallyrail.sources.inputs import read_table
from tallyrail.sources.outputs import output_folder
from tallyrail.sources.tables import CurrentPayments, error_table, warehouse_table
from tallyrail.streaming.file_load import export_payments, load_payment_files

TRAINING_CUTOFF = datetime(2024, 3, 1, tzinfo=UTC)


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments")


def monitor_last_minute(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return a snapshot of the last minute's traffic, amounts, status breakdown and retries."""
    return monitoring.recent_payments_snapshot(_read_payments(spark, data_dir), now)


def monitor_poll_series(
    spark: SparkSession, data_dir: str, poll_seconds: int = 5
) -> DataFrame:
    """Compute the trailing one-minute payment count, rate and change at each poll time."""
    return monitoring.poll_series(_read_payments(spark, data_dir), poll_seconds)


def traffic_sessions(
    spark: SparkSession, data_dir: str, gap_seconds: int = 30
) -> DataFrame:
    """Split all payment traffic into sessions separated by inactivity gaps."""
    return monitoring.sessionize_traffic(_read_payments(spark, data_dir), gap_seconds)


def active_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers per day, trailing week and month to date."""
    return monitoring.estimate_active_customers(_read_payments(spark, data_dir))


def daily_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error count, rate and most frequent message per day and error type."""
    errors = read_table(spark, data_dir, "payment_errors")
    return monitoring.error_rates(errors, _read_payments(spark, data_dir))


def suspect_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked directly or transitively by flagged or suspect payments."""
    return fraud.group_linked_accounts(_read_payments(spark, data_dir))


def payment_failure_model(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a failure classifier on payments before the cutoff and score the later ones."""
    payments = _read_payments(spark, data_dir)
    folder = output_folder(folder, "failure-model", payments, cutoff=cutoff)
    return failure_model.train_and_score(payments, cutoff, folder)


def warehouse_file_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load payments into a new warehouse via JSON files and return its control totals."""
    folder = output_folder(folder, "file-load", _read_payments(spark, data_dir))
    payments = repartition_small_input(_read_payments(spark, data_dir))
    output = Location(spark, folder)
    publish_atomically(
        output, "export", lambda staging: export_payments(payments, staging.path)
    )
    job = load_payment_files(
        f"{folder}/export",
        warehouse_table(spark, f"{folder}/warehouse"),
        error_table(spark, f"{folder}/errors"),
        f"{folder}/state",
    )
    return monitoring.control_totals(job.finish())


def warehouse_merge_updates(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert payment messages into a table with one current row per transaction."""
    folder = output_folder(folder, "merge", _read_payments(spark, data_dir))
    table = CurrentPayments(spark, f"{folder}/current")
    table.initialize(get_latest_payments(_read_payments(spark, data_dir)))
    messages = read_table(spark, data_dir, "payment_messages")
    changes = merge_messages(messages, table, error_table(spark, f"{folder}/errors"))
    return (
        table.read()
        .join(changes, "transaction_id", "left")
        .fillna({"change_type": "kept"})
        .select("transaction_id", "status", "amount", "payment_ts", "change_type")
    )


def replay_error_table(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay rejected payloads against a copy of the warehouse and return each outcome."""
    folder = output_folder(folder, "replay", _read_payments(spark, data_dir))
    warehouse = warehouse_table(spark, f"{folder}/warehouse")
    warehouse.append(_read_payments(spark, data_dir), "original")
    errors = read_table(spark, data_dir, "payment_errors")
    replay_results = replay_errors(
        errors, warehouse, error_table(spark, f"{folder}/errors")
    )
    is_valid = F.isnull("rejection")
    return replay_results.select(
        "raw_data",
        "attempts",
        "first_error_ts",
        "outcome",
        *(
            F.when(is_valid, F.col(name)).alias(name)
            for name in ("transaction_id", "amount")
        ),
    )
