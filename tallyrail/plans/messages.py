"""Queries that validate, enrich, normalize and publish queue messages."""

from pyspark.sql import DataFrame, SparkSession

from tallyrail.operators import rails
from tallyrail.operators.flat_payments import check_required_keys
from tallyrail.operators.parsing import (
    filter_accepted,
    validate_json,
    to_dead_letters,
    deduplicate_messages,
    add_processing_metadata,
)
from tallyrail.operators.partitioning import repartition_small_input
from tallyrail.operators.registry import check_against_registry
from tallyrail.sources.inputs import read_table
from tallyrail.sources.queues import with_payload, write_lines
from tallyrail.sources.tables import error_table, fingerprint
from tallyrail.sources.workspace import materialize, new_run_folder


def parse_and_stamp_messages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Parse rail messages, extract their attributes and add processing metadata.

    Messages that aren't JSON objects are written to an error table.
    """
    folder = folder or new_run_folder(spark, "stamp")
    raw_messages = read_table(spark, data_dir, "rail_messages")
    dead_letters = materialize(to_dead_letters(validate_json(raw_messages)).distinct())
    error_table(spark, f"{folder}/errors").append(
        dead_letters, fingerprint(dead_letters).name
    )
    enriched = add_processing_metadata(
        deduplicate_messages(raw_messages, "message_attributes")
    )
    return filter_accepted(enriched).drop(
        "publish_time", "payload", "message_attributes"
    )


def validate_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which required keys are missing or null in each flat payment message."""
    validated = check_required_keys(
        _read_raw_messages(spark, data_dir, "payment_messages")
    )
    return validated.select(
        "message_id", "verdict", "missing_keys", "null_keys"
    ).distinct()


def validate_against_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields of each rail message violate the registered schema for its type."""
    validated = check_against_registry(
        _read_raw_messages(spark, data_dir, "rail_messages")
    )
    return validated.select(
        "message_id", "schema_name", "is_valid", "bad_fields"
    ).distinct()


def normalize_ach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ACH messages to canonical USD payments with SEC code, memo and entry description."""
    return _normalize_rail_payments(spark, data_dir, rails.ACH)


def normalize_wire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert wires to canonical payments with correspondent bank, purpose and instruction."""
    return _normalize_rail_payments(spark, data_dir, rails.WIRE)


def normalize_rtp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert RTP messages to canonical USD payments with settlement and remittance details."""
    return _normalize_rail_payments(spark, data_dir, rails.RTP)


def _normalize_rail_payments(
    spark: SparkSession, data_dir: str, rail: rails.Rail
) -> DataFrame:
    normalized = rails.normalize(
        _read_raw_messages(spark, data_dir, "rail_messages"), [rail]
    )
    payments = filter_accepted(normalized).selectExpr(
        "message_id",
        "transaction_id",
        "customer_id",
        "amount",
        "currency",
        "sender_account",
        "receiver_account",
        "payment_ts",
        *(f"details['{name}'] AS {name}" for name in rail.details),
    )
    return payments.distinct()


def _read_raw_messages(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read messages with redeliveries; deduplication is cheaper once the payload is dropped."""
    return repartition_small_input(read_table(spark, data_dir, table))


def publish_payment_messages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return warehouse payments as JSON messages and write them as lines for streaming reads."""
    folder = folder or new_run_folder(spark, "publish")
    messages = with_payload(
        repartition_small_input(read_table(spark, data_dir, "payments"))
    )
    write_lines(messages, f"{folder}/messages")
    return messages.select(
        "transaction_id", "customer_id", "status", "timestamp_text", "payload"
    )
