"""Warehouse batch jobs: merge status updates and replay the error table."""

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrail.functions.times import utc_date
from tallyrail.operators.flat_payments import read_payments
from tallyrail.operators.joins import join_skewed
from tallyrail.operators.parsing import (
    filter_accepted,
    to_dead_letters,
    deduplicate_messages,
)
from tallyrail.schemas import PAYMENT_COLUMNS
from tallyrail.session import run_concurrently
from tallyrail.sources.tables import CurrentPayments, Table, fingerprint
from tallyrail.sources.workspace import materialize, reusable

logger = logging.getLogger(__name__)


def _deduplicate_transactions(payments: DataFrame, *order_by: str) -> DataFrame:
    """Keep the row with the greatest ``order_by`` per transaction. Other columns break ties."""
    tiebreakers = (name for name in PAYMENT_COLUMNS[1:] if name not in order_by)
    deduplicated = payments.groupBy("transaction_id").agg(
        F.max(F.struct(*order_by, *tiebreakers)).alias("row")
    )
    return deduplicated.select("transaction_id", "row.*").select(*PAYMENT_COLUMNS)


def get_latest_payments(payments: DataFrame) -> DataFrame:
    """Return the latest row for each transaction in an append-only table."""
    return _deduplicate_transactions(payments, "payment_ts", "status", "amount")


def merge_messages(
    messages: DataFrame, table: CurrentPayments, dead_letter_table: Table
) -> DataFrame:
    """Upsert flat payment messages into a current-state table, rewriting only affected partitions.

    A message replaces the existing row only if its timestamp is later, so the merge is idempotent.
    Returns each changed transaction with its ``change_type``, ``inserted`` or ``updated``.
    """
    existing = table.read().selectExpr("transaction_id", "payment_ts AS stored_ts")
    with reusable(
        read_payments(deduplicate_messages(messages)).drop("members")
    ) as validated:
        dead_letters = to_dead_letters(validated)
        load_name = fingerprint(dead_letters).name
        incoming = _deduplicate_transactions(
            filter_accepted(validated), "payment_ts", "message_id"
        )
        joined = incoming.join(existing, "transaction_id", "left")
        changes, _ = run_concurrently(
            table.spark,
            lambda: materialize(
                joined.filter("stored_ts IS NULL OR payment_ts > stored_ts")
            ),
            lambda: dead_letter_table.append(dead_letters, load_name),
        )

    timestamps = changes.selectExpr(
        "explode(array_compact(array(payment_ts, stored_ts))) AS time"
    )
    affected_days = [
        day
        for (day,) in timestamps.select(utc_date(F.col("time"))).distinct().collect()
    ]
    if affected_days:
        unchanged = table.read_days(affected_days).join(
            changes, "transaction_id", "anti"
        )
        table.replace_days(
            unchanged.select(*PAYMENT_COLUMNS).union(changes.select(*PAYMENT_COLUMNS)),
            affected_days,
        )
    logger.info("the merge rewrote %d days", len(affected_days))
    return changes.selectExpr(
        "transaction_id", "if(stored_ts IS NULL, 'inserted', 'updated') AS change_type"
    )


def classify_errors(errors: DataFrame, payments: DataFrame) -> DataFrame:
    """Reparse each distinct rejected payload and add its ``outcome``.

    The outcome is ``still_invalid``, ``already_stored``, ``duplicate`` (of an earlier rejected
    payload for the same transaction) or ``recovered``.
    """
    payloads = errors.groupBy("raw_data").agg(
        F.count("*").alias("attempts"), F.min("error_ts").alias("first_error_ts")
    )
    validated = materialize(read_payments(payloads, payload="raw_data").drop("members"))
    join_keys = ["transaction_id"]
    sort_key = F.struct("first_error_ts", "raw_data")
    earliest = (
        filter_accepted(validated)
        .groupBy(*join_keys)
        .agg(F.min(sort_key).alias("earliest"))
    )
    existing = join_skewed(
        payments.select(*join_keys), earliest.select(*join_keys), join_keys, "semi"
    ).distinct()
    transactions = earliest.join(
        existing.withColumn("is_stored", F.lit(True)), join_keys, "left"
    )
    outcome = (
        F.when(F.isnotnull("rejection"), "still_invalid")
        .when(F.col("is_stored"), "already_stored")
        .when(sort_key == F.col("earliest"), "recovered")
        .otherwise("duplicate")
    )
    return join_skewed(validated, materialize(transactions), join_keys, "left").select(
        *validated.columns, outcome.alias("outcome")
    )


def replay_errors(
    errors: DataFrame, warehouse: Table, dead_letter_table: Table
) -> DataFrame:
    """Append recoverable payloads to the warehouse and invalid ones to a new dead-letter table.

    Returns the outcomes of :func:`classify_errors`. Replaying the same errors again is a no-op.
    """
    classified = classify_errors(errors, warehouse.read())
    recovered = classified.filter("outcome = 'recovered'")
    dead_letters = to_dead_letters(
        classified, raw_data=F.col("raw_data"), time=F.col("first_error_ts")
    )

    def append_recovered() -> None:
        count = recovered.count()
        if count:
            warehouse.append(recovered, f"replay-{uuid.uuid4().hex}")
        logger.info("recovered %d payments", count)

    run_concurrently(
        warehouse.spark,
        append_recovered,
        lambda: dead_letter_table.append(dead_letters, fingerprint(dead_letters).name),
    )
    return classified
