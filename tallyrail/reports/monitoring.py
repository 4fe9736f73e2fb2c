"""Operational metrics: traffic, status breakdown, active customers and error rates."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrail.functions.json_values import as_amount, as_identifier, as_string
from tallyrail.functions.numbers import INTEGER_PATTERN, percentage
from tallyrail.functions.times import (
    timestamp_literal,
    add_seconds,
    utc_date,
    window_start,
)
from tallyrail.operators.parsing import with_json_fields
from tallyrail.operators.ranking import most_frequent
from tallyrail.operators.sessions import sessionize

# Statuses included in the monitor's status breakdown.
WATCHED_STATUSES = ("COMPLETED", "PENDING", "FAILED")

# A sketch of 2^14 entries has a standard error below 0.8 percent and is exact for fewer values.
SKETCH_BITS = 14


def with_metadata_fields(payments: DataFrame) -> DataFrame:
    """Add ``channel``, ``region``, ``processing_time`` and ``retry_count`` from the metadata.

    The two numeric fields may be quoted. Values of the wrong type and malformed JSON yield null.
    """
    members = F.col("members")
    retries = as_identifier(
        F.col("metadata"), F.lit("retry_count"), members["retry_count"]
    )
    fields = {
        "channel": as_string(members["channel"]),
        "region": as_string(members["region"]),
        "processing_time": as_amount(members["processing_time"]),
        "retry_count": F.regexp_extract(retries, INTEGER_PATTERN, 0).try_cast("double"),
    }
    return (
        with_json_fields(payments, "metadata", fields)
        .withColumns(fields)
        .drop("members")
    )


def status_counts() -> dict[str, Column]:
    """Return a count aggregate for each monitored status, keyed by lowercase status name."""
    return {
        status.lower(): F.count_if(F.col("status") == status)
        for status in WATCHED_STATUSES
    }


def recent_payments_snapshot(
    payments: DataFrame, now: datetime, window_seconds: int = 60
) -> DataFrame:
    """Summarize payments since ``window_seconds`` before ``now`` (no upper bound) in one row."""
    since = timestamp_literal(now - timedelta(seconds=window_seconds))
    recent = payments.filter(F.col("payment_ts") >= since)
    if "payment_date" in payments.columns:
        recent = recent.filter(F.col("payment_date") >= utc_date(since))

    def zero_if_null(value: Column) -> Column:
        return F.coalesce(value, F.lit(0.0))

    def concat_distinct(col_name: str) -> Column:
        return F.array_join(F.sort_array(F.collect_set(col_name)), ",")

    counts = status_counts()
    watched_total = F.count_if(F.col("status").isin(*WATCHED_STATUSES))
    return with_metadata_fields(recent).agg(
        F.count("*").alias("total_records"),
        (F.count("*") / window_seconds).alias("records_per_second"),
        zero_if_null(F.avg("amount")).alias("avg_amount"),
        zero_if_null(F.min("amount")).alias("min_amount"),
        zero_if_null(F.max("amount")).alias("max_amount"),
        F.size(F.collect_set("payment_type"))
        .cast("long")
        .alias("unique_payment_types"),
        F.count_distinct("customer_id").alias("unique_customers"),
        *(count.alias(f"{status}_count") for status, count in counts.items()),
        *(
            percentage(count, watched_total).alias(f"{status}_pct")
            for status, count in counts.items()
        ),
        zero_if_null(F.avg("processing_time")).alias("avg_processing_time"),
        zero_if_null(F.avg("retry_count")).alias("avg_retry_count"),
        concat_distinct("payment_type").alias("payment_types"),
        concat_distinct("currency").alias("currencies"),
        concat_distinct("channel").alias("channels"),
        concat_distinct("region").alias("regions"),
    )


def poll_series(
    payments: DataFrame, poll_seconds: int = 5, window_seconds: int = 60
) -> DataFrame:
    """Compute each poll's trailing-window count, rate and change since the previous poll.

    Payments are counted per poll interval, and each count is exploded to the polls it affects,
    which avoids a global sort. Polls during idle periods produce no row.
    """
    if window_seconds % poll_seconds:
        raise ValueError("the trailing span must be a whole number of polls")
    polls_per_window = window_seconds // poll_seconds
    interval = window_start(F.col("payment_ts"), poll_seconds).alias("interval_start")
    step, count = F.col("step"), F.col("count")
    current = F.sum(F.when(step <= polls_per_window, count).otherwise(0))
    previous = F.sum(F.when(step > 1, count).otherwise(0))
    return (
        payments.groupBy(interval)
        .count()
        .withColumn(
            "step", F.explode(F.sequence(F.lit(1), F.lit(polls_per_window + 1)))
        )
        .groupBy(
            add_seconds(F.col("interval_start"), step * poll_seconds).alias("poll_time")
        )
        .agg(
            current.alias("records_last_minute"),
            (current / window_seconds).alias("records_per_second"),
            F.when(previous > 0, current - previous).otherwise(0).alias("new_records"),
        )
    )


def sessionize_traffic(payments: DataFrame, gap_seconds: int = 30) -> DataFrame:
    """Sessionize all payment traffic with an inactivity gap of ``gap_seconds``."""
    return sessionize(
        payments, [], "payment_ts", gap_seconds, {"payment_count": F.count("*")}
    )


def estimate_active_customers(payments: DataFrame) -> DataFrame:
    """Estimate daily, trailing seven-day and month-to-date distinct customers for each day.

    A single pass builds one theta sketch per day. Longer periods union the daily sketches, so
    customer ids are never shuffled.
    """
    report_date = F.col("payment_date")
    source_date = F.col("source_date")
    daily_sketches = payments.groupBy(
        utc_date(F.col("payment_ts")).alias("source_date")
    ).agg(
        F.count("*").alias("payments"),
        F.theta_sketch_agg(F.xxhash64("customer_id"), SKETCH_BITS).alias("sketch"),
    )
    last_report_date = F.greatest(F.date_add(source_date, 6), F.last_day(source_date))
    offsets = F.explode(
        F.sequence(F.lit(0), F.date_diff(last_report_date, source_date))
    )

    def estimate_customers(in_period: Column) -> Column:
        merged_sketch = F.theta_union_agg(
            F.when(in_period, F.col("sketch")), SKETCH_BITS
        )
        return F.theta_sketch_estimate(merged_sketch)

    return (
        daily_sketches.withColumn("offset", offsets)
        .withColumn("payment_date", F.date_add(source_date, "offset"))
        .groupBy(report_date)
        .agg(
            F.sum(F.when(report_date == source_date, F.col("payments"))).alias(
                "payment_count"
            ),
            estimate_customers(report_date == source_date).alias("customers_day"),
            estimate_customers(F.col("offset") <= 6).alias("customers_7d"),
            estimate_customers(report_date <= F.last_day(source_date)).alias(
                "customers_mtd"
            ),
        )
        .filter("payment_count IS NOT NULL")
    )


def error_rates(errors: DataFrame, payments: DataFrame) -> DataFrame:
    """Count errors by day and type, with the top message and the rate per 1000 stored payments."""
    group_cols = ["error_date", "error_type"]
    dated_errors = errors.withColumn("error_date", utc_date(F.col("error_ts")))
    error_counts = dated_errors.groupBy(*group_cols).agg(
        F.count("*").alias("errors"),
        F.count_distinct("raw_data").alias("distinct_payloads"),
    )
    top_messages = (
        dated_errors.groupBy(*group_cols, "error_message")
        .count()
        .groupBy(*group_cols)
        .agg(most_frequent("error_message").alias("top_message"))
    )
    payment_counts = payments.groupBy(
        utc_date(F.col("payment_ts")).alias("error_date")
    ).count()
    return (
        error_counts.join(top_messages, group_cols)
        .join(payment_counts, "error_date", "left")
        .selectExpr(
            *error_counts.columns,
            "top_message",
            "coalesce(count, 0) AS stored_payments",
            "1000 * errors / count AS errors_per_1000",
        )
    )


def control_totals(warehouse: DataFrame) -> DataFrame:
    """Compute control totals per day and currency to detect data lost or altered by a load."""
    return warehouse.groupBy("payment_date", "currency").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.sum("amount").alias("total_amount"),
        F.min("payment_ts").alias("first_ts"),
        F.max("payment_ts").alias("last_ts"),
        F.count_if(F.isnull("error_message")).alias("null_errors"),
        F.count_if(F.col("error_message") == "").alias("empty_errors"),
        F.coalesce(F.sum(F.length("metadata")), F.lit(0)).alias("metadata_chars"),
    )
