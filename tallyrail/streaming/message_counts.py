"""Streaming aggregations of queue messages that deduplicate redeliveries and accept late data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrail.functions.times import MESSAGE_TIME_PATTERN, parse_utc, window_start
from tallyrail.operators.flat_payments import check_required_keys, with_string_field
from tallyrail.operators.joins import join_skewed
from tallyrail.operators.parsing import validate_json
from tallyrail.operators.windows import aggregate_windows, count_lateness, timed_panes
from tallyrail.sources.state import StateTable, window_range_filter
from tallyrail.sources.workspace import materialize
from tallyrail.streaming.ledger import start_message_summary
from tallyrail.streaming.runner import MicroBatch, RunningJob


def count_per_window(
    messages: DataFrame,
    folder: str,
    seconds: int = 10,
    poll_seconds: float | None = None,
) -> RunningJob:
    """Count all messages, and those with a JSON object payload, per publish-time window."""
    table = StateTable(
        messages.sparkSession,
        f"{folder}/table",
        "window_start timestamp, window_end timestamp, messages bigint, parsed_messages bigint",
        keys=["window_start", "window_end"],
        merge={"messages": F.sum, "parsed_messages": F.sum},
    )

    def parse_batch(df: DataFrame) -> DataFrame:
        validated_df = validate_json(df).withColumn("is_parsed", F.isnull("rejection"))
        return validated_df.drop("payload", "rejection")

    def aggregate_batch(df: DataFrame) -> DataFrame:
        counts = F.count("*").alias("messages"), F.count_if("is_parsed").alias(
            "parsed_messages"
        )
        return aggregate_windows(df.filter("is_new"), "publish_time", seconds, *counts)

    query = start_message_summary(
        messages, folder, parse_batch, aggregate_batch, table, poll_seconds
    )
    return RunningJob(query, table.read)


def count_late_payments(
    messages: DataFrame,
    folder: str,
    seconds: int = 60,
    allowed_lateness: int = 0,
    poll_seconds: float | None = None,
) -> RunningJob:
    """Count the payments published before and after each event-time window closed.

    A window closes ``allowed_lateness`` seconds after its end. Unlike with a watermark, lateness
    depends only on each message's event time and publish time, never on processing order.
    """
    table = StateTable(
        messages.sparkSession,
        f"{folder}/table",
        "window_start timestamp, on_time bigint, late bigint, max_lateness_ms bigint",
        keys=["window_start"],
        merge={"on_time": F.sum, "late": F.sum, "max_lateness_ms": F.max},
    )

    def parse_batch(df: DataFrame) -> DataFrame:
        events_df = with_string_field(df, "timestamp").drop("payload")
        return events_df.withColumn(
            "timestamp", parse_utc(F.col("timestamp"), MESSAGE_TIME_PATTERN)
        )

    def aggregate_batch(df: DataFrame) -> DataFrame:
        new_df = df.filter("is_new")
        return count_lateness(
            new_df, "timestamp", "publish_time", seconds, allowed_lateness
        )

    query = start_message_summary(
        messages, folder, parse_batch, aggregate_batch, table, poll_seconds
    )
    return RunningJob(query, table.read)


def count_in_timed_panes(
    messages: DataFrame,
    folder: str,
    seconds: int = 30,
    delay: int = 5,
    poll_seconds: float | None = None,
) -> RunningJob:
    """Count complete messages in panes that fire ``delay`` seconds after their first message.

    A late-arriving message can shift all later panes in its window, so the job stores counts per
    publish time and uses them to recompute the panes of every window that a micro-batch affects.
    """
    counts_table = StateTable(
        messages.sparkSession,
        f"{folder}/table",
        "publish_time timestamp, messages bigint",
        keys=["publish_time"],
        merge={"messages": F.sum},
    )
    panes_table = StateTable(
        messages.sparkSession,
        f"{folder}/panes",
        """window_start timestamp,
           panes array<struct<pane_index: int, opened_at: timestamp, fired_at: timestamp,
                              is_early: boolean, messages: bigint>>""",
        keys=["window_start"],
    )

    def parse_batch(df: DataFrame) -> DataFrame:
        return check_required_keys(df).drop("payload", "missing_keys", "null_keys")

    def aggregate_batch(df: DataFrame) -> DataFrame:
        valid_df = df.filter("is_new AND verdict = 'ok'")
        return valid_df.groupBy("publish_time").agg(F.count("*").alias("messages"))

    def recompute_panes(batch: MicroBatch) -> None:
        counts_df = counts_table.read(before=batch.number + 1)
        if batch.number:
            window = window_start(F.col("publish_time"), seconds).alias("window_start")
            changed_windows_df = (
                counts_table.changed_in(batch.number).select(window).distinct()
            )
            in_range_df = counts_df.filter(
                window_range_filter("publish_time", changed_windows_df, seconds)
            ).select("*", window)
            counts_df = materialize(
                join_skewed(in_range_df, changed_windows_df, ["window_start"], "semi")
            )
        panes_df = timed_panes(counts_df, "publish_time", "messages", seconds, delay)
        panes_agg = F.collect_list(F.struct(*panes_df.columns[1:])).alias("panes")
        panes_table.upsert(
            panes_df.groupBy("window_start").agg(panes_agg), batch.number
        )

    query = start_message_summary(
        messages,
        folder,
        parse_batch,
        aggregate_batch,
        counts_table,
        poll_seconds,
        recompute_panes,
    )
    return RunningJob(
        query, lambda: panes_table.read().select("window_start", F.inline("panes"))
    )


def keep_first_per_transaction(
    messages: DataFrame, folder: str, poll_seconds: float | None = None
) -> RunningJob:
    """Keep the earliest message for each transaction, along with delivery and message counts."""
    table = StateTable(
        messages.sparkSession,
        f"{folder}/table",
        """transaction_id string, deliveries bigint, messages bigint,
           earliest struct<publish_time: timestamp, message_id: bigint, payload: string>""",
        keys=["transaction_id"],
        merge={"earliest": F.min, "deliveries": F.sum, "messages": F.sum},
    )

    def parse_batch(df: DataFrame) -> DataFrame:
        return with_string_field(df, "transaction_id").filter(
            "transaction_id IS NOT NULL"
        )

    def aggregate_batch(df: DataFrame) -> DataFrame:
        return df.groupBy("transaction_id").agg(
            F.min(F.struct("publish_time", "message_id", "payload")).alias("earliest"),
            F.sum("deliveries").alias("deliveries"),
            F.count_if("is_new").alias("messages"),
        )

    def read_result() -> DataFrame:
        earliest_fields = (
            f"earliest.{name}" for name in ("message_id", "publish_time", "payload")
        )
        return table.read().select(
            "transaction_id", *earliest_fields, "deliveries", "messages"
        )

    query = start_message_summary(
        messages, folder, parse_batch, aggregate_batch, table, poll_seconds
    )
    return RunningJob(query, read_result)


def deduplicate_within_watermark(messages: DataFrame, within_seconds: int) -> DataFrame:
    """Return a stream of the first message seen per transaction, for low-latency consumers.

    State is bounded, so a duplicate more than ``within_seconds`` later may be emitted, and messages
    behind the watermark are dropped. Use :func:`keep_first_per_transaction` for exact results.
    """
    return (
        with_string_field(messages, "transaction_id")
        .filter("transaction_id IS NOT NULL")
        .withWatermark("publish_time", f"{within_seconds} seconds")
        .dropDuplicatesWithinWatermark(["transaction_id"])
    )
