"""Stateful streaming jobs that maintain payment counters, latest values, windows and sessions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrail.functions.times import MICROS_PER_SECOND
from tallyrail.layouts import KEY_SEPARATOR
from tallyrail.operators.sessions import sessions_from_slots, summarize_slots
from tallyrail.operators.windows import aggregate_windows, closing_panes, full_panes
from tallyrail.sources.state import StateTable, window_range_filter
from tallyrail.sources.tables import Table
from tallyrail.streaming.runner import (
    MicroBatch,
    RunningJob,
    with_optional_watermark,
    start_micro_batches,
    start_upserts,
)


def keep_row_counts(
    payments: DataFrame, folder: str, poll_seconds: float | None = None
) -> RunningJob:
    """Maintain the row count and latest timestamp, per payment type and overall."""
    scopes_expr = "stack(2, 'type', payment_type, 'all', NULL) AS (scope, payment_type)"
    keys = ["scope", "payment_type"]
    counts_df = (
        payments.selectExpr(scopes_expr, "payment_ts")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("row_count"),
            F.max("payment_ts").alias("last_payment_ts"),
        )
    )
    return start_upserts(counts_df, keys, folder, poll_seconds)


def keep_latest_by_type(
    payments: DataFrame, folder: str, poll_seconds: float | None = None
) -> RunningJob:
    """Maintain the latest payment per customer and type. Late rows only increment ``versions``."""
    keys = ["customer_id", "payment_type"]
    latest = F.max(F.struct("payment_ts", "transaction_id", "status", "amount"))
    latest_df = payments.groupBy(*keys).agg(
        F.concat_ws(KEY_SEPARATOR, *keys).alias("row_key"),
        *(
            latest[name].alias(name)
            for name in ("transaction_id", "amount", "status", "payment_ts")
        ),
        F.count("*").alias("versions"),
    )
    return start_upserts(latest_df, keys, folder, poll_seconds)


def start_sliding_mean(
    events: DataFrame,
    folder: str,
    seconds: int = 60,
    slide: int = 30,
    lateness: int | None = None,
    poll_seconds: float | None = None,
) -> RunningJob:
    """Maintain the event count and mean ``value`` over sliding windows on ``ts``."""
    means_df = aggregate_windows(
        with_optional_watermark(events, "ts", lateness),
        "ts",
        seconds,
        F.count("*").alias("event_count"),
        F.avg("value").alias("mean_value"),
        slide=slide,
    )
    return start_upserts(means_df, ["window_start"], folder, poll_seconds)


def count_in_panes(
    payments: DataFrame,
    folder: str,
    seconds: int = 60,
    pane_size: int = 10,
    lateness: int | None = None,
    poll_seconds: float | None = None,
) -> RunningJob:
    """Emit a pane each time a window receives another ``pane_size`` payments.

    Full panes are appended to a table as they fire. The job's result also includes each window's
    remaining payments as its closing pane.
    """
    spark = payments.sparkSession
    payment_count = F.col("payments")
    totals_df = aggregate_windows(
        with_optional_watermark(payments, "payment_ts", lateness),
        "payment_ts",
        seconds,
        F.count("*").alias("payments"),
    ).drop("window_end")
    windows_table = StateTable(
        spark, f"{folder}/windows", totals_df.schema, ["window_start"]
    )
    panes_table = Table(
        spark,
        f"{folder}/panes",
        "window_start timestamp, pane_index bigint, pane_count bigint, is_early boolean",
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        windows_table.upsert(batch_df, batch.number)
        current_df = windows_table.changed_in(batch.number)
        previous_df = windows_table.read(batch.number)
        if batch.number:
            starts_df = current_df.select("window_start")
            previous_df = previous_df.filter(
                window_range_filter("window_start", starts_df, seconds)
            )
        counts_df = current_df.join(
            previous_df.toDF("window_start", "before"), "window_start", "left"
        )
        panes_df = full_panes(
            counts_df, F.coalesce("before", F.lit(0)), payment_count, pane_size
        )
        panes_table.append(panes_df, batch.load)

    return RunningJob(
        start_micro_batches(totals_df, folder, process_batch, poll_seconds),
        lambda: panes_table.read().union(
            closing_panes(windows_table.read(), payment_count, pane_size)
        ),
    )


def keep_sessions(
    payments: DataFrame,
    folder: str,
    keys: Sequence[str] = ("customer_id",),
    gap_seconds: int = 1800,
    poll_seconds: float | None = None,
) -> RunningJob:
    """Maintain sessions per key, or globally if ``keys`` is empty.

    A late payment can extend or merge sessions of any age.
    """
    aggregates = _session_totals()

    def aggregate_slots(df: DataFrame) -> DataFrame:
        return summarize_slots(df, keys, "payment_ts", gap_seconds, aggregates)

    input_df = payments.select(*keys, "payment_ts", "status")
    slots_table = StateTable(
        payments.sparkSession,
        f"{folder}/slots",
        aggregate_slots(input_df).schema,
        keys=[*keys, "slot"],
        merge={"first_ts": F.min, "last_ts": F.max, **dict.fromkeys(aggregates, F.sum)},
    )
    query = start_micro_batches(
        input_df,
        folder,
        lambda df, batch: slots_table.upsert(aggregate_slots(df), batch.number),
        poll_seconds,
    )
    return RunningJob(
        query,
        lambda: sessions_from_slots(
            slots_table.read(), keys, gap_seconds, list(aggregates)
        ),
    )


def closed_sessions(
    payments: DataFrame, lateness: int, gap_seconds: int = 1800
) -> DataFrame:
    """Return a stream that emits each customer session once, ``lateness`` seconds after it ends.

    Intended for consumers that act on a session when it closes. Payments that arrive later are
    dropped; use :func:`keep_sessions` for exact results.
    """
    # Spark merges events exactly one gap apart. Subtract a microsecond so they start a new session.
    gap = f"{gap_seconds * MICROS_PER_SECOND - 1} microseconds"
    aggregates = _session_totals()
    return (
        with_optional_watermark(payments, "payment_ts", lateness)
        .groupBy("customer_id", F.session_window("payment_ts", gap))
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .selectExpr(
            "customer_id",
            "session_window.start AS session_start",
            "session_window.end + INTERVAL 1 MICROSECOND AS session_end",
            *aggregates,
        )
    )


def _session_totals() -> dict[str, Column]:
    return {
        "payment_count": F.count("*"),
        "failed_count": F.count_if(F.col("status") == "FAILED"),
    }
