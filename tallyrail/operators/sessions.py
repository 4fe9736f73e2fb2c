"""Sessionize events, starting a new session after ``gap_seconds`` or more of inactivity.

Events in the same slot, a tumbling window of ``gap_seconds``, always share a session. They are
therefore pre-aggregated per slot, which Spark does map-side, and only the slot summaries are
sorted. The remaining work per key scales with its time span rather than its event count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrail.functions.times import add_seconds, window_start

SLOTS_PER_BLOCK = 2_880


def summarize_slots(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Compute ``first_ts``, ``last_ts`` and the given additive aggregates per key and ``slot``."""
    return events.groupBy(
        *keys, window_start(F.col(time_col), gap_seconds).alias("slot")
    ).agg(
        F.min(time_col).alias("first_ts"),
        F.max(time_col).alias("last_ts"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )


def sessions_from_slots(
    slots: DataFrame,
    keys: Sequence[str],
    gap_seconds: int,
    sum_cols: Sequence[str],
    slots_per_block: int = SLOTS_PER_BLOCK,
) -> DataFrame:
    """Merge slot summaries into sessions, each ending ``gap_seconds`` after its last event.

    Time blocks are processed in parallel. Only partial sessions within ``gap_seconds`` of a block
    boundary, at most two per key and block, are compared across blocks.
    """
    block_seconds = gap_seconds * slots_per_block
    first_ts = F.col("first_ts")
    last_ts = F.col("last_ts")
    block_start = F.col("_block")
    slots_with_block = slots.withColumn("_block", window_start(first_ts, block_seconds))
    partial_sessions = _merge_adjacent_sessions(
        slots_with_block, [*keys, "_block"], gap_seconds, sum_cols
    )
    is_near_boundary = (first_ts < add_seconds(block_start, gap_seconds)) | (
        last_ts > add_seconds(block_start, block_seconds - gap_seconds)
    )
    boundary_sessions = _merge_adjacent_sessions(
        partial_sessions.filter(is_near_boundary), keys, gap_seconds, sum_cols
    )
    return (
        partial_sessions.filter(~is_near_boundary)
        .drop("_block")
        .unionByName(boundary_sessions)
        .select(
            *keys,
            first_ts.alias("session_start"),
            add_seconds(last_ts, gap_seconds).alias("session_end"),
            *sum_cols,
        )
    )


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Group events into sessions per key, or globally if ``keys`` is empty.

    A gap of ``gap_seconds`` or more starts a new session.
    """
    slots = summarize_slots(events, keys, time_col, gap_seconds, aggregates)
    return sessions_from_slots(slots, keys, gap_seconds, list(aggregates))


def _merge_adjacent_sessions(
    partial_sessions: DataFrame,
    keys: Sequence[str],
    gap_seconds: int,
    sum_cols: Sequence[str],
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy("first_ts")
    is_new_session = F.col("first_ts") >= add_seconds(
        F.lag("last_ts").over(ordered_window), gap_seconds
    )
    return (
        partial_sessions.withColumn("_opens", is_new_session)
        .withColumn("_session", F.count_if("_opens").over(ordered_window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .drop("_session")
    )
