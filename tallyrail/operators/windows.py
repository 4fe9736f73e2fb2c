"""Time window aggregations, and panes that emit partial results before a window closes."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrail.functions.times import millis_between, add_seconds, window_start
from tallyrail.operators.joins import join_skewed
from tallyrail.operators.partitioning import expand_range


def aggregate_windows(
    events: DataFrame,
    time_col: str,
    seconds: int,
    *aggregates: Column,
    slide: int | None = None,
) -> DataFrame:
    """Aggregate a table or stream over epoch-aligned windows, tumbling unless ``slide`` is set.

    Empty windows produce no rows, and events with a null timestamp are dropped.
    """
    window = F.window(time_col, f"{seconds} seconds", f"{slide or seconds} seconds")
    grouped = events.groupBy(window).agg(*aggregates)
    return grouped.selectExpr(
        "window.start AS window_start", "window.end AS window_end", "*"
    ).drop("window")


def count_lateness(
    events: DataFrame,
    time_col: str,
    arrival_col: str,
    seconds: int,
    allowed_lateness: int = 0,
) -> DataFrame:
    """Count the ``on_time`` and ``late`` events in each event-time window.

    An event is late if it arrives ``allowed_lateness`` seconds or more after its window ends.
    ``max_lateness_ms`` is measured from the window end.
    """
    window_end = add_seconds(F.col("window_start"), seconds)
    arrival_time = F.col(arrival_col)
    is_late = arrival_time >= add_seconds(window_end, allowed_lateness)
    return (
        events.filter(F.isnotnull(time_col))
        .withColumn("window_start", window_start(F.col(time_col), seconds))
        .groupBy("window_start")
        .agg(
            F.count_if(~is_late).alias("on_time"),
            F.count_if(is_late).alias("late"),
            F.max(F.when(is_late, millis_between(window_end, arrival_time))).alias(
                "max_lateness_ms"
            ),
        )
    )


def full_panes(
    windows: DataFrame, old_count: Column, new_count: Column, size: int
) -> DataFrame:
    """Return the panes of ``size`` events completed between ``old_count`` and ``new_count``."""
    panes = expand_range(
        windows, F.floor(old_count / size), F.floor(new_count / size), "pane_index"
    )
    return panes.selectExpr(
        "window_start", "pane_index", f"{size}L AS pane_count", "true AS is_early"
    )


def closing_panes(windows: DataFrame, event_count: Column, size: int) -> DataFrame:
    """Return each window's final partial pane, if any events remain after its full panes."""
    return windows.filter(event_count % size > 0).select(
        "window_start",
        F.floor(event_count / size).alias("pane_index"),
        (event_count % size).alias("pane_count"),
        F.lit(False).alias("is_early"),
    )


def timed_panes(
    event_counts: DataFrame, time_col: str, count_col: str, seconds: int, delay: int
) -> DataFrame:
    """Split windows into panes that fire ``delay`` seconds after their first event.

    ``event_counts`` has one row per distinct ``time_col``, with its event count in ``count_col``.
    A pane holds the events before its trigger time, the next event opens a new pane, and the last
    pane fires at the window end. Each pane start is a minimum computed by partial aggregation, so
    even a heavily skewed window is never shuffled to a single task. The input is scanned once per
    pane of a window.
    """
    event_time = F.col(time_col)
    window_keys = ["window_start"]
    pane_starts = F.col("_openings")
    windowed = event_counts.withColumn(
        "window_start", window_start(event_time, seconds)
    )
    boundaries = windowed.groupBy(*window_keys).agg(
        F.array(F.min(event_time)).alias("_openings")
    )
    next_start = F.min(
        F.when(event_time >= add_seconds(F.array_max(pane_starts), delay), event_time)
    )
    for _ in range(1, math.ceil(seconds / delay)):
        boundaries = (
            join_skewed(windowed, boundaries, window_keys, nulls_match=True)
            .groupBy(*window_keys, pane_starts)
            .agg(next_start.alias("_next"))
            .select(
                *window_keys,
                F.array_append(pane_starts, F.col("_next")).alias("_openings"),
            )
        )

    prior_starts = F.filter(pane_starts, lambda start: start <= event_time)
    trigger_time = add_seconds(F.col("opened_at"), delay)
    window_end = add_seconds(F.col("window_start"), seconds)
    return (
        join_skewed(windowed, boundaries, window_keys, nulls_match=True)
        .withColumns(
            {
                "pane_index": F.size(prior_starts) - 1,
                "opened_at": F.array_max(prior_starts),
            }
        )
        .groupBy("window_start", "pane_index", "opened_at")
        .agg(
            F.least(trigger_time, window_end).alias("fired_at"),
            (trigger_time < window_end).alias("is_early"),
            F.sum(count_col).alias(count_col),
        )
    )
