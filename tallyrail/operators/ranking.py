"""Row numbers, running totals and rolling aggregates for groups of any size.

A window partitioned by group sends each group to one task. These operators instead split the rows
into evenly sized range partitions, process each one, and carry totals across partition boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrail.functions.logic import all_of
from tallyrail.operators.partitioning import (
    bounded_task_count,
    has_small_source,
    is_plain_scan,
)
from tallyrail.sources.workspace import materialize

ROLLING_BLOCK_ROWS = 5_000


def with_running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    running: Mapping[str, Column],
    overall: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running and overall totals per group.

    Both mappings go from output column name to a weight, which must never be null. ``running``
    sums up to and including the current row, and ``overall`` sums the whole group. If ``group`` is
    empty, all rows form one group. Rows that tie on ``order`` share a partition, so pre-aggregate
    large sets of ties into one weighted row.
    """
    overall = overall or {}
    # Range boundaries are sampled. Materialize so both uses below see the same partitions.
    partitioned = materialize(
        _range_partition(df, *group, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = ["_slice", *group]
    group_window = Window.partitionBy(*group)
    partition_window = Window.partitionBy(*partition_keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # At most two rows per partition, since only its first and last groups can cross a boundary.
    boundary_totals = (
        partitioned.groupBy(*partition_keys)
        .agg(
            *(
                F.sum(weight).alias(name)
                for name, weight in {**running, **overall}.items()
            )
        )
        .select(
            *partition_keys,
            F.count("*").over(group_window).alias("_slices"),
            *(F.sum(name).over(preceding_window).alias(name) for name in running),
            *(F.sum(name).over(group_window).alias(name) for name in overall),
        )
        .filter("_slices > 1")
        .select(F.struct("*").alias("_cut"))
    )
    carryover = F.col("_cut")
    join_condition = all_of(
        F.col(column).eqNullSafe(carryover[column]) for column in partition_keys
    )
    running_window = partition_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    totals = {
        **{
            name: F.zeroifnull(carryover[name])
            + F.sum(running[name]).over(running_window)
            for name in running
        },
        **{
            name: F.coalesce(
                carryover[name], F.sum(overall[name]).over(partition_window)
            )
            for name in overall
        },
    }
    joined = partitioned.join(F.broadcast(boundary_totals), join_condition, "left")
    # Hash partitioning would assign several ranges to some tasks and none to others.
    repartitioned = joined.repartitionById(
        max(len(partitioned.inputFiles()), 1), "_slice"
    )
    return repartitioned.withColumns(totals).drop("_slice", "_cut")


def _range_partition(df: DataFrame, *order: Column | str) -> DataFrame:
    """Repartition by range, scaling the partition count to keep partition sizes bounded."""
    if has_small_source(df):
        return df.repartitionByRange(*order)
    # Sizing, boundary sampling and the shuffle each read the input, which may be costly to compute.
    materialized = df if is_plain_scan(df) else materialize(df)
    return materialized.repartitionByRange(bounded_task_count(materialized), *order)


def with_row_number(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    name: str = "position",
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1."""
    return with_running_totals(df, group, order, {name: F.lit(1)})


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    name: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit before the shuffle, so a skewed
    group sends only ``n`` rows per task. Above it, rows are numbered using range partitions.
    """
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if n > int(threshold):
        return with_row_number(df, group, order, name).filter(F.col(name) <= n)
    ranked = df.withColumn(
        name, F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    )
    return ranked.filter(F.col(name) <= n).withColumn(name, F.col(name).cast("long"))


def with_rolling_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    window_size: int,
    aggregates: Mapping[str, Column],
    block_rows: int = ROLLING_BLOCK_ROWS,
) -> DataFrame:
    """Add aggregates over each row and up to ``window_size - 1`` preceding rows in its group.

    Groups are split into overlapping blocks, each including the previous block's trailing rows.
    """
    block_size = max(block_rows, window_size)
    own_block_sql = f"(_position - 1) div {block_size}"
    last_block_sql = f"(_position + {window_size - 2}) div {block_size}"
    blocks = with_row_number(df, group, order, "_position").selectExpr(
        "*", f"explode(sequence({own_block_sql}, {last_block_sql})) AS _block"
    )
    rolling_window = (
        Window.partitionBy(*group, "_block")
        .orderBy("_position")
        .rowsBetween(1 - window_size, 0)
    )
    aggregated = blocks.withColumns(
        {name: aggregate.over(rolling_window) for name, aggregate in aggregates.items()}
    )
    return aggregated.filter(f"_block = {own_block_sql}").drop("_block", "_position")


def most_frequent(value_col: str, count_col: str = "count") -> Column:
    """Aggregate value counts to the non-null mode, breaking ties by the smallest value."""
    return F.min_by(
        value_col,
        F.when(F.isnotnull(value_col), F.struct(-F.col(count_col), value_col)),
    )
