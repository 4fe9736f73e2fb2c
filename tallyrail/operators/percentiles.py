"""Exact percentiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrail.operators.ranking import with_running_totals


def exact_percentiles(
    histogram: DataFrame,
    group: Sequence[str],
    value_col: str,
    count_col: str,
    quantiles: Mapping[str, float],
    *aggregates: Column,
) -> DataFrame:
    """Return one row per group with a column for each of ``quantiles``, plus any ``aggregates``.

    ``histogram`` has one row per group and distinct value, with its frequency in ``count_col``.
    Null values are ignored. For n sorted values, quantile p is at zero-based position p * (n - 1),
    interpolated linearly between adjacent values. Spark's ``percentile`` gives the same result,
    but holds each group's values in the memory of a single task.
    """
    weight = F.when(F.isnull(value_col), 0).otherwise(F.col(count_col))
    cumulative_histogram = with_running_totals(
        histogram,
        group,
        [value_col],
        running={"_through": weight},
        overall={"_size": weight},
    )
    cumulative_count = F.col("_through")
    last_position = F.col("_size") - 1

    def get_value_at(position: Column) -> Column:
        return F.max(
            F.when(
                (cumulative_count - weight <= position) & (position < cumulative_count),
                F.col(value_col),
            )
        )

    def compute_percentile(quantile: float) -> Column:
        position = last_position * quantile
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return F.when(lower == upper, lower).otherwise(
            lower + (upper - lower) * (position % 1)
        )

    percentiles = (
        compute_percentile(quantile).alias(name) for name, quantile in quantiles.items()
    )
    return (
        cumulative_histogram.groupBy(*group, "_size")
        .agg(*percentiles, *aggregates)
        .drop("_size")
    )
