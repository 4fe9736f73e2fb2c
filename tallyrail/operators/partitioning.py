"""DataFrame size estimation and repartitioning helpers."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Target uncompressed bytes per task. Rows can be 30x larger in memory than in Parquet.
TASK_BYTES = 128 * 2**20
# Sources with at most this many bytes per core are processed without resizing their partitions.
SMALL_SOURCE_BYTES = 4 * 2**20
SIZE_SAMPLE = 0.001

_BYTES_PER_FIELD = 16
_SCAN_BYTES_PER_TASK = 32 * 2**20
_COPIES_PER_CHUNK = 10_000


class Sample(NamedTuple):
    """A random sample of rows and its sampling fraction, ``share``."""

    rows: DataFrame
    share: float


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from source file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def is_plain_scan(rows: DataFrame) -> bool:
    """Return whether the plan is a direct file scan, for which the size estimate is accurate."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    source = plan.child() if plan.nodeName() == "Project" else plan
    return source.nodeName() == "LogicalRelation"


def is_stored(rows: DataFrame) -> bool:
    """Return whether the plan only selects or filters cached or file data, computing no columns."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter") and plan.outputSet().subsetOf(
        plan.inputSet()
    ):
        plan = plan.child()
    return plan.nodeName() in ("InMemoryRelation", "LogicalRelation")


def has_small_source(rows: DataFrame) -> bool:
    """Return whether the plan's sources are small in total.

    Sums the leaf sizes because the estimate for a join is the product of its input sizes.
    """
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    source_bytes = sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    return (
        source_bytes
        <= rows.sparkSession.sparkContext.defaultParallelism * SMALL_SOURCE_BYTES
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is too small for its scan to use them all.

    Useful before expensive per-row operations. Large inputs are returned unchanged.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = estimated_bytes(rows) < num_cores * _SCAN_BYTES_PER_TASK
    return rows.repartition(num_cores) if is_small else rows


def repartition_for_write(rows: DataFrame, *columns: str) -> DataFrame:
    """Rebalance for a partitioned write, sending rare values to one task and skewed ones to many.

    Small inputs are repartitioned explicitly. Spark would otherwise coalesce them into a single
    task that writes its files sequentially.
    """
    if columns and estimated_bytes(rows) <= _SCAN_BYTES_PER_TASK:
        return rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *columns
        )
    return rows.hint("rebalance", *columns)


def apply_in_bounded_tasks(
    rows: DataFrame,
    keys: Sequence[str],
    secondary_keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    sample: Sample | None = None,
) -> DataFrame:
    """Apply a per-key ``transform`` in tasks of about :data:`TASK_BYTES`.

    The transform must process each key independently. Spark sizes tasks by compressed bytes, so a
    task sorting highly compressed rows could hold gigabytes. This repartitions by key based on
    uncompressed size instead. Hot keys, those larger than half a task, are also partitioned by
    ``secondary_keys``, and Spark merges the partial results.

    Sizes are estimated from a sample, which affects load balancing but never the result. Sampling
    costs an extra full scan, so pass ``sample`` if a cheaper one is available.
    """
    if has_small_source(rows):
        return transform(rows)
    key_hash = F.xxhash64(*keys)
    sample = sample or _size_sample(rows)
    key_sizes = sample.rows.groupBy(key_hash.alias("key")).agg(
        _uncompressed_bytes(sample).alias("bytes")
    )
    hot_key_entry = F.when(F.col("bytes") > TASK_BYTES / 2, F.struct("key", "bytes"))
    total_bytes, hot_key_entries = key_sizes.agg(
        F.zeroifnull(F.sum("bytes")), F.collect_list(hot_key_entry)
    ).first()
    if total_bytes <= TASK_BYTES:
        return transform(rows)
    spark = rows.sparkSession
    hot_key_sizes = dict(hot_key_entries)
    if not hot_key_sizes:
        return transform(
            rows.repartition(_task_count_for_bytes(spark, total_bytes), *keys)
        )
    is_hot_key = key_hash.isin(list(hot_key_sizes))
    hot_bytes = sum(hot_key_sizes.values())
    regular_rows = rows.filter(~is_hot_key).repartition(
        _task_count_for_bytes(spark, total_bytes - hot_bytes), *keys
    )
    hot_rows = rows.filter(is_hot_key).repartition(
        _task_count_for_bytes(spark, hot_bytes), *keys, *secondary_keys
    )
    return transform(regular_rows).union(transform(hot_rows))


def sample_expanded(
    rows: DataFrame, expand: Callable[[DataFrame], DataFrame], each: int
) -> Sample:
    """Sample ``expand(rows)`` by expanding only the sampled input rows.

    A sampled row yields about ``each`` rows for the same key, so the sampling fraction is scaled up
    by that factor.
    """
    sample = _size_sample(rows, times=each)
    return Sample(expand(sample.rows), sample.share)


def repartition_by_bounded_ranges(rows: DataFrame, *columns: str) -> DataFrame:
    """Split a large input into range partitions of about :data:`TASK_BYTES` uncompressed."""
    if has_small_source(rows):
        return rows
    total_bytes = _total_bytes(rows)
    if total_bytes <= TASK_BYTES:
        return rows
    return rows.repartitionByRange(
        _task_count_for_bytes(rows.sparkSession, total_bytes), *columns
    )


def bounded_task_count(rows: DataFrame) -> int:
    """Return a task count that uses every core and limits tasks to about :data:`TASK_BYTES`."""
    return _task_count_for_bytes(rows.sparkSession, _total_bytes(rows))


def expand_range(rows: DataFrame, start: Column, stop: Column, name: str) -> DataFrame:
    """Explode each row into one row per integer in ``[start, stop)``.

    Long ranges are split into chunks and distributed across tasks.
    """
    chunks = rows.filter(start < stop).select(
        "*",
        F.explode(F.sequence(start, stop - 1, F.lit(_COPIES_PER_CHUNK))).alias(
            "_first"
        ),
    )
    chunk_end = F.least(F.col("_first") + _COPIES_PER_CHUNK, stop) - 1
    range_values = F.explode(F.sequence("_first", chunk_end)).alias(name)
    return chunks.repartition(*chunks.columns).select(*rows.columns, range_values)


def _size_sample(rows: DataFrame, times: int = 1) -> Sample:
    fraction = min(SIZE_SAMPLE * times, 1.0)
    return Sample(rows.sample(fraction, seed=0), fraction)


def _uncompressed_bytes(sample: Sample) -> Column:
    """Build an aggregate that extrapolates in-memory size from a sample to the full data."""
    rows = sample.rows
    variable_width_cols = (
        rows[i]
        for i, (_, dtype) in enumerate(rows.dtypes)
        if dtype in ("string", "binary")
    )
    fixed_bytes = F.lit(_BYTES_PER_FIELD * len(rows.columns)).cast("long")
    row_bytes = sum(
        (F.zeroifnull(F.octet_length(column)) for column in variable_width_cols),
        fixed_bytes,
    )
    return F.zeroifnull(F.sum(row_bytes)) / sample.share


def _total_bytes(rows: DataFrame) -> float:
    sample = _size_sample(rows)
    return sample.rows.agg(_uncompressed_bytes(sample)).first()[0]


def _task_count_for_bytes(spark: SparkSession, unpacked_bytes: float) -> int:
    return max(
        math.ceil(unpacked_bytes / TASK_BYTES), spark.sparkContext.defaultParallelism
    )
