"""Success rates and latencies of store lookups, from the query log.

Duplicate log records count once. A run succeeded if its status is exactly ``success``, and latency
statistics include only successful runs with a non-null execution time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrail.functions.numbers import percentage
from tallyrail.functions.times import window_start
from tallyrail.operators.percentiles import exact_percentiles
from tallyrail.operators.ranking import with_rolling_aggregates

SUCCESS = "success"
SECONDS_PER_HOUR = 3600

# The rank error of an approximate percentile is at most the run count divided by this value.
PERCENTILE_ACCURACY = 10_000


def _succeeded() -> Column:
    return F.col("status").eqNullSafe(SUCCESS)


def _distinct_runs(query_log: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate runs, adding ``succeeded`` and the latency ``ms`` (null for failed runs)."""
    latency_ms = F.when(_succeeded(), F.col("execution_time_ms"))
    return query_log.select(
        "run_id", *columns, _succeeded().alias("succeeded"), latency_ms.alias("ms")
    ).distinct()


def _timed_runs(query_log: DataFrame, *columns: str) -> DataFrame:
    timed_runs = query_log.filter(_succeeded() & F.isnotnull("execution_time_ms"))
    return timed_runs.selectExpr(
        "run_id", *columns, "execution_time_ms AS ms"
    ).distinct()


def latency_by_type(query_log: DataFrame) -> DataFrame:
    """Compute run counts and exact latency statistics (null if no timed runs) per query type."""
    histogram = (
        _distinct_runs(query_log, "query_type")
        .groupBy("query_type", "ms")
        .agg(F.count("*").alias("runs"), F.count_if("succeeded").alias("successes"))
    )
    stats = exact_percentiles(
        histogram,
        ["query_type"],
        "ms",
        "runs",
        {"median_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99},
        F.sum("runs").alias("total_queries"),
        F.sum("successes").alias("successful_queries"),
        F.expr("sum(ms * runs) / sum(runs) FILTER (WHERE ms IS NOT NULL)").alias(
            "avg_ms"
        ),
        F.min("ms").alias("min_ms"),
        F.max("ms").alias("max_ms"),
    )
    total = F.col("total_queries")
    successful = F.col("successful_queries")
    return stats.select(
        "query_type",
        total,
        successful,
        (total - successful).alias("failed_queries"),
        percentage(successful, total).alias("success_rate"),
        *(f"{stat}_ms" for stat in ("avg", "median", "p95", "p99", "min", "max")),
    )


def filter_measured_types(stats_by_type: DataFrame) -> DataFrame:
    """Keep the rows of :func:`latency_by_type` that have latency statistics."""
    return stats_by_type.filter("min_ms IS NOT NULL")


def summarize_types(stats_by_type: DataFrame) -> DataFrame:
    """Summarize measured query types, equally weighted, in one row with the fastest and slowest."""
    return filter_measured_types(stats_by_type).agg(
        F.coalesce(F.sum("total_queries"), F.lit(0)).alias("total_queries"),
        F.avg("success_rate").alias("success_rate"),
        F.avg("avg_ms").alias("avg_ms"),
        F.median("median_ms").alias("median_ms"),
        F.avg("p95_ms").alias("p95_ms"),
        F.avg("p99_ms").alias("p99_ms"),
        F.min_by("query_type", F.struct("avg_ms", "query_type")).alias(
            "best_query_type"
        ),
        F.min_by("query_type", F.struct(-F.col("avg_ms"), "query_type")).alias(
            "worst_query_type"
        ),
    )


def estimate_percentiles(query_log: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 latency per query type and layout, in bounded memory."""
    estimates = F.percentile_approx("ms", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return (
        _timed_runs(query_log, "query_type", "layout")
        .groupBy("query_type", "layout")
        .agg(
            F.count("*").alias("runs"),
            *(
                estimates[i].alias(name)
                for i, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))
            ),
        )
    )


def hourly_outcomes(query_log: DataFrame) -> DataFrame:
    """Compute throughput, error rate and latency range per UTC hour and query type."""
    hour = window_start(F.col("start_time"), SECONDS_PER_HOUR).alias("hour_start")
    succeeded = F.col("succeeded")
    run_count = F.count("*")
    rows_returned = F.sum(F.when(succeeded, F.col("row_count")))
    return (
        _distinct_runs(query_log, "start_time", "query_type", "row_count")
        .groupBy(hour, "query_type")
        .agg(
            F.count_if(succeeded).alias("successes"),
            F.count_if(~succeeded).alias("failures"),
            percentage(F.count_if(~succeeded), run_count).alias("error_pct"),
            (run_count / SECONDS_PER_HOUR).alias("runs_per_second"),
            F.coalesce(rows_returned, F.lit(0)).alias("rows_returned"),
            F.min("ms").alias("min_ms"),
            F.avg("ms").alias("avg_ms"),
            F.max("ms").alias("max_ms"),
        )
    )


def rolling_latency(query_log: DataFrame, window_size: int = 100) -> DataFrame:
    """Compute rolling mean and max latency over the last ``window_size`` timed runs per type."""
    rolling_stats = with_rolling_aggregates(
        _timed_runs(query_log, "query_type", "start_time"),
        ["query_type"],
        ["start_time", "run_id"],
        window_size,
        {
            "span_runs": F.count("*"),
            "rolling_avg_ms": F.avg("ms"),
            "rolling_max_ms": F.max("ms"),
        },
    )
    return rolling_stats.selectExpr(
        "run_id",
        "query_type",
        "int(span_runs) AS span_runs",
        "rolling_avg_ms",
        "rolling_max_ms",
    )


def fastest_and_slowest_layouts(query_log: DataFrame) -> DataFrame:
    """Return the fastest and slowest layout in each batch of runs, and their latency difference."""
    run = F.struct("ms", "run_id", "layout")
    return (
        _timed_runs(query_log, "batch_id", "layout")
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("runs"),
            F.min(run).alias("fastest"),
            F.max(run).alias("slowest"),
        )
        .selectExpr(
            "batch_id",
            "runs",
            "fastest.layout AS fastest_layout",
            "fastest.ms AS fastest_ms",
            "slowest.layout AS slowest_layout",
            "slowest.ms AS slowest_ms",
            "slowest.ms - fastest.ms AS difference_ms",
        )
    )
