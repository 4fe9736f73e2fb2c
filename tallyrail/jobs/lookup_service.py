"""Serve lookup requests in bulk and benchmark the layouts."""

import logging
import time
from collections.abc import Callable, Sequence
from functools import partial
from statistics import median
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrail.layouts import BULK_LAYOUTS, BY_CUSTOMER, BY_DATE, Layout
from tallyrail.operators.lookups import (
    lookup_cells,
    validate_requests,
    count_matches,
    build_row_index,
    filter_valid_requests,
    prune_cells_for_requests,
)
from tallyrail.reports.latency import SUCCESS
from tallyrail.schemas import QUERY_LOG
from tallyrail.session import run_concurrently
from tallyrail.sources.files import Location, publish_atomically, write_parquet
from tallyrail.sources.inputs import literal_rows
from tallyrail.sources.tables import Table

logger = logging.getLogger(__name__)

SERVED_LAYOUTS = (BY_CUSTOMER, BY_DATE)

TIMED_PASSES = 3

_BENCHMARK_RUN_SCHEMA = """
    layout: string, start_micros: bigint, execution_time_ms: double,
    row_count: bigint, cell_count: bigint, status: string, error_text: string
"""


class _BenchmarkRun(NamedTuple):
    layout: str
    start_micros: int
    execution_time_ms: float
    row_count: int | None
    cell_count: int | None
    status: str
    error_text: str | None


def serve_requests(
    requests: DataFrame,
    cells: DataFrame,
    output_dir: str,
    layouts: Sequence[Layout] = SERVED_LAYOUTS,
) -> DataFrame:
    """Write ``invalid_requests`` with their ``reason``, and return results for the valid ones."""
    validated = validate_requests(requests, layouts)
    invalid = validated.filter("outcome != 'ok'").withColumnRenamed("outcome", "reason")
    output = Location(requests.sparkSession, output_dir)
    publish_atomically(
        output, "invalid_requests", lambda staging: write_parquet(invalid, staging)
    )
    return lookup_cells(requests, cells, layouts)


def benchmark_layouts(
    requests: DataFrame,
    cells: DataFrame,
    log_path: str,
    layouts: Sequence[Layout] = BULK_LAYOUTS,
    passes: int = TIMED_PASSES,
    clock: Callable[[], float] = time.perf_counter,
) -> DataFrame:
    """Run all valid customer requests against each layout, and rank layouts by median latency.

    An untimed warm-up pass compiles the code and fills the caches. Each timed pass rotates the
    layout order and is appended as a batch to a query log that the latency reports can read. A
    layout that fails is logged with its error and ranked last.
    """
    spark = requests.sparkSession
    valid_requests = filter_valid_requests(requests, BULK_LAYOUTS)
    query_log, runs = Table(spark, log_path, QUERY_LOG), []
    run_concurrently(
        spark,
        *(
            partial(_run_benchmark, valid_requests, cells, layout, clock)
            for layout in layouts
        ),
    )
    for pass_index in range(passes):
        offset = pass_index * len(layouts) // passes
        batch = [
            _run_benchmark(valid_requests, cells, layout, clock)
            for layout in (*layouts[offset:], *layouts[:offset])
        ]
        _append_to_log(query_log, batch)
        runs += batch

    results = [
        _summarize_runs([run for run in runs if run.layout == layout.name])
        for layout in layouts
    ]
    results.sort(key=lambda run: (run.status != SUCCESS, run.execution_time_ms))
    ranked_rows = ((rank, *run) for rank, run in enumerate(results, 1))
    ranking = literal_rows(
        spark, ranked_rows, f"speed_rank: int, {_BENCHMARK_RUN_SCHEMA}"
    )
    delta_ms = F.col("execution_time_ms") - results[0].execution_time_ms
    return ranking.drop("start_micros").withColumn(
        "ms_behind_fastest", F.when(F.col("status") == SUCCESS, delta_ms)
    )


def _run_benchmark(
    requests: DataFrame, cells: DataFrame, layout: Layout, clock: Callable[[], float]
) -> _BenchmarkRun:
    start_micros = time.time_ns() // 1000
    timer_start = clock()
    try:
        outcome = (*_count_answers(requests, cells, layout), SUCCESS, None)
    except (PySparkException, Py4JJavaError) as error:
        logger.exception("lookups in layout %s failed", layout.name)
        outcome = (None, None, "error", str(error))
    return _BenchmarkRun(
        layout.name, start_micros, (clock() - timer_start) * 1000, *outcome
    )


def _count_answers(
    requests: DataFrame, cells: DataFrame, layout: Layout
) -> tuple[int, int]:
    """Count matching rows and cells, using a key range or a full scan depending on the layout."""
    layout_requests = requests.withColumn("query_type", F.lit(layout.name))
    index = build_row_index(
        prune_cells_for_requests(layout_requests, cells, [layout]), [layout]
    )
    totals = (F.zeroifnull(F.sum(f"matched_{name}")) for name in ("rows", "cells"))
    return count_matches(layout_requests, index).agg(*totals).first()


def _summarize_runs(runs: Sequence[_BenchmarkRun]) -> _BenchmarkRun:
    """Return the first failed run, or the first run if none failed, with the median latency."""
    representative = min(runs, key=lambda run: run.status == SUCCESS)
    return representative._replace(
        execution_time_ms=median(run.execution_time_ms for run in runs)
    )


def _append_to_log(query_log: Table, batch: Sequence[_BenchmarkRun]) -> None:
    batch_id = batch[0].start_micros
    entries = literal_rows(query_log.spark, batch, _BENCHMARK_RUN_SCHEMA).withColumns(
        {
            "run_id": F.col("start_micros"),
            "batch_id": F.lit(batch_id),
            "query_type": F.lit("customer_lookup"),
            "start_time": F.timestamp_micros("start_micros"),
        }
    )
    query_log.append(entries, f"batch-{batch_id}")
