"""Write the latency report and its summary as CSV."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrail.reports.latency import (
    latency_by_type,
    filter_measured_types,
    summarize_types,
)
from tallyrail.sources.files import Location, publish_atomically, write_csv
from tallyrail.sources.workspace import materialize

logger = logging.getLogger(__name__)


def write_report(query_log: DataFrame, output_dir: str) -> DataFrame:
    """Write ``latency_report`` with one row per measured query type; warn about unmeasured ones."""
    by_type = materialize(latency_by_type(query_log))
    report = filter_measured_types(by_type)
    _publish_csv(report, output_dir, "latency_report")
    for row in by_type.filter("min_ms IS NULL").toLocalIterator():
        logger.warning(
            "query type %r has no timed success in %d runs",
            row.query_type,
            row.total_queries,
        )
    return report


def write_summary(by_type: DataFrame, output_dir: str) -> DataFrame:
    """Write ``latency_summary`` with one (metric, value) row per overall metric."""
    summary = materialize(summarize_types(by_type))
    string_metrics = summary.select(
        *(F.col(name).cast("string") for name in summary.columns)
    )
    metric_rows = string_metrics.unpivot([], None, "metric", "value")
    _publish_csv(metric_rows, output_dir, "latency_summary")
    return summary


def _publish_csv(df: DataFrame, output_dir: str, name: str) -> None:
    publish_atomically(
        Location(df.sparkSession, output_dir),
        name,
        lambda staging: write_csv(df, staging),
    )
