"""Reports on the lookup latency and filter trial logs."""

from pyspark.sql import DataFrame, SparkSession

from tallyrail.jobs.latency_report import write_report, write_summary
from tallyrail.reports import filter_trials, latency
from tallyrail.sources.inputs import read_table
from tallyrail.sources.outputs import output_folder


def _read_query_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "query_log")


def latency_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return success rate and exact latency percentiles per query type, and write them as CSV."""
    log = _read_query_log(spark, data_dir)
    return write_report(log, output_folder(folder, "latency-report", log))


def latency_summary(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return a one-row latency summary with the best and worst query type, and write it as CSV."""
    log = _read_query_log(spark, data_dir)
    return write_summary(
        latency.latency_by_type(log), output_folder(folder, "latency-report", log)
    )


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate latency percentiles per query type and layout."""
    return latency.estimate_percentiles(_read_query_log(spark, data_dir))


def latency_rolling_100(
    spark: SparkSession, data_dir: str, span: int = 100
) -> DataFrame:
    """Compute rolling mean and max latency per query type over ``span`` successful runs."""
    return latency.rolling_latency(_read_query_log(spark, data_dir), span)


def query_outcomes_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly throughput, error rate and latency per query type."""
    return latency.hourly_outcomes(_read_query_log(spark, data_dir))


def fastest_slowest_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fastest and slowest layout in each batch of benchmark runs."""
    return latency.fastest_and_slowest_layouts(_read_query_log(spark, data_dir))


def filter_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the success rate and matched row count per filter type and layout."""
    return filter_trials.success_by_filter(read_table(spark, data_dir, "filter_runs"))


def example_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many trial queries matched rows in each layout, and which matched the most."""
    return filter_trials.matches_by_layout(read_table(spark, data_dir, "filter_runs"))
