"""Queries that serve the full table of lookup requests from the cell store."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyrail.jobs import lookup_service
from tallyrail.layouts import BY_CUSTOMER, BY_ID, BY_ID_DATE
from tallyrail.operators import lookups
from tallyrail.plans import REPORTING_TIME
from tallyrail.sources.inputs import read_table
from tallyrail.sources.outputs import output_folder
from tallyrail.sources.workspace import new_run_folder


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    requests = read_table(spark, data_dir, "lookup_requests")
    return requests, read_table(spark, data_dir, "payment_cells")


def serve_lookup_requests(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the cells for each by-customer and by-date request, quarantining invalid requests."""
    requests, cells = _read_inputs(spark, data_dir)
    folder = output_folder(folder, "lookups", requests)
    return lookup_service.serve_requests(requests, cells, folder)


def lookup_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the lookup service accepts each request, with its row and cell counts."""
    return lookups.request_outcomes(
        *_read_inputs(spark, data_dir), lookup_service.SERVED_LAYOUTS
    )


def lookup_by_transaction_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type cells that match each request to the by-transaction layout."""
    return lookups.lookup_type_cells(*_read_inputs(spark, data_dir))


def lookup_by_cell_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that match each request to a layout with no customer ID in its row key."""
    return lookups.lookup_cells(*_read_inputs(spark, data_dir), [BY_ID, BY_ID_DATE])


def lookup_transaction_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and amount for each ID in each batch request, flagging unknown IDs."""
    return lookups.lookup_batch_states(*_read_inputs(spark, data_dir))


def lookup_payment_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current type, amount and status of payments matching by-transaction requests."""
    return lookups.answer_with_states(*_read_inputs(spark, data_dir))


def lookup_payment_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full by-id row, including all versions, for each ID in each batch request."""
    return lookups.lookup_batch_cells(*_read_inputs(spark, data_dir))


def lookup_customer_range(
    spark: SparkSession,
    data_dir: str,
    customer_id: str = "CU1001",
    start: datetime = REPORTING_TIME - timedelta(days=90),
    end: datetime = REPORTING_TIME,
    types: Sequence[str] = ("ACH", "WIRE"),
) -> DataFrame:
    """Read a customer's payments for the given types and time range in one key range scan."""
    cells = read_table(spark, data_dir, "payment_cells")
    return lookups.scan_customer_transactions(
        cells, BY_CUSTOMER, customer_id, start, end, types
    )


def layout_lookup_benchmark(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rank the five bulk layouts by their latency on the same lookups."""
    folder = folder or new_run_folder(spark, "layout-timing")
    return lookup_service.benchmark_layouts(
        *_read_inputs(spark, data_dir), f"{folder}/query_log"
    )
