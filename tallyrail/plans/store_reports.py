"""Reports on the cell store and the payments it contains."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyrail.operators.store_rows import assemble_rows
from tallyrail.plans import REPORTING_TIME
from tallyrail.reports import filter_trials, store_contents, store_payments
from tallyrail.sources.inputs import read_table

LAST_FULL_DAY = REPORTING_TIME.date() - timedelta(days=1)
FIRST_OF_MONTH = LAST_FULL_DAY.replace(day=1)
MONTH = f"{LAST_FULL_DAY:%Y-%m}"


def _read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payment_cells")


def assemble_store_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store row as a nested record of column family, qualifier and latest value."""
    return assemble_rows(_read_cells(spark, data_dir))


def row_column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell count and column list of each store row."""
    return store_contents.column_inventory(_read_cells(spark, data_dir))


def store_table_overview(
    spark: SparkSession, data_dir: str, first_keys: int = 5
) -> DataFrame:
    """Summarize each layout's row and cell counts, first keys, column families and largest row."""
    return store_contents.table_overview(_read_cells(spark, data_dir), first_keys)


def layout_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that are missing from a bulk layout or whose copies differ in status."""
    return store_contents.audit_copies(_read_cells(spark, data_dir))


def layout_write_hotspots(
    spark: SparkSession, data_dir: str, ranges: int = 16
) -> DataFrame:
    """Measure the skew of daily writes across each layout's key ranges."""
    return store_contents.write_hotspots(_read_cells(spark, data_dir), ranges)


def filter_suite_report(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REPORTING_TIME,
    customer_id: str = "CU1001",
) -> DataFrame:
    """Run the standard filter suite against each bulk layout and report the matches per filter."""
    suite = filter_trials.standard_suite(now, customer_id)
    return filter_trials.run_suite(_read_cells(spark, data_dir), suite)


def daily_active_customers(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Return exact daily counts of paying customers and payments."""
    cells = store_payments.scan_date_range(
        _read_cells(spark, data_dir), first_day, last_day
    )
    return store_payments.daily_activity(cells)


def recent_period_counts(
    spark: SparkSession, data_dir: str, today: date = LAST_FULL_DAY
) -> DataFrame:
    """Count payments and customers for the last seven days and the month to date."""
    return store_payments.recent_periods(_read_cells(spark, data_dir), today)


def payment_type_volumes(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
    types: Sequence[str] = (),
) -> DataFrame:
    """Return daily counts and total amounts by payment type and currency."""
    cells = store_payments.scan_date_range(
        _read_cells(spark, data_dir), first_day, last_day, types
    )
    return store_payments.daily_volumes(cells)


def multi_payment_customer_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who made multiple payments on the same day."""
    return store_payments.busy_customer_days(_read_cells(spark, data_dir))


def customer_daily_by_type(
    spark: SparkSession,
    data_dir: str,
    customer_id: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    types: Sequence[str] = (),
) -> DataFrame:
    """Group payments by customer, day and type."""
    cells = store_payments.scan_customer_date_range(
        _read_cells(spark, data_dir), customer_id, first_day, last_day, types
    )
    return store_payments.customer_days_by_type(cells)


def customer_daily_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Paginate payment IDs per customer, day and type, to handle lists too large for one row."""
    return store_payments.customer_day_pages(_read_cells(spark, data_dir), page_size)


def customer_history_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's payments in chronological order, with only their latest status."""
    return store_payments.customer_histories(_read_cells(spark, data_dir))


def high_value_last_30_days(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REPORTING_TIME,
    least_amount: float = 10_000,
) -> DataFrame:
    """Return payments whose current amount is high and was written in the last 30 days."""
    since = now - timedelta(days=30)
    return store_payments.high_value_since(
        _read_cells(spark, data_dir), since, least_amount
    )


def recent_large_payments(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REPORTING_TIME,
    least_amount: float = 50_000,
) -> DataFrame:
    """Return alerts for very large amounts written in the last hour."""
    since = now - timedelta(hours=1)
    return store_payments.high_value_writes_since(
        _read_cells(spark, data_dir), since, least_amount
    )


def failed_ach_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed ACH payments with their error and whether they have since recovered."""
    return store_payments.failed_payments(_read_cells(spark, data_dir), "ACH")


def wire_transfers_in_month(
    spark: SparkSession, data_dir: str, month: str = MONTH
) -> DataFrame:
    """Return the wire transfers in ``month`` (yyyy-MM) with their current amount and status."""
    return store_payments.payments_of_month(_read_cells(spark, data_dir), month, "WIRE")


def date_range_by_id_scan(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_OF_MONTH,
    last_day: date = LAST_FULL_DAY,
) -> DataFrame:
    """Find the payments in a date range by scanning the layout with ID-prefixed row keys."""
    return store_payments.scan_ids_for_days(
        _read_cells(spark, data_dir), first_day, last_day
    )


def legacy_customer_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all transactions in the legacy layout from their row keys and two JSON cells."""
    return store_payments.legacy_payments(_read_cells(spark, data_dir))
