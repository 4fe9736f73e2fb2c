"""Payment queries, each using the layout whose row key suits its access pattern."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrail import layouts
from tallyrail.functions.json_values import array_length, as_number, as_string, as_text
from tallyrail.functions.logic import any_of
from tallyrail.functions.numbers import decimal_value
from tallyrail.functions.times import KEY_TIME_PATTERN, parse_utc
from tallyrail.layouts import AMOUNT, BY_CUSTOMER, BY_DATE, CURRENCY, PAYMENT_ID, STATUS
from tallyrail.operators.cell_filters import (
    Range,
    key_in,
    key_matches,
    value_is,
    written_in,
)
from tallyrail.operators.joins import collect_paged_lists
from tallyrail.operators.parsing import with_json_fields
from tallyrail.operators.ranking import with_row_number
from tallyrail.operators.store_rows import (
    ROW_KEYS,
    current_rows,
    filter_by_layout,
    is_column,
    key_piece,
    with_key_columns,
    with_payment_date,
)


def _with_numeric_amount(df: DataFrame) -> DataFrame:
    return df.withColumn("amount", decimal_value(F.col("amount")))


def _dated_keys(cells: DataFrame) -> DataFrame:
    return with_payment_date(
        filter_by_layout(cells, BY_DATE).select(*ROW_KEYS).distinct(), BY_DATE
    )


def scan_date_range(
    cells: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
    payment_types: Sequence[str] = (),
) -> DataFrame:
    """Scan by-date cells in an inclusive date range as one key range. None means unbounded."""
    range_cells = filter_by_layout(cells, BY_DATE).filter(
        key_in(_date_key_range(start_date, end_date))
    )
    return (
        range_cells.filter(key_piece(1).isin(*payment_types))
        if payment_types
        else range_cells
    )


def scan_customer_date_range(
    cells: DataFrame,
    customer_id: str | None = None,
    start_date: date | None = None,
    end_date: date | None = None,
    payment_types: Sequence[str] = (),
) -> DataFrame:
    """Scan by-customer cells in an inclusive date range, as one key range if given a customer."""
    customer_cells = filter_by_layout(cells, BY_CUSTOMER)
    date_range = _date_key_range(start_date, end_date)
    if payment_types:
        customer_cells = customer_cells.filter(
            any_of(F.col("row_key").endswith(f"#{t}") for t in payment_types)
        )
    if customer_id is None:
        return customer_cells.filter(date_range.holds(key_piece(1)))
    prefix = f"{customer_id}#"
    in_key_range = key_in(_date_key_range(start_date, end_date, prefix))
    return customer_cells.filter(F.col("row_key").startswith(prefix) & in_key_range)


def _date_key_range(
    start_date: date | None, end_date: date | None, prefix: str = ""
) -> Range:
    end_exclusive = end_date and end_date + timedelta(days=1)
    return Range(
        *(day and prefix + day.isoformat() for day in (start_date, end_exclusive))
    )


def daily_activity(cells: DataFrame) -> DataFrame:
    """Return exact daily counts of distinct paying customers and payment rows."""
    return (
        _dated_keys(cells)
        .groupBy("payment_date")
        .agg(
            F.count_distinct("customer_id").alias("active_customers"),
            F.count("*").alias("payment_rows"),
        )
    )


def recent_periods(cells: DataFrame, today: date) -> DataFrame:
    """Count payment rows and customers since seven days before ``today``, and month to date."""
    start_dates = {
        "last_7_days": today - timedelta(days=7),
        "month_to_date": today.replace(day=1),
    }
    day = F.col("payment_date")
    customer_counts = (
        _dated_keys(scan_date_range(cells, min(start_dates.values()), today))
        .groupBy("customer_id")
        .agg(
            *(
                F.count_if(day >= start).alias(period)
                for period, start in start_dates.items()
            )
        )
    )
    period_stats = (
        F.struct(
            F.lit(period).alias("period"),
            F.lit(start).alias("first_day"),
            F.lit(today).alias("last_day"),
            F.coalesce(F.sum(period), F.lit(0)).alias("payment_rows"),
            F.count_if(F.col(period) > 0).alias("customers"),
        )
        for period, start in start_dates.items()
    )
    return customer_counts.agg(F.array(*period_stats).alias("lines")).select(
        F.inline("lines")
    )


def daily_volumes(cells: DataFrame) -> DataFrame:
    """Aggregate row counts and latest amounts by date, payment type and currency."""
    rows = current_rows(
        filter_by_layout(cells, BY_DATE), {"amount": AMOUNT, "currency": CURRENCY}
    )
    return (
        _with_numeric_amount(with_payment_date(rows, BY_DATE))
        .fillna({"currency": ""})
        .groupBy("payment_date", "payment_type", "currency")
        .agg(
            F.count("*").alias("payment_rows"),
            F.count("amount").alias("priced_rows"),
            F.sum("amount").alias("total_amount"),
            F.avg("amount").alias("avg_amount"),
        )
    )


def busy_customer_days(cells: DataFrame) -> DataFrame:
    """Return the dates on which a customer made multiple payments, with the types used."""
    return (
        with_payment_date(cells.filter(is_column(PAYMENT_ID)), BY_DATE)
        .groupBy("payment_date", "customer_id")
        .agg(
            F.count_distinct("cell_value").alias("payment_count"),
            F.sort_array(F.collect_set("payment_type")).alias("payment_types"),
        )
        .filter("payment_count > 1")
    )


def customer_days_by_type(cells: DataFrame) -> DataFrame:
    """Summarize payments by customer, date and type, with their IDs and first and last times."""
    customer_cells = filter_by_layout(cells, BY_CUSTOMER)
    ids = customer_cells.filter(is_column(PAYMENT_ID)).selectExpr(
        *ROW_KEYS, "cell_value AS id"
    )
    keys_and_ids = (
        customer_cells.select(*ROW_KEYS)
        .distinct()
        .unionByName(ids, allowMissingColumns=True)
    )
    return (
        with_payment_date(keys_and_ids, BY_CUSTOMER)
        .groupBy("customer_id", "payment_date", "payment_type")
        .agg(
            F.count_if(F.isnull("id")).alias("payment_rows"),
            F.min("time_text").alias("first_time"),
            F.max("time_text").alias("last_time"),
            F.sort_array(F.collect_set("id")).alias("payment_ids"),
        )
    )


def customer_day_pages(cells: DataFrame, page_size: int) -> DataFrame:
    """Paginate the payment IDs of :func:`customer_days_by_type` to handle groups of any size."""
    group_key = F.struct("customer_id", "payment_date", "payment_type").alias("day")
    id_cells = with_payment_date(cells.filter(is_column(PAYMENT_ID)), BY_CUSTOMER)
    distinct_ids = id_cells.select(group_key, "cell_value").distinct()
    pages = collect_paged_lists(
        distinct_ids, "day", "cell_value", "payment_ids", page_size
    )
    return pages.select("day.*", "page", "payment_ids")


def customer_histories(cells: DataFrame) -> DataFrame:
    """Return each customer's payments, numbered chronologically, with their latest status."""
    rows = current_rows(
        filter_by_layout(cells, BY_CUSTOMER),
        {"status": STATUS},
        F.max(F.when(is_column(STATUS), F.col("ts_micros"))).alias("status_micros"),
        F.count_if(is_column(STATUS)).alias("status_versions"),
    )
    payments = with_key_columns(rows, BY_CUSTOMER).drop("layout")
    ranked = with_row_number(payments, ["customer_id"], ["time_text", "payment_type"])
    return ranked.selectExpr(
        "row_key",
        *BY_CUSTOMER.key_columns,
        "position AS history_position",
        "status",
        "status_micros",
        "status_versions",
    )


def high_value_since(cells: DataFrame, since: datetime, min_amount: float) -> DataFrame:
    """Return by-customer rows whose latest amount is at least ``min_amount``.

    That amount must have been written at or after ``since``.
    """
    # Filtering by time first is safe: if any version passes the filter, the latest one does too.
    cell_filter = (is_column(AMOUNT) & written_in(since)) | is_column(CURRENCY)
    rows = current_rows(
        filter_by_layout(cells, BY_CUSTOMER).filter(cell_filter),
        {"amount": AMOUNT, "currency": CURRENCY},
        F.max(F.when(is_column(AMOUNT), F.col("ts_micros"))).alias("ts_micros"),
    )
    return (
        _with_numeric_amount(rows)
        .filter(F.col("amount") >= min_amount)
        .select(
            "row_key",
            key_piece(0).alias("customer_id"),
            "amount",
            "currency",
            "ts_micros",
        )
    )


def high_value_writes_since(
    cells: DataFrame, since: datetime, min_amount: float
) -> DataFrame:
    """Return every amount of at least ``min_amount`` written at or after ``since``.

    Includes versions that were later corrected.
    """
    return (
        filter_by_layout(cells, layouts.BY_TRANSACTION)
        .filter(is_column(AMOUNT) & written_in(since))
        .select(
            "row_key",
            "ts_micros",
            key_piece(0).alias("transaction_id"),
            key_piece(1).alias("customer_id"),
            decimal_value(F.col("cell_value")).alias("amount"),
        )
        .filter(F.col("amount") >= min_amount)
    )


def failed_payments(cells: DataFrame, payment_type: str) -> DataFrame:
    """Return payments of the given type that ever failed, with their error and current status."""
    columns = {
        "current_status": STATUS,
        "error_code": layouts.ERROR_CODE,
        "error_detail": layouts.ERROR_DETAIL,
    }
    matches_type = F.col("row_key").endswith(layouts.KEY_SEPARATOR + payment_type)
    failed_at = F.when(is_column(STATUS) & value_is("FAILED"), F.col("ts_micros"))
    rows = current_rows(
        filter_by_layout(cells, BY_CUSTOMER).filter(
            matches_type & is_column(*columns.values())
        ),
        columns,
        F.max(failed_at).alias("failed_micros"),
    )
    return rows.filter("failed_micros IS NOT NULL").select(
        "row_key",
        key_piece(0).alias("customer_id"),
        "failed_micros",
        "current_status",
        (F.col("current_status") == "FAILED").alias("still_failed"),
        "error_code",
        "error_detail",
    )


def payments_of_month(cells: DataFrame, month: str, payment_type: str) -> DataFrame:
    """Return payments of one type in ``month`` (yyyy-MM), with their latest amount and status."""
    month_cells = filter_by_layout(cells, BY_DATE).filter(
        key_matches(f"{month}-.*#{payment_type}#.*")
    )
    columns = {"amount": AMOUNT, "currency": CURRENCY, "status": STATUS}
    return _with_numeric_amount(current_rows(month_cells, columns)).select(
        "row_key",
        key_piece(0).alias("time_text"),
        key_piece(2).alias("customer_id"),
        *columns,
    )


def scan_ids_for_days(cells: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return payments in an inclusive date range from the ID-and-date layout.

    The row key starts with the ID, so a key range cannot narrow the scan.
    """
    day = F.substring(
        F.substring_index("row_key", layouts.KEY_SEPARATOR, -1), 1, len("yyyy-MM-dd")
    )
    range_cells = filter_by_layout(cells, layouts.BY_ID_DATE).filter(
        day.between(start_date.isoformat(), end_date.isoformat())
    )
    columns = {"customer_id": layouts.PARTY_ID, "status": STATUS, "amount": AMOUNT}
    rows = with_key_columns(current_rows(range_cells, columns), layouts.BY_ID_DATE)
    return _with_numeric_amount(rows).select(
        "row_key", "transaction_id", "time_text", *columns
    )


def flat_payments(cells: DataFrame) -> DataFrame:
    """Flatten the by-ID rows into a typed table.

    If the latest value cannot be parsed, the result is null rather than an older version.
    """
    columns = {
        "payment_type": layouts.PAYMENT_TYPE,
        "status": STATUS,
        "created_at": layouts.CREATED_AT,
        "amount": AMOUNT,
        "currency": CURRENCY,
        "customer_id": layouts.PARTY_ID,
        "account_info": layouts.ACCOUNT_INFO,
        "addenda": layouts.ADDENDA,
    }
    rows = _with_numeric_amount(
        current_rows(filter_by_layout(cells, layouts.BY_ID), columns)
    )
    return with_json_fields(rows, "account_info", ["account_id"]).select(
        "row_key",
        "payment_type",
        "status",
        parse_utc(F.col("created_at"), KEY_TIME_PATTERN).alias("created_at"),
        "amount",
        "currency",
        "customer_id",
        as_string(F.col("members")["account_id"]).alias("account_id"),
        array_length(F.col("addenda")).alias("addenda_count"),
    )


def legacy_payments(cells: DataFrame) -> DataFrame:
    """Parse legacy rows, combining the row key components with the two JSON cells.

    A missing or malformed cell is treated as an empty object.
    """
    rows = current_rows(
        filter_by_layout(cells, layouts.LEGACY),
        {
            "payment_json": layouts.LEGACY_PAYMENT,
            "details_json": layouts.LEGACY_DETAILS,
        },
    )
    payment_fields = ("payment_id", "amount", "currency", "status")
    rows = with_json_fields(rows, "payment_json", payment_fields, name="payment")
    rows = with_json_fields(rows, "details_json", name="details")
    payment = F.col("payment")
    details = F.col("details")
    is_malformed = (F.isnotnull("payment_json") & payment.isNull()) | (
        F.isnotnull("details_json") & details.isNull()
    )
    type_specific = F.transform_values(details, partial(as_text, F.col("details_json")))
    return rows.select(
        "row_key",
        key_piece(0).alias("customer_id"),
        key_piece(1).alias("key_date"),
        key_piece(2).alias("key_type"),
        as_string(payment["payment_id"]).alias("payment_id"),
        as_number(payment["amount"]).alias("amount"),
        as_string(payment["currency"]).alias("currency"),
        as_string(payment["status"]).alias("status"),
        F.coalesce(type_specific, F.create_map()).alias("type_specific"),
        is_malformed.alias("has_broken_json"),
    )
