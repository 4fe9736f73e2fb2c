"""Tests that reads are pruned to the required files, key ranges and state."""

import re
from datetime import date

import pytest

from tallyrail.jobs import bulk_load
from tallyrail.layouts import BY_CUSTOMER, BY_DATE
from tallyrail.operators.lookups import prune_cells_for_requests
from tallyrail.operators.synthesis import synthesize_records
from tallyrail.plans import lookups, store_reports
from tallyrail.session import overridden
from tallyrail.sources.inputs import read_table
from tallyrail.sources.state import StateTable, window_range_filter
from tallyrail.sources.tables import warehouse_table
from tests.builders import (
    at,
    make_cell,
    make_dataframe,
    make_payment,
    make_request,
    write_tables,
)
from tests.helpers import physical_plan, collect_sorted_rows

DATE_RANGE = {"first_day": date(2024, 3, 2), "last_day": date(2024, 3, 3)}
SECONDS_PER_DAY = 86_400


@pytest.fixture(autouse=True)
def show_whole_filters(setting):
    setting("spark.sql.maxMetadataStringLength", "10000")


@pytest.fixture
def four_days(tmp_path):
    timestamps = [
        f"2024-03-0{day}T{'23:59:59' if day % 2 else '00:00:00'}"
        for day in (1, 2, 3, 4)
    ]
    cells = [
        make_cell(
            row_key, "payment_header:payment_id", f"P{ts}{payment_type}", layout=layout
        )
        for ts in timestamps
        for payment_type in ("ACH", "WIRE")
        for customer_id in ("CU1", "CU10")
        for layout, row_key in (
            ("by_date", f"{ts}#{payment_type}#{customer_id}"),
            ("by_customer", f"{customer_id}#{ts}#{payment_type}"),
        )
    ]
    return write_tables(tmp_path, payment_cells=cells)


def pushed_filters(df):
    return " ".join(re.findall(r"PushedFilters: (.*?), ReadSchema", physical_plan(df)))


def test_daily_reports_push_down_date_range(spark, four_days):
    activity_df = store_reports.daily_active_customers(spark, four_days, **DATE_RANGE)
    assert collect_sorted_rows(activity_df) == [
        (day, 2, 4) for day in DATE_RANGE.values()
    ]
    volumes_df = store_reports.payment_type_volumes(
        spark, four_days, **DATE_RANGE, types=["WIRE"]
    )
    assert collect_sorted_rows(volumes_df, "payment_date", "payment_type") == [
        (d, "WIRE") for d in DATE_RANGE.values()
    ]
    for report_df in (activity_df, volumes_df):
        assert "GreaterThanOrEqual(row_key,2024-03-02)" in pushed_filters(report_df)
        assert "LessThan(row_key,2024-03-04)" in pushed_filters(report_df)


def test_customer_date_range_is_pushed_down_as_key_range(spark, four_days):
    report_df = store_reports.customer_daily_by_type(
        spark, four_days, "CU1", **DATE_RANGE, types=["ACH"]
    )
    expected = [("CU1", day, "ACH") for day in DATE_RANGE.values()]
    assert (
        collect_sorted_rows(report_df, "customer_id", "payment_date", "payment_type")
        == expected
    )
    assert "LessThan(row_key,CU1#2024-03-04)" in pushed_filters(report_df)
    assert (
        store_reports.customer_daily_by_type(spark, four_days, **DATE_RANGE).count()
        == 8
    )
    assert "(row_key,CU1001#2024-01-02" in pushed_filters(
        lookups.lookup_customer_range(spark, four_days)
    )


def test_scan_is_pruned_to_request_key_bounds(spark, four_days):
    time_range = {"start": "2024-03-02T00:00:00", "end": "2024-03-03T23:59:59"}
    requests_df = make_dataframe(
        spark,
        "lookup_requests",
        [make_request(1, **time_range), make_request(2, "by_date", **time_range)],
    )
    cells_df = read_table(spark, four_days, "payment_cells")
    pruned_df = prune_cells_for_requests(requests_df, cells_df, [BY_CUSTOMER, BY_DATE])
    assert collect_sorted_rows(pruned_df.groupBy("layout").count()) == [
        ("by_customer", 4),
        ("by_date", 8),
    ]
    assert "GreaterThanOrEqual(row_key,CU1#2024-03-02T00:00:00)" in pushed_filters(
        pruned_df
    )


def test_compacted_table_preserves_rows_and_skips_committed_loads(spark, tmp_path):
    payments_df = make_dataframe(
        spark,
        "payments",
        [make_payment(), make_payment(), make_payment(payment_ts=at(SECONDS_PER_DAY))],
    )
    source, compacted, recompacted = (
        warehouse_table(spark, tmp_path / name) for name in ("old", "new", "newer")
    )
    for load_id in ("first", "second"):
        source.append(payments_df, load_id)
    compacted.absorb(source)
    compacted.absorb(source)
    assert (
        collect_sorted_rows(compacted.read()) == collect_sorted_rows(source.read())
        and len(compacted.loads()) == 1
    )

    reopened = warehouse_table(spark, tmp_path / "new")
    assert not reopened.append(payments_df, "second") and reopened.append(
        payments_df, "third"
    )
    recompacted.absorb(reopened)
    assert (
        not recompacted.append(payments_df, "first") and recompacted.read().count() == 9
    )
    with pytest.raises(FileExistsError):
        recompacted.absorb(source)


def test_late_row_reads_state_only_for_affected_windows(spark, tmp_path):
    table = StateTable(spark, tmp_path, "minute timestamp", ["minute"])
    history = [(at(second),) for second in range(-3 * SECONDS_PER_DAY, 0, 60)]
    for batch_id in (0, 1):
        table.upsert(
            spark.createDataFrame(history[batch_id::2], table.schema), batch_id
        )
    affected_windows = [(at(-3 * SECONDS_PER_DAY),), (at(-60),)]
    window_starts_df = spark.createDataFrame(affected_windows, table.schema)
    pruned_df = table.read().filter(window_range_filter("minute", window_starts_df, 60))
    assert collect_sorted_rows(pruned_df) == affected_windows
    assert "GreaterThanOrEqual(minute" in pushed_filters(pruned_df)


def test_config_is_restored_after_nested_overrides(spark):
    key = "spark.sql.parquet.outputTimestampType"
    original_value = spark.conf.get(key)
    with overridden(spark, key, "TIMESTAMP_MILLIS"):
        with overridden(spark, key, "TIMESTAMP_MILLIS"):
            pass
        assert spark.conf.get(key) == "TIMESTAMP_MILLIS"
    assert spark.conf.get(key) == original_value
