"""Test ties, nulls and range bounds in lookups and store reports against hand-computed results."""

from datetime import UTC, date, datetime

import pytest

from tallyrail.plans import customers, lookups, store_reports, warehouse
from tests.builders import at, make_cell, make_payment, make_request, write_tables
from tests.helpers import collect_sorted_rows

NOW = int(datetime(2024, 4, 1, tzinfo=UTC).timestamp()) * 10**6
HOUR = 3_600 * 10**6
BEFORE, FIRST, LAST, AFTER = (f"2024-03-15T10:00:0{second}" for second in range(4))
TIME_RANGE = {"start": FIRST, "end": LAST}
ID, TYPE, STATUS = (
    f"payment_header:{name}" for name in ("payment_id", "payment_type", "status")
)
AMOUNT = "amount_info:value"
CURRENCY = "amount_info:currency"
PARTY = "party_info:originator:party_id"
CREATED = "payment_header:created_at"


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, cells=(), requests=(), **tables):
        query_dir = tmp_path / query.__name__
        data_dir = write_tables(
            query_dir, payment_cells=cells, lookup_requests=requests, **tables
        )
        return query(spark, data_dir)

    return run_query


def make_layout_cells(layout, *cell_args):
    return [{**make_cell(*args), "layout": layout} for args in cell_args]


def test_key_lookups_use_inclusive_bounds_and_literal_matching(run):
    ach_key, wire_key = f"CU1#{FIRST}#ACH", f"CU1#{LAST}#WIRE"
    unmatched_keys = (
        f"CU1#{BEFORE}#ACH",
        f"CU1#{AFTER}#ACH",
        f"CU10#{FIRST}#ACH",
        f"{ach_key}#x",
        ach_key.lower(),
    )
    requests = [
        make_request(1, **TIME_RANGE),
        make_request(2, **TIME_RANGE, types=[]),
        make_request(3, **TIME_RANGE, types=["ACH", "ACH", None, "wire"]),
        make_request(3, **TIME_RANGE, types=["ACH", "ACH", None, "wire"]),
        make_request(4, **TIME_RANGE, types=[None]),
        make_request(5, start=LAST, end=FIRST),
        make_request(6, customer_id="CU.", **TIME_RANGE),
        make_request(7, start="2024-02-30T00:00:00"),
    ]
    cells = make_layout_cells(
        "by_customer",
        *((key, STATUS, "PENDING") for key in (ach_key, wire_key, *unmatched_keys)),
    )
    actual = collect_sorted_rows(
        run(lookups.serve_lookup_requests, cells, requests), "request_id", "row_key"
    )
    assert actual == [
        (1, ach_key),
        (1, wire_key),
        (2, ach_key),
        (2, wire_key),
        (3, ach_key),
        (3, ach_key),
    ]


def test_cell_value_lookups_filter_on_latest_versions(run):
    cells = [
        *(make_cell(key, CREATED, FIRST) for key in ("moved", "retyped", "untyped")),
        *(
            make_cell(key, PARTY, "CU1")
            for key in ("moved", "retyped", "untyped", "timeless")
        ),
        make_cell("moved", PARTY, "CU2", 2),
        make_cell("retyped", TYPE, "ACH"),
        make_cell("retyped", TYPE, "RTP", 2),
    ]
    types_by_request = {1: None, 2: ["ACH"], 3: ["RTP"]}
    requests = [
        make_request(request_id, "by_id", **TIME_RANGE, types=types)
        for request_id, types in types_by_request.items()
    ]
    grouped = run(lookups.lookup_by_cell_values, cells, requests).groupBy(
        "request_id", "row_key"
    )
    assert collect_sorted_rows(grouped.count()) == [
        (1, "retyped", 4),
        (1, "untyped", 2),
        (3, "retyped", 4),
    ]


def test_transaction_lookups_return_historical_type_cells_but_latest_state(run):
    key = f"P1#CU1#{LAST}"
    versions = [
        (TYPE, "ACH", 1),
        (TYPE, "RTP", 2),
        (AMOUNT, "5", 1),
        (AMOUNT, "7.5", 2),
    ]
    cells = make_layout_cells(
        "by_transaction", *((key, *version) for version in versions)
    )
    types_by_request = {1: ["ACH"], 2: ["RTP"]}
    requests = [
        make_request(request_id, "by_transaction", **TIME_RANGE, types=types)
        for request_id, types in types_by_request.items()
    ]
    type_cells_df = run(lookups.lookup_by_transaction_keys, cells, requests)
    assert collect_sorted_rows(type_cells_df) == [
        (1, key, "P1", "ACH", 1),
        (2, key, "P1", "RTP", 2),
    ]
    states_df = run(lookups.lookup_payment_states, cells, requests)
    assert collect_sorted_rows(states_df) == [(2, key, "P1", "RTP", 7.5, None)]


def test_batch_lookups_deduplicate_ids_and_match_exactly(run):
    cells = [
        make_cell("P10", AMOUNT, "5"),
        make_cell("P10", AMOUNT, "1e3", 2),
        make_cell("P10", STATUS, "FAILED"),
    ]
    requests = [
        make_request(1, "batch", ids=["P10", "P1", None, "P10"]),
        make_request(2, "batch", ids=[]),
    ]
    assert collect_sorted_rows(
        run(lookups.lookup_transaction_batches, cells, requests)
    ) == [
        (1, "P1", False, 0, None, None, None),
        (1, "P10", True, 3, "FAILED", None, None),
    ]
    details_df = run(lookups.lookup_payment_details, cells, requests)
    assert collect_sorted_rows(details_df, "request_id", "cell_value") == [
        (1, "1e3"),
        (1, "5"),
        (1, "FAILED"),
    ]


def test_recent_periods_include_start_and_end_dates(run):
    days = ("02-29", "03-01", "03-23", "03-24", "03-31", "03-32", "04-01")
    cells = make_layout_cells(
        "by_date", *((f"2024-{day}T23:59:59#ACH#CU1", ID, "P") for day in days)
    )
    assert collect_sorted_rows(run(store_reports.recent_period_counts, cells)) == [
        ("last_7_days", date(2024, 3, 24), date(2024, 3, 31), 2, 1),
        ("month_to_date", date(2024, 3, 1), date(2024, 3, 31), 4, 1),
    ]


def test_volumes_include_missing_amounts_and_multi_payment_days_count_distinct_ids(run):
    key1, key2, key3 = (f"{FIRST}#ACH#CU{number}" for number in (1, 2, 3))
    cells = make_layout_cells(
        "by_date",
        *(
            (key1, AMOUNT, "-4"),
            (key2, AMOUNT, "9"),
            (key2, AMOUNT, "?", 2),
            (key3, CURRENCY, "EUR"),
        ),
        *((key1, ID, "P1"), (key1, ID, "P2", 2), (key2, ID, "P3"), (key2, ID, "P3", 2)),
    )
    day = date(2024, 3, 15)
    assert collect_sorted_rows(run(store_reports.payment_type_volumes, cells)) == [
        (day, "ACH", "", 2, 1, -4.0, -4.0),
        (day, "ACH", "EUR", 1, 0, None, None),
    ]
    multi_payment_df = run(store_reports.multi_payment_customer_days, cells)
    assert collect_sorted_rows(multi_payment_df) == [(day, "CU1", 2, ["ACH"])]


def test_high_value_threshold_and_window_start_are_inclusive(run):
    start = NOW - 30 * 24 * HOUR
    cells = make_layout_cells(
        "by_customer",
        ("exact", AMOUNT, "10000", start),
        ("ahead#x", AMOUNT, "20000", NOW + HOUR),
        ("low", AMOUNT, "9999.99", start),
        ("old", AMOUNT, "20000", start - 1),
        ("corrected", AMOUNT, "20000", start),
        ("corrected", AMOUNT, "20", start + 1),
    )
    actual = collect_sorted_rows(
        run(store_reports.high_value_last_30_days, cells), "customer_id", "currency"
    )
    assert actual == [("ahead", None), ("exact", None)]


def test_recent_large_payments_include_superseded_amounts(run):
    versions = [("50000", NOW - HOUR - 1), ("50000", NOW - HOUR), ("49999.99", NOW)]
    cells = make_layout_cells(
        "by_transaction", *(("P1", AMOUNT, *version) for version in versions)
    )
    actual = collect_sorted_rows(run(store_reports.recent_large_payments, cells))
    assert actual == [("P1", NOW - HOUR, "P1", None, 50_000.0)]


def test_past_failures_are_reported_and_history_breaks_ties_by_type(run):
    ach_key, wire_key, padded_status_key = (
        f"CU1#{LAST}#ACH",
        f"CU1#{LAST}#WIRE",
        f"CU1#{FIRST}#ACH",
    )
    statuses = [
        (ach_key, STATUS, "FAILED", 1),
        (ach_key, STATUS, "FAILED", 2),
        (ach_key, STATUS, "PENDING", 3),
    ]
    cells = make_layout_cells(
        "by_customer",
        *statuses,
        (wire_key, ID, "P2"),
        (padded_status_key, STATUS, "FAILED "),
    )
    failed_rows = collect_sorted_rows(run(store_reports.failed_ach_payments, cells))
    assert failed_rows == [(ach_key, "CU1", 2, "PENDING", False, None, None)]
    history_df = run(store_reports.customer_history_latest_status, cells)
    actual = collect_sorted_rows(
        history_df, "history_position", "row_key", "status", "status_versions"
    )
    assert actual == [
        (1, padded_status_key, "FAILED ", 1),
        (2, ach_key, "PENDING", 3),
        (3, wire_key, None, 0),
    ]


def test_filter_suite_compares_bytewise_and_excludes_window_end(run):
    cells = [
        make_cell("CU1001#ACH", AMOUNT, "9", NOW - HOUR),
        make_cell("CU10011#ACH", AMOUNT, "10.00", NOW),
        make_cell("CU10011#ACH", STATUS, "FAILED", NOW - HOUR - 1),
    ]
    report_df = run(store_reports.filter_suite_report, cells)
    actual = dict(
        collect_sorted_rows(
            report_df.filter("layout = 'by_id'"), "test_case", "matched_cells"
        )
    )
    expected = {
        "key_customer": 1,
        "value_high": 2,
        "value_micro": 1,
        "union": 2,
        "skip_first": 1,
    }
    assert actual.items() >= {**expected, "last_hour": 1, "last_day": 2}.items()
    assert report_df.count() == 80


def test_error_rates_break_ties_bytewise_and_are_null_without_payments(run):
    errors = [
        {
            "error_type": "parse",
            "error_message": message,
            "raw_data": "x",
            "error_ts": at(second),
        }
        for message, second in (("a", 0), ("B", 119), ("c", 120))
    ]
    rates_df = run(
        warehouse.daily_error_rates,
        payment_errors=errors,
        payments=[make_payment()] * 4,
    )
    assert collect_sorted_rows(rates_df) == [
        (date(2024, 3, 31), "parse", 2, 1, "B", 4, 500.0),
        (date(2024, 4, 1), "parse", 1, 1, "c", 0, None),
    ]


def test_activity_counts_keep_customers_without_events(run):
    customer_rows = [{"c_custkey": key, "c_name": "N"} for key in (1, 2)]
    events = [{"user_id": user_id, "event_type": "view"} for user_id in (1, 1, 3)]
    counts_df = run(
        customers.customer_activity_counts, customer=customer_rows, events=events
    )
    assert collect_sorted_rows(counts_df) == [(1, "N", "view", 2), (2, "N", None, 0)]
