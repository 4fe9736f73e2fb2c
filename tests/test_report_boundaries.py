"""Boundary tests for payment, run log and customer reports, with hand-computed expected results."""

import pytest

from tallyrail.plans import customers, run_logs, warehouse
from tests.builders import at, make_payment, write_tables
from tests.helpers import assert_same_rows, collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(
        spark, write_tables(tmp_path / query.__name__, **tables)
    )


def make_run_log_row(run_id, duration_ms, status="success", **overrides):
    fields = {"batch_id": 1, "query_type": "scan", "start_time": at(0), **overrides}
    return {
        "run_id": run_id,
        "execution_time_ms": duration_ms,
        "status": status,
        **fields,
    }


def make_benchmark_row(run_id, layout, matched_rows, error_text=None):
    outcome = {"matched_rows": matched_rows, "error_text": error_text}
    return {
        "run_id": run_id,
        "layout": layout,
        "filter_type": "key",
        "test_case": "t",
        **outcome,
    }


def test_last_minute_has_inclusive_start_and_no_upper_bound(run):
    boundary_payment = make_payment(
        payment_ts=at(60), amount=1.0, metadata='{"retry_count": "2", "region": 7}'
    )
    future_metadata = '{"retry_count": 1.5, "processing_time": "0.5", "channel": "Web"}'
    future_payment = make_payment(
        payment_ts=at(999), amount=4.0, status="failed", metadata=future_metadata
    )
    payments = [
        make_payment(payment_ts=at(59.999999)),
        boundary_payment,
        boundary_payment,
        future_payment,
    ]
    traffic_metrics = (3, 0.05, 2.0, 1.0, 4.0, 1, 1)
    status_metrics = (2, 0, 0, 100.0, 0.0, 0.0)
    expected = (*traffic_metrics, *status_metrics, 0.5, 2.0, "DEBIT", "USD", "Web", "")
    assert_same_rows(
        run(warehouse.monitor_last_minute, payments=payments).collect(), [expected]
    )


def test_empty_minute_has_zero_counts_and_null_percentages(run):
    actual = collect_sorted_rows(
        run(warehouse.monitor_last_minute, payments=[make_payment()])
    )
    assert actual == [(*[0] * 10, None, None, None, 0, 0, "", "", "", "")]


def test_gap_of_exactly_30_seconds_starts_new_session(run):
    payments = [
        make_payment(payment_ts=at(second)) for second in (100, 100, 129.5, 159.5)
    ]
    assert sorted(
        collect_sorted_rows(run(warehouse.traffic_sessions, payments=payments))
    ) == [
        (at(100), at(159.5), 3),
        (at(159.5), at(189.5), 1),
    ]


def test_suspect_edges_are_undirected_and_persist_after_status_change(run):
    edges = [
        ("T1", "a", "b", "FRAUD_SUSPECT"),
        ("T1", "a", "b", "FLAGGED_FOR_REVIEW"),
        ("T2", "Z", "b", "FLAGGED_FOR_REVIEW"),
        ("T2", "Z", "b", "COMPLETED"),
        ("T3", "c", "c", "FRAUD_SUSPECT"),
        ("T4", "b", "c", "fraud_suspect"),
    ]
    payments = [
        make_payment(txn_id, sender_account=src, receiver_account=dst, status=status)
        for txn_id, src, dst, status in edges
    ]
    actual = collect_sorted_rows(
        run(warehouse.suspect_account_groups, payments=payments)
    )
    assert actual == [
        ("Z", "Z", 3, 2),
        ("a", "Z", 3, 2),
        ("b", "Z", 3, 2),
        ("c", "c", 1, 1),
    ]


def test_slow_run_leaves_rolling_window_after_100_successes(run):
    log = [
        make_run_log_row(0, 101.0),
        make_run_log_row(0, 101.0),
        make_run_log_row(1, 999.0, "SUCCESS"),
        make_run_log_row(2, None),
    ]
    log += [make_run_log_row(run_id, 1.0) for run_id in range(3, 103)]
    result_df = run(run_logs.latency_rolling_100, query_log=log).filter(
        "run_id < 3 OR run_id > 100"
    )
    expected = [(0, 1, 101.0, 101.0), (101, 100, 2.0, 101.0), (102, 100, 1.0, 1.0)]
    assert collect_sorted_rows(result_df.drop("query_type")) == expected


def test_hourly_row_counts_and_latency_include_only_successful_runs(run):
    log = [
        *[make_run_log_row(1, 4.0, row_count=5, start_time=at(119))] * 2,
        make_run_log_row(2, None),
        make_run_log_row(3, 9.0, None, row_count=7, start_time=at(120)),
    ]
    expected = [
        (at(120 - 3600), "scan", 2, 0, 0.0, 2 / 3600, 5, 4.0, 4.0, 4.0),
        (at(120), "scan", 0, 1, 100.0, 1 / 3600, 0, None, None, None),
    ]
    assert_same_rows(
        run(run_logs.query_outcomes_by_hour, query_log=log).collect(), expected
    )


def test_latency_ties_rank_earlier_run_as_faster(run):
    timings = [(1, 2.0, None), (2, 2.0, "a"), (3, 5.0, "z"), (4, 5.0, "b")]
    log = [
        make_run_log_row(run_id, duration_ms, layout=layout)
        for run_id, duration_ms, layout in timings
    ]
    log += [
        make_run_log_row(5, 3.0, batch_id=2, layout="a"),
        make_run_log_row(6, 1.0, "failed", batch_id=3),
    ]
    assert collect_sorted_rows(
        run(run_logs.fastest_slowest_layout, query_log=log * 2)
    ) == [
        (1, 4, None, 2.0, "b", 5.0, 3.0),
        (2, 1, "a", 3.0, "a", 3.0, 0.0),
    ]


def test_empty_error_text_is_failure_in_filter_report_but_not_example_report(run):
    filter_runs = [
        make_benchmark_row(1, "a", None),
        make_benchmark_row(2, "a", 6),
        make_benchmark_row(3, "a", 9, ""),
        make_benchmark_row(4, "a", 9, "x"),
    ]
    filter_runs.append(make_benchmark_row(5, "b", None, "x"))
    assert collect_sorted_rows(
        run(run_logs.filter_effectiveness, filter_runs=filter_runs)
    ) == [
        ("a", "key", 4, 2, 50.0, 3.0, 6),
        ("b", "key", 1, 0, 0.0, 0.0, 0),
    ]
    assert collect_sorted_rows(
        run(run_logs.example_effectiveness, filter_runs=filter_runs)
    ) == [
        ("a", 4, 3, 75.0, 6.0, 3, "t", 9),
        ("b", 1, 0, 0.0, 0.0, 5, "t", 0),
    ]


def test_first_profile_is_used_even_with_null_fields(run):
    profile_rows = [
        (1, None, "Nobody"),
        (2, "CU1", None),
        (3, "CU1", "Ada"),
        (4, "CU10", "Bo"),
    ]
    profiles = [
        {"profile_id": n, "customer_id": key, "full_name": name}
        for n, key, name in profile_rows
    ]
    payments = [make_payment(customer_id=key) for key in ("CU1", "CU1", "cu1", None)]
    query = customers.payments_with_first_profile
    result_df = run(query, payments=payments, customer_profiles=profiles)
    assert (
        collect_sorted_rows(result_df, "customer_id", "profile_id", "full_name")
        == [("CU1", 2, None)] * 2
    )


def test_activities_keep_duplicates_skip_nulls_and_break_ties_by_byte_order(run):
    activities = [
        (1, "buy"),
        (1, "View"),
        (1, None),
        (2, None),
        (None, "buy"),
        (None, "buy"),
    ] * 2
    events = [
        {"user_id": user_id, "event_type": event_type}
        for user_id, event_type in activities
    ]
    customer_rows = [{"c_custkey": key, "c_name": "N"} for key in (1, 2)]
    activity_lists_df = run(
        customers.customers_with_activity_lists, customer=customer_rows, events=events
    )
    assert collect_sorted_rows(activity_lists_df) == [
        (1, "N", ["View", "View", "buy", "buy"], 4),
        (2, "N", [], 0),
    ]
    assert collect_sorted_rows(
        run(customers.user_activity_analysis, events=events)
    ) == [
        (None, 4, "buy", 12, "buy"),
        (1, 6, "View", 12, "buy"),
        (2, 2, None, 12, "buy"),
    ]
