"""Worked examples small enough to verify by hand. All names are fictional."""

import pytest

from tallyrail.plans import (
    customers,
    run_logs,
    store_jobs,
    store_reports,
    streams,
    warehouse,
)
from tallyrail.schemas import TABLES
from tests.builders import (
    START,
    at,
    make_cell,
    flat_payload,
    make_message,
    make_payment,
    make_record,
    write_tables,
)
from tests.helpers import collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on tables whose rows are given as dicts or as tuples in schema order."""

    def row_to_dict(table, row):
        return (
            row
            if isinstance(row, dict)
            else dict(zip(TABLES[table].names, row, strict=True))
        )

    def run_query(query, **tables):
        rows_by_table = {
            table: [row_to_dict(table, row) for row in rows]
            for table, rows in tables.items()
        }
        return query(spark, write_tables(tmp_path, **rows_by_table))

    return run_query


def test_even_squares_are_repeated_and_indexed(run):
    line_items = [(1, line_number, None, None) for line_number in range(1, 6)]
    actual = collect_sorted_rows(
        run(customers.square_repeat_and_index, lineitem=line_items), "line_text"
    )
    assert actual == [
        (f"Index {i}: {square}",) for i, square in enumerate([4, 16, 16, 16, 16])
    ]


def test_word_count_lowercases_words(run):
    counts_df = run(
        customers.word_count,
        documents=[(1, "Rent due"), (2, " rent  PAID"), (3, "Paid")],
    )
    assert collect_sorted_rows(counts_df) == [("due", 1), ("paid", 2), ("rent", 2)]


def test_profiles_require_name_and_positive_age(run):
    profiles = [
        (1, "CU1", " Ines ", "+41", "Ines@Example.TEST "),
        (2, "CU2", "Omar", "30", None),
        (3, "CU3", " ", "30", "x@example.test"),
        (4, "CU4", "Pia", "thirty", "y@example.test"),
    ]
    assert collect_sorted_rows(
        run(customers.clean_customer_profiles, customer_profiles=profiles)
    ) == [
        (1, "CU1", "Ines", 41, "ines@example.test"),
        (2, "CU2", "Omar", 30, ""),
    ]


def test_cogroup_keeps_keys_from_both_sides(run):
    tables = {
        "customer": [(1, "Ines"), (3, "Omar")],
        "orders": [(12, 1), (11, 1), (13, 2)],
    }
    assert collect_sorted_rows(run(customers.cogroup_customer_orders, **tables)) == [
        (1, "Ines", [11, 12], 2),
        (2, "Unknown", [13], 1),
        (3, "Omar", [], 0),
    ]


def test_related_orders_are_counted_per_product(run):
    line_items = [(order_key, 1, order_key % 3, 1.0) for order_key in range(20)]
    counts_df = run(customers.related_order_counts, lineitem=line_items).drop(
        "l_orderkey", "l_linenumber"
    )
    assert collect_sorted_rows(counts_df.distinct()) == [
        (0, 7, 6),
        (1, 7, 6),
        (2, 6, 5),
    ]


def test_latency_statistics_are_equal_for_identical_runs(run):
    log = [
        (i, 1, "daily", "by_id", START, 100.0, 10, "success", None) for i in range(5)
    ]
    report_df = run(run_logs.latency_report, query_log=log)
    assert collect_sorted_rows(report_df) == [("daily", 5, 5, 0, *[100.0] * 7)]


def test_record_is_stored_under_one_row_key_per_layout(run):
    cells_df = run(store_jobs.bulk_load_layouts, payment_records=[make_record(1)])
    assert dict(collect_sorted_rows(cells_df, "layout", "row_key")) == {
        "by_customer": "CU1#2024-03-15T10:00:00#ACH",
        "by_date": "2024-03-15T10:00:00#ACH#CU1",
        "by_transaction": "P1#CU1#2024-03-15T10:00:00",
        "by_id": "P1",
        "by_id_date": "P1#2024-03-15T10:00:00",
    }


def test_count_trigger_fires_early_pane_every_ten_payments(run):
    panes_df = run(streams.stream_count_panes, payments=[make_payment()] * 23)
    assert collect_sorted_rows(panes_df) == [
        (START, 0, 10, True),
        (START, 1, 10, True),
        (START, 2, 3, False),
    ]


def test_timed_pane_starts_at_first_message_and_is_capped_at_window_end(run):
    messages = [
        make_message(second, flat_payload(), at(second)) for second in (1, 5, 6, 27)
    ]
    assert collect_sorted_rows(
        run(streams.stream_early_panes, payment_messages=messages)
    ) == [
        (START, 0, at(1), at(6), True, 2),
        (START, 1, at(6), at(11), True, 1),
        (START, 2, at(27), at(30), False, 1),
    ]


def test_monitor_polls_count_payment_for_one_minute(run):
    polls_df = run(warehouse.monitor_poll_series, payments=[make_payment()])
    expected = [(at(second), 1, 0) for second in range(5, 65, 5)] + [(at(65), 0, -1)]
    assert (
        collect_sorted_rows(polls_df, "poll_time", "records_last_minute", "new_records")
        == expected
    )


def test_date_prefixed_row_key_causes_write_hotspot(run):
    cells = [
        make_cell(key, "amount_info:value", "1", day * 86_400_000_000, layout)
        for day in range(16)
        for payer in range(16)
        for layout, key in (
            ("by_date", f"{day}#{payer}"),
            ("by_customer", f"{payer}#{day}"),
        )
    ]
    hotspots_df = run(store_reports.layout_write_hotspots, payment_cells=cells)
    assert set(collect_sorted_rows(hotspots_df, "layout", "busiest_pct")) == {
        ("by_date", 100.0),
        ("by_customer", 6.25),
    }
