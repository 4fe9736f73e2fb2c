"""Tests for cell filter composition and single-customer lookups."""

from datetime import datetime

import pytest

from tallyrail.layouts import BULK_LAYOUTS, BY_CUSTOMER
from tallyrail.operators import cell_filters as filters
from tallyrail.operators.cell_filters import Range, apply_filter
from tallyrail.operators.lookups import lookup_cells, scan_customer_transactions
from tallyrail.operators.store_rows import first_rows
from tallyrail.plans import store_scans
from tallyrail.sources.inputs import read_table
from tests.builders import make_cell, make_dataframe
from tests.helpers import physical_plan, collect_sorted_rows

CELLS = [
    make_cell("a", "header:status", "PENDING", 1),
    make_cell("a", "header:status", "FAILED", 2),
    make_cell("a", "header:status", "COMPLETED", 3),
    make_cell("a", "amount_info:value", "9.5", 1),
    make_cell("ab", "header:status", "REVERSED", 1),
    make_cell("ab", "amount_info:value", "1000.0", 1),
    make_cell("b", "notes:text", "none", 1),
]
ALL_CELL_VALUES = " ".join(cell["cell_value"] for cell in CELLS)


def filter_cases():
    """Return pairs of a filter and its expected cell values (space-separated)."""
    failed_filter = filters.value_is("FAILED")
    latest_filter = filters.newest_versions()
    amount_filter = filters.family_is("amount_info")
    return [
        (filters.pass_all(), ALL_CELL_VALUES),
        (filters.chain_filters(), ALL_CELL_VALUES),
        (filters.block_all(), ""),
        (filters.union(), ""),
        (filters.key_is("b", "c"), "none"),
        (filters.key_in(Range("a", "b", include_start=False)), "REVERSED 1000.0"),
        (filters.chain_filters(amount_filter, filters.value_in(Range("500"))), "9.5"),
        (filters.amount_in(Range(500)), "1000.0"),
        (filters.chain_filters(failed_filter, latest_filter), "FAILED"),
        (filters.chain_filters(latest_filter, failed_filter), ""),
        (filters.union(amount_filter, filters.page_of_row(limit=1)), "9.5 1000.0 none"),
        (filters.page_of_row(offset=2), "FAILED PENDING"),
        (filters.page_of_row(offset=1, limit=1), "COMPLETED REVERSED"),
        (filters.page_of_row(limit=0), ""),
        (filters.conditional_filter(failed_filter, amount_filter), "9.5"),
        (
            filters.conditional_filter(failed_filter, latest_filter, amount_filter),
            "COMPLETED 9.5 1000.0",
        ),
        (
            filters.conditional_filter(
                filters.chain_filters(latest_filter, failed_filter), filters.pass_all()
            ),
            "",
        ),
        (
            filters.conditional_filter(
                amount_filter, filters.block_all(), filters.pass_all()
            ),
            "none",
        ),
    ]


@pytest.fixture
def cells(spark):
    return make_dataframe(spark, "payment_cells", CELLS)


def test_filters_compose(cells):
    for case_index, (cell_filter, expected) in enumerate(filter_cases()):
        actual = [
            value
            for (value,) in collect_sorted_rows(
                apply_filter(cells, cell_filter), "cell_value"
            )
        ]
        assert actual == sorted(expected.split()), f"case {case_index}"


def test_labelled_union_lists_all_matching_branches(cells):
    branches = {
        "first": filters.page_of_row(limit=1),
        "big": filters.amount_in(Range(500)),
    }
    labelled_df = apply_filter(cells, filters.labelled_union(branches))
    assert dict(collect_sorted_rows(labelled_df, "cell_value", "labels")) == {
        "9.5": ["first"],
        "1000.0": ["big", "first"],
        "none": ["first"],
    }


def test_first_rows_returns_all_cells_of_each_row(cells):
    assert collect_sorted_rows(first_rows(cells, 2).groupBy("row_key").count()) == [
        ("a", 4),
        ("ab", 2),
    ]


def test_filters_reject_negative_arguments(spark):
    for filter_factory in (
        filters.row_sample,
        filters.newest_versions,
        filters.page_of_row,
    ):
        with pytest.raises(ValueError):
            filter_factory(-1)


@pytest.mark.parametrize(
    "query, arguments, pushed",
    [
        (store_scans.cells_key_prefix, (), "StringStartsWith(row_key,CU1001)"),
        (
            store_scans.cells_key_pattern,
            (["CU1#20[0-9]+.*"],),
            "StringStartsWith(row_key,CU1#20)",
        ),
        (store_scans.cells_key_ranges, (), "GreaterThanOrEqual(row_key,2024-03-01)"),
        (store_scans.cells_problem_values, (), "EqualTo(cell_value,FAILED)"),
        (store_scans.cells_time_ranges, (), "GreaterThanOrEqual(ts_micros,"),
    ],
)
def test_predicates_are_pushed_down_to_scan(
    spark, setting, sample_dir, query, arguments, pushed
):
    setting("spark.sql.maxMetadataStringLength", "5000")
    plan = physical_plan(query(spark, sample_dir, *arguments))
    assert pushed in plan[plan.index("PushedFilters") :]
    assert "Exchange" not in plan


@pytest.mark.parametrize("layout", BULK_LAYOUTS, ids=lambda layout: layout.name)
def test_customer_scan_matches_request_lookup(spark, sample_dir, layout):
    cells_df = read_table(spark, sample_dir, "payment_cells")
    start = datetime(2023, 9, 1)
    end = datetime(2024, 3, 20)
    types = ["ACH", "WIRE"]
    request = {
        "request_id": 1,
        "query_type": layout.name,
        "customer_id": "CU1001",
        "transaction_types": types,
        "start_date": start.isoformat(),
        "end_date": end.isoformat(),
    }
    expected_df = lookup_cells(
        make_dataframe(spark, "lookup_requests", [request]), cells_df, [layout]
    )
    actual = collect_sorted_rows(
        scan_customer_transactions(cells_df, layout, "CU1001", start, end, types)
    )
    assert actual and actual == collect_sorted_rows(expected_df.drop("request_id"))


def test_customer_scan_includes_end_time_and_matches_exact_id(spark):
    keys = (
        "C1#2024-03-15T10:00:00#ACH",
        "C1#2024-03-15T10:00:01#ACH",
        "C10#2024-03-15T09:00:00#ACH",
    )
    rows = [
        make_cell(key, "header:status", "PENDING", layout="by_customer") for key in keys
    ]
    cells_df = make_dataframe(spark, "payment_cells", rows)
    result_df = scan_customer_transactions(
        cells_df, BY_CUSTOMER, "C1", end=datetime(2024, 3, 15, 10)
    )
    assert collect_sorted_rows(result_df, "row_key") == [keys[:1]]
