"""Boundary tests for cell store scans and inventories, with hand-computed expected results."""

import pytest

from tallyrail.plans import store_jobs, store_reports, store_scans
from tests.builders import make_cell, write_tables
from tests.helpers import collect_sorted_rows

ID = "payment_header:payment_id"
STATUS = "payment_header:status"
TYPE = "payment_header:payment_type"
CREATED = "payment_header:created_at"
AMOUNT = "amount_info:value"
PARTY = "party_info:originator:party_id"
NOTE = "metadata:note"
LAST_HOUR = 1_711_926_000 * 10**6


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, cells: query(
        spark, write_tables(tmp_path, payment_cells=cells)
    )


def named(value):
    return getattr(value, "__name__", "")


@pytest.mark.parametrize(
    ("query", "kept", "dropped"),
    [
        (
            store_scans.cells_family_qualifier_pattern,
            "payment_:status payment_info:amount_due amount_info:currency",
            "amount_info:values amount_infos:value processing_info:status Payment_x:status",
        ),
        (
            store_scans.cells_column_range,
            f"{CREATED} {STATUS} payment_header:updated_at",
            "payment_header:created payment_header:updated_at_ payment_header:Status other:status",
        ),
        (
            store_scans.cells_column_projection,
            f"{AMOUNT} amount_info:any {PARTY} {STATUS} audit:any",
            f"party_info:originator {STATUS}_history Audit:any payment_info:value",
        ),
        (
            store_scans.cells_strip_values,
            f"{PARTY} accounts:sender",
            f"{AMOUNT} account:sender",
        ),
    ],
    ids=named,
)
def test_column_filters_match_full_names(run, query, kept, dropped):
    result_df = run(
        query, [make_cell("P1", column, "x") for column in f"{kept} {dropped}".split()]
    )
    names = map(":".join, collect_sorted_rows(result_df, "column_family", "qualifier"))
    assert sorted(names) == sorted(kept.split())


def test_strip_values_preserves_cell_versions(run):
    cells = [make_cell("P1", PARTY, "CU1", 1), make_cell("P1", PARTY, "CU2", 2)]
    result_df = run(store_scans.cells_strip_values, cells)
    assert collect_sorted_rows(result_df, "cell_value", "ts_micros") == [
        ("", 1),
        ("", 2),
    ]


def test_value_range_compares_bytes(run):
    in_range = ["500", "61,204.50", "9.5", "9999"]
    out_of_range = ["50", "1000.0", "9999.5", "None", ""]
    cells = [make_cell(value, AMOUNT, value) for value in in_range + out_of_range] + [
        make_cell("P1", NOTE, "600")
    ]
    result_df = run(store_scans.cells_chained_byte_range, cells)
    assert sorted(row.cell_value for row in result_df.collect()) == in_range


def test_amount_bands_use_inclusive_numeric_bounds(run):
    values = (
        "-0.01",
        "0",
        "10.00",
        "10.01",
        "9999.99",
        "10000",
        "1e5",
        "5.",
        "5\n",
        " 5",
    )
    result_df = run(
        store_scans.cells_amount_bands,
        [make_cell(value, AMOUNT, value) for value in values],
    )
    assert dict(collect_sorted_rows(result_df, "amount", "band")) == {
        0: "micro",
        10: "micro",
        1e4: "high_value",
    }


def test_cell_is_returned_once_with_all_matching_labels(run):
    cells = [
        make_cell("both", AMOUNT, "50000", LAST_HOUR),
        make_cell("neither", AMOUNT, "49999.99", LAST_HOUR - 1),
        make_cell("note", NOTE, "FLAGGED_FOR_REVIEW"),
        make_cell("number", NOTE, "50000"),
        make_cell("padded", STATUS, "FLAGGED_FOR_REVIEW "),
    ]
    actual = collect_sorted_rows(
        run(store_scans.cells_high_value_or_flagged, cells), "row_key", "labels"
    )
    assert actual == [("both", ["high_value", "recent"]), ("note", ["flagged"])]


@pytest.mark.parametrize(
    ("query", "column", "hit", "miss", "if_hit", "otherwise"),
    [
        (
            store_scans.cells_detail_if_high_value,
            AMOUNT,
            "50000",
            "49999.9",
            None,
            "value type",
        ),
        (
            store_scans.cells_detail_if_failed,
            STATUS,
            "FAILED",
            "failed",
            "errors",
            "status type",
        ),
        (
            store_scans.cells_detail_if_premium,
            ID,
            "PREMIUM_CUSTOMER",
            "PREMIUM",
            None,
            "type",
        ),
        (
            store_scans.cells_rows_if_fraud_suspect,
            STATUS,
            "FRAUD_SUSPECT",
            "FRAUD",
            None,
            "",
        ),
    ],
    ids=named,
)
def test_older_version_satisfies_condition_for_its_row_only(
    run, query, column, hit, miss, if_hit, otherwise
):
    common_specs = [
        (column, miss, 2),
        (NOTE, "x", 1),
        ("any:type", "x", 1),
        ("any:errors", "x", 1),
    ]
    cells = [
        make_cell("P1", *spec, layout)
        for spec in common_specs
        for layout in ("by_id", "by_date")
    ]
    actual = collect_sorted_rows(
        run(query, [*cells, make_cell("P1", column, hit, 1)]), "layout", "qualifier"
    )
    all_qualifiers = {cell["qualifier"] for cell in cells}
    by_id_qualifiers = {name for layout, name in actual if layout == "by_id"}
    assert by_id_qualifiers == (set(if_hit.split()) if if_hit else all_qualifiers)
    assert {name for layout, name in actual if layout == "by_date"} == set(
        otherwise.split()
    )


def test_pagination_counts_all_versions_newest_first(run):
    versions = (make_cell("P1", "a:x", "v", ts) for ts in range(1, 13))
    cells = [*versions, make_cell("P1", "B:y", "v"), make_cell("single", NOTE, "v")]
    actual = collect_sorted_rows(
        run(store_scans.cells_page_per_row, cells), "cell_position", "ts_micros"
    )
    assert sorted(actual) == list(zip(range(2, 12), range(12, 2, -1), strict=True))


MIXED_WRITES = [
    make_cell("P1", "a:x", "old", 1),
    make_cell("P1", "a:x", "", 2),
    make_cell("P1", "a1:x", "v", 9),
]


def test_assembled_row_uses_latest_value_per_column(run):
    actual = collect_sorted_rows(run(store_reports.assemble_store_rows, MIXED_WRITES))
    assert actual == [("by_id", "P1", {"a": {"x": ""}, "a1": {"x": "v"}}, 2)]


def test_inventory_sorts_columns_by_full_name(run):
    actual = collect_sorted_rows(run(store_reports.row_column_inventory, MIXED_WRITES))
    assert actual == [("by_id", "P1", 3, 2, ["a1:x", "a:x"], 2, 9)]


def test_audit_detects_overwritten_payments_and_missed_updates(run):
    layouts = ("by_customer", "by_date", "by_transaction", "by_id", "by_id_date")
    cells = [
        make_cell(key, column, value, 1, layout)
        for key in ("sound", "stale", "lost")
        for column, value in ((ID, key), (STATUS, "PENDING"))
        for layout in layouts
    ]
    cells += [
        make_cell("stale", STATUS, "FAILED", 2),
        make_cell("lost", ID, "sound", 2, "by_date"),
    ]
    assert collect_sorted_rows(run(store_reports.layout_consistency_audit, cells)) == [
        ("lost", ["by_date"], ["PENDING"]),
        ("stale", [], ["FAILED", "PENDING"]),
    ]


def test_monthly_wire_report_keeps_rows_without_valid_values(run):
    keys = (
        "2024-03-31#WIRE#CU1",
        "2024-04-01#WIRE#CU1",
        "2024-03-01#wire#CU1",
        "2024-03-01#WIRE",
    )
    cells = [make_cell(key, AMOUNT, "1e3", layout="by_date") for key in keys]
    actual = collect_sorted_rows(run(store_reports.wire_transfers_in_month, cells))
    assert actual == [(keys[0], "2024-03-31", "CU1", None, None, None)]


def test_date_range_by_id_scan_includes_entire_last_day(run):
    times = (
        "02-29T23:59:59",
        "03-01T00:00:00",
        "03-31T23:59:59",
        "04-01T00:00:00",
        "03-15#x",
    )
    cells = [
        make_cell(f"P{i}#2024-{ts}", NOTE, "x", layout="by_id_date")
        for i, ts in enumerate(times)
    ]
    result_df = run(store_reports.date_range_by_id_scan, cells)
    assert collect_sorted_rows(result_df, "transaction_id") == [("P1",), ("P2",)]


def test_legacy_row_uses_only_row_key_and_correctly_typed_json_fields(run):
    cell_specs = [
        (
            "CU1#day#ACH#x",
            "cf1:base_payment",
            '{"customer_id": "CU2", "amount": 5, "status": 1}',
        ),
        (
            "CU1#day#ACH#x",
            "cf1:type_specific_data",
            '{"a": [1, "\\u00e9"], "b": null, "c": "x"}',
        ),
        ("CU2", "cf1:base_payment", '{"amount": "5", "status": "FAILED"}'),
        ("CU2", "cf1:type_specific_data", "[]"),
    ]
    cells = [make_cell(*spec, layout="legacy") for spec in cell_specs]
    result_df = run(store_reports.legacy_customer_transactions, cells)
    assert collect_sorted_rows(result_df.drop("row_key", "payment_id", "currency")) == [
        ("CU1", "day", "ACH", 5.0, None, {"a": '[1,"é"]', "b": None, "c": "x"}, False),
        ("CU2", None, None, None, "FAILED", {}, True),
    ]


def test_rebuilt_row_keys_use_latest_cells_and_may_collide(run):
    cells = [
        *(make_cell(key, TYPE, "ACH") for key in ("P1", "P2", "timeless")),
        *(make_cell(key, PARTY, "CU1", 2) for key in ("P1", "P2", "timeless")),
        *(make_cell(key, CREATED, "") for key in ("P1", "P2")),
        make_cell("P2", PARTY, "CU0", 1),
    ]
    result_df = run(store_jobs.rebuild_layout_from_template, cells)
    counts_df = result_df.groupBy("source_row_key", "new_row_key").count()
    assert collect_sorted_rows(counts_df) == [
        ("P1", "ACH#CU1#", 3),
        ("P2", "ACH#CU1#", 4),
    ]
