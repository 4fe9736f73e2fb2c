"""Tests for backfilling missing cells in secondary layouts from the by-id layout."""

from tallyrail.jobs.maintenance import find_unrepairable_rows, find_missing_cells
from tallyrail.layouts import BY_CUSTOMER, BY_ID
from tallyrail.schemas import CELL_COLUMNS
from tallyrail.sources.inputs import read_table
from tallyrail.sources.workspace import materialize
from tests.builders import make_cell, make_dataframe
from tests.helpers import collect_sorted_rows

KEY = "CU1#2024-03-15T10:00:00#ACH"
LAYOUTS = (BY_ID, BY_CUSTOMER)


def make_row_cells(row_key, layout="by_id", ts_micros=1):
    values = {
        "party_info:originator:party_id": "CU1",
        "payment_header:created_at": "2024-03-15T10:00:00",
        "payment_header:payment_type": "ACH",
        "payment_header:status": "PENDING",
    }
    return [
        make_cell(row_key, column, value, ts_micros, layout)
        for column, value in values.items()
    ]


def get_missing_cells(spark, cells):
    missing_df = find_missing_cells(
        make_dataframe(spark, "payment_cells", cells), LAYOUTS
    )
    return collect_sorted_rows(
        missing_df, "row_key", "qualifier", "cell_value", "ts_micros", "source_row_key"
    )


def test_backfills_missing_cell_in_existing_row(spark):
    cells = [
        *make_row_cells("P1"),
        make_cell("P1", "amount_info:value", "5.0"),
        *make_row_cells(KEY, "by_customer"),
    ]
    assert get_missing_cells(spark, cells) == [(KEY, "value", "5.0", 1, "P1")]


def test_backfills_update_that_restores_earlier_value(spark):
    status_column = "payment_header:status"
    primary_cells = [
        *make_row_cells("P1"),
        make_cell("P1", status_column, "FAILED", 2),
        make_cell("P1", status_column, "PENDING", 3),
    ]
    secondary_cells = [
        *make_row_cells(KEY, "by_customer"),
        make_cell(KEY, status_column, "FAILED", 2, "by_customer"),
    ]
    assert get_missing_cells(spark, primary_cells + secondary_cells) == [
        (KEY, "status", "PENDING", 3, "P1")
    ]


def test_row_key_collision_keeps_both_payments_and_is_reported(spark):
    orphan_cells = make_row_cells("CU9#2024-01-01T00:00:00#RTP", "by_customer")
    cells = [
        *make_row_cells("P1"),
        *make_row_cells("P2", ts_micros=2),
        *make_row_cells(KEY, "by_customer"),
        *orphan_cells,
    ]
    assert [
        (key, source_key) for key, *_, source_key in get_missing_cells(spark, cells)
    ] == [(KEY, "P2")] * 4
    assert collect_sorted_rows(
        find_unrepairable_rows(make_dataframe(spark, "payment_cells", cells), LAYOUTS)
    ) == [
        ("by_customer", KEY, 2, "shared_key"),
        ("by_customer", "CU9#2024-01-01T00:00:00#RTP", 0, "no_master"),
    ]


def test_repair_is_idempotent_on_sample_data(spark, data_root):
    cells_df = read_table(spark, str(data_root / "sf0.1"), "payment_cells")
    backfill_df = materialize(find_missing_cells(cells_df).select(*CELL_COLUMNS))
    existing_row_backfill_df = backfill_df.join(cells_df, ["layout", "row_key"], "semi")
    assert not existing_row_backfill_df.isEmpty()
    assert find_missing_cells(cells_df.unionByName(backfill_df)).isEmpty()
