"""End-to-end CLI tests that chain commands as an operator would."""

import shlex

import pytest

from tallyrail.cli import COMMANDS, main
from tallyrail.plans import expected_sql
from tallyrail.sources.tables import CurrentPayments, read_warehouse
from tallyrail.streaming.file_load import export_payments
from tests.builders import (
    add_file,
    at,
    flat_payload,
    make_dataframe,
    make_message,
    make_payment,
    make_record,
    make_request,
)
from tests.helpers import collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands @ to the test's temp directory and returns stdout."""

    def run_command(command):
        main(shlex.split(command.replace("@", f"{tmp_path}/")))
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.__name__)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_ingest_reports_missing_sink(run, odd_dir):
    with pytest.raises(ValueError, match="cell store"):
        run(
            f"ingest --job rails --source {odd_dir}/rail_messages.parquet --state @state"
            " --errors @errors --warehouse @warehouse"
        )


def test_load_replay_merge_and_fan_out(spark, run, tmp_path):
    export_payments(
        make_dataframe(spark, "payments", [make_payment(status="PENDING")]),
        f"{tmp_path}/files",
    )
    write_error = {"error_type": "write", "error_message": "", "error_ts": at(0)}
    errors_path = add_file(
        tmp_path, "payment_errors", [{**write_error, "raw_data": flat_payload("T2")}]
    )
    update = make_message(1, flat_payload(status="FAILED", payment_ts=at(500)))
    updates_path = add_file(tmp_path, "payment_messages", [update])

    run(
        "load-files --source @files --warehouse @warehouse --errors @errors --state @state"
    )
    replay_output = run(
        f"replay --errors {errors_path} --warehouse @warehouse --still-invalid @invalid"
    )
    assert "recovered|1" in replay_output
    run(
        f"merge --messages {updates_path} --payments @warehouse --current @current --errors @errors"
    )
    current_df = CurrentPayments(spark, tmp_path / "current").read()
    assert collect_sorted_rows(current_df, "transaction_id", "status") == [
        ("T1", "FAILED"),
        ("T2", "COMPLETED"),
    ]
    assert "|T1" in run(
        f"track-messages --summary transactions --source {updates_path} --state @firsts"
    )
    run("fan-out --payments @warehouse --warehouse @copy --store @store")
    assert read_warehouse(spark, f"{tmp_path}/copy").count() == 2
    assert "CU1#DEBIT" in run("scan --store @store --layout customer_type")


def test_build_and_query_store(spark, run, tmp_path):
    revisions = [make_record(1, status="PENDING"), make_record(2, status="FAILED")]
    records_path = add_file(tmp_path, "payment_records", revisions)
    run(
        "synthesize --count 30 --customers 2 --end-date 2024-03-02 --seed 4 --store @store"
    )
    run(f"bulk-load --records {records_path} --store @store --errors @errors")
    run("compact --store @store --output @compacted")
    run(
        "rebuild --store @compacted --layout by_type=transaction_type#transaction_id"
        " --output @by_type --set-aside @lacking"
    )

    def get_cell_values(command):
        output_dir = tmp_path / f"result{len(list(tmp_path.iterdir()))}"
        run(f"{command} --output {output_dir}")
        return [
            value
            for (value,) in collect_sorted_rows(
                spark.read.parquet(str(output_dir)), "cell_value"
            )
        ]

    def scan_statuses(options):
        return get_cell_values(f"scan --columns payment_header:status {options}")

    assert scan_statuses("--store @store --layout by_id --keys P1") == [
        "FAILED",
        "PENDING",
    ]
    assert scan_statuses("--store @store --layout by_id --prefix P --versions 1") == [
        "FAILED"
    ]
    assert scan_statuses("--store @by_type --layout by_type --key-pattern '.*#P1'") == [
        "FAILED"
    ]
    assert len(scan_statuses("--store @store --layout by_date --end 2024-03-03")) == 30
    assert len(scan_statuses("--store @compacted --layout by_date --rows 3")) == 3
    assert "P1" in get_cell_values(
        "lookup --store @store --customer CU1 --start 2024-03-15 --types ACH RTP"
    )
    assert (
        get_cell_values(
            "lookup --store @store --customer CU1 --types WIRE --layout by_id"
        )
        == []
    )

    requests_path = add_file(
        tmp_path, "lookup_requests", [make_request(1), make_request(2, "by_date")]
    )
    run(f"answer --requests {requests_path} --store @store --output @served")
    assert spark.read.parquet(f"{tmp_path}/served/invalid_requests").isEmpty()
    assert not spark.read.parquet(f"{tmp_path}/served/answers").isEmpty()


def test_rejects_key_template_with_unknown_component(run, tmp_path):
    with pytest.raises(ValueError, match="branch"):
        run(
            "bulk-load --records @none --store @store --errors @errors --layouts x=branch"
        )
    assert not list(tmp_path.iterdir())
