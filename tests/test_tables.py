"""Test tables, stores and the workspace for idempotent writes and no data loss."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyrail.jobs.bulk_load import load_synthetic
from tallyrail.layouts import BY_ID, Layout
from tallyrail.operators.synthesis import synthesize_records
from tallyrail.reports.monitoring import recent_payments_snapshot
from tallyrail.schemas import schema_from_text
from tallyrail.sources.state import StateTable
from tallyrail.sources.tables import (
    CurrentPayments,
    SchemaMismatchError,
    Table,
    fingerprint,
    warehouse_table,
)
from tallyrail.sources.workspace import materialize, shared_folder
from tests.builders import START, at, make_dataframe, make_payment
from tests.helpers import physical_plan, collect_sorted_rows


def test_append_is_idempotent_per_load_id(spark, tmp_path):
    table = Table(spark, tmp_path, "id bigint")
    assert table.read().count() == 0
    assert [table.append(spark.range(2), load_id) for load_id in "aba"] == [
        True,
        True,
        False,
    ]
    assert collect_sorted_rows(table.read()) == [(0,), (0,), (1,), (1,)]


def test_failed_load_leaves_no_partial_output(spark, tmp_path):
    table = Table(spark, tmp_path, "id bigint")
    failing_df = spark.range(9).selectExpr(
        "if(id = 8, raise_error('disk full'), id) AS id"
    )
    with pytest.raises(Exception, match="disk full"):
        table.append(failing_df, "a")
    assert [path for path in tmp_path.iterdir() if path.is_dir()] == []
    assert table.append(spark.range(9), "a")


def test_table_rejects_schema_mismatch_and_unmanaged_files(spark, tmp_path):
    table = Table(spark, tmp_path / "own", "id bigint")
    with pytest.raises(SchemaMismatchError):
        Table(spark, tmp_path / "own", "id int")
    with pytest.raises(SchemaMismatchError):
        table.append(spark.range(1).selectExpr("string(id) AS id"), "a")
    spark.range(1).write.parquet(f"{tmp_path}/foreign")
    with pytest.raises(FileExistsError):
        Table(spark, tmp_path / "foreign", "id bigint")


def test_monitor_prunes_warehouse_partitions_by_date(spark, tmp_path):
    table = warehouse_table(spark, tmp_path)
    table.append(
        make_dataframe(
            spark, "payments", [make_payment(), make_payment(payment_ts=at(-86_400))]
        ),
        "a",
    )
    partitions = sorted(path.name for path in tmp_path.glob("load=a/payment_date=*"))
    assert partitions == ["payment_date=2024-03-30", "payment_date=2024-03-31"]
    plan = physical_plan(recent_payments_snapshot(table.read(), START))
    assert "PartitionFilters: [isnotnull(payment_date" in plan


def test_replace_days_supersedes_existing_rows(spark, tmp_path):
    table = CurrentPayments(spark, tmp_path)
    day = date(2024, 3, 31)
    table.initialize(
        make_dataframe(
            spark,
            "payments",
            [make_payment("old"), make_payment(payment_ts=at(-86_400))],
        )
    )
    table.replace_days(make_dataframe(spark, "payments", [make_payment("new")]), [day])
    assert collect_sorted_rows(table.read(), "transaction_id") == [("T1",), ("new",)]
    assert "Filter " not in physical_plan(table.read_days([day]))
    table.replace_days(make_dataframe(spark, "payments", []), [day])
    assert collect_sorted_rows(table.read(), "transaction_id") == [("T1",)]


def test_fingerprint_depends_on_content_not_row_order(spark):
    def get_fingerprint(*rows):
        return fingerprint(spark.createDataFrame(list(rows), "a string, b string")).name

    assert get_fingerprint(("x", "y"), ("z", None)) == get_fingerprint(
        ("z", None), ("x", "y")
    )
    assert (
        len(
            {
                get_fingerprint(("z", None)),
                get_fingerprint((None, "z")),
                get_fingerprint(("z", None), ("z", None)),
                get_fingerprint(),
            }
        )
        == 4
    )


def test_state_table_merges_micro_batches_across_rollups(spark, tmp_path):
    schema = "key bigint, total bigint, last bigint"
    table = StateTable(spark, tmp_path, schema, ["key"], {"total": F.sum}, rollup=2)
    assert table.read().count() == 0
    for batch_id in (0, 1, 2, 2, 3, 4, 4, 5, 6):
        changes_df = spark.sql(
            f"SELECT {batch_id % 2}L AS key, 1L AS total, {batch_id}L AS last"
        )
        table.upsert(changes_df, batch_id)
    assert collect_sorted_rows(table.read()) == [(0, 4, 6), (1, 3, 5)]
    assert collect_sorted_rows(table.read(before=4)) == [(0, 2, 2), (1, 2, 3)]
    assert collect_sorted_rows(table.changed_in(4)) == [(0, 1, 4)]
    batch_ranges = {Path(file).parent.name for file in table.read().inputFiles()}
    assert sorted(
        tuple(map(int, batch_range.split("-"))) for batch_range in batch_ranges
    ) == [(0, 3), (4, 5), (6, 6)]


def test_unknown_key_components_and_column_types_are_rejected():
    with pytest.raises(ValueError, match="region"):
        Layout("by_region", "region#transaction_id")
    with pytest.raises(ValueError, match="NUMERIC"):
        schema_from_text("id:STRING,amount:NUMERIC")


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
