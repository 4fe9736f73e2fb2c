"""Jobs that write to or export from the cell store."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail import layouts
from tallyrail.functions.numbers import decimal_value
from tallyrail.functions.times import KEY_TIME_PATTERN, parse_utc
from tallyrail.jobs import bulk_load, maintenance
from tallyrail.layouts import BY_ID, Layout
from tallyrail.operators.cell_encoding import EncodedPayments
from tallyrail.operators.store_rows import (
    current_cells,
    current_rows,
    repartition_by_key_range,
    filter_by_layout,
    is_column,
)
from tallyrail.operators.synthesis import synthesize_records
from tallyrail.plans import REPORTING_TIME
from tallyrail.reports.store_payments import flat_payments
from tallyrail.sources.files import Location, publish_atomically, write_parquet
from tallyrail.sources.inputs import read_parquet, read_table
from tallyrail.sources.outputs import output_folder
from tallyrail.sources.store import Store
from tallyrail.sources.tables import error_table, warehouse_table
from tallyrail.sources.workspace import materialize, new_run_folder


def bulk_load_layouts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the nested records into five layouts, and return each column's current value."""
    folder = folder or new_run_folder(spark, "bulk-load")
    store = Store(spark, f"{folder}/store")
    rejects = error_table(spark, f"{folder}/errors")
    is_first_load = store.is_empty()

    def read_current_cells(encoded: EncodedPayments) -> DataFrame:
        # On the first load the store holds only this batch, so its sample represents the store.
        sample = encoded.sample_cells(layouts.BULK_LAYOUTS) if is_first_load else None
        return current_cells(store.read(), sample)

    return bulk_load.load_records(
        read_table(spark, data_dir, "payment_records"),
        store,
        rejects,
        afterwards=read_current_cells,
    ).result


def bulk_upsert_store(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the nested records into a copy of the by-id layout, and return each row's state."""
    cells = read_table(spark, data_dir, "payment_cells")
    folder = output_folder(folder, "bulk-upsert", cells)
    store = Store(spark, f"{folder}/store")
    rejects = error_table(spark, f"{folder}/errors")
    store.append(repartition_by_key_range(filter_by_layout(cells, BY_ID)), "original")
    bulk_load.load_records(
        read_table(spark, data_dir, "payment_records"), store, rejects, [BY_ID]
    )

    is_original = F.col("load") == "original"
    change_type = (
        F.when(F.every(is_original), "untouched")
        .when(F.some(is_original), "updated")
        .otherwise("inserted")
    )
    columns = {
        "status": layouts.STATUS,
        "updated_at": layouts.UPDATED_AT,
        "currency": layouts.CURRENCY,
        "amount": layouts.AMOUNT,
    }
    rows = current_rows(
        store.read(load="string"),
        columns,
        change_type.alias("change_type"),
        F.count_if(is_column(layouts.STATUS)).alias("status_versions"),
    )
    return rows.withColumn("amount", decimal_value(F.col("amount"))).select(
        "row_key", "change_type", *columns, "status_versions"
    )


def bulk_synthesize_payments(
    spark: SparkSession, data_dir: str, folder: str | None = None, seed: int = 0
) -> DataFrame:
    """Generate as many synthetic payments as nested records, and load them into five layouts."""
    source = read_table(spark, data_dir, "payment_records")
    folder = output_folder(folder, "synthesis", source, seed=seed)
    count = source.count()
    records = synthesize_records(spark, count, seed=seed)
    bulk_load.load_synthetic(
        records, Store(spark, f"{folder}/store"), f"synthetic-{count}-{seed}"
    )
    return records.select(
        F.col("record_id").alias("seq"),
        "payment_header.payment_id",
        F.col("parties.originator.party_id").alias("customer_id"),
        parse_utc(F.col("payment_header.created_at"), KEY_TIME_PATTERN).alias(
            "created_at"
        ),
        "payment_header.payment_type",
        "payment_header.status",
        "amount.currency",
        F.col("amount.value").alias("amount"),
        "type_specific_data.sec_code",
        "type_specific_data.charges_instruction",
    )


def fanout_key_layouts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write each payment to the warehouse and five key layouts, and return one row per key."""
    folder = folder or new_run_folder(spark, "fan-out")
    payments = read_table(spark, data_dir, "payments")
    warehouse = warehouse_table(spark, f"{folder}/warehouse")
    store = Store(spark, f"{folder}/store")
    return bulk_load.load_canonical(
        payments, warehouse, store, afterwards=_summarize_row_keys
    ).result


def _summarize_row_keys(encoded: EncodedPayments) -> DataFrame:
    summary = encoded.rows.select(
        *layouts.KEY_COMPONENTS.values(),
        encoded.value(layouts.CANONICAL_AMOUNT).alias("amount_text"),
        encoded.cell_count().alias("cell_count"),
    )
    # Materialize to avoid parsing and encoding the payments again on every action.
    keyed = replace(encoded, rows=materialize(summary)).keyed(layouts.CANONICAL_LAYOUTS)
    return keyed.select(
        "layout", "row_key", "transaction_id", "amount_text", "cell_count"
    )


def retention_sweep(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    now: datetime = REPORTING_TIME,
) -> DataFrame:
    """Write and return the store without the cells that exceed their column family's TTL."""
    cells = read_table(spark, data_dir, "payment_cells")
    folder = output_folder(folder, "sweep", cells, now=now)
    target_store = Store(spark, f"{folder}/store")
    maintenance.purge_expired_cells(cells, target_store, f"{folder}/expired", now)
    return target_store.read().drop("write_id")


def cells_newest_versions(
    spark: SparkSession, data_dir: str, folder: str | None = None, versions: int = 3
) -> DataFrame:
    """Write and return a compacted store with only the latest versions of each column."""
    cells = read_table(spark, data_dir, "payment_cells")
    folder = output_folder(folder, "compaction", cells, versions=versions)
    return maintenance.compact(cells, Store(spark, f"{folder}/store"), versions)


def rebuild_layout_from_template(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    template: str = "transaction_type#customerId#transaction_date",
    name: str = "by_type",
) -> DataFrame:
    """Write the by-id cells as a new layout, and return them with their old and new keys."""
    layout = Layout(name, template)
    cells = read_table(spark, data_dir, "payment_cells")
    folder = output_folder(folder, "rebuild", cells, name=name, template=template)
    stores = Store(spark, f"{folder}/store"), Store(spark, f"{folder}/set_aside")
    rekeyed_cells = maintenance.rebuild_layout(cells, layout, *stores)
    return rekeyed_cells.select(
        "source_row_key",
        "new_row_key",
        "column_family",
        "qualifier",
        "cell_value",
        "ts_micros",
    )


def repair_missing_copies(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write and return the cells needed to backfill the bulk layouts from the by-id layout."""
    cells = read_table(spark, data_dir, "payment_cells")
    patch_store = Store(spark, f"{output_folder(folder, 'repair', cells)}/store")
    patch_store.fill(
        maintenance.find_missing_cells(cells), "repair", ["source_row_key"]
    )
    return patch_store.read(source_row_key="string").drop("write_id")


def unrepairable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store rows that can't be repaired to match a single by-id payment, and why."""
    return maintenance.find_unrepairable_rows(
        read_table(spark, data_dir, "payment_cells")
    )


def export_payments_from_cells(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write and return the by-id layout as a typed, flat table of payments."""
    cells = read_table(spark, data_dir, "payment_cells")
    folder = output_folder(folder, "export", cells)
    payments = flat_payments(cells)
    publish_atomically(
        Location(spark, folder),
        "payments",
        lambda staging: write_parquet(payments, staging),
    )
    return read_parquet(spark, f"{folder}/payments", payments.schema)
