"""Commands that load, maintain and read the cell store."""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from typing import Annotated, Literal

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyrail.cli.options import (
    CellsPath,
    ErrorTablePath,
    NewStorePath,
    CurrentTime,
    OutputPath,
    PaymentsPath,
    TargetStorePath,
    WarehousePath,
    write_or_show,
)
from tallyrail.jobs import bulk_load as loading
from tallyrail.jobs import lookup_service, maintenance
from tallyrail.layouts import BULK_LAYOUTS, BY_CUSTOMER, Layout
from tallyrail.operators import cell_filters as filters
from tallyrail.operators.lookups import scan_customer_transactions
from tallyrail.operators.store_rows import first_rows, sort_by_key
from tallyrail.operators.synthesis import (
    CUSTOMERS,
    FIRST_DAY,
    LAST_DAY,
    synthesize_records,
)
from tallyrail.schemas import LOOKUP_REQUESTS, PAYMENT_COLUMNS, PAYMENT_RECORDS
from tallyrail.sources.files import Location, publish_atomically, write_parquet
from tallyrail.sources.inputs import read_parquet
from tallyrail.sources.outputs import output_folder
from tallyrail.sources.store import Store
from tallyrail.sources.tables import (
    error_table,
    fingerprint,
    read_warehouse,
    warehouse_table,
)
from tallyrail.sources.workspace import materialize

_BULK_LAYOUTS_BY_NAME = {layout.name: layout for layout in BULK_LAYOUTS}

RequestsPath = Annotated[str, "Parquet files of lookup requests"]


def bulk_load(
    spark: SparkSession,
    records: Annotated[str, "Parquet files of nested payment records"],
    store: TargetStorePath,
    errors: ErrorTablePath,
    layouts: Annotated[
        Sequence[str], "standard layouts, or name=template; all five if none"
    ] = (),
) -> None:
    """Upsert an extract of nested payments into the store. The load is idempotent."""
    selected_layouts = [_parse_layout(spec) for spec in layouts] or BULK_LAYOUTS
    records_df = read_parquet(spark, records, PAYMENT_RECORDS)
    loading.load_records(
        records_df, Store(spark, store), error_table(spark, errors), selected_layouts
    )


def synthesize(
    spark: SparkSession,
    count: Annotated[int, "number of payments"],
    store: TargetStorePath,
    customers: Annotated[int, "number of customers"] = CUSTOMERS,
    start_date: Annotated[date, "first day of the payments"] = FIRST_DAY,
    end_date: Annotated[date, "last day of the payments"] = LAST_DAY,
    seed: Annotated[int, "the same seed gives the same payments"] = 0,
) -> None:
    """Populate the five bulk layouts with synthetic payments."""
    records_df = synthesize_records(spark, count, customers, start_date, end_date, seed)
    load_id = f"synthetic-{count}-{customers}-{start_date}-{end_date}-{seed}"
    loading.load_synthetic(records_df, Store(spark, store), load_id)


def fan_out(
    spark: SparkSession,
    payments: PaymentsPath,
    warehouse: WarehousePath,
    store: TargetStorePath,
) -> None:
    """Write canonical payments to the warehouse, and to the store under five row keys."""
    payments_df = read_warehouse(spark, payments).select(*PAYMENT_COLUMNS)
    loading.load_canonical(
        payments_df, warehouse_table(spark, warehouse), Store(spark, store)
    )


def sweep(
    spark: SparkSession, store: CellsPath, output: NewStorePath, now: CurrentTime = None
) -> None:
    """Copy the store, dropping cells older than their column family's TTL.

    Expired cell counts are written to the _expired directory of the new store.
    """
    source = Store(spark, store)
    report_path = f"{output}/_expired"
    target = Store(spark, output_folder(output, "sweep", source.read()))
    layouts = list(source.layouts().values()) or BULK_LAYOUTS
    maintenance.purge_expired_cells(
        source.read(), target, report_path, now or datetime.now(UTC), layouts
    )


def compact(
    spark: SparkSession,
    store: CellsPath,
    output: NewStorePath,
    versions: Annotated[int, "how many versions of each column to keep"] = 1,
) -> None:
    """Copy the latest versions of each column to a new store, sorted by key."""
    source = Store(spark, store)
    target = Store(
        spark, output_folder(output, "compaction", source.read(), versions=versions)
    )
    target.declare(source.layouts().values())
    maintenance.compact(source.read(), target, versions)


def rebuild(
    spark: SparkSession,
    store: CellsPath,
    layout: Annotated[
        str, "name=template, such as by_type=transaction_type#transaction_id"
    ],
    output: NewStorePath,
    set_aside: Annotated[
        str, "new cell store for the rows that lack a part of the key"
    ],
) -> None:
    """Build a layout for a new access path from the by-id cells."""
    cells = Store(spark, store).read()
    new_layout = _parse_layout(layout)
    target = Store(spark, output_folder(output, "rebuild", cells))
    maintenance.rebuild_layout(cells, new_layout, target, Store(spark, set_aside))


def repair(
    spark: SparkSession, store: Annotated[str, "the cell store to complete"]
) -> None:
    """Backfill by-id cells missing from the other bulk layouts, and count unrepairable rows."""
    target = Store(spark, store)
    layouts = [layout for layout in target.layouts().values() if layout in BULK_LAYOUTS]
    if len(layouts) < 2:
        raise ValueError(f"{store} is not a cell store with several bulk layouts")
    missing_cells = materialize(maintenance.find_missing_cells(target.read(), layouts))
    target.append(
        sort_by_key(missing_cells), f"repair-{fingerprint(missing_cells).name}"
    )
    write_or_show(
        missing_cells.groupBy("layout").agg(F.count("*").alias("cells_added"))
    )
    write_or_show(
        maintenance.find_unrepairable_rows(target.read(), layouts)
        .groupBy("layout", "problem")
        .count()
    )


def scan(
    spark: SparkSession,
    store: CellsPath,
    layout: Annotated[str, "the table to read"],
    keys: Annotated[Sequence[str], "only these row keys"] = (),
    prefix: Annotated[str | None, "only keys that start with this"] = None,
    start: Annotated[str | None, "only keys from this one on"] = None,
    end: Annotated[str | None, "only keys before this one"] = None,
    key_pattern: Annotated[
        str | None, "only keys that wholly match this expression"
    ] = None,
    columns: Annotated[
        str | None, "only this list of family and family:qualifier items"
    ] = None,
    versions: Annotated[
        int | None, "only this many of each column's newest versions"
    ] = None,
    value_pattern: Annotated[
        str | None, "of those, only values that wholly match this"
    ] = None,
    rows: Annotated[int | None, "only this many of the first rows in key order"] = None,
    output: OutputPath = None,
) -> None:
    """Scan the cells of one layout, applying the given filters."""
    scan_filters = [
        F.col("layout") == layout,
        filters.key_in(filters.Range(start, end)),
    ]
    optional_filters = (
        (keys or None, lambda row_keys: filters.key_is(*row_keys)),
        (prefix, filters.key_starts_with),
        (key_pattern, filters.key_matches),
        (columns, filters.columns_named),
        (versions, filters.newest_versions),
        (value_pattern, filters.value_matches),
    )
    scan_filters += [
        build_filter(value)
        for value, build_filter in optional_filters
        if value is not None
    ]
    cells = filters.apply_filter(
        Store(spark, store).read(), filters.chain_filters(*scan_filters)
    )
    write_or_show(
        sort_by_key(cells if rows is None else first_rows(cells, rows)), output
    )


def lookup(
    spark: SparkSession,
    store: CellsPath,
    customer: Annotated[str, "the customer's id"],
    start: Annotated[datetime, "earliest time of a payment"] = datetime.min,
    end: Annotated[datetime, "latest time of a payment"] = datetime.max,
    types: Annotated[Sequence[str], "payment types; any if none"] = (),
    layout: Annotated[
        Literal[*_BULK_LAYOUTS_BY_NAME], "the table to read"
    ] = BY_CUSTOMER.name,
    output: OutputPath = None,
) -> None:
    """Look up a customer's payments by time range and type."""
    cells = Store(spark, store).read()
    matched_df = scan_customer_transactions(
        cells, _BULK_LAYOUTS_BY_NAME[layout], customer, start, end, types
    )
    write_or_show(sort_by_key(matched_df), output)


def answer(
    spark: SparkSession,
    requests: RequestsPath,
    store: CellsPath,
    output: Annotated[str, "new folder that gets 'answers' and 'invalid_requests'"],
) -> None:
    """Serve a batch of by-customer and by-date lookup requests in one job."""
    inputs = read_parquet(spark, requests, LOOKUP_REQUESTS), Store(spark, store).read()
    results_df = lookup_service.serve_requests(
        *inputs, output_folder(output, "lookups", *inputs)
    )
    publish_atomically(
        Location(spark, output),
        "answers",
        lambda staging_dir: write_parquet(results_df, staging_dir),
    )


def time_layouts(
    spark: SparkSession,
    requests: RequestsPath,
    store: CellsPath,
    log: Annotated[str, "query log to append the runs to, created if missing"],
) -> None:
    """Benchmark the bulk layouts on the same requests and rank them by latency."""
    inputs = read_parquet(spark, requests, LOOKUP_REQUESTS), Store(spark, store).read()
    write_or_show(lookup_service.benchmark_layouts(*inputs, log))


def _parse_layout(spec: str) -> Layout:
    name, _, template = spec.partition("=")
    return (
        _BULK_LAYOUTS_BY_NAME[name]
        if name in _BULK_LAYOUTS_BY_NAME and not template
        else Layout(name, template)
    )
