"""Bulk-load payments into the cell store."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrail.functions.json_values import KEEP_NULLS
from tallyrail.functions.times import epoch_micros
from tallyrail.layouts import BULK_LAYOUTS, CANONICAL_LAYOUTS, Layout
from tallyrail.operators.cell_encoding import (
    EncodedPayments,
    validate_records,
    encode_canonical,
    encode_records,
    with_details,
)
from tallyrail.operators.parsing import filter_accepted, to_dead_letters
from tallyrail.operators.partitioning import repartition_small_input
from tallyrail.operators.store_rows import filter_by_layout
from tallyrail.session import run_concurrently
from tallyrail.sources.store import Store
from tallyrail.sources.tables import Table, fingerprint, row_hash

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Metrics for one load run. ``records`` is 0 if the load had already completed."""

    records: int
    seconds: float
    result: DataFrame | None = None

    @property
    def records_per_second(self) -> float:
        return self.records / self.seconds


def load_records(
    records: DataFrame,
    store: Store,
    dead_letter_table: Table,
    layouts: Sequence[Layout] = BULK_LAYOUTS,
    now: datetime | None = None,
    afterwards: Callable[[EncodedPayments], DataFrame] | None = None,
) -> LoadReport:
    """Upsert an extract of nested records into the layouts at cell level.

    New cells get a later timestamp than all stored cells; existing versions are kept. Records with
    a missing key field go to ``dead_letter_table``. Extracts are identified by a content
    fingerprint, so reloading is idempotent. The ``afterwards`` callback builds the report's result
    from the encoded records before they are released.
    """
    start_time = time.monotonic()
    store.declare(layouts)
    write_micros = _get_next_write_timestamp(store, layouts, now or datetime.now(UTC))
    raw_data = F.to_json(F.struct(*records.columns), KEEP_NULLS)
    validated = validate_records(repartition_small_input(records)).withColumns(
        {
            "record_hash": row_hash(),
            "raw_data": F.when(F.isnotnull("rejection"), raw_data),
        }
    )
    passthrough_columns = ("record_hash", "rejection", "raw_data")
    with encode_records(validated, write_micros).shared(
        *passthrough_columns
    ) as encoded:
        extract = fingerprint(
            encoded.rows, F.count_if(F.isnull("rejection")), "record_hash"
        )
        accepted = replace(encoded, rows=filter_accepted(encoded.rows))
        dead_letters = to_dead_letters(
            encoded.rows,
            raw_data=F.col("raw_data"),
            time=F.timestamp_micros(F.lit(write_micros)),
        )
        is_new, _ = run_concurrently(
            store.spark,
            lambda: accepted.write(store, layouts, extract.name, in_ranges=True),
            lambda: dead_letter_table.append(dead_letters, extract.name),
        )
        report = _build_load_report(extract.rows if is_new else 0, start_time)
        return replace(report, result=afterwards(accepted)) if afterwards else report


def load_synthetic(records: DataFrame, store: Store, load_name: str) -> LoadReport:
    """Write synthetic records to all bulk layouts as ``load_name``. No validation is needed."""
    start_time = time.monotonic()
    store.declare(BULK_LAYOUTS)
    encoded = encode_records(records, epoch_micros(datetime.now(UTC)))
    is_new = encoded.write(store, BULK_LAYOUTS, load_name, in_ranges=True)
    return _build_load_report(records.count() if is_new else 0, start_time)


def load_canonical(
    payments: DataFrame,
    warehouse: Table,
    store: Store,
    afterwards: Callable[[EncodedPayments], DataFrame] | None = None,
) -> LoadReport:
    """Write each payment once to the warehouse, and its cells to the five canonical layouts.

    The ``afterwards`` callback builds the report's result from the encoded payments before they
    are released.
    """
    start_time = time.monotonic()
    store.declare(CANONICAL_LAYOUTS)
    with encode_canonical(with_details(repartition_small_input(payments))).shared(
        *payments.columns
    ) as encoded:
        rows = encoded.rows.select(*payments.columns)
        extract = fingerprint(rows)
        written = run_concurrently(
            store.spark,
            lambda: encoded.write(
                store, CANONICAL_LAYOUTS, extract.name, in_ranges=True
            ),
            lambda: warehouse.append(rows, extract.name),
        )
        report = _build_load_report(extract.rows if any(written) else 0, start_time)
        return replace(report, result=afterwards(encoded)) if afterwards else report


def _get_next_write_timestamp(
    store: Store, layouts: Sequence[Layout], now: datetime
) -> int:
    """Return ``now`` in epoch microseconds, or the latest stored timestamp + 1 if that is later."""
    now_micros = epoch_micros(now)
    if store.is_empty():
        return now_micros
    future_cells = filter_by_layout(store.read(), *layouts).filter(
        F.col("ts_micros") >= now_micros
    )
    latest_micros = future_cells.agg(F.max("ts_micros")).first()[0]
    return now_micros if latest_micros is None else latest_micros + 1


def _build_load_report(record_count: int, start_time: float) -> LoadReport:
    report = LoadReport(record_count, time.monotonic() - start_time)
    logger.info(
        "wrote %d records in %.2f s, %.0f per second",
        report.records,
        report.seconds,
        report.records_per_second,
    )
    return report
