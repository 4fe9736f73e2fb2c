"""Cell store reports: table and row statistics, and payment consistency across layouts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrail.functions.numbers import percentage
from tallyrail.functions.times import utc_date
from tallyrail.layouts import BULK_LAYOUTS, PAYMENT_ID, STATUS, Layout
from tallyrail.operators.ranking import (
    top_n_per_group,
    most_frequent,
    with_running_totals,
)
from tallyrail.operators.store_rows import (
    COLUMN_KEYS,
    ROW_KEYS,
    cell_counts,
    current_rows,
    filter_by_layout,
    is_column,
    apply_per_store_row,
)


def column_inventory(cells: DataFrame) -> DataFrame:
    """Return each store row's cell count, sorted columns, max version count and last write time."""
    return apply_per_store_row(
        cells.select(*COLUMN_KEYS, "ts_micros"), _aggregate_inventory
    )


def _aggregate_inventory(cells: DataFrame) -> DataFrame:
    column_names = F.sort_array(
        F.collect_set(F.concat_ws(":", "column_family", "qualifier"))
    )
    return (
        cells.groupBy(*COLUMN_KEYS)
        .agg(F.count("*").alias("versions"), F.max("ts_micros").alias("ts_micros"))
        .groupBy("row_key", "layout")
        .agg(
            F.sum("versions").alias("cell_count"),
            F.size(column_names).alias("column_count"),
            column_names.alias("column_names"),
            F.max("versions").alias("max_versions"),
            F.max("ts_micros").alias("last_write_micros"),
        )
        .selectExpr(*ROW_KEYS, "* EXCEPT (layout, row_key)")
    )


def table_overview(cells: DataFrame, num_keys: int = 5) -> DataFrame:
    """Summarize each layout's size, first row keys, column families and largest row."""
    row_sizes = cell_counts(cells)
    layout_sizes = row_sizes.groupBy("layout").agg(
        F.count("*").alias("row_count"),
        F.sum("cell_count").alias("cell_count"),
        most_frequent("row_key", "cell_count").alias("largest_row_key"),
        F.max("cell_count").alias("largest_row_cells"),
    )
    # Row keys are unique, so cell_count is not a tiebreaker. Sorting by it prevents column
    # pruning, which lets Spark compute the cell counts only once.
    first_keys = (
        top_n_per_group(row_sizes, ["layout"], ["row_key", "cell_count"], num_keys)
        .groupBy("layout")
        .agg(F.sort_array(F.collect_list("row_key")).alias("first_keys"))
    )
    families = (
        cells.select("layout", "column_family")
        .distinct()
        .groupBy("layout")
        .agg(F.sort_array(F.collect_list("column_family")).alias("families"))
    )
    return (
        layout_sizes.join(first_keys, "layout")
        .join(families, "layout")
        .select(
            "layout",
            "row_count",
            "cell_count",
            "first_keys",
            "families",
            "largest_row_key",
            "largest_row_cells",
        )
    )


def audit_copies(
    cells: DataFrame, layouts: Sequence[Layout] = BULK_LAYOUTS
) -> DataFrame:
    """Find payments that are missing from a layout or whose latest status differs across layouts.

    Each row is attributed to the payment in its latest ID cell, so a payment overwritten by a
    row key collision counts as missing from that layout.
    """
    header_cells = filter_by_layout(cells, *layouts).filter(
        is_column(PAYMENT_ID, STATUS)
    )
    expected_layouts = F.lit(sorted(layout.name for layout in layouts))
    return (
        current_rows(header_cells, {"payment_id": PAYMENT_ID, "status": STATUS})
        .filter("payment_id IS NOT NULL")
        .groupBy("payment_id")
        .agg(
            F.array_except(expected_layouts, F.collect_set("layout")).alias(
                "missing_layouts"
            ),
            F.sort_array(F.collect_set("status")).alias("statuses"),
        )
        .filter("size(missing_layouts) > 0 OR size(statuses) > 1")
    )


def write_hotspots(cells: DataFrame, num_ranges: int = 16) -> DataFrame:
    """Compute the percentage of writes in the busiest key range, per layout and write date.

    Each layout is split into contiguous key ranges with roughly equal cell counts, approximating
    how a cluster would shard it. A well-designed row key spreads a day's writes across all
    ranges, while a timestamp-prefixed key concentrates them in one.
    """
    write_date = utc_date(F.timestamp_micros("ts_micros")).alias("write_date")
    row_writes = (
        cells.groupBy(*ROW_KEYS, write_date)
        .count()
        .groupBy("row_key", "layout")
        .agg(
            F.sum("count").alias("size"),
            F.collect_list(F.struct("write_date", "count")).alias("days"),
        )
    )
    size = F.col("size")
    cumulative = with_running_totals(
        row_writes, ["layout"], ["row_key"], {"through": size}, {"total": size}
    )
    return (
        cumulative.withColumn(
            "range", F.expr(f"(through - size) * {num_ranges} div total")
        )
        .select("layout", "range", F.inline("days"))
        .groupBy("layout", "write_date", "range")
        .agg(F.sum("count").alias("count"))
        .groupBy("layout", "write_date")
        .agg(
            F.sum("count").alias("cells_written"),
            F.count("*").alias("ranges_written"),
            most_frequent("range").alias("busiest_range"),
            percentage(F.max("count"), F.sum("count")).alias("busiest_pct"),
        )
    )
