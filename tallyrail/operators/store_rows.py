"""Aggregate cells into store rows: latest values, row key components and nested records.

All aggregations here support partial aggregation, so a row with millions of versions is reduced
across many tasks, each emitting a single record.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrail.functions.logic import any_of, case_when
from tallyrail.functions.times import parse_date_prefix
from tallyrail.layouts import KEY_SEPARATOR, Layout, StoreColumn
from tallyrail.operators.parsing import with_computed
from tallyrail.operators.partitioning import (
    Sample,
    repartition_by_bounded_ranges,
    apply_in_bounded_tasks,
)

ROW_KEYS = ("layout", "row_key")
COLUMN_KEYS = (*ROW_KEYS, "column_family", "qualifier")


def filter_by_layout(cells: DataFrame, *layouts: Layout) -> DataFrame:
    """Return the cells that belong to the given layouts."""
    return cells.filter(F.col("layout").isin(*(layout.name for layout in layouts)))


def is_column(*columns: StoreColumn) -> Column:
    """Return a predicate that matches cells in any of the given store columns."""
    family = F.col("column_family")
    qualifier = F.col("qualifier")
    return any_of(
        (family == col.family) & (qualifier == col.qualifier) for col in columns
    )


def version_columns(cells: DataFrame) -> list[str]:
    """Return the columns that order cell versions: write timestamp, then write ID if present."""
    return ["ts_micros", "write_id"] if "write_id" in cells.columns else ["ts_micros"]


def version_key(cells: DataFrame) -> Column:
    """Return a sort key that is greatest for a column's latest version."""
    names = version_columns(cells)
    return F.struct(*names) if len(names) > 1 else F.col(names[0])


def apply_per_store_row(
    cells: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    sample: Sample | None = None,
) -> DataFrame:
    """Apply ``transform`` in tasks of bounded size. It must process store rows independently."""
    return apply_in_bounded_tasks(
        cells, ROW_KEYS, _cell_sort_columns(cells), transform, sample
    )


def current_rows(
    cells: DataFrame, columns: Mapping[str, StoreColumn], *aggregates: Column
) -> DataFrame:
    """Return one record per store row with each column's latest value, or null if it is missing.

    Additional ``aggregates`` are computed over all of the row's cells.
    """
    if not columns and not aggregates:
        return cells.select("row_key", "layout").distinct()
    # Precompute the aggregate arguments, since Spark evaluates them several times per cell.
    column_flags = {
        f"_is_{name}": is_column(column) for name, column in columns.items()
    }
    latest_values = [
        F.expr(f"max_by(cell_value, _version) FILTER (WHERE _is_{name}) AS {name}")
        for name in columns
    ]

    def aggregate_rows(df: DataFrame) -> DataFrame:
        prepared = df.withColumns({"_version": version_key(cells), **column_flags})
        return prepared.groupBy("row_key", "layout").agg(*latest_values, *aggregates)

    return apply_per_store_row(cells, aggregate_rows)


def current_cells(cells: DataFrame, sample: Sample | None = None) -> DataFrame:
    """Return the latest ``cell_value`` and the number of ``versions`` per store row and column.

    Pass a ``sample`` of the cells to avoid a full scan just to size the tasks.
    """
    return apply_per_store_row(cells, _aggregate_latest_cells, sample)


def _aggregate_latest_cells(cells: DataFrame) -> DataFrame:
    return (
        cells.groupBy("row_key", "layout", "column_family", "qualifier")
        .agg(
            F.max_by("cell_value", version_key(cells)).alias("cell_value"),
            F.count("*").alias("versions"),
        )
        .select(*COLUMN_KEYS, "cell_value", "versions")
    )


def assemble_rows(cells: DataFrame) -> DataFrame:
    """Build each store row's ``row_data``: a sorted map of family to qualifier to latest value."""
    return apply_per_store_row(cells, _build_row_data)


def _build_row_data(cells: DataFrame) -> DataFrame:
    columns = F.sort_array(
        F.collect_list(F.struct("column_family", "qualifier", "cell_value"))
    )
    families = F.col("families")

    def build_qualifier_map(family: Column) -> Column:
        start = F.array_position(families, family).cast("int")
        length = F.size(families) - F.size(F.array_remove(families, family))
        return F.map_from_arrays(
            *(F.slice(name, start, length) for name in ("names", "values"))
        )

    map_keys = F.array_distinct(families)
    return (
        _aggregate_latest_cells(cells)
        .groupBy("row_key", "layout")
        .agg(columns.alias("columns"))
        .selectExpr(
            *ROW_KEYS,
            "columns.column_family AS families",
            "columns.qualifier AS names",
            "columns.cell_value AS values",
        )
        .select(
            *ROW_KEYS,
            F.map_from_arrays(
                map_keys, F.transform(map_keys, build_qualifier_map)
            ).alias("row_data"),
            F.size(families).alias("column_count"),
        )
    )


def cell_counts(cells: DataFrame) -> DataFrame:
    """Return the ``cell_count`` of each store row, including all versions."""
    return cells.groupBy(*ROW_KEYS).agg(F.count("*").alias("cell_count"))


def first_rows(cells: DataFrame, num_rows: int) -> DataFrame:
    """Return all cells of the first ``num_rows`` store rows by key order."""
    keys = (
        cells.select(*ROW_KEYS).distinct().orderBy("row_key", "layout").limit(num_rows)
    )
    return cells.join(keys, list(ROW_KEYS), "semi")


def key_piece(index: int) -> Column:
    """Return the row key component at zero-based ``index``, or null if the key is too short."""
    return F.get(F.split("row_key", KEY_SEPARATOR), index)


def with_key_columns(df: DataFrame, *layouts: Layout) -> DataFrame:
    """Filter to the given layouts and add their row key components as columns.

    Rows are dropped if their key and its template differ in the number of components.
    """
    layout_col = F.col("layout")
    components = F.col("_pieces")
    component_counts = {
        layout.name: F.lit(len(layout.key_columns)) for layout in layouts
    }
    positions = {}
    for layout in layouts:
        for index, name in enumerate(layout.key_columns):
            positions.setdefault(name, {})[layout.name] = F.lit(index)
    return (
        with_computed(
            filter_by_layout(df, *layouts), "_pieces", F.split("row_key", KEY_SEPARATOR)
        )
        .filter(F.size(components) == case_when(layout_col, component_counts))
        .withColumns(
            {
                name: F.get(components, case_when(layout_col, indices))
                for name, indices in positions.items()
            }
        )
        .drop("_pieces")
    )


def with_payment_date(df: DataFrame, layout: Layout) -> DataFrame:
    """Apply :func:`with_key_columns` and add ``payment_date``, dropping rows with invalid dates."""
    keyed = with_key_columns(df, layout)
    with_date = with_computed(
        keyed, "payment_date", parse_date_prefix(F.col("time_text"))
    )
    return with_date.filter("payment_date IS NOT NULL")


def sort_by_key(cells: DataFrame) -> DataFrame:
    """Sort cells for writing. A very wide store row may span multiple range partitions."""
    return cells.orderBy(*COLUMN_KEYS, *map(F.desc, version_columns(cells)))


def repartition_by_key_range(cells: DataFrame) -> DataFrame:
    """Range-partition scanned cells for a store write, so each task sorts a bounded range."""
    return repartition_by_bounded_ranges(cells, *ROW_KEYS, *_cell_sort_columns(cells))


def _cell_sort_columns(cells: DataFrame) -> list[str]:
    return ["column_family", "qualifier", *version_columns(cells)]
