"""Cell store maintenance: retention, compaction, layout rebuilds and repairs.

These jobs never modify or delete stored cells, so they can be interrupted without data loss.
"""

import logging
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrail.functions.logic import any_of
from tallyrail.functions.times import epoch_micros
from tallyrail.layouts import BULK_LAYOUTS, BY_ID, KEY_COLUMN_CELLS, Layout
from tallyrail.operators.cell_filters import family_is, newest_versions, written_in
from tallyrail.operators.joins import join_skewed
from tallyrail.operators.ranking import top_n_per_group
from tallyrail.operators.store_rows import (
    COLUMN_KEYS,
    ROW_KEYS,
    current_rows,
    sort_by_key,
    repartition_by_key_range,
    filter_by_layout,
    is_column,
    version_key,
)
from tallyrail.schemas import CELL_COLUMNS
from tallyrail.session import run_concurrently
from tallyrail.sources.files import Location, publish_atomically, write_csv
from tallyrail.sources.store import Store
from tallyrail.sources.workspace import materialize

logger = logging.getLogger(__name__)

# Together these prune a column to about 10,000 versions; columns with fewer are unaffected.
_VERSION_SAMPLE_FRACTION = 0.002
_MIN_SAMPLED_VERSIONS = 20


def is_expired(now: datetime, layouts: Iterable[Layout]) -> Column:
    """Return whether a cell has exceeded the TTL of its column family in its layout."""
    layouts_by_rule = {}
    for layout in layouts:
        for family, ttl_days in layout.families.items():
            if ttl_days is not None:
                layouts_by_rule.setdefault((family, ttl_days), []).append(layout.name)
    return any_of(
        family_is(family)
        & written_in(end=now - timedelta(days=ttl_days))
        & F.col("layout").isin(names)
        for (family, ttl_days), names in layouts_by_rule.items()
    )


def purge_expired_cells(
    cells: DataFrame,
    target: Store,
    report_dir: str,
    now: datetime,
    layouts: Sequence[Layout] = BULK_LAYOUTS,
) -> None:
    """Copy unexpired cells to ``target`` and write a CSV report of expired cell counts.

    A large store is range-partitioned by key to bound how much each task sorts on write.
    """
    load_name = f"sweep-{epoch_micros(now)}"
    expired = is_expired(now, layouts)
    expired_counts = (
        cells.filter(expired)
        .groupBy("layout", "column_family")
        .agg(F.count("*").alias("expired_cells"))
    )
    reports = Location(target.spark, report_dir)
    target.declare(layouts)
    run_concurrently(
        target.spark,
        lambda: target.fill(
            repartition_by_key_range(cells.filter(~expired)), load_name
        ),
        lambda: publish_atomically(
            reports, load_name, lambda staging: write_csv(expired_counts, staging)
        ),
    )
    logger.info(
        "expired cells per layout and family are listed in %s",
        (reports / load_name).path,
    )


def compact(cells: DataFrame, target: Store, max_versions: int) -> DataFrame:
    """Copy each column's latest versions to ``target`` and read them back with ``version_rank``.

    Loads are sorted only within each file. The compacted copy is globally sorted by key, so a
    range scan reads only a few files.
    """
    partitioned = prune_skewed_versions(cells, max_versions).repartitionByRange(
        *COLUMN_KEYS
    )
    latest = newest_versions(max_versions, rank="version_rank")(partitioned)
    latest = latest.withColumn("version_rank", F.col("version_rank").cast("int"))
    target.fill(latest, f"newest-{max_versions}", ["version_rank"])
    return target.read(version_rank="integer").select(*latest.columns)


def prune_skewed_versions(cells: DataFrame, max_versions: int) -> DataFrame:
    """Drop most old versions of skewed columns, always keeping the latest ``max_versions``.

    If a sample contains enough versions of a column, anything older than those is safe to drop.
    Each column then fits in one task, so a single shuffle can both rank and sort.
    """
    cutoff_rank = max(max_versions, _MIN_SAMPLED_VERSIONS)
    sample = cells.select(*COLUMN_KEYS, version_key(cells).alias("_floor")).sample(
        _VERSION_SAMPLE_FRACTION, seed=0
    )
    latest_sampled = top_n_per_group(
        sample, COLUMN_KEYS, [F.desc("_floor")], cutoff_rank
    )
    cutoffs = materialize(
        latest_sampled.filter(F.col("position") == cutoff_rank).drop("position")
    )
    joined = join_skewed(cells, cutoffs, COLUMN_KEYS, "left")
    return joined.filter(
        F.isnull("_floor") | (version_key(cells) >= F.col("_floor"))
    ).drop("_floor")


def rekey(cells: DataFrame, layout: Layout) -> DataFrame:
    """Return the by-id cells with ``new_row_key``, which is null if a key component is missing."""
    key_mapping = _build_row_key_mapping(cells, [layout]).select(
        "row_key", "new_row_key"
    )
    return join_skewed(
        filter_by_layout(cells, BY_ID), materialize(key_mapping), ["row_key"], "left"
    )


def rebuild_layout(
    cells: DataFrame, layout: Layout, target: Store, quarantine: Store
) -> DataFrame:
    """Rekey the by-id cells, write them in key order, and return them with both keys.

    Rows with a missing key component are written to ``quarantine`` in full and unchanged.
    """
    rekeyed = materialize(rekey(cells, layout))
    load_name = f"rebuild-{layout.name}"
    valid_cells = rekeyed.filter("new_row_key IS NOT NULL")
    target_cells = _apply_new_keys(
        valid_cells.withColumn("new_layout", F.lit(layout.name))
    )
    target.declare([layout])
    run_concurrently(
        target.spark,
        lambda: target.fill(sort_by_key(target_cells), load_name),
        lambda: quarantine.fill(rekeyed.filter("new_row_key IS NULL"), load_name),
    )
    return valid_cells.withColumnRenamed("row_key", "source_row_key")


def find_missing_cells(
    cells: DataFrame, layouts: Sequence[Layout] = BULK_LAYOUTS
) -> DataFrame:
    """Return the cells missing from the secondary layouts, each with its ``source_row_key``.

    The by-id layout is the source of truth. The result has every by-id cell version that another
    layout lacks under the payment's key, whether a whole row, a column or one update is missing.
    Appending it to the store fully backfills those layouts.
    """
    secondary_layouts = [layout for layout in layouts if layout != BY_ID]
    key_mapping = _build_row_key_mapping(cells, secondary_layouts)
    expected = _apply_new_keys(
        join_skewed(filter_by_layout(cells, BY_ID), key_mapping, ["row_key"])
    )
    # The join key includes the write timestamp, so rows with millions of versions don't cause skew.
    existing = filter_by_layout(cells, *secondary_layouts).select(
        F.struct(*CELL_COLUMNS).alias("_cell")
    )
    return expected.join(existing, F.struct(*CELL_COLUMNS) == F.col("_cell"), "anti")


def find_unrepairable_rows(
    cells: DataFrame, layouts: Sequence[Layout] = BULK_LAYOUTS
) -> DataFrame:
    """Return the rows of the secondary layouts that a backfill can't repair.

    ``problem`` is ``shared_key`` when several by-id ``payments`` collide on the key, which mixes
    their cells, and ``no_master`` for orphaned rows that match no payment.
    """
    secondary_layouts = [layout for layout in layouts if layout != BY_ID]
    expected_keys = _build_row_key_mapping(cells, secondary_layouts).selectExpr(
        "new_layout", "new_row_key", "1"
    )
    existing_keys = filter_by_layout(cells, *secondary_layouts).selectExpr(
        *ROW_KEYS, "0 AS claims"
    )
    return (
        existing_keys.union(expected_keys)
        .groupBy(*ROW_KEYS)
        .agg(F.sum("claims").alias("payments"))
        .filter("payments != 1")
        .withColumn("problem", F.expr("if(payments = 0, 'no_master', 'shared_key')"))
    )


def _build_row_key_mapping(cells: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Map each by-id ``row_key`` to its ``new_row_key`` per ``new_layout``, dropping null keys."""
    key_columns = {name for layout in layouts for name in layout.key_columns}
    key_cells = {
        name: cell for name, cell in KEY_COLUMN_CELLS.items() if name in key_columns
    }
    source = filter_by_layout(cells, BY_ID)
    new_keys = (
        F.struct(
            F.lit(layout.name).alias("new_layout"),
            layout.row_key().alias("new_row_key"),
        )
        for layout in layouts
    )
    return (
        current_rows(
            source.filter(is_column(*key_cells.values())) if key_cells else source,
            key_cells,
        )
        .withColumn("transaction_id", F.col("row_key"))
        .select("row_key", F.inline(F.array(*new_keys)))
        .filter("new_row_key IS NOT NULL")
    )


def _apply_new_keys(cells: DataFrame) -> DataFrame:
    """Replace the layout and row key of by-id cells with ``new_layout`` and ``new_row_key``."""
    # Rows that collide on a key may have versions with the same timestamp; write_id breaks ties.
    write_id = (
        "write_id" if "write_id" in cells.columns else "xxhash64(row_key) AS write_id"
    )
    return cells.selectExpr(
        "new_layout AS layout",
        "new_row_key AS row_key",
        *CELL_COLUMNS[2:],
        write_id,
        "row_key AS source_row_key",
    )
