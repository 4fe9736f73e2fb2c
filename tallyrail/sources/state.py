"""Keyed state tables, updated incrementally by streaming micro-batches."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyrail.functions.logic import any_of
from tallyrail.functions.times import MICROS_PER_SECOND
from tallyrail.sources.files import Location, publish_atomically, write_parquet

PARTS_PER_ROLLUP = 16
_MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
_MAX_TIME_RANGES = 32


class StateTable:
    """A merge-on-read table with one row per key and upsert cost proportional to batch size.

    Each micro-batch writes a part containing only its changed keys, and reads merge those parts.
    ``merge`` maps columns to aggregate functions such as ``F.sum``; other columns keep their
    latest value. Every ``rollup`` parts are compacted into a larger one, recursively, which keeps
    read and write amplification low however long the stream runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        merge: Mapping[str, Callable[[str], Column]] | None = None,
        rollup: int = PARTS_PER_ROLLUP,
    ):
        if rollup < 2:
            raise ValueError("a rollup must merge at least two parts")
        self.spark = spark
        self.folder = Location(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = keys
        self.merge = merge or {}
        self.rollup = rollup

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch with one row per key. Replaying a batch has no effect.

        Batch IDs must be consecutive and start at 0, as in Structured Streaming.
        """
        part_size = self.rollup
        while batch_id and batch_id % part_size == 0:
            target_part, step = (
                range(batch_id - part_size, batch_id),
                part_size // self.rollup,
            )
            source_parts = (range(start, start + step) for start in target_part[::step])
            self._publish(self._merged(self._scan(source_parts)), target_part)
            part_size *= self.rollup
        if not self._publish(changes, _single_batch_range(batch_id)):
            # A streaming aggregate commits its own state only when all of its rows are consumed.
            changes.write.format("noop").mode("append").save()

    def changed_in(self, batch_id: int) -> DataFrame:
        """Return the rows written by a micro-batch, without merging them with earlier state."""
        return self._scan([_single_batch_range(batch_id)]).drop("_increment")

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current state, or the snapshot preceding batch ID ``before``."""
        if before is None:
            before = max(
                (int(name.split("-")[1]) + 1 for name in self.folder.names()), default=0
            )
        if before == 0:
            return self.spark.createDataFrame([], self.schema).limit(0)
        if before == 1:
            return self.changed_in(0)
        return self._merged(
            self._scan([*self._rolled_up(before - 1), _single_batch_range(before - 1)])
        )

    def _rolled_up(self, end: int) -> Iterable[range]:
        """Yield the fewest parts that cover all batch IDs before ``end``."""
        part_size = 1
        while end:
            while end % (part_size * self.rollup) == 0:
                part_size *= self.rollup
            yield range(end - part_size, end)
            end -= part_size

    def _publish(self, df: DataFrame, part: range) -> bool:
        # Sort by key so that selective reads can skip most of each file.
        sorted_df = df.sortWithinPartitions(*self.keys)
        versioned_df = sorted_df.selectExpr(
            *self.schema.names, f"{part[-1]}L AS _increment"
        )
        return publish_atomically(
            self.folder,
            _part_name(part),
            lambda staging_dir: write_parquet(versioned_df, staging_dir),
        )

    def _scan(self, parts: Iterable[range]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*self.schema]).add("_increment", "long")
        )
        return reader.parquet(
            *((self.folder / _part_name(part)).path for part in parts)
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        agg_exprs = [
            self.merge.get(name, _latest_value)(name).alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        merged_df = df.groupBy(*self.keys).agg(F.max("_increment"), *agg_exprs)
        return merged_df.selectExpr(*self.schema.names)


def window_range_filter(
    time_col: str, window_starts: DataFrame, window_seconds: int
) -> Column:
    """Build a filter on ``time_col`` covering the windows that begin at ``window_starts``.

    Windows are grouped into one range per start hour, merging the closest ranges to stay within
    ``_MAX_TIME_RANGES``. Scans of time-keyed state can skip the gaps, so a single late event does
    not force a micro-batch to read everything from that event to the present.
    """
    micros = F.unix_micros(window_starts.columns[0])
    hourly_bounds = window_starts.groupBy(F.floor(micros / _MICROS_PER_HOUR)).agg(
        F.min(micros), F.max(micros)
    )
    spans = sorted(row[1:] for row in hourly_bounds.dropna().collect())
    gap_indices = range(1, len(spans))
    split_indices = nlargest(
        _MAX_TIME_RANGES - 1, gap_indices, key=lambda i: spans[i][0] - spans[i - 1][1]
    )
    ranges = (
        (spans[start][0], spans[stop - 1][1] + window_seconds * MICROS_PER_SECOND - 1)
        for start, stop in pairwise(
            [0, *sorted(split_indices), len(spans)] if spans else []
        )
    )
    predicates = (
        F.col(time_col).between(*(F.timestamp_micros(F.lit(bound)) for bound in r))
        for r in ranges
    )
    return any_of([F.isnull(time_col), *predicates])


def _single_batch_range(batch_id: int) -> range:
    return range(batch_id, batch_id + 1)


def _part_name(part: range) -> str:
    return f"{part[0]:012d}-{part[-1]:012d}"


def _latest_value(name: str) -> Column:
    return F.max_by(name, "_increment")
