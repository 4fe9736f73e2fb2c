"""Helpers for running NumPy and Arrow code on executors over size-bounded chunks of text."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from importlib.util import find_spec
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail.llm.arrays import lengths_to_offsets, find_runs
from tallyrail.sources.workspace import shared_folder

# An operator's intermediate arrays use roughly 20x the memory of its input chunk.
TEXT_CHUNK_BYTES = 2 * 2**20

_ship_lock = threading.Lock()


def chunk_slices(
    texts: pa.Array, chunk_bytes: int = TEXT_CHUNK_BYTES
) -> Iterator[slice]:
    """Return row slices of about ``chunk_bytes`` of text each, never splitting a text."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    starts, _ = find_runs(byte_offsets // chunk_bytes)
    return (
        slice(*bounds) for bounds in pairwise(np.append(starts, len(texts)).tolist())
    )


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = TEXT_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``chunk_bytes`` in their ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in chunk_slices(batch["text"], chunk_bytes)
    )


def release_memory_after(results: Iterable) -> Iterator:
    """Yield a task's results, then release unused memory from the Arrow pool.

    Workers are reused across tasks and would otherwise retain their peak allocation.
    """
    yield from results
    pa.default_memory_pool().release_unused()


def map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package importable on the workers."""
    ship_package(df.sparkSession.sparkContext)
    return df.mapInArrow(lambda batches: release_memory_after(func(batches)), schema)


def apply_to_texts(
    func: Callable[..., pa.Array], return_type: str, text: Column, *extra_cols: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to ``text`` and ``extra_cols``. Null text becomes empty."""
    ship_package(SparkSession.active().sparkContext)

    def apply_in_chunks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        return release_memory_after(
            func(*(column[rows] for column in columns))
            for columns in (
                batch if isinstance(batch, tuple) else (batch,) for batch in batches
            )
            for rows in chunk_slices(columns[0])
        )

    return F.arrow_udf(apply_in_chunks, return_type)(
        F.coalesce(text, F.lit("")), *extra_cols
    )


def ship_package(context: SparkContext) -> None:
    """Distribute this package to the Python workers unless they can already import it."""
    with _ship_lock:
        _add_package_once(context)


@cache
def _add_package_once(context: SparkContext) -> None:
    spark = SparkSession.active()
    package_dir = Path(__file__).parents[1]
    package_name = package_dir.name

    def check_importable(batches):
        for _ in batches:
            yield pa.record_batch({"found": [find_spec(package_name) is not None]})

    if (
        spark.range(0, 1, 1, 1)
        .mapInArrow(check_importable, "found boolean")
        .collect()[0]
        .found
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    zip_path = shared_folder(spark).scratch() / f"{package_name}-workers.zip"
    zip_path.create_bytes(buffer.getvalue())
    context.addPyFile(zip_path.uri)
