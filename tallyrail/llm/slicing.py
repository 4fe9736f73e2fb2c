"""Range partitioning with explicit boundaries, so that rows can be routed to other slices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrail.operators.partitioning import shuffle_partitions

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 8


def compute_slice_boundaries(keys: DataFrame) -> list:
    """Return ascending boundaries that split a long or binary column into similar-sized slices.

    The boundary count and sample size scale with the number of shuffle partitions.
    """
    keys = keys.dropna()
    n_samples = (
        shuffle_partitions(keys.sparkSession)
        * _SLICES_PER_PARTITION
        * _SAMPLES_PER_SLICE
    )
    sample = keys.sample(min(1.0, n_samples / max(keys.count(), 1)), seed=0).limit(
        2 * n_samples
    )
    values = sorted(sample.toArrow().column(0).to_pylist())
    return sorted(set(values[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]))


def assign_slice(key: Column, boundaries: Sequence[bytes | int]) -> Column:
    """Find the slice index (the number of boundaries <= ``key``) by binary search; 0 for null."""
    if not boundaries:
        return F.lit(0)
    literals = (
        f"X'{b.hex()}'" if isinstance(b, bytes) else f"{b}L" for b in boundaries
    )
    boundary_array = F.expr(f"array({', '.join(literals)})")
    strides = F.lit(
        [2**power for power in reversed(range(len(boundaries).bit_length()))]
    )

    def advance(idx: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, idx + stride - 1) <= key, idx + stride
        ).otherwise(idx)

    return F.aggregate(strides, F.lit(0), advance)
