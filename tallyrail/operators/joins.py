"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrail.functions.logic import all_of
from tallyrail.operators.partitioning import (
    estimated_bytes,
    fits_broadcast,
    is_plain_scan,
    shuffle_partitions,
)
from tallyrail.operators.ranking import with_row_number
from tallyrail.sources.workspace import materialize

HOT_KEY_SAMPLE_FRACTION = 0.01
# Hash tables can't spill, so use a sort-merge join above this many lookup Parquet bytes per task.
_HASH_JOIN_BYTES_PER_TASK = 8 * 2**20
_SIEVE_WORDS = 2**18
# Types whose equal values always have equal hashes, unlike collated strings.
_BLOOM_FILTER_TYPES = ("string", "binary", "int", "bigint")


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    keys_like: DataFrame | None = None,
    few_match: bool = False,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    A lookup within the session's broadcast threshold is broadcast, which avoids shuffling ``rows``.
    If its estimated size exceeds the threshold, it is materialized first to get its actual size.
    If it is still too large, a shuffle join with salted hot keys is used. When each lookup
    partition fits in a hash table, a shuffled hash join avoids sorting or buffering ``rows``.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. Hot keys are detected by sampling
    ``rows``; if that is expensive to compute, pass a scan with the same keys as ``keys_like``.
    With ``few_match``, inner and semi joins use a Bloom filter to drop most unmatched rows before
    the shuffle, where a task might otherwise buffer its entire input.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"unsupported join type {how!r}")
    if not fits_broadcast(lookup) and not is_plain_scan(lookup):
        lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return _join(rows, F.broadcast(lookup), keys, how, nulls_match)

    hot_keys = F.broadcast(
        _find_hot_keys(rows if keys_like is None else keys_like, keys)
    )
    if few_match and how in ("inner", "semi"):
        rows = _apply_bloom_filter(rows, lookup, keys)
    num_salts = F.coalesce("_salts", F.lit(1))
    # Salt by input partition id: unlike a hash it spreads out exact duplicates, and unlike a
    # random number it is stable across task retries.
    salted = _join(rows, hot_keys, keys, "left", True).withColumn(
        "_salt", F.pmod(F.spark_partition_id(), num_salts)
    )
    replicated = _join(lookup, hot_keys, keys, "left", True).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    if (
        estimated_bytes(lookup)
        <= shuffle_partitions(rows.sparkSession) * _HASH_JOIN_BYTES_PER_TASK
    ):
        replicated = replicated.hint("shuffle_hash")
    joined = _join(
        salted.drop("_salts"),
        replicated.drop("_salts"),
        [*keys, "_salt"],
        how,
        nulls_match,
    )
    return joined.drop("_salt")


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that exceed one shuffle partition, with their salt count in ``_salts``.

    There are fewer hot keys than partitions, so the result is safe to broadcast. Sampling only
    affects load balancing and never changes the join result.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    counts = (
        rows.select(*keys)
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(*keys)
        .count()
    )
    share = F.col("count") / counts.agg(F.sum("count")).scalar()
    salt_counts = counts.select(
        *keys, F.ceil(share * num_partitions).cast("int").alias("_salts")
    )
    return materialize(salt_counts.filter("_salts > 1"))


def _apply_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``rows`` with a Bloom filter on the lookup keys, never dropping a matching row.

    Each key sets three bits in one 64-bit word. The word count is bounded, so the filter is safe
    to broadcast; a lookup that saturates it only passes more false positives to the exact join.
    """
    key_types = rows.select(*keys).dtypes
    if key_types != lookup.select(*keys).dtypes or any(
        dtype not in _BLOOM_FILTER_TYPES for _, dtype in key_types
    ):
        return rows
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("long")
    word_index = F.pmod(key_hash, F.lit(_SIEVE_WORDS))
    positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 48, 56)
    )
    bit1, bit2, bit3 = (F.call_function("shiftleft", one, pos) for pos in positions)
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "semi")


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    operator = "<=>" if nulls_match else "="
    condition = all_of(
        F.expr(f"`{key}` {operator} `{alias}`") for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_first(rows: DataFrame, lookup: DataFrame, key: str, order: str) -> DataFrame:
    """Join each row to its first match by ``order``, dropping unmatched rows."""
    value_cols = [name for name in lookup.columns if name != key]
    first_per_key = lookup.groupBy(key).agg(
        F.min_by(F.struct(*value_cols), order).alias("_first")
    )
    return join_skewed(rows, first_per_key.select(key, "_first.*"), [key])


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, found: str) -> DataFrame:
    """Left join a lookup on its unique key. Unmatched rows get nulls and a false ``found``."""
    joined = join_skewed(rows, lookup.withColumn(found, F.lit(True)), [key], "left")
    return joined.withColumn(found, F.isnotnull(found))


def total_rows(rows: DataFrame) -> Column:
    """Return the row count as a scalar subquery that any DataFrame can use without a join."""
    return rows.agg(F.count("*")).scalar()


def collect_sorted_lists(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Collect each key's non-null values into a sorted list, preserving duplicates.

    Duplicates are pre-aggregated into counts, so a hot key with few distinct values is cheap to
    shuffle. Each list must still fit in one row; :func:`collect_paged_lists` has no such limit.
    """
    counts = rows.filter(F.isnotnull(value)).groupBy(key, value).count()
    runs = F.sort_array(F.collect_list(F.struct(value, "count")))
    repeated = F.transform(
        runs, lambda run: F.array_repeat(run[value], run["count"].cast("int"))
    )
    return counts.groupBy(key).agg(F.flatten(repeated).alias(name))


def collect_paged_lists(
    rows: DataFrame, key: str, value: str, name: str, page_size: int
) -> DataFrame:
    """Collect each key's sorted non-null values into one list of up to ``page_size`` per ``page``."""
    ranked = with_row_number(
        rows.filter(F.isnotnull(value)).select(key, value), [key], [value]
    )
    page = F.expr(f"(position - 1) div {page_size}").alias("page")
    return ranked.groupBy(key, page).agg(
        F.sort_array(F.collect_list(value)).alias(name)
    )
