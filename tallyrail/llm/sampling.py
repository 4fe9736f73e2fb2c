"""Deterministic, size-limited sampling of labelled texts for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LABELS = 1_000


def uniform(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2**53


def is_held_out(folds: int, fold: int) -> Column:
    """Return whether a row is in the given fold, based on the CRC-32 of ``doc_id`` as a string."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def sample_excerpt(text: Column, length: int) -> Column:
    """Extract up to ``length`` characters, starting at an offset derived from the text's hash."""
    n_offsets = F.greatest(F.length(text) - length + 1, F.lit(1))
    return F.substring(text, F.pmod(F.hash(text), n_offsets) + 1, length)


def balanced_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample up to ``size`` distinct (``key``, ``label``) pairs, roughly balanced across labels.

    ``weight`` is the number of input rows each pair represents. Rows with a null key or label are
    dropped. Sampling depends only on the keys, not on row order or partitioning.
    """
    counts = dict(
        df.select("label").dropna().groupBy("label").count().take(MAX_LABELS + 1)
    )
    if len(counts) > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} different labels")
    weights = [max(1.0, count * len(counts) / size) for count in counts.values()]
    weight_by_label = F.map_from_arrays(F.lit(list(counts)), F.lit(weights))
    weight = weight_by_label[F.col("label")] if counts else F.lit(1.0)
    priority = uniform(key) * F.col("weight")
    sampled = (
        df.select(key, "label")
        .dropna()
        .withColumn("weight", weight)
        .filter(priority < 1)
    )
    return sampled.distinct().orderBy(priority, "label").limit(size)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, size: int
) -> DataFrame:
    """Return ``text``, ``label`` and ``weight`` for up to ``size`` ids labelled 0 or 1.

    The ids are sampled first and broadcast, so the corpus is scanned once and is not shuffled. An
    id with both labels counts towards both classes. If an id has several texts, the lexicographic
    minimum is used. Null texts are dropped.
    """
    int_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    sampled_ids = F.broadcast(
        balanced_sample(int_labels.filter("label IN (0, 1)"), "doc_id", size)
    )
    joined = docs.select("doc_id", "text").dropna().join(sampled_ids, "doc_id")
    deduplicated = joined.groupBy("doc_id", "label", "weight").agg(
        F.min("text").alias("text")
    )
    return deduplicated.drop("doc_id")
