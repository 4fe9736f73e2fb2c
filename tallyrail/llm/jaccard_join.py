"""Exact Jaccard similarity self-join on documents' word n-grams, using prefix trees.

1. Each document becomes a set of n-grams in a global order, rare ones first. Documents with
   identical sets form an equivalence *class*, which is processed only once.
2. Similar sets share an element early in that order, so only their prefixes are shuffled (prefix
   filtering). Sets that share elements form *blocks*, and every similar pair is in at least one block.
3. Blocks are split into *tiles* of bounded size. Each tile is joined using a :class:`SetTrie`.

Near-duplicates are clustered without enumerating their pairs: a tile emits at most one edge per
set, and a large block is compared exhaustively only where its sets aren't yet known to be connected.

A document's set contains its distinct word n-grams after ASCII lowercasing. With fewer than ``n``
words it contains the whole word sequence. A null or wordless text has an empty set and matches
nothing. Texts are never truncated. Rows with a null or duplicate id are processed like any other,
and columns other than ``doc_id`` and ``text`` are ignored. N-grams are compared by 56-bit hashes
and sets by 128-bit hashes.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrail.functions.text import ascii_lower
from tallyrail.llm.arrays import to_byte_buffer, lengths_to_offsets, sorted_unique
from tallyrail.llm.set_trie import SetTrie
from tallyrail.llm.tables import document_key, unique_column_name
from tallyrail.llm.words import (
    PROFILE_FRACTION,
    NgramProfile,
    WordBatch,
    profile_ngrams,
)
from tallyrail.llm.workers import map_batches, text_chunks
from tallyrail.operators.components import connected_components
from tallyrail.operators.joins import join_skewed
from tallyrail.sources.workspace import materialize

# Extend prefixes beyond the minimum length by this percentage of the set size. Similar sets then
# share many prefix elements, which distinguishes them from sets that only quote the same passage.
_EXTRA_PREFIX_PERCENT = 8
_EDGES_PER_BATCH = 10_000


@dataclass(frozen=True)
class Similarity:
    """Documents match when their ``n``-gram sets have a Jaccard similarity of at least ``percent``.

    The other fields tune performance and never affect results. A tile consists of at most two
    chunks, each limited to roughly ``chunk_sets`` sets or ``chunk_ngrams`` n-grams.
    """

    n: int = 5
    percent: int = 80
    chunk_sets: int = 128
    chunk_ngrams: int = 2**18
    profile_fraction: float = PROFILE_FRACTION

    def __post_init__(self):
        if self.n < 1 or not 0 < self.percent <= 100:
            raise ValueError("n must be positive and percent between 1 and 100")


class SimilarPairs(NamedTuple):
    """``members`` maps each row to its class; ``pairs`` lists all similar pairs of distinct classes."""

    members: DataFrame
    pairs: DataFrame


class _Candidates(NamedTuple):
    rows: DataFrame
    blocks: DataFrame
    sets: DataFrame


def find_similar_pairs(
    docs: DataFrame, config: Similarity = Similarity()
) -> SimilarPairs:
    """Return all similar pairs as ``class_a < class_b`` with their ``jaccard`` similarity.

    The pair count is quadratic in cluster size; :func:`cluster_near_duplicates` avoids listing pairs.
    """
    rows, blocks, sets = _generate_candidates(docs, config)
    chunk = _assign_chunk("chunks")
    tiles = blocks.select("block", "class", _explode_tiles(chunk, F.col("chunks")))
    fields = {"class_a": "binary", "class_b": "binary", "jaccard": "double"}
    pairs = _join_tiles(tiles, sets, _find_all_edges, config, fields).distinct()
    return SimilarPairs(
        rows.selectExpr("key.doc_id", "class", "size AS n_shingles"), pairs
    )


def cluster_near_duplicates(
    docs: DataFrame, config: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
    """
    rows = materialize(_assign_components(docs, config))
    components = rows.groupBy("group").agg(
        F.min("key.doc_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return join_skewed(rows, components, ["group"]).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        "component_id",
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, config: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, preserving all columns.

    Null ids sort last, and ties are broken by a hash of the text. Among rows with the same id and
    text, an arbitrary one is kept.
    """
    key_col = unique_column_name(docs, "key")
    count_col = unique_column_name(docs, "copies")
    key_counts = _assign_components(docs, config).groupBy("group", "key").count()
    first = F.min(F.struct(F.isnull("key.doc_id"), "key", "count"))
    representatives = key_counts.groupBy("group").agg(
        first["key"].alias(key_col), first["count"].alias(count_col)
    )
    # Use a hash join to avoid sorting the texts. Only rows with duplicate keys then need a sort.
    keys = materialize(representatives.drop("group")).hint("shuffle_hash")
    selected = docs.withColumn(key_col, document_key()).join(keys, key_col)
    deduplicated = selected.filter(F.col(count_col) > 1).dropDuplicates([key_col])
    return (
        selected.filter(F.col(count_col) == 1)
        .union(deduplicated)
        .drop(key_col, count_col)
    )


def _assign_components(docs: DataFrame, config: Similarity) -> DataFrame:
    rows, blocks, sets = _generate_candidates(docs, config)

    def find_edges(tiles: DataFrame) -> DataFrame:
        fields = {"node": "binary", "component": "binary"}
        return materialize(
            _join_tiles(tiles, sets, _find_spanning_edges, config, fields)
        )

    def label_components(edges: DataFrame) -> DataFrame:
        return materialize(connected_components(edges, "node", "component"))

    labels = label_components(find_edges(_build_overlapping_tiles(blocks)))
    large_blocks = blocks.filter("chunks > 1")
    if not large_blocks.isEmpty():
        extra_edges = find_edges(
            _build_unresolved_tiles(
                materialize(_join_component_labels(large_blocks, labels)), config
            )
        )
        if not extra_edges.isEmpty():
            labels = label_components(labels.union(extra_edges))
    return _join_component_labels(rows, labels).select("key", "size", "group")


def _join_component_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = join_skewed(df, labels.toDF("class", "group"), ["class"], "left")
    return labelled.withColumn("group", F.coalesce("group", "class"))


def _generate_candidates(docs: DataFrame, config: Similarity) -> _Candidates:
    texts = docs.select(document_key().alias("key"), "text")
    sample = docs.select("text").sample(config.profile_fraction, seed=0)
    profile = profile_ngrams(
        sample.select(ascii_lower("text").alias("text")), config.n, 1.0
    )
    broadcast_profile = docs.sparkSession.sparkContext.broadcast(profile)
    rows = materialize(_compute_prefixes(texts, broadcast_profile, config))
    blocks = _build_candidate_blocks(
        materialize(_find_shared_prefix_elements(rows, config)), config
    )

    # Full sets are larger than the texts, so recompute them only for the few candidate classes.
    candidate_keys = (
        rows.groupBy("class")
        .agg(F.min("key").alias("key"))
        .join(blocks.select("class").distinct(), "class")
    )

    def encode_sets(batches):
        for chunk in text_chunks(batches):
            sets = _build_ngram_sets(chunk["text"], config.n, broadcast_profile.value)
            elements = pa.array([ngrams.tobytes() for ngrams in sets], pa.binary())
            yield pa.record_batch({"class": chunk["class"], "elements": elements})

    candidate_texts = texts.join(candidate_keys.hint("shuffle_hash"), "key").select(
        "class", "text"
    )
    deduplicated = candidate_texts.dropDuplicates(["class"])
    sets = materialize(
        map_batches(deduplicated, encode_sets, "class binary, elements binary")
    )
    return _Candidates(rows.drop("prefix"), blocks, sets)


def _build_ngram_sets(
    texts: pa.Array, n: int, profile: NgramProfile
) -> list[np.ndarray]:
    """Encode each text's set as sorted integers whose high byte puts likely rare n-grams first.

    Frequent n-grams sort last. The rest are ordered longest first, since long words are rarer.
    """
    words = WordBatch(pc.ascii_lower(texts))
    hashes = words.ngram_hashes(n)
    _, byte_offsets = to_byte_buffer(words.values)
    ends = np.arange(len(hashes)) + np.minimum(words.remaining, n)
    length_ranks = 127 - np.minimum(byte_offsets[ends] - byte_offsets[:-1], 127).astype(
        np.uint64
    )
    levels = profile.levels(hashes)
    elements = (np.where(levels > 0, 127 + levels, length_ranks) << 56) | (hashes >> 8)
    counts = np.maximum(words.counts - n + 1, words.counts > 0)
    return [
        sorted_unique(elements[start : start + count])
        for start, count in zip(
            words.offsets[:-1].tolist(), counts.tolist(), strict=True
        )
    ]


def _compute_prefixes(
    texts: DataFrame, broadcast_profile: Broadcast, config: Similarity
) -> DataFrame:
    """Compute each row's class and the size and prefix of its n-gram set."""

    def extract_prefixes(batches):
        for chunk in text_chunks(batches):
            sets = _build_ngram_sets(chunk["text"], config.n, broadcast_profile.value)
            sizes = np.array([len(ngrams) for ngrams in sets], np.int64)
            max_unmatched = sizes * (100 - config.percent) // 100
            lengths = np.minimum(
                sizes, max_unmatched + (sizes * _EXTRA_PREFIX_PERCENT + 99) // 100
            )
            prefixes = np.concatenate(
                [ngrams[:n] for ngrams, n in zip(sets, lengths, strict=True)]
            )
            # Empty sets must not match each other, so derive their class from the row key.
            classes = [
                xxhash.xxh3_128_digest(
                    ngrams if len(ngrams) else str(chunk["key"][row]).encode()
                )
                for row, ngrams in enumerate(sets)
            ]
            prefix = pa.ListArray.from_arrays(
                lengths_to_offsets(lengths), prefixes.view(np.int64)
            )
            yield pa.record_batch(
                {"key": chunk["key"], "class": classes, "size": sizes, "prefix": prefix}
            )

    schema = "key struct<doc_id long, text_hash long>, class binary, size long, prefix array<long>"
    return map_batches(texts, extract_prefixes, schema)


def _find_shared_prefix_elements(prefixes: DataFrame, config: Similarity) -> DataFrame:
    """Return the prefix elements that could be the first one a set shares with a similar set.

    ``reach`` is the positional filter bound: the largest set size that could still match, given
    the elements remaining from this position.
    """
    percent = config.percent
    postings = prefixes.dropDuplicates(["class"]).select(
        "class", "size", F.posexplode("prefix").alias("position", "element")
    )
    # Frequent elements (negative values) are known to be shared, so salt them to avoid skew.
    is_frequent = F.col("element") < 0
    partition_key = F.when(is_frequent, F.xxhash64("element", "class")).otherwise(
        F.col("element")
    )
    shared = postings.withColumn(
        "holders", F.count("*").over(Window.partitionBy(partition_key))
    ).filter(is_frequent | (F.col("holders") > 1))
    min_overlap = f"((size * {percent} + 99) div 100)"
    return (
        shared.withColumn("shared", F.count("*").over(Window.partitionBy("class")))
        .filter(f"shared >= ({min_overlap} * {_EXTRA_PREFIX_PERCENT} + 99) div 100")
        .filter(f"position <= size - {min_overlap}")
        .selectExpr(
            "class",
            "size",
            "element",
            f"(size - position) * {100 + percent} div {percent} - size AS reach",
        )
    )


def _build_candidate_blocks(elements: DataFrame, config: Similarity) -> DataFrame:
    """Return the classes in each block, with the block's number of ``chunks`` and its ``hub``.

    The blocking key identifies the smallest set containing an element. Elements with the same
    smallest set form one block, so near-duplicates that share a thousand elements are compared
    only a few times.
    """
    block_key = F.shiftleft("size", 32) + F.shiftrightunsigned(F.xxhash64("class"), 32)
    element_stats = (
        elements.groupBy("element")
        .agg(
            F.count("*").alias("holders"),
            F.min(block_key).alias("block"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
        )
        .filter("holders > 1")
    )
    members = materialize(
        elements.join(materialize(element_stats), "element")
        .filter("least_size <= reach AND size <= most_reach")
        .groupBy("block", "class", "size")
        .agg(F.max("reach").alias("reach"))
    )
    # The hub is the set with the fewest unshared elements, as it is most likely to match the rest.
    hub = F.max(F.struct(F.col("reach") / F.col("size"), "class"))["class"]
    block_stats = (
        members.groupBy("block")
        .agg(
            F.count("*").alias("sets"), F.sum("size").alias("ngrams"), hub.alias("hub")
        )
        .filter("sets > 1")
        .select(
            "block",
            "hub",
            _num_chunks(F.col("sets"), F.col("ngrams"), config).alias("chunks"),
        )
    )
    return materialize(members.join(materialize(block_stats), "block"))


def _num_chunks(sets: Column, ngrams: Column, config: Similarity) -> Column:
    required_chunks = F.greatest(sets / config.chunk_sets, ngrams / config.chunk_ngrams)
    return F.least(F.ceil(required_chunks), sets)


def _assign_chunk(num_chunks_col: str, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "block", "class"), num_chunks_col)


def _explode_tiles(chunk: Column, num_chunks: Column) -> Column:
    """Emit one row per tile pairing ``chunk`` with one of the first ``num_chunks`` chunks."""
    chunk_ids = F.sequence(F.lit(0), num_chunks - 1)
    pairs = F.transform(chunk_ids, lambda other: F.sort_array(F.array(chunk, other)))
    return F.explode(pairs).alias("tile")


def _build_overlapping_tiles(blocks: DataFrame) -> DataFrame:
    """Split each block into a linear number of overlapping tiles that connect most near-duplicates.

    A small block is a single tile. Each set goes to up to two random tiles, and the hub to all.
    """
    all_tiles = F.sequence(F.lit(0), F.col("chunks") - 1)
    random_tiles = F.array_distinct(
        F.array(_assign_chunk("chunks", 1), _assign_chunk("chunks", 2))
    )
    tiles = F.when(F.col("class") == F.col("hub"), all_tiles).otherwise(random_tiles)
    return blocks.select("block", "class", F.explode(tiles).alias("tile"))


def _build_unresolved_tiles(blocks: DataFrame, config: Similarity) -> DataFrame:
    """Build tiles covering every pair in a block, except those within its largest known component."""
    component_stats = blocks.groupBy("block", "group").agg(
        F.count("*").alias("sets"), F.sum("size").alias("ngrams")
    )
    largest = F.max(F.struct("sets", "ngrams", "group"))
    unresolved_counts = (
        F.sum("sets") - largest["sets"],
        F.sum("ngrams") - largest["ngrams"],
    )
    block_stats = component_stats.groupBy("block").agg(
        largest["group"].alias("settled_group"),
        _num_chunks(largest["sets"], largest["ngrams"], config).alias("settled"),
        _num_chunks(*unresolved_counts, config).alias("loose"),
    )
    is_unresolved = F.col("group") != F.col("settled_group")
    unresolved_chunks = F.col("loose")
    chunk = F.when(is_unresolved, _assign_chunk("loose")).otherwise(
        unresolved_chunks + _assign_chunk("settled")
    )
    chunks_to_compare = F.when(
        is_unresolved, unresolved_chunks + F.col("settled")
    ).otherwise(unresolved_chunks)
    return blocks.join(
        materialize(block_stats.filter(unresolved_chunks > 0)), "block"
    ).select("block", "class", _explode_tiles(chunk, chunks_to_compare))


def _join_tiles(
    tiles: DataFrame,
    sets: DataFrame,
    find_edges: Callable[[list[bytes], list[np.ndarray], int], Iterable[tuple]],
    config: Similarity,
    fields: dict[str, str],
) -> DataFrame:
    """Apply ``find_edges`` to each tile's sorted classes and their sets, and return the edges."""

    def iter_edges(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, tile in groupby(rows, itemgetter("block", "tile")):
            members = {
                row["class"]: np.frombuffer(row["elements"], np.uint64) for row in tile
            }
            if len(members) > 1:
                yield from find_edges(
                    list(members), list(members.values()), config.percent
                )

    def join_partition(batches):
        edges = iter_edges(batches)
        while edge_batch := list(islice(edges, _EDGES_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*edge_batch, strict=True))), names=list(fields)
            )

    partitioned = tiles.join(sets, "class").repartition("block", "tile")
    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    return map_batches(
        partitioned.sortWithinPartitions("block", "tile", "class"),
        join_partition,
        schema,
    )


def _find_all_edges(
    classes: list[bytes], sets: list[np.ndarray], percent: int
) -> Iterator[tuple]:
    for member, neighbors, overlaps in SetTrie(sets).similar(percent):
        for neighbor, overlap in zip(
            neighbors.tolist(), overlaps.tolist(), strict=True
        ):
            union_size = len(sets[member]) + len(sets[neighbor]) - overlap
            yield *sorted((classes[member], classes[neighbor])), overlap / union_size


def _find_spanning_edges(
    classes: list[bytes], sets: list[np.ndarray], percent: int
) -> Iterator[tuple]:
    """Connect each class to the smallest class in its connected component within the tile."""
    roots = np.arange(len(sets))
    for member, neighbors, _ in SetTrie(sets).similar(percent):
        should_merge = np.zeros(len(sets), bool)
        should_merge[roots[neighbors]] = should_merge[roots[member]] = True
        roots[should_merge[roots]] = should_merge.argmax()
    return (
        (classes[node], classes[root])
        for node, root in enumerate(roots)
        if node != root
    )
