"""Exact top-k search by inner product with a pivot-distance index (iDistance; Jagadish et al.).

Each vector is keyed by its nearest pivot and its distance from that pivot. A pivot's vectors are
partitioned by distance into *annuli*, which are split into pages of bounded size. Consecutive pages
form a *shard* (``shelf`` in column and field names).

Since ``2 dot(q, x) = |q|^2 + |x|^2 - |q - x|^2``, a query's current k-th best score gives a search
radius that contains every better vector. By the triangle inequality, such a vector's distance from
a pivot differs from the query's by at most that radius. Queries probe annuli nearest first, in
rounds of increasing size. Each round tightens the radii, and the search stops when no remaining
annulus is in range.

Each task compares one bounded group of queries with one shard, and only a few groups run
concurrently. Even if nothing is pruned and run time grows with queries times rows, task memory
stays bounded and disk usage is at most a few copies of the index. Vectors have integer components,
which makes scores and ties exact; use :func:`quantize` to convert embeddings.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrail.llm.arrays import lengths_to_offsets, find_runs
from tallyrail.llm.sampling import uniform
from tallyrail.llm.workers import map_batches
from tallyrail.operators.ranking import top_n_per_group
from tallyrail.sources.workspace import materialize

ANNULUS_ROWS = 1_024
SAMPLE_SIZE = 16_384
GROUP_ROWS = 8_192
_MAX_CONCURRENT_GROUPS = 4
_COMPONENTS_PER_SHARD = 4 * 2**20
_SAMPLES_PER_ANNULUS = 4
_ANNULI_PER_PIVOT = 2
_QUERIES_PER_BLOCK = 512
_ROUND_GROWTH_FACTOR = 8
_NO_SCORE = np.iinfo(np.int64).min
_HITS_SCHEMA = "query struct<id long, hash long>, vec_id long, score long"


@dataclass(frozen=True)
class PivotIndex:
    """The pivots, per-annulus metadata, and the vectors with their shard and page assignments.

    The number of annuli is bounded by the size of the sample used to fit the pivots. ``shelves``
    holds each shard's slice of the ``annuli`` table.
    """

    pivots: np.ndarray
    annuli: pa.Table
    shelves: list[slice]
    rows: DataFrame


class _Page(NamedTuple):
    """A page of vectors from one annulus, sorted by distance from the pivot."""

    ids: np.ndarray
    distances: np.ndarray
    vectors: np.ndarray


class _Probe(NamedTuple):
    """The block indices of the queries probing an annulus, and the pivot distance range to scan."""

    annulus: int
    queries: np.ndarray
    near: float
    far: float


def quantize(embedding: Column | str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is null or not finite."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < math.inf, F.floor(scaled))

    return F.transform(embedding, quantize_component)


def build_index(
    vectors: DataFrame, annulus_rows: int = ANNULUS_ROWS, sample_size: int = SAMPLE_SIZE
) -> PivotIndex:
    """Build an index from the ``vec_id`` and ``vector`` columns; other columns are ignored.

    Pivots and annuli are fitted on at most ``sample_size`` vectors, which only affects speed. Rows
    are dropped if the id, the vector or any component is null, or if the squared norm would
    overflow a long. Shorter vectors are zero-padded. Duplicate rows are preserved.
    """
    valid_df = _filter_valid_vectors(vectors)
    count, dim = valid_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    sample_key = uniform("vec_id", "vector")
    sample = (
        valid_df.filter(sample_key * count < sample_size)
        .orderBy(sample_key)
        .limit(sample_size)
        .toArrow()
    )
    points = _to_matrix(sample["vector"].combine_chunks(), max(dim or 0, 1))
    pivots, boundaries = _fit_annuli(points, math.ceil(count / annulus_rows))
    annulus_offsets = np.cumsum([0, *(len(splits) + 1 for splits in boundaries)])

    def assign_annuli(batches):
        for block in _iter_query_blocks(batches):
            matrix = _to_matrix(block["vector"], pivots.shape[1])
            distances = _pairwise_distances(matrix, pivots)
            pivot, distance = distances.argmin(axis=1), distances.min(axis=1)
            local_annuli = [
                boundaries[p].searchsorted(d)
                for p, d in zip(pivot, distance, strict=True)
            ]
            keys = [
                annulus_offsets[pivot] + local_annuli,
                pivot,
                distance,
                _squared_row_norms(matrix),
            ]
            names = [*block.column_names, "annulus", "pivot", "distance", "square"]
            yield pa.record_batch([*block.columns, *keys], names=names)

    key_schema = "annulus long, pivot long, distance double, square double"
    assigned = map_batches(
        valid_df, assign_annuli, f"vec_id long, vector array<long>, {key_schema}"
    )
    keyed = materialize(assigned.withColumn("row", F.monotonically_increasing_id()))
    annuli = (
        keyed.groupBy("annulus", "pivot")
        .agg(
            F.min("distance").alias("inner"),
            F.max("distance").alias("outer"),
            F.max("square").alias("square"),
            F.ceil(F.count("*") / (2 * annulus_rows)).alias("pages"),
        )
        .toArrow()
        .sort_by("annulus")
    )
    # An oversized annulus, e.g. from a heavily duplicated vector, is split across several pages.
    page_offsets = lengths_to_offsets(annuli["pages"].to_numpy())
    spark = vectors.sparkSession
    page_count = int(page_offsets[-1])
    max_pages_per_shard = _COMPONENTS_PER_SHARD // (2 * annulus_rows * pivots.shape[1])
    pages_per_shard = max(
        min(page_count // spark.sparkContext.defaultParallelism, max_pages_per_shard), 1
    )
    shards = [
        slice(
            page_offsets.searchsorted(start, "right") - 1,
            page_offsets.searchsorted(start + pages_per_shard),
        )
        for start in range(0, page_count, pages_per_shard)
    ]
    page_ranges = annuli.select(["annulus", "pages"]).append_column(
        "first_page", [page_offsets[:-1]]
    )
    indexed_df = (
        keyed.join(F.broadcast(spark.createDataFrame(page_ranges)), "annulus")
        .withColumn("page", F.col("first_page") + F.pmod(F.xxhash64("row"), "pages"))
        .withColumn("shelf", F.expr(f"page div {pages_per_shard}"))
        .withColumn("vector", _downcast_vector(pc.max(annuli["square"]).as_py()))
        .select("shelf", "page", "annulus", "distance", "vec_id", "vector")
    )
    return PivotIndex(pivots, annuli, shards, materialize(indexed_df))


def search(
    index: PivotIndex,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = False,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Return the top ``k`` vectors by inner product for each query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. Ties go to the smaller
    ``vec_id``. A query with fewer than ``k`` candidates returns them all, so an empty index yields
    no rows. Queries have the same schema and validity rules as the input to :func:`build_index`.
    They are deduplicated, but different vectors with the same id are ranked separately. Each task
    processes about ``group_rows`` queries at once, which only affects speed and memory.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = queries.sparkSession
    key = F.struct(F.col("vec_id").alias("id"), F.xxhash64("vector").alias("hash"))
    distinct_queries = materialize(
        _filter_valid_vectors(queries).distinct().select(key.alias("query"), "vector")
    )
    count, max_sq_norm = distinct_queries.agg(
        F.count("*"), F.max(_squared_norm())
    ).first()
    num_groups = max(math.ceil(count / group_rows), 1)
    grouped = distinct_queries.withColumns(
        {
            "vector": _downcast_vector(max_sq_norm),
            "group": F.pmod(F.xxhash64("query"), F.lit(num_groups)),
        }
    )
    parallelism = spark.sparkContext.defaultParallelism
    concurrent_groups = max(
        _MAX_CONCURRENT_GROUPS, parallelism // max(len(index.shelves), 1)
    )
    query_batches = (
        grouped.filter(F.col("group").between(start, start + concurrent_groups - 1))
        for start in range(0, num_groups, concurrent_groups)
    )
    top_k = reduce(
        lambda acc, df: acc.union(df),
        (_search_shards(index, batch, k, skip_own_id) for batch in query_batches),
    )
    return top_k.select(
        F.col("query.id").alias("query_id"),
        F.col("rank").cast("int"),
        "vec_id",
        "score",
    )


def _search_shards(
    index: PivotIndex, queries_df: DataFrame, k: int, skip_own_id: bool
) -> DataFrame:
    """Return the ranked hits for a batch of query groups, probing the shards in rounds."""
    spark = queries_df.sparkSession
    partition_cols = ["shelf", "group"]
    top_k = spark.createDataFrame([], f"{_HITS_SCHEMA}, rank long").limit(0)
    metadata = spark.sparkContext.broadcast((index.pivots, index.annuli, index.shelves))

    def route_queries(probe_round, batches):
        for block in _iter_query_blocks(batches):
            yield block.append_column(
                "shelves", _select_shards_to_probe(block, *metadata.value, probe_round)
            )

    def scan_shard(
        key: tuple[pa.Scalar, ...], queries: pa.Table, shard: pa.Table
    ) -> pa.Table:
        pivots, annuli, shards = metadata.value
        shard_annuli = annuli[shards[key[0].as_py()]]
        pages = _group_pages_by_annulus(shard, pivots.shape[1])
        return pa.Table.from_batches(
            _top_k_in_shard(block, pivots, shard_annuli, pages, k, skip_own_id)
            for block in _iter_query_blocks(queries.combine_chunks().to_batches())
        )

    for probe_round in _iter_probe_rounds(len(index.shelves)):
        thresholds = top_k.filter(F.col("rank") == k).select(
            "query", F.col("score").alias("floor")
        )
        pending_queries = queries_df.join(thresholds, "query", "left")
        schema = f"{pending_queries.schema.toDDL()}, shelves array<long>"
        routed = materialize(
            map_batches(pending_queries, partial(route_queries, probe_round), schema)
        )
        probes = routed.withColumn("shelf", F.explode("shelves")).drop("shelves")
        cogroup_keys = probes.select(*partition_cols).distinct().toArrow()
        if not len(cogroup_keys):
            break
        candidates = index.rows.join(
            F.broadcast(spark.createDataFrame(cogroup_keys)), "shelf"
        )
        # Cogroups are small but compute-heavy, so Spark would coalesce them into too few tasks.
        left, right = (
            df.repartition(len(cogroup_keys), *partition_cols)
            for df in (probes, candidates)
        )
        new_hits = (
            left.groupBy(*partition_cols)
            .cogroup(right.groupBy(*partition_cols))
            .applyInArrow(scan_shard, _HITS_SCHEMA)
        )
        hits = top_k.drop("rank").union(new_hits)
        order = [F.desc("score"), "vec_id"]
        top_k = materialize(top_n_per_group(hits, ["query"], order, k, "rank"))
    return top_k


def _iter_probe_rounds(count: int) -> Iterator[range]:
    """Yield geometrically growing ranges that cover the first ``count`` probe ranks."""
    probe_round = range(_ANNULI_PER_PIVOT)
    while probe_round.start < count:
        yield probe_round
        probe_round = range(probe_round.stop, probe_round.stop * _ROUND_GROWTH_FACTOR)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return df.filter(F.isnotnull("vec_id") & (_squared_norm() < 0.999 * 2**63))


def _squared_norm() -> Column:
    return F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _downcast_vector(max_sq_norm: float | None) -> Column:
    """Cast ``vector`` to the narrowest integer type that is safe for the given squared norm."""
    bits = {"byte": 7, "short": 15, "int": 31, "long": 63}
    dtype = next(dtype for dtype in bits if (max_sq_norm or 0) < 4 ** bits[dtype])
    return F.col("vector").cast(f"array<{dtype}>")


def _iter_query_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _QUERIES_PER_BLOCK):
            yield batch.slice(start, _QUERIES_PER_BLOCK)


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating them to ``dim`` columns.

    Truncation is safe because the extra components would only be multiplied by zero.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dim)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dim]


def _squared_row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.square(matrix, dtype=float).sum(axis=1)


def _inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using much faster floating point when it is lossless."""
    if (
        _squared_row_norms(a).max(initial=0) * _squared_row_norms(b).max(initial=0)
        < 2.0**104
    ):
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def _pairwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.maximum(
            _squared_row_norms(a)[:, None]
            + _squared_row_norms(b)
            - 2.0 * _inner_products(a, b),
            0,
        )
    )


def _fit_annuli(
    points: np.ndarray, target_annuli: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Fit pivots by k-means and find the distances that split each cluster into equal-count annuli."""
    if not len(points):
        points = np.zeros((1, points.shape[1]), np.int64)
    points_per_annulus = max(_SAMPLES_PER_ANNULUS, len(points) // max(target_annuli, 1))
    pivots = points[
        : math.ceil(len(points) / points_per_annulus / _ANNULI_PER_PIVOT)
    ].copy()
    blocks = np.array_split(points, math.ceil(len(points) / _QUERIES_PER_BLOCK))
    for _ in range(5):
        nearest = np.concatenate(
            [_pairwise_distances(block, pivots).argmin(axis=1) for block in blocks]
        )
        for pivot in np.unique(nearest):
            pivots[pivot] = np.trunc(points[nearest == pivot].mean(axis=0))
    boundaries = []
    for pivot, centroid in enumerate(pivots):
        distances = np.sort(
            _pairwise_distances(points[nearest == pivot], centroid[None]).ravel()
        )
        num_annuli = max(round(len(distances) / points_per_annulus), 1)
        boundaries.append(
            distances[np.arange(1, num_annuli) * len(distances) // num_annuli]
        )
    return pivots, boundaries


def _get_score_thresholds(block: pa.RecordBatch) -> np.ndarray:
    return block["floor"].fill_null(_NO_SCORE).to_numpy()


def _compute_bounds(
    block: pa.RecordBatch, pivots: np.ndarray, annuli: pa.Table
) -> tuple[np.ndarray, ...]:
    """Compute pruning bounds as four matrices with a row per query and a column per annulus.

    They hold the upper bound on the score, the query's distance from the pivot, the maximum sum of
    both squared norms, and a tolerance for rounding error.
    """
    pivot, inner, outer, max_sq_norm = (
        annuli[name].to_numpy() for name in ("pivot", "inner", "outer", "square")
    )
    pivot_ids, pivot = np.unique(pivot, return_inverse=True)
    query_matrix = _to_matrix(block["vector"], pivots.shape[1])
    sq_norm_sums = _squared_row_norms(query_matrix)[:, None] + max_sq_norm
    distances = _pairwise_distances(query_matrix, pivots[pivot_ids])[:, pivot]
    tolerance = 1e-6 * (
        1 + np.sqrt(sq_norm_sums + _squared_row_norms(pivots[pivot_ids])[pivot])
    )
    min_distances = np.maximum(
        np.maximum(inner - distances, distances - outer) - tolerance, 0
    )
    sq_norm_sums += tolerance**2
    return (sq_norm_sums - min_distances**2) / 2, distances, sq_norm_sums, tolerance


def _should_probe(
    upper_bounds: np.ndarray,
    distances: np.ndarray,
    thresholds: np.ndarray,
    probe_round: range,
) -> np.ndarray:
    """Return a mask of the annuli or shards that each query should probe in this round.

    Each query ranks them by score upper bound, so those that can meet its threshold always come
    first. It probes those that can meet the threshold and whose rank is in ``probe_round``.
    """
    in_round = np.zeros(upper_bounds.shape, bool)
    order = np.lexsort((distances, -upper_bounds), axis=1)
    np.put_along_axis(
        in_round, order[:, probe_round.start : probe_round.stop], True, axis=1
    )
    return in_round & (upper_bounds >= thresholds[:, None])


def _select_shards_to_probe(
    block: pa.RecordBatch,
    pivots: np.ndarray,
    annuli: pa.Table,
    shards: list[slice],
    probe_round: range,
) -> pa.Array:
    """Return the list of shards that each query probes in this round."""
    upper_bounds, distances, *_ = _compute_bounds(block, pivots, annuli)
    shard_bounds = np.column_stack(
        [upper_bounds[:, shard].max(axis=1) for shard in shards]
    )
    shard_distances = np.column_stack(
        [distances[:, shard].min(axis=1) for shard in shards]
    )
    probe_mask = _should_probe(
        shard_bounds, shard_distances, _get_score_thresholds(block), probe_round
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(probe_mask.sum(axis=1)), np.nonzero(probe_mask)[1]
    )


def _iter_probes(
    block: pa.RecordBatch, pivots: np.ndarray, annuli: pa.Table, probe_round: range
) -> Iterator[_Probe]:
    """Yield a probe for each annulus that at least one query needs to scan in this round."""
    upper_bounds, distances, sq_norm_sums, tolerance = _compute_bounds(
        block, pivots, annuli
    )
    thresholds = _get_score_thresholds(block)
    annulus_ids = annuli["annulus"].to_numpy()
    probe_mask = _should_probe(upper_bounds, distances, thresholds, probe_round)
    radii = np.sqrt(np.maximum(sq_norm_sums - 2.0 * thresholds[:, None], 0)) + tolerance
    for i in np.flatnonzero(probe_mask.any(axis=0)):
        query_indices = np.flatnonzero(probe_mask[:, i])
        distance = distances[query_indices, i]
        radius = radii[query_indices, i]
        yield _Probe(
            annulus_ids[i],
            query_indices,
            (distance - radius).min(),
            (distance + radius).max(),
        )


def _group_pages_by_annulus(shard: pa.Table, dim: int) -> dict[int, list[_Page]]:
    """Split a shard into pages, keyed by annulus id."""
    shard = shard.sort_by([("page", "ascending"), ("distance", "ascending")])
    page_ids, annulus_ids, ids, distances = (
        shard[name].to_numpy() for name in ("page", "annulus", "vec_id", "distance")
    )
    vectors = _to_matrix(shard["vector"].combine_chunks(), dim)
    pages = defaultdict(list)
    for start, length in zip(*find_runs(page_ids), strict=True):
        rows = slice(start, start + length)
        pages[annulus_ids[start]].append(
            _Page(ids[rows], distances[rows], vectors[rows])
        )
    return pages


def _top_k_in_shard(
    block: pa.RecordBatch,
    pivots: np.ndarray,
    annuli: pa.Table,
    pages: dict[int, list[_Page]],
    k: int,
    skip_own_id: bool,
) -> pa.RecordBatch:
    """Return each query's top ``k`` hits in a shard, excluding those below its score threshold."""
    query_matrix = _to_matrix(block["vector"], pivots.shape[1])
    thresholds = _get_score_thresholds(block).copy()
    excluded_ids = block["query"].field("id").to_numpy() if skip_own_id else None
    hits = np.empty((3, 0), np.int64)
    for probe_round in _iter_probe_rounds(len(annuli)):
        pending_queries = pa.record_batch(
            {"vector": block["vector"], "floor": thresholds}
        )
        new_hits = (
            _top_k_in_page(page, probe, query_matrix, thresholds, excluded_ids, k)
            for probe in _iter_probes(pending_queries, pivots, annuli, probe_round)
            for page in pages[probe.annulus]
        )
        hits = _top_k_hits(np.hstack([hits, *new_hits]), k)
        query_indices, _, scores = hits
        starts, lengths = find_runs(query_indices)
        kth_positions = starts[lengths == k] + k - 1
        thresholds[query_indices[kth_positions]] = scores[kth_positions]
    query_indices, ids, scores = hits
    return pa.record_batch(
        {"query": block["query"].take(query_indices), "vec_id": ids, "score": scores}
    )


def _top_k_in_page(
    page: _Page,
    probe: _Probe,
    query_matrix: np.ndarray,
    thresholds: np.ndarray,
    excluded_ids: np.ndarray | None,
    k: int,
) -> np.ndarray:
    """Return each probing query's top ``k`` hits in a page, skipping its id in ``excluded_ids``."""
    scan_range = slice(*page.distances.searchsorted([probe.near, probe.far]))
    ids = page.ids[scan_range]
    scores = _inner_products(query_matrix[probe.queries], page.vectors[scan_range])
    if excluded_ids is not None:
        scores[excluded_ids[probe.queries, None] == ids] = _NO_SCORE
    is_hit = scores >= np.maximum(thresholds[probe.queries, None], _NO_SCORE + 1)
    exceeds_k = np.count_nonzero(is_hit, axis=1) > k
    if exceeds_k.any():
        scores_to_prune = scores[exceeds_k]
        is_hit[exceeds_k] = (
            scores_to_prune >= np.partition(scores_to_prune, -k, axis=1)[:, -k, None]
        )
    rows, columns = np.divmod(np.flatnonzero(is_hit), len(ids))
    return _top_k_hits(
        np.stack([probe.queries[rows], ids[columns], scores[rows, columns]]), k
    )


def _top_k_hits(hits: np.ndarray, k: int) -> np.ndarray:
    """Return each query's top ``k`` hits in order. Each column is (query index, id, score)."""
    query_indices, ids, scores = hits
    order = np.lexsort((ids, -scores, query_indices))
    return hits[
        :,
        order[np.arange(len(order)) - np.repeat(*find_runs(query_indices[order])) < k],
    ]
