"""Tests for the pivot-distance index, validated against brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tallyrail.llm import vector_search
from tallyrail.llm.vector_search import build_index, quantize, search
from tallyrail.sources.workspace import materialize
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(2)


def brute_force_knn(rows, queries, k):
    neighbors = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        neighbors += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(neighbors)


def generate_clustered_vectors(count):
    rng = np.random.default_rng(1)
    centroids = 1_000 * np.vstack([np.eye(6, dtype=int), -np.eye(6, dtype=int)])
    points = centroids[np.arange(count) % 12] + rng.integers(-20, 20, (count, 6))
    return list(enumerate(points.tolist()))


def generate_skewed_vectors():
    rng = np.random.default_rng(2)
    random_vectors = (
        rng.integers(-3, 4, (300, 5)) * rng.integers(1, 9, (300, 1))
    ).tolist()
    return list(enumerate(random_vectors + [[9, 9, 9, 9, 9]] * 150 + [[0] * 5]))


@pytest.mark.parametrize(
    "rows", [generate_clustered_vectors(600), generate_skewed_vectors()]
)
def test_search_matches_brute_force(spark, rows):
    index = build_index(vectors(spark, rows), annulus_rows=16, sample_size=200)
    result_df = search(index, vectors(spark, rows[::15]), k=7, skip_own_id=True)
    assert collect_sorted_rows(result_df) == brute_force_knn(rows, rows[::15], 7)


def test_annuli_outside_search_radius_are_pruned(spark):
    rows = generate_clustered_vectors(600)
    index = build_index(vectors(spark, rows), annulus_rows=8)
    *_, min_score = brute_force_knn(rows, rows[:1], 5)[-1]
    query = {"query": {"id": 0, "hash": 0}, "vector": rows[0][1], "floor": min_score}
    batch = pa.RecordBatch.from_pylist([query])
    all_waves = range(len(index.annuli))
    probes = list(
        vector_search._iter_probes(batch, index.pivots, index.annuli, all_waves)
    )
    assert 0 < len(probes) < len(index.annuli) / 4


def test_queries_are_not_replicated_per_annulus_when_nothing_is_pruned(
    spark, monkeypatch
):
    points = np.random.default_rng(3).integers(-20, 20, (2_000, 32))
    materialized_bytes = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        materialized_bytes.append(materialized_df.toArrow().nbytes)
        return materialized_df

    monkeypatch.setattr(vector_search, "materialize", materialize_spy)
    rows = list(enumerate(points.tolist()))
    index = build_index(vectors(spark, rows), annulus_rows=8)
    result_df = search(index, vectors(spark, rows[::20]), k=5, skip_own_id=True)
    assert collect_sorted_rows(result_df) == brute_force_knn(rows, rows[::20], 5)
    assert max(materialized_bytes) < 2 * points.nbytes


def test_search_with_multiple_query_groups_matches_brute_force(spark):
    rows = generate_skewed_vectors()
    index = build_index(vectors(spark, rows), annulus_rows=1)
    result_df = search(
        index, vectors(spark, rows[::15]), k=7, skip_own_id=True, group_rows=7
    )
    assert collect_sorted_rows(result_df) == brute_force_knn(rows, rows[::15], 7)


@pytest.mark.parametrize("largest", [127, 128, 2**15])
def test_components_at_integer_type_boundaries_do_not_overflow(spark, largest):
    rows = [(1, [largest]), (2, [-largest]), (3, [1])]
    result_df = search(
        build_index(vectors(spark, rows)), vectors(spark, rows), k=2, skip_own_id=True
    )
    assert collect_sorted_rows(result_df) == brute_force_knn(rows, rows, 2)


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = vectors(spark, [])
    single_row_df = vectors(spark, [(1, [1])])
    assert search(build_index(empty_df), single_row_df, k=1).isEmpty()
    assert search(build_index(single_row_df), empty_df, k=1).isEmpty()


def test_search_handles_edge_cases_and_skips_invalid_vectors(spark):
    valid_rows = [
        (1, [2**31, 1]),
        (2, [2**31, 3]),
        (3, [1]),
        (3, [1]),
        (4, []),
        (5, [-1, -2, 7]),
    ]
    invalid_rows = [(None, [1, 1]), (6, None), (7, [1, None]), (8, [2**40, 0])]
    df = with_conflicting_columns(vectors(spark, valid_rows + invalid_rows))
    result_df = search(build_index(df), df, k=20, skip_own_id=True)
    assert collect_sorted_rows(result_df) == brute_force_knn(
        valid_rows, valid_rows[:3] + valid_rows[4:], 20
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = spark.createDataFrame(
        [([0.5, -0.001, None, math.nan, -math.inf],)], "e array<float>"
    )
    assert df.select(quantize("e", 64)).first()[0] == [32, -1, None, None, None]
