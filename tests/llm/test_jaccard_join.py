"""Test the trie-based Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyrail.llm import jaccard_join
from tallyrail.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tallyrail.llm.set_trie import SetTrie
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def shingles(text, n):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + n])
        for i in range(max(len(words) - n + 1, min(len(words), 1)))
    }


def links(sets, threshold_pct):
    return [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if x and 100 * len(x & y) >= threshold_pct * len(x | y)
    ]


def brute_force_groups(rows, similarity):
    sets = [shingles(text, similarity.n) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in links(sets, similarity.percent):
        for member in (merged := components[a] | components[b]):
            components[member] = merged
    for (doc_id, _), doc_shingles, component in zip(
        rows, sets, components, strict=True
    ):
        ids = [rows[member][0] for member in component if rows[member][0] is not None]
        yield doc_id, len(doc_shingles), min(ids, default=None)


def generate_near_duplicates():
    """Generate text clusters near the similarity threshold by slightly editing earlier versions."""
    rng, texts = random.Random(3), []
    for cluster_id, size in enumerate([2, 3, 5, 8, 60, 70]):
        versions = [
            split_words(
                f"{generate_text(0, 30)} {generate_text(cluster_id + 1, rng.choice([5, 20, 80]))}"
            )
        ]
        for i in range(size):
            words = list(rng.choice(versions))
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(3)] = [f"new{i}"] * rng.randrange(
                2
            )
            versions.append(words)
        texts += map(" ".join, versions)
    rng.shuffle(texts)
    return list(enumerate(texts))


@settings(deadline=None, database=None)
@given(
    st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=2, max_size=14),
    st.integers(1, 100),
)
def test_trie_finds_each_similar_pair_once(sets, threshold_pct):
    trie = SetTrie([np.array(sorted(items)) for items in sets])
    actual = [
        (*sorted((set_id, match_id)), overlap)
        for set_id, match_ids, overlaps in trie.similar(threshold_pct)
        for match_id, overlap in zip(match_ids, overlaps, strict=True)
    ]
    assert sorted(actual) == [
        (a, b, len(sets[a] & sets[b])) for a, b in links(sets, threshold_pct)
    ]


@pytest.mark.parametrize(
    "similarity",
    [Similarity(), Similarity(4, 85, chunk_sets=4, profile_fraction=0.5)],
    ids=["whole blocks", "split blocks"],
)
def test_clusters_match_brute_force_connected_components(spark, similarity):
    rows = generate_near_duplicates()
    result_df = cluster_near_duplicates(
        create_documents_df(spark, rows), similarity
    ).drop("component_size")
    assert_same_rows(result_df.collect(), brute_force_groups(rows, similarity))


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    rows = generate_near_duplicates()
    similarity = Similarity(3, 75, chunk_sets=16)
    members_df, pairs_df = find_similar_pairs(
        create_documents_df(spark, rows), similarity
    )
    classes = {row.doc_id: bytes(row["class"]) for row in members_df.collect()}
    sets = [shingles(text, 3) for _, text in rows]
    expected = {
        (
            *sorted((classes[a], classes[b])),
            len(sets[a] & sets[b]) / len(sets[a] | sets[b]),
        )
        for a, b in links(sets, 75)
        if sets[a] != sets[b]
    }
    assert_same_rows(pairs_df.collect(), expected)


def test_clustering_handles_edge_cases_and_threshold_boundary(spark):
    words = [f"w{i}" for i in range(23)]
    edge_cases = [
        *map(" ".join, (words, words[:20], words[4:])),
        "A b",
        "a\nB",
        "É",
        "é",
    ]
    rows = [*edge_case_rows(), *enumerate(edge_cases, 20)]
    similarity = Similarity(4, 85)
    actual = cluster_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows)), similarity
    )
    actual = collect_sorted_rows(actual.drop("component_size"))
    assert_same_rows(actual, brute_force_groups(rows, similarity))
    assert [cluster_id for _, _, cluster_id in actual[-7:]] == [
        20,
        20,
        22,
        23,
        23,
        25,
        26,
    ]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (None, text),
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (4, ""),
        (5, None),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "key") == [
        (3, "mine"),
        (4, "mine"),
        (5, "mine"),
    ]


def test_large_cluster_splits_into_small_tiles_with_linear_total_size(spark):
    num_docs, text = 3_000, generate_text(1, 120)
    docs_df = create_documents_df(
        spark, [(doc_id, f"{text} signed {doc_id}") for doc_id in range(num_docs)]
    )
    blocks_df = jaccard_join._generate_candidates(docs_df, Similarity()).blocks
    tile_counts_df = (
        jaccard_join._build_overlapping_tiles(blocks_df)
        .groupBy("block", "tile")
        .count()
    )
    sizes = [row["count"] for row in tile_counts_df.collect()]
    assert max(sizes) < 400 and num_docs < sum(sizes) < 3 * num_docs
