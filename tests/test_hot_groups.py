"""Tests that operators return correct results on skewed data and spread hot keys across tasks."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyrail.operators.components import connected_components
from tallyrail.operators.joins import join_skewed
from tallyrail.operators.lookups import count_matches, match_requests
from tallyrail.operators.partitioning import expand_range
from tallyrail.operators.percentiles import exact_percentiles
from tallyrail.operators.ranking import (
    top_n_per_group,
    with_row_number,
    with_rolling_aggregates,
)
from tallyrail.operators.sessions import sessions_from_slots, summarize_slots
from tallyrail.operators.windows import timed_panes
from tests.builders import at
from tests.helpers import assert_same_rows, physical_plan, collect_sorted_rows

rng = random.Random(5)
GROUPS = ["hot"] * 20 + [None] * 5 + [f"g{i}" for i in range(15)]
ROWS = [(rng.choice(GROUPS), seq, float(rng.randrange(500))) for seq in range(3000)]
ROWS_BY_GROUP = {group: [row for row in ROWS if row[0] == group] for group in GROUPS}


@pytest.fixture(autouse=True)
def keep_partitions_apart(setting):
    """Disable AQE coalescing, which would merge these small inputs into a single partition."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "key string, seq bigint, value double")


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_join_skewed(spark, setting, rows, how, nulls_match, threshold):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    labels = [("hot", "a"), ("hot", "b"), ("g1", "c"), (None, "d"), ("unused", "e")]
    lookup_df = spark.createDataFrame(labels, "key string, label string")
    expected = []
    for row in ROWS:
        matches = [
            label for key, label in labels if key == row[0] and (key or nulls_match)
        ]
        expected += {
            "inner": [(*row, label) for label in matches],
            "left": [(*row, label) for label in matches or [None]],
            "semi": [row] if matches else [],
            "anti": [] if matches else [row],
        }[how]
    assert_same_rows(
        join_skewed(rows, lookup_df, ["key"], how, nulls_match).collect(), expected
    )


def test_join_skewed_spreads_duplicate_rows_across_partitions(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(0, 200_000, 1, 32).selectExpr(
        "if(id % 10 < 8, 0, id) AS key"
    )
    joined_df = join_skewed(skewed_df, spark.range(200_000).toDF("key"), ["key"])
    assert max_partition_fraction(joined_df) < 0.5


def test_with_row_number(rows):
    expected = [
        (*row, n)
        for group in ROWS_BY_GROUP.values()
        for n, row in enumerate(group[::-1], 1)
    ]
    assert_same_rows(
        with_row_number(rows, ["key"], [F.desc("seq")]).collect(), expected
    )


def test_global_row_number_uses_multiple_partitions(spark):
    numbered_df = with_row_number(spark.range(100_000), [], ["id"]).filter(
        "position = id + 1"
    )
    assert numbered_df.count() == 100_000
    assert max_partition_fraction(numbered_df) < 0.5


@pytest.mark.parametrize("count", [3, 1200])
def test_top_n_per_group(rows, count):
    expected = [
        (*row, n)
        for group in ROWS_BY_GROUP.values()
        for n, row in enumerate(group[:count], 1)
    ]
    assert_same_rows(top_n_per_group(rows, ["key"], ["seq"], count).collect(), expected)


def test_top_n_per_group_applies_limit_before_shuffle(rows):
    plan = physical_plan(top_n_per_group(rows, ["key"], ["seq"], 3))
    assert "row_number(), 3, Partial" in plan[plan.index("Exchange") :]


@pytest.mark.parametrize("span, block_rows", [(1, 7), (10, 10), (17, 40), (100, 64)])
def test_rolling_windows_cross_block_boundaries(rows, span, block_rows):
    expected = []
    for group in ROWS_BY_GROUP.values():
        for end, row in enumerate(group, 1):
            values = [value for _, _, value in group[max(0, end - span) : end]]
            expected.append((*row, sum(values), max(values)))
    aggregates = {"total": F.sum("value"), "greatest": F.max("value")}
    result_df = with_rolling_aggregates(
        rows, ["key"], ["seq"], span, aggregates, block_rows
    )
    assert_same_rows(result_df.collect(), expected)


def test_exact_percentiles(rows):
    quantiles = {"least": 0.0, "median": 0.5, "p99": 0.99, "greatest": 1.0}
    expected = [
        (
            key,
            *np.quantile(
                [value for *_, value in group], list(quantiles.values())
            ).tolist(),
        )
        for key, group in ROWS_BY_GROUP.items()
    ]
    histogram_df = rows.groupBy("key", "value").count()
    result_df = exact_percentiles(histogram_df, ["key"], "value", "count", quantiles)
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("slots_per_block", [1, 2, 7])
def test_sessions_cross_block_boundaries(spark, slots_per_block):
    events = sorted((key or "", seq + value / 2) for key, seq, value in ROWS[::4])
    expected = []
    for key, group in groupby(events, lambda event: event[0]):
        sessions = []
        for _, second in group:
            if not sessions or second - sessions[-1][-1] >= 10:
                sessions.append([])
            sessions[-1].append(second)
        expected += [
            (key, at(session[0]), at(session[-1] + 10), len(session))
            for session in sessions
        ]

    events_df = spark.createDataFrame(
        [(key, at(s)) for key, s in events], "key string, ts timestamp"
    )
    slots_df = summarize_slots(events_df, ["key"], "ts", 10, {"events": F.count("*")})
    result_df = sessions_from_slots(slots_df, ["key"], 10, ["events"], slots_per_block)
    assert_same_rows(result_df.collect(), expected)


def test_connected_components_on_chains_stars_and_cycles(spark):
    topologies = {
        "chain": [(i, i + 1) for i in range(150)],
        "star": [(0, leaf) for leaf in range(1, 100)] * 2,
        "loop": [(0, 0)],
        "ring": [(i, (i + 1) % 9) for i in range(9)],
    }
    edges = [
        (f"{name} {a}", f"{name} {b}")
        for name, pairs in topologies.items()
        for a, b in pairs
    ]
    edges_df = spark.createDataFrame(edges, "source string, target string")
    labels = collect_sorted_rows(connected_components(edges_df, "source", "target"))

    assert [node for node, _ in labels] == sorted(
        {node for edge in edges for node in edge}
    )
    assert all(node.split()[0] == component.split()[0] for node, component in labels)
    assert sorted(Counter(component for _, component in labels).values()) == [
        1,
        9,
        100,
        151,
    ]


def test_count_matches_avoids_join_explosion_for_hot_customer(spark):
    num_rows = 200_000
    index_df = spark.range(num_rows).selectExpr(
        "'by_date' AS layout",
        "'busy' AS customer_id",
        "lpad(id, 6, '0') AS time_text",
        "'ACH' AS payment_type",
        "2L AS cell_count",
    )
    requests_df = spark.range(num_rows).selectExpr(
        "id AS request_id",
        "'by_date' AS query_type",
        "'busy' AS customer_id",
        "if(id % 2 = 0, array('ACH', 'RTP'), NULL) AS transaction_types",
        "'000000' AS start_date",
        "lpad(id, 6, '0') AS end_date",
    )
    has_expected_counts = (
        "matched_rows = request_id + 1 AND matched_cells = 2 * matched_rows"
    )
    assert (
        count_matches(requests_df, index_df).filter(has_expected_counts).count()
        == num_rows
    )


def test_narrow_requests_avoid_join_explosion_for_hot_date(spark):
    num_rows = 200_000
    time_expr = "concat('2024-03-15T', lpad(id, 6, '0'))"
    entries_df = spark.range(num_rows).selectExpr(
        "'by_date' AS layout",
        "string(id) AS row_key",
        "'busy' AS customer_id",
        f"{time_expr} AS time_text",
        "'ACH' AS payment_type",
    )
    requests_df = spark.range(num_rows).selectExpr(
        "id AS request_id",
        "'by_date' AS query_type",
        "'busy' AS customer_id",
        "if(id % 2 = 0, array('ACH', 'RTP'), NULL) AS transaction_types",
        f"{time_expr} AS start_date",
        f"{time_expr} AS end_date",
    )
    result_df = match_requests(requests_df, entries_df)
    assert collect_sorted_rows(
        result_df.selectExpr("count(*)", "count_if(request_id = row_key)")
    ) == [(num_rows, num_rows)]


def test_timed_panes_splits_hot_window_without_window_operator(spark):
    counts_df = spark.range(1_000, 30_000, 1, 8).selectExpr(
        "timestamp_millis(id) AS at", "2L AS n"
    )
    panes_df = timed_panes(counts_df, "at", "n", seconds=30, delay=5)
    assert collect_sorted_rows(panes_df, "pane_index", "n") == [
        *((pane, 10_000) for pane in range(5)),
        (5, 8_000),
    ]
    assert "Window" not in physical_plan(panes_df)


def test_expand_range_spreads_large_range_across_partitions(spark):
    expanded_df = expand_range(spark.range(1), F.lit(5), F.lit(400_005), "number")
    stats_df = expanded_df.selectExpr(
        "count(*)", "count(DISTINCT number)", "min(number)", "max(number)"
    )
    assert collect_sorted_rows(stats_df) == [(400_000, 400_000, 5, 400_004)]
    assert max_partition_fraction(expanded_df) < 0.5
