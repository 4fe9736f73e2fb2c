"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node picks the lowest-ranked of itself and its neighbours as its leader,
and the edges are rewritten to connect the leaders. Each new random ordering removes at least a
quarter of the nodes in expectation for any graph shape, so even a long chain converges in O(log n)
iterations. Each ordering is used for two iterations, enough to contract a star of any size. An
iteration needs one aggregation and two joins; adjacency lists are never collected.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyrail.operators.joins import join_skewed
from tallyrail.sources.workspace import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one row per ``node``, with its component's representative node as ``component``."""
    graph = edges.select(F.col(src_col).alias("a"), F.col(dst_col).alias("b"))
    mappings = []
    while True:
        mappings.append(materialize(_choose_leaders(graph, order=len(mappings) // 2)))
        metrics = Observation()
        graph = materialize(
            _contract_graph(graph, mappings[-1]).observe(
                metrics, F.count("*").alias("edges")
            )
        )
        if not metrics.get["edges"]:
            break

    labels = mappings.pop()
    for leaders in reversed(mappings):
        leader_labels = labels.toDF("leader", "component")
        labels = join_skewed(leaders, leader_labels, ["leader"], "left").selectExpr(
            "node", "coalesce(component, leader)"
        )
    return labels.toDF("node", "component")


def _choose_leaders(graph: DataFrame, order: int) -> DataFrame:
    """Map each node to the lowest-ranked of itself and its neighbours.

    ``order`` 0 ranks by node id, which suits edges that already point to a group's minimum id.
    """
    rank_a, rank_b = (
        f"named_struct('rank', {f'xxhash64({order}, {endpoint})' if order else 0}, 'id', {endpoint})"
        for endpoint in "ab"
    )
    candidates = graph.selectExpr(
        "explode(array(a, b)) AS node", f"least({rank_a}, {rank_b}) AS candidate"
    )
    return candidates.groupBy("node").agg(F.min("candidate")["id"].alias("leader"))


def _contract_graph(graph: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        graph = join_skewed(
            graph, leaders.toDF(endpoint, f"leader_{endpoint}"), [endpoint]
        )
    return (
        graph.filter("leader_a != leader_b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .distinct()
    )
