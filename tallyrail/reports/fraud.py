"""Detect potential fraud rings: groups of accounts connected by suspicious payments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrail.operators.components import connected_components
from tallyrail.operators.joins import join_skewed
from tallyrail.sources.workspace import materialize

SUSPECT_STATUSES = ("FRAUD_SUSPECT", "FLAGGED_FOR_REVIEW")


def group_linked_accounts(
    payments: DataFrame, statuses: Sequence[str] = SUSPECT_STATUSES
) -> DataFrame:
    """Find the connected components of accounts linked by payments with the given statuses.

    Each account gets its component's minimum account id as ``group_id``, along with the
    component's account count and distinct transaction count.
    """
    edges = materialize(
        payments.filter(F.col("status").isin(*statuses))
        .select("sender_account", "receiver_account", "transaction_id")
        .distinct()
    )
    components = materialize(
        connected_components(edges, "sender_account", "receiver_account")
    )
    sizes = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    txn_counts = (
        join_skewed(
            edges.withColumnRenamed("sender_account", "node"), components, ["node"]
        )
        .groupBy("component")
        .agg(F.count_distinct("transaction_id").alias("group_transactions"))
    )
    return join_skewed(
        components, sizes.join(txn_counts, "component"), ["component"]
    ).selectExpr("node AS account_id", "group_id", "group_size", "group_transactions")
