"""Test that selective joins filter unmatched rows before the shuffle without losing matches."""

import pytest

from tallyrail.operators import joins
from tallyrail.plans import expected_sql
from tallyrail.plans.catalog import QUERIES
from tests.helpers import assert_matches_sql, collect_sorted_rows


@pytest.fixture(autouse=True)
def make_lookups_too_large_to_broadcast(setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


def count_shuffled_cells(executed_df):
    """Count the cells shuffled by the executed plan. The DataFrame must be collected first."""
    nodes = [executed_df._jdf.queryExecution().executedPlan().executedPlan()]
    count = 0
    while nodes:
        node = nodes.pop()
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif (
            node.nodeName() == "Exchange" and "qualifier" in node.schema().fieldNames()
        ):
            count += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += map(node.children().apply, range(node.children().size()))
    return count


@pytest.mark.parametrize("name", ["lookup_by_cell_values", "lookup_payment_details"])
def test_unrequested_cells_are_not_shuffled(spark, sample_dir, name):
    result_df = QUERIES[name](spark, sample_dir)
    assert_matches_sql(result_df, expected_sql(QUERIES[name]), sample_dir)
    requested_count = len({row[1:] for row in result_df.collect()})
    assert (
        0 < requested_count <= count_shuffled_cells(result_df) <= 1.05 * requested_count
    )


@pytest.mark.parametrize("how", ["inner", "semi", "left", "anti"])
def test_saturated_prefilter_and_null_keys_do_not_change_join_result(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", 2)
    df = spark.range(600).selectExpr("nullif(id % 300, 0) AS key", "id")
    lookup_df = spark.range(0, 300, 5).selectExpr("nullif(id, 0) AS key")

    def run_join(use_prefilter):
        return collect_sorted_rows(
            joins.join_skewed(
                df, lookup_df, ["key"], how, True, few_match=use_prefilter
            )
        )

    assert run_join(True) == run_join(False)


@pytest.mark.parametrize(
    "keys",
    [
        ("int(id)", "id"),
        ("collate('a' || id, 'UTF8_LCASE')", "collate('A' || id, 'UTF8_LCASE')"),
    ],
)
def test_equal_join_keys_with_different_hashes_still_match(spark, keys):
    df, lookup_df = (spark.range(50).selectExpr(f"{key} AS key") for key in keys)
    assert joins.join_skewed(df, lookup_df, ["key"], few_match=True).count() == 50
