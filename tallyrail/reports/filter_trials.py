"""Run filter test suites against the cell store and summarize past test runs."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrail.functions.numbers import percentage
from tallyrail.layouts import BULK_LAYOUTS, Layout
from tallyrail.operators import cell_filters as filters
from tallyrail.operators.cell_filters import Range
from tallyrail.operators.ranking import top_n_per_group
from tallyrail.operators.store_rows import ROW_KEYS, filter_by_layout


def standard_suite(now: datetime, customer_id: str) -> dict[str, Column]:
    """Build 16 test cases across the filter types, as aggregates of matched cells per row."""
    cell_count = F.count("*")
    is_high_value = filters.value_in(Range("10000.00"))
    high_value_count = F.count_if(is_high_value)

    def count_if_key_matches(pattern: str, count_expr: Column = cell_count) -> Column:
        return F.when(filters.key_matches(pattern), count_expr)

    return {
        "key_customer": F.when(filters.key_starts_with(f"{customer_id}#"), cell_count),
        "key_ach": count_if_key_matches(".*#ACH"),
        "key_march": count_if_key_matches(f".*#{now.year}-03-.*"),
        "value_high": high_value_count,
        "value_micro": F.count_if(filters.value_in(Range.closed("0.00", "10.00"))),
        "col_status": F.count_if(filters.qualifier_matches("status.*")),
        "col_amount": F.count_if(filters.qualifier_matches("amount.*")),
        "col_range": F.count_if(
            filters.qualifier_in(Range.closed("created_at", "updated_at"))
        ),
        "chain": count_if_key_matches(".*#ACH", high_value_count),
        "union": F.count_if(filters.union(is_high_value, filters.value_is("FAILED"))),
        "conditional": F.when(high_value_count > 0, cell_count).otherwise(
            F.count_if(filters.qualifier_is("amount", "status"))
        ),
        "last_hour": F.count_if(filters.written_in(now - timedelta(hours=1), now)),
        "last_day": F.count_if(filters.written_in(now - timedelta(days=1), now)),
        "first_cell": F.least(cell_count, F.lit(1)),
        "skip_first": cell_count - 1,
        "stripped": cell_count,
    }


def run_suite(
    cells: DataFrame,
    suite: Mapping[str, Column],
    layouts: Sequence[Layout] = BULK_LAYOUTS,
    sample_size: int = 3,
) -> DataFrame:
    """Count matched rows and cells per layout and test case, and list the first few row keys.

    The whole suite takes one scan of the store, however many cases it has.
    """
    group_cols = ["test_case", "layout"]
    case_names = F.lit(list(suite))
    matches = (
        filter_by_layout(cells, *layouts)
        .groupBy(*ROW_KEYS)
        .agg(F.array(*suite.values()).alias("kept"))
        .select(*ROW_KEYS, F.posexplode("kept").alias("test_case", "cells"))
        .filter("cells > 0")
    )
    counts = matches.groupBy(*group_cols).agg(
        F.count("*").alias("rows"), F.sum("cells").alias("cells")
    )
    sample_keys = (
        top_n_per_group(matches.drop("cells"), group_cols, ["row_key"], sample_size)
        .groupBy(*group_cols)
        .agg(F.sort_array(F.collect_list("row_key")).alias("keys"))
    )
    all_cases = (
        cells.sparkSession.range(0, len(suite), 1, 1)
        .selectExpr("int(id) AS test_case")
        .withColumn("layout", F.explode(F.lit([layout.name for layout in layouts])))
    )
    return all_cases.join(
        counts.join(sample_keys, group_cols), group_cols, "left"
    ).select(
        "layout",
        case_names[F.col("test_case")].alias("test_case"),
        F.coalesce("rows", F.lit(0)).alias("matched_rows"),
        F.coalesce("cells", F.lit(0)).alias("matched_cells"),
        F.coalesce("keys", F.array()).alias("sample_keys"),
    )


def success_by_filter(runs: DataFrame) -> DataFrame:
    """Compute the success rate and matched-row statistics per layout and filter type."""
    succeeded = F.isnull("error_text")
    matches = F.when(succeeded, F.col("matched_rows"))
    zero = F.lit(0)
    return runs.groupBy("layout", "filter_type").agg(
        F.count("*").alias("total_tests"),
        F.count_if(succeeded).alias("successful_tests"),
        percentage(F.count_if(succeeded), F.count("*")).alias("success_pct"),
        F.coalesce(F.avg(F.when(succeeded, F.coalesce(matches, zero))), zero).alias(
            "avg_matches"
        ),
        F.coalesce(F.max(matches), zero).alias("max_matches"),
    )


def matches_by_layout(runs: DataFrame) -> DataFrame:
    """Return each layout's match rate and the run with the most matches (earliest on a tie)."""
    matches = F.col("matches")
    # The bitwise complement reverses the order of ids and, unlike negation, can't overflow.
    best_run = F.max(F.struct(matches, F.bitwise_not("run_id"), "run_id", "test_case"))
    return (
        runs.withColumn("matches", F.coalesce("matched_rows", F.lit(0)))
        .groupBy("layout")
        .agg(
            F.count("*").alias("total_queries"),
            F.count_if(matches > 0).alias("matching_queries"),
            percentage(F.count_if(matches > 0), F.count("*")).alias("match_pct"),
            F.avg(matches).alias("avg_matches"),
            *(
                best_run[name].alias(f"best_{name}")
                for name in ("run_id", "test_case", "matches")
            ),
        )
    )
