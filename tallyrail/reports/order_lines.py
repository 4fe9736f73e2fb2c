"""Enrich order lines with product attributes and aggregates over all lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrail.operators.joins import join_skewed, join_lookup, total_rows
from tallyrail.operators.partitioning import expand_range
from tallyrail.operators.ranking import with_running_totals


def join_parts(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Left join each order line to its part's brand and type, and add the total line count."""
    part_lookup = parts.withColumnRenamed("p_partkey", "l_partkey")
    return join_lookup(lines, part_lookup, "l_partkey", found="part_found").select(
        *lines.columns,
        "part_found",
        "p_brand",
        "p_type",
        total_rows(lines).alias("total_lines")
    )


def count_related_lines(lines: DataFrame) -> DataFrame:
    """For each order line, count lines with the same product, both overall and in other orders.

    The latter is the difference of two counts, which avoids a pairwise self-join.
    """
    product_keys = ["l_partkey"]
    product_order_keys = ["l_partkey", "l_orderkey"]
    product_counts = lines.groupBy(*product_keys).agg(
        F.count("*").alias("product_lines")
    )
    # Few orders contain the same product more than once, and only those need to be joined back.
    repeat_counts = lines.groupBy(*product_order_keys).count().filter("count > 1")
    with_counts = join_skewed(lines, product_counts, product_keys, nulls_match=True)
    return join_skewed(
        with_counts,
        repeat_counts,
        product_order_keys,
        "left",
        nulls_match=True,
        keys_like=lines,
    ).selectExpr(
        "l_orderkey",
        "l_linenumber",
        "l_partkey",
        "product_lines",
        "product_lines - coalesce(count, 1) AS related_lines",
    )


def index_even_squares(lines: DataFrame) -> DataFrame:
    """Repeat each even square s of a line number s/4 times, and index all copies from 0.

    Indexes are derived from running totals of the counts, before the rows are expanded.
    """
    sort_cols = ["l_orderkey", "square"]
    copy_counts = (
        lines.selectExpr("l_orderkey", "bigint(l_linenumber) * l_linenumber AS square")
        .filter("square > 0 AND square % 2 = 0")
        .groupBy(*sort_cols)
        .agg(F.expr("sum(square div 4)").alias("copies"))
    )
    copies = F.col("copies")
    end_index = F.col("through")
    running_totals = with_running_totals(
        copy_counts, [], sort_cols, {"through": copies}
    )
    return expand_range(
        running_totals, end_index - copies, end_index, "element_index"
    ).selectExpr(
        "element_index",
        *sort_cols,
        "concat('Index ', element_index, ': ', square) AS line_text"
    )
