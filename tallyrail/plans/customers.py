"""Queries that clean and join payment-related data: profiles, orders, activity and free text."""

from pyspark.sql import DataFrame, SparkSession

from tallyrail.jobs.order_lines import enrich_and_write_lines
from tallyrail.operators.joins import collect_paged_lists
from tallyrail.reports import customers, order_lines, words
from tallyrail.sources.inputs import read_table
from tallyrail.sources.outputs import output_folder


def clean_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid customer profiles with cleaned names, ages and emails."""
    return customers.clean_profiles(read_table(spark, data_dir, "customer_profiles"))


def payments_with_first_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each payment to its customer's earliest profile."""
    profiles = read_table(spark, data_dir, "customer_profiles")
    return customers.join_earliest_profile(
        read_table(spark, data_dir, "payments"), profiles
    )


def cogroup_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup customers and orders, returning the name and orders for each key in either table."""
    orders = read_table(spark, data_dir, "orders")
    return customers.group_with_orders(read_table(spark, data_dir, "customer"), orders)


def customer_order_pages(
    spark: SparkSession, data_dir: str, page_size: int = 10
) -> DataFrame:
    """Paginate each customer's orders, to handle lists too large for a single row."""
    orders = read_table(spark, data_dir, "orders").withColumnRenamed(
        "o_custkey", "custkey"
    )
    return collect_paged_lists(orders, "custkey", "o_orderkey", "order_keys", page_size)


def customers_with_activity_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer with a list of their activities, which may be empty."""
    events = read_table(spark, data_dir, "events")
    return customers.join_activities(read_table(spark, data_dir, "customer"), events)


def customer_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's activities, for when the full list is too large for a single row."""
    events = read_table(spark, data_dir, "events")
    return customers.count_activities(read_table(spark, data_dir, "customer"), events)


def user_activity_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's activity count and most frequent activity, with overall statistics."""
    return customers.activity_by_user(read_table(spark, data_dir, "events"))


def order_lines_with_lookup(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Enrich each order line with its part and the total line count, and write flagged copies."""
    lines = read_table(spark, data_dir, "lineitem")
    parts = read_table(spark, data_dir, "part")
    return enrich_and_write_lines(
        lines, parts, output_folder(folder, "order-lines", lines, parts)
    )


def related_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each order line, count the lines for the same product, in total and in other orders."""
    return order_lines.count_related_lines(read_table(spark, data_dir, "lineitem"))


def square_repeat_and_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the even squares of the line numbers and assign them consecutive indices."""
    return order_lines.index_even_squares(read_table(spark, data_dir, "lineitem"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the documents."""
    return words.count_words(read_table(spark, data_dir, "documents"))
