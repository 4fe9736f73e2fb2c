"""Reports on manually entered customer profiles, customer orders and customer activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrail.functions.text import strip, unicode_lower
from tallyrail.operators.joins import join_first, collect_sorted_lists
from tallyrail.operators.ranking import most_frequent

UNKNOWN_CUSTOMER = "Unknown"


def clean_profiles(profiles: DataFrame) -> DataFrame:
    """Trim names, parse ages and lowercase emails; drop profiles without a name or positive age."""
    age = F.regexp_extract(strip(F.col("age")), r"\A[+-]?[0-9]+\z", 0).try_cast("long")
    return profiles.select(
        "profile_id",
        "customer_id",
        strip(F.col("full_name")).alias("full_name"),
        age.alias("age"),
        F.coalesce(unicode_lower(strip(F.col("email"))), F.lit("")).alias("email"),
    ).filter("full_name != '' AND age > 0")


def join_earliest_profile(payments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join each payment to its customer's earliest profile, dropping unmatched payments."""
    return join_first(
        payments.select("transaction_id", "customer_id", "payment_ts", "amount"),
        profiles.select("customer_id", "profile_id", "full_name", "email"),
        key="customer_id",
        order="profile_id",
    )


def group_with_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the customer name and sorted order keys for every customer key in either input."""
    customer_orders = orders.groupBy("o_custkey").agg(
        F.sort_array(F.collect_list("o_orderkey")).alias("keys")
    )
    name = F.when(F.isnull("c_custkey"), UNKNOWN_CUSTOMER).otherwise(F.col("c_name"))
    order_keys = F.coalesce("keys", F.array())
    return customers.join(
        customer_orders, F.col("c_custkey") == F.col("o_custkey"), "full"
    ).select(
        F.coalesce("c_custkey", "o_custkey").alias("custkey"),
        name.alias("customer_name"),
        order_keys.alias("order_keys"),
        F.size(order_keys).cast("long").alias("order_count"),
    )


def join_activities(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Return each customer with a sorted, possibly empty, array of their events' types."""
    event_types = collect_sorted_lists(events, "user_id", "event_type", "types")
    activities = F.coalesce("types", F.array())
    return customers.join(
        event_types, F.col("c_custkey") == F.col("user_id"), "left"
    ).select(
        "c_custkey",
        "c_name",
        activities.alias("activities"),
        F.size(activities).cast("long").alias("activity_count"),
    )


def count_activities(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Count events per customer and type; customers with no events get one row with a null type."""
    counts = (
        events.filter("event_type IS NOT NULL").groupBy("user_id", "event_type").count()
    )
    return customers.join(
        counts, F.col("c_custkey") == F.col("user_id"), "left"
    ).selectExpr(
        "c_custkey", "c_name", "event_type AS activity", "coalesce(count, 0) AS events"
    )


def activity_by_user(events: DataFrame) -> DataFrame:
    """Return each user's event count and most frequent type, alongside the overall values."""
    aggregates = (
        F.sum("count").alias("activity_count"),
        most_frequent("event_type").alias("top_activity"),
    )
    overall = events.groupBy("event_type").count().agg(F.struct(*aggregates)).scalar()
    return (
        events.groupBy("user_id", "event_type")
        .count()
        .groupBy("user_id")
        .agg(*aggregates)
        .withColumn("total_activities", overall["activity_count"])
        .withColumn("overall_top_activity", overall["top_activity"])
    )
