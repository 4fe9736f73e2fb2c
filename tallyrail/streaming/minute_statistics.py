"""Per-minute monitoring statistics, updated incrementally from the payment stream.

Distinct customer counts are exact without storing a set per minute: a second table tracks the
(minute, customer) pairs seen so far, and each micro-batch adds its count of new pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrail.functions.times import window_start
from tallyrail.operators.partitioning import repartition_small_input
from tallyrail.reports.monitoring import status_counts, with_metadata_fields
from tallyrail.session import cached, run_concurrently
from tallyrail.sources.state import StateTable, window_range_filter
from tallyrail.streaming.runner import MicroBatch, RunningJob, start_micro_batches

_MINUTE = "window_start"
_CUSTOMER_MINUTE_KEYS = [_MINUTE, "customer_id"]


def keep_minute_statistics(
    payments: DataFrame, folder: str, poll_seconds: float | None = None
) -> RunningJob:
    """Maintain per-minute statistics, counting late payments in their event-time minute."""
    spark = payments.sparkSession
    input_df = payments.withColumn(
        _MINUTE, window_start(F.col("payment_ts"), 60)
    ).select(*_CUSTOMER_MINUTE_KEYS, "amount", "status", "metadata")
    seen_table = StateTable(
        spark,
        f"{folder}/visits",
        input_df.select(*_CUSTOMER_MINUTE_KEYS).schema,
        _CUSTOMER_MINUTE_KEYS,
    )
    schema = _partial_aggregates(input_df).schema.add("unique_customers", "long")
    merge_functions = dict.fromkeys(schema.names, F.sum)
    merge_functions.update(min_amount=F.min, max_amount=F.max, channels=_union_arrays)
    stats_table = StateTable(
        spark, f"{folder}/table", schema, [_MINUTE], merge_functions
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(_new_customer_minutes(batch_df, seen_table, batch)) as new_pairs_df:
            new_counts_df = new_pairs_df.groupBy(_MINUTE).agg(
                F.count("*").alias("unique_customers")
            )
            updates_df = _partial_aggregates(repartition_small_input(batch_df)).join(
                new_counts_df, _MINUTE, "left"
            )
            run_concurrently(
                spark,
                lambda: stats_table.upsert(updates_df, batch.number),
                lambda: seen_table.upsert(new_pairs_df, batch.number),
            )

    query = start_micro_batches(input_df, folder, process_batch, poll_seconds)
    return RunningJob(query, lambda: _finalize_statistics(stats_table.read()))


def _new_customer_minutes(
    df: DataFrame, seen_table: StateTable, batch: MicroBatch
) -> DataFrame:
    pairs_df = df.select(*_CUSTOMER_MINUTE_KEYS).distinct()
    if batch.number == 0:
        return pairs_df
    in_range = window_range_filter(_MINUTE, df.select(_MINUTE), 60)
    return pairs_df.join(
        seen_table.read(before=batch.number).filter(in_range),
        _CUSTOMER_MINUTE_KEYS,
        "anti",
    )


def _partial_aggregates(df: DataFrame) -> DataFrame:
    return (
        with_metadata_fields(df)
        .groupBy(_MINUTE)
        .agg(
            F.count("*").alias("total_records"),
            F.sum("amount").alias("amount_sum"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            *(
                count.alias(f"{status}_count")
                for status, count in status_counts().items()
            ),
            F.sum("processing_time").alias("time_sum"),
            F.count("processing_time").alias("timed_records"),
            F.collect_set("channel").alias("channels"),
        )
    )


def _union_arrays(name: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_list(name)))


def _finalize_statistics(aggregates_df: DataFrame) -> DataFrame:
    return aggregates_df.selectExpr(
        _MINUTE,
        "total_records",
        "amount_sum / total_records AS avg_amount",
        "min_amount",
        "max_amount",
        "unique_customers",
        "completed_count",
        "pending_count",
        "failed_count",
        "coalesce(try_divide(time_sum, timed_records), 0) AS avg_processing_time",
        "array_join(sort_array(channels), ',') AS channels",
    )
