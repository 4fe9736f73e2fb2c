"""Filtered full scans of the cell store. Every scan considers all versions of a cell."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail.functions.numbers import decimal_value
from tallyrail.layouts import STATUS
from tallyrail.operators import cell_filters as filters
from tallyrail.operators.cell_filters import CellFilter, Range
from tallyrail.operators.store_rows import is_column
from tallyrail.plans import REPORTING_TIME
from tallyrail.sources.inputs import read_table

# Column qualifiers that hold a payment's amount, status and type across the layouts.
SUMMARY_QUALIFIERS = ("value", "amount", "status", "payment_type", "type")

REVIEW_AMOUNT = 50_000
AMOUNT_BANDS = {"high_value": Range(10_000), "micro": Range.closed(0, 10)}

DEFAULT_COLUMN_LIST = (
    "amount_info,payment_header:status,party_info:originator:party_id,amount_info:value,"
    "payment_info:amount,audit"
)
DEFAULT_KEY_RANGES = {
    "by_date": (Range("2024-03-01", "2024-04-01"), Range("2024-02-20", "2024-03-05")),
    "by_id": (Range("f"),),
    "by_customer": (Range("CU1001#2024-01-01", "CU1001#2025-01-01"),),
    "customer_type": (
        Range("CU10000#ACH", "CU10020#ACH", include_start=False, include_end=True),
    ),
}
DEFAULT_TIME_RANGES = {
    "last_hour": (REPORTING_TIME - timedelta(hours=1), REPORTING_TIME),
    "last_day": (REPORTING_TIME - timedelta(days=1), REPORTING_TIME),
    "peak_day": (datetime(2024, 3, 15, tzinfo=UTC), datetime(2024, 3, 16, tzinfo=UTC)),
    "january": (datetime(2024, 1, 1, tzinfo=UTC), datetime(2024, 2, 1, tzinfo=UTC)),
}


def _scan(spark: SparkSession, data_dir: str, *steps: CellFilter) -> DataFrame:
    return filters.apply_filter(
        read_table(spark, data_dir, "payment_cells"), filters.chain_filters(*steps)
    )


def cells_key_pattern(
    spark: SparkSession, data_dir: str, patterns: Sequence[str] = (".*#WIRE", ".*#ACH")
) -> DataFrame:
    """Return rows whose key fully matches any of the regex patterns."""
    return _scan(spark, data_dir, filters.key_matches(*patterns))


def cells_key_prefix(
    spark: SparkSession, data_dir: str, prefix: str = "CU1001"
) -> DataFrame:
    """Return rows whose key starts with a literal prefix."""
    return _scan(spark, data_dir, filters.key_starts_with(prefix))


def cells_key_ranges(
    spark: SparkSession,
    data_dir: str,
    ranges: Mapping[str, Sequence[Range]] = DEFAULT_KEY_RANGES,
) -> DataFrame:
    """Return rows whose key falls in any of the ranges given for their layout."""
    return _scan(spark, data_dir, filters.key_in_layout_ranges(ranges))


def cells_row_sample(
    spark: SparkSession, data_dir: str, probability: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of full rows."""
    return _scan(spark, data_dir, filters.row_sample(probability, seed))


def cells_family_qualifier_pattern(
    spark: SparkSession,
    data_dir: str,
    family: str = "payment_.*|amount_info",
    qualifier: str = "status.*|amount.*|value|currency",
) -> DataFrame:
    """Return cells whose column family and qualifier each match their regex."""
    return _scan(
        spark,
        data_dir,
        filters.family_matches(family),
        filters.qualifier_matches(qualifier),
    )


def cells_column_range(
    spark: SparkSession,
    data_dir: str,
    family: str = "payment_header",
    start: str | None = "created_at",
    end: str | None = "updated_at",
    include_start: bool = True,
    include_end: bool = True,
) -> DataFrame:
    """Return cells in one column family whose qualifier falls in a range."""
    qualifier_range = Range(start, end, include_start, include_end)
    return _scan(
        spark,
        data_dir,
        filters.family_is(family),
        filters.qualifier_in(qualifier_range),
    )


def cells_column_projection(
    spark: SparkSession, data_dir: str, columns: str = DEFAULT_COLUMN_LIST
) -> DataFrame:
    """Select the column families and columns named in a comma-separated list."""
    return _scan(spark, data_dir, filters.columns_named(columns))


def cells_problem_values(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "FAILED|PENDING_LONG|FRAUD_SUSPECT",
) -> DataFrame:
    """Return cells whose value fully matches a regex."""
    return _scan(spark, data_dir, filters.value_matches(pattern))


def cells_chained_byte_range(
    spark: SparkSession, data_dir: str, chain: Sequence[CellFilter] | None = None
) -> DataFrame:
    """Apply a filter chain. The default selects amounts from '500' to '9999' in byte order."""
    if chain is None:
        chain = (
            filters.family_is("amount_info", "payment_info"),
            filters.qualifier_is("value", "amount"),
            filters.value_in(Range.closed("500", "9999")),
        )
    return _scan(spark, data_dir, *chain)


def cells_amount_bands(
    spark: SparkSession, data_dir: str, bands: Mapping[str, Range] = AMOUNT_BANDS
) -> DataFrame:
    """Return amount cells that fall in a band, with the parsed amount and the band name."""
    amount = F.col("amount")
    band = F.coalesce(
        *(F.when(bounds.holds(amount), name) for name, bounds in bands.items())
    )
    return (
        _scan(spark, data_dir, filters.amount_in(*bands.values()))
        .withColumn("amount", decimal_value(F.col("cell_value")))
        .withColumn("band", band)
    )


def cells_time_ranges(
    spark: SparkSession,
    data_dir: str,
    ranges: Mapping[str, tuple[datetime | None, datetime | None]] = DEFAULT_TIME_RANGES,
) -> DataFrame:
    """Return cell versions written in any of the time ranges, with the matching range names."""
    branches = {
        name: filters.written_in(start, end) for name, (start, end) in ranges.items()
    }
    return _scan(spark, data_dir, filters.labelled_union(branches, "range_names"))


def cells_high_value_or_flagged(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return high-value, flagged or last-hour cells, labelled with the filters they matched."""
    branches = {
        "high_value": filters.amount_in(Range(REVIEW_AMOUNT)),
        "flagged": filters.value_is("FLAGGED_FOR_REVIEW"),
        "recent": filters.written_in(now - timedelta(hours=1)),
    }
    return _scan(spark, data_dir, filters.labelled_union(branches))


def cells_detail_if_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full row if its amount was ever high; otherwise amount, status and type."""
    amount_filter = filters.conditional_filter(
        filters.amount_in(Range(REVIEW_AMOUNT)),
        then=filters.pass_all(),
        otherwise=filters.qualifier_is(*SUMMARY_QUALIFIERS),
    )
    return _scan(spark, data_dir, amount_filter)


def cells_detail_if_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return errors, history and amount if a row ever failed; otherwise amount, status and type."""
    failure_filter = filters.conditional_filter(
        filters.value_is("FAILED"),
        then=filters.qualifier_matches("error.*|status_history|value|amount"),
        otherwise=filters.qualifier_is(*SUMMARY_QUALIFIERS),
    )
    return _scan(spark, data_dir, failure_filter)


def cells_detail_if_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full rows for premium customers; otherwise amount, status, type and timestamp."""
    tier_filter = filters.conditional_filter(
        filters.value_is("PREMIUM_CUSTOMER"),
        then=filters.pass_all(),
        otherwise=filters.qualifier_is(*SUMMARY_QUALIFIERS, "created_at", "timestamp"),
    )
    return _scan(spark, data_dir, tier_filter)


def cells_rows_if_fraud_suspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full row of every payment that was ever suspected of fraud."""
    is_suspect = is_column(STATUS) & filters.value_is("FRAUD_SUSPECT")
    return _scan(
        spark, data_dir, filters.conditional_filter(is_suspect, then=filters.pass_all())
    )


def cells_page_per_row(
    spark: SparkSession, data_dir: str, offset: int = 1, limit: int | None = 10
) -> DataFrame:
    """Return one page of each row's cells, with their positions in the row."""
    return _scan(spark, data_dir, filters.page_of_row(offset, limit, "cell_position"))


def cells_strip_values(
    spark: SparkSession,
    data_dir: str,
    families: Sequence[str] = ("party_info", "accounts"),
) -> DataFrame:
    """Return cells in sensitive column families, keeping timestamps but stripping values."""
    return _scan(spark, data_dir, filters.family_is(*families), filters.strip_values)
