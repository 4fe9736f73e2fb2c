"""Generate deterministic synthetic payments that follow the platform's distributions."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail.functions.draws import RandomColumnGenerator
from tallyrail.functions.times import to_key_time_string

ROWS_PER_TASK = 250_000

# Default customer count and date range for nested records.
CUSTOMERS = 10_000
FIRST_DAY = date(2024, 3, 1)
LAST_DAY = date(2024, 3, 31)

# Distribution of payment types in nested records.
RECORD_TYPE_SHARES = {
    "ACH": 0.30,
    "WIRE": 0.15,
    "CARD": 0.25,
    "RTP": 0.10,
    "SEPA": 0.10,
    "CHECK": 0.05,
    "P2P": 0.05,
}

# Values of a nested record's categorical fields, sampled uniformly.
RECORD_CODES = {
    "status": ("COMPLETED", "PROCESSING", "PENDING"),
    "currency": ("USD", "EUR", "GBP"),
    "party_type": ("INDIVIDUAL", "CORPORATE"),
    "routing_type": ("ABA", "SWIFT", "IBAN"),
    "sec_code": ("CCD", "PPD", "WEB"),
    "charges_instruction": ("OUR", "BEN", "SHA"),
}


def synthesize_records(
    spark: SparkSession,
    count: int,
    customers: int = CUSTOMERS,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    seed: int = 0,
) -> DataFrame:
    """Generate nested payment records, uniformly distributed over customers and full UTC days."""
    rng = RandomColumnGenerator(F.col("id"), seed)
    flat_records = _partitioned_range(spark, count).withColumns(
        {
            "payment_id": rng.uuid("payment_id"),
            "payment_type": rng.weighted("payment_type", RECORD_TYPE_SHARES),
            "created_at": _random_time_between(rng, "time", first_day, last_day),
            "value": rng.money("amount", 10, 10_000),
            "party_id": _random_customer_id(rng, customers),
            "account_id": rng.code("account", "ACC", 100_000, 999_999),
            "route": rng.code("route", "ROUTE", 100_000, 999_999),
            "invoice": rng.code("invoice", "INVOICE", 1_000, 9_999),
            **{name: rng.choice(name, codes) for name, codes in RECORD_CODES.items()},
        }
    )
    return flat_records.selectExpr(
        "id AS record_id",
        """struct(payment_id, payment_type, '1.0' AS version, created_at, created_at AS updated_at,
                  status) AS payment_header""",
        "struct(value, currency) AS amount",
        """struct(struct(
               party_id, party_type,
               struct(account_id, struct(routing_type AS type, route AS value) AS routing_info)
                   AS account_info
           ) AS originator) AS parties""",
        """if(payment_type IN ('ACH', 'WIRE'), struct(
               if(payment_type = 'ACH', sec_code, NULL) AS sec_code,
               if(payment_type = 'ACH', array(invoice), NULL) AS addenda,
               if(payment_type = 'WIRE', 'MT103', NULL) AS message_type,
               if(payment_type = 'WIRE', charges_instruction, NULL) AS charges_instruction
           ), NULL) AS type_specific_data""",
    )


def _random_customer_id(rng: RandomColumnGenerator, customers: int) -> Column:
    return rng.code("customer", "CUST", 1, customers, digits=6)


def _random_time_between(
    rng: RandomColumnGenerator, name: str, first_day: date, last_day: date
) -> Column:
    start, end = (
        int(datetime.combine(day, time(), UTC).timestamp())
        for day in (first_day, last_day + timedelta(days=1))
    )
    return to_key_time_string(F.timestamp_seconds(rng.integer(name, start, end - 1)))


def _partitioned_range(spark: SparkSession, count: int) -> DataFrame:
    num_partitions = max(spark.sparkContext.defaultParallelism, count // ROWS_PER_TASK)
    return spark.range(0, count, 1, num_partitions)
