"""Encode payments as store cells.

Each payment is encoded once, regardless of the number of target layouts. It stays a single wide
row until after the sort, which is far cheaper than sorting individual cells.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrail.functions.json_values import KEEP_NULLS, as_text
from tallyrail.functions.numbers import integer_digits, shortest_decimal
from tallyrail.functions.text import text_array
from tallyrail.functions.times import (
    to_key_time_string,
    to_message_time_string,
    offset_time_text,
)
from tallyrail.layouts import KEY_COMPONENTS, Layout, StoreColumn
from tallyrail.operators.enrichment import Sections
from tallyrail.operators.parsing import reject_fields, with_json_fields
from tallyrail.operators.partitioning import Sample, sample_expanded
from tallyrail.schemas import CELL_COLUMNS, PAYMENT_COLUMNS, PAYMENT_RECORDS
from tallyrail.session import run_concurrently
from tallyrail.sources.store import Store
from tallyrail.sources.workspace import reusable

# Maps each key column to its field path in a nested payment record.
RECORD_KEY_FIELDS = {
    "transaction_id": "payment_header.payment_id",
    "payment_type": "payment_header.payment_type",
    "time_text": "payment_header.created_at",
    "customer_id": "parties.originator.party_id",
}

# Source column for each cell of a canonical payment, by column family and qualifier.
_CANONICAL_CELLS = {
    "payment_info": {
        "type": "payment_type",
        "amount": "amount_text",
        "currency": "currency",
        "status": "status",
        "timestamp": "time_text",
        "customer_id": "customer_id",
        "transaction_id": "transaction_id",
    },
    "accounts": {"sender": "sender_account", "receiver": "receiver_account"},
}

_DETAIL_FAMILY = "metadata"
_NULL_TEXT = "None"
_FLAGS = ("is_high_value", "accounts_match", "is_internal")


@dataclass(frozen=True)
class EncodedPayments:
    """One wide row per payment, with its key columns, ``ts_micros`` and ``write_id``.

    ``columns`` maps each store column to the DataFrame column holding its string value; nulls
    produce no cell. Each entry in ``details`` produces a metadata cell. The input columns are
    retained so that a job can write its other outputs from the same rows.
    """

    rows: DataFrame
    columns: Mapping[StoreColumn, str]

    def value(self, column: StoreColumn) -> Column:
        """Return the string value of a store column."""
        return F.col(self.columns[column])

    def cell_count(self) -> Column:
        """Return the number of cells that a payment produces per layout."""
        non_null_flags = (
            F.isnotnull(name).cast("int") for name in self.columns.values()
        )
        return sum(non_null_flags, F.size("details"))

    @contextmanager
    def shared(self, *extra_cols: str) -> Iterator["EncodedPayments"]:
        """Compute the rows once for reuse, keeping only the encoded columns and ``extra_cols``."""
        cols = [
            *KEY_COMPONENTS.values(),
            "ts_micros",
            "write_id",
            *self.columns.values(),
            "details",
        ]
        with reusable(self.rows.select(*dict.fromkeys([*cols, *extra_cols]))) as rows:
            yield replace(self, rows=rows)

    def keyed(self, layouts: Sequence[Layout]) -> DataFrame:
        """Return one row per payment and layout, with ``layout`` and ``row_key`` added."""
        keys = (
            F.struct(
                F.lit(layout.name).alias("layout"), layout.row_key().alias("row_key")
            )
            for layout in layouts
        )
        return self.rows.select(F.inline(F.array(*keys)), "*")

    def write(
        self,
        store: Store,
        layouts: Sequence[Layout],
        load_id: str,
        in_ranges: bool = False,
    ) -> bool:
        """Append the cells to each layout missing this load. Return whether any was written."""
        with self.shared() if len(layouts) > 1 else nullcontext(self) as encoded:
            build_cells = partial(encoded.cells, in_ranges=in_ranges)
            writes = (
                partial(store.append_sorted, build_cells(x), x, load_id)
                for x in layouts
            )
            return any(run_concurrently(store.spark, *writes))

    def cells(self, layout: Layout, in_ranges: bool = False) -> DataFrame:
        """Return the cells for one layout, sorted by row key within each partition.

        ``in_ranges`` also range-partitions by key so that a lookup opens only a few files. This
        adds a shuffle, which is worthwhile for loads that write many files.
        """
        rows = self.rows.withColumns(
            {"layout": F.lit(layout.name), "row_key": layout.row_key()}
        )
        if in_ranges:
            rows = rows.repartitionByRange("row_key", "write_id")
        return self._as_cells(rows.sortWithinPartitions("row_key"))

    def sample_cells(self, layouts: Sequence[Layout]) -> Sample:
        """Return the cells of a small random sample of payments, for sizing partitions."""

        def expand_to_cells(rows: DataFrame) -> DataFrame:
            return self._as_cells(replace(self, rows=rows).keyed(layouts))

        return sample_expanded(self.rows, expand_to_cells, each=len(self.columns))

    def _as_cells(self, rows: DataFrame) -> DataFrame:
        families, qualifiers = map(text_array, zip(*self.columns, strict=True))
        pos = F.col("place")
        detail_key = F.get(F.map_keys("details"), pos - len(self.columns))
        detail_default = F.when(pos >= len(self.columns), _NULL_TEXT)
        values = F.concat(F.array(*self.columns.values()), F.map_values("details"))
        has_value = F.isnotnull(F.coalesce(*self.columns.values())) | (
            F.size("details") > 0
        )
        # A payment with no values explodes to a null position and produces one blank cell.
        exploded = F.posexplode_outer(F.when(has_value, values))
        return (
            rows.select("*", exploded.alias("place", "cell_value"))
            .withColumn("cell_value", F.coalesce("cell_value", detail_default))
            .filter("cell_value IS NOT NULL OR place IS NULL")
            .withColumn(
                "column_family", F.coalesce(F.get(families, pos), F.lit(_DETAIL_FAMILY))
            )
            .withColumn("qualifier", F.coalesce(F.get(qualifiers, pos), detail_key))
            .selectExpr(*CELL_COLUMNS, "write_id")
        )


def validate_records(records: DataFrame) -> DataFrame:
    """Add a ``rejection`` column that flags nested records missing a required key field."""
    null_checks = {field: F.isnull(field) for field in RECORD_KEY_FIELDS.values()}
    return records.withColumn("rejection", reject_fields("validation", null_checks))


def encode_records(records: DataFrame, write_micros: int) -> EncodedPayments:
    """Encode nested records with one cell per non-null field. A higher ``record_id`` is newer."""

    def get_fields(parent: str) -> dict[str, Column]:
        return {
            name: F.col(f"{parent}.{name}")
            for name in PAYMENT_RECORDS[parent].dataType.names
        }

    originator = F.col("parties.originator")
    families = {
        "payment_header": get_fields("payment_header"),
        "amount_info": {
            **get_fields("amount"),
            "value": shortest_decimal(F.col("amount.value")),
        },
        "party_info": {
            "originator:party_id": originator["party_id"],
            "originator:party_type": originator["party_type"],
            "originator:account_info": F.to_json(
                originator["account_info"], KEEP_NULLS
            ),
        },
        "type_specific": {
            **get_fields("type_specific_data"),
            "addenda": F.to_json("type_specific_data.addenda"),
        },
    }
    return _encode(
        records,
        families,
        ts_micros=F.lit(write_micros).cast("long"),
        write_id=F.col("record_id"),
        **{name: F.col(field) for name, field in RECORD_KEY_FIELDS.items()},
    )


def with_details(payments: DataFrame) -> DataFrame:
    """Add ``details``, a string map of top-level metadata fields (empty for non-object JSON)."""
    string_fields = F.transform_values("members", partial(as_text, F.col("metadata")))
    details = F.coalesce(string_fields, F.create_map())
    return (
        with_json_fields(payments, "metadata")
        .withColumn("details", details)
        .drop("members")
    )


def encode_canonical(payments: DataFrame) -> EncodedPayments:
    """Encode canonical payments, with one metadata cell per entry in ``details``.

    Versions are ordered by event time, so a late-arriving payment never supersedes a newer one.
    """
    has_message_id = "message_id" in payments.columns
    return _encode(
        payments.withColumn("time_text", offset_time_text(F.col("payment_ts"))),
        _CANONICAL_CELLS,
        details=F.col("details"),
        amount_text=shortest_decimal(F.col("amount")),
        ts_micros=F.unix_micros("payment_ts"),
        write_id=(
            F.col("message_id") if has_message_id else F.xxhash64(*PAYMENT_COLUMNS)
        ),
    )


def canonical_rows_to_encoded(rows: DataFrame) -> EncodedPayments:
    """Wrap rows produced by :func:`encode_canonical` without re-encoding them."""
    return _encode(rows, _CANONICAL_CELLS, details=F.col("details"))


def encode_enriched(payments: DataFrame, sections: Sections) -> EncodedPayments:
    """Encode enriched messages, using the original amount string in ``amount_text``."""
    payment_ts = F.col("payment_ts")
    families = {
        "transaction_info": {
            "transaction_id": F.col("transaction_id"),
            "payment_type": F.col("payment_type"),
            "amount": F.col("amount_text"),
            "currency": F.col("currency"),
            "timestamp": to_message_time_string(payment_ts),
            "status": F.col("status"),
        },
        "account_info": {
            name: F.col(name)
            for name in ("sender_account", "receiver_account", "customer_id")
        },
        "metadata": {
            f"{section}:{name}": _format_enrichment_value(name, value)
            for section, fields in sections.items()
            for name, value in fields.items()
        },
    }
    return _encode(
        payments,
        families,
        ts_micros=F.unix_micros("publish_time"),
        write_id=F.col("message_id"),
        time_text=to_key_time_string(payment_ts),
    )


def _encode(
    rows: DataFrame,
    families: Mapping[str, Mapping[str, Column | str]],
    details: Column | None = None,
    **extra_cols: Column,
) -> EncodedPayments:
    """Add a column for each cell expression. Cells given as a column name reuse that column."""
    if details is None:
        details = F.create_map().cast("map<string, string>")
    column_mapping = {}
    new_cols = {"details": details, **extra_cols}
    for family, sources in families.items():
        for qualifier, source in sources.items():
            if isinstance(source, str):
                name = source
            else:
                name = f"cell_{len(column_mapping)}"
                new_cols[name] = source
            column_mapping[StoreColumn(family, qualifier)] = name
    return EncodedPayments(rows.withColumns(new_cols), column_mapping)


def _format_enrichment_value(name: str, value: Column) -> Column:
    if name in _FLAGS:
        return F.when(value, "True").otherwise("False")
    if name == "amount_cents":
        # Cell values are strings, so they can hold cent amounts that overflow a 64-bit integer.
        return F.coalesce(integer_digits(F.col("amount") * 100), F.lit(_NULL_TEXT))
    return value.cast("string")
