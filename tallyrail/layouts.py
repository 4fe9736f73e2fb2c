"""Cell store table definitions: row keys, column families and well-known columns.

Each payment is denormalized into several tables, keyed for different access patterns. Each such
table is a *layout*. A row consists of the cells that share a layout and a row key. A column is
identified by a family and a qualifier, and every write adds a new version to it.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "#"

# Maps each allowed key template component to its DataFrame column.
KEY_COMPONENTS = {
    "customerId": "customer_id",
    "transaction_date": "time_text",
    "transaction_type": "payment_type",
    "transaction_id": "transaction_id",
}

# TTL in days for each column family. None means the family never expires.
BULK_FAMILIES = {
    "payment_header": None,
    "amount_info": None,
    "party_info": 180,
    "processing_info": 90,
    "type_specific": None,
    "metadata": 30,
}
CANONICAL_FAMILIES = dict.fromkeys(("payment_info", "accounts", "metadata"))
ENRICHED_FAMILIES = dict.fromkeys(("transaction_info", "account_info", "metadata"))


@dataclass(frozen=True)
class Layout:
    """A cell store table, keyed by a template such as ``customerId#transaction_date``."""

    name: str
    template: str
    families: Mapping[str, int | None] = field(
        default_factory=BULK_FAMILIES.copy, compare=False
    )

    def __post_init__(self) -> None:
        if not (self.name.isascii() and self.name.isidentifier()):
            raise ValueError(f"layout name {self.name!r} is not a plain identifier")
        unknown = set(self.template.split(KEY_SEPARATOR)) - set(KEY_COMPONENTS)
        if unknown:
            raise ValueError(
                f"key template {self.template!r} names unknown components {sorted(unknown)}; "
                f"the known ones are {sorted(KEY_COMPONENTS)}"
            )

    @property
    def key_columns(self) -> list[str]:
        """The columns that make up the row key, in key order."""
        return [KEY_COMPONENTS[name] for name in self.template.split(KEY_SEPARATOR)]

    def row_key(self) -> Column:
        """Build the row key from :attr:`key_columns`. The key is null if any component is null."""
        first, *rest = self.key_columns
        return F.concat(first, *(F.concat(F.lit(KEY_SEPARATOR), name) for name in rest))


# Layouts for bulk-loaded payment records.
BY_CUSTOMER = Layout("by_customer", "customerId#transaction_date#transaction_type")
BY_DATE = Layout("by_date", "transaction_date#transaction_type#customerId")
BY_TRANSACTION = Layout("by_transaction", "transaction_id#customerId#transaction_date")
BY_ID = Layout("by_id", "transaction_id")
BY_ID_DATE = Layout("by_id_date", "transaction_id#transaction_date")
BULK_LAYOUTS = (BY_CUSTOMER, BY_DATE, BY_TRANSACTION, BY_ID, BY_ID_DATE)

# Layouts for canonical payments.
CANONICAL_LAYOUTS = tuple(
    Layout(name, template, CANONICAL_FAMILIES)
    for name, template in {
        "customer_time_type": "customerId#transaction_date#transaction_type",
        "customer_time": "customerId#transaction_date",
        "time_customer": "transaction_date#customerId",
        "transaction": "transaction_id",
        "customer_type": "customerId#transaction_type",
    }.items()
)

# The layout for enriched payments, and the legacy layout that stores whole payments as JSON.
ENRICHED = Layout(
    "enriched", "customerId#transaction_date#transaction_type", ENRICHED_FAMILIES
)
LEGACY = Layout("legacy", "customerId#transaction_date#transaction_type", {"cf1": None})


class StoreColumn(NamedTuple):
    """A cell store column, identified by its family and qualifier."""

    family: str
    qualifier: str


PAYMENT_ID = StoreColumn("payment_header", "payment_id")
PAYMENT_TYPE = StoreColumn("payment_header", "payment_type")
CREATED_AT = StoreColumn("payment_header", "created_at")
UPDATED_AT = StoreColumn("payment_header", "updated_at")
STATUS = StoreColumn("payment_header", "status")
AMOUNT = StoreColumn("amount_info", "value")
CURRENCY = StoreColumn("amount_info", "currency")
PARTY_ID = StoreColumn("party_info", "originator:party_id")
ACCOUNT_INFO = StoreColumn("party_info", "originator:account_info")
ADDENDA = StoreColumn("type_specific", "addenda")
ERROR_CODE = StoreColumn("processing_info", "error_code")
ERROR_DETAIL = StoreColumn("processing_info", "error_detail")
CANONICAL_AMOUNT = StoreColumn("payment_info", "amount")
LEGACY_PAYMENT = StoreColumn("cf1", "base_payment")
LEGACY_DETAILS = StoreColumn("cf1", "type_specific_data")

# Store columns that supply the key components missing from a bulk-loaded row's own key.
KEY_COLUMN_CELLS = {
    "customer_id": PARTY_ID,
    "time_text": CREATED_AT,
    "payment_type": PAYMENT_TYPE,
}
