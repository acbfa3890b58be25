"""Schema definitions for the shop tables: columns, types and constraints.

Readers, constraint checks and the loader all use these definitions, so each rule is
declared once and enforced everywhere.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]
"""DataFrames keyed by table name: ``customers``, ``products``, ``orders`` and ``order_items``."""

PRICE_TYPE = "decimal(10,2)"
LINE_AMOUNT_TYPE = "decimal(21,2)"
AMOUNT_TYPE = "decimal(31,2)"

ORDER_STATUSES = ("completed", "shipped", "processing", "cancelled")


@dataclass(frozen=True)
class Field:
    """A non-primary-key column and its constraints."""

    name: str
    type: str
    required: bool = True
    max_length: int | None = None
    unique: bool = False
    positive: bool = False
    allowed: tuple[str, ...] = ()
    parent: Table | None = None

    @property
    def noun(self) -> str:
        """The short name used in rule names and rejection reasons, e.g. ``price`` for ``unit_price``."""
        return self.name.rpartition("_")[2]

    @property
    def staged_type(self) -> str:
        """The data type in the staging table, where all columns except IDs are strings."""
        return self.type if self.parent else "string"

    @property
    def has_value_rule(self) -> bool:
        """Whether staged values need a type, positive-value or allowed-values check."""
        return self.type != self.staged_type or self.positive or bool(self.allowed)


@dataclass(frozen=True)
class Table:
    """A table whose first column, ``key``, is a serial primary key."""

    name: str
    entity: str
    key: str
    fields: tuple[Field, ...]

    def __getitem__(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    @property
    def types(self) -> dict[str, str]:
        return {self.key: "bigint", **{field.name: field.type for field in self.fields}}

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def unique_nouns(self) -> dict[str, str]:
        """The non-key columns with a unique constraint, mapped to their short names."""
        return {field.name: field.noun for field in self.fields if field.unique}

    @property
    def length_limits(self) -> dict[str, int]:
        return {
            field.name: field.max_length for field in self.fields if field.max_length
        }

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    @property
    def shop_name(self) -> str:
        return f"shop_{self.name}"

    @property
    def staged_name(self) -> str:
        return f"staged_{self.name}"

    @property
    def staged_schema(self) -> str:
        """The schema of unvalidated rows. ``row_id`` is the arrival order and ``batch_id`` is the insert batch."""
        return f"row_id bigint, batch_id bigint, {self._unchecked_schema}"

    @property
    def corrections_name(self) -> str:
        return f"{self.entity}_corrections"

    @property
    def corrections_schema(self) -> str:
        """The schema of corrections to staged rows. The highest ``correction_id`` per ``row_id`` takes precedence."""
        return f"correction_id bigint, row_id bigint, {self._unchecked_schema}"

    @property
    def _unchecked_schema(self) -> str:
        return ", ".join(
            [
                f"{self.key} bigint",
                *(f"{field.name} {field.staged_type}" for field in self.fields),
            ]
        )

    @property
    def log_name(self) -> str:
        return f"{self.entity}_changes"

    @property
    def log_schema(self) -> str:
        """The change log schema. Records hold the full row after the change, or before it when ``op`` is ``delete``."""
        return f"change_id bigint, op string, changed_at timestamp, received_at timestamp, {self.schema}"


CUSTOMERS = Table(
    name="customers",
    entity="customer",
    key="customer_id",
    fields=(
        Field("customer_name", "string", max_length=100),
        Field("email", "string", max_length=150, unique=True),
        Field("city", "string", required=False, max_length=50),
        Field("registration_date", "date"),
    ),
)

PRODUCTS = Table(
    name="products",
    entity="product",
    key="product_id",
    fields=(
        Field("product_name", "string", max_length=150),
        Field("category", "string", max_length=50),
        Field("unit_price", PRICE_TYPE, positive=True),
    ),
)

ORDERS = Table(
    name="orders",
    entity="order",
    key="order_id",
    fields=(
        Field("customer_id", "bigint", parent=CUSTOMERS),
        Field("order_date", "date"),
        Field("status", "string", max_length=20, allowed=ORDER_STATUSES),
    ),
)

ORDER_ITEMS = Table(
    name="order_items",
    entity="order_item",
    key="item_id",
    fields=(
        Field("order_id", "bigint", parent=ORDERS),
        Field("product_id", "bigint", parent=PRODUCTS),
        Field("quantity", "int", positive=True),
    ),
)

TABLES = {table.name: table for table in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)}
"""All four tables in dependency order, parents before children."""

SUMMARY_TYPES = {
    "customer_id": "bigint",
    "customer_name": "string",
    "city": "string",
    "total_orders": "bigint",
    "total_revenue": AMOUNT_TYPE,
    "avg_order_value": "double",
    "top_category": "string",
}
SUMMARY_COLUMNS = list(SUMMARY_TYPES)
SUMMARY_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in SUMMARY_TYPES.items())


def require_columns(
    table_name: str, expected_columns: Sequence[str], actual_columns: Sequence[str]
) -> None:
    """Raise ``ValueError`` listing any missing expected columns, ignoring the case of ``actual_columns``."""
    missing = [
        name for name in expected_columns if name not in map(str.lower, actual_columns)
    ]
    if missing:
        raise ValueError(
            f"Table {table_name} lacks the declared columns {', '.join(missing)}"
        )
