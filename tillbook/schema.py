"""Schemas for the shop's tables: columns, types, constraints and defaults.

Parquet enforces no constraints, so the loaders and audits read them from these declarations.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]
"""Mapping of table name to DataFrame: either a store snapshot or a plain dict."""

PENDING, PAID, PICKED_UP = ORDER_STATUSES = ("pending", "paid", "picked_up")
SOLD_STATUSES = (PAID, PICKED_UP)
"""Statuses in which an order's items have been deducted from stock."""

PRICE_TYPE = "decimal(10,2)"
AMOUNT_TYPE = "decimal(38,2)"
SHARE_TYPE = "decimal(38,6)"


class InsertTimeDefault(Enum):
    """Column defaults that are evaluated at insert time."""

    TODAY = "today"
    NOW = "now"


@dataclass(frozen=True)
class Field:
    """A column. ``parent`` makes it a foreign key to that table; ``check`` is a SQL predicate."""

    name: str
    type: str
    nullable: bool = False
    unique: bool = False
    parent: str | None = None
    check: str | None = None
    default: str | int | bool | InsertTimeDefault | None = None


@dataclass(frozen=True)
class Table:
    """A table schema: its name and ordered fields."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


def _define_stored_table(name: str, *fields: Field) -> Table:
    return Table(name, (Field("id", "bigint", unique=True), *fields))


STAKEHOLDERS = _define_stored_table(
    "stakeholders",
    Field("name", "string"),
    Field("email", "string", nullable=True, unique=True),
)

PRODUCT_CATEGORIES = _define_stored_table(
    "product_categories", Field("name", "string", unique=True)
)

CUSTOMERS = _define_stored_table(
    "customers",
    Field("customer_name", "string", nullable=True),
    Field("insta_handle", "string", unique=True),
)

PROFIT_SPLITS = _define_stored_table(
    "profit_splits",
    Field("stakeholder_id", "bigint", parent="stakeholders"),
    Field("ratio", "decimal(5,4)", check="ratio > 0 AND ratio <= 1"),
    Field("effective_from", "date"),
    Field("effective_to", "date", nullable=True, check="effective_to > effective_from"),
)

PRODUCTS = _define_stored_table(
    "products",
    Field("name", "string"),
    Field("category_id", "bigint", parent="product_categories"),
    Field("description", "string", nullable=True),
    Field("base_price", PRICE_TYPE, check="base_price >= 0"),
    Field("procurement_price", PRICE_TYPE, check="procurement_price >= 0", default=0),
)

# Here and in order_entry, variant_id is the business key entered by staff. In order_items and
# restock_log it is a foreign key to product_variants.id.
PRODUCT_VARIANTS = _define_stored_table(
    "product_variants",
    Field("variant_id", "string", unique=True),
    Field("product_id", "bigint", parent="products"),
    Field("size", "string", nullable=True),
    Field("current_stock", "int", check="current_stock >= 0", default=0),
)

# Here order_id is the customer-facing order number. In order_items it is a foreign key to
# shop_orders.id.
SHOP_ORDERS = _define_stored_table(
    "shop_orders",
    Field("order_id", "bigint", unique=True),
    Field("customer_id", "bigint", parent="customers"),
    Field("order_date", "date"),
    Field("status", "string", check=f"status IN {ORDER_STATUSES}", default=PENDING),
    Field("paypal_reference", "string", nullable=True, unique=True),
)

ORDER_ITEMS = _define_stored_table(
    "order_items",
    Field("order_id", "bigint", parent="shop_orders"),
    Field("variant_id", "bigint", parent="product_variants"),
    Field("quantity", "int", check="quantity > 0"),
    Field("unit_price", PRICE_TYPE, check="unit_price >= 0"),
)

RESTOCK_LOG = _define_stored_table(
    "restock_log",
    Field("variant_id", "bigint", parent="product_variants"),
    Field("restocked_at", "date", default=InsertTimeDefault.TODAY),
    Field("quantity_added", "int", check="quantity_added > 0"),
    Field("notes", "string", nullable=True),
)

ORDER_ENTRY = _define_stored_table(
    "order_entry",
    Field("customer_name", "string", nullable=True),
    Field("insta_handle", "string"),
    Field("order_date", "date"),
    Field("paypal_reference", "string"),
    Field("variant_id", "string"),
    Field("quantity", "int", check="quantity > 0"),
    Field("unit_price", PRICE_TYPE, check="unit_price >= 0"),
    Field("status", "string", default=PAID),
    Field("processed", "boolean", default=False),
    Field("error_note", "string", nullable=True),
    Field("created_at", "timestamp", default=InsertTimeDefault.NOW),
)

INTAKE_REQUESTS = Table(
    "intake_requests",
    (
        Field("request_id", "bigint"),
        Field("customer_name", "string", nullable=True),
        Field("insta_handle", "string", nullable=True),
        Field("order_date", "date", nullable=True),
        Field("paypal_reference", "string", nullable=True),
        Field("variant_id", "string", nullable=True),
        Field("quantity", "int", nullable=True),
        Field("unit_price", PRICE_TYPE, nullable=True),
        Field("submitted_at", "timestamp"),
    ),
)

EXPORT_LINES = Table(
    "export_lines",
    (
        Field("line_id", "bigint", unique=True),
        Field("sheet", "string"),
        Field("body", "string", nullable=True),
    ),
)

STATUS_CHANGES = Table(
    "status_changes",
    (
        Field("change_id", "bigint", unique=True),
        Field("order_id", "bigint", nullable=True),
        Field("status", "string", nullable=True),
        Field("changed_at", "timestamp"),
    ),
)

DELIVERIES = Table(
    "deliveries",
    (
        Field("delivery_id", "bigint"),
        Field("variant_id", "string", nullable=True),
        Field("restocked_at", "date", nullable=True),
        Field("quantity_added", "int", nullable=True),
        Field("notes", "string", nullable=True),
    ),
)

STORED_TABLES = (
    STAKEHOLDERS,
    PRODUCT_CATEGORIES,
    CUSTOMERS,
    PROFIT_SPLITS,
    PRODUCTS,
    PRODUCT_VARIANTS,
    SHOP_ORDERS,
    ORDER_ITEMS,
    RESTOCK_LOG,
    ORDER_ENTRY,
)
"""The ten tables that hold the shop's state, in foreign key dependency order (parents first)."""

TABLE_NAMES = tuple(table.name for table in STORED_TABLES)

RAW_TABLES = (INTAKE_REQUESTS, EXPORT_LINES, STATUS_CHANGES, DELIVERIES)
"""Unvalidated input: form submissions, JSON export lines, status changes and deliveries."""
