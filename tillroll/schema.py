"""Declared schemas of the export, staging and the four database tables.

Every table is read with its declared schema, never an inferred one, so a
malformed file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The eight business columns of an export line, in file order.
EXPORT_TEXT_COLUMNS = (
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
)

EXPORT = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in EXPORT_TEXT_COLUMNS]
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
    ]
)

# A raw CSV export file carries only the eight text columns.
EXPORT_CSV = T.StructType([T.StructField(c, T.StringType(), True) for c in EXPORT_TEXT_COLUMNS])

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("country", T.StringType(), True),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("stock_code", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
    ]
)

INVOICES = T.StructType(
    [
        T.StructField("invoice_no", T.StringType(), True),
        T.StructField("invoice_date", T.TimestampNTZType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("is_cancelled", T.BooleanType(), True),
    ]
)

INVOICE_ITEMS = T.StructType(
    [
        T.StructField("item_id", T.LongType(), True),
        T.StructField("invoice_no", T.StringType(), True),
        T.StructField("stock_code", T.StringType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("unit_price", T.DecimalType(10, 2), True),
    ]
)

KEY_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType(), True),
        T.StructField("entity", T.StringType(), True),
        T.StructField("old_key", T.StringType(), True),
        T.StructField("new_key", T.StringType(), True),
        T.StructField("changed_at", T.TimestampNTZType(), True),
    ]
)

DELETE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("entity", T.StringType(), True),
        T.StructField("key_value", T.StringType(), True),
        T.StructField("requested_at", T.TimestampNTZType(), True),
    ]
)

TABLE_SCHEMAS = {
    "retail_export": EXPORT,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "invoices": INVOICES,
    "invoice_items": INVOICE_ITEMS,
    "key_changes": KEY_CHANGES,
    "delete_requests": DELETE_REQUESTS,
}


@dataclass(frozen=True)
class ColumnRule:
    """Declared constraint of one stored column."""

    name: str
    required: bool
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: str
    columns: tuple[ColumnRule, ...]


# Declared constraints of the database: required columns and text lengths.
TABLE_SPECS = {
    "customers": TableSpec(
        "customers",
        "customer_id",
        (ColumnRule("customer_id", True), ColumnRule("country", True, 50)),
    ),
    "products": TableSpec(
        "products",
        "stock_code",
        (ColumnRule("stock_code", True, 20), ColumnRule("description", False, 225)),
    ),
    "invoices": TableSpec(
        "invoices",
        "invoice_no",
        (
            ColumnRule("invoice_no", True, 10),
            ColumnRule("invoice_date", True),
            ColumnRule("customer_id", False),
            ColumnRule("is_cancelled", True),
        ),
    ),
    "invoice_items": TableSpec(
        "invoice_items",
        "item_id",
        (
            ColumnRule("item_id", True),
            ColumnRule("invoice_no", True, 10),
            ColumnRule("stock_code", True, 20),
            ColumnRule("quantity", True),
            ColumnRule("unit_price", True),
        ),
    ),
}


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_column: str
    text: bool  # text keys compare folded


FOREIGN_KEYS = (
    ForeignKey("invoices", "customer_id", "customers", "customer_id", False),
    ForeignKey("invoice_items", "invoice_no", "invoices", "invoice_no", True),
    ForeignKey("invoice_items", "stock_code", "products", "stock_code", True),
)
