"""Fixed schemas and table layouts.

Documents are always read with DOCUMENT_SCHEMA, never inferred: inference
costs an extra pass over the input and turns missing fields into analysis
errors.  Key case matters in the JSON; a key spelt in another case is read as
absent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


def _tagged(tag: str) -> T.StructType:
    return T.StructType([T.StructField(tag, T.StringType())])


def _record(fields: list[tuple[str, str]]) -> T.StructType:
    inner = T.StructType([T.StructField(name, _tagged(tag)) for name, tag in fields])
    return T.StructType([T.StructField("M", inner)])


# Billing address, shopper, order line and order records as they appear in a
# document: field name and the type tag wrapping its value.
ADDRESS_FIELDS = [
    ("id", "S"), ("number", "S"), ("zipCode", "S"), ("phoneNumber", "S"),
    ("city", "S"), ("street", "S"), ("state", "S"), ("timestamp", "S"),
]
SHOPPER_FIELDS = [
    ("id", "S"), ("firstName", "S"), ("lastName", "S"), ("phone", "S"),
    ("birthDate", "S"), ("email", "S"), ("timestamp", "S"),
]
ITEM_FIELDS = [
    ("id", "S"), ("reference", "S"), ("image", "S"), ("quantity", "N"),
    ("price", "N"), ("name", "S"), ("sku", "S"), ("url", "S"),
]
ORDER_FIELDS = [
    ("id", "S"), ("reference", "S"), ("orderAmount", "N"), ("description", "S"),
    ("taxAmount", "N"), ("timestamp", "S"),
]

ADDRESS_RECORD = _record(ADDRESS_FIELDS)
SHOPPER_RECORD = T.StructType([T.StructField("M", T.StructType(
    [T.StructField(n, _tagged(t)) for n, t in SHOPPER_FIELDS]
    + [T.StructField("billingAddress", ADDRESS_RECORD)]))])
ITEM_RECORD = _record(ITEM_FIELDS)
ORDER_RECORD = T.StructType([T.StructField("M", T.StructType(
    [T.StructField(n, _tagged(t)) for n, t in ORDER_FIELDS]
    + [T.StructField("items", T.StructType(
        [T.StructField("L", T.ArrayType(ITEM_RECORD))]))]))])

# The order document: five top-level keys.
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("merchantId", _tagged("S")),
    T.StructField("customerId", _tagged("S")),
    T.StructField("status", _tagged("S")),
    T.StructField("shopper", SHOPPER_RECORD),
    T.StructField("order", ORDER_RECORD),
])
DOCUMENT_KEYS = [f.name for f in DOCUMENT_SCHEMA.fields]

# Columns of the lake tables, in order; every column is a string and the last
# one is the processing date.
ENTITY_COLUMNS = {
    "order_head": ["customer_id", "merchant_id", "order_id", "shopper_id", "status", "date"],
    "orders": ["id", "reference", "order_mount", "description", "tax_amount",
               "items_id", "timestamp", "date"],
    "order_items": ["id", "item_id", "quantity", "date"],
    "items": ["id", "image", "price", "name", "sku", "url", "date"],
    "shopper": ["id", "firstName", "lastName", "phone", "billingAddress_id",
                "birthDate", "email", "timestamp", "date"],
    "billing_address": ["id", "number", "zipCode", "phoneNumber", "city", "street",
                        "state", "timestamp", "date"],
}

# Insert-only merge keys of the six entity tables.
MERGE_KEYS = {
    "order_head": ["customer_id", "merchant_id", "order_id", "shopper_id", "status"],
    "orders": ["id", "reference"],
    "order_items": ["id", "item_id"],
    "items": ["id", "sku"],
    "shopper": ["id", "billingAddress_id", "email"],
    "billing_address": ["id", "phoneNumber"],
}

ENTITY_TABLES = list(ENTITY_COLUMNS)

REPORT_COLUMNS = [
    "customer_id", "order_id", "merchant_id", "status", "order_mount", "description",
    "tax_amount", "timestamp", "quantity", "item_name", "email", "phoneNumber", "date",
]
# The serving table: the report without date, phoneNumber spelt phonenumber.
SERVING_COLUMNS = [c if c != "phoneNumber" else "phonenumber" for c in REPORT_COLUMNS[:-1]]
REPORT_KEY = ["customer_id", "order_id", "merchant_id", "status"]
SERVING_WIDTH_BYTES = 256

LAKE_TABLES = ENTITY_TABLES + ["report"]


def table_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def lake_schema(table: str) -> T.StructType:
    if table == "report":
        return table_schema(REPORT_COLUMNS)
    return table_schema(ENTITY_COLUMNS[table])


SERVING_SCHEMA = table_schema(SERVING_COLUMNS)


@dataclass(frozen=True)
class Tables:
    """The six normalized tables of one batch."""

    order_head: object
    orders: object
    order_items: object
    items: object
    shopper: object
    billing_address: object

    def as_dict(self) -> dict:
        return {name: getattr(self, name) for name in ENTITY_TABLES}
