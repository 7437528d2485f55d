"""Unwrapping type-tagged values into plain columns.

A tagged value is a struct with one field named after its type: ``S`` for
text, ``N`` for a number written as text, ``M`` for a record and ``L`` for a
list.  Paths below name the record fields without the ``M`` hops, e.g.
``order.items`` or ``shopper.billingAddress.id``; `value` inserts the hops
and reads the ``S`` or ``N`` leaf.  Reading a field of a null struct gives
null, so absent tags and records simply yield null values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.schemas import ADDRESS_FIELDS, ITEM_FIELDS, ORDER_FIELDS, SHOPPER_FIELDS

_LEAF_TAGS = {
    "merchantId": "S", "customerId": "S", "status": "S",
    **{f"order.{n}": t for n, t in ORDER_FIELDS},
    **{f"shopper.{n}": t for n, t in SHOPPER_FIELDS},
    **{f"shopper.billingAddress.{n}": t for n, t in ADDRESS_FIELDS},
}
_ITEM_TAGS = dict(ITEM_FIELDS)

# Decimal text accepted for amounts: optional minus, digits, optional fraction.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# Order time text: ISO-8601 with milliseconds and a literal Z (UTC).
INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"


def _record_path(path: str) -> str:
    parts = path.split(".")
    return ".".join(p + ".M" for p in parts[:-1]) + ("." if len(parts) > 1 else "") + parts[-1]


def value(path: str, df_alias: str | None = None) -> Column:
    """The text inside the tag at `path` (e.g. ``order.taxAmount``)."""
    tag = _LEAF_TAGS[path]
    full = _record_path(path) + "." + tag
    if df_alias:
        full = f"{df_alias}.{full}"
    return F.col(full)


def items_list(*fields: str) -> Column:
    """The order's lines, each with the text of the named fields only; null where the order has no list.

    Every field is taken out of the stored list by itself, so a scan reads no other field of the lines.
    """
    return F.arrays_zip(*[F.col(f"order.M.items.L.M.{f}.{_ITEM_TAGS[f]}").alias(f) for f in fields or ("id",)])


def item_value(item: Column, field: str) -> Column:
    """The text of a line's field, for an element of an `items_list` that has it."""
    return item.getField(field)


def decimal_text(c: Column, scale: int = 2) -> Column:
    """Amount text read as decimal(38, scale); null unless it matches DECIMAL_PATTERN."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(f"decimal(38,{scale})"))


def trimmed(c: Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.btrim(c, F.lit(" \t\n\x0b\f\r"))


def norm_status(c: Column) -> Column:
    """Status compared after trimming white space and upper-casing."""
    return F.upper(trimmed(c))


def order_instant(c: Column) -> Column:
    """Order time text as a timestamp when it has the exact ISO form, else null."""
    return F.when(c.rlike(INSTANT_PATTERN),
                  F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")))


def form_decode(c: Column) -> Column:
    """Decode an object key as a form value: '+' is a space, %XX are UTF-8 bytes."""
    return F.try_url_decode(c)
