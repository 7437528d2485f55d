"""Normalizing a batch of order documents into six entity tables.

Each table is the distinct set of its rows in the batch, stamped with the
batch's processing date.  Passing the ``folder_date`` column as the date
normalizes every daily batch of a document table in one pass, each row
dated by its own folder, distinct per date.  Line-level tables come from `explode` over the
order's line list, so the plan stays the same size whatever the number of
lines.  An order's lines are reached in the report only through the basket id
of its first line (``orders.items_id``); that is kept as is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.tags import item_value, items_list, value
from ordermill.schemas import Tables

DateLike = str | Column
Distinct = Callable[[DataFrame], DataFrame]


def date_column(run_date: DateLike) -> Column:
    """The processing date: a literal for one batch, or a column such as
    ``folder_date`` when several daily batches are normalized at once."""
    return (F.lit(run_date) if isinstance(run_date, str) else run_date).cast("string")


def _dated(batch: DataFrame, run_date: DateLike, cols: list[Column], distinct: Distinct) -> DataFrame:
    return distinct(batch.select(*cols, date_column(run_date).alias("date")))


def _lines(batch: DataFrame, run_date: DateLike, fields: dict[str, str], distinct: Distinct = DataFrame.distinct) -> DataFrame:
    """Distinct lines; `fields` names each column's field."""
    exploded = batch.select(date_column(run_date).alias("date"),
                            F.explode(items_list(*fields.values())).alias("line"))
    return distinct(exploded.select(*[item_value(F.col("line"), f).alias(c) for c, f in fields.items()], "date"))


def extract_order_head(batch: DataFrame, run_date: DateLike, distinct: Distinct = DataFrame.distinct) -> DataFrame:
    """customer, merchant, order, shopper and status of each document."""
    return _dated(batch, run_date, [
        value("customerId").alias("customer_id"),
        value("merchantId").alias("merchant_id"),
        value("order.id").alias("order_id"),
        value("shopper.id").alias("shopper_id"),
        value("status").alias("status"),
    ], distinct)


def first_item_id() -> Column:
    """Basket id of the first listed line; null for an empty or absent list."""
    return item_value(F.get(items_list(), 0), "id")


def extract_orders(batch: DataFrame, run_date: DateLike, distinct: Distinct = DataFrame.distinct) -> DataFrame:
    """Order attributes (amounts stay text) and the first line's basket id."""
    return _dated(batch, run_date, [
        value("order.id").alias("id"),
        value("order.reference").alias("reference"),
        value("order.orderAmount").alias("order_mount"),
        value("order.description").alias("description"),
        value("order.taxAmount").alias("tax_amount"),
        first_item_id().alias("items_id"),
        value("order.timestamp").alias("timestamp"),
    ], distinct)


def extract_order_items(batch: DataFrame, run_date: DateLike, distinct: Distinct = DataFrame.distinct) -> DataFrame:
    """One row per distinct (basket id, product reference, quantity)."""
    return _lines(batch, run_date, {"id": "id", "item_id": "reference", "quantity": "quantity"}, distinct)


def extract_items(batch: DataFrame, run_date: DateLike, distinct: Distinct = DataFrame.distinct) -> DataFrame:
    """One row per distinct set of product attributes seen on lines."""
    return _lines(batch, run_date, {"id": "reference", "image": "image", "price": "price", "name": "name", "sku": "sku",
                                    "url": "url"}, distinct)


def extract_shopper(batch: DataFrame, run_date: DateLike, distinct: Distinct = DataFrame.distinct) -> DataFrame:
    """Shopper attributes with the billing-address id; one row per version."""
    return _dated(batch, run_date, [
        value("shopper.id").alias("id"),
        value("shopper.firstName").alias("firstName"),
        value("shopper.lastName").alias("lastName"),
        value("shopper.phone").alias("phone"),
        value("shopper.billingAddress.id").alias("billingAddress_id"),
        value("shopper.birthDate").alias("birthDate"),
        value("shopper.email").alias("email"),
        value("shopper.timestamp").alias("timestamp"),
    ], distinct)


def extract_billing_address(batch: DataFrame, run_date: DateLike, distinct: Distinct = DataFrame.distinct) -> DataFrame:
    """The billing address nested in each shopper."""
    return _dated(batch, run_date, [
        value(f"shopper.billingAddress.{n}").alias(n) for n in
        ["id", "number", "zipCode", "phoneNumber", "city", "street", "state", "timestamp"]], distinct)


def normalize_batch(batch: DataFrame, run_date: DateLike, distinct: Distinct = DataFrame.distinct) -> Tables:
    """All six entity tables of one batch, or of several when `run_date` is a column.

    `distinct` takes out repeated rows, or leaves that to a later step.
    """
    return Tables(
        order_head=extract_order_head(batch, run_date, distinct),
        orders=extract_orders(batch, run_date, distinct),
        order_items=extract_order_items(batch, run_date, distinct),
        items=extract_items(batch, run_date, distinct),
        shopper=extract_shopper(batch, run_date, distinct),
        billing_address=extract_billing_address(batch, run_date, distinct),
    )


# Columns of each table that the report reads (join keys and reported values).
REPORT_INPUT_COLUMNS = {
    "order_head": ["customer_id", "merchant_id", "order_id", "shopper_id", "status"],
    "orders": ["id", "order_mount", "description", "tax_amount", "items_id", "timestamp"],
    "order_items": ["id", "item_id", "quantity"],
    "items": ["id", "name"],
    "shopper": ["id", "billingAddress_id", "email"],
    "billing_address": ["id", "phoneNumber"],
}


def report_inputs(batch: DataFrame, run_date: DateLike) -> Tables:
    """The six tables narrowed to what the report reads, each distinct on those columns.

    Only for the distinct report: narrowing changes how often a report row
    occurs, never which rows occur, and shrinks every shuffle of the join
    chain (products keep reference and name instead of six attributes).
    Of several batches, rows may come repeatedly: `distinct_report_by_date`
    takes out repeats where it shuffles them anyway.
    """
    if not isinstance(run_date, str):
        def repeated(rows: DataFrame) -> DataFrame:
            return rows

        full = normalize_batch(batch, run_date, repeated).as_dict()
        full["items"] = _lines(batch, run_date, {"id": "reference", "name": "name"}, repeated)
        return Tables(**{name: full[name].select(*cols, "date") for name, cols in REPORT_INPUT_COLUMNS.items()})
    full = normalize_batch(batch, run_date).as_dict()
    # Lines are taken out of the list field by field, so unneeded fields have to be left out from the start.
    full["items"] = _lines(batch, run_date, {"id": "reference", "name": "name"})
    return Tables(**{name: _narrow(full[name], cols) for name, cols in REPORT_INPUT_COLUMNS.items()})


def _narrow(df: DataFrame, cols: list[str]) -> DataFrame:
    # The full table's distinct is dropped by the optimizer beneath this one:
    # a distinct over a subset of columns subsumes it.
    return df.select(*cols, "date").distinct()
