"""The thirteen-column order report.

The report starts from the day's ``order_head`` rows and left-joins, in a
fixed chain, orders (on order id), order lines (on the first line's basket
id), products (on product reference), shoppers (on shopper id) and billing
addresses (on the shopper's address id).  Join keys are narrower than the
tables' merge keys, so any step may multiply rows; duplicates are kept unless
the distinct report is asked for.  Equality is SQL equality: a null key
matches nothing.

Each right side is filtered on its ``date`` before the join, never after, so
unmatched head rows survive and the filter reaches the Parquet scan as a
partition filter.  No side is force-broadcast: all of them grow with the
input, and adaptive execution switches a join to broadcast only when the
runtime size of a side is below the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.spreading import pack_ids, spread, unpack_ids
from ordermill.schemas import REPORT_COLUMNS, Tables

SAME_DAY = "same_day"
TO_DATE = "to_date"


def _on_day(df: DataFrame, run_date: str, lookup: str) -> DataFrame:
    if lookup == SAME_DAY:
        return df.where(F.col("date") == F.lit(run_date))
    if lookup == TO_DATE:
        return df.where(F.col("date") <= F.lit(run_date))
    raise ValueError(f"lookup must be {SAME_DAY!r} or {TO_DATE!r}, not {lookup!r}")


def order_report(tables: Tables, run_date: str, lookup: str = SAME_DAY) -> DataFrame:
    """Report rows of `run_date`, one per matched order line, duplicates kept.

    ``lookup="same_day"`` joins only rows dated `run_date`; ``"to_date"`` lets
    returning orders, products and shoppers be found in rows stored on any
    date up to `run_date`.
    """
    head = tables.order_head.where(F.col("date") == F.lit(run_date)).select(
        "customer_id", "order_id", "merchant_id", "status", "shopper_id", "date")
    orders = _on_day(tables.orders, run_date, lookup).select(
        F.col("id").alias("o_id"), "order_mount", "description", "tax_amount",
        "items_id", "timestamp")
    lines = _on_day(tables.order_items, run_date, lookup).select(
        F.col("id").alias("l_id"), "item_id", "quantity")
    items = _on_day(tables.items, run_date, lookup).select(
        F.col("id").alias("i_id"), F.col("name").alias("item_name"))
    shopper = _on_day(tables.shopper, run_date, lookup).select(
        F.col("id").alias("s_id"), "billingAddress_id", "email")
    address = _on_day(tables.billing_address, run_date, lookup).select(
        F.col("id").alias("a_id"), "phoneNumber")

    joined = (head
              .join(orders, F.col("order_id") == F.col("o_id"), "left")
              .join(lines, F.col("l_id") == F.col("items_id"), "left")
              .join(items, F.col("i_id") == F.col("item_id"), "left")
              .join(shopper, F.col("s_id") == F.col("shopper_id"), "left")
              .join(address, F.col("a_id") == F.col("billingAddress_id"), "left"))
    return joined.select(*REPORT_COLUMNS)


def order_report_by_date(tables: Tables, lookup: str = SAME_DAY) -> DataFrame:
    """Every day's report at once: each join also matches on ``date``.

    Equal to the union of `order_report` over all dates of ``order_head``.
    With ``lookup="to_date"`` a joined row matches when dated on or before the
    head row's date.
    """
    if lookup == SAME_DAY:
        return unpack_ids(_same_day_report(tables).select(*REPORT_COLUMNS))
    if lookup != TO_DATE:
        raise ValueError(f"lookup must be {SAME_DAY!r} or {TO_DATE!r}, not {lookup!r}")
    head, orders, lines, items, shopper, address = _report_sides(tables)
    d = F.col("date")
    joined = (head
              .join(orders, (F.col("order_id") == F.col("o_id")) & (F.col("o_date") <= d), "left")
              .join(lines, (F.col("l_id") == F.col("items_id")) & (F.col("l_date") <= d), "left")
              .join(items, (F.col("i_id") == F.col("item_id")) & (F.col("i_date") <= d), "left")
              .join(shopper, (F.col("s_id") == F.col("shopper_id")) & (F.col("s_date") <= d), "left")
              .join(address, (F.col("a_id") == F.col("billingAddress_id")) & (F.col("a_date") <= d), "left"))
    return unpack_ids(joined.select(*REPORT_COLUMNS))


def distinct_report_by_date(tables: Tables) -> DataFrame:
    """The distinct rows of every day's report, spread by date."""
    return unpack_ids(_same_day_report(tables, DataFrame.distinct).distinct().drop("_part"))


def _report_sides(tables: Tables) -> tuple[DataFrame, ...]:
    """What the report reads of the six tables, ids packed, the dates and ids of all but the first renamed."""
    def side(table: DataFrame, prefix: str, *columns: str | Column) -> DataFrame:
        return pack_ids(table.select(F.col("id").alias(f"{prefix}_id"), F.col("date").alias(f"{prefix}_date"), *columns))

    return (pack_ids(tables.order_head.select("customer_id", "order_id", "merchant_id", "status", "shopper_id", "date")),
            side(tables.orders, "o", "order_mount", "description", "tax_amount", "items_id", "timestamp"),
            side(tables.order_items, "l", "item_id", "quantity"),
            side(tables.items, "i", F.col("name").alias("item_name")),
            side(tables.shopper, "s", "billingAddress_id", "email"),
            side(tables.billing_address, "a", "phoneNumber"))


def _same_day_report(tables: Tables, once: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Every day's report, spread by date and `_part`; `once` may take out repeated rows before the last joins.

    Shoppers get their address and lines their product before either meets the orders, so narrow rows are shuffled
    rather than those of the report, which arise in the last joins and stay in their tasks.
    """
    head, orders, lines, items, shopper, address = _report_sides(tables)
    if once:
        # Repeats go where the joins need the rows, so that one shuffle serves both.
        address, shopper = once(address.repartition("a_id", "a_date")), once(shopper.repartition("billingAddress_id", "s_date"))
        # Products repeat so often that most repeats are gone before the shuffle.
        items = once(items)
    once = once or (lambda rows: rows)
    contacts = shopper.join(address, (F.col("a_id") == F.col("billingAddress_id")) & (F.col("a_date") == F.col("s_date")), "left")
    people = head.join(contacts.select("s_id", "s_date", "email", "phoneNumber"),
                       (F.col("s_id") == F.col("shopper_id")) & (F.col("s_date") == F.col("date")), "left")
    named = lines.join(items, (F.col("i_id") == F.col("item_id")) & (F.col("i_date") == F.col("l_date")), "left")
    # Each order's basket once, so that an order's lines are as many as in its basket.
    baskets = orders.select(F.col("o_id").alias("b_order"), F.col("items_id").alias("b_id"), F.col("o_date").alias("b_date"))
    bought = (baskets.where("b_order is not null and b_id is not null").distinct()
              .join(named, (F.col("l_id") == F.col("b_id")) & (F.col("l_date") == F.col("b_date")))
              .select("b_order", "b_id", "b_date", "item_name", "quantity"))
    return (once(spread(people.drop("shopper_id", "s_id", "s_date"), "date", ["order_id"]))
            .join(once(spread(orders, "o_date", ["o_id"], "o_part")),
                  (F.col("date") == F.col("o_date")) & (F.col("_part") == F.col("o_part")) & (F.col("order_id") == F.col("o_id")), "left")
            .join(once(spread(bought, "b_date", ["b_order"], "b_part")),
                  (F.col("date") == F.col("b_date")) & (F.col("_part") == F.col("b_part")) & (F.col("order_id") == F.col("b_order"))
                  & (F.col("items_id") == F.col("b_id")), "left")
            .select(*REPORT_COLUMNS, "_part"))


def versions_as_of(table: DataFrame, prefix: str) -> DataFrame:
    """One row per id and span of dates, ids packed: the row last stored by each date of the span, from `_from` up to before `_until`.

    Of several rows with an id and date the greatest counts, comparing their columns in order, nulls lowest.  An id
    has one row per date at most here, so neither the window nor the join that follows meets a large group.
    """
    columns = [c for c in table.columns if c != "date"]
    latest = table.where("id is not null").groupBy("id", "date").agg(F.max(F.struct(*columns)).alias("_row"))
    until = F.lead("date").over(Window.partitionBy("id").orderBy("date"))
    return pack_ids(latest.select(*[F.col("_row")[c].alias(f"{prefix}_{c}") for c in columns], F.col("date").alias(f"{prefix}_from"),
                                  until.alias(f"{prefix}_until")))


def order_report_as_of(tables: Tables) -> DataFrame:
    """Every day's report, in which each order finds the one version of its details that was last stored by its day.

    Lines are found in all rows stored by then.  Later days never change a day's rows.
    """
    def join(rows: DataFrame, table: DataFrame, prefix: str, key: str) -> DataFrame:
        found = versions_as_of(table, prefix)
        valid = (F.col(f"{prefix}_from") <= F.col("date")) & (F.col(f"{prefix}_until").isNull() | (F.col("date") < F.col(f"{prefix}_until")))
        return rows.join(found, (F.col(key) == F.col(f"{prefix}_id")) & valid, "left")

    head = pack_ids(tables.order_head)
    lines = pack_ids(tables.order_items.select(F.col("id").alias("l_id"), "item_id", "quantity", F.col("date").alias("l_date")))
    # Lines get their products in narrow rows, once for each basket and date, and meet the orders last.
    baskets = join(head.select("order_id", "date").distinct(), tables.orders, "o", "order_id")
    baskets = baskets.select(F.col("o_items_id").alias("b_id"), "date").where("b_id is not null").distinct()
    bought = join(baskets.join(lines, (F.col("l_id") == F.col("b_id")) & (F.col("l_date") <= F.col("date"))), tables.items, "i", "item_id")
    bought = bought.select("b_id", F.col("date").alias("b_date"), "quantity", "i_name")
    rows = join(join(join(head, tables.shopper, "s", "shopper_id"), tables.billing_address, "a", "s_billingAddress_id"), tables.orders, "o", "order_id")
    rows = rows.join(bought, (F.col("b_id") == F.col("o_items_id")) & (F.col("b_date") == F.col("date")), "left")
    found = {"order_mount": "o_order_mount", "description": "o_description", "tax_amount": "o_tax_amount", "timestamp": "o_timestamp",
             "item_name": "i_name", "email": "s_email", "phoneNumber": "a_phoneNumber"}
    return unpack_ids(rows.select(*[F.col(found.get(c, c)).alias(c) for c in REPORT_COLUMNS]))


def order_report_distinct(tables: Tables, run_date: str) -> DataFrame:
    """The report of one day from the batch alone, distinct over all thirteen columns.

    Two products of one order with equal name and quantity fuse into one row,
    because the report carries no product id.
    """
    return order_report(tables, run_date, SAME_DAY).distinct()


def repeated_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct rows occurring two or more times, with their count as ``copies``.

    Grouping compares nulls as equal; partial aggregation happens before the
    shuffle, so a hot row costs one partial count per task.
    """
    cols = columns or df.columns
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))
