"""Running dated SQL over a batch exposed as temporary views.

Teams that keep their report logic in SQL text can expose the normalized
tables of a batch as temp views and run the statement with the run date as a
named parameter (never formatted into the text), so Catalyst plans it exactly
like the DataFrame version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The order report as Spark SQL: day's order_head rows, left joins filtered on
# the joined side's date before joining, duplicates kept.
ORDER_REPORT_SQL = """
SELECT h.customer_id, h.order_id, h.merchant_id, h.status, o.order_mount, o.description, o.tax_amount,
       o.timestamp, l.quantity, i.name AS item_name, s.email, a.phoneNumber, h.date
FROM order_head h
LEFT JOIN (SELECT * FROM orders WHERE date = :run_date) o ON o.id = h.order_id
LEFT JOIN (SELECT * FROM order_items WHERE date = :run_date) l ON l.id = o.items_id
LEFT JOIN (SELECT * FROM items WHERE date = :run_date) i ON i.id = l.item_id
LEFT JOIN (SELECT * FROM shopper WHERE date = :run_date) s ON s.id = h.shopper_id
LEFT JOIN (SELECT * FROM billing_address WHERE date = :run_date) a ON a.id = s.billingAddress_id
WHERE h.date = :run_date
"""


def query_temp_views(spark: SparkSession, tables: dict[str, DataFrame], sql: str, run_date: str) -> DataFrame:
    """Register `tables` as temp views under their names and run `sql` with ``:run_date`` bound."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args={"run_date": run_date})
