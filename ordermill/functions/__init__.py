"""Column expressions shared by the jobs; all are built-in Spark functions."""

from ordermill.functions.tags import (
    decimal_text, form_decode, item_value, items_list, norm_status,
    order_instant, value,
)
