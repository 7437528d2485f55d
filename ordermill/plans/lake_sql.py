"""Plain-SQL statements (DuckDB dialect) of what the lake and serving jobs return.

They state each result directly over the intake tables, without any lake:
an insert-only merge of dates in order keeps, per merge key, the rows of
the key's first date; a day's report joins that day's rows.  The jobs
build the same results by writing and reading a real lake.  ``D`` is the
newest folder date.
"""

from __future__ import annotations

_D = "(SELECT max(folder_date) FROM order_docs)"


def _tables(src: str, prefix: str = "") -> str:
    """CTEs of the six normalized tables of the documents in CTE `src`, dated by folder."""
    p = prefix
    return f"""
{p}lines AS (SELECT folder_date AS date, unnest("order".M.items.L) AS line FROM {src}),
{p}order_head AS (
  SELECT DISTINCT customerId.S AS customer_id, merchantId.S AS merchant_id, "order".M.id.S AS order_id,
         shopper.M.id.S AS shopper_id, status.S AS status, folder_date AS date FROM {src}),
{p}orders AS (
  SELECT DISTINCT "order".M.id.S AS id, "order".M.reference.S AS reference,
         "order".M.orderAmount.N AS order_mount, "order".M.description.S AS description,
         "order".M.taxAmount.N AS tax_amount, "order".M.items.L[1].M.id.S AS items_id,
         "order".M."timestamp".S AS "timestamp", folder_date AS date FROM {src}),
{p}order_items AS (
  SELECT DISTINCT line.M.id.S AS id, line.M.reference.S AS item_id, line.M.quantity.N AS quantity, date
  FROM {p}lines),
{p}items AS (
  SELECT DISTINCT line.M.reference.S AS id, line.M.image.S AS image, line.M.price.N AS price,
         line.M.name.S AS name, line.M.sku.S AS sku, line.M.url.S AS url, date FROM {p}lines),
{p}shopper AS (
  SELECT DISTINCT shopper.M.id.S AS id, shopper.M.firstName.S AS firstName, shopper.M.lastName.S AS lastName,
         shopper.M.phone.S AS phone, shopper.M.billingAddress.M.id.S AS billingAddress_id,
         shopper.M.birthDate.S AS birthDate, shopper.M.email.S AS email,
         shopper.M."timestamp".S AS "timestamp", folder_date AS date FROM {src}),
{p}billing_address AS (
  SELECT DISTINCT a.id.S AS id, a.number.S AS number, a.zipCode.S AS zipCode, a.phoneNumber.S AS phoneNumber,
         a.city.S AS city, a.street.S AS street, a.state.S AS state, a."timestamp".S AS "timestamp", date
  FROM (SELECT shopper.M.billingAddress.M AS a, folder_date AS date FROM {src}))"""


_KEYS = {
    "order_head": "customer_id, merchant_id, order_id, shopper_id, status",
    "orders": "id, reference",
    "order_items": "id, item_id",
    "items": "id, sku",
    "shopper": "id, billingAddress_id, email",
    "billing_address": "id, phoneNumber",
}


def _merged(prefix: str, out: str = "m_") -> str:
    """CTEs keeping, per merge key (nulls equal), only rows of the key's first date."""
    return ",\n".join(
        f"""{out}{t} AS (SELECT * EXCLUDE (_first) FROM (
  SELECT *, min(date) OVER (PARTITION BY {k}) AS _first FROM {prefix}{t}) WHERE date = _first)"""
        for t, k in _KEYS.items())


def _report(p: str, head_filter: str = "TRUE", side: str = "{t}.date = h.date") -> str:
    """Report rows over tables named with prefix `p`; each side joins when `side` holds."""
    def on(t: str) -> str:
        return side.format(t=t)
    return f"""
SELECT h.customer_id, h.order_id, h.merchant_id, h.status, o.order_mount, o.description, o.tax_amount,
       o."timestamp", l.quantity, i.name AS item_name, s.email, a.phoneNumber, h.date
FROM {p}order_head h
LEFT JOIN {p}orders o ON o.id = h.order_id AND {on('o')}
LEFT JOIN {p}order_items l ON l.id = o.items_id AND {on('l')}
LEFT JOIN {p}items i ON i.id = l.item_id AND {on('i')}
LEFT JOIN {p}shopper s ON s.id = h.shopper_id AND {on('s')}
LEFT JOIN {p}billing_address a ON a.id = s.billingAddress_id AND {on('a')}
WHERE {head_filter}"""


_SERVING = ("customer_id, order_id, merchant_id, status, order_mount, description, tax_amount, "
            "\"timestamp\", quantity, item_name, email, phonenumber")
_WIDE = " OR ".join(f"strlen(coalesce({c}, '')) > 256" for c in
                    ["customer_id", "order_id", "merchant_id", "status", "order_mount", "description",
                     "tax_amount", "\"timestamp\"", "quantity", "item_name", "email", "phonenumber"])


def _upsert(stage: str, null_safe: bool) -> str:
    eq = "IS NOT DISTINCT FROM" if null_safe else "="
    cond = " AND ".join(f"s.{k} {eq} t.{k}" for k in ["customer_id", "order_id", "merchant_id", "status"])
    return f"""
SELECT {_SERVING} FROM serving_report t
WHERE EXISTS (SELECT 1 FROM {stage} WHERE {_WIDE})
   OR NOT EXISTS (SELECT 1 FROM {stage} s WHERE {cond})
UNION ALL
SELECT {_SERVING} FROM {stage} WHERE NOT EXISTS (SELECT 1 FROM {stage} WHERE {_WIDE})"""


def _as_serving(rel: str) -> str:
    return (f"SELECT customer_id, order_id, merchant_id, status, order_mount, description, tax_amount, "
            f"\"timestamp\", quantity, item_name, email, phoneNumber AS phonenumber, date FROM {rel}")


# Rows per lake table and date after insert-only merges of every folder date in order.
MERGE_ENTITY_TABLES = f"""
WITH src AS (SELECT * FROM order_docs),
{_tables("src")},
{_merged("")}
""" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, date, count(*) AS n_rows FROM m_{t} GROUP BY date" for t in _KEYS)

# The stored report after merging every day's report on its four-column key.
MERGE_REPORT_INSERT_ONLY = f"""
WITH src AS (SELECT * FROM order_docs),
{_tables("src")},
{_merged("")},
day_reports AS ({_report("m_")}),
keyed AS (SELECT *, min(date) OVER (PARTITION BY customer_id, order_id, merchant_id, status) AS _first
          FROM day_reports)
SELECT * EXCLUDE (_first) FROM keyed WHERE date = _first"""

# Merge-mode report of D looking up rows stored on any date up to D.
ORDER_REPORT_TO_DATE = f"""
WITH src AS (SELECT * FROM order_docs WHERE folder_date <= {_D}),
{_tables("src")},
{_merged("")}
{_report("m_", head_filter=f"h.date = {_D}", side="{t}.date <= " + _D)}"""

_DETAILS = {
    "orders": "reference, order_mount, description, tax_amount, items_id, \"timestamp\"",
    "items": "image, price, name, sku, url",
    "shopper": "firstName, lastName, phone, billingAddress_id, birthDate, email, \"timestamp\"",
    "billing_address": "number, zipCode, phoneNumber, city, street, state, \"timestamp\"",
}
_VERSIONS = ",\n".join(
    f"v_{t} AS (SELECT DISTINCT ON (id, date) * FROM m_{t} ORDER BY id, date, "
    + ", ".join(f"{c} DESC NULLS LAST" for c in columns.split(", ")) + ")" for t, columns in _DETAILS.items())

# Merge-mode report of all dates, with the details last stored by each order's date.
ORDER_REPORT_AS_OF = f"""
WITH src AS (SELECT * FROM order_docs),
{_tables("src")},
{_merged("")},
{_VERSIONS}
SELECT h.customer_id, h.order_id, h.merchant_id, h.status, o.order_mount, o.description, o.tax_amount,
       o."timestamp", l.quantity, i.name AS item_name, s.email, a.phoneNumber, h.date
FROM m_order_head h
ASOF LEFT JOIN v_orders o ON o.id = h.order_id AND h.date >= o.date
LEFT JOIN m_order_items l ON l.id = o.items_id AND l.date <= h.date
ASOF LEFT JOIN v_items i ON i.id = l.item_id AND h.date >= i.date
ASOF LEFT JOIN v_shopper s ON s.id = h.shopper_id AND h.date >= s.date
ASOF LEFT JOIN v_billing_address a ON a.id = s.billingAddress_id AND h.date >= a.date"""

# One day's report from its batch alone, duplicates kept.
ORDER_REPORT = f"""
WITH src AS (SELECT * FROM order_docs WHERE folder_date = {_D}),
{_tables("src")}
{_report("")}"""

# Distinct report rows of D occurring more than once, with their count.
REPORT_DISTINCT_FUSION_AUDIT = f"""
WITH src AS (SELECT * FROM order_docs WHERE folder_date = {_D}),
{_tables("src")},
r AS ({_report("")})
SELECT *, count(*) AS copies FROM r GROUP BY ALL HAVING count(*) >= 2"""

# The serving table after loading D's report (duplicates kept) with SQL key equality.
SERVING_UPSERT_LOAD = f"""
WITH src AS (SELECT * FROM order_docs WHERE folder_date = {_D}),
{_tables("src")},
stage AS ({_as_serving("(" + _report("") + ")")})
{_upsert("stage", null_safe=False)}"""

# The serving table after an append-mode run of D (nulls equal in keys).
APPEND_MODE_DAILY_RUN = f"""
WITH src AS (SELECT * FROM order_docs WHERE folder_date = {_D}),
{_tables("src")},
stage AS ({_as_serving("(SELECT DISTINCT * FROM (" + _report("") + "))")})
{_upsert("stage", null_safe=True)}"""

# The lake report of D after two guarded append-mode runs: D's distinct report once.
REPLAY_DAY_IDEMPOTENT = f"""
WITH src AS (SELECT * FROM order_docs WHERE folder_date = {_D}),
{_tables("src")}
SELECT DISTINCT * FROM ({_report("")})"""

# The serving table after a merge-mode run of D on the lake of all earlier dates.
MERGE_MODE_DAILY_RUN = f"""
WITH src AS (SELECT * FROM order_docs WHERE folder_date <= {_D}),
{_tables("src")},
{_merged("")},
day_reports AS ({_report("m_")}),
keyed AS (SELECT *, min(date) OVER (PARTITION BY customer_id, order_id, merchant_id, status) AS _first
          FROM day_reports),
stage AS ({_as_serving(f"(SELECT * FROM keyed WHERE date = _first AND date = {_D})")})
{_upsert("stage", null_safe=True)}"""

# Rows per catalog table and date after append mode for every folder date.
REGISTER_LAKE_TABLES = f"""
WITH src AS (SELECT * FROM order_docs),
{_tables("src")},
report AS (SELECT DISTINCT * FROM ({_report("")}))
""" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, date, count(*) AS n_rows FROM {t} GROUP BY date"
    for t in list(_KEYS) + ["report"])

# Partition D of order_items after compaction: the day's distinct order lines.
COMPACT_LAKE_PARTITION = f"""
WITH src AS (SELECT * FROM order_docs WHERE folder_date = {_D}),
{_tables("src")}
SELECT id, item_id, quantity, date FROM order_items"""

# The serving table after clustering: its rows unchanged.
CLUSTER_SERVING_FILES = f"SELECT {_SERVING} FROM serving_report"

# Report values of any folder date wider than the serving table's 256-byte columns.
SERVING_WIDTH_VIOLATIONS = f"""
WITH src AS (SELECT * FROM order_docs),
{_tables("src")},
r AS ({_as_serving("(SELECT DISTINCT * FROM (" + _report("") + "))")}),
cells AS (
  SELECT date AS folder_date, order_id, c.name AS column_name, c.bytes
  FROM r, unnest([""" + ", ".join(
    f"{{'name': '{c}', 'bytes': strlen({q})}}" for c, q in
    [("customer_id", "customer_id"), ("order_id", "order_id"), ("merchant_id", "merchant_id"),
     ("status", "status"), ("order_mount", "order_mount"), ("description", "description"),
     ("tax_amount", "tax_amount"), ("timestamp", "\"timestamp\""), ("quantity", "quantity"),
     ("item_name", "item_name"), ("email", "email"), ("phonenumber", "phonenumber")]) + """]) t(c))
SELECT folder_date, order_id, column_name, CAST(max(bytes) AS INTEGER) AS max_bytes
FROM cells WHERE bytes > 256 GROUP BY ALL"""

# Rows whose counts differ between the serving table and every day's distinct report.
SERVING_REPORT_RECONCILIATION = f"""
WITH src AS (SELECT * FROM order_docs),
{_tables("src")},
lake AS ({_as_serving("(SELECT DISTINCT * FROM (" + _report("") + "))")}),
both_sides AS (
  SELECT {_SERVING}, 1 AS s, 0 AS l FROM serving_report
  UNION ALL SELECT {_SERVING}, 0 AS s, 1 AS l FROM lake)
SELECT {_SERVING}, CAST(sum(s) AS BIGINT) AS serving_count, CAST(sum(l) AS BIGINT) AS lake_count
FROM both_sides GROUP BY ALL HAVING sum(s) <> sum(l)"""

# The serving table after merge mode for every folder date in order (one upsert per day).
MULTI_DAY_BACKFILL = f"""
WITH src AS (SELECT * FROM order_docs),
{_tables("src")},
{_merged("")},
day_reports AS ({_report("m_")}),
keyed AS (SELECT *, min(date) OVER (PARTITION BY customer_id, order_id, merchant_id, status) AS _first
          FROM day_reports),
stage_all AS ({_as_serving("(SELECT * FROM keyed WHERE date = _first)")}),
loaded AS (SELECT * FROM stage_all s WHERE NOT EXISTS (
  SELECT 1 FROM stage_all w WHERE w.date = s.date AND ({_WIDE.replace("strlen(coalesce(", "strlen(coalesce(w.")})))
SELECT {_SERVING} FROM serving_report t WHERE NOT EXISTS (
  SELECT 1 FROM loaded s WHERE s.customer_id IS NOT DISTINCT FROM t.customer_id
    AND s.order_id IS NOT DISTINCT FROM t.order_id AND s.merchant_id IS NOT DISTINCT FROM t.merchant_id
    AND s.status IS NOT DISTINCT FROM t.status)
UNION ALL
SELECT {_SERVING} FROM loaded"""

# Processed files after catch-up from an empty checkpoint: every document file once.
INCREMENTAL_CATCH_UP = "SELECT file_key, folder_date FROM order_docs"


def _gap_summary(rel: str, tag: str) -> str:
    return (f"SELECT date, count(*) AS rows_{tag}, count(*) FILTER (WHERE order_mount IS NULL) AS no_order_{tag}, "
            f"count(*) FILTER (WHERE item_name IS NULL) AS no_item_{tag}, "
            f"count(*) FILTER (WHERE email IS NULL) AS no_email_{tag}, "
            f"count(*) FILTER (WHERE phoneNumber IS NULL) AS no_phone_{tag} FROM {rel} GROUP BY date")


# Per date: report rows and empty cells with same-day lookups versus lookups of all days so far.
REPORT_LOOKUP_GAPS = f"""
WITH src AS (SELECT * FROM order_docs),
{_tables("src")},
{_merged("")},
same AS ({_report("m_")}),
upto AS ({_report("m_", side="{t}.date <= h.date")}),
s AS ({_gap_summary("same", "same_day")}),
u AS ({_gap_summary("upto", "to_date")})
SELECT s.date AS folder_date, s.* EXCLUDE (date), u.* EXCLUDE (date) FROM s JOIN u USING (date)"""

# Products whose lowest unit price on a date differs from the previous date it was sold.
PRODUCT_PRICE_CHANGES = r"""
WITH l AS (
  SELECT folder_date, u.M.reference.S AS product_ref, u.M.price.N AS p, u.M.quantity.N AS q
  FROM (SELECT folder_date, unnest("order".M.items.L) AS u FROM order_docs)),
d AS (
  SELECT product_ref, folder_date,
         min(CAST(CAST(p AS DECIMAL(38,2)) / CAST(q AS BIGINT) AS DECIMAL(38,4))) AS unit_price
  FROM l
  WHERE product_ref IS NOT NULL AND regexp_matches(p, '^-?[0-9]+(\.[0-9]+)?$')
    AND regexp_matches(q, '^-?[0-9]+$') AND CAST(q AS BIGINT) > 0
  GROUP BY 1, 2),
c AS (SELECT *, lag(folder_date) OVER (PARTITION BY product_ref ORDER BY folder_date) AS previous_date,
             lag(unit_price) OVER (PARTITION BY product_ref ORDER BY folder_date) AS previous_unit_price
      FROM d)
SELECT product_ref, folder_date, previous_date, previous_unit_price, unit_price,
       CAST(unit_price AS DOUBLE) / CAST(previous_unit_price AS DOUBLE) AS ratio
FROM c WHERE previous_unit_price IS NOT NULL AND previous_unit_price <> unit_price"""


def _extract(table: str, cols: str) -> str:
    return f"""
WITH src AS (SELECT * FROM order_docs WHERE folder_date = {_D}),
{_tables("src")}
SELECT {cols} FROM {table}"""


# The six normalized tables of D.
EXTRACT_ORDER_HEAD = _extract("order_head", "*")
EXTRACT_ORDERS = _extract("orders", "*")
EXTRACT_ORDER_ITEMS = _extract("order_items", "*")
EXTRACT_ITEMS = _extract("items", "*")
EXTRACT_SHOPPER = _extract("shopper", "*")
EXTRACT_BILLING_ADDRESS = _extract("billing_address", "*")

# The serving table with the report of every order's latest document in place of the order's older rows.
CURRENT_REPORT_LOAD = f"""
WITH src AS (
  SELECT * REPLACE ("order".M.id.S AS folder_date) FROM order_docs WHERE "order".M.id.S IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY "order".M.id.S ORDER BY landed_at DESC, file_key DESC) = 1),
{_tables("src")},
rows AS (SELECT DISTINCT * FROM ({_report("")})),
stage AS ({_as_serving("rows")}),
loaded AS (SELECT * FROM stage WHERE order_id NOT IN (SELECT order_id FROM stage WHERE {_WIDE}))
SELECT {_SERVING} FROM loaded
UNION ALL
SELECT {_SERVING} FROM serving_report WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM loaded)"""

# The serving table as it stands after the load of each folder date, and where it differs from the one before.
SERVING_CHANGE_FEED = f"""
WITH src AS (SELECT * FROM order_docs),
{_tables("src")},
reports AS (SELECT DISTINCT * FROM ({_report("")})),
stage AS ({_as_serving("reports")}),
batches AS (
  SELECT * FROM stage WHERE date NOT IN (SELECT date FROM stage WHERE {_WIDE})
  UNION ALL
  SELECT {_SERVING}, '' AS date FROM serving_report),
loads AS (
  SELECT date AS load, row_number() OVER (ORDER BY date) AS n
  FROM (SELECT '' AS date UNION SELECT folder_date FROM order_docs)),
states AS (
  SELECT n, batches.* FROM loads JOIN batches ON date <= load
  QUALIFY date = max(date) OVER (PARTITION BY n, customer_id, order_id, merchant_id, status)),
steps AS (SELECT n, 1 AS sign, {_SERVING} FROM states UNION ALL SELECT n + 1, -1, {_SERVING} FROM states),
changes AS (SELECT n, {_SERVING}, sum(sign) AS total FROM steps GROUP BY ALL HAVING sum(sign) <> 0)
SELECT load AS folder_date, CASE WHEN total > 0 THEN 'insert' ELSE 'delete' END AS change, {_SERVING},
       abs(total)::BIGINT AS n_copies
FROM changes JOIN loads USING (n) WHERE load <> ''"""

STATEMENTS = {
    "current_report_load": CURRENT_REPORT_LOAD,
    "serving_change_feed": SERVING_CHANGE_FEED,
    "merge_entity_tables": MERGE_ENTITY_TABLES,
    "merge_report_insert_only": MERGE_REPORT_INSERT_ONLY,
    "order_report_to_date": ORDER_REPORT_TO_DATE,
    "order_report_as_of": ORDER_REPORT_AS_OF,
    "order_report": ORDER_REPORT,
    "report_distinct_fusion_audit": REPORT_DISTINCT_FUSION_AUDIT,
    "serving_upsert_load": SERVING_UPSERT_LOAD,
    "append_mode_daily_run": APPEND_MODE_DAILY_RUN,
    "replay_day_idempotent": REPLAY_DAY_IDEMPOTENT,
    "merge_mode_daily_run": MERGE_MODE_DAILY_RUN,
    "register_lake_tables": REGISTER_LAKE_TABLES,
    "compact_lake_partition": COMPACT_LAKE_PARTITION,
    "cluster_serving_files": CLUSTER_SERVING_FILES,
    "serving_width_violations": SERVING_WIDTH_VIOLATIONS,
    "serving_report_reconciliation": SERVING_REPORT_RECONCILIATION,
    "multi_day_backfill": MULTI_DAY_BACKFILL,
    "incremental_catch_up": INCREMENTAL_CATCH_UP,
    "report_lookup_gaps": REPORT_LOOKUP_GAPS,
    "product_price_changes": PRODUCT_PRICE_CHANGES,
    "extract_order_head": EXTRACT_ORDER_HEAD,
    "extract_orders": EXTRACT_ORDERS,
    "extract_order_items": EXTRACT_ORDER_ITEMS,
    "extract_items": EXTRACT_ITEMS,
    "extract_shopper": EXTRACT_SHOPPER,
    "extract_billing_address": EXTRACT_BILLING_ADDRESS,
}
