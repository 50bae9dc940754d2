"""DuckDB reference SQL for the order and registry jobs (see :mod:`quayside.plans.kpi_sql`)."""

from __future__ import annotations

from quayside.plans.kpi_sql import any_text, iso_date, number, present, utc_timestamp, valid_docs

INTEGER = r"^[+-]?[0-9]+$"


def key_text(x: str) -> str:
    x = f"({x})"
    return (f"(CASE WHEN json_type({x}) = 'VARCHAR' THEN json_extract_string({x}, '$') "
            f"WHEN json_type({x}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST({x} AS VARCHAR) END)")


def integer(x: str) -> str:
    x = f"({x})"
    return (f"(CASE WHEN json_type({x}) IN ('UBIGINT', 'BIGINT') THEN CAST(CAST({x} AS VARCHAR) AS BIGINT) "
            f"WHEN json_type({x}) = 'VARCHAR' AND regexp_full_match(json_extract_string({x}, '$'), '{INTEGER}') "
            f"THEN TRY_CAST(json_extract_string({x}, '$') AS BIGINT) END)")


HEADERS_CTE = valid_docs("order_docs") + f""",
hdr AS (
  SELECT row_number() OVER () AS rid, file_name, line_no, landed_at, src, j, json_type(j) = 'OBJECT' AS ok,
         {key_text("j->'$.order_number'")} AS order_number, {iso_date("j->'$.date'")} AS order_date,
         {any_text("j->'$.store'")} AS store, {any_text("j->'$.channel'")} AS channel,
         {any_text("j->'$.customer_id'")} AS customer_id, {any_text("j->'$.status'")} AS status,
         {utc_timestamp("j->'$.updated_at'")} AS updated_at, {any_text("j->'$.gift_message'")} AS gift_message,
         CASE WHEN json_type(j, '$.products') = 'ARRAY' THEN json_array_length(j, '$.products') ELSE 0 END AS n
  FROM docs)"""

LINES_CTE = HEADERS_CTE + f""",
l0 AS (SELECT *, unnest(range(CAST(CASE WHEN ok THEN n ELSE 0 END AS BIGINT))) AS i FROM hdr),
lines AS (
  SELECT l0.*, {key_text("j->('$.products[' || i || '].sku')")} AS sku,
         {integer("j->('$.products[' || i || '].quantity')")} AS quantity,
         {number("j->('$.products[' || i || '].unit_price')")} AS unit_price
  FROM l0)"""

LATEST_CTE = LINES_CTE + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY order_number ORDER BY updated_at DESC NULLS LAST,
                                        landed_at DESC, src DESC) AS rn
           FROM hdr WHERE ok AND order_number IS NOT NULL),
latest AS (SELECT * FROM ranked WHERE rn = 1),
latest_lines AS (SELECT l.* FROM lines l JOIN latest t USING (rid)
                 WHERE l.order_number IS NOT NULL),
current AS (
  SELECT t.order_number, t.order_date, t.store, t.channel, t.customer_id, t.status, t.updated_at,
         CAST(t.n AS BIGINT) AS n_lines,
         CAST(coalesce((SELECT sum(quantity) FROM latest_lines x WHERE x.order_number = t.order_number
                        AND x.rid = t.rid), 0) AS BIGINT) AS units
  FROM latest t)"""

ORDER_LINES_SQL = "WITH " + LINES_CTE + """
SELECT order_number, order_date AS date, sku, quantity, unit_price FROM lines"""

ORDER_HEADERS_SQL = "WITH " + HEADERS_CTE + """
SELECT landed_at,
       CASE WHEN ok THEN order_number END AS order_number, CASE WHEN ok THEN order_date END AS order_date,
       CASE WHEN ok THEN store END AS store, CASE WHEN ok THEN channel END AS channel,
       CASE WHEN ok THEN customer_id END AS customer_id, CASE WHEN ok THEN status END AS status,
       CASE WHEN ok THEN updated_at END AS updated_at, CASE WHEN ok THEN gift_message END AS gift_message
FROM hdr"""

CURRENT_ORDERS_SQL = "WITH " + LATEST_CTE + """
SELECT * FROM current"""

# Of the documents landed since the table's last update, the newest replaces its order's row unless the row is newer still.
MERGED_DAILY_ORDERS_SQL = "WITH " + LATEST_CTE.replace("WHERE ok AND", """WHERE ok AND landed_at >= coalesce(
  (SELECT date_trunc('day', max(updated_at)) FROM current_orders), TIMESTAMPTZ '-infinity') AND""") + """,
chosen AS (
  SELECT n.* FROM current n LEFT JOIN current_orders o USING (order_number)
  WHERE o.order_number IS NULL OR o.updated_at IS NULL OR o.updated_at <= n.updated_at)
SELECT * FROM chosen UNION ALL BY NAME SELECT * FROM current_orders WHERE order_number NOT IN (SELECT order_number FROM chosen)"""

ORDER_REJECTS_SQL = "WITH " + HEADERS_CTE + f"""
SELECT file_name, line_no, landed_at,
       CASE WHEN ok IS NOT TRUE THEN 'malformed' ELSE 'no_order_number' END AS reason
FROM hdr WHERE ok IS NOT TRUE OR NOT {present("j->'$.order_number'")}"""

_REVENUE = "CAST(quantity AS DECIMAL(38,6)) * CAST(unit_price AS DECIMAL(38,6))"

DAILY_STORE_SALES_SQL = "WITH " + LATEST_CTE + f""",
o AS (SELECT * FROM latest WHERE order_date IS NOT NULL AND status NOT IN ('cancelled', 'refunded')),
per_order AS (
  SELECT o.order_number, o.store, o.order_date,
         coalesce(sum(l.quantity), 0) AS units, coalesce(sum({_REVENUE.replace('quantity', 'l.quantity').replace('unit_price', 'l.unit_price')}), 0) AS revenue
  FROM o LEFT JOIN latest_lines l USING (rid)
  GROUP BY o.order_number, o.store, o.order_date, o.rid)
SELECT store, order_date, count(*) AS orders, CAST(sum(units) AS BIGINT) AS units, CAST(sum(revenue) AS DOUBLE) AS revenue
FROM per_order GROUP BY ALL"""

SKU_DAILY_UNITS_SQL = "WITH " + LATEST_CTE + """,
l AS (SELECT l.* FROM latest_lines l JOIN latest t USING (rid)
      WHERE t.order_date IS NOT NULL AND t.status <> 'cancelled' AND l.sku IS NOT NULL)
SELECT sku, order_date, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, count(DISTINCT order_number) AS orders,
       count(*) AS lines
FROM l GROUP BY ALL"""

TOP_SKUS_MONTHLY_SQL = "WITH " + SKU_DAILY_UNITS_SQL[len("WITH "):].replace(
    "\nSELECT sku, order_date,", ",\nd AS (SELECT sku, order_date,", 1) + """),
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sku, CAST(sum(units) AS BIGINT) AS units
      FROM d GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY units DESC, sku ASC) AS rank FROM m)
SELECT month, CAST(rank AS INTEGER) AS rank, sku, units FROM r WHERE rank <= 10"""

STATUS_FUNNEL_SQL = "WITH " + LATEST_CTE + """
SELECT store, CAST(date_trunc('month', order_date) AS DATE) AS month, status, count(*) AS orders
FROM latest WHERE order_date IS NOT NULL GROUP BY ALL"""

CANCEL_RATE_SQL = "WITH " + LATEST_CTE + """
SELECT store, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders,
       count_if(status IN ('cancelled', 'refunded')) AS lost,
       count_if(status IN ('cancelled', 'refunded')) / count(*) AS lost_rate
FROM latest WHERE store IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL"""

LATE_ARRIVALS_SQL = "WITH " + HEADERS_CTE + """,
r AS (SELECT store, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_day,
             epoch_us(landed_at) - epoch_us(updated_at) AS lag
      FROM hdr WHERE ok AND updated_at IS NOT NULL)
SELECT store, landed_day, count(*) AS late_docs, CAST(floor(max(lag) / 3600000000) AS BIGINT) AS max_lag_hours
FROM r WHERE lag > 24 * 3600000000 GROUP BY ALL"""

DUPLICATE_DELIVERIES_SQL = """SELECT file_name, line_no, landed_at, count(*) AS copies
FROM order_docs GROUP BY file_name, line_no, landed_at, src HAVING count(*) > 1"""

NEW_VS_RETURNING_SQL = "WITH " + LATEST_CTE + """,
o AS (SELECT * FROM latest WHERE order_date IS NOT NULL AND store IS NOT NULL AND customer_id IS NOT NULL
      AND status <> 'cancelled'),
f AS (SELECT customer_id, arg_min(order_number, (order_date, order_number)) AS first_order FROM o GROUP BY ALL),
t AS (SELECT o.store, o.order_date, o.customer_id, bool_or(o.order_number = f.first_order) AS is_first
      FROM o JOIN f USING (customer_id) GROUP BY ALL)
SELECT store, order_date, count_if(is_first) AS first_time_buyers, count_if(NOT is_first) AS returning_buyers
FROM t GROUP BY ALL"""

PAIR_COUNTS_SQL = "WITH " + LATEST_CTE + """,
b AS (SELECT DISTINCT l.order_number AS basket, l.sku FROM latest_lines l JOIN latest t
      USING (rid) WHERE t.status <> 'cancelled' AND l.sku IS NOT NULL)
SELECT a.sku AS sku_a, c.sku AS sku_b, count(*) AS baskets FROM b a JOIN b c ON a.basket = c.basket AND a.sku < c.sku
GROUP BY ALL HAVING count(*) >= 20"""

ORDER_LINE_RULES_SQL = "WITH " + LINES_CTE + """
SELECT rule, checked, failed, failed = 0 AS success FROM (
  SELECT 'order_number_not_null' AS rule, count(*) AS checked, count_if(order_number IS NULL) AS failed FROM lines
  UNION ALL SELECT 'date_not_null', count(*), count_if(order_date IS NULL) FROM lines
  UNION ALL SELECT 'sku_six_digits', count(*), count_if(NOT coalesce(regexp_full_match(sku, '[0-9]{6}'), false)) FROM lines
  UNION ALL SELECT 'quantity_positive', count(*), count_if(quantity IS NULL OR quantity < 1) FROM lines
  UNION ALL SELECT 'price_not_null', count(*), count_if(unit_price IS NULL) FROM lines)"""

REGISTRY_MERGE_SQL = """WITH s AS (
  SELECT etl_name, arg_max(input, (sent_at, input)) AS input, max(sent_at) AS sent_at
  FROM (SELECT DISTINCT * FROM registry_events WHERE etl_name IS NOT NULL) GROUP BY etl_name)
SELECT coalesce(s.etl_name, r.etl_name) AS etl_name,
       CASE WHEN s.etl_name IS NOT NULL THEN s.input ELSE r.input END AS input,
       CASE WHEN s.etl_name IS NOT NULL THEN s.sent_at ELSE r.updated_at END AS updated_at
FROM etl_registry r FULL OUTER JOIN s ON r.etl_name = s.etl_name"""

REGISTRY_REJECTS_SQL = """SELECT etl_name, sent_at,
       CASE WHEN etl_name IS NULL THEN 'no_name' ELSE 'bad_input' END AS reason
FROM registry_events
WHERE etl_name IS NULL OR input IS NULL OR NOT json_valid(input) OR regexp_matches(input, ',\\s*[\\]}]')
   OR json_type(CASE WHEN json_valid(input) THEN input END) <> 'OBJECT'"""

ORDER_ITEMS_REPLACED_SQL = "WITH " + LINES_CTE.replace(
    "FROM order_docs)", "FROM order_docs WHERE landed_at > (SELECT max(uploaded_at) FROM order_items_staging))", 1) + """,
batch AS (SELECT order_number, order_date AS date, sku, quantity, updated_at AS uploaded_at FROM lines
          WHERE order_number IS NOT NULL)
SELECT s.order_number, s.date, s.sku, s.quantity, s.uploaded_at FROM order_items_staging s
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.order_number = s.order_number)
UNION ALL SELECT * FROM batch"""

REBUILT_ORDER_ITEMS_SQL = "WITH " + LINES_CTE + """
SELECT order_number, order_date AS date, sku, quantity, updated_at AS uploaded_at FROM lines WHERE order_number IS NOT NULL"""


CHANNEL_MIX_SQL = "WITH " + LATEST_CTE + """,
o AS (SELECT t.*, (SELECT coalesce(sum(CAST(quantity AS DECIMAL(38,6)) * CAST(unit_price AS DECIMAL(38,6))), 0)
                   FROM latest_lines x WHERE x.rid = t.rid) AS revenue
      FROM latest t WHERE order_date IS NOT NULL AND status NOT IN ('cancelled', 'refunded')),
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, channel, count(*) AS orders,
             CAST(sum(revenue) AS DOUBLE) AS revenue FROM o GROUP BY ALL)
SELECT month, channel, orders, revenue, orders / sum(orders) OVER (PARTITION BY month) AS order_share FROM m"""

CUSTOMER_COHORTS_SQL = "WITH " + LATEST_CTE + """,
o AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m FROM latest
      WHERE order_date IS NOT NULL AND store IS NOT NULL AND customer_id IS NOT NULL AND status <> 'cancelled'),
f AS (SELECT customer_id, min(m) AS cohort FROM o GROUP BY ALL),
a AS (SELECT f.cohort, CAST(datediff('month', f.cohort, o.m) AS INTEGER) AS months_after FROM o JOIN f USING (customer_id)),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY ALL)
SELECT a.cohort, a.months_after, count(*) AS customers, s.cohort_size FROM a JOIN s USING (cohort) GROUP BY ALL"""

ORDER_VERSIONS_SQL = "WITH " + HEADERS_CTE + """,
r AS (SELECT *, row_number() OVER (PARTITION BY order_number, updated_at ORDER BY landed_at, file_name, line_no, src) AS rn
      FROM hdr WHERE ok AND order_number IS NOT NULL AND updated_at IS NOT NULL)
SELECT order_number, updated_at, landed_at, src FROM r WHERE rn = 1"""

HOURLY_ORDER_COUNTS_SQL = "WITH " + LINES_CTE + """,
u AS (SELECT rid, coalesce(sum(quantity), 0) AS units FROM lines GROUP BY rid)
SELECT h.store, date_trunc('hour', h.updated_at) AS hour, count(*) AS docs, CAST(sum(coalesce(u.units, 0)) AS BIGINT) AS units
FROM hdr h LEFT JOIN u USING (rid) WHERE h.ok AND h.updated_at IS NOT NULL GROUP BY ALL"""


ORDER_STATUS_PERIODS_SQL = "WITH " + HEADERS_CTE + """,
v AS (SELECT order_number, updated_at, arg_max(status_row, (landed_at, src)).s AS status
      FROM (SELECT *, {'s': status} AS status_row FROM hdr WHERE ok AND order_number IS NOT NULL AND updated_at IS NOT NULL) GROUP BY ALL),
m AS (SELECT *, row_number() OVER w AS n, lag(status) OVER w AS before FROM v WINDOW w AS (PARTITION BY order_number ORDER BY updated_at))
SELECT order_number, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY order_number ORDER BY updated_at) AS valid_to, status
FROM m WHERE n = 1 OR status IS DISTINCT FROM before"""

CUSTOMER_SCORES_SQL = "WITH " + LATEST_CTE + """,
o AS (SELECT * FROM latest WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND (status IS NULL OR status NOT IN ('cancelled', 'refunded'))),
amounts AS (SELECT rid, sum(CAST(round(CAST(quantity AS DECIMAL(18, 0)) * CAST(unit_price AS DECIMAL(18, 6)), 2) AS DECIMAL(38, 2))) AS amount
            FROM latest_lines WHERE quantity IS NOT NULL AND unit_price IS NOT NULL GROUP BY rid),
c AS (SELECT customer_id, max(order_date) AS last_order_date, count(*) AS orders, CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 2)) AS revenue
      FROM o LEFT JOIN amounts USING (rid) GROUP BY customer_id)
SELECT *, """ + ", ".join(f"CAST(1 + 5 * (rank() OVER (ORDER BY {column}) - 1) // count(*) OVER () AS INTEGER) AS {score}_score"
                          for score, column in (("recency", "last_order_date"), ("frequency", "orders"), ("monetary", "revenue"))) + " FROM c"
