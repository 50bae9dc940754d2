"""DuckDB reference SQL for the KPI jobs, used by the tests as an independent statement
of what each job returns. Tables are visible as views under their own names.

The building blocks mirror the reading rules: a document is valid when DuckDB accepts
it, it has no trailing comma (which DuckDB tolerates) and its top level is an object.
"""

from __future__ import annotations

NUMERIC = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def present(x: str) -> str:
    x = f"({x})"
    return f"({x} IS NOT NULL AND json_type({x}) <> 'NULL')"


def json_text(x: str) -> str:
    x = f"({x})"
    return f"(CASE WHEN {present(x)} THEN CAST({x} AS VARCHAR) END)"


def text(x: str) -> str:
    x = f"({x})"
    return f"(CASE WHEN json_type({x}) = 'VARCHAR' THEN json_extract_string({x}, '$') END)"


def any_text(x: str) -> str:
    x = f"({x})"
    return f"(CASE WHEN json_type({x}) = 'VARCHAR' THEN json_extract_string({x}, '$') WHEN {present(x)} THEN CAST({x} AS VARCHAR) END)"


def number_text(x: str) -> str:
    x = f"({x})"
    return (f"(CASE WHEN json_type({x}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST({x} AS VARCHAR) "
            f"WHEN json_type({x}) = 'VARCHAR' AND regexp_full_match(json_extract_string({x}, '$'), '{NUMERIC}') "
            f"THEN json_extract_string({x}, '$') END)")


def number(x: str) -> str:
    return f"CAST({number_text(x)} AS DOUBLE)"


def rounded_integer(x: str) -> str:
    return f"TRY_CAST(ROUND(TRY_CAST({number_text(x)} AS DECIMAL(38,9)), 0) AS BIGINT)"


def iso_date(x: str) -> str:
    s = text(f"({x})")
    return f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({s} AS DATE) END)"


def utc_timestamp(x: str) -> str:
    s = text(f"({x})")
    return (f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({s} || ' +0000', '%Y-%m-%d %H:%M:%S %z') "
            f"WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[+-][0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({s}, '%Y-%m-%dT%H:%M:%S%z') END)")


def utc_date(x: str) -> str:
    return f"CAST(({x}) AT TIME ZONE 'UTC' AS DATE)"


def f(el: str, key: str) -> str:
    return f"({el}->'$.\"{key}\"')"


SHEET = [("Date", "date"), ("Day of week", "day_of_week"), ("Month", "month"), ("Year", "year"),
         ("Gross Revenue", "gross_revenue"), ("Shipped Orders", "shipped_orders"), ("Markup", "markup"),
         ("First-time Buyers", "first_time_buyers"), ("Returning Buyers", "returning_buyers"),
         ("DR Media Budget", "dr_media_budget"), ("AOV", "aov"), ("OmniCOS", "omnicos"), ("Online CAC", "online_cac")]


def valid_docs(table: str) -> str:
    return f"""docs AS (
  SELECT file_name, line_no, landed_at, src,
         CASE WHEN json_valid(src) AND NOT regexp_matches(src, ',\\s*[\\]}}]') THEN src::JSON END AS j
  FROM {table}),
valid AS (SELECT * FROM docs WHERE json_type(j) = 'OBJECT')"""


ELEMENTS_CTE = valid_docs("kpi_docs") + """,
el0 AS (
  SELECT file_name, line_no, landed_at, j,
         unnest(range(CAST(CASE WHEN json_type(j, '$.payload') = 'ARRAY' THEN json_array_length(j, '$.payload') ELSE 0 END AS BIGINT))) AS pos
  FROM valid),
els AS (
  SELECT file_name, line_no, landed_at, pos, j->'$.ts_sent' AS ts_v, j->'$.store' AS store_v,
         j->('$.payload[' || pos || ']') AS el
  FROM el0)"""

TYPED_CTE = ELEMENTS_CTE + f""",
typed AS (
  SELECT {any_text('store_v')} AS store, {utc_timestamp('ts_v')} AS uploaded_at,
         {iso_date(f('el', 'Date'))} AS date, {json_text(f('el', 'Day of week'))} AS day_of_week,
         {json_text(f('el', 'Month'))} AS month, {rounded_integer(f('el', 'Year'))} AS year,
         {number(f('el', 'Gross Revenue'))} AS gross_revenue, {json_text(f('el', 'Shipped Orders'))} AS shipped_orders,
         {number(f('el', 'Markup'))} AS markup, {json_text(f('el', 'AOV'))} AS aov,
         {number(f('el', 'Shipped Orders'))} AS shipped_num, {number(f('el', 'AOV'))} AS aov_num,
         {text(f('el', 'Day of week'))} AS dow_text
  FROM els)"""

LATEST_CTE = TYPED_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY store, date ORDER BY uploaded_at DESC,
                                gross_revenue DESC NULLS LAST, markup DESC NULLS LAST) AS rn,
         count(DISTINCT uploaded_at) OVER (PARTITION BY store, date) AS versions
  FROM typed WHERE store IS NOT NULL AND date IS NOT NULL AND uploaded_at IS NOT NULL),
latest AS (SELECT store, date, uploaded_at, gross_revenue, markup, versions, shipped_num FROM ranked WHERE rn = 1)"""

# Processed history as JSON text, one row per payload element.
NORMALIZED_KPI_ROWS_SQL = "WITH " + ELEMENTS_CTE + "\nSELECT " + ", ".join(
    [f"{json_text('ts_v')} AS uploaded_at", f"{json_text('store_v')} AS store"]
    + [f"{json_text(f('el', k))} AS {n}" for k, n in SHEET]) + " FROM els"

FLATTENED_PAYLOAD_SQL = "WITH " + ELEMENTS_CTE + """
SELECT file_name, line_no, landed_at, CAST(pos AS INTEGER) AS pos, CAST(el AS VARCHAR) AS element FROM els"""

TYPED_KPI_ROWS_SQL = "WITH " + TYPED_CTE + """
SELECT store, uploaded_at, date, day_of_week, month, year, gross_revenue, shipped_orders, markup, aov FROM typed"""

REBUILT_KPI_STAGING_SQL = "WITH " + TYPED_CTE + """
SELECT store, uploaded_at, date, year, gross_revenue, markup FROM typed WHERE store IS NOT NULL AND date IS NOT NULL"""

LATEST_KPI_PER_DAY_SQL = "WITH " + LATEST_CTE + """
SELECT store, date, uploaded_at, gross_revenue, markup, versions FROM latest"""

MONTHLY_KPI_ROLLUP_SQL = "WITH " + LATEST_CTE + """
SELECT store, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS days, sum(gross_revenue) AS revenue,
       count(gross_revenue) AS revenue_days, avg(markup) AS avg_markup
FROM latest GROUP BY ALL"""

WEEKLY_KPI_REVENUE_CHANGE_SQL = "WITH " + LATEST_CTE + """,
wk AS (SELECT store, CAST(date_trunc('week', date) AS DATE) AS week_start, sum(gross_revenue) AS revenue
       FROM latest WHERE gross_revenue IS NOT NULL GROUP BY ALL)
SELECT a.store, a.week_start, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue IS NOT NULL AND b.revenue <> 0 THEN a.revenue / b.revenue - 1 END AS change_ratio
FROM wk a LEFT JOIN wk b ON a.store = b.store AND b.week_start = a.week_start - INTERVAL 7 DAY"""

KPI_MONTH_TO_DATE_SQL = "WITH " + LATEST_CTE + """
SELECT store, date, gross_revenue AS revenue,
       coalesce(sum(gross_revenue) OVER (PARTITION BY store, date_trunc('month', date) ORDER BY date
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS mtd_revenue
FROM latest"""

KPI_MISSING_DAYS_SQL = "WITH " + TYPED_CTE + """,
k AS (SELECT DISTINCT store, date FROM typed WHERE store IS NOT NULL AND date IS NOT NULL),
spans AS (SELECT store, min(date) AS lo, max(date) AS hi FROM k GROUP BY store),
cal AS (SELECT store, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM spans)
SELECT store, date FROM cal EXCEPT SELECT store, date FROM k"""

KPI_RESTATEMENTS_SQL = "WITH " + TYPED_CTE + """,
r AS (SELECT * FROM typed WHERE store IS NOT NULL AND date IS NOT NULL AND uploaded_at IS NOT NULL
      AND gross_revenue IS NOT NULL),
g AS (SELECT store, date,
             arg_min(gross_revenue, (uploaded_at, gross_revenue)) AS first_revenue, min(uploaded_at) AS first_uploaded_at,
             arg_max(gross_revenue, (uploaded_at, gross_revenue)) AS latest_revenue, max(uploaded_at) AS latest_uploaded_at
      FROM r GROUP BY ALL)
SELECT store, date, first_uploaded_at, first_revenue, latest_uploaded_at, latest_revenue FROM g
WHERE first_revenue <> latest_revenue"""

KPI_LATE_UPLOADS_SQL = "WITH " + TYPED_CTE + f""",
r AS (SELECT store, CAST(date_trunc('month', date) AS DATE) AS month,
             datediff('day', date, {utc_date('uploaded_at')}) AS lag
      FROM typed WHERE store IS NOT NULL AND date IS NOT NULL AND uploaded_at IS NOT NULL)
SELECT store, month, count(*) AS late_rows, CAST(max(lag) AS INTEGER) AS max_lag_days FROM r WHERE lag > 35 GROUP BY ALL"""

KPI_WEEKDAY_MISMATCH_SQL = "WITH " + TYPED_CTE + """
SELECT store, date, dow_text AS day_of_week_sent, dayname(date) AS expected
FROM typed WHERE date IS NOT NULL AND dow_text IS NOT NULL AND dow_text <> dayname(date)"""

KPI_AOV_MISMATCH_SQL = "WITH " + TYPED_CTE + """
SELECT store, date, gross_revenue, shipped_num AS shipped_orders, aov_num AS aov FROM typed
WHERE gross_revenue IS NOT NULL AND aov_num IS NOT NULL AND shipped_num IS NOT NULL AND shipped_num > 0
  AND abs(aov_num - gross_revenue / shipped_num) > 0.01"""

KPI_REVENUE_ANOMALIES_SQL = "WITH " + LATEST_CTE + """,
r AS (SELECT store, date, gross_revenue, dayofweek(date) AS wd FROM latest WHERE gross_revenue IS NOT NULL),
m AS (SELECT store, wd, median(gross_revenue) AS m FROM r GROUP BY ALL),
d AS (SELECT r.*, m.m, abs(r.gross_revenue - m.m) AS ad FROM r JOIN m USING (store, wd)),
mad AS (SELECT store, wd, median(ad) AS d FROM d GROUP BY ALL)
SELECT store, date, gross_revenue, m AS median_revenue, (gross_revenue - m) / mad.d AS score
FROM d JOIN mad USING (store, wd) WHERE mad.d > 0 AND ad > 5 * mad.d"""

KPI_CAST_FAILURES_SQL = "WITH " + TYPED_CTE.replace("FROM els)", f""", {present('ts_v')} AS p_ts, {present(f('el', 'Date'))} AS p_date,
         {present(f('el', 'Year'))} AS p_year, {present(f('el', 'Gross Revenue'))} AS p_gr,
         {present(f('el', 'Markup'))} AS p_mk
  FROM els)""") + """
SELECT 'uploaded_at' AS column_name, count_if(p_ts) AS present, count_if(p_ts AND uploaded_at IS NULL) AS failed FROM typed
UNION ALL SELECT 'date', count_if(p_date), count_if(p_date AND date IS NULL) FROM typed
UNION ALL SELECT 'year', count_if(p_year), count_if(p_year AND year IS NULL) FROM typed
UNION ALL SELECT 'gross_revenue', count_if(p_gr), count_if(p_gr AND gross_revenue IS NULL) FROM typed
UNION ALL SELECT 'markup', count_if(p_mk), count_if(p_mk AND markup IS NULL) FROM typed"""

KPI_NULL_PROFILE_SQL = "WITH " + ELEMENTS_CTE + "\n" + "\nUNION ALL ".join(
    f"""SELECT '{k}' AS key_name, count_if({f('el', k)} IS NULL) AS missing,
       count_if({f('el', k)} IS NOT NULL AND json_type({f('el', k)}) = 'NULL') AS json_null,
       count_if({present(f('el', k))}) AS present, count_if(json_type({f('el', k)}) = 'VARCHAR') AS text_values FROM els"""
    for k, _ in SHEET)

KPI_REJECTED_DOCS_SQL = "WITH " + valid_docs("kpi_docs") + f""",
d AS (
  SELECT file_name, line_no, landed_at, j, json_type(j) = 'OBJECT' AS ok,
         CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.payload') = 'ARRAY' THEN json_array_length(j, '$.payload') END AS n
  FROM docs),
dates AS (
  SELECT file_name, line_no, landed_at, j, ok, n,
         (SELECT count(*) FROM (SELECT unnest(range(CAST(coalesce(n, 0) AS BIGINT))) AS i) t
          WHERE {iso_date("j->('$.payload[' || t.i || '].Date')")} IS NOT NULL) AS readable
  FROM d),
reasons AS (
  SELECT file_name, line_no, landed_at,
         CASE WHEN ok IS NOT TRUE THEN 'malformed'
              WHEN n IS NULL OR n = 0 THEN 'no_payload'
              WHEN NOT {present("j->'$.store'")} THEN 'no_store'
              WHEN readable = 0 THEN 'no_valid_rows' END AS reason
  FROM dates)
SELECT file_name, line_no, landed_at, reason FROM reasons WHERE reason IS NOT NULL"""

# ---- staging checks ----------------------------------------------------------------

SETTLED_CUTOFF_SQL = f"SELECT CAST({utc_date('max(uploaded_at)')} - INTERVAL 1 DAY AS DATE) AS cutoff FROM kpi_staging"

SETTLED_KPI_ROWS_SQL = f"""WITH c AS ({SETTLED_CUTOFF_SQL})
SELECT store, uploaded_at, date, gross_revenue FROM kpi_staging, c WHERE {utc_date('uploaded_at')} < c.cutoff"""

KPI_DISTINCT_KEYS_SQL = """SELECT count(*) AS keys FROM (SELECT DISTINCT store, date FROM kpi_staging
WHERE store IS NOT NULL AND date IS NOT NULL)"""

KPI_RECONCILED_COUNTS_SQL = "WITH " + TYPED_CTE + f""",
rebuilt AS (SELECT * FROM typed WHERE store IS NOT NULL AND date IS NOT NULL),
c AS ({SETTLED_CUTOFF_SQL}),
a AS (SELECT count(*) AS n FROM (SELECT DISTINCT store, date FROM kpi_staging, c
      WHERE {utc_date('uploaded_at')} < c.cutoff AND store IS NOT NULL AND date IS NOT NULL)),
b AS (SELECT count(*) AS n FROM (SELECT DISTINCT store, date FROM rebuilt, c
      WHERE {utc_date('uploaded_at')} < c.cutoff AND store IS NOT NULL AND date IS NOT NULL))
SELECT a.n AS current_keys, b.n AS rebuilt_keys, a.n = b.n AS passed FROM a, b"""

KPI_BACKLOG_SQL = """WITH m AS (SELECT max(uploaded_at) AS t FROM kpi_staging)
SELECT count(*) AS pending, count(*) > 500 AS over_threshold FROM kpi_docs, m WHERE m.t IS NULL OR landed_at > m.t"""

KPI_ROWS_AFTER_KEY_DELETE_SQL = "WITH " + TYPED_CTE.replace(
    "FROM kpi_docs)", "FROM kpi_docs WHERE landed_at > (SELECT max(uploaded_at) FROM kpi_staging))", 1) + """,
batch AS (SELECT DISTINCT store, date FROM typed WHERE store IS NOT NULL AND date IS NOT NULL)
SELECT s.* FROM kpi_staging s WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.store = s.store AND b.date = s.date)"""

KPI_ROWS_AFTER_KEY_REPLACE_SQL = "WITH " + TYPED_CTE.replace(
    "FROM kpi_docs)", "FROM kpi_docs WHERE landed_at > (SELECT max(uploaded_at) FROM kpi_staging))", 1) + """,
batch AS (SELECT store, uploaded_at, date, year, gross_revenue, markup FROM typed WHERE store IS NOT NULL AND date IS NOT NULL)
SELECT s.store, s.uploaded_at, s.date, s.year, s.gross_revenue, s.markup FROM kpi_staging s
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.store = s.store AND b.date = s.date)
UNION ALL SELECT * FROM batch"""

KPI_FEED_TICKS_SQL = """SELECT to_timestamp((floor(epoch_us(landed_at) / 300000000) + 1) * 300) AS tick, count(*) AS docs
FROM kpi_docs GROUP BY ALL"""

KPI_UNKNOWN_KEYS_SQL = "WITH " + ELEMENTS_CTE + """,
k AS (SELECT unnest(json_keys(el)) AS key_name FROM els WHERE json_type(el) = 'OBJECT')
SELECT key_name, count(*) AS elements,
       CASE lower(key_name) """ + " ".join(f"WHEN '{k.lower()}' THEN '{k}'" for k, _ in SHEET) + """ END AS case_variant_of
FROM k WHERE key_name NOT IN (""" + ", ".join(f"'{k}'" for k, _ in SHEET) + """) GROUP BY key_name"""

KPI_TYPED_RULES_SQL = "WITH " + TYPED_CTE + f"""
SELECT rule, checked, failed, failed = 0 AS success FROM (
  SELECT 'date_not_null' AS rule, count(*) AS checked, count_if(date IS NULL) AS failed FROM typed
  UNION ALL SELECT 'uploaded_at_not_null', count(*), count_if(uploaded_at IS NULL) FROM typed
  UNION ALL SELECT 'revenue_not_negative', count(*), count_if(gross_revenue < 0) FROM typed
  UNION ALL SELECT 'markup_range', count(*), count_if(markup < 0 OR markup > 10) FROM typed
  UNION ALL SELECT 'year_matches_date', count(*), count_if(year <> year(date)) FROM typed
  UNION ALL SELECT 'date_before_upload', count(*), count_if(date > {utc_date('uploaded_at')}) FROM typed)"""

KPI_SETTLED_DIFFERENCES_SQL = "WITH " + TYPED_CTE + f""",
c AS ({SETTLED_CUTOFF_SQL}),
cur AS (SELECT store, uploaded_at, date, year, gross_revenue, markup FROM kpi_staging, c
        WHERE {utc_date('uploaded_at')} < c.cutoff),
reb AS (SELECT t.store, t.uploaded_at, t.date, t.year, t.gross_revenue, t.markup FROM typed t, c
        WHERE t.store IS NOT NULL AND t.date IS NOT NULL AND {utc_date('t.uploaded_at')} < c.cutoff
          AND EXISTS (SELECT 1 FROM kpi_staging s WHERE s.store = t.store AND s.date = t.date
                      AND s.uploaded_at = t.uploaded_at))
SELECT 'current_only' AS side, * FROM (SELECT * FROM cur EXCEPT ALL SELECT * FROM reb)
UNION ALL SELECT 'rebuilt_only' AS side, * FROM (SELECT * FROM reb EXCEPT ALL SELECT * FROM cur)"""
