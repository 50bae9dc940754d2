"""Batch jobs over the order feed. Each takes a session and a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import baskets as B, keyed, orders, order_reports as R, reconcile as RC, sketches as S
from quayside.operators import expectations as X
from quayside.operators.forecast import demand_forecast as _demand, weekly_units
from quayside.functions.time import month_start
from quayside.sources.tables import ORDER_DOCS, ORDER_ITEMS_STAGING, read_documents, read_table

ITEM_COLUMNS = ["order_number", "date", "sku", "quantity", "uploaded_at"]


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_documents(spark, tables_dir, ORDER_DOCS)


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.latest_versions(_raw(spark, tables_dir))


def items_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.item_lines(_raw(spark, tables_dir)).select("order_number", "date", "sku", "quantity", "unit_price")


def header_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.headers(_raw(spark, tables_dir))


def latest_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.current_orders(_latest(spark, tables_dir))


def rejected_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejected_documents(orders.parse_orders(_raw(spark, tables_dir))).drop("src")


def rejected_documents(parsed: DataFrame) -> DataFrame:
    """Order documents that cannot be loaded, with the first reason and their text."""
    from quayside.functions import values as V
    from quayside.functions.json import field
    number = field(F.col("doc"), "order_number")
    reason = (F.when(~F.col("is_object"), F.lit("malformed"))
              .when(~V.is_present(number), F.lit("no_order_number")))
    return (parsed.select("file_name", "line_no", "landed_at", "src", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def daily_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_store_sales(_latest(spark, tables_dir))


def sku_daily_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.sku_daily_units(_latest(spark, tables_dir))


def top_skus_monthly(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return R.top_skus_monthly(R.sku_daily_units(_latest(spark, tables_dir)), k)


def status_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.status_funnel(_latest(spark, tables_dir))


def cancel_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.cancel_rate(_latest(spark, tables_dir))


def channel_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.channel_mix(_latest(spark, tables_dir))


def status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which status each order had from when to when."""
    versions = orders.read_header(orders.parse_orders(_raw(spark, tables_dir)), ("landed_at", "src"), ["order_number", "updated_at", "status"])
    return R.status_periods(versions.where(F.col("order_number").isNotNull() & F.col("updated_at").isNotNull()))


def customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every customer by how recently, how often and for how much they bought."""
    values = R.customer_values(_latest(spark, tables_dir)).persist()
    return R.customer_scores(values)


def late_arrivals(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    return R.late_arrivals(orders.headers(_raw(spark, tables_dir)), hours)


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.duplicate_deliveries(_raw(spark, tables_dir))


def new_vs_returning(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.new_vs_returning(_latest(spark, tables_dir))


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.customer_cohorts(_latest(spark, tables_dir))


def distinct_customers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = R.customers_of_documents(orders.parse_orders(_raw(spark, tables_dir)))
    return S.distinct_estimate(rows, ["store", "month"], "customer_id", "customers")


def basket_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = orders.current_orders(_latest(spark, tables_dir)).where(
        F.col("store").isNotNull() & F.col("order_date").isNotNull())
    rows = current.select("store", month_start(F.col("order_date")).alias("month"), "units")
    q = S.quantiles(rows, ["store", "month"], "units", {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99})
    return q.select("store", "month", F.col("n").alias("orders"),
                    *[F.col(c).cast("bigint").alias(c) for c in ("p25", "p50", "p75", "p99")])


def sku_heavy_hitters_approx(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    return S.heavy_hitters(orders.item_lines(_raw(spark, tables_dir)), "sku", share)


def sku_pair_counts(spark: SparkSession, tables_dir: str, min_baskets: int = 20) -> DataFrame:
    return B.pair_counts(B.baskets(_latest(spark, tables_dir)), min_baskets)


def sku_frequent_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.002) -> DataFrame:
    """Sku sets bought together in at least ``min_support`` of all orders that are not cancelled."""
    latest = _latest(spark, tables_dir)
    return B.frequent_itemsets(B.baskets(latest), min_support, n_baskets=B.basket_orders(latest).count())


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly units per store and sku for the next four weeks."""
    lines = orders.latest_lines(_latest(spark, tables_dir))
    return _demand(weekly_units(lines.where(R.not_status(R.LOST))))


def expectations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_suite(orders.item_lines(_raw(spark, tables_dir)))


def order_suite(lines: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    c = F.col
    rules = [
        X.not_null("order_number_not_null", c("order_number")),
        X.not_null("date_not_null", c("date")),
        X.matches("sku_six_digits", c("sku"), r"^[0-9]{6}$"),
        X.RowRule("quantity_positive", c("quantity").isNotNull() & (c("quantity") >= 1)),
        X.not_null("price_not_null", c("unit_price")),
    ]
    return X.run_suite(lines, rules, per)


# ---- staging loads and checks ------------------------------------------------------


def _staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ORDER_ITEMS_STAGING)


def staged_items(raw: DataFrame) -> DataFrame:
    """Staging lines of raw documents: order number required, uploaded_at from updated_at."""
    lines = orders.item_lines(raw, keep=())
    return (lines.where(F.col("order_number").isNotNull())
            .select("order_number", "date", "sku", "quantity", F.col("updated_at").alias("uploaded_at")))


def processed_lines(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Processed order history: every product line with its price, store and upload time."""
    lines = orders.item_lines(raw, keep=keep)
    return lines.select(*keep, "order_number", "date", "sku", "quantity", "unit_price", "store",
                        F.col("updated_at").alias("uploaded_at"))


def rebuilt_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_items(_raw(spark, tables_dir))


def _pending_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    last = _staging(spark, tables_dir).agg(F.max("uploaded_at")).first()[0]
    raw = _raw(spark, tables_dir)
    return raw if last is None else raw.where(F.col("landed_at") > F.lit(last))


def replace_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    staging = _staging(spark, tables_dir).select(*ITEM_COLUMNS)
    batch = staged_items(_pending_raw(spark, tables_dir))
    return keyed.replace_by_key(staging, batch, ["order_number"])


def items_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = _staging(spark, tables_dir).select(*ITEM_COLUMNS)
    rebuilt = RC.restrict_to_current(rebuilt_items(spark, tables_dir), current, ["order_number", "uploaded_at"])
    return RC.reconcile_values(current, rebuilt, ITEM_COLUMNS, RC.cutoff_value(current))
