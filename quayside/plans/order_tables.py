"""Stored order tables that batches and streams merge into, one bucket of keys at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import keyed, orders
from quayside.session import new_run_folder
from quayside.sources.bucketed import BucketedTable
from quayside.sources.store import TableStore
from quayside.sources.tables import CURRENT_ORDERS, ORDER_DOCS, read_documents, read_table

CURRENT_SCHEMA = ("order_number string, order_date date, store string, channel string, customer_id string, status string, "
                  "updated_at timestamp, n_lines bigint, units bigint")
ROWS_PER_BUCKET = 500_000


def buckets_for(rows: int) -> int:
    """Enough buckets for about ``ROWS_PER_BUCKET`` rows each, and never fewer than 16."""
    return max(16, rows // ROWS_PER_BUCKET)


def newest(order: list[str], key: list[str]):
    """A merge rule for one row per key: the greatest by ``order``; of equals, the batch's row."""
    def combine(rows: DataFrame, batch: DataFrame) -> DataFrame:
        both = rows.withColumn("__new", F.lit(0)).unionByName(batch.select(*rows.columns, F.lit(1).alias("__new")))
        return keyed.latest_by_key(both, key, [*order, "__new"], [c for c in rows.columns if c not in key])
    return combine


def order_versions_table(spark: SparkSession, root: str, buckets: int = 32) -> BucketedTable:
    """The current-orders table with each order's document and landing time, which settle ties."""
    return BucketedTable(TableStore(spark, root), "orders", f"{CURRENT_SCHEMA}, landed_at timestamp, src string", ["order_number"], buckets)


def merge_documents(table: BucketedTable, raw: DataFrame) -> list[int]:
    """Merge order documents into :func:`order_versions_table`, in whatever order they come."""
    batch = orders.current_orders(orders.latest_versions(raw), ("landed_at", "src")).persist()
    try:
        return table.merge(batch, newest(["updated_at", "landed_at", "src"], ["order_number"]))
    finally:
        batch.unpersist()


def latest_orders(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge all order documents into the current-orders table; merging them again changes nothing."""
    table = order_versions_table(spark, root or new_run_folder(spark, "current-orders"))
    merge_documents(table, read_documents(spark, tables_dir, ORDER_DOCS))
    return table.read().select(*orders.CURRENT_COLUMNS)


def merge_days(table: BucketedTable, raw: DataFrame, folder: str) -> dict[str, list[int]]:
    """Merge order documents day by day (by landing time, in UTC) into a table with ``CURRENT_SCHEMA``.

    A document replaces its order's row unless the row is newer. All days are parsed at once and
    kept in ``folder``; the table is published after each. Returns the buckets changed by each day.
    """
    days = raw.withColumn("day", F.date_format("landed_at", "yyyy-MM-dd"))
    orders.current_orders(orders.latest_versions(days, ("day",)), ("day",)).write.parquet(folder)
    return table.merge_series(table.spark.read.schema(f"day string, {CURRENT_SCHEMA}").parquet(folder), "day", ["updated_at"])


def merge_daily_orders(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Bring the stored current-orders table up to date with the documents landed since.

    Days are merged from that of the given table's last update on. A rerun in the same ``root``
    merges the same days again, which leaves the table as it is, also after a stop half-way.
    """
    root = root or new_run_folder(spark, "daily-orders")
    given, raw = read_table(spark, tables_dir, CURRENT_ORDERS), read_documents(spark, tables_dir, ORDER_DOCS)
    rows, first_day = given.agg(F.count("*"), F.date_trunc("day", F.max("updated_at"))).first()
    table = BucketedTable(TableStore(spark, root), "orders", CURRENT_SCHEMA, ["order_number"], buckets_for(rows))
    if not table.read().take(1):
        table.merge(given, lambda _, start: start)
    merge_days(table, raw if first_day is None else raw.where(F.col("landed_at") >= F.lit(first_day)), new_run_folder(spark, "order-days"))
    return table.read()
