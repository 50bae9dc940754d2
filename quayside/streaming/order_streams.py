"""Streaming jobs over the raw order feed.

Each keeps its state as the published table itself, in buckets by key, and merges every
micro-batch into the buckets that it has keys for.

* ``hourly_counts``: a stateful streaming aggregate per (store, hour of update time)
  in update mode, with no watermark, so late documents still update their hour;
  each micro-batch's changed groups replace their rows.
* ``dedup_versions``: each (order_number, updated_at) version passes once, its first
  arrival winning.
* ``latest_state``: the current-orders table; merging is a maximum, so a replayed
  micro-batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import values as V
from quayside.functions.json import array_field, field
from quayside.operators import orders
from quayside.plans import order_tables
from quayside.sources.bucketed import BucketedTable
from quayside.sources.store import TableStore
from quayside.streaming.feed import raw_stream


def _drain(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def doc_units(doc) -> object:
    """Sum of integer quantities over a document's products (0 when none)."""
    prods = F.coalesce(array_field(doc, "products"), F.array().cast("array<variant>"))
    return F.aggregate(prods, F.lit(0).cast("bigint"),
                       lambda acc, e: acc + F.coalesce(V.as_integer(field(e, "quantity")), F.lit(0).cast("bigint")))


def hourly_counts(spark: SparkSession, raw_path: str, root: str) -> DataFrame:
    """Documents and units per (store, hour of updated_at); the final table equals the batch aggregate."""
    key = ["store", "hour"]
    table = BucketedTable(TableStore(spark, f"{root}/store"), "hourly", "store string, hour timestamp, docs bigint, units bigint", key)
    parsed = orders.parse_orders(raw_stream(spark, raw_path)).where("is_object")
    doc = F.col("doc")
    rows = parsed.select(V.as_text(field(doc, "store")).alias("store"),
                         F.date_trunc("hour", V.as_utc_timestamp(field(doc, "updated_at"))).alias("hour"),
                         doc_units(doc).alias("units")).where(F.col("hour").isNotNull())
    counts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("docs"), F.sum("units").alias("units"))

    def merge(updates: DataFrame, batch_id: int) -> None:
        # Counts only grow, so the row with more documents is the later one.
        updates.persist()
        try:
            table.merge(updates, order_tables.newest(["docs"], key))
        finally:
            updates.unpersist()

    _drain(counts, merge, f"{root}/_checkpoint", "update")
    return table.read()


def dedup_versions(spark: SparkSession, raw_path: str, root: str) -> DataFrame:
    """One row per order version: the first arrival's landing time and text."""
    key, arrival = ["order_number", "updated_at"], ["landed_at", "file_name", "line_no", "src"]
    table = BucketedTable(TableStore(spark, f"{root}/store"), "versions",
                          "order_number string, updated_at timestamp, landed_at timestamp, file_name string, line_no int, src string", key)

    def first(rows: DataFrame, batch: DataFrame) -> DataFrame:
        # A version that landed earlier may arrive in a later micro-batch, so all arrivals are compared.
        return rows.unionByName(batch).groupBy(*key).agg(F.min(F.struct(*arrival)).alias("f")).select(*key, "f.*")

    def pass_new(batch: DataFrame, batch_id: int) -> None:
        keyed_rows = orders.read_header(orders.parse_orders(batch), tuple(arrival), key).where(
            F.col("order_number").isNotNull() & F.col("updated_at").isNotNull()).persist()
        try:
            table.merge(keyed_rows, first)
        finally:
            keyed_rows.unpersist()

    _drain(raw_stream(spark, raw_path), pass_new, f"{root}/_checkpoint")
    return table.read().drop("file_name", "line_no")


def latest_state(spark: SparkSession, raw_path: str, root: str) -> DataFrame:
    """The current-orders table after the stream drains."""
    table = order_tables.order_versions_table(spark, f"{root}/store")
    _drain(raw_stream(spark, raw_path), lambda batch, _: order_tables.merge_documents(table, batch), f"{root}/_checkpoint")
    return table.read().select(*orders.CURRENT_COLUMNS)
