"""Pipelines and streams: restarts, sequential equivalence and publication safety."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F
from quayside.operators import  orders
from quayside.plans import feed_jobs, kpi_jobs, order_jobs
from quayside.sources.store import TableStore
from quayside.sources.tables import table_path
from quayside.streaming import order_streams

from compare import assert_same_rows


def scratch(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"{prefix}-", dir="/tmp")


def split_raw(spark, path: str, out: str, files: int) -> str:
    spark.read.parquet(path).repartitionByRange(files, "landed_at").write.parquet(out)
    return out


def test_order_streams_go_on_after_a_restart(spark, odd):
    raw = split_raw(spark, table_path(odd, "order_docs"), scratch("again") + "/raw", 4)
    for stream in (order_streams.latest_state, order_streams.dedup_versions, order_streams.hourly_counts):
        root = scratch("again-" + stream.__name__)
        first = stream(spark, raw, root).collect()
        assert first
        assert_same_rows(stream(spark, raw, root).collect(), first)


def test_interrupted_publish_does_not_block_the_next(spark):
    root = scratch("interrupted")
    os.makedirs(f"{root}/_manifest/seq={1:012d}/entry=lost/_temporary")
    store = TableStore(spark, root)
    store.replace("t", spark.range(3))
    store.replace("t", spark.range(4))
    assert store.read("t").count() == 4


def test_no_filter_parses_documents_again(spark, odd):
    for job in (order_jobs.daily_store_sales, order_jobs.sku_daily_units, kpi_jobs.latest_per_day):
        plan = job(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
        assert not [line for line in plan.splitlines() if "Filter" in line and "parse_json" in line]


def test_promotion_switches_atomically_and_is_repeatable(spark, odd):
    store = TableStore(spark, scratch("store"))
    store.register("t", table_path(odd, "kpi_staging"))
    v1 = store.write_version("t", spark.range(5))
    store.publish({"t": v1})
    store.publish({"t": v1})
    assert store.read("t").count() == 5
    v2 = store.write_version("t", spark.range(3))
    store.publish({"t": v2})
    assert store.read("t").count() == 3
    assert not os.path.exists(v1.replace("file:", ""))
    assert os.path.exists(table_path(odd, "kpi_staging"))


def test_latest_state_stream_equals_batch_upsert(spark, odd):
    raw = split_raw(spark, table_path(odd, "order_docs"), scratch("raw") + "/raw", 4)
    streamed = order_streams.latest_state(spark, raw, scratch("latest"))
    batch = orders.current_orders(orders.latest_versions(spark.read.parquet(raw)))
    assert_same_rows(streamed.collect(), batch.collect())


def test_hourly_stream_counts_equal_batch_aggregate(spark, odd):
    raw = split_raw(spark, table_path(odd, "order_docs"), scratch("raw") + "/raw", 4)
    streamed = order_streams.hourly_counts(spark, raw, scratch("hourly"))
    docs = orders.parse_orders(spark.read.parquet(raw))
    expected = (orders.read_header(docs, (), ["store", "updated_at"],
                                   extra={"units": order_streams.doc_units(F.col("doc")), "ok": F.col("is_object")})
                .where(F.col("ok") & F.col("updated_at").isNotNull())
                .groupBy("store", F.date_trunc("hour", "updated_at").alias("hour"))
                .agg(F.count(F.lit(1)).alias("docs"), F.sum("units").alias("units")))
    assert_same_rows(streamed.collect(), expected.collect())


def test_dedup_stream_passes_each_version_once(spark, odd):
    raw = split_raw(spark, table_path(odd, "order_docs"), scratch("raw") + "/raw", 4)
    out = order_streams.dedup_versions(spark, raw, scratch("dedup"))
    keys = orders.read_header(orders.parse_orders(spark.read.parquet(raw)), (), ["order_number", "updated_at"])
    distinct = keys.where(F.col("order_number").isNotNull() & F.col("updated_at").isNotNull()).distinct().count()
    assert out.count() == distinct
    assert out.select("order_number", "updated_at").distinct().count() == distinct


def test_feed_jobs_return_their_tables(spark, odd):
    assert feed_jobs.kpi_feed_drain(spark, odd).agg(F.sum("docs")).first()[0] == \
        spark.read.parquet(table_path(odd, "kpi_docs")).count()
    assert feed_jobs.dev_raw_clone(spark, odd).count() == spark.read.parquet(table_path(odd, "kpi_docs")).count()
    reset = feed_jobs.kpi_feed_reset(spark, odd).first()
    assert reset["discarded"] >= 0 and reset["feed_position"] is not None


def test_plain_files_are_read_whole_and_once(spark):
    # Documents are made up for the test: several lines, white space, Unicode, malformed and empty text.
    folder, root = scratch("plain"), scratch("plain-raw")
    texts = {"2024/01/a.json": '{"a": 1}', "2024/01/b.json": ' {\n"é": [1,\r\n 2]}\n\n', "2024/02/c.json": '{"a": ', "d.json": '{"a": 1}'}
    for name in (*texts, "new/e.json"):
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        if name == "new/e.json":
            feed_jobs.ingest_files(spark, folder, 2, root)
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(texts.setdefault(name, "[]\n"))
    feed_jobs.ingest_files(spark, folder, 2, root)
    found = feed_jobs.ingest_files(spark, folder, 2, root).collect()
    assert sorted((r["src"], r["is_valid"]) for r in found) == sorted((t, t.strip().endswith("}")) for t in texts.values())
