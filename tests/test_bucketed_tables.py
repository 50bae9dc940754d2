"""Tables in buckets by key: what a merge rewrites, restarts, and merges that were interrupted."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quayside.plans import order_tables as T
from quayside.session import new_run_folder
from quayside.sources.bucketed import BucketedTable
from quayside.sources.store import TableStore
from quayside.sources.tables import read_table


def rows_of(frame) -> list[tuple]:
    return sorted(map(tuple, frame.collect()), key=str)


@pytest.fixture
def table(spark):
    store = TableStore(spark, new_run_folder(spark, "test-bucketed"))
    made = BucketedTable(store, "stock", "item string, seen int, note string", ["item"], buckets=8)
    made.merge(spark.range(200).selectExpr("cast(id as string) item", "1 seen", "'first' note"), T.newest(["seen"], ["item"]))
    return made


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, table):
    before = table._paths()
    batch = spark.createDataFrame([("7", 2, "new"), ("8", 0, "too old"), (None, 1, "no item")], table.schema)
    touched = table.merge(batch, T.newest(["seen"], ["item"]))
    after = table._paths()
    assert 1 <= len(touched) <= 3
    assert {name for name in after if after[name] != before.get(name)} == {table._entry(b) for b in touched}
    assert table.read().count() == 201
    assert rows_of(table.read().where("item in ('7', '8') or item is null")) == [("7", 2, "new"), ("8", 1, "first"), (None, 1, "no item")]
    table.merge(batch, T.newest(["seen"], ["item"]))
    assert table.read().count() == 201


def test_a_bucket_may_become_empty_and_a_table_keeps_its_buckets(spark, table):
    again = BucketedTable(TableStore(spark, table.store.root), "stock", table.schema, ["item"], buckets=99)
    assert again.buckets == 8
    again.merge(spark.createDataFrame([("7", 0, "")], table.schema), lambda rows, batch: rows.join(batch, "item", "left_anti"))
    assert again.read().count() == 199
    again.merge(table.read(), lambda rows, batch: rows.limit(0))
    assert again.read().count() == 0 and again.read().columns == ["item", "seen", "note"]


def test_an_interrupted_merge_changes_nothing(spark, table):
    def fail(rows, batch):
        return batch.withColumn("note", F.raise_error(F.lit("stopped")).cast("string"))

    before = rows_of(table.read())
    with pytest.raises(Exception, match="stopped"):
        table.merge(spark.createDataFrame([("7", 2, "new")], table.schema), fail)
    assert rows_of(table.read()) == before
    assert table.merge(spark.createDataFrame([], table.schema), fail) == []


def test_each_day_rewrites_the_buckets_of_its_own_orders(spark, odd):
    table = BucketedTable(TableStore(spark, new_run_folder(spark, "test-days")), "orders", T.CURRENT_SCHEMA, ["order_number"], buckets=500)
    raw = read_table(spark, odd, "order_docs").where(F.col("landed_at") >= F.lit(dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)))
    rewritten = T.merge_days(table, raw, new_run_folder(spark, "test-order-days"))
    orders = {r.day: r.n for r in raw.groupBy(F.date_format("landed_at", "yyyy-MM-dd").alias("day")).agg(F.count("*").alias("n")).collect()}
    assert rewritten and all(len(buckets) <= orders[day] for day, buckets in rewritten.items())
    first = rows_of(table.read())
    T.merge_days(table, raw, new_run_folder(spark, "test-order-days"))
    assert rows_of(table.read()) == first


def test_a_series_is_written_once_and_stands_at_its_last_published_step(spark, table, monkeypatch):
    batches = spark.createDataFrame([("a", "7", 2, "new"), ("a", "300", 5, "added"), ("b", "7", 1, "too old"), ("b", "8", 1, "as old"),
                                     ("c", "7", 3, "newest"), ("c", "300", None, "unknown age")], f"step string, {table.schema}")
    changed = "item in ('7', '8', '300')"
    publish, written = table.store.publish_in_turn, len(table.store.folders(f"{table.store.root}/tables/stock"))

    def stop_at_c(name, versions, without):
        publish(name, versions[:versions.index("c")], without)
        raise RuntimeError("stopped")

    monkeypatch.setattr(table.store, "publish_in_turn", stop_at_c)
    with pytest.raises(RuntimeError, match="stopped"):
        table.merge_series(batches, "step", ["seen"])
    assert len(table.store.folders(f"{table.store.root}/tables/stock")) == written + 1
    assert rows_of(table.read().where(changed)) == [("300", 5, "added"), ("7", 2, "new"), ("8", 1, "as old")]
    monkeypatch.undo()
    entries = len(table.store.folders(f"{table.store.root}/_manifest"))
    for _ in range(2):
        assert set(table.merge_series(batches, "step", ["seen"])) == {"a", "b", "c"}
        assert rows_of(table.read().where(changed)) == [("300", 5, "added"), ("7", 3, "newest"), ("8", 1, "as old")]
        assert table.read().count() == 201
    assert len(table.store.folders(f"{table.store.root}/_manifest")) == entries + 2 * (1 + 3)
    table.merge(batches.where("item = '7'").drop("step").limit(1), lambda rows, batch: rows)
    assert table.read().count() == 201 and len(table._steps()) == 1


def test_days_are_merged_without_writing_the_table_for_each(spark):
    table = BucketedTable(TableStore(spark, new_run_folder(spark, "test-few-writes")), "orders", T.CURRENT_SCHEMA, ["order_number"], buckets=2)
    # Order documents made up for this test: one order, resent on three days.
    raw = spark.range(3).selectExpr("concat('2025-01-0', id + 1) day").selectExpr(
        "'f' file_name", "1 line_no", "cast(concat(day, ' 10:00:00') as timestamp) landed_at",
        """concat('{"order_number": "1", "status": "', day, '", "updated_at": "', day, 'T09:00:00Z"}') src""")
    assert list(T.merge_days(table, raw, new_run_folder(spark, "test-few-writes-days"))) == ["2025-01-01", "2025-01-02", "2025-01-03"]
    assert [r.status for r in table.read().collect()] == ["2025-01-03"]
    assert len(table.store.folders(f"{table.store.root}/tables/orders")) == 1
