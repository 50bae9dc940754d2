"""Jobs that write tables or run streams. Each takes a session and a folder of tables.

Every run works in a fresh folder under the shared checkpoint folder, writes its
tables there and returns the resulting table read back from storage. The given
input tables are read, never changed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import kpi, kpi_reports
from quayside.operators import expectations as X
from quayside.plans import pipelines as P
from quayside.session import new_run_folder
from quayside.sources.store import AppendTable, TableStore
from quayside.sources.tables import (ETL_REGISTRY, KPI_DOCS, KPI_STAGING, ORDER_DOCS, ORDER_ITEMS_STAGING,
                                     read_table, table_path)
from quayside.streaming import ingest, order_streams
from quayside.streaming.feed import Feed

ORDER_ITEM_COLUMNS = ["order_number", "date", "sku", "quantity", "uploaded_at"]


def _kpi_pipeline(spark: SparkSession, tables_dir: str, job: str, threshold: int = 500) -> P.Pipeline:
    return P.Pipeline(spark, P.kpi_spec(threshold), new_run_folder(spark, job), table_path(tables_dir, KPI_DOCS))


def _order_pipeline(spark: SparkSession, tables_dir: str, job: str, threshold: int = 500) -> P.Pipeline:
    return P.Pipeline(spark, P.order_spec(threshold), new_run_folder(spark, job), table_path(tables_dir, ORDER_DOCS))


# ---- ingest ------------------------------------------------------------------------


def ingest_landing(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = 2) -> DataFrame:
    """Stream delivery-record files into a raw table; returns the raw table after the drain."""
    root = new_run_folder(spark, "ingest")
    tables, _ = ingest.run_ingest(spark, landing_dir, root, f"{root}/_checkpoint", max_files_per_trigger)
    return tables.raw.read().drop("batch")


def ingest_files(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = 50_000, root: str | None = None) -> DataFrame:
    """Stream plain files, one document each, into a raw table; a rerun in the same ``root`` reads new files only."""
    root = root or new_run_folder(spark, "ingest-files")
    tables, _ = ingest.run_ingest(spark, landing_dir, root, f"{root}/_checkpoint", max_files_per_trigger, read=ingest.file_stream)
    return tables.raw.read().drop("batch")


# ---- KPI feed ----------------------------------------------------------------------


def dev_raw_clone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An independent copy of the raw KPI table in the development stage."""
    store = TableStore(spark, f"{new_run_folder(spark, 'dev_raw_clone')}/dev")
    store.replace("kpi_docs", read_table(spark, tables_dir, KPI_DOCS))
    return store.read("kpi_docs")


def kpi_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _kpi_pipeline(spark, tables_dir, "kpi_bootstrap")
    return p.bootstrap(read_table(spark, tables_dir, ETL_REGISTRY)).select(*kpi.TYPED_COLUMNS)


def kpi_incremental_load(spark: SparkSession, tables_dir: str, threshold: int = 500) -> DataFrame:
    p = _kpi_pipeline(spark, tables_dir, "kpi_incremental_load", threshold)
    p.use_staging(table_path(tables_dir, KPI_STAGING))
    p.incremental()
    return p.staging().select(*kpi.TYPED_COLUMNS)


def kpi_processed_append(spark: SparkSession, tables_dir: str, threshold: int = 500) -> DataFrame:
    p = _kpi_pipeline(spark, tables_dir, "kpi_processed_append", threshold)
    p.use_staging(table_path(tables_dir, KPI_STAGING))
    p.incremental()
    return p.processed_history().read().select("uploaded_at", "store", "date", "gross_revenue", "markup", "year")


def kpi_backfill_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _kpi_pipeline(spark, tables_dir, "kpi_backfill_rebuild")
    p.use_staging(table_path(tables_dir, KPI_STAGING))
    candidate, _, _ = p.backfill(P.kpi_backfill_checks)
    return candidate.select(*kpi.TYPED_COLUMNS)


def kpi_repair_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the KPI tables with values and days that earlier loads could not read."""
    p = _kpi_pipeline(spark, tables_dir, "kpi_repair_backfill")
    p.use_staging(table_path(tables_dir, KPI_STAGING))
    candidate, _ = P.repair_kpis(p)
    return candidate.select(*kpi.TYPED_COLUMNS, "repaired")


def kpi_staging_promote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promote the rebuilt staging candidate and read the current table back."""
    p = _kpi_pipeline(spark, tables_dir, "kpi_staging_promote")
    p.use_staging(table_path(tables_dir, KPI_STAGING))
    candidate = p.store.write_version("staging_candidate",
                                      kpi.staging_from_raw(p.raw()).select(*kpi.STAGING_COLUMNS))
    p.store.publish({"staging": candidate})
    p.store.publish({"staging": candidate})
    return p.staging().select(*kpi.TYPED_COLUMNS)


def kpi_feed_drain(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = Feed(spark, f"{new_run_folder(spark, 'kpi_feed_drain')}/feed", table_path(tables_dir, KPI_DOCS))
    feed.drain()
    return feed.moved_per_tick()


def kpi_threshold_batches(spark: SparkSession, tables_dir: str, threshold: int = 500) -> DataFrame:
    feed = Feed(spark, f"{new_run_folder(spark, 'kpi_threshold_batches')}/feed", table_path(tables_dir, KPI_DOCS),
                threshold=threshold)

    feed.drain(on_batch=lambda batch_id: feed.record(*feed.gate()))
    return feed.released_runs()


def kpi_feed_reset(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the KPI staging from all documents, then drop the backlog that the rebuild has taken in.

    The buffer is emptied only once the rebuilt table is in use, and the feed goes on after the last
    document moved. Returns how many documents had landed since the last load, and the feed's position.
    """
    root = root or new_run_folder(spark, "kpi_feed_reset")
    raw = read_table(spark, tables_dir, KPI_DOCS)
    last_load = read_table(spark, tables_dir, KPI_STAGING).agg(F.max("uploaded_at")).first()[0]
    backlog = raw if last_load is None else raw.where(F.col("landed_at") > F.lit(last_load))
    discarded = backlog.count()
    pipeline = P.Pipeline(spark, P.kpi_spec(), root, table_path(tables_dir, KPI_DOCS))
    pipeline.rebuild_and_reset()
    position = pipeline.moved_documents().agg(F.max("landed_at")).first()[0]
    return spark.createDataFrame([(discarded, position)], "discarded bigint, feed_position timestamp")


def validation_log_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run both KPI suites over all documents and append one log row per suite."""
    root = new_run_folder(spark, "validation_log_append")
    table = AppendTable(spark, f"{root}/validation_log", P.VALIDATION_LOG_SCHEMA)
    run = uuid.uuid4().hex
    processed = kpi.normalize(read_table(spark, tables_dir, KPI_DOCS)).persist()
    table.write_batch(X.suite_result_row("kpi_normalized", kpi_reports.normalized_suite(processed)), f"kpi_normalized-{run}")
    table.write_batch(X.suite_result_row("kpi_typed", kpi_reports.typed_suite(kpi.typed(processed))), f"kpi_typed-{run}")
    processed.unpersist()
    return table.read().drop("batch")


# ---- order feed --------------------------------------------------------------------


def order_items_incremental_load(spark: SparkSession, tables_dir: str, threshold: int = 500) -> DataFrame:
    p = _order_pipeline(spark, tables_dir, "order_items_incremental_load", threshold)
    p.use_staging(table_path(tables_dir, ORDER_ITEMS_STAGING))
    p.incremental()
    return p.staging().select(*ORDER_ITEM_COLUMNS)


def order_items_backfill_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _order_pipeline(spark, tables_dir, "order_items_backfill_rebuild")
    p.use_staging(table_path(tables_dir, ORDER_ITEMS_STAGING))
    candidate, _, _ = p.backfill(P.order_backfill_checks)
    return candidate.select(*ORDER_ITEM_COLUMNS)


def order_hourly_stream_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_streams.hourly_counts(spark, table_path(tables_dir, ORDER_DOCS),
                                       new_run_folder(spark, "order_hourly_stream_counts"))


def order_stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_streams.dedup_versions(spark, table_path(tables_dir, ORDER_DOCS),
                                        new_run_folder(spark, "order_stream_dedup"))


def order_latest_state_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_streams.latest_state(spark, table_path(tables_dir, ORDER_DOCS),
                                      new_run_folder(spark, "order_latest_state_stream"))
