"""Jobs that store what they compute: keyed loads, quarantined documents and logged rule suites.

Each takes a session, a folder of tables and optionally the folder to store its tables in (by
default a fresh one under the shared checkpoint folder). Loads and quarantine tables are written
beside the current version and switched in one step, so readers see the old table or the new
one, and a rerun gives the same table. The given tables are read, never changed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import expectations as X, kpi, kpi_reports, orders
from quayside.plans import kpi_jobs, order_jobs, registry_jobs
from quayside.plans.pipelines import VALIDATION_LOG_SCHEMA
from quayside.session import new_run_folder
from quayside.sources.store import AppendTable, TableStore
from quayside.sources.tables import ETL_REGISTRY, KPI_DOCS, KPI_STAGING, ORDER_DOCS, ORDER_ITEMS_STAGING, read_documents, table_path


def _published(spark: SparkSession, root: str | None, name: str, rows: DataFrame, current: str | None = None) -> DataFrame:
    """Publish ``rows`` as the new version of a table; until then the ``current`` path stays readable under its name."""
    store = TableStore(spark, root or new_run_folder(spark, name))
    if current and store.current_path(name) is None:
        store.register(name, current)
    store.replace(name, rows)
    return store.read(name)


def _logged(spark: SparkSession, root: str | None, suite: str, report: DataFrame) -> DataFrame:
    """Append the run's result row to the validation log and return the report, one row per rule."""
    rules = spark.createDataFrame(report.collect(), report.schema)
    log = AppendTable(spark, f"{root or new_run_folder(spark, suite)}/validation_log", VALIDATION_LOG_SCHEMA)
    log.write_batch(X.suite_result_row(suite, rules), f"{suite}-{uuid.uuid4().hex}")
    return rules


def load_pending_kpis(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Replace KPI staging rows by the pending documents' rows of the same store and date."""
    rows = kpi_jobs.replace_by_key(spark, tables_dir, full=True)
    return _published(spark, root, KPI_STAGING, rows, table_path(tables_dir, KPI_STAGING)).select(*kpi.TYPED_COLUMNS)


def load_pending_order_items(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Replace staged order lines by the pending documents' lines of the same order."""
    rows = order_jobs.replace_by_key(spark, tables_dir)
    return _published(spark, root, ORDER_ITEMS_STAGING, rows, table_path(tables_dir, ORDER_ITEMS_STAGING))


def merge_registry_events(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge trigger events into the pipeline registry."""
    rows = registry_jobs.registry_upsert(spark, tables_dir)
    return _published(spark, root, ETL_REGISTRY, rows, table_path(tables_dir, ETL_REGISTRY))


def quarantine_kpi_docs(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Keep KPI documents that load nothing, with their text and the reason; returns all but the text."""
    rows = kpi_reports.rejected_documents(kpi.parse_envelopes(read_documents(spark, tables_dir, KPI_DOCS)))
    return _published(spark, root, "kpi_quarantine", rows).drop("src")


def quarantine_order_docs(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Keep order documents that cannot be loaded, with their text and the reason; returns all but the text."""
    rows = order_jobs.rejected_documents(orders.parse_orders(read_documents(spark, tables_dir, ORDER_DOCS)))
    return _published(spark, root, "order_quarantine", rows).drop("src")


def check_normalized_kpis(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Check flattened KPI rows and log the result."""
    return _logged(spark, root, "kpi_normalized", kpi_jobs.expectations_normalized(spark, tables_dir))


def check_typed_kpis(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Check typed KPI rows and log the result."""
    return _logged(spark, root, "kpi_typed", kpi_jobs.expectations_typed(spark, tables_dir))


def check_order_lines(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Check order lines and log the result."""
    return _logged(spark, root, "order_lines", order_jobs.expectations(spark, tables_dir))
