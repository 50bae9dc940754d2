"""Reading the feed's tables from a folder of Parquet tables.

A table folder holds one ``<name>.parquet`` per table. Readers declare nothing beyond
the path: Parquet carries the schema, and Catalyst prunes columns and pushes filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

KPI_DOCS = "kpi_docs"
ORDER_DOCS = "order_docs"
KPI_STAGING = "kpi_staging"
ORDER_ITEMS_STAGING = "order_items_staging"
CURRENT_ORDERS = "current_orders"
ETL_REGISTRY = "etl_registry"
REGISTRY_EVENTS = "registry_events"

RAW_SCHEMA = "file_name string, line_no int, landed_at timestamp, src string"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_documents(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A raw document table as it is stored; its row groups set how many tasks parse it."""
    return read_table(spark, tables_dir, name)
