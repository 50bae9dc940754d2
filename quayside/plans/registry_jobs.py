"""Jobs over the pipeline registry and its trigger events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.json import is_json_object, parse_document
from quayside.operators import keyed
from quayside.plans import kpi_jobs
from quayside.sources.tables import ETL_REGISTRY, REGISTRY_EVENTS, read_table

DEFAULT_PIPELINE = "spreadsheet_targets"


def winning_events(events: DataFrame) -> DataFrame:
    """One event per pipeline name: the latest ``sent_at``, then the greatest input text."""
    named = events.where(F.col("etl_name").isNotNull())
    return keyed.latest_by_key(named, ["etl_name"], ["sent_at", "input"], [])


def merge_events(registry: DataFrame, events: DataFrame) -> DataFrame:
    """The registry after merging events: matched names take the winning input and send
    time, unknown names are inserted, others are unchanged."""
    src = winning_events(events).withColumnRenamed("sent_at", "updated_at")
    return keyed.merge_upsert(registry.select("etl_name", "input", "updated_at"), src, ["etl_name"],
                              {"input": "input", "updated_at": "updated_at"})


def registry_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_events(read_table(spark, tables_dir, ETL_REGISTRY), read_table(spark, tables_dir, REGISTRY_EVENTS))


def rejected_events(events: DataFrame) -> DataFrame:
    valid_input = is_json_object(parse_document(F.col("input")))
    reason = (F.when(F.col("etl_name").isNull(), F.lit("no_name"))
              .when(F.col("input").isNull() | ~valid_input, F.lit("bad_input")))
    return events.select("etl_name", "sent_at", reason.alias("reason")).where(F.col("reason").isNotNull())


def registry_rejected_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejected_events(read_table(spark, tables_dir, REGISTRY_EVENTS))


def gated_lookup(registry: DataFrame, over_threshold: bool, etl_name: str) -> DataFrame:
    """The registry row of ``etl_name`` when the backlog gate is open; at most one row."""
    rows = registry.where((F.col("etl_name") == F.lit(etl_name)) & F.lit(bool(over_threshold)))
    return rows.select("etl_name", "input").limit(1)


def registry_gated_lookup(spark: SparkSession, tables_dir: str, etl_name: str = DEFAULT_PIPELINE) -> DataFrame:
    gate = kpi_jobs.backlog_check(spark, tables_dir).first()["over_threshold"]
    return gated_lookup(read_table(spark, tables_dir, ETL_REGISTRY), gate, etl_name)
