"""Batch jobs over the KPI feed. Each takes a session and a folder of tables.

The jobs read ``kpi_docs`` (raw documents) and, where they compare or load, the
current ``kpi_staging`` table. They return lazy DataFrames; nothing runs until the
caller acts on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import keyed, kpi, kpi_reports as R, reconcile as RC
from quayside.operators.forecast import revenue_forecast
from quayside.sources.tables import KPI_DOCS, KPI_STAGING, read_documents, read_table

DEFAULT_THRESHOLD = 500


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_documents(spark, tables_dir, KPI_DOCS)


def _processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi.normalize(_raw(spark, tables_dir))


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.typed_rows(_processed(spark, tables_dir))


def _latest(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return R.latest_per_day(_typed(spark, tables_dir), extra)


def normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed history as JSON text: one row per payload element, 15 columns."""
    return kpi.as_json_text(_processed(spark, tables_dir))


def payload_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payload element with its document's position and 0-based index."""
    env = kpi.parse_envelopes(_raw(spark, tables_dir))
    el = kpi.payload_elements(env)
    return el.select("file_name", "line_no", "landed_at", F.col("pos").cast("int").alias("pos"),
                     F.to_json("element").alias("element"))


def typed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed(spark, tables_dir)


def rebuilt_staging(spark: SparkSession, tables_dir: str, full: bool = False) -> DataFrame:
    """Typed staging from all raw documents, every upload kept; keyless rows rejected."""
    rows = kpi.staging_from_raw(_raw(spark, tables_dir))
    return rows if full else rows.select(*kpi.TYPED_COLUMNS)


def latest_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _latest(spark, tables_dir)


def monthly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.monthly_rollup(_latest(spark, tables_dir))


def week_over_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.week_over_week(_latest(spark, tables_dir))


def month_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.month_to_date(_latest(spark, tables_dir))


def missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.missing_days(_typed(spark, tables_dir))


def restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.restatements(_typed(spark, tables_dir))


def late_uploads(spark: SparkSession, tables_dir: str, days: int = 35) -> DataFrame:
    return R.late_uploads(_typed(spark, tables_dir), days)


def day_of_week_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.day_of_week_mismatch(_processed(spark, tables_dir))


def aov_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.aov_consistency(_processed(spark, tables_dir))


def revenue_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.revenue_anomalies(_latest(spark, tables_dir))


def revenue_forecast_28d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next 28 days of revenue per store, from same-weekday averages."""
    return revenue_forecast(_latest(spark, tables_dir), horizon_days=28)


def expectations_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.normalized_suite(_processed(spark, tables_dir))


def expectations_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.typed_suite(_typed(spark, tables_dir))


def rejected_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rejected_documents(kpi.parse_envelopes(_raw(spark, tables_dir))).drop("src")


def cast_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.cast_failures(_processed(spark, tables_dir))


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.schema_drift(R.elements_of_valid(kpi.parse_envelopes(_raw(spark, tables_dir))))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.null_profile(R.elements_of_valid(kpi.parse_envelopes(_raw(spark, tables_dir))))


# ---- staging checks and keyed loads ------------------------------------------------


def _staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, KPI_STAGING)


def settled_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RC.settled_cutoff(_staging(spark, tables_dir))


def settled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    staging = _staging(spark, tables_dir)
    return RC.settled_filter(staging, RC.cutoff_value(staging)).select("store", "uploaded_at", "date", "gross_revenue")


def distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RC.distinct_key_count(_staging(spark, tables_dir), kpi.STAGING_KEY)


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = _staging(spark, tables_dir)
    return RC.reconcile_counts(current, rebuilt_staging(spark, tables_dir), kpi.STAGING_KEY,
                               RC.cutoff_value(current))


def _comparable_rebuild(current: DataFrame, rebuilt: DataFrame) -> DataFrame:
    return RC.restrict_to_current(rebuilt, current, ["store", "date", "uploaded_at"])


def reconcile_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = _staging(spark, tables_dir)
    rebuilt = _comparable_rebuild(current, rebuilt_staging(spark, tables_dir))
    return RC.reconcile_measure(current, rebuilt, "gross_revenue", RC.cutoff_value(current))


def reconcile_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = _staging(spark, tables_dir)
    rebuilt = _comparable_rebuild(current, rebuilt_staging(spark, tables_dir))
    return RC.reconcile_values(current, rebuilt, kpi.TYPED_COLUMNS, RC.cutoff_value(current))


def _pending_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw documents landed after the latest upload in staging (all of them when it is empty)."""
    staging = _staging(spark, tables_dir)
    last = staging.agg(F.max("uploaded_at")).first()[0]
    raw = _raw(spark, tables_dir)
    return raw if last is None else raw.where(F.col("landed_at") > F.lit(last))


def backlog_check(spark: SparkSession, tables_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    pending = _pending_raw(spark, tables_dir).agg(F.count(F.lit(1)).alias("pending"))
    return pending.withColumn("over_threshold", F.col("pending") > F.lit(threshold))


def pending_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pending documents' keyable typed rows (15 staging columns)."""
    return kpi.staging_from_raw(_pending_raw(spark, tables_dir))


def delete_by_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.delete_by_keys(_staging(spark, tables_dir), pending_batch(spark, tables_dir), kpi.STAGING_KEY)


def replace_by_key(spark: SparkSession, tables_dir: str, full: bool = False) -> DataFrame:
    staging = _staging(spark, tables_dir).select(*kpi.STAGING_COLUMNS)
    out = keyed.replace_by_key(staging, pending_batch(spark, tables_dir), kpi.STAGING_KEY)
    return out if full else out.select(*kpi.TYPED_COLUMNS)
