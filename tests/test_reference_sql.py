"""Batch jobs against independent DuckDB statements of their results.

Each case runs a job over a table folder and compares the multiset of rows with the
reference SQL's rows over the same Parquet files.
"""

from __future__ import annotations

import pytest

from quayside.plans import feed_jobs, kpi_jobs, kpi_sql as K, order_jobs, order_sql as O, order_tables, registry_jobs

from compare import assert_same_rows
from conftest import duck

CASES = [
    ("kpi_normalize", kpi_jobs.normalize, K.NORMALIZED_KPI_ROWS_SQL,
     ("uploaded_at", "store", "date", "day_of_week", "month", "year", "gross_revenue", "shipped_orders", "markup",
      "first_time_buyers", "returning_buyers", "dr_media_budget", "aov", "omnicos", "online_cac")),
    ("kpi_payload_flatten", kpi_jobs.payload_flatten, K.FLATTENED_PAYLOAD_SQL, ("element",)),
    ("kpi_typed_rows", kpi_jobs.typed_rows, K.TYPED_KPI_ROWS_SQL, ("day_of_week", "month", "shipped_orders", "aov")),
    ("rebuilt_staging", kpi_jobs.rebuilt_staging, K.REBUILT_KPI_STAGING_SQL, ()),
    ("kpi_latest_per_day", kpi_jobs.latest_per_day, K.LATEST_KPI_PER_DAY_SQL, ()),
    ("kpi_monthly_rollup", kpi_jobs.monthly_rollup, K.MONTHLY_KPI_ROLLUP_SQL, ()),
    ("kpi_week_over_week", kpi_jobs.week_over_week, K.WEEKLY_KPI_REVENUE_CHANGE_SQL, ()),
    ("kpi_month_to_date", kpi_jobs.month_to_date, K.KPI_MONTH_TO_DATE_SQL, ()),
    ("kpi_missing_days", kpi_jobs.missing_days, K.KPI_MISSING_DAYS_SQL, ()),
    ("kpi_restatements", kpi_jobs.restatements, K.KPI_RESTATEMENTS_SQL, ()),
    ("kpi_late_uploads", kpi_jobs.late_uploads, K.KPI_LATE_UPLOADS_SQL, ()),
    ("kpi_day_of_week_mismatch", kpi_jobs.day_of_week_mismatch, K.KPI_WEEKDAY_MISMATCH_SQL, ()),
    ("kpi_aov_consistency", kpi_jobs.aov_consistency, K.KPI_AOV_MISMATCH_SQL, ()),
    ("kpi_revenue_anomalies", kpi_jobs.revenue_anomalies, K.KPI_REVENUE_ANOMALIES_SQL, ()),
    ("kpi_cast_failures", kpi_jobs.cast_failures, K.KPI_CAST_FAILURES_SQL, ()),
    ("kpi_null_profile", kpi_jobs.null_profile, K.KPI_NULL_PROFILE_SQL, ()),
    ("kpi_rejected_docs", kpi_jobs.rejected_docs, K.KPI_REJECTED_DOCS_SQL, ()),
    ("kpi_settled_cutoff", kpi_jobs.settled_cutoff, K.SETTLED_CUTOFF_SQL, ()),
    ("kpi_settled_rows", kpi_jobs.settled_rows, K.SETTLED_KPI_ROWS_SQL, ()),
    ("kpi_distinct_keys", kpi_jobs.distinct_keys, K.KPI_DISTINCT_KEYS_SQL, ()),
    ("kpi_reconcile_counts", kpi_jobs.reconcile_counts, K.KPI_RECONCILED_COUNTS_SQL, ()),
    ("kpi_backlog_check", kpi_jobs.backlog_check, K.KPI_BACKLOG_SQL, ()),
    ("kpi_delete_by_keys", kpi_jobs.delete_by_keys, K.KPI_ROWS_AFTER_KEY_DELETE_SQL, ()),
    ("kpi_replace_by_key", kpi_jobs.replace_by_key, K.KPI_ROWS_AFTER_KEY_REPLACE_SQL, ()),
    ("order_items_normalize", order_jobs.items_normalize, O.ORDER_LINES_SQL, ()),
    ("order_header_project", order_jobs.header_project, O.ORDER_HEADERS_SQL, ()),
    ("order_latest_upsert", order_jobs.latest_upsert, O.CURRENT_ORDERS_SQL, ()),
    ("order_rejected_docs", order_jobs.rejected_docs, O.ORDER_REJECTS_SQL, ()),
    ("order_daily_store_sales", order_jobs.daily_store_sales, O.DAILY_STORE_SALES_SQL, ()),
    ("order_sku_daily_units", order_jobs.sku_daily_units, O.SKU_DAILY_UNITS_SQL, ()),
    ("order_top_skus_monthly", order_jobs.top_skus_monthly, O.TOP_SKUS_MONTHLY_SQL, ()),
    ("order_status_funnel", order_jobs.status_funnel, O.STATUS_FUNNEL_SQL, ()),
    ("order_cancel_rate", order_jobs.cancel_rate, O.CANCEL_RATE_SQL, ()),
    ("order_late_arrivals", order_jobs.late_arrivals, O.LATE_ARRIVALS_SQL, ()),
    ("order_duplicate_deliveries", order_jobs.duplicate_deliveries, O.DUPLICATE_DELIVERIES_SQL, ()),
    ("order_new_vs_returning", order_jobs.new_vs_returning, O.NEW_VS_RETURNING_SQL, ()),
    ("order_sku_pair_counts", order_jobs.sku_pair_counts, O.PAIR_COUNTS_SQL, ()),
    ("order_expectations", order_jobs.expectations, O.ORDER_LINE_RULES_SQL, ()),
    ("order_items_replace_by_key", order_jobs.replace_by_key, O.ORDER_ITEMS_REPLACED_SQL, ()),
    ("rebuilt_items", order_jobs.rebuilt_items, O.REBUILT_ORDER_ITEMS_SQL, ()),
    ("registry_upsert", registry_jobs.registry_upsert, O.REGISTRY_MERGE_SQL, ()),
    ("registry_rejected_events", registry_jobs.registry_rejected_events, O.REGISTRY_REJECTS_SQL, ()),
    ("kpi_schema_drift", kpi_jobs.schema_drift, K.KPI_UNKNOWN_KEYS_SQL, ()),
    ("kpi_expectations_typed", kpi_jobs.expectations_typed, K.KPI_TYPED_RULES_SQL, ()),
    ("kpi_reconcile_values", kpi_jobs.reconcile_values, K.KPI_SETTLED_DIFFERENCES_SQL, ()),
    ("order_channel_mix", order_jobs.channel_mix, O.CHANNEL_MIX_SQL, ()),
    ("order_customer_cohorts", order_jobs.customer_cohorts, O.CUSTOMER_COHORTS_SQL, ()),
    ("kpi_feed_drain", feed_jobs.kpi_feed_drain, K.KPI_FEED_TICKS_SQL, ()),
    ("order_stream_dedup", feed_jobs.order_stream_dedup, O.ORDER_VERSIONS_SQL, ()),
    ("order_hourly_stream_counts", feed_jobs.order_hourly_stream_counts, O.HOURLY_ORDER_COUNTS_SQL, ()),
    ("kpi_backfill_rebuild", feed_jobs.kpi_backfill_rebuild, K.REBUILT_KPI_STAGING_SQL, ()),
    ("order_status_history", order_jobs.status_history, O.ORDER_STATUS_PERIODS_SQL, ()),
    ("order_customer_rfm", order_jobs.customer_rfm, O.CUSTOMER_SCORES_SQL, ()),
    ("latest_orders", order_tables.latest_orders, O.CURRENT_ORDERS_SQL, ()),
    ("merge_daily_orders", order_tables.merge_daily_orders, O.MERGED_DAILY_ORDERS_SQL, ()),
    ("order_latest_state_stream", feed_jobs.order_latest_state_stream, O.CURRENT_ORDERS_SQL, ()),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql,json_cols", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, request, folder, name, job, sql, json_cols):
    tables_dir = request.getfixturevalue(folder)
    actual = job(spark, tables_dir).collect()
    con = duck(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    expected = [dict(zip(cols, r)) for r in cur.fetchall()]
    assert_same_rows(actual, expected, json_cols)
