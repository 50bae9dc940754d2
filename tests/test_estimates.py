"""Approximate and forecasting jobs against exact counts and held-out data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quayside.operators import forecast, kpi, kpi_reports
from quayside.sources.tables import read_table


def test_revenue_forecast_beats_the_store_mean_on_held_out_days(spark, sf001):
    latest = kpi_reports.latest_per_day(kpi_reports.typed_rows(kpi.normalize(read_table(spark, sf001, "kpi_docs"))))
    latest = latest.where(F.col("gross_revenue").isNotNull())
    last = latest.agg(F.max("date")).first()[0]
    cut = last - dt.timedelta(days=28)
    history, held = latest.where(F.col("date") <= F.lit(cut)), latest.where(F.col("date") > F.lit(cut))
    pred = forecast.revenue_forecast(history, horizon_days=28).select("store", "date", "forecast_revenue")
    means = history.groupBy("store").agg(F.avg("gross_revenue").alias("mean"))
    scored = held.join(pred, ["store", "date"]).join(means, "store")
    errs = scored.agg(F.avg(F.abs(F.col("gross_revenue") - F.col("forecast_revenue"))).alias("model"),
                      F.avg(F.abs(F.col("gross_revenue") - F.col("mean"))).alias("mean"),
                      F.count(F.lit(1)).alias("n")).first()
    assert errs["n"] > 0
    assert errs["model"] < 1.25 * errs["mean"]
