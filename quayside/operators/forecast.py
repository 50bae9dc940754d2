"""Short-horizon forecasts from the feeds' history, as grouped DataFrame aggregates.

Both forecasts are seasonal averages, chosen because they are robust on sparse,
restated sheets and need no per-series model fitting:

* store revenue: the mean of the last ``weeks`` values of the same weekday, with the
  spread of those values as a simple interval;
* sku demand: the mean weekly units of the last ``weeks`` calendar weeks before the
  history ends, counting weeks without sales as zero.

Windows are partitioned by (store, weekday) or grouped by (store, sku), so each
partition holds one value per week of history at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quayside.functions.time import week_start_monday


def revenue_forecast(latest: DataFrame, horizon_days: int = 28, weeks: int = 4) -> DataFrame:
    """Daily revenue forecast per store for ``horizon_days`` after its last reported day."""
    rows = latest.where(F.col("gross_revenue").isNotNull()).select(
        "store", "date", "gross_revenue", F.dayofweek("date").alias("wd"))
    recent = Window.partitionBy("store", "wd").orderBy(F.col("date").desc())
    last_weeks = rows.withColumn("__r", F.row_number().over(recent)).where(F.col("__r") <= weeks)
    profile = last_weeks.groupBy("store", "wd").agg(
        F.avg("gross_revenue").alias("forecast_revenue"),
        F.coalesce(F.stddev_samp("gross_revenue"), F.lit(0.0)).alias("spread"),
        F.count(F.lit(1)).alias("basis_days"))
    ends = rows.groupBy("store").agg(F.max("date").alias("last_date"))
    future = ends.select("store", F.explode(F.sequence(F.date_add("last_date", 1),
                                                         F.date_add("last_date", horizon_days))).alias("date"))
    future = future.withColumn("wd", F.dayofweek("date"))
    out = future.join(profile, ["store", "wd"], "left")
    return out.select(
        "store", "date", "forecast_revenue",
        F.greatest(F.col("forecast_revenue") - 2 * F.col("spread"), F.lit(0.0)).alias("lower"),
        (F.col("forecast_revenue") + 2 * F.col("spread")).alias("upper"),
        F.coalesce(F.col("basis_days"), F.lit(0)).cast("bigint").alias("basis_days"))


def weekly_units(lines: DataFrame) -> DataFrame:
    """Units per (store, sku, week starting Monday) from order lines."""
    return (lines.where(F.col("sku").isNotNull() & F.col("order_date").isNotNull())
            .groupBy("store", "sku", week_start_monday(F.col("order_date")).alias("week_start"))
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units")))


def demand_forecast(weekly: DataFrame, horizon_weeks: int = 4, weeks: int = 8) -> DataFrame:
    """Weekly units forecast per (store, sku) for the weeks after the history's last week."""
    last_week = weekly.agg(F.max("week_start")).first()[0]
    if last_week is None:
        return weekly.select("store", "sku", "week_start", F.lit(0.0).alias("forecast_units"),
                             F.lit(0).cast("bigint").alias("active_weeks")).where(F.lit(False))
    recent = weekly.where(F.col("week_start") > F.date_sub(F.lit(last_week), 7 * weeks)).withColumn(
        "last_week", F.lit(last_week))
    base = recent.groupBy("store", "sku", "last_week").agg(
        (F.sum("units") / F.lit(weeks)).alias("forecast_units"),
        F.count(F.lit(1)).alias("active_weeks"))
    steps = F.sequence(F.lit(1), F.lit(horizon_weeks))
    return base.select("store", "sku", F.explode(steps).alias("__k"), "forecast_units", "active_weeks",
                       "last_week").select(
        "store", "sku", F.date_add("last_week", F.col("__k") * 7).alias("week_start"),
        "forecast_units", F.col("active_weeks").cast("bigint").alias("active_weeks"))
