"""Reports over the order feed.

Most reports start from the current version of each order (:func:`orders.latest_versions`).
Per-order measures are folded out of the typed ``lines`` array with higher-order
functions, so no report explodes lines unless it groups by sku. Money is summed as
decimals and converted to double last, so totals do not depend on summation order.
Grouping keys such as (store, day) are skewed (one store sends about a tenth of the
documents); partial aggregation collapses each map task's rows per key before the
shuffle, so a hot key costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quayside.functions.json import field
from quayside.functions import values as V
from quayside.functions.time import month_start, utc_date
from quayside.operators.orders import LINE_TYPE

LOST = ["cancelled", "refunded"]
MONEY = "decimal(38,6)"


def _lines(c: str = "lines") -> Column:
    return F.coalesce(F.col(c), F.array().cast(LINE_TYPE))


def order_units() -> Column:
    """Sum of non-null quantities of an order's lines (0 when none)."""
    return F.aggregate(_lines(), F.lit(0).cast("bigint"),
                       lambda acc, ln: acc + F.coalesce(ln["quantity"], F.lit(0).cast("bigint")))


def order_revenue(zero_when_empty: bool = True) -> Column:
    """Sum of quantity times unit price over lines where both are present, as a decimal."""
    def step(acc, ln):
        amount = ln["quantity"].cast(MONEY) * ln["unit_price"].cast(MONEY)
        return acc + F.coalesce(amount.cast(MONEY), F.lit(0).cast(MONEY))
    total = F.aggregate(_lines(), F.lit(0).cast(MONEY), step)
    if zero_when_empty:
        return total
    priced = F.exists(_lines(), lambda ln: ln["quantity"].isNotNull() & ln["unit_price"].isNotNull())
    return F.when(priced, total)


def not_status(statuses: list[str]) -> Column:
    return F.col("status").isNull() | ~F.col("status").isin(statuses)


def daily_store_sales(latest: DataFrame) -> DataFrame:
    rows = latest.where(F.col("order_date").isNotNull() & not_status(LOST)).select(
        "store", "order_date", order_units().alias("units"), order_revenue().alias("revenue"))
    return (rows.groupBy("store", "order_date")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("units").cast("bigint").alias("units"),
                 F.sum("revenue").cast("double").alias("revenue")))


def sku_lines(latest: DataFrame, exclude: list[str]) -> DataFrame:
    kept = latest.where(F.col("order_date").isNotNull() & not_status(exclude))
    return (kept.select("order_number", "order_date", F.inline(F.col("lines")))
            .where(F.col("sku").isNotNull()))


def sku_daily_units(latest: DataFrame) -> DataFrame:
    """Units, orders and lines per (sku, day); orders are counted after a per-order fold."""
    lines = sku_lines(latest, ["cancelled"])
    per_order = lines.groupBy("sku", "order_date", "order_number").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"), F.count(F.lit(1)).alias("lines"))
    return per_order.groupBy("sku", "order_date").agg(
        F.sum("units").cast("bigint").alias("units"), F.count(F.lit(1)).alias("orders"),
        F.sum("lines").cast("bigint").alias("lines"))


def top_skus_monthly(daily: DataFrame, k: int = 10) -> DataFrame:
    """The k skus with most units per month; ties by sku text. The rank filter becomes a
    per-partition top-k before the shuffle, so each month ships at most k rows per task."""
    monthly = daily.groupBy(month_start(F.col("order_date")).alias("month"), "sku").agg(
        F.sum("units").cast("bigint").alias("units"))
    w = Window.partitionBy("month").orderBy(F.col("units").desc(), F.col("sku").asc())
    return (monthly.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("month", F.col("rank").cast("int").alias("rank"), "sku", "units"))


def status_funnel(latest: DataFrame) -> DataFrame:
    return (latest.where(F.col("order_date").isNotNull())
            .groupBy("store", month_start(F.col("order_date")).alias("month"), "status")
            .agg(F.count(F.lit(1)).alias("orders")))


def cancel_rate(latest: DataFrame) -> DataFrame:
    rows = latest.where(F.col("store").isNotNull() & F.col("order_date").isNotNull())
    agg = rows.groupBy("store", month_start(F.col("order_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("status").isin(LOST)).alias("lost"))
    return agg.withColumn("lost_rate", F.col("lost") / F.col("orders"))


def channel_mix(latest: DataFrame) -> DataFrame:
    rows = latest.where(F.col("order_date").isNotNull() & not_status(LOST)).select(
        month_start(F.col("order_date")).alias("month"), "channel", order_revenue().alias("revenue"))
    agg = rows.groupBy("month", "channel").agg(F.count(F.lit(1)).alias("orders"),
                                              F.sum("revenue").cast("double").alias("revenue"))
    month_total = F.sum("orders").over(Window.partitionBy("month"))
    return agg.withColumn("order_share", F.col("orders") / month_total)


def late_arrivals(headers: DataFrame, hours: int = 24) -> DataFrame:
    """Documents that landed more than ``hours`` after their update time, per store and landing day."""
    rows = headers.where(F.col("updated_at").isNotNull())
    lag_us = F.unix_micros("landed_at") - F.unix_micros("updated_at")
    late = rows.select("store", utc_date(F.col("landed_at")).alias("landed_day"), lag_us.alias("lag_us")).where(
        F.col("lag_us") > F.lit(hours * 3_600_000_000))
    return late.groupBy("store", "landed_day").agg(
        F.count(F.lit(1)).alias("late_docs"),
        F.floor(F.max("lag_us") / F.lit(3_600_000_000)).cast("bigint").alias("max_lag_hours"))


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Groups of raw rows identical in every column, with their size.

    The first pass groups on the metadata and a 64-bit hash of the text, so the
    shuffle carries fixed-size rows; only rows of candidate groups are then compared
    on the full text, which keeps the result exact under hash collisions.
    """
    meta = ["file_name", "line_no", "landed_at"]
    hashed = raw.select(*meta, F.xxhash64("src").alias("__h"), F.length("src").alias("__len"))
    candidates = (hashed.groupBy(*meta, "__h", "__len").agg(F.count(F.lit(1)).alias("__n"))
                  .where(F.col("__n") > 1).drop("__n"))
    rows = raw.select(*meta, "src", F.xxhash64("src").alias("__h"), F.length("src").alias("__len"))
    suspects = rows.join(candidates, [*meta, "__h", "__len"], "left_semi")
    exact = suspects.groupBy(*meta, "src").agg(F.count(F.lit(1)).alias("copies"))
    return exact.where(F.col("copies") > 1).select(*meta, "copies")


def buyer_orders(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("order_date").isNotNull() & F.col("store").isNotNull()
                        & F.col("customer_id").isNotNull() & not_status(["cancelled"]))


def new_vs_returning(latest: DataFrame) -> DataFrame:
    """First-time and returning buyers per store and day from each customer's first order."""
    orders = buyer_orders(latest).select("customer_id", "store", "order_date", "order_number")
    first = orders.groupBy("customer_id").agg(F.min(F.struct("order_date", "order_number")).alias("f"))
    tagged = orders.join(first, "customer_id").select(
        "store", "order_date", "customer_id",
        ((F.col("f.order_date") == F.col("order_date")) & (F.col("f.order_number") == F.col("order_number")))
        .alias("is_first"))
    per_customer = tagged.groupBy("store", "order_date", "customer_id").agg(F.max("is_first").alias("first"))
    return per_customer.groupBy("store", "order_date").agg(
        F.count_if(F.col("first")).alias("first_time_buyers"),
        F.count_if(~F.col("first")).alias("returning_buyers"))


def customer_cohorts(latest: DataFrame) -> DataFrame:
    """Customers per month of first order, and how many order again k months later."""
    months = (buyer_orders(latest).select("customer_id", month_start(F.col("order_date")).alias("m"))
              .distinct())
    first = months.groupBy("customer_id").agg(F.min("m").alias("cohort"))
    activity = months.join(first, "customer_id").select(
        "cohort", F.months_between("m", "cohort").cast("int").alias("months_after"))
    counts = activity.groupBy("cohort", "months_after").agg(F.count(F.lit(1)).alias("customers"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort").select("cohort", "months_after", "customers", "cohort_size")


def customers_of_documents(parsed: DataFrame) -> DataFrame:
    """Every valid document's (store, month, customer_id), all versions and repeats included."""
    doc = F.col("doc")
    rows = parsed.where("is_object").select(
        V.as_text(field(doc, "store")).alias("store"),
        month_start(V.as_iso_date(field(doc, "date"))).alias("month"),
        V.as_text(field(doc, "customer_id")).alias("customer_id"))
    return rows.where(F.col("store").isNotNull() & F.col("month").isNotNull() & F.col("customer_id").isNotNull())


def status_periods(versions: DataFrame) -> DataFrame:
    """When each status of an order held, from all its versions (``order_number``, ``updated_at``, ``status``, ``landed_at``, ``src``).

    Of versions with the same ``updated_at`` the last to land counts, then the greatest ``src``.
    Neighbours with the same status, null included, form one period; the last has no end.
    """
    in_order = Window.partitionBy("order_number").orderBy("updated_at")
    one_each = versions.groupBy("order_number", "updated_at").agg(F.max(F.struct("landed_at", "src", "status")).alias("last"))
    marked = one_each.select("order_number", "updated_at", F.col("last.status").alias("status"), F.lag("last").over(in_order).alias("before"))
    starts = marked.where(F.col("before").isNull() | ~F.col("before.status").eqNullSafe(F.col("status")))
    return starts.select("order_number", F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(in_order).alias("valid_to"), "status")


def customer_values(latest: DataFrame) -> DataFrame:
    """Last order date, number of orders and revenue of each customer; lost orders don't count.

    Each line's amount is rounded to cents; lines without quantity or price are skipped.
    """
    cents = "decimal(38,2)"
    amount = lambda line: F.coalesce(F.round(line["quantity"].cast("decimal(20,0)") * line["unit_price"].cast("decimal(17,6)"), 2).cast(cents), F.lit(0).cast(cents))
    revenue = F.aggregate(_lines(), F.lit(0).cast(cents), lambda total, line: (total + amount(line)).cast(cents))
    kept = latest.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull() & not_status(LOST))
    return kept.select("customer_id", "order_date", revenue.alias("revenue")).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"), F.count("*").alias("orders"), F.sum("revenue").cast(cents).alias("revenue"))


def score_cuts(rows: DataFrame, column: str, scores: int = 5, slices: int = 200) -> list:
    """The smallest value of ``column`` for each score above 1, where equal shares of rows lie between scores.

    A value with ``w`` smaller ones among ``n`` rows scores ``1 + floor(scores * w / n)``. Distinct values are
    counted in ``slices`` ranges of similar size side by side, so no task has to sort all of them.
    """
    counts = rows.groupBy(column).agg(F.count("*").alias("n")).withColumn("number", F.col(column).cast("timestamp").cast("double") if dict(rows.dtypes)[column] == "date" else F.col(column).cast("double")).persist()
    try:
        borders = sorted(set(counts.approxQuantile("number", [i / slices for i in range(1, slices)], 0.2 / slices)))
        ranged = counts.withColumn("slice", F.size(F.filter(F.array(*map(F.lit, borders)), lambda b: b < F.col("number"))) if borders else F.lit(0))
        sizes = {r[0]: r[1] for r in ranged.groupBy("slice").agg(F.sum("n")).collect()}
        total, before, smaller = sum(sizes.values()), {}, 0
        for part in sorted(sizes):
            before[part], smaller = smaller, smaller + sizes[part]
        if not total:
            return [None] * (scores - 1)
        earlier = F.element_at(F.create_map(*[F.lit(x).cast("bigint") for pair in before.items() for x in pair]), F.col("slice").cast("bigint"))
        within = F.coalesce(F.sum("n").over(Window.partitionBy("slice").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        ranked = ranged.withColumn("smaller", earlier + within).withColumn("score", F.expr(f"1 + ({scores} * smaller) div {total}"))
        return list(ranked.agg(*[F.min(F.when(F.col("score") >= s, F.col(column))) for s in range(2, scores + 1)]).first())
    finally:
        counts.unpersist()


def customer_scores(values: DataFrame) -> DataFrame:
    """``values`` of customers with scores from 1 to 5 for recency, frequency and money; equal values score equally."""
    scored = values
    for name, column in (("recency", "last_order_date"), ("frequency", "orders"), ("monetary", "revenue")):
        reached = [F.coalesce((F.col(column) >= F.lit(cut)).cast("int"), F.lit(0)) for cut in score_cuts(values, column)]
        scored = scored.withColumn(f"{name}_score", (F.lit(1) + sum(reached)).cast("int"))
    return scored
