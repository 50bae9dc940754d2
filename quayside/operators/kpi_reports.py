"""Reports, rule suites and quality profiles over the KPI feed.

Inputs are the DataFrames of :mod:`quayside.operators.kpi`: ``processed`` (VARIANT
columns, one row per payload element) and ``typed`` (the casting step's columns).
Every report is grouped on (store, day) or coarser keys, so the shuffles carry
pre-aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions import values as V
from quayside.functions.json import array_field, field, object_keys
from quayside.functions.time import english_weekday, month_start, utc_date, week_start_monday
from quayside.operators import expectations as X
from quayside.operators import kpi
from quayside.operators.keyed import latest_by_key

TYPED_ROW_COLUMNS = ["store", "uploaded_at", "date", "day_of_week", "month", "year", "gross_revenue",
                     "shipped_orders", "markup", "aov"]


def typed_rows(processed: DataFrame) -> DataFrame:
    """The casting step's report columns, one row per processed row."""
    return kpi.typed(processed).select(*TYPED_ROW_COLUMNS)


def latest_per_day(typed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Latest upload of each (store, date); ties go to the greater revenue, then markup.

    ``versions`` counts distinct upload times seen for the key.
    """
    rows = typed.where(F.col("store").isNotNull() & F.col("date").isNotNull() & F.col("uploaded_at").isNotNull())
    best = latest_by_key(rows, ["store", "date"], ["uploaded_at", "gross_revenue", "markup"], list(extra))
    versions = rows.groupBy("store", "date").agg(F.count_distinct("uploaded_at").alias("versions"))
    return best.join(versions, ["store", "date"]).select(
        "store", "date", "uploaded_at", "gross_revenue", "markup", *extra, "versions")


def monthly_rollup(latest: DataFrame) -> DataFrame:
    return (latest.groupBy("store", month_start(F.col("date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("days"), F.sum("gross_revenue").alias("revenue"),
                 F.count("gross_revenue").alias("revenue_days"), F.avg("markup").alias("avg_markup")))


def week_over_week(latest: DataFrame) -> DataFrame:
    """Weekly revenue per store against the week seven days earlier (a keyed self-join)."""
    weekly = (latest.where(F.col("gross_revenue").isNotNull())
              .groupBy("store", week_start_monday(F.col("date")).alias("week_start"))
              .agg(F.sum("gross_revenue").alias("revenue")))
    prev = weekly.select("store", F.date_add("week_start", 7).alias("week_start"),
                         F.col("revenue").alias("prev_revenue"))
    out = weekly.join(prev, ["store", "week_start"], "left")
    ratio = F.when(F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
                   F.col("revenue") / F.col("prev_revenue") - 1)
    return out.select("store", "week_start", "revenue", "prev_revenue", ratio.alias("change_ratio"))


def month_to_date(latest: DataFrame) -> DataFrame:
    """Running revenue within each store-month; the window partitions hold at most 31 rows."""
    from pyspark.sql.window import Window
    w = (Window.partitionBy("store", month_start(F.col("date"))).orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return latest.select("store", "date", F.col("gross_revenue").alias("revenue"),
                         F.coalesce(F.sum("gross_revenue").over(w), F.lit(0.0)).alias("mtd_revenue"))


def missing_days(typed: DataFrame) -> DataFrame:
    """Calendar days without a row inside each store's first-to-last reported span."""
    rows = typed.where(F.col("store").isNotNull() & F.col("date").isNotNull()).select("store", "date")
    spans = rows.groupBy("store").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar = spans.select("store", F.explode(F.sequence("lo", "hi")).alias("date"))
    return calendar.join(rows.distinct(), ["store", "date"], "left_anti")


def restatements(typed: DataFrame) -> DataFrame:
    """Store-days whose first and latest uploaded revenue differ."""
    rows = typed.where(F.col("store").isNotNull() & F.col("date").isNotNull()
                       & F.col("uploaded_at").isNotNull() & F.col("gross_revenue").isNotNull())
    agg = rows.groupBy("store", "date").agg(
        F.min(F.struct("uploaded_at", "gross_revenue")).alias("f"),
        F.max(F.struct("uploaded_at", "gross_revenue")).alias("l"))
    return (agg.where(F.col("f.gross_revenue") != F.col("l.gross_revenue"))
            .select("store", "date", F.col("f.uploaded_at").alias("first_uploaded_at"),
                    F.col("f.gross_revenue").alias("first_revenue"),
                    F.col("l.uploaded_at").alias("latest_uploaded_at"),
                    F.col("l.gross_revenue").alias("latest_revenue")))


def late_uploads(typed: DataFrame, days: int = 35) -> DataFrame:
    rows = typed.where(F.col("store").isNotNull() & F.col("date").isNotNull() & F.col("uploaded_at").isNotNull())
    lag = F.datediff(utc_date(F.col("uploaded_at")), F.col("date"))
    late = rows.select("store", month_start(F.col("date")).alias("month"), lag.alias("lag")).where(F.col("lag") > days)
    return late.groupBy("store", "month").agg(F.count(F.lit(1)).alias("late_rows"),
                                              F.max("lag").cast("int").alias("max_lag_days"))


def day_of_week_mismatch(processed: DataFrame) -> DataFrame:
    """Rows whose sent weekday string differs, exactly, from the calendar weekday of their date."""
    rows = V.apply_rules(processed, (), ["store", "date", "day_of_week"], [
        ("store", "store", V.as_text), ("date", "date", V.as_iso_date), ("sent", "day_of_week", V.string_value)])
    rows = rows.where(F.col("date").isNotNull() & F.col("sent").isNotNull())
    expected = english_weekday(F.col("date"))
    return rows.where(F.col("sent") != expected).select(
        "store", "date", F.col("sent").alias("day_of_week_sent"), expected.alias("expected"))


def aov_consistency(processed: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Rows where average order value is not gross revenue over shipped orders."""
    rows = V.apply_rules(processed, (), ["store", "date", "gross_revenue", "shipped_orders", "aov"], [
        ("store", "store", V.as_text), ("date", "date", V.as_iso_date),
        ("gross_revenue", "gross_revenue", V.as_double), ("shipped_orders", "shipped_orders", V.as_double),
        ("aov", "aov", V.as_double)])
    bad = (F.col("gross_revenue").isNotNull() & F.col("aov").isNotNull() & F.col("shipped_orders").isNotNull()
           & (F.col("shipped_orders") > 0)
           & (F.abs(F.col("aov") - F.col("gross_revenue") / F.col("shipped_orders")) > tolerance))
    return rows.where(bad)


def revenue_anomalies(latest: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Robust z-scores per (store, weekday): median and median absolute deviation.

    Each (store, weekday) group holds one value per week of the store's history, so
    the exact medians keep a bounded buffer per group.
    """
    rows = latest.where(F.col("gross_revenue").isNotNull()).select(
        "store", "date", "gross_revenue", F.dayofweek("date").alias("wd"))
    med = rows.groupBy("store", "wd").agg(F.median("gross_revenue").alias("m"))
    dev = rows.join(med, ["store", "wd"]).withColumn("absdev", F.abs(F.col("gross_revenue") - F.col("m")))
    mad = dev.groupBy("store", "wd").agg(F.median("absdev").alias("d"))
    scored = dev.join(mad, ["store", "wd"])
    return (scored.where((F.col("d") > 0) & (F.col("absdev") > F.lit(threshold) * F.col("d")))
            .select("store", "date", "gross_revenue", F.col("m").alias("median_revenue"),
                    ((F.col("gross_revenue") - F.col("m")) / F.col("d")).alias("score")))


# ---- rule suites -------------------------------------------------------------------


def normalized_suite(processed: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Extract-stage rules on processed rows (values as sent)."""
    c = F.col
    rows = V.apply_rules(processed, per, ["store", "uploaded_at", "date", "gross_revenue", "year"], [
        ("date_present", "date", V.is_present), ("store_present", "store", V.is_present),
        ("uploaded_at_present", "uploaded_at", V.is_present),
        ("revenue_present", "gross_revenue", V.is_present), ("revenue", "gross_revenue", V.as_double),
        ("year_present", "year", V.is_present), ("year", "year", V.as_rounded_integer),
        ("__store", "store", V.json_text), ("__date", "date", V.json_text), ("__ts", "uploaded_at", V.json_text)])
    rules = [
        X.RowRule("date_not_null", c("date_present")),
        X.RowRule("store_not_null", c("store_present")),
        X.RowRule("uploaded_at_not_null", c("uploaded_at_present")),
        X.RowRule("revenue_castable", ~c("revenue_present") | c("revenue").isNotNull()),
        X.RowRule("year_castable", ~c("year_present") | c("year").isNotNull()),
        X.UniqueRule("key_unique", ("__store", "__date", "__ts")),
    ]
    return X.run_suite(rows, rules, per)


def typed_suite(typed: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Transform-stage rules on typed rows."""
    c = F.col
    rules = [
        X.not_null("date_not_null", c("date")),
        X.not_null("uploaded_at_not_null", c("uploaded_at")),
        X.in_range("revenue_not_negative", c("gross_revenue"), low=0),
        X.in_range("markup_range", c("markup"), low=0, high=10),
        X.RowRule("year_matches_date", c("year").isNull() | c("date").isNull() | (c("year") == F.year("date"))),
        X.RowRule("date_before_upload", c("date").isNull() | c("uploaded_at").isNull()
                  | (c("date") <= utc_date(c("uploaded_at")))),
    ]
    return X.run_suite(typed, rules, per)


# ---- quality profiles --------------------------------------------------------------


def rejected_documents(envelopes: DataFrame) -> DataFrame:
    """Documents that load nothing, with the first reason that applies and their text."""
    doc = F.col("doc")
    payload = array_field(doc, "payload")
    readable_dates = F.aggregate(
        F.coalesce(payload, F.array().cast("array<variant>")), F.lit(0),
        lambda acc, e: acc + F.when(V.as_iso_date(field(e, "Date")).isNotNull(), 1).otherwise(0))
    reason = (F.when(~F.col("is_object"), F.lit("malformed"))
              .when(payload.isNull() | (F.size(payload) == 0), F.lit("no_payload"))
              .when(~V.is_present(field(doc, "store")), F.lit("no_store"))
              .when(readable_dates == 0, F.lit("no_valid_rows")))
    return (envelopes.select("file_name", "line_no", "landed_at", "src", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def cast_failures(processed: DataFrame) -> DataFrame:
    """Per cast column: values present in the upload and those the cast turns into NULL."""
    c = F.col
    casts = [("uploaded_at", V.as_utc_timestamp), ("date", V.as_iso_date), ("year", V.as_rounded_integer),
             ("gross_revenue", V.as_double), ("markup", V.as_double)]
    rows = V.apply_rules(processed, (), [n for n, _ in casts],
                         [o for n, rule in casts for o in ((f"p_{n}", n, V.is_present), (f"c_{n}", n, rule))])
    aggs = []
    for name, _ in casts:
        aggs.append(F.count_if(c(f"p_{name}")).alias(f"p_{name}"))
        aggs.append(F.count_if(c(f"p_{name}") & c(f"c_{name}").isNull()).alias(f"f_{name}"))
    counts = rows.agg(*aggs)
    entries = [F.struct(F.lit(n).alias("column_name"), F.col(f"p_{n}").alias("present"),
                        F.col(f"f_{n}").alias("failed")) for n, _ in casts]
    return counts.select(F.inline(F.array(*entries)))


def elements_of_valid(envelopes: DataFrame) -> DataFrame:
    return kpi.payload_elements(envelopes, keep=())


def schema_drift(elements: DataFrame) -> DataFrame:
    """Payload keys outside the sheet's fields, with their counts and case-folded match."""
    keys = elements.select(F.explode(object_keys(F.col("element"))).alias("key_name"))
    unknown = keys.where(~F.col("key_name").isin(kpi.SHEET_KEYS))
    counts = unknown.groupBy("key_name").agg(F.count(F.lit(1)).alias("elements"))
    variant_of = F.lit(None).cast("string")
    for k in reversed(kpi.SHEET_KEYS):
        variant_of = F.when(F.lower(F.col("key_name")) == F.lit(k.lower()), F.lit(k)).otherwise(variant_of)
    return counts.select("key_name", "elements", variant_of.alias("case_variant_of"))


def null_profile(elements: DataFrame) -> DataFrame:
    """Per sheet field: elements missing it, holding JSON null, holding a value, holding text."""
    looked_up = elements.select(*[field(F.col("element"), k).alias(f"k{i}") for i, k in enumerate(kpi.SHEET_KEYS)])
    names = [f"k{i}" for i in range(len(kpi.SHEET_KEYS))]
    flags = V.apply_rules(looked_up, (), names, [o for n in names for o in (
        (f"m_{n}", n, lambda v, t: v.isNull()), (f"p_{n}", n, V.is_present), (f"t_{n}", n, V.is_text))])
    aggs = []
    for i, n in enumerate(names):
        aggs += [F.count_if(F.col(f"m_{n}")).alias(f"m{i}"),
                 F.count_if(~F.col(f"m_{n}") & ~F.col(f"p_{n}")).alias(f"n{i}"),
                 F.count_if(F.col(f"p_{n}")).alias(f"p{i}"), F.count_if(F.col(f"t_{n}")).alias(f"t{i}")]
    counts = flags.agg(*aggs)
    entries = [F.struct(F.lit(k).alias("key_name"), F.col(f"m{i}").alias("missing"), F.col(f"n{i}").alias("json_null"),
                        F.col(f"p{i}").alias("present"), F.col(f"t{i}").alias("text_values"))
               for i, k in enumerate(kpi.SHEET_KEYS)]
    return counts.select(F.inline(F.array(*entries)))
