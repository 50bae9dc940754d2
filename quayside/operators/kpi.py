"""The KPI-sheet feed: envelopes of daily store KPIs, flattened, typed and keyed.

A raw row holds one document ``{"ts_sent": ..., "store": ..., "payload": [...]}``.
Each payload element is one store-day. The pipeline is

    raw -> parse -> flatten payload -> project 13 sheet fields   (processed history)
        -> cast five columns, pass nine through                 (typed staging rows)

Processed history keeps every value as sent (VARIANT, JSON text on output), typed
staging applies the reading rules of :mod:`quayside.functions.values`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions import values as V
from quayside.functions.json import field, is_json_object, loose_field, object_members, parse_document
from quayside.operators.flatten import lateral_flatten, project_fields

RAW_COLUMNS = ["file_name", "line_no", "landed_at", "src"]

# Sheet keys in the order the sheets send them, with the processed column name of each.
SHEET_FIELDS = [
    ("Date", "date"),
    ("Day of week", "day_of_week"),
    ("Month", "month"),
    ("Year", "year"),
    ("Gross Revenue", "gross_revenue"),
    ("Shipped Orders", "shipped_orders"),
    ("Markup", "markup"),
    ("First-time Buyers", "first_time_buyers"),
    ("Returning Buyers", "returning_buyers"),
    ("DR Media Budget", "dr_media_budget"),
    ("AOV", "aov"),
    ("OmniCOS", "omnicos"),
    ("Online CAC", "online_cac"),
]
SHEET_KEYS = [k for k, _ in SHEET_FIELDS]
FIELD_NAMES = [n for _, n in SHEET_FIELDS]
PROCESSED_COLUMNS = ["uploaded_at", "store"] + FIELD_NAMES

# Staging: the key and the five cast columns; the other fields stay JSON text.
TYPED_COLUMNS = ["store", "uploaded_at", "date", "year", "gross_revenue", "markup"]
PASSED_THROUGH = ["day_of_week", "month", "shipped_orders", "first_time_buyers", "returning_buyers",
                  "dr_media_budget", "aov", "omnicos", "online_cac"]
STAGING_COLUMNS = ["store", "uploaded_at", "date", "day_of_week", "month", "year", "gross_revenue",
                   "shipped_orders", "markup", "first_time_buyers", "returning_buyers",
                   "dr_media_budget", "aov", "omnicos", "online_cac"]
STAGING_KEY = ["store", "date"]


def parse_envelopes(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``doc`` (VARIANT, NULL when malformed) and ``is_object``."""
    doc = parse_document(F.col("src"))
    return raw.withColumn("doc", doc).withColumn("is_object", is_json_object(F.col("doc")))


def payload_elements(envelopes: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no", "landed_at")
                     ) -> DataFrame:
    """Inner flatten of ``payload``: one row per element with its 0-based ``pos``.

    A document that is not a JSON object has no ``payload`` key and yields nothing, so no
    filter is needed before the flatten. Envelope values ``ts_sent`` and ``store`` are carried as ``uploaded_at_v``/``store_v``.
    """
    objs = envelopes.select(
        *keep, "doc",
        field(F.col("doc"), "ts_sent").alias("uploaded_at_v"),
        field(F.col("doc"), "store").alias("store_v"))
    return lateral_flatten(objs, "doc", "payload", keep=(*keep, "uploaded_at_v", "store_v"))


def processed_variants(elements: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project the 13 sheet fields out of each element; values stay VARIANT."""
    return elements.select(
        *keep,
        F.col("uploaded_at_v").alias("uploaded_at"), F.col("store_v").alias("store"),
        *project_fields(F.col("element"), SHEET_FIELDS))


def normalize(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Processed history with VARIANT columns: one row per payload element of every valid document."""
    return processed_variants(payload_elements(parse_envelopes(raw), keep=keep or
                                               ("file_name", "line_no", "landed_at")), keep=keep)


def as_json_text(processed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Processed history as JSON text: strings quoted, numbers by value, NULL for missing or JSON null."""
    return V.apply_rules(processed, keep, PROCESSED_COLUMNS, [(c, c, V.json_text) for c in PROCESSED_COLUMNS])


# The casting step: rule per staging column; the remaining fields stay JSON text.
CASTS = {
    "store": V.as_text,
    "uploaded_at": V.as_utc_timestamp,
    "date": V.as_iso_date,
    "year": V.as_rounded_integer,
    "gross_revenue": V.as_double,
    "markup": V.as_double,
}


def typed(processed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The casting step: all 15 staging columns, nothing rejected."""
    outputs = [(n, n, CASTS.get(n, V.json_text)) for n in STAGING_COLUMNS]
    return V.apply_rules(processed, keep, PROCESSED_COLUMNS, outputs)


def staging_rows(processed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows that can be keyed: store and date both present."""
    return typed(processed, keep=keep).where(F.col("store").isNotNull() & F.col("date").isNotNull())


def staging_from_raw(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw documents to keyable typed staging rows (15 columns)."""
    return staging_rows(normalize(raw, keep=keep), keep=keep)


# Rules that also read what earlier loads lost: US dates and thousands commas.
REPAIRED_CASTS = CASTS | {"date": V.as_iso_or_us_date, "gross_revenue": V.as_grouped_double, "markup": V.as_grouped_double}
_CAST_FIELDS = [(key, name) for key, name in SHEET_FIELDS if name in CASTS]


def repaired_variants(elements: DataFrame) -> DataFrame:
    """Like :func:`processed_variants`, with keys found in any case; the cast fields' values under their exact keys follow as ``sent_<name>``."""
    found = elements.select("uploaded_at_v", "store_v", "element", object_members(F.col("element")).alias("members"))
    return found.select(F.col("uploaded_at_v").alias("uploaded_at"), F.col("store_v").alias("store"),
                        *[loose_field(F.col("members"), key).alias(name) for key, name in SHEET_FIELDS],
                        *[field(F.col("element"), key).alias(f"sent_{name}") for key, name in _CAST_FIELDS])


def repaired_staging(repaired: DataFrame) -> DataFrame:
    """Keyable staging rows by the repaired rules; ``repaired`` tells whether the usual ones give no such row or lose a value of it."""
    names = [name for _, name in _CAST_FIELDS]
    typed_both = V.apply_rules(repaired, (), [*PROCESSED_COLUMNS, *[f"sent_{n}" for n in names]],
                               [(n, n, REPAIRED_CASTS.get(n, V.json_text)) for n in STAGING_COLUMNS] + [(f"sent_{n}", f"sent_{n}", CASTS[n]) for n in names])
    lost = [F.col(n).isNotNull() & F.col(f"sent_{n}").isNull() for n in names]
    return (typed_both.where(F.col("store").isNotNull() & F.col("date").isNotNull())
            .select(*STAGING_COLUMNS, F.exists(F.array(*lost), lambda x: x).alias("repaired")))
