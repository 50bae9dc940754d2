"""The order feed: one JSON order per raw row, resent whenever its status changes.

Orders are parsed once; header fields and product lines are read with the rules of
:mod:`quayside.functions.values`. ``latest_versions`` keeps the current version of
every order with one partial-aggregating ``max`` over a struct, so the shuffle moves
at most one candidate per order and map partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import values as V
from quayside.functions.json import array_field, field, is_json_object, parse_document

HEADER_COLUMNS = ["order_number", "order_date", "store", "channel", "customer_id", "status",
                  "updated_at", "gift_message"]
LINE_TYPE = "array<struct<sku:string,quantity:bigint,unit_price:double>>"
CURRENT_COLUMNS = ["order_number", "order_date", "store", "channel", "customer_id", "status",
                   "updated_at", "n_lines", "units"]


def parse_orders(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``doc`` (VARIANT) and ``is_object``."""
    return (raw.withColumn("doc", parse_document(F.col("src")))
            .withColumn("is_object", is_json_object(F.col("doc"))))


# Header keys and the rule that reads each one.
HEADER_RULES = [
    ("order_number", "order_number", V.as_key_text),
    ("order_date", "date", V.as_iso_date),
    ("store", "store", V.as_text),
    ("channel", "channel", V.as_text),
    ("customer_id", "customer_id", V.as_text),
    ("status", "status", V.as_text),
    ("updated_at", "updated_at", V.as_utc_timestamp),
    ("gift_message", "gift_message", V.as_text),
]


def read_header(parsed: DataFrame, keep: tuple[str, ...], columns: list[str] | None = None,
                extra: dict[str, Column] | None = None) -> DataFrame:
    """Typed header fields of parsed documents; a document that is not an object reads as NULLs.

    ``extra`` adds further expressions over ``doc`` (kept as they are) to the lookup step.
    """
    rules = [r for r in HEADER_RULES if columns is None or r[0] in columns]
    doc = F.col("doc")
    sources = {key: field(doc, key) for _, key, _ in rules}
    extra = extra or {}
    looked_up = parsed.select(*keep, *[c.alias(n) for n, c in extra.items()],
                              *[c.alias(f"__v_{n}") for n, c in sources.items()])
    return V.apply_rules(looked_up, (*keep, *extra), [f"__v_{k}" for k in sources],
                         [(out, f"__v_{key}", rule) for out, key, rule in rules])


def typed_lines(doc: Column) -> Column:
    """The ``products`` array as typed line structs; NULL when missing, JSON null or not an array.

    Three nested transforms look each key up once, type it once, then read it.
    """
    looked = F.transform(array_field(doc, "products"), lambda e: F.struct(
        field(e, "sku").alias("s"), field(e, "quantity").alias("q"), field(e, "unit_price").alias("p")))
    typed = F.transform(looked, lambda x: F.struct(
        x["s"].alias("s"), V.value_type(x["s"]).alias("st"), x["q"].alias("q"), V.value_type(x["q"]).alias("qt"),
        x["p"].alias("p"), V.value_type(x["p"]).alias("pt")))
    return F.transform(typed, lambda x: F.struct(
        V.as_key_text(x["s"], x["st"]).alias("sku"), V.as_integer(x["q"], x["qt"]).alias("quantity"),
        V.as_double(x["p"], x["pt"]).alias("unit_price")))


def headers(raw: DataFrame, keep: tuple[str, ...] = ("landed_at",)) -> DataFrame:
    """One row per raw document with its typed header fields (all NULL for an invalid one)."""
    return read_header(parse_orders(raw), keep)


def item_lines(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per product line of every valid document, every delivery and version kept.

    Documents that are not objects have no ``products`` and yield no lines.
    """
    doc = F.col("doc")
    header_keys = {"order_number": "order_number", "date": "date", "updated_at": "updated_at", "store": "store"}
    exploded = parse_orders(raw).select(
        *keep, *[field(doc, k).alias(f"__v_{n}") for n, k in header_keys.items()],
        F.explode(array_field(doc, "products")).alias("e"))
    e = F.col("e")
    looked_up = exploded.select(*keep, *[f"__v_{n}" for n in header_keys],
                                field(e, "sku").alias("__v_sku"), field(e, "quantity").alias("__v_quantity"),
                                field(e, "unit_price").alias("__v_unit_price"))
    names = [f"__v_{n}" for n in (*header_keys, "sku", "quantity", "unit_price")]
    return V.apply_rules(looked_up, keep, names, [
        ("order_number", "__v_order_number", V.as_key_text),
        ("date", "__v_date", V.as_iso_date),
        ("sku", "__v_sku", V.as_key_text),
        ("quantity", "__v_quantity", V.as_integer),
        ("unit_price", "__v_unit_price", V.as_double),
        ("updated_at", "__v_updated_at", V.as_utc_timestamp),
        ("store", "__v_store", V.as_text),
    ])


def latest_versions(raw: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """The current version of every order: greatest ``updated_at``, then later ``landed_at``,
    then the greatest ``src``; invalid documents and documents without an order number are
    left out. Returns header columns plus typed ``lines`` of the winning document, and its ``src``.
    With ``per``, there is one version for each value of these columns.

    Documents without an order number form one group that is dropped after the aggregate
    (through a count that is zero only there), so nothing re-parses the documents to filter
    them before the shuffle.
    """
    keyed = read_header(parse_orders(raw), (*per, "landed_at", "src"), ["order_number", "updated_at"])
    winners = (keyed.groupBy(*per, "order_number")
               .agg(F.max(F.struct("updated_at", "landed_at", "src")).alias("w"),
                    F.count("order_number").alias("__n"))
               .where(F.col("__n") > 0)
               .select(*per, "order_number", F.col("w.src").alias("src"), F.col("w.landed_at").alias("landed_at")))
    reparsed = winners.select(*per, "order_number", "landed_at", "src", parse_document(F.col("src")).alias("doc"))
    columns = [c for c in HEADER_COLUMNS if c not in ("order_number", "gift_message")]
    return read_header(reparsed, (*per, "order_number", "landed_at", "src"), columns,
                       extra={"lines": typed_lines(F.col("doc"))})


def current_orders(latest: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The current-orders table: one row per order number with line count and units, after the columns ``keep``."""
    lines = F.coalesce(F.col("lines"), F.array().cast(LINE_TYPE))
    units = F.aggregate(lines, F.lit(0).cast("bigint"),
                        lambda acc, ln: acc + F.coalesce(ln["quantity"], F.lit(0).cast("bigint")))
    return latest.select(*keep, "order_number", "order_date", "store", "channel", "customer_id", "status",
                         "updated_at", F.size(lines).cast("bigint").alias("n_lines"), units.alias("units"))


def latest_lines(latest: DataFrame, keep: tuple[str, ...] = ("order_number", "order_date", "store", "status")
                 ) -> DataFrame:
    """Product lines of the current version of each order."""
    return (latest.select(*keep, F.inline(F.col("lines")))
            .select(*keep, "sku", "quantity", "unit_price"))
