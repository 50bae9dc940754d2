"""Reading rules for semi-structured values.

Documents are parsed once into Spark's VARIANT type. Every rule below is a
plain ``Column`` expression, so it stays inside whole-stage code generation and
is evaluated on the executors next to the scan.

The rules follow the load contract of the feeds:

* a missing key and a JSON ``null`` both read as SQL NULL;
* text fields keep the sent text exactly (case, spaces and prefixes);
* numbers may arrive as JSON numbers or as *plain* numeric text; text with
  thousands separators or an empty string is not a number;
* dates are ISO ``YYYY-MM-DD`` only; timestamps are ``YYYY-MM-DD HH:MM:SS``
  in UTC or an ISO timestamp with an explicit offset.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Plain numeric text: optional sign, digits with an optional fraction, optional exponent.
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Integer text: optional sign and digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Digits in groups of three, with an optional fraction.
GROUPED_TEXT = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?$"
US_DATE_TEXT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# 'YYYY-MM-DD HH:MM:SS' without a zone, read as UTC.
UTC_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# ISO timestamp with an explicit offset, e.g. '2023-08-01T07:00:00-03:00'.
OFFSET_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})$"

_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def value_type(v: Column) -> Column:
    """Type name of a variant value ('STRING', 'BIGINT', 'DECIMAL(6,2)', 'VOID' for JSON null, 'OBJECT<...>', ...)."""
    return F.schema_of_variant(v)


def _t(v: Column, t: Column | None) -> Column:
    return value_type(v) if t is None else t


# Every rule takes the variant value ``v`` and, optionally, its type name ``t``. Passing a
# type column computed once per value (see ``read_columns``) keeps each value from being
# looked up and typed again by every rule that reads it.


def is_present(v: Column, t: Column | None = None) -> Column:
    """True when the value exists and is not JSON null."""
    return v.isNotNull() & F.coalesce(_t(v, t) != F.lit("VOID"), F.lit(False))


def is_text(v: Column, t: Column | None = None) -> Column:
    return v.isNotNull() & F.coalesce(_t(v, t) == F.lit("STRING"), F.lit(False))


def is_number(v: Column, t: Column | None = None) -> Column:
    return v.isNotNull() & F.coalesce(_t(v, t).rlike(_NUMBER_TYPES), F.lit(False))


def is_integer_number(v: Column, t: Column | None = None) -> Column:
    return v.isNotNull() & F.coalesce(_t(v, t).rlike(_INTEGER_TYPES), F.lit(False))


def json_text(v: Column, t: Column | None = None) -> Column:
    """The value as JSON text (strings quoted); NULL when missing or JSON null."""
    return F.when(is_present(v, t), F.to_json(v))


def string_value(v: Column, t: Column | None = None) -> Column:
    """The string's text when the value is a JSON string, else NULL."""
    return F.when(is_text(v, t), F.variant_get(v, "$", "string"))


def as_text(v: Column, t: Column | None = None) -> Column:
    """Text of a JSON string; JSON text of any other present value (a number's decimal text)."""
    return F.when(is_text(v, t), F.variant_get(v, "$", "string")).when(is_present(v, t), F.to_json(v))


def as_key_text(v: Column, t: Column | None = None) -> Column:
    """Identifier text: a JSON string as sent, or the decimal text of a JSON number."""
    return F.when(is_text(v, t) | is_number(v, t), F.variant_get(v, "$", "string"))


def as_double(v: Column, t: Column | None = None) -> Column:
    """A JSON number, or plain numeric text, as a double; anything else is NULL."""
    s = string_value(v, t)
    return (F.when(is_number(v, t), F.variant_get(v, "$", "double"))
            .when(s.rlike(NUMERIC_TEXT), s.cast("double")))


def as_grouped_double(v: Column, t: Column | None = None) -> Column:
    """Like ``as_double``, but also reads text with thousands commas ('1,234.50'; not '1,23')."""
    s = string_value(v, t)
    return F.coalesce(as_double(v, t), F.when(s.rlike(GROUPED_TEXT), F.replace(s, F.lit(","), F.lit("")).cast("double")))


def as_exact_decimal(v: Column, t: Column | None = None, precision: int = 38, scale: int = 6) -> Column:
    """Like ``as_double`` but kept exact, for money sums."""
    dec = f"decimal({precision},{scale})"
    s = string_value(v, t)
    return (F.when(is_number(v, t), F.try_variant_get(v, "$", dec))
            .when(s.rlike(NUMERIC_TEXT), s.try_cast(dec)))


def as_rounded_integer(v: Column, t: Column | None = None) -> Column:
    """A number or numeric text rounded half away from zero to a BIGINT ('2021.5' gives 2022)."""
    s = string_value(v, t)
    exact = (F.when(is_number(v, t), F.try_variant_get(v, "$", "decimal(38,9)"))
             .when(s.rlike(NUMERIC_TEXT), s.try_cast("decimal(38,9)")))
    return F.round(exact, 0).try_cast("bigint")


def as_integer(v: Column, t: Column | None = None) -> Column:
    """A JSON integer or integer text as a BIGINT; fractions, other text and JSON null give NULL."""
    s = string_value(v, t)
    return (F.when(is_integer_number(v, t), F.variant_get(v, "$", "bigint"))
            .when(s.rlike(INTEGER_TEXT), s.try_cast("bigint")))


def text_as_iso_date(s: Column) -> Column:
    return F.when(s.rlike(ISO_DATE_TEXT), F.try_to_date(s, "yyyy-MM-dd"))


def as_iso_date(v: Column, t: Column | None = None) -> Column:
    """A JSON string in ISO form YYYY-MM-DD as a DATE, else NULL ('08/04/2021' gives NULL)."""
    return text_as_iso_date(string_value(v, t))


def as_iso_or_us_date(v: Column, t: Column | None = None) -> Column:
    """Like ``as_iso_date``, but also reads MM/DD/YYYY."""
    s = string_value(v, t)
    return F.coalesce(text_as_iso_date(s), F.when(s.rlike(US_DATE_TEXT), F.try_to_date(s, "MM/dd/yyyy")))


def text_as_utc_timestamp(s: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' read as UTC, or an ISO timestamp with an offset converted to UTC.

    The zone is always explicit in the parsed text, so the result does not depend on
    the session time zone.
    """
    plain = F.try_to_timestamp(F.concat(s, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    normalized = F.regexp_replace(F.regexp_replace(s, "T", " "), "Z$", "+00:00")
    offset = F.try_to_timestamp(normalized, F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    return (F.when(s.rlike(UTC_TIMESTAMP_TEXT), plain)
            .when(s.rlike(OFFSET_TIMESTAMP_TEXT), offset))


def as_utc_timestamp(v: Column, t: Column | None = None) -> Column:
    return text_as_utc_timestamp(string_value(v, t))


Rule = Callable[[Column, Column], Column]


def read_once(columns: Sequence[Column]) -> Column:
    """The columns as the output of a generator.

    Spark copies a projected column's expression, parsing included, into every filter on it that
    it moves below the projection. It moves no filter on generated columns.
    """
    return F.inline(F.array(F.struct(*columns)))


def read_columns(df: DataFrame, keep: Sequence[str], sources: dict[str, Column],
                 outputs: Sequence[tuple[str, str, Rule]]) -> DataFrame:
    """Look values up once, type them once, then apply reading rules.

    ``sources`` maps a name to the variant expression that finds the value (usually a
    key lookup); ``outputs`` lists ``(output column, source name, rule)``. The three
    projections stay separate in the plan because each looked-up value is read by
    several expressions, so no lookup or typing is evaluated twice.
    """
    looked_up = df.select(*keep, *[c.alias(f"__v_{n}") for n, c in sources.items()])
    typed = looked_up.select(*keep, *[F.col(f"__v_{n}") for n in sources],
                             *[value_type(F.col(f"__v_{n}")).alias(f"__t_{n}") for n in sources])
    return typed.select(*keep, read_once([rule(F.col(f"__v_{n}"), F.col(f"__t_{n}")).alias(out) for out, n, rule in outputs]))


def apply_rules(df: DataFrame, keep: Sequence[str], names: Sequence[str],
                outputs: Sequence[tuple[str, str, Rule]]) -> DataFrame:
    """Like ``read_columns`` for variant columns already in ``df``: type them once, then read."""
    typed = df.select(*keep, *[F.col(n) for n in names], *[value_type(F.col(n)).alias(f"__t_{n}") for n in names])
    return typed.select(*keep, read_once([rule(F.col(n), F.col(f"__t_{n}")).alias(out) for out, n, rule in outputs]))


def keep_variant(v: Column, t: Column) -> Column:
    """The looked-up value itself, unchanged."""
    return v
