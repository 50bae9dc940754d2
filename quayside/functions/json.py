"""Parsing documents and addressing keys inside them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_document(text: Column) -> Column:
    """Parse JSON text into a VARIANT; malformed text (cut off, trailing comma) gives NULL."""
    return F.try_parse_json(text)


def is_json_object(doc: Column) -> Column:
    """True when the parsed document is a JSON object at the top level."""
    return doc.isNotNull() & F.schema_of_variant(doc).startswith("OBJECT")


def key_path(*keys: str) -> str:
    """A variant path that addresses keys literally; spaces, hyphens and case are kept."""
    parts = []
    for key in keys:
        escaped = key.replace("\\", "\\\\").replace('"', '\\"')
        parts.append(f'["{escaped}"]')
    return "$" + "".join(parts)


def field(doc: Column, *keys: str) -> Column:
    """The variant value under ``keys``; NULL when a key is missing or the value is not an object."""
    return F.try_variant_get(doc, key_path(*keys), "variant")


def loose_field(members: Column, key: str) -> Column:
    """The value of a JSON object's member whose key is ``key``, in whatever case its ASCII letters were sent.

    ``members`` is the object as :func:`object_members` gives it. Of several keys that match, the exact
    spelling wins, even with a null value, then the smallest in binary order.
    """
    matching = F.filter(F.map_keys(members), lambda k: k.rlike(rf"(?i)\A\Q{key}\E\z"))
    return F.try_element_at(members, F.array_min(F.transform(matching, lambda k: F.struct(k != F.lit(key), k.alias("key"))))["key"])


def object_members(value: Column) -> Column:
    """A JSON object as ``map<string,variant>``; NULL for other values."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def array_field(doc: Column, *keys: str) -> Column:
    """The array under ``keys`` as ``array<variant>``; NULL when missing, JSON null or not an array."""
    return F.try_variant_get(doc, key_path(*keys), "array<variant>")


def object_keys(value: Column) -> Column:
    """Keys of a JSON object value, as ``array<string>``; NULL for other values."""
    return F.map_keys(object_members(value))
