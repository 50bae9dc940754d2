"""Multiset comparison of Spark results with reference rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter


def _norm(value, json_text: bool = False):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int,)):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        v = float(value)
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, str) and json_text:
        try:
            return json.dumps(_json_norm(json.loads(value)), sort_keys=True)
        except ValueError:
            return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _json_norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (int, float)):
        return round(float(v), 9)
    if isinstance(v, dict):
        return {k: _json_norm(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_json_norm(x) for x in v]
    return v


def normalized(rows, json_cols=()) -> Counter:
    out = Counter()
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else dict(r)
        out[tuple((k, _norm(v, k in json_cols)) for k, v in sorted(d.items()))] += 1
    return out


def assert_same_rows(actual, expected, json_cols=()):
    a, e = normalized(actual, json_cols), normalized(expected, json_cols)
    missing, extra = e - a, a - e
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
        f"first missing {list(missing)[:2]}, first unexpected {list(extra)[:2]}")
