"""Generic flatten and projection over parsed documents.

``lateral_flatten`` is the inner lateral join of each document to the elements of
one of its arrays; ``project_fields`` extracts a list of keys under new column
names. Both are narrow transformations: no shuffle, evaluated right after the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.json import array_field, field


def lateral_flatten(df: DataFrame, doc: str, *path: str, keep: Sequence[str] = (),
                    pos: str = "pos", element: str = "element", outer: bool = False) -> DataFrame:
    """One row per element of the array at ``path`` inside variant column ``doc``.

    Missing, JSON-null, empty and non-array values yield no rows (or one row with NULL
    position and element when ``outer``). ``keep`` lists columns carried to every element.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    cols = [F.col(c) for c in keep]
    return df.select(*cols, explode(array_field(F.col(doc), *path)).alias(pos, element))


def project_fields(source: Column, fields: Sequence[tuple[str, str]]) -> list[Column]:
    """``(key, name)`` pairs to aliased variant columns; keys are taken literally."""
    return [field(source, key).alias(name) for key, name in fields]
