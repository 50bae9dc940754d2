"""Keyed writes expressed as joins: delete by keys, replace by key, merge upsert.

Parquet files cannot be changed in place, so every keyed write computes the complete
next version of the target as a DataFrame; :class:`quayside.sources.store.TableStore`
writes it beside the current version and publishes it in one step.

Null keys never match (SQL equality), so a row with a null key part is never removed
by a batch. The joins are left-anti and full-outer equi-joins on the key: Catalyst
picks a broadcast join when AQE sees a small batch and a shuffled join otherwise, and
AQE splits skewed key partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _key_condition(target: DataFrame, batch_keys: DataFrame, target_key: Sequence[str],
                   batch_key: Sequence[str]):
    cond = None
    for t, b in zip(target_key, batch_key):
        c = target[t] == batch_keys[b]
        cond = c if cond is None else cond & c
    return cond


def delete_by_keys(target: DataFrame, batch: DataFrame, key: Sequence[str],
                   batch_key: Sequence[str] | None = None) -> DataFrame:
    """Target rows whose key does not occur in the batch; repeats kept, columns unchanged.

    ``batch_key`` names the batch's key columns when they differ from the target's.
    """
    bkey = list(batch_key or key)
    keys = batch.select(*[F.col(b).alias(f"__k{i}") for i, b in enumerate(bkey)])
    keys = keys.where(" AND ".join(f"__k{i} IS NOT NULL" for i in range(len(bkey)))).distinct()
    cond = _key_condition(target, keys, list(key), [f"__k{i}" for i in range(len(bkey))])
    return target.join(keys, cond, "left_anti")


def replace_by_key(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """The batch's rows replace every target row sharing their key.

    Repeated keys inside the batch all survive; applying the same batch twice gives the
    same table, because the second application removes exactly the rows it adds back.
    """
    return delete_by_keys(target, batch, key).unionByName(batch.select(*target.columns))


def replace_by_key_in_order(target: DataFrame, batches: DataFrame, key: Sequence[str],
                            batch_col: str) -> DataFrame:
    """Apply numbered batches one after another, as a single plan.

    Applying batch 1, then 2, ... leaves, for every key, the rows of the last batch that
    carried it, and the target's rows for keys no batch carried. That is one grouped
    maximum and one anti join, so a backlog of many batches costs one shuffle, not one
    job per batch.
    """
    cols = [c for c in target.columns]
    last = batches.groupBy(*key).agg(F.max(batch_col).alias("__last"))
    winners = (batches.join(last, list(key), "inner")
               .where(F.col(batch_col) == F.col("__last"))
               .select(*cols))
    return delete_by_keys(target, batches, key).unionByName(winners)


def latest_by_key(source: DataFrame, key: Sequence[str], order: Sequence[str],
                  value: Sequence[str]) -> DataFrame:
    """One row per key: the ``value`` columns of the row greatest by ``order``.

    A struct maximum keeps the comparison lexicographic on ``order`` then ``value``; it is
    a partial aggregate, so each map task ships at most one candidate per key.
    """
    cols = [*order, *[v for v in value if v not in order]]
    best = F.max(F.struct(*cols)).alias("__best")
    return source.groupBy(*key).agg(best).select(*key, *[F.col(f"__best.{c}").alias(c) for c in cols])


def merge_upsert(target: DataFrame, source: DataFrame, key: Sequence[str],
                 updates: dict[str, str]) -> DataFrame:
    """Update matched rows and insert unmatched source rows.

    ``updates`` maps target columns to the source columns that overwrite them on a match
    (a NULL source value is written as NULL). Source keys must be unique; use
    :func:`latest_by_key` first. Target columns not listed keep their values; inserted
    rows take NULL for them.
    """
    s = source.select(*[F.col(k).alias(f"__s_{k}") for k in key],
                      *[F.col(v).alias(f"__v_{t}") for t, v in updates.items()],
                      F.lit(True).alias("__matched"))
    cond = None
    for k in key:
        c = target[k] == s[f"__s_{k}"]
        cond = c if cond is None else cond & c
    joined = target.join(s, cond, "full_outer")
    out = []
    for c in target.columns:
        if c in key:
            out.append(F.coalesce(F.col(f"__s_{c}"), target[c]).alias(c))
        elif c in updates:
            out.append(F.when(F.col("__matched"), F.col(f"__v_{c}")).otherwise(target[c]).alias(c))
        else:
            out.append(target[c].alias(c))
    return joined.select(*out)
