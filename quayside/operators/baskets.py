"""Co-purchase counting: sku pairs and frequent itemsets, grown level by level.

Baskets are sets of distinct skus per order. Counting follows the Apriori property:
a set can only be frequent when every subset is, so level k only extends the
frequent (k-1)-sets a basket contains by a larger frequent sku of the same basket.
Skus below the support threshold are removed from baskets before any set is formed,
so no basket ever emits all of its pairs; each level is one join on the basket id
and one grouped count with partial aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.order_reports import not_status


def basket_orders(latest: DataFrame) -> DataFrame:
    """The orders that count as baskets, those without product lines included."""
    return latest.where(not_status(["cancelled"]))


def baskets(latest: DataFrame) -> DataFrame:
    """``(basket, sku)`` rows: distinct non-null skus of each current, not-cancelled order."""
    return (basket_orders(latest).select(F.col("order_number").alias("basket"), F.inline(F.col("lines")))
            .where(F.col("sku").isNotNull()).select("basket", "sku").distinct())


def _frequent_items(items: DataFrame, min_count: int) -> DataFrame:
    counts = items.groupBy("sku").agg(F.count(F.lit(1)).alias("baskets"))
    return counts.where(F.col("baskets") >= min_count)


def pair_counts(items: DataFrame, min_count: int) -> DataFrame:
    """Unordered sku pairs (``sku_a < sku_b``) found together in at least ``min_count`` baskets."""
    frequent = _frequent_items(items, min_count).select("sku")
    pruned = items.join(frequent, "sku", "left_semi")
    a = pruned.select("basket", F.col("sku").alias("sku_a"))
    b = pruned.select("basket", F.col("sku").alias("sku_b"))
    pairs = a.join(b, "basket").where(F.col("sku_a") < F.col("sku_b"))
    counts = pairs.groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("baskets"))
    return counts.where(F.col("baskets") >= min_count)


def frequent_itemsets(items: DataFrame, min_support: float, max_size: int | None = None,
                      n_baskets: int | None = None) -> DataFrame:
    """Every sku set contained in at least ``min_support`` of the baskets.

    ``items`` has no rows for empty baskets; ``n_baskets`` counts them too, where they matter.
    Columns: ``items`` (sorted array), ``size``, ``baskets``. The loop runs once per set
    size; each level's contained sets are persisted because the next level joins them.
    """
    if n_baskets is None:
        n_baskets = items.select("basket").distinct().count()
    min_count = max(1, math.ceil(min_support * n_baskets - 1e-9))
    frequent1 = _frequent_items(items, min_count)
    pruned = items.join(frequent1.select("sku"), "sku", "left_semi").persist()
    result = frequent1.select(F.array("sku").alias("items"), F.lit(1).alias("size"), "baskets")
    # (basket, items, last) for frequent sets of the current size contained in the basket
    level = pruned.select("basket", F.array("sku").alias("items"), F.col("sku").alias("last"))
    size = 1
    cached = [pruned]
    while max_size is None or size < max_size:
        size += 1
        grown = (level.join(pruned.withColumnRenamed("sku", "next"), "basket")
                 .where(F.col("next") > F.col("last"))
                 .select("basket", F.concat("items", F.array("next")).alias("items"), F.col("next").alias("last")))
        counts = grown.groupBy("items").agg(F.count(F.lit(1)).alias("baskets")).where(
            F.col("baskets") >= min_count).persist()
        if counts.isEmpty():
            counts.unpersist()
            break
        result = result.unionByName(counts.select("items", F.lit(size).alias("size"), "baskets"))
        level = grown.join(counts.select("items"), "items", "left_semi").persist()
        cached += [counts, level]
    out = result.select("items", F.col("size").cast("int").alias("size"), "baskets")
    if out.sparkSession.sparkContext.getCheckpointDir():
        # A reliable checkpoint cuts the per-level lineage, so the cached levels can go.
        out = out.checkpoint(eager=True)
        for df in cached:
            df.unpersist()
    return out
