"""Global shuffle of a table in two passes, into shards whose row counts differ by one at most.

The first pass scatters rows into buckets that fit in memory, by a seeded hash. The second
shuffles each bucket (Spark's ``shuffle`` is a Fisher-Yates shuffle) and writes it. Buckets
one after the other form a random order of the whole table, which is cut into equal shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def write_shuffled(rows: DataFrame, folder: str, seed: int, bucket_bytes: int = 16 << 20) -> DataFrame:
    """Scatter, shuffle and write ``rows``; the written ``bucket``, ``place`` in it and ``record``.

    ``rows`` needs ``doc_id`` and ``text``; ``record`` holds all its columns. A row's bucket
    depends on the seed, ``doc_id`` and the row's position, so rows that repeat an id, or are
    the same altogether, spread as evenly as others. There are as many buckets as ``bucket_bytes``
    of text asks for, and at least one for each shuffle partition.
    """
    spark = rows.sparkSession
    held = rows.agg(F.sum(F.octet_length(F.col("text").cast("string")) + 64)).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-held // bucket_bytes))
    placed = rows.select(F.struct("*").alias("record"), F.monotonically_increasing_id().alias("row"))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("record.doc_id"), F.col("row")), F.lit(buckets))
    lists = placed.select(bucket.alias("bucket"), F.struct("row", "record").alias("entry")).groupBy("bucket").agg(F.collect_list("entry").alias("entries"))
    by_row = F.array_sort("entries", lambda a, b: F.when(a["row"] < b["row"], -1).when(a["row"] > b["row"], 1).otherwise(0))
    shuffled = lists.select("bucket", F.posexplode(F.shuffle(by_row, F.lit(seed))).alias("place", "entry"))
    shuffled.select("bucket", F.col("place").cast("long").alias("place"), "entry.record").write.parquet(folder)
    return spark.read.parquet(folder)


def equal_shards(shuffled: DataFrame, shards: int) -> DataFrame:
    """``record``, ``shard`` and gapless ``slot``: the shuffled order cut into shards whose row counts differ by one at most."""
    sizes = shuffled.groupBy("bucket").agg(F.count("*").alias("n"))
    starts = sizes.select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("first"), F.sum("n").over(Window.partitionBy()).alias("all"))
    small = F.floor(F.col("all") / shards)
    larger = F.col("all") % shards  # so many shards hold one row more
    at = F.col("first") + F.col("place")
    border = larger * (small + 1)
    shard = F.when(at < border, F.floor(at / (small + 1))).otherwise(larger + F.floor((at - border) / F.greatest(small, F.lit(1))))
    start = F.col("shard") * small + F.least(F.col("shard"), larger)
    return shuffled.join(starts, "bucket").withColumn("shard", shard.cast("int")).withColumn("slot", at - start).select("record", "shard", "slot")
