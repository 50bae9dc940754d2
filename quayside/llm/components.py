"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for each node of ``links`` (``a``, ``b``).

    Every node hooks onto its smallest neighbour, chains of hooks are shortened until each node
    points at its root, and links between different roots form the next, smaller graph. Each
    step is written to ``folder``, so a lost executor costs no earlier step, and both sides of
    every join are read from there, which lets Spark split a node with very many links.
    """
    spark = links.sparkSession
    steps = 0

    def written(frame: DataFrame) -> DataFrame:
        nonlocal steps
        steps += 1
        frame.write.parquet(f"{folder}/{steps:03d}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{steps:03d}")

    edges = written(links.select("a", "b").where("a <> b"))
    roots: DataFrame | None = None
    while edges.take(1):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = written(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root")))
        while True:
            above = hooks.where("node <> root").select(F.col("node").alias("root"), F.col("root").alias("higher"))
            if not hooks.join(above, "root", "left_semi").take(1):
                break
            hooks = written(hooks.join(above, "root", "left").select("node", F.coalesce("higher", "root").alias("root")))
        if roots is None:
            roots = hooks
        else:
            step = hooks.select(F.col("node").alias("root"), F.col("root").alias("higher"))
            roots = written(roots.join(step, "root", "left").select("node", F.coalesce("higher", "root").alias("root")))
        root_a, root_b = (hooks.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}")) for side in "ab")
        joined = edges.join(root_a, "a").join(root_b, "b").where("root_a <> root_b")
        edges = written(joined.select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct())
    if roots is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return roots.select("node", F.col("root").alias("component"))
