"""Exact top-k search by inner product over a vector-approximation file.

The file keeps vectors in blocks, each with a coarse cell per component beside the exact
values. A search bounds every score from the cells alone, then reads exact vectors from the
highest bound down and stops once no unread vector can reach the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

BLOCK = "block long, width int, ids binary, cells binary, shift int, kind string, exact binary"
QUESTIONS = "query_block long, width int, ids binary, queries binary"
HIT = "query_row long, query_id long, vec_id long, score long"
CELL_BITS = 6
ID = np.dtype([("row", "<i8"), ("vec_id", "<i8"), ("known", "?"), ("asks", "?")])


def integer_vectors(vectors: DataFrame, asks: Column, scale: int) -> DataFrame:
    """``vec_id``, ``asks`` and ``values``, each component as floor(scale * x).

    Null vectors and those with a null or non-finite component are left out.
    """
    x = F.col("embedding").cast("array<double>")
    usable = F.col("embedding").isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    values = F.transform(x, lambda v: F.floor(v * F.lit(float(scale))))
    return vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.coalesce(asks, F.lit(False)).alias("asks"), values.alias("values"))


def write_blocks(vectors: DataFrame, path: str, block_rows: int) -> DataFrame:
    """Write integer vectors of equal width in blocks of at most ``block_rows``; the file, read back."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 36
        for batch in batches:
            values = batch.column("values")
            widths = values.value_lengths().to_numpy()
            for width in np.unique(widths).tolist():
                rows = np.flatnonzero(widths == width)
                for start in range(0, len(rows), block_rows):
                    part = pa.array(rows[start : start + block_rows])
                    exact = values.take(part).flatten().to_numpy().reshape(len(part), width)
                    kind = np.int32 if len(exact) == 0 or np.abs(exact.astype(float)).max(initial=0) < 2**31 else np.int64
                    shift = max(0, int(np.abs(exact.astype(float)).max(initial=0)).bit_length() - CELL_BITS)
                    ids = np.zeros(len(part), ID)
                    ids["row"] = (number << 16) + np.arange(len(part))
                    ids["vec_id"] = batch.column("vec_id").take(part).fill_null(0)
                    ids["known"] = batch.column("vec_id").take(part).is_valid()
                    ids["asks"] = batch.column("asks").take(part)
                    row = (number, np.int32(width), ids.tobytes(), (exact >> shift).astype(np.int8).tobytes(), np.int32(shift), np.dtype(kind).str, exact.astype(kind).tobytes())
                    yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["block", "width", "ids", "cells", "shift", "kind", "exact"])
                    number += 1

    vectors.mapInArrow(blocks, BLOCK).write.parquet(path)
    return vectors.sparkSession.read.schema(BLOCK).parquet(path)


def query_blocks(file: DataFrame, block_rows: int) -> DataFrame:
    """The file's asking vectors, gathered into blocks of their own."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 36
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def out(width: int) -> pa.RecordBatch:
            nonlocal number
            ids, exact = (np.concatenate(x) for x in zip(*held.pop(width)))
            number += 1
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in (number, np.int32(width), ids.tobytes(), exact.tobytes())], ["query_block", "width", "ids", "queries"])

        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], ID)
                exact = np.frombuffer(row["exact"], row["kind"]).reshape(len(ids), row["width"])
                if ids["asks"].any():
                    held.setdefault(row["width"], []).append((ids[ids["asks"]], exact[ids["asks"]].astype(np.int64)))
                    if sum(len(x) for x, _ in held[row["width"]]) >= block_rows:
                        yield out(row["width"])
        for width in list(held):
            yield out(width)

    return file.select("ids", "width", "kind", "exact").mapInArrow(gather, QUESTIONS)


def block_top_k(queries: np.ndarray, cells: np.ndarray, shift: int, exact: np.ndarray, k: int, own: np.ndarray, order: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, the rows of its k best vectors in the block and their scores.

    ``own[q]`` is the query's own row or -1; ties go to the smaller place in ``order``. A cell
    holds values ``cell << shift`` to ``(cell + 1 << shift) - 1``, so the score is at most the
    product with the cells' lower ends plus ``(1 << shift) - 1`` times the query's positive part.
    """
    span = (1 << shift) - 1
    wide = float(np.abs(queries.astype(float)).max(initial=0)) * (float(np.abs(exact.astype(float)).max(initial=0)) + span) * max(1, exact.shape[1]) >= 2.0**53
    kind = np.int64 if wide else np.float64  # doubles hold these integers exactly up to 2 ** 53
    upper = queries.astype(kind) @ (cells.astype(np.int64) << shift).astype(kind).T + span * np.maximum(queries, 0).sum(1).astype(kind)[:, None]
    slack = span * np.abs(queries).sum(1).astype(kind)
    out = []
    for q, bound in enumerate(upper):
        if own[q] >= 0:
            bound[own[q]] = bound.min() - slack[q] - 1
        n = min(k, len(bound) - (own[q] >= 0))
        if n <= 0:
            out.append((np.zeros(0, np.int64), np.zeros(0, np.int64)))
            continue
        # The k-th highest lower bound rules out every vector whose upper bound stays below it.
        floor = np.partition(bound, -n)[-n] - slack[q]
        near = np.flatnonzero(bound >= floor)
        near = near[near != own[q]]
        near = near[np.argsort(-bound[near], kind="stable")]
        scores, read = np.zeros(0, np.int64), 0
        while read < len(near) and (read < n or bound[near[read]] >= np.partition(scores, -n)[-n]):
            part = near[read : read + 4 * n]
            scores = np.concatenate([scores, exact[part] @ queries[q]])
            read += len(part)
        rows = near[:read]
        best = np.lexsort([order[rows], -scores])[:n]
        out.append((rows[best], scores[best]))
    return out


def top_k(vectors: DataFrame, folder: str, asks: Column, k: int = 10, scale: int = 1024, block_rows: int = 4096) -> DataFrame:
    """The ``k`` highest inner products of every row where ``asks`` holds with all other rows, exactly.

    ``vectors`` needs ``vec_id`` and ``embedding``; components become floor(``scale`` * x). Only
    vectors of equal width are compared. Returns query_row, query_id, rank, vec_id and score;
    ties go to the smaller ``vec_id``. Rows that share a ``vec_id`` ask for themselves, told apart
    by ``query_row``; a null ``vec_id`` loses every tie.

    Query blocks are copied to each lane of vector blocks, so a query block meets every vector
    once, and a pair of blocks returns at most ``k`` rows a query.
    """
    spark: SparkSession = vectors.sparkSession
    file = write_blocks(integer_vectors(vectors, asks, scale), f"{folder}/vectors", block_rows)
    lanes = int(spark.conf.get("spark.sql.shuffle.partitions"))
    questions = query_blocks(file, block_rows).withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    vector_side = file.withColumn("lane", F.pmod(F.xxhash64("block"), F.lit(lanes)).cast("int")).withColumnRenamed("ids", "vector_ids")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                asking, ids = np.frombuffer(row["ids"], ID), np.frombuffer(row["vector_ids"], ID)
                queries = np.frombuffer(row["queries"], np.int64).reshape(len(asking), row["width"])
                exact = np.frombuffer(row["exact"], row["kind"]).reshape(len(ids), row["width"]).astype(np.int64)
                cells = np.frombuffer(row["cells"], np.int8).reshape(exact.shape)
                place = np.searchsorted(ids["row"], asking["row"])
                own = np.where(ids["row"][np.minimum(place, len(ids) - 1)] == asking["row"], place, -1)
                order = np.where(ids["known"], ids["vec_id"], np.iinfo(np.int64).max)
                found = block_top_k(queries, cells, row["shift"], exact, k, own, order)
                counts = [len(rows) for rows, _ in found]
                rows = np.concatenate([rows for rows, _ in found])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(asking["row"], counts)), pa.array(np.repeat(asking["vec_id"], counts), mask=np.repeat(~asking["known"], counts)),
                    pa.array(ids["vec_id"][rows], mask=~ids["known"][rows]), pa.array(np.concatenate([scores for _, scores in found])),
                ], ["query_row", "query_id", "vec_id", "score"])

    best = questions.join(vector_side, ["lane", "width"]).drop("lane", "query_block", "block").mapInArrow(search, HIT)
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_row", "query_id", "rank", "vec_id", "score")
