"""Token ids of documents in grammar-compressed shard files, in ascending document order.

A shard holds whole documents, the grammar of :mod:`quayside.llm.repair` over their ids and
the number of ids behind every rule, so that one document, or a range inside it, is decoded
without the rest of the shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from quayside.llm.files import attempt_name, pack_arrays, read_file, unpack_arrays, write_file
from quayside.llm.repair import Grammar, compress
from quayside.llm.tokens import tokenizer

MANIFEST = "part int, number int, file string, n_docs long, n_ids long"
DOCUMENT = "doc_id long, start long, n_tokens long, ids binary"


class TokenShard:
    """One shard file: ``doc_ids`` (masked where null), ``n_tokens`` and random access to ids."""

    def __init__(self, content: bytes) -> None:
        a, meta = unpack_arrays(content)
        self.doc_ids = np.ma.masked_array(a["doc_ids"], a["null_ids"].astype(bool))
        self.n_tokens = a["n_tokens"].astype(np.int64)
        self.ends, self.symbols = a["ends"], a["symbols"]
        self.grammar = Grammar(meta["vocabulary"], a["rules"], a["lengths"].astype(np.int64))

    def ids(self, k: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids ``start:stop`` of the shard's document number ``k``; other symbols stay encoded."""
        symbols = self.symbols[self.ends[k - 1] if k else 0 : self.ends[k]]
        stop = int(self.n_tokens[k]) if stop is None else min(stop, int(self.n_tokens[k]))
        behind = np.cumsum(self.grammar.symbol_lengths(symbols))
        first, last = np.searchsorted(behind, start, "right"), np.searchsorted(behind, stop, "left") + 1
        before = int(behind[first - 1]) if first else 0
        return self.grammar.decode(symbols[first:last])[start - before : stop - before]


def write_shards(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0, shard_ids: int = 2_000_000) -> DataFrame:
    """Encode every text with ``end_id`` behind it and write shards; the manifest, one row a shard.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text is empty.
    Null ids come first, and rows that share an id keep the order in which they were read.
    A shard closes at the first document that takes it to ``shard_ids`` ids. The manifest is
    written behind the shards, and only files that it names belong to the store.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        coder = tokenizer(tokenizer_path)
        doc_ids: list[pa.Array] = []
        ids: list[np.ndarray] = []
        counts: list[np.ndarray] = []
        held = 0

        def close() -> pa.RecordBatch:
            keys, sizes = pa.concat_arrays(doc_ids), np.concatenate(counts)
            symbols, ends, grammar = compress(np.concatenate(ids), np.cumsum(sizes), coder.size)
            arrays = {
                "doc_ids": keys.fill_null(0).to_numpy(), "null_ids": keys.is_null().to_numpy(zero_copy_only=False).astype("u1"), "n_tokens": sizes.astype("<u4"),
                "ends": ends, "rules": grammar.rules, "lengths": grammar.lengths.astype("<u4"), "symbols": symbols,
            }
            write_file(folder, name := attempt_name(f"shard-{part:06d}-{number:06d}", ".ids"), pack_arrays(arrays, vocabulary=coder.size, end_id=end_id))
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in (np.int32(part), np.int32(number), name, len(keys), int(sizes.sum()))], ["part", "number", "file", "n_docs", "n_ids"])

        for batch in batches:
            for rows, found, ends in coder.encode_column(batch.column("text")):
                ids.append(np.insert(found, ends, end_id))
                counts.append(np.diff(ends, prepend=0) + 1)
                doc_ids.append(batch.column("doc_id").slice(rows.start, rows.stop - rows.start))
                held += len(ids[-1])
                if held >= shard_ids:
                    yield close()
                    number, held, doc_ids, ids, counts = number + 1, 0, [], [], []
        if doc_ids:
            yield close()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.monotonically_increasing_id().alias("row"))
    ordered = rows.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row").select("doc_id", "text")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_documents(manifest: DataFrame, folder: str) -> DataFrame:
    """Every document of the store: its id, the ids of all documents before it, and its own.

    ``ids`` are little-endian unsigned 32-bit integers. Offsets come from the manifest: sums
    per part, then within each part.
    """
    parts = manifest.groupBy("part").agg(F.sum("n_ids").alias("all_ids"))
    before_part = parts.select("part", (F.sum("all_ids").over(Window.orderBy("part")) - F.col("all_ids")).alias("part_start"))
    earlier = F.sum("n_ids").over(Window.partitionBy("part").orderBy("number")) - F.col("n_ids")
    shards = manifest.withColumn("inside", earlier).join(before_part, "part").select("file", (F.col("part_start") + F.col("inside")).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = TokenShard(read_file(folder, row["file"]))
                starts = row["start"] + np.cumsum(shard.n_tokens) - shard.n_tokens
                first = 0
                while first < len(starts):  # about 400,000 ids at a time
                    last = max(first + 1, int(np.searchsorted(starts, starts[first] + 400_000)))
                    ids = shard.grammar.decode(shard.symbols[shard.ends[first - 1] if first else 0 : shard.ends[last - 1]])
                    sizes = shard.n_tokens[first:last]
                    edges = np.concatenate([[0], np.cumsum(sizes) * 4]).astype("<i4")
                    yield pa.RecordBatch.from_arrays([
                        pa.array(shard.doc_ids.data[first:last], mask=shard.doc_ids.mask[first:last]), pa.array(starts[first:last]), pa.array(sizes),
                        pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(edges.tobytes()), pa.py_buffer(ids.astype("<u4").tobytes())]),
                    ], ["doc_id", "start", "n_tokens", "ids"])
                    first = last

    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # named, or Spark would read all files in one task
    return shards.repartition(tasks, "file").mapInArrow(read, DOCUMENT)
