"""Order-preserving packing of documents into training sequences of bounded length.

Cuts are chosen by dynamic programming over document ends, sentence ends and, where a
sentence is long, places inside it: the cuts that cost least in padding plus penalties for
splitting a document. The best earlier cut within one sequence's length comes from a
monotone queue, so the work is proportional to the number of possible cuts.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from quayside.llm.tokens import tokenizer

PIECE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
SENTENCE_CUT, FORCED_CUT = 8, 96  # penalties in tokens of padding
FORCED_EVERY = 128
SEQUENCES_AT_ONCE = 256


def possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, sentence_end: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which a sequence may end, and the penalty of each."""
    penalty = np.full(len(ids) + 1, -1, np.int64)
    penalty[1:][sentence_end[ids]] = SENTENCE_CUT
    penalty[0] = 0
    penalty[doc_ends] = 0
    places = np.flatnonzero(penalty >= 0)
    gaps = np.diff(places)
    every = min(FORCED_EVERY, length)
    forced = [np.arange(a + every, a + gap, every) for a, gap in zip(places[:-1][gaps > every].tolist(), gaps[gaps > every].tolist())]
    if forced:
        penalty[np.concatenate(forced)] = FORCED_CUT
        places = np.flatnonzero(penalty >= 0)
    return places, penalty[places]


def cheapest_cuts(places: list[int], penalties: list[int], length: int) -> list[int]:
    """The cuts from the first to the last place with the least padding and penalties.

    With ``f(j)`` the least cost up to place ``j``, ``f(j) = length - places[j] + penalties[j]
    + min(f(i) + places[i])`` over every ``i`` at most ``length`` before ``j``.
    """
    came_from = [0] * len(places)
    queue = deque([(places[0], 0, places[0])])  # f(i) + places[i], i, places[i]; costs rise from left to right
    for j in range(1, len(places)):
        at = places[j]
        while queue[0][2] < at - length:
            queue.popleft()
        best = queue[0]
        came_from[j] = best[1]
        cost = length + penalties[j] + best[0]
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, j, at))
    cuts, j = [places[-1]], len(places) - 1
    while j:
        j = came_from[j]
        cuts.append(places[j])
    return cuts[::-1]


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Every id of every document in exactly one piece of a sequence of at most ``length`` ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each text is followed by
    ``end_id``, so a null or empty text is one id. Documents keep the order in which they are
    read, each read partition is packed by itself, and only its last sequence may be short.
    ``start`` counts a document's ids before the piece, ``offset`` those before it in its
    sequence; ``ids`` are little-endian unsigned 32-bit integers.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tokenizer(tokenizer_path)
        sentence_end = coder.ids_ending_with(".!?\n")
        sequence = TaskContext.get().partitionId() << 36
        ids, keys = np.zeros(0, np.uint32), pa.array([], pa.int64())
        starts, sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)  # a document's start is negative once its first pieces are out

        def emit(everything: bool) -> pa.RecordBatch:
            nonlocal ids, keys, starts, sizes, sequence
            places, penalties = possible_cuts(ids, starts + sizes, sentence_end, length)
            cuts = np.array(cheapest_cuts(places.tolist(), penalties.tolist(), length))
            if not everything:
                cuts = cuts[:-2]  # the last cuts depend on what follows
            edges = np.unique(np.concatenate([cuts, (starts + sizes)[starts + sizes < cuts[-1]]]))
            at, size = edges[:-1], np.diff(edges)
            doc = np.searchsorted(starts + sizes, at, "right")
            own = np.searchsorted(cuts, at, "right") - 1
            out = pa.RecordBatch.from_arrays([
                keys.take(pa.array(doc)), pa.array(at - starts[doc]), pa.array(size), pa.array(sizes[doc]), pa.array(sequence + own), pa.array(at - cuts[own]),
                pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer((edges * 4).astype("<i4").tobytes()), pa.py_buffer(ids[: cuts[-1]].astype("<u4").tobytes())]),
            ], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            sequence += len(cuts) - 1
            left = int(np.searchsorted(starts + sizes, cuts[-1], "right"))
            ids, keys, starts, sizes = ids[cuts[-1] :], keys.slice(left), starts[left:] - cuts[-1], sizes[left:]
            return out

        for batch in batches:
            for rows, found, ends in coder.encode_column(batch.column("text")):
                new = np.diff(ends, prepend=0) + 1
                starts = np.concatenate([starts, len(ids) + np.cumsum(new) - new])
                ids = np.concatenate([ids, np.insert(found, ends, end_id)])
                sizes = np.concatenate([sizes, new])
                keys = pa.concat_arrays([keys, batch.column("doc_id").slice(rows.start, rows.stop - rows.start)])
                if len(ids) >= SEQUENCES_AT_ONCE * length:
                    yield emit(False)
        if len(ids):
            yield emit(True)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(pack, PIECE)
