"""Benchmark items quoted in documents, word for word or with edits.

An item may differ from its quotation by a share of its words. Cut into one piece more than
that error budget, at least one piece must stand unchanged in the document, so exact piece hits
find every candidate. Myers' bit-parallel algorithm then measures the edit distance there.
Short items must be quoted word for word. In scripts without spaces, each character is a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quayside.llm.words import LETTERS_AND_DIGITS, Hasher, powers, text_bytes, word_hashes

MATCH = "doc_id long, item_id long, start long, distance long"
_WORD_BASE = 0xD1342543DE82EF95


def myers_distance(item: list[int], words: list[int], most: int) -> tuple[int, int] | None:
    """The least edit distance of ``item`` to any run of ``words``, and where that run ends; None above ``most``.

    One bit per word of the item holds a column of differences, so a step takes a few operations on whole integers.
    """
    n = len(item)
    full, top = (1 << n) - 1, 1 << (n - 1)
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    up, down, distance = full, 0, n
    best: tuple[int, int] | None = None
    for at, word in enumerate(words):
        equal = places.get(word, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        plus, minus = down | (~(diagonal | up) & full), up & diagonal
        distance += bool(plus & top) - bool(minus & top)
        plus, minus = plus << 1 & full, minus << 1 & full  # a match may begin at any word, so no error enters from above
        up, down = minus | (~(diagonal | plus) & full), plus & diagonal
        if distance <= most and (best is None or distance < best[0]):
            best = distance, at + 1
    return best


class Benchmark:
    """Pieces of benchmark items, by number of words and hash."""

    def __init__(self, item_ids: list[int], texts: list[str], error_share: float, least_words: int) -> None:
        self.hasher = Hasher()
        self.items: list[tuple[int, list[int], int]] = []
        pieces: dict[int, list[tuple[int, int, int]]] = {}
        for item_id, text in zip(item_ids, texts):
            data = np.frombuffer(text.encode(), np.uint8)
            found = word_hashes(self.hasher, data, np.array([len(data)]), LETTERS_AND_DIGITS, cut_unspaced=True)[0]
            if not len(found):
                continue
            most = int(len(found) * error_share) if len(found) >= least_words else 0
            cuts = np.linspace(0, len(found), most + 2).astype(int)
            for a, b in zip(cuts[:-1], cuts[1:]):
                pieces.setdefault(int(b - a), []).append((int(self._grams(found[a:b], int(b - a))[0]), len(self.items), int(a)))
            self.items.append((item_id, found.tolist(), most))
        self.pieces = {}
        for size, entries in pieces.items():
            entries.sort()
            keys = np.array([e[0] for e in entries], np.uint64)
            seen = np.zeros(1 << 20, bool)
            seen[(keys >> np.uint64(44)).astype(np.int64)] = True
            self.pieces[size] = keys, [e[1:] for e in entries], seen

    @staticmethod
    def _grams(words: np.ndarray, size: int) -> np.ndarray:
        """A hash of each run of ``size`` words."""
        total = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for i, power in enumerate(powers(_WORD_BASE, size)):
            total += words[i : len(words) - size + 1 + i] * power
        return total ^ total >> np.uint64(29)

    def matches(self, data: np.ndarray, text_ends: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Text, item id, first word and edit distance of each item's best place in each of the adjoining texts."""
        words, word_ends = word_hashes(self.hasher, data, text_ends, LETTERS_AND_DIGITS, cut_unspaced=True)
        windows: dict[tuple[int, int], set[int]] = {}
        for size, (keys, where, seen) in self.pieces.items():
            grams = self._grams(words, size) if len(words) >= size else np.zeros(0, np.uint64)
            maybe = np.flatnonzero(seen[(grams >> np.uint64(44)).astype(np.int64)])
            low, high = np.searchsorted(keys, grams[maybe], "left"), np.searchsorted(keys, grams[maybe], "right")
            hit = np.flatnonzero(high > low)
            texts = np.searchsorted(word_ends, maybe[hit], "right")
            for at, text, a, b in zip(maybe[hit].tolist(), texts.tolist(), low[hit].tolist(), high[hit].tolist()):
                for item, offset in where[a:b]:
                    windows.setdefault((text, item), set()).add(at - offset)
        out = []
        for (text, item), starts in windows.items():
            item_id, wanted, most = self.items[item]
            begin, end = int(word_ends[text - 1]) if text else 0, int(word_ends[text])
            best, done = None, -1
            for start in sorted(starts):
                a, b = max(begin, start - most, done), min(end, start + len(wanted) + most)
                if b - a < len(wanted) - most:
                    continue
                found = myers_distance(wanted, words[a:b].tolist(), most)
                if found and (best is None or found[0] < best[1]):
                    best = max(0, a + found[1] - len(wanted) - begin), found[0]
                    if found[0] == 0:
                        break
            if best:
                out.append((text, item_id, *best))
        return out

    def matches_in(self, column: pa.Array) -> list[tuple[int, int, int, int]]:
        """The :meth:`matches` of a column of texts, with its rows as text numbers.

        Half a megabyte is searched at a time, since hashes take many times the memory of their text.
        """
        return [(rows.start + text, *found) for rows, data, ends in text_bytes(column, 1 << 19) for text, *found in self.matches(data, ends)]


def benchmark_blocks(benchmark: DataFrame, error_share: float, least_words: int, block_bytes: int) -> Iterator[Benchmark]:
    """The benchmark in parts of about ``block_bytes`` of text, each small enough to send to every task."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    held = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-held // block_bytes)
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        yield Benchmark([r["item_id"] for r in rows], [r["text"] for r in rows], error_share, least_words)


def find_matches(docs: DataFrame, benchmark: DataFrame, error_share: float = 0.2, least_words: int = 8, block_bytes: int = 16 << 20) -> DataFrame:
    """Each document and benchmark item that it quotes: first word of the best place and its edit distance in words.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other columns are
    ignored. At most ``error_share`` of an item's words may be replaced, added or missing. Items of
    fewer than ``least_words`` words match only word for word. Null texts and those without words match
    nothing; repeated rows each match. A benchmark larger than ``block_bytes`` takes several passes.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def matcher(block: Benchmark):
        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, *columns = (pa.array(c, pa.int64()) for c in list(zip(*block.matches_in(batch.column("text")))) or [[], [], [], []])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(rows), *columns], ["doc_id", "item_id", "start", "distance"])
        return match

    out = docs.sparkSession.createDataFrame([], MATCH)
    for block in benchmark_blocks(benchmark, error_share, least_words, block_bytes):
        out = out.unionByName(rows.mapInArrow(matcher(block), MATCH))
    return out


def without_matches(docs: DataFrame, benchmark: DataFrame, error_share: float = 0.2, least_words: int = 8, block_bytes: int = 16 << 20) -> DataFrame:
    """The rows of ``docs``, all columns kept, that quote no benchmark item by the rule of :func:`find_matches`."""
    def cleaner(block: Benchmark):
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[found[0] for found in block.matches_in(batch.column("text"))]] = False
                yield batch.filter(pa.array(keep))
        return clean

    for block in benchmark_blocks(benchmark, error_share, least_words, block_bytes):
        docs = docs.mapInArrow(cleaner(block), docs.schema)
    return docs
