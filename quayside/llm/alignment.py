"""Alignment of two tokenizers: where tokens of both end at the same byte of a text.

Both tokenizers cut a text into byte ranges. The ends that they share are found by a galloping
intersection: for each end of the shorter list, steps of doubling length through the longer one,
then a binary search within the last step. Shared ends cut the tokens of a text into groups, and
the differences between their ranks say how many tokens of each side a group holds.

Neither tokenizer joins a space to the word before it, so each distinct word is encoded only once
per worker, and all texts of a batch are aligned at once.
"""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quayside.llm.tokens import chunk_starts
from quayside.llm.words import Hasher, text_bytes

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary"


def gallop(short: np.ndarray, long: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks in ``short`` and in ``long`` of every number that both rising lists hold.

    The search for each number of ``short`` begins at its rank ``low`` in ``long``, where no greater number may stand before.
    """
    if not len(long):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    low, step, last = low.copy(), 1, len(long) - 1
    going = np.arange(len(short))
    reach = np.ones(len(short), np.int64)
    while len(going):
        ahead = low[going] + step
        going = going[(ahead <= last) & (long[np.minimum(ahead, last)] <= short[going])]
        low[going] += step
        step *= 2
        reach[going] = step
    high = np.minimum(low + reach, last + 1)
    while len(open_ := np.flatnonzero(high - low > 1)):
        middle = (low[open_] + high[open_]) // 2
        below = long[middle] <= short[open_]
        low[open_[below]], high[open_[~below]] = middle[below], middle[~below]
    found = np.flatnonzero(long[np.minimum(low, last)] == short)
    return found, low[found]


def byte_level_letters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def spread(parts: list[bytes], place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of ``parts[place]`` one after another, and how many each of them has."""
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
    counts = sizes[place]
    behind = np.cumsum(counts)
    take = np.repeat((np.cumsum(sizes) - sizes)[place] - (behind - counts), counts) + np.arange(counts.sum())
    return np.frombuffer(b"".join(parts), np.int32)[take].astype(np.int64), counts


class Aligner:
    """Aligns a byte-level vocabulary of the ``tokenizers`` library (A) with a ``sentencepiece`` model (B).

    ``cache_words`` bounds the memory of the cache, never the result.
    """

    def __init__(self, path_a: str, path_b: str, cache_words: int = 250_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True  # the special tokens' strings are plain text here
        letters = byte_level_letters()
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab(with_added_tokens=False).items():
            self.bytes_a[i] = bytes(letters.get(c, 0) for c in token)
        self.size_b, self.space = self.b.get_piece_size(), [self.b.piece_to_id("▁")]
        pieces = map(self.b.id_to_piece, range(self.size_b))
        self.bytes_b = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.lengths = [np.fromiter(map(len, table), np.int64, len(table)) for table in (self.bytes_a, self.bytes_b)]
        # How each id is written within a group and at the end of its side.
        self.written = [f"{i}{mark}" for size, marks in ((len(self.bytes_a), ",|"), (self.size_b, ",;")) for i in range(size) for mark in marks]
        self.link_type = link_type(len(self.bytes_a) * self.size_b)
        self.cache_words, self.hasher = cache_words, Hasher()
        self.cache: dict[int, tuple[bytes, bytes]] = {}

    def learn(self, keys: list[int], words: list[bytes]) -> None:
        """Keep the ids of both sides for each word; none if the tokens of either don't spell it."""
        gc.disable()  # none of the many small lists here refers to another
        encoded = self.a.encode_batch_fast([word.decode() for word in words], add_special_tokens=False)
        pieces = self.b.encode([word[1:].decode() for word in words], num_threads=1)  # it adds the space again
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        sides, spelt = [], np.ones(len(words), bool)
        for ids, table, lengths in (([e.ids for e in encoded], self.bytes_a, self.lengths[0]), ([b or self.space for b in pieces], self.bytes_b, self.lengths[1])):
            flat = np.fromiter(chain.from_iterable(ids), np.int32)
            ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))
            behind = np.cumsum(lengths[flat])[ends - 1]
            if (behind != np.cumsum(sizes)).any() or b"".join(map(table.__getitem__, flat.tolist())) != b"".join(words):
                spelt &= [b"".join([table[i] for i in own]) == word for own, word in zip(ids, words)]
            raw, cuts = flat.tobytes(), (ends * 4).tolist()
            sides.append([raw[i:j] for i, j in zip([0, *cuts], cuts)])
        for key, a, b, good in zip(keys, *sides, spelt.tolist()):
            self.cache[key] = (a, b) if good else (b"", b"")
        gc.enable()

    def aligned(self, column: pa.Array) -> Iterator[tuple[int, int, int, str, bytes]]:
        """For each text its tokens of A and of B, its groups, these as text, and the id pair at each group's end.

        All texts must begin with a space or be empty.
        """
        for _, data, text_ends in text_bytes(column):
            if not len(data):
                yield from [(0, 0, 0, "", b"")] * len(text_ends)
                continue
            starts = chunk_starts(data, text_ends, inside_words=False)
            starts = starts[data[starts] == 32]
            ends = np.append(starts[1:], len(data))
            distinct, first, place = np.unique(self.hasher.ranges(data, starts, ends), return_index=True, return_inverse=True)
            keys = distinct.tolist()
            new = [k for k, key in enumerate(keys) if key not in self.cache]
            if new:
                text = data.tobytes()
                self.learn([keys[k] for k in new], [text[i:j] for i, j in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            found = [self.cache[key] for key in keys]
            if len(self.cache) > self.cache_words:
                self.cache = dict(zip(keys, found))
            yield from self._texts([a for a, _ in found], [b for _, b in found], place, np.searchsorted(starts, text_ends, "left"))

    def _texts(self, ids_a: list[bytes], ids_b: list[bytes], place: np.ndarray, last_word: np.ndarray) -> Iterator[tuple[int, int, int, str, bytes]]:
        (a, in_a), (b, in_b) = spread(ids_a, place), spread(ids_b, place)
        end_a, end_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        words_a, words_b = np.cumsum(in_a), np.cumsum(in_b)
        # Words end together, so the search for a token begins with its word.
        if len(a) <= len(b):
            rank_a, rank_b = gallop(end_a, end_b, np.repeat(words_b - in_b, in_a))
        else:
            rank_b, rank_a = gallop(end_b, end_a, np.repeat(words_a - in_a, in_b))
        links = a[rank_a] * self.size_b + b[rank_b]
        size_a, size_b = np.diff(rank_a, prepend=-1), np.diff(rank_b, prepend=-1)  # tokens of each group
        marks = np.empty(len(a) + len(b), np.int64)
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[rank_a], last_b[rank_b] = 1, 1
        marks[np.arange(len(a)) + np.repeat(rank_b + 1 - size_b, size_a)] = a * 2 + last_a
        marks[np.arange(len(b)) + np.repeat(rank_a + 1, size_b)] = (b + len(self.bytes_a)) * 2 + last_b
        unspelt = np.append(0, np.cumsum(in_a == 0))
        until_a, until_b = np.append(0, words_a)[last_word], np.append(0, words_b)[last_word]
        until = zip(last_word.tolist(), until_a.tolist(), until_b.tolist(), np.searchsorted(rank_a, until_a, "left").tolist())
        word = i = j = group = 0
        for next_word, next_i, next_j, next_group in until:
            if unspelt[next_word] > unspelt[word]:
                yield 0, 0, 0, "", b""
            else:
                text = "".join(map(self.written.__getitem__, marks[i + j : next_i + next_j].tolist()))
                yield next_i - i, next_j - j, next_group - group, text[:-1], links[group:next_group].astype(self.link_type).tobytes()
            word, i, j, group = next_word, next_i, next_j, next_group


def link_type(pairs: int) -> type:
    """The smallest unsigned integer that tells so many id pairs apart."""
    return np.uint32 if pairs < 1 << 32 else np.uint64


@lru_cache(maxsize=1)
def aligner(path_a: str, path_b: str) -> Aligner:
    """One aligner per Python worker."""
    return Aligner(path_a, path_b)


def align_documents(documents: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Token groups of each row of ``documents`` (``doc_id``, ``text``).

    Texts are read with a space before them, which B adds by itself. ``groups`` lists the ids of
    each group, as in ``a1,a2|b1;a3|b2,b3``; ``links`` holds ``a * size of B + b`` for the last
    ids of each group. Null and empty texts, and those that the tokens of either side don't spell
    byte for byte, have no tokens.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(path_a, path_b)
        for batch in batches:
            ids, done = batch.column("doc_id"), 0
            found: list[tuple] = []
            size = 0
            for row in tool.aligned(batch.column("text")):
                found.append(row)
                size += len(row[3])
                if size > 1 << 24 or done + len(found) == len(batch):
                    yield pa.RecordBatch.from_arrays([ids.slice(done, len(found)), *(pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())))],
                                                     re.findall(r"(\w+) \w+", ALIGNED))
                    done, found, size = done + len(found), [], 0

    text = F.col("text").cast("string")
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.when(text != "", F.concat(F.lit(" "), text)).alias("text")).mapInArrow(rows, ALIGNED)


def parts_of(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in parts of few rows, since the links of a row take more memory once they are numbers."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def link_counts(aligned: DataFrame, size_a: int, size_b: int) -> DataFrame:
    """How often each id pair is linked (``link``, ``n``) in all of ``aligned``.

    Of two tokens that end together one ends with the other, so the letters of both vocabularies
    bound the number of pairs, whatever the number of documents.
    """
    kind = link_type(size_a * size_b)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts_of(batches):
            links, n = np.unique(np.frombuffer(b"".join(batch.column("links").to_pylist()), kind), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(links.astype(np.int64)), pa.array(n)], ["link", "n"])

    return aligned.where("length(links) > 0").select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def link_agreement(aligned: DataFrame, size_a: int, size_b: int) -> DataFrame:
    """``aligned`` without its links, but with their number ``n_links``, their counts' sum ``count_sum``, and ``n_best``.

    A link is among the best if no other id of A is linked with its id of B more often.
    """
    counts = link_counts(aligned, size_a, size_b).toPandas().sort_values("link")
    known, n = counts["link"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    highest = np.zeros(size_b, np.int64)
    np.maximum.at(highest, known % size_b, n)
    best, kind = n == highest[known % size_b], link_type(size_a * size_b)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts_of(batches):
            raw = batch.column("links").to_pylist()
            place = np.searchsorted(known, np.frombuffer(b"".join(raw), kind).astype(np.int64))
            ends = np.cumsum([len(r) for r in raw]) // np.dtype(kind).itemsize
            sums = [np.diff(np.append(0, np.append(0, np.cumsum(values[place]))[ends])) for values in (best.astype(np.int64), n)]
            new = [pa.array(np.diff(np.append(0, ends))), *map(pa.array, sums)]
            yield pa.RecordBatch.from_arrays([c for c, name in zip(batch.columns, batch.schema.names) if name != "links"] + new, [name for name in batch.schema.names if name != "links"] + ["n_links", "n_best", "count_sum"])

    kept = aligned.drop("links").schema
    return aligned.mapInArrow(rate, kept.add("n_links", "long").add("n_best", "long").add("count_sum", "long"))


def align_tokenizers(documents: DataFrame, path_a: str, path_b: str, folder: str) -> DataFrame:
    """Alignment of two tokenizers over all documents: a row for each with its counts, a digest of its groups and how usual its links are.

    Texts are encoded once; links and digests wait in ``folder`` until all links are counted.
    """
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    align_documents(documents, path_a, path_b).withColumn("groups_sha256", digest).drop("groups").write.parquet(f"{folder}/aligned")
    sizes = Tokenizer.from_file(path_a).get_vocab_size(), SentencePieceProcessor(model_file=path_b).get_piece_size()
    return link_agreement(documents.sparkSession.read.parquet(f"{folder}/aligned"), *sizes)
