"""A hierarchical Pitman-Yor language model over all documents.

Each word that occurs as a context has a restaurant, whose customers are the words that follow it.
Customers of one word sit at tables; each table sends one customer to the parent restaurant, which
all contexts share and which falls back on equal chances for all words. A Gibbs sweep takes the
customers of every pair of context and word out and seats them again one by one, given the tables
that all others held after the sweep before. The chance of a word is the average over the last sweeps.

Documents are cut into blocks of a few million bytes. A block knows each of its distinct words and
pairs once. What blocks have to know of each other (corpus-wide counts and tables) goes through
buckets of keys: every block sends its keys and values, and gets the totals of its own keys back. No task or
driver ever holds the model. Random numbers are hashes of the pair, so a repeated task, or another block
that holds the same pair, seats its customers alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from quayside.llm.words import NOT_SPACE, Hasher, mixed, text_bytes, word_hashes

BLOCKS = "block long, doc_ids binary, held_out binary, ends binary, tokens binary, words binary, counts binary, n_tokens long, n_trained long"
SLICES = "bucket long, block long, keys binary, values binary"
REPLIES = "block long, step int, bucket long, values binary, totals array<long>"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
END = np.uint64(0x2545F4914F6CDD1D)  # stands for the end of a text; a word has this hash once in 2 ** 64
STRENGTH = 1.0
ONE_BY_ONE = 8


def packed(values: np.ndarray) -> bytes:
    """Numbers from 0 on as compressed bytes, all lowest bytes first; before them, how many bytes a number takes and how many there are."""
    values = np.ascontiguousarray(values, "<i8")
    width = (int(values.view(np.uint64).max(initial=1)).bit_length() + 7) // 8
    planes = values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return bytes([width]) + len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(raw: bytes) -> np.ndarray:
    width, size = raw[0], int.from_bytes(raw[1:9], "little")
    values = np.zeros((size // width, 8), np.uint8)
    if size:
        values[:, :width] = np.frombuffer(pa.decompress(raw[9:], size, "zstd"), np.uint8).reshape(width, -1).T
    return values.view("<i8").ravel()


def blocks_of(documents: DataFrame, held_out: Column, block_bytes: int) -> DataFrame:
    """Words of all texts as numbers of their block's word list, with how often each occurs in texts to learn from."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, number = Hasher(), TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, held = batch.column("doc_id").to_numpy(zero_copy_only=False), batch.column("held_out").to_numpy(zero_copy_only=False)
            for rows, data, ends in text_bytes(batch.column("text"), block_bytes):
                hashes, word_ends = word_hashes(hasher, data, ends, NOT_SPACE)
                tokens = np.insert(mixed(hashes), word_ends, END)
                token_ends = word_ends + np.arange(1, len(word_ends) + 1)
                words, place, uses = np.unique(tokens, return_inverse=True, return_counts=True)
                usual = np.argsort(-uses, kind="stable")  # frequent words get small numbers, which compress well
                words, place = words[usual], np.argsort(usual)[place]
                learnt = np.repeat(~held[rows], np.diff(token_ends, prepend=0))
                counts = np.bincount(place[learnt], minlength=len(words))
                row = [number, ids[rows].astype("<i8").tobytes(), held[rows].tobytes(), packed(token_ends), packed(place), words.tobytes(), packed(counts), len(tokens), int(learnt.sum())]
                yield pa.RecordBatch.from_arrays([pa.array([value]) for value in row], BLOCKS_NAMES)
                number += 1

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                            F.coalesce(held_out, F.lit(False)).alias("held_out")).mapInArrow(cut, BLOCKS)


BLOCKS_NAMES = [part.split()[0] for part in BLOCKS.split(", ")]


class Block:
    """One block's tokens, word list and distinct pairs of context and word."""

    def __init__(self, row: dict) -> None:
        self.words = np.frombuffer(row["words"], np.uint64)
        self.tokens, self.ends = unpacked(row["tokens"]), unpacked(row["ends"])
        self.held_out = np.frombuffer(row["held_out"], bool)
        end = int(np.flatnonzero(self.words == END)[0])
        # A text begins where the one before has ended, so the end mark is the first word's context.
        pairs = np.append(end, self.tokens[:-1]) * len(self.words) + self.tokens
        distinct, self.pair = np.unique(pairs, return_inverse=True)
        self.context, self.word = distinct // len(self.words), distinct % len(self.words)
        self.keys = mixed(self.words[self.context] * np.uint64(0x9E3779B97F4A7C15) + self.words[self.word])

    def learnt_pairs(self) -> np.ndarray:
        """How often each distinct pair occurs in the block's texts to learn from."""
        learnt = np.repeat(~self.held_out, np.diff(self.ends, prepend=0))
        return np.bincount(self.pair[learnt], minlength=len(self.keys))


def sliced(block: int, keys: np.ndarray, values: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Keys and their ``values`` (a row for each kind of value), in rising order and cut by bucket.

    Each key is sent as its distance from the one before, which takes fewer bytes.
    """
    order = np.argsort(keys)
    keys, values = keys[order], values[:, order]
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    found, first = np.unique(bucket, return_index=True)
    spans = list(zip(first.tolist(), [*first[1:].tolist(), len(keys)]))
    return pa.RecordBatch.from_arrays([pa.array(found), pa.array([block] * len(found), pa.int64()), pa.array([packed(np.diff(keys[i:j], prepend=np.uint64(0)).view(np.int64)) for i, j in spans]),
                                       pa.array([packed(values[:, i:j].ravel()) for i, j in spans])], ["bucket", "block", "keys", "values"])


def totals(slices: DataFrame, step: int, kinds: int, finish: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """For every slice, the first ``kinds`` of what ``finish`` makes of its keys and their totals over all slices.

    ``finish`` takes distinct keys and a row of totals for each kind of value, and returns rows of
    results. Each bucket also says once what its keys' results add up to.
    """
    def merge(table: pa.Table) -> pa.Table:
        raw = [np.cumsum(unpacked(k).view(np.uint64), dtype=np.uint64) for k in table.column("keys").to_pylist()]
        sizes = np.array([len(k) for k in raw])
        keys = np.concatenate(raw)
        values = np.concatenate([unpacked(v).reshape(-1, n) for v, n in zip(table.column("values").to_pylist(), sizes)], 1)
        distinct, place = np.unique(keys, return_inverse=True)
        sums = np.stack([np.bincount(place, row, len(distinct)).astype(np.int64) for row in values])
        results = finish(distinct, sums)
        ends, sent = np.cumsum(sizes), results[:kinds, place]
        if step == PAIRS:  # one of the blocks that learn a pair accounts for it
            learning = np.flatnonzero(values[0] > 0)
            owner = np.zeros(len(keys), np.int64)
            owner[learning[np.unique(place[learning], return_index=True)[1]]] = 1
            sent = sent * 2 + owner
        parts = [packed(sent[:, i:j].ravel()) for i, j in zip(ends - sizes, ends)]
        sums_once = [results.sum(1).tolist()] + [None] * (len(parts) - 1)
        return pa.table([table.column("block"), pa.array([step] * len(parts), pa.int32()), table.column("bucket"), pa.array(parts), pa.array(sums_once, pa.list_(pa.int64()))],
                        ["block", "step", "bucket", "values", "totals"])

    return slices.groupBy("bucket").applyInArrow(merge, REPLIES)


WORDS, PAIRS = 0, -1


def reply(table: pa.Table, step: int, keys: np.ndarray) -> np.ndarray:
    """All results of one step for a block's ``keys``; counts of pairs are doubled, plus 1 where the block accounts for the pair."""
    rows = sorted((r["bucket"], r["values"]) for r in table.select(["step", "bucket", "values"]).to_pylist() if r["step"] == step)
    parts = [unpacked(raw) for _, raw in rows]
    kinds = sum(map(len, parts)) // len(keys)
    results = np.empty((kinds, len(keys)), np.int64)
    results[:, np.argsort(keys)] = np.concatenate([part.reshape(kinds, -1) for part in parts], 1)
    return results


def tables(keys: np.ndarray, customers: np.ndarray, weight: np.ndarray, discount: float, sweep: int) -> np.ndarray:
    """Tables that ``customers`` of one word take when they sit down one by one.

    A customer opens a table with a chance in proportion to ``weight`` (the strength of the restaurant times the parent's
    chance of the word) and joins the others in proportion to their number less ``discount`` for each table. After the
    first ``ONE_BY_ONE`` customers they come in parties of an eighth of those seated, and a party opens as many tables as
    is to be expected, rounded up or down by chance.
    """
    found = np.minimum(customers, 1)
    rows = np.flatnonzero(customers > 1)
    keys, customers, weight, taken = keys[rows], customers[rows], weight[rows], np.ones(len(rows))
    seated = step = 1
    while len(rows):
        party = np.minimum(max(1, seated // ONE_BY_ONE), customers - seated)
        chance = weight / (weight + seated + (party - 1) / 2 - discount * taken)
        draw = (mixed(keys + np.uint64((sweep << 32) + step)) >> np.uint64(11)).astype(float) * 2.0**-53
        taken += np.minimum(np.floor(party * chance + draw), party)
        seated, step = seated + max(1, seated // ONE_BY_ONE), step + 1
        full = customers <= seated
        found[rows[full]] = taken[full]
        if full.any():
            rows, keys, customers, weight, taken = (column[~full] for column in (rows, keys, customers, weight, taken))
    return found


class Restaurants:
    """Chances of words and pairs after one sweep, for the words of one block."""

    def __init__(self, state: np.ndarray, sums: dict, discount: float) -> None:
        self.tables, customers, own_tables = state[:3]
        self.discount = discount
        spread = (STRENGTH + sums["discount"] * sums["tables"]) / (sums["words"] + 1)
        self.parent = (customers - sums["discount"] * own_tables + spread) / (STRENGTH + sums["customers"])

    def weight(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        return (STRENGTH + self.discount * self.tables[context]) * self.parent[word]


def discount_of(once: int, twice: int) -> float:
    """The usual estimate from how many things were seen once and twice."""
    return min(0.95, max(0.05, once / max(1, once + 2 * twice)))


def score_documents(documents: DataFrame, held_out: Column, folder: str, sweeps: int = 3, averaged: int = 2,
                    block_bytes: int = 6 << 20, bucket_tokens: int = 1 << 20) -> DataFrame:
    """Score all rows of ``documents`` (``doc_id``, ``text``) by a model of those for which ``held_out`` is not true.

    Words are runs of anything but ASCII white space, with A to Z in lower case; the end of a text
    counts as one more token. ``score`` is the base-10 logarithm of the text's chance. ``base_score``
    is the same by smoothed counts of single words. ``n_known`` counts tokens that the training texts hold,
    which have ``train_tokens`` tokens in all. Null and empty texts are an end alone. Without training texts all words are equally likely.
    """
    spark = documents.sparkSession

    def free_shuffles() -> None:
        """Spark deletes a step's shuffle files once the driver has collected its plan."""
        spark.sparkContext._jvm.System.gc()

    def written(frame: DataFrame, name: str) -> DataFrame:
        free_shuffles()  # again: right after a step, Spark's listeners may still hold its plan
        schema = frame.schema
        frame.write.parquet(f"{folder}/{name}")
        del frame
        free_shuffles()
        return spark.read.schema(schema).parquet(f"{folder}/{name}")

    blocks = written(blocks_of(documents, held_out, block_bytes), "blocks")
    n_tokens, trained = blocks.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_trained"), F.lit(0))).first()
    buckets = max(1, n_tokens // bucket_tokens)

    def each(rows: DataFrame, cut: Callable[[dict], pa.RecordBatch]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    yield cut(batch.slice(i, 1).to_pylist()[0])
        return rows.mapInArrow(run, SLICES)

    def summed(replies: DataFrame) -> list[int]:
        """The sum of each kind of result over all distinct keys."""
        rows = replies.where("totals is not null").select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()
        return [r[1] for r in rows] or [0] * 5

    # Corpus-wide counts of words and of pairs.
    count_words = each(blocks.select("block", "words", "counts"), lambda r: sliced(r["block"], np.frombuffer(r["words"], np.uint64), unpacked(r["counts"])[None], buckets))
    words = written(totals(count_words, WORDS, 1, lambda keys, sums: np.stack([sums[0], sums[0] > 0])), "words")
    known = summed(words)[1]

    def cut_pairs(row: dict) -> pa.RecordBatch:
        block = Block(row)
        return sliced(row["block"], block.keys, block.learnt_pairs()[None], buckets)

    pairs = written(totals(each(blocks.drop("counts"), cut_pairs), PAIRS, 1, lambda keys, sums: np.stack([sums[0], sums[0] == 1, sums[0] == 2])), "pairs")
    discount = discount_of(*summed(pairs)[1:3])

    def together(replies: DataFrame, run: Callable[[dict, pa.Table], pa.Table], schema: str, left: DataFrame) -> DataFrame:
        return left.groupBy("block").cogroup(replies.select("block", "step", "bucket", "values").groupBy("block")).applyInArrow(lambda a, b: run(a.to_pylist()[0], b), schema)

    # Pairs seen once have one table for ever. The others are kept apart to be seated again.
    def seat_once(row: dict, replies: pa.Table) -> pa.Table:
        block = Block(row)
        marked = reply(replies, PAIRS, block.keys)[0]
        single, several = np.flatnonzero(marked == 3), np.flatnonzero((marked > 3) & (marked % 2 == 1))
        fixed = np.stack([np.bincount(side[single], minlength=len(block.words)) for side in (block.context, block.word)])
        again = np.stack([block.context[several], block.word[several], marked[several] // 2])
        return pa.table([[row["block"]], [row["words"]], [packed(fixed.ravel())], [packed(again.ravel())]], ["block", "words", "fixed", "pairs"])

    guests = written(together(pairs, seat_once, "block long, words binary, fixed binary, pairs binary", blocks.drop("counts")), "guests")

    # Before the first sweep every customer has a table alone.
    states, sums = [words], [{"customers": trained, "tables": known, "words": known, "discount": 0.5}]
    first_state = lambda counts: np.stack([counts, counts, np.minimum(counts, 1)])
    for sweep in range(1, sweeps + 1):
        before = sums[-1]

        def seat(row: dict, replies: pa.Table, sweep: int = sweep, before: dict = before) -> pa.Table:
            keys = np.frombuffer(row["words"], np.uint64)
            state = reply(replies, sweep - 1, keys)
            rooms = Restaurants(first_state(state[0]) if sweep == 1 else state, before, discount)
            context, word, customers = unpacked(row["pairs"]).reshape(3, -1)
            pair = mixed(keys[context] * np.uint64(0x9E3779B97F4A7C15) + keys[word])
            found = tables(pair, customers, rooms.weight(context, word), discount, sweep)
            sent = unpacked(row["fixed"]).reshape(2, -1) + np.stack([np.bincount(side, found, len(keys)).astype(np.int64) for side in (context, word)])
            return pa.Table.from_batches([sliced(row["block"], keys, sent, buckets)])

        def seat_parents(keys: np.ndarray, found: np.ndarray, sweep: int = sweep, before: dict = before) -> np.ndarray:
            weight = np.full(len(keys), (STRENGTH + before["discount"] * before["tables"]) / (before["words"] + 1))
            return np.stack([*found, tables(keys, found[1], weight, before["discount"], sweep), found[1] == 1, found[1] == 2])

        state = written(totals(together(states[-1], seat, SLICES, guests), sweep, 3, seat_parents), f"sweep-{sweep}")
        _, customers, own_tables, once, twice = summed(state)
        states.append(state)
        sums.append({"customers": customers, "tables": own_tables, "words": known, "discount": discount_of(once, twice)})

    kept = range(sweeps - averaged + 1, sweeps + 1)
    smoothing = trained + 0.5 * (known + 1)

    def score(row: dict, replies: pa.Table) -> pa.Table:
        block = Block(row)
        count = reply(replies, PAIRS, block.keys)[0] // 2
        seen = reply(replies, WORDS, block.words)[0]
        chance = np.zeros(len(count))
        for sweep in kept:
            state = reply(replies, sweep - 1, block.words)
            old = Restaurants(first_state(state[0]) if sweep == 1 else state, sums[sweep - 1], discount)
            new = Restaurants(reply(replies, sweep, block.words), sums[sweep], discount)
            taken = tables(block.keys, count, old.weight(block.context, block.word), discount, sweep)
            met = seen[block.context] > 0
            share = (count - discount * taken + new.weight(block.context, block.word)) / (STRENGTH + seen[block.context])
            chance += np.where(met, share, new.parent[block.word]) / len(kept)
        starts = np.append(0, block.ends[:-1])
        add = lambda values: np.add.reduceat(values[0][values[1]], starts)
        columns = [np.frombuffer(row["doc_ids"], "<i8"), block.held_out, block.ends - starts, add(((seen > 0).astype(np.int64), block.tokens)),
                   add((np.log10((seen + 0.5) / smoothing), block.tokens)), add((np.log10(chance), block.pair))]
        return pa.table([pa.array(c) for c in columns], [part.split()[0] for part in SCORES.split(", ")])

    needed = [pairs, *{min(s, sweeps): states[s] for s in [0, *range(kept[0] - 1, sweeps + 1)]}.values()]
    replies = needed[0]
    for state in needed[1:]:
        replies = replies.unionByName(state)
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/guests")
    done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(done, True)  # only the sweeps needed it
    free_shuffles()
    return together(replies, score, SCORES, blocks.drop("counts")).withColumn("train_tokens", F.lit(int(trained)).cast("long"))
