"""Near-duplicate documents by a set-similarity join over chosen paths of minwise tokens.

A document's set holds its distinct runs of words. In each of several independent trees,
documents branch by the smallest hash of their set under the tree's own hash functions, so
documents that share much of their sets tend to share the path. Small nodes are compared
exhaustively. Members of large ones go on along the rarest shingles that they share with others:
two similar sets always have one of those in common, see :func:`rare_steps`. Whatever looks
alike is confirmed on the full sets.

Texts with equal sets are one class, compared once. Members of a node are first compared with
one leader. Classes found to be connected need no further comparison with each other, so a
large group of copies costs one comparison a member and not one a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from quayside.llm.components import connected_components
from quayside.llm.words import NOT_SPACE, Hasher, distinct, mixed, powers, text_bytes, word_hashes

SKETCH = "row long, doc_id long, content long, n_shingles long, set_a long, set_b long, tokens array<int>, shingles binary"
_WORD_BASE = 0xA24BAED4963EE407


@dataclass(frozen=True)
class Settings:
    """``least_percent`` of the union must be shared. More ``trees`` raise the share of links found.

    With 12 trees, a pair at a similarity of 0.8 shares fewer than ``least_shared`` first tokens in
    6 of 100,000 cases, and its ``tokens`` agree in fewer than ``least_agreeing`` in 1 of 100,000.
    A node is compared exhaustively if that takes at most ``node_size`` comparisons a member; a
    larger one branches by shared shingles, which loses no pair. ``levels`` and ``boughs`` set how
    many :func:`further_tokens` a row has.
    """

    shingle_words: int = 5
    least_percent: int = 80
    trees: int = 12
    tokens: int = 48
    least_shared: int = 4
    least_agreeing: int = 26
    node_size: int = 8
    levels: int = 9
    boughs: int = 4


def packed(hashes: np.ndarray) -> bytes:
    """The upper 40 bits of sorted hashes, five bytes each."""
    return (hashes >> np.uint64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The numbers that :func:`packed` has stored."""
    out = np.zeros((len(data) // 5, 8), np.uint8)
    out[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return out.view("<u8").ravel()


def sketch(documents: DataFrame, settings: Settings) -> DataFrame:
    """For each row a hash of its content, its set's size, two hashes and minwise tokens, and the set itself, see :func:`packed`."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        number = TaskContext.get().partitionId() << 36
        k = settings.shingle_words
        factors = powers(_WORD_BASE, k)
        odd = mixed(np.arange(1, settings.tokens + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            for part, data, ends in text_bytes(batch.column("text"), 1 << 20):
                words, word_ends = word_hashes(hasher, data, ends, NOT_SPACE)
                counts = np.diff(word_ends, prepend=0)
                grams = np.zeros(max(0, len(words) - k + 1), np.uint64)
                for i, factor in enumerate(factors):
                    grams += mixed(words[i : len(words) - k + 1 + i]) * factor
                grams = mixed(grams)
                sets = []
                for end, count in zip(word_ends.tolist(), counts.tolist()):
                    if count >= k:
                        sets.append(distinct(grams[end - count : end - k + 1]))
                    elif count:  # fewer words than a shingle has: the sequence as a whole
                        sets.append(mixed(np.array([np.sum(mixed(words[end - count : end]) * factors[:count]) + np.uint64(count)])))
                    else:
                        sets.append(np.zeros(0, np.uint64))
                sizes = np.array([len(s) for s in sets])
                flat = np.concatenate(sets)
                filled = np.flatnonzero(sizes)
                starts = (np.cumsum(sizes) - sizes)[filled]
                set_a, set_b, tokens = np.zeros(len(sets), np.uint64), np.zeros(len(sets), np.uint64), np.zeros((len(sets), settings.tokens), np.uint32)
                if len(filled):
                    set_a[filled] = np.add.reduceat(flat, starts)
                    set_b[filled] = np.bitwise_xor.reduceat(flat * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(7), starts)
                    for t in range(settings.tokens):
                        tokens[filled, t] = np.minimum.reduceat(((flat ^ odd[t] >> np.uint64(3)) * odd[t] >> np.uint64(32)).astype(np.uint32), starts)
                yield pa.RecordBatch.from_arrays([
                    pa.array(number + np.arange(len(sets))), *(batch.column(name).slice(part.start, len(sets)) for name in ("doc_id", "content")), pa.array(sizes), pa.array(set_a.view(np.int64)), pa.array(set_b.view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * settings.tokens, tokens.view(np.int32).ravel()),
                    pa.array([packed(s) for s in sets], pa.binary()),
                ], ["row", "doc_id", "content", "n_shingles", "set_a", "set_b", "tokens", "shingles"])
                number += len(sets)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), content().alias("content")).mapInArrow(rows, SKETCH)


def content() -> Column:
    """A hash of a row's id and text."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def agreeing(a: str, b: str) -> Column:
    """Number of minwise tokens that two documents share."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.when(x == y, 1).otherwise(0)), F.lit(0), lambda total, x: total + x)


def brief_tokens(count: int) -> Column:
    """The last 4 bits of each of ``count`` minwise tokens, 16 of them in a number."""
    bits = [F.shiftleft(F.col("tokens")[t].bitwiseAND(15).cast("long"), 4 * (t % 16)) for t in range(count)]
    return F.array(*[reduce(Column.bitwiseOR, bits[i : i + 16]) for i in range(0, count, 16)])


def may_agree(a: str, b: str, settings: Settings) -> Column:
    """Whether two :func:`brief_tokens` leave room for ``least_agreeing`` equal tokens. Equal tokens have equal last bits, so no such pair is lost."""
    def differing(x: Column) -> Column:
        folded = x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseOR(F.shiftrightunsigned(x, 2)).bitwiseOR(F.shiftrightunsigned(x, 3))
        return F.bit_count(folded.bitwiseAND(F.lit(0x1111111111111111)))

    parts = [differing(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(-(-settings.tokens // 16))]
    return reduce(Column.__add__, parts) <= settings.tokens - settings.least_agreeing


def further_tokens(sets: DataFrame, settings: Settings) -> DataFrame:
    """For each row more minwise tokens, by which trees can branch below their first: ``levels - 1`` for each bough, all by hash functions of their own."""
    n = settings.trees * settings.boughs * (settings.levels - 1)

    @F.pandas_udf("array<int>")
    def tokens(sets_: pd.Series) -> pd.Series:
        odd = mixed(np.arange(settings.tokens + 1, settings.tokens + n + 1, dtype=np.uint64)) | np.uint64(1)

        def one(data: bytes) -> np.ndarray:
            hashes, least = unpacked(data)[:, None], np.full(n, 0xFFFFFFFF, np.uint64)
            for at in range(0, len(hashes), 1024):
                np.minimum(least, ((hashes[at : at + 1024] ^ odd >> np.uint64(3)) * odd >> np.uint64(32)).min(0), out=least)
            return least.astype(np.uint32).view(np.int32)
        return sets_.map(one)

    return sets.select("row", tokens("shingles").alias("further"))


def bitmaps(rows: DataFrame) -> DataFrame:
    """The numbers of ``rows`` as bitmaps for :func:`marked`."""
    return rows.groupBy(F.bitmap_bucket_number("row").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("row")).alias("marks"))


def marked(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """The ``rows`` whose number is set in the bitmaps ``marks``.

    A bitmap takes one bit a row, so Spark can broadcast it where it would shuffle all ``rows`` to meet a list of numbers.
    """
    place = F.bitmap_bit_position("row")
    byte = F.conv(F.hex(F.substring("marks", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    set_there = F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1
    return rows.withColumn("bucket", F.bitmap_bucket_number("row")).join(marks, "bucket").where(set_there).drop("bucket", "marks")


def confirmed(pairs: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full sets share at least ``least_percent`` of their union."""

    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        def one(x: bytes, y: bytes) -> bool:
            a, b = unpacked(x), unpacked(y)
            both = np.sort(np.concatenate([a, b]), kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            return 100 * common >= least_percent * (len(a) + len(b) - common)
        return pd.Series([one(x, y) for x, y in zip(left, right)], dtype=bool)

    side = lambda name: sets.select(F.col("row").alias(name), F.col("shingles").alias(f"set_{name}"))
    return pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").where(alike("set_a", "set_b")).select("a", "b")


def close_in_size(a: str, b: str, least_percent: int) -> Column:
    """Whether two sets of these sizes can share ``least_percent`` of their union: the smaller one bounds what they share."""
    return 100 * F.least(a, b) >= least_percent * F.greatest(a, b)


def least_common(size: str, least_percent: int) -> Column:
    """How many shingles a set of this size must share with any similar one."""
    return F.ceil(F.col(size) * least_percent / 100).cast("long")


def rare_steps(sets: DataFrame, least_percent: int) -> DataFrame:
    """For each set the shingles of which any similar set has at least one.

    Shingles are ordered by the number of ``sets`` that hold them, those of a single set left out.
    Similar sets share at least :func:`least_common` shingles, so the first one they share has as
    many behind it in both. Returns ``row``, ``n_shingles``, ``shared`` (how many of them other
    sets hold), ``node`` (the shingle) and ``reach``: the most that two sets can share if this is
    their first shared one. A set with too many shingles of its own has no rows.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                sizes = part.column("n_shingles").to_numpy()
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(part.column("row").to_numpy(), sizes)), pa.array(np.repeat(sizes, sizes)), pa.array(unpacked(b"".join(part.column("shingles").to_pylist())).view(np.int64)),
                ], ["row", "n_shingles", "node"])

    held = sets.select("row", "n_shingles", "shingles").mapInArrow(rows, "row long, n_shingles long, node long")
    several = held.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
    ordered = held.join(several, "node").groupBy("row", "n_shingles").agg(F.sort_array(F.collect_list(F.struct("n", "node"))).alias("order"))
    ordered = ordered.withColumn("shared", F.size("order").cast("long")).withColumn("spare", F.col("shared") - least_common("n_shingles", least_percent)).where("spare >= 0")
    steps = ordered.select("row", "n_shingles", "shared", F.posexplode(F.slice("order", F.lit(1), (F.col("spare") + 1).cast("int"))).alias("place", "step"))
    return steps.select("row", "n_shingles", "shared", "step.node", (F.col("shared") - F.col("place")).alias("reach"))


def enough_in_common(most: Column, a: str, b: str, least_percent: int) -> Column:
    """Whether sets of the sizes ``a`` and ``b`` can be similar if they share ``most`` shingles."""
    return (100 + least_percent) * most >= least_percent * (F.col(a) + F.col(b))


def apart_on_steps(steps: DataFrame, least_percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of different ``component`` that share one of :func:`rare_steps` and may be similar.

    Whoever is outside the largest component of a node looks for partners there. In nodes with many
    members it only looks among the sizes that its ``reach`` allows, in classes of 2.5 %: the more
    shingles a set has to itself, the fewer these are, which keeps the work on large groups small.
    """
    parts = steps.groupBy("node", "component").agg(F.count("*").alias("n"))
    nodes = parts.groupBy("node").agg(F.sum("n").alias("n"), F.count("*").alias("parts"), F.max(F.struct("n", "component")).alias("largest")).where("parts > 1")
    inside = steps.join(nodes.select("node", "n", F.col("largest.component").alias("largest")), "node")
    size_class = lambda size: F.when(F.col("n") > 64, F.floor(F.log(size) / F.log(F.lit(1.025)))).otherwise(F.lit(0).cast("long"))
    largest_partner = F.floor(F.least(F.col("reach") * (100 + least_percent) / least_percent - F.col("n_shingles"), F.col("n_shingles") * 100 / least_percent) + 1e-6)
    left = inside.where("component <> largest").withColumn("least", least_common("n_shingles", least_percent)).withColumn("most", largest_partner).where("most >= least")
    left = left.select("node", F.explode(F.sequence(size_class(F.col("least")), size_class(F.col("most")))).alias("size_class"), F.col("row").alias("x"), F.col("n_shingles").alias("size_x"), F.col("reach").alias("reach_x"), F.col("component").alias("component_x"))
    right = inside.select("node", size_class(F.col("n_shingles")).alias("size_class"), "row", "n_shingles", "reach", "component")
    fit = (F.col("component") != F.col("component_x")) & close_in_size("size_x", "n_shingles", least_percent) & enough_in_common(F.least("reach_x", "reach"), "size_x", "n_shingles", least_percent)
    return left.join(right, ["node", "size_class"]).where(fit).select(F.least("x", "row").alias("a"), F.greatest("x", "row").alias("b"))


def similar_classes(documents: DataFrame, folder: str, settings: Settings) -> tuple[DataFrame, DataFrame]:
    """The sketches, and the classes of equal sets with their ``component``, both written to ``folder``.

    A class has ``set_a`` and ``set_b``, the smallest ``row`` and ``doc_id`` of its documents, and as
    ``component`` the smallest row of the classes it is linked to, directly or through others.
    """
    spark = documents.sparkSession

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    caches: list[DataFrame] = []

    def cached(frame: DataFrame) -> DataFrame:
        """A small step between two written ones; its size is known to the joins that follow, and a lost part is made again."""
        caches.append(frame.persist())
        frame.count()
        return frame

    def release() -> None:
        while caches:
            caches.pop().unpersist()

    sketches = written(sketch(documents, settings), "sketches")
    classes = written(sketches.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("row").alias("row"), F.min("doc_id").alias("doc_id")), "classes")

    # First tokens of every tree; a class that shares too few of them with any other has no partner.
    first = [F.struct(F.lit(t).alias("tree"), F.col("tokens")[t].alias("token")) for t in range(settings.trees)]
    paths = sketches.select("row", "tokens").join(classes.select("row"), "row")
    firsts = paths.select("row", F.explode(F.array(*first)).alias("node")).select("row", F.xxhash64("node").alias("node"))
    shared = cached(firsts.groupBy("node").agg(F.count("*").alias("n"), F.min("row").alias("leader")).where("n > 1"))
    grouped = written(firsts.join(shared, "node").select("row", "node", "leader", (F.col("n") - 1 > 2 * settings.node_size).alias("large")), "grouped")
    active = grouped.groupBy("row").agg(F.count("*").alias("n"), F.max("large").alias("large")).where(F.col("n") >= settings.least_shared)
    sets = written(marked(sketches.select("row", "n_shingles", "tokens", "shingles"), written(bitmaps(active), "marks")), "sets")
    tokens = sets.select("row", "n_shingles", "tokens", brief_tokens(settings.tokens).alias("brief"))
    steps = written(rare_steps(marked(sets, written(bitmaps(active.where("large")), "large")), settings.least_percent), "steps")

    def look_alike(pairs: DataFrame) -> DataFrame:
        """Pairs whose minwise tokens agree often enough to be worth the full comparison."""
        side = lambda name: tokens.select(F.col("row").alias(name), F.col("n_shingles").alias(f"size_{name}"), F.col("tokens").alias(f"tokens_{name}"))
        both = pairs.join(side("a"), "a").join(side("b"), "b").where(close_in_size("size_a", "size_b", settings.least_percent))
        return both.withColumn("agreeing", agreeing("tokens_a", "tokens_b")).where(F.col("agreeing") >= settings.least_agreeing)

    # Each class against one leader of each of its nodes: the smallest, or in large nodes the one with the fewest shingles of its own,
    # which is most like the others. The most similar leader is enough to connect a group.
    typical = steps.groupBy("node").agg(F.max(F.struct(F.col("shared") / F.col("n_shingles"), "n_shingles", "row")).alias("leader"))
    led = steps.join(typical, "node").select("row", "shared", "n_shingles", F.col("leader.row").alias("leader"), F.col("leader.n_shingles").alias("size"))
    led = led.where((F.col("row") != F.col("leader")) & close_in_size("n_shingles", "size", settings.least_percent) & enough_in_common(F.col("shared"), "n_shingles", "size", settings.least_percent))
    to_leader = grouped.where("row <> leader and not large").select("row", "leader").unionByName(led.select("row", "leader")).select(F.col("row").alias("a"), F.col("leader").alias("b")).distinct()
    nearest = look_alike(to_leader).groupBy("a").agg(F.max(F.struct("agreeing", "b")).alias("best")).select("a", "best.b")

    def connected(placed: DataFrame, links: DataFrame, name: str) -> DataFrame:
        """The rows of ``placed`` with the components that ``links`` merge; only components that gained a link are worked on."""
        end = lambda side: placed.select(F.col("row").alias(side), F.col("component").alias(f"component_{side}"))
        merged = links.join(end("a"), "a").join(end("b"), "b").select(F.col("component_a").alias("a"), F.col("component_b").alias("b")).distinct()
        moved = connected_components(merged, f"{folder}/components-{name}").select(F.col("node").alias("component"), F.col("component").alias("merged"))
        return written(placed.join(moved, "component", "left").withColumn("component", F.coalesce("merged", "component")).drop("merged"), f"placed-{name}")

    links = written(confirmed(cached(nearest), sets, settings.least_percent), "leader-links")
    placed = connected(tokens.drop("tokens").withColumn("component", F.col("row")), links, "leaders")
    release()

    # What is not connected yet is compared within small nodes and along the steps of large ones.
    members = grouped.where("not large").select("row", "node").join(placed, "row")
    others = members.select("node", F.col("row").alias("x"), F.col("n_shingles").alias("size_x"), F.col("brief").alias("brief_x"), F.col("component").alias("component_x"))
    differ = (F.col("x") < F.col("row")) & (F.col("component") != F.col("component_x")) & close_in_size("size_x", "n_shingles", settings.least_percent) & may_agree("brief_x", "brief", settings)
    near = others.join(members, "node").where(differ).select(F.col("x").alias("a"), F.col("row").alias("b"))
    far = apart_on_steps(written(steps.join(placed.select("row", "component"), "row"), "steps-placed"), settings.least_percent)
    pairs = cached(look_alike(near.unionByName(far).distinct()).select("a", "b"))
    links = written(confirmed(pairs, sets, settings.least_percent), "links")
    release()
    if links.take(1):
        placed = connected(placed, links, "last")
    return sketches, written(classes.join(placed.select("row", "component"), "row", "left").withColumn("component", F.coalesce("component", "row")), "class-components")


def near_duplicates(documents: DataFrame, folder: str, settings: Settings = Settings()) -> DataFrame:
    """Every document with the size of its set and its group of near-duplicates.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of the group) and ``kept``, true for the
    document that gives the group its id. A null text, or one without words, is a group of its
    own. Rows that repeat a ``doc_id`` and its text are kept or not together; a null ``doc_id``
    is kept only if its whole group has none.
    """
    sketches, classes = similar_classes(documents, folder, settings)
    smallest = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    smallest.write.parquet(f"{folder}/smallest")
    smallest = documents.sparkSession.read.schema(smallest.schema).parquet(f"{folder}/smallest")
    ids = classes.join(smallest, "component").select("set_a", "set_b", "component_id", F.lit(True).alias("grouped"))
    ids.write.parquet(f"{folder}/class-ids")
    ids = documents.sparkSession.read.schema(ids.schema).parquet(f"{folder}/class-ids")
    found = sketches.select("doc_id", "n_shingles", "set_a", "set_b").join(ids, ["set_a", "set_b"], "left")
    component = F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def without_near_duplicates(documents: DataFrame, folder: str, settings: Settings = Settings()) -> DataFrame:
    """One row of each group of near-duplicates, with all its columns: that with the smallest ``doc_id``.

    A null ``doc_id`` stays only if its whole group has none. Rows whose text is null or has no
    words all stay. Of rows that repeat both id and text, one stays.
    """
    sketches, classes = similar_classes(documents, folder, settings)
    members = sketches.join(classes.select("set_a", "set_b", "component"), ["set_a", "set_b"]).select("component", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "content").alias("member"))
    copies = members.groupBy("component", "member").agg(F.count("*").alias("copies"))
    keepers = copies.groupBy("component").agg(F.min(F.struct("member", "copies")).alias("first")).select("first.member.content", "first.copies")
    keepers.write.parquet(f"{folder}/keepers")
    keepers = documents.sparkSession.read.schema(keepers.schema).parquet(f"{folder}/keepers")
    rows = documents.select(F.struct("*").alias("record"), content().alias("content"), F.coalesce(F.col("text").cast("string").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)).alias("worded"))
    found = rows.where("worded").join(keepers, "content")
    repeated = found.where("copies > 1").groupBy("content").agg(F.first("record").alias("record"))
    kept = found.where("copies = 1").select("record").unionByName(repeated.select("record")).unionByName(rows.where("not worded").select("record"))
    return kept.select("record.*")
