"""Spelling variants: words that differ by one letter, and the common form each of them stands for.

A word with a hole in it is a pair of trie nodes: the node of what stands before the hole in the
forward trie, and the node of what stands after it in the reversed trie. Two words are one
replacement apart if both reach a pair by skipping a letter, and one insertion apart if one
skips a letter where the other has a hole between letters. Nodes are numbered by a hash of
their path, so tasks agree on them without a shared dictionary; a pair has 128 bits.

All words of a pair share every letter but one, so the alphabet bounds its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from quayside.llm.words import Hasher, mixed, text_bytes

LETTER_RUN = "[A-Za-zÀ-ÿ]"
HOLES = "prefix long, suffix long, word_no long, hole int"
#: Kinds of holes: between letters; a letter unlike the one before it; a letter that repeats the one before it.
BETWEEN, LETTER, REPEATED = 0, 1, 2


def letter_runs(documents: DataFrame, least_letters: int = 7) -> DataFrame:
    """``doc_id`` and ``word``, a row for each run of at least ``least_letters`` letters; A to Z in lower case.

    Null and empty texts have no runs.
    """
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"({LETTER_RUN}{{{least_letters},}})"), F.lit(1))
    upper = "".join(map(chr, range(65, 91)))
    ascii_only = F.char_length("word") == F.octet_length("word")
    return documents.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.when(ascii_only, F.lower("word")).otherwise(F.translate("word", upper, upper.lower())))


def count_words(words: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """``word`` and its number of rows ``n``, for words that are long and frequent enough."""
    return words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def word_holes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every hole of every word (``word_no``, ``word``): 2 n + 1 of them for n letters."""
    hasher = Hasher()
    for batch in batches:
        numbers = batch.column("word_no").to_numpy()
        for rows, data, ends in text_bytes(batch.column("word"), 1 << 19):
            starts = np.append(0, ends[:-1])
            first = np.flatnonzero((data & 0xC0) != 0x80)  # first byte of each letter
            after = np.append(first[1:], len(data))
            word = np.searchsorted(ends, first, "right")
            letters = hasher.ranges(data, first, after)
            repeated = np.append(False, (letters[1:] == letters[:-1]) & (word[1:] == word[:-1]))
            # Letters, then the place before each letter and the one after each word's last.
            of = np.concatenate([word, word, np.arange(len(ends))])
            left, right = np.concatenate([first, first, ends]), np.concatenate([after, first, ends])
            kind = np.concatenate([np.where(repeated, REPEATED, LETTER), np.full(len(first) + len(ends), BETWEEN)])
            prefix, suffix = mixed(hasher.ranges(data, starts[of], left)), mixed(hasher.ranges(data, right, ends[of]))
            yield pa.RecordBatch.from_arrays([pa.array(prefix.view(np.int64)), pa.array(suffix.view(np.int64)), pa.array(numbers[rows][of]), pa.array(kind.astype(np.int32))], ["prefix", "suffix", "word_no", "hole"])


def near_words(words: DataFrame) -> DataFrame:
    """Number of near words ``n_near`` and the smallest number among them, ``best``, for each word that has any.

    ``words`` holds distinct words and their numbers (``word_no``). Words are near if exactly one
    inserted, deleted or replaced letter tells them apart. ``best`` is null unless smaller than the word's own number.
    """
    pair = Window.partitionBy("prefix", "suffix")
    hole, number = F.col("hole"), F.col("word_no")
    count = lambda test: F.count_if(test).over(pair)
    least = lambda test: F.min(F.when(test, number)).over(pair)
    # A word without one of several equal letters is counted at the first of them only.
    found = words.select("word_no", "word").mapInArrow(word_holes, HOLES).select(
        "word_no", "hole", count(hole != BETWEEN).alias("skipping"), least(hole != BETWEEN).alias("least_skipping"),
        count(hole == LETTER).alias("longer"), least(hole == LETTER).alias("least_longer"), least(hole == BETWEEN).alias("shorter")
    ).select(
        "word_no",
        F.when(hole == BETWEEN, F.col("longer")).otherwise(F.col("skipping") - 1 + ((hole == LETTER) & F.col("shorter").isNotNull()).cast("int")).alias("n_near"),
        F.when(hole == BETWEEN, F.col("least_longer")).otherwise(F.least("least_skipping", F.when(hole == LETTER, F.col("shorter")))).alias("best"))
    return found.where("n_near > 0").groupBy("word_no").agg(F.sum("n_near").alias("n_near"), F.min(F.when(F.col("best") < number, F.col("best"))).alias("best"))


def spelling_forms(counts: DataFrame, folder: str, least_ratio: int = 10) -> DataFrame:
    """The common form of each word: ``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root``.

    ``counts`` holds distinct words and their frequency ``n``. ``form`` is the most frequent near
    word (of equals, the first in code-point order) if it is at least ``least_ratio`` (2 or more)
    times as frequent; else it is null. ``root`` follows forms to the last one and is the word itself where there
    is no form. Words without near words have an ``n_near`` of 0. Steps are written to ``folder``.
    """
    spark = counts.sparkSession

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    # Numbers follow the order in which words are preferred as forms.
    words = written(counts.select("word", "n").orderBy(F.desc("n"), "word").withColumn("word_no", F.monotonically_increasing_id()), "words")
    form = words.select(F.col("word_no").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = written(words.join(near_words(words), "word_no", "left").join(form, "best", "left").select(
        "word_no", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        *[F.when(F.col("form_n") >= least_ratio * F.col("n"), F.col(c)).alias(c) for c in ("best", "form", "form_n")]), "near")

    # Each step doubles the stretch that a word's root has followed; a chain is as long as frequencies can grow tenfold.
    roots, step = near.where("best is not null").select("word_no", F.col("best").alias("root_no")), 0
    while True:
        onward = roots.select(F.col("word_no").alias("root_no"), F.col("root_no").alias("next_no"))
        if not roots.join(onward, "root_no", "left_semi").take(1):
            break
        step += 1
        roots = written(roots.join(onward, "root_no", "left").select("word_no", F.coalesce("next_no", "root_no").alias("root_no")), f"roots-{step}")
    names = words.select(F.col("word_no").alias("root_no"), F.col("word").alias("root"))
    return (near.join(roots, "word_no", "left").join(names, "root_no", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
