"""Licence notices in documents, found through a positional index of rare licence words.

Every notice is a run of words. Its rarest words, by document frequency over all documents,
are its anchors: a document's anchor words name the notices that may stand there and where
they would begin. A place counts if the notice's key phrase stands at its position.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Notice:
    """A licence's wording; ``key`` is the part of it that must stand word for word."""

    label: str
    words: tuple[str, ...]
    key: tuple[str, ...]
    base: bool = False

    @property
    def key_start(self) -> int:
        return next(i for i in range(len(self.words)) if self.words[i : i + len(self.key)] == self.key)


def notice(label: str, wording: str, key: str | None = None, base: bool = False) -> Notice:
    return Notice(label, tuple(wording.split()), tuple((key or wording).split()), base)


BASE_NOTICES = (
    notice("cc-by", "cc by", base=True),
    notice("gpl", "general public license", base=True),
    notice("reserved", "all rights reserved", base=True),
)
# Standard notices of public licences, in lower case without punctuation.
MORE_NOTICES = (
    notice("apache", "licensed under the apache license version 2 0", "apache license"),
    notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge"),
    notice("mit", "released under the mit license", "mit license"),
    notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    notice("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    notice("lgpl", "gnu lesser general public license", "lesser general public license"),
    notice("agpl", "gnu affero general public license", "affero general public license"),
    notice("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    notice("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    notice("cc-by-nd", "licensed under cc by nd", "cc by nd"),
    notice("cc0", "cc0 1 0 universal", "cc0 1 0"),
    notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
)


def words(text: Column) -> Column:
    """The words of a text with A to Z in lower case: runs of digits, letters and everything outside ASCII."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def word_rarity(documents: DataFrame, notices: tuple[Notice, ...]) -> dict[str, float]:
    """Inverse document frequency, over all ``documents``, of each word of the notices."""
    vocabulary = sorted({word for n in notices for word in n.words})
    found = documents.select(F.explode(F.array_intersect(words(F.col("text")), F.array(*map(F.lit, vocabulary)))).alias("word")).groupBy("word").count()
    counts = {row["word"]: row["count"] for row in found.collect()}  # a row for each word of the notices at most
    total = documents.count()
    return {word: math.log((total + 1) / (counts.get(word, 0) + 1)) for word in vocabulary}


def find_notices(documents: DataFrame, notices: tuple[Notice, ...] = BASE_NOTICES + MORE_NOTICES) -> DataFrame:
    """``documents`` in a struct ``record``, with ``n_words`` and every licence ``place``.

    A place has ``notice`` (its number in ``notices``), ``start`` (the key phrase's first word,
    from 0) and ``covered``, the share of the notice's words, weighted by rarity, that stand where
    the notice has them. All places are returned, ordered by notice and start. A null or empty
    text has no words and no places.
    """
    rarity = word_rarity(documents, notices)
    postings: dict[str, list[tuple[int, int]]] = {}
    for k, n in enumerate(notices):
        at = max(range(len(n.key)), key=lambda i: rarity[n.key[i]])  # the anchor is part of the key, so no place is missed
        postings.setdefault(n.key[at], []).append((k, at))
    anchor_places = F.create_map(*(x for word, where in sorted(postings.items()) for x in (F.lit(word), F.array(*(F.struct(F.lit(k).alias("notice"), F.lit(at).alias("at")) for k, at in where)))))
    table = F.array(*(F.struct(
        F.array(*map(F.lit, n.key)).alias("key"), F.lit(n.key_start).alias("key_start"),
        F.array(*(F.struct(F.lit(i - n.key_start).alias("at"), F.lit(word).alias("word"), F.lit(rarity[word] + 0.01).alias("weight")) for i, word in enumerate(n.words))).alias("words"),
        F.lit(sum(rarity[word] + 0.01 for word in n.words)).alias("weight"),
    ) for k, n in enumerate(notices)))

    split = documents.select(F.struct("*").alias("record"), words(F.col("text")).alias("words"))
    anchored = F.filter(F.transform("words", lambda word, i: F.when(word.isin(*postings), F.struct(word.alias("word"), i.alias("i")))), lambda hit: hit.isNotNull())
    hits = split.withColumn("hits", anchored)
    possible = F.flatten(F.transform("hits", lambda hit: F.transform(anchor_places[hit["word"]], lambda p: F.struct(p["notice"].alias("notice"), (hit["i"] - p["at"]).alias("start")))))

    def stands(place: Column) -> Column:
        key = F.element_at(table, place["notice"] + 1)["key"]
        return (place["start"] >= 0) & (F.slice("words", F.greatest(place["start"], F.lit(0)) + 1, F.size(key)) == key)

    def covered(place: Column) -> Column:
        entry = F.element_at(table, place["notice"] + 1)
        there = lambda w: (place["start"] + w["at"] >= 0) & F.get("words", place["start"] + w["at"]).eqNullSafe(w["word"])
        return F.least(F.lit(1.0), F.aggregate(entry["words"], F.lit(0.0), lambda sum_, w: sum_ + F.when(there(w), w["weight"]).otherwise(0.0)) / entry["weight"])

    verified = hits.select("record", F.size("words").cast("long").alias("n_words"), "words", F.when(F.size("hits") > 0, F.filter(possible, stands)).alias("found"))
    places = F.transform("found", lambda p: F.struct(p["notice"].alias("notice"), p["start"].cast("long").alias("start"), covered(p).alias("covered")))
    return verified.select("record", "n_words", F.coalesce(F.array_sort(places), F.array().cast("array<struct<notice:int,start:bigint,covered:double>>")).alias("places"))


def label_text(places: Column, notices: tuple[Notice, ...]) -> Column:
    """Distinct labels of the places, sorted and joined by commas."""
    names = F.array(*(F.lit(n.label) for n in notices))
    return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: F.element_at(names, p["notice"] + 1)))), ",")
