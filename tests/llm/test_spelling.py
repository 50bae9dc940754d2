"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

import pytest

from quayside.llm import spelling
from quayside.session import new_run_folder


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts: dict[str, int]) -> list[tuple]:
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return sorted((w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items())


@pytest.fixture(scope="module")
def words() -> dict[str, int]:
    """Made-up words over few letters, with repeated letters, ties and frequencies far apart."""
    rng = random.Random(5)
    made = {"".join(rng.choice("abé") for _ in range(rng.randint(3, 6))): rng.choice([2, 2, 3, 25, 31, 400, 5000]) for _ in range(400)}
    return made | {"aaaaaaa": 9, "aaaaaaaa": 90, "aaaaaaaaa": 900, "z" * 50_000: 2, "z" * 49_999: 20, "alone": 7}


def test_forms_equal_those_of_all_pairs(spark, words):
    counts = spark.createDataFrame(list(words.items()), "word string, n long").repartition(7)
    found = spelling.spelling_forms(counts, new_run_folder(spark, "test-spelling")).collect()
    assert sorted((r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in found) == expected(words)


def test_words_of_documents(spark):
    rows = [(1, "Straßen-Bahnhof BAHNHOF, bahnhof Ärger ÄRGERLICH"), (2, None), (3, ""), (4, "bahnhof\nStraßen bahnhofx1 seven"), (4, "bahnhof\nStraßen bahnhofx1 seven")]
    runs = spelling.letter_runs(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as word", "2 as n"))
    found = {r.word: r.n for r in spelling.count_words(runs).collect()}
    assert found == {"straßen": 3, "bahnhof": 5, "bahnhofx": 2}


def test_no_words(spark):
    runs = spelling.letter_runs(spark.createDataFrame([], "doc_id long, text string"))
    assert spelling.spelling_forms(spelling.count_words(runs), new_run_folder(spark, "test-spelling")).count() == 0
