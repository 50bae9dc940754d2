"""The language model: exact word counts, chances that add up to one, and held-out texts."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import language_model as lm
from quayside.session import new_run_folder

HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 1"


def tokens_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [""]


def expected_base(rows: list[tuple[int, str | None]]) -> dict[int, tuple]:
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in rows}
    count = Counter(t for i, text in rows if not held[i] for t in tokens_of(text))
    total = sum(count.values())
    return {i: (held[i], len(tokens_of(text)), sum(t in count for t in tokens_of(text)), total, round(sum(math.log10((count[t] + 0.5) / (total + 0.5 * (len(count) + 1))) for t in tokens_of(text)), 6)) for i, text in rows}


def test_packed_numbers_are_small_and_come_back():
    rng = np.random.default_rng(3)
    for values in (np.zeros(0, np.int64), np.array([0]), np.array([-1, 5, 1 << 62]), rng.integers(0, 1 << 40, 1000)):
        assert (lm.unpacked(lm.packed(values)) == values).all()
    assert len(lm.packed(rng.geometric(0.2, 100_000))) < 60_000  # frequent numbers take less than a byte


def test_slices_keep_whole_keys_in_less_room():
    keys = lm.mixed(np.arange(100_000, dtype=np.uint64))
    batch = lm.sliced(7, keys, np.ones((1, len(keys)), np.int64), 4)
    sent = [np.cumsum(lm.unpacked(k).view(np.uint64), dtype=np.uint64) for k in batch.column("keys").to_pylist()]
    assert (np.concatenate(sent) == np.sort(keys)).all() and batch.nbytes < 7 * len(keys)


def test_counts_and_base_scores(spark):
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(["Red", "red", "Ärm", "a.b", "blue\n", "\x1cx", "green"], rng.integers(0, 30))) for _ in range(60)]
    rows = list(enumerate([None, "", " \t\n", "once", "red " * 5000, *texts]))
    documents = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, block int").repartition(4)
    found = lm.score_documents(documents, F.expr(HELD_OUT), new_run_folder(spark, "test-model"), block_bytes=900, bucket_tokens=500).collect()
    assert {r.doc_id: (r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found} == expected_base(rows)
    assert len(found) == len(rows) and all(r.score < 0 for r in found)


def test_chances_add_up_to_one(spark):
    """Made-up training texts, and one held-out text for each word that may follow "b", an unknown one among them."""
    train = ["a b a b c", "b b b a", "c b a", "b c b d"] * 5
    ids = [i for i in range(1000) if zlib.crc32(str(i).encode()) % 5 != 1]
    held = [i for i in range(1000) if zlib.crc32(str(i).encode()) % 5 == 1]
    asked = ["b a", "b b", "b c", "b d", "b new", "b"]
    rows = [*zip(ids, train), *zip(held, asked)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    score = {r.doc_id: r.score for r in lm.score_documents(documents, F.expr(HELD_OUT), new_run_folder(spark, "test-model"), averaged=1, block_bytes=64).collect()}
    # Chances of "b" then x then the end; dividing by those of x then the end leaves the chance of x after "b".
    after = {r.doc_id: r.score for r in lm.score_documents(spark.createDataFrame([*zip(ids, train), *zip(held, ["b", "b b", "b b b", "b b b b"])], "doc_id long, text string"), F.expr(HELD_OUT), new_run_folder(spark, "test-model"), averaged=1, block_bytes=64).collect()}
    b_b = 10 ** (after[held[1]] - after[held[0]])
    assert math.isclose(10 ** (after[held[2]] - after[held[1]]), b_b, rel_tol=1e-9) and 0 < b_b < 1
    assert math.isclose(10 ** (score[held[1]] - score[held[5]]), b_b, rel_tol=1e-9)


def test_parent_and_context_chances_add_up_to_one():
    counts = np.array([[5, 3, 0, 1], [0, 2, 9, 200]])  # customers of four words in two contexts
    taken = lm.tables(np.arange(8, dtype=np.uint64), counts.ravel(), np.full(8, 0.7), 0.6, 1).reshape(2, 4)
    assert ((taken >= np.minimum(counts, 1)) & (taken <= counts)).all()
    customers = taken.sum(0)
    own = lm.tables(np.arange(4, dtype=np.uint64), customers, np.full(4, 0.3), 0.5, 1)
    sums = {"customers": customers.sum(), "tables": own.sum(), "words": 4, "discount": 0.5}
    for context in range(2):
        state = np.stack([np.full(5, taken[context].sum()), np.append(customers, 0), np.append(own, 0)])
        rooms = lm.Restaurants(state, sums, 0.6)
        share = np.append(counts[context] - 0.6 * taken[context], 0) + rooms.weight(np.arange(5), np.arange(5))
        assert math.isclose(rooms.parent.sum(), 1) and math.isclose(share.sum() / (lm.STRENGTH + counts[context].sum()), 1)


def test_seating_follows_the_chances_of_each_customer():
    keys, rng = lm.mixed(np.arange(20_000, dtype=np.uint64)), np.random.default_rng(2)
    for customers, weight, discount in ((2, 0.5, 0.5), (40, 2.0, 0.3), (500, 0.8, 0.7)):
        plain = np.ones(len(keys))
        for seated in range(1, customers):
            plain += rng.random(len(keys)) < weight / (weight + seated - discount * plain)
        drawn = lm.tables(keys, np.full(len(keys), customers), np.full(len(keys), weight), discount, 1)
        assert abs(drawn.mean() - plain.mean()) < 5 * plain.std() / len(keys) ** 0.5 + 0.01 * plain.mean()


def test_held_out_texts_are_likelier_than_by_single_words(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    held = lm.score_documents(documents, F.expr(HELD_OUT), new_run_folder(spark, "test-model")).where("held_out").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert held[0] / held[2] > held[1] / held[2] + 0.01


@pytest.mark.parametrize("rows", [[], [(3, "only held out")]])
def test_nothing_to_learn_from(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = lm.score_documents(documents, F.lit(True), new_run_folder(spark, "test-model")).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in found] == [(4, 0, 0)] * len(rows)
