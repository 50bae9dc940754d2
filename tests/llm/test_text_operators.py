"""Operators on documents against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm import decontamination, licences, near_duplicates, packing, repair, shuffling, token_store, toxicity
from quayside.llm.tokens import ChunkTokenizer, default_tokenizer, tokenizer
from quayside.llm.words import text_bytes
from quayside.session import new_run_folder

SCHEMA = "doc_id long, text string, bucket int, record string, tokens string"  # the last three clash with names that operators use
LONG = "word " * 30_000 + "end."
TEXTS = ["", None, " \n\t ", "One. Two!  Three?\n\nFour", "a  b   c　　d \x1c.\x1d e", "it's 1² ½ <|endoftext|> don't", "é" * 50, LONG, LONG, "a b", "a b"]


@pytest.fixture(scope="module")
def odd_rows(spark):
    return spark.createDataFrame([(i if i != 3 else None, text, 1, "x", None) for i, text in enumerate(TEXTS)] + [(9, "a b", 1, "x", None)], SCHEMA)


def words_of(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


def expected_ids(text: str | None, end: int) -> np.ndarray:
    return np.array(tokenizer(default_tokenizer()).tokenizer.encode(text or "", add_special_tokens=False).ids + [end], "<u4")


def test_token_shards_return_every_document(spark, odd_rows):
    folder = new_run_folder(spark, "test-shards")
    manifest = token_store.write_shards(odd_rows, folder, default_tokenizer(), shard_ids=100)
    rows = sorted(token_store.read_documents(manifest, folder).collect(), key=lambda r: r["start"])
    wanted = sorted(odd_rows.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0))
    at = 0
    for got, want in zip(rows, wanted, strict=True):
        ids = expected_ids(want["text"], 0)
        assert (got["doc_id"], got["start"], bytes(got["ids"])) == (want["doc_id"], at, ids.tobytes())
        at += len(ids)


def test_grammar_decodes_any_range():
    rng = np.random.default_rng(5)
    ids = np.concatenate([rng.integers(0, 9, 5000), np.tile([1, 2, 3, 4], 500), np.zeros(777, int)]).astype(np.uint32)
    ends = np.array([0, 10, 10, 4000, len(ids)])
    symbols, symbol_ends, grammar = repair.compress(ids, ends, 50_257)
    assert len(symbols) < len(ids) / 2
    for k, end in enumerate(ends):
        first = ends[k - 1] if k else 0
        assert (grammar.decode(symbols[symbol_ends[k - 1] if k else 0 : symbol_ends[k]]) == ids[first:end]).all()


@pytest.mark.parametrize("cache_entries", [3, 1000])
def test_known_chunks_are_encoded_once(cache_entries):
    """Whatever the cache holds, ids are those of whole texts; the words are made up."""
    coder, texts, learned = ChunkTokenizer(default_tokenizer(), cache_entries), [" ".join(words_of(30, seed % 4)) + " é。 ü" * (seed % 3) for seed in range(12)], []
    learn = coder._learn
    coder._learn = lambda keys, *rest: (learned.extend(keys.tolist()), learn(keys, *rest))
    for text in texts:
        [(_, ids, ends)] = coder.encode_column(pa.array([text, None, text]))
        once = expected_ids(text, 0)[:-1]
        assert (ids == np.tile(once, 2)).all() and ends.tolist() == [len(once), len(once), 2 * len(once)]
    assert cache_entries < 1000 or len(learned) == len(set(learned))


def test_rules_are_expanded_once():
    """A shard is decoded in many parts, which must not expand the whole grammar each."""
    ids = np.tile(np.arange(8), 500).astype(np.uint32)
    symbols, _, grammar = repair.compress(ids, np.array([len(ids)]), 50_257)
    expanded = grammar.expansions
    assert (np.concatenate([grammar.decode(symbols[:9]), grammar.decode(symbols[9:])]) == ids).all()
    assert grammar.expansions is expanded


def test_grammar_of_a_large_vocabulary():
    ids = np.tile(np.array([70_001, 5, 99_999, 0]), 500).astype(np.uint32)
    symbols, ends, grammar = repair.compress(ids, np.array([1000, len(ids)]), 100_000)
    assert len(symbols) < len(ids) / 4 and (grammar.decode(symbols) == ids).all()


def test_packing_keeps_every_id_once(spark, odd_rows):
    pieces = packing.pack_documents(odd_rows, default_tokenizer(), length=64).toPandas().sort_values(["sequence_id", "offset"])
    assert pieces.groupby("sequence_id")["length"].sum().max() <= 64
    assert (pieces["offset"] == pieces.groupby("sequence_id")["length"].cumsum() - pieces["length"]).all()
    assert pieces["length"].sum() == sum(len(expected_ids(r["text"], 1)) for r in odd_rows.collect())
    long = pieces[pieces["doc_id"] == 7].sort_values("start")
    assert b"".join(long["ids"]) == expected_ids(LONG, 1).tobytes()


def test_cuts_cost_least():
    rng = random.Random(3)
    for _ in range(200):
        places = [0, *sorted(rng.sample(range(1, 40), 12))]
        penalties = [0, *(rng.choice((0, 2, 9)) for _ in places[1:])]
        if max(b - a for a, b in zip(places, places[1:])) > 10:
            continue
        cost = lambda cuts: sum(10 - (b - a) + penalties[places.index(b)] for a, b in zip(cuts, cuts[1:]))
        best = [0.0] + [float("inf")] * (len(places) - 1)
        for j in range(1, len(places)):
            best[j] = min(best[i] + 10 - (places[j] - places[i]) + penalties[j] for i in range(j) if places[j] - places[i] <= 10)
        assert cost(packing.cheapest_cuts(places, penalties, 10)) == best[-1]


def test_shuffled_shards_are_equal_and_gapless(spark, odd_rows):
    written = shuffling.write_shuffled(odd_rows, new_run_folder(spark, "test-shuffle"), seed=1)
    rows = shuffling.equal_shards(written, 5).select("record.*", "shard", "slot").collect()
    assert sorted(str(r[:5]) for r in rows) == sorted(str(r[:5]) for r in odd_rows.collect())
    slots = [sorted(r["slot"] for r in rows if r["shard"] == shard) for shard in range(5)]
    assert all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} == {2, 3}


def test_licence_places(spark):
    texts = ["Licensed under CC BY-NC 4.0. cc  by", "All rights reserved; ALL RIGHTS RESERVED", "all rights. reserve", None, "", "the MIT License", "Released under the MIT License.", "GNU General-Public License all rights"]
    rows = licences.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    notices = licences.BASE_NOTICES + licences.MORE_NOTICES
    found = {r["record"]["doc_id"]: (r["n_words"], [(notices[p["notice"]].label, p["start"]) for p in r["places"]]) for r in rows}
    assert found[0] == (9, [("cc-by", 2), ("cc-by", 7), ("cc-by-nc", 2)])
    assert found[1] == (6, [("reserved", 0), ("reserved", 3)])
    assert found[2][1] == found[3][1] == found[4][1] == [] and found[3][0] == 0
    assert found[5][1] == [("mit", 1)] and found[6][1] == [("mit", 3)]
    assert found[7][1] == [("gpl", 1)]


def test_myers_distance_is_the_edit_distance():
    rng = random.Random(8)
    for _ in range(300):
        item, text = ([rng.randrange(4) for _ in range(rng.randrange(1, 9))] for _ in range(2))
        row = [0] * (len(text) + 1)  # an occurrence may begin anywhere
        for i, word in enumerate(item, 1):
            last, row = row, [i] + [0] * len(text)
            for j, other in enumerate(text, 1):
                row[j] = min(last[j - 1] + (word != other), last[j] + 1, row[j - 1] + 1)
        least = min(row[1:])
        found = decontamination.myers_distance(item, text, len(item))
        assert found[0] == least


def test_quotes_with_edits_are_found(spark):
    item = words_of(30, 1)
    edited = item[:4] + ["x"] + item[5:12] + item[13:20] + ["y", "z"] + item[20:]
    half = item[:15] + words_of(15, 2)
    wrap = lambda words: " ".join(words_of(50, 3) + words + words_of(50, 4))
    docs = spark.createDataFrame([(1, wrap(item).upper(), 0), (2, wrap(edited), 0), (3, wrap(half), 0), (4, None, 0), (5, "", 0), (None, wrap(item), 0)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    found = {r["doc_id"]: tuple(r)[1:] for r in decontamination.find_matches(docs, benchmark).collect()}
    assert set(found) == {1, 2, None} and found[1] == (7, 50, 0) and found[2][2] == 4
    clean = decontamination.without_matches(docs, benchmark)
    assert clean.columns == docs.columns and sorted(r["doc_id"] for r in clean.collect()) == [3, 4, 5]
    assert decontamination.find_matches(docs, benchmark.limit(0)).count() == 0


def test_search_takes_little_memory():
    """A few megabytes of made-up texts are searched in small pieces; rows count through all of them."""
    item = " ".join(words_of(12, 1))
    block = decontamination.Benchmark([7], [item], 0.2, 8)
    texts = pa.array([" ".join(words_of(2000, 2))] * 500 + [item, None, f"so {item}"])
    tracemalloc.start()
    try:
        found, peak = block.matches_in(texts), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == [(500, 7, 0, 0), (502, 7, 1, 0)]
    assert peak < 50e6


def test_short_and_unspaced_items_are_found():
    items = ["Who wrote Hamlet?", "水的化学式是什么?请写出答案。", "น้ำเดือดที่กี่องศา", "?!", "日本"]
    texts = ["Asked who wrote Hamlet, he left.", "Who wrote the Hamlet?", "问题:水的化学式是什么,请写下答案。好", "ถามว่าน้ำเดือดที่กี่องศาครับ", "", "?!", "在日本x"]
    benchmark = decontamination.Benchmark(list(range(5)), items, 0.2, 8)
    _, data, ends = next(text_bytes(pa.array(texts)))
    assert sorted(benchmark.matches(data, ends)) == [(0, 0, 1, 0), (2, 1, 2, 1), (3, 2, 6, 0), (6, 4, 1, 0)]


def test_severity_on_held_out_texts(spark):
    rng = random.Random(2)
    common, bad = words_of(300, 5), [f"slur{i:02d}" for i in range(12)]  # stand-ins for offensive words
    def text(n_bad):
        words = rng.choices(common, k=60) + rng.sample(bad, n_bad)
        rng.shuffle(words)
        return " ".join(words)
    counts = [rng.choice((0, 0, 0, 1, 3, 8)) for _ in range(1200)]
    rows = [(i, text(n), "x", 1) for i, n in enumerate(counts)] + [(5000, None, "x", 1), (5001, "", None, 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, words string, toxic int")
    labels = spark.createDataFrame([(i, int(n > 0)) for i, n in enumerate(counts[:800])] + [(5000, 0), (None, 1), (7, None), (5001, 0)], "doc_id long, toxic int")
    model = toxicity.train(documents, labels)
    found = {r.doc_id: r for r in toxicity.score(documents, model).collect()}
    held_out = range(800, 1200)
    assert np.mean([found[i].toxic == (counts[i] > 0) for i in held_out]) > 0.97
    means = [np.mean([found[i].severity for i in held_out if counts[i] == n]) for n in (0, 1, 3, 8)]
    assert means == sorted(means) and not found[5000].toxic and not found[5001].toxic
    kept = toxicity.without_toxic(documents, model)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if not r.toxic}
    nothing = toxicity.train(documents, labels.where("toxic = 0"))
    assert nothing.exceed(nothing.strengths(pa.array(["", None]))).max() < 0.5


def test_groups_equal_exhaustive_comparison(spark, odd_rows):
    rng = random.Random(4)
    texts = [r["text"] for r in odd_rows.collect()]
    for seed in range(25):
        base = words_of(80, 100 + seed)
        for _ in range(rng.randrange(1, 7)):
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(80)] = "changed"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicates(docs, new_run_folder(spark, "test-groups")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    kept = near_duplicates.without_near_duplicates(docs, new_run_folder(spark, "test-kept"))
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))


def test_similar_pairs_stay_together_down_to_the_last_level(spark):
    """In a large family of texts, nodes stay large; pairs at little above 0.8 must keep a common path through all levels."""
    rng, template, texts = random.Random(6), words_of(250, 7), []
    for pair in range(400):
        first = template + words_of(50, 1000 + pair)
        second = list(first)
        for place in rng.sample(range(2, 298, 6), 6):
            second[place] = f"changed{pair}"
        texts += [" ".join(first), " ".join(second)]
    settings = near_duplicates.Settings()
    sketches = near_duplicates.sketch(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), settings)
    rows = sketches.join(near_duplicates.further_tokens(sketches, settings), "row").orderBy("doc_id").select("tokens", "further").collect()
    first = np.array([r["tokens"][: settings.trees] for r in rows])
    further = np.array([r["further"] for r in rows]).reshape(len(rows), settings.trees, settings.boughs, settings.levels - 1)
    together = (first[::2] == first[1::2]) & (further[::2] == further[1::2]).all(3).any(2)
    assert together.any(1).mean() > 0.98


def test_pairs_in_large_nodes_are_linked(spark):
    """With nodes that count as large at once, pairs must be found on the deeper levels; the texts share a template and are made up."""
    rng, template, texts = random.Random(9), words_of(250, 8), []
    for pair in range(60):
        first = template + words_of(50, 3000 + pair)
        second = list(first)
        for place in rng.sample(range(260, 298), 3):
            second[place] = f"changed{pair}"
        texts += [" ".join(first), " ".join(second)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs, new_run_folder(spark, "test-deep"), near_duplicates.Settings(node_size=1)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i - i % 2 for i in range(len(texts))}


def test_large_families_take_few_comparisons(spark, monkeypatch):
    """Made-up texts that share a template, each with too many words of its own to be like any other, but for one pair."""
    rng, template, texts, compared = random.Random(10), words_of(300, 11), [], []
    for member in range(300):
        words = list(template)
        for place in rng.sample(range(2, 298, 6), 10):
            words[place] = f"own{member}"
        texts.append(" ".join(words))
    texts.append(texts[7].replace(template[0], "changed"))
    confirmed = near_duplicates.confirmed
    monkeypatch.setattr(near_duplicates, "confirmed", lambda pairs, *rest: (compared.append(pairs.count()), confirmed(pairs, *rest))[1])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs, new_run_folder(spark, "test-family")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i for i in range(300)} | {300: 7}
    assert sum(compared) <= 2 * len(texts)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    folder = new_run_folder(spark, "test-empty")
    assert near_duplicates.near_duplicates(none, folder).count() == 0
    assert packing.pack_documents(none, default_tokenizer()).count() == 0
    assert token_store.read_documents(token_store.write_shards(none, f"{folder}/ids", default_tokenizer()), f"{folder}/ids").count() == 0
    assert shuffling.equal_shards(shuffling.write_shuffled(none, f"{folder}/shuffled", 1), 8).count() == 0
    assert licences.find_notices(none).count() == 0
    assert toxicity.score(none, toxicity.train(none, spark.createDataFrame([], "doc_id long, toxic int"))).count() == 0
