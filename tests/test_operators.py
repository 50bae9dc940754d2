"""Edge cases of the operators, on small rows built here (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quayside.functions import values as V
from quayside.functions.json import field, parse_document
from quayside.operators import baskets, keyed, kpi, orders

RAW = "file_name string, line_no int, landed_at timestamp, src string"
T0 = dt.datetime(2021, 8, 4, 10, 0, 0)


def raw_rows(spark, docs):
    return spark.createDataFrame([(f"f{i}.json", 1, T0, d) for i, d in enumerate(docs)], RAW)


def read_value(spark, text, rule):
    df = spark.createDataFrame([(text,)], "src string").select(field(parse_document(F.col("src")), "x").alias("v"))
    return df.select(rule(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ('{"x": 2021}', 2021), ('{"x": "2021"}', 2021), ('{"x": 2021.5}', 2022), ('{"x": 2021.0}', 2021),
    ('{"x": "2021.5"}', 2022), ('{"x": -2.5}', -3), ('{"x": ""}', None), ('{"x": null}', None), ('{}', None)])
def test_year_rounds_half_away_from_zero(spark, text, expected):
    assert read_value(spark, text, V.as_rounded_integer) == expected


@pytest.mark.parametrize("text,expected", [
    ('{"x": 1200.5}', 1200.5), ('{"x": "12.5"}', 12.5), ('{"x": "1,234.50"}', None), ('{"x": ""}', None),
    ('{"x": true}', None), ('{"x": null}', None)])
def test_numbers_and_plain_numeric_text(spark, text, expected):
    assert read_value(spark, text, V.as_double) == expected


@pytest.mark.parametrize("text,expected", [
    ('{"x": 2}', 2), ('{"x": "3"}', 3), ('{"x": -1}', -1), ('{"x": 2.5}', None), ('{"x": "2.0"}', None),
    ('{"x": null}', None)])
def test_integer_quantities(spark, text, expected):
    assert read_value(spark, text, V.as_integer) == expected


def test_dates_and_timestamps(spark):
    assert read_value(spark, '{"x": "2021-08-04"}', V.as_iso_date) == dt.date(2021, 8, 4)
    assert read_value(spark, '{"x": "08/04/2021"}', V.as_iso_date) is None
    assert read_value(spark, '{"x": "2021-02-30"}', V.as_iso_date) is None
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert read_value(spark, '{"x": "2023-08-01T07:00:00-03:00"}', V.as_utc_timestamp) == dt.datetime(2023, 8, 1, 10)
    assert read_value(spark, '{"x": "2021-03-01 20:15:56"}', V.as_utc_timestamp) == dt.datetime(2021, 3, 1, 20, 15, 56)
    assert read_value(spark, '{"x": 1614629756}', V.as_utc_timestamp) is None


def test_keys_are_literal_and_case_sensitive(spark):
    doc = '{"Gross Revenue": 5, "gross revenue": 7, "First-time Buyers": 3}'
    assert read_value(spark, doc.replace('"Gross Revenue"', '"x"'), V.as_double) == 5
    df = spark.createDataFrame([(doc,)], "src string").select(parse_document(F.col("src")).alias("d"))
    row = df.select(V.as_double(field(F.col("d"), "Gross Revenue")).alias("a"),
                    V.as_double(field(F.col("d"), "GROSS REVENUE")).alias("b"),
                    V.as_double(field(F.col("d"), "First-time Buyers")).alias("c")).first()
    assert (row["a"], row["b"], row["c"]) == (5, None, 3)


def test_flatten_yields_nothing_for_empty_missing_null_or_malformed_payloads(spark):
    docs = ['{"ts_sent": "2021-08-04 10:00:00", "store": "s", "payload": []}',
            '{"ts_sent": "2021-08-04 10:00:00", "store": "s"}',
            '{"ts_sent": "2021-08-04 10:00:00", "store": "s", "payload": null}',
            '{"ts_sent": "2021-08-04 10:00:00", "store": "s", "payload": {"Date": "2021-08-01"}}',
            '{"payload": [{"Date": "2021-08-01"}],}',
            '{"payload": [{"Date": "2021-08-01"}, {"Date": "2021-08-02"}]}']
    out = kpi.normalize(raw_rows(spark, docs))
    assert out.count() == 2


def test_order_sample_keeps_leading_zeros(spark):
    doc = ('{"order_number": "1234", "date": "2021-08-04", '
           '"products": [{"sku": "001", "quantity": 1}, {"sku": "002", "quantity": 1}]}')
    rows = orders.item_lines(raw_rows(spark, [doc])).select("order_number", "date", "sku", "quantity").collect()
    assert sorted(tuple(r) for r in rows) == [("1234", dt.date(2021, 8, 4), "001", 1),
                                               ("1234", dt.date(2021, 8, 4), "002", 1)]


def test_replace_by_key_keeps_batch_repeats_and_null_keys(spark):
    target = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, v string")
    batch = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "k int, v string")
    once = keyed.replace_by_key(target, batch, ["k"])
    assert sorted(once.collect(), key=str) == sorted(
        [(2, "c"), (None, "d"), (1, "x"), (1, "y"), (None, "z")], key=str)
    twice = keyed.replace_by_key(once, batch, ["k"])
    # Only the null-key row repeats on a replay: null keys never match.
    assert sorted(twice.collect(), key=str) == sorted(
        [(2, "c"), (None, "d"), (1, "x"), (1, "y"), (None, "z"), (None, "z")], key=str)


def test_replace_in_order_equals_sequential_application(spark):
    target = spark.createDataFrame([(1, "t1"), (2, "t2"), (3, "t3")], "k int, v string")
    b1 = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    b2 = spark.createDataFrame([(2, "c"), (2, "d"), (4, "e")], "k int, v string")
    sequential = keyed.replace_by_key(keyed.replace_by_key(target, b1, ["k"]), b2, ["k"])
    numbered = b1.withColumn("n", F.lit(1)).unionByName(b2.withColumn("n", F.lit(2)))
    at_once = keyed.replace_by_key_in_order(target, numbered, ["k"], "n")
    assert sorted(sequential.collect()) == sorted(at_once.collect())


def test_merge_upsert_sets_nulls_and_inserts(spark):
    target = spark.createDataFrame([("a", "1"), ("b", "2")], "k string, v string")
    source = spark.createDataFrame([("a", None), ("c", "3")], "k string, v string")
    out = keyed.merge_upsert(target, source, ["k"], {"v": "v"})
    assert sorted(out.collect(), key=str) == sorted([("a", None), ("b", "2"), ("c", "3")], key=str)
    assert sorted(keyed.merge_upsert(out, source, ["k"], {"v": "v"}).collect(), key=str) == sorted(
        out.collect(), key=str)


def _sequential(counts, threshold):
    runs, buf = [], 0
    for i, c in enumerate(counts):
        buf += c
        if buf > threshold:
            runs.append((i, buf))
            buf = 0
    return runs, buf


def test_pair_counts_and_itemsets_match_brute_force(spark):
    import itertools
    from collections import Counter
    rows = []
    import random
    rnd = random.Random(3)
    skus = [f"{i:06d}" for i in range(12)]
    for b in range(300):
        for s in rnd.sample(skus, rnd.randint(1, 5)):
            rows.append((f"o{b}", s))
    items = spark.createDataFrame(rows, "basket string, sku string")
    sets = {}
    for b, s in rows:
        sets.setdefault(b, set()).add(s)
    pairs = Counter(p for s in sets.values() for p in itertools.combinations(sorted(s), 2))
    expected_pairs = {p: n for p, n in pairs.items() if n >= 20}
    got = {(r["sku_a"], r["sku_b"]): r["baskets"] for r in baskets.pair_counts(items, 20).collect()}
    assert got == expected_pairs
    min_count = 15
    brute = Counter()
    for s in sets.values():
        for k in range(1, len(s) + 1):
            for c in itertools.combinations(sorted(s), k):
                brute[c] += 1
    expected_sets = {c: n for c, n in brute.items() if n >= min_count}
    got_sets = {tuple(r["items"]): r["baskets"]
                for r in baskets.frequent_itemsets(items, min_count / 300).collect()}
    assert got_sets == expected_sets


def test_orders_without_lines_count_as_baskets(spark):
    line = [("a", 1, 1.0)]
    latest = spark.createDataFrame(
        [("1", "paid", line), ("2", "paid", line), ("3", "paid", []), ("4", None, None), ("5", "cancelled", line)],
        "order_number string, status string, lines array<struct<sku:string,quantity:bigint,unit_price:double>>")
    items, n = baskets.baskets(latest), baskets.basket_orders(latest).count()
    assert n == 4
    assert [r["baskets"] for r in baskets.frequent_itemsets(items, 0.5, n_baskets=n).collect()] == [2]
    assert baskets.frequent_itemsets(items, 0.6, n_baskets=n).count() == 0
