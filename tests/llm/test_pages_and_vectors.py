"""Page archives, page texts and vector search against plain Python versions, on rows made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from quayside.llm import vector_approximation, warc
from quayside.llm.extraction import main_text
from quayside.session import new_run_folder


def test_archives_return_every_page(spark):
    rows = [(3, "http://a/ b\r\n", "<p>é</p>", 1), (1, None, "<p>é</p>", 1), (2, "http://c", None, 1), (4, "http://d", "", 1), (None, "http://e", "<p>é</p>", 1), (5, "http://f", "x" * 2_000_000, 1), (1, None, "<p>é</p>", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, kind int")
    folder = new_run_folder(spark, "test-archives")
    found = warc.read_archives(warc.write_archives(pages, folder, "2024-01-01T00:00:00Z", file_bytes=300), folder).collect()
    got = sorted((str(r["page_id"]), r["record_type"], r["payload_bytes"], r["refers_to"]) for r in found)
    assert got == sorted([("1", "response", 9, None), ("1", "revisit", 9, 1), ("3", "revisit", 9, 1), ("None", "revisit", 9, 1), ("2", "response", 0, None), ("4", "revisit", 0, 2), ("5", "response", 2_000_000, None)])
    assert {r["payload_digest"] for r in found if r["page_id"] in (1, 3)} == {warc.base32_digest("<p>é</p>".encode())}
    assert next(bytes(r["payload"]) for r in found if r["page_id"] == 5) == b"x" * 2_000_000


def test_main_text():
    page = ("<html><head><title>no</title></head><body><nav><a>Menu</a></nav><div class='cookie-notice'>We use cookies, really.</div><article><h1>Title</h1><p>One &amp; two,\n three.<p>Four<br>five. <b>six"
            "</article><aside>Side</aside><div id=comments><p>Nice text, thank you. Really.</p></div><footer>Foot</footer><script>var a='</p>'</script>")
    assert main_text(page) == "Title\nOne & two, three.\nFour five. six"
    assert main_text(None) == main_text("") == main_text("<script>x</script>") == ""
    assert main_text("plain") == "plain"
    assert main_text("<article>" + "<p>a b, c.</p>" * 5000).count("\n") == 4999


def test_main_text_in_several_elements():
    long, short = "Some words, and more. " * 32, "Other words, and more. " * 13
    wanted = f"{long.strip()}\nPart two\n{short.strip()}"
    menu = "<nav><a>Menu</a></nav>"
    assert main_text(f"<body>{menu}<div><p>{long}</p></div><h2>Part two</h2>{menu}<div><p>{short}</p></div><footer>Foot</footer>") == wanted
    assert main_text(f"<body>{menu}<article><p>{long}</p></article><h2>Part two</h2><article><p>{short}</p></article><aside>Side</aside>") == wanted


def test_search_equals_all_products(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, rng.normal(size=8).tolist()) for i in range(300)] + [(i, [0.5] * 8) for i in range(300, 340)]
    odd = [(400, None), (500, [None] * 8), (600, [float("nan")] * 8), (700, [1.0] * 3), (100, [0.25] * 8), (None, [2.0] * 8)]
    table = spark.createDataFrame([(i, v, 0) for i, v in vectors + odd], "vec_id long, embedding array<double>, score int")
    found = vector_approximation.top_k(table, new_run_folder(spark, "test-vectors"), F.col("vec_id") % 100 == 0, block_rows=64).collect()
    rows = [(i, np.floor(1024 * np.array(v)).astype(int)) for i, v in vectors + odd[4:]]
    wanted = []
    for k, (query, q) in enumerate(rows):
        if query is not None and query % 100 == 0:
            scores = sorted((-int(q @ v), float("inf") if i is None else i) for j, (i, v) in enumerate(rows) if j != k)[:10]
            wanted += [(query, rank, None if i == float("inf") else i, -score) for rank, (score, i) in enumerate(scores, 1)]
    assert sorted(map(str, wanted)) == sorted(str(tuple(r)[1:]) for r in found)
