"""Alignment of two tokenizers against a plain version that encodes whole texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np

from quayside.llm import alignment
from quayside.session import new_run_folder

# Made-up texts: spaces of all kinds, special tokens as text, scripts without spaces, a character that model B reads as a space.
TEXTS = [None, "", " ", "The cat sat.", " two  spaces\n\n  and lines \n", "tail  ", "it's 12,345 <|endoftext|> and <s></s> <0x41> tokens", "日本語のテキスト。 ไทย 🙂🙂 end", "a▁b", "nbsp  x  y　 z",
         "é ﬁ Ａ ½ ​", "tab\tand\r\nline\n x", "x" * 3000 + " " * 50 + "y", "\x00 zero", "The cat sat.", "\u0085 next", "don't 'll  've", "word\n\n\nword"]


def byte_ends(parts: list[bytes]) -> list[int]:
    return [sum(map(len, parts[: i + 1])) for i in range(len(parts))]


def expected(texts: list[str | None], path_a: str, path_b: str) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
    a.encode_special_tokens = True
    letters = alignment.byte_level_letters()
    documents = []
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        whole = (" " + text).encode() if text else b""
        documents.append((ids_a, byte_ends(bytes_a), ids_b, byte_ends(bytes_b)) if b"".join(bytes_a) == b"".join(bytes_b) == whole else ([], [], [], []))
    links = [[(x, y) for x, end in zip(ids_a, ends_a) for y, other in zip(ids_b, ends_b) if end == other] for ids_a, ends_a, ids_b, ends_b in documents]
    count = Counter(pair for pairs in links for pair in pairs)
    highest = {y: max(n for (_, z), n in count.items() if z == y) for _, y in count}
    rows = []
    for number, ((ids_a, ends_a, ids_b, ends_b), pairs) in enumerate(zip(documents, links)):
        groups, start = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if start < e <= end) for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))))
            start = end
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        rows.append((number, len(ids_a), len(ids_b), len(groups), len(pairs), sum(count[p] == highest[p[1]] for p in pairs), sum(count[p] for p in pairs), digest))
    return rows


def test_alignment_equals_that_of_whole_texts(spark):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choices(["ab", "the", " ", "  ", "\n", "é", "漢", ".", "'s", "7", "\t", " "], k=rng.randint(1, 60))) for _ in range(150)]
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, links int").repartition(5)
    found = alignment.align_tokenizers(documents, *paths, new_run_folder(spark, "test-alignment"))
    rows = found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()
    assert sorted(map(tuple, rows)) == expected(texts, *paths)
    assert sum(r.n_groups == 0 for r in rows) < 10


def test_no_documents(spark):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *paths, new_run_folder(spark, "test-alignment")).count() == 0


def test_shared_ends():
    rng = random.Random(4)
    for _ in range(500):
        a, b = (np.array(sorted(rng.sample(range(60), rng.randint(0, 50))), np.int64) for _ in range(2))
        low = np.array([max(0, int((b <= x).sum()) - 1 - rng.randint(0, 9)) for x in a], np.int64)
        ranks_a, ranks_b = alignment.gallop(a, b, low)
        assert a[ranks_a].tolist() == b[ranks_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
