"""Rearranged texts against a character-by-character version, and exact round trips."""

import hashlib
import random

import numpy as np

from eventide.llm.fill_in_middle import CodePoints, fill_in_middle, restored


def expected(doc_id, text, seed=1):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return doc_id, len(text), "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return doc_id, len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_plain_version_and_round_trips(spark):
    rng = random.Random(3)
    alphabet = ["a", " ", "\n", "é", "é", "漢", "😀", "<", "P", ">", "\x00", "ß"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.choice([1, 2, 7, 8, 9, 63, 64, 65, 300]))) for _ in range(300)]
    texts += [None, "", "a <P> marker", "<S>", "<M", "<P", "x" * 3_000_000 + "é"]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(None, "no id", "", 2), (5, "same id", "", 3), (5, "same id", "", 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, form string, one int").repartition(3)
    got = fill_in_middle(df)
    back = got.select("doc_id", restored(got.output, got.form).alias("text")).collect()
    key = lambda r: (r[0] is None, r[0], str(r[1:]))
    assert sorted((tuple(r) for r in got.collect()), key=key) == sorted((expected(r[0], r[1]) for r in rows), key=key)
    assert sorted((tuple(r) for r in back), key=key) == sorted(((r[0], r[1] or "") for r in rows), key=key)
    assert {r.form for r in got.select("form").distinct().collect()} == {"plain", "psm", "spm"}


def test_shares_are_parameters_and_an_empty_table_stays_empty(spark):
    df = spark.range(50).selectExpr("id as doc_id", "'some text' as text")
    assert {r.form for r in fill_in_middle(df, percent=100, suffix_first=100).collect()} == {"spm"}
    assert {r.form for r in fill_in_middle(df, percent=0).collect()} == {"plain"}
    assert fill_in_middle(df.limit(0)).collect() == []


def test_rank_and_select_agree_with_decoding():
    text = "aé漢😀" * 9 + "z"
    points = CodePoints(np.frombuffer(text.encode(), dtype=np.uint8))
    bytes_before = np.array([len(text[:i].encode()) for i in range(len(text) + 1)])
    assert points.select(np.arange(len(text) + 1)).tolist() == bytes_before.tolist()
    assert points.rank(bytes_before).tolist() == list(range(len(text) + 1))
    nothing = CodePoints(np.zeros(0, dtype=np.uint8))
    assert nothing.rank(np.array([0])).tolist() == nothing.select(np.array([0])).tolist() == [0]
