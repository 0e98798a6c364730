"""Repeated windows and strings against brute force over small texts."""

import hashlib
import random

from eventide.llm.repeated_windows import remove_repeated_windows
from eventide.llm.suffix_array import multikey_sort, remove_repeated_strings

SCHEMA = "doc_id long, text string, n_words int"  # n_words clashes with a result column


def window_truth(rows, window):
    first = {}
    for doc, text, _ in rows:
        words = (text or "").split()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if doc is not None:
                first[key] = min(doc, first.get(key, doc))
    out = []
    for doc, text, _ in rows:
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - window + 1):
            if doc is not None and first[tuple(words[i : i + window])] < doc:
                gone.update(range(i, i + window))
        out.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=str)


def string_truth(rows, length):
    seen = {}
    for doc, text, _ in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            if doc is not None:
                seen[data[i : i + length]] = seen.get(data[i : i + length], 0) + 1
    out = []
    for doc, text, _ in rows:
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - length + 1):
            if doc is not None and seen[data[i : i + length]] > 1:
                gone.update(range(i, i + length))
        spans = sum(i - 1 not in gone for i in gone)
        kept = hashlib.sha256(bytes(b for i, b in enumerate(data) if i not in gone)).hexdigest()
        out.append((doc, len(data), len(gone), spans, kept))
    return sorted(out, key=str)


def made_up_rows(seed, n=60):
    """Random texts that share passages, with copies, near copies and odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "bé", "cc", "dog", "e", "zzz", "the", "of"]) + rng.choice(["", "x", "yy", "é"])
    passages = [" ".join(word() for _ in range(rng.randint(10, 60))) for _ in range(6)]
    rows = [(None, passages[0], 1), (1000, None, 2), (1001, "", None), (1002, "  \n\t ", 0), (1003, "ha " * 300, 0), (1004, "x" * 900, 0)]
    for i in range(n):
        parts = [" ".join(word() for _ in range(rng.randint(0, 30))) for _ in range(3)]
        if rng.random() < 0.6:
            parts.insert(rng.randint(0, 3), rng.choice(passages))
        if rng.random() < 0.2 and len(rows) > 8:
            parts = [rows[-1][1].replace("dog", "cat", 1)]
        rows.append((i, rng.choice([" ", "\n"]).join(parts), i))
    # Copies, and other texts under ids that are in use.
    return rows + [rows[10], rows[12], (3, passages[1] + " end", 0), (1001, passages[2], 0), (1003, rows[20][1], 0)]


def test_repeated_windows_equal_brute_force(spark):
    for seed in (1, 2):
        rows = made_up_rows(seed)
        df = spark.createDataFrame(rows, SCHEMA).repartition(5)
        got = remove_repeated_windows(df, window=8, cells=64 if seed == 1 else 1 << 16)
        assert sorted((tuple(r) for r in got.select("doc_id", "n_words", "n_removed", "text").collect()), key=str) == window_truth(rows, 8)


def test_repeated_strings_equal_brute_force(spark):
    for seed in (1, 2):
        rows = made_up_rows(seed)
        df = spark.createDataFrame(rows, SCHEMA).repartition(5)
        got = remove_repeated_strings(df, length=64).selectExpr("doc_id", "n_bytes", "n_bytes - length(kept)", "size(removed)", "sha2(kept, 256)")
        assert sorted((tuple(r) for r in got.collect()), key=str) == string_truth(rows, 64)


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_windows(none, cells=64).count() == 0
    assert remove_repeated_strings(none).count() == 0


def test_multikey_sort_groups_equal_rows():
    import numpy as np

    rng = np.random.default_rng(3)
    keys = [rng.integers(0, 4, 500) for _ in range(3)]
    order, group = multikey_sort(keys)
    rows = list(zip(*keys, strict=True))
    assert [rows[i] for i in order] == sorted(rows)
    assert all((rows[order[i]] == rows[order[i - 1]]) == (group[i] == group[i - 1]) for i in range(1, 500))
