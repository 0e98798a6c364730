"""SimHash groups and benchmark leaks against brute force over small texts."""

import random

import pytest
import xxhash

from eventide.llm import decontamination
from eventide.llm.decontamination import benchmark_leaks
from eventide.llm.simhash import block_masks, near_duplicate_groups


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice("abcdefghÉ") * 2 for _ in range(150)) for _ in range(8)]
    rows = [(0, None, 1), (1, " \n", 2), (2, "One", 0), (3, "one", 0), (None, "one", 0)]
    for i in range(4, 120):
        words = rng.choice(base).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "zz"
        rows.append((i, " ".join(words), i))
    rows += rows[7:9]
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(d for (d, _, _), h in zip(rows, group, strict=True) if h == g and d is not None) for g in group}
    expected = [(d, p, least[g]) for (d, _, _), p, g in zip(rows, prints, group, strict=True)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int").repartition(4)
    got = [(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in near_duplicate_groups(df).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert len(set(least.values())) < len(set(prints))


def test_every_close_pair_agrees_under_a_mask():
    rng = random.Random(1)
    for distance in (0, 1, 2, 3):
        for _ in range(200):
            a, flips = rng.getrandbits(64), rng.sample(range(64), distance)
            b = a ^ sum(1 << f for f in flips)
            assert any((a ^ b) & m % (1 << 64) == 0 for m in block_masks(distance))


@pytest.mark.parametrize("most_sent", [0, 1_000_000])
def test_leaks_are_found_and_clean_documents_are_not(spark, monkeypatch, most_sent):
    monkeypatch.setattr(decontamination, "_MOST_SENT", most_sent)
    rng = random.Random(2)
    text = lambda n: " ".join("".join(rng.choice("abcdeé") for _ in range(4)) for _ in range(n))
    items = [(i, text(rng.randint(15, 50))) for i in range(20)] + [(90, None), (91, "too short"), (None, text(20))]
    rows, expected = [(500, None, 0), (501, "", 0), (502, items[1][1], 0), (None, items[2][1], 0), (503, items[3][1].upper() + "!", 0)], {(502, 1), (503, 3)}
    for i in range(60):
        words = items[i % 20][1].split()
        if i < 20:
            expected.add((i, i % 20))
        elif i < 40:
            words = words[: len(words) // 2]  # half an item is too little
        else:
            words = []
        rows.append((i, f"{text(rng.randint(0, 80))} {' '.join(words)}, {text(rng.randint(0, 80))}", i))
    rows.append(rows[6])
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    got = benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected and len(got) == len(expected)
    assert all(r.similarity == 1 for r in got)
    edited = items[5][1].split()
    edited[0] = "changed"
    got = benchmark_leaks(spark.createDataFrame([(1, "x y " + " ".join(edited))], "doc_id long, text string"), spark.createDataFrame(items[:20], "item_id long, text string")).collect()
    n = len(edited) - 4
    assert [(r.item_id, round(r.similarity, 6)) for r in got] == ([(5, round((n - 1) / (n + 1), 6))] if (n - 1) / (n + 1) >= 0.8 else [])
    assert benchmark_leaks(docs.where("false"), spark.createDataFrame(items, "item_id long, text string")).count() == 0
