"""Benchmark items in documents, against a comparison of every window with every item."""

import random
import re
from collections import Counter

from eventide.llm.decontamination import _windows, benchmark_leaks, item_places, shingled_items
from eventide.llm.scratch import Scratch


def shingles(text, size=5):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def truth(docs, items):
    found = {}
    for doc, text in docs:
        have = shingles(text)
        for item, other in items:
            own = shingles(other)
            if doc is None or item is None or not own or not have:
                continue
            for start in range(max(1, len(have) - len(own) + 1)):
                window = have[start : start + len(own)]
                shared = sum((Counter(window) & Counter(own)).values())
                similar = shared / (len(window) + len(own) - shared)
                if similar >= 0.8:
                    best = found.get((doc, item), (0, 0))
                    found[doc, item] = max(best, (similar, -start))
    return {k: (round(s, 9), -start) for k, (s, start) in found.items()}


def test_equals_brute_force(spark):
    rng = random.Random(6)
    text = lambda n: " ".join(rng.choice(["river", "stone", "été", "walks", "under", "the", "42"]) + rng.choice("abcdef") for _ in range(n))
    items = [(i, text(rng.randint(5, 60))) for i in range(12)] + [(20, "ha " * 30), (21, "too short"), (22, None), (None, text(20))]
    docs = [(900, None), (901, ""), (902, "ha " * 200), (None, items[0][1]), (903, items[5][1]), (904, items[6][1].rsplit(" ", 3)[0])]
    for i in range(60):
        words = rng.choice(items[:12])[1].split()
        for _ in range(rng.choice([0, 0, 1, 2])):
            words[rng.randrange(len(words))] = "changed"
        docs.append((i, f"{text(rng.randint(0, 40))} {' '.join(words)}, {text(rng.randint(0, 40))}"))
    docs += [docs[10], (4, text(50)), (5, "x " + items[3][1])]
    got = benchmark_leaks(
        spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, start int").repartition(4),
        spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, hash int"),
    ).collect()
    expected = truth(docs, items)
    assert len(got) == len(expected) > 30
    assert {(r.doc_id, r.item_id): (round(r.similarity, 9), r.start) for r in got} == expected


def test_common_phrases_make_no_windows(spark):
    rng = random.Random(7)
    text = lambda n: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    phrase = "which of the following is right"
    docs = spark.createDataFrame([(i, f"{text(30)} {phrase} {text(30)}") for i in range(50)], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"{phrase} {text(20)}") for i in range(300)], "item_id long, text string")
    places = item_places(shingled_items(items, 5))
    assert _windows(docs, places, 5, 0.8, Scratch(spark, "test")).count() == 0
