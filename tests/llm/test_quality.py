"""Counts against brute force; the model against direct Kneser-Ney formulas."""

import math
import random
from collections import Counter, defaultdict

from eventide.llm.quality import count_grams, judge_quality, keep_good, kneser_ney


def made_up_rows():
    rng = random.Random(11)
    word = lambda: rng.choice(["the", "of", "river", "été", "stone", "walks", "under", "bridge", "a"]) + rng.choice(["", "s", ",", "."])
    rows = [(None, "x " * 30, "en", 0), (0, None, "en", 0), (1, "", None, 1), (2, "é", "en", 1), (3, "ab#c |x\nab#c |x\n\nq\nab#c |x", "en", 1)]
    for i in range(4, 300):
        lines = [" ".join(word() for _ in range(rng.randint(1, 15))) for _ in range(rng.randint(2, 6))]
        rows.append((i, "\n".join(lines + lines[: rng.randint(0, 1)]), rng.choice(["en", "fr", None]), i))
    noise = "".join(rng.choice("qxzjkvw0123456789~^") for _ in range(600))
    rows.append((400, " ".join(noise[i : i + 6] for i in range(0, 600, 6)), "en", 0))
    return rows + [rows[9]]


def counts(text):
    words = (text or "").encode().split()
    lines = [x for x in (text or "").encode().split(b"\n")]
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    return (
        len(words),
        sum(len(w.decode()) for w in words),
        sum((text or "").count(c) for c in "#*$%&|<>"),
        sum(bool(x.split()) and x in lines[:i] for i, x in enumerate(lines)),
        len(covered),
    )


def test_counts_and_rejection(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept int").repartition(4)
    got = judge_quality(df).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got), key=key) == sorted(
        ((d, *counts(t)) for d, t, _, _ in rows), key=key
    )
    for r in got:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert r.kept == (not r.base_failed and r.doc_id != 400), r
    kept = keep_good(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in got if r.kept)
    assert judge_quality(df.where("false")).count() == 0 and keep_good(df.where("false")).count() == 0


def test_probabilities_are_kneser_ney(spark):
    texts = ["abracadabra abracad", "banana bandana", "cabana"]
    df = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string")
    got = {r.gram.to_bytes(3, "big").decode(): r.p for r in kneser_ney(count_grams(df, 3), 3).collect()}
    tables = [Counter(t[i : i + 3] for t in texts for i in range(len(t) - 2))]
    for _ in range(2):
        tables.append(Counter(g[1:] for g in tables[-1]))
    lower = defaultdict(lambda: 1 / 256)
    for table in reversed(tables):
        n = [sum(c == i for c in table.values()) for i in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1]) if n[0] and n[1] else 0.5
        d = [max(0.0, min(i + 1, i + 1 - (i + 2) * y * n[i + 1] / n[i])) if n[i] and n[i + 1] else 0.5 * (i + 1) for i in range(3)]
        off = {g: d[min(c, 3) - 1] for g, c in table.items()}
        probability = {}
        for g, c in table.items():
            same = [h for h in table if h[:-1] == g[:-1]]
            probability[g] = (c - off[g] + sum(off[h] for h in same) * lower[g[1:]]) / sum(table[h] for h in same)
        lower = probability
    assert got.keys() == lower.keys()
    assert all(abs(got[g] - lower[g]) < 1e-9 for g in got)


def test_a_text_is_scored_by_the_others(spark):
    texts = ["abracadabra abracad", "banana bandana", "cabana", "qzqzkj", "ab", "abracadabra abracad"]
    df = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    got = {r.doc_id: r.perplexity for r in judge_quality(df, order=3).collect()}
    tables = [Counter(t[i : i + 3] for t in texts for i in range(len(t) - 2))]
    for _ in range(2):
        tables.append(Counter(g[1:] for g in tables[-1]))
    discounts = []
    for table in tables:
        n = [sum(c == i for c in table.values()) for i in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1]) if n[0] and n[1] else 0.5
        discounts.append([0.0] + [max(0.0, min(i + 1, i + 1 - (i + 2) * y * n[i + 1] / n[i])) if n[i] and n[i + 1] else 0.5 * (i + 1) for i in range(3)])
    for own, text in enumerate(texts):
        others = [Counter(t[i : i + 3] for j, t in enumerate(texts) if j != own for i in range(len(t) - 2))]
        for _ in range(2):
            others.append(Counter(g[1:] for g in others[-1]))

        def p(gram):
            if not gram:
                return 1 / 256
            table, d = others[3 - len(gram)], discounts[3 - len(gram)]
            same = [c for g, c in table.items() if g[:-1] == gram[:-1]]
            if not same:
                return p(gram[1:])
            return (table[gram] - d[min(table[gram], 3)] + sum(d[min(c, 3)] for c in same) * p(gram[1:])) / sum(same)

        grams = [text[i : i + 3] for i in range(len(text) - 2)]
        expected = 2 ** (-sum(math.log2(max(p(g), 1e-12)) for g in grams) / len(grams)) if grams else None
        assert got[own] == expected or abs(got[own] / expected - 1) < 1e-9, text


def test_noise_does_not_make_itself_expected(spark):
    rng = random.Random(2)
    usual = "the river walks under a stone bridge and some of us were there when it rained on old houses".split()
    rows = [(i, " ".join(rng.choices(usual, k=rng.randint(60, 120))), "en") for i in range(200)]
    # Made-up noise: words of random letters, and words with their letters replaced by signs.
    rows += [(1000 + i, " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(20)), "en") for i in range(10)]
    rows += [(2000 + i, " ".join(rng.choice([w, "#" * len(w)]) for w in rng.choices(usual, k=80)), "en") for i in range(10)]
    kept = {r.doc_id for r in keep_good(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert max(kept) < 1000 and len(kept) >= 190
