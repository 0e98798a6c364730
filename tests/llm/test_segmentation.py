"""Segmentations over a trie against enumeration; languages by held-out accuracy."""

import random

import numpy as np

from eventide.llm.language import identify_language, piece_probabilities
from eventide.llm.token_counts import count_tokens, vocabulary_pieces
from eventide.llm.trie import Vocabulary

PIECES = ["a", "b", "ab", "ba", "aba", "bb", "éa"]


def segmentations(word, pieces):
    if not word:
        yield []
    for n in range(1, len(word) + 1):
        if word[:n] in pieces or n == 1:
            for rest in segmentations(word[n:], pieces):
                yield [pieces.index(word[:n]) if word[:n] in pieces else len(pieces), *rest]


def test_trie_equals_enumeration():
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abéc"), rng.integers(0, 9))) for _ in range(200)] + ["a\0", "a"]
    for pieces in (PIECES, ["ab", "bab"]):
        p = rng.random((len(pieces) + 1, 2))
        trie = Vocabulary(pieces).trie(words)
        ways = [list(segmentations(w, pieces)) for w in words]
        values = [np.array([p[s].prod(axis=0) for s in own]) for own in ways]
        assert np.allclose(trie.probabilities(p), [v.sum(axis=0) for v in values])
        n = rng.random((len(words), 1))
        counts = np.zeros_like(p)
        for own, value, times in zip(ways, values, n, strict=True):
            for s, v in zip(own, value, strict=True):
                np.add.at(counts, s, v / value.sum(axis=0) * times)
        assert np.allclose(trie.expected_counts(p, n), counts)
        score = np.log(p[:, 0])
        assert trie.best_counts(score).tolist() == [len(max(own, key=lambda s: score[s].sum())) for own in ways]
        assert [Vocabulary(pieces).best_count(w, score) for w in words] == trie.best_counts(score).tolist()


def test_long_words_are_segmented_whole(monkeypatch):
    vocabulary, score = Vocabulary(["abcde", "a"]), np.log([0.5, 0.1, 0.01])
    for at_once in (1, 3, 7, 1 << 16):
        monkeypatch.setattr("eventide.llm.trie._AT_ONCE", at_once)
        assert [vocabulary.best_count("abcde" * n + "x", score) for n in (0, 1, 40)] == [1, 2, 41]


def test_long_words_are_summed_whole(monkeypatch):
    rng = np.random.default_rng(7)
    p = rng.random((len(PIECES) + 1, 3)) * [1, 0.1, 1e-3]
    words = ["".join(rng.choice(list("abéc"), n)) for n in (1, 5, 30, 48)]
    vocabulary = Vocabulary(PIECES)
    for at_once in (1, 7, 1 << 16):
        monkeypatch.setattr("eventide.llm.trie._AT_ONCE", at_once)
        assert np.allclose([vocabulary.log_probability(w, p) for w in words], np.log(vocabulary.trie(words).probabilities(p)))
        # Every way to cut "ab" repeated, as a product of two-by-two matrices.
        a, b, ab, ba = p[:4, 0]
        plain = Vocabulary(["a", "b", "ab", "ba"]).log_probability("ab" * 2000, p[[0, 1, 2, 3, 7]])[0]
        last, before, scale = 1.0, 0.0, 0.0
        for i in range(4000):
            last, before = last * (a if i % 2 == 0 else b) + before * (ab if i % 2 else ba), last
            last, before, scale = 1.0, before / last, scale + np.log(last)
        assert np.isclose(plain, scale)


def test_token_counts(spark):
    from tokenizers import Tokenizer, models

    from eventide.llm.token_counts import rank_scores

    pieces = vocabulary_pieces()
    scores = rank_scores(len(pieces))
    rng = random.Random(8)
    word = lambda: "".join(rng.choice(["the", "ing", "un", "z", "ü", "漢", "stone", ".", "Q"]) for _ in range(rng.randint(1, 4)))
    rows = [(None, "no id", 0), (1, None, 0), (2, " \n", 0), (3, "x" * 3000, 0), (80, "stoneing" * 50 + " " + "https://the.stone/" * 9, 0)] + [(i, " ".join(word() for _ in range(rng.randint(1, 50))), 0) for i in range(4, 80)]
    got = {r.doc_id: r for r in count_tokens(spark.createDataFrame(rows + rows[5:6], "doc_id long, text string, n_words int"), pieces).collect()}
    plain = Tokenizer(models.Unigram([*zip(pieces, scores[:-1].tolist(), strict=True), ("<unknown>", float(scores[-1]))], len(pieces), False))
    for doc, text, _ in rows:
        words = (text or "").split()
        assert got[doc].n_words == len(words)
        letters = [w for w in words if not any(c in w for c in "漢")]
        assert got[doc].n_tokens >= sum(len(plain.encode("▁" + w).ids) for w in letters)
        if len(letters) == len(words):
            assert got[doc].n_tokens == sum(len(plain.encode("▁" + w).ids) for w in words)
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), pieces).count() == 0


def test_language_is_told_on_held_out_texts(spark):
    rng = random.Random(6)
    words = {"en": "the of and water house under stone walking river", "de": "der und nicht haus unter stein wasser gehen fluss", "fr": "le et pas maison sous pierre eau marcher rivière"}
    text = lambda lang: " ".join(rng.choice(words[lang].split()) + rng.choice(["", "", ",", "s"]) for _ in range(12))
    rows = [(i, text(lang), lang, 0) for i in range(300) for lang in words]
    odd = [(1, None, "en", 0), (2, "", "en", 0), (3, "1 + 4 \u0301!", "en", 0), (None, "the water", None, 0)]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score int")
    pieces = vocabulary_pieces()
    langs, p = piece_probabilities(df.where("doc_id < 200"), pieces)
    assert langs == ["de", "en", "fr"] and np.allclose(p.sum(axis=0), 1)
    got = identify_language(df.where("doc_id >= 200 and lang = 'de'"), pieces, langs, p).collect()
    assert sum(r.lang_pred == "de" for r in got) >= 0.98 * len(got)
    got = identify_language(df.where("doc_id is null or doc_id < 4 and (text is null or length(text) < 10)"), pieces, langs, p).collect()
    assert sorted((r.doc_id or 0, r.lang_pred) for r in got) == [(0, "en"), (1, "und"), (2, "und"), (3, "und")]
    langs, p = piece_probabilities(df.where("false"), pieces)
    assert {r.lang_pred for r in identify_language(df, pieces, langs, p).collect()} == {"und"}
