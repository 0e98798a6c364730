"""Toxicity: what the grammar weighs, and accuracy on held-out texts.

The texts, insults included, are made up for the test.
"""

import random

from eventide.llm.toxicity import Grammar, insult, learn_grammar, score_toxicity, text_weight

INSULTS = insult(Grammar({b"grobl": 4.0}))


def test_patterns_are_weighed_in_context():
    weigh = lambda text: text_weight(text, INSULTS)
    assert weigh("a fine day") == weigh("groblin") == weigh("what a groblin. A fine day") == 0
    assert weigh("you are a groblin") == weigh("groblin, you") == 5
    assert weigh("a groblin, what a groblin") == weigh("a groblin. What a groblin!") == 8
    assert 0 < weigh("you are not a groblin") < weigh("she said you are a groblin") < weigh("you are a groblin")
    assert weigh("you i will kill") > 0 == weigh("kill the process")


def test_words_start_after_any_other_character(spark):
    texts = ["“groblin”", "l’groblin", "¡groblin!", "so—groblin", "a\u00a0groblin", "a gak", "gak", "GAK’s", "éгgroblin", "gaks", "gaké", "“fine”"]
    texts = [f"you {text}" for text in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.score for r in score_toxicity(docs, Grammar({b"grobl": 4.0, b"gak": 4.0})).collect()}
    assert [got[i] > 0.5 for i in range(len(texts))] == [True] * 8 + [False] * 4
    alone = spark.createDataFrame([(0, "the groblin walks under the bridge")], "doc_id long, text string")
    assert score_toxicity(alone, Grammar({b"grobl": 4.0})).first().score < 0.5


def test_short_words_are_learned(spark):
    rows = [(i, "the river walks " + ("“gak” " if i % 2 else "gakan ") + "under stones") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    grammar = learn_grammar(docs, spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int"))
    assert list(grammar.insults) == [b"gak"]


def test_held_out_accuracy(spark):
    rng = random.Random(4)
    common = ["river", "stone", "été", "walks", "under", "the", "bridge", "of", "not", "you"]
    bad = ["Groblin", "groblets", "snarfy", "snarfen"]
    rows, labels = [(None, "no id", 0), (900, None, 0), (901, "", 0)], [(900, 0), (901, None), (None, 1)]
    for i in range(800):
        words = [rng.choice(common) for _ in range(rng.randint(10, 60))]
        toxic = int(rng.random() < 0.2)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(bad))
        rows.append((i, " ".join(words), 0))
        labels.append((i, toxic))
    docs = spark.createDataFrame(rows + rows[5:6], "doc_id long, text string, score int").repartition(3)
    truth = spark.createDataFrame(labels, "doc_id long, toxic int")
    grammar = learn_grammar(docs, truth.where("doc_id < 500"))
    got = {r.doc_id: r.score for r in score_toxicity(docs, grammar).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    held_out = [(d, t) for d, t in labels if d is not None and 500 <= d < 800]
    assert sum((got[d] >= 0.5) == t for d, t in held_out) >= 0.98 * len(held_out)
    assert got[900] < 0.5 and got[901] < 0.5
    nothing = learn_grammar(docs, truth.where("false"))
    assert all(r.score < 0.5 for r in score_toxicity(docs, nothing).collect())
