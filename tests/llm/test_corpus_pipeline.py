"""Documents that share a ``doc_id`` or have none go through all stages like any other."""

import random

from corpus_pipeline import STAGES, cut_repeated_strings, one_of_each_group, without_benchmarks


def test_documents_are_told_apart_without_ids(spark, scratch):
    rng = random.Random(5)
    text = lambda n=60: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    item, shared, copy = text(30), text(40), text()
    rows = [
        (None, text()), (None, text()), (7, text()), (7, text()),
        (None, copy), (9, copy), (9, copy), (8, copy),
        (None, f"{text()} {item} {text()}"), (7, f"{text()} {item} {text()}"),
        (None, f"{text()} {shared} {text()}"), (7, f"{text()} {shared} {text()}"),
    ]
    docs = spark.createDataFrame([(d, t, len(t), "own") for d, t in rows], "doc_id long, text string, n_chars long, row_id string").repartition(3)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    single = one_of_each_group(spark, docs, scratch)
    found = sorted(((r.doc_id, r.text) for r in single.collect()), key=str)
    assert found == sorted([r for r in rows if r[1] != copy] + [(8, copy)], key=str)
    assert all(r.row_id == "own" for r in single.collect())
    clean = without_benchmarks(spark, single, scratch)
    assert sorted(((r.doc_id, r.text) for r in clean.collect()), key=str) == [r for r in found if item not in r[1]]
    cut = cut_repeated_strings(spark, single, scratch).collect()
    assert len(cut) == len(found) and not any(shared in r.text or r.n_chars != len(r.text) for r in cut)
    whole = {t for _, t in found if item not in t and shared not in t}
    assert whole <= {r.text for r in cut}


def test_odd_rows_pass_every_stage(spark, scratch):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    odd = [(1, None, "a"), (None, None, None), (2, "", "b"), (2, " \n", "b"), (3, "word " * 5000, "c"), (3, "word " * 5000, "c"), (4, "short text", "d")]
    for rows in ([], odd):
        for name, stage in STAGES:
            docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
            got = stage(spark, docs, scratch)
            assert set(got.columns) >= set(docs.columns) or name == "packing"
            assert got.count() > 0 if rows and name != "quality rules" else got.count() == 0
