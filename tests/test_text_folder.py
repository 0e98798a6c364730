"""Line numbers of text files that many tasks read in part."""

import os

from eventide.sources.tables import land_text_folder


def test_numbers_do_not_depend_on_splits(spark, scratch):
    texts = {"b.txt": "x\r\n\n  \ny\tz\n" + "été \n" * 400 + "no newline at the end", "a.txt": "first\n\n", "c.txt": "", "d.txt": "last\n"}
    os.mkdir(f"{scratch}/in")
    for name, text in texts.items():
        with open(f"{scratch}/in/{name}", "w", newline="") as out:
            out.write(text)
    expected = []
    for name in sorted(texts):
        lines = texts[name].removesuffix("\n").split("\n") if texts[name] else []
        expected += [(len(expected) + i, name, i, line) for i, line in enumerate(lines, 1)]
    small = {"spark.sql.files.maxPartitionBytes": "100", "spark.sql.files.openCostInBytes": "0"}
    for settings in ({}, small):
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            landed = land_text_folder(spark, f"{scratch}/in", f"{scratch}/out{len(settings)}")
        finally:
            for key in settings:
                spark.conf.unset(key)
        assert sorted(tuple(r) for r in landed.collect()) == expected
