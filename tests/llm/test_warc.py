"""Archived pages against a plain version, other writers' archives, and what the reader skips."""

import gzip
import hashlib
import io
import random

from pyspark.sql.datasource import EqualTo, StringStartsWith
from pyspark.sql.types import StructType

from eventide.llm.warc import Records, WarcReader, archive_pages, archived_pages, compressed, read_records, read_warc, record


def test_pages_survive_with_revisits(spark, scratch):
    rng = random.Random(4)
    texts = ["".join(rng.choices("añ漢\r\n <>:", k=n)) for n in (99, 100, 500, 70_000)] + ["é" * 49, "é" * 50, "WARC/1.1\r\n\r\n" * 20, "", None]
    rows = [(i, rng.choice(["http://a.example/é", "http://b.example/\r\nx", None]), rng.choice(texts), "made up") for i in range(200)]
    rows += [(None, "u", texts[2], "made up"), (None, "u", "no id " * 30, "made up"), (None, "u", "no id " * 30, "made up"), rows[7], rows[7]]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(5)
    archive_pages(df, scratch)
    expected = []
    for page, _, html, _ in rows:
        payload = (html or "").encode()
        first = min((p for p, _, h, _ in rows if p is not None and (h or "").encode() == payload), default=None)
        again = len(payload) >= 100 and first is not None and (page is None or page > first)
        expected.append((page, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", first if again else None))
    assert sorted(map(tuple, archived_pages(spark, scratch).collect()), key=str) == sorted(expected, key=str)
    found = read_warc(spark, scratch).where("target_uri like 'http://a%' and record_type = 'response'")
    assert found.count() == sum((u or "").startswith("http://a") and e[3] == "response" for (_, u, _, _), e in zip(rows, expected, strict=True))


def test_header_filters_are_pushed_down():
    reader = WarcReader(".", 1, StructType.fromDDL("record_type string"))
    kept = EqualTo(("payload_bytes",), 5)
    assert list(reader.pushFilters([EqualTo(("record_type",), "response"), kept, StringStartsWith(("target_uri",), "http:")])) == [kept]
    row = {"record_type": "response", "target_uri": "http://a"}
    assert reader._wanted(row) and not reader._wanted(row | {"target_uri": None}) and not reader._wanted(row | {"record_type": "revisit"})


def test_no_pages(spark, scratch):
    archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), scratch)
    assert archived_pages(spark, scratch).collect() == []


def made_up_record(i, payload):
    return {"record_type": "response", "record_id": f"urn:page:{i}", "refers_to": None, "target_uri": "u", "date": "d", "payload_digest": None, "payload_bytes": len(payload), "payload": payload}


def test_archives_of_other_writers():
    payloads = [b"x" * 5, b"some longer text " * 300, random.Random(1).randbytes(90_000), b"\r\n\r\n" * 9]
    rows = [made_up_record(i, p) for i, p in enumerate(payloads)]
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Type: application/warc-fields\r\nContent-Length: 6\r\n\r\na: b\r\n\r\n\r\n"
    plain = info + b"".join(map(record, rows))
    for text in (plain, gzip.compress(plain), gzip.compress(info) + b"".join(gzip.compress(record(r)) for r in rows), gzip.compress(info) + b"".join(compressed(record(r)) for r in rows)):
        for wanted in (range(4), [2], [0, 3], []):
            chosen = lambda row: row["record_id"] in {f"urn:page:{i}" for i in wanted}
            got = list(read_records(Records(io.BytesIO(text), text[:2] == b"\x1f\x8b"), chosen, True))
            assert [r["payload"] for r in got] == [payloads[i] for i in wanted]
            headers = list(read_records(Records(io.BytesIO(text), text[:2] == b"\x1f\x8b"), chosen, False))
            assert [r["payload_bytes"] for r in headers] == [len(payloads[i]) for i in wanted] and not any("payload" in r for r in headers)


def test_unwanted_payloads_are_not_read():
    class Counted(io.BytesIO):
        got = 0

        def read(self, n=-1):
            out = super().read(n)
            self.got += len(out)
            return out

    noise = random.Random(1).randbytes(20_000_000)
    for form in (record, lambda r: compressed(record(r))):
        file = Counted(b"".join(form(made_up_record(i, noise)) for i in range(3)))
        rows = list(read_records(Records(file, form is not record), lambda row: True, False))
        assert [r["payload_bytes"] for r in rows] == [len(noise)] * 3 and file.got < 8_000_000
