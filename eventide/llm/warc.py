"""WARC archives as a Spark data source, and web pages archived in them.

``spark.read.format("warc")`` plans partitions from the sizes of the files.  Of
each record it parses the header first; filters on header columns are applied
there, and what a query does not ask for is passed over.  Compressed records
carry their length, so their payloads need not even be inflated.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage
from pyspark.sql.types import StructType

from eventide.llm.scratch import Scratch
from eventide.sources.publish import Drafts, discard, located, publish

#: The column of each header field.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "refers_to": "WARC-Refers-To",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
}
SCHEMA = ", ".join(f"{c} string" for c in FIELDS) + ", payload_bytes long, payload binary"

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = b"\r\n\r\n"
_WINDOW, _STEP, _HEAD = 1 << 20, 1 << 14, 1 << 11
_BATCH = 8 << 20  # bytes of rows handed to Spark at once
# A gzip header with one extra field, "sl": the lengths of the record, compressed and not.
_SIZED = "<4sIBBH2sHII"
_SIZED_BYTES = struct.calcsize(_SIZED)
_SIZED_START = (b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8)


class Records:
    """The bytes of a WARC file in order, inflated if compressed, as far as they are asked for."""

    def __init__(self, file, compressed: bool):
        self._file, self._compressed = file, compressed
        self._window, self._base, self._at = b"", 0, 0
        self._inflate, self._record_end = None, None
        self._text = bytearray()
        self.taken = 0  #: bytes read so far by :meth:`head` and :meth:`read`

    def _raw(self, n: int) -> bytes:
        start = self._at - self._base
        if not 0 <= start <= len(self._window) - n:
            self._file.seek(self._at)
            self._window, self._base, start = self._file.read(_WINDOW), self._at, 0
        return self._window[start : start + n]

    def _more(self, most: int) -> bool:
        if self._compressed and self._inflate is None:
            start = self._raw(_SIZED_BYTES)
            sized = len(start) == _SIZED_BYTES and struct.unpack(_SIZED, start)
            self._record_end = self._at + sized[7] if sized and sized[:7] == _SIZED_START else None
            self._inflate = zlib.decompressobj(31)
        raw = self._raw(_STEP)
        if not raw:
            return False
        if self._compressed:
            self._text += self._inflate.decompress(raw, most)
            ended = self._inflate.eof
            self._at += len(raw) - len(self._inflate.unused_data if ended else self._inflate.unconsumed_tail)
            if ended:
                self._inflate = None
        else:
            self._text += raw
            self._at += len(raw)
        return True

    def head(self) -> dict[str, str] | None:
        """The next lines up to an empty one, as lower-case names with their values; null at the end."""
        while (end := self._text.find(_END)) < 0:
            if not self._more(_HEAD):
                if self._text.strip():
                    raise ValueError("a WARC file ends within the header of a record")
                return None
        lines = self._text[:end].decode("utf-8", "replace").replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
        del self._text[: end + len(_END)]
        self.taken += end + len(_END)
        return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}

    def read(self, n: int) -> bytes:
        while len(self._text) < n:
            if not self._more(0):
                raise ValueError("a WARC file ends within a record")
        out = bytes(self._text[:n])
        del self._text[:n]
        self.taken += n
        return out

    def skip(self, n: int) -> None:
        """Pass over the last ``n`` bytes of a record."""
        if self._record_end is not None and self._inflate is not None:
            self._at, self._inflate = self._record_end, None
            self._text.clear()
        elif self._compressed or n <= len(self._text):
            while n > 0:
                n -= len(self.read(min(n, _WINDOW)))
        else:
            self._at += n - len(self._text)
            self._text.clear()


def read_records(records: Records, wanted: Callable[[dict], bool], payloads: bool) -> Iterator[dict]:
    """Yield the ``wanted`` records as rows of :data:`SCHEMA`, without payload unless asked for.

    An HTTP response's payload is what follows its header, as stored; a revisit
    has none, but the length that its HTTP header states.
    """
    while (fields := records.head()) is not None:
        row = {column: fields.get(name.lower()) for column, name in FIELDS.items()}
        for column in ("record_id", "refers_to"):
            row[column] = row[column] and row[column].strip("<>")
        end = records.taken + int(fields["content-length"])
        if wanted(row):
            http = records.head() if end > records.taken and fields.get("content-type", "").startswith("application/http") else {}
            revisit = row["record_type"] == "revisit"
            row["payload_bytes"] = int(http.get("content-length", 0)) if revisit else end - records.taken
            if payloads and not revisit:
                row["payload"] = records.read(end - records.taken)
            yield row
        records.skip(end + len(_END) - records.taken)


@dataclass
class Files(InputPartition):
    """Archives that one task reads."""

    names: list[str]


class WarcReader(DataSourceReader):
    """Reads the records of all ``.warc`` and ``.warc.gz`` files below a folder, or of one file."""

    def __init__(self, path: str, partition_bytes: int, schema: StructType):
        self._path, self._partition_bytes, self._columns = path, partition_bytes, schema.names
        self._filters: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            kind = {EqualTo: "equal", In: "in", StringStartsWith: "starts", IsNotNull: "known"}.get(type(f))
            if kind and len(f.attribute) == 1 and f.attribute[0] in FIELDS:
                self._filters.append((f.attribute[0], kind, getattr(f, "value", None)))
            else:
                yield f

    def _wanted(self, row: dict) -> bool:
        for column, kind, value in self._filters:
            found = row[column]
            if found is None or kind == "equal" and found != value or kind == "in" and found not in value or kind == "starts" and not found.startswith(value):
                return False
        return True

    def partitions(self) -> list[Files]:
        system, root = located(self._path)
        if system.get_file_info(root).type == fs.FileType.File:
            return [Files([root])]
        found = [f for f in system.get_file_info(fs.FileSelector(root, recursive=True)) if f.path.endswith((".warc", ".warc.gz"))]
        parts, room = [Files([])], self._partition_bytes
        for f in sorted(found, key=lambda f: f.path):
            if parts[-1].names and f.size > room:
                parts.append(Files([]))
                room = self._partition_bytes
            parts[-1].names.append(f.path)
            room -= f.size
        return parts

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, _ = located(self._path)
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(c, kinds.get(c, pa.string())) for c in self._columns])
        rows, size = [], 0
        for name in partition.names:
            with system.open_input_file(name) as file:
                for row in read_records(Records(file, name.endswith(".gz")), self._wanted, "payload" in self._columns):
                    rows.append(row)
                    size += 500 + len(row.get("payload") or b"")
                    if size > _BATCH:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class Written(WriterCommitMessage):
    """The drafts that one task wrote."""

    moves: list[tuple[str, str]]


def record(row: dict) -> bytes:
    """One WARC record of a response or a revisit, with the header of its HTTP response."""
    payload = row["payload"] or b""
    revisit = row["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    ids = ("record_id", "refers_to")
    lines = [f"{name}: {f'<{row[c]}>' if c in ids else ' '.join(row[c].split())}" for c, name in FIELDS.items() if row[c] is not None]
    lines += [f"WARC-Profile: {_REVISIT}"] * revisit
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + (0 if revisit else len(payload))}"]
    return b"WARC/1.1\r\n" + "\r\n".join(lines).encode() + _END + http + (b"" if revisit else payload) + _END


def compressed(text: bytes) -> bytes:
    """``text`` as a gzip member that tells how long it is."""
    deflate = zlib.compressobj(wbits=-15)
    body = deflate.compress(text) + deflate.flush()
    length = _SIZED_BYTES + len(body) + 8
    ends = struct.pack("<II", zlib.crc32(text), len(text) & 0xFFFFFFFF)
    if max(length, len(text)) >> 32:  # the lengths have no room
        return struct.pack("<4sIBB", b"\x1f\x8b\x08\x00", 0, 0, 255) + body + ends
    return struct.pack(_SIZED, *_SIZED_START, length, len(text)) + body + ends


class WarcWriter(DataSourceArrowWriter):
    """Writes records to compressed archives of about ``file_bytes`` each, which appear when all tasks have ended."""

    def __init__(self, path: str, file_bytes: int):
        self._path, self._file_bytes, self._run = path, file_bytes, uuid.uuid4().hex

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        drafts, out = Drafts(self._path), None
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or out.tell() >= self._file_bytes:
                    if out:
                        out.close()
                    out = drafts.create(f"{uuid.uuid4().hex}.warc.gz")
                out.write(compressed(record(row)))
        if out:
            out.close()
        return Written(drafts.moves)

    def commit(self, messages: list[Written | None]) -> None:
        publish(self._path, [move for m in messages if m for move in m.moves], self._run)

    def abort(self, messages: list[Written | None]) -> None:
        discard(self._path, [move for m in messages if m for move in m.moves])


class Warc(DataSource):
    """Format ``warc``.  Options: ``path``, ``partition_bytes`` read by a task, ``file_bytes`` of a written archive."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], int(self.options.get("partition_bytes", 128 << 20)), schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder, never replaced")
        return WarcWriter(self.options["path"], int(self.options.get("file_bytes", 1 << 30)))


def read_warc(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The records of the archives in ``path``: :data:`SCHEMA`, or only its ``columns``.

    Without ``payload`` among the columns, payloads are passed over unread.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(Warc)
    schema = StructType.fromDDL(SCHEMA)
    return spark.read.format("warc").schema(StructType([schema[c] for c in columns or schema.names])).load(path)


def archive_pages(pages: DataFrame, path: str, least_bytes: int = 100, parts: int = 16) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to archives in ``path``.

    Of pages with equal ``html`` of ``least_bytes`` or more, that with the smallest
    ``page_id`` is a response and the others are revisits of it, without payload.
    Rows that share this ``page_id`` are all responses, as are copies of which none
    has a ``page_id``.  A null ``html`` is empty, a null ``url`` leaves the record
    without one, and other columns are not read.
    """
    spark, scratch = pages.sparkSession, Scratch(pages.sparkSession, "warc")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", F.col("url").alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "digest": F.sha2("payload", 256)})
    copied = rows.where(F.col("payload_bytes") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    # Written, so that its size decides how it is joined.  In several parts, so that no task gets all copies of one page.
    firsts = scratch.save(copied.where("n > 1 and first is not null").select("digest", "first"), "firsts")
    firsts = firsts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("page_id", "target_uri"), F.lit(parts)).cast("int"))
    revisit = F.col("first").isNotNull() & (F.col("page_id").isNull() | (F.col("page_id") > F.col("first")))
    page = lambda column: F.concat(F.lit("urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")))
    records = rows.join(firsts, ["digest", "part"], "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        page("page_id").alias("record_id"),
        F.when(revisit, page("first")).alias("refers_to"),
        "target_uri",
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )
    spark.dataSource.register(Warc)
    records.write.format("warc").mode("append").save(path)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """What archives written by :func:`archive_pages` hold of each page.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    Length and digest are taken from the payload itself, for a revisit from its header.
    """
    page = lambda column: F.nullif(F.substring_index(column, ":", -1), F.lit("")).cast("long")
    known = ["record_type", "record_id", "refers_to", "payload_digest", "payload_bytes"]
    responses = read_warc(spark, path, ["record_type", "record_id", "payload"]).where("record_type = 'response'")
    revisits = read_warc(spark, path, known).where("record_type = 'revisit'")
    return responses.select(
        page("record_id").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        F.lit(None).cast("long").alias("refers_to"),
    ).unionAll(revisits.select(page("record_id"), "payload_bytes", F.substring_index("payload_digest", ":", -1), "record_type", page("refers_to")))
