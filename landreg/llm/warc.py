"""Web archives (WARC 1.1) as a Spark data source, for reading and writing.

``spark.read.format("warc").load(folder)`` gives one row per record of the
``*.warc.gz`` files in a folder, after ``register(spark)``. Each record written here
is a gzip member, as the format recommends, and carries its compressed length in the
gzip header, which other readers pass over. Archives of other writers may put any
number of records into a member.

- Files are planned into partitions of about ``PARTITION_BYTES``.
- Filters on record_type, record_id and target_uri are checked in the reader.
- A record's headers are unpacked first. If a filter rejects the record, or the
  option ``payload`` is ``false``, the rest of it isn't unpacked: with a stored
  length the reader jumps to the next record.

Paths may name any store that pyarrow reaches (local, HDFS, S3, GCS), and must be
one that all executors share.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith, WriterCommitMessage

from landreg.tables import scratch_path, written

SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_length long, payload binary"
PARTITION_BYTES = 64_000_000
#: Compressed size at which a writer starts its next file.
FILE_BYTES = 64_000_000
#: Payloads from this size on are stored once and revisited.
REVISIT_BYTES = 1000
_BATCH_BYTES = 8_000_000
_READ_BYTES = 1 << 20
_PUSHED = ("record_type", "record_id", "target_uri")
#: Gzip header with an extra field: its length, subfield "LN", 8 bytes, the length of the whole member.
_GZIP = struct.Struct("<4sLBBH2sHQ")
_GZIP_START = b"\x1f\x8b\x08\x04"


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(3, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    length = _GZIP.size + len(body) + 8
    return _GZIP.pack(_GZIP_START, 0, 0, 255, 12, b"LN", 8, length) + body + struct.pack("<LL", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def _record(row: dict, date: str) -> bytes:
    """One record; a revisit keeps the HTTP headers, with the full payload's length, and no payload."""
    payload, revisit = row["payload"] or b"", row["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((row["target_uri"] or "").split()),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        lines["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        lines["WARC-Refers-To"] = f"<{row['refers_to']}>"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items()) + "\r\n"
    return head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


@dataclass
class _Written(WriterCommitMessage):
    files: list[str]


class _Writer(DataSourceArrowWriter):
    """Tasks write under hidden names; committing the job gives the files their final ones."""

    def __init__(self, path: str):
        self.path = path
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder)
        files, out, size = [], None, 0
        for batch in iterator:
            for i in range(batch.num_rows):
                if out is None:
                    files.append(f"_{uuid.uuid4().hex}")
                    out, size = store.open_output_stream(f"{folder}/{files[-1]}", compression=None), 0
                size += out.write(data := _member(_record(batch.slice(i, 1).to_pylist()[0], self.date))) or len(data)
                if size >= FILE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return _Written(files)

    def commit(self, messages: list[_Written | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        for name in (name for m in messages if m for name in m.files):
            store.move(f"{folder}/{name}", f"{folder}/{name[1:]}.warc.gz")

    def abort(self, messages: list[_Written | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        for name in (name for m in messages if m for name in m.files):
            store.delete_file(f"{folder}/{name}")


class _Members:
    """Gzip members of a file, each unpacked only as far as asked."""

    def __init__(self, source: pa.NativeFile):
        self.source, self.data, self.at = source, b"", 0

    def _more(self) -> bool:
        data = self.source.read(_READ_BYTES)
        self.data, self.at = self.data[self.at :] + data, 0
        return bool(data)

    def start(self) -> bool:
        """Move to the next member, if there is one."""
        while len(self.data) - self.at < _GZIP.size and self._more():
            pass
        if len(self.data) == self.at:
            return False
        self.length = None
        if len(self.data) - self.at >= _GZIP.size:
            first, _, _, _, extra, name, _, length = _GZIP.unpack_from(self.data, self.at)
            if first == _GZIP_START and extra == 12 and name == b"LN":
                self.length = length
        self.taken, self.unpacker = 0, zlib.decompressobj(31)
        return True

    def unpack(self, most: int = 0) -> bytes:
        """The next ``most`` bytes of the member, or a little less; without a limit, at least one byte if any is left."""
        asked = False
        while not self.unpacker.eof:
            # What is unpacked already comes without more input, so that is asked for first.
            if asked and self.at == len(self.data) and not self._more():
                raise ValueError("the archive ends within a record")
            given, asked = self.data[self.at : self.at + 16384] if most else self.data[self.at :], True
            out = self.unpacker.decompress(given, most)
            left = len(self.unpacker.unused_data if self.unpacker.eof else self.unpacker.unconsumed_tail)
            self.at += len(given) - left
            self.taken += len(given) - left
            if out:
                return out
        return b""

    def next_text(self, held: bytes) -> bytes:
        """What follows the line ends in ``held`` and after it; nothing at the end of the member."""
        while not (held := held.lstrip(b"\r\n")) and (held := self.unpack(4096)):
            pass
        return held

    def skip(self) -> None:
        """Leave a member of known length."""
        ahead = self.length - self.taken - (len(self.data) - self.at)
        if ahead <= 0:
            self.at += self.length - self.taken
        else:
            self.source.seek(self.source.tell() + ahead)
            self.data, self.at = b"", 0


def _fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


@dataclass
class _Files(InputPartition):
    names: list[str]


class _Reader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload = path, payload
        self.filters: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            name = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if name in _PUSHED and isinstance(f, (EqualTo, In, StringStartsWith)):
                self.filters.append((name, type(f).__name__, f.value))
            else:
                yield f

    def partitions(self) -> list[_Files]:
        store, folder = fs.FileSystem.from_uri(self.path)
        found = sorted(store.get_file_info(fs.FileSelector(folder, allow_not_found=True)), key=lambda f: f.path)
        planned, size = [_Files([])], 0
        for f in found:
            if f.path.endswith(".warc.gz"):
                if planned[-1].names and size + f.size > PARTITION_BYTES:
                    planned.append(_Files([]))
                    size = 0
                planned[-1].names.append(f.path)
                size += f.size
        return planned

    def _wanted(self, row: dict) -> bool:
        tests = {"EqualTo": lambda a, b: a == b, "In": lambda a, b: a in b, "StringStartsWith": lambda a, b: a is not None and a.startswith(b)}
        return all(tests[test](row[name], value) for name, test, value in self.filters)

    def _rows(self, source: pa.NativeFile) -> Iterator[dict]:
        """The wanted records; a member may hold one, as written here, or any number."""
        members = _Members(source)
        while members.start():
            held = b""
            while held := members.next_text(held):
                while b"\r\n\r\n" not in held and (more := members.unpack(4096)):
                    held += more
                head, _, held = held.partition(b"\r\n\r\n")
                fields = _fields(head)
                row = {
                    "record_id": fields.get("warc-record-id", "").strip("<>"),
                    "record_type": fields.get("warc-type"),
                    "target_uri": fields.get("warc-target-uri"),
                    "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
                    "payload_digest": _hexadecimal(fields.get("warc-payload-digest")),
                    "payload": None,
                }
                wanted, left = self._wanted(row), int(fields.get("content-length", 0))
                is_http = wanted and fields.get("content-type", "").startswith("application/http")
                while is_http and len(held) < left and b"\r\n\r\n" not in held and (more := members.unpack(4096)):
                    held += more
                http = held[:left].partition(b"\r\n\r\n")[0] if is_http else b""
                before = len(http) + 4 if is_http else 0
                row["payload_length"] = int(_fields(http).get("content-length", left - before)) if is_http else left
                unpacked = wanted and self.payload and row["record_type"] != "revisit"
                pieces = []
                while (unpacked or members.length is None) and left and (held or (held := members.unpack(1 << 20))):
                    pieces += [held[:left]] if unpacked else []
                    left, held = left - len(held[:left]), held[left:]
                if unpacked:
                    row["payload"] = b"".join(pieces)[before:]
                if wanted:
                    yield row
                if members.length is not None:
                    members.skip()
                    break

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        kinds = [("payload_length", pa.int64()), ("payload", pa.binary())]
        schema = pa.schema([(c.split()[0], dict(kinds).get(c.split()[0], pa.string())) for c in SCHEMA.split(", ")])
        store, _ = fs.FileSystem.from_uri(self.path)
        rows, size = [], 0
        for name in partition.names:
            with store.open_input_file(name) as source:
                for row in self._rows(source):
                    rows.append(row)
                    size += 500 + len(row["payload"] or b"")
                    if size >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def _hexadecimal(digest: str | None) -> str | None:
    """A digest as lower-case hexadecimal, whether its header has it so or in base32."""
    if not digest:
        return None
    value = digest.rpartition(":")[2]
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()


class WarcSource(DataSource):
    """The ``warc`` format."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> _Reader:
        return _Reader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> _Writer:
        return _Writer(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to the session, with filters handed to its reader."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_pages(pages: DataFrame, path: str) -> None:
    """Write every row of ``pages`` (page_id, url, html) as a record named ``urn:page:<page_id>``.

    Of pages with equal payloads of ``REVISIT_BYTES`` or more, the one with the
    largest id is a response, and the others revisit it. Each row is a page of its own:
    different pages under one id keep their own payloads. A null page is an empty
    payload, and a page without an id is always a response. Other columns are ignored.
    """
    register(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digest = F.when(F.octet_length("payload") >= REVISIT_BYTES, F.sha1("payload"))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", digest)
    large = rows.where("digest is not null").select("page_id", "digest")
    repeated = written(large.groupBy("digest").agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n")).where("n > 1"), "warc-repeated")
    revisits = written(large.join(repeated, "digest").where("page_id <> response").select("page_id", "digest", "response").distinct(), "warc-revisits")
    rows = rows.join(revisits, ["page_id", "digest"], "left")

    def urn(name: str):
        return F.concat(F.lit("urn:page:"), F.col(name).cast("string"))

    rows.select(
        F.coalesce(urn("page_id"), F.lit("urn:page:")).alias("record_id"),
        F.when(F.col("response").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.col("url").alias("target_uri"),
        urn("response").alias("refers_to"),
        "payload",
    ).write.format("warc").mode("append").save(path)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Per archived page: page_id, payload_bytes, payload_digest, record_type and refers_to.

    Length and digest of a response come from its payload as read, those of a
    revisit from its headers.
    """
    register(spark)
    records = spark.read.format("warc").load(path)
    whole = F.col("record_type") == "response"

    def page(name: str):
        return F.regexp_extract(name, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")

    return records.select(
        page("record_id").alias("page_id"),
        F.when(whole, F.octet_length("payload").cast("long")).otherwise(F.col("payload_length")).alias("payload_bytes"),
        F.when(whole, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def round_trip(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` below the checkpoint root and read the archives back."""
    path = scratch_path(pages.sparkSession, "warc")
    archive_pages(pages, path)
    return archived_pages(pages.sparkSession, path)
