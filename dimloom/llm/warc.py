"""WARC archives of web pages, and the removal of repeated payloads from them.

``write_archives`` writes a response record per page, each compressed on its own, into
files of bounded size.  ``resolve_revisits`` reads archives and writes new ones in which a
payload stands once: headers alone are shuffled, by payload digest, and every record whose
payload another response has becomes a revisit record that names that response.  Payloads
are never shuffled; each new archive is made by the task that reads the old one.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.llm.arrays import groups, slices
from dimloom.llm.files import new_file, read_file
from dimloom.session import scratch_path

#: Payload bytes after which a task begins its next archive.
ARCHIVE_BYTES = 32 << 20
LEVEL = 4
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")
HEADERS = "file string, offset long, size long, page_id long, url string, record_type string, payload_bytes long, payload_digest string"


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None, url: str | None) -> str:
    """An identifier that the same page always gets."""
    return f"<urn:uuid:{uuid.uuid5(_SPACE, f'{page_id} {url}')}>"


def write_record(kind: str, page_id: int | None, url: str | None, date: str, payload: bytes, payload_digest: str, payload_bytes: int, refers_to: tuple[int | None, str | None] | None = None) -> bytes:
    """One compressed record.  A revisit carries no payload, and the page id and address of the response it repeats."""
    clean = None if url is None else "".join(c for c in url if c >= " " and c != "\x7f")
    head = [("WARC-Type", kind), ("WARC-Record-ID", record_id(page_id, url)), ("WARC-Date", date), ("WARC-Target-URI", clean), ("WARC-Payload-Digest", f"sha1:{payload_digest}")]
    if refers_to:
        head += [("WARC-Profile", PROFILE), ("WARC-Refers-To", record_id(*refers_to)), ("X-Refers-To-Page", refers_to[0])]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % payload_bytes + payload
    head += [("X-Page-ID", page_id), ("X-Payload-Length", payload_bytes), ("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block))]
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head if v is not None) + "\r\n"
    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return packer.compress(text.encode() + block + b"\r\n\r\n") + packer.flush()


def read_records(data: pa.Buffer) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Offset, compressed size, headers and payload of every record of an archive."""
    rest, at = memoryview(data), 0
    while at < len(rest):
        unpacker = zlib.decompressobj(31)
        out, size = [], 0
        while not unpacker.eof:  # in steps, so that what follows the record is not copied each time
            piece = rest[at + size : at + size + (1 << 16)]
            if not len(piece):
                raise ValueError("an archive ends within a record")
            out.append(unpacker.decompress(piece))
            size += len(piece) - len(unpacker.unused_data)
        record = b"".join(out)
        head, _, block = record.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        block = block[: int(headers["Content-Length"])]
        yield at, size, headers, block.partition(b"\r\n\r\n")[2]
        at += size


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z", id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> DataFrame:
    """Write a response record per page; returns ``file, n_records``, as stored beside the archives.

    The payload is the text in UTF-8, empty for a null.  Page ids may repeat or be null."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, archive, held, size = TaskContext.get().partitionId(), 0, [], 0

        def close() -> pa.RecordBatch:
            nonlocal archive, held, size
            name = f"pages-{part:06d}-{archive:06d}.warc.gz"
            with new_file(folder, name) as out:
                for record in held:
                    out.write(record)
            row = pa.record_batch([pa.array([name]), pa.array([len(held)])], names=["file", "n_records"])
            archive, held, size = archive + 1, [], 0
            return row

        for batch in slices(batches, "text"):
            for page, url, text in zip(*(batch.column(c).to_pylist() for c in ("id", "url", "text"))):
                payload = (text or "").encode()
                held.append(write_record("response", page, url, date, payload, digest(payload), len(payload)))
                size += len(payload)
                if size >= ARCHIVE_BYTES:
                    yield close()
        if held:
            yield close()

    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"), F.col(payload_column).alias("text"))
    rows.mapInArrow(write, "file string, n_records long").write.parquet(f"{folder}/files")
    return pages.sparkSession.read.parquet(f"{folder}/files")


def read_headers(files: DataFrame, folder: str) -> DataFrame:
    """The headers of all records of the archives that ``files`` names, with their places."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in HEADERS.split(", ")]
        for batch in batches:
            for file in batch.column("file").to_pylist():
                rows = [(file, at, size, _number(h.get("X-Page-ID")), h.get("WARC-Target-URI"), h["WARC-Type"], int(h["X-Payload-Length"]), h["WARC-Payload-Digest"].removeprefix("sha1:")) for at, size, h, _ in read_records(read_file(folder, file))]
                kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return _spread(files).mapInArrow(read, HEADERS)


def _number(text: str | None) -> int | None:
    return None if text is None else int(text)


def _tasks(spark: SparkSession) -> int:
    """Tasks that rewrite or read archives; set by number, as the rows that name them are small but the archives are not."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _spread(files: DataFrame) -> DataFrame:
    """One archive per task, or few."""
    return files.select("file").repartition(_tasks(files.sparkSession))


def resolve_revisits(files: DataFrame, folder: str, target: str, least_bytes: int = 0) -> DataFrame:
    """Write archives to ``target`` in which equal payloads stand once; returns their record headers.

    Of the responses with a payload of at least ``least_bytes``, the one with the least
    page id stays a response (the first in file order where ids are equal, null ids last)
    and all others become revisits.  A revisit record of the input is joined to the
    response of its digest the same way; one without any keeps a null ``refers_to``."""
    spark = files.sparkSession
    place = scratch_path(spark, "archive-headers")
    read_headers(files, folder).write.parquet(place)
    headers = spark.read.schema(HEADERS).parquet(place)
    order = F.struct(F.col("page_id").isNull().alias("unknown"), "page_id", "file", "offset", "url")
    originals = headers.filter((F.col("record_type") == "response") & (F.col("payload_bytes") >= least_bytes)).groupBy("payload_digest").agg(F.min(order).alias("original"))
    joined = headers.join(originals, "payload_digest", "left")
    itself = (F.col("original.file") == F.col("file")) & (F.col("original.offset") == F.col("offset"))
    stays = (F.col("record_type") == "response") & (F.col("original").isNull() | (F.col("payload_bytes") < least_bytes) | itself)
    decided = joined.select("file", "offset", F.when(~stays, F.col("original.page_id")).alias("refers_to"), F.when(~stays, F.col("original.url")).alias("refers_to_url"), stays.alias("stays"))
    kinds = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, file string, offset long, size long"

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in groups(batches, ["file"]):
            name, rows, at = archive.column("file")[0].as_py(), [], 0
            decisions = zip(*(archive.column(c).to_pylist() for c in ("offset", "refers_to", "refers_to_url", "stays")))
            with new_file(target, name) as out:
                for (_, _, h, payload), (_, refers_to, url, keep) in zip(read_records(read_file(folder, name)), decisions, strict=True):
                    page, uri, size, code = _number(h.get("X-Page-ID")), h.get("WARC-Target-URI"), int(h["X-Payload-Length"]), h["WARC-Payload-Digest"].removeprefix("sha1:")
                    kind = "response" if keep else "revisit"
                    record = write_record(kind, page, uri, h["WARC-Date"], payload if keep else b"", code, size, None if keep else (refers_to, url))
                    out.write(record)
                    rows.append((page, size, code, kind, refers_to, name, at, len(record)))
                    at += len(record)
            yield _records(rows)

    def _records(rows: list[tuple]) -> pa.RecordBatch:
        fields = [k.split() for k in kinds.split(", ")]
        return pa.record_batch([pa.array(c, pa.int64() if k == "long" else pa.string()) for c, (_, k) in zip(zip(*rows), fields)], names=[n for n, _ in fields])

    decided.repartition(_tasks(spark), "file").sortWithinPartitions("file", "offset").mapInArrow(rewrite, kinds).write.parquet(f"{target}/records")
    return spark.read.schema(kinds).parquet(f"{target}/records")


def verify_archives(records: DataFrame, folder: str) -> DataFrame:
    """Read archives back: page id, payload size, digest, type and target of every record as it stands in the files.

    The digest of a response is computed anew from its payload."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column("file").to_pylist():
                rows = []
                for _, _, h, payload in read_records(read_file(folder, file)):
                    response = h["WARC-Type"] == "response"
                    rows.append((_number(h.get("X-Page-ID")), len(payload) if response else int(h["X-Payload-Length"]), digest(payload) if response else h["WARC-Payload-Digest"].removeprefix("sha1:"), h["WARC-Type"], _number(h.get("X-Refers-To-Page"))))
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return _spread(records.select("file").distinct()).mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
