"""Web archives: pages to WARC files, and WARC files to a table of payload chunks.

Every page becomes one gzip-compressed WARC record with the HTTP answer as its
block. Of pages with the same payload only one is stored in full (a response);
the others refer to it (revisits).

Reading never holds a whole record. A payload comes as rows of its record id and
a chunk number, each with the bytes and the SHA-1 digest of the payload up to
there, so a record's last chunk has the digest of all of it and rows can be
checked or regrouped without joining the payload together.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardlens.fs import shared_uri, task_file
from boardlens.session import stored, work_path

READ_BYTES = 1 << 16
CHUNKS_SCHEMA = (
    "record_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string,"
    " chunk_no int, chunk binary, bytes_so_far long, digest_so_far string, is_last boolean"
)


def base32_sha1(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _header(fields: dict[str, str | int | None], first: str) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items() if v is not None), "", ""]).encode()


def write_record(file, row: dict, date: str, piece: int = 1 << 20) -> None:
    """Write one page as a gzip member, its payload compressed piece by piece."""
    payload = memoryview(row["payload"]) if row["refers_to"] is None else memoryview(b"")
    http = _header({"Content-Type": "text/html; charset=utf-8", "Content-Length": row["n_bytes"]}, "HTTP/1.1 200 OK")
    fields = {
        "WARC-Type": "response" if row["refers_to"] is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{quote(row['record_id'], safe='')}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if row["url"] is None else quote(row["url"], safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": "sha1:" + base32_sha1(bytes.fromhex(row["sha1"])),
        "WARC-Refers-To": None if row["refers_to"] is None else f"<urn:page:{quote(row['refers_to'], safe='')}>",
        "WARC-Profile": None
        if row["refers_to"] is None
        else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + len(payload),
    }
    gzip = zlib.compressobj(6, zlib.DEFLATED, 31)
    file.write(gzip.compress(_header(fields, "WARC/1.1") + http))
    for start in range(0, len(payload), piece):
        file.write(gzip.compress(payload[start : start + piece]))
    file.write(gzip.compress(b"\r\n\r\n") + gzip.flush())


def write_archives(
    pages: DataFrame,
    out_dir: str | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write one record per row; returns one row per archive file: path, n_records.

    Text payloads are written in UTF-8, NULL as empty. Of records with equal
    payloads of at least ``min_revisit_bytes`` bytes that with the smallest id is
    the response and the others revisit it; rows without id are responses. Files
    a failed or repeated task left behind are not in the result.
    """
    spark = pages.sparkSession
    folder = shared_uri(spark, out_dir or work_path(spark, "archives"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("record_id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"sha1": F.sha1("payload"), "n_bytes": F.octet_length("payload").cast("long")})
    shared = (
        rows.where(F.col("n_bytes") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min("record_id").alias("first_id"), F.count("record_id").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    refers_to = F.when(F.col("first_id") != F.col("record_id"), F.col("first_id").cast("string"))
    rows = rows.join(shared, "sha1", "left").select(
        F.coalesce(F.col("record_id").cast("string"), F.lit("")).alias("record_id"),
        "url", "payload", "sha1", "n_bytes", refers_to.alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, n = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
        with task_file(path, "wb") as file:
            for batch in batches:
                for i in range(len(batch)):
                    row = {name: column[i] for name, column in zip(batch.schema.names, batch.columns)}
                    html = row.pop("payload").as_buffer()
                    write_record(file, {k: v.as_py() for k, v in row.items()} | {"payload": html}, date)
                    n += 1
        yield pa.record_batch({"path": [path], "n_records": [n]})

    return stored(rows.mapInArrow(write, "path string, n_records long"), "archive-list")


class _Plain:
    """The decompressed bytes of a file of gzip members, read forwards in small pieces."""

    def __init__(self, file):
        self.file, self.gzip, self.buffer = file, zlib.decompressobj(31), b""

    def _more(self) -> bool:
        raw = self.gzip.unconsumed_tail
        if self.gzip.eof:
            raw, self.gzip = self.gzip.unused_data, zlib.decompressobj(31)
        raw = raw or self.file.read(READ_BYTES)
        self.buffer += self.gzip.decompress(raw, READ_BYTES)
        return bool(raw)

    def header(self) -> tuple[str, dict[str, str]] | None:
        """The next header's first line and fields; None at the end of the file."""
        while b"\r\n\r\n" not in self.buffer:
            if not self._more():
                return None
        head, _, self.buffer = self.buffer.partition(b"\r\n\r\n")
        first, *lines = head.decode().split("\r\n")
        return first, {k.lower(): v for k, v in (line.split(": ", 1) for line in lines)}

    def read(self, size: int) -> bytes:
        while len(self.buffer) < size and self._more():
            pass
        piece, self.buffer = self.buffer[:size], self.buffer[size:]
        if len(piece) < size:
            raise EOFError("the archive ends inside a record")
        return piece


def _page_id(field: str | None) -> str | None:
    return unquote(field[len("<urn:page:") : -1]) or None if field else None


def record_chunks(file, chunk_bytes: int) -> Iterator[dict]:
    """The chunk rows of an archive file; a record without payload has one empty chunk."""
    plain = _Plain(file)
    while (head := plain.header()) is not None:
        fields = head[1]
        before = int(fields["content-length"])
        http = plain.header()[1]
        # What is left of the block after the HTTP header is the payload stored here.
        left = int(http["content-length"]) if fields["warc-type"] == "response" else 0
        if left > before:
            raise ValueError("a payload longer than its record")
        row = {
            "record_id": _page_id(fields["warc-record-id"]),
            "url": fields.get("warc-target-uri"),
            "record_type": fields["warc-type"],
            "refers_to": _page_id(fields.get("warc-refers-to")),
            "payload_bytes": int(http["content-length"]),
            "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
        }
        digest, done, number = hashlib.sha1(), 0, 0
        while number == 0 or left:
            chunk = plain.read(min(left, chunk_bytes))
            digest.update(chunk)
            left, done = left - len(chunk), done + len(chunk)
            yield row | {
                "chunk_no": number,
                "chunk": chunk,
                "bytes_so_far": done,
                "digest_so_far": base32_sha1(digest.digest()),
                "is_last": not left,
            }
            number += 1
        plain.read(4)


def read_archives(files: DataFrame, chunk_bytes: int = 1 << 20) -> DataFrame:
    """The records of archive files (column ``path``) as rows of at most ``chunk_bytes`` of payload.

    ``payload_bytes`` and ``payload_digest`` are those of the record's header (for
    a revisit, of the payload it refers to); ``bytes_so_far`` and
    ``digest_so_far`` are computed while reading.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with task_file(path, "rb") as file:
                    rows, size = [], 0
                    for row in record_chunks(file, chunk_bytes):
                        rows.append(row)
                        size += len(row["chunk"]) + 500
                        if size >= 8 * chunk_bytes:
                            yield pa.RecordBatch.from_pylist(rows, ARROW_CHUNKS)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, ARROW_CHUNKS)

    return files.select("path").repartition(max(1, files.count()), "path").mapInArrow(read, CHUNKS_SCHEMA)


ARROW_CHUNKS = pa.schema(
    [(name, {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "boolean": pa.bool_()}[kind])
     for name, kind in (column.split() for column in CHUNKS_SCHEMA.split(","))]
)
