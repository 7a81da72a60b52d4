"""Web archives (WARC) of fetched pages: written, made seekable, and read back by record.

A whole archive compressed as one gzip stream can only be read from its start. `normalize_archives` inflates each such
stream once, in pieces, and writes every record again as a gzip member of its own. Beside each archive it leaves
an index with the offset and length of every record, by which `read_records` reads any of them alone, and many tasks share one archive.

A page whose payload equals that of another is written as a revisit, which holds the response's headers but not its payload.

Files are written through pyarrow, to any file system that it knows. Each attempt of a task writes files under names of
its own, and only those of the attempt that succeeded are passed on.
"""

from __future__ import annotations

import base64
import hashlib
import io
import itertools
import json
import uuid
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.llm.exchange import batch, saved

#: Payloads from this size on are stored once.
SHARED_BYTES = 1000
#: Text after which an archive is full and the task begins another.
ARCHIVE_BYTES = 64 << 20
#: Compressed records that one task reads back at a time.
READ_BYTES = 8 << 20
PIECE = 1 << 20
#: Tasks that share the pages with one payload.
SALTS = 64
PAGE = "urn:page:"
_GZIP = 31


def mark_revisits(pages: DataFrame, shared_bytes: int = SHARED_BYTES) -> DataFrame:
    """page_id, url and html with the payload's digest and refers_to: the largest page_id with an equal payload, if that is another page.

    Payloads shorter than shared_bytes refer to nothing.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")
    ).withColumn("digest", F.sha1("html"))
    long = rows.where(F.octet_length("html") >= shared_bytes)
    several = long.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    several = several.select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int"))
    other = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    return salted.join(several, ["digest", "salt"], "left").select("page_id", "url", "html", "digest", other.alias("refers_to"))


def record(row: dict, date: str) -> bytes:
    """One page as a WARC record."""
    payload, revisit = row["html"].encode(), row["refers_to"] is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if not revisit:
        block += payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": None if row["page_id"] is None else f"<{PAGE}{row['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if row["url"] is None else quote(row["url"], safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(row['digest'])).decode()}",
        "WARC-Refers-To": f"<{PAGE}{row['refers_to']}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(marked: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write pages from mark_revisits as archives, each one gzip stream. date is when they were fetched. Returns their paths."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root)
        records = (record(row, date) for rows in batches for piece in _pieces(rows) for row in piece.to_pylist())
        for first in records:
            name = f"{uuid.uuid4().hex}.warc.gz"
            with files.open_output_stream(f"{root}/{name}", compression=None) as out:
                stream, size = zlib.compressobj(6, zlib.DEFLATED, _GZIP), 0
                for data in itertools.chain([first], records):
                    out.write(stream.compress(data))
                    size += len(data)
                    if size >= ARCHIVE_BYTES:
                        break
                out.write(stream.flush())
            yield batch({"path": ([f"{folder}/{name}"], pa.string())})

    return saved(marked.mapInArrow(write, "path string"))


def _pieces(rows: pa.RecordBatch, n: int = 64) -> Iterator[pa.RecordBatch]:
    return (rows.slice(i, n) for i in range(0, rows.num_rows, n))


class Inflated:
    """A gzip file's text, read in pieces; it may have one member or many."""

    def __init__(self, read: Callable[[int], bytes]):
        self.read, self.stream, self.held = read, zlib.decompressobj(_GZIP), b""

    def more(self) -> bool:
        """Hold at least one more byte, unless the file has ended."""
        while True:
            data = self.stream.unconsumed_tail or self.stream.unused_data or self.read(PIECE)
            if self.stream.eof:
                if not data:
                    return False
                self.stream = zlib.decompressobj(_GZIP)
            text = self.stream.decompress(data, PIECE)
            if text:
                self.held += text
                return True
            if not data:
                if not self.stream.eof:
                    raise ValueError("the archive ends within a gzip member")
                return False

    def head(self) -> bytes | None:
        """The next record's header with the empty line that ends it; None at the end."""
        seen = 0
        while (end := self.held.find(b"\r\n\r\n", max(0, seen - 3))) < 0:
            seen = len(self.held)
            if not self.more():
                if self.held:
                    raise ValueError("the archive ends within a record's header")
                return None
        out, self.held = self.held[: end + 4], self.held[end + 4 :]
        return out

    def body(self, n: int) -> Iterator[bytes]:
        """The next n bytes, in pieces."""
        while n:
            if not self.held and not self.more():
                raise ValueError("the archive ends within a record")
            out, self.held = self.held[:n], self.held[n:]
            n -= len(out)
            yield out


def fields(head: bytes) -> dict[str, str]:
    """A record's named fields, names in lower case."""
    lines = head.decode().split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError(f"not a WARC record: {lines[0][:40]!r}")
    return {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines[1:] if x)}


def normalize_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Write each archive again with a gzip member for each record, and an index beside it.

    archives has a path column. Memory doesn't grow with an archive or a record. Returns path, index and n_records of the
    new files. The index has a line of JSON for each record: id, type, offset and length.
    """

    def rewrite(path: str) -> tuple[str, str, int]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root)
        source, at = FileSystem.from_uri(path)
        name, offset, n = f"{uuid.uuid4().hex}.warc.gz", 0, 0
        with source.open_input_stream(at, compression=None) as old, files.open_output_stream(f"{root}/{name}", compression=None) as new, files.open_output_stream(f"{root}/{name}.index", compression=None) as index:
            text = Inflated(old.read)
            while (head := text.head()) is not None:
                known, member, length = fields(head), zlib.compressobj(6, zlib.DEFLATED, _GZIP), 0
                for data in itertools.chain([head], text.body(int(known["content-length"]) + 4)):
                    length += new.write(member.compress(data))
                length += new.write(member.flush())
                line = {"id": known.get("warc-record-id"), "type": known["warc-type"], "offset": offset, "length": length}
                index.write(json.dumps(line).encode() + b"\n")
                offset, n = offset + length, n + 1
        return f"{folder}/{name}", f"{folder}/{name}.index", n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for rows in batches for p in rows.column(0).to_pylist()):
            new, index, n = rewrite(path)
            yield batch({"path": ([new], pa.string()), "index": ([index], pa.string()), "n_records": ([n], pa.int64())})

    # Archives are few and large: each may go to a task of its own.
    tasks = max(archives.sparkSession.sparkContext.defaultParallelism, archives.rdd.getNumPartitions())
    return saved(archives.select("path").repartition(tasks).mapInArrow(run, "path string, index string, n_records long"))


def _page(reference: str | None) -> int | None:
    return int(reference.strip("<>").removeprefix(PAGE)) if reference else None


def parsed(member: bytes, with_payload: bool) -> dict:
    """What one record's gzip member says of its page. A response's payload must match its digest."""
    text = Inflated(io.BytesIO(member).read)
    known = fields(text.head())
    response = b"".join(text.body(int(known["content-length"])))
    http, _, payload = response.partition(b"\r\n\r\n")
    size = int(next(x for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")).split(b":")[1])
    digest = base64.b32decode(known["warc-payload-digest"].removeprefix("sha1:")).hex()
    if known["warc-type"] == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {known.get('warc-record-id')}")
    return {
        "page_id": _page(known.get("warc-record-id")), "url": known.get("warc-target-uri"), "payload_bytes": size, "payload_digest": digest,
        "record_type": known["warc-type"], "refers_to": _page(known.get("warc-refers-to")), "payload": payload if with_payload and known["warc-type"] == "response" else None,
    }


def read_records(normalized: DataFrame, with_payload: bool = False) -> DataFrame:
    """The records of normalised archives, found by their indexes.

    Returns page_id, url, payload_bytes, payload_digest (SHA-1 in hex), record_type, refers_to and payload (null unless asked for, and in revisits).
    """

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs of neighbouring records as (path, offset, lengths)."""
        for path, index in (pair for rows in batches for pair in zip(*(c.to_pylist() for c in rows.columns), strict=True)):
            files, at = FileSystem.from_uri(index)
            offset, size, lengths = 0, 0, []
            with files.open_input_stream(at, compression=None) as lines:
                for line in _lines(lines.read):
                    lengths.append(json.loads(line)["length"])
                    size += lengths[-1]
                    if size >= READ_BYTES:
                        yield batch({"path": ([path], pa.string()), "offset": ([offset], pa.int64()), "lengths": ([lengths], pa.list_(pa.int64()))})
                        offset, size, lengths = offset + size, 0, []
            if lengths:
                yield batch({"path": ([path], pa.string()), "offset": ([offset], pa.int64()), "lengths": ([lengths], pa.list_(pa.int64()))})

    kinds = {"page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for rows in batches for r in rows.to_pylist()):
            files, at = FileSystem.from_uri(row["path"])
            with files.open_input_file(at) as archive:
                archive.seek(row["offset"])
                for some in itertools.batched(row["lengths"], 256):
                    found = [parsed(archive.read(n), with_payload) for n in some]
                    yield batch({name: ([f[name] for f in found], kind) for name, kind in kinds.items()})

    runs = normalized.select("path", "index").mapInArrow(ranges, "path string, offset long, lengths array<long>")
    # Runs are small rows that stand for much work, so their number of tasks is given.
    spread = runs.repartition(runs.sparkSession.sparkContext.defaultParallelism, F.xxhash64("path", "offset"))
    return spread.mapInArrow(read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def _lines(read: Callable[[int], bytes]) -> Iterator[bytes]:
    held = b""
    while data := read(PIECE):
        *whole, held = (held + data).split(b"\n")
        yield from whole
