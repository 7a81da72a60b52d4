"""Archives: pages written, normalised and read back."""

import gzip
import hashlib
import io
import json
import os

import pytest

from nimbus.llm import archives
from nimbus.llm.archives import mark_revisits, normalize_archives, read_records, write_archives
from nimbus.session import job_folder

SCHEMA = "page_id long, url string, html string, digest string, salt int, path string"


def made_up():
    # Made up: payloads that look like records and headers themselves.
    forged = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40
    html = ["x" * 999, "é" * 500, None, "", forged, "<p>\x00</p>", "long " * 300_000]
    rows = [(i, f"http://a.b/{i}", html[i % 7]) for i in range(60)]
    return rows + [(60, None, "é" * 500), (61, "http://a b/\r\nX: 1", "y"), (61, "again", "y"), (None, "none", "é" * 500), (-5, "", "only" * 300)]


def plain(rows):
    payloads = [(i, (t or "").encode()) for i, _, t in rows]
    first = {}
    for i, p in payloads:
        if len(p) >= 1000:
            first[p] = max(first.get(p, i), i) if i is not None else first.get(p)
    out = []
    for i, p in payloads:
        other = first.get(p) if first.get(p) != i else None
        out.append((i, len(p), hashlib.sha1(p).hexdigest(), "response" if other is None else "revisit", other))
    return sorted(out, key=str)


@pytest.mark.parametrize(("archive", "read"), [(64 << 20, 8 << 20), (3000, 500)])
def test_pages_come_back(spark, monkeypatch, archive, read):
    monkeypatch.setattr(archives, "ARCHIVE_BYTES", archive)
    monkeypatch.setattr(archives, "READ_BYTES", read)
    rows = made_up()
    pages = spark.createDataFrame([(*r, "d", 1, "p") for r in rows], SCHEMA).repartition(3)
    folder = job_folder(spark, "archives-test")
    new = normalize_archives(write_archives(mark_revisits(pages), f"{folder}/whole"), f"{folder}/records")
    got = read_records(new, with_payload=True).collect()
    assert sorted([(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got], key=str) == plain(rows)
    texts = {(i, (t or "").encode()) for i, _, t in rows}
    assert all((r.page_id, bytes(r.payload)) in texts for r in got if r.record_type == "response")
    # Every record is a gzip member of its own, where the index says.
    for path, index, n in new.collect():
        lines = [json.loads(x) for x in open(index.removeprefix("file:"), "rb")]
        data = open(path.removeprefix("file:"), "rb").read()
        assert len(lines) == n and sum(x["length"] for x in lines) == len(data)
        for x in lines:
            text = gzip.decompress(data[x["offset"] : x["offset"] + x["length"]])
            assert text.startswith(b"WARC/1.1\r\n") and text.endswith(b"\r\n\r\n")
    # Normalising again changes no record, though the input now has many members.
    again = read_records(normalize_archives(new, f"{folder}/again")).drop("payload")
    assert sorted(again.collect(), key=str) == sorted(read_records(new).drop("payload").collect(), key=str)


def test_no_pages_and_a_cut_archive(spark):
    folder = job_folder(spark, "archives-test")
    none = write_archives(mark_revisits(spark.createDataFrame([], SCHEMA)), f"{folder}/none")
    assert read_records(normalize_archives(none, f"{folder}/records")).count() == 0
    whole = gzip.compress(archives.record({"page_id": 1, "url": "u", "html": os.urandom(4000).hex(), "digest": "00" * 20, "refers_to": None}, "d"))
    text = archives.Inflated(io.BytesIO(whole[:2000]).read)
    with pytest.raises(ValueError, match="ends within"):
        text.head()
        list(text.body(8000))
