"""Moving packed hashes between chunks of documents and hash buckets.

A repeat can join any two documents of a corpus, so every window's hash has to meet its equals. Sent as one
row per window that would be many times the text. Here each chunk of documents sends its *distinct* hashes,
sorted, cut by their leading bits into buckets, as a few compressed columns per bucket. A bucket answers with
one bit per hash it was sent, and the chunk, which can compute the same sorted hashes again, spreads the
answer over all places that hold them. A passage that fills a third of the corpus therefore costs a bucket one
entry per chunk, not one per occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.llm.words import slices
from nimbus.session import checkpoint_root

CHUNK_BYTES = 2 << 20
#: Text whose hashes one bucket gathers; raise it on executors with more memory to have fewer, larger buckets.
BUCKET_BYTES = 16 << 20
#: Hashes that a bucket compares at a time.
STRETCH = 1 << 18
_U = np.uint64


def saved(df: DataFrame) -> DataFrame:
    """Cut the lineage: the rows are written to the cluster's shared checkpoint folder and read from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def squeeze(values: np.ndarray) -> bytes:
    """Integers as compressed bytes; best where neighbours are close. Read back by spread_out."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    planes = steps.view(np.uint8).reshape(-1, values.dtype.itemsize).T
    return zstandard.ZstdCompressor(1).compress(planes.tobytes())


def spread_out(data: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    steps = np.ascontiguousarray(planes.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()
    return np.cumsum(steps, dtype=dtype)


def bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def flags(data: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8), count=n).astype(bool)


def batch(columns: dict[str, tuple[list, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in columns.values()], list(columns))


def chunks(docs: DataFrame, key: str = "doc_id", text: str = "text", note: Callable[[list[bytes]], bytes] | None = None) -> DataFrame:
    """Documents in chunks of about two megabytes: chunk, ids (sorted), texts in that order, n_bytes and, if asked for, a note on the texts.

    The chunks are written to the checkpoint folder, so that a lost executor can't number them anew.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for rows in batches:
            for start, end, texts in slices(rows, text, CHUNK_BYTES):
                ids = rows.column(rows.schema.get_field_index(key))[start:end].to_numpy()
                order = np.argsort(ids, kind="stable")
                texts = [texts[i] for i in order]
                sizes = np.array([len(t) for t in texts], np.int64)
                packed = zstandard.ZstdCompressor(6).compress(b"".join(texts))
                columns = {"chunk": ([number], pa.int64()), "ids": ([squeeze(ids[order])], pa.binary()), "sizes": ([squeeze(sizes)], pa.binary()), "texts": ([packed], pa.binary()), "n_bytes": ([int(sizes.sum())], pa.int64())}
                yield batch(columns | ({"note": ([note(texts)], pa.binary())} if note else {}))
                number += 1

    known = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias(key), F.col(text).cast("string").alias(text))
    return saved(known.mapInArrow(cut, "chunk long, ids binary, sizes binary, texts binary, n_bytes long" + ", note binary" * bool(note)))


def one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows that hold whole chunks; a batch may have all chunks of a task, but only one is copied at a time."""
    for rows in batches:
        for i in range(rows.num_rows):
            yield rows.slice(i, 1).to_pylist()[0]


def opened(row: dict) -> tuple[np.ndarray, list[bytes]]:
    """The ids and texts of one chunk."""
    whole = zstandard.ZstdDecompressor().decompress(row["texts"])
    ends = np.cumsum(spread_out(row["sizes"], np.int64))
    return spread_out(row["ids"], np.int64), [whole[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]


def bucket_bits(chunked: DataFrame) -> int:
    """Leading hash bits that number the buckets, from the size of the corpus."""
    total = chunked.agg(F.sum("n_bytes")).first()[0] or 0
    return max(3, math.ceil(math.log2(max(1, total) / BUCKET_BYTES)))


def cuts(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Where each bucket begins and ends in sorted hashes."""
    firsts = np.arange(1 << n_bits, dtype=np.uint64) << _U(64 - n_bits)
    return np.append(np.searchsorted(hashes, firsts), len(hashes))


def reply(rows: list[dict], sizes: list[int], flag: np.ndarray) -> pa.Table:
    """A bucket's answer to each chunk that sent it hashes: one bit for each; chunks with none set get no row."""
    parts = [(r, x) for r, x in zip(rows, np.split(flag, np.cumsum(sizes)[:-1]), strict=True) if x.any()]
    return pa.Table.from_batches([batch({"bucket": ([r["bucket"] for r, _ in parts], pa.int32()), "chunk": ([r["chunk"] for r, _ in parts], pa.int64()), "found": ([bits(x) for _, x in parts], pa.binary())})])


def judged(judge: Callable[..., np.ndarray], keys: list[np.ndarray], *notes: list[np.ndarray]) -> np.ndarray:
    """One flag for each key that a bucket was sent, by judge(keys, *notes).

    Each chunk's keys are sorted. They are judged a stretch at a time, all equal keys in the same one, so that what judge makes
    follows the stretch and not the bucket.
    """
    longest = max(keys, key=len)
    n = 1 + sum(map(len, keys)) // STRETCH
    borders = longest[np.arange(1, n) * len(longest) // n]
    edges = [np.concatenate([[0], np.searchsorted(k, borders), [len(k)]]) for k in keys]
    out = [np.zeros(len(k), bool) for k in keys]
    for i in range(n):
        parts = [slice(e[i], e[i + 1]) for e in edges]
        if any(x.stop > x.start for x in parts):
            flag = judge(*(np.concatenate([values[x] for values, x in zip(column, parts, strict=True)]) for column in (keys, *notes)))
            for own, x, found in zip(out, parts, np.split(flag, np.cumsum([x.stop - x.start for x in parts])[:-1]), strict=True):
                own[x] = found
    return np.concatenate(out)


def answered(asked: DataFrame, name: str) -> DataFrame:
    """One row per chunk with what all buckets said; a chunk has few buckets' worth of hashes, so this is small."""
    return saved(asked.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "found")).alias(name)))


def told(row: dict, name: str, edges: np.ndarray) -> np.ndarray:
    """A chunk's answers as one flag for each of its sorted hashes."""
    out = np.zeros(edges[-1], bool)
    for x in row[name] or []:
        a, b = edges[x["bucket"]], edges[x["bucket"] + 1]
        out[a:b] = flags(x["found"], b - a)
    return out
