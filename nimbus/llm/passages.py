"""Removal of word passages that occur earlier in the corpus, found by fixed blocks.

Every document is cut into non-overlapping reference blocks of half a window (10 words for windows of 20) and
the blocks are indexed by hash. Every rolling window of that length probes the index. Wherever a window of 20
words repeats, its earlier copy holds one whole reference block, so a repeat can't lie where no block was hit.
Hits are then extended: each 20-word window around a hit is compared over the whole corpus, and overlapping
repeats join to maximal ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nimbus.llm import exchange as ex
from nimbus.llm.words import Words, rolling, split_words

_U = np.uint64
_HASHES = "bucket int, chunk long, keys binary, marks binary, n int"
_ANSWERS = "bucket int, chunk long, found binary"


class _Slice:
    """One chunk's words, its distinct blocks and, once hits are known, its distinct candidate windows."""

    def __init__(self, row: dict, window: int):
        self.ids, texts = ex.opened(row)
        self.joined, self.words = split_words(texts)
        self.window, self.block = window, (window + 1) // 2
        self.at = self.words.whole(self.block)
        self.blocks, self.block_of = np.unique(rolling(self.words.hashes, self.block)[self.at], return_inverse=True)

    def aligned(self) -> np.ndarray:
        """Which distinct blocks stand at a fixed block border of their document."""
        out = np.zeros(len(self.blocks), bool)
        first = self.words.bounds[self.words.document()[self.at]]
        out[self.block_of[(self.at - first) % self.block == 0]] = True
        return out

    def find_windows(self, hit: np.ndarray) -> None:
        """Set the windows that hold a hit block: where they start, their distinct hashes and first places."""
        marks = np.zeros(len(self.words.hashes) + 1, np.int32)
        marks[self.at[hit[self.block_of]] + 1] = 1
        marks = np.cumsum(marks)
        starts = self.words.whole(self.window)
        self.starts = starts[marks[starts + self.window - self.block + 1] > marks[starts]]
        values = rolling(self.words.hashes, self.window)[self.starts]
        self.windows, self.first, self.window_of = np.unique(values, return_index=True, return_inverse=True)


def _probe(window: int, n_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in ex.one_by_one(batches):
            s = _Slice(row, window)
            edges, aligned = ex.cuts(s.blocks, n_bits), s.aligned()
            again = np.bincount(s.block_of, minlength=len(s.blocks)) > 1
            short = (s.blocks >> _U(32 - n_bits)).astype(np.uint32)
            spans = [(b, slice(edges[b], edges[b + 1])) for b in range(1 << n_bits) if edges[b + 1] > edges[b]]
            yield ex.batch({
                "bucket": ([b for b, _ in spans], pa.int32()), "chunk": ([row["chunk"]] * len(spans), pa.int64()),
                "keys": ([ex.squeeze(short[x]) for _, x in spans], pa.binary()),
                "marks": ([ex.bits(np.concatenate([aligned[x], again[x]])) for _, x in spans], pa.binary()),
                "n": ([x.stop - x.start for _, x in spans], pa.int32()),
            })
    return run


def _hit_blocks(group: pa.Table) -> pa.Table:
    """Blocks that occur at least twice, once of them as a reference block."""
    rows = group.to_pylist()
    sizes = [r["n"] for r in rows]
    marks = [ex.flags(r["marks"], 2 * r["n"]) for r in rows]
    aligned, again = ([m[k * n : (k + 1) * n] for m, n in zip(marks, sizes, strict=True)] for k in (0, 1))
    return ex.reply(rows, sizes, ex.judged(_hit, [ex.spread_out(r["keys"], np.uint32) for r in rows], aligned, again))


def _hit(keys: np.ndarray, aligned: np.ndarray, again: np.ndarray) -> np.ndarray:
    order = np.argsort(keys, kind="stable")
    start = np.flatnonzero(np.diff(keys[order], prepend=keys[order[:1]] + np.uint32(1)))
    found = np.logical_or.reduceat(aligned[order], start)
    found &= (np.diff(np.append(start, len(keys))) > 1) | np.logical_or.reduceat(again[order], start)
    hit = np.zeros(len(keys), bool)
    hit[order] = np.repeat(found, np.diff(np.append(start, len(keys))))
    return hit


def _extend(window: int, n_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in ex.one_by_one(batches):
            s = _Slice(row, window)
            s.find_windows(ex.told(row, "hits", ex.cuts(s.blocks, n_bits)))
            yield sent_windows(row["chunk"], s.windows, s.ids[s.words.document()[s.starts[s.first]]], n_bits)
    return run


def sent_windows(chunk: int, hashes: np.ndarray, ids: np.ndarray, n_bits: int) -> pa.RecordBatch:
    """Distinct sorted hashes with the smallest document id that holds each, one row per bucket."""
    edges = ex.cuts(hashes, n_bits)
    spans = [(b, slice(edges[b], edges[b + 1])) for b in range(1 << n_bits) if edges[b + 1] > edges[b]]
    rows = []
    for _, x in spans:
        known, rank = np.unique(ids[x], return_inverse=True)
        rows.append((ex.squeeze(known), rank.astype(np.uint32)))
    return ex.batch({
        "bucket": ([b for b, _ in spans], pa.int32()), "chunk": ([chunk] * len(spans), pa.int64()),
        "keys": ([ex.squeeze(hashes[x]) for _, x in spans], pa.binary()), "ids": ([k for k, _ in rows], pa.binary()),
        "ranks": ([ex.squeeze(r) for _, r in rows], pa.binary()),
    })


WINDOWS_SENT = "bucket int, chunk long, keys binary, ids binary, ranks binary"


def later_windows(group: pa.Table) -> pa.Table:
    """Flag each hash that a smaller document id holds too."""
    rows = group.to_pylist()
    keys = [ex.spread_out(r["keys"], np.uint64) for r in rows]
    ids = [ex.spread_out(r["ids"], np.int64)[ex.spread_out(r["ranks"], np.uint32)] for r in rows]
    return ex.reply(rows, [len(k) for k in keys], ex.judged(_later, keys, ids))


def _later(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    order = np.argsort(keys, kind="stable")
    start = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    least = np.minimum.reduceat(ids[order], start)
    later = np.zeros(len(keys), bool)
    later[order] = ids[order] > np.repeat(least, np.diff(np.append(start, len(keys))))
    return later


def covered(n: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Flags of the n places that a run of the given length from any start covers."""
    change = np.zeros(n + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change[:-1]) > 0


def seen_before(of: np.ndarray, document: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Flag each place of a chunk whose item also stands earlier in its own document, or in one with a smaller id.

    of numbers the items at the places in order, document their documents, and ids are sorted. Rows that share an id don't
    count as earlier than one another, wherever they are stored.
    """
    order = np.argsort(of, kind="stable")
    item, row = of[order], document[order]
    new = np.diff(item, prepend=-1) != 0
    least = ids[row[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]]
    out = np.zeros(len(of), bool)
    out[order] = (ids[row] > least) | (~new & (np.diff(row, prepend=-1) == 0))
    return out


def _cut(window: int, n_bits: int, with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in ex.one_by_one(batches):
            s = _Slice(row, window)
            s.find_windows(ex.told(row, "hits", ex.cuts(s.blocks, n_bits)))
            repeat = ex.told(row, "repeats", ex.cuts(s.windows, n_bits))[s.window_of]
            repeat |= seen_before(s.window_of, s.words.document()[s.starts], s.ids)
            yield _results(s.ids, s.joined, s.words, covered(len(s.words.hashes), s.starts[repeat], window), with_text)
    return run


def _results(ids: np.ndarray, joined: bytes, w: Words, gone: np.ndarray, with_text: bool) -> pa.RecordBatch:
    n_words, removed, digests, texts = np.diff(w.bounds), [], [], []
    for d in range(len(ids)):
        own = slice(w.bounds[d], w.bounds[d + 1])
        kept = np.flatnonzero(~gone[own]) + own.start
        text = b" ".join([joined[a:b] for a, b in zip(w.starts[kept].tolist(), w.ends[kept].tolist(), strict=True)])
        removed.append(int(n_words[d]) - len(kept))
        digests.append(hashlib.sha256(text).hexdigest())
        if with_text:
            # The kept runs with the white space inside them as it was.
            runs = np.split(kept, np.flatnonzero(np.diff(kept) > 1) + 1) if len(kept) else []
            texts.append(b"\n".join(joined[w.starts[r[0]] : w.ends[r[-1]]] for r in runs).decode())
    out = {"doc_id": (ids, pa.int64()), "n_words": (n_words, pa.int64()), "n_removed": (removed, pa.int64()), "kept_sha256": (digests, pa.string())}
    return ex.batch(out | ({"kept_text": (texts, pa.string())} if with_text else {}))


def remove_repeated_passages(docs: DataFrame, window: int = 20, with_text: bool = False) -> DataFrame:
    """Per document, what stays when every repeated word window is removed.

    docs needs doc_id and text; other columns are ignored. Words are runs of characters other than ASCII
    white space, unchanged. A word goes if a window of the given length covers it whose word sequence also starts
    earlier: in a smaller doc_id, or further up in the same document. Windows are judged on the input. Rows that share a
    doc_id are documents of their own, none earlier than the others, so a repeated row gives the same result each time.

    Returns doc_id, n_words, n_removed, kept_sha256 (of the kept words joined by one space) and, on request,
    kept_text, the stretches that stay, one per line. A null or empty text has no words and the hash of the empty string; rows with a null doc_id
    have no place in the order and are left out; an empty table gives an empty result.
    """
    chunked = ex.chunks(docs)
    n_bits = ex.bucket_bits(chunked)
    probes = chunked.mapInArrow(_probe(window, n_bits), _HASHES)
    hits = ex.answered(probes.groupBy("bucket").applyInArrow(_hit_blocks, _ANSWERS), "hits")
    found = chunked.join(hits, "chunk", "left")
    windows = found.mapInArrow(_extend(window, n_bits), WINDOWS_SENT)
    repeats = ex.answered(windows.groupBy("bucket").applyInArrow(later_windows, _ANSWERS), "repeats")
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text
    return found.join(repeats, "chunk", "left").mapInArrow(_cut(window, n_bits, with_text), schema)
