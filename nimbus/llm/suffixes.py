"""Removal of byte strings that occur earlier in the corpus, by a distributed merge sort of suffixes.

Sorting every suffix of a corpus moves many times its size, so the suffix array is sparse: of the 32-byte strings inside
each 100-byte window, the one with the smallest hash marks where a suffix begins. Equal windows mark the same place, so no
repeat is lost, and about one byte in 35 begins a suffix.

Each chunk of documents sorts the heads of its suffixes and sends them front-coded: the length of the prefix shared with
the one before, then the rest. A task receives all runs of a range of heads and merges them with a loser tree. Each contender
knows the prefix it shares with the last winner; a longer one wins at once, and texts are only looked at beyond equal
lengths. Equal heads come out together. If all around them is equal too, every window there is a repeat of the first;
if only a part is, as at the ends of a shared passage, the windows themselves are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from nimbus.llm import exchange as ex
from nimbus.llm.passages import WINDOWS_SENT, covered, later_windows, seen_before, sent_windows
from nimbus.llm.words import BYTE_CODES, mix, powers_to

_U = np.uint64
WINDOW, HEAD = 100, 32
#: Places in a slice of text, packed below the hash so that the leftmost of equal strings wins.
_PLACE = 24
#: Suffixes that decide where one task's range of heads ends, from so many chunks.
SAMPLE_CHUNKS, SAMPLE_HEADS = 200, 500


def _least(values: np.ndarray, n: int) -> np.ndarray:
    """The smallest of every n values in a row."""
    size = 1
    while size * 2 <= n:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return np.minimum(values[: len(values) - (n - size)], values[n - size :]) if n > size else values


class _Hashes:
    """Hashes of any strings in a text, from running sums over its bytes."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers_to(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[starts + length] - self.sums[starts]) * self.down[starts] + np.asarray(length).astype(np.uint64))

    def every(self, n: int) -> np.ndarray:
        """Those of every n bytes in a row."""
        return mix((self.sums[n:] - self.sums[:-n]) * self.down[: len(self.sums) - n])


def marks(texts: list[bytes]) -> bytes:
    """Where suffixes begin in texts joined by newlines.

    Each suffix stands for a stretch of window starts that mark it. Packed are the stretch's first start, the others' number, the
    way from the first start to the suffix, and the rank of the suffix among the distinct ones, which sort by head.
    """
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    whole = np.maximum(0, sizes - WINDOW + 1)
    inside = np.repeat(np.tile([True, False], len(texts)), np.stack([whole, sizes + 1 - whole], axis=1).ravel())[: max(0, len(data) - WINDOW + 1)]
    if not inside.any():
        return b""
    hashes = _Hashes(data)
    place = np.arange(len(data) - HEAD + 1, dtype=np.uint64) & _U((1 << _PLACE) - 1)
    mark = _least(hashes.every(HEAD) >> _U(_PLACE) << _U(_PLACE) | place, WINDOW - HEAD + 1)
    change = np.concatenate([[True], (mark[1:] != mark[:-1]), [True]])
    first = np.flatnonzero(inside & (change[:-1] | np.concatenate([[True], ~inside[:-1]])))
    last = np.flatnonzero(inside & (change[1:] | np.concatenate([~inside[1:], [True]])))
    way = (mark[first] - first.astype(np.uint64)) & _U((1 << _PLACE) - 1)
    _, where, of = np.unique(hashes.of(first, last - first + WINDOW), return_index=True, return_inverse=True)
    heads = np.lib.stride_tricks.sliding_window_view(data, HEAD)[(first + way.astype(np.int64))[where]]
    rank = np.empty(len(where), np.uint32)
    rank[np.argsort(heads.view(f"S{HEAD}").ravel(), kind="stable")] = np.arange(len(where))
    return b"".join(len(x).to_bytes(4, "little") + x for x in map(ex.squeeze, (first.astype(np.uint32), (last - first).astype(np.uint8), way.astype(np.uint8), rank[of])))


class _Suffixes:
    """One chunk's marked suffixes, with the first and last window start that each stands for."""

    def __init__(self, row: dict):
        self.ids, texts = ex.opened(row)
        self.joined = b"\n".join(texts)
        self.offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
        self.data = np.frombuffer(self.joined, np.uint8)
        note, parts = row["note"], []
        for kind in (np.uint32, np.uint8, np.uint8, np.uint32) if note else ():
            n = int.from_bytes(note[:4], "little")
            parts.append(ex.spread_out(note[4 : 4 + n], kind).astype(np.int64))
            note = note[4 + n :]
        self.first, more, way, self.of = parts or [np.zeros(0, np.int64)] * 4
        self.last = self.first + more
        self.whole = np.unique(self.of, return_index=True)[1]
        self.heads = np.lib.stride_tricks.sliding_window_view(self.data, HEAD)[(self.first + way)[self.whole]] if parts else np.zeros((0, HEAD), np.uint8)

    def around(self) -> np.ndarray:
        """Hashes of all that the windows of each distinct suffix cover."""
        first = self.first[self.whole]
        return _Hashes(self.data).of(first, self.last[self.whole] - first + WINDOW) if len(first) else np.zeros(0, np.uint64)

    def windows(self, starts: np.ndarray) -> np.ndarray:
        return _Hashes(self.data).of(starts, WINDOW) if len(starts) else np.zeros(0, np.uint64)

    def document(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, places, side="right") - 1

    def ranges(self, limits: np.ndarray) -> np.ndarray:
        """Where each range of heads begins and ends."""
        return np.concatenate([[0], np.searchsorted(leading(self.heads), limits), [len(self.heads)]]).astype(np.int64)

    def judged(self, answer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of windows known to be repeats, and of those still to be compared."""
        repeat, partly = answer[::2][self.of], answer[1::2][self.of]
        repeat = repeat | seen_before(self.of, self.document(self.first), self.ids)
        return self._starts(repeat), self._starts(partly & ~repeat)

    def _starts(self, chosen: np.ndarray) -> np.ndarray:
        first, n = self.first[chosen], (self.last - self.first + 1)[chosen]
        return np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())


def leading(heads: np.ndarray) -> np.ndarray:
    """The first eight bytes of each head as a number that sorts like them."""
    return np.ascontiguousarray(heads[:, :8]).view(">u8").ravel().astype(np.uint64)


def front_coded(heads: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Sorted texts as the length of the prefix that each shares with the one before, and the remaining bytes."""
    shared = np.zeros(len(heads), np.uint8)
    if len(heads) > 1:
        differs = heads[1:] != heads[:-1]
        shared[1:] = np.where(differs.any(axis=1), differs.argmax(axis=1), HEAD)
    return shared, heads[np.arange(HEAD) >= shared[:, None]].tobytes()


def decoded(shared: np.ndarray, rest: bytes) -> np.ndarray:
    """The texts of a front-coded run: each byte comes from the last text that didn't share it."""
    own = np.arange(HEAD) >= shared[:, None]
    source = np.maximum.accumulate(np.where(own, np.arange(len(shared))[:, None], 0), axis=0)
    texts = np.zeros(own.shape, np.uint8)
    texts[own] = np.frombuffer(rest, np.uint8)
    return texts[source, np.arange(HEAD)]


def merged(runs: list[tuple[list[int], list[int]]]) -> Iterator[tuple[int, bool]]:
    """Merge sorted runs of distinct texts (as numbers, with the prefix each shares with the one before).

    Yields the run of each text in sorted order, and whether it equals the text yielded before. A loser tree: every
    inner node keeps the loser of its match, and the next text of the winner's run plays only on its own path up.
    """
    size = 1 << max(1, (len(runs) - 1).bit_length())
    ended = 1 << (8 * HEAD)
    texts = [iter(t) for t, _ in runs] + [iter(())] * (size - len(runs))
    prefixes = [iter(p) for _, p in runs] + [iter(())] * (size - len(runs))
    value = [next(t, ended) for t in texts]
    known = [next(p, -1) for p in prefixes]
    losers = [0] * size

    def first(node: int) -> int:
        if node >= size:
            return node - size
        a, b = first(2 * node), first(2 * node + 1)
        if value[b] < value[a]:
            a, b = b, a
        losers[node] = b
        if value[b] != ended:
            known[b] = HEAD - ((value[a] ^ value[b]).bit_length() + 7) // 8
        return a

    best = first(1)
    while value[best] != ended:
        yield best, known[best] == HEAD
        value[best], known[best] = next(texts[best], ended), next(prefixes[best], -1)
        node, mine = (best + size) >> 1, known[best]
        while node:
            other = losers[node]
            theirs = known[other]
            if theirs > mine:
                losers[node], best, mine = best, other, theirs
            elif theirs == mine >= 0:
                # Equal as far as known: only now the texts themselves are compared, and the loser learns more.
                a, b = value[best], value[other]
                shared = HEAD - ((a ^ b).bit_length() + 7) // 8
                if b < a:
                    known[best] = shared
                    losers[node], best, mine = best, other, theirs
                else:
                    known[other] = shared
            node >>= 1


def _send(limits: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(3).compress
        for row in (r for rows in batches for r in rows.to_pylist()):
            s = _Suffixes(row)
            known, edges, ids = s.around(), s.ranges(limits), s.ids[s.document(s.first[s.whole])]
            spans = [(b, slice(edges[b], edges[b + 1])) for b in range(len(edges) - 1) if edges[b + 1] > edges[b]]
            coded = [front_coded(s.heads[x]) for _, x in spans]
            ranks = [np.unique(ids[x], return_inverse=True) for _, x in spans]
            yield ex.batch({
                "bucket": ([b for b, _ in spans], pa.int32()), "chunk": ([row["chunk"]] * len(spans), pa.int64()),
                "shared": ([pack(c.tobytes()) for c, _ in coded], pa.binary()), "rest": ([pack(r) for _, r in coded], pa.binary()),
                "around": ([known[x].tobytes() for _, x in spans], pa.binary()), "ids": ([ex.squeeze(k) for k, _ in ranks], pa.binary()),
                "ranks": ([ex.squeeze(r.astype(np.uint32)) for _, r in ranks], pa.binary()),
            })
    return run


_RUNS = "bucket int, chunk long, shared binary, rest binary, around binary, ids binary, ranks binary"
_ANSWERS = "bucket int, chunk long, found binary"


def _merge(group: pa.Table) -> pa.Table:
    """Merge the runs of one range. Each suffix learns whether an earlier document has all that surrounds it (first flag), and
    whether some suffix with the same head has other surroundings (second flag)."""
    rows, open_ = group.to_pylist(), zstandard.ZstdDecompressor().decompress
    runs, starts, around, ids = [], [], [], []
    for r in rows:
        shared = np.frombuffer(open_(r["shared"]), np.uint8)
        # Equal heads of one run travel as one text.
        new = np.flatnonzero(shared < HEAD)
        texts = decoded(shared[new], open_(r["rest"]))
        runs.append(([int.from_bytes(t, "big") for t in texts.view(f"V{HEAD}").ravel().tolist()], shared[new].tolist()))
        starts.append(np.diff(np.append(new, len(shared))))
        around.append(np.frombuffer(r["around"], np.uint64))
        ids.append(ex.spread_out(r["ids"], np.int64)[ex.spread_out(r["ranks"], np.uint32)])
    families: list[list[int]] = [[] for _ in rows]
    number = 0
    for run, again in merged(runs):
        number += not again
        families[run].append(number)
    family = np.concatenate([np.repeat(np.array(f, np.int64), n) for f, n in zip(families, starts, strict=True)])
    text, ident = np.concatenate(around), np.concatenate(ids)
    order = np.lexsort((ident, text, family))
    f, t, i = family[order], text[order], ident[order]
    new_family, new_text = np.diff(f, prepend=-1) != 0, np.diff(t, prepend=~t[:1]) != 0
    new_text |= new_family
    begin = np.flatnonzero(new_text)
    later = i > np.repeat(i[begin], np.diff(np.append(begin, len(i))))
    several = np.add.reduceat(new_text, np.flatnonzero(new_family)) > 1
    flags = np.zeros((len(order), 2), bool)
    flags[order, 0], flags[order, 1] = later, np.repeat(several, np.diff(np.append(np.flatnonzero(new_family), len(i))))
    parts = np.split(flags, np.cumsum([len(x) for x in around])[:-1])
    told = [(r, x) for r, x in zip(rows, parts, strict=True) if x.any()]
    return pa.Table.from_batches([ex.batch({"bucket": ([r["bucket"] for r, _ in told], pa.int32()), "chunk": ([r["chunk"] for r, _ in told], pa.int64()), "found": ([ex.bits(x.ravel()) for _, x in told], pa.binary())})])


def _limits(chunked: DataFrame, n_ranges: int) -> np.ndarray:
    """Heads that part the suffixes into even ranges, from a bounded sample; only balance depends on it."""

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for rows in batches for r in rows.to_pylist()):
            found = leading(_Suffixes(row).heads)
            yield ex.batch({"head": (found[:: max(1, len(found) // SAMPLE_HEADS)].view(np.int64), pa.int64())})

    some = chunked.orderBy(chunked.chunk % 1009, "chunk").select("chunk").limit(SAMPLE_CHUNKS)
    sample = chunked.join(some, "chunk", "left_semi").mapInArrow(heads, "head long").toArrow().column("head").to_numpy()
    ordered = np.sort(sample.view(np.uint64))
    return np.unique(ordered[len(ordered) * np.arange(1, n_ranges) // n_ranges]) if len(ordered) else ordered


def _compare(limits: np.ndarray, n_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for rows in batches for r in rows.to_pylist()):
            s = _Suffixes(row)
            _, open_ = s.judged(ex.told(row, "merged", 2 * s.ranges(limits)))
            hashes, first = np.unique(s.windows(open_), return_index=True)
            yield sent_windows(row["chunk"], hashes, s.ids[s.document(open_[first])], n_bits)
    return run


def _cut(limits: np.ndarray, n_bits: int, with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for rows in batches for r in rows.to_pylist()):
            s = _Suffixes(row)
            repeats, open_ = s.judged(ex.told(row, "merged", 2 * s.ranges(limits)))
            hashes, of = np.unique(s.windows(open_), return_inverse=True)
            again = ex.told(row, "windows", ex.cuts(hashes, n_bits))[of] | seen_before(of, s.document(open_), s.ids)
            gone = covered(len(s.joined), np.concatenate([repeats, open_[again]]), WINDOW)
            data, out = np.frombuffer(s.joined, np.uint8), []
            for a, b in zip(s.offsets[:-1], s.offsets[1:] - 1, strict=True):
                own = gone[a:b]
                kept = data[a:b][~own].tobytes()
                out.append((b - a, int(own.sum()), int(np.count_nonzero(np.diff(own.astype(np.int8), prepend=0) == 1)), hashlib.sha256(kept).hexdigest(), kept if with_text else None))
            columns = list(zip(*out, strict=True))
            kinds = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept_sha256": pa.string()} | ({"kept": pa.binary()} if with_text else {})
            yield ex.batch({"doc_id": (s.ids, pa.int64())} | {name: (list(columns[k]), kind) for k, (name, kind) in enumerate(kinds.items())})
    return run


def remove_repeated_bytes(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """Per document, what stays when every string of 100 bytes that occurs earlier is removed.

    docs needs doc_id and text; other columns are ignored. A text counts as its UTF-8 bytes. A byte goes if a 100-byte
    string covers it that also starts earlier: in a smaller doc_id, or further up in the same text; overlaps count. Strings are judged
    on the input and never reach over the end of a text. Rows that share a doc_id are documents of their own, none earlier than
    the others, so a repeated row gives the same result each time.

    Returns doc_id, n_bytes, n_removed, n_spans (removed stretches), kept_sha256 (of the remaining bytes) and, on request, kept,
    those bytes. A null text is empty; rows with a null doc_id have no place in the order and are left out.
    """
    chunked = ex.chunks(docs, note=marks)
    n_bits = ex.bucket_bits(chunked)
    limits = _limits(chunked, 1 << n_bits)
    answers = ex.answered(chunked.mapInArrow(_send(limits), _RUNS).groupBy("bucket").applyInArrow(_merge, _ANSWERS), "merged")
    found = chunked.join(answers, "chunk", "left")
    windows = found.mapInArrow(_compare(limits, n_bits), WINDOWS_SENT).groupBy("bucket").applyInArrow(later_windows, _ANSWERS)
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    return found.join(ex.answered(windows, "windows"), "chunk", "left").mapInArrow(_cut(limits, n_bits, with_text), schema)
