"""Benchmark decontamination: find documents that hold a benchmark item's text.

Every benchmark item is covered by short word windows, one at each word, and every document by the same windows
a few words apart. The SimHash fingerprints of both meet in a multi-index: cut into four blocks, two fingerprints
within three bits agree in at least one block, so looking up each block finds all of them. Each find says where
in the document the item would stand, and the whole item is compared there, shingle by shingle.

Two texts alike to 80 percent in five-word shingles share an unbroken run of words. Window and step are
chosen by the item's length so that a whole window always falls into that run, and no such copy is missed.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.llm.exchange import batch, saved
from nimbus.llm.words import PUNCTUATION, Words, rolling, slices, split_words

_U = np.uint64
RADIUS, BLOCKS = 3, 4
#: Items, and bytes of their texts, that one pass over the documents looks for; more are taken in several passes.
ITEMS_AT_ONCE, BYTES_AT_ONCE = 5000, 16 << 20
SHINGLE = 5


def _window(n_words: int) -> tuple[int, int]:
    """The window's words and the step between windows of a document, for items of n_words."""
    return (15, 6) if n_words >= 24 else (7, 6) if n_words >= 13 else (min(n_words, SHINGLE), 1)


def fingerprints(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """64-bit SimHash of the width words from each start: each bit is the majority of the words' hash bits."""
    # Bit k of a word's vote count for each hash bit lies in counts[k], so 64 counts go up at once.
    counts = [np.zeros(len(starts), np.uint64) for _ in range(width.bit_length())]
    for word in range(width):
        carry = hashes[starts + word]
        for k, count in enumerate(counts):
            counts[k], carry = count ^ carry, count & carry
    more, equal = np.zeros(len(starts), np.uint64), np.full(len(starts), ~_U(0))
    for k in reversed(range(len(counts))):
        if width // 2 >> k & 1:
            equal &= counts[k]
        else:
            more |= equal & counts[k]
            equal &= ~counts[k]
    return more


class FingerprintIndex:
    """Fingerprints by each of their blocks of bits."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        self.tables = []
        for part in prints.view(np.uint16).reshape(-1, BLOCKS).T:
            order = np.argsort(part, kind="stable")
            self.tables.append((order, np.searchsorted(part[order], np.arange(65537))))

    def within(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of an asked and an indexed fingerprint that differ in at most three bits."""
        pairs = []
        for part, (order, starts) in zip(asked.view(np.uint16).reshape(-1, BLOCKS).T, self.tables, strict=True):
            first, n = starts[part], starts[part.astype(np.int64) + 1] - starts[part]
            at = np.repeat(np.arange(len(asked)), n)
            entry = order[np.arange(len(at)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)]
            near = np.bitwise_count(asked[at] ^ self.prints[entry]) <= RADIUS
            pairs.append(at[near] * len(self.prints) + entry[near])
        found = np.unique(np.concatenate(pairs))
        return found // len(self.prints), found % len(self.prints)


def _split(texts: list[bytes]) -> Words:
    return split_words([t.decode(errors="replace").lower().encode() for t in texts], gaps=PUNCTUATION)[1]


def _shingles(hashes: np.ndarray) -> Counter:
    return Counter(rolling(hashes, min(SHINGLE, len(hashes))).tolist())


class Benchmark:
    """A bounded set of items, ready to be looked for."""

    def __init__(self, items: list[tuple[int, str]]):
        w = _split([(text or "").encode() for _, text in items])
        self.ids, self.sizes = [i for i, _ in items], np.diff(w.bounds)
        self.shingles = [_shingles(w.hashes[a:b]) if b > a else Counter() for a, b in zip(w.bounds[:-1], w.bounds[1:], strict=True)]
        entries = defaultdict(list)
        for item, n in enumerate(self.sizes.tolist()):
            if n:
                width, step = _window(n)
                entries[width, step] += [(item, k, w.bounds[item] + k) for k in range(n - width + 1)]
        self.indexes = {}
        for (width, step), found in entries.items():
            item, offset, start = np.array(found).T
            self.indexes[width, step] = item, offset, FingerprintIndex(fingerprints(w.hashes, start, width))

    def search(self, texts: list[bytes]) -> dict[tuple[int, int], tuple[float, int]]:
        """For each text and item alike: the similarity and the word at which the copy starts."""
        w, best = _split(texts), {}
        document = w.document()
        for (width, step), (item, offset, index) in self.indexes.items():
            starts = w.whole(width)
            starts = starts[(starts - w.bounds[document[starts]]) % step == 0]
            at, entry = index.within(fingerprints(w.hashes, starts, width))
            d = document[starts[at]]
            begin = np.maximum(starts[at] - offset[entry], w.bounds[d])
            for doc, it, a in np.unique(np.stack([d, item[entry], begin]), axis=1).T.tolist():
                there = _shingles(w.hashes[a : min(a + int(self.sizes[it]), w.bounds[doc + 1])])
                same = (there & self.shingles[it]).total()
                alike = same / (there.total() + self.shingles[it].total() - same)
                if alike > best.get((doc, it), (0, 0))[0]:
                    best[doc, it] = alike, int(a - w.bounds[doc])
        return best


def _passes(benchmark: DataFrame, item: str) -> Iterator[Benchmark]:
    """The items in sets of bounded size, one after the other, so that neither tasks nor driver hold more as the benchmark grows."""
    known = benchmark.where(F.col("text").isNotNull())
    n_items, n_bytes = known.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    n = max(-(-n_items // ITEMS_AT_ONCE), -(-n_bytes // BYTES_AT_ONCE))
    part = F.pmod(F.xxhash64(item, "text"), F.lit(max(n, 1)))
    for k in range(n):
        yield Benchmark([(r[0], r[1]) for r in known.where(part == k).select(item, "text").orderBy(item, "text").collect()])


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Every document that holds a benchmark item, or a text much like one.

    docs needs doc_id and text, benchmark item_id and text; other columns are ignored. Case doesn't
    count, and punctuation separates words. Similarity is the weighted Jaccard of five-word shingles, each weighing as often as it
    occurs, between the item and as many words of the document.

    Returns doc_id, item_id, similarity and first_word, once per pair. Null and empty texts hold nothing;
    an empty benchmark finds nothing.
    """
    source = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    schema = "doc_id long, item_id long, similarity double, first_word long"

    def search(items: Benchmark) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in batches:
                for start, _, texts in slices(rows):
                    found = [(rows.column(0)[start + d].as_py(), items.ids[i], x, at) for (d, i), (x, at) in items.search(texts).items() if x >= similarity]
                    yield batch({name: ([f[k] for f in found], kind) for k, (name, kind) in enumerate([("doc_id", pa.int64()), ("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64())])})

        return source.mapInArrow(run, schema)

    found = [saved(search(items)) for items in _passes(benchmark, "item_id")]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of docs, all columns included, that hold no benchmark item. Null and empty texts hold none and stay."""

    def keep(items: Benchmark):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in batches:
                for start, end, texts in slices(rows):
                    leaky = {d for (d, _), (x, _) in items.search(texts).items() if x >= similarity}
                    yield rows.slice(start, end - start).filter(pa.array([d not in leaky for d in range(len(texts))], pa.bool_()))
        return run

    for number, items in enumerate(_passes(benchmark, "item_id")):
        if number:
            docs = saved(docs)
        docs = docs.mapInArrow(keep(items), docs.schema)
    return docs
