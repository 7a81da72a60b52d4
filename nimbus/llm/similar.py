"""Near-duplicate documents: an exact Jaccard join on word shingles, by parity sketches.

A document's distinct shingles are dealt over segments by hash, and each segment keeps the XOR of its shingles'
hashes. A shingle that only one of two documents has changes one segment, so the number of segments that
differ never exceeds the symmetric difference. Two sets of similarity t or more differ in at most
(|A| + |B|) (1 - t) / (1 + t) shingles. With more segments than that, at least one is equal, and joining on
equal segments finds every such pair. The number of segments follows the set's size, so sketches are made for a
band of sizes; a document near a band's upper end also makes the next band's.

Thin segments, of at most one shingle, are met by chance. There are as many spare segments as thin ones are expected,
and a document with no more thin segments than that leaves them out: what it shares with a partner can't be those alone.
One with more keeps them. It shares more than the spare number with a partner that keeps them too, and at least one
segment that isn't thin with a partner that leaves them out.

Documents joined by equal segments form a family, and are compared exactly, set against set. In a large family, which a
passage in many documents can make, documents meet by their rarest shingles only. Each is first compared with one block of
its largest group and a document that all blocks get, which joins most copies; after that only what is still apart is compared.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import cache
from math import exp, floor

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.llm import exchange as ex
from nimbus.llm.components import components
from nimbus.llm.words import FOLDED_CODES, mix, rolling, split_words

_U = np.uint64
#: Documents, and bytes of text, that a block of a large group holds.
BLOCK_DOCS, BLOCK_BYTES = 512, 4 << 20
#: A family of copies of at most so many blocks is compared as a whole.
FAMILY_BLOCKS = 8
#: Shingles of more documents than this come last in the order by which the documents of a large family meet.
MANY = 64


def shingle_sets(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-word shingles of each text, A-Z lower-cased: their hashes by text, sorted, and each text's bounds.

    A text with fewer words has its whole word sequence as one shingle, one without words has none.
    """
    _, w = split_words(texts, FOLDED_CODES)
    document, at = w.document(), w.whole(n)
    values, owner = rolling(w.hashes, n)[at], document[at]
    counts = np.diff(w.bounds)
    for d in np.flatnonzero((counts > 0) & (counts < n)):
        own = w.hashes[w.bounds[d] : w.bounds[d + 1]]
        values, owner = np.append(values, rolling(own, len(own))), np.append(owner, d)
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _band(size: int) -> tuple[int, int, int]:
    """The band of a set's size: its number, smallest size and the next band's smallest size."""
    number, low = 0, 1
    while (high := max(low + 1, low * 5 // 4)) <= size:
        number, low = number + 1, high
    return number, low, high


@cache
def _layout(low: int, high: int, similarity: float) -> tuple[int, int]:
    """Segments of a band's sketches, and how many of them are spare: as many as are likely to be thin."""
    differ = floor(2 * (high - 1) * (1 - similarity) / (1 + similarity) + 1e-9)
    spare = 0
    while differ:
        filled = low * similarity / (differ + 1 + spare)
        thin = (differ + 1 + spare) * exp(-filled) * (1 + filled)
        if spare >= min(thin * 1.2 + 2, differ + 1):
            break
        spare += 1 + differ // 100
    return differ + 1 + spare, spare


def segment_keys(shingles: np.ndarray, similarity: float) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """The sketch segments of one set as join keys, for its own band and, if a partner may lie there, the next.

    With each band's keys come flags of those that may be all that a partner shares, and how many a partner has at least
    if it shares none of these.
    """
    size = len(shingles)
    number, low, high = _band(size)
    out = []
    for band in [(number, low, high)] + [(number + 1, high, max(high + 1, high * 5 // 4))] * (size / similarity >= high):
        segments, spare = _layout(band[1], band[2], similarity)
        segment = ((shingles >> _U(32)) * _U(segments) >> _U(32)).astype(np.int64)
        order = np.argsort(segment, kind="stable")
        counts = np.bincount(segment, minlength=segments)
        sums = np.zeros(len(shingles) + 1, np.uint64)
        np.bitwise_xor.accumulate(mix(shingles[order]), out=sums[1:])
        ends = np.cumsum(counts)
        keys = mix(sums[ends] ^ sums[ends - counts] ^ mix(np.arange(segments, dtype=np.uint64) + _U(band[0] << 32) + _U(1)))
        thin = counts <= 1
        n_thin = int(thin.sum())
        out.append((keys, ~thin, 1 + spare) if n_thin > spare else (keys[~thin], np.zeros(segments - n_thin, bool), 1 + spare - n_thin))
    return out


def _describe(n: int):
    """Each text's set in short: its size and two sums that equal sets share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in ex.one_by_one(batches):
            ids, texts = ex.opened(row)
            sets, bounds = shingle_sets(texts, n)
            own = [sets[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield ex.batch({
                "chunk": ([row["chunk"]] * len(ids), pa.int64()), "doc_id": (ids, pa.int64()), "n_shingles": (np.diff(bounds), pa.int64()),
                "one": ([int(np.sum(x, dtype=np.uint64).view(np.int64)) for x in own], pa.int64()),
                "two": ([int(np.sum(mix(x), dtype=np.uint64).view(np.int64)) for x in own], pa.int64()),
                "n_bytes": ([len(t) for t in texts], pa.int64()),
            })
    return run


def _chosen(row: dict) -> list[tuple[int, bytes]]:
    ids, texts = ex.opened(row)
    first = set(row["firsts"]) if "firsts" in row else None
    return [(i, t) for i, t in zip(ids.tolist(), texts, strict=True) if first is None or i in first]


def _firsts(row: dict, n: int) -> list[tuple[int, int, np.ndarray]]:
    """Id, bytes and shingles of the documents that a chunk's row names in firsts; of all if it names none."""
    chosen = _chosen(row)
    sets, bounds = shingle_sets([t for _, t in chosen], n)
    return [(i, len(t), sets[a:b]) for (i, t), a, b in zip(chosen, bounds[:-1], bounds[1:], strict=True)]


def _sketched(row: dict, n: int, similarity: float) -> tuple[list[tuple[int, int, np.ndarray, np.ndarray, int]], np.ndarray]:
    """Id, bytes and segment_keys of each first document in a chunk, once per band, and all keys in a row."""
    found = [(i, size, *band) for i, size, own in _firsts(row, n) for band in segment_keys(own, similarity)]
    return found, np.concatenate([keys for _, _, keys, _, _ in found])


def enough(met: np.ndarray, alone: np.ndarray, sizes: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Which of the shared keys can lead to a partner, for sketches of the given sizes in a row."""
    times = np.add.reduceat(met, np.cumsum(sizes) - sizes, dtype=np.int64)
    return met & (alone | np.repeat(times >= least, sizes))


def _ask(n: int, similarity: float, n_bits: int):
    """Each chunk's distinct keys, with whether several of its documents have one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in ex.one_by_one(batches):
            keys, times = np.unique(_sketched(row, n, similarity)[1], return_counts=True)
            edges = ex.cuts(keys, n_bits)
            spans = [(b, slice(edges[b], edges[b + 1])) for b in range(1 << n_bits) if edges[b + 1] > edges[b]]
            yield ex.batch({
                "bucket": ([b for b, _ in spans], pa.int32()), "chunk": ([row["chunk"]] * len(spans), pa.int64()),
                "keys": ([ex.squeeze(keys[x]) for _, x in spans], pa.binary()), "again": ([ex.bits(times[x] > 1) for _, x in spans], pa.binary()),
            })
    return run


def _shared(group: pa.Table) -> pa.Table:
    """Flag the keys that several documents have."""
    rows = group.to_pylist()
    keys = [ex.spread_out(r["keys"], np.uint64) for r in rows]
    again = [ex.flags(r["again"], len(k)) for r, k in zip(rows, keys, strict=True)]
    return ex.reply(rows, [len(k) for k in keys], ex.judged(_several, keys, again))


def _several(keys: np.ndarray, again: np.ndarray) -> np.ndarray:
    order = np.argsort(keys, kind="stable")
    start = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    times = np.diff(np.append(start, len(keys)))
    several = np.zeros(len(keys), bool)
    several[order] = np.repeat((times > 1) | np.logical_or.reduceat(again[order], start), times)
    return several


def _members(n: int, similarity: float, n_bits: int):
    """The shared keys of each document that has enough of them for a partner, and in a row without key its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in ex.one_by_one(batches):
            found, keys = _sketched(row, n, similarity)
            distinct, of = np.unique(keys, return_inverse=True)
            met = ex.told(row, "shared", ex.cuts(distinct, n_bits))[of]
            lengths = np.array([len(own) for _, _, own, _, _ in found])
            met = enough(met, np.concatenate([alone for *_, alone, _ in found]), lengths, np.array([least for *_, least in found]))
            owner = np.repeat(np.arange(len(found)), lengths)[met]
            ids, sizes = np.array([i for i, *_ in found], np.int64), np.array([size for _, size, *_ in found], np.int64)
            yield ex.batch({"key": (keys[met].view(np.int64), pa.int64()), "doc_id": (ids[owner], pa.int64()), "n_bytes": (sizes[owner], pa.int64()), "text": ([None] * len(owner), pa.binary())})
            related = set(ids[owner].tolist())
            texts = [(i, len(t), zstandard.ZstdCompressor(3).compress(t)) for i, t in _chosen(row) if i in related]
            yield ex.batch({"key": ([None] * len(texts), pa.int64()), **{name: ([t[k] for t in texts], kind) for k, (name, kind) in enumerate([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("text", pa.binary())])}})
    return run


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts that _members packed."""
    for row in (r for rows in batches for r in rows.to_pylist()):
        yield ex.batch({"doc_id": ([row["doc_id"]], pa.int64()), "text": ([zstandard.ZstdDecompressor().decompress(row["text"]).decode()], pa.string())})


def _count(n: int, n_bits: int):
    """Each chunk's distinct shingles, with the number of its documents that have one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in ex.one_by_one(batches):
            keys, times = np.unique(np.concatenate([own for *_, own in _firsts(row, n)]), return_counts=True)
            edges = ex.cuts(keys, n_bits)
            spans = [(b, slice(edges[b], edges[b + 1])) for b in range(1 << n_bits) if edges[b + 1] > edges[b]]
            yield ex.batch({
                "bucket": ([b for b, _ in spans], pa.int32()), "chunk": ([row["chunk"]] * len(spans), pa.int64()),
                "keys": ([ex.squeeze(keys[x]) for _, x in spans], pa.binary()), "times": ([ex.squeeze(times[x].astype(np.uint32)) for _, x in spans], pa.binary()),
            })
    return run


def _spread(group: pa.Table) -> pa.Table:
    """Two flags for each shingle: whether several documents have it, and whether many do."""
    rows = group.to_pylist()
    keys = [ex.spread_out(r["keys"], np.uint64) for r in rows]
    times = np.concatenate([ex.spread_out(r["times"], np.uint32) for r in rows]).astype(np.int64)
    sizes = [2 * len(k) for k in keys]
    _, of = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(of, weights=times)[of]
    return ex.reply(rows, sizes, np.stack([total > 1, total > MANY], axis=1).ravel())


def _rarest(n: int, percent: int, n_bits: int):
    """The shingles by which a document meets every partner.

    All documents put their shingles in one order, those that many have last. Two that link share so many that the first
    one they share is among the first few of both.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in ex.one_by_one(batches):
            found = _firsts(row, n)
            distinct, of = np.unique(np.concatenate([own for *_, own in found]), return_inverse=True)
            several, many = ex.told(row, "spread", 2 * ex.cuts(distinct, n_bits)).reshape(-1, 2)[of].T
            keys, at = [], 0
            for _, _, own in found:
                x = slice(at, at := at + len(own))
                order = np.lexsort((own, many[x]))[: len(own) + 1 + (-percent * len(own)) // 100]
                keys.append(own[order[several[x][order]]].view(np.int64))
            yield ex.batch({"doc_id": ([i for i, *_ in found], pa.int64()), "n_bytes": ([size for _, size, _ in found], pa.int64()), "keys": (keys, pa.list_(pa.int64()))})
    return run


def linked(sets: np.ndarray, bounds: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the same sets as all pairs with 100 * intersection >= percent * union do."""
    n, sizes = len(bounds) - 1, np.diff(bounds)
    _, column, times = np.unique(sets, return_inverse=True, return_counts=True)
    rank = np.cumsum(times > 1) - 1
    row, column = np.repeat(np.arange(n), sizes)[times[column] > 1], rank[column[times[column] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common, width = np.zeros((n, n), np.float32), 4096
    for first in range(0, int(rank[-1]) + 1 if len(rank) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        has = np.zeros((n, width), np.float32)
        has[row[a:b], column[a:b] - first] = 1
        common += has @ has.T
    link = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    out, left = [], set(range(n))
    while left:
        reached = [left.pop()]
        for at in reached:
            near = [int(x) for x in np.flatnonzero(link[at]) if int(x) in left]
            left.difference_update(near)
            reached += near
            out += [(at, x) for x in near]
    return out


def _verify(n: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in b.to_pylist())
        for _, members in itertools.groupby(rows, key=lambda r: (r["key"], r["i"], r["j"])):
            own = list(members)
            links = linked(*shingle_sets([zstandard.ZstdDecompressor().decompress(r["text"]) for r in own], n), percent) if len(own) > 1 else []
            yield ex.batch({"a": ([own[a]["doc_id"] for a, _ in links], pa.int64()), "b": ([own[b]["doc_id"] for _, b in links], pa.int64())})
    return run


def _weight(n: Column, size: Column) -> Column:
    """Blocks that n documents of so many bytes fill."""
    return F.ceil(F.greatest(n / BLOCK_DOCS, size / BLOCK_BYTES))


def _dealt_to(blocks: Column, seed: int = 7) -> Column:
    """The block that a document belongs to."""
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), blocks)


def _families(shared: DataFrame) -> DataFrame:
    """Documents joined by equal keys: doc_id, n_bytes, the family and the blocks that it fills."""
    first = shared.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).where("n > 1")
    family = components(shared.join(first, "key").select("doc_id", "first")).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    related = ex.saved(shared.select("doc_id", "n_bytes").distinct().join(family, "doc_id"))
    sizes = related.groupBy("family").agg(_weight(F.count("*"), F.sum("n_bytes")).alias("blocks"))
    return ex.saved(related.join(sizes, "family"))


def _whole(related: DataFrame) -> DataFrame:
    """Comparisons of whole families, every two blocks meeting once, as (key, i, j, doc_id)."""
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = related.withColumn("own", _dealt_to(F.col("blocks"))).withColumn("other", other)
    return dealt.select(F.col("family").alias("key"), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id")


def _by_pivot(keyed: DataFrame) -> DataFrame:
    """For documents with the keys of their groups, one comparison each: with a block of the largest group that it is in, and that group's first document."""
    groups = keyed.select("doc_id", "n_bytes", F.explode("keys").alias("key"))
    sizes = groups.groupBy("key").agg(F.count("*").alias("n"), _weight(F.count("*"), F.sum("n_bytes")).alias("blocks"), F.min("doc_id").alias("pivot"))
    home = groups.join(sizes.where("n > 1"), "key").groupBy("doc_id").agg(F.max(F.struct("n", "key", "blocks", "pivot")).alias("home"))
    own = home.select("home.key", _dealt_to(F.col("home.blocks")).alias("i"), F.lit(-1).cast("long").alias("j"), F.explode(F.array("doc_id", "home.pivot")).alias("doc_id"))
    return own.distinct()


def _apart(keyed: DataFrame, parts: DataFrame) -> DataFrame:
    """The comparisons still to make in groups whose documents aren't all joined yet.

    Those outside a group's largest part meet all others in the group. Groups with the same members count once.
    """
    parted = keyed.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    placed = ex.saved(parted.select("doc_id", "n_bytes", F.coalesce("component", "doc_id").alias("part"), F.explode("keys").alias("key")))
    same = [F.bit_xor(F.xxhash64("doc_id", F.lit(seed))).alias(f"same{seed}") for seed in (1, 2)]
    by_part = placed.groupBy("key", "part").agg(F.count("*").alias("n"), F.sum("n_bytes").alias("size"), *same)
    totals = [F.sum("n").alias("n"), F.sum("size").alias("size"), F.max(F.struct("n", "part", "size")).alias("main"), F.count("*").alias("parts")]
    mixed = by_part.groupBy("key").agg(*totals, *[F.bit_xor(f"same{seed}").alias(f"same{seed}") for seed in (1, 2)]).where("parts > 1")
    once = mixed.groupBy("n", "same1", "same2").agg(F.min(F.struct("key", "size", "main")).alias("g")).select("g.key", "n", "g.size", "g.main")
    sized = once.select("key", F.col("main.part").alias("main"), _weight(F.col("n"), F.col("size")).alias("blocks"), _weight(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")).alias("strays"))
    dealt = placed.join(sized, "key").withColumn("own", _dealt_to(F.col("blocks"))).withColumn("stray", _dealt_to(F.col("strays"), 8))
    met = F.expr("transform(sequence(0L, strays - 1), i -> struct(i as i, own as j))")
    meets = F.expr("transform(sequence(0L, blocks - 1), j -> struct(stray as i, j as j))")
    return dealt.withColumn("task", F.explode(F.when(F.col("part") == F.col("main"), met).otherwise(F.array_union(met, meets)))).select("key", "task.i", "task.j", "doc_id")


def similar_components(docs: DataFrame, shingle: int = 3, percent: int = 90) -> DataFrame:
    """Link all documents whose shingle sets are similar and name each one's component.

    docs needs doc_id (unique) and text; other columns are ignored. A-Z are lower-cased; words are runs of
    characters other than ASCII white space. Two documents link when 100 * intersection >= percent * union of
    their distinct shingles. No link is missed, whatever the size of a group.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable over links. A text with fewer words
    than a shingle counts as one shingle; a null or empty text has none and stays alone.
    """
    similarity = percent / 100
    chunked = ex.chunks(docs)
    n_bits = ex.bucket_bits(chunked)
    sketches = ex.saved(chunked.mapInArrow(_describe(shingle), "chunk long, doc_id long, n_shingles long, one long, two long, n_bytes long"))
    # Documents with equal sets are one class; its smallest id stands for it.
    alike = ["n_shingles", "one", "two"]
    named = ex.saved(sketches.where("n_shingles > 0").groupBy(*alike).agg(F.min(F.struct("doc_id", "chunk")).alias("first")).select(*alike, "first.*"))
    own = chunked.join(named.groupBy("chunk").agg(F.collect_list("doc_id").alias("firsts")), "chunk")
    asked = own.mapInArrow(_ask(shingle, similarity, n_bits), "bucket int, chunk long, keys binary, again binary")
    shared = ex.answered(asked.groupBy("bucket").applyInArrow(_shared, "bucket int, chunk long, found binary"), "shared")
    members = ex.saved(own.join(shared, "chunk").mapInArrow(_members(shingle, similarity, n_bits), "key long, doc_id long, n_bytes long, text binary"))
    # Few documents have a partner; only their texts are read from here on.
    texts = members.where("key is null").select("doc_id", "text")

    def compared(tasks: DataFrame) -> DataFrame:
        placed = tasks.join(texts, "doc_id").repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
        return ex.saved(placed.mapInArrow(_verify(shingle, percent), "a long, b long"))

    related = _families(members.where("key is not null").drop("text"))
    links = compared(_whole(related.where(F.col("blocks") <= FAMILY_BLOCKS)))
    large = related.where(F.col("blocks") > FAMILY_BLOCKS)
    if not large.isEmpty():
        own = ex.chunks(texts.join(large, "doc_id", "left_semi").mapInArrow(_unpacked, "doc_id long, text string"))
        counted = own.mapInArrow(_count(shingle, n_bits), "bucket int, chunk long, keys binary, times binary")
        spread = ex.answered(counted.groupBy("bucket").applyInArrow(_spread, "bucket int, chunk long, found binary"), "spread")
        rarest = ex.saved(own.join(spread, "chunk").mapInArrow(_rarest(shingle, percent, n_bits), "doc_id long, n_bytes long, keys array<long>"))
        near = compared(_by_pivot(rarest))
        links = links.unionByName(near).unionByName(compared(_apart(rarest, components(near))))
    joined = named.join(components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left")
    classes = joined.select(*alike, F.coalesce("component", "doc_id").alias("component"))
    return sketches.join(classes, alike, "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
