"""Word pairs and triples that belong together, found by partitioning suffix pointers.

Every word of the corpus begins a suffix: itself and the words after it, up to the end of its piece of text. All suffixes
that start with the same two words are brought to the same task, which sorts its pointers by multikey three-way
quicksort: a partition is split into the suffixes whose next word is smaller than, equal to or greater than a pivot's, and
the equal ones go on with the word after. Nothing is ever compared twice, and the size of an equal partition is the
number of times that its phrase occurs. A partition with fewer suffixes than a phrase needs is abandoned as it is.

Suffixes are compared by 64-bit hashes of their words, into which the language is mixed, so that equal words of
two languages differ. Chunks of text send each distinct suffix once, with its count. One exchange splits what it
gets into a bounded number of parts; a larger corpus takes several in a row, each adding up equal suffixes again.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from functools import cache
from math import ceil, log2

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.llm.exchange import batch, one_by_one, saved, spread_out, squeeze
from nimbus.llm.words import FOLDED_CODES, Words, mix, slices, split_words

_U = np.uint64
#: Distinct suffixes as columns, how often each occurs, and the upper half of the hash of its leading two words, ascending.
Part = tuple[np.ndarray, np.ndarray, np.ndarray]
#: A piece of text ends at one of these; words end there and at spaces and tabs.
ENDS = np.zeros(256, bool)
ENDS[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = True
GAPS = ENDS.copy()
GAPS[[0x20, 0x09]] = True
#: Words in the longest phrase.
DEPTH = 3
#: Suffixes that a task gathers before it sends them, and about as many for one task to sort.
SUFFIXES = 1 << 21
#: Suffixes that are sorted at a time.
STRETCH = 1 << 18
#: Bits by which one exchange splits its suffixes.
FAN_BITS = 8
#: Tasks that share the phrases of one word when its count is looked up.
SALTS = 16


@cache
def _seed(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _words(texts: list[bytes], langs: list[str]) -> tuple[bytes, Words, np.ndarray, np.ndarray]:
    """The joined texts, their words, the words' hashes by language, and flags of those that end a piece."""
    joined, w = split_words(texts, FOLDED_CODES, GAPS)
    seeds = np.array([_seed(x) for x in langs], np.uint64)
    # The last bit is set, so that no hash is 0.
    hashes = mix(w.hashes ^ seeds[w.document()]) | _U(1)
    piece = np.cumsum(ENDS[np.frombuffer(joined, np.uint8)])[w.starts]
    return joined, w, hashes, np.diff(piece, append=-1) != 0


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each slice, with their language, text and count."""
    for rows in batches:
        langs = rows.column(1).to_pylist()
        for start, end, texts in slices(rows):
            joined, w, hashes, _ = _words(texts, langs[start:end])
            known, where, times = np.unique(hashes, return_index=True, return_counts=True)
            text = [joined[a:b].lower().decode(errors="replace") for a, b in zip(w.starts[where], w.ends[where], strict=True)]
            own = [langs[start + d] for d in w.document()[where].tolist()]
            yield batch({"word": (known.view(np.int64), pa.int64()), "lang": (own, pa.string()), "text": (text, pa.string()), "times": (times, pa.int64())})


def suffixes(hashes: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Each word with the DEPTH - 1 after it, as columns; 0 stands beyond the end of its piece. Single words are left out."""
    n = len(hashes)
    out = np.zeros((DEPTH, n), np.uint64)
    out[0], inside = hashes, ~last
    for k in range(1, min(DEPTH, n)):
        out[k, : n - k] = np.where(inside[: n - k], hashes[k:], _U(0))
        inside[: n - k] &= ~last[k:]
    return out[:, out[1] != 0]


def _merged(found: np.ndarray, times: np.ndarray) -> Part:
    """Equal suffixes added up, in the order of the hash of their leading two words, whose upper half comes third."""
    lead = mix(found[0] + mix(found[1]))
    order = np.argsort((lead & ~_U(0xFFFFFFFF)) | (mix(found[2] + lead) >> _U(32)), kind="stable")
    found, lead = found[:, order], (lead >> _U(32)).astype(np.uint32)[order]
    new = np.ones(found.shape[1], bool)
    new[1:] = (found[:, 1:] != found[:, :-1]).any(axis=0)
    at = np.flatnonzero(new)
    return found[:, at], np.add.reduceat(times[order], at) if len(at) else times, lead[at]


def stretches(parts: list[Part]) -> Iterator[Part]:
    """Merged parts put together, a stretch of leading words at a time, so that only the parts themselves are held whole.

    All suffixes that start with the same two words are in one stretch.
    """
    longest = max((lead for *_, lead in parts), key=len)
    n = 1 + sum(len(lead) for *_, lead in parts) // STRETCH
    borders = longest[np.arange(1, n) * len(longest) // n]
    edges = [[0, *np.searchsorted(lead, borders).tolist(), len(lead)] for *_, lead in parts]
    for i in range(n):
        own = [(found[:, e[i] : e[i + 1]], times[e[i] : e[i + 1]]) for (found, times, _), e in zip(parts, edges, strict=True) if e[i] < e[i + 1]]
        if own:
            yield _merged(*(np.concatenate(x, axis=-1) for x in zip(*own, strict=True)))


def _packed(parts: list[Part], n_bits: int) -> Iterator[pa.RecordBatch]:
    """Rows with a bucket, its distinct words, and its suffixes as positions among them; a large bucket takes several."""
    kinds = {"bucket": pa.int64(), "words": pa.binary(), "places": pa.binary(), "times": pa.binary()}
    for found, times, lead in stretches(parts):
        bucket = lead.astype(np.int64) >> (32 - n_bits)
        at = np.flatnonzero(np.diff(bucket, prepend=-1))
        rows = []
        for a, b in itertools.pairwise([*at.tolist(), len(bucket)]):
            words, of = np.unique(found[:, a:b], return_inverse=True)
            kind = np.uint16 if len(words) <= 1 << 16 else np.uint32
            planes = of.astype(kind).view(np.uint8).reshape(-1, kind().itemsize).T
            rows.append((int(bucket[a]), squeeze(words), zstandard.ZstdCompressor(1).compress(planes.tobytes()), squeeze(times[a:b])))
        yield batch({name: ([r[k] for r in rows], kind) for k, (name, kind) in enumerate(kinds.items())})


def _opened(row: dict) -> tuple[np.ndarray, np.ndarray]:
    words, times = spread_out(row["words"], np.uint64), spread_out(row["times"], np.int64)
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["places"]), np.uint8)
    width = len(planes) // (DEPTH * len(times))
    of = np.ascontiguousarray(planes.reshape(width, -1).T).view(np.uint16 if width == 2 else np.uint32).ravel()
    return words[of].reshape(DEPTH, -1), times


def _gathered(parts: Iterator[tuple[np.ndarray, np.ndarray]], n_bits: int) -> Iterator[pa.RecordBatch]:
    """Pack suffixes, as many at a time as memory is meant for."""
    held: list[Part] = []
    for found, times in parts:
        held.append(_merged(found, times))
        if sum(len(t) for _, t, _ in held) >= SUFFIXES:
            yield from _packed(held, n_bits)
            held = []
    if held:
        yield from _packed(held, n_bits)


def _send(n_bits: int):
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows in batches:
            langs = rows.column(1).to_pylist()
            for start, end, texts in slices(rows):
                *_, hashes, last = _words(texts, langs[start:end])
                found = suffixes(hashes, last)
                if found.size:
                    yield found, np.ones(found.shape[1], np.int64)

    return lambda batches: _gathered(parts(batches), n_bits)


def _resend(n_bits: int):
    return lambda batches: _gathered((_opened(row) for row in one_by_one(batches)), n_bits)


def frequent(found: np.ndarray, times: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All phrases of the suffixes that occur often enough, by multikey three-way quicksort of pointers to them.

    Returns for each phrase a pointer to a suffix that starts with it, its number of words, its count, and the phrase
    without its last word (its place in the result; -1 for single words). All partitions of a round are split at once.
    """
    at = np.arange(len(times))
    sizes, depth, above = np.array([len(at)]), np.zeros(1, np.int64), np.full(1, -1)
    out: list[tuple[np.ndarray, ...]] = []
    n_found = 0
    while len(at):
        part = np.repeat(np.arange(len(sizes)), sizes)
        word = found[depth[part], at]
        pivot = word[np.cumsum(sizes) - sizes + sizes // 2]
        side = (word >= pivot[part]).astype(np.int8) + (word > pivot[part])
        split = []
        for way in range(3):
            here = side == way
            weight = np.bincount(part[here], weights=times[at[here]], minlength=len(sizes)).astype(np.int64)
            kept = weight >= least
            below, top = depth, above
            if way == 1:
                # A suffix that ended before this word is no phrase of its own.
                kept &= pivot != 0
                first = np.zeros(len(sizes), np.int64)
                first[part[here][::-1]] = at[here][::-1]
                out.append((first[kept], depth[kept] + 1, weight[kept], above[kept]))
                top = np.cumsum(kept) - 1 + n_found
                n_found += int(kept.sum())
                below = depth + 1
                kept = kept & (below < DEPTH)
            here &= kept[part]
            split.append((at[here], np.bincount(part[here], minlength=len(sizes))[kept], below[kept], top[kept]))
        at, sizes, depth, above = (np.concatenate(x) for x in zip(*split, strict=True))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True)) if out else (np.zeros(0, np.int64),) * 4


def _sort(least: int):
    """The frequent phrases of a bucket, with the counts that its other phrases give them."""

    def phrases(found: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        first, size, count, above = frequent(found, times, least)
        inside = np.zeros(len(count), np.int64)
        longest = size == DEPTH
        np.maximum.at(inside, above[longest], count[longest])
        phrase = size > 1
        words = np.where(np.arange(DEPTH)[:, None] < size, found[:, first], _U(0))[:, phrase].view(np.int64)
        start = np.where(longest, count[above], 0)[phrase]
        columns = {f"w{k + 1}": (words[k], pa.int64()) for k in range(DEPTH)}
        return batch({**columns, "a": (count[phrase], pa.int64()), "start": (start, pa.int64()), "inside": (inside[phrase], pa.int64())})

    def run(group: pa.Table) -> pa.Table:
        parts = [_merged(*_opened(row)) for row in one_by_one(group.to_batches())]
        return pa.Table.from_batches([phrases(found, times) for found, times, _ in stretches(parts)])

    return run


def mine_phrases(docs: DataFrame, least: int = 10, top: int = 2000, inside_percent: int = 50) -> DataFrame:
    """The words that belong together most, for each language.

    docs needs text and lang (null: und); other columns are ignored. A-Z are lower-cased. Texts are cut into pieces at
    `.,;:!?` and line ends, pieces into words at spaces and tabs. A phrase has two or three words of one piece and occurs
    at least `least` times. Its score tells how much more often its parts stand together than apart: a million times the square of
    its count, divided by the counts of its two parts, for the cut where that is least. A phrase goes if a longer one with at least
    inside_percent of its count contains it.

    Returns lang, rank, phrase, a (its count), l and r (those of its parts), n (all words of the language) and score: the
    best `top` of each language by score, count and text. Null and empty texts have no words, and a repeated row counts again.
    """
    texts = docs.select(F.col("text").cast("string").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    counted = texts.mapInArrow(_count_words, "word long, lang string, text string, times long")
    words = saved(counted.groupBy("lang", "word").agg(F.min("text").alias("text"), F.sum("times").alias("times")))
    totals = words.groupBy("lang").agg(F.sum("times").alias("n"))
    total = totals.agg(F.sum("n")).first()[0] or 0
    n_bits = max(2, ceil(log2(max(1, total) / SUFFIXES)))
    kinds = "bucket long, words binary, places binary, times binary"
    routed = texts.mapInArrow(_send(min(FAN_BITS, n_bits)), kinds)
    for fanned in range(2 * FAN_BITS, n_bits + FAN_BITS, FAN_BITS):
        # Spread over tasks by content too, so that a part with very common words isn't one task's work.
        routed = routed.repartition("bucket", F.pmod(F.xxhash64("words"), F.lit(SALTS))).sortWithinPartitions("bucket").mapInArrow(_resend(min(fanned, n_bits)), kinds)
    columns = [f"w{k + 1}" for k in range(DEPTH)]
    found = saved(routed.groupBy("bucket").applyInArrow(_sort(least), ", ".join(f"{c} long" for c in [*columns, "a", "start", "inside"])))

    pairs, triples = found.where("w3 = 0"), found.where("w3 <> 0")
    # A triple's last two words are a pair, whose count it needs; the pair needs to know its most frequent triple.
    behind = triples.groupBy(F.col("w2").alias("w1"), F.col("w3").alias("w2")).agg(F.max("a").alias("behind"))
    own_pairs = pairs.join(behind, ["w1", "w2"], "left").withColumn("inside", F.greatest("inside", F.coalesce("behind", F.lit(0))))
    pair_counts = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("end"))
    phrases = own_pairs.where(f"100 * inside < {inside_percent} * a").select(*columns, "a", "start", F.lit(0).cast("long").alias("end"))
    phrases = phrases.unionByName(triples.join(pair_counts, ["w2", "w3"]).select(*columns, "a", "start", "end"))

    common = words.where(F.col("times") >= least).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    phrases = phrases.withColumn("salt", F.pmod(F.xxhash64(*columns), F.lit(SALTS)).cast("int"))
    for k, column in enumerate(columns, 1):
        named = common.select("salt", F.col("word").alias(column), F.col("text").alias(f"text{k}"), F.col("times").alias(f"times{k}"), *["lang"] * (k == 1))
        phrases = phrases.join(named, ["salt", column], "inner" if k < DEPTH else "left")
    pair = F.col("w3") == 0
    big = "decimal(38,0)"

    def score(left: str, right: str) -> F.Column:
        return F.expr(f"(cast(1000000 * cast(a as decimal(15,0)) * a as {big}) div cast(cast({left} as decimal(19,0)) * {right} as {big}))")

    early, late = score("times1", "if(w3 = 0, times2, end)"), score("if(w3 = 0, times1, start)", "if(w3 = 0, times2, times3)")
    scored = phrases.select(
        "lang", F.concat_ws(" ", "text1", "text2", "text3").alias("phrase"), "a", F.struct(early.alias("score"), F.col("times1").alias("l"), F.when(pair, F.col("times2")).otherwise(F.col("end")).alias("r")).alias("early"),
        F.struct(late.alias("score"), F.when(pair, F.col("times1")).otherwise(F.col("start")).alias("l"), F.when(pair, F.col("times2")).otherwise(F.col("times3")).alias("r")).alias("late"),
    ).withColumn("cut", F.when(F.col("late.score") < F.col("early.score"), F.col("late")).otherwise(F.col("early")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
