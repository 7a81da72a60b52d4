"""Phrases against a plain count of all of them."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from nimbus.llm import phrases
from nimbus.llm.phrases import mine_phrases
from tests.llm.texts import texts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, word string, times int, salt string, w1 int"


def plain(rows, least, top, percent=50):
    count, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in (1, 2, 3):
                count[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in count.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        gone = {q for p, a in found.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= percent * f[q]}
        scored = []
        for p, a in found.items():
            if p not in gone:
                score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, x, y, n[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def made_up():
    rng = random.Random(5)
    vocabulary = ["a", "B", "é", "😀", "the", "of", "x\x00y", "naïve", "\x85", "z-z"]
    rows = [(t, (None, "en", "und", "")[i % 4]) for i, t in enumerate(texts().values())]
    for i in range(300):
        words = [rng.choice(vocabulary[: 3 + i % 8]) + rng.choice(["", "", "", ".", ",", "\n", "!?"]) for _ in range(rng.randint(0, 60))]
        rows.append((rng.choice([" ", "\t", "  "]).join(words), rng.choice(["en", "de", None])))
    return rows + rows[-5:]


@pytest.mark.parametrize(("fan", "held", "top"), [(8, 1 << 21, 2000), (1, 20_000, 7)])
def test_phrases_match_a_plain_count(spark, monkeypatch, fan, held, top):
    """With a fan of one bit and few suffixes at a time, the suffixes pass several exchanges."""
    monkeypatch.setattr(phrases, "FAN_BITS", fan)
    monkeypatch.setattr(phrases, "SUFFIXES", held)
    rows = made_up()
    docs = spark.createDataFrame([(i, t, x, "w", 1, "s", 2) for i, (t, x) in enumerate(rows)], SCHEMA).repartition(3)
    got = sorted(tuple(r) for r in mine_phrases(docs, 10, top).collect())
    assert got == plain(rows, 10, top)


def test_nothing_to_mine(spark):
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mine_phrases(spark.createDataFrame([(1, None, None, "", 1, "", 1), (2, ". one", "en", "", 1, "", 1)], SCHEMA)).count() == 0


def test_packing_holds_little_beside_the_suffixes(monkeypatch):
    """Suffixes are merged, sorted and packed a stretch at a time; none is lost, and memory stays near that of the suffixes."""
    monkeypatch.setattr(phrases, "STRETCH", 1 << 14)
    rng = np.random.default_rng(3)
    parts = [(rng.integers(1, 300, (phrases.DEPTH, 40_000)).astype(np.uint64), np.ones(40_000, np.int64)) for _ in range(16)]
    expected = Counter(map(tuple, np.concatenate([found for found, _ in parts], axis=1).T.tolist()))
    got = Counter()
    tracemalloc.start()
    packed = list(phrases._gathered(iter(parts), 3))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    for row in (row for rows in packed for row in rows.to_pylist()):
        found, times = phrases._opened(row)
        got.update(dict(zip(map(tuple, found.T.tolist()), times.tolist(), strict=True)))
    assert got == expected
    assert peak < 3 * sum(found.nbytes + times.nbytes for found, times in parts)
