"""Repeated passages and byte strings, against a plain search through all windows in order."""

import hashlib
import re
import tracemalloc

import numpy as np
import pytest

from nimbus.llm import exchange, suffixes
from nimbus.llm.passages import remove_repeated_passages
from nimbus.llm.suffixes import decoded, front_coded, merged, remove_repeated_bytes
from nimbus.llm.words import split_words
from tests.llm.texts import documents, texts


def covered_by_earlier(rows, length):
    """Per document, flags of the items that an earlier equal window covers."""
    seen, out = set(), {}
    for i, items in sorted(rows.items()):
        gone = [False] * len(items)
        for k in range(len(items) - length + 1):
            window = items[k : k + length] if isinstance(items, bytes) else tuple(items[k : k + length])
            if window in seen:
                gone[k : k + length] = [True] * length
            seen.add(window)
        out[i] = gone
    return out


@pytest.mark.parametrize("window", [20, 7])
def test_passages_match_plain_search(spark, window):
    rows = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts().items()}
    got = {r.doc_id: r for r in remove_repeated_passages(documents(spark), window, with_text=True).collect()}
    assert got.keys() == rows.keys()
    for i, gone in covered_by_earlier(rows, window).items():
        kept = [w for w, g in zip(rows[i], gone) if not g]
        digest = hashlib.sha256(" ".join(kept).encode()).hexdigest()
        assert (got[i].n_words, got[i].n_removed, got[i].kept_sha256) == (len(gone), sum(gone), digest), i
        assert re.findall(r"[^\x20\x09-\x0D]+", got[i].kept_text) == kept


def test_bytes_match_plain_search(spark):
    rows = {i: (t or "").encode() for i, t in texts().items()}
    got = {r.doc_id: r for r in remove_repeated_bytes(documents(spark), with_text=True).collect()}
    assert got.keys() == rows.keys()
    for i, gone in covered_by_earlier(rows, 100).items():
        kept = bytes(b for b, g in zip(rows[i], gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(gone), sum(gone), spans, kept), i
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
@pytest.mark.parametrize("parts", [1, 3])
def test_repeated_rows_give_the_result_of_one(spark, remove, parts):
    docs = documents(spark)
    once = {r.doc_id: r for r in remove(docs).collect()}
    twice = remove(docs.union(docs).repartition(parts)).collect()
    assert len(twice) == 2 * len(once)
    assert all(r == once[r.doc_id] for r in twice)


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_empty_table(spark, remove):
    assert remove(documents(spark, {})).collect() == []


def test_merge_of_front_coded_runs():
    import random

    rng = random.Random(5)
    runs = [sorted({bytes(rng.choice(b"ab") for _ in range(6)).ljust(suffixes.HEAD, b"z") for _ in range(rng.randint(0, 30))}) for _ in range(7)]
    sent, texts_ = [], []
    for run in runs:
        heads = np.frombuffer(b"".join(run), np.uint8).reshape(-1, suffixes.HEAD)
        shared, rest = front_coded(heads)
        assert (decoded(shared, rest) == heads).all()
        sent.append(([int.from_bytes(t, "big") for t in run], shared.tolist()))
        texts_.append(iter(run))
    out = [(next(texts_[run]), again) for run, again in merged(sent)]
    assert [t for t, _ in out] == sorted(t for run in runs for t in run)
    assert [a for _, a in out] == [k > 0 and out[k - 1][0] == t for k, (t, _) in enumerate(out)]


def test_hashing_needs_little_more_than_its_sums():
    text = [b"some words of a long text " * 40_000] * 4
    tracemalloc.start()
    split_words(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 24 * sum(map(len, text))


def test_bucket_is_judged_in_stretches(monkeypatch):
    rng = np.random.default_rng(4)
    keys = [np.unique(rng.integers(0, 900, n).astype(np.uint64)) for n in (400, 0, 30, 700)]
    notes = [k % np.uint64(7) for k in keys]
    sizes = []

    def judge(keys, notes):
        sizes.append(len(keys))
        values, of, times = np.unique(keys, return_inverse=True, return_counts=True)
        return (times[of] > 1) & (notes == values[of] % np.uint64(7))

    whole = exchange.judged(judge, keys, notes)
    monkeypatch.setattr(exchange, "STRETCH", 100)
    assert (exchange.judged(judge, keys, notes) == whole).all() and whole.any()
    assert sizes[0] == sum(sizes[1:]) and max(sizes[1:]) < 200
