"""Operators that judge or link whole documents, against plain versions."""

import base64
import re
from collections import Counter

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from nimbus.llm import decontaminate, similar
from nimbus.llm.components import components
from nimbus.llm.decontaminate import find_leaks, without_leaks
from nimbus.llm.licenses import evaluate, scan_licenses
from nimbus.llm.mixing import REPEATS, mix_sources
from nimbus.llm.quality import compression_verdict, good_documents, judge_quality
from nimbus.llm.queries import url_verdicts
from nimbus.llm.reputation import filter_urls
from nimbus.llm.similar import similar_components
from nimbus.llm.toxicity import labelled_texts, score_toxicity
from tests.llm.texts import PROSE, documents, prose, texts

WORD = r"[^\x20\x09-\x0D]+"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, n):
    w = re.findall(WORD, (text or "").translate(LOWER))
    return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


@pytest.mark.parametrize(("n", "percent", "blocks", "block"), [(3, 90, 8, 512), (5, 80, 8, 512), (3, 90, 0, 5), (5, 80, 0, 5)])
def test_similar_documents_match_all_pairs(spark, monkeypatch, n, percent, blocks, block):
    """With no blocks allowed to a family, all are compared the way that large ones are."""
    import random

    monkeypatch.setattr(similar, "FAMILY_BLOCKS", blocks)
    monkeypatch.setattr(similar, "BLOCK_DOCS", block)

    rng = random.Random(1)
    rows = texts()
    base = prose(rng, 120)
    for i in range(40):
        # A family of copies with up to six words changed.
        copy = base.copy()
        for _ in range(i % 7):
            copy[rng.randrange(120)] = "x"
        rows[100 + i] = " ".join(copy)
    for i in range(90):
        # Most of the text is a passage that all of them have; some are near enough by that alone.
        rows[200 + i] = " ".join(base[:90] + prose(rng, 3 + i % 20))
    sets = {i: shingles(t, n) for i, t in rows.items()}
    top = {i: i for i in rows}
    for a in sorted(rows):
        for b in sorted(rows):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top[a], top[b]))
                top = {k: low if v == high else v for k, v in top.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_components(documents(spark, rows), n, percent).collect()}
    assert got == {i: (len(sets[i]), top[i]) for i in rows}


@pytest.mark.parametrize("percent", [80, 90])
def test_lone_pairs_of_all_sizes_share_enough_keys(percent):
    """Two sets that are just similar enough meet by their keys alone, on both sides of a band's edge too."""
    rng = np.random.default_rng(4)
    for size in [*range(1, 400), *range(400, 2000, 37)]:
        for other in {size, size * 9 // 10, -(-size * percent // 100)}:
            common = -(-percent * (size + other) // (100 + percent))
            if not 0 < common <= other:
                continue
            for _ in range(3):
                values = rng.integers(0, 1 << 64, size + other - common, np.uint64)
                sketches = [similar.segment_keys(np.sort(x), percent / 100) for x in (values[:size], values[size - common :])]
                known = [np.concatenate([band[0] for band in s]) for s in sketches]
                left = []
                for own, others in zip(sketches, known[::-1], strict=True):
                    keys, alone, least = zip(*own, strict=True)
                    all_keys = np.concatenate(keys)
                    met = similar.enough(np.isin(all_keys, others), np.concatenate(alone), np.array([len(k) for k in keys]), np.array(least))
                    left.append(all_keys[met])
                assert len(np.intersect1d(*left)), (size, other)


def test_lone_pairs_are_linked(spark):
    import random

    rng, rows = random.Random(6), {}
    for i, size in enumerate(range(100, 260, 2)):
        # One changed stretch in the middle: nearly as different as a link allows.
        words = [f"{rng.getrandbits(40):x}" for _ in range(size)]
        changed = [f"{rng.getrandbits(40):x}" for _ in range((size - 4) // 9 - 4)]
        rows[2 * i], rows[2 * i + 1] = " ".join(words), " ".join(words[: size // 2] + changed + words[size // 2 + len(changed) :])
    got = {r.doc_id: r.component_id for r in similar_components(documents(spark, rows), 5, 80).collect()}
    assert got == {i: i - i % 2 for i in rows}


def test_components_of_chains_and_stars(spark):
    links = [(i + 1, i) for i in range(50)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (130, 129)]
    got = dict(components(spark.createDataFrame(links, "x long, y long")).collect())
    assert {got[i] for i in range(51)} == {0} and {got[i] for i in range(100, 130)} == {100} and got[130] == 100


def test_quality_counts(spark):
    got = {r.doc_id: r for r in judge_quality(documents(spark)).collect()}
    for i, text in texts().items():
        text = text or ""
        w = re.findall(WORD, text)
        times = Counter(zip(w, w[1:], w[2:]))
        repeated = {k + j for k in range(len(w) - 2) if times[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        failed = len(w) < 50 or 100 * len(repeated) > 50 * len(w)
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert tuple(got[i])[1:7] == want, i
        assert not (failed and got[i].kept)
    assert got[5].kept and not got[20].kept
    good = good_documents(documents(spark))
    assert good.columns == documents(spark).columns
    assert {r.doc_id for r in good.collect()} == {i for i, r in got.items() if r.kept}


def test_encoded_data_goes_and_prose_stays(spark):
    # The encoded data is random bytes, made up for the test.
    noise = np.random.default_rng(8)
    packer = zstandard.ZstdCompressor(3)
    encoded = {n: base64.encodebytes(noise.bytes(n)) for n in (900, 1500, 3000, 7500, 75_000)}
    assert not any(compression_verdict(packer, t)[2] for t in encoded.values())
    for name, text in PROSE.items():
        plain = " ".join(text.split()).encode()
        assert len(plain) > 1024 and compression_verdict(packer, plain)[2], name
    rows = {1: encoded[7500].decode(), 2: PROSE["english"], 3: PROSE["russian"]}
    got = {r.doc_id: (r.base_failed, r.kept) for r in judge_quality(documents(spark, rows)).collect()}
    assert got == {1: (False, False), 2: (False, True), 3: (False, True)}


@pytest.mark.parametrize("at_once", [5000, 3])
def test_benchmark_items_are_found(spark, monkeypatch, at_once):
    """With few items at once the documents are searched several times."""
    import random

    monkeypatch.setattr(decontaminate, "ITEMS_AT_ONCE", at_once)

    rng = random.Random(9)
    items = {k: prose(rng, n) for k, n in enumerate([5, 9, 13, 16, 24, 40, 55, 120])}
    rows = {1: None, 2: ""}
    for k, words in items.items():
        for shift in range(7):
            text = words.copy()
            if len(words) >= 55:
                text[len(text) // 2 + shift] = "typo"
            rows[100 * (k + 1) + shift] = " ".join(prose(rng, 30 + shift)) + ". " + ", ".join(text).title() + " " + " ".join(prose(rng, 20))
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()] + [(90, None), (91, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(documents(spark, rows), benchmark).collect()}
    assert found == {(100 * (k + 1) + s, k) for k in items for s in range(7)}
    assert {r.doc_id for r in without_leaks(documents(spark, rows), benchmark).collect()} == {1, 2}
    assert find_leaks(documents(spark, rows), benchmark.limit(0)).collect() == []


def test_mix_meets_targets(spark):
    rows = mix_sources(documents(spark)).collect()
    source = {r.doc_id: r.source for r in documents(spark).collect()}
    total = sum(r["size"] for r in rows)
    assert len(rows) == len(texts()) and all(r.taken <= REPEATS * r["size"] for r in rows)
    targets = {source[r.doc_id]: r.target for r in rows}
    for name, target in targets.items():
        own = [r for r in rows if source[r.doc_id] == name]
        assert abs(sum(r.taken for r in own) - target) <= 1 and target <= REPEATS * own[0].source_size + 1e-6
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    first = [r.positions[0] for r in rows if r.positions]
    assert first == sorted(first) and 0 <= first[0] and first[-1] <= 1
    assert [tuple(r) for r in mix_sources(documents(spark)).collect()] == [tuple(r) for r in rows]
    assert mix_sources(documents(spark, {1: None, 2: ""})).agg(F.sum("taken")).first()[0] == 0


def test_license_expressions_and_notices(spark):
    assert evaluate("MIT OR GPL-3.0-only AND CC-BY-NC-4.0") == ({"mit", "gpl", "cc-by-nc"}, 1.0)
    assert evaluate("(MIT OR GPL-3.0-only) AND CC-BY-NC-4.0") == ({"mit", "gpl", "cc-by-nc"}, 0.2)
    assert evaluate("GPL-2.0-only WITH Classpath-exception-2.0") == ({"gpl"}, 0.5)
    assert evaluate("MIT and more") == ({"mit"}, 1.0) and evaluate("( OR )")[0] == set()
    rows = {1: None, 2: "Under the MIT-License. CC BY-NC! cc by nc", 3: "/* SPDX-License-Identifier: Apache-2.0 OR MIT */", 4: "under the mit licenses"}
    got = {r.doc_id: tuple(r)[1:] for r in scan_licenses(documents(spark, rows)).collect()}
    assert got[1] == (0, 0, None, None, "", "", 0.0)
    assert got[2] == (10, 3, 0, 7, "cc-by-nc,mit", "cc-by-nc,mit", 0.2)
    assert got[3][1:] == (0, None, None, "", "apache-2,mit", 1.0) and got[4][1] == 0


def test_license_places_in_a_long_text(spark):
    text = "cc by nc, under the MIT license " * 60_000
    row = scan_licenses(documents(spark, {1: text})).first()
    assert (row.n_words, row.n_base, row.first_word, row.last_word) == (420_000, 120_000, 0, 419_996)


def test_url_rules_and_reputation(spark):
    pages = [(i, f"http://good.example.com/{i}", 1) for i in range(60)] + [(100 + i, f"http://bad.example.net/{i}", 0) for i in range(60)]
    pages += [(200, None, None), (201, "no scheme", None), (202, "HTTP://A.Example.ORG/en/1?x", None), (203, "http://example.org", None), (204, "http://notexample.org/en/", 1)]
    rules = [("org/", "allow"), ("example.org/en/", "block")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(spark.createDataFrame(pages, "page_id long, url string, good int"), rules).collect()}
    assert len(got) == len(pages) and got[0][3] == "allow" and got[100][3] == "block"
    assert got[200][:3] == got[201][:3] == ("", "", None)
    assert got[202] == ("a.example.org", "/en/1", "example.org/en/", "block")
    assert got[203][:3] == ("example.org", "", None) and got[204][2:] == ("org/", "allow")


def test_url_verdicts_follow_the_fixed_rules(spark, tmp_path):
    # Made-up pages, one for each rule.
    want = {"example.org/de/1": ("org/", "allow"), "a.example.org/es/1": ("example.org/es/", "block"), "example.org/en/12": ("example.org/en/1", "block"), "x.com/fr/1": ("com/fr/", "allow"), "x.com/de/1": ("com/de/", "block"), "example.org/en/2": ("org/", "allow")}
    spark.createDataFrame(list(enumerate(f"https://{u}" for u in want)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert {r.host + r.path: (r.rule, r.verdict) for r in url_verdicts(spark, str(tmp_path)).collect()} == want


def test_toxicity_on_texts_never_seen(spark):
    import random

    rng = random.Random(2)
    vocabulary = prose(rng, 400)
    # "zorg" and "blat" are made-up insults.
    rows, labels = {0: None, 1: ""}, [(0, None)]
    for i in range(2, 1200):
        words = rng.choices(vocabulary, k=rng.randint(5, 80))
        if i % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(["Zorg,", "blat"])
        rows[i] = " ".join(words)
        labels.append((i, int(i % 4 == 0)))
    scored = score_toxicity(documents(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int"), F.col("doc_id") % 3 != 1)
    got = {r.doc_id: r for r in scored.collect()}
    held = [i for i in range(2, 1200) if i % 3 == 1]
    assert np.mean([got[i].predicted == (i % 4 == 0) for i in held]) > 0.95
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values()) and got[0].score == got[1].score


def test_toxicity_learns_from_every_labelled_text(spark):
    docs = spark.range(9000).selectExpr("id as doc_id", "concat('word', id) as text", "'en' as lang")
    labels = spark.range(9000).selectExpr("id as doc_id", "cast(id % 2 as int) as toxic")
    learnt = labelled_texts(docs, labels, F.col("doc_id") % 10 != 1)
    assert learnt.selectExpr("sum(size(sizes))", "sum(aggregate(toxic, 0, (a, x) -> a + x))").first()[:] == (8100, 3600)
