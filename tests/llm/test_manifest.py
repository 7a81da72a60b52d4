"""The manifest against trees built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from nimbus.llm import manifest
from nimbus.llm.manifest import digest, prove_rows
from tests.llm.texts import texts

SCHEMA = "doc_id long, text string, lang string, n_chars int, tree string, place string, leaf string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root, and each leaf's way up as (left, right) siblings."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, way in enumerate(ways):
            i = at[k]
            way.append((nodes[i - 1] if i % 2 else "", "" if i % 2 or i + 1 == len(nodes) else nodes[i + 1]))
            at[k] = i // 2
        nodes = [h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], ways


def plain(rows):
    def leaf(*values):
        return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])

    groups = {}
    for i, text, lang, n in rows:
        groups.setdefault(lang, []).append((i is not None, i or 0, leaf(i, lang, n, text), leaf(i, lang, None if n is None else n + (i or 0) % 2, text)))
    order = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: tree([r[2] for r in sorted(groups[x])]) for x in order}
    root, tops = tree([trees[x][0] for x in order])
    out = []
    for lang, top in zip(order, tops, strict=True):
        subroot, ways = trees[lang]
        for (known, i, own, changed), way in zip(sorted(groups[lang]), ways, strict=True):
            folded = changed
            for left, right in way + top:
                folded = h(left, folded, right)
            out.append((i if known else None, own, subroot, root, h(*[a + b for a, b in way + top]), folded, folded == root))
    return sorted(out, key=str)


def made_up():
    rows = [(i, t, ("en", None, "é", "")[i % 4], None if i % 5 == 0 else len(t or "")) for i, t in texts().items()]
    return rows + [(i, f"text {i}", "de", i) for i in range(300)] + [(7, "same", "de", 4)] * 3 + [(None, None, "de", None), (9, "alone", "zz", 1)]


@pytest.mark.parametrize("span", [8, 2])
def test_proofs_match_plain_trees(spark, monkeypatch, span):
    """With a span of two levels the climb takes more steps."""
    monkeypatch.setattr(manifest, "SPAN", span)
    rows = made_up()
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA).repartition(7)
    changed = digest("doc_id", "lang", F.col("n_chars") + F.coalesce(F.pmod("doc_id", F.lit(2)), F.lit(0)), "text")
    got = prove_rows(docs, digest("doc_id", "lang", "n_chars", "text"), claimed=changed)
    assert sorted(map(tuple, got.collect()), key=str) == plain(rows)


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, "a", None, 1, "", "", "")], SCHEMA)
    row = prove_rows(one, digest("doc_id")).first()
    assert (row.leaf, row.root, row.proof_sha256, row.verified) == (h("1:1"), h("1:1"), h(), True)
    assert prove_rows(one.limit(0), digest("doc_id")).count() == 0
