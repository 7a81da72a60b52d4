"""The corpus pipeline's stages on rows that share an id or have none."""

import random
from collections import Counter

import pytest

import corpus_pipeline as corpus
from tests.llm.texts import COLUMNS, prose


def _rows(spark, pairs, parts):
    data = [(i, t, "en", "s", len(t), "x", None, 1, "y") for i, t in pairs]
    return spark.createDataFrame(data, COLUMNS).repartition(parts)


def _pairs(docs):
    return Counter((r.doc_id, r.text) for r in docs.collect())


@pytest.mark.parametrize("parts", [1, 4])
def test_one_of_a_repeated_row_stays(spark, parts):
    rng = random.Random(11)
    a, b, c = (" ".join(prose(rng, 80)) for _ in range(3))
    # b and c are different texts with one id.
    docs = _rows(spark, [(1, a), (1, a), (2, b), (2, c)], parts)
    want = Counter([(1, a), (2, b), (2, c)])
    for stage in (corpus.near_copies, corpus.repeated_passages):
        out = stage(spark, docs, "")
        assert out.columns == docs.columns and _pairs(out) == want, stage.__name__
    mixed = corpus.source_mix(spark, docs, "").collect()
    assert corpus.source_mix(spark, docs, "").collect() == mixed
    assert all(r.taken <= 2 * 80 for r in mixed) and len({r.position for r in mixed}) == len(mixed)


def test_documents_without_an_id_stay(spark):
    rng = random.Random(12)
    a, b, c = (" ".join(prose(rng, 80)) for _ in range(3))
    for pairs, want in (
        ([(1, a), (None, b)], [(1, a), (None, b)]),
        # The copy without an id comes last, so it goes.
        ([(None, a), (1, a), (None, b), (None, c)], [(1, a), (None, b), (None, c)]),
    ):
        docs = _rows(spark, pairs, 2)
        for stage in (corpus.near_copies, corpus.repeated_passages):
            assert _pairs(stage(spark, docs, "")) == Counter(want), stage.__name__
        mixed = corpus.source_mix(spark, docs, "")
        assert set(_pairs(mixed)) == set(pairs) and mixed.columns == [*docs.columns, "taken", "position"]
