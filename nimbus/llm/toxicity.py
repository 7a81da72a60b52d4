"""Toxicity: a small convolutional text classifier, trained on all labelled texts and applied to whole texts.

Words are hashed to embeddings; filters one, two and three words wide slide over the text; each filter's highest value
anywhere in it feeds a logistic output, so one insult counts in a text of any length. The labelled texts are dealt over tasks.
In each epoch every task goes on from the common model with its own texts, and a value of the next model is the mean over the
tasks that changed it. The output is scaled so that 0.7 is the best threshold over all training languages, and each language
gets its own threshold for the verdict by language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.llm.exchange import batch, one_by_one, saved
from nimbus.llm.words import FOLDED_CODES, PUNCTUATION, slices, split_words

#: Texts of the rarer class that a task should have at least, and tasks at most: each sends its changes of the model.
TASK_TEXTS, TASKS = 200, 256
#: Labelled texts that are packed in one row, and rows of the model that are added up together.
PACK, SLAB = 1000, 1 << 13
BUCKETS, WIDTH, FILTERS, SPANS = 1 << 17, 8, 8, (1, 2, 3)
THRESHOLD = 0.7
EPOCHS, BATCH, RATE = 6, 50, 0.05


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    _, w = split_words(texts, FOLDED_CODES, PUNCTUATION)
    return (w.hashes % np.uint64(BUCKETS)).astype(np.int32), w.bounds


@dataclass
class Classifier:
    """Word embeddings, filters by width, and the logistic output with its scaling."""

    words: np.ndarray
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    offset: float = 0.0
    threshold: float = 0.0
    scale: float = 1.0
    by_language: dict[str | None, float] = field(default_factory=dict)

    def pooled(self, tokens: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each text's highest value of every filter, and the word where it begins (-1: text too short)."""
        n = len(bounds) - 1
        top, where = np.zeros((n, len(self.bias)), np.float32), np.full((n, len(self.bias)), -1)
        known = self.words[tokens]
        for k, span in enumerate(SPANS):
            # A last row that no text owns lets short texts be skipped.
            value = sum(known[j : len(tokens) - span + 1 + j] @ self.filters[span][j] for j in range(span)) if len(tokens) >= span else np.zeros((0, FILTERS), np.float32)
            own = slice(k * FILTERS, (k + 1) * FILTERS)
            for d in np.flatnonzero(np.diff(bounds) >= span):
                part = value[bounds[d] : bounds[d + 1] - span + 1]
                at = part.argmax(axis=0)
                top[d, own], where[d, own] = part[at, np.arange(FILTERS)], at + bounds[d]
        return top, where

    def logits(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        top, where = self.pooled(tokens, bounds)
        return np.where(where >= 0, np.maximum(top + self.bias, 0), 0) @ self.output + self.offset

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """From 0 to 1; 0.7 stands for the threshold found in training."""
        scaled = (self.logits(*_tokens(texts)) - self.threshold) * self.scale + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(scaled, -30, 30)))


def _best_threshold(values: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> float:
    """The middle of the gap that gives the highest F1."""
    order = np.argsort(-values, kind="stable")
    hits, flagged = np.cumsum((toxic * weight)[order]), np.cumsum(weight[order])
    f1 = 2 * hits / (flagged + (toxic * weight).sum())
    v = values[order]
    f1[:-1][v[:-1] == v[1:]] = -1
    best = int(np.argmax(f1))
    return float(v[best] + (v[best + 1] if best + 1 < len(v) else v[best] - 1)) / 2


def _to_matrix(model: Classifier) -> np.ndarray:
    """All trained values in rows of WIDTH, the words' first."""
    rest = np.concatenate([*(model.filters[s].ravel() for s in SPANS), model.bias, model.output, [model.offset]])
    return np.concatenate([model.words, np.pad(rest, (0, -len(rest) % WIDTH)).reshape(-1, WIDTH)]).astype(np.float32)


def _from_matrix(matrix: np.ndarray) -> Classifier:
    size = FILTERS * len(SPANS)
    *filters, bias, output, rest = np.split(matrix[BUCKETS:].ravel().copy(), np.cumsum([s * WIDTH * FILTERS for s in SPANS] + [size, size]))
    return Classifier(matrix[:BUCKETS].copy(), {s: f.reshape(s, WIDTH, FILTERS) for s, f in zip(SPANS, filters, strict=True)}, bias, output, float(rest[0]))


@dataclass
class _Lesson:
    """Labelled texts of one row. Those held out only help to find the thresholds."""

    part: int
    tokens: np.ndarray
    bounds: np.ndarray
    toxic: np.ndarray
    held: np.ndarray
    languages: list[str | None]


def _lessons(batches: Iterator[pa.RecordBatch]) -> Iterator[_Lesson]:
    for r in one_by_one(batches):
        bounds = np.cumsum([0, *r["sizes"]])
        yield _Lesson(r["part"], np.frombuffer(r["tokens"], np.int32), bounds, np.array(r["toxic"], np.int64), np.array(r["held"], bool), r["lang"])


def labelled_texts(docs: DataFrame, labels: DataFrame, usable: Column) -> DataFrame:
    """Every labelled text that usable allows, as word numbers, about PACK texts a row and dealt over the tasks that train."""
    known = labels.where("toxic is not null").where(usable).select("doc_id", "toxic")
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    tasks = min(max(min(counts.get(0, 0), counts.get(1, 0)) // TASK_TEXTS, 1), TASKS)
    parts = max(4 * tasks, sum(counts.values()) // PACK)

    def tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for start, end, texts in slices(rows):
                tokens, bounds = _tokens(texts)
                own = [tokens[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield batch({"doc_id": (rows.column(0)[start:end], pa.int64()), "lang": (rows.column(2)[start:end], pa.string()), "tokens": (own, pa.binary())})

    def packed(words: pa.Table, marks: pa.Table) -> pa.Table:
        c = words.join(marks.drop(["part"]), "doc_id", join_type="inner").sort_by("doc_id").to_pydict()
        return pa.Table.from_batches([batch({
            "part": ((words if len(words) else marks)["part"][:1].to_pylist(), pa.int32()), "tokens": ([b"".join(c["tokens"])], pa.binary()), "sizes": ([[len(t) // 4 for t in c["tokens"]]], pa.list_(pa.int32())),
            "toxic": ([c["toxic"]], pa.list_(pa.int32())), "held": ([c["held"]], pa.list_(pa.bool_())), "lang": ([c["lang"]], pa.list_(pa.string())),
        })])

    words = docs.select("doc_id", "text", "lang").where(usable).mapInArrow(tokenised, "doc_id long, lang string, tokens binary")
    held = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0
    marks = known.select("doc_id", F.col("toxic").cast("int").alias("toxic"), held.alias("held"))
    # Texts and labels meet where the texts are packed, so the texts move once.
    dealt = [df.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")).repartition(tasks, "part").groupBy("part") for df in (words, marks)]
    schema = "part int, tokens binary, sizes array<int>, toxic array<int>, held array<boolean>, lang array<string>"
    return saved(dealt[0].cogroup(dealt[1]).applyInArrow(packed, schema))


def _summed(texts: DataFrame, shape: tuple[int, int], work: Callable[[Iterator[_Lesson]], np.ndarray]) -> np.ndarray:
    """The sum of what work makes of each task's texts, always added in the same order. Tasks send only rows that aren't zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, task = work(_lessons(batches)), TaskContext.get().partitionId()
        for slab in range(0, shape[0], SLAB):
            at = np.flatnonzero(made[slab : slab + SLAB].any(axis=1))
            if len(at):
                yield batch({"slab": ([slab], pa.int32()), "task": ([task], pa.int32()), "at": ([at.astype(np.int32).tobytes()], pa.binary()), "change": ([made[slab + at].astype(np.float32).tobytes()], pa.binary())})

    def add(group: pa.Table) -> pa.Table:
        total = np.zeros((SLAB, shape[1]))
        for r in group.sort_by("task").to_pylist():
            total[np.frombuffer(r["at"], np.int32)] += np.frombuffer(r["change"], np.float32).reshape(-1, shape[1])
        return pa.Table.from_batches([batch({"slab": (group["slab"][:1].to_pylist(), pa.int32()), "total": ([total.astype(np.float32).tobytes()], pa.binary())})])

    out = np.zeros((shape[0] + SLAB, shape[1]), np.float32)
    # As large as the model, whatever the number of texts.
    for r in texts.mapInArrow(run, "slab int, task int, at binary, change binary").groupBy("slab").applyInArrow(add, "slab int, total binary").collect():
        out[r.slab : r.slab + SLAB] = np.frombuffer(r.total, np.float32).reshape(-1, shape[1])
    return out[: shape[0]]


def _seen(lessons: Iterator[_Lesson]) -> np.ndarray:
    """In how many texts of each class a word stands, and in a last row the number of texts."""
    out = np.zeros((BUCKETS + 1, 2))
    for x in lessons:
        for d in np.flatnonzero(~x.held):
            out[np.unique(x.tokens[x.bounds[d] : x.bounds[d + 1]]), x.toxic[d]] += 1
            out[BUCKETS, x.toxic[d]] += 1
    return out


def _epoch(start: np.ndarray, epoch: int) -> Callable[[Iterator[_Lesson]], np.ndarray]:
    """One pass over a task's texts: the changes of the model's rows, and in a last column which changed."""

    def work(lessons: Iterator[_Lesson]) -> np.ndarray:
        model = _from_matrix(start)
        for x in lessons:
            rng = np.random.default_rng((epoch, x.part))
            classes = [rng.permutation(np.flatnonzero(~x.held & (x.toxic == k))) for k in (0, 1)]
            # Each step sees as many texts of either class; those of the rarer one come again.
            most = max(map(len, classes))
            steps = [np.array_split(np.resize(c, most), -(-2 * most // BATCH)) for c in classes if len(c)]
            for chosen in map(np.concatenate, zip(*steps, strict=True)):
                _step(model, [x.tokens[x.bounds[d] : x.bounds[d + 1]] for d in chosen], x.toxic[chosen], RATE / (1 + epoch))
        change = _to_matrix(model) - start
        return np.column_stack([change, change.any(axis=1)])

    return work


def _judge(texts: DataFrame, model: Classifier) -> list[tuple[float, int, bool, str | None, int]]:
    """How many labelled texts of each class and language have an output, to a 32nd: a few hundred values for each language."""
    schema = "value double, toxic int, held boolean, lang string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in _lessons(batches):
            value = np.round(model.logits(x.tokens, x.bounds).astype(np.float64) * 32) / 32
            yield batch({"value": (value, pa.float64()), "toxic": (x.toxic, pa.int32()), "held": (x.held, pa.bool_()), "lang": (x.languages, pa.string())})

    columns = ["value", "toxic", "held", "lang"]
    return [tuple(r) for r in texts.mapInArrow(run, schema).groupBy(*columns).count().orderBy(*columns).collect()]


def train(texts: DataFrame, seed: int = 7) -> Classifier:
    """Fit the classifier to all labelled_texts. With texts of one class only, words have no more than their evidence."""
    rng = np.random.default_rng(seed)
    # The first embedding value starts as the word's evidence: how much more often it stands in toxic texts. Two
    # imagined texts of each class keep rare words near zero.
    seen = _summed(texts, (BUCKETS + 1, 2), _seen)
    clean, toxic = seen[BUCKETS]
    words = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    words[:, 0] = np.log(seen[:BUCKETS, 1] + 2) - np.log(seen[:BUCKETS, 0] * toxic / max(1, clean) + 2)
    filters = {s: rng.normal(0, 0.1, (s, WIDTH, FILTERS)).astype(np.float32) for s in SPANS}
    for span in SPANS:
        filters[span][:, 0, : FILTERS // 2] += 1 / span
    size = FILTERS * len(SPANS)
    model = Classifier(words, filters, np.full(size, -0.5, np.float32), np.full(size, 0.1, np.float32), -1.0)
    if clean and toxic:
        matrix = _to_matrix(model)
        for epoch in range(EPOCHS):
            changes = _summed(texts, (len(matrix), WIDTH + 1), _epoch(matrix, epoch))
            matrix = matrix + changes[:, :WIDTH] / np.maximum(changes[:, WIDTH:], 1)
        model = _from_matrix(matrix)
        _set_thresholds(model, _judge(texts, model))
    return model


def _set_thresholds(model: Classifier, found: list[tuple[float, int, bool, str | None, int]]) -> None:
    values, toxic, held, weight = (np.array([r[k] for r in found]) for k in (0, 1, 2, 4))
    judged = held if 0 < toxic[held].sum() < held.sum() else np.ones(len(found), bool)
    model.threshold = _best_threshold(values[judged], toxic[judged], weight[judged])
    model.scale = 1 / max(float(np.sqrt(np.cov(values, fweights=weight, ddof=0))), 1e-3)
    spoken = np.array([r[3] or "" for r in found])
    for name in {r[3] for r in found}:
        own = judged & (spoken == (name or ""))
        # A language with few examples of either class keeps the common threshold.
        enough = min((toxic * weight)[own].sum(), ((1 - toxic) * weight)[own].sum()) >= 20
        best = _best_threshold(values[own], toxic[own], weight[own]) if enough else model.threshold
        model.by_language[name] = float(1 / (1 + np.exp(-((best - model.threshold) * model.scale + np.log(THRESHOLD / (1 - THRESHOLD))))))


def _step(model: Classifier, docs: list[np.ndarray], toxic: np.ndarray, rate: float) -> None:
    """One step of gradient descent. Only the words at a filter's highest value learn from it."""
    tokens, bounds = np.concatenate(docs), np.cumsum([0] + [len(d) for d in docs])
    top, where = model.pooled(tokens, bounds)
    active = (where >= 0) & (top + model.bias > 0)
    hidden = np.where(active, top + model.bias, 0)
    chance = 1 / (1 + np.exp(-(hidden @ model.output + model.offset)))
    error = ((chance - toxic) / len(docs)).astype(np.float32)
    back = error[:, None] * model.output * active
    model.output -= rate * 10 * (hidden.T @ error)
    model.offset -= rate * 10 * float(error.sum())
    model.bias -= rate * 10 * back.sum(axis=0)
    for k, span in enumerate(SPANS):
        d, f = np.nonzero(active[:, k * FILTERS : (k + 1) * FILTERS])
        value, at = back[d, f + k * FILTERS], where[d, f + k * FILTERS]
        for j in range(span):
            seen = tokens[at + j]
            change = value[:, None] * model.filters[span][j][:, f].T
            slope = np.zeros((FILTERS, WIDTH), np.float32)
            np.add.at(slope, f, value[:, None] * model.words[seen])
            np.add.at(model.words, seen, -rate * 10 * change)
            model.filters[span][j] -= rate * slope.T


def score_toxicity(docs: DataFrame, labels: DataFrame, usable: Column) -> DataFrame:
    """Learn from the labelled documents that usable (a condition on doc_id) allows, and score all of them.

    docs needs doc_id, text and lang, labels doc_id and toxic (1, 0 or null). Only the text enters a score. Returns doc_id,
    score (0 to 1), predicted (1 from a score of 0.7), and flagged, the verdict by the threshold of the document's
    language. Null and empty texts get the score of a text without any word.
    """
    model = train(labelled_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")), labels, usable))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for start, end, texts in slices(rows):
                score = model.scores(texts)
                own = [model.by_language.get(x, THRESHOLD) for x in rows.column(2)[start:end].to_pylist()]
                yield batch({"doc_id": (rows.column(0)[start:end], pa.int64()), "score": (score, pa.float64()), "predicted": ((score >= THRESHOLD).astype(np.int32), pa.int32()), "flagged": (score >= np.array(own), pa.bool_())})

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text", "cast(lang as string) lang").mapInArrow(run, "doc_id long, score double, predicted int, flagged boolean")
