"""Licence scan: notice phrases and identifier tags, found in one pass, and what the tags' expressions allow."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from nimbus.llm.exchange import batch
from nimbus.llm.words import slices

#: Notices that every scan looks for, as words in a row.
BASE = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Further notices.
NOTICES = {
    "gnu general public license": "gpl", "gnu lesser general public license": "lgpl", "gnu affero general public license": "agpl",
    "mozilla public license": "mpl", "bsd license": "bsd", "bsd 3 clause": "bsd", "bsd 2 clause": "bsd", "isc license": "isc",
    "cc by sa": "cc-by-sa", "cc by nd": "cc-by-nd", "cc0": "cc0", "all rights reserved": "proprietary",
}
#: How freely text under a licence can be used, from 0 to 1; other licences count as UNKNOWN.
FREEDOM = {
    "cc0": 1.0, "mit": 1.0, "isc": 1.0, "bsd": 1.0, "apache-2": 1.0, "cc-by": 0.9, "mpl": 0.7, "lgpl": 0.6, "cc-by-sa": 0.6,
    "gpl": 0.5, "agpl": 0.4, "cc-by-nd": 0.2, "cc-by-nc": 0.2, "proprietary": 0.0,
}
UNKNOWN = 0.3
_TAG = "spdx license identifier"
_TAG_TEXT = re.compile(rb"spdx-license-identifier\s*:?[ \t]*([^\r\n]*)", re.I)
_TOKEN = re.compile(r"\(|\)|[A-Za-z0-9.+:-]+")
_RANK = {"or": 1, "and": 2, "with": 3}
_KEPT = [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]
#: A-Z lower-cased; every ASCII character that is no letter or digit becomes a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b in _KEPT else 32 for b in range(256))


def label(identifier: str) -> str:
    """A licence identifier's family, where it has one here: GPL-3.0-only is gpl."""
    name = identifier.lower()
    return next((f for f in sorted(FREEDOM, key=len, reverse=True) if name == f or name.startswith((f + "-", f + "."))), name)


def evaluate(expression: str) -> tuple[set[str], float]:
    """The licences of an expression and how freely it lets the text be used.

    "and" binds all terms, so the least free counts; "or" lets the user choose the freest; "with" adds an exception
    to a licence and changes nothing here. Two stacks order the operators by rank. What can't be read as an
    expression ends it: "MIT and more" is MIT.
    """
    values: list[float] = []
    waiting: list[str] = []
    names: set[str] = set()
    wants_value = True

    def apply() -> None:
        kind, right = waiting.pop(), values.pop()
        values[-1] = max(values[-1], right) if kind == "or" else min(values[-1], right) if kind == "and" else values[-1]

    for token in _TOKEN.findall(expression):
        word = token.lower()
        if wants_value and token == "(":
            waiting.append(token)
        elif wants_value and word not in _RANK and (label(token) in FREEDOM or re.search(r"[A-Za-z].*[0-9-]", token)):
            if not (waiting and waiting[-1] == "with"):
                names.add(label(token))
            values.append(FREEDOM.get(label(token), UNKNOWN))
            wants_value = False
        elif not wants_value and word in _RANK:
            while waiting and _RANK.get(waiting[-1], 0) >= _RANK[word]:
                apply()
            waiting.append(word)
            wants_value = True
        elif not wants_value and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
    while waiting:
        if waiting[-1] == "(" or len(values) < 2:
            waiting.pop()
        else:
            apply()
    return names, values[0] if values else UNKNOWN


def automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, name in [*BASE.items(), *NOTICES.items(), (_TAG, _TAG)]:
        found.add_word(f" {phrase} ", (phrase, name))
    found.make_automaton()
    return found


def scan_text(search: ahocorasick.Automaton, text: bytes) -> tuple:
    """Words, base places, first and last base word, base labels, all labels, score."""
    words = text.translate(_FOLD).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    places, base, labels, grades = [], set(), set(), []
    tagged = False
    at = number = 0
    for end, (phrase, name) in search.iter(line):
        if phrase in BASE:
            # Places come nearly in order, so only the words since the last one are counted.
            begin = end - len(phrase) - 1
            number += line.count(" ", at, begin) - line.count(" ", begin, at)
            at = begin
            places.append(number)
            base.add(name)
        if name == _TAG:
            tagged = True
        else:
            labels.add(name)
            grades.append(FREEDOM[name])
    for expression in _TAG_TEXT.findall(text) if tagged else []:
        names, grade = evaluate(expression.decode(errors="replace"))
        labels |= names
        grades += [grade] * bool(names)
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), min(grades, default=0.0)


_COLUMNS = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(), "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The licences that each whole text names.

    docs needs doc_id and text; other columns are ignored. Words are runs of ASCII letters and digits and
    of any other characters beyond ASCII, A-Z lower-cased. Returns, per row, n_words; the number of places with a base notice
    and the first and last word where one starts (null without any); base_labels and labels, distinct, sorted and joined
    by commas; and score: how freely the text may be used, by its strictest notice, 0 where it names none.
    A null or empty text has no words and names nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = automaton()
        for rows in batches:
            for start, end, texts in slices(rows):
                found = list(zip(*[scan_text(search, t) for t in texts], strict=True))
                yield batch({"doc_id": (rows.column(0)[start:end], pa.int64())} | {name: (list(found[k]), kind) for k, (name, kind) in enumerate(_COLUMNS.items())})

    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(run, schema)
