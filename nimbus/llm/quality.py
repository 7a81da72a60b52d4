"""Quality rules: how far a text compresses tells repetition and noise from prose.

A whole text and each of its fixed chunks are compressed with zstandard. Text that shrinks to far less than
prose of its length is repetitive; text that hardly shrinks is noise, encoded data or a mix of everything.
Short texts compress less, so each length has limits of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from nimbus.llm.exchange import batch
from nimbus.llm.words import mix, rolling, slices, split_words

#: Texts up to so many bytes keep a compressed share between these limits; prose lies well inside.
BANDS = [(256, 0.42, 0.98), (512, 0.36, 0.92), (1024, 0.32, 0.86), (4096, 0.28, 0.82), (16384, 0.25, 0.80), (float("inf"), 0.20, 0.80)]
#: The upper limit of longer texts in ASCII: base64 never gets under 0.74, and prose in Latin letters stays under 0.6. Chinese
#: prose can shrink as little as base64, so a text counts as ASCII only if at most a tenth of its bytes is anything else.
ASCII_FROM, ASCII_HIGH, OTHER_BYTES = 1024, 0.70, 0.1
_ASCII = bytes(range(128))
CHUNK_BYTES = 2048
#: A text is rejected when more than this share of its chunks lies outside the limits.
BAD_CHUNKS = 0.25
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_SCHEMA = """doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, ratio double, bad_chunks double"""


def _repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


def _within(packer: zstandard.ZstdCompressor, text: bytes) -> tuple[float, bool]:
    ratio = len(packer.compress(text)) / len(text)
    low, high = next((low, high) for size, low, high in BANDS if len(text) <= size)
    if len(text) > ASCII_FROM and ratio > ASCII_HIGH and len(text.translate(None, _ASCII)) <= OTHER_BYTES * len(text):
        high = ASCII_HIGH
    return ratio, low <= ratio <= high


def compression_verdict(packer: zstandard.ZstdCompressor, text: bytes) -> tuple[float, float, bool]:
    """The compressed share of the whole text, the share of its chunks outside their limits, and whether it passes."""
    if not text:
        return 0.0, 0.0, False
    ratio, fine = _within(packer, text)
    # A last piece of less than half a chunk belongs to the chunk before it.
    starts = range(0, max(1, len(text) - CHUNK_BYTES // 2), CHUNK_BYTES)
    ends = [*starts[1:], len(text)]
    bad = sum(not _within(packer, text[a:b])[1] for a, b in zip(starts, ends, strict=True)) / len(starts)
    return ratio, bad, fine and bad <= BAD_CHUNKS


def _judge(ids: pa.Array, texts: list[bytes], packer: zstandard.ZstdCompressor) -> pa.RecordBatch:
    joined, w = split_words(texts)
    data = np.frombuffer(joined, np.uint8)
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    in_words = np.concatenate([[0], np.cumsum(letters[w.ends] - letters[w.starts])])
    symbols = np.concatenate([[0], np.cumsum(_SYMBOLS[data])])
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
    at, document = w.whole(3), w.document()
    _, group, times = np.unique(rolling(w.hashes, 3)[at] ^ mix(document[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    again = np.zeros(len(w.hashes) + 3, bool)
    for k in range(3):
        again[at[times[group] > 1] + k] = True
    repeated = np.bincount(document[again[: len(document)]], minlength=len(texts))
    n_words = np.diff(w.bounds)
    base_failed = (n_words < 50) | (100 * repeated > 50 * n_words)
    verdicts = [compression_verdict(packer, t) for t in texts]
    return batch({
        "doc_id": (ids, pa.int64()), "n_words": (n_words, pa.int64()), "word_chars": (np.diff(in_words[w.bounds]), pa.int64()),
        "n_symbols": (symbols[offsets[1:] - 1] - symbols[offsets[:-1]], pa.int64()),
        "n_dup_lines": ([_repeated_lines(t) for t in texts], pa.int64()), "n_repeat_words": (repeated, pa.int64()),
        "base_failed": (base_failed, pa.bool_()), "kept": ([bool(v[2] and not b) for v, b in zip(verdicts, base_failed, strict=True)], pa.bool_()),
        "ratio": ([v[0] for v in verdicts], pa.float64()), "bad_chunks": ([v[1] for v in verdicts], pa.float64()),
    })


def judge_quality(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of every whole text, and whether it is worth keeping.

    docs needs doc_id and text; other columns are ignored. Words are runs of characters other than ASCII white
    space. n_dup_lines counts lines with a word that equal an earlier line, n_repeat_words the words inside
    three-word windows that occur at least twice in the text. base_failed: under 50 words, or more than half of
    them repeated. kept needs that and compression within the limits.

    One row per input row. A null text counts as empty, has no words and is not kept; nulls in doc_id stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(3)
        for rows in batches:
            for start, end, texts in slices(rows):
                yield _judge(rows.column(0)[start:end], texts, packer)

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(run, _SCHEMA)


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of docs, all columns included, that judge_quality would keep."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(3)
        for rows in batches:
            for start, end, texts in slices(rows):
                part = rows.slice(start, end - start)
                yield part.filter(_judge(pa.nulls(len(texts), pa.int64()), texts, packer).column("kept"))

    return docs.mapInArrow(run, docs.schema)
