"""Vectorised tokenising and hashing of whole texts, shared by the operators on word and byte windows.

Texts are handled in slices of about a megabyte (a longer text forms a slice of its own), so
a task's memory follows the slice and not the partition. All hashes are 64-bit, the same on every machine
and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
#: Bytes of text that are hashed at a time.
BLOCK = 1 << 15
#: ASCII white space: space and the control characters from tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: The same and ASCII punctuation.
PUNCTUATION = SPACE | np.isin(np.arange(256), [b for b in range(33, 127) if not chr(b).isalnum()])
_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_STEP = _U(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
#: The same, but A-Z count as a-z.
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, factor in (("up", int(_STEP)), ("down", pow(int(_STEP), -1, 1 << 64))):
            steps = np.full(n, factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def rolling(values: np.ndarray, n: int) -> np.ndarray:
    """A hash of every n consecutive values; entry i covers values[i : i + n]."""
    if len(values) < n:
        return np.zeros(0, np.uint64)
    size, block, factor = 1, values, int(_BASE)
    out, covered, shift = None, 0, 1
    while True:
        if n & size:
            piece = block[covered:]
            out = piece if out is None else out[: len(piece)] + piece[: len(out)] * _U(shift)
            covered += size
            shift = shift * factor % (1 << 64)
        if covered == n:
            return mix(out[: len(values) - n + 1])
        block = block[:-size] + block[size:] * _U(factor)
        factor = factor * factor % (1 << 64)
        size *= 2


@dataclass
class Words:
    """The words of a slice of documents, in order."""

    starts: np.ndarray
    ends: np.ndarray
    #: Words from bounds[d] to bounds[d + 1] belong to document d.
    bounds: np.ndarray
    hashes: np.ndarray

    def document(self) -> np.ndarray:
        """Each word's document."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def whole(self, n: int) -> np.ndarray:
        """Where n words in a row belong to one document."""
        last = np.repeat(self.bounds[1:], np.diff(self.bounds)) - n
        at = np.arange(len(self.hashes))
        return np.flatnonzero(at <= last)


def split_words(texts: list[bytes], codes: np.ndarray = BYTE_CODES, gaps: np.ndarray = SPACE) -> tuple[bytes, Words]:
    """The texts joined by newlines, and their words: runs of bytes other than gaps (ASCII white space)."""
    joined = b"\n".join(texts)
    data, gap = np.frombuffer(joined, np.uint8), np.frombuffer(joined.translate(gaps.tobytes()), bool)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], gap, [True]])))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
    # Sums are made a block at a time: of all that has eight bytes for each byte of text, only they are held whole.
    up, down = powers_to(BLOCK)
    sums, far = np.zeros(len(data) + 1, np.uint64), np.ones(len(data) // BLOCK + 1, np.uint64)
    for k, at in enumerate(range(0, len(data), BLOCK)):
        part = codes[data[at : at + BLOCK]]
        part *= up[: len(part)] * _U(pow(int(_STEP), at, 1 << 64))
        own = sums[at + 1 : at + 1 + len(part)]
        np.cumsum(part, out=own)
        own += sums[at]
        far[k] = pow(int(_STEP), -at, 1 << 64)
    hashes = mix((sums[ends] - sums[starts]) * down[starts % BLOCK] * far[starts // BLOCK])
    return joined, Words(starts, ends, np.searchsorted(starts, offsets), hashes)


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, list[bytes]]]:
    """Runs of rows with about limit bytes of text: first row, end row and the texts as UTF-8 (null: empty)."""
    column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_binary())
    start = size = 0
    texts: list[bytes] = []
    for value in column:
        item = value.as_py() or b""
        if texts and size + len(item) > limit:
            yield start, start + len(texts), texts
            start, size, texts = start + len(texts), 0, []
        texts.append(item)
        size += len(item)
    if texts:
        yield start, start + len(texts), texts
