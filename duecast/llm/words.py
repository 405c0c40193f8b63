"""Words of whole texts as numbers: their places and 64-bit codes, for a column at a time.

A word is a run of word bytes of the UTF-8 text, so the same code serves words
of letters and digits (`ALNUM`) and words between white space (`SPACED`). A-Z
count as a-z unless asked otherwise. Equal words have equal codes in every task and every run; unequal
words share one with a chance of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
#: Every byte outside ASCII, digits and letters.
ALNUM = (_BYTES >= 0x80) | ((_LOWER >= 0x61) & (_LOWER <= 0x7A)) | ((_BYTES >= 0x30) & (_BYTES <= 0x39))
#: Every byte but space, tab, line feed, vertical tab, form feed and carriage return.
SPACED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))

#: Text handled at once in a task. A longer text is handled alone, its bytes in blocks of this size.
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread codes evenly over 64 bits (the finalizer of SplitMix64)."""
    x = codes.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes(values: np.ndarray) -> np.ndarray:
    return mix(values.astype(np.uint64) * np.uint64(_BASE) + np.uint64(1))


_CODES, _CASED_CODES = _byte_codes(_LOWER), _byte_codes(_BYTES)


def _powers(base: int) -> np.ndarray:
    steps = np.full(SLICE_BYTES + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS = {_BASE: _powers(_BASE), _INVERSE: _powers(_INVERSE)}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    table = _POWERS[base]
    if n <= len(table):
        return table[:n]
    blocks = [pow(base, k * SLICE_BYTES, 1 << 64) for k in range(-(-n // SLICE_BYTES))]
    return (np.array(blocks, np.uint64)[:, None] * table[:SLICE_BYTES]).ravel()[:n]


@dataclass
class Words:
    """Words of a run of texts: those of text i are first[i] to first[i + 1] - 1.

    start and end are places in data, the bytes of all the texts.
    """

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    fold_case: bool = True
    _last: tuple = (None, None)

    @property
    def row(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def _sums(self, k: int) -> np.ndarray:
        """Sums over the bytes from k on, up to each place of one block; those of the last block are kept."""
        if self._last[0] != k:
            part = self.data[k : k + SLICE_BYTES]
            sums = np.zeros(len(part) + 1, np.uint64)
            codes = _CODES if self.fold_case else _CASED_CODES
            np.cumsum(codes[part] * _POWERS[_BASE][: len(part)], dtype=np.uint64, out=sums[1:])
            self._last = k, sums
        return self._last[1]

    def codes(self, n_bytes: int | None = None) -> np.ndarray:
        """A code for each word, or for its first n_bytes bytes, or for its last if n_bytes is negative."""
        start, end = self.start, self.end
        if n_bytes is not None and n_bytes >= 0:
            end = np.minimum(end, start + n_bytes)
        elif n_bytes is not None:
            start = np.maximum(start, end + n_bytes)
        before, after, shift = (np.empty(len(start), np.uint64) for _ in range(3))
        total = np.uint64(0)
        for k in range(0, len(self.data), SLICE_BYTES):
            sums = self._sums(k)
            up, down = (np.array([pow(base, k, 1 << 64)], np.uint64) for base in (_BASE, _INVERSE))
            a, b = np.searchsorted(start, [k, k + len(sums) - 1])
            before[a:b] = sums[start[a:b] - k] * up + total
            shift[a:b] = _POWERS[_INVERSE][start[a:b] - k] * down
            a, b = np.searchsorted(end, [k, k + len(sums) - 1], side="right")
            after[a:b] = sums[end[a:b] - k] * up + total
            total = (sums[-1:] * up + total)[0]
        return mix((after - before) * shift)

    def grams(self, n: int, codes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all n consecutive words of one text, and the index of the first word of each."""
        codes, row = self.codes() if codes is None else codes, self.row
        if len(codes) < n:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        at = np.flatnonzero(row[: len(row) - n + 1] == row[n - 1 :])
        total = np.zeros(len(at), np.uint64)
        for k in range(n):
            total = total * np.uint64(_BASE) + codes[at + k]
        return mix(total), at


class Runs:
    """Codes of any runs of consecutive words, from sums over all words before them."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _power(_BASE, len(codes)), dtype=np.uint64, out=self.sums[1:])
        self.shift = _power(_INVERSE, len(codes) + 2)

    def code(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The run from start to end (exclusive)."""
        return mix((self.sums[end] - self.sums[start]) * self.shift[start])

    def without(self, start: np.ndarray, end: np.ndarray, left_out: np.ndarray) -> np.ndarray:
        """The run from start to end with one of its words left out: the code that the shorter run has."""
        before = (self.sums[left_out] - self.sums[start]) * self.shift[start]
        return mix(before + (self.sums[end] - self.sums[left_out + 1]) * self.shift[start + 1])


def raw_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column of texts and where each text begins; null is an empty text."""
    column = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, word_bytes: np.ndarray = SPACED, fold_case: bool = True) -> Words:
    """Find the words of every text of a column. Without `fold_case`, A-Z and a-z have different codes."""
    data, offsets = raw_text(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | breaks))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | breaks))
    return Words(np.searchsorted(start, offsets), start, end, data, fold_case)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about `size` bytes of text each."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, to - at)
            at = to
