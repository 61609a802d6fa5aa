"""Word hashes of whole text batches, computed on the UTF-8 bytes with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Texts are taken in slices of about a megabyte, so
memory depends on the longest text, not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SPACES)] = False
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


@dataclass
class Words:
    """The words of some texts: byte ranges, hashes, each text's first word, and which bytes are in words."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    inside: np.ndarray
    sums: np.ndarray

    def range_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of any byte ranges; equal bytes give equal hashes."""
        return _range_hashes(self.sums, starts, ends)


def _range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    inverse = _power_table(_BASE_INVERSE, len(sums))
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (from row, to row, bytes, byte offsets) for runs of rows; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        to = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        to = min(max(to, row + 1), len(texts))
        yield row, to, data[offsets[row] : offsets[to]], offsets[row : to + 1] - offsets[row]
        row = to


def words_of(data: np.ndarray, text_starts: np.ndarray, lower: bool, is_word: np.ndarray = _IS_WORD) -> Words:
    """Find and hash the words of the texts that lie end to end in ``data``.

    ``lower`` treats A to Z as a to z; ``is_word`` tells for each byte whether
    it belongs to words. ``first`` has one entry more than there
    are texts: the words of text i are ``first[i]`` to ``first[i + 1] - 1``.
    """
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = is_word[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    cuts = text_starts[(text_starts > 0) & (text_starts < n)]
    opens[cuts] = inside[1:-1][cuts]
    closes[cuts - 1] = inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    codes = (_LOWER_CODES if lower else _BYTE_CODES)[data]
    codes *= _power_table(_BASE, n)
    np.cumsum(codes, out=sums[1:])
    hashes = _range_hashes(sums, starts, ends)
    return Words(data, text_starts, starts, ends, hashes, np.searchsorted(starts, text_starts), inside[1:-1], sums)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words of one text, in order.

    A text of fewer words is one shingle; a text without words has none.
    """
    size = min(size, len(hashes))
    if size == 0:
        return hashes[:0]
    count = len(hashes) - size + 1
    total = np.full(count, size, dtype=np.uint64)
    for i in range(size):
        total *= np.uint64(_BASE)
        total += hashes[i : i + count]
    return mixed(total)
