"""Words of many texts at once, found and hashed with numpy on Arrow's text buffers.

A batch of texts is one byte buffer plus offsets. Word borders, ASCII lower-casing and
64-bit word hashes are computed for the whole buffer in a few vector operations, so no
Python object is made per word. Texts are taken in slices of about ``CHUNK_BYTES``, which
bounds memory; a longer text forms a slice of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20240306).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LOWER_CODES = _CODES[_LOWER]

#: Bytes that belong to words: everything but space, tab, LF, VT, FF and CR.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes that belong to words: ASCII letters and digits, and every non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


class Words(NamedTuple):
    """Words in reading order: hash, first byte, byte after the last, index of the text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray
    #: Per text: index of its first word; one more entry closes the last text.
    firsts: np.ndarray


def text_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, offsets) for slices of about ``limit`` bytes; NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64; kept for the largest usual slice."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if n <= 4 * CHUNK_BYTES:
            _powers[base] = table
    return table[:n]


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """64-bit hashes of the byte ranges, with A-Z lower-cased if ``fold``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_CODES if fold else _CODES)[data] * _power_table(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(data) + 1)[starts])


def find_words(
    data: np.ndarray, offsets: np.ndarray, alphabet: np.ndarray = SPACED, breaks: np.ndarray | None = None, fold: bool = True
) -> Words:
    """The maximal runs of ``alphabet`` bytes within each text, hashed, with A-Z lower-cased if ``fold``.

    Words also end at the byte positions in ``breaks``.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = alphabet[data]
    bounds = np.zeros(len(data) + 1, bool)
    bounds[offsets] = True
    if breaks is not None:
        bounds[breaks] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | bounds))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | bounds))
    hashes = hash_ranges(data, starts, ends, fold)
    texts = np.searchsorted(offsets, starts, "right") - 1
    return Words(hashes, starts, ends, texts, np.searchsorted(texts, np.arange(len(offsets))))


def hash_phrase(phrase: str, alphabet: np.ndarray = SPACED) -> np.ndarray:
    """The word hashes of one phrase."""
    data = np.frombuffer(phrase.encode(), np.uint8)
    return find_words(data, np.array([0, len(data)]), alphabet).hashes


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, index of the text) of each run of ``size`` words, in reading order.

    A text with fewer words, but not none, gives its whole sequence as one shingle.
    """
    counts = np.diff(words.firsts)
    n = len(words.hashes)
    at = np.arange(n)
    left = words.firsts[1:][words.texts] - at
    at = at[(left >= size) | ((left == counts[words.texts]) & (left < size))]
    left = left[at]
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    for j in range(size):
        word = np.where(left > j, padded[at + j], np.uint64(j + 1))
        out = out * np.uint64(0xD6E8FEB86659FD93) + word
    return mix(out), words.texts[at]
