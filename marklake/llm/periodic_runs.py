"""Stretches of words that repeat with a fixed period, as broken generators write them.

The words of many texts form one sequence, and recompression turns it into a grammar: block
compression makes one symbol of equal neighbours, pair compression one of each "left" symbol
with a "right" one behind it, in turn until little is left. Names of symbols are hashes of
what they stand for, so equal stretches get equal symbols but for their edges.

How far two places agree is then found in a few steps: both climb from symbol to symbol as
long as these are equal, and climb down again where they differ. A run of period p agrees
with itself p words on, so asking from places 3p apart, for every p, misses no run of four
periods. Both ends of a run come out exactly, by the grammar of the sequence and that of its
reverse.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marklake.llm.words import find_words, mix, text_slices

#: The least length of a run, in periods and in words.
PERIODS, WORDS = 4, 6

#: Places compared at a time.
PLACES = 1 << 20

_PAIR, _BLOCK = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class Level(NamedTuple):
    """One sequence of the grammar, from words upwards, and how it is grouped into the next."""

    symbols: np.ndarray
    #: Per symbol: the group it is in. Per group: its first symbol; one more entry closes the last.
    group: np.ndarray
    first: np.ndarray
    blocks: bool


def recompress(symbols: np.ndarray) -> list[Level]:
    """The levels of the grammar of ``symbols``; the last is not grouped.

    A pair begins at a symbol whose hash has one bit set and whose successor's has not. The
    bit changes from level to level, so pairs that do not form now may form later.
    """
    levels = []
    for height in range(128):
        blocks = height % 2 == 0
        if blocks:
            joined = symbols[1:] == symbols[:-1]
        else:
            bit = (symbols >> np.uint64(height // 2)) & np.uint64(1)
            joined = (bit[:-1] == 1) & (bit[1:] == 0)
        first = np.flatnonzero(np.concatenate([[True], ~joined]))
        first = np.append(first, len(symbols))
        size = np.diff(first)
        levels.append(Level(symbols, np.repeat(np.arange(len(size)), size), first, blocks))
        head, grouped = symbols[first[:-1]], size > 1
        other = size.astype(np.uint64) * _BLOCK if blocks else symbols[first[1:] - 1]
        symbols = np.where(grouped, mix(head * _PAIR + other + np.uint64(height)), head)
        if len(symbols) < 64:
            break
    levels.append(Level(symbols, np.arange(0), np.arange(0), True))
    return levels


def _advance(level: Level, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """By how much to move places with equal symbols: to the end of a block, or one on."""
    if not level.blocks:
        return np.ones(len(a), np.int64)
    return np.minimum(level.first[level.group[a] + 1] - a, level.first[level.group[b] + 1] - b)


def common_length(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words from places ``a`` on equal those from places ``b`` on.

    The last word must differ from all others, so that every comparison ends before it.
    """
    start, which = a, np.arange(len(a))
    differing = []
    for level in levels[:-1]:
        # Within a group no step up is possible yet. Behind equal symbols groups begin alike,
        # unless what follows differs.
        inside = (level.first[level.group[a]] != a) | (level.first[level.group[b]] != b)
        step = np.where(inside & (level.symbols[a] == level.symbols[b]), _advance(level, a, b), 0)
        a, b = a + step, b + step
        equal = level.symbols[a] == level.symbols[b]
        differing.append((which[~equal], a[~equal], b[~equal]))
        which, a, b = which[equal], level.group[a[equal]], level.group[b[equal]]
    top = levels[-1].symbols
    while (equal := top[a] == top[b]).any():
        a, b = a + equal, b + equal
    for level, (more, more_a, more_b) in zip(levels[-2::-1], differing[::-1]):
        a, b = level.first[a], level.first[b]
        while (equal := level.symbols[a] == level.symbols[b]).any():
            step = np.where(equal, _advance(level, a, b), 0)
            a, b = a + step, b + step
        which, a, b = np.concatenate([which, more]), np.concatenate([a, more_a]), np.concatenate([b, more_b])
    length = np.empty(len(start), np.int64)
    length[which] = a - start[which]
    return length


def _places(count: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) for every period up to ``longest``, at places (PERIODS - 1) periods apart."""
    periods = np.arange(1, longest + 1)
    each = -(-(count - periods) // ((PERIODS - 1) * periods))
    upto = np.cumsum(each)
    total = int(upto[-1]) if longest else 0
    for at in range(0, total, PLACES):
        index = np.arange(at, min(at + PLACES, total))
        which = np.searchsorted(upto, index, "right")
        yield (index - upto[which] + each[which]) * (PERIODS - 1) * periods[which], periods[which]


def find_runs(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """(start, length, period) of all runs among hashed words; none spans two ``texts``.

    Sorted by start, then period. A run with period p also repeats with its multiples; the
    least of them is kept for each stretch.
    """
    if not len(words):
        return np.empty((0, 3), np.int64)
    # Texts are kept apart by words that occur once.
    border = np.flatnonzero(np.diff(texts, prepend=-1, append=-1))
    single = mix(np.arange(len(border), dtype=np.uint64) + np.uint64(1 << 62))
    symbols = np.insert(words, border, single)
    count = len(symbols)
    ahead, behind = recompress(symbols), recompress(np.ascontiguousarray(symbols[::-1]))
    longest = int(np.diff(border).max()) // PERIODS
    found = [np.empty((0, 3), np.int64)]
    for place, period in _places(count, longest):
        same = symbols[place] == symbols[place + period]
        place, period = place[same], period[same]
        right = common_length(ahead, place, place + period)
        left = common_length(behind, count - 1 - place, count - 1 - place - period) - 1
        length = left + right + period
        run = length >= np.maximum(WORDS, PERIODS * period)
        found.append(np.stack([place - left, length, period], 1)[run])
    runs = np.unique(np.concatenate(found), axis=0)
    runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(1)])] if len(runs) else runs
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    runs[:, 0] -= np.searchsorted(border + np.arange(len(border)), runs[:, 0])
    return runs


def _repeated_words(runs: np.ndarray, count: int) -> np.ndarray:
    """Which words some run contains behind its first period."""
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change)[:-1] > 0


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, listed, collapsed = [], [], []
        for _, data, offsets in text_slices(batch.column("text")):
            words = find_words(data, offsets, fold=False)
            runs = find_runs(words.hashes, words.texts)
            repeated = _repeated_words(runs, len(words.hashes))
            owners = np.searchsorted(runs[:, 0], words.firsts)
            raw = data.tobytes()
            for i in range(len(offsets) - 1):
                first, last = words.firsts[i], words.firsts[i + 1]
                own = runs[owners[i] : owners[i + 1]] - [first, 0, 0]
                kept = raw[offsets[i] : offsets[i + 1]].split()
                if len(own):
                    kept = compress(kept, ~repeated[first:last])
                counts.append(last - first)
                listed.append([{"start": s, "length": n, "period": p} for s, n, p in own.tolist()])
                collapsed.append(b" ".join(kept).decode())
        run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        columns = [batch.column("id"), pa.array(counts, pa.int64()), pa.array(listed, pa.list_(run)), pa.array(collapsed, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All runs in each text, and the text with every run cut to its first period.

    Words are what ASCII white space parts, compared as written. A run is a stretch of words
    that repeats with its smallest period at least four times, over six words or more, and
    that no neighbouring word continues. Returns ``id_col``, ``n_words``, ``runs`` (``start``
    as a word number, ``length`` and ``period``, in this order) and ``collapsed``, the words
    that are left with a space between them; one row per input row. NULL, empty and blank
    texts have no words. Ids of any kind stay as they are, other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    runs = "array<struct<start: bigint, length: bigint, period: bigint>>"
    found = texts.mapInArrow(_run_rows, f"id {id_type}, n_words bigint, runs {runs}, collapsed string")
    return found.withColumnRenamed("id", id_col)
