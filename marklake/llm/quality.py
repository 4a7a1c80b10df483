"""Document quality by a generalised additive model with pairwise interactions.

Each feature of a text contributes a value from a lookup table over its bins, and each of a
few feature pairs one from a small grid; the sum is the log-odds of good quality. The
tables are learnt by boosting: in every cycle each feature in turn gets a shallow tree on
that feature alone, fitted to what the model still gets wrong. So a score is a handful of
additions, and the tables show what drives it.

Features are counted for a whole batch of texts at once. Fitting runs on the Spark driver
with a bounded number of labelled rows (``sample_rows``); everything else is distributed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marklake.llm.words import SPACED, find_words, text_slices
from marklake.sources.tables import read_table
from marklake.workspace import stored

JOB = "quality"
FEATURES = [
    "words",
    "word_length",
    "capitals",
    "digits",
    "symbols",
    "marks",
    "distinct_words",
    "commonest_word",
    "distinct_lines",
    "line_words",
]


def _bytes_in(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for c in characters]] = True
    return table


_CAPITALS = _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTERS = _CAPITALS | _bytes_in("abcdefghijklmnopqrstuvwxyz")
_LETTERS[0x80:] = True
_DIGITS = _bytes_in("0123456789")
_MARKS = _bytes_in(".,;:!?'\"()-")
_SYMBOLS = SPACED & ~_LETTERS & ~_DIGITS & ~_MARKS
_NOT_LINE_FEED = ~_bytes_in("\n")


def _repetition(hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the shares of distinct entries and of the commonest entry."""
    distinct, commonest = np.ones(len(firsts) - 1), np.zeros(len(firsts) - 1)
    for i in np.flatnonzero(np.diff(firsts)):
        ordered = np.sort(hashes[firsts[i] : firsts[i + 1]])
        edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]]))
        distinct[i] = (len(edges) - 1) / len(ordered)
        commonest[i] = np.diff(edges).max() / len(ordered)
    return distinct, commonest


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; an empty text has none of anything."""
    out = [np.empty((0, len(FEATURES)))]
    for _, data, offsets in text_slices(texts):

        def share(table: np.ndarray, of: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(table[data])])
            return np.diff(sums[offsets]) / np.maximum(of, 1)

        words = find_words(data, offsets)
        lines = find_words(data, offsets, _NOT_LINE_FEED)
        n, n_lines = np.diff(words.firsts), np.diff(lines.firsts)
        inked = share(SPACED, np.ones(len(n)))
        distinct, commonest = _repetition(words.hashes, words.firsts)
        distinct_lines, _ = _repetition(lines.hashes, lines.firsts)
        out.append(
            np.column_stack(
                [
                    np.log1p(n),
                    inked / np.maximum(n, 1),
                    share(_CAPITALS, inked),
                    share(_DIGITS, inked),
                    share(_SYMBOLS, inked),
                    share(_MARKS, n),
                    distinct,
                    commonest,
                    distinct_lines,
                    np.log1p(n / np.maximum(n_lines, 1)),
                ]
            )
        )
    return np.concatenate(out)


def add_features(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the ``FEATURES`` of ``text_features``, counted by SQL expressions.

    For jobs that stay out of Python. Words and lines are columns first, so each text is
    split once.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    space = r"\x20\x09-\x0D"

    def count(characters: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))

    def hashes(pattern: str) -> Column:
        lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
        return F.transform(F.filter(F.split(lower, pattern), lambda x: x != ""), lambda x: F.xxhash64(x))

    def share(part: Column, of: Column) -> Column:
        return part / F.greatest(of, F.lit(1))

    def distinct(entries: Column) -> Column:
        return F.when(F.size(entries) == 0, 1.0).otherwise(share(F.size(F.array_distinct(entries)), F.size(entries)))

    def longer(run: Column, word: Column) -> Column:
        same = F.when(run["word"] == word, run["length"] + 1).otherwise(1)
        return F.struct(word.alias("word"), same.alias("length"), F.greatest(run["most"], same).alias("most"))

    inked = F.octet_length(F.regexp_replace(text, f"[{space}]+", ""))
    split = docs.select("*", hashes(f"[{space}]+").alias("_words"), hashes("\n").alias("_lines"), inked.alias("_inked"))
    words, lines, inked = F.col("_words"), F.col("_lines"), F.col("_inked")
    none = F.struct(F.lit(0).cast("bigint").alias("word"), F.lit(0).alias("length"), F.lit(0).alias("most"))
    commonest = F.aggregate(F.sort_array(words), none, longer, lambda run: run["most"])
    n = F.size(words)
    symbols = r"\x00-\x08\x0E-\x1F#$%&*+/<=>@\[\\\]^_`{|}~\x7F"
    columns = [
        F.log1p(n),
        share(inked, n),
        share(count("A-Z"), inked),
        share(count("0-9"), inked),
        share(count(symbols), inked),
        share(count(r".,;:!?'\"()\-"), n),
        distinct(words),
        share(commonest, n),
        distinct(lines),
        F.log1p(share(n, F.size(lines))),
    ]
    return split.select(*docs.columns, *[c.cast("double").alias(name) for c, name in zip(columns, FEATURES, strict=True)])


class AdditiveModel(NamedTuple):
    """Log-odds as a base value plus one table entry per feature and per feature pair."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse_edges: list[np.ndarray]
    pairs: list[tuple[int, int]]
    grids: list[np.ndarray]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        out = np.full(len(features), self.base)
        for column, edges, table in zip(features.T, self.edges, self.tables, strict=True):
            out += table[np.searchsorted(edges, column, "right")]
        bins = _binned(features, self.coarse_edges) if self.pairs else []
        for (i, j), grid in zip(self.pairs, self.grids, strict=True):
            out += grid[bins[i], bins[j]]
        return out

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(features)))

    def score_column(self) -> Column:
        """``scores`` as an SQL expression over columns named like ``FEATURES``."""

        def place(feature: str, edges: np.ndarray) -> Column:
            return F.size(F.filter(F.lit(edges), lambda edge: edge <= F.col(feature))) if len(edges) else F.lit(0)

        odds = F.lit(self.base)
        for feature, edges, table in zip(FEATURES, self.edges, self.tables, strict=True):
            odds += F.get(F.lit(table), place(feature, edges))
        for (i, j), grid in zip(self.pairs, self.grids, strict=True):
            row, column = (place(FEATURES[k], self.coarse_edges[k]) for k in (i, j))
            odds += F.get(F.lit(grid.ravel()), row * grid.shape[1] + column)
        return 1 / (1 + F.exp(-odds))


def _binned(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [np.searchsorted(e, column, "right") for column, e in zip(features.T, edges, strict=True)]


def _quantile_edges(features: np.ndarray, bins: int) -> list[np.ndarray]:
    """Bin edges halfway between neighbouring values, so that equal values share a bin."""
    out = []
    for column in features.T:
        values = np.unique(column)
        cuts = np.unique(np.searchsorted(values, np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])))
        cuts = cuts[cuts > 0]
        out.append((values[cuts] + values[cuts - 1]) / 2)
    return out


def _best_split(gradient: np.ndarray, weight: np.ndarray, ridge: float) -> tuple[float, int]:
    """(gain, first bin of the right side) of the best cut along the bins."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    total_g, total_w = g[-1], w[-1]
    gain = g[:-1] ** 2 / (w[:-1] + ridge) + (total_g - g[:-1]) ** 2 / (total_w - w[:-1] + ridge) - total_g**2 / (total_w + ridge)
    if not len(gain):
        return 0.0, 0
    at = int(np.argmax(gain))
    return float(gain[at]), at + 1


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, ridge: float, depth: int = 2) -> np.ndarray:
    """The leaf value of every bin of a tree that splits one feature ``depth`` times."""
    gain, at = _best_split(gradient, weight, ridge) if depth else (0.0, 0)
    if gain <= 1e-9:
        return np.full(len(gradient), gradient.sum() / (weight.sum() + ridge))
    sides = ((gradient[:at], weight[:at]), (gradient[at:], weight[at:]))
    return np.concatenate([_shallow_tree(g, w, ridge, depth - 1) for g, w in sides])


def _grid_tree(gradient: np.ndarray, weight: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """(gain, leaf values) of the best tree that splits one feature, then each side by the other."""
    best, leaves = 0.0, np.zeros_like(gradient)
    total = gradient.sum() ** 2 / (weight.sum() + ridge)
    for at in range(1, gradient.shape[0]):
        gain, values = -total, np.empty_like(gradient)
        for side in (slice(None, at), slice(at, None)):
            g, w = gradient[side].sum(axis=0), weight[side].sum(axis=0)
            gain += g.sum() ** 2 / (w.sum() + ridge) + max(_best_split(g, w, ridge)[0], 0.0)
            values[side] = _shallow_tree(g, w, ridge, 1)
        if gain > best:
            best, leaves = gain, values
    return best, leaves


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    cycles: int = 150,
    rate: float = 0.1,
    bins: int = 64,
    pair_bins: int = 8,
    pairs: int = 5,
    ridge: float = 5.0,
) -> AdditiveModel:
    """Fits the single-feature tables first, then grids for the pairs that explain most of the rest."""
    good = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(good / (1 - good)))
    if not len(labels):
        features = np.zeros((1, features.shape[1]))
    edges, coarse = _quantile_edges(features, bins), _quantile_edges(features, pair_bins)
    tables = [np.zeros(len(e) + 1) for e in edges]
    if not 0 < labels.sum() < len(labels):
        return AdditiveModel(base, edges, tables, coarse, [], [])
    binned, coarse_binned = _binned(features, edges), _binned(features, coarse)
    odds = np.full(len(labels), base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        return labels - p, p * (1 - p)

    for _ in range(cycles):
        for b, table in zip(binned, tables, strict=True):
            error, curvature = slopes()
            sums = (np.bincount(b, x, len(table)) for x in (error, curvature))
            step = rate * _shallow_tree(*sums, ridge)
            table += step
            odds += step[b]

    def cells(pair: tuple[int, int]) -> list[np.ndarray]:
        i, j = pair
        shape = len(coarse[i]) + 1, len(coarse[j]) + 1
        flat = coarse_binned[i] * shape[1] + coarse_binned[j]
        return [np.bincount(flat, x, shape[0] * shape[1]).reshape(shape) for x in slopes()]

    gains = {pair: _grid_tree(*cells(pair), ridge)[0] for pair in combinations(range(features.shape[1]), 2)}
    chosen = sorted(gains, key=lambda pair: (-gains[pair], pair))[:pairs]
    grids = [np.zeros((len(coarse[i]) + 1, len(coarse[j]) + 1)) for i, j in chosen]
    for _ in range(cycles // 3):
        for pair, grid in zip(chosen, grids, strict=True):
            step = rate * _grid_tree(*cells(pair), ridge)[1]
            grid += step
            odds += step[coarse_binned[pair[0]], coarse_binned[pair[1]]]
    return AdditiveModel(base, edges, tables, coarse, chosen, grids)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [pa.array(np.ascontiguousarray(c)) for c in text_features(batch.column("text")).T]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *FEATURES])


def document_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the features of every whole text, one row per input row.

    A NULL text counts as empty. Ids must be whole numbers; they may be NULL or repeat.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_feature_rows, "doc_id bigint, " + ", ".join(f"{f} double" for f in FEATURES))


def train_quality_model(features: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> AdditiveModel:
    """Fits on at most ``sample_rows`` rows of ``labels`` (doc_id, quality), chosen by hash.

    Rows without a label or without features are left out. With no rows, or with one class
    only, every text gets the same score.
    """
    labelled = stored(features.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id"), JOB)
    # The share of hashes leaves about as many rows as wanted; the limit only trims the rest.
    share = sample_rows / max(labelled.count(), 1)
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    sample = drawn.orderBy(F.xxhash64("doc_id"), *FEATURES).limit(sample_rows).toPandas()
    return fit_additive_model(sample[FEATURES].to_numpy(float), (sample["quality"] > 0).to_numpy(float))


def with_quality_scores(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([batch.column(f).to_numpy(zero_copy_only=False) for f in FEATURES])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(values))], ["doc_id", "score"])

    return features.mapInArrow(score, "doc_id bigint, score double")


def _good_rows(batches: Iterator[pa.RecordBatch], model: AdditiveModel, text_col: str, least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(model.scores(text_features(batch.column(text_col))) >= least))


def keep_good_documents(
    docs: DataFrame, labels: DataFrame, least_score: float = 0.5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without the rows that score below ``least_score``; kept rows are unchanged.

    Every row is judged by its own text, so NULL and repeated ids do no harm. NULL and empty
    texts get the score of an empty text. Labels of repeated ids count for each of their rows.
    """
    model = train_quality_model(stored(document_features(docs, id_col, text_col), JOB), labels)
    return docs.mapInArrow(partial(_good_rows, model=model, text_col=text_col, least=least_score), docs.schema)


def add_quality_scores(docs: DataFrame, model: AdditiveModel, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """``docs`` with the score of every row's own text, from 0 to 1, in ``score_col``.

    A column of that name is replaced. NULL texts get the score of an empty text.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.scores(text_features(batch.column(text_col))), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, score_col])

    rest = docs.drop(score_col)
    return rest.mapInArrow(score, rest.withColumn(score_col, F.lit(0.0)).schema)


def held_out(id_col: str | Column) -> Column:
    """A fixed third of the ids, never learnt from."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all ``documents``, learnt from ``labels`` outside the held-out third."""
    features = stored(document_features(read_table(spark, folder, "documents")), JOB)
    labels = read_table(spark, folder, "labels")
    model = train_quality_model(features, labels.where(~held_out("doc_id")))
    scored = with_quality_scores(features, model)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
