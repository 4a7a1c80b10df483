"""Licence scan: phrases that name a licence, and blocks that hold most of a licence notice.

Notices are found by an exact set-similarity join. The distinct words of every template are
ordered by their frequency in all documents, rarest first. A block that contains the share
``threshold`` of them must contain a word of the template's prefix, the first
``size - needed + 1`` words. So documents are searched for prefix words only. Around each
one, blocks that are too short are passed over, the rank of the first shared word bounds how
many can be shared, and what remains is counted exactly.

A block is twice as long as the template and starts at every multiple of the template's
length, so a notice of up to that length lies within one wherever it starts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marklake.llm.license_templates import LICENSE_PHRASES, LICENSE_TEMPLATES
from marklake.llm.words import ALPHANUMERIC, Words, find_words, hash_phrase, text_slices
from marklake.sources.tables import read_table

FOUND = (
    "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    "base_labels array<string>, labels array<string>, score double"
)


class Template(NamedTuple):
    label: str
    #: Hashes of the distinct words, rarest in the documents first.
    tokens: np.ndarray
    #: Words in the notice, repeats counted.
    length: int
    needed: int

    @property
    def prefix(self) -> np.ndarray:
        return self.tokens[: len(self.tokens) - self.needed + 1]


def word_frequencies(texts: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """How often each hash of ``vocabulary`` (ascending) occurs in the column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column("text")):
                hashes = find_words(data, offsets, ALPHANUMERIC).hashes
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                counts += np.bincount(at[vocabulary[at] == hashes], minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocabulary))), pa.array(counts)], ["at", "n"])

    if not len(vocabulary):
        return {}
    totals = texts.select("text").mapInArrow(count, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n"))
    return {int(vocabulary[r["at"]]): r["n"] for r in totals.collect()}  # one row per template word


def ordered_templates(texts: DataFrame, notices: Mapping[str, str], threshold: float) -> list[Template]:
    hashed = {label: hash_phrase(notice, ALPHANUMERIC) for label, notice in notices.items()}
    counts = word_frequencies(texts, np.unique(np.concatenate([np.empty(0, np.uint64), *hashed.values()])))
    out = []
    for label, words in hashed.items():
        tokens = sorted(set(words.tolist()), key=lambda w: (counts.get(w, 0), w))
        out.append(Template(label, np.array(tokens, np.uint64), len(words), ceil(threshold * len(tokens))))
    return out


def phrase_places(words: Words, phrase: np.ndarray) -> np.ndarray:
    """Indices of words at which the phrase starts, within one text."""
    at = np.flatnonzero(words.hashes == phrase[0])
    at = at[at + len(phrase) <= len(words.hashes)]
    at = at[words.texts[at] == words.texts[at + len(phrase) - 1]]
    for i, word in enumerate(phrase[1:], 1):
        at = at[words.hashes[at + i] == word]
    return at


def block_containments(words: Words, template: Template) -> Iterator[tuple[int, float]]:
    """(text, contained share) of every block that holds enough of the template's words."""
    hits = np.flatnonzero(np.isin(words.hashes, template.prefix))
    texts = words.texts[hits]
    block = (hits - words.firsts[texts]) // template.length
    for text, at in sorted({*zip(texts.tolist(), block.tolist()), *zip(texts.tolist(), (block - 1).clip(0).tolist())}):
        start = words.firsts[text] + at * template.length
        inside = words.hashes[start : min(start + 2 * template.length, words.firsts[text + 1])]
        if len(inside) < template.needed:
            continue
        shared = np.isin(template.tokens, inside)
        if len(shared) - int(np.argmax(shared)) >= template.needed and shared.sum() >= template.needed:
            yield text, float(shared.mean())


def _scan(batches: Iterator[pd.DataFrame], templates: list[Template], phrases: Mapping[str, str]) -> Iterator[pd.DataFrame]:
    hashed = [(hash_phrase(phrase, ALPHANUMERIC), label) for phrase, label in phrases.items()]
    for batch in batches:
        ids = batch["doc_id"].array
        for first, data, offsets in text_slices(pa.array(batch["text"], pa.large_string(), from_pandas=True)):
            words = find_words(data, offsets, ALPHANUMERIC)
            n = len(offsets) - 1
            places: dict[int, list[int]] = {}
            base: dict[int, set[str]] = {}
            for phrase, label in hashed:
                for at in phrase_places(words, phrase):
                    text = int(words.texts[at])
                    places.setdefault(text, []).append(int(at - words.firsts[text]))
                    base.setdefault(text, set()).add(label)
            labels, scores = {t: set(found) for t, found in base.items()}, dict.fromkeys(base, 1.0)
            for template in templates:
                for text, share in block_containments(words, template):
                    labels.setdefault(text, set()).add(template.label)
                    scores[text] = max(scores.get(text, 0.0), share)
            yield pd.DataFrame(
                {
                    "doc_id": ids[first : first + n],
                    "n_words": np.diff(words.firsts),
                    "n_base": [len(places.get(i, ())) for i in range(n)],
                    "first_word": pd.array([min(places[i]) if i in places else None for i in range(n)], "Int64"),
                    "last_word": pd.array([max(places[i]) if i in places else None for i in range(n)], "Int64"),
                    "base_labels": [sorted(base.get(i, ())) for i in range(n)],
                    "labels": [sorted(labels.get(i, ())) for i in range(n)],
                    "score": [scores.get(i, 0.0) for i in range(n)],
                }
            )


def find_licenses(
    docs: DataFrame,
    notices: Mapping[str, str] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Licences named or quoted in every whole text.

    Words are runs of ASCII letters and digits and non-ASCII characters, with A-Z in lower
    case. Returns one row per input row: ``doc_id``, ``n_words``; ``n_base``,
    ``first_word`` and ``last_word``, the number of phrases found and the smallest and
    largest word at which one starts (NULL without any); ``base_labels`` of the phrases and
    ``labels`` of phrases and notices, sorted; and ``score``, 1 for a phrase, else the best
    share of a notice's words found in one block, or 0. NULL and empty texts have no words.
    Ids may be NULL or repeat; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    templates = ordered_templates(texts, notices, threshold)
    # As Arrow strings, ids keep their NULLs and full precision in pandas.
    keyed = texts.withColumn("doc_id", F.col("doc_id").cast("string"))
    found = keyed.mapInPandas(partial(_scan, templates=templates, phrases=phrases), FOUND.replace("doc_id bigint", "doc_id string"))
    return found.withColumn("doc_id", F.col("doc_id").cast("bigint"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of all ``documents``, labels joined by commas."""
    found = find_licenses(read_table(spark, folder, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})
