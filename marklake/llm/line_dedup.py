"""Removal of passages that an earlier document already holds.

A passage is a run of at least ``min_words`` consecutive words. It is found wherever it
stands in either document, in any order and however often: the hash of every shortest
passage of every document is compared, and a word goes when any passage over it also stands
in an earlier document.

The hashes travel packed. Each batch of texts sends one row to each bucket of hashes, and a
bucket answers with the hashes that have an earlier owner, so the number of rows does not
grow with the number of words, and a passage that many documents share costs no more than
others.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marklake.llm.words import Words, find_words, mix, text_slices
from marklake.sources.tables import read_table
from marklake.workspace import stored

JOB = "line-dedup"
#: Text bytes for each bucket of hashes; a bucket is held in memory.
BUCKET_BYTES = 16 << 20
#: With 2 ** 8 buckets or more, the bucket gives the highest byte of a hash, and seven are sent.
LEAST_BITS = 8
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
PACKED = "bucket int, hashes binary, first bigint, width int, steps binary"

_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[[ord(c) for c in ".!?"]] = True
_WIDE_SENTENCE_END = [int.from_bytes(c.encode()) for c in "。！？"]
_STEP = 0xD6E8FEB86659FD93
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    """The words of the texts, and the running sum of their weights.

    Chinese and Japanese have no spaces between words, so each of their characters stands
    alone and weighs 1, half as much as a word.
    """
    wide = np.flatnonzero((data >= 0xE3) & (data <= 0xE9))
    words = find_words(data, offsets, breaks=np.concatenate([wide, wide + 3]) if len(wide) else None)
    weights = np.full(len(words.starts) + 1, 2)
    weights[0] = 0
    if len(wide):
        lead = data[words.starts]
        weights[1:][(lead >= 0xE3) & (lead <= 0xE9)] = 1
    return words, np.cumsum(weights)


def passages(words: Words, weights: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first word, word after the last) of the shortest passage from each word on."""
    n = len(words.starts)
    ends = np.arange(n) + min_words
    if weights[-1] != 2 * n:
        ends = np.searchsorted(weights, weights[:-1] + 2 * min_words)
    at = np.flatnonzero(ends <= words.firsts[1:][words.texts])
    ends = ends[at]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hashes * _powers(_STEP, n), out=sums[1:])
    return mix((sums[ends] - sums[at]) * _powers(_STEP_INVERSE, n)[at]), at, ends


def packed(buckets: np.ndarray, ids: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket: seven bytes of each hash, and the steps from id to id."""
    least = int(ids.min(initial=0))
    room = (int(ids.max(initial=0)) - least).bit_length()
    # One number sorts several times faster than two; ids that are too far apart need two.
    order = np.argsort((buckets.astype(np.int64) << room) | (ids - least)) if room < 32 else np.lexsort((ids, buckets))
    buckets, ids, hashes = buckets[order], ids[order], hashes[order]
    low = np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7])
    edges = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1], [True]])) if len(ids) else np.zeros(1, int)
    rows = []
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        steps = np.diff(ids[a:b], prepend=ids[a]).view(np.uint64)
        kind = np.min_scalar_type(steps.max())
        rows.append((int(buckets[a]), low[a:b].tobytes(), int(ids[a]), kind.itemsize, steps.astype(kind).tobytes()))
    columns = list(zip(*rows, strict=True)) or [()] * 5
    kinds = [pa.int32(), pa.binary(), pa.int64(), pa.int32(), pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["bucket", "hashes", "first", "width", "steps"]
    )


def unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """(ids, the lower seven bytes of the hashes) of all rows."""
    low = np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint8).reshape(-1, 7)
    hashes = np.zeros((len(low), 8), np.uint8)
    hashes[:, :7] = low
    ids = [
        np.cumsum(np.frombuffer(steps, f"u{width}").astype(np.uint64)).view(np.int64) + first
        for first, width, steps in zip(*(table.column(c).to_pylist() for c in ("first", "width", "steps")), strict=True)
    ]
    return np.concatenate(ids), hashes.view("<u8").ravel()


def _all_passages(batches: Iterator[pa.RecordBatch], min_words: int, bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("id").to_numpy()
        found = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
        for first, data, offsets in text_slices(batch.column("text")):
            words, weights = split_words(data, offsets)
            hashes, at, _ = passages(words, weights, min_words)
            found.append((hashes, ids[first + words.texts[at]]))
        hashes, owners = (np.concatenate(x) for x in zip(*found, strict=True))
        yield packed((hashes >> np.uint64(64 - bits)).astype(np.int32), owners, hashes)


def _with_earlier_owner(key: tuple[pa.Scalar], table: pa.Table, bits: int) -> pa.Table:
    """The hashes of a bucket that a smaller id has too, packed for buckets of ids."""
    ids, hashes = unpacked(table)
    order = np.argsort(hashes)
    ids, hashes = ids[order], hashes[order]
    starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    owners = np.repeat(np.minimum.reduceat(ids, starts), np.diff(np.append(starts, len(ids))))
    later = ids > owners
    ids, hashes = ids[later], hashes[later]
    to = (mix(ids.view(np.uint64)) >> np.uint64(64 - bits)).astype(np.int32)
    return pa.Table.from_batches([packed(to, ids, hashes)])


def _by_document(table: pa.Table) -> pa.Table:
    ids, hashes = unpacked(table)
    order = np.argsort(ids, kind="stable")
    ids, hashes = ids[order], hashes[order]
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    lists = pa.LargeListArray.from_arrays(np.append(starts, len(ids)), hashes.view(np.int64))
    return pa.table({"id": ids[starts], "repeated": lists.cast(pa.list_(pa.int64()))})


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Spark drops the shuffle files of each query at its end: the hashes take more disk than the texts."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def repeated_passages(docs: DataFrame, min_words: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, repeated): the hashes, less their highest byte, of passages that an earlier document holds."""
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(LEAST_BITS, (size // BUCKET_BYTES).bit_length())
    sent = texts.mapInArrow(partial(_all_passages, min_words=min_words, bits=bits), PACKED)

    def with_earlier_owner(key, table):
        return _with_earlier_owner(key, table, bits)

    with _shuffles_removed(docs.sparkSession):
        later = stored(sent.groupBy("bucket").applyInArrow(with_earlier_owner, PACKED), JOB)
        return stored(later.groupBy("bucket").applyInArrow(_by_document, "id bigint, repeated array<bigint>"), JOB)


def line_starts(data: np.ndarray, words: Words) -> np.ndarray:
    """Whether each word begins a line: after a line feed or the end of a sentence."""
    feeds = np.concatenate([[0], np.cumsum(data == 10)])
    last = data[words.ends[:-1] - 1]
    begins = np.ones(len(words.starts), bool)
    begins[1:] = _SENTENCE_END[last] | (feeds[words.starts[1:]] > feeds[words.ends[:-1]])
    if (data >= 0xE3).any():
        wide = np.concatenate([np.zeros(2, np.int64), data])
        codes = (wide[:-2] << 16) | (wide[1:-1] << 8) | wide[2:]
        begins[1:] |= np.isin(codes[words.ends[:-1] - 1], _WIDE_SENTENCE_END)
    return begins


def without_passages(text: str, repeated: np.ndarray, min_words: int) -> tuple[str, int]:
    """``text`` less its repeated passages, and the number of lines that lost words.

    A cut that takes fewer than ``min_words`` words off a line at its edge stops at the border
    of that line, so sentences stay whole, unless too little would be left of the cut.
    """
    data = text.encode()
    buffer = np.frombuffer(data, np.uint8)
    words, weights = split_words(buffer, np.array([0, len(data)]))
    hashes, at, ends = passages(words, weights, min_words)
    hit = np.isin(hashes & np.uint64((1 << 56) - 1), repeated)
    n = len(words.starts)
    covered = np.cumsum(np.bincount(at[hit], minlength=n + 1) - np.bincount(ends[hit], minlength=n + 1)) > 0
    borders = np.flatnonzero(np.diff(covered, prepend=False)).tolist()
    begins = line_starts(buffer, words)
    lines = np.append(np.flatnonzero(begins), n)
    bytes_at = np.append(words.starts, len(data))
    least, gone, kept, upto = 2 * min_words, np.zeros(n, bool), [], 0
    for a, b in zip(borders[::2], borders[1::2], strict=True):
        inner_a, inner_b = lines[np.searchsorted(lines, a)], lines[np.searchsorted(lines, b, "right") - 1]
        start = inner_a if weights[inner_a] - weights[a] < least else a
        end = inner_b if weights[b] - weights[inner_b] < least else b
        if start >= end or weights[end] - weights[start] < least:
            start, end = a, b
        gone[start:end] = True
        kept.append(data[upto : bytes_at[start]])
        upto = bytes_at[end]
    kept.append(data[upto:])
    return b"".join(kept).decode().strip(), len(np.unique(np.cumsum(begins)[gone]))


def _rewritten(batches: Iterator[pa.RecordBatch], text_col: str, min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, repeated = batch.column(text_col), batch.column("__repeated")
        counts = np.zeros(len(texts), np.int32)
        if repeated.null_count < len(repeated):
            new = texts.to_pylist()
            for i in np.flatnonzero(repeated.is_valid().to_numpy(zero_copy_only=False)).tolist():
                if new[i]:
                    new[i], counts[i] = without_passages(new[i], repeated[i].values.to_numpy().view(np.uint64), min_words)
            batch = batch.set_column(batch.schema.get_field_index(text_col), text_col, pa.array(new, texts.type))
        at = batch.schema.get_field_index("__repeated")
        yield batch.set_column(at, "__n_lines", pa.array(counts))


def drop_repeated_lines(docs: DataFrame, min_words: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from every document but the earliest.

    Documents are in order of id. Passages are runs of ``min_words`` words or more, within a
    line or over several; they compare without regard to the case of A-Z or to white space
    between words. A document that only repeats others becomes an empty text. Adds
    ``n_lines_deleted``, the number of lines cut in whole or in part. NULL and empty texts,
    rows without an id, and all other columns pass unchanged. Rows that repeat an id count as
    one document, so they keep what they share with each other.
    """
    found = repeated_passages(docs, min_words, id_col, text_col).toDF("__id", "__repeated")
    joined = docs.join(found, F.col(id_col).cast("bigint") == F.col("__id"), "left").drop("__id")
    columns = joined.drop("__repeated").withColumn("__n_lines", F.lit(0)).schema
    rewritten = joined.mapInArrow(partial(_rewritten, text_col=text_col, min_words=min_words), columns)
    return rewritten.withColumn("n_lines_deleted", F.col("__n_lines")).drop("__n_lines")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` with passages of earlier documents cut out."""
    return drop_repeated_lines(read_table(spark, folder, "documents")).select("doc_id", "n_lines_deleted", "text")
