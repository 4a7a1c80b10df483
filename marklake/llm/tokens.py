"""Byte-level BPE tokens of texts, and texts of tokens.

BPE never merges across pre-tokens, the pieces into which a split pattern cuts a text, so a
text may be encoded in parts that meet between two pre-tokens. Long texts are therefore cut
into overlapping chunks, which are pre-tokenised in parallel. A chunk that starts inside a
pre-token is wrong at first, but the pattern only looks ahead: from the first boundary that
it shares with the chunk before it, both agree. Texts are stitched there, and the parts in
between are encoded in parallel. Chunks that share no boundary are joined and split again.

Tokens are stored as packed little-endian unsigned 32-bit integers, the format that
training jobs read.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marklake.sources.tables import read_table
from marklake.workspace import stored

JOB = "tokens"

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters after the start of a pre-token that may decide where it ends, beyond itself.
LOOKAHEAD = 3

#: Texts that a task holds at a time.
ROWS = 256


def read_ranks(path: str) -> bytes:
    """A vocabulary file, a line for each token: its bytes in base64 and its rank."""
    with open(path, "rb") as file:
        return file.read()


@functools.lru_cache(4)
def _token_ranks(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@functools.lru_cache(4)
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=_token_ranks(ranks), special_tokens={})


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices of few rows: tokens and bytes take several times a text's memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def _packed_tokens(encoding: tiktoken.Encoding, text: str, pattern: str) -> bytes:
    try:
        return encoding.encode_to_numpy(text).astype("<u4").tobytes()
    except ValueError:  # the library's pattern engine gives up on millions of spaces in a row
        tokens = [encoding._encode_single_piece(match.group()) for match in regex.finditer(pattern, text)]
        return np.array([token for piece in tokens for token in piece], "<u4").tobytes()


def _encode(batches: Iterator[pa.RecordBatch], ranks: bytes, pattern: str) -> Iterator[pa.RecordBatch]:
    """Replaces the last column, a text, by its packed tokens."""
    encoding = _encoding(ranks, pattern)
    for batch in _small(batches):
        texts = batch.column(batch.num_columns - 1)
        packed = [_packed_tokens(encoding, text.as_py() or "", pattern) for text in texts]
        names = [*batch.schema.names[:-1], "tokens"]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(packed, pa.binary())], names)


def _chunks(batches: Iterator[pa.RecordBatch], size: int, overlap: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, text in zip(batch.column("key").to_pylist(), batch.column("text")):
            text = text.as_py()
            starts = range(0, max(len(text) - overlap, 1), size)
            parts = [text[start : start + size + overlap] for start in starts]
            yield pa.RecordBatch.from_pydict({"key": [key] * len(parts), "part": list(range(len(parts))), "text": parts})


def boundaries(text: str, pattern: str) -> np.ndarray:
    """Where pre-tokens end that more text behind could not change, after a leading 0."""
    ends = [0, *(match.end() for match in regex.finditer(pattern, text))]
    return np.array([end for end in ends if end <= len(text) - LOOKAHEAD], np.int64)


def _with_boundaries(batches: Iterator[pd.DataFrame], pattern: str) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.assign(ends=[boundaries(text, pattern) for text in batch["text"]])


def stitch(chunks: list[str], ends: list[np.ndarray], size: int, pattern: str) -> Iterator[str]:
    """The text of overlapping chunks in parts that meet between two pre-tokens.

    A part must not end in white space: its last run of it would be split differently if
    nothing followed.
    """
    text, known, start = chunks[0], ends[0], 0
    for i, (chunk, following) in enumerate(zip(chunks[1:], ends[1:]), start=1):
        at = i * size - start  # where this chunk begins in ``text``
        shared = np.intersect1d(known - at, following)
        cut = next((int(c) for c in shared if at + c > 0 and not text[at + c - 1].isspace()), None)
        if cut is None:
            text += chunk[len(text) - at :]
            known = boundaries(text, pattern)
            continue
        yield text[: at + cut]
        text, known, start = chunk[cut:], following[following >= cut] - cut, i * size + cut
    yield text


def _long_texts(texts: DataFrame, ranks: bytes, pattern: str, size: int, overlap: int) -> DataFrame:
    """(key, tokens) of each distinct text, its parts encoded in parallel."""
    once = texts.select(F.sha2("text", 256).alias("key"), "text").dropDuplicates(["key"])
    chunks = once.mapInArrow(functools.partial(_chunks, size=size, overlap=overlap), "key string, part bigint, text string")
    split = chunks.repartition("key", "part").mapInPandas(
        functools.partial(_with_boundaries, pattern=pattern), "key string, part bigint, text string, ends array<bigint>"
    )

    def stitched(chunks: pd.DataFrame) -> pd.DataFrame:
        chunks = chunks.sort_values("part")
        parts = list(stitch(list(chunks["text"]), list(chunks["ends"]), size, pattern))
        return pd.DataFrame({"key": chunks["key"].iloc[0], "part": range(len(parts)), "text": parts})

    parts = split.groupBy("key").applyInPandas(stitched, "key string, part bigint, text string")
    encoded = parts.repartition("key", "part").mapInArrow(
        functools.partial(_encode, ranks=ranks, pattern=pattern), "key string, part bigint, tokens binary"
    )
    return encoded.groupBy("key").agg(F.expr("listagg(tokens) within group (order by part)").alias("tokens"))


def encode_texts(
    docs: DataFrame,
    ranks: bytes,
    pattern: str = SPLIT_PATTERN,
    chunk_chars: int = 1 << 16,
    overlap_chars: int = 1 << 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each text's tokens: ``id_col`` and ``tokens``, packed, one row per input row.

    Texts are encoded as they are, without special tokens; their spelling in a text is
    ordinary text. A NULL or empty text has no tokens, and NULL and repeated ids stay as
    they are. Other columns are ignored. Texts over ``chunk_chars`` are encoded in parts,
    copies of them once.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    short = texts.where(~long).mapInArrow(
        functools.partial(_encode, ranks=ranks, pattern=pattern), f"id {id_type}, tokens binary"
    )
    texts = texts.where(long)
    encoded = stored(_long_texts(texts, ranks, pattern, chunk_chars, overlap_chars), JOB)
    keys = stored(texts.select("id", F.sha2("text", 256).alias("key")), JOB)
    return short.unionByName(keys.join(encoded, "key").select("id", "tokens")).withColumnRenamed("id", id_col)


def _decode(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    token_of = {rank: token for token, rank in _token_ranks(ranks).items()}
    for batch in _small(batches):
        tokens = (np.frombuffer(t.as_py() or b"", "<u4").tolist() for t in batch.column("tokens"))
        decoded = [b"".join(map(token_of.__getitem__, ids)) for ids in tokens]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], [*batch.schema.names, "decoded"])


def decode_tokens(rows: DataFrame, ranks: bytes) -> DataFrame:
    """Adds ``decoded``, the bytes that the packed ``tokens`` of a row stand for.

    A part of a text may end inside a character, so these are bytes, not text. NULL gives
    no bytes, and a token outside the vocabulary is an error.
    """
    rows = rows.drop("decoded")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields]
    return rows.mapInArrow(functools.partial(_decode, ranks=ranks), ", ".join([*fields, "decoded binary"]))


def tokenized_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of all ``documents``, and of the texts decoded again.

    ``vocabulary`` is the path of a rank file, by default that of many languages in the
    folder ``TOKENIZER_DIR``.
    """
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = encode_texts(read_table(spark, folder, "documents"), ranks)
    return decode_tokens(encoded, ranks).select(
        "doc_id",
        F.floor(F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
