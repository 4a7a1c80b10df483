"""Tokens against the tokenizer library on whole texts, and exact round trips."""

from __future__ import annotations

import functools
import os
import random

import numpy as np
import pytest
import tiktoken

from marklake.llm import tokens
from marklake.llm.tokens import SPLIT_PATTERN, boundaries, decode_tokens, encode_texts, read_ranks, stitch


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@functools.cache
def library(ranks):
    return tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens._token_ranks(ranks), special_tokens={})


def expected(ranks, text):
    return library(ranks).encode_ordinary(text or "")


# Made-up texts that are hard to cut: long runs, contractions, white space of all kinds.
HARD = [
    None,
    "",
    " ",
    "a",
    "x" * 500,
    " " * 500 + "x",
    "\n\n \t\r\n" * 60 + "end",
    "we'll they're it's I'd '''' 'll" * 40,
    "<|endoftext|> is text " * 20,
    "日本語のテキスト。改行なし" * 40,
    "é  x\U0001f600 " * 50,
    "\x00\x1c\x85 1234567890123 ... !!! " * 30,
]


def test_hard_texts_in_small_chunks(spark, ranks):
    docs = [(i % 7 if i % 5 else None, text, "other") for i, text in enumerate(HARD + HARD[4:7])]
    frame = spark.createDataFrame(docs, "doc_id int, text string, tokens string")
    got = decode_tokens(encode_texts(frame, ranks, chunk_chars=64, overlap_chars=16), ranks).collect()
    found = sorted((str(r.doc_id), np.frombuffer(r.tokens, "<u4").tolist(), bytes(r.decoded)) for r in got)
    assert found == sorted((str(i), expected(ranks, t), (t or "").encode()) for i, t, _ in docs)
    assert encode_texts(frame.limit(0), ranks).count() == 0


def test_parts_meet_between_pre_tokens(ranks):
    rng = random.Random(5)
    for _ in range(300):
        text = "".join(rng.choice(["a", "Zé", "'", "'ll", "s", " ", "  ", "\n", "\n\n", "7", "!", "。"]) for _ in range(rng.randint(30, 200)))
        size, overlap = rng.randint(5, 40), rng.randint(4, 20)
        chunks = [text[s : s + size + overlap] for s in range(0, max(len(text) - overlap, 1), size)]
        parts = list(stitch(chunks, [boundaries(c, SPLIT_PATTERN) for c in chunks], size, SPLIT_PATTERN))
        assert "".join(parts) == text
        assert sum((expected(ranks, p) for p in parts), []) == expected(ranks, text)


def test_a_run_of_spaces_that_the_library_rejects(ranks):
    encoding = tokens._encoding(ranks, SPLIT_PATTERN)
    run, rest = " " * 1_500_000, "we'll  see"
    got = np.frombuffer(tokens._packed_tokens(encoding, run + rest, SPLIT_PATTERN), "<u4").tolist()
    assert encoding.decode_bytes(got).decode() == run + rest
    assert got[-4:] == expected(ranks, " " + rest)[-4:]


def test_sample_documents(spark, sf001, ranks):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    texts = dict(docs.collect())
    got = decode_tokens(encode_texts(docs, ranks, chunk_chars=3000), ranks).collect()
    assert len(got) == len(texts)
    for r in got:
        assert bytes(r.decoded).decode() == texts[r.doc_id]
        assert np.frombuffer(r.tokens, "<u4").tolist() == expected(ranks, texts[r.doc_id])
