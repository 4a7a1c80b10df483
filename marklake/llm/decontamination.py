"""Benchmark decontamination: documents that repeat passages of benchmark items.

Item texts are cut into windows of consecutive words, and a document is hit wherever a
whole window occurs in it. This is a containment join at threshold 1, so the necessary
prefix of a window is a single word: its rarest one. Words are ranked by their number of
occurrences in all documents. A document word equal to a window's rarest word fixes where
the window would have to start; bounds on that position and on the document's length come
first, then all words are compared. Everything happens while a document is scanned, and
only hits are shuffled.

The windows are broadcast in blocks of bounded size, so a benchmark of any size works.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marklake.sources.tables import read_table
from marklake.workspace import stored

JOB = "decontamination"
BLOCK_BYTES = 32 << 20
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: str) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, as written."""
    return F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), SEPARATORS, -1), "")


def _lowered(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _blocks(df: DataFrame, bytes_of: Column, key: str) -> Iterator[DataFrame]:
    """``df`` in blocks of about ``BLOCK_BYTES``, each marked for broadcasting."""
    total = df.agg(F.sum(bytes_of)).first()[0] or 0
    blocks = math.ceil(total / BLOCK_BYTES)
    for i in range(blocks):
        yield F.broadcast(df.where(F.pmod(F.xxhash64(key), F.lit(blocks)) == i))


def _union(parts: list[DataFrame], empty: DataFrame) -> DataFrame:
    out = parts[0] if parts else empty
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """(item_id, window): the runs of ``size`` words of each item, or all its words if fewer."""
    words = items.select("item_id", _words("text").alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    windows = words.select("item_id", "words", F.explode(starts).alias("start"))
    joined = _lowered(F.array_join(F.slice("words", F.col("start"), size), " "))
    return windows.select("item_id", joined.alias("window")).distinct()


def _rarest_words(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """(window, length, rare, offset): the word of each window that fewest document words equal."""
    split = windows.select("window", F.split("window", " ").alias("words")).distinct()
    words = split.select("window", F.size("words").alias("length"), F.posexplode("words").alias("offset", "word"))
    # lower() also folds non-ASCII letters. It only has to map equal words to equal keys.
    words = stored(words.withColumn("word", F.lower("word")), JOB)
    vocabulary = stored(words.select("word").distinct(), JOB)
    found = [
        docs.select(F.explode("words").alias("w")).select(F.lower("w").alias("word")).join(block, "word")
        for block in _blocks(vocabulary, F.length("word") + 16, "word")
    ]
    seen = _union(found, vocabulary).select("word", F.lit(1).alias("n"))
    counts = stored(seen.unionByName(vocabulary.withColumn("n", F.lit(0))).groupBy("word").agg(F.sum("n").alias("n")), JOB)
    # Frequent words are in most windows, so windows must not be dealt out by their words.
    ranked = _union([words.join(block, "word") for block in _blocks(counts, F.length("word") + 24, "word")], words.withColumn("n", F.lit(0).cast("bigint")))
    rarest = ranked.groupBy("window", "length").agg(F.min(F.struct("n", "word", "offset")).alias("rarest"))
    return stored(rarest.select("window", "length", F.col("rarest.word").alias("rare"), "rarest.offset"), JOB)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 13,
    hit_percent: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document, the words inside any occurrence of an item's window of words.

    ``items`` has ``item_id`` and ``text``. A-Z equal a-z; other characters are compared as
    they are. Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit``, ``items``
    (the sorted ids, as strings, of items with an occurring window) and ``contaminated``,
    when at least ``hit_percent`` of the words are hit. NULL and empty texts have no words
    and are clean. Rows that repeat an id are judged by their own text. An item without an
    id counts for hits but is not listed.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text_col).alias("row"), _words(text_col).alias("words"))
    windows = stored(item_windows(items.select("item_id", "text"), window), JOB)
    anchors = _rarest_words(texts, windows)

    start = F.col("at") - F.col("offset")
    fits = (start >= 0) & (start + F.col("length") <= F.size("words"))
    same = _lowered(F.array_join(F.slice("words", start + 1, F.col("length")), " ")) == F.col("window")
    exploded = texts.select("doc_id", "row", "words", F.posexplode("words").alias("at", "word"))
    found = [
        exploded.join(block, (F.lower("word") == F.col("rare")) & fits & same).select(
            "row", start.alias("start"), (start + F.col("length")).alias("end"), "window"
        )
        for block in _blocks(anchors, F.length("window") + F.length("rare") + 40, "window")
    ]
    empty = windows.limit(0).select(F.lit(0).cast("bigint").alias("row"), F.lit(0).alias("start"), F.lit(0).alias("end"), "window")
    hits = stored(_union(found, empty), JOB)

    span = F.aggregate(
        F.sort_array(F.collect_set(F.struct("start", "end"))),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda sofar, s: F.struct(
            (sofar["n"] + F.greatest(s["end"] - F.greatest(s["start"], sofar["upto"]), F.lit(0))).alias("n"),
            F.greatest(s["end"], sofar["upto"]).alias("upto"),
        ),
        lambda sofar: sofar["n"],
    )
    covered = hits.groupBy("row").agg(span.cast("bigint").alias("n_hit"))
    ids = hits.select("row", "window").distinct().join(windows.where("item_id is not null"), "window")
    ids = ids.groupBy("row").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    counted = texts.select("doc_id", "row", F.size("words").cast("bigint").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("bigint"))
    return counted.join(covered, "row", "left").join(ids, "row", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * 100 >= F.col("n_words") * hit_percent)).alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` held against ``benchmark``: windows of 13 words, contaminated from 5 % hit."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
