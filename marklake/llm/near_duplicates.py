"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link when their shingle sets are similar enough, and linked documents form
groups. Links are found by prefix filters under several global token orders. If two sets
overlap in at least ``o`` shingles, their first ``size - o + 1`` shingles share one under
*every* order, so pairs that fail under any order need no verification:

1. Hash order. A prefix is the smallest hashes of the set. Documents whose prefix shares
   too few shingles with other documents drop out; that is most of a corpus, and only
   these short prefixes of it are shuffled. Copies with equal sets count as one from here.
2. Rarity order over the remaining documents. Shingles of one document go first and passages
   that many documents share go last, so few documents meet in a prefix shingle.
3. The reverse hash order, together with 1 again, for each pair that is left.

Documents meeting in a shingle are not paired with each other. Each is first compared with
the one that shares most of its content, the hub, which unites large groups of copies in as
many comparisons as members. Only documents still outside their hub's group are then
compared with the others, if what they share with any document can be enough for the
smallest of them, and behind a bound on the overlap from 1,024-bit set digests.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marklake.llm.words import find_words, mix, shingles, text_slices
from marklake.operators.graphs import connected_components
from marklake.sources.tables import read_table
from marklake.workspace import stored

JOB = "near-duplicates"
DIGEST_WORDS = 16
DIGEST = [f"digest{i}" for i in range(DIGEST_WORDS)]

#: Shingles that a hash-order prefix must share, as a percentage of the least overlap. More
#: lengthens the prefixes and lets fewer documents through that only share passages.
SHARED_PERCENT = 10

#: Rows of 64 bits that mark candidate ids: 2 MB at most, whatever the number of documents.
MARK_ROWS = 1 << 18


def _ceil_percent(percent: int, n):
    return (n * percent + 99) // 100


def _shingle_sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, ascending distinct shingle hashes) of each text in the batch."""
    for first, data, offsets in text_slices(batch.column("text")):
        hashes, texts = shingles(find_words(data, offsets), size)
        bounds = np.searchsorted(texts, np.arange(len(offsets)))
        for i in range(len(offsets) - 1):
            yield first + i, np.unique(hashes[bounds[i] : bounds[i + 1]])


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    values = np.concatenate(arrays).view(np.int64) if arrays else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _sketches(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, high, low, prefixes = [], [], [], []
        for _, found in _shingle_sets(batch, size):
            n = len(found)
            least = _ceil_percent(percent, n)
            sizes.append(n)
            high.append(found.sum(dtype=np.uint64))
            low.append(mix(found).sum(dtype=np.uint64))
            prefixes.append(found[: n - least + _ceil_percent(SHARED_PERCENT, least)])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array(sizes, pa.int64()),
                pa.array(np.array(high, np.uint64).view(np.int64)),
                pa.array(np.array(low, np.uint64).view(np.int64)),
                _lists(prefixes),
            ],
            ["id", "n", "set_high", "set_low", "prefix"],
        )


def _digest(found: np.ndarray) -> np.ndarray:
    """One bit per hash value modulo 1,024: whether an odd number of shingles fall on it.

    Digests of two sets differ in at most as many bits as the sets do in shingles.
    """
    odd = np.bincount((mix(found) % np.uint64(64 * DIGEST_WORDS)).astype(np.int64), minlength=64 * DIGEST_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _full_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [found for _, found in _shingle_sets(batch, size)]
        digests = np.array([_digest(found) for found in sets], np.int64).reshape(-1, DIGEST_WORDS)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array([len(found) for found in sets], pa.int64()),
                _lists(sets),
                *(pa.array(np.ascontiguousarray(column)) for column in digests.T),
            ],
            ["id", "n", "tokens", *DIGEST],
        )


def _least(percent: int, n: str) -> Column:
    """The fewest shingles that a set of ``n`` shares with any set it links with."""
    return F.ceil(F.col(n) * percent / 100)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose sets meet under both hash orders and are similar enough."""

    def side(name: str) -> DataFrame:
        return sets.select(F.col("id").alias(name), F.col("n").alias(f"n_{name}"), F.col("tokens").alias(f"tokens_{name}"))

    def ends(name: str, last: bool) -> Column:
        length = (F.col(f"n_{name}") - _least(percent, f"n_{name}") + 1).cast("int")
        return F.slice(f"tokens_{name}", -length if last else F.lit(1), length)

    overlap = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(F.arrays_overlap(ends("a", False), ends("b", False)))
        .where(F.arrays_overlap(ends("a", True), ends("b", True)))
        .where(overlap * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent)
        .select("a", "b")
    )


def _candidates(sketches: DataFrame, percent: int) -> DataFrame:
    """One document per distinct set that may link with another set."""
    postings = sketches.select("id", "set_low", F.explode("prefix").alias("token"))
    owners = postings.groupBy("token").agg(F.min("set_low").alias("first"), F.max("set_low").alias("last"))
    shared = stored(owners.where(F.col("first") != F.col("last")).select("token"), JOB)
    hits = postings.select("id", "token").join(shared, "token").groupBy("id").agg(F.count(F.lit(1)).alias("hits"))
    # A partner may be as small as the least overlap, and its prefix is then shorter too.
    partner = F.ceil(_least(percent, "n") * percent / 100)
    kept = sketches.select("id", "n", "set_high", "set_low").join(stored(hits, JOB), "id")
    kept = kept.where(F.col("hits") >= F.ceil(partner * SHARED_PERCENT / 100))
    return stored(kept.groupBy("set_high", "set_low").agg(F.min("id").alias("id")).select("id"), JOB)


def _texts_of(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """The candidates' texts.

    A broadcast bitmap of hashed ids drops most other texts where they are read, so the
    exact join after it shuffles few of them.
    """
    hashed = F.xxhash64("id")
    row, bit = F.pmod(F.shiftright(hashed, 6), F.lit(MARK_ROWS)), F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(hashed, F.lit(64)).cast("int"))
    marks = stored(candidates.groupBy(row.alias("row")).agg(F.bit_or(bit).alias("marks")), JOB)
    marked = texts.join(F.broadcast(marks), row == F.col("row")).where(F.col("marks").bitwiseAND(bit) != 0)
    return marked.select("id", "text").join(candidates, "id", "left_semi")


def _rare_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """(id, n, shared, token): each set's prefix in rarity order, without unshared shingles."""
    tokens = sets.select("id", F.explode("tokens").alias("token"))
    counts = stored(tokens.groupBy("token").agg(F.count(F.lit(1)).alias("df")).where("df > 1"), JOB)
    ordered = (
        tokens.join(counts, "token")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("ordered"))
        .join(sets.select("id", "n"), "id")
        .withColumn("shared", F.size("ordered"))
        .where(F.col("shared") >= _least(percent, "n"))
    )
    prefix = F.slice("ordered", F.lit(1), (F.col("shared") - _least(percent, "n") + 1).cast("int"))
    return stored(ordered.select("id", "n", "shared", F.explode(prefix["token"]).alias("token")), JOB)


def _remaining_pairs(postings: DataFrame, heads: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups that share a prefix token and may still be similar enough."""
    grouped = postings.join(labels, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")
    leaders = heads.join(labels.withColumnRenamed("id", "hub"), "hub", "left")
    leaders = stored(leaders.select("token", "smallest", F.coalesce("component", "hub").alias("leader")), JOB)
    # Pages that share a template but have much text of their own reach no partner at all.
    in_reach = F.col("shared") * (100 + percent) >= (F.col("n") + F.col("smallest")) * percent
    reaching = stored(stored(grouped, JOB).join(leaders, "token").where(in_reach).drop("smallest"), JOB)
    outside = reaching.where(F.col("group") != F.col("leader"))
    open_tokens = stored(outside.select("token").distinct(), JOB)
    digests = sets.select("id", *DIGEST)
    a = stored(outside.join(digests, "id"), JOB).alias("a")
    b = stored(reaching.join(open_tokens, "token").join(digests, "id"), JOB).alias("b")
    sizes = F.col("a.n") + F.col("b.n")
    differing = sum((F.bit_count(F.col(f"a.{d}").bitwiseXOR(F.col(f"b.{d}"))) for d in DIGEST), F.lit(0))
    near = (
        (F.col("a.token") == F.col("b.token"))
        & (F.col("a.group") != F.col("b.group"))
        & (F.least("a.shared", "b.shared") * (100 + percent) >= sizes * percent)
        & (differing * (100 + percent) <= sizes * (100 - percent))
    )
    pairs = a.join(b, near).select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"))
    return stored(pairs.distinct(), JOB)


def near_duplicate_groups(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups documents linked by a shingle-set Jaccard similarity of ``percent`` or more.

    Words are runs without white space, with A-Z in lower case. A text with fewer than
    ``words`` words is one shingle; NULL, empty and blank texts link with nothing. Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links,
    one row per input row. Rows that repeat an id share its group. A row without an id
    links with nothing and has a NULL group. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(
        texts.mapInArrow(
            partial(_sketches, size=words, percent=percent),
            "id bigint, n bigint, set_high bigint, set_low bigint, prefix array<bigint>",
        ),
        JOB,
    )
    usable = sketches.where("id is not null and n > 0")
    candidates = _candidates(usable, percent)
    sets = stored(
        _texts_of(candidates, texts).mapInArrow(
            partial(_full_sets, size=words),
            "id bigint, n bigint, tokens array<bigint>, " + ", ".join(f"{d} bigint" for d in DIGEST),
        ),
        JOB,
    )
    postings = _rare_prefixes(sets, percent)
    centre = F.max(F.struct((F.col("shared") / F.col("n")).alias("share"), (-F.col("id")).alias("id")))
    heads = postings.groupBy("token").agg(centre.alias("centre"), F.count(F.lit(1)).alias("members"), F.min("n").alias("smallest"))
    heads = stored(heads.where("members > 1").select("token", "smallest", (-F.col("centre.id")).alias("hub")), JOB)
    to_hub = postings.join(heads, "token").where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    links = stored(_verified(stored(to_hub.distinct(), JOB), sets, percent), JOB)
    nodes = sets.select(F.col("id").alias("node"))
    labels = stored(_components(nodes, links), JOB)
    more = stored(_verified(_remaining_pairs(postings, heads, labels, sets, percent), sets, percent), JOB)
    groups = _components(nodes, links.unionByName(more))

    # From the representatives back to all copies of their sets.
    keys = ["set_high", "set_low"]
    classes = usable.groupBy(*keys).agg(F.min("id").alias("id")).join(groups, "id", "left")
    classes = stored(classes.select(*keys, F.coalesce("component", "id").alias("component")), JOB)
    return sketches.join(classes, keys, "left").select(
        F.col("id").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull() & (F.col("n") > 0), F.col("component")).otherwise(F.col("id")).alias("component_id"),
    )


def _components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    edges = links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    return connected_components(nodes, edges).withColumnRenamed("node", "id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: four-word shingles, similarity 0.85 or more."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), words=4, percent=85)
