"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a share of the corpus's words by its weight. A source whose share exceeds
its own size is repeated: complete epochs first, then a fraction of one more. The fraction
takes documents in Efraimidis-Spirakis order, by an exponential key divided by the
document's quality weight, until the source's word budget is filled; the document at the
boundary gives its first words only.

The boundary of each source is found from histograms of the keys: one over all keys, one
within the boundary bin, and last the keys of one narrow bin. So a source of any size is
summed by map-side combined aggregations, never ordered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marklake.sources.tables import read_table
from marklake.workspace import stored

JOB = "mixing"
BINS = 4096


def word_count(text: Column | str) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def letter_share(text: Column | str) -> Column:
    """A quality weight from 0.05 to 1: the share of letters and white space among characters."""
    odd = F.length(F.regexp_replace(text, r"[\p{L}\s]+", ""))
    share = 1 - odd / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.coalesce(share, F.lit(0.0)), F.lit(0.05))


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most_epochs: int = 3) -> DataFrame:
    """Adds ``target`` to one row per source with its ``source_size``.

    The list of sources is small enough for one task; their documents are never in it.
    Sources take the weights in turn, ordered by code point with NULL last. Together the
    targets are the size of all sources. None exceeds ``most_epochs`` times its source;
    what is over goes to the other sources by weight. Sources whose cap is lowest for their
    weight reach it first, so one pass in that order finds which are capped.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(most_epochs))
    capped_first = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = capped_first.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    marked = sizes.withColumn("weight", weight).withColumn("cap", cap)
    marked = marked.withColumn("capped", F.col("cap") * open_weight <= left * F.col("weight"))
    rest = F.sum("source_size").over(everything) - F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0.0)).over(everything)
    shared = F.sum(F.when(F.col("capped"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("capped"), F.col("cap")).otherwise(rest * F.col("weight") / shared)
    return marked.select("source", "source_size", F.least(target, F.col("cap")).alias("target"))


def with_draw_keys(docs: DataFrame, id_col: str, quality: Column, seed: int) -> DataFrame:
    """Adds ``draw``, from 0 to 1 and ascending in the exponential key k = -ln(u) / quality.

    It is k / (1 + k), which tells even the keys of very low weights apart.
    """
    uniform = (F.xxhash64(F.col(id_col), F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    key = -F.ln(uniform) / quality
    return docs.withColumn("draw", key / (1 + key))


def _boundary(sums: DataFrame, by: str) -> DataFrame:
    """Per source, the first value of ``by`` at which the running size reaches the budget."""
    running = F.sum("size").over(Window.partitionBy("source").orderBy(by))
    crossing = sums.withColumn("upto", F.col("before") + running)
    crossing = crossing.where((F.col("upto") >= F.col("budget")) & (F.col("upto") - F.col("size") < F.col("budget")))
    return crossing.withColumn("before", F.col("upto") - F.col("size")).drop("upto")


def draw_plan(sized: DataFrame, weights: Sequence[float] = (1, 2, 3), most_epochs: int = 3) -> DataFrame:
    """One row per source: its size, target, full epochs and where the partial epoch ends.

    ``sized`` has ``source``, ``size`` and ``draw`` per document. In the partial epoch,
    documents that draw below ``cut`` are taken whole and those at it by ``part``.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = source_targets(stored(sources, JOB), weights, most_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("epochs", epochs)
    budget = F.round("target").cast("bigint") - F.col("epochs") * F.col("source_size")
    sources = stored(sources.withColumn("budget", F.greatest(budget, F.lit(0))), JOB)

    at = sources.select("source", "budget", F.lit(0).cast("bigint").alias("before")).where("budget > 0")
    rows, columns = sized, ["source", "budget", "before"]
    for step in (BINS, BINS * BINS, None):
        value = F.col("draw") if step is None else F.floor(F.col("draw") * step)
        sums = rows.groupBy("source", value.alias("value")).agg(F.sum("size").alias("size")).where("size > 0")
        same = F.col("s.source").eqNullSafe(F.col("a.source"))
        joined = sums.alias("s").join(at.alias("a"), same).select("s.*", "a.budget", "a.before")
        at = stored(_boundary(joined, "value"), JOB)
        if step is not None:
            inside = F.col("r.source").eqNullSafe(F.col("a.source")) & (F.floor(F.col("r.draw") * step) == F.col("a.value"))
            rows = rows.alias("r").join(at.alias("a"), inside, "left_semi")
            at = at.select(*columns)
    cuts = at.select("source", F.col("value").alias("cut"), ((F.col("budget") - F.col("before")) / F.col("size")).alias("part"))
    same = F.col("p.source").eqNullSafe(F.col("c.source"))
    return stored(sources.alias("p").join(cuts.alias("c"), same, "left").select("p.*", "c.cut", "c.part"), JOB)


def with_taken(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``taken``, the words that the mix takes."""
    partial = (
        F.when(F.col("d.draw") < F.col("p.cut"), F.col("d.size"))
        .when(F.col("d.draw") == F.col("p.cut"), F.round(F.col("d.size") * F.col("p.part")).cast("bigint"))
        .otherwise(0)
    )
    taken = F.col("d.size") * F.col("p.epochs") + partial
    joined = sized.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
    return joined.select("d.*", "p.source_size", "p.target", taken.cast("bigint").alias("taken"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    most_epochs: int = 3,
    seed: int = 1,
    quality: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many words of each document a mix by source weights takes, repeats counted.

    ``quality`` is a positive weight per row, by default ``letter_share`` of the text.
    Returns ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``, one row per
    input row. NULL and empty texts have size 0 and are never taken; a NULL source is a
    source of its own. Rows that repeat an id draw the same key and share the boundary's
    remainder. The same rows always give the same mix.
    """
    weight = letter_share(text_col) if quality is None else quality
    sized = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        word_count(text_col).alias("size"),
        weight.alias("quality"),
    )
    sized = stored(with_draw_keys(sized, "doc_id", F.col("quality"), seed).drop("quality"), JOB)
    taken = with_taken(sized, draw_plan(sized, weights, most_epochs))
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def take_mix(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_epochs: int = 3, seed: int = 1, quality: Column | None = None
) -> DataFrame:
    """The rows of ``docs`` that the mix takes, with ``size``, ``source_size``, ``target`` and ``taken``.

    Like ``mix_sources``, with all columns of ``docs`` but those replaced by the four.
    Texts are not shuffled: they meet only the small plan of their source.
    """
    added = ("size", "source_size", "target", "taken", "draw")
    sized = docs.drop(*added).withColumn("size", word_count("text"))
    sized = with_draw_keys(sized, "doc_id", letter_share("text") if quality is None else quality, seed)
    plan = draw_plan(stored(sized.select("source", "size", "draw"), JOB), weights, most_epochs)
    return with_taken(sized, plan).where("taken > 0").drop("draw")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all ``documents`` by source, weighted 1, 2, 3 in turn."""
    return mix_sources(read_table(spark, folder, "documents"))
