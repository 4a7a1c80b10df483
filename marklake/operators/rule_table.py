"""Canonical names by a table of rules, of which there may be very many.

A rule's needle may stand anywhere in a name, so trying all rules on all names is out of the
question. Instead each needle is filed under one short run of its characters, the one that the
fewest needles hold, and a name looks up its own runs. Only needles found there are compared
with the name in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marklake.functions.text import fold_text
from marklake.workspace import stored

JOB = "rule_table"

#: Characters of the runs by which needles are found; shorter needles are their own runs.
RUN = 8


def leading_word_rules(names: DataFrame, column: str) -> DataFrame:
    """One rule per first two words of the folded names: (needle, company).

    The company is the first, in binary order, of the names as written that begin so.
    """
    folded = names.where(F.col(column).isNotNull()).select(column).distinct().withColumn("folded", fold_text(column))
    needle = F.array_join(F.slice(F.split("folded", " "), 1, 2), " ")
    return folded.where("folded != ''").groupBy(needle.alias("needle")).agg(F.min(column).alias("company"))


def folded_counts(names: DataFrame, column: str) -> DataFrame:
    """(name_key, n_rows): how many rows hold each folded name that is not empty."""
    written = names.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    folded = written.select(fold_text(column).alias("name_key"), "n").where("name_key != ''")
    return folded.groupBy("name_key").agg(F.sum("n").alias("n_rows"))


def _runs(text: str, length: Column | int) -> Column:
    """The distinct runs of ``length`` characters; a text must have as many."""
    length = F.lit(length) if isinstance(length, int) else length
    places = F.sequence(F.lit(1), F.length(text) - length + 1)
    return F.array_distinct(F.transform(places, lambda at: F.substring(text, at, length)))


def match_rules(names: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds ``needle`` and ``company`` of the longest needle in ``name_key``, NULL without one.

    Both sides are folded text; ``name_key`` must be unique. Of needles of equal length the
    first in binary order wins. Rules with an empty or NULL needle match nothing.
    """
    rules = rules.where("needle != ''").withColumn("size", F.least(F.length("needle"), F.lit(RUN)))
    filed = stored(rules.withColumn("run", F.explode(_runs("needle", F.col("size")))), JOB)
    shared = filed.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    ranked = filed.join(shared, "run").groupBy("needle").agg(F.min(F.struct("n", "run", "company")).alias("best"))
    index = stored(ranked.select("needle", "best.company", "best.run"), JOB)
    # At most RUN different lengths reach the driver.
    sizes = [row[0] for row in index.select(F.length("run")).distinct().collect()]
    names = stored(names, JOB)
    runs = [F.when(F.length("name_key") >= size, _runs("name_key", size)).otherwise(F.array().cast("array<string>")) for size in sizes]
    looked_up = names.select("name_key", F.explode(F.flatten(F.array(*runs))).alias("run")) if sizes else names.select("name_key", F.lit("").alias("run"))
    hits = looked_up.join(index, "run").where(F.contains("name_key", "needle"))
    first = F.min(F.struct((-F.length("needle")).alias("order"), "needle", "company")).alias("rule")
    found = hits.groupBy("name_key").agg(first)
    return names.join(found, "name_key", "left").select(*names.columns, "rule.needle", "rule.company")
