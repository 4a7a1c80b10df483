"""Comparing and following releases of the register.

Two releases hold the same applications, most of them unchanged. Comparisons first find the
applications whose records differ at all, by hashes, and look at columns only for those.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marklake.functions.periods import decade_of
from marklake.workspace import stored

KEY = "application_number"


def application_status_history(*releases: DataFrame) -> DataFrame:
    """Every application's successive statuses with the days on which they held.

    A record that repeats the status just before it adds no version. ``valid_to`` is the
    next version's first day, NULL for the current one.
    """
    codes = ["wipo_status_code", "cipo_status_code"]
    records = None
    for release in releases:
        rows = release.where(F.col("current_status_date").isNotNull()).select(KEY, F.col("current_status_date").alias("valid_from"), *codes)
        records = rows if records is None else records.unionByName(rows)
    order = Window.partitionBy(KEY).orderBy("valid_from", "cipo_status_code", "wipo_status_code")
    before = F.lag(F.struct(*codes)).over(order)
    changes = records.distinct().withColumn("before", before).where(~F.col("before").eqNullSafe(F.struct(*codes)))
    valid_to = F.lead("valid_from").over(order)
    last = F.row_number().over(order) == F.count(F.lit(1)).over(Window.partitionBy(KEY))
    return changes.select(
        KEY,
        F.row_number().over(order).cast("bigint").alias("version"),
        "valid_from",
        valid_to.alias("valid_to"),
        *codes,
        last.alias("is_current"),
    )


def _fingerprints(release: DataFrame) -> DataFrame:
    """One row per key that tells sets of records apart, whatever their order and copies."""
    # Hashes skip NULLs, so which columns are NULL is hashed as well.
    values = [*release.columns, *[F.col(c).isNull() for c in release.columns]]
    hashed = release.select(KEY, F.xxhash64(*values).alias("h1"), F.xxhash64(F.lit(1), *values).alias("h2")).distinct()
    return hashed.groupBy(KEY).agg(F.struct(F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"), F.count(F.lit(1)).alias("n")).alias("print"))


def release_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What changed per application and column: added, removed, or the values before and after."""
    a, b = _fingerprints(old).withColumnRenamed("print", "a"), _fingerprints(new).withColumnRenamed("print", "b")
    differing = stored(a.join(b, KEY, "full_outer").where(~F.col("a").eqNullSafe(F.col("b"))), "release_changes")
    nothing = F.lit(None).cast("array<string>")
    one_sided = differing.where("a is null or b is null").select(
        KEY,
        F.when(F.col("a").isNull(), "added").otherwise("removed").alias("change"),
        F.lit(None).cast("string").alias("column_name"),
        nothing.alias("old_values"),
        nothing.alias("new_values"),
    )

    both = differing.where("a is not null and b is not null").select(KEY)
    columns = [c for c in old.columns if c != KEY]

    def values(release: DataFrame, name: str) -> DataFrame:
        sets = [F.sort_array(F.collect_set(F.col(c).cast("string"))).alias(c) for c in columns]
        return release.join(both, KEY, "left_semi").groupBy(KEY).agg(*sets).select(KEY, F.struct(*columns).alias(name))

    compared = values(old, "old").join(values(new, "new"), KEY)
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_values"), F.col(f"new.{c}").alias("new_values")) for c in columns]
    changed = compared.select(KEY, F.lit("changed").alias("change"), F.inline(F.array(*cells))).where("old_values != new_values")
    return one_sided.unionByName(changed)


class YearlyMart:
    """A stored count per year that is brought up to date by its changed years alone.

    Each update appends the new counts of the years that changed, under one more revision; a
    reader takes the latest count of every year. The counts are absolute, so applying an
    update again finds nothing to change.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _rows(self) -> DataFrame:
        schema = "year bigint, count bigint, revision bigint"
        try:
            return self.spark.read.schema(schema).parquet(self.path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame:
        """(decade, year, count), without years that have no rows left."""
        latest = self._rows().groupBy("year").agg(F.max_by("count", "revision").alias("count"))
        return latest.where("count > 0").select(decade_of("year").alias("decade"), "year", "count")

    def update(self, mart: DataFrame) -> DataFrame:
        """Makes the stored counts equal ``mart``; returns every year's count before and after."""
        before = self.read().select("year", F.col("count").alias("count_before"))
        after = mart.select(F.col("year").cast("bigint").alias("year"), F.col("count").alias("count_after"))
        both = stored(before.join(after, "year", "full_outer").fillna(0, ["count_before", "count_after"]), "yearly_mart")
        revision = (self._rows().agg(F.max("revision")).first()[0] or 0) + 1
        changed = both.where("count_before != count_after")
        rows = changed.select("year", F.col("count_after").alias("count"), F.lit(revision).cast("bigint").alias("revision"))
        rows.coalesce(1).write.mode("append").parquet(self.path)
        return both.select(decade_of("year").alias("decade"), "year", "count_before", "count_after")
