"""Keyed state of applications: one current record per application number.

Records of an application rank by the latest current_status_date (NULL earliest), then the
highest cipo_status_code (NULL lowest). The first of them is an aggregate ``max`` over a
struct that leads with those two keys, so it runs with map-side partial aggregation: an
application number repeated millions of times is reduced on every map task before the
shuffle instead of being sorted in one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marklake.sources.versions import VersionedTable
from marklake.workspace import stored

KEY = "application_number"


def record_rank(prefix: str = "") -> Column:
    """What records of one application are compared by, ascending."""
    date, code = F.col(f"{prefix}current_status_date"), F.col(f"{prefix}cipo_status_code")
    return F.struct(
        date.isNotNull().alias("has_date"), date.alias("date"), code.isNotNull().alias("has_code"), code.alias("code")
    )


def latest_records(applications: DataFrame, key: str = KEY) -> DataFrame:
    """One row per key, all columns of the chosen record, in the input's column order."""
    rest = [c for c in applications.columns if c != key]
    record = F.struct(record_rank().alias("__rank"), *rest)
    picked = applications.groupBy(key).agg(F.max(record).alias("__pick"))
    return picked.select(*[key if c == key else F.col(f"__pick.`{c}`").alias(c) for c in applications.columns])


def merge_into_state(state: VersionedTable, updates: DataFrame, key: str = KEY) -> DataFrame:
    """Upserts a batch of records into a stored state table with one row per key.

    A stored record gives way to the batch's best one unless it ranks higher. Late, older
    records therefore change nothing, and keys missing from the batch stay. Returns the
    state afterwards with ``action``: 'inserted', 'replaced' or 'kept'.
    """
    new = latest_records(updates, key)
    old = state.read()
    if old is None:
        old = new.limit(0)
    here = F.lit(True)
    sides = [old.withColumn("__here", here).alias("old"), new.withColumn("__here", here).alias("new")]
    joined = sides[0].join(sides[1], F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")), "full_outer")
    newer = F.col("new.__here") & (F.col("old.__here").isNull() | (record_rank("new.") >= record_rank("old.")))
    action = F.when(~F.coalesce(newer, F.lit(False)), "kept").when(F.col("old.__here").isNull(), "inserted").otherwise("replaced")
    take_new = action != "kept"
    columns = [F.when(take_new, F.col(f"new.`{c}`")).otherwise(F.col(f"old.`{c}`")).alias(c) for c in updates.columns]
    merged = stored(joined.select(*columns, action.alias("action")), "state")
    state.replace(merged.drop("action"))
    return merged
