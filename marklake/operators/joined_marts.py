"""Bringing the marts that need a join, or count names, up to date from changed rows alone.

If rows change on either side of a join, the counts change by the changed rows of the left
side joined to the right side as it was, and by the left side as it is now joined to the
changed rows of the right side. Removed rows count as -1. So a release is taken in by work on
the applications that it changes, and the stored counts are never built again.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marklake.functions.periods import decade_of
from marklake.operators.marts import canonical_counts, with_period
from marklake.operators.staging import active_applications, application_rows, known_role_parties, published_registrations, registrants, stg_classifications
from marklake.sources.versions import CommitLog
from marklake.workspace import stored

KEY = "application_id"
GROUPS = ("year", "member")


class CountTable:
    """Stored counts by year and member that take in batches of signed changes.

    Each batch is stored under its name before a log lists it, and a reader adds up what is
    listed. Taking in a batch again, or after a stop, therefore never counts it twice.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log = CommitLog(spark, f"{self.root}/log", "batch", "folder")

    def read(self) -> DataFrame:
        """(year, member, count), without counts that have fallen to 0."""
        folders = [f"{self.root}/{entry.folder}" for entry in self.log.entries()]
        rows = self.spark.read.schema("year bigint, member string, count bigint").parquet(*folders)
        return rows.groupBy(*GROUPS).agg(F.sum("count").alias("count")).where("count != 0")

    def apply(self, batch: str, changes: DataFrame) -> None:
        if any(entry.batch == batch for entry in self.log.entries()):
            return
        folder = f"changes-{uuid.uuid4().hex}"
        changes.select(*GROUPS, F.col("count").cast("bigint").alias("count")).write.parquet(f"{self.root}/{folder}")
        self.log.append(batch=batch, folder=folder)


def _applications(applications: DataFrame) -> dict[str, DataFrame]:
    """What each mart takes from application rows: (application_id, year)."""
    rows = application_rows(applications)

    def dated(chosen: DataFrame, date: str) -> DataFrame:
        return with_period(chosen.select(KEY, date), date).select(KEY, "year")

    return {
        "filings_categories": dated(rows, "filing_date"),
        "registrations_categories": dated(published_registrations(rows), "registration_date"),
        "trademark_owners": active_applications(rows).select(KEY, F.lit(None).cast("bigint").alias("year")),
    }


def _members(sources: Mapping[str, DataFrame], codes: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """What each mart joins to applications: (application_id, member), names as written."""
    classes = stg_classifications(sources["cipo_classification"], codes["nice_classification_codes"])
    classes = classes.select(KEY, F.col("nice_classification_description").alias("member"))
    owners = registrants(known_role_parties(sources["interested_party"], codes["party_type_codes"]))
    owners = owners.select(KEY, F.col("party_name_original").alias("member"))
    return {"filings_categories": classes, "registrations_categories": classes, "trademark_owners": owners}


def _signed(removed: DataFrame, added: DataFrame) -> DataFrame:
    """How many more of each row there are; rows that stay cancel out before they are shuffled far."""
    rows = added.withColumn("n", F.lit(1)).unionByName(removed.withColumn("n", F.lit(-1)))
    return rows.groupBy(*added.columns).agg(F.sum("n").alias("n")).where("n != 0")


def mart_changes(
    before: Mapping[str, DataFrame], applications: DataFrame, added: Mapping[str, DataFrame], codes: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """By how much the counts of each mart change: (year, member, count).

    ``before`` holds the sources as they were. ``applications`` replaces their applications,
    and the rows of ``added`` come to the other three.
    """
    was, now = _applications(before["application_main"]), _applications(applications)
    there, new = _members(before, codes), _members(added, codes)
    out = {}
    for mart in now:
        changed = stored(_signed(was[mart], now[mart]), "mart_changes")
        moved = changed.join(there[mart], KEY).select(*GROUPS, "n")
        joined = now[mart].join(new[mart], KEY).select(*GROUPS, F.lit(1).cast("bigint").alias("n"))
        out[mart] = moved.unionByName(joined).groupBy(*GROUPS).agg(F.sum("n").alias("count")).where("count != 0")
    name = F.col("contact_name_of_plaintiff").alias("member")
    out["plaintiffs"] = added["opposition_case"].groupBy(name).agg(F.count(F.lit(1)).alias("count"))
    for mart in ("trademark_owners", "plaintiffs"):
        named = canonical_counts(out[mart], "member", "count", "member")
        out[mart] = named.select(F.lit(None).cast("bigint").alias("year"), "member", "count")
    return out


def compare_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """(decade, year, member, count_before, count_after) of all counts in either state."""
    zero = F.lit(0).cast("bigint")
    rows = before.select(*GROUPS, F.col("count").alias("count_before"), zero.alias("count_after")).unionByName(
        after.select(*GROUPS, zero.alias("count_before"), F.col("count").alias("count_after"))
    )
    sums = rows.groupBy(*GROUPS).agg(F.sum("count_before").alias("count_before"), F.sum("count_after").alias("count_after"))
    return sums.select(decade_of("year").alias("decade"), *GROUPS, "count_before", "count_after")
