"""The six count marts.

Every mart counts rows, never distinct marks: a class listed twice counts twice and a
repeated application row doubles what it joins to. The one-to-many joins are computed on
pre-aggregated sides, (key, group) -> row count on each side, then multiplied. That gives
the same counts as joining raw rows, but a key carried by millions of rows on both sides
costs (groups on the left) x (groups on the right) join rows instead of the raw product,
and map-side partial aggregation shrinks each side before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marklake.functions.names import NAME_RULES, NameRule, with_canonical_name
from marklake.functions.periods import decade_of, year_of
from marklake.operators.staging import active_applications, published_registrations, registrants

PERIOD_COLUMNS = ("decade", "year")


def with_period(df: DataFrame, date_col: str) -> DataFrame:
    """Adds ``year`` and ``decade`` of a date column, dropping rows whose date is NULL."""
    return (
        df.where(F.col(date_col).isNotNull())
        .withColumn("year", year_of(date_col))
        .withColumn("decade", decade_of("year"))
    )


def period_counts(rows: DataFrame, date_col: str, dims: Sequence[str] = ()) -> DataFrame:
    """Row counts by decade, year and any further dimensions of a date column."""
    return (
        with_period(rows, date_col)
        .groupBy("year", *dims)
        .agg(F.count(F.lit(1)).alias("count"))
        .select(decade_of("year").alias("decade"), "year", *dims, "count")
    )


def filings(applications: DataFrame) -> DataFrame:
    """Applications filed per decade and year, any status."""
    return period_counts(applications, "filing_date")


def registrations(applications: DataFrame) -> DataFrame:
    """Applications registered per decade and year, whatever their status now."""
    return period_counts(applications, "registration_date")


def weighted_join_counts(
    left: DataFrame, left_groups: Sequence[str], right: DataFrame, right_groups: Sequence[str], key: str
) -> DataFrame:
    """Row counts of ``left JOIN right USING (key)`` by left and right groups.

    Returns ``(*left_groups, *right_groups, count)``; each side is first reduced to its row
    count per (key, group), so skewed keys never multiply raw rows.
    """
    lhs = left.groupBy(key, *left_groups).agg(F.count(F.lit(1)).alias("__n_left"))
    rhs = right.groupBy(key, *right_groups).agg(F.count(F.lit(1)).alias("__n_right"))
    return (
        lhs.join(rhs, on=key, how="inner")
        .groupBy(*left_groups, *right_groups)
        .agg(F.sum(F.col("__n_left") * F.col("__n_right")).alias("count"))
    )


def _class_period_counts(applications: DataFrame, classes: DataFrame, date_col: str) -> DataFrame:
    dated = with_period(applications.select("application_id", date_col), date_col)
    counts = weighted_join_counts(
        dated, ["year"], classes, ["nice_classification_description"], "application_id"
    )
    return counts.select(
        decade_of("year").alias("decade"), "year", "nice_classification_description", "count"
    )


def filings_categories(applications: DataFrame, classes: DataFrame) -> DataFrame:
    """Application-class rows by filing decade, year and class description, any status."""
    return _class_period_counts(applications, classes, "filing_date")


def registrations_categories(applications: DataFrame, classes: DataFrame) -> DataFrame:
    """Application-class rows by registration decade, year and class, published registrations only."""
    return _class_period_counts(published_registrations(applications), classes, "registration_date")


def canonical_counts(
    raw_counts: DataFrame, raw_col: str, count_col: str, out_col: str, rules: Sequence[NameRule] = NAME_RULES
) -> DataFrame:
    """Re-keys counts by raw name to counts by canonical name (NULL stays its own group)."""
    named = with_canonical_name(raw_counts, raw_col, "__canonical", rules)
    return named.groupBy(F.col("__canonical").alias(out_col)).agg(F.sum(count_col).alias("count"))


def trademark_owners(
    applications: DataFrame, parties: DataFrame, rules: Sequence[NameRule] = NAME_RULES
) -> DataFrame:
    """Registrant rows on active applications, by canonical owner name.

    ``parties`` are parties of a known role with the raw name in ``party_name_original``
    (``known_role_parties``); names are canonicalised after counting by raw name.
    """
    active = active_applications(applications).select("application_id")
    owners = registrants(parties).select("application_id", "party_name_original")
    by_raw = weighted_join_counts(active, [], owners, ["party_name_original"], "application_id")
    return canonical_counts(by_raw, "party_name_original", "count", "party_name", rules)


def plaintiffs(
    opposition_case: DataFrame, rules: Sequence[NameRule] = NAME_RULES, name_column: str = "contact_name_of_plaintiff"
) -> DataFrame:
    """Opposition rows by the plaintiff's canonical name, with no filter.

    The name is that of the plaintiff's contact unless ``name_column`` names another column.
    """
    by_raw = opposition_case.groupBy(F.col(name_column).alias("raw_name")).agg(F.count(F.lit(1)).alias("count"))
    return canonical_counts(by_raw, "raw_name", "count", "plaintiff_name", rules)


PLAINTIFF_NAMES = {
    "by_contact": "contact_name_of_plaintiff",
    "by_plaintiff": "plaintiff_name",
    "by_legal": "plaintiff_legal_name",
}


def plaintiffs_by_name_column(opposition_case: DataFrame, rules: Sequence[NameRule] = NAME_RULES) -> DataFrame:
    """Opposition rows per canonical name under each of the three plaintiff name columns."""
    parts = None
    for column, source in PLAINTIFF_NAMES.items():
        mart = plaintiffs(opposition_case, rules, source)
        counts = [(F.col("count") if c == column else F.lit(0)).cast("bigint").alias(c) for c in PLAINTIFF_NAMES]
        part = mart.select(F.col("plaintiff_name").alias("name"), *counts)
        parts = part if parts is None else parts.unionByName(part)
    return parts.groupBy("name").agg(*[F.sum(c).alias(c) for c in PLAINTIFF_NAMES])
