"""Report queries over the marts: top lists, ranks, side-by-side series, drill-down, filters.

Global ranks are computed without a single-partition window over all names: the rank of
a value is 1 + the number of rows with a strictly greater value, so it only needs the
histogram of distinct values. Distinct positive counts summing to T number at most
sqrt(2T), which bounds that histogram whatever the number of names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marklake.functions.names import NAME_RULES, NameRule, with_canonical_name
from marklake.functions.periods import decade_of
from marklake.schemas import PARTY_REGISTRANT
from marklake.workspace import stored


def newest_first(mart: DataFrame) -> DataFrame:
    """A yearly mart ordered from the newest year to the oldest."""
    return mart.orderBy(F.desc("year"))


def top_names(counts: DataFrame, name_col: str, n: int = 10) -> DataFrame:
    """The first ``n`` non-NULL names by count descending, then name ascending (binary order).

    Planned as a single TakeOrderedAndProject: each partition keeps its own top ``n``.
    """
    return (
        counts.where(F.col(name_col).isNotNull())
        .orderBy(F.desc("count"), F.asc(name_col))
        .limit(n)
        .select(name_col, "count")
    )


def rank_small(rows: DataFrame, value_col: str, rank_col: str = "rank") -> DataFrame:
    """Competition rank (1, 1, 3) over an already bounded set of rows, e.g. a top-n list."""
    return rows.withColumn(rank_col, F.rank().over(Window.orderBy(F.desc(value_col))).cast("bigint"))


def competition_rank(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Adds rank = 1 + number of rows whose value is strictly greater, over the whole input.

    Ranks are derived from the value histogram (bounded by sqrt(2 * total) distinct values
    for counts) and joined back, so no task ever sees all rows.
    """
    hist = df.groupBy(F.col(value_col).alias("__v")).agg(F.count(F.lit(1)).alias("__freq"))
    greater = Window.orderBy(F.desc("__v")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        "__v", (F.coalesce(F.sum("__freq").over(greater), F.lit(0)) + F.lit(1)).cast("bigint").alias(rank_col)
    )
    return df.join(ranks, df[value_col].eqNullSafe(ranks["__v"]), "left").drop("__v")


def registered_by_category(registrations_categories: DataFrame, grain: str = "decade") -> DataFrame:
    """Registrations per Nice class description by decade or by year."""
    _check_grain(grain)
    return registrations_categories.groupBy(
        F.col(grain).alias("period"), "nice_classification_description"
    ).agg(F.sum("count").cast("bigint").alias("count"))


def _check_grain(grain: str) -> None:
    if grain not in ("decade", "year"):
        raise ValueError(f"grain must be 'decade' or 'year', not {grain!r}")


def applications_and_registrations(filings: DataFrame, registrations: DataFrame, grain: str = "decade") -> DataFrame:
    """Filings and registrations side by side per period; a side without the period shows 0."""
    _check_grain(grain)
    f = filings.groupBy(F.col(grain).alias("period")).agg(F.sum("count").alias("filings"))
    r = registrations.groupBy(F.col(grain).alias("period")).agg(F.sum("count").alias("registrations"))
    return f.join(r, on="period", how="full").select(
        "period",
        F.coalesce("filings", F.lit(0)).cast("bigint").alias("filings"),
        F.coalesce("registrations", F.lit(0)).cast("bigint").alias("registrations"),
    )


def registered_vs_disputed(trademark_owners: DataFrame, plaintiffs: DataFrame) -> DataFrame:
    """Per non-NULL canonical name: marks held as registrant and oppositions brought as plaintiff."""
    o = trademark_owners.where(F.col("party_name").isNotNull()).select(
        F.col("party_name").alias("name"), F.col("count").alias("registered")
    )
    p = plaintiffs.where(F.col("plaintiff_name").isNotNull()).select(
        F.col("plaintiff_name").alias("name"), F.col("count").alias("disputed")
    )
    return o.join(p, on="name", how="full").select(
        "name",
        F.coalesce("registered", F.lit(0)).cast("bigint").alias("registered"),
        F.coalesce("disputed", F.lit(0)).cast("bigint").alias("disputed"),
    )


def registered_vs_disputed_ranked(report: DataFrame) -> DataFrame:
    """The registered-versus-disputed rows with a competition rank on each side."""
    ranked = competition_rank(report, "registered", "registered_rank")
    ranked = competition_rank(ranked, "disputed", "disputed_rank")
    return ranked.select("name", "registered", "disputed", "registered_rank", "disputed_rank")


def drill_periods(mart: DataFrame, dims: Sequence[str] = ()) -> DataFrame:
    """Year rows and decade subtotals in one result, told apart by ``level``.

    One grouping-sets aggregate computes both levels from a single scan of the mart.
    """
    keys = ["decade", "year", *dims]
    rolled = mart.groupingSets([keys, ["decade", *dims]], *keys).agg(
        F.sum("count").cast("bigint").alias("count"), F.grouping("year").alias("__gy")
    )
    return rolled.select(
        F.when(F.col("__gy") == 1, F.lit("decade")).otherwise(F.lit("year")).alias("level"),
        *keys,
        "count",
    )


def cross_filter(
    mart: DataFrame,
    nice_classification_codes: DataFrame,
    first_year: int,
    last_year: int,
    class_codes: Sequence[int],
    by: str = "decade",
) -> DataFrame:
    """Restricts a category mart to a year range and a set of Nice classes, totalled by ``by``."""
    wanted = nice_classification_codes.where(F.col("nice_classification_code").isin(list(class_codes))).select(
        "nice_classification_description"
    )
    rows = mart.where(F.col("year").between(first_year, last_year)).join(
        F.broadcast(wanted), on="nice_classification_description", how="left_semi"
    )
    return rows.groupBy(by).agg(F.sum("count").cast("bigint").alias("count"))


MART_MEMBERS = {
    "filings": "decade",
    "registrations": "decade",
    "filings_categories": "nice_classification_description",
    "registrations_categories": "nice_classification_description",
    "trademark_owners": "party_name",
    "plaintiffs": "plaintiff_name",
}


def cross_filter_marts(
    marts: Mapping[str, DataFrame],
    nice_classification_codes: DataFrame,
    decades: Sequence[int] = (),
    class_codes: Sequence[int] = (),
    names: Sequence[str] = (),
) -> DataFrame:
    """One selection applied to every mart that has such a column, each totalled by its member.

    An empty selection filters nothing. Returns (mart, member, count).
    """
    wanted = nice_classification_codes.where(F.col("nice_classification_code").isin(list(class_codes)))
    out = None
    for name, mart in marts.items():
        member = MART_MEMBERS[name]
        if decades and "decade" in mart.columns:
            mart = mart.where(F.col("decade").isin(list(decades)))
        if class_codes and "nice_classification_description" in mart.columns:
            mart = mart.join(wanted, "nice_classification_description", "left_semi")
        if names and member in ("party_name", "plaintiff_name"):
            mart = mart.where(F.col(member).isin(list(names)))
        part = mart.groupBy(F.col(member).cast("string").alias("member")).agg(F.sum("count").cast("bigint").alias("count"))
        part = part.select(F.lit(name).alias("mart"), "member", "count")
        out = part if out is None else out.unionByName(part)
    return out


def cumulative_by_year(mart: DataFrame) -> DataFrame:
    """Running total of a yearly mart from its earliest year on.

    A yearly mart has one row per calendar year, so the single ordered window sees at most
    a few thousand rows however large the register grows.
    """
    yearly = mart.groupBy("year").agg(F.sum("count").alias("count"))
    w = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return yearly.select(
        decade_of("year").alias("decade"),
        "year",
        F.col("count").cast("bigint").alias("count"),
        F.sum("count").over(w).cast("bigint").alias("cumulative"),
    )


def long_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """All rows of several marts as (mart, decade, year, member, count), NULL where a mart has none."""
    out = None
    for name, mart in marts.items():
        member = [c for c in mart.columns if c not in ("decade", "year", "count")]
        columns = [F.col(c) if c in mart.columns else F.lit(None).cast("bigint").alias(c) for c in ("decade", "year")]
        members = F.col(member[0]) if member else F.lit(None).cast("string")
        part = mart.select(F.lit(name).alias("mart"), *columns, members.alias("member"), F.col("count").cast("bigint").alias("count"))
        out = part if out is None else out.unionByName(part)
    return out


def linked_sources(
    sources: Mapping[str, DataFrame],
    owner: str | None = None,
    class_codes: Sequence[int] = (),
    years: tuple[int, int] | None = None,
    rules: Sequence[NameRule] = NAME_RULES,
) -> dict[str, DataFrame]:
    """The four sources as one dashboard choice leaves them, whichever table it was made in.

    ``owner`` is a registrant's canonical name, ``class_codes`` are Nice classes and ``years``
    the first and last year of registration. A choice keeps only matching rows of its own kind
    (registrants, classes or applications) and, of all sources, the rows whose application has
    one. Several choices must all be met; without any, the sources are as they were.
    """
    kept, matches = dict(sources), []
    if owner is not None:
        parties = sources["interested_party"]
        registrant = F.coalesce(F.col("party_type_code") == PARTY_REGISTRANT, F.lit(False))
        named = with_canonical_name(parties.where(registrant), "party_name", "__owner", rules)
        chosen = named.where(F.col("__owner") == owner).drop("__owner")
        kept["interested_party"] = parties.where(~registrant).unionByName(chosen)
        matches.append(chosen)
    if class_codes:
        kept["cipo_classification"] = sources["cipo_classification"].where(F.col("nice_classification_code").isin(list(class_codes)))
        matches.append(kept["cipo_classification"])
    if years:
        kept["application_main"] = sources["application_main"].where(F.year("registration_date").between(*years))
        matches.append(kept["application_main"])
    if not matches:
        return kept
    numbers = matches[0].select("application_number")
    for other in matches[1:]:
        numbers = numbers.join(other.select("application_number"), "application_number", "left_semi")
    numbers = stored(numbers.distinct(), "linked_choice")
    return {name: rows.join(numbers, "application_number", "left_semi") for name, rows in kept.items()}
