"""Analytical queries over staged register data: owners, classes, agents and oppositions.

Shared techniques:

* One-to-many joins run on pre-aggregated sides (``weighted_join_counts``), so repeated
  or hot application numbers never multiply raw rows.
* Canonical names are computed after counting by raw name: the rule test then runs once
  per distinct spelling instead of once per row.
* Per-group top-k uses ``row_number`` under a filter; Spark plans a partial
  WindowGroupLimit before the shuffle, so each map task forwards at most k rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marklake.functions.names import NAME_RULES, NameRule, with_canonical_name
from marklake.functions.periods import decade_of, year_of
from marklake.functions.text import fold_text
from marklake.operators.marts import weighted_join_counts
from marklake.operators.staging import active_applications, is_active, published_registrations, registrants
from marklake.schemas import PARTY_CURRENT_OWNER, PARTY_REGISTRANT
from marklake.workspace import stored

NICE_CODE_RANGE = (0, 45)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, position_col: str = "position"
) -> DataFrame:
    """The first ``k`` rows of each group in the given order, numbered 1..k."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(position_col, F.row_number().over(w).cast("bigint")).where(F.col(position_col) <= k)


def _registered_owner_rows(applications: DataFrame, parties: DataFrame, group: str) -> DataFrame:
    """(raw registrant name, ``group``, count) over registrants joined to dated registrations."""
    dated = applications.where(F.col("registration_date").isNotNull()).select(
        "application_id", year_of("registration_date").alias("year")
    )
    if group == "decade":
        dated = dated.select("application_id", decade_of("year").alias("decade"))
    owners = registrants(parties).select("application_id", "party_name_original")
    return weighted_join_counts(dated, [group], owners, ["party_name_original"], "application_id")


def _canonical_group_counts(
    by_raw: DataFrame, groups: Sequence[str], rules: Sequence[NameRule], aggs: Sequence[Column] | None = None
) -> DataFrame:
    named = with_canonical_name(by_raw, "party_name_original", "party_name", rules)
    aggs = aggs or [F.sum("count").cast("bigint").alias("count")]
    return named.groupBy("party_name", *groups).agg(*aggs)


def owner_growth_yoy(applications: DataFrame, parties: DataFrame, rules: Sequence[NameRule] = NAME_RULES) -> DataFrame:
    """Registrant rows per canonical name and registration year, with the change on the year before.

    The previous-year count comes from a one-row range frame per name; a name has at most
    one row per calendar year, so each window partition stays small.
    """
    counts = _canonical_group_counts(_registered_owner_rows(applications, parties, "year"), ["year"], rules)
    counts = counts.where(F.col("party_name").isNotNull())
    prev_year = Window.partitionBy("party_name").orderBy("year").rangeBetween(-1, -1)
    prev = F.coalesce(F.sum("count").over(prev_year), F.lit(0)).cast("bigint")
    return counts.select("party_name", "year", "count", prev.alias("prev_count")).withColumn(
        "change", (F.col("count") - F.col("prev_count")).cast("bigint")
    )


def top_owners_by_decade(
    applications: DataFrame, parties: DataFrame, k: int = 5, rules: Sequence[NameRule] = NAME_RULES
) -> DataFrame:
    """The ``k`` leading canonical registrants of each registration decade."""
    counts = _canonical_group_counts(_registered_owner_rows(applications, parties, "decade"), ["decade"], rules)
    counts = counts.where(F.col("party_name").isNotNull())
    top = top_k_per_group(counts, ["decade"], [F.desc("count"), F.asc("party_name")], k)
    return top.select("decade", "party_name", "count", "position")


def owner_first_last_year(
    applications: DataFrame, parties: DataFrame, rules: Sequence[NameRule] = NAME_RULES
) -> DataFrame:
    """First and last registration year and joined-row count per canonical registrant."""
    by_raw = _registered_owner_rows(applications, parties, "year")
    by_raw = by_raw.groupBy("party_name_original").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.sum("count").alias("count")
    )
    named = with_canonical_name(by_raw, "party_name_original", "party_name", rules)
    return (
        named.where(F.col("party_name").isNotNull())
        .groupBy("party_name")
        .agg(
            F.min("first_year").cast("bigint").alias("first_year"),
            F.max("last_year").cast("bigint").alias("last_year"),
            F.sum("count").cast("bigint").alias("n_rows"),
        )
    )


def approx_distinct_owners_by_year(
    applications: DataFrame, parties: DataFrame, rules: Sequence[NameRule] = NAME_RULES
) -> DataFrame:
    """Approximate number of distinct canonical registrants per registration year.

    One HyperLogLog sketch per year is merged from the map tasks' sketches, so no names are
    shuffled for the count. With 2^14 buckets the standard error is about 0.8%.
    """
    by_raw = _registered_owner_rows(applications, parties, "year").select("year", "party_name_original")
    named = with_canonical_name(by_raw, "party_name_original", "party_name", rules)
    sketches = named.groupBy("year").agg(F.hll_sketch_agg("party_name", 14).alias("sketch"))
    estimate = F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("double")
    return sketches.select("year", estimate.alias("distinct_owners"))


def owner_portfolio_by_class(
    applications: DataFrame, parties: DataFrame, classes: DataFrame, rules: Sequence[NameRule] = NAME_RULES
) -> DataFrame:
    """Class rows per canonical owner of active registrations and Nice class description.

    Three sides meet on application_id: active applications, registrants and class rows,
    each reduced to a per-key count first; the weights multiply.
    """
    active = active_applications(applications).groupBy("application_id").agg(F.count(F.lit(1)).alias("__n_app"))
    owners = (
        registrants(parties)
        .groupBy("application_id", "party_name_original")
        .agg(F.count(F.lit(1)).alias("__n_party"))
    )
    cls = classes.groupBy("application_id", "nice_classification_description").agg(
        F.count(F.lit(1)).alias("__n_cls")
    )
    by_raw = (
        active.join(owners, "application_id")
        .join(cls, "application_id")
        .groupBy("party_name_original", "nice_classification_description")
        .agg(F.sum(F.col("__n_app") * F.col("__n_party") * F.col("__n_cls")).alias("count"))
    )
    return _canonical_group_counts(by_raw, ["nice_classification_description"], rules)


def owner_country_mix(applications: DataFrame, parties: DataFrame) -> DataFrame:
    """Registrant rows on dated published registrations by party country code and year."""
    dated = published_registrations(applications).where(F.col("registration_date").isNotNull())
    dated = dated.select("application_id", year_of("registration_date").alias("year"))
    owners = registrants(parties).select("application_id", "party_country")
    counts = weighted_join_counts(dated, ["year"], owners, ["party_country"], "application_id")
    return counts.select("party_country", "year", F.col("count").cast("bigint").alias("count"))


def owner_province_mix(applications: DataFrame, parties: DataFrame) -> DataFrame:
    """Registrant rows on active registrations by province as written."""
    active = active_applications(applications).select("application_id")
    owners = registrants(parties).select("application_id", "party_province")
    counts = weighted_join_counts(active, [], owners, ["party_province"], "application_id")
    return counts.select("party_province", F.col("count").cast("bigint").alias("count"))


def class_share_by_decade(registrations_categories: DataFrame) -> DataFrame:
    """Each class's share of its decade's published registrations (at most 46 classes a decade)."""
    by_class = registrations_categories.groupBy("decade", "nice_classification_description").agg(
        F.sum("count").cast("bigint").alias("count")
    )
    total = F.sum("count").over(Window.partitionBy("decade"))
    return by_class.withColumn("share", (F.col("count") / total).cast("double"))


def registration_lag_by_decade(application_main: DataFrame) -> DataFrame:
    """Filing-to-registration days per filing decade: count, negatives, mean, min and max."""
    rows = application_main.where(F.col("filing_date").isNotNull() & F.col("registration_date").isNotNull())
    rows = rows.select(
        decade_of(year_of("filing_date")).alias("decade"),
        F.datediff("registration_date", "filing_date").alias("lag"),
    )
    ok = F.col("lag") >= 0
    lag_ok = F.when(ok, F.col("lag"))
    return rows.groupBy("decade").agg(
        F.count(lag_ok).cast("bigint").alias("n"),
        F.count(F.when(~ok, F.lit(1))).cast("bigint").alias("n_negative"),
        F.avg(lag_ok).cast("double").alias("avg_days"),
        F.min(lag_ok).cast("bigint").alias("min_days"),
        F.max(lag_ok).cast("bigint").alias("max_days"),
    )


def registration_lag_quantiles(application_main: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of non-negative lags per filing decade.

    ``percentile_approx`` keeps a mergeable quantile summary per partition, so the
    estimate is computed in one aggregation with rank error about 1 / accuracy.
    """
    rows = application_main.where(F.col("filing_date").isNotNull() & F.col("registration_date").isNotNull())
    rows = rows.select(
        decade_of(year_of("filing_date")).alias("decade"),
        F.datediff("registration_date", "filing_date").alias("lag"),
    ).where(F.col("lag") >= 0)
    q = F.percentile_approx("lag", [0.5, 0.9], accuracy)
    out = rows.groupBy("decade").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("__q"))
    return out.select(
        "decade",
        "n",
        F.col("__q")[0].cast("bigint").alias("p50_days"),
        F.col("__q")[1].cast("bigint").alias("p90_days"),
    )


def class_masks(cipo_classification: DataFrame) -> DataFrame:
    """Per application number: the set of its valid Nice codes (0..45) as a 46-bit mask."""
    lo, hi = NICE_CODE_RANGE
    valid = cipo_classification.where(
        F.col("application_number").isNotNull() & F.col("nice_classification_code").between(lo, hi)
    )
    bit = F.expr("shiftleft(1L, cast(nice_classification_code AS INT))")
    return valid.groupBy("application_number").agg(F.bit_or(bit).alias("mask"))


def class_cooccurrence(cipo_classification: DataFrame) -> DataFrame:
    """Applications listing both classes, for every co-occurring pair class_a < class_b.

    No pairs are enumerated per application. Each application's class set becomes a bit
    mask; every member class a of a set then adds the mask's 46 bits into a 46-wide count
    vector keyed by a. The aggregation has at most 46 keys, so partial aggregation leaves
    46 rows per task, and the 46 x 46 result is unpivoted at the end.
    """
    lo, hi = NICE_CODE_RANGE
    masks = class_masks(cipo_classification)
    codes = list(range(lo, hi + 1))
    members = masks.select(
        F.explode(
            F.expr(f"filter(sequence({lo}, {hi}), b -> shiftright(mask, b) % 2 = 1)")
        ).alias("class_a"),
        "mask",
    )
    sums = members.groupBy("class_a").agg(
        *[F.sum(F.shiftright(F.col("mask"), b) % 2).alias(f"b{b}") for b in codes]
    )
    stack = "stack({n}, {pairs}) as (class_b, n_applications)".format(
        n=len(codes), pairs=", ".join(f"{b}, b{b}" for b in codes)
    )
    pairs = sums.selectExpr("class_a", stack)
    return pairs.where((F.col("class_a") < F.col("class_b")) & (F.col("n_applications") > 0)).select(
        F.col("class_a").cast("tinyint").alias("class_a"),
        F.col("class_b").cast("tinyint").alias("class_b"),
        F.col("n_applications").cast("bigint").alias("n_applications"),
    )


def declared_class_count_mismatch(application_main: DataFrame, cipo_classification: DataFrame) -> DataFrame:
    """Applications whose declared class count differs from their distinct valid class codes."""
    declared = (
        application_main.where(F.col("total_nice_classifications_number").isNotNull())
        .select("application_number", F.col("total_nice_classifications_number").alias("declared"))
        .distinct()
    )
    actual = class_masks(cipo_classification).select(
        "application_number", F.bit_count("mask").cast("bigint").alias("actual")
    )
    joined = declared.join(actual, "application_number", "left").select(
        "application_number", "declared", F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual")
    )
    return joined.where(F.col("declared").cast("bigint") != F.col("actual"))


def agent_workload(interested_party: DataFrame, application_main: DataFrame) -> DataFrame:
    """Distinct applications and joined party rows per agent and filing year.

    Both sides are grouped per application first, so each (agent, application, year)
    appears once after the join: counting those rows gives distinct applications without
    a distinct aggregate, and the hot agent is absorbed by partial aggregation.
    """
    agents = (
        interested_party.where(F.col("agent_number").isNotNull() & F.col("application_number").isNotNull())
        .groupBy("application_number", "agent_number")
        .agg(F.count(F.lit(1)).alias("__n_party"))
    )
    filed = (
        application_main.where(F.col("filing_date").isNotNull())
        .groupBy("application_number", year_of("filing_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("__n_app"))
    )
    joined = agents.join(filed, "application_number")
    return joined.groupBy("agent_number", "year").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_applications"),
        F.sum(F.col("__n_party") * F.col("__n_app")).cast("bigint").alias("n_party_rows"),
    )


def top_agents(interested_party: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` agents acting on the most distinct applications (ties by agent number)."""
    per_agent = (
        interested_party.where(F.col("agent_number").isNotNull() & F.col("application_number").isNotNull())
        .select("agent_number", "application_number")
        .distinct()
        .groupBy("agent_number")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_applications"))
    )
    top = per_agent.orderBy(F.desc("n_applications"), F.asc("agent_number")).limit(k)
    w = Window.orderBy(F.desc("n_applications"), F.asc("agent_number"))
    return top.select("agent_number", "n_applications", F.row_number().over(w).cast("bigint").alias("position"))


def approx_top_agents(interested_party: DataFrame, share: float = 0.005) -> DataFrame:
    """Agents on more than ``share`` of the party rows that carry an agent, with their row count.

    One scan counts rows per agent, combined on the map side. The total is the sum of those
    counts.
    """
    rows = interested_party.where(F.col("agent_number").isNotNull())
    counts = stored(rows.groupBy("agent_number").agg(F.count(F.lit(1)).alias("n")), "approx_top_agents")
    total = counts.select(F.sum("n"))
    return counts.where(F.col("n") > F.lit(share) * total.scalar()).select(
        "agent_number", F.col("n").cast("double").alias("estimated_rows")
    )


def pending_backlog(applications: DataFrame, pending_codes: Sequence[int]) -> DataFrame:
    """Applications in examination stages by filing year (NULL kept) and WIPO status."""
    rows = applications.where(F.col("wipo_status_code").isin(list(pending_codes)))
    return rows.groupBy(
        year_of("filing_date").alias("year"), "wipo_status_code", "wipo_status_description"
    ).agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def status_mix_by_year(applications: DataFrame) -> DataFrame:
    """Applications by filing year and WIPO status description (unknown codes share NULL)."""
    rows = applications.where(F.col("filing_date").isNotNull())
    return rows.groupBy(year_of("filing_date").alias("year"), "wipo_status_description").agg(
        F.count(F.lit(1)).cast("bigint").alias("count")
    )


def expiring_registrations(application_main: DataFrame, snapshot_date: str, months: int = 12) -> DataFrame:
    """Active registrations expiring from the snapshot date to ``months`` after it, inclusive."""
    start = F.to_date(F.lit(snapshot_date))
    rows = application_main.where(is_active() & F.col("expiry_date").between(start, F.add_months(start, months)))
    return rows.select(
        "application_number", F.col("mark_verbal_element_text").alias("trademark_text"), "expiry_date"
    ).distinct()


def opposition_outcomes(opposition_case: DataFrame) -> DataFrame:
    """Oppositions by year filed, national status code and WIPO case status (NULLs grouped)."""
    rows = opposition_case.where(F.col("opposition_date").isNotNull())
    return rows.groupBy(
        year_of("opposition_date").alias("year"), "opposition_case_status_code", "wipo_opposition_case_status"
    ).agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def oppositions_by_country_pair(opposition_case: DataFrame) -> DataFrame:
    """Opposition rows by plaintiff contact country and defendant contact country, as stored."""
    return opposition_case.groupBy(
        F.col("contact_country_code_of_plaintiff").alias("plaintiff_country"),
        F.col("contact_country_code_of_defendant").alias("defendant_country"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def plaintiff_defendant_pairs(opposition_case: DataFrame, rules: Sequence[NameRule] = NAME_RULES) -> DataFrame:
    """Opposition rows per (canonical plaintiff, canonical defendant), NULL on either side dropped."""
    by_raw = opposition_case.groupBy("contact_name_of_plaintiff", "contact_name_of_defendant").agg(
        F.count(F.lit(1)).alias("count")
    )
    named = with_canonical_name(by_raw, "contact_name_of_plaintiff", "plaintiff", rules)
    named = with_canonical_name(named, "contact_name_of_defendant", "defendant", rules)
    named = named.where(F.col("plaintiff").isNotNull() & F.col("defendant").isNotNull())
    return named.groupBy("plaintiff", "defendant").agg(F.sum("count").cast("bigint").alias("count"))


def opposition_rate_by_class(classes: DataFrame, opposition_case: DataFrame) -> DataFrame:
    """Per class description: distinct applications, how many drew an opposition, and the rate."""
    per_class = (
        classes.where(F.col("application_id").isNotNull())
        .select("application_id", "nice_classification_description")
        .distinct()
    )
    opposed = (
        opposition_case.where(F.col("application_number").isNotNull())
        .select(F.col("application_number").alias("application_id"))
        .distinct()
        .withColumn("__opposed", F.lit(1))
    )
    joined = per_class.join(opposed, "application_id", "left")
    out = joined.groupBy("nice_classification_description").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_applications"),
        F.count("__opposed").cast("bigint").alias("n_opposed"),
    )
    return out.withColumn("rate", (F.col("n_opposed") / F.col("n_applications")).cast("double"))


def time_to_opposition(application_main: DataFrame, opposition_case: DataFrame) -> DataFrame:
    """Days from an application's earliest publication to each opposition, by opposition year."""
    published = (
        application_main.where(F.col("publication_date").isNotNull())
        .groupBy("application_number")
        .agg(F.min("publication_date").alias("published"))
    )
    opps = (
        opposition_case.where(F.col("opposition_date").isNotNull() & F.col("application_number").isNotNull())
        .groupBy("application_number", "opposition_date")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    rows = opps.join(published, "application_number").select(
        year_of("opposition_date").alias("year"),
        F.datediff("opposition_date", "published").alias("days"),
        "__n",
    )
    out = rows.groupBy("year").agg(
        F.sum("__n").alias("n"),
        F.sum(F.col("days") * F.col("__n")).alias("__total"),
        F.min("days").cast("bigint").alias("min_days"),
        F.max("days").cast("bigint").alias("max_days"),
    )
    return out.select(
        "year",
        F.col("n").cast("bigint").alias("n"),
        (F.col("__total") / F.col("n")).cast("double").alias("avg_days"),
        "min_days",
        "max_days",
    )


def canonical_party_names(
    interested_party: DataFrame, opposition_case: DataFrame, rules: Sequence[NameRule] = NAME_RULES
) -> DataFrame:
    """Every distinct raw party or plaintiff-contact name with its canonical name and firing rule."""
    names = (
        interested_party.select(F.col("party_name").alias("raw_name"))
        .unionByName(opposition_case.select(F.col("contact_name_of_plaintiff").alias("raw_name")))
        .distinct()
    )
    named = with_canonical_name(names, "raw_name", "canonical_name", rules, rule_col="rule_number")
    return named.select("raw_name", "canonical_name", F.col("rule_number").cast("int"))


def name_rule_hits(interested_party: DataFrame, rules: Sequence[NameRule] = NAME_RULES) -> DataFrame:
    """Rows and distinct raw names that each rule fires on; every rule listed, 0 when unused."""
    by_raw = interested_party.groupBy("party_name").agg(F.count(F.lit(1)).alias("__rows"))
    named = with_canonical_name(by_raw, "party_name", "__canonical", rules, rule_col="rule_number")
    hits = (
        named.where(F.col("rule_number").isNotNull())
        .groupBy("rule_number")
        .agg(F.sum("__rows").alias("n_rows"), F.count(F.lit(1)).alias("n_raw_names"))
    )
    spark = interested_party.sparkSession
    catalogue = spark.createDataFrame(
        [(i, r.canonical) for i, r in enumerate(rules, start=1)], "rule_number int, canonical_name string"
    )
    return catalogue.join(F.broadcast(hits), "rule_number", "left").select(
        "rule_number",
        "canonical_name",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_raw_names", F.lit(0)).cast("bigint").alias("n_raw_names"),
    )


def renewals_due_by_month(application_main: DataFrame, snapshot_date: str) -> DataFrame:
    """Active registrations by the month their term expires, from the snapshot month on.

    ``month`` is the first day of the expiry month; ``count`` counts application rows.
    """
    start = F.trunc(F.to_date(F.lit(snapshot_date)), "month")
    rows = application_main.where(is_active() & (F.col("expiry_date") >= start))
    return rows.groupBy(F.trunc("expiry_date", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("count")
    )


def filing_language_mix(application_main: DataFrame) -> DataFrame:
    """Applications per filing year by language code, trimmed and lower-cased (NULL kept)."""
    rows = application_main.where(F.col("filing_date").isNotNull())
    return rows.groupBy(
        year_of("filing_date").alias("year"), F.lower(F.trim("application_language_code")).alias("language")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def ownership_transfers(interested_party: DataFrame, rules: Sequence[NameRule] = NAME_RULES) -> DataFrame:
    """How many applications moved from one canonical, folded name to another.

    One did if the first name is among its registrants but not its current owners, and the
    second the other way round.
    """
    registrant, owner = (F.col("party_type_code") == code for code in (PARTY_REGISTRANT, PARTY_CURRENT_OWNER))
    rows = interested_party.where((registrant | owner) & F.col("application_number").isNotNull())
    rows = rows.groupBy("application_number", "party_name").agg(F.max(registrant).alias("was"), F.max(owner).alias("is"))
    named = with_canonical_name(rows, "party_name", "canonical", rules).withColumn("name", fold_text("canonical")).where("name != ''")
    sides = named.groupBy("application_number", "name").agg(F.max("was").alias("was"), F.max("is").alias("is"))
    sides = stored(sides.where("was != is"), "ownership_transfers")
    old = sides.where("was").select("application_number", F.col("name").alias("from_name"))
    new = sides.where("is").select("application_number", F.col("name").alias("to_name"))
    return old.join(new, "application_number").groupBy("from_name", "to_name").agg(F.count(F.lit(1)).alias("n_applications"))


def registration_survival(application_main: DataFrame, snapshot_date: str, first_date: str = "1865-01-01") -> DataFrame:
    """The share of registrations still in force at each age, by registration decade.

    A Kaplan-Meier estimate: registrations in force at the snapshot count for as long as they
    were observed. ``at_risk`` reached the age, ``ended`` did not outlive it.
    """
    snapshot = F.lit(snapshot_date).cast("date")
    start, end = F.col("registration_date"), F.col("termination_date")
    rows = application_main.where(start.between(F.lit(first_date).cast("date"), snapshot) & (end.isNull() | (end >= start)))
    rows = rows.select("application_number", "registration_date", "termination_date").distinct()
    ended = F.coalesce(end <= snapshot, F.lit(False))
    last = F.when(ended, end).otherwise(snapshot)
    before = F.struct(F.month(last), F.dayofmonth(last)) < F.struct(F.month(start), F.dayofmonth(start))
    age = F.year(last) - F.year(start) - before.cast("int")
    ages = rows.groupBy(decade_of(year_of("registration_date")).alias("decade"), age.cast("bigint").alias("age_years")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(ended).alias("ended")
    )
    ages = stored(ages, "registration_survival")
    every = ages.groupBy("decade").agg(F.max("age_years").alias("oldest"))
    every = every.select("decade", F.explode(F.sequence(F.lit(0).cast("bigint"), "oldest")).alias("age_years"))
    # Windows see one row per decade and year of age.
    filled = every.join(ages, ["decade", "age_years"], "left").fillna(0, ["n", "ended"])
    up = Window.partitionBy("decade").orderBy("age_years")
    at_risk = F.sum("n").over(Window.partitionBy("decade").orderBy(F.desc("age_years")))
    filled = filled.withColumn("at_risk", at_risk)
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(up)
    return filled.select("decade", "age_years", "at_risk", "ended", survival.alias("survival"))
