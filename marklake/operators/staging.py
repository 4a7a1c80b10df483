"""Base and staging models: pruned sources, code-table lookups and row filters.

Code tables are keyed by a tinyint code that is unique, so each holds at most 256 rows;
that bound is what makes broadcasting them safe at any fact-table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marklake.functions.names import NAME_RULES, NameRule, with_canonical_name
from marklake.schemas import CIPO_REGISTERED, PARTY_REGISTRANT, WIPO_REGISTRATION_PUBLISHED

BASE_APPLICATION_COLUMNS = (
    "application_number",
    "filing_date",
    "publication_date",
    "registration_date",
    "wipo_status_code",
    "cipo_status_code",
    "mark_verbal_element_text",
    "trademark_class_code",
)
BASE_PARTY_COLUMNS = (
    "application_number",
    "party_type_code",
    "party_name",
    "party_province_name",
    "party_country_code",
    "agent_number",
)
BASE_CLASSIFICATION_COLUMNS = ("application_number", "nice_classification_code")

STG_APPLICATION_COLUMNS = (
    "application_id",
    "filing_date",
    "publication_date",
    "registration_date",
    "wipo_status_code",
    "wipo_status_description",
    "cipo_status_code",
    "cipo_status_description",
    "trademark_text",
    "trademark_class_code",
)
STG_PARTY_COLUMNS = (
    "application_id",
    "party_type_code",
    "party_type_description",
    "party_name_original",
    "party_name",
    "party_province",
    "party_country",
    "agent_number",
)


def base_applications(application_main: DataFrame) -> DataFrame:
    """The eight application columns the models read; one row per source row."""
    return application_main.select(*BASE_APPLICATION_COLUMNS)


def base_parties(interested_party: DataFrame) -> DataFrame:
    """The six party columns the models read; one row per source row."""
    return interested_party.select(*BASE_PARTY_COLUMNS)


def base_classifications(cipo_classification: DataFrame) -> DataFrame:
    """Application number and Nice class; the kind code is dropped without de-duplicating."""
    return cipo_classification.select(*BASE_CLASSIFICATION_COLUMNS)


def lookup(df: DataFrame, codes: DataFrame, code_col: str, how: str) -> DataFrame:
    """Adds a code table's description by code; the code table is broadcast (<= 256 rows)."""
    return df.join(F.broadcast(codes), on=code_col, how=how)


def application_rows(application_main: DataFrame) -> DataFrame:
    """Base applications under the staged column names, without the status lookups.

    Counting marts read this: the lookups are left joins on unique codes, so they can
    change neither the rows nor the counts.
    """
    return base_applications(application_main).select(
        F.col("application_number").alias("application_id"),
        "filing_date",
        "publication_date",
        "registration_date",
        "wipo_status_code",
        "cipo_status_code",
        F.col("mark_verbal_element_text").alias("trademark_text"),
        "trademark_class_code",
    )


def stg_applications(
    application_main: DataFrame, wipo_status_codes: DataFrame, cipo_status_codes: DataFrame
) -> DataFrame:
    """Applications with both status descriptions; unknown or NULL codes keep a NULL description."""
    rows = application_rows(application_main)
    rows = lookup(rows, wipo_status_codes, "wipo_status_code", "left")
    rows = lookup(rows, cipo_status_codes, "cipo_status_code", "left")
    return rows.select(*STG_APPLICATION_COLUMNS)


def known_role_parties(interested_party: DataFrame, party_type_codes: DataFrame) -> DataFrame:
    """Parties of a known role, renamed, before name canonicalisation.

    Aggregating marts start here: they count by raw name first and canonicalise only the
    distinct names, which is far cheaper than canonicalising every row.
    """
    rows = lookup(base_parties(interested_party), party_type_codes, "party_type_code", "inner")
    return rows.select(
        F.col("application_number").alias("application_id"),
        "party_type_code",
        "party_type_description",
        F.col("party_name").alias("party_name_original"),
        F.col("party_province_name").alias("party_province"),
        F.col("party_country_code").alias("party_country"),
        "agent_number",
    )


def stg_parties(
    interested_party: DataFrame, party_type_codes: DataFrame, rules: Sequence[NameRule] = NAME_RULES
) -> DataFrame:
    """Parties of a known role with the role description and the canonical company name."""
    rows = known_role_parties(interested_party, party_type_codes)
    rows = with_canonical_name(rows, "party_name_original", "party_name", rules)
    return rows.select(*STG_PARTY_COLUMNS)


def stg_classifications(cipo_classification: DataFrame, nice_classification_codes: DataFrame) -> DataFrame:
    """Class rows whose Nice code is known, with its description; repeats stay repeated."""
    rows = lookup(
        base_classifications(cipo_classification), nice_classification_codes, "nice_classification_code", "inner"
    )
    return rows.select(
        F.col("application_number").alias("application_id"),
        "nice_classification_code",
        "nice_classification_description",
    )


def stg_oppositions(opposition_case: DataFrame, rules: Sequence[NameRule] = NAME_RULES) -> DataFrame:
    """Oppositions renamed to eleven columns, with the plaintiff contact's name raw and canonical."""
    rows = opposition_case.select(
        F.col("application_number").alias("application_id"),
        "opposition_date",
        F.col("contact_name_of_defendant").alias("defendant_name"),
        F.col("contact_country_code_of_defendant").alias("defendant_country"),
        F.col("agent_name_of_defendant").alias("defendant_agent_name"),
        F.col("agent_country_code_of_defendant").alias("defendant_agent_country"),
        F.col("contact_name_of_plaintiff").alias("plaintiff_name_original"),
        F.col("contact_country_code_of_plaintiff").alias("plaintiff_country"),
        F.col("agent_name_of_plaintiff").alias("plaintiff_agent_name"),
        F.col("agent_country_code_of_plaintiff").alias("plaintiff_agent_country"),
    )
    rows = with_canonical_name(rows, "plaintiff_name_original", "plaintiff_name", rules)
    return rows.select(
        "application_id",
        "opposition_date",
        "defendant_name",
        "defendant_country",
        "defendant_agent_name",
        "defendant_agent_country",
        "plaintiff_name_original",
        "plaintiff_name",
        "plaintiff_country",
        "plaintiff_agent_name",
        "plaintiff_agent_country",
    )


def is_published(wipo_col: str = "wipo_status_code"):
    return F.col(wipo_col) == F.lit(WIPO_REGISTRATION_PUBLISHED)


def is_active(wipo_col: str = "wipo_status_code", cipo_col: str = "cipo_status_code"):
    return is_published(wipo_col) & (F.col(cipo_col) == F.lit(CIPO_REGISTERED))


def active_applications(applications: DataFrame) -> DataFrame:
    """Registration published (WIPO 7) and registered (national 12); NULL codes never qualify."""
    return applications.where(is_active())


def published_registrations(applications: DataFrame) -> DataFrame:
    """Registration published (WIPO 7), whatever the national status."""
    return applications.where(is_published())


def registrants(parties: DataFrame) -> DataFrame:
    """Parties in the registrant role (code 2); current owners are a different role."""
    return parties.where(F.col("party_type_code") == F.lit(PARTY_REGISTRANT))


def application_classes(applications: DataFrame, classes: DataFrame) -> DataFrame:
    """One row per (application row, matching class row): repeats on either side multiply."""
    joined = applications.join(classes, on="application_id", how="inner")
    return joined.select(*applications.columns, "nice_classification_code", "nice_classification_description")


def application_parties(active: DataFrame, parties: DataFrame) -> DataFrame:
    """One row per (active application row, party row of a known role); not a semi join."""
    a = active.select("application_id", "registration_date", "trademark_text")
    p = parties.select(
        "application_id",
        "party_type_code",
        "party_type_description",
        "party_name_original",
        "party_name",
        "party_country",
    )
    return a.join(p, on="application_id", how="inner")
