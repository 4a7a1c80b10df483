"""One nested record per application, ready for a search page or an API."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marklake.functions.names import with_canonical_name
from marklake.operators.staging import lookup
from marklake.operators.state import latest_records

KEY = "application_number"


def _listed(rows: DataFrame, name: str, entry: Column) -> DataFrame:
    """The distinct entries of each application in ascending order, NULL fields first."""
    return rows.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.sort_array(F.collect_set(entry)).alias(name))


def application_dossiers(sources: Mapping[str, DataFrame], codes: Mapping[str, DataFrame]) -> DataFrame:
    """Status, mark texts, classes, parties and oppositions of every application.

    The status is that of the application's latest record. Lists hold distinct entries and are
    empty, not NULL, without any. Rows of unknown classes and roles, and rows whose application
    is not listed, appear nowhere.
    """
    applications = sources["application_main"]
    status = latest_records(applications.select(KEY, "current_status_date", "cipo_status_code"))
    status = lookup(status, codes["cipo_status_codes"], "cipo_status_code", "left")
    classes = lookup(sources["cipo_classification"], codes["nice_classification_codes"], "nice_classification_code", "inner")
    parties = lookup(sources["interested_party"], codes["party_type_codes"], "party_type_code", "inner")
    parties = with_canonical_name(parties.select(KEY, "party_type_description", "party_name", "party_country_code"), "party_name", "name")
    oppositions = sources["opposition_case"].select(KEY, "opposition_date", "contact_name_of_plaintiff", "contact_name_of_defendant")
    oppositions = with_canonical_name(oppositions, "contact_name_of_plaintiff", "plaintiff")
    oppositions = with_canonical_name(oppositions, "contact_name_of_defendant", "defendant")
    lists = {
        "mark_texts": (applications.where("mark_verbal_element_text is not null"), F.col("mark_verbal_element_text")),
        "classes": (
            classes,
            F.struct(F.col("nice_classification_code").alias("code"), F.col("nice_classification_description").alias("description")),
        ),
        "parties": (parties, F.struct(F.col("party_type_description").alias("role"), "name", F.col("party_country_code").alias("country"))),
        "oppositions": (oppositions, F.struct("opposition_date", "plaintiff", "defendant")),
    }
    out = status.select(KEY, "current_status_date", F.col("cipo_status_description").alias("cipo_status"))
    for name, (rows, entry) in lists.items():
        out = out.join(_listed(rows, name, entry), KEY, "left").withColumn(name, F.coalesce(name, F.array()))
    return out
