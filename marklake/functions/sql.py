"""SQL functions: the decade formula and company-name canonicalisation for users' own SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from marklake.functions.names import NAME_RULES, NameRule
from marklake.functions.text import _casefold_udf


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def canonical_name_sql(arg: str, folded: str, rules: Sequence[NameRule] = NAME_RULES) -> str:
    """A SQL CASE expression applying the ordered rules to ``arg`` (raw) and ``folded``."""
    branches = []
    for rule in rules:
        if rule.kind == "substring":
            cond = f"contains({folded}, {_sql_string(rule.pattern)})"
        else:
            cond = f"{arg} RLIKE {_sql_string('(?iud)' + rule.pattern)}"
        branches.append(f"WHEN {cond} THEN {_sql_string(rule.canonical)}")
    return "CASE " + " ".join(branches) + f" ELSE {arg} END"


def register_sql_functions(spark: SparkSession, rules: Sequence[NameRule] = NAME_RULES) -> None:
    """Registers ``decade_of(year)``, ``nfkc_casefold(text)`` and ``canonical_name(text)``.

    ``canonical_name`` is a SQL function over the rule CASE expression; only
    the Unicode fold of non-ASCII names calls into Python.
    """
    spark.udf.register("nfkc_casefold_non_ascii", _casefold_udf)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION decade_of(year BIGINT) RETURNS BIGINT "
        "RETURN CAST(floor(year / 10) * 10 AS BIGINT)"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION nfkc_casefold(text STRING) RETURNS STRING "
        "RETURN CASE WHEN octet_length(text) = length(text) THEN lower(text) "
        "ELSE nfkc_casefold_non_ascii(CASE WHEN octet_length(text) = length(text) THEN NULL ELSE text END) END"
    )
    # A function's arguments are evaluated once, so the fold is an argument of the rules.
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION canonical_of_folded(text STRING, folded STRING) RETURNS STRING "
        f"RETURN {canonical_name_sql('text', 'folded', rules)}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION canonical_name(text STRING) RETURNS STRING "
        "RETURN canonical_of_folded(text, nfkc_casefold(text))"
    )
