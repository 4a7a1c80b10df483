"""Data-quality audits of the four source tables. They report and never change a row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



KEY = "application_number"


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_audit(tables: Mapping[str, DataFrame], key: str = KEY) -> DataFrame:
    """Rows, distinct keys, NULL keys and keys found on more than one row, per table."""
    parts = []
    for name, df in tables.items():
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
        parts.append(
            per_key.agg(
                F.sum("__n").alias("n_rows"),
                F.count(key).alias("n_keys"),
                F.sum(F.when(F.col(key).isNull(), F.col("__n")).otherwise(0)).alias("n_null_keys"),
                F.count(F.when(F.col(key).isNotNull() & (F.col("__n") > 1), F.lit(1))).alias("n_duplicate_keys"),
            ).select(
                F.lit(name).alias("table_name"),
                *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                  for c in ("n_rows", "n_keys", "n_null_keys", "n_duplicate_keys")],
            )
        )
    return _union(parts)


def orphan_audit(application_main: DataFrame, children: Mapping[str, DataFrame], key: str = KEY) -> DataFrame:
    """Per child table: rows, NULL keys, and rows whose key matches no application."""
    known = application_main.select(key).where(F.col(key).isNotNull()).distinct().withColumn("__known", F.lit(1))
    parts = []
    for name, df in children.items():
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
        flagged = per_key.join(known, key, "left")
        parts.append(
            flagged.agg(
                F.sum("__n").alias("n_rows"),
                F.sum(F.when(F.col(key).isNull(), F.col("__n")).otherwise(0)).alias("n_null_key"),
                F.sum(
                    F.when(F.col(key).isNotNull() & F.col("__known").isNull(), F.col("__n")).otherwise(0)
                ).alias("n_orphans"),
            ).select(
                F.lit(name).alias("table_name"),
                *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_null_key", "n_orphans")],
            )
        )
    return _union(parts)


def code_coverage_audit(checks: list[tuple[str, DataFrame, str, DataFrame]]) -> DataFrame:
    """Code values (NULL included) that their code table does not know, with row counts.

    ``checks`` lists (label, fact table, code column, code table). Facts are first counted
    per code (at most 257 groups, so partial aggregation leaves a handful of rows per
    task), then anti-joined with the code table.
    """
    parts = []
    for label, facts, col, codes in checks:
        per_code = facts.groupBy(F.col(col).alias("__code")).agg(F.count(F.lit(1)).alias("n_rows"))
        known = codes.select(F.col(col).alias("__code"))
        unknown = per_code.join(F.broadcast(known), "__code", "left_anti")
        parts.append(
            unknown.select(
                F.lit(label).alias("column_name"),
                F.col("__code").cast("int").alias("code"),
                F.col("n_rows").cast("bigint"),
            )
        )
    return _union(parts)


def date_sanity_audit(application_main: DataFrame, snapshot_date: str, earliest: str = "1865-01-01") -> DataFrame:
    """Rows breaking each life-cycle date rule, all rules listed (0 when none)."""
    snap = F.to_date(F.lit(snapshot_date))
    first = F.to_date(F.lit(earliest))
    f, r, s = F.col("filing_date"), F.col("registration_date"), F.col("current_status_date")
    rules = {
        "registration_before_filing": f.isNotNull() & r.isNotNull() & (r < f),
        "registration_after_snapshot": r > snap,
        "status_after_snapshot": s > snap,
        "filing_missing": f.isNull(),
        "date_before_1865": (f < first) | (r < first),
    }
    sums = application_main.agg(
        *[F.count(F.when(cond, F.lit(1))).alias(name) for name, cond in rules.items()]
    )
    stack = "stack({}, {}) as (rule, n_rows)".format(len(rules), ", ".join(f"'{n}', `{n}`" for n in rules))
    return sums.selectExpr(stack).select("rule", F.col("n_rows").cast("bigint"))


def column_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL count of every column of every table, from one aggregation pass per table."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        sums = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[(F.count(F.lit(1)) - F.count(c)).alias(f"__null_{i}") for i, c in enumerate(cols)],
        )
        stack = "stack({}, {}) as (column_name, n_null)".format(
            len(cols), ", ".join(f"'{c}', `__null_{i}`" for i, c in enumerate(cols))
        )
        parts.append(
            sums.selectExpr("__rows", stack).select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.col("__rows").cast("bigint").alias("n_rows"),
                F.col("n_null").cast("bigint").alias("n_null"),
            )
        )
    return _union(parts)


def conflicting_application_records(application_main: DataFrame, key: str = KEY) -> DataFrame:
    """Keys carrying two or more different records (NULL equals NULL), with rows and versions.

    Records are compared by two 64-bit hashes over all columns, so only those and the key
    are shuffled. Copies are counted on the map side first, which keeps a key with millions
    of them small.
    """
    # Hashes skip NULLs, so which columns are NULL is hashed as well.
    values = [*application_main.columns, *[F.col(c).isNull() for c in application_main.columns]]
    hashed = application_main.select(key, F.xxhash64(*values).alias("h1"), F.xxhash64(F.lit(1), *values).alias("h2"))
    versions = hashed.groupBy(key, "h1", "h2").agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy(key).agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_versions")
    )
    return per_key.where(F.col("n_versions") >= 2)
