"""Every query that plain SQL can state is compared with its expected-result SQL run by DuckDB."""

from __future__ import annotations

import duckdb
import pytest
from conftest import bag, rows

from marklake.operators.expected import expected_sql
from marklake.plans import jobs

TABLES = (
    "application_main",
    "interested_party",
    "cipo_classification",
    "opposition_case",
    "wipo_status_codes",
    "cipo_status_codes",
    "party_type_codes",
    "nice_classification_codes",
)
SQL = expected_sql()


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, sample, name):
    folder = request.getfixturevalue(sample)
    got = rows(getattr(jobs, name)(spark, folder))
    assert bag(got) == bag(duck(folder, SQL[name]))


def test_newest_first_is_ordered(spark, sf001):
    years = [r["year"] for r in jobs.filings_newest_first(spark, sf001).collect()]
    assert years == sorted(years, reverse=True)
