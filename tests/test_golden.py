"""The six marts on a tiny hand-worked register covering the counting rules."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import bag, rows

from marklake.operators import marts, staging
from marklake.schemas import APPLICATION_MAIN, CIPO_CLASSIFICATION, INTERESTED_PARTY, OPPOSITION_CASE

D = dt.date


def frame(spark, dataset, columns, values):
    """Rows of a source table holding only ``columns``; every other column is NULL."""
    idx = [dataset.schema.names.index(c) for c in columns]
    full = []
    for v in values:
        row = [None] * len(dataset.schema.names)
        for i, x in zip(idx, v):
            row[i] = x
        full.append(tuple(row))
    return spark.createDataFrame(full, dataset.schema)


@pytest.fixture(scope="module")
def register(spark):
    apps = frame(spark, APPLICATION_MAIN,
                 ["application_number", "filing_date", "registration_date", "wipo_status_code", "cipo_status_code"], [
        (1, D(1865, 7, 1), D(1865, 7, 29), 7, 12),
        (2, D(1999, 12, 31), D(2000, 1, 1), 7, 12),
        (3, D(1999, 6, 15), D(2000, 5, 5), 7, 13),
        (4, D(2000, 1, 1), D(2009, 12, 31), 12, 13),
        (5, D(2023, 3, 3), None, 1, 2),
        (6, None, None, 7, 12),
        (7, D(2023, 8, 8), None, 99, None),
    ])
    classes = frame(spark, CIPO_CLASSIFICATION, ["application_number", "classification_kind_code", "nice_classification_code"], [
        (1, "a", 3), (2, "a", 32), (2, "b", 32), (2, "a", 25), (3, "a", 32), (4, "a", 9), (5, "a", 0), (6, "a", 9),
        (7, "a", 46), (99, "a", 9),
    ])
    # Made-up party names for the test.
    parties = frame(spark, INTERESTED_PARTY, ["application_number", "party_type_code", "party_name"], [
        (1, 2, "UNILEVER CANADA INC."), (1, 3, "Unknown Role Inc."), (2, 2, "Molson Breweries"),
        (2, 2, "MOLSON CANADA 2005"), (2, 10, "Later Owner Ltd."), (2, 11, "Agent LLP"), (3, 2, "Molson Breweries"),
        (6, 2, None), (99, 2, "Orphan Co."),
    ])
    opps = frame(spark, OPPOSITION_CASE, ["application_number", "plaintiff_name", "contact_name_of_plaintiff"], [
        (2, "Decoy A", "Kellogg Canada Inc."), (2, "Decoy B", "KELLOGG CO"), (5, "Molson Breweries", None),
        (99, "Decoy C", "Molson Breweries"),
    ])
    codes = {
        "nice": spark.createDataFrame([(i, f"class {i}") for i in range(46)], "nice_classification_code tinyint, nice_classification_description string"),
        "roles": spark.createDataFrame([(1, "Applicant"), (2, "Registrant"), (10, "Current Owner"), (11, "Agent")], "party_type_code tinyint, party_type_description string"),
    }
    return apps, classes, parties, opps, codes


def test_golden_marts(register):
    apps, classes, parties, opps, codes = register
    a = staging.application_rows(apps)
    c = staging.stg_classifications(classes, codes["nice"])
    p = staging.known_role_parties(parties, codes["roles"])
    assert bag(rows(marts.filings(a))) == bag([(1860, 1865, 1), (1990, 1999, 2), (2000, 2000, 1), (2020, 2023, 2)])
    assert bag(rows(marts.registrations(a))) == bag([(1860, 1865, 1), (2000, 2000, 2), (2000, 2009, 1)])
    fc = [(1860, 1865, 3, 1), (1990, 1999, 25, 1), (1990, 1999, 32, 3), (2000, 2000, 9, 1), (2020, 2023, 0, 1)]
    assert bag(rows(marts.filings_categories(a, c))) == bag([(d, y, f"class {k}", n) for d, y, k, n in fc])
    rc = [(1860, 1865, 3, 1), (2000, 2000, 25, 1), (2000, 2000, 32, 3)]
    assert bag(rows(marts.registrations_categories(a, c))) == bag([(d, y, f"class {k}", n) for d, y, k, n in rc])
    assert bag(rows(marts.trademark_owners(a, p))) == bag([("Unilever PLC", 1), ("Molson Canada", 2), (None, 1)])
    assert bag(rows(marts.plaintiffs(opps))) == bag([("Kellogg Company", 2), ("Molson Canada", 1), (None, 1)])
