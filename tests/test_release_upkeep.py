"""Stored tables that take in changes, and choices that link all marts, against full rebuilds."""

from __future__ import annotations

import datetime as dt
import glob
from collections import Counter

import pytest
from conftest import bag, rows
from pyspark.sql import functions as F

from marklake.operators import joined_marts, layout, reports
from marklake.plans import jobs, pipeline
from marklake.schemas import APPLICATION_MAIN
from marklake.sources.tables import Register


def test_a_batch_counts_once(spark, tmp_path):
    table = joined_marts.CountTable(spark, str(tmp_path))
    changes = lambda *found: spark.createDataFrame(found, "year long, member string, count long")
    table.apply("a", changes((2000, "x", 3), (2000, None, 1), (None, "x", 5)))
    for _ in range(2):
        table.apply("b", changes((2000, "x", -3), (None, "x", 1)))
    assert bag(rows(table.read())) == bag([(2000, None, 1), (None, "x", 6)])


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_only_changed_years_are_replaced(spark, which, request):
    folder = request.getfixturevalue(which)
    years = []
    for name in ("application_main", "next_application_main"):
        found = {}
        for r in spark.read.parquet(f"{folder}/{name}.parquet").collect():
            year = r.registration_date and dt.date(r.registration_date.year, 1, 1)
            found.setdefault(year, Counter())[r] += 1
        years.append(found)
    old, new = years
    want = [(y, *(sum(s.get(y, {}).values()) for s in years), old.get(y) != new.get(y)) for y in old.keys() | new.keys()]
    assert bag(rows(jobs.replace_changed_years(spark, folder))) == bag(want)


def test_year_partitions_keep_other_files(spark, odd, tmp_path):
    table = layout.YearPartitions(spark, str(tmp_path), APPLICATION_MAIN.schema)
    apps = Register(spark, odd).application_main
    table.update(apps)
    files = set(glob.glob(f"{tmp_path}/years-*/*/*.parquet"))
    later = apps.where("registration_date is null or year(registration_date) != 1990").withColumn(
        "filing_place", F.when(F.year("registration_date") == 2001, "moved").otherwise(F.col("filing_place"))
    )
    for replaced in (2, 0):
        assert table.update(later).where("replaced").count() == replaced
        assert files <= set(glob.glob(f"{tmp_path}/years-*/*/*.parquet"))
    new = set(glob.glob(f"{tmp_path}/years-*/*/*.parquet")) - files
    assert new and all("registration_year=2001-01-01" in f for f in new)
    assert sorted(map(str, rows(table.read().drop("registration_year")))) == sorted(map(str, rows(later)))


def test_linked_choices_filter_joined_rows(spark, odd):
    """Every choice narrows all sources by the application numbers that it leaves."""
    reg = Register(spark, odd)
    names = dict(rows(jobs.canonical_party_names(spark, odd).select("raw_name", "canonical_name")))
    found = {name: [r.asDict() for r in df.collect()] for name, df in reg.sources().items()}
    own = {
        "owner": ("interested_party", lambda r: r["party_type_code"] == 2, lambda r: names.get(r["party_name"]) == "Molson Canada"),
        "class": ("cipo_classification", lambda r: True, lambda r: r["nice_classification_code"] in (9, 35)),
        "decade": ("application_main", lambda r: True, lambda r: r["registration_date"] is not None and 1990 <= r["registration_date"].year < 2010),
    }
    want = []
    for choice in (*own, "all"):
        left, numbers = dict(found), None
        for table, kind, match in own.values() if choice == "all" else [own[choice]]:
            matching = {r["application_number"] for r in found[table] if kind(r) and match(r)} - {None}
            numbers = matching if numbers is None else numbers & matching
            left[table] = [r for r in found[table] if not kind(r) or match(r)]
        left = {t: spark.createDataFrame([tuple(r.values()) for r in rs if r["application_number"] in numbers], reg.table(t).schema) for t, rs in left.items()}
        want += [(choice, *r) for r in rows(reports.long_marts(pipeline.build_marts(left, reg.code_tables())))]
    assert bag(rows(jobs.linked_cross_filter(spark, odd))) == bag(want)
    assert reports.linked_sources(reg.sources()).keys() == found.keys()
