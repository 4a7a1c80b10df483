"""Following the register from one release to the next, against plain-Python versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from conftest import bag, rows
from pyspark.sql import functions as F

from marklake.operators import state
from marklake.operators.releases import YearlyMart, release_changes
from marklake.plans import jobs
from marklake.sources.versions import VersionedTable


def records(spark, folder, name):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


def rank(r):
    date, code = r["current_status_date"], r["cipo_status_code"]
    return (date is not None, date or dt.date.min, code is not None, code or 0)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_merge_keeps_the_newest_record(spark, which, request):
    folder = request.getfixturevalue(which)
    stored, batch = defaultdict(list), defaultdict(list)
    for name, groups in (("application_main", stored), ("next_application_main", batch)):
        for r in records(spark, folder, name):
            groups[r["application_number"]].append(rank(r))
    got = {r["application_number"]: r for r in jobs.merge_next_release(spark, folder).collect()}
    assert got.keys() == stored.keys() | batch.keys()
    for number, r in got.items():
        old, new = max(stored[number], default=None), max(batch[number], default=None)
        action = "inserted" if old is None else "replaced" if new is not None and new >= old else "kept"
        assert r["action"] == action
        assert rank(r.asDict()) == (old if action == "kept" else new)


def test_late_records_change_nothing(spark, sf0001, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "state"))
    assert table.read() is None
    apps = spark.read.parquet(f"{sf0001}/application_main.parquet").where("current_status_date is not null")
    state.merge_into_state(table, apps)
    before = bag(rows(table.read()))
    late = apps.withColumn("current_status_date", F.lit("1800-01-01").cast("date"))
    assert {r.action for r in state.merge_into_state(table, late).collect()} == {"kept"}
    assert bag(rows(table.read())) == before


def test_a_failed_write_leaves_the_table_as_it_was(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.replace(spark.range(9).select(F.when(F.col("id") > 7, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id")))
    assert table.read().count() == 3
    table.replace(table.read().where("id > 0"))
    assert bag(rows(table.read())) == [(1,), (2,)]


def test_status_history(spark, odd):
    statuses = defaultdict(set)
    for name in ("application_main", "next_application_main"):
        for r in records(spark, odd, name):
            if r["current_status_date"]:
                statuses[r["application_number"]].add((r["current_status_date"], r["cipo_status_code"], r["wipo_status_code"]))
    want = []
    for number, found in statuses.items():
        ordered = sorted(found, key=lambda s: (s[0], s[1] is not None, s[1] or 0, s[2] is not None, s[2] or 0))
        kept = [s for i, s in enumerate(ordered) if i == 0 or s[1:] != ordered[i - 1][1:]]
        for i, (day, cipo, wipo) in enumerate(kept):
            last = i == len(kept) - 1
            want.append((number, i + 1, day, None if last else kept[i + 1][0], wipo, cipo, last))
    assert bag(rows(jobs.application_status_history(spark, odd))) == bag(want)


def test_release_changes(spark, odd):
    sides = []
    for name in ("application_main", "next_application_main"):
        values = defaultdict(lambda: defaultdict(set))
        for r in records(spark, odd, name):
            own = values[r.pop("application_number")]
            for column, v in r.items():
                own[column] |= {str(v)} if v is not None else set()
        sides.append(values)
    old, new = sides
    want = [(n, "added", None, None, None) for n in new.keys() - old.keys()]
    want += [(n, "removed", None, None, None) for n in old.keys() - new.keys()]
    for n in old.keys() & new.keys():
        for column, before in old[n].items():
            if before != new[n][column]:
                want.append((n, "changed", column, sorted(before, key=str.encode), sorted(new[n][column], key=str.encode)))
    got = rows(jobs.release_changes(spark, odd))
    assert sorted(got, key=str) == sorted(want, key=str)
    apps = spark.read.parquet(f"{odd}/application_main.parquet")
    assert release_changes(apps, apps.unionByName(apps.limit(3))).count() == 0


def test_yearly_marts(spark, odd, tmp_path):
    got = rows(jobs.update_period_marts(spark, odd))
    assert len(got) == len({(r[0], r[2]) for r in got})
    for name in ("application_main", "next_application_main"):
        column = 3 if name == "application_main" else 4
        for mart, date in (("filings", "filing_date"), ("registrations", "registration_date")):
            counts = defaultdict(int)
            for r in records(spark, odd, name):
                if r[date]:
                    counts[r[date].year] += 1
            assert {r[2]: r[column] for r in got if r[0] == mart and r[column]} == dict(counts)
    mart = YearlyMart(spark, str(tmp_path / "mart"))
    build = lambda counts: spark.createDataFrame([(y // 10 * 10, y, n) for y, n in counts.items()], "decade long, year long, count long")
    mart.update(build({1999: 1, 2000: 2, 2001: 3}))
    for _ in range(2):
        mart.update(build({2000: 2, 2001: 5}))
    assert bag(rows(mart.read())) == [(2000, 2000, 2), (2000, 2001, 5)]
    assert spark.read.parquet(str(tmp_path / "mart")).count() == 5
