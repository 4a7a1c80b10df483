"""Name columns, cross filters, named tables and layouts with one dominant name."""

from __future__ import annotations

from collections import Counter

from conftest import bag, rows
from pyspark.sql import functions as F

from marklake.operators import layout
from marklake.operators.reports import applications_and_registrations, cross_filter_marts, registered_by_category
from marklake.plans import jobs, pipeline
from marklake.sources.tables import Register


def test_plaintiffs_by_name_column(spark, odd):
    got = rows(jobs.plaintiffs_by_name_column(spark, odd))
    total = Register(spark, odd).opposition_case.count()
    assert [sum(r[i] for r in got) for i in (1, 2, 3)] == [total] * 3
    assert bag((r[0], r[1]) for r in got if r[1]) == bag(rows(jobs.plaintiffs(spark, odd)))
    assert len({r[0] for r in got}) == len(got)


def test_cross_filter_of_all_marts(spark, odd):
    reg = Register(spark, odd)
    marts = pipeline.build_marts(reg.sources(), reg.code_tables())
    totals = Counter()
    for r in cross_filter_marts(marts, reg.nice_classification_codes).collect():
        totals[r["mart"]] += r["count"]
    for name, mart in marts.items():
        assert totals[name] == mart.agg(F.sum("count")).first()[0]
    wanted = {r[1] for r in rows(reg.nice_classification_codes) if r[0] in (9, 35)}
    got = rows(cross_filter_marts(marts, reg.nice_classification_codes, decades=[2000], class_codes=[9, 35]))
    assert {r[1] for r in got if r[0] == "filings"} == {"2000"}
    assert {r[1] for r in got if r[0] == "filings_categories"} <= wanted


def test_reports_by_year(spark, odd):
    filed, registered = jobs.filings(spark, odd), jobs.registrations(spark, odd)
    got = {r["period"]: tuple(r)[-2:] for r in applications_and_registrations(filed, registered, "year").collect()}
    a, b = ({r["year"]: r["count"] for r in m.collect()} for m in (filed, registered))
    assert got == {y: (a.get(y, 0), b.get(y, 0)) for y in a.keys() | b.keys()}
    mart = jobs.registrations_categories(spark, odd)
    by_year = registered_by_category(mart, "year")
    assert by_year.agg(F.sum("count")).first() == mart.agg(F.sum("count")).first()
    assert by_year.count() > registered_by_category(mart, "decade").count()


def test_named_tables(spark, odd):
    got = rows(jobs.publish_named_tables(spark, odd))
    for name in ("application_main", "interested_party", "cipo_classification", "opposition_case"):
        source = spark.read.parquet(f"{odd}/{name}.parquet")
        assert sum(r[2] for r in got if r[0] == name) == source.count() == spark.table(name).count()
        assert set(source.columns) <= set(spark.table(name).columns)
    assert bag(rows(jobs.publish_named_tables(spark, odd))) == bag(got)


def test_a_dominant_plaintiff_gets_several_sorted_files(spark, odd, tmp_path):
    cases = Register(spark, odd).opposition_case.withColumn("plaintiff_name", F.lit("One Big Company"))
    cases = cases.withColumn("application_number", F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(200))))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        layout.oppositions_clustered(cases, str(tmp_path / "cases"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list((tmp_path / "cases").glob("*.parquet"))) > 1
    assert spark.read.parquet(str(tmp_path / "cases")).count() == cases.count()
