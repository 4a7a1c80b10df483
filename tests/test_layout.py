"""Laid-out tables keep every row, partition on derived keys and sort files by cluster key."""

from __future__ import annotations

import glob
import os

import duckdb
import pyarrow.parquet as pq
from conftest import bag, rows
from pyspark.sql import functions as F

from marklake.functions.periods import range_bucket
from marklake.operators.layout import write_clustered
from marklake.plans import jobs
from marklake.schemas import APPLICATION_MAIN, INTERESTED_PARTY, OPPOSITION_CASE


def files_of(df):
    return sorted({f.replace("file://", "").replace("file:", "") for f in df.inputFiles()})


def test_applications_by_registration_year(spark, odd):
    out = jobs.write_applications_by_registration_year(spark, odd)
    source = spark.read.parquet(f"{odd}/application_main.parquet")
    full = spark.read.schema(out.schema).parquet(os.path.dirname(os.path.dirname(files_of(out)[0])))
    assert full.count() == source.count()
    assert bag(rows(out.drop("registration_year"))) == bag(
        rows(source.select(*[c for c in out.columns if c != "registration_year"]))
    )
    assert out.where(F.col("registration_date").isNull() != F.col("registration_year").isNull()).count() == 0
    for path in files_of(out):
        codes = pq.ParquetFile(path).read(columns=["wipo_status_code"]).column(0).to_pylist()
        keyed = [(c is not None, c) for c in codes]
        assert keyed == sorted(keyed)
    assert len(APPLICATION_MAIN.schema) == 62


def test_parties_by_role_range(spark, odd):
    out = jobs.write_parties_by_role_range(spark, odd)
    source = spark.read.parquet(f"{odd}/interested_party.parquet")
    assert bag(rows(out.drop("party_type_bucket"))) == bag(rows(source))
    want = {r[0]: r[1] for r in source.select("party_type_code", range_bucket("party_type_code", 1, 13)).collect()}
    for code, bucket in out.select("party_type_code", "party_type_bucket").distinct().collect():
        assert bucket == want[code]
        if code is not None:
            assert bucket == min(max(code, 0), 13)
    dirs = {os.path.basename(os.path.dirname(p)) for p in files_of(out)}
    assert all(d.startswith("party_type_bucket=") for d in dirs)
    assert out.columns == INTERESTED_PARTY.schema.names + ["party_type_bucket"]


def test_classifications_keep_out_of_range_codes(spark, odd):
    out = jobs.write_classifications_by_class_range(spark, odd)
    source = spark.read.parquet(f"{odd}/cipo_classification.parquet")
    assert bag(rows(out.drop("class_bucket"))) == bag(rows(source))
    for code, bucket in out.select("nice_classification_code", "class_bucket").distinct().collect():
        assert bucket == (None if code is None else min(max(code, 0), 46))


def test_oppositions_sorted_by_plaintiff(spark, odd):
    out = jobs.write_oppositions_clustered(spark, odd)
    source = spark.read.parquet(f"{odd}/opposition_case.parquet")
    assert bag(rows(out)) == bag(rows(source))
    assert out.columns == OPPOSITION_CASE.schema.names
    for path in files_of(out):
        names = pq.ParquetFile(path).read(columns=["plaintiff_name"]).column(0).to_pylist()
        keyed = [(n is not None, (n or "").encode()) for n in names]
        assert keyed == sorted(keyed)


def test_catalog_views_and_marts(spark, sf001):
    ext = dict(rows(jobs.register_external_tables(spark, sf001)))
    assert ext["external_application_main"] == spark.read.parquet(f"{sf001}/application_main.parquet").count()
    assert dict(rows(jobs.register_external_tables(spark, sf001))) == ext
    views = dict(rows(jobs.publish_views(spark, sf001)))
    assert views["filings_by_year"] == jobs.filings(spark, sf001).count()
    assert spark.sql("SELECT count(*) FROM stg_applications").first()[0] == views["stg_applications"]
    first = dict(rows(jobs.materialize_marts(spark, sf001)))
    assert first == dict(rows(jobs.materialize_marts(spark, sf001)))
    assert first["plaintiffs"] == jobs.plaintiffs(spark, sf001).count()
    assert bag(rows(spark.table("filings"))) == bag(rows(jobs.filings(spark, sf001)))


def test_refresh_snapshot_is_repeatable(spark, sf001):
    first = dict(rows(jobs.refresh_snapshot(spark, sf001)))
    assert dict(rows(jobs.refresh_snapshot(spark, sf001))) == first
    assert len(first) == 10 and first["application_main"] > 0
    assert not glob.glob("/escape.csv")


def test_lookups_skip_row_groups_without_the_name(spark, tmp_path):
    """A name within the range of a file, but not in it, is ruled out by the Bloom filter."""
    names = spark.range(1_000_000).selectExpr("concat('name ', id * 2) AS name", "id")
    write_clustered(names, str(tmp_path), ["name"])
    filters = duckdb.sql(f"SELECT bloom_filter_offset FROM parquet_metadata('{tmp_path}/*.parquet') WHERE path_in_schema = 'name'")
    assert all(offset for (offset,) in filters.fetchall())
    read = {}
    for name in ("name 20000", "name 20001"):
        plan = spark.read.parquet(str(tmp_path)).where(F.col("name") == name)._jdf.queryExecution().executedPlan()
        plan.executeCollect()
        read[name] = plan.collectLeaves().apply(0).metrics().apply("numOutputRows").value()
    assert read["name 20000"] > 0 and read["name 20001"] == 0
