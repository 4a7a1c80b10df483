"""Physical plans: pruned scans, pushed filters, broadcast lookups, Python kept off row paths."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from marklake.operators import dossiers, layout
from marklake.plans import jobs
from marklake.schemas import APPLICATION_MAIN
from marklake.sources.tables import Register


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def scans(plan: str) -> list[str]:
    """The formatted detail blocks of every Parquet scan."""
    return [b for b in re.split(r"\n\(\d+\) ", plan) if b.startswith("Scan parquet")]


def test_registrations_categories_prunes_and_pushes_down(spark, sf001):
    plan = plan_of(jobs.registrations_categories(spark, sf001))
    app_scan = next(s for s in scans(plan) if "application_main" in s)
    read = re.search(r"ReadSchema: struct<(.*)>", app_scan).group(1)
    assert sorted(f.split(":")[0] for f in read.split(",")) == [
        "application_number",
        "registration_date",
        "wipo_status_code",
    ]
    assert "EqualTo(wipo_status_code,7)" in app_scan
    assert "IsNotNull(registration_date)" in app_scan


def test_code_tables_are_broadcast(spark, sf001):
    plan = plan_of(jobs.stg_applications(spark, sf001))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_count_marts_have_no_python(spark, sf001):
    for job in (jobs.filings, jobs.registrations, jobs.filings_categories, jobs.registrations_categories):
        plan = plan_of(job(spark, sf001))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_names_are_canonicalised_after_aggregation(spark, sf001):
    plan = plan_of(jobs.trademark_owners(spark, sf001))
    tree = plan.split("\n\n")[0]
    lines = tree.splitlines()
    python_at = next(i for i, line in enumerate(lines) if "ArrowEvalPython" in line)
    assert "HashAggregate" in lines[python_at + 1]


def test_dossiers_shuffle_each_list_once(spark, sf001):
    """One shuffle for the latest status and one for each of the four lists; joins add none."""
    reg = Register(spark, sf001)
    plan = plan_of(dossiers.application_dossiers(reg.sources(), reg.code_tables()))
    shuffles = re.findall(r"Arguments: hashpartitioning\((.*?), \d+\)", plan)
    assert len(shuffles) == 5 and all(re.fullmatch(r"application_number#\d+L?", keys) for keys in shuffles)


def test_laid_out_applications_prune_partitions(spark, odd, tmp_path):
    path = str(tmp_path / "applications")
    layout.applications_by_registration_year(spark.read.parquet(f"{odd}/application_main.parquet"), path)
    table = layout.read_laid_out(spark, path, APPLICATION_MAIN.schema, layout.REGISTRATION_YEAR)
    plan = plan_of(table.where(F.col("registration_year") == F.lit("2001-01-01").cast("date")).select("application_number"))
    assert "PartitionFilters: [isnotnull(registration_year" in plan
