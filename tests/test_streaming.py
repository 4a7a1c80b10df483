"""Streaming jobs survive a stop and restart without losing or double-counting rows."""

from __future__ import annotations

import tempfile

from conftest import bag, rows

from marklake.plans import jobs
from marklake.streaming.filings import run_filing_counts
from marklake.streaming.ingest import run_ingest_stream


def split_into_files(df, folder, parts):
    """Writes ``df`` as ``parts`` separate Parquet files, each in its own landing step."""
    chunks = df.randomSplit([1.0] * parts, seed=7)
    return [lambda c=c, i=i: c.write.parquet(f"{folder}/part_{i}") for i, c in enumerate(chunks)]


def test_filing_counts_across_restarts(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    landing, ckpt, result = f"{work}/landing", f"{work}/ckpt", f"{work}/result"
    steps = split_into_files(spark.read.parquet(f"{sf001}/application_main.parquet"), landing, 3)
    steps[0]()
    run_filing_counts(spark, f"{landing}/*", ckpt, result, base_path=landing)
    for step in steps[1:]:
        step()
    run_filing_counts(spark, f"{landing}/*", ckpt, result, base_path=landing)
    final = run_filing_counts(spark, f"{landing}/*", ckpt, result, base_path=landing)
    assert bag(rows(final)) == bag(rows(jobs.filings(spark, sf001)))


def test_a_batch_takes_all_waiting_files(spark, sf0001, tmp_path):
    landing = f"{tmp_path}/landing"
    for step in split_into_files(spark.read.parquet(f"{sf0001}/delimited_lines.parquet"), landing, 3):
        step()
    run_ingest_stream(spark, f"{landing}/*", f"{tmp_path}/ckpt", f"{tmp_path}/tables", base_path=landing)
    assert [p.name for p in (tmp_path / "tables" / "cipo_classification").glob("batch_id=*")] == ["batch_id=0"]
