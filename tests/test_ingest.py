"""Parsing raw extract lines, quarantining bad ones, and extracting landed archives."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile

from conftest import bag, rows
from pyspark.sql import functions as F

from marklake.plans import jobs, pipeline
from marklake.schemas import CIPO_CLASSIFICATION, Dataset, _struct
from marklake.sources import archives, versions
from marklake.sources.tables import Register
from marklake.workspace import stored

D = dt.date
TOY = Dataset("toy", _struct("id int\nc tinyint\nd date\ns string"))

# Made-up extract lines; line 1 is the header and names nothing in the schema.
LINES = [
    "ID|CODE|WHEN|TEXT",
    "1|07|1865-07-29|ok",
    "2|128|2020-01-01|over",
    "3|7|2020-02-30|baddate",
    "4|7",
    "5|7|2020-01-01|long|extra",
    "6|||",
    '7|7|2020-01-01|"a|b"',
    '8|7|2020-01-01|"l1\nl2"',
    "9|7|0001-01-01|old",
    "10|7|2020-1-5|short",
    "11|7|2020|yr",
    "12| 7|2020-01-01| pad ",
    '13|7|2020-01-01|""',
    '14|7|2020-01-01|"a ""q"" b"',
    "15|7|20200105|compact",
    "",
    "16|7|2020-01-01|cr\r",
]


def lines_frame(spark, name="TM_toy_2024-03-06_s001.csv", lines=LINES):
    return spark.createDataFrame(
        [(name, i, line) for i, line in enumerate(lines, start=1)], "source_file string, line_number bigint, line string"
    )


def test_ingest_jobs_keep_every_column(spark, sf001):
    typed = jobs.ingest_cipo_classification(spark, sf001)
    assert typed.schema == CIPO_CLASSIFICATION.schema
    counts = dict(rows(jobs.ingest_snapshot(spark, sf001)))
    assert counts["cipo_classification"] == typed.count()
    assert set(counts) == {"application_main", "interested_party", "cipo_classification", "opposition_case"}


def test_ingest_snapshot_needs_all_datasets(spark):
    folder = tempfile.mkdtemp(prefix="ingest-")
    lines = lines_frame(spark, "TM_cipo_classification_2024-03-06_s001.csv", ["a|b|c", "1|N|9"])
    try:
        pipeline.ingest_lines(spark, lines, folder)
        raise AssertionError("an incomplete snapshot must fail")
    except RuntimeError as err:
        assert "application_main" in str(err)
    assert os.listdir(folder) == []


def zipped(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def test_extract_archives(spark):
    good = zipped({"TM_toy_2024-03-06_s001.csv": b"h|h\n1|2\n"})
    cases = [
        ("landing/compressed/TM_toy_2024-03-06_s001.csv.zip", good),
        ("landing/compressed/TM_head_2024-03-06_s001.csv.zip", zipped({"TM_head_2024-03-06_s001.csv": b"h|h\n"})),
        ("landing/compressed/trunc.csv.zip", good[: len(good) // 2]),
        ("landing/compressed/text.csv.zip", b"not a zip at all"),
        ("landing/compressed/empty.csv.zip", b""),
        ("landing/compressed/escape.csv.zip", zipped({"../escape.csv": b"x"})),
    ]
    df = spark.createDataFrame(cases, "path string, content binary")
    out = tempfile.mkdtemp(prefix="raw-")
    raw = f"{out}/raw"
    first = rows(archives.extract_archives(df, raw))
    again = rows(archives.extract_archives(df, raw))
    assert bag(first) == bag(again)
    by_archive = {r[0]: r for r in first}
    assert by_archive[cases[0][0]][1:] == ("TM_toy_2024-03-06_s001.csv", 8, None)
    assert by_archive[cases[1][0]][3] is None
    for path, _ in cases[2:]:
        assert by_archive[path][1] is None and by_archive[path][3]
    assert open(f"{raw}/TM_toy_2024-03-06_s001.csv", "rb").read() == b"h|h\n1|2\n"
    assert not os.path.exists(f"{out}/escape.csv")
    failures = rows(archives.archive_failures(archives.extract_archives(df, raw)))
    assert {r[0] for r in failures} == {p for p, _ in cases[2:]}


def test_extract_from_paths_matches_inline(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    good = zipped({"TM_a_2024-03-06_s001.csv": b"h\n1\n", "TM_b_2024-03-06_s001.csv": b"h\n2\n"})
    paths = []
    for name, data in (("good.csv.zip", good), ("bad.csv.zip", good[:40]), ("empty.csv.zip", b"")):
        with open(f"{folder}/{name}", "wb") as fh:
            fh.write(data)
        paths.append((f"{folder}/{name}",))
    out = f"{folder}/raw"
    got = rows(archives.extract_archive_files(spark.createDataFrame(paths, "path string"), out))
    members = sorted(r[1] for r in got if r[3] is None)
    assert members == ["TM_a_2024-03-06_s001.csv", "TM_b_2024-03-06_s001.csv"]
    assert {r[0] for r in got if r[3]} == {f"{folder}/bad.csv.zip", f"{folder}/empty.csv.zip"}
    assert sorted(os.listdir(out)) == members


def test_one_archive_is_unpacked_by_several_tasks(spark, tmp_path, monkeypatch):
    """Members are work units of their own; one broken member holds back its whole archive."""
    data = {f"{i % 3}/TM_{i}.csv": bytes([65 + i % 26]) * (i * 1000) for i in range(60)}
    whole = zipped(data)
    at = whole.index(b"B" * 1000)
    for name, content in (("whole", whole), ("broken", whole[:at] + b"x" + whole[at + 1 :])):
        (tmp_path / f"{name}.zip").write_bytes(content)
    tasks = []
    monkeypatch.setattr(archives, "stored", lambda df, job: tasks.append(stored(df.withColumn("task", F.spark_partition_id()), job)) or tasks[-1].drop("task"))
    for name in ("whole", "broken"):
        paths = spark.createDataFrame([(f"{tmp_path}/{name}.zip",)], "path string")
        got = rows(archives.extract_archive_files(paths, f"{tmp_path}/{name}"))
        files_there = [os.path.relpath(os.path.join(d, f), f"{tmp_path}/{name}") for d, _, fs in os.walk(tmp_path / name) for f in fs]
        if name == "whole":
            assert {r[1]: r[2] for r in got} == {n: len(c) for n, c in data.items()}
            assert all((tmp_path / name / n).read_bytes() == c for n, c in data.items())
            assert tasks[1].select("task").distinct().count() > 1 and len(files_there) == len(data)
        else:
            assert len(got) == 1 and got[0][1] is None and "CRC" in got[0][3] and files_there == []


def test_archive_jobs(spark, sf001):
    status = jobs.extract_archives(spark, sf001)
    failures = jobs.archive_failures(spark, sf001)
    assert {r[0] for r in failures.collect()} == {
        r["archive"] for r in status.where(F.col("error").isNotNull()).collect()
    }


def test_one_work_folder_takes_one_release_after_another(spark, sf001, tmp_path):
    reg = Register(spark, sf001)
    first, second = "2024-03-06", "2024-06-05"
    archives_of = {first: reg.landed_archives, second: reg.table("next_landed_archives")}
    both = rows(pipeline.roll_to_next_release(spark, archives_of, reg.code_tables(), f"{tmp_path}/rolled"))
    alone = {r: dict(rows(pipeline.refresh_snapshot(spark, archives_of[r], reg.code_tables(), f"{tmp_path}/{r}", r))) for r in archives_of}
    assert {r[0]: r[1] for r in both} == alone[first]
    assert {r[0]: r[2] for r in both} == alone[second]
    again = pipeline.refresh_snapshot(spark, archives_of[second], reg.code_tables(), f"{tmp_path}/rolled", second)
    assert dict(rows(again)) == alone[second]


def test_readers_see_whole_releases(spark, sf001, tmp_path, monkeypatch):
    """A refresh that stops half-way leaves all ten tables of the release before it."""
    reg = Register(spark, sf001)
    first, second = "2024-03-06", "2024-06-05"
    counts = dict(rows(pipeline.refresh_snapshot(spark, reg.landed_archives, reg.code_tables(), str(tmp_path), first)))
    write = pipeline.write_marts

    def stop(*args):
        raise OSError("stopped")

    monkeypatch.setattr(pipeline, "write_marts", stop)
    landed = reg.table("next_landed_archives")
    for _ in range(2):
        try:
            pipeline.refresh_snapshot(spark, landed, reg.code_tables(), str(tmp_path), second)
            raise AssertionError("the refresh must stop")
        except OSError:
            release, tables = versions.ReleaseStore(spark, f"{tmp_path}/releases").current()
            assert release == first and {n: t.count() for n, t in tables.items()} == counts
    monkeypatch.setattr(pipeline, "write_marts", write)
    after = dict(rows(pipeline.refresh_snapshot(spark, landed, reg.code_tables(), str(tmp_path), second)))
    assert after.keys() == counts.keys() and after != counts


def test_release_switch(spark, sf001):
    moments = {}
    for moment, name, date, count in rows(jobs.publish_release_switch(spark, sf001)):
        moments.setdefault(moment, {})[name] = (date, count)
    assert moments["prepared"] == moments["rolled_back"] == moments["first"] != moments["published"]
    rolled = rows(jobs.roll_to_next_release(spark, sf001))
    assert moments["first"] == {r[0]: (D(2024, 3, 6), r[1]) for r in rolled}
    assert moments["published"] == {r[0]: (D(2024, 6, 5), r[2]) for r in rolled}


def test_addresses_as_spark_writes_them(tmp_path):
    for address in (f"{tmp_path}", f"file:{tmp_path}", f"file://{tmp_path}"):
        filesystem, path = archives.open_filesystem(address)
        assert (filesystem.type_name, path) == ("local", str(tmp_path))
    filesystem, path = archives.open_filesystem("s3a://bucket/folder?region=eu-west-1")
    assert (filesystem.type_name, path) == ("s3", "bucket/folder")


def test_archives_are_unpacked_by_several_tasks(spark, sf001, tmp_path):
    landed = spark.read.parquet(f"{sf001}/landed_archives.parquet").coalesce(1)
    status = archives.extract_archives(landed, f"{tmp_path}/raw")
    assert status.select(F.spark_partition_id()).distinct().count() > 1
