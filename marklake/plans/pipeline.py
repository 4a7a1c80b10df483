"""The snapshot pipeline: archives -> raw files -> typed tables -> laid-out tables -> marts.

Each step reads the previous step's files and replaces its own outputs, so rerunning the
pipeline, or restarting it after a stop at any step, rebuilds the same tables. Nothing
past extraction is written until all four datasets have at least one good file.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marklake.operators import layout, marts, staging
from marklake.schemas import APPLICATION_MAIN, CIPO_CLASSIFICATION, DATASETS, INTERESTED_PARTY, OPPOSITION_CASE
from marklake.sources import archives as archive_ops
from marklake.sources import delimited
from marklake.sources.files import file_lines, read_delimited, write_parquet
from marklake.sources.versions import ReleaseStore
from marklake.workspace import stored

MART_NAMES = (
    "filings",
    "registrations",
    "filings_categories",
    "registrations_categories",
    "trademark_owners",
    "plaintiffs",
)


def run_concurrently(writes: Mapping[str, Callable[[], None]]) -> None:
    """Runs independent write jobs at the same time from driver threads.

    Each write is its own Spark job; submitting them together lets small jobs share the
    executors instead of running one after another. The first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(writes))) as pool:
        for future in [pool.submit(write) for write in writes.values()]:
            future.result()


def _count_rows(parts: Mapping[str, DataFrame], label: str) -> DataFrame:
    """(label, row_count) per named DataFrame, as one lazy union of distributed counts."""
    out = None
    for name, df in parts.items():
        row = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias(label), "row_count"
        )
        out = row if out is None else out.unionByName(row)
    return out


def require_all_datasets(present: set[str]) -> None:
    missing = [d.name for d in DATASETS if d.name not in present]
    if missing:
        raise RuntimeError(f"snapshot incomplete, no input for: {', '.join(missing)}; nothing written")


def ingest_lines(spark: SparkSession, lines: DataFrame, out_root: str) -> DataFrame:
    """Parses every dataset of a table of raw lines into typed Parquet under ``out_root``.

    All four datasets must be present before anything is written. Returns (dataset,
    row_count) read from the written tables.
    """
    # Distinct dataset names only: a handful of short strings reach the driver.
    present = {
        r["dataset"]
        for r in lines.select(F.regexp_extract("source_file", "^TM_(.+)_\\d{4}-\\d{2}-\\d{2}", 1).alias("dataset"))
        .distinct()
        .collect()
    }
    require_all_datasets(present)
    run_concurrently(
        {
            ds.name: functools.partial(write_parquet, delimited.parse_dataset(lines, ds), f"{out_root}/{ds.name}")
            for ds in DATASETS
        }
    )
    written = {ds.name: spark.read.parquet(f"{out_root}/{ds.name}") for ds in DATASETS}
    return _count_rows(written, "dataset")


def ingest_files(spark: SparkSession, raw_dir: str, out_root: str) -> dict[str, DataFrame]:
    """Converts the extract files of one snapshot under ``raw_dir`` into typed Parquet tables.

    Every dataset must have at least one file before anything is written. Returns the
    written tables, read back.
    """
    # Distinct dataset names only: a handful of short strings reach the driver.
    present = {
        r["dataset"]
        for r in spark.read.format("binaryFile")
        .option("pathGlobFilter", "TM_*.csv")
        .load(raw_dir)
        .select(F.regexp_extract("path", "/TM_(.+)_\\d{4}-\\d{2}-\\d{2}[^/]*$", 1).alias("dataset"))
        .distinct()
        .collect()
    }
    require_all_datasets(present)
    return _ingest(spark, {ds.name: read_delimited(spark, f"{raw_dir}/{ds.file_prefix}*.csv", ds) for ds in DATASETS}, out_root)


def _ingest(spark: SparkSession, rows: Mapping[str, DataFrame], out_root: str) -> dict[str, DataFrame]:
    run_concurrently({name: functools.partial(write_parquet, df, f"{out_root}/{name}") for name, df in rows.items()})
    return {name: spark.read.parquet(f"{out_root}/{name}") for name in rows}


def register_external_tables(spark: SparkSession, paths: Mapping[str, str], prefix: str = "external_") -> DataFrame:
    """Defines catalog tables ``<prefix><name>`` over existing Parquet files, replacing old ones.

    No data is copied: the catalog entry points at the files and its schema is read from
    them. Returns (table_name, row_count).
    """
    tables = {}
    for name, path in paths.items():
        table = f"{prefix}{name}"
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=path, source="parquet")
        tables[table] = spark.table(table)
    return _count_rows(tables, "table_name")


def model_views(sources: Mapping[str, DataFrame], codes: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The ten base, staging and intermediate models as DataFrames."""
    app, parties, classes, opps = (
        sources["application_main"],
        sources["interested_party"],
        sources["cipo_classification"],
        sources["opposition_case"],
    )
    stg_apps = staging.stg_applications(app, codes["wipo_status_codes"], codes["cipo_status_codes"])
    return {
        "base_applications": staging.base_applications(app),
        "base_parties": staging.base_parties(parties),
        "base_classifications": staging.base_classifications(classes),
        "stg_applications": stg_apps,
        "stg_parties": staging.stg_parties(parties, codes["party_type_codes"]),
        "stg_classifications": staging.stg_classifications(classes, codes["nice_classification_codes"]),
        "stg_oppositions": staging.stg_oppositions(opps),
        "active_applications": staging.active_applications(stg_apps),
        "filings_by_year": marts.filings(staging.application_rows(app)),
        "registrations_by_year": marts.registrations(staging.application_rows(app)),
    }


def publish_views(spark: SparkSession, sources: Mapping[str, DataFrame], codes: Mapping[str, DataFrame]) -> DataFrame:
    """Registers the ten models as temporary views (nothing stored); returns (view_name, row_count)."""
    views = model_views(sources, codes)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return _count_rows({name: spark.table(name) for name in views}, "view_name")


def build_marts(sources: Mapping[str, DataFrame], codes: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The six count marts over the given sources and code tables."""
    apps = staging.application_rows(sources["application_main"])
    classes = staging.stg_classifications(sources["cipo_classification"], codes["nice_classification_codes"])
    parties = staging.known_role_parties(sources["interested_party"], codes["party_type_codes"])
    return {
        "filings": marts.filings(apps),
        "registrations": marts.registrations(apps),
        "filings_categories": marts.filings_categories(apps, classes),
        "registrations_categories": marts.registrations_categories(apps, classes),
        "trademark_owners": marts.trademark_owners(apps, parties),
        "plaintiffs": marts.plaintiffs(sources["opposition_case"]),
    }


def materialize_marts(
    spark: SparkSession, sources: Mapping[str, DataFrame], codes: Mapping[str, DataFrame], out_root: str
) -> DataFrame:
    """Rebuilds the six marts as Parquet tables under ``out_root`` (replacing old copies) and
    registers each in the catalog under its name; returns (mart_name, row_count)."""
    write_marts(sources, codes, out_root)
    for name in MART_NAMES:
        point_table(spark, name, f"{out_root}/{name}")
    return _count_rows({name: spark.table(name) for name in MART_NAMES}, "mart_name")


def write_marts(sources: Mapping[str, DataFrame], codes: Mapping[str, DataFrame], out_root: str) -> None:
    marts_by_name = build_marts(sources, codes)
    run_concurrently(
        {name: functools.partial(write_parquet, df, f"{out_root}/{name}") for name, df in marts_by_name.items()}
    )


def point_table(spark: SparkSession, name: str, path: str) -> None:
    """Makes the catalog table ``name`` show the Parquet files at ``path``.

    An existing table of the same columns is moved in one step, so readers always find it.
    """
    found = spark.read.parquet(path).schema
    if spark.catalog.tableExists(name) and spark.table(name).schema == found:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=path, source="parquet")


LAYOUTS = {
    APPLICATION_MAIN.name: (layout.applications_by_registration_year, layout.REGISTRATION_YEAR),
    INTERESTED_PARTY.name: (layout.parties_by_role_range, layout.PARTY_TYPE_BUCKET),
    CIPO_CLASSIFICATION.name: (layout.classifications_by_class_range, layout.CLASS_BUCKET),
    OPPOSITION_CASE.name: (layout.oppositions_clustered, None),
}


def write_layouts(spark: SparkSession, typed: Mapping[str, DataFrame], out_root: str) -> dict[str, DataFrame]:
    """Writes the four laid-out tables and returns them as read back (source columns only)."""
    run_concurrently(
        {
            ds.name: functools.partial(LAYOUTS[ds.name][0], typed[ds.name], f"{out_root}/{ds.name}")
            for ds in DATASETS
        }
    )
    return {ds.name: spark.read.parquet(f"{out_root}/{ds.name}").select(*ds.schema.names) for ds in DATASETS}


def publish_named_tables(spark: SparkSession, sources: Mapping[str, DataFrame], out_root: str) -> DataFrame:
    """Stores the four laid-out tables in the catalog under their own names, replacing old ones.

    Returns (table_name, partition_value, row_count) as SQL reads them by name. A filter on
    a table's partition column reads only the matching folders.
    """
    write_layouts(spark, sources, out_root)
    out = None
    for ds in DATASETS:
        partition = LAYOUTS[ds.name][1]
        spark.sql(f"DROP TABLE IF EXISTS {ds.name}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*ds.schema.fields, *([partition] if partition else [])])
        by = f"PARTITIONED BY (`{partition.name}`)" if partition else ""
        spark.sql(f"CREATE TABLE {ds.name} ({columns}) USING parquet {by} LOCATION '{out_root}/{ds.name}'")
        if partition:
            spark.catalog.recoverPartitions(ds.name)
        value = F.col(partition.name).cast("string") if partition else F.lit(None).cast("string")
        counts = spark.table(ds.name).groupBy(value.alias("partition_value")).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        part = counts.select(F.lit(ds.name).alias("table_name"), "partition_value", "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def write_release(
    spark: SparkSession,
    landed_archives: DataFrame,
    codes: Mapping[str, DataFrame],
    work_root: str,
    release: str | None,
    out_root: str,
) -> list[str]:
    """Takes landed archives to the four laid-out tables and six marts under ``out_root``.

    Returns their paths there. Archives are extracted into ``work_root/raw``; only files that
    this run extracted are parsed. ``release`` is a date as in file names: archives of other
    dates are left out. Nothing is written past extraction unless every dataset has a good file.
    """
    raw, status_path = f"{work_root}/raw", f"{work_root}/extract_status"
    if release:
        landed_archives = landed_archives.where(F.regexp_extract("path", "[^/]*$", 0).contains(f"_{release}"))
    archive_ops.extract_archives(landed_archives, raw).write.mode("overwrite").parquet(status_path)
    status = spark.read.parquet(status_path)
    archive_ops.write_failures(archive_ops.archive_failures(status), f"{work_root}/archive_failures")
    good = status.where(F.col("error").isNull())
    # Distinct dataset names only: a handful of short strings reach the driver.
    present = {r["dataset"] for r in good.select(delimited.dataset_of(F.col("member")).alias("dataset")).distinct().collect()}
    require_all_datasets(present)
    typed = {}
    for ds in DATASETS:
        members = good.where(F.col("member").startswith(ds.file_prefix))
        lines = file_lines(members.select(F.concat(F.lit(f"{raw}/"), "member").alias("path"), F.col("bytes").alias("length")))
        typed[ds.name] = delimited.parse_dataset(lines, ds)
    typed = _ingest(spark, typed, f"{out_root}/typed")
    tables = write_layouts(spark, typed, f"{out_root}/tables")
    write_marts(tables, codes, f"{out_root}/marts")
    return [*(f"tables/{name}" for name in tables), *(f"marts/{name}" for name in MART_NAMES)]


def _prepare(store: ReleaseStore, archives: DataFrame, codes: Mapping[str, DataFrame], work_root: str, release: str | None) -> None:
    store.prepare(release or "latest", functools.partial(write_release, store.spark, archives, codes, work_root, release))


def refresh_snapshot(
    spark: SparkSession,
    landed_archives: DataFrame,
    codes: Mapping[str, DataFrame],
    work_root: str,
    release: str | None = None,
) -> DataFrame:
    """Takes one snapshot from landed archives to laid-out tables and marts (``write_release``).

    All ten tables are published in one step below ``work_root/releases`` (``ReleaseStore``),
    so a refresh that stops half-way leaves the release before it whole. The marts are also
    registered in the catalog. Returns (table_name, row_count) for the ten tables.
    """
    store = ReleaseStore(spark, f"{work_root}/releases")
    _prepare(store, landed_archives, codes, work_root, release)
    store.publish(release or "latest")
    _, tables = store.current()
    for name in MART_NAMES:
        point_table(spark, name, tables[name].inputFiles()[0].rsplit("/", 1)[0])
    return _count_rows(tables, "table_name")


def publish_release_switch(
    spark: SparkSession, releases: Mapping[str, DataFrame], codes: Mapping[str, DataFrame], work_root: str
) -> DataFrame:
    """Publishes one release, prepares and publishes the next, and goes back to the first.

    ``releases`` maps two dates to their landed archives. Returns (moment, table_name,
    release_date, row_count): what readers find at each of the four moments.
    """
    store = ReleaseStore(spark, f"{work_root}/releases")
    first, second = releases

    def seen(moment: str) -> DataFrame:
        release, tables = store.current()
        counts = _count_rows(tables, "table_name")
        date = F.lit(release).cast("date").alias("release_date")
        return stored(counts.select(F.lit(moment).alias("moment"), "table_name", date, "row_count"), "release_switch")

    _prepare(store, releases[first], codes, work_root, first)
    store.publish(first)
    out = seen("first")
    _prepare(store, releases[second], codes, work_root, second)
    out = out.unionByName(seen("prepared"))
    store.publish(second)
    out = out.unionByName(seen("published"))
    store.publish(first)
    return out.unionByName(seen("rolled_back"))


def roll_to_next_release(
    spark: SparkSession,
    releases: Mapping[str, DataFrame],
    codes: Mapping[str, DataFrame],
    work_root: str,
) -> DataFrame:
    """Refreshes the same tables from each release in turn (date -> landed archives).

    Returns (table_name, rows_before, rows_after): the rows after the first and after the
    last release. A release that lacks a dataset fails before any table is replaced.
    """
    counts = [
        stored(refresh_snapshot(spark, archives, codes, work_root, release), "release_counts")
        for release, archives in releases.items()
    ]
    before, after = counts[0].withColumnRenamed("row_count", "rows_before"), counts[-1].withColumnRenamed("row_count", "rows_after")
    return before.join(after, "table_name").select("table_name", "rows_before", "rows_after")
