"""Physical layouts of the source tables: partitioned and clustered Parquet copies.

Partition columns are derived, never source columns, so the source columns come back
unchanged. Rows are routed with a ``rebalance`` hint rather than ``repartition``: AQE may
then split a hot partition value (every unregistered application shares the NULL
registration year) across several tasks and files instead of one. Sorting within tasks
by (partition value, cluster key) gives the writer the order it needs and leaves every
file sorted by the cluster key.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marklake.functions.periods import range_bucket, year_start
from marklake.sources.versions import CommitLog
from marklake.workspace import stored

MAX_RECORDS_PER_FILE = 5_000_000


def write_partitioned(
    df: DataFrame, path: str, partition_col: str, cluster_by: Sequence[str] = ()
) -> None:
    """Replaces the table at ``path``, partitioned by ``partition_col``, files sorted by ``cluster_by``."""
    df.sparkSession.conf.set("spark.sql.parquet.datetimeRebaseModeInWrite", "CORRECTED")
    laid = df.hint("rebalance", partition_col).sortWithinPartitions(partition_col, *cluster_by)
    (
        laid.write.mode("overwrite")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(partition_col)
        .parquet(path)
    )


def write_clustered(df: DataFrame, path: str, cluster_by: Sequence[str], ties: Sequence[str] = ()) -> None:
    """Replaces the table at ``path`` unpartitioned, with files holding sorted key ranges.

    ``ties`` are further columns by which rows of one frequent key are spread over files. Each
    row group also gets a Bloom filter of the first key, so looking up one value skips those
    whose range holds the value but no such row.
    """
    df.sparkSession.conf.set("spark.sql.parquet.datetimeRebaseModeInWrite", "CORRECTED")
    laid = df.repartitionByRange(*cluster_by, *ties).sortWithinPartitions(*cluster_by)
    bloom = f"parquet.bloom.filter.enabled#{cluster_by[0]}"
    laid.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).option(bloom, "true").parquet(path)


def read_laid_out(spark: SparkSession, path: str, source_schema: T.StructType, extra: T.StructField | None) -> DataFrame:
    """Reads a laid-out table back with the source schema (plus its derived column last)."""
    schema = T.StructType(list(source_schema.fields) + ([extra] if extra else []))
    return spark.read.schema(schema).parquet(path)


REGISTRATION_YEAR = T.StructField("registration_year", T.DateType(), True)
PARTY_TYPE_BUCKET = T.StructField("party_type_bucket", T.LongType(), True)
CLASS_BUCKET = T.StructField("class_bucket", T.LongType(), True)


def applications_by_registration_year(application_main: DataFrame, path: str) -> None:
    """Applications partitioned by the first day of their registration year, clustered by WIPO status."""
    df = application_main.withColumn("registration_year", year_start("registration_date"))
    write_partitioned(df, path, "registration_year", ["wipo_status_code"])


def parties_by_role_range(interested_party: DataFrame, path: str) -> None:
    """Parties partitioned into unit ranges of role code over [1, 13], clustered by country."""
    df = interested_party.withColumn("party_type_bucket", range_bucket("party_type_code", 1, 13, 1))
    write_partitioned(df, path, "party_type_bucket", ["party_country_code"])


def classifications_by_class_range(cipo_classification: DataFrame, path: str) -> None:
    """Class rows partitioned into unit ranges of Nice class over [1, 46]; out-of-range codes kept."""
    df = cipo_classification.withColumn("class_bucket", range_bucket("nice_classification_code", 1, 46, 1))
    write_partitioned(df, path, "class_bucket")


def oppositions_clustered(opposition_case: DataFrame, path: str) -> None:
    """Oppositions unpartitioned, files ordered by the raw plaintiff_name (NULLs together)."""
    write_clustered(opposition_case, path, ["plaintiff_name"], ["application_number", "opposition_case_number"])


class YearPartitions:
    """Applications by registration year, of which only years with changed rows are replaced.

    Every update writes the changed years into a folder of their own. A list of which folder
    holds which year, with a fingerprint of its rows, is then made current in one step, so
    readers see all changes or none. Files of other years are not touched.
    """

    LIST = "registration_year date, folder string, rows bigint, print string"

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.log = CommitLog(spark, f"{self.root}/log", "list")

    def partitions(self) -> DataFrame:
        current = self.log.last()
        if current is None:
            return self.spark.createDataFrame([], self.LIST)
        return self.spark.read.schema(self.LIST).parquet(f"{self.root}/{current.list}")

    def read(self) -> DataFrame:
        """All rows, with ``registration_year`` as their last column."""
        folders: dict[str, list] = {}
        for row in self.partitions().collect():  # one short row per year
            folders.setdefault(row.folder, []).append(row.registration_year)
        out = self.spark.createDataFrame([], T.StructType([*self.schema.fields, REGISTRATION_YEAR]))
        for folder, years in folders.items():
            rows = read_laid_out(self.spark, f"{self.root}/{folder}", self.schema, REGISTRATION_YEAR)
            out = out.unionByName(rows.where(_in_years(years)))
        return out

    def update(self, applications: DataFrame) -> DataFrame:
        """Makes the table equal ``applications``; returns each year's rows before and after.

        ``replaced`` tells whether the rows differ as bags of whole rows.
        """
        laid = applications.select(*self.schema.names).withColumn("registration_year", year_start("registration_date"))
        # Hashes skip NULLs, so which columns are NULL is hashed as well. Sums keep copies apart.
        values = [*map(F.col, self.schema.names), *[F.col(c).isNull() for c in self.schema.names]]
        sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")) for seed in (1, 2)]
        found = laid.groupBy("registration_year").agg(F.count(F.lit(1)).alias("rows"), F.concat_ws(":", *sums).alias("print"))
        old, new = self.partitions().alias("old"), found.alias("new")
        same = F.col("old.registration_year").eqNullSafe(F.col("new.registration_year"))
        compared = old.join(new, same, "full_outer").select(
            F.coalesce("new.registration_year", "old.registration_year").alias("registration_year"),
            F.coalesce("old.rows", F.lit(0)).alias("rows_before"),
            F.coalesce("new.rows", F.lit(0)).alias("rows_after"),
            (~F.col("old.print").eqNullSafe(F.col("new.print"))).alias("replaced"),
            "old.folder",
            "new.print",
        )
        compared = stored(compared, "year_partitions")
        years = [row.registration_year for row in compared.where("replaced and rows_after > 0").select("registration_year").collect()]
        if compared.where("replaced").count():
            folder, listed = f"years-{uuid.uuid4().hex}", f"list-{uuid.uuid4().hex}"
            if years:
                write_partitioned(laid.where(_in_years(years)), f"{self.root}/{folder}", "registration_year", ["wipo_status_code"])
            entries = compared.where("rows_after > 0").select(
                "registration_year", F.when(F.col("replaced"), folder).otherwise(F.col("folder")).alias("folder"), F.col("rows_after").alias("rows"), "print"
            )
            entries.coalesce(1).write.parquet(f"{self.root}/{listed}")
            self.log.append(list=listed)
        return compared.select("registration_year", "rows_before", "rows_after", "replaced")


def _in_years(years: Sequence) -> Column:
    known = F.year("registration_year").isin([first_day.year for first_day in years if first_day])
    return known | F.col("registration_year").isNull() if None in years else known
