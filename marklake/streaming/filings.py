"""Yearly filing counts kept current while application files keep arriving.

A file-source stream over the application table's folder feeds a stateful aggregation
by (decade, year). Offsets and aggregation state live in the checkpoint folder, so a
restarted query resumes where it stopped: no file is counted twice or skipped. Each
micro-batch rewrites the (small, at most one row per year) result table in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marklake.functions.periods import decade_of, year_of
from marklake.schemas import APPLICATION_MAIN


def filing_counts_stream(
    spark: SparkSession, source: str, base_path: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Streaming (decade, year, count) of filed applications over the Parquet files at ``source``.

    A batch takes all waiting files, or at most ``max_files`` of them if given.
    """
    reader = spark.readStream.schema(APPLICATION_MAIN.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if base_path:
        reader = reader.option("basePath", base_path)
    apps = reader.parquet(source)
    dated = apps.where(F.col("filing_date").isNotNull()).select(year_of("filing_date").alias("year"))
    return dated.groupBy("year").agg(F.count(F.lit(1)).alias("count")).select(
        decade_of("year").alias("decade"), "year", "count"
    )


def run_filing_counts(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    result: str,
    base_path: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Processes every file available now, then returns the result table as stored."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    query = (
        filing_counts_stream(spark, source, base_path, max_files)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(result)
