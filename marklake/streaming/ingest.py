"""Continuous ingest of raw extract lines into the four typed tables.

The stream reads the raw-lines table file by file. Each micro-batch is parsed exactly
like the batch ingest and appended to each dataset's table as a folder named after the
batch id. A batch replayed after a failure overwrites its own folder, and committed
batches are never replayed, so the tables hold every record exactly once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marklake.schemas import DATASETS
from marklake.sources import delimited

LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def run_ingest_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    tables_root: str,
    base_path: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Ingests every raw-lines file available now; returns (dataset, row_count) of the tables.

    A batch takes all waiting files, or at most ``max_files`` of them if given.
    """
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if base_path:
        reader = reader.option("basePath", base_path)
    lines = reader.parquet(source)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for ds in DATASETS:
                rows = delimited.parse_dataset(batch, ds)
                rows.write.mode("overwrite").parquet(f"{tables_root}/{ds.name}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    query = (
        lines.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(append)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    out = None
    for ds in DATASETS:
        table = read_ingested(spark, tables_root, ds.name)
        row = table.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(ds.name).alias("dataset"), "row_count"
        )
        out = row if out is None else out.unionByName(row)
    return out


def read_ingested(spark: SparkSession, tables_root: str, dataset: str) -> DataFrame:
    """A dataset's streamed table (all batches), with the typed schema; empty if no batch yet."""
    ds = next(d for d in DATASETS if d.name == dataset)
    schema = T.StructType(list(ds.schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(schema).parquet(f"{tables_root}/{dataset}").select(*ds.schema.names)
    except AnalysisException:
        return spark.createDataFrame([], ds.schema)
