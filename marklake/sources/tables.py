"""Scans of the register's typed tables.

A register folder holds one Parquet table per dataset, named ``<table>.parquet`` (a file
or a directory of part files). Readers are lazy: nothing is scanned until an action, so
Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marklake.schemas import CODE_TABLES, DATASETS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table of a register folder."""
    return spark.read.parquet(table_path(root, name))


class Register:
    """The eight tables of one register snapshot, read lazily from a folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def application_main(self) -> DataFrame:
        return self.table("application_main")

    @property
    def interested_party(self) -> DataFrame:
        return self.table("interested_party")

    @property
    def cipo_classification(self) -> DataFrame:
        return self.table("cipo_classification")

    @property
    def opposition_case(self) -> DataFrame:
        return self.table("opposition_case")

    @property
    def wipo_status_codes(self) -> DataFrame:
        return self.table("wipo_status_codes")

    @property
    def cipo_status_codes(self) -> DataFrame:
        return self.table("cipo_status_codes")

    @property
    def party_type_codes(self) -> DataFrame:
        return self.table("party_type_codes")

    @property
    def nice_classification_codes(self) -> DataFrame:
        return self.table("nice_classification_codes")

    @property
    def delimited_lines(self) -> DataFrame:
        return self.table("delimited_lines")

    @property
    def landed_archives(self) -> DataFrame:
        return self.table("landed_archives")

    def sources(self) -> dict[str, DataFrame]:
        return {d.name: self.table(d.name) for d in DATASETS}

    def code_tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in CODE_TABLES}
