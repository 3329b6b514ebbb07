"""Parquet table access for the campaign tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dispatchlens import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of ``<name>.parquet`` datasets."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one campaign table with its declared schema (columns in declared order)."""
    path = table_path(root, name)
    ddl = schemas.TABLES.get(name)
    if ddl is None:
        return spark.read.parquet(path)
    return spark.read.schema(schemas.struct(ddl)).parquet(path)


class Tables:
    """Lazy loader for the tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
