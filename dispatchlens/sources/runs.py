"""Tables that one run of a job leaves for the next one.

Every run writes its tables as ordinary Parquet into a new folder, laid out like any folder of
tables, and then adds one row to the list of completed runs. Readers start from that list, so a
run that fails half way changes nothing. One run may write to a root at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.session import fresh_folder
from dispatchlens.sources.tables import table_path

RUNS_SCHEMA = "number long, label string, folder string"


class Runs:
    """The completed runs under ``root``, and the tables of a new one.

    Without a root, a new folder under the session's shared folder is used.
    """

    def __init__(self, spark: SparkSession, purpose: str, root: str | None = None):
        self.spark = spark
        self.root = (root or fresh_folder(spark, purpose)).rstrip("/")
        self.folder = fresh_folder(spark, purpose) if root is None else f"{self.root}/{fresh_folder(spark, purpose).rpartition('/')[2]}"
        spark.createDataFrame([], RUNS_SCHEMA).write.mode("ignore").parquet(f"{self.root}/completed")

    def completed(self) -> DataFrame:
        return self.spark.read.schema(RUNS_SCHEMA).parquet(f"{self.root}/completed")

    def latest(self) -> str | None:
        """Folder of the last completed run."""
        row = self.completed().orderBy(F.col("number").desc()).first()
        return row["folder"] if row else None

    def labelled(self, label: str) -> list[str]:
        """Folders of the completed runs with this label."""
        return [r["folder"] for r in self.completed().where(F.col("label") == label).orderBy("number").collect()]

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table of this run and read it back."""
        df.write.parquet(table_path(self.folder, name))
        return self.spark.read.schema(df.schema).parquet(table_path(self.folder, name))

    def complete(self, label: str = "") -> None:
        """Make all tables of this run the ones that the next run starts from."""
        last = self.completed().agg(F.coalesce(F.max("number"), F.lit(0)).alias("n")).first()["n"]
        row = self.spark.createDataFrame([(last + 1, label, self.folder)], RUNS_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/completed")
