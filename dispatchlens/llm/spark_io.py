"""Small Spark helpers of the text operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.session import fresh_folder


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_AT_ONCE = ("spark.sql.parquet.columnarReaderBatchSize", "spark.sql.execution.arrow.maxRecordsPerBatch")
_BATCH_BYTES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for one action."""
    before = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """For one action, hand texts to Python a few megabytes at a time.

    Spark's default is 10,000 rows or 64 MB, which every task holds both in Spark and in its
    Python worker.
    """
    return settings(spark, _BATCH_BYTES)


def free_memory() -> None:
    """Give memory that this process no longer uses back to the system."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc has it
        trim(0)


def tidy(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The same task for ``mapInArrow``, which frees its memory when it ends.

    Spark keeps Python workers for later tasks. Otherwise each would hold on to the most that any
    task has used, while the executor needs that memory for sorts and joins.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        free_memory()

    return run


def written(df: DataFrame, purpose: str, rows_at_once: int | None = None) -> DataFrame:
    """Write rows to a new folder under the session's shared folder and read them back.

    This cuts lineage: later steps reread files that outlive a lost executor. Nothing needs the
    shuffle files behind the rows any more, so Spark is told to remove them at once.

    Spark reads thousands of rows together. Texts go to Python a few megabytes at a time. Where
    ``df`` is made from rows of megabytes, ``rows_at_once`` keeps small what is read together.
    """
    path = fresh_folder(df.sparkSession, purpose)
    at_once = {key: str(rows_at_once) for key in _AT_ONCE} if rows_at_once else {}
    with settings(df.sparkSession, {_CLEANUP: "true"} | _BATCH_BYTES | at_once):
        # By default a page holds a hundred rows at least, however large they are.
        df.write.option("parquet.page.size.row.check.min", 1).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(column: str = "doc_id", parts: int = 5):
    """crc32 of an id's decimal text, modulo ``parts``: a split that never changes."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts
