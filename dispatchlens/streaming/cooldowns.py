"""Sender cooldowns reported while outcomes stream in: once when they open, again when they close."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions.time import MICROS_PER_SECOND
from dispatchlens.operators.outcomes import COOLDOWN, SENDER_COOLDOWNS_SQL, chained_intervals, exhaustion_buckets
from dispatchlens.sources.runs import Runs
from dispatchlens.sources.tables import table_path

COOLDOWNS = "sender_email string, start_ts timestamp, end_ts timestamp, state string"


def stream_live_cooldowns(outcomes: DataFrame, root: str) -> DataFrame:
    """Follow a stream of outcomes to its end; return all cooldowns, each open or closed.

    Each micro-batch leaves three tables under ``root``: the quota failures so far, reduced to one
    row per sender and day; the cooldowns that follow from them; and ``reports``, the cooldowns
    that opened, closed or changed with this batch. One closes when any sender's outcome
    is as late as its end, so a silent sender's cooldowns close too. However late an outcome comes,
    it counts. A batch that is repeated after a stop adds nothing, since first and last times stay the same.
    """
    spark = outcomes.sparkSession

    def on_batch(batch: DataFrame, number: int) -> None:
        runs = Runs(spark, "batch", root)
        folder = runs.latest()
        seen = exhaustion_buckets(batch).drop("_n")
        clock = batch.agg(F.unix_micros(F.max("ts")).alias("now"))
        if folder:
            seen = seen.unionByName(spark.read.parquet(table_path(folder, "quota_failures")))
            clock = clock.unionByName(spark.read.parquet(table_path(folder, "clock")))
        failures = runs.write("quota_failures", seen.groupBy("sender_email", "_b").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last")))
        clock = runs.write("clock", clock.agg(F.max("now").alias("now")))
        end = F.col("_end") + int(COOLDOWN.total_seconds()) * MICROS_PER_SECOND
        cooldowns = runs.write("cooldowns", chained_intervals(failures.withColumn("_n", F.lit(1))).crossJoin(F.broadcast(clock)).select(
            "sender_email", F.timestamp_micros("_start").alias("start_ts"), F.timestamp_micros(end).alias("end_ts"), F.when(end <= F.col("now"), "closed").otherwise("open").alias("state")))
        before = spark.read.schema(COOLDOWNS).parquet(table_path(folder, "cooldowns")) if folder else spark.createDataFrame([], COOLDOWNS)
        runs.write("reports", cooldowns.exceptAll(before))
        runs.complete(str(number))

    outcomes.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{root}/progress").trigger(availableNow=True).start().awaitTermination()
    folder = Runs(spark, "batch", root).latest()
    return spark.read.schema(COOLDOWNS).parquet(table_path(folder, "cooldowns")) if folder else spark.createDataFrame([], COOLDOWNS)


LIVE_COOLDOWNS_SQL = f"""
SELECT sender_email, start_ts, end_ts, CASE WHEN end_ts <= (SELECT max(timezone('UTC', ts)) FROM outcomes) THEN 'closed' ELSE 'open' END AS state FROM ({SENDER_COOLDOWNS_SQL})
"""
