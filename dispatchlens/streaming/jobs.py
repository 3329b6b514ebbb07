"""Structured Streaming jobs.

Each job reads a table as an append-only stream, keeps its state in a checkpoint,
and publishes results through a ``VersionedStore`` from ``foreachBatch``: micro-batch
``k`` writes version ``k`` and publishes it last. A micro-batch replayed after a
failure finds its version already published and does nothing, so results are
applied exactly once across stops and restarts.

* ``stream_sender_counts``: attempts per sender per UTC day. Replays are dropped
  with ``dropDuplicatesWithinWatermark`` and rows behind the watermark may be
  dropped; state stays bounded by the watermark.
* ``stream_daily_trends``: outcome counts per UTC date of the attempt log, no row
  dropped for lateness (state is one row per date).
* ``stream_closed_cooldowns``: quota-exhaustion outcomes grouped into per-sender
  session windows, appended once the watermark closes them.
* ``stream_ledger``: the deciding outcome per contact is kept as state, in segments
  of contact ids; each micro-batch rewrites only the segments its outcomes touch,
  deriving their contacts and ledger rows from a one-time copy of the base tables
  plus that state, so the result does not depend on where batch boundaries fall.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens import schemas
from dispatchlens.functions.outcomes import is_exhausted
from dispatchlens.functions.time import utc_date
from dispatchlens.operators.campaigns import outcome_aggs, rate
from dispatchlens.operators.ledger import apply_decisions_to_contacts, ledger_inserts, ledger_updates
from dispatchlens.store import VersionedStore


def table_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None,
                 pattern: str | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` found in ``folder`` as they arrive.

    ``pattern`` selects files inside the folder (default: every file). When
    ``<folder>/<pattern>`` is itself a folder (a dataset written by Spark), that
    folder is streamed instead.
    """
    reader = spark.readStream.schema(schemas.struct(schemas.TABLES[name]))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if pattern:
        jvm = spark.sparkContext._jvm
        candidate = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{pattern}")
        fs = candidate.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(candidate) and fs.getFileStatus(candidate).isDirectory():
            return reader.parquet(candidate.toString())
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def _latest_or_empty(store: VersionedStore, table: str, schema: str) -> DataFrame:
    """The latest published ``table``, or an empty result when no input has arrived yet."""
    if store.latest_version() is None:
        return store.spark.createDataFrame([], schema)
    return store.read(table)


def _merge_by_key(previous: DataFrame | None, changed: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``changed`` replace rows of ``previous`` with the same key; NULL keys match."""
    if previous is None:
        return changed
    renewed = changed.select(*(F.col(k).alias(f"_new_{k}") for k in keys))
    same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys))
    return previous.join(renewed, same, "left_anti").unionByName(changed)


def _run(query_df: DataFrame, mode: str, checkpoint: str, on_batch: Callable[[DataFrame, int], None]) -> None:
    q = (
        query_df.writeStream.outputMode(mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _keyed_sink(store: VersionedStore, table: str, keys: list[str],
                finish: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink that merges update-mode rows into the previous published version."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if store.is_published(batch_id):
            return
        previous = None
        earlier = [v for v in store.published_versions() if v < batch_id]
        if earlier:
            previous = store.read(table, earlier[-1])
        rows = finish(batch) if finish else batch
        # Written first: the merge uses the rows twice, and the stream's state must run once.
        changes = store.write(f"{table}_changes", rows, batch_id)
        rows = store.spark.read.schema(rows.schema).parquet(changes)
        store.write(table, _merge_by_key(previous, rows, keys), batch_id)
        store.publish(batch_id)

    return on_batch


def stream_sender_counts(outcomes: DataFrame, store: VersionedStore, checkpoint: str,
                         lateness: str = "1 day") -> DataFrame:
    """Run the per-sender daily attempt count over an outcome stream to the end of input.

    Returns the final (sender_email, day, attempts) table from the store.
    """
    counted = (
        outcomes.withWatermark("ts", lateness)
        .dropDuplicatesWithinWatermark(["seq"])
        .groupBy("sender_email", F.window("ts", "1 day"))
        .agg(F.count(F.lit(1)).alias("attempts"))
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select("sender_email", utc_date(F.col("window.start")).alias("day"), "attempts")

    _run(counted, "update", checkpoint, _keyed_sink(store, "sender_counts", ["sender_email", "day"], finish))
    return _latest_or_empty(store, "sender_counts", "sender_email STRING, day DATE, attempts BIGINT")


def stream_closed_cooldowns(outcomes: DataFrame, store: VersionedStore, checkpoint: str,
                            lateness: str = "3 days", hold: str = "24 hours") -> DataFrame:
    """Stream quota-exhaustion outcomes into sender cooldown intervals as they close.

    A session window of ``hold`` per sender is exactly one cooldown interval (events
    ``hold`` apart stay together). Append mode emits an interval once the watermark
    passes its end, so the result holds closed intervals only; intervals still open
    come from the batch ``sender_cooldowns``. Replays are dropped within the watermark.
    """
    intervals = (
        outcomes.where(is_exhausted())
        .withWatermark("ts", lateness)
        .dropDuplicatesWithinWatermark(["seq"])
        .groupBy("sender_email", F.session_window("ts", hold))
        .agg(F.count(F.lit(1)).alias("events"))
        .select(
            "sender_email",
            F.col("session_window.start").alias("start_ts"),
            F.col("session_window.end").alias("end_ts"),
            "events",
        )
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if store.is_published(batch_id):
            return
        earlier = [v for v in store.published_versions() if v < batch_id]
        base = store.paths("cooldowns", earlier[-1]) if earlier else []
        store.append("cooldowns", batch, batch_id, base=base)
        store.publish(batch_id)

    _run(intervals, "append", checkpoint, on_batch)
    return _latest_or_empty(store, "cooldowns",
                            "sender_email STRING, start_ts TIMESTAMP, end_ts TIMESTAMP, events BIGINT")


def stream_daily_trends(emails: DataFrame, store: VersionedStore, checkpoint: str) -> DataFrame:
    """Run the daily outcome counts over an attempt-log stream to the end of input."""
    counted = emails.groupBy(utc_date("sent_date").alias("date")).agg(*outcome_aggs())

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select("date", "total_sent", "successful", "failed")

    _run(counted, "update", checkpoint, _keyed_sink(store, "daily_counts", ["date"], finish))
    counts = _latest_or_empty(store, "daily_counts",
                              "date DATE, total_sent BIGINT, successful BIGINT, failed BIGINT")
    return counts.select(
        "date", "total_sent", "successful", "failed",
        rate(F.col("successful"), F.col("total_sent")).alias("success_rate"),
    )


# Width of a contact-id segment of the ledger stream's table layout.
SEGMENT_IDS = 1 << 16


def _segment(col: str) -> Column:
    return F.floor(F.col(col) / F.lit(float(SEGMENT_IDS))).cast("long")


class _SegmentMap:
    """Which folder holds the current rows of each (table, segment), per published version."""

    def __init__(self, store: VersionedStore):
        self.store = store

    def load(self, version: int | None) -> dict[tuple[str, int], str]:
        if version is None:
            return {}
        out = {}
        for line in self.store.read_lines(f"_segments/{version}.{self.store.attempt_of(version)}"):
            table, seg, path = line.split("\t")
            out[(table, int(seg))] = path
        return out

    def save(self, version: int, mapping: dict[tuple[str, int], str]) -> None:
        lines = [f"{t}\t{seg}\t{path}" for (t, seg), path in sorted(mapping.items())]
        self.store.write_lines(f"_segments/{version}.{self.store.attempt}", lines)


def _read_segments(spark: SparkSession, base: str, table: str) -> DataFrame:
    """A segmented base copy with its segment column; an empty table has no files to infer from."""
    ddl = {"contacts": "companies", "ledger": "ledger"}[table]
    return spark.read.schema(schemas.struct(schemas.TABLES[ddl]).add("_seg", "long")).parquet(base)


def _current(spark: SparkSession, base: str, mapping: dict[tuple[str, int], str], table: str) -> DataFrame:
    """Rows of ``table``: the base copy of untouched segments plus the latest touched ones."""
    touched = sorted(seg for (t, seg) in mapping if t == table)
    rows = _read_segments(spark, base, table)
    if touched:
        rows = rows.where(~F.col("_seg").isin(touched))
    rows = rows.drop("_seg")
    if touched:
        rows = rows.unionByName(spark.read.parquet(*[mapping[(table, seg)] for seg in touched]))
    return rows


def stream_ledger(outcomes: DataFrame, contacts: DataFrame, ledger: DataFrame, store: VersionedStore,
                  checkpoint: str) -> DataFrame:
    """Apply an outcome stream to contacts and ledger; returns the final ledger.

    Contacts and ledger are copied once into segments of contact ids; a version then
    names, per segment, the folder holding its current rows. Planned batches go out
    in id order, so a micro-batch's outcomes fall in few segments, and only those are
    rewritten: their deciding outcomes (state) are merged, and their contacts and
    ledger rows are derived again from the base copy plus that state. Ledger rows for
    contacts that had none are numbered over the whole state and rewritten each time;
    they are few next to the ledger. State, contacts and ledger of a micro-batch are
    published together.
    """
    spark = outcomes.sparkSession
    segments = _SegmentMap(store)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if store.is_published(batch_id):
            return
        earlier = [v for v in store.published_versions() if v < batch_id]
        mapping = segments.load(earlier[-1] if earlier else None)
        if not earlier:
            # The one-time segmented copy of the base tables, in this run's own folder.
            base = f"{store.root}/base/a={store.attempt}"
            contacts.withColumn("_seg", _segment("id")).write.mode("overwrite").partitionBy("_seg").parquet(
                f"{base}/contacts")
            ledger.withColumn("_seg", F.coalesce(_segment("company_id"), F.lit(-1).cast("long"))).write.mode(
                "overwrite").partitionBy("_seg").parquet(f"{base}/ledger")
            ledger.agg(F.max("id").alias("base")).write.mode("overwrite").parquet(f"{base}/ledger_max")
            for name in ("contacts", "ledger", "ledger_max"):
                mapping[(f"base_{name}", -1)] = f"{base}/{name}"
        base_contacts, base_ledger = mapping[("base_contacts", -1)], mapping[("base_ledger", -1)]
        base_max = mapping[("base_ledger_max", -1)]
        fresh = (
            batch.where(~is_exhausted())
            .groupBy("company_id")
            .agg(F.max_by(F.struct("seq", "ts", "success"), "seq").alias("_d"))
            .select("company_id", "_d.seq", "_d.ts", "_d.success")
            .withColumn("_seg", _segment("company_id"))
        )
        touched = sorted(r[0] for r in fresh.select("_seg").distinct().collect())
        if not touched:
            segments.save(batch_id, mapping)
            store.publish(batch_id)
            return
        old_state = [mapping[("decisions", seg)] for seg in touched if ("decisions", seg) in mapping]
        merged = fresh.drop("_seg")
        if old_state:
            merged = spark.read.parquet(*old_state).select("company_id", "seq", "ts", "success").unionByName(merged)
        state = merged.groupBy("company_id").agg(
            F.max_by(F.struct("seq", "ts", "success"), "seq").alias("_d")
        ).select("company_id", "_d.seq", "_d.ts", "_d.success")
        seg_contacts = _read_segments(spark, base_contacts, "contacts").where(F.col("_seg").isin(touched)).drop("_seg")
        seg_ledger = _read_segments(spark, base_ledger, "ledger").where(F.col("_seg").isin(touched)).drop("_seg")
        in_ledger = seg_ledger.select("company_id").distinct().withColumn("_in_ledger", F.lit(True))
        names = seg_contacts.select(F.col("id").alias("company_id"), F.col("company_name").alias("_name"),
                                    F.col("hr_email").alias("_email"), F.lit(True).alias("_found"))
        enriched = state.join(names, "company_id", "left").join(in_ledger, "company_id", "left").select(
            "company_id", "seq", "ts", "success", "_name", "_email",
            F.coalesce("_found", F.lit(False)).alias("_known"),
            F.coalesce(F.col("_in_ledger"), F.lit(False)).alias("_in_ledger"),
            _segment("company_id").alias("_seg"),
        )
        state_root = store.write("decisions", enriched, batch_id, partition_by=["_seg"])
        decided = spark.read.parquet(state_root).where(F.col("_seg").isin(touched))
        known = decided.where("_known").select(
            "company_id", "_name", "_email", F.col("ts").alias("_ts"), F.col("success").alias("_ok"))
        new_contacts = apply_decisions_to_contacts(seg_contacts, decided.select("company_id", "ts", "success"))
        contacts_root = store.write("contacts", new_contacts.withColumn("_seg", _segment("id")), batch_id,
                                    partition_by=["_seg"])
        ledger_root = store.write("ledger", ledger_updates(seg_ledger, known).withColumn(
            "_seg", F.coalesce(_segment("company_id"), F.lit(-1).cast("long"))), batch_id, partition_by=["_seg"])
        for table, root in (("decisions", state_root), ("contacts", contacts_root), ("ledger", ledger_root)):
            for seg in touched:
                leaf = f"{root}/_seg={seg}"
                if store.exists(leaf):
                    mapping[(table, seg)] = leaf
        all_state = spark.read.parquet(*sorted({p for (t, _), p in mapping.items() if t == "decisions"}))
        fresh_rows = all_state.where(F.col("_known") & ~F.col("_in_ledger")).select(
            "company_id", "_name", "_email", F.col("ts").alias("_ts"), F.col("success").alias("_ok"))
        store.write("inserted", ledger_inserts(fresh_rows, spark.read.parquet(base_max)), batch_id)
        segments.save(batch_id, mapping)
        store.publish(batch_id)

    _run(outcomes, "append", checkpoint, on_batch)
    latest = store.latest_version()
    if latest is None:
        return ledger
    return ledger_as_of(store, latest)


def contacts_as_of(store: VersionedStore, version: int) -> DataFrame:
    """The contacts table published by ``stream_ledger`` at ``version``."""
    mapping = _SegmentMap(store).load(version)
    return _current(store.spark, mapping[("base_contacts", -1)], mapping, "contacts")


def ledger_as_of(store: VersionedStore, version: int) -> DataFrame:
    """The ledger published by ``stream_ledger`` at ``version``."""
    mapping = _SegmentMap(store).load(version)
    rows = _current(store.spark, mapping[("base_ledger", -1)], mapping, "ledger")
    inserted = [v for v in store.published_versions() if v <= version and store.has_table("inserted", v)]
    if inserted:
        rows = rows.unionByName(store.spark.read.parquet(store.version_path("inserted", inserted[-1])))
    return rows
