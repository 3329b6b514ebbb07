"""Versioned table store on any Hadoop-compatible file system.

Parquet has no UPDATE or MERGE, and overwriting a path while reading it loses data.
Every change therefore writes a new version folder, and a small marker file, written
last, publishes it. Readers only ever see published versions, so a job that fails
half way leaves the previous version in force. Each run writes into its own attempt
folder inside a version and the marker names the attempt that completed, so a run
that repeats a version never touches files another run wrote.

Appends do not copy what is already there: an appended version holds only the new
rows, plus a manifest naming the folders the whole version is made of.

Layout under ``root``::

    <root>/<table>/v=<n>/a=<run>/...   one folder per version and run (all rows, or new rows)
    <root>/<table>/_manifest/<n>.<run> for an appended version: one folder per line
    <root>/_published/<n>              marker naming the run whose tables of version n are complete
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

class VersionedStore:
    """Write table versions and publish them together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)
        self.attempt = uuid.uuid4().hex[:12]

    # -- paths -------------------------------------------------------------
    def attempt_of(self, version: int) -> str:
        """The run whose files make up ``version``: the published one, else this run."""
        marker = self._marker(version)
        if self.exists(marker):
            lines = self.read_lines(marker[len(self.root) + 1:])
            if lines:
                return lines[0]
        return self.attempt

    def version_path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/v={version}/a={self.attempt_of(version)}"

    def _marker(self, version: int) -> str:
        return f"{self.root}/_published/{version}"

    # -- writing -----------------------------------------------------------
    def write(self, table: str, df: DataFrame, version: int, partition_by: list[str] | None = None,
              fmt: str = "parquet", **options: str) -> str:
        """Write ``df`` as ``version`` of ``table``; replaces an unpublished attempt."""
        if self.is_published(version):
            raise ValueError(f"version {version} is already published")
        path = f"{self.root}/{table}/v={version}/a={self.attempt}"
        writer = df.write.mode("overwrite").format(fmt).options(**options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return path

    def append(self, table: str, new_rows: DataFrame, version: int, base: list[str]) -> str:
        """Write ``new_rows`` as ``version`` of ``table``, on top of the folders in ``base``.

        ``base`` lists the folders of the previous version (see ``paths``); they are
        referenced, not copied.
        """
        path = self.write(table, new_rows, version)
        self.write_lines(f"{table}/_manifest/{version}.{self.attempt}", [*base, path])
        return path

    def paths(self, table: str, version: int) -> list[str]:
        """Folders that make up ``version`` of ``table``."""
        manifest = f"{table}/_manifest/{version}.{self.attempt_of(version)}"
        if not self.exists(f"{self.root}/{manifest}"):
            return [self.version_path(table, version)]
        return self.read_lines(manifest)

    # -- small text files (manifests, maps) ----------------------------------
    def write_lines(self, relative: str, lines: list[str]) -> None:
        """Write a small text file under the store root, one entry per line."""
        out = self._fs.create(self._Path(f"{self.root}/{relative}"), True)
        out.write(bytearray("".join(f"{line}\n" for line in lines), "utf-8"))
        out.close()

    def read_lines(self, relative: str) -> list[str]:
        """Non-empty lines of a small text file under the store root."""
        jvm = self.spark.sparkContext._jvm
        stream = self._fs.open(self._Path(f"{self.root}/{relative}"))
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            if line:
                lines.append(line)
            line = reader.readLine()
        reader.close()
        return lines

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def publish(self, version: int) -> None:
        """Make every table this run wrote for ``version`` visible at once."""
        if self.is_published(version):
            raise ValueError(f"version {version} is already published")
        self.write_lines(f"_published/{version}", [self.attempt])

    # -- reading -----------------------------------------------------------
    def is_published(self, version: int) -> bool:
        return bool(self._fs.exists(self._Path(self._marker(version))))

    def published_versions(self) -> list[int]:
        marker_dir = self._Path(f"{self.root}/_published")
        if not self._fs.exists(marker_dir):
            return []
        return sorted(int(s.getPath().getName()) for s in self._fs.listStatus(marker_dir)
                      if s.getPath().getName().isdigit())

    def latest_version(self) -> int | None:
        versions = self.published_versions()
        return versions[-1] if versions else None

    def next_version(self) -> int:
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def has_table(self, table: str, version: int) -> bool:
        return bool(self._fs.exists(self._Path(self.version_path(table, version))))

    def read(self, table: str, version: int | None = None, fmt: str = "parquet",
             schema: str | None = None, **options: str) -> DataFrame:
        """Read ``table`` as of the latest published version (or ``version``) that holds it."""
        candidates = [version] if version is not None else list(reversed(self.published_versions()))
        for v in candidates:
            if v is not None and self.is_published(v) and self.has_table(table, v):
                reader = self.spark.read.format(fmt).options(**options)
                if schema:
                    reader = reader.schema(schema)
                return reader.load(self.paths(table, v))
        raise FileNotFoundError(f"no published version of {table} under {self.root}")


def commit_tables(store: VersionedStore, tables: dict[str, DataFrame], version: int | None = None,
                  partition_by: dict[str, list[str]] | None = None) -> int:
    """Write several tables as one version and publish them together."""
    version = store.next_version() if version is None else version
    for name, df in tables.items():
        store.write(name, df, version, (partition_by or {}).get(name))
    store.publish(version)
    return version
