"""Contact identity clusters: contacts linked through a shared name or address.

Links are never materialized as contact pairs. Each contact is joined to its
normalized name and address *keys*, giving a bipartite graph with two edges per
contact; a shared address on a third of all rows is then one key with many edges,
not a quadratic number of pairs. Connected components come from min-label
propagation with pointer jumping:

1. every key takes the smallest label of its contacts (a partial-aggregated min);
2. every contact takes the smallest label of its keys;
3. the contact that the old label names takes the smaller label too, so that all others with
   the old label get it;
4. every contact follows its label's own label (pointer jumping). This about halves the
   remaining distance each round, also along chains of many contacts.

Only keys shared by two or more contacts can link anything, so the rounds run on
those edges alone; every other contact is a cluster of one. Rounds repeat until no
label changes. Each round's labels are written as Parquet
to a fresh folder under the session's shared folder and read back, so lineage stays
one round long and a lost executor recomputes at most one round; earlier rounds'
folders, which this run made, are removed as it goes. Labels of keys and sizes of
clusters are written before they are joined: adaptive skew handling splits a hot key in
a join of two plain tables, but not in a join to an aggregate on the same key.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions.text import normalize_key_nonempty
from dispatchlens.session import fresh_folder


def contact_keys(contacts: DataFrame) -> DataFrame:
    """Edges (id, key) from each contact to its non-empty normalized name and address."""
    names = contacts.select("id", F.concat(F.lit("n:"), normalize_key_nonempty("company_name")).alias("key"))
    emails = contacts.select("id", F.concat(F.lit("e:"), normalize_key_nonempty("hr_email")).alias("key"))
    return names.unionByName(emails).where(F.col("key").isNotNull())


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _remove(spark, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def contact_identity_clusters(contacts: DataFrame) -> DataFrame:
    """One row per contact: id, cluster_id (smallest id of its component), cluster_size."""
    spark = contacts.sparkSession
    work = fresh_folder(spark, "identity_clusters")
    keys = contact_keys(contacts)
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("key")
    edges = _materialize(keys.join(shared, "key", "left_semi"), f"{work}/edges")
    labels = edges.select("id").distinct().withColumn("label", F.col("id"))
    previous: list[str] = []
    for round_no in count():
        # Written, so the join below is between plain tables: only then is a hot key split.
        key_label = _materialize(
            edges.join(labels, "id").groupBy("key").agg(F.min("label").alias("key_label")), f"{work}/keys={round_no}")
        via_keys = edges.join(key_label, "key").groupBy("id").agg(F.min("key_label").alias("cand"))
        stepped = labels.join(via_keys, "id", "left").select(
            "id", F.col("label").alias("old"),
            F.least(F.col("label"), F.coalesce(F.col("cand"), F.col("label"))).alias("label"),
        )
        passed_on = stepped.select(F.col("old").alias("id"), F.lit(None).cast("long").alias("old"), "label")
        tops = _materialize(stepped.unionByName(passed_on).groupBy("id").agg(F.max("old").alias("old"), F.min("label").alias("label")), f"{work}/tops={round_no}")
        parent = tops.select(F.col("id").alias("label"), F.col("label").alias("grand"))
        jumped = _materialize(tops.join(parent, "label").select("id", "old", F.col("grand").alias("label")), f"{work}/round={round_no}")
        for path in previous:
            _remove(spark, path)
        previous = [f"{work}/{table}={round_no}" for table in ("keys", "tops", "round")]
        # The previous label rides along, so the change test reads this round's files only.
        changed = jumped.where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.select("id", "label")
        if changed == 0:
            break
    sizes = _materialize(labels.groupBy("label").agg(F.count(F.lit(1)).alias("_size")), f"{work}/sizes")
    linked = labels.join(sizes, "label")
    return contacts.select("id").join(linked, "id", "left").select(
        "id",
        F.coalesce(F.col("label"), F.col("id")).alias("cluster_id"),
        F.coalesce(F.col("_size"), F.lit(1).cast("long")).alias("cluster_size"),
    )


def _identity_sql() -> str:
    from dispatchlens.operators.contacts import strip_sql

    def norm(x: str) -> str:
        return f"nullif(lower({strip_sql(x)}), '')"

    return f"""
WITH RECURSIVE e AS (
  SELECT id, 'n:' || {norm('company_name')} AS key FROM companies WHERE {norm('company_name')} IS NOT NULL
  UNION ALL SELECT id, 'e:' || {norm('hr_email')} FROM companies WHERE {norm('hr_email')} IS NOT NULL),
pairs AS (SELECT DISTINCT a.id AS src, b.id AS dst FROM e a JOIN e b ON a.key = b.key),
reach(src, dst) AS (
  SELECT id, id FROM companies
  UNION SELECT r.src, p.dst FROM reach r JOIN pairs p ON p.src = r.dst),
lab AS (SELECT src AS id, min(dst) AS cluster_id FROM reach GROUP BY src)
SELECT id, cluster_id, CAST(count(*) OVER (PARTITION BY cluster_id) AS BIGINT) AS cluster_size FROM lab
"""


CONTACT_IDENTITY_CLUSTERS_SQL = _identity_sql()
