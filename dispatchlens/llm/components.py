"""Connected components of links between ids, without collecting either."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.llm.spark_io import written


def connected_components(links: DataFrame) -> DataFrame:
    """Label every id in ``links`` (a, b) with the smallest id of its component: id, label.

    Each round, an id takes the smallest label among itself and its neighbours and passes it on
    to the id that its old label names, so that all others with that label get it too. Then it
    takes its label's own label. This about halves the distance that is left: a chain of 100,000
    links takes fewer than 20 rounds. Rounds end when no label changes. A round's labels are
    written to the shared folder, so a lost executor costs at most one round.
    """
    links = written(
        links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        .where("a <> b").distinct(), "component_links")
    labels = links.groupBy(F.col("a").alias("id")).agg(F.least(F.min("a"), F.min("b")).alias("label"))
    while True:
        near = links.join(labels, links.b == labels.id).groupBy("a").agg(F.min("label").alias("near"))
        stepped = labels.join(near, labels.id == near.a).select("id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        passed_on = stepped.select(F.col("old").alias("id"), F.lit(None).cast("long").alias("old"), "label")
        tops = written(stepped.unionByName(passed_on).groupBy("id").agg(F.max("old").alias("old"), F.min("label").alias("label")), "component_tops")
        labels = written(tops.join(tops.select(F.col("id").alias("label"), F.col("label").alias("top")), "label").select("id", "old", F.col("top").alias("label")), "component_labels")
        settled = labels.where("label <> old").isEmpty()
        labels = labels.select("id", "label")
        if settled:
            return labels
