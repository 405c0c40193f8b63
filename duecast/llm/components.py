"""Connected components of links between ids, computed with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: (id, component) from links (a, b).

    Each step gives every id the smallest label around it and then the label of that
    label, so long chains shorten by half or more. Labels are written as a table after
    each step. Ids without a link don't appear.
    """
    both = materialize(
        links.where("a <> b").select("a", "b").unionByName(links.where("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
        "links",
    )
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("m")).select("id", F.least("id", "m").alias("component")), "labels")
    while True:
        around = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        hooked = labels.join(around, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        upper = labels.select(F.col("id").alias("component"), F.col("component").alias("top"))
        new = materialize(hooked.join(upper, "component", "left").select("id", "old", F.least("component", "top").alias("component")), "labels")
        labels = new.select("id", "component")
        if new.where("component <> old").isEmpty():
            return labels
