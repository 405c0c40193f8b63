"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a budget of words. Whole passes over the source come first; the
rest of the budget goes to documents in the order of exponential keys scaled by
their quality weight (Efraimidis and Spirakis), up to the word budget.

Keys depend on the id and the text alone, so reruns agree. Running totals are taken
over narrow bands of the key, and only the band in which a budget ends is sorted
document by document, so a source of any size is never in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecast.session import materialize

SPACES = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
#: Bands of the key's logarithm per unit; a band holds about one document in ten thousand at most.
BANDS = 4096


def quality_weight(text: Column) -> Column:
    """1 for plain text, falling to 0.05 as symbols of markup and shouting fill it."""
    symbols = 1 - F.try_divide(F.length(F.translate(text, "#*$%&|<>!", "")), F.length(text))
    return F.coalesce(F.greatest(F.lit(0.05), 1 - 4 * symbols), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: float = 3) -> DataFrame:
    """Word budgets of sources (source, source_size): adds `target`.

    Sources in order of their names (null last) take the weights in turn and share the
    total size by them. No target exceeds `max_epochs` times its source; what is over goes
    to the others by weight. With sources ordered by the level at which they are full, the
    common level is the highest that the remaining budget reaches over the remaining weight.
    """
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (nth % len(weights) + 1).cast("int"))
    full = max_epochs * F.col("source_size")
    order = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(full).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    return (
        sizes.withColumn("weight", weight).withColumn("level", (total - before) / rest)
        .withColumn("level", F.max("level").over(Window.partitionBy()))
        .withColumn("target", F.least(full.cast("double"), F.col("level") * F.col("weight"))).drop("weight", "level")
    )


def _measured(docs: DataFrame, seed: int, *kept: Column) -> DataFrame:
    """Documents with their size and their sampling key, whose logarithm falls into a band."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11)
    return docs.select(
        *kept, F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key"), "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        (-F.log((bits + 0.5) / float(1 << 53)) / quality_weight(F.col("text"))).alias("key"),
    ).withColumn("band", F.floor(F.log("key") * BANDS))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: float = 3, seed: int = 0) -> DataFrame:
    """How often the mix takes each document (doc_id, text, source).

    Returns doc_id, text_key, source, size (words), source_size, target (of its source),
    epochs (times the document is taken) and taken (epochs * size) for every row. Texts
    without words are taken as often as their neighbours but add nothing. A document at
    the edge of the budget is taken if that brings the source nearer to its target.
    """
    rows = materialize(_measured(docs, seed), "document-keys")
    return _taken(rows, _source_plans(rows, weights, max_epochs)).select(
        "doc_id", "text_key", "source", "size", "source_size", "target", "epochs", (F.col("epochs") * F.col("size")).alias("taken")
    )


def take_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: float = 3, seed: int = 0) -> DataFrame:
    """The documents that the mix takes, with all columns and `epochs`, the times each is taken.

    An existing column `epochs` is replaced. Every row is decided by itself, so of equal rows
    just as many stay as the mix takes. Texts aren't shuffled, but for the few at the edge of a budget.
    """
    plans = _source_plans(materialize(_measured(docs, seed), "document-keys"), weights, max_epochs)
    rows = _measured(docs, seed, F.struct("*").alias("row"))
    kept = [F.col("epochs") if c.lower() == "epochs" else F.col("row")[c].alias(c) for c in docs.columns]
    added = [] if any(c.lower() == "epochs" for c in docs.columns) else ["epochs"]
    return _taken(rows, plans).where("epochs > 0").select(*kept, *added)


def _source_plans(rows: DataFrame, weights: tuple[float, ...], max_epochs: float) -> DataFrame:
    """For each source its target, whole passes, and the band of the key in which the rest of its budget ends."""
    bands = materialize(rows.groupBy("source", "band").agg(F.sum("size").alias("size")), "key-bands")
    targets = source_targets(bands.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = materialize(targets.withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "source-targets")

    # The band in which the rest of the budget ends, and the words of the bands before it.
    t = targets.select(F.col("source").alias("_source"), "rest")
    running = F.sum("size").over(Window.partitionBy("source").orderBy("band"))
    edge = (
        bands.withColumn("before", running - F.col("size")).join(t, F.col("source").eqNullSafe(F.col("_source")))
        .where(F.col("before") < F.col("rest")).groupBy("source").agg(F.max(F.struct("band", "before")).alias("edge"))
        .select(F.col("source").alias("_source"), "edge.*").withColumnRenamed("band", "last_band")
    )
    plans = targets.join(edge, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    return materialize(plans, "source-plans")


def _taken(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """Add `epochs` and the columns of its source's plan to each row."""
    plans = plans.withColumnRenamed("source", "_source")
    planned = rows.join(plans, rows["source"].eqNullSafe(plans["_source"])).drop("_source")
    at_edge = F.coalesce(F.col("band") == F.col("last_band"), F.lit(False))
    ahead = F.sum("size").over(Window.partitionBy("source").orderBy("key", "doc_id", "text_key").rowsBetween(Window.unboundedPreceding, -1))
    inside = planned.where(at_edge).withColumn("start", F.col("before") + F.coalesce(ahead, F.lit(0)))
    extra = inside.withColumn("extra", (F.col("start") + F.col("size") / 2 <= F.col("rest")).cast("int")).drop("start")
    others = planned.where(~at_edge).withColumn("extra", F.coalesce(F.col("band") < F.col("last_band"), F.lit(False)).cast("int"))
    return others.unionByName(extra).withColumn("epochs", (F.col("whole") + F.col("extra")).cast("int"))
