"""Whether a retrained model replaces the live one, decided for each risk segment.

Both are tried on a labelled month that neither has learnt from. The chosen models are saved one by
one, each with the vocabulary and features it was trained with, since a segment may keep its old model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.plans.models import ModelBundle
from duecast.plans.scoring import default_scores


def compare_models(rows: DataFrame, live: ModelBundle, new: ModelBundle) -> DataFrame:
    """F1 of missed loans under both sets of models, by segment; a tie leaves the live model in place."""
    scores = None
    for name, bundle in (("live", live), ("new", new)):
        part = default_scores(rows, bundle, keep=("label",), check=False).withColumn("model", F.lit(name))
        scores = part if scores is None else scores.unionByName(part)
    missed, predicted = F.col("label") == 1, F.col("probability") > 0.5

    def f1(name: str):
        of_model = F.col("model") == name
        hits, wrong = F.count_if(of_model & missed & predicted), F.count_if(of_model & (missed != predicted))
        return F.coalesce(F.try_divide(2 * hits, 2 * hits + wrong), F.lit(0.0))

    is_live = F.col("model") == "live"
    out = scores.groupBy("segment", "label_month").agg(
        F.count_if(is_live).alias("loans"), F.count_if(is_live & missed).alias("missed"), f1("live").alias("live_f1"), f1("new").alias("new_f1")
    )
    return out.withColumn("promoted", F.col("new_f1") > F.col("live_f1"))


def save_promoted(spark: SparkSession, comparison: DataFrame, live: ModelBundle, new: ModelBundle, path: str) -> None:
    """Save the models to score with next: the new one where promoted, else the live one."""
    promoted = {r.segment for r in comparison.where("promoted").select("segment").collect()}
    for name in live.models:
        source = new if name in promoted else live
        ModelBundle(source.vocabulary, {name: source.models[name]}).save(spark, f"{path}/{name}")


def promoted_scores(rows: DataFrame, path: str, segments) -> DataFrame:
    """Score rows with the models that `save_promoted` left under `path`."""
    out = None
    for name in segments:
        part = default_scores(rows, ModelBundle.load(rows.sparkSession, f"{path}/{name}"), check=False)
        out = part if out is None else out.unionByName(part)
    return out
