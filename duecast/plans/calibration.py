"""Scores as probabilities: undoing what rebalancing did to the base rate.

A segment's model learns from rows of which only a share of one class was kept, so its scores
overstate the rarer class. Dividing the odds by the shares that were kept gives back the
odds among all loans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecast.plans.models import ModelBundle
from duecast.plans.scoring import default_scores

KEY = ["loan_id", "label_month"]


def corrected_probability(score: Column, kept_missed: Column, kept_paid: Column) -> Column:
    """The probability of label 1 among all rows, for a score learnt from the kept shares of both classes."""
    missed, paid = score / kept_missed, (1 - score) / kept_paid
    return F.when((kept_missed == 1) & (kept_paid == 1), score).otherwise(missed / (missed + paid))


def calibrated_scores(rows: DataFrame, bundle: ModelBundle, keep: tuple[str, ...] = ()) -> DataFrame:
    """Scores and corrected probabilities of feature rows, with the columns named in `keep`.

    Every loan is scored: one with a category that the models don't know counts as having none.
    """
    share = lambda name: F.create_map(*[F.lit(x) for seg, m in bundle.models.items() for x in (seg, float(m.kept[name]))])[F.col("segment")]
    scores = default_scores(rows, bundle, keep=keep, check=False).withColumns({"kept_missed": share("missed"), "kept_paid": share("paid")})
    probability = corrected_probability(F.col("probability"), F.col("kept_missed"), F.col("kept_paid"))
    return scores.select(*KEY, "segment", F.col("probability").alias("score"), "kept_missed", "kept_paid", probability.alias("probability"), *keep)


def calibration_summary(scores: DataFrame) -> DataFrame:
    """Per month and segment: loans, mean score, mean probability and the share that missed."""
    return scores.groupBy("label_month", "segment").agg(
        F.count("*").alias("loans"), F.avg("score").alias("mean_score"), F.avg("probability").alias("mean_probability"), F.avg("label").alias("missed_share")
    )


def collection_outlook(scores: DataFrame, loans: DataFrame, owed: DataFrame) -> DataFrame:
    """Per branch and month: loans, what they owe, how many will probably miss it and the amount at risk.

    `scores` holds each loan's `probability`, `owed` the amount `due` of those that owe any.
    """
    # Few columns of many loans look small enough to be collected on the driver, but are not.
    branches = loans.select("loan_id", "branch_code").hint("merge")
    rows = scores.join(branches, "loan_id").join(owed.hint("merge"), "loan_id", "left")
    due = F.coalesce("due", F.lit(0))
    return rows.groupBy("branch_code", "label_month").agg(
        F.count("*").alias("loans"), F.round(F.sum(due), 2).cast("double").alias("due_amount"),
        F.sum("probability").alias("expected_missed"), F.sum(F.col("probability") * due.cast("double")).alias("amount_at_risk"),
    )
