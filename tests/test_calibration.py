"""Scores corrected for rebalancing, and the racing search."""

import random

import pytest
from pyspark.sql import functions as F

from duecast.plans.calibration import calibration_summary, corrected_probability


def test_corrected_probability(spark):
    rows = spark.createDataFrame([(0.5, 1.0, 0.25), (0.3, 1.0, 1.0), (0.0, 0.5, 1.0), (1.0, 1.0, 0.1)], "s double, m double, p double")
    found = [r[0] for r in rows.select(corrected_probability(F.col("s"), F.col("m"), F.col("p"))).collect()]
    assert found == pytest.approx([0.2, 0.3, 0.0, 1.0])


def test_correction_restores_the_share_of_a_sampled_class(spark):
    # Of 1,000 loans 100 missed; a model that only knows the rate sees 100 of 200 after sampling.
    rows = spark.range(1000).select(
        F.lit("m").alias("label_month"), F.lit("s").alias("segment"), F.lit(0.5).alias("score"),
        corrected_probability(F.lit(0.5), F.lit(1.0), F.lit(100 / 900)).alias("probability"), (F.col("id") < 100).cast("int").alias("label"),
    )
    r = calibration_summary(rows).first()
    assert (r.loans, r.missed_share) == (1000, 0.1) and r.mean_probability == pytest.approx(0.1)
