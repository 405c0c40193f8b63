"""Reproducibility properties of sampling and splitting."""

from pyspark.sql import functions as F

from duecast.operators import sampling

KEYS = ["loan_id", "label_month"]


def _rows(spark, n):
    return spark.range(n).select(
        F.concat(F.lit("loan"), (F.col("id") % (n // 3 + 1)).cast("string")).alias("loan_id"),
        F.add_months(F.lit("2021-01-01").cast("date"), (F.col("id") % 3).cast("int")).alias("label_month"),
        (F.col("id") % 7 == 0).cast("int").alias("label"),
    ).dropDuplicates(KEYS)


def _keys(df):
    return {(r.loan_id, r.label_month) for r in df.select(*KEYS).collect()}


def test_exact_sample_size_superset_and_partitioning(spark):
    rows = _rows(spark, 30000)
    total = rows.count()
    small = _keys(sampling.exact_sample(rows, 1000, KEYS, seed=5))
    large = _keys(sampling.exact_sample(rows, 5000, KEYS, seed=5))
    assert len(small) == 1000 and len(large) == 5000
    assert small <= large
    shuffled = _keys(sampling.exact_sample(rows.repartition(13), 1000, KEYS, seed=5))
    assert shuffled == small
    assert _keys(sampling.exact_sample(rows, total + 10, KEYS, seed=5)) == _keys(rows)


def test_split_by_loan_keeps_loans_together_and_is_near_30_percent(spark):
    rows = _rows(spark, 60000)
    split = sampling.train_test_split(rows, 0.3, 42)
    sides = split.groupBy("loan_id").agg(F.count_distinct("split").alias("n")).where(F.col("n") > 1)
    assert sides.count() == 0
    units = split.select("loan_id", "split").distinct()
    share = units.where(F.col("split") == "test").count() / units.count()
    assert abs(share - 0.3) <= 0.02
    again = sampling.train_test_split(rows.repartition(7), 0.3, 42)
    assert {(r.loan_id, r.label_month, r.split) for r in split.collect()} == {
        (r.loan_id, r.label_month, r.split) for r in again.collect()
    }
