"""Generic recodings, counts and stacking."""

from datetime import date

from pyspark.sql import functions as F

from duecast.functions.calendar import stack_months
from duecast.functions.recode import flag_and_fill, recode, replace_infinities, row_sum, threshold_flag


def test_flag_and_fill_keeps_type(spark):
    df = spark.createDataFrame([(1, 2.5), (2, None)], "id int, x double")
    out = {r.id: (r.x, r.x_isna) for r in flag_and_fill(df, "x", -1).collect()}
    assert out == {1: (2.5, 0), 2: (-1.0, 1)}


def test_recodings(spark):
    df = spark.createDataFrame([(0, float("inf"), 1.0, 2.0), (1, -float("inf"), None, 3.0)], "s int, r double, a double, b double")
    out = df.select(
        recode("s", {0: 1, 1: 0}).alias("flipped"),
        replace_infinities("r", 1.0).alias("r"),
        threshold_flag("a", 0.5).alias("hit"),
        row_sum(["s", "b"]).alias("total"),
    ).collect()
    assert [(r.flipped, r.r, r.hit, r.total) for r in out] == [(1, 1.0, 1, 2.0), (0, 1.0, 0, 4.0)]


def test_stack_months_aligns_by_name(spark):
    a = spark.createDataFrame([("x", date(2021, 1, 1), 1)], "loan_id string, label_month date, label int")
    b = spark.createDataFrame([(0, "x", date(2021, 2, 1))], "label int, loan_id string, label_month date")
    out = stack_months([a, b]).orderBy("label_month").collect()
    assert [(r.loan_id, r.label) for r in out] == [("x", 1), ("x", 0)]
    assert stack_months([a, a]).count() == 2
