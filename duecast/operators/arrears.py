"""What loans owe and how long they have owed it, from the installment schedule.

An installment is overdue on every day after its due date up to the day it is paid. A loan is
in arrears while any of its installments is, and an unbroken run of such days is one episode.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecast.functions.calendar import as_months


def amount_due() -> Column:
    """Principal and interest of an installment, as a decimal so that sums don't depend on their order."""
    return (F.col("principal_due") + F.coalesce("interest_due", F.lit(0.0))).cast("decimal(18,6)")


def delinquency_episodes(installments: DataFrame, as_of: date) -> DataFrame:
    """Every spell of arrears up to `as_of`: its days, installments, longest delay and greatest amount overdue.

    Repeated installment rows count once. An episode that still lasts on `as_of` has no end date.

    Each overdue installment adds its amount on its first overdue day and takes it off after its last;
    an episode starts where the running number of overdue installments leaves zero. All steps are
    keyed by the loan, so overdue installments are shuffled once and no calendar of days is built.
    """
    due, last_day = F.col("due_date"), F.least(F.coalesce("paid_date", F.lit(as_of)), F.lit(as_of))
    overdue = (
        installments.where((due < F.lit(as_of)) & (F.col("paid_date").isNull() | (F.col("paid_date") > due)))
        .select("loan_id", "installment_id", due, last_day.alias("last_day"), amount_due().alias("amount"))
        .repartition("loan_id")
        .dropDuplicates(["loan_id", "installment_id"])
    )
    days_late = F.datediff("last_day", "due_date")
    first = F.struct(F.date_add("due_date", 1).alias("day"), F.lit(1).alias("change"), F.col("amount").alias("amount"), days_late.alias("late"))
    after = F.struct(F.date_add("last_day", 1).alias("day"), F.lit(-1).alias("change"), (-F.col("amount")).alias("amount"), F.lit(0).alias("late"))
    changes = (
        overdue.select("loan_id", F.inline(F.array(first, after)))
        .groupBy("loan_id", "day")
        .agg(
            F.sum("change").alias("change"), F.sum("amount").alias("amount"),
            F.count_if(F.col("change") > 0).alias("started"), F.max("late").alias("late"),
        )
    )
    so_far = Window.partitionBy("loan_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = changes.withColumns({"open": F.sum("change").over(so_far), "owed": F.sum("amount").over(so_far)})
    starts = F.col("open") == F.col("change")  # nothing was overdue the day before
    return (
        running.withColumn("episode", F.count_if(starts).over(so_far))
        .groupBy("loan_id", "episode")
        .agg(
            F.min("day").alias("start_date"), F.date_sub(F.max("day"), 1).alias("last_day"),
            F.sum("started").alias("installments"), F.max("late").cast("long").alias("max_days_overdue"),
            F.round(F.max("owed"), 2).cast("double").alias("peak_overdue"),
        )
        .select(
            "loan_id", "start_date", F.when(F.col("last_day") < F.lit(as_of), F.col("last_day")).alias("end_date"),
            (F.datediff("last_day", "start_date") + 1).cast("long").alias("days"),
            "installments", "max_days_overdue", "peak_overdue",
        )
    )


def amounts_owed(installments: DataFrame, month) -> DataFrame:
    """Per loan, what falls due before the end of `month` and was not paid before its start; one row per installment expected."""
    month = F.lit(as_months(month)[0])
    owed = (F.col("due_date") < F.add_months(month, 1)) & (F.col("paid_date").isNull() | (F.col("paid_date") >= month))
    return installments.where(owed).groupBy("loan_id").agg(F.sum(amount_due()).alias("due"))


# ---------------------------------------------------------------- reference SQL

# Counts day by day: every day on which an installment is overdue becomes a row.
DELINQUENCY_EPISODES_SQL = """
WITH inst AS (SELECT DISTINCT ON (installment_id) * FROM installments),
days AS (
    SELECT loan_id, installment_id, due_date, principal_due + COALESCE(interest_due, 0) AS amount,
           CAST(unnest(generate_series(due_date + INTERVAL 1 DAY, LEAST(COALESCE(paid_date, DATE '2021-04-08'), DATE '2021-04-08'), INTERVAL 1 DAY)) AS DATE) AS day
    FROM inst),
daily AS (SELECT loan_id, day, sum(amount) AS owed, max(day - due_date) AS late FROM days GROUP BY ALL),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY loan_id ORDER BY day) AS INTEGER) AS run FROM daily),
episodes AS (
    SELECT loan_id, min(day) AS start_date, max(day) AS last_day, count(*) AS days, max(late) AS late, max(owed) AS owed
    FROM runs GROUP BY loan_id, run)
SELECT e.loan_id, e.start_date, CASE WHEN e.last_day < DATE '2021-04-08' THEN e.last_day END AS end_date, e.days,
       (SELECT count(DISTINCT installment_id) FROM days d WHERE d.loan_id = e.loan_id AND d.day BETWEEN e.start_date AND e.last_day) AS installments,
       e.late AS max_days_overdue, round(e.owed, 2) AS peak_overdue
FROM episodes e
"""
