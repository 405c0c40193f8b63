"""The current month's collection list, kept up to date as payments arrive.

The list starts with what each loan owes in the month. The ledger is then read as a
stream: payments of the month pass once each (their ids are checkpointed state, so copies
are dropped however far apart they arrive), and every micro-batch writes new rows for the
loans that paid in it. A loan's latest row is its status. A batch that runs again after a
stop starts from the rows before it and replaces its own, so no payment counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.config import PAYMENT_TYPE
from duecast.functions.calendar import add_months, as_months
from duecast.operators import labels, schedule
from duecast.operators.labels import SCORING_POPULATION_SQL
from duecast.plans.features import Features
from duecast.session import read_table
from duecast.sources.tables import Book, normalised_type, with_value_dates
from duecast.streaming.ledger import ledger_stream, run_stream

_STATUS = "loan_id string, label_month date, due_amount double, paid_amount double, has_paid int"


def amounts_due(book: Book, month) -> DataFrame:
    """What each loan to collect from owes in a month: installments due before its end and not paid before its start."""
    first = as_months(month)[0]
    f = Features(book, first)
    loans = labels.scoring_population(f.active, f.inst_stats, f.profile).select("loan_id", "label_month")
    loans = loans.join(schedule.open_loans(f.active, f.inst_stats), "loan_id", "left_semi")
    loans = loans.join(labels.eligible_products(book.loans(), book.products()), "loan_id", "left_semi")
    open_ = (F.col("due_date") < F.lit(add_months(first, 1))) & (F.col("paid_date").isNull() | (F.col("paid_date") >= F.lit(first)))
    due = book.installments().where(open_).groupBy("loan_id").agg(
        F.sum(F.col("principal_due") + F.coalesce("interest_due", F.lit(0.0))).alias("due_amount")
    )
    return loans.join(due, "loan_id", "left").select("loan_id", "label_month", F.coalesce("due_amount", F.lit(0.0)).alias("due_amount"))


def _latest(rows: DataFrame) -> DataFrame:
    """The row of each loan that was written last."""
    columns = [c for c in rows.columns if c not in ("loan_id", "version")]
    return rows.groupBy("loan_id").agg(F.max_by(F.struct(*columns), "version").alias("row")).select("loan_id", "row.*")


def collection_status_stream(
    spark: SparkSession, landing: str, book: Book, month, store: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Take in the ledger files that have arrived and return the status of every loan on the month's list.

    The first run writes the list to `store`; later runs go on from `checkpoint`. Payments
    count by their local value date, so late postings count and those of other months
    don't; reversals are no payments. Payments of loans that aren't on the list are left out.
    """
    first = as_months(month)[0]
    if read_table(spark, f"{store}/version=-1") is None:
        start = amounts_due(book, first).withColumns({"paid_amount": F.lit(0.0), "has_paid": F.lit(0)})
        start.write.mode("overwrite").parquet(f"{store}/version=-1")
    rows = lambda: spark.read.schema(f"{_STATUS}, version bigint").parquet(store)

    def update(batch: DataFrame, batch_id: int) -> None:
        paid = batch.groupBy("loan_id").agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("added"), F.max(F.col("amount").isNotNull().cast("int")).alias("pays"))
        before = _latest(rows().where(F.col("version") < batch_id).join(paid, "loan_id", "left_semi"))
        now = before.join(paid, "loan_id").select(
            "loan_id", "label_month", "due_amount", (F.col("paid_amount") + F.col("added")).alias("paid_amount"), F.greatest("has_paid", "pays").alias("has_paid")
        )
        now.write.mode("overwrite").parquet(f"{store}/version={batch_id}")

    ledger = ledger_stream(spark, landing, max_files_per_trigger)
    payments = with_value_dates(ledger.where(normalised_type(F.col("txn_type")) == PAYMENT_TYPE), book.cfg)
    payments = payments.where(F.col("value_month") == F.lit(first)).select("txn_id", "loan_id", "amount").dropDuplicates(["txn_id"])
    run_stream(payments, update, checkpoint)
    rounded = lambda c: F.round(c, 2)
    return _latest(rows()).select(
        "loan_id", "label_month", rounded("due_amount").alias("due_amount"), rounded("paid_amount").alias("paid_amount"),
        rounded(F.greatest(F.lit(0.0), F.col("due_amount") - F.col("paid_amount"))).alias("remaining_amount"), "has_paid",
    )


# ---------------------------------------------------------------- reference SQL

COLLECTION_STATUS_SQL = f"""
WITH inst AS (SELECT DISTINCT ON (installment_id) * FROM installments),
due AS (SELECT loan_id, count(*) FILTER (WHERE paid_date IS NULL OR paid_date >= DATE '2021-04-01') AS n_open,
               sum(principal_due + coalesce(interest_due, 0)) FILTER (
                   WHERE due_date < DATE '2021-05-01' AND (paid_date IS NULL OR paid_date >= DATE '2021-04-01')) AS amount
        FROM inst GROUP BY loan_id),
pay AS (SELECT DISTINCT ON (txn_id) loan_id, amount FROM loan_transactions
        WHERE lower(trim(txn_type)) = 'pay_installment'
          AND DATE '1970-01-01' + CAST((epoch_us(txn_ts) + 7200000000) // 86400000000 AS INTEGER) BETWEEN DATE '2021-04-01' AND DATE '2021-04-30'),
paid AS (SELECT loan_id, coalesce(sum(amount), 0) AS amount, CAST(count(amount) > 0 AS INTEGER) AS has_paid FROM pay GROUP BY loan_id)
SELECT p.loan_id, DATE '2021-04-01' AS label_month, round(coalesce(due.amount, 0), 2) AS due_amount,
       round(coalesce(paid.amount, 0), 2) AS paid_amount,
       round(greatest(0, coalesce(due.amount, 0) - coalesce(paid.amount, 0)), 2) AS remaining_amount,
       coalesce(paid.has_paid, 0) AS has_paid
FROM ({SCORING_POPULATION_SQL}) p JOIN due USING (loan_id) LEFT JOIN paid USING (loan_id)
WHERE due.n_open > 0 AND loan_id IN (
    SELECT loan_id FROM loans WHERE product_id IN (SELECT product_id FROM products WHERE is_seasonal = false))
"""
