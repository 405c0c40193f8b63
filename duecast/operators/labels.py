"""Populations and the missed-installment label.

The label of a loan for label month M is 1 when it missed the installment due
in M: it had an installment due in [M, M+1), paid nothing in that window, and
neither settled every such installment before M+1 nor was rescheduled in the
window. Any payment, of any size, makes the label 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["loan_id", "label_month"]


def eligible_products(loans: DataFrame, products: DataFrame) -> DataFrame:
    """Loans on non-seasonal products; product ids compared exactly.

    A large share of loans can sit on one product, so a shuffle join on
    product_id would put that product in one task. The product list is small,
    so Spark broadcasts it by its size instead.
    """
    non_seasonal = products.where(F.col("is_seasonal") == F.lit(False)).select("product_id").distinct()
    return loans.select("loan_id", "product_id").join(
        non_seasonal, "product_id", "left_semi"
    ).select("loan_id", "product_id")


def payment_label(inst_stats: DataFrame, ev_stats: DataFrame, window_paid: DataFrame) -> DataFrame:
    """Reconcile the due installments of [M, M+1) with the payments made in it.

    due_status is 'paid' when every installment due in the window was paid
    before M+1 or the loan was rescheduled in the window, 'unpaid' otherwise,
    and null for loans with nothing due. label = 0 with any payment amount,
    else 0 when paid, else 1.
    """
    due = inst_stats.where(F.col("due_in_window") > 0).select(*KEY, "unpaid_in_window")
    # Only the few loans rescheduled in the window itself are looked up, not all that ever were.
    due = due.join(ev_stats.where("rescheduled_in_window = 1").select(*KEY, "rescheduled_in_window"), KEY, "left")
    status = F.when(
        (F.col("unpaid_in_window") == 0) | (F.col("rescheduled_in_window") == 1), F.lit("paid")
    ).otherwise(F.lit("unpaid"))
    due = due.select(*KEY, status.alias("due_status"))
    out = due.join(window_paid, KEY, "full_outer")
    label = (
        F.when(F.col("paid_amount").isNotNull(), 0)
        .when(F.col("due_status") == "paid", 0)
        .otherwise(1)
    )
    return out.select(*KEY, "due_status", "paid_amount", label.alias("label"))


def label_attach(active: DataFrame, labels: DataFrame | None = None, profile: DataFrame | None = None) -> DataFrame:
    """The label of every active loan; without a label source, 1 when principal is overdue.

    A loan with no payment_label row gets 1 if its last principal overdue is not
    0 (a null counting as not 0) and is dropped if it is 0. Without the two frames,
    the loans carry both columns and keep all their columns.
    """
    out = active
    if labels is not None:
        out = active.join(labels.select(*KEY, "label"), KEY, "left").join(
            profile.select(*KEY, "last_principal_overdue"), KEY, "left"
        ).select(*KEY, "label", "last_principal_overdue")
    overdue = F.col("last_principal_overdue").isNull() | (F.col("last_principal_overdue") != 0)
    filled = F.when(F.col("label").isNotNull(), F.col("label")).when(overdue, F.lit(1))
    out = out.withColumn("label", filled.cast("int")).where(F.col("label").isNotNull())
    return out if labels is None else out.select(*KEY, "label")


def scoring_population(active: DataFrame, inst_stats: DataFrame | None = None, profile: DataFrame | None = None) -> DataFrame:
    """Active loans with an installment due in the coming month or with overdue principal.

    Without the two frames, the loans carry their columns and keep all of them.
    """
    out = active
    if inst_stats is not None:
        out = active.join(inst_stats.select(*KEY, "due_in_window"), KEY, "left").join(
            profile.select(*KEY, "last_principal_overdue"), KEY, "left"
        )
    has_due = F.coalesce(F.col("due_in_window"), F.lit(0)) > 0
    overdue = F.col("last_principal_overdue").isNull() | (F.col("last_principal_overdue") != 0)
    out = out.where(has_due | overdue).withColumn("has_due_installment", has_due.cast("int"))
    return out if inst_stats is None else out.select(*KEY, "has_due_installment", "last_principal_overdue")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables.

ELIGIBLE_PRODUCTS_SQL = """
SELECT loan_id, product_id FROM loans
WHERE product_id IN (SELECT product_id FROM products WHERE is_seasonal = false)
"""


def payment_label_sql(month: str) -> str:
    """The payment label of one label month, 'YYYY-MM-01'."""
    m = f"DATE '{month}'"
    nxt = f"CAST({m} + INTERVAL 1 MONTH AS DATE)"
    return f"""
WITH inst AS (SELECT DISTINCT ON (installment_id) * FROM installments),
pay AS (SELECT DISTINCT ON (txn_id) loan_id, amount,
               DATE '1970-01-01' + CAST((epoch_us(txn_ts) + 7200000000) // 86400000000 AS INTEGER) AS value_date
        FROM loan_transactions WHERE lower(trim(txn_type)) = 'pay_installment'),
due AS (SELECT loan_id, count(*) FILTER (WHERE paid_date IS NULL OR paid_date >= {nxt}) AS unpaid
        FROM inst WHERE due_date >= {m} AND due_date < {nxt} GROUP BY loan_id),
rs AS (SELECT DISTINCT loan_id FROM reschedule_events
       WHERE kind = 'rescheduled' AND event_date >= {m} AND event_date < {nxt}),
st AS (SELECT due.loan_id, CASE WHEN unpaid = 0 OR rs.loan_id IS NOT NULL THEN 'paid' ELSE 'unpaid' END AS due_status
       FROM due LEFT JOIN rs USING (loan_id)),
pw AS (SELECT loan_id, sum(amount) AS paid_amount FROM pay WHERE value_date >= {m} AND value_date < {nxt}
       GROUP BY loan_id)
SELECT COALESCE(st.loan_id, pw.loan_id) AS loan_id, {m} AS label_month, st.due_status, pw.paid_amount,
       CAST(CASE WHEN pw.paid_amount IS NOT NULL THEN 0 WHEN st.due_status = 'paid' THEN 0 ELSE 1 END AS INTEGER) AS label
FROM st FULL OUTER JOIN pw ON st.loan_id = pw.loan_id
"""


def label_attach_sql(month: str) -> str:
    """The attached label of every active loan for one label month, 'YYYY-MM-01'."""
    m = f"DATE '{month}'"
    prev = f"CAST({m} - INTERVAL 1 MONTH AS DATE)"
    return f"""
WITH pl AS ({payment_label_sql(month)}),
snap AS (SELECT DISTINCT ON (loan_id, month) loan_id, month, principal_overdue FROM loan_snapshots),
active AS (SELECT loan_id FROM snap WHERE month = {prev}),
hist AS (SELECT * FROM snap WHERE month < {m}
         AND month NOT IN (DATE '2019-09-01', DATE '2019-10-01', DATE '2019-11-01', DATE '2019-12-01')
         AND loan_id IN (SELECT loan_id FROM active)),
lpo AS (SELECT loan_id, arg_max(principal_overdue, month) FILTER (WHERE principal_overdue IS NOT NULL) AS lpo
        FROM hist GROUP BY loan_id),
j AS (SELECT a.loan_id, pl.label,
             CASE WHEN pl.label IS NOT NULL THEN pl.label
                  WHEN lpo.lpo IS NULL OR lpo.lpo <> 0 THEN 1 END AS filled
      FROM active a LEFT JOIN pl USING (loan_id) LEFT JOIN lpo USING (loan_id))
SELECT loan_id, {m} AS label_month, CAST(filled AS INTEGER) AS label FROM j WHERE filled IS NOT NULL
"""


PAYMENT_LABEL_SQL = payment_label_sql("2021-01-01")
LABEL_ATTACH_SQL = label_attach_sql("2021-01-01")
STACKED_LABELS_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({label_attach_sql(m)})" for m in ("2021-01-01", "2021-02-01", "2021-03-01")
)

SCORING_POPULATION_SQL = """
WITH inst AS (SELECT DISTINCT ON (installment_id) * FROM installments),
snap AS (SELECT DISTINCT ON (loan_id, month) loan_id, month, principal_overdue FROM loan_snapshots),
active AS (SELECT loan_id FROM snap WHERE month = DATE '2021-03-01'),
hist AS (SELECT * FROM snap WHERE month < DATE '2021-04-01'
         AND month NOT IN (DATE '2019-09-01', DATE '2019-10-01', DATE '2019-11-01', DATE '2019-12-01')
         AND loan_id IN (SELECT loan_id FROM active)),
lpo AS (SELECT loan_id, arg_max(principal_overdue, month) FILTER (WHERE principal_overdue IS NOT NULL) AS lpo
        FROM hist GROUP BY loan_id),
due AS (SELECT DISTINCT loan_id FROM inst WHERE due_date >= DATE '2021-04-01' AND due_date < DATE '2021-05-01')
SELECT a.loan_id, DATE '2021-04-01' AS label_month,
       CAST(CASE WHEN d.loan_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS has_due_installment,
       lpo.lpo AS last_principal_overdue
FROM active a LEFT JOIN due d USING (loan_id) LEFT JOIN lpo USING (loan_id)
WHERE d.loan_id IS NOT NULL OR lpo.lpo IS NULL OR lpo.lpo <> 0
"""
