"""Checks of the ledger against the schedule and against its own late postings.

Both checks feed the missed-installment label: it trusts the schedule's paid dates and
the ledger's payments, and the payment features trust that the ledger was complete at
the cutoff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.config import DEFAULT, PAYMENT_TYPE, BookConfig
from duecast.functions.calendar import local_date
from duecast.operators.ledger import LOCAL_DATE_SQL

REVERSAL_TYPE = "reversal"


def payment_reconciliation(installments: DataFrame, txns: DataFrame) -> DataFrame:
    """Installments whose schedule and ledger disagree, one row each with the first finding that applies.

    `txns` are payments and reversals (installment_id, txn_kind, amount). gap_cents is what
    is still open of the installment; it is null when the dues are not fully known.
    """
    is_payment = F.col("txn_kind") == PAYMENT_TYPE
    total = lambda hit: F.coalesce(F.sum(F.when(hit, F.col("amount"))), F.lit(0.0))
    booked = txns.where("installment_id is not null").groupBy("installment_id").agg(
        F.count_if(is_payment).alias("payments"),
        total(is_payment).alias("paid_amount"),
        total(~is_payment).alias("reversed_amount"),
        F.count_if(F.col("amount").isNull()).alias("unknown_amounts"),
    )
    due = installments.select("installment_id", "paid_date", "principal_due", "interest_due", F.lit(True).alias("scheduled"))
    rows = due.join(booked, "installment_id", "full_outer").fillna(
        {"payments": 0, "paid_amount": 0.0, "reversed_amount": 0.0, "unknown_amounts": 0, "scheduled": False}
    )
    gap = F.col("principal_due") + F.col("interest_due") - F.col("paid_amount") + F.col("reversed_amount")
    rows = rows.withColumn("gap_cents", F.round(100 * gap).cast("long"))
    paid, closed = F.col("payments") > 0, F.col("paid_date").isNotNull()
    finding = (
        F.when(paid & ~F.col("scheduled"), "unknown_installment")
        .when(closed & ~paid, "no_payment")
        .when(paid & (F.col("interest_due").isNull() | (F.col("unknown_amounts") > 0)), "amount_unknown")
        .when(closed & (F.col("gap_cents") > 1), "short")
        .when(~closed & paid & (F.col("gap_cents") <= 1), "open_but_paid")
        .when(paid & (F.col("gap_cents") < -1), "overpaid")
    )
    return rows.select("installment_id", finding.alias("finding"), "payments", "paid_amount", "reversed_amount", "gap_cents").where(
        "finding is not null"
    )


def late_posting_skew(snapshots: DataFrame, payments: DataFrame, cfg: BookConfig = DEFAULT) -> DataFrame:
    """How payment features rebuilt today differ from what was known at each label month's start.

    A payment is late for a label month when it was posted on or after its first day but
    dated in the three months before. changed_loans counts active loans for which a
    paid-month flag depends on late payments.
    """
    active = snapshots.select("loan_id", F.add_months("month", 1).alias("label_month")).distinct()
    posted_month = F.trunc(local_date(F.col("posted_ts"), cfg.offset_ms), "month")
    # Lateness depends on the posting month alone, so single payments are added up first.
    monthly = payments.groupBy("loan_id", "value_month", posted_month.alias("posted_month")).agg(F.sum("amount").alias("amount"))
    seen = monthly.withColumn("ago", F.explode(F.array(*[F.lit(k) for k in (1, 2, 3)]))).withColumn(
        "label_month", F.add_months("value_month", F.col("ago"))
    )
    late = F.col("posted_month") >= F.col("label_month")
    positive = lambda hit: F.coalesce(F.sum(F.when(hit, F.col("amount"))) > 0, F.lit(False))
    changed = F.lit(False)
    for k in (1, 2, 3):
        changed = changed | (positive(F.col("ago") == k) != positive((F.col("ago") == k) & ~late))
    by_loan = seen.groupBy("loan_id", "label_month").agg(
        F.sum("amount").alias("paid_amount"),
        F.sum(F.when(late, F.col("amount"))).alias("late_amount"),
        F.max(late).alias("is_late"),
        changed.alias("is_changed"),
    )
    return active.join(by_loan, ["loan_id", "label_month"], "left").groupBy("label_month").agg(
        F.count("*").alias("active_loans"),
        F.count_if("is_late").alias("late_loans"),
        F.count_if("is_changed").alias("changed_loans"),
        F.coalesce(F.sum("paid_amount"), F.lit(0.0)).alias("paid_amount"),
        F.coalesce(F.sum("late_amount"), F.lit(0.0)).alias("late_amount"),
    )


# ---------------------------------------------------------------- reference SQL

PAYMENT_RECONCILIATION_SQL = """
WITH t AS (SELECT DISTINCT ON (txn_id) txn_id, installment_id, amount, lower(trim(txn_type)) AS kind
           FROM loan_transactions WHERE lower(trim(txn_type)) IN ('pay_installment', 'reversal') AND installment_id IS NOT NULL),
s AS (SELECT installment_id, count(*) FILTER (WHERE kind = 'pay_installment') AS payments,
             COALESCE(sum(amount) FILTER (WHERE kind = 'pay_installment'), 0.0) AS paid_amount,
             COALESCE(sum(amount) FILTER (WHERE kind = 'reversal'), 0.0) AS reversed_amount,
             bool_or(amount IS NULL) AS unknown FROM t GROUP BY installment_id),
i AS (SELECT DISTINCT ON (installment_id) * FROM installments),
r AS (SELECT COALESCE(i.installment_id, s.installment_id) AS installment_id, i.installment_id IS NULL AS missing, paid_date, interest_due,
             COALESCE(payments, 0) AS payments, COALESCE(paid_amount, 0.0) AS paid_amount, COALESCE(reversed_amount, 0.0) AS reversed_amount,
             COALESCE(unknown, false) AS unknown,
             CAST(round(100 * (principal_due + interest_due - COALESCE(paid_amount, 0.0) + COALESCE(reversed_amount, 0.0))) AS BIGINT) AS gap_cents
      FROM i FULL JOIN s ON i.installment_id = s.installment_id),
f AS (SELECT *, CASE WHEN missing AND payments > 0 THEN 'unknown_installment'
                     WHEN paid_date IS NOT NULL AND payments = 0 THEN 'no_payment'
                     WHEN payments > 0 AND (interest_due IS NULL OR unknown) THEN 'amount_unknown'
                     WHEN paid_date IS NOT NULL AND gap_cents > 1 THEN 'short'
                     WHEN paid_date IS NULL AND payments > 0 AND gap_cents <= 1 THEN 'open_but_paid'
                     WHEN payments > 0 AND gap_cents < -1 THEN 'overpaid' END AS finding FROM r)
SELECT installment_id, finding, payments, paid_amount, reversed_amount, gap_cents FROM f WHERE finding IS NOT NULL
"""

_PAID_BY_MONTH = " OR ".join(
    f"(COALESCE(sum(amount) FILTER (WHERE ago = {k}), 0) > 0) <> (COALESCE(sum(amount) FILTER (WHERE ago = {k} AND NOT late), 0) > 0)" for k in (1, 2, 3)
)

LATE_POSTING_SKEW_SQL = f"""
WITH a AS (SELECT DISTINCT loan_id, CAST(month + INTERVAL 1 MONTH AS DATE) AS label_month FROM loan_snapshots),
p AS (SELECT DISTINCT ON (txn_id) txn_id, loan_id, amount, {LOCAL_DATE_SQL} AS value_date,
             {LOCAL_DATE_SQL.replace("txn_ts", "posted_ts")} AS posted_date
      FROM loan_transactions WHERE lower(trim(txn_type)) = 'pay_installment'),
j AS (SELECT a.loan_id, a.label_month, p.txn_id, p.amount, p.posted_date >= a.label_month AS late,
             datediff('month', p.value_date, a.label_month) AS ago
      FROM a JOIN p ON p.loan_id = a.loan_id AND p.value_date < a.label_month AND p.value_date >= a.label_month - INTERVAL 3 MONTH),
l AS (SELECT loan_id, label_month, sum(amount) AS paid, sum(amount) FILTER (WHERE late) AS late_paid, bool_or(late) AS is_late,
             {_PAID_BY_MONTH} AS is_changed FROM j GROUP BY loan_id, label_month)
SELECT a.label_month, count(*) AS active_loans, count(*) FILTER (WHERE is_late) AS late_loans, count(*) FILTER (WHERE is_changed) AS changed_loans,
       COALESCE(sum(paid), 0.0) AS paid_amount, COALESCE(sum(late_paid), 0.0) AS late_amount
FROM a LEFT JOIN l ON l.loan_id = a.loan_id AND l.label_month = a.label_month GROUP BY a.label_month
"""
