"""The month-end snapshot panel, built from loans and their installment schedule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecast.config import DEFAULT, TIER_LABELS, BookConfig
from duecast.functions.calendar import explode_months, local_date, local_midnight_ms_col, months_between_dates, to_date


def overdue_tier(days: Column) -> Column:
    """The right-closed tier that holds a number of days overdue; null beyond the last."""
    chain = F
    for label in TIER_LABELS:
        low, high = (int(x) for x in label.strip("(]").split(","))
        chain = chain.when((days > low) & (days <= high), label)
    return chain


def snapshot_panel(loans: DataFrame, installments: DataFrame, first, last, cfg: BookConfig = DEFAULT) -> DataFrame:
    """One row per month from `first` to `last` and loan that was issued by its end and still owes an installment.

    Balances are as of the month's end: an installment counts as unpaid when it was paid
    later, or never. Installments are added up per loan and month before they are shuffled.
    """
    end = F.add_months("month", 1)
    paid = F.coalesce(F.col("paid_date") < end, F.lit(False))
    late = ~paid & (F.col("due_date") < end)
    money = lambda hit, column: F.round(F.coalesce(F.sum(F.when(hit, F.col(column))), F.lit(0.0)), 2)
    balances = (
        explode_months(installments, months_between_dates(to_date(first), to_date(last)), name="month")
        .groupBy("loan_id", "month").agg(
            F.max(~paid).alias("owes"),
            money(late, "principal_due").alias("principal_overdue"),
            money(late, "interest_due").alias("interest_overdue"),
            F.count_if(late).alias("installments_overdue"),
            F.min(F.when(late, F.col("due_date"))).alias("overdue_since"),
            money(paid, "principal_due").alias("principal_paid"),
        ).where("owes")
    )
    days = F.coalesce(F.datediff(end, F.col("overdue_since")), F.lit(0)).cast("long")
    return balances.join(loans, "loan_id").where(local_date(F.col("issued_at"), cfg.offset_ms) < end).select(
        "loan_id", "month", "principal",
        F.unix_millis("issued_at").alias("issue_ms"),
        local_midnight_ms_col(F.col("birth_date"), cfg.offset_ms).alias("birth_ms"),
        "principal_overdue", "interest_overdue", "installments_overdue", days.alias("days_overdue"), "principal_paid",
        F.round(F.col("principal") - F.col("principal_paid"), 2).alias("wallet"),
        "beneficiary_type", "business_sector", "gender", "governorate", overdue_tier(days).alias("overdue_tier"),
    )


_TIERS = " ".join("WHEN d > {} AND d <= {} THEN '{}'".format(*label.strip("(]").split(","), label) for label in TIER_LABELS)

#: The panel of 2019-01 to 2021-03, as DuckDB states it.
SNAPSHOT_PANEL_SQL = f"""
WITH m AS (SELECT CAST(x AS DATE) AS month, CAST(x + INTERVAL 1 MONTH AS DATE) AS e
           FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2021-03-01', INTERVAL 1 MONTH) g(x)),
i AS (SELECT DISTINCT ON (installment_id) * FROM installments),
b AS (SELECT i.loan_id, m.month, m.e, i.principal_due, i.interest_due, i.due_date, COALESCE(i.paid_date < m.e, false) AS paid FROM i CROSS JOIN m),
s AS (SELECT loan_id, month, e,
             round(COALESCE(sum(principal_due) FILTER (WHERE NOT paid AND due_date < e), 0.0), 2) AS principal_overdue,
             round(COALESCE(sum(interest_due) FILTER (WHERE NOT paid AND due_date < e), 0.0), 2) AS interest_overdue,
             count(*) FILTER (WHERE NOT paid AND due_date < e) AS installments_overdue,
             COALESCE(datediff('day', min(due_date) FILTER (WHERE NOT paid AND due_date < e), e), 0) AS d,
             round(COALESCE(sum(principal_due) FILTER (WHERE paid), 0.0), 2) AS principal_paid
      FROM b GROUP BY loan_id, month, e HAVING bool_or(NOT paid))
SELECT s.loan_id, s.month, l.principal, epoch_ms(l.issued_at) AS issue_ms,
       datediff('day', DATE '1970-01-01', l.birth_date) * 86400000 - 7200000 AS birth_ms,
       principal_overdue, interest_overdue, installments_overdue, d AS days_overdue, principal_paid,
       round(l.principal - principal_paid, 2) AS wallet, beneficiary_type, business_sector, gender, governorate,
       CASE {_TIERS} END AS overdue_tier
FROM s JOIN loans l USING (loan_id)
WHERE DATE '1970-01-01' + CAST((epoch_us(l.issued_at) + 7200000000) // 86400000000 AS INTEGER) < s.e
"""
