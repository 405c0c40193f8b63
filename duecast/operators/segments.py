"""Risk segments and the repairs each segment's model expects.

A loan is in the `provision` segment when its tier before the label month is
above seven days overdue (or unknown); otherwise it is `static` when it was
never overdue and `variable` when it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.config import NO_PROVISION_TIERS

KEY = ["loan_id", "label_month"]


def segment_of(tier: str = "overdue_tier", never: str = "never_overdue"):
    """The segment expression from a tier column and a never-overdue flag."""
    low = F.coalesce(F.col(tier).isin(list(NO_PROVISION_TIERS)), F.lit(False))
    return (
        F.when(~low, F.lit("provision"))
        .when(F.col(never) == 1, F.lit("static"))
        .otherwise(F.lit("variable"))
    )


def risk_segments(tiers: DataFrame, never: DataFrame) -> DataFrame:
    """Segment of each active loan from its tier at M-1 and its overdue history."""
    rows = tiers.join(never.select(*KEY, "never_overdue"), KEY, "inner")
    return rows.select(*KEY, "overdue_tier", "never_overdue", segment_of().alias("segment"))


REPAIRED_COLUMNS = [
    "last_early_days_month",
    "avg_time_betw_payments_3m",
    "std_early_days_month",
    "is_paid_month_1",
    "is_paid_month_2",
    "is_paid_month_3",
]


def repair_segments(df: DataFrame, segment: str = "segment") -> DataFrame:
    """Per-segment repairs of missing punctuality and cadence values and of paid-month flags.

    Static loans: a missing last early-days value takes the three-month mean, a
    missing three-month gap takes the overall gap, a missing deviation takes the
    three-month deviation, and paid-month flags of 0 become 1 (their total is
    left as it is). Variable loans: a missing last early-days value becomes -1.
    Provision loans are unchanged.
    """
    static = F.col(segment) == "static"
    variable = F.col(segment) == "variable"
    last_missing = F.col("last_early_days_isna_month") == 1
    repaired = {
        "last_early_days_month": F.when(static & last_missing, F.col("avg_early_days_3m_month"))
        .when(variable & last_missing, F.lit(-1.0))
        .otherwise(F.col("last_early_days_month")),
        "avg_time_betw_payments_3m": F.when(
            static & (F.col("avg_time_betw_payments_3m_isna") == 1), F.col("avg_time_betw_payments")
        ).otherwise(F.col("avg_time_betw_payments_3m")),
        "std_early_days_month": F.when(
            static & (F.col("std_early_days_isna_month") == 1), F.col("std_early_days_3m_month")
        ).otherwise(F.col("std_early_days_month")),
    }
    for k in (1, 2, 3):
        c = f"is_paid_month_{k}"
        repaired[c] = F.when(static & (F.col(c) == 0), F.lit(1)).otherwise(F.col(c))
    return df.withColumns(repaired)


def segment_repairs(segments: DataFrame, early: DataFrame, cadence: DataFrame, pivot: DataFrame) -> DataFrame:
    """Repaired values of the loans present in all four inputs."""
    rows = (
        segments.select(*KEY, "segment")
        .join(early, KEY, "inner")
        .join(cadence, KEY, "inner")
        .join(pivot, KEY, "inner")
    )
    return repair_segments(rows).select(*KEY, "segment", *REPAIRED_COLUMNS, "is_paid_month_last3")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables for label month 2021-01-01.


def _risk_segments_sql() -> str:
    from duecast.operators.history import NEVER_OVERDUE_SQL, TIER_AT_CUTOFF_SQL

    return f"""
WITH t AS ({TIER_AT_CUTOFF_SQL}),
n AS ({NEVER_OVERDUE_SQL})
SELECT t.loan_id, t.label_month, t.overdue_tier, n.never_overdue,
       CASE WHEN t.overdue_tier IS NULL OR t.overdue_tier NOT IN ('(-1, 0]', '(0, 7]') THEN 'provision'
            WHEN n.never_overdue = 1 THEN 'static' ELSE 'variable' END AS segment
FROM t JOIN n USING (loan_id)
"""


RISK_SEGMENTS_SQL = _risk_segments_sql()


def _segment_repairs_sql() -> str:
    from duecast.operators.ledger import PAYMENT_CADENCE_SQL, PAYMENT_HISTORY_PIVOT_SQL
    from duecast.operators.schedule import EARLY_PAYMENT_FEATURES_SQL

    return f"""
WITH s AS ({RISK_SEGMENTS_SQL}),
e AS ({EARLY_PAYMENT_FEATURES_SQL}),
c AS ({PAYMENT_CADENCE_SQL}),
p AS ({PAYMENT_HISTORY_PIVOT_SQL})
SELECT s.loan_id, s.label_month, s.segment,
  CASE WHEN s.segment = 'static' AND e.last_early_days_isna_month = 1 THEN e.avg_early_days_3m_month
       WHEN s.segment = 'variable' AND e.last_early_days_isna_month = 1 THEN -1.0
       ELSE e.last_early_days_month END AS last_early_days_month,
  CASE WHEN s.segment = 'static' AND c.avg_time_betw_payments_3m_isna = 1 THEN c.avg_time_betw_payments
       ELSE c.avg_time_betw_payments_3m END AS avg_time_betw_payments_3m,
  CASE WHEN s.segment = 'static' AND e.std_early_days_isna_month = 1 THEN e.std_early_days_3m_month
       ELSE e.std_early_days_month END AS std_early_days_month,
  CAST(CASE WHEN s.segment = 'static' AND p.is_paid_month_1 = 0 THEN 1 ELSE p.is_paid_month_1 END AS INTEGER) AS is_paid_month_1,
  CAST(CASE WHEN s.segment = 'static' AND p.is_paid_month_2 = 0 THEN 1 ELSE p.is_paid_month_2 END AS INTEGER) AS is_paid_month_2,
  CAST(CASE WHEN s.segment = 'static' AND p.is_paid_month_3 = 0 THEN 1 ELSE p.is_paid_month_3 END AS INTEGER) AS is_paid_month_3,
  p.is_paid_month_last3
FROM s JOIN e USING (loan_id) JOIN c USING (loan_id) JOIN p USING (loan_id)
"""


SEGMENT_REPAIRS_SQL = _segment_repairs_sql()


def _segment_label_summary_sql() -> str:
    from duecast.operators.history import NEVER_OVERDUE_SQL
    from duecast.operators.labels import label_attach_sql

    parts = []
    for m, prev in (("2021-01-01", "2020-12-01"), ("2021-02-01", "2021-01-01"), ("2021-03-01", "2021-02-01")):
        never = NEVER_OVERDUE_SQL.replace("2021-01-01", m).replace("2020-12-01", prev)
        parts.append(f"""SELECT la.label_month, la.label,
  CASE WHEN t.overdue_tier IS NULL OR t.overdue_tier NOT IN ('(-1, 0]', '(0, 7]') THEN 'provision'
       WHEN n.never_overdue = 1 THEN 'static' ELSE 'variable' END AS segment
FROM ({label_attach_sql(m)}) la
JOIN (SELECT DISTINCT ON (loan_id) loan_id, overdue_tier FROM loan_snapshots WHERE month = DATE '{prev}') t USING (loan_id)
JOIN ({never}) n USING (loan_id)""")
    rows = "\nUNION ALL\n".join(parts)
    return f"""
WITH r AS ({rows})
SELECT label_month, segment, count(*) AS loans, count(*) FILTER (WHERE label = 1) AS missed,
       count(*) FILTER (WHERE label = 1) / count(*) AS missed_share
FROM r GROUP BY ALL
"""


SEGMENT_LABEL_SUMMARY_SQL = _segment_label_summary_sql()
