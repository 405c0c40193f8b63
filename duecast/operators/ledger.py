"""Point-in-time features from the transaction ledger.

The ledger is the largest and most skewed input: a solidarity-group loan can
post a large share of all rows. Every feature here therefore reduces the
ledger with map-side partial aggregation before anything is keyed by loan:
first to one row per (loan, value date) or (loan, value month), then to one row
per (loan_id, label_month). No window or per-loan list ever holds a loan's raw
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.config import DEFAULT, MONTH30_MS, BookConfig
from duecast.functions.calendar import add_months, as_months, explode_months, local_midnight_ms_col
from duecast.functions.keyed import KEY, brought_together, derive


def _month():
    return F.col("label_month")


def monthly_payments(payments: DataFrame) -> DataFrame:
    """Per loan and value month: amount paid, number of payments, distinct installments paid."""
    return payments.groupBy("loan_id", "value_month").agg(
        F.sum("amount").alias("paid_amount"),
        F.count(F.lit(1)).alias("payment_count"),
        F.count_distinct("installment_id").alias("installments_paid"),
    )


def recent_months(monthly: DataFrame, months) -> DataFrame:
    """Per (loan_id, label_month): amount and installments paid in each of M-1, M-2, M-3; null for a month without."""
    months = as_months(months)
    rows = monthly.where(
        (F.col("value_month") >= F.lit(add_months(months[0], -3)))
        & (F.col("value_month") < F.lit(months[-1]))
    )
    rows = explode_months(
        brought_together(rows, "loan_id"),
        months,
        lambda m: (F.col("value_month") < m) & (F.col("value_month") >= F.add_months(m, -3)),
    ).withColumn("k", F.months_between(_month(), F.col("value_month")).cast("int"))
    aggs = []
    for k in (1, 2, 3):
        hit = (F.col("k") == k) & F.col("paid_amount").isNotNull()
        aggs.append(F.max(F.when(hit, F.col("paid_amount"))).alias(f"paid_month_{k}"))
        aggs.append(F.max(F.when(hit, F.col("installments_paid"))).alias(f"paid_insts_{k}"))
    return rows.groupBy(*KEY).agg(*aggs)


PIVOT_COLUMNS = [f"{c}_{k}" for c in ("paid_month", "paid_insts", "is_paid_month") for k in (1, 2, 3)] + [
    "paid_month_last3",
    "is_paid_month_last3",
]


def payment_history_pivot(active: DataFrame, monthly: DataFrame | None = None, months=None) -> DataFrame:
    """Amount and installments paid in each of M-1, M-2, M-3, with paid-month flags and totals.

    A month without a row, or whose amount is null, counts 0 for both values. Without
    `monthly`, the loans carry the columns of `recent_months` and keep all their columns.
    """
    paid = {f"paid_month_{k}": F.coalesce(F.col(f"paid_month_{k}"), F.lit(0.0)) for k in (1, 2, 3)}
    paid |= {f"paid_insts_{k}": F.coalesce(F.col(f"paid_insts_{k}"), F.lit(0).cast("long")) for k in (1, 2, 3)}
    out = derive(active, None if monthly is None else recent_months(monthly, months), paid)
    out = out.withColumns({f"is_paid_month_{k}": (F.col(f"paid_month_{k}") > 0).cast("int") for k in (1, 2, 3)})
    return out.withColumns({
        f"{c}_last3": F.col(f"{c}_1") + F.col(f"{c}_2") + F.col(f"{c}_3") for c in ("paid_month", "is_paid_month")
    })


def payment_gaps(payments: DataFrame, months) -> DataFrame:
    """Per (loan_id, label_month): mean day gaps between distinct payment dates before M.

    The mean of consecutive gaps telescopes: over all dates it is
    (last - first) / (n - 1). For gaps whose later date is on or after M-3 it is
    (last - p) / n_recent, where p is the latest date before M-3, or
    (last - first_recent) / (n_recent - 1) when there is no such date. So only
    per-loan minima, maxima and counts are needed, and no window is sorted.
    """
    months = as_months(months)
    days = (
        payments.where(F.col("value_date") < F.lit(months[-1]))
        .groupBy("loan_id", "value_date")
        .agg(F.max("txn_ts").alias("last_ts"))
    )
    # Even the busiest loan has but one row a date here. Paired with months, the rows need no further shuffle.
    rows = explode_months(brought_together(days, "loan_id"), months, lambda m: F.col("value_date") < m)
    recent = F.col("value_date") >= F.add_months(_month(), -3)
    agg = rows.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("value_date").alias("_first"),
        F.max("value_date").alias("_last"),
        F.max("last_ts").alias("last_payment_ts"),
        F.count_if(recent).alias("_n_recent"),
        F.min(F.when(recent, F.col("value_date"))).alias("_first_recent"),
        F.max(F.when(~recent, F.col("value_date"))).alias("_before_recent"),
    )
    overall = F.when(
        F.col("_n") >= 2, F.datediff("_last", "_first") / (F.col("_n") - 1)
    )
    recent_mean = (
        F.when(F.col("_n_recent") == 0, F.lit(None).cast("double"))
        .when(
            F.col("_before_recent").isNotNull(),
            F.datediff("_last", "_before_recent") / F.col("_n_recent"),
        )
        .when(
            F.col("_n_recent") >= 2,
            F.datediff("_last", "_first_recent") / (F.col("_n_recent") - 1),
        )
    )
    return agg.select(
        *KEY,
        overall.cast("double").alias("avg_time_betw_payments"),
        recent_mean.cast("double").alias("avg_time_betw_payments_3m"),
        "last_payment_ts",
    )


CADENCE_COLUMNS = [
    "avg_time_betw_payments",
    "avg_time_betw_payments_3m",
    "avg_time_betw_payments_isna",
    "avg_time_betw_payments_3m_isna",
    "months_since_last_payment",
]


def payment_cadence(population: DataFrame, gaps: DataFrame | None = None, cfg: BookConfig = DEFAULT) -> DataFrame:
    """Mean payment gaps, missing flags and months since the last payment, for a population.

    Missing means of either kind take the label month's mean of the overall gap
    over the population's rows, taken before filling. Without `gaps`, the loans carry
    the columns of `payment_gaps` and keep all their columns.
    """
    m_us = local_midnight_ms_col(_month(), cfg.offset_ms) * 1000
    elapsed = (m_us - F.unix_micros(F.col("last_payment_ts"))) / F.lit(MONTH30_MS * 1000)
    out = derive(population, gaps, {
        "avg_time_betw_payments": F.col("avg_time_betw_payments"),
        "avg_time_betw_payments_3m": F.col("avg_time_betw_payments_3m"),
        "avg_time_betw_payments_isna": F.col("avg_time_betw_payments").isNull().cast("int"),
        "avg_time_betw_payments_3m_isna": F.col("avg_time_betw_payments_3m").isNull().cast("int"),
        "months_since_last_payment": F.coalesce(F.ceil(elapsed).cast("long"), F.lit(cfg.no_payment_months).cast("long")),
    })
    # One row per label month, so the broadcast is bounded by the number of months.
    means = out.groupBy("label_month").agg(F.avg("avg_time_betw_payments").alias("_fill"))
    out = out.join(F.broadcast(means), "label_month", "left")
    for c in ("avg_time_betw_payments", "avg_time_betw_payments_3m"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.col("_fill")))
    return out.drop("_fill") if gaps is None else out.select(*KEY, *CADENCE_COLUMNS)


def last_activity(active: DataFrame, txns: DataFrame, months) -> DataFrame:
    """Days since the latest transaction of any type before M, and its normalised type.

    The latest is by txn_ts, ties broken by the greater txn_id. Loans without a
    transaction before M are not returned.
    """
    months = as_months(months)
    latest_per_day = (
        txns.where(F.col("value_date") < F.lit(months[-1]))
        .groupBy("loan_id", "value_date")
        .agg(
            F.max_by(F.col("txn_kind"), F.struct("txn_ts", "txn_id")).alias("_kind"),
            F.max(F.struct("txn_ts", "txn_id")).alias("_order"),
        )
    )
    rows = explode_months(latest_per_day, months, lambda m: F.col("value_date") < m)
    latest = rows.groupBy(*KEY).agg(
        F.max_by(F.struct("value_date", "_kind"), F.col("_order")).alias("_last")
    )
    out = active.join(latest, KEY, "inner")
    return out.select(
        *KEY,
        F.datediff(_month(), F.col("_last.value_date")).cast("long").alias("days_since_last_activity"),
        F.col("_last._kind").alias("last_activity_type"),
    )


def window_payments(payments: DataFrame, months) -> DataFrame:
    """Per (loan_id, label_month): sum of non-null payment amounts dated in [M, M+1)."""
    months = as_months(months)
    rows = payments.where(
        (F.col("value_date") >= F.lit(months[0])) & (F.col("value_date") < F.lit(add_months(months[-1], 1)))
    )
    rows = explode_months(
        rows, months, lambda m: (F.col("value_date") >= m) & (F.col("value_date") < F.add_months(m, 1))
    )
    return rows.groupBy(*KEY).agg(F.sum("amount").alias("paid_amount"))


def ledger_window(txns: DataFrame, start, end, cfg: BookConfig = DEFAULT) -> DataFrame:
    """Ledger rows whose value instant is in [local midnight of start, local midnight of end).

    The bounds are literal instants, so the filter is pushed into the Parquet scan.
    """
    from duecast.functions.calendar import local_midnight_ms, to_date

    lo = local_midnight_ms(to_date(start), cfg.offset_ms)
    hi = local_midnight_ms(to_date(end), cfg.offset_ms)
    if lo >= hi:
        raise ValueError("start must be before end")
    ts = F.col("txn_ts")
    return txns.where((ts >= F.timestamp_millis(F.lit(lo))) & (ts < F.timestamp_millis(F.lit(hi))))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables for label month 2021-01-01.

LOCAL_DATE_SQL = "DATE '1970-01-01' + CAST((epoch_us(txn_ts) + 7200000000) // 86400000000 AS INTEGER)"

PAYMENTS_CTE = f"""pay AS (
  SELECT DISTINCT ON (txn_id) txn_id, loan_id, installment_id, amount, txn_ts, {LOCAL_DATE_SQL} AS value_date
  FROM loan_transactions WHERE lower(trim(txn_type)) = 'pay_installment'),
active AS (SELECT DISTINCT loan_id FROM loan_snapshots WHERE month = DATE '2020-12-01')"""

MONTHLY_PAYMENTS_CTE = f"""{PAYMENTS_CTE},
mp AS (SELECT loan_id, CAST(date_trunc('month', value_date) AS DATE) AS value_month,
              sum(amount) AS paid_amount, count(*) AS payment_count,
              count(DISTINCT installment_id) AS installments_paid
       FROM pay GROUP BY ALL)"""

MONTHLY_PAYMENTS_SQL = f"""
WITH {MONTHLY_PAYMENTS_CTE}
SELECT * FROM mp
"""


def _month_pick(k: int, month: str) -> str:
    hit = f"m.value_month = DATE '{month}' AND m.paid_amount IS NOT NULL"
    return (
        f"COALESCE(max(m.paid_amount) FILTER (WHERE {hit}), 0.0) AS paid_month_{k}, "
        f"CAST(COALESCE(max(m.installments_paid) FILTER (WHERE {hit}), 0) AS BIGINT) AS paid_insts_{k}"
    )


PAYMENT_HISTORY_PIVOT_SQL = f"""
WITH {MONTHLY_PAYMENTS_CTE},
w AS (SELECT a.loan_id, {_month_pick(1, '2020-12-01')}, {_month_pick(2, '2020-11-01')}, {_month_pick(3, '2020-10-01')}
      FROM active a LEFT JOIN mp m USING (loan_id) GROUP BY a.loan_id),
f AS (SELECT *, CAST(paid_month_1 > 0 AS INTEGER) AS is_paid_month_1, CAST(paid_month_2 > 0 AS INTEGER) AS is_paid_month_2,
             CAST(paid_month_3 > 0 AS INTEGER) AS is_paid_month_3 FROM w)
SELECT loan_id, DATE '2021-01-01' AS label_month, paid_month_1, paid_month_2, paid_month_3,
       paid_insts_1, paid_insts_2, paid_insts_3, is_paid_month_1, is_paid_month_2, is_paid_month_3,
       paid_month_1 + paid_month_2 + paid_month_3 AS paid_month_last3,
       is_paid_month_1 + is_paid_month_2 + is_paid_month_3 AS is_paid_month_last3
FROM f
"""

PAYMENT_CADENCE_SQL = f"""
WITH {PAYMENTS_CTE},
d AS (SELECT DISTINCT loan_id, value_date FROM pay WHERE value_date < DATE '2021-01-01'),
g AS (SELECT loan_id, value_date,
             datediff('day', lag(value_date) OVER (PARTITION BY loan_id ORDER BY value_date), value_date) AS gap
      FROM d),
s AS (SELECT loan_id, avg(gap) AS a, avg(gap) FILTER (WHERE value_date >= DATE '2020-10-01') AS a3
      FROM g GROUP BY loan_id),
lp AS (SELECT loan_id, max(txn_ts) AS ts FROM pay WHERE value_date < DATE '2021-01-01' GROUP BY loan_id),
r AS (SELECT a.loan_id, s.a, s.a3, ceil((1609452000000000 - epoch_us(lp.ts)) / 2592000000000.0) AS msl
      FROM active a LEFT JOIN s USING (loan_id) LEFT JOIN lp USING (loan_id)),
m AS (SELECT avg(a) AS fill FROM r)
SELECT r.loan_id, DATE '2021-01-01' AS label_month,
       COALESCE(r.a, m.fill) AS avg_time_betw_payments, COALESCE(r.a3, m.fill) AS avg_time_betw_payments_3m,
       CAST(r.a IS NULL AS INTEGER) AS avg_time_betw_payments_isna,
       CAST(r.a3 IS NULL AS INTEGER) AS avg_time_betw_payments_3m_isna,
       CAST(COALESCE(r.msl, 999) AS BIGINT) AS months_since_last_payment
FROM r CROSS JOIN m
"""

LAST_ACTIVITY_SQL = f"""
WITH active AS (SELECT DISTINCT loan_id FROM loan_snapshots WHERE month = DATE '2020-12-01'),
t AS (SELECT DISTINCT ON (txn_id) txn_id, loan_id, txn_type, txn_ts, {LOCAL_DATE_SQL} AS value_date
      FROM loan_transactions),
r AS (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY txn_ts DESC, txn_id DESC) AS rn
      FROM t WHERE value_date < DATE '2021-01-01' AND loan_id IN (SELECT loan_id FROM active))
SELECT loan_id, DATE '2021-01-01' AS label_month,
       datediff('day', value_date, DATE '2021-01-01') AS days_since_last_activity,
       lower(trim(txn_type)) AS last_activity_type
FROM r WHERE rn = 1
"""

LEDGER_WINDOW_READ_SQL = """
SELECT DISTINCT ON (txn_id) txn_id, loan_id, installment_id, txn_type, amount,
       CAST(txn_ts AS TIMESTAMP) AS txn_ts, CAST(posted_ts AS TIMESTAMP) AS posted_ts, channel, memo
FROM loan_transactions
WHERE epoch_ms(txn_ts) >= 1598911200000 AND epoch_ms(txn_ts) < 1612130400000
"""
