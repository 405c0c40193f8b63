"""Point-in-time features from the monthly snapshot panel.

All features of a label month M look only at snapshots of months before M, for
loans that have a snapshot in M-1 (the active loans). Many label months are
handled in one plan: each snapshot row is paired with every later label month
by `explode_months`, and every aggregate groups by (loan_id, label_month).

The per-loan statistics (first and last known values, tenure, age, overdue
recency, peak and wallet ratio) come from one grouped aggregate,
`snapshot_stats`; the feature views select from it and Catalyst prunes the
aggregates a view does not use.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecast.config import (
    BALANCE_MEASURES,
    DAY_MS,
    DEFAULT,
    MONTH30_MS,
    TIER_LABELS,
    YEAR360_MS,
    BookConfig,
)
from duecast.functions.calendar import (
    add_months,
    as_months,
    explode_months,
    local_midnight_ms_col,
    months_apart,
    trunc_div,
)
from duecast.functions.keyed import brought_together
from duecast.sources.schemas import SNAPSHOT_COLUMNS

KEY = ["loan_id", "label_month"]


def active_loans(snap: DataFrame, months) -> DataFrame:
    """(loan_id, label_month) of every loan with a snapshot in the month before M."""
    months = as_months(months)
    before = [add_months(m, -1) for m in months]
    return snap.where(F.col("month").isin(before)).select(
        "loan_id", F.add_months(F.col("month"), 1).alias("label_month")
    )


def _history(snap: DataFrame, months: Sequence[date], cfg: BookConfig) -> DataFrame:
    """Snapshots before each label month, without the excluded months."""
    rows = snap.where(F.col("month") < F.lit(months[-1]))
    if cfg.excluded_months:
        rows = rows.where(~F.col("month").isin(list(cfg.excluded_months)))
    return explode_months(rows, months, lambda m: F.col("month") < m)


def active_history(snap: DataFrame, months, cfg: BookConfig = DEFAULT, active: DataFrame | None = None) -> DataFrame:
    """Snapshots before M of the loans active at M, without the excluded months.

    `active` holds the keys of those loans where they are known already.
    """
    months = as_months(months)
    hist = _history(snap, months, cfg).join(active_loans(snap, months) if active is None else active, KEY, "left_semi")
    cols = ["loan_id", "month", "label_month"] + [c for c in SNAPSHOT_COLUMNS if c not in ("loan_id", "month")]
    return hist.select(*cols)


def _first_known(c: str) -> Column:
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("month")))


def _last_known(c: str) -> Column:
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("month")))


def snapshot_stats(snap: DataFrame, months, cfg: BookConfig = DEFAULT, active: DataFrame | None = None) -> DataFrame:
    """Per active loan and label month, every statistic of its snapshot history.

    All of them are smallest or largest values, so repeated snapshot rows change nothing.
    A loan's snapshots are brought together once, before they are paired with the label
    months, and finished statistics are compared with the months in which the loan was
    active, so neither the pairs nor their statistics are shuffled.
    """
    months = as_months(months)
    hist = _history(brought_together(snap, "loan_id"), months, cfg)
    agg = hist.groupBy(*KEY).agg(
        _first_known("principal").alias("principal"),
        _first_known("beneficiary_type").alias("beneficiary_type"),
        _first_known("business_sector").alias("business_sector"),
        _first_known("gender").alias("gender"),
        _first_known("governorate").alias("governorate"),
        _last_known("principal_overdue").alias("last_principal_overdue"),
        _last_known("interest_overdue").alias("last_interest_overdue"),
        _last_known("wallet").alias("last_wallet"),
        _last_known("provision").alias("last_provision"),
        F.max("days_overdue").alias("max_days_overdue"),
        F.min("days_overdue").alias("min_days_overdue"),
        F.max("provision").alias("max_provision"),
        F.min_by("issue_ms", "month").alias("first_issue_ms"),
        # The birth date is taken from the row with the latest issue instant, earliest month on ties.
        F.max_by(
            "birth_ms", F.struct(F.col("issue_ms"), -F.unix_date(F.col("month")))
        ).alias("birth_ms"),
        F.max(
            F.when(F.col("installments_overdue") != 0, F.col("month"))
        ).alias("last_overdue_month"),
        F.min_by(
            F.col("month"),
            F.when(
                F.col("days_overdue").isNotNull(),
                F.struct(-F.col("days_overdue"), F.col("month")),
            ),
        ).alias("peak_overdue_month"),
        F.max_by(F.try_divide(F.col("wallet"), F.col("principal")), F.col("month")).alias(
            "wallet_ratio"
        ),
    )
    active = active_loans(snap, months) if active is None else active
    active_months = active.groupBy("loan_id").agg(F.collect_set("label_month").alias("_active"))
    agg = agg.join(active_months.hint("merge"), "loan_id").where(F.array_contains("_active", F.col("label_month"))).drop("_active")
    m_ms = local_midnight_ms_col(F.col("label_month"), cfg.offset_ms)
    elapsed = m_ms - F.col("first_issue_ms")
    never = F.col("last_overdue_month").isNull()
    no_peak = F.col("max_days_overdue").isNull() | (
        (F.col("max_days_overdue") == 0) & (F.col("min_days_overdue") == 0)
    )
    return agg.select(
        "*",
        trunc_div(elapsed, MONTH30_MS).alias("loan_tenure"),
        trunc_div(elapsed, DAY_MS).alias("tenure_days"),
        trunc_div(F.col("first_issue_ms") - F.col("birth_ms"), YEAR360_MS).alias("age_at_issue"),
        F.when(never, F.lit(cfg.never_overdue_months).cast("long"))
        .otherwise(months_apart(F.col("label_month"), F.col("last_overdue_month")) - 1)
        .alias("months_since_last_overdue"),
        never.cast("int").alias("never_overdue"),
        F.when(no_peak, F.lit(cfg.never_overdue_months).cast("long"))
        .otherwise(months_apart(F.col("label_month"), F.col("peak_overdue_month")) - 1)
        .alias("months_since_last_max_days"),
    ).withColumn("is_new", (F.col("loan_tenure") <= 2).cast("int"))


# ---------------------------------------------------------------- feature views

LOAN_PROFILE_COLUMNS = [
    "loan_id",
    "label_month",
    "principal",
    "beneficiary_type",
    "business_sector",
    "gender",
    "governorate",
    "last_principal_overdue",
    "last_interest_overdue",
    "last_wallet",
    "last_provision",
    "max_days_overdue",
    "max_provision",
]
TENURE_COLUMNS = [
    "loan_id",
    "label_month",
    "first_issue_ms",
    "loan_tenure",
    "tenure_days",
    "age_at_issue",
    "is_new",
]


def loan_profile(stats: DataFrame) -> DataFrame:
    """First and last known balances and attributes, and peaks of days overdue and provision."""
    return stats.select(*LOAN_PROFILE_COLUMNS)


def tenure_and_age(stats: DataFrame) -> DataFrame:
    """Tenure in 30-day months and days, and age at issue in 360-day years, truncated."""
    return stats.select(*TENURE_COLUMNS)


def tenure_filter(tenure: DataFrame, min_tenure: int = 2) -> DataFrame:
    """Loans whose tenure in 30-day months is above `min_tenure`."""
    return tenure.where(F.col("loan_tenure") > min_tenure)


def months_since_overdue(stats: DataFrame) -> DataFrame:
    """Months from the latest overdue snapshot to M, minus one; 50 when never overdue."""
    return stats.select(*KEY, "months_since_last_overdue")


def never_overdue(stats: DataFrame, cfg: BookConfig = DEFAULT, whole: bool = False) -> DataFrame:
    """Months since the latest overdue snapshot, with 999 and a flag for loans never overdue.

    With `whole`, beside all other columns of `stats`.
    """
    never = F.col("never_overdue") == 1
    shifted = F.when(never, F.lit(cfg.never_overdue_sentinel).cast("long")).otherwise(
        F.col("months_since_last_overdue") + 1
    )
    out = stats.withColumn("months_since_last_overdue", shifted)
    return out if whole else out.select(*KEY, "months_since_last_overdue", "never_overdue")


def months_since_peak_overdue(stats: DataFrame) -> DataFrame:
    """Months from the snapshot of peak days overdue to M, minus one; earliest month on ties."""
    return stats.select(*KEY, "months_since_last_max_days")


def wallet_ratio(stats: DataFrame) -> DataFrame:
    """Wallet over principal on the latest snapshot, null when either is null or principal is 0."""
    return stats.select(*KEY, "wallet_ratio")


def tier_at_cutoff(snap: DataFrame, months) -> DataFrame:
    """The overdue tier on each active loan's snapshot of the month before M, as read."""
    months = as_months(months)
    before = [add_months(m, -1) for m in months]
    return snap.where(F.col("month").isin(before)).select(
        "loan_id",
        F.add_months(F.col("month"), 1).alias("label_month"),
        "overdue_tier",
    )


def _recent_rows(snap: DataFrame, months: Sequence[date], back: int) -> DataFrame:
    """Snapshots of months M-back .. M-1 of loans active at M, tagged with k = months before M."""
    lo = add_months(months[0], -back)
    rows = snap.where((F.col("month") >= F.lit(lo)) & (F.col("month") < F.lit(months[-1])))
    rows = explode_months(
        rows,
        months,
        lambda m: (F.col("month") < m) & (F.col("month") >= F.add_months(m, -back)),
    ).withColumn("k", months_apart(F.col("label_month"), F.col("month")))
    return rows.join(active_loans(snap, months), KEY, "left_semi")


def month_over_month_change(snap: DataFrame, months) -> DataFrame:
    """Relative change of the balance measures from M-2 to M-1.

    The M-1 value falls back to the M-2 value when null. A change is undefined
    without an M-2 value, or when both values are 0; x/0 counts as 1. Loans
    with every change undefined are left out, other undefined changes are 0.
    """
    months = as_months(months)
    rows = _recent_rows(snap, months, 2)
    pivots = []
    for c in BALANCE_MEASURES:
        pivots.append(F.max(F.when(F.col("k") == 2, F.col(c).cast("double"))).alias(f"{c}__prev"))
        pivots.append(F.max(F.when(F.col("k") == 1, F.col(c).cast("double"))).alias(f"{c}__cur"))
    wide = rows.groupBy(*KEY).agg(*pivots)
    changes = []
    for c in BALANCE_MEASURES:
        prev = F.col(f"{c}__prev")
        cur = F.coalesce(F.col(f"{c}__cur"), prev)
        undefined = prev.isNull() | cur.isNull() | ((prev == 0) & (cur == 0))
        value = F.when(undefined, F.lit(None).cast("double")).when(prev == 0, F.lit(1.0)).otherwise(
            cur / prev - 1
        )
        changes.append(value.alias(f"{c}_change"))
    out = wide.select(*KEY, *changes)
    names = [f"{c}_change" for c in BALANCE_MEASURES]
    return out.na.drop(how="all", subset=names).fillna(0.0, subset=names)


def balance_volatility(snap: DataFrame, months) -> DataFrame:
    """Sample standard deviation of the balance measures over M-3 .. M-1; null below two values."""
    months = as_months(months)
    rows = _recent_rows(snap, months, 3)
    out = rows.groupBy(*KEY).agg(
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"{c}_std") for c in BALANCE_MEASURES]
    )
    return out.na.drop(how="all", subset=[f"{c}_std" for c in BALANCE_MEASURES])


def complete_cases(
    df: DataFrame,
    subset: Sequence[str] = ("wallet", "provision", "days_overdue", "installments_overdue", "overdue_tier"),
    how: str = "any",
    keys: Sequence[str] = ("loan_id", "month"),
) -> DataFrame:
    """Rows not null in any (or, with how='all', not null in all) of the subset columns.

    Key columns are never part of the test.
    """
    if how not in ("any", "all"):
        raise ValueError("how must be 'any' or 'all'")
    cols = [c for c in subset if c not in set(keys)]
    if not cols:
        return df
    return df.na.drop(how=how, subset=cols)


def tier_dummies(df: DataFrame, column: str = "overdue_tier", prefix: str = "overdue_tier") -> DataFrame:
    """One 0/1 column per tier label, 1 where the tier equals that label exactly."""
    return df.select(
        "*",
        *[(F.col(column) == t).cast("int").alias(f"{prefix}_{t}") for t in TIER_LABELS],
    )


def decode_tier(prefix: str = "overdue_tier") -> Column:
    """The first tier label, lowest first, whose dummy column is 1; null when none is."""
    expr = None
    for t in TIER_LABELS:
        hit = F.col(f"`{prefix}_{t}`") == 1
        expr = F.when(hit, F.lit(t)) if expr is None else expr.when(hit, F.lit(t))
    return expr


def tier_decode(snap: DataFrame) -> DataFrame:
    """Round trip of the tier through its dummies: one decoded tier per (loan_id, month)."""
    wide = tier_dummies(snap.select("loan_id", "month", "overdue_tier"))
    return wide.select("loan_id", "month", decode_tier().alias("decoded_tier"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (registered as views under their own
# names) that state what the views above return for label month 2021-01-01.
# The tests compare each view with its statement.


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


SNAPSHOTS_CTE = (
    "snap AS (SELECT DISTINCT ON (loan_id, month) loan_id, month, "
    + _nan_null("principal")
    + ", issue_ms, birth_ms, "
    + ", ".join(_nan_null(c) for c in ("principal_overdue", "interest_overdue"))
    + ", installments_overdue, days_overdue, "
    + ", ".join(_nan_null(c) for c in ("principal_paid", "wallet", "provision"))
    + ", beneficiary_type, business_sector, gender, governorate, overdue_tier FROM loan_snapshots)"
)

ACTIVE_HISTORY_CTE = (
    SNAPSHOTS_CTE
    + """,
hist AS (
  SELECT * FROM snap
  WHERE month < DATE '2021-01-01'
    AND month NOT IN (DATE '2019-09-01', DATE '2019-10-01', DATE '2019-11-01', DATE '2019-12-01')
    AND loan_id IN (SELECT loan_id FROM snap WHERE month = DATE '2020-12-01'))"""
)

ACTIVE_HISTORY_SQL = f"""
WITH {ACTIVE_HISTORY_CTE}
SELECT loan_id, month, DATE '2021-01-01' AS label_month, principal, issue_ms, birth_ms,
       principal_overdue, interest_overdue, installments_overdue, days_overdue, principal_paid,
       wallet, provision, beneficiary_type, business_sector, gender, governorate, overdue_tier
FROM hist
"""


def _first(c: str, alias: str | None = None) -> str:
    return f"arg_min({c}, month) FILTER (WHERE {c} IS NOT NULL) AS {alias or c}"


def _last(c: str, alias: str) -> str:
    return f"arg_max({c}, month) FILTER (WHERE {c} IS NOT NULL) AS {alias}"


LOAN_PROFILE_SQL = f"""
WITH {ACTIVE_HISTORY_CTE}
SELECT loan_id, DATE '2021-01-01' AS label_month,
       {_first('principal')}, {_first('beneficiary_type')}, {_first('business_sector')},
       {_first('gender')}, {_first('governorate')},
       {_last('principal_overdue', 'last_principal_overdue')},
       {_last('interest_overdue', 'last_interest_overdue')},
       {_last('wallet', 'last_wallet')}, {_last('provision', 'last_provision')},
       max(days_overdue) AS max_days_overdue, max(provision) AS max_provision
FROM hist GROUP BY loan_id
"""

TENURE_AND_AGE_CTE = f"""{ACTIVE_HISTORY_CTE},
firsts AS (SELECT loan_id, issue_ms AS first_issue_ms FROM (
  SELECT loan_id, issue_ms, row_number() OVER (PARTITION BY loan_id ORDER BY month) AS rn FROM hist) WHERE rn = 1),
births AS (SELECT loan_id, birth_ms FROM (
  SELECT loan_id, birth_ms, row_number() OVER (PARTITION BY loan_id ORDER BY issue_ms DESC, month ASC) AS rn
  FROM hist) WHERE rn = 1),
tenure AS (
  SELECT f.loan_id, DATE '2021-01-01' AS label_month, f.first_issue_ms,
         CAST(trunc((1609452000000 - f.first_issue_ms) / 2592000000.0) AS BIGINT) AS loan_tenure,
         CAST(trunc((1609452000000 - f.first_issue_ms) / 86400000.0) AS BIGINT) AS tenure_days,
         CAST(trunc((f.first_issue_ms - b.birth_ms) / 31104000000.0) AS BIGINT) AS age_at_issue
  FROM firsts f JOIN births b USING (loan_id))"""

TENURE_AND_AGE_SQL = f"""
WITH {TENURE_AND_AGE_CTE}
SELECT *, CAST(CASE WHEN loan_tenure <= 2 THEN 1 ELSE 0 END AS INTEGER) AS is_new FROM tenure
"""

TENURE_FILTER_SQL = f"""
WITH {TENURE_AND_AGE_CTE}
SELECT *, CAST(CASE WHEN loan_tenure <= 2 THEN 1 ELSE 0 END AS INTEGER) AS is_new FROM tenure
WHERE loan_tenure > 2
"""

MONTHS_SINCE_OVERDUE_SQL = f"""
WITH {ACTIVE_HISTORY_CTE}
SELECT loan_id, DATE '2021-01-01' AS label_month,
       CAST(COALESCE(datediff('month', max(month) FILTER (WHERE installments_overdue <> 0),
                              DATE '2021-01-01') - 1, 50) AS BIGINT) AS months_since_last_overdue
FROM hist GROUP BY loan_id
"""

NEVER_OVERDUE_SQL = f"""
WITH {ACTIVE_HISTORY_CTE},
l AS (SELECT loan_id, max(month) FILTER (WHERE installments_overdue <> 0) AS last_overdue FROM hist GROUP BY loan_id)
SELECT loan_id, DATE '2021-01-01' AS label_month,
       CAST(CASE WHEN last_overdue IS NULL THEN 999
                 ELSE datediff('month', last_overdue, DATE '2021-01-01') END AS BIGINT) AS months_since_last_overdue,
       CAST(CASE WHEN last_overdue IS NULL THEN 1 ELSE 0 END AS INTEGER) AS never_overdue
FROM l
"""

MONTHS_SINCE_PEAK_OVERDUE_SQL = f"""
WITH {ACTIVE_HISTORY_CTE},
loans AS (SELECT loan_id, max(days_overdue) AS hi, min(days_overdue) AS lo FROM hist GROUP BY loan_id),
peak AS (SELECT loan_id, month FROM (
  SELECT loan_id, month, row_number() OVER (PARTITION BY loan_id ORDER BY days_overdue DESC, month ASC) AS rn
  FROM hist WHERE days_overdue IS NOT NULL) WHERE rn = 1)
SELECT l.loan_id, DATE '2021-01-01' AS label_month,
       CAST(CASE WHEN l.hi IS NULL OR (l.hi = 0 AND l.lo = 0) THEN 50
                 ELSE datediff('month', p.month, DATE '2021-01-01') - 1 END AS BIGINT) AS months_since_last_max_days
FROM loans l LEFT JOIN peak p USING (loan_id)
"""

WALLET_RATIO_SQL = f"""
WITH {ACTIVE_HISTORY_CTE},
latest AS (SELECT loan_id, wallet, principal FROM (
  SELECT loan_id, wallet, principal, row_number() OVER (PARTITION BY loan_id ORDER BY month DESC) AS rn FROM hist)
  WHERE rn = 1)
SELECT loan_id, DATE '2021-01-01' AS label_month,
       CASE WHEN principal = 0 THEN NULL ELSE wallet / principal END AS wallet_ratio
FROM latest
"""

TIER_AT_CUTOFF_SQL = f"""
WITH {SNAPSHOTS_CTE}
SELECT loan_id, DATE '2021-01-01' AS label_month, overdue_tier FROM snap WHERE month = DATE '2020-12-01'
"""


def _change_sql(c: str) -> str:
    p, cur = f"p.{c}", f"COALESCE(c.{c}, p.{c})"
    return (
        f"CASE WHEN {p} IS NULL OR {cur} IS NULL OR ({p} = 0 AND {cur} = 0) THEN NULL "
        f"WHEN {p} = 0 THEN 1.0 ELSE CAST({cur} AS DOUBLE) / {p} - 1 END AS {c}_change"
    )


MONTH_OVER_MONTH_CHANGE_SQL = f"""
WITH {SNAPSHOTS_CTE},
c AS (SELECT * FROM snap WHERE month = DATE '2020-12-01'),
p AS (SELECT * FROM snap WHERE month = DATE '2020-11-01'),
ch AS (SELECT c.loan_id, {', '.join(_change_sql(m) for m in BALANCE_MEASURES)}
       FROM c LEFT JOIN p USING (loan_id))
SELECT loan_id, DATE '2021-01-01' AS label_month,
       {', '.join(f'COALESCE({m}_change, 0.0) AS {m}_change' for m in BALANCE_MEASURES)}
FROM ch WHERE NOT ({' AND '.join(f'{m}_change IS NULL' for m in BALANCE_MEASURES)})
"""

BALANCE_VOLATILITY_SQL = f"""
WITH {SNAPSHOTS_CTE},
r AS (SELECT * FROM snap WHERE month IN (DATE '2020-10-01', DATE '2020-11-01', DATE '2020-12-01')
      AND loan_id IN (SELECT loan_id FROM snap WHERE month = DATE '2020-12-01')),
s AS (SELECT loan_id, {', '.join(f'stddev_samp(CAST({m} AS DOUBLE)) AS {m}_std' for m in BALANCE_MEASURES)}
      FROM r GROUP BY loan_id)
SELECT loan_id, DATE '2021-01-01' AS label_month, {', '.join(f'{m}_std' for m in BALANCE_MEASURES)}
FROM s WHERE NOT ({' AND '.join(f'{m}_std IS NULL' for m in BALANCE_MEASURES)})
"""

COMPLETE_CASES_SQL = f"""
WITH {SNAPSHOTS_CTE}
SELECT * FROM snap
WHERE wallet IS NOT NULL AND provision IS NOT NULL AND days_overdue IS NOT NULL
  AND installments_overdue IS NOT NULL AND overdue_tier IS NOT NULL
"""

TIER_DECODE_SQL = f"""
WITH {SNAPSHOTS_CTE}
SELECT loan_id, month,
       CASE WHEN overdue_tier IN ({', '.join("'" + t + "'" for t in TIER_LABELS)}) THEN overdue_tier END AS decoded_tier
FROM snap
"""

MONTH_CALENDAR_SQL = """
WITH m AS (SELECT DISTINCT month AS label_month FROM loan_snapshots)
SELECT label_month,
       CAST(label_month - INTERVAL 1 MONTH AS DATE) AS m_minus_1,
       CAST(label_month - INTERVAL 3 MONTH AS DATE) AS m_minus_3,
       CAST(label_month - INTERVAL 4 MONTH AS DATE) AS m_minus_4,
       CAST(label_month + INTERVAL 1 MONTH AS DATE) AS m_plus_1,
       CAST(datediff('day', DATE '1970-01-01', label_month) AS BIGINT) * 86400000 - 7200000 AS label_start_ms,
       CAST(datediff('day', DATE '1970-01-01', CAST(label_month + INTERVAL 1 MONTH AS DATE)) AS BIGINT)
         * 86400000 - 7200000 AS label_end_ms
FROM m
"""
