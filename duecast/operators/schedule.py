"""Point-in-time features from the installment schedule and reschedule events.

`installment_stats` pairs each installment with every label month and computes,
in one grouped aggregate per (loan_id, label_month), everything the schedule
says about the loan at M: maturity, open balance, the next due date, the
state of installments due in the label month, and punctuality (early days) of
installments due before M. An installment counts as paid at M only when its
paid date is before M, so later payments never leak into features.

The feature functions take loans and the statistics to look them up in. Without
statistics, the loans carry them as columns already and keep all their columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecast.config import DEFAULT, POSTPONED, RESCHEDULED, BookConfig
from duecast.functions.calendar import add_months, as_months, explode_months
from duecast.functions.keyed import KEY, brought_together, derive


def _month() -> Column:
    return F.col("label_month")


def _next_month() -> Column:
    return F.add_months(F.col("label_month"), 1)


def _paid_before(bound: Column) -> Column:
    return F.col("paid_date").isNotNull() & (F.col("paid_date") < bound)


def installment_stats(inst: DataFrame, months) -> DataFrame:
    """Per (loan_id, label_month) for every loan with installments, the schedule at M."""
    months = as_months(months)
    rows = explode_months(inst, months)
    due = F.col("due_date")
    before = due < _month()
    paid = _paid_before(_month())
    early = F.when(before & paid, F.datediff(due, F.col("paid_date")).cast("double"))
    recent = before & (due >= F.add_months(_month(), -4))
    early_recent = F.when(recent & paid, F.datediff(due, F.col("paid_date")).cast("double"))
    in_window = (due >= _month()) & (due < _next_month())
    last_slot = (due >= F.add_months(_month(), -1)) & before
    return rows.groupBy(*KEY).agg(
        F.max((due >= _month()).cast("int")).alias("has_due_from_m"),
        F.max((~paid).cast("int")).alias("has_open_at_m"),
        F.max(F.when(paid, F.col("paid_date"))).alias("last_payment_date"),
        F.min(F.when(in_window, due)).alias("next_due_date"),
        F.count_if(in_window).alias("due_in_window"),
        F.count_if(in_window & ~_paid_before(_next_month())).alias("unpaid_in_window"),
        F.count_if(before).alias("due_before_m"),
        F.count_if(before & F.col("part_paid")).alias("ppinsts_month"),
        F.count_if(before & (~paid | (F.col("paid_date") > due))).alias("previous_defaults"),
        F.count_if(before & paid & (F.col("paid_date") == due)).alias("previous_paid_intime"),
        F.count_if(before & paid & (F.col("paid_date") < due)).alias("earlyinst_month"),
        F.avg(early).alias("avg_early_days_month"),
        F.avg(early_recent).alias("avg_early_days_3m_month"),
        F.max_by(
            early, F.when(last_slot, F.struct(due, F.col("installment_id")))
        ).alias("last_early_days_month"),
        F.stddev_samp(early).alias("std_early_days_month"),
        F.stddev_samp(early_recent).alias("std_early_days_3m_month"),
    )


def maturity_flag(active: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """is_mature = 0 when the loan has an installment due on or after M, else 1."""
    return derive(active, stats, {"is_mature": F.when(F.col("has_due_from_m") == 1, 0).otherwise(1)})


def open_loans(active: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Active loans with an installment not paid before M, and their latest paid date."""
    if stats is None:
        return active.where(F.col("has_open_at_m") == 1)
    open_ = stats.where(F.col("has_open_at_m") == 1).select(*KEY, "last_payment_date")
    return active.join(open_, KEY, "inner")


def days_to_next_installment(active: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Days from M to the first due date in [M, M+1); -1 with a missing flag when none."""
    days = F.datediff(F.col("next_due_date"), _month()).cast("long")
    return derive(active, stats, {
        "days_till_next_inst": F.coalesce(days, F.lit(-1).cast("long")),
        "days_till_next_inst_isna": F.col("next_due_date").isNull().cast("int"),
    })


EARLY_STATS_COLUMNS = [
    "ppinsts_month",
    "previous_defaults",
    "previous_paid_intime",
    "earlyinst_month",
    "avg_early_days_month",
    "avg_early_days_3m_month",
    "last_early_days_month",
    "std_early_days_month",
    "std_early_days_3m_month",
]


def _with_early_stats(loans: DataFrame) -> DataFrame:
    """Loans that carry their statistics, with null punctuality where nothing was due before M."""
    return loans.withColumns({c: F.when(F.col("due_before_m") > 0, F.col(c)) for c in EARLY_STATS_COLUMNS})


def early_payment_stats(active: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Punctuality of installments due before M, for active loans with any.

    Without `stats`, loans without any stay, and have nulls.
    """
    if stats is None:
        return _with_early_stats(active)
    s = stats.where(F.col("due_before_m") > 0).select(*KEY, *EARLY_STATS_COLUMNS)
    return active.join(s, KEY, "inner")


EARLY_FLAGS = [
    ("avg_early_days_month", "avg_early_days_isna_month"),
    ("avg_early_days_3m_month", "avg_early_days_3m_isna_month"),
    ("last_early_days_month", "last_early_days_isna_month"),
    ("std_early_days_month", "std_early_days_isna_month"),
    ("std_early_days_3m_month", "std_early_days_3m_isna_month"),
]


def impute_early_days(rows: DataFrame, complete: bool = True) -> DataFrame:
    """Missing flags and fills of the punctuality statistics, in their fixed order.

    `rows` holds a population with is_mature and the statistics (null where a
    loan has none). Each step sees the previous one: loans without counts are
    dropped; five missing flags are recorded; a missing three-month mean takes
    twice the smallest mean among loans of the same label month and maturity;
    a missing last value takes that (filled) mean minus 30; missing deviations
    become -1; loans still null anywhere are dropped. Without `complete`, no loan is
    dropped: missing counts become 0, and what no step can fill stays null.
    """
    counts = ["ppinsts_month", "earlyinst_month"]
    out = rows.na.drop(how="any", subset=counts) if complete else rows.fillna(0, subset=counts)
    out = out.select("*", *[F.col(c).isNull().cast("int").alias(flag) for c, flag in EARLY_FLAGS])
    # One row per (label month, maturity): at most two per month, so broadcasting is bounded.
    group_min = out.groupBy("label_month", "is_mature").agg(
        (F.min("avg_early_days_3m_month") * 2).alias("_fill_3m")
    )
    out = out.join(F.broadcast(group_min), ["label_month", "is_mature"], "left")
    filled_3m = F.coalesce(F.col("avg_early_days_3m_month"), F.col("_fill_3m"))
    out = out.withColumn("avg_early_days_3m_month", filled_3m).drop("_fill_3m")
    out = out.withColumn(
        "last_early_days_month",
        F.coalesce(F.col("last_early_days_month"), F.col("avg_early_days_3m_month") - 30),
    )
    out = out.fillna(-1.0, subset=["std_early_days_month", "std_early_days_3m_month"])
    return out


EARLY_FEATURE_COLUMNS = (
    ["loan_id", "label_month", "is_mature"]
    + EARLY_STATS_COLUMNS
    + [flag for _, flag in EARLY_FLAGS]
)


def early_payment_features(population: DataFrame, stats: DataFrame | None = None, complete: bool = True) -> DataFrame:
    """Punctuality features of a population (keys plus is_mature), filled; with `complete`, only full rows."""
    if stats is None:
        out = impute_early_days(_with_early_stats(population), complete)
    else:
        s = stats.where(F.col("due_before_m") > 0).select(*KEY, *EARLY_STATS_COLUMNS)
        out = impute_early_days(population.join(s, KEY, "left"), complete).select(*EARLY_FEATURE_COLUMNS)
    return out.na.drop(how="any", subset=EARLY_FEATURE_COLUMNS) if complete else out


# ---------------------------------------------------------------- reschedule events


def event_stats(events: DataFrame, months) -> DataFrame:
    """Per (loan_id, label_month): reschedule and postponement history before M,
    and whether the loan was rescheduled during the label month itself."""
    months = as_months(months)
    # A loan's events are brought together before they are paired with months, which makes many more rows of them.
    rows = brought_together(events.where(F.col("event_date") < F.lit(add_months(months[-1], 1))), "loan_id")
    rows = explode_months(rows, months, lambda m: F.col("event_date") < F.add_months(m, 1))
    before = F.col("event_date") < _month()
    resched = F.col("kind") == RESCHEDULED
    postp = F.col("kind") == POSTPONED
    # Counting several columns' distinct values would copy and shuffle each row for every column; a loan has few.
    distinct = lambda when, c: F.size(F.collect_set(F.when(when, F.col(c)))).cast("long")
    return rows.groupBy(*KEY).agg(
        distinct(before & resched, "installment_id").alias("rescheduled_insts"),
        distinct(before & postp, "installment_id").alias("postponed_insts"),
        distinct(before & resched, "event_date").alias("rescheduled_times"),
        F.max(F.when(before & resched, F.col("event_date"))).alias("last_rescheduled_date"),
        F.max(F.when(before & postp, F.col("event_date"))).alias("last_postponed_date"),
        F.max((~before & resched).cast("int")).alias("rescheduled_in_window"),
    )


def reschedule_features(active: DataFrame, ev_stats: DataFrame | None = None, cfg: BookConfig = DEFAULT) -> DataFrame:
    """Counts of rescheduled and postponed installments before M and days since the latest of each."""
    default = F.lit(cfg.missing_event_date)

    def days_since(c: str) -> Column:
        return F.datediff(_month(), F.coalesce(F.col(c), default)).cast("long")

    zero = F.lit(0).cast("long")
    return derive(active, ev_stats, {
        "rescheduled_insts": F.coalesce("rescheduled_insts", zero),
        "postponed_insts": F.coalesce("postponed_insts", zero),
        "rescheduled_times": F.coalesce("rescheduled_times", zero),
        "days_since_last_rescheduled": days_since("last_rescheduled_date"),
        "days_since_last_postponed": days_since("last_postponed_date"),
    })


def _window_installment_flags(inst: DataFrame, events: DataFrame, months) -> DataFrame:
    """Installments due in [M, M+1) with flags for reschedules and postponements dated before M."""
    months = as_months(months)
    lo, hi = months[0], add_months(months[-1], 1)
    due = inst.where((F.col("due_date") >= F.lit(lo)) & (F.col("due_date") < F.lit(hi)))
    due = explode_months(
        due, months, lambda m: (F.col("due_date") >= m) & (F.col("due_date") < F.add_months(m, 1))
    )
    ev = events.where(F.col("event_date") < F.lit(months[-1]))
    ev = explode_months(ev, months, lambda m: F.col("event_date") < m)
    flags = ev.groupBy("installment_id", "label_month").agg(
        F.max((F.col("kind") == RESCHEDULED).cast("int")).alias("is_rescheduled_inst"),
        F.max((F.col("kind") == POSTPONED).cast("int")).alias("is_postponed_inst"),
    )
    # Moved installments grow with the book, though their few columns look small enough to be sent to every task.
    return due.join(flags.hint("merge"), ["installment_id", "label_month"], "left")


def moved_installments(inst: DataFrame, events: DataFrame, months) -> DataFrame:
    """Per loan with an installment due in the label month, whether one was rescheduled or postponed before M."""
    return _window_installment_flags(inst, events, months).groupBy(*KEY).agg(
        F.max("is_rescheduled_inst").alias("is_rescheduled_inst"),
        F.max("is_postponed_inst").alias("is_postponed_inst"),
    )


def next_installment_status(active: DataFrame, inst: DataFrame | None = None, events: DataFrame | None = None, months=None) -> DataFrame:
    """Flags for an installment due in the label month that was rescheduled or postponed before M."""
    per_loan = None if inst is None else moved_installments(inst, events, months)
    return derive(active, per_loan, {c: F.coalesce(c, F.lit(0)) for c in ("is_rescheduled_inst", "is_postponed_inst")})


def reschedule_conflicts(active: DataFrame, inst: DataFrame, events: DataFrame, months) -> DataFrame:
    """Installments due in the label month carrying both a reschedule and a postponement."""
    flagged = _window_installment_flags(inst, events, months)
    both = flagged.where((F.col("is_rescheduled_inst") == 1) & (F.col("is_postponed_inst") == 1))
    both = both.join(active, KEY, "left_semi")
    return both.select("installment_id", "loan_id", "n", "due_date", "label_month")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables for label month 2021-01-01.

SCHEDULE_CTE = """inst AS (SELECT DISTINCT ON (installment_id) * FROM installments),
active AS (SELECT DISTINCT loan_id FROM loan_snapshots WHERE month = DATE '2020-12-01')"""

MATURITY_FLAG_SQL = f"""
WITH {SCHEDULE_CTE},
later AS (SELECT DISTINCT loan_id FROM inst WHERE due_date >= DATE '2021-01-01')
SELECT a.loan_id, DATE '2021-01-01' AS label_month,
       CAST(CASE WHEN l.loan_id IS NULL THEN 1 ELSE 0 END AS INTEGER) AS is_mature
FROM active a LEFT JOIN later l USING (loan_id)
"""

OPEN_LOANS_SQL = f"""
WITH {SCHEDULE_CTE}
SELECT a.loan_id, DATE '2021-01-01' AS label_month,
       max(i.paid_date) FILTER (WHERE i.paid_date < DATE '2021-01-01') AS last_payment_date
FROM active a JOIN inst i USING (loan_id)
GROUP BY a.loan_id
HAVING count(*) FILTER (WHERE i.paid_date IS NULL OR i.paid_date >= DATE '2021-01-01') > 0
"""

DAYS_TO_NEXT_INSTALLMENT_SQL = f"""
WITH {SCHEDULE_CTE},
nxt AS (SELECT loan_id, min(due_date) AS d FROM inst
        WHERE due_date >= DATE '2021-01-01' AND due_date < DATE '2021-02-01' GROUP BY loan_id)
SELECT a.loan_id, DATE '2021-01-01' AS label_month,
       CAST(COALESCE(datediff('day', DATE '2021-01-01', n.d), -1) AS BIGINT) AS days_till_next_inst,
       CAST(CASE WHEN n.d IS NULL THEN 1 ELSE 0 END AS INTEGER) AS days_till_next_inst_isna
FROM active a LEFT JOIN nxt n USING (loan_id)
"""

EARLY_PAYMENT_STATS_CTE = f"""{SCHEDULE_CTE},
d AS (SELECT i.*, (i.paid_date IS NOT NULL AND i.paid_date < DATE '2021-01-01') AS paid,
             CASE WHEN i.paid_date < DATE '2021-01-01'
                  THEN CAST(datediff('day', i.paid_date, i.due_date) AS DOUBLE) END AS early
      FROM inst i WHERE i.due_date < DATE '2021-01-01' AND i.loan_id IN (SELECT loan_id FROM active)),
lastrow AS (SELECT loan_id, early AS last_early_days_month FROM (
  SELECT loan_id, early, row_number() OVER (PARTITION BY loan_id ORDER BY due_date DESC, installment_id DESC) AS rn
  FROM d WHERE due_date >= DATE '2020-12-01') WHERE rn = 1),
agg AS (SELECT loan_id,
  count(*) FILTER (WHERE part_paid) AS ppinsts_month,
  count(*) FILTER (WHERE NOT paid OR paid_date > due_date) AS previous_defaults,
  count(*) FILTER (WHERE paid AND paid_date = due_date) AS previous_paid_intime,
  count(*) FILTER (WHERE paid AND paid_date < due_date) AS earlyinst_month,
  avg(early) AS avg_early_days_month,
  avg(early) FILTER (WHERE due_date >= DATE '2020-09-01') AS avg_early_days_3m_month,
  stddev_samp(early) AS std_early_days_month,
  stddev_samp(early) FILTER (WHERE due_date >= DATE '2020-09-01') AS std_early_days_3m_month
  FROM d GROUP BY loan_id),
stats AS (SELECT agg.loan_id, DATE '2021-01-01' AS label_month, ppinsts_month, previous_defaults,
  previous_paid_intime, earlyinst_month, avg_early_days_month, avg_early_days_3m_month,
  l.last_early_days_month, std_early_days_month, std_early_days_3m_month
  FROM agg LEFT JOIN lastrow l USING (loan_id))"""

EARLY_PAYMENT_STATS_SQL = f"""
WITH {EARLY_PAYMENT_STATS_CTE}
SELECT * FROM stats
"""


def _early_features_sql() -> str:
    from duecast.operators.history import TENURE_AND_AGE_CTE

    return f"""
WITH {TENURE_AND_AGE_CTE},
{EARLY_PAYMENT_STATS_CTE},
later AS (SELECT DISTINCT loan_id FROM inst WHERE due_date >= DATE '2021-01-01'),
pop AS (SELECT t.loan_id, CAST(CASE WHEN l.loan_id IS NULL THEN 1 ELSE 0 END AS INTEGER) AS is_mature
        FROM tenure t LEFT JOIN later l USING (loan_id) WHERE t.loan_tenure > 1),
s1 AS (SELECT p.loan_id, DATE '2021-01-01' AS label_month, p.is_mature, s.ppinsts_month, s.previous_defaults,
              s.previous_paid_intime, s.earlyinst_month, s.avg_early_days_month, s.avg_early_days_3m_month,
              s.last_early_days_month, s.std_early_days_month, s.std_early_days_3m_month
       FROM pop p LEFT JOIN stats s USING (loan_id)
       WHERE s.ppinsts_month IS NOT NULL AND s.earlyinst_month IS NOT NULL),
s2 AS (SELECT *,
  CAST(avg_early_days_month IS NULL AS INTEGER) AS avg_early_days_isna_month,
  CAST(avg_early_days_3m_month IS NULL AS INTEGER) AS avg_early_days_3m_isna_month,
  CAST(last_early_days_month IS NULL AS INTEGER) AS last_early_days_isna_month,
  CAST(std_early_days_month IS NULL AS INTEGER) AS std_early_days_isna_month,
  CAST(std_early_days_3m_month IS NULL AS INTEGER) AS std_early_days_3m_isna_month FROM s1),
g AS (SELECT is_mature, 2 * min(avg_early_days_3m_month) AS fill FROM s2 GROUP BY is_mature),
s3 AS (SELECT s2.* REPLACE (COALESCE(s2.avg_early_days_3m_month, g.fill) AS avg_early_days_3m_month)
       FROM s2 LEFT JOIN g USING (is_mature)),
s5 AS (SELECT * REPLACE (
         COALESCE(last_early_days_month, avg_early_days_3m_month - 30) AS last_early_days_month,
         COALESCE(std_early_days_month, -1.0) AS std_early_days_month,
         COALESCE(std_early_days_3m_month, -1.0) AS std_early_days_3m_month) FROM s3)
SELECT loan_id, label_month, is_mature, ppinsts_month, previous_defaults, previous_paid_intime, earlyinst_month,
       avg_early_days_month, avg_early_days_3m_month, last_early_days_month, std_early_days_month,
       std_early_days_3m_month, avg_early_days_isna_month, avg_early_days_3m_isna_month,
       last_early_days_isna_month, std_early_days_isna_month, std_early_days_3m_isna_month
FROM s5
WHERE avg_early_days_month IS NOT NULL AND avg_early_days_3m_month IS NOT NULL
  AND last_early_days_month IS NOT NULL
"""


EARLY_PAYMENT_FEATURES_SQL = _early_features_sql()

RESCHEDULE_FEATURES_SQL = f"""
WITH {SCHEDULE_CTE},
e AS (SELECT * FROM reschedule_events WHERE event_date < DATE '2021-01-01')
SELECT a.loan_id, DATE '2021-01-01' AS label_month,
  count(DISTINCT e.installment_id) FILTER (WHERE e.kind = 'rescheduled') AS rescheduled_insts,
  count(DISTINCT e.installment_id) FILTER (WHERE e.kind = 'postponed') AS postponed_insts,
  count(DISTINCT e.event_date) FILTER (WHERE e.kind = 'rescheduled') AS rescheduled_times,
  datediff('day', COALESCE(max(e.event_date) FILTER (WHERE e.kind = 'rescheduled'), DATE '2018-01-01'),
           DATE '2021-01-01') AS days_since_last_rescheduled,
  datediff('day', COALESCE(max(e.event_date) FILTER (WHERE e.kind = 'postponed'), DATE '2018-01-01'),
           DATE '2021-01-01') AS days_since_last_postponed
FROM active a LEFT JOIN e USING (loan_id)
GROUP BY a.loan_id
"""

WINDOW_FLAGS_CTE = f"""{SCHEDULE_CTE},
w AS (SELECT * FROM inst WHERE due_date >= DATE '2021-01-01' AND due_date < DATE '2021-02-01'
      AND loan_id IN (SELECT loan_id FROM active)),
f AS (SELECT w.installment_id, w.loan_id, w.n, w.due_date,
             max(CASE WHEN e.kind = 'rescheduled' THEN 1 ELSE 0 END) AS r,
             max(CASE WHEN e.kind = 'postponed' THEN 1 ELSE 0 END) AS p
      FROM w JOIN reschedule_events e ON e.installment_id = w.installment_id AND e.event_date < DATE '2021-01-01'
      GROUP BY ALL)"""

NEXT_INSTALLMENT_STATUS_SQL = f"""
WITH {WINDOW_FLAGS_CTE}
SELECT a.loan_id, DATE '2021-01-01' AS label_month,
       CAST(COALESCE(max(f.r), 0) AS INTEGER) AS is_rescheduled_inst,
       CAST(COALESCE(max(f.p), 0) AS INTEGER) AS is_postponed_inst
FROM active a LEFT JOIN f USING (loan_id) GROUP BY a.loan_id
"""

RESCHEDULE_CONFLICTS_SQL = f"""
WITH {WINDOW_FLAGS_CTE}
SELECT installment_id, loan_id, n, due_date, DATE '2021-01-01' AS label_month FROM f WHERE r = 1 AND p = 1
"""
