"""Training and scoring rows: every point-in-time feature of a loan for a label month.

`feature_rows` chains the feature operators in a fixed order, because two
steps take statistics from the rows that survive up to them: the early-days
fill uses the smallest three-month mean among the current population, and the
payment-gap fill uses its mean gap. All statistics of a loan come in one row, so
each step adds columns or leaves out rows, and none joins large frames.

`training_set` writes one Parquet partition per label month and skips months
already written, so a stopped build resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.functions.calendar import as_months, label_months
from duecast.operators import history, labels, ledger, schedule
from duecast.operators.segments import segment_of
from duecast.plans.features import Features
from duecast.session import read_table
from duecast.sources.tables import Book

KEY = ["loan_id", "label_month"]

SNAPSHOT_FEATURES = [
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
    "loan_tenure",
    "tenure_days",
    "age_at_issue",
    "is_new",
    "months_since_last_max_days",
    "wallet_ratio",
]


def feature_rows(f: Features, labelled: bool = True, min_tenure: int | None = 2) -> DataFrame:
    """Feature rows of every eligible loan of `f`'s label months.

    With `labelled`, the population is the loans with a missed-installment
    label, and `label` is a column; otherwise it is the loans to score: those
    with an installment due in the month or with overdue principal. Loans
    under `min_tenure` (30-day months) are left out when it is given.
    """
    cfg = f.cfg
    rows = history.never_overdue(f.loan_rows, cfg, whole=True).where("never_overdue is not null and product_id is not null")
    if min_tenure is not None:
        rows = rows.where(F.col("loan_tenure") > min_tenure)
    rows = schedule.maturity_flag(rows)
    rows = labels.label_attach(rows) if labelled else labels.scoring_population(rows)
    rows = schedule.open_loans(rows)
    rows = schedule.reschedule_features(rows, cfg=cfg)
    # New loans, and loans that have paid nothing yet, teach the models little, but must be scored.
    if labelled:
        rows = rows.where(F.col("loan_tenure") > cfg.early_days_min_tenure)
    rows = schedule.early_payment_features(rows, complete=labelled)
    rows = schedule.next_installment_status(rows)
    rows = schedule.days_to_next_installment(rows)
    rows = ledger.payment_history_pivot(rows)
    rows = ledger.payment_cadence(rows, cfg=cfg)
    return rows.select(
        *KEY,
        *SNAPSHOT_FEATURES,
        "months_since_last_overdue",
        "never_overdue",
        "product_id",
        "is_mature",
        *(["label"] if labelled else []),
        "rescheduled_insts",
        "postponed_insts",
        "rescheduled_times",
        "days_since_last_rescheduled",
        "days_since_last_postponed",
        *[c for c in schedule.EARLY_FEATURE_COLUMNS if c not in (*KEY, "is_mature")],
        "is_rescheduled_inst",
        "is_postponed_inst",
        "overdue_tier",
        "days_till_next_inst",
        "days_till_next_inst_isna",
        *ledger.PIVOT_COLUMNS,
        *ledger.CADENCE_COLUMNS,
        segment_of().alias("segment"),
    )


def training_month(book: Book, month, min_tenure: int | None = 2) -> DataFrame:
    """Labelled feature rows for one label month (or several, in one plan)."""
    return feature_rows(Features(book, as_months(month), checkpoint=True), labelled=True, min_tenure=min_tenure)


def month_path(out: str, month) -> str:
    return f"{out.rstrip('/')}/label_month={as_months(month)[0].isoformat()}"


def training_set(
    spark: SparkSession, book: Book, first, count: int, out: str, months_per_job: int | None = None
) -> DataFrame:
    """Build the labelled rows of `count` label months from `first`, one partition per month.

    Months whose partition is already written are skipped, so a rerun after a
    stop only builds the missing ones. The missing months are built together in
    one plan (each input read once) unless `months_per_job` splits them into
    several jobs; each job commits its partitions atomically with dynamic
    partition overwrite, so a month is either whole or absent.
    """
    months = label_months(first, count)
    missing = [m for m in months if read_table(spark, month_path(out, m)) is None]
    step = months_per_job or max(len(missing), 1)
    for i in range(0, len(missing), step):
        rows = training_month(book, missing[i : i + step])
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("label_month")
            .parquet(out)
        )
    stored = spark.read.parquet(out)
    wanted = [m.isoformat() for m in months]
    return stored.where(F.col("label_month").cast("string").isin(wanted))
