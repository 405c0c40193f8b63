"""Runnable jobs: one function per query, each taking (spark, folder).

`folder` holds the loan-book tables as `<table>.parquet`. Each job reads what
it needs, applies the operators with their default parameters (label month
2021-01-01, scoring month 2021-04-01, three training months) and returns a
lazy DataFrame. Jobs that write tables put them under the session's
checkpoint directory (see `duecast.session.work_dir`).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.config import DEFAULT, DEFAULT_LABEL_MONTH, DEFAULT_SCORING_MONTH
from duecast.functions.calendar import add_months, as_months, label_months, month_calendar as _calendar
from duecast.config import CATEGORICAL_COLUMNS, CORRELATION_MEASURES, PAYMENT_TYPE
from duecast.operators import (
    arrears,
    correlation,
    drift,
    encoding,
    evaluation,
    history,
    labels,
    ledger,
    monitoring,
    reconciliation,
    sampling,
    schedule,
    segments,
)
from duecast.plans.features import Features
from duecast.sources.tables import Book

TRAINING_MONTHS = label_months(DEFAULT_LABEL_MONTH, 3)


def _features(spark: SparkSession, folder: str, months=DEFAULT_LABEL_MONTH) -> Features:
    return Features(Book.from_folder(spark, folder), months)


# ---------------------------------------------------------------- snapshot features


def active_history(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot history before 2021-01 of the loans with a December 2020 snapshot, without the excluded months."""
    f = _features(spark, folder)
    return history.active_history(f.snap, f.months, f.cfg)


def loan_profile(spark: SparkSession, folder: str) -> DataFrame:
    """First and last known balances and attributes, and peaks of days overdue and provision, per active loan."""
    return _features(spark, folder).profile


def tenure_and_age(spark: SparkSession, folder: str) -> DataFrame:
    """Tenure at the label month (30-day months and days) and age at issue (360-day years) per active loan."""
    return _features(spark, folder).tenure


def tenure_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Active loans past the training minimum tenure of two 30-day months."""
    f = _features(spark, folder)
    return history.tenure_filter(f.tenure, f.cfg.training_min_tenure)


def months_since_overdue(spark: SparkSession, folder: str) -> DataFrame:
    """Months from the latest snapshot with overdue installments to the label month, minus one; 50 if never."""
    return history.months_since_overdue(_features(spark, folder).stats)


def never_overdue(spark: SparkSession, folder: str) -> DataFrame:
    """Months since the latest overdue snapshot, with a never-overdue flag and 999 for those loans."""
    return history.never_overdue(_features(spark, folder).stats)


def months_since_peak_overdue(spark: SparkSession, folder: str) -> DataFrame:
    """Months from the snapshot of peak days overdue (earliest on ties) to the label month, minus one."""
    return history.months_since_peak_overdue(_features(spark, folder).stats)


def wallet_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Wallet over principal on each active loan's latest snapshot before the label month."""
    return history.wallet_ratio(_features(spark, folder).stats)


def tier_at_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Overdue tier of each active loan on its snapshot of the month before the label month."""
    return _features(spark, folder).tier


def month_over_month_change(spark: SparkSession, folder: str) -> DataFrame:
    """Relative change of the seven balance measures between the two months before the label month."""
    f = _features(spark, folder)
    return history.month_over_month_change(f.snap, f.months)


def balance_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Sample standard deviation of the seven balance measures over the three months before the label month."""
    f = _features(spark, folder)
    return history.balance_volatility(f.snap, f.months)


def complete_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots not null in any of wallet, provision, days and installments overdue and tier."""
    return history.complete_cases(Book.from_folder(spark, folder).snapshots())


def tier_decode(spark: SparkSession, folder: str) -> DataFrame:
    """The overdue tier recovered from its seven dummy columns, first match winning."""
    return history.tier_decode(Book.from_folder(spark, folder).snapshots(("overdue_tier",)))


def month_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Window bounds of every panel month used as a label month, as dates and local-midnight epoch ms."""
    snap = Book.from_folder(spark, folder).raw("loan_snapshots")
    months = snap.select(F.col("month").alias("label_month")).distinct()
    return _calendar(months, DEFAULT.offset_ms)


# ---------------------------------------------------------------- schedule features


def maturity_flag(spark: SparkSession, folder: str) -> DataFrame:
    """is_mature for each active loan: no installment due on or after the label month."""
    f = _features(spark, folder)
    return schedule.maturity_flag(f.active, f.dues())


def open_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Active loans with an installment still unpaid at the label month, with their latest paid date."""
    f = _features(spark, folder)
    return schedule.open_loans(f.active, f.inst_stats)


def days_to_next_installment(spark: SparkSession, folder: str) -> DataFrame:
    """Days from the label month's start to the first installment due in it, with a missing flag."""
    f = _features(spark, folder)
    return schedule.days_to_next_installment(f.active, f.dues(add_months(f.months[-1], 1)))


def early_payment_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Punctuality of installments due before the label month: outcome counts, mean, spread and latest early days."""
    f = _features(spark, folder)
    return schedule.early_payment_stats(f.active, f.inst_stats)


def early_payment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Punctuality features after the fixed-order drops, missing flags and group fills."""
    return _features(spark, folder).early_features


def reschedule_features(spark: SparkSession, folder: str) -> DataFrame:
    """Reschedule and postponement counts before the label month and days since the latest of each."""
    f = _features(spark, folder)
    return schedule.reschedule_features(f.active, f.ev_stats, f.cfg)


def next_installment_status(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the installment due in the label month was rescheduled or postponed beforehand."""
    f = _features(spark, folder)
    return schedule.next_installment_status(f.active, f.inst, f.events, f.months)


def reschedule_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Installments due in the label month that carry both a reschedule and a postponement."""
    f = _features(spark, folder)
    return schedule.reschedule_conflicts(f.active, f.inst, f.events, f.months)


def delinquency_episodes(spark: SparkSession, folder: str, as_of=date(2021, 4, 8)) -> DataFrame:
    """Every spell in which a loan was in arrears, with its length, depth and end."""
    return arrears.delinquency_episodes(Book.from_folder(spark, folder).raw("installments"), as_of)


# ---------------------------------------------------------------- ledger features


def monthly_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Amount paid, payments and distinct installments paid per loan and value month, over all history."""
    return ledger.monthly_payments(Book.from_folder(spark, folder).payments())


def payment_history_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Amount and installments paid in each of the three months before the label month, with flags and totals."""
    f = _features(spark, folder)
    return ledger.payment_history_pivot(f.active, f.monthly, f.months)


def payment_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Mean days between payments overall and recently, and months since the last payment, with fills."""
    f = _features(spark, folder)
    return ledger.payment_cadence(f.active, f.gaps, f.cfg)


def last_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Days since each active loan's latest transaction before the label month, and its type."""
    f = _features(spark, folder)
    txns = f.book.transactions(columns=("loan_id", "txn_ts"))
    return ledger.last_activity(f.active, txns, f.months)


def ledger_window_read(spark: SparkSession, folder: str, start=date(2020, 9, 1), end=date(2021, 2, 1)) -> DataFrame:
    """Ledger rows whose value instant lies in [local midnight of start, local midnight of end)."""
    book = Book.from_folder(spark, folder)
    rows = ledger.ledger_window(book.raw("loan_transactions"), start, end, book.cfg)
    return rows.dropDuplicates(["txn_id"])


# ---------------------------------------------------------------- labels and populations


def eligible_products(spark: SparkSession, folder: str) -> DataFrame:
    """Loans on non-seasonal products."""
    book = Book.from_folder(spark, folder)
    return labels.eligible_products(book.loans(), book.products())


def payment_label(spark: SparkSession, folder: str) -> DataFrame:
    """Missed-installment label from installments due in the label month and payments made in it."""
    return _features(spark, folder).payment_label


def label_attach(spark: SparkSession, folder: str) -> DataFrame:
    """Label of every active loan, filled from overdue principal where no label source exists."""
    return _features(spark, folder).label_attach


def stacked_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Attached labels of 2021-01 to 2021-03, one row per loan and label month."""
    return _features(spark, folder, TRAINING_MONTHS).label_attach


def scoring_population(spark: SparkSession, folder: str) -> DataFrame:
    """Loans to score in 2021-04: an installment due in the month or overdue principal."""
    f = _features(spark, folder, DEFAULT_SCORING_MONTH)
    return labels.scoring_population(f.active, f.inst_stats, f.profile)


# ---------------------------------------------------------------- reports and data checks


def tier_counts_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots per month and overdue tier."""
    return monitoring.tier_counts_by_month(Book.from_folder(spark, folder).snapshots(("overdue_tier",)))


def tier_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Loans moving from each tier to each tier between consecutive months (roll rates)."""
    return monitoring.tier_migration(Book.from_folder(spark, folder).snapshots(("overdue_tier",)))


def provision_by_tier_month(spark: SparkSession, folder: str) -> DataFrame:
    """Loans, wallet, provision and provision rate per month and tier."""
    return monitoring.provision_by_tier_month(
        Book.from_folder(spark, folder).snapshots(("overdue_tier", "wallet", "provision"))
    )


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per column and table-wide row, null, loan and latest-month figures of the snapshot panel."""
    return monitoring.table_profile(Book.from_folder(spark, folder).raw("loan_snapshots"))


def approx_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and approximate distinct loans per snapshot month."""
    return monitoring.approx_table_profile(Book.from_folder(spark, folder).raw("loan_snapshots"))


def missed_share_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled loans and missed share of January 2021 by December 2020 tier."""
    f = _features(spark, folder)
    return monitoring.missed_share_by_tier(f.label_attach, f.tier)


def label_source_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Label against whether a payment was recorded in the label month."""
    return monitoring.label_source_agreement(_features(spark, folder).payment_label)


def segment_label_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled loans and missed share per label month and risk segment."""
    f = _features(spark, folder, TRAINING_MONTHS)
    return monitoring.segment_label_summary(f.label_attach, f.segments)


def population_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Loans left after each population step of the label month."""
    f = _features(spark, folder)
    stages = {
        "tenure": history.tenure_filter(f.tenure, f.cfg.training_min_tenure),
        "eligible": f.eligible,
        "labelled": f.label_attach,
        "open": schedule.open_loans(f.active, f.inst_stats),
        "early_days": f.early_features,
    }
    return monitoring.population_funnel(f.active, stages)


def baseline_predictions(f: Features) -> DataFrame:
    """Labelled loans with the stand-in prediction: missed when above seven days overdue at M-1."""
    low = F.coalesce(F.col("overdue_tier").isin(["(-1, 0]", "(0, 7]"]), F.lit(False))
    return f.label_attach.join(f.tier, ["loan_id", "label_month"], "left").withColumn(
        "prediction", F.when(low, 0).otherwise(1)
    )


def baseline_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion matrix of the label against 'missed when above seven days overdue'."""
    return evaluation.confusion_matrix(baseline_predictions(_features(spark, folder)))


def baseline_classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall, F1 and support of the seven-days-overdue stand-in prediction."""
    return evaluation.classification_report(baseline_predictions(_features(spark, folder)))


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Installments whose paid date and ledger payments disagree, with the kind of disagreement."""
    book = Book.from_folder(spark, folder)
    txns = book.transactions((PAYMENT_TYPE, reconciliation.REVERSAL_TYPE), ("installment_id", "amount", "txn_ts"))
    return reconciliation.payment_reconciliation(book.installments(), txns)


def late_posting_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Per label month, how many active loans have payment features that changed after the cutoff."""
    book = Book.from_folder(spark, folder)
    payments = book.transactions((PAYMENT_TYPE,), ("loan_id", "amount", "txn_ts", "posted_ts"))
    return reconciliation.late_posting_skew(book.raw("loan_snapshots"), payments, book.cfg)


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each model feature of 2021-04 has drifted from the three training months."""
    f = Features(Book.from_folder(spark, folder), [*TRAINING_MONTHS, *as_months(DEFAULT_SCORING_MONTH)], checkpoint=True, labelled=False)
    is_current = F.col("label_month") == F.lit(DEFAULT_SCORING_MONTH).cast("date")
    return drift.feature_drift(f.model_features.withColumn("is_current", is_current))


# ---------------------------------------------------------------- segments and preparation


def risk_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Provision, variable or static segment of each active loan."""
    return _features(spark, folder).segments


def segment_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Per-segment repairs of punctuality, cadence and paid-month values."""
    f = _features(spark, folder)
    return segments.segment_repairs(f.segments, f.early_features, f.cadence, f.pivot)


def _cutoff_measures(f: Features) -> DataFrame:
    before = [m.replace(day=1) for m in f.months]
    return f.snap.where(F.col("month").isin([add_months(m, -1) for m in before]))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute Pearson correlation of every pair of snapshot measures of December 2020."""
    f = _features(spark, folder)
    return correlation.correlation_pairs(_cutoff_measures(f), CORRELATION_MEASURES)


def prune_correlated(spark: SparkSession, folder: str) -> DataFrame:
    """Which snapshot measures a 0.95 correlation threshold drops, in list order."""
    f = _features(spark, folder)
    corr = correlation.correlation_pairs(_cutoff_measures(f), CORRELATION_MEASURES)
    return correlation.prune_correlated(spark, corr, CORRELATION_MEASURES, DEFAULT.correlation_threshold)


def one_hot_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Categorical features fitted at 2021-01: one dummy per value, two-valued columns keeping one."""
    return encoding.one_hot_vocabulary(_features(spark, folder).categories, CATEGORICAL_COLUMNS)


def one_hot_apply(spark: SparkSession, folder: str) -> DataFrame:
    """2021-04 categories encoded with the 2021-01 vocabulary, failing on unseen values."""
    vocab = encoding.Vocabulary.fit(_features(spark, folder).categories, CATEGORICAL_COLUMNS)
    rows = _features(spark, folder, DEFAULT_SCORING_MONTH).categories
    vocab.check(rows)
    return vocab.encode_long(rows)


def exact_sample(spark: SparkSession, folder: str, n: int = DEFAULT.sample_size, seed: int = 7) -> DataFrame:
    """Exactly n stacked label rows, chosen by a seeded key hash."""
    rows = stacked_labels(spark, folder)
    return sampling.exact_sample(rows, n, ["loan_id", "label_month"], seed)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Stacked label rows split 70/30 by loan with a seeded hash."""
    return sampling.train_test_split(stacked_labels(spark, folder), DEFAULT.test_fraction, DEFAULT.split_seed)


def undersample(spark: SparkSession, folder: str, seed: int = 11) -> DataFrame:
    """Rebalance each segment's training rows by its ratio; provision rows are kept whole."""
    from duecast.session import materialize

    f = _features(spark, folder, TRAINING_MONTHS)
    split = sampling.train_test_split(f.label_attach, DEFAULT.test_fraction, DEFAULT.split_seed)
    train = split.where(F.col("split") == "train").join(
        f.segments.select("loan_id", "label_month", "segment"), ["loan_id", "label_month"], "inner"
    )
    # Each segment's rows are counted and ranked before they are drawn, so the rows are written first.
    train = materialize(train, "labelled-rows")
    parts = []
    for seg, ratio in DEFAULT.undersample_ratios.items():
        rows = train.where(F.col("segment") == seg).drop("segment")
        parts.append(rows if ratio is None else sampling.undersample(rows, ratio, seed=seed))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- ingestion


def snapshot_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the snapshot file and merge it into the clean panel partitioned by month."""
    from duecast.sources.ingest import ingest_snapshots

    source = f"{folder.rstrip('/')}/loan_snapshots.parquet"
    return ingest_snapshots(spark, source, _kept(spark, "panel", source))


def snapshot_build(spark: SparkSession, folder: str, first=date(2019, 1, 1), last=date(2021, 3, 1)) -> DataFrame:
    """Build the month-end snapshot panel from loans and installments and write it partitioned by month."""
    from duecast.session import write_partitions
    from duecast.sources.panel import snapshot_panel

    book = Book.from_folder(spark, folder)
    panel = snapshot_panel(book.loans(), book.installments(), first, last, book.cfg)
    path = _kept(spark, "built-panel", book.paths["loans"], book.paths["installments"])
    write_partitions(panel, path, "month", keep_others=False)
    return spark.read.schema(panel.schema).parquet(path).select(*panel.columns)


def transactions_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ledger into the clean transaction table partitioned by value month."""
    from duecast.sources.ingest import ingest_transactions

    source = f"{folder.rstrip('/')}/loan_transactions.parquet"
    return ingest_transactions(spark, source, _kept(spark, "ledger", source))


def schedule_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the installment table with reschedule and postponement counts."""
    from duecast.sources.ingest import ingest_schedule

    root = folder.rstrip("/")
    sources = f"{root}/installments.parquet", f"{root}/reschedule_events.parquet"
    out = _kept(spark, "schedule", *sources)
    return ingest_schedule(spark, *sources, f"{out}/installments", f"{out}/rejected-events")


# ---------------------------------------------------------------- training, models and scoring


def _slug(folder: str) -> str:
    import hashlib

    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


def _kept(spark: SparkSession, name: str, *sources: str) -> str:
    """The folder in which a job keeps its work on these input files: the same until one of them changes."""
    from duecast import __version__
    from duecast.session import input_version, work_dir

    return work_dir(spark, name, f"v{__version__}-{_slug(' '.join(sources))}-{input_version(spark, *sources)}")


def training_month(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled point-in-time feature rows of every eligible loan for label month 2021-01."""
    from duecast.plans import training

    return training.training_month(Book.from_folder(spark, folder), DEFAULT_LABEL_MONTH)


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows of 2021-01 to 2021-03, written one partition per month."""
    from duecast.plans import training

    book = Book.from_folder(spark, folder)
    return training.training_set(spark, book, DEFAULT_LABEL_MONTH, 3, _kept(spark, "training", *book.paths.values()))


def _bundle_path(spark: SparkSession, folder: str) -> str:
    return _kept(spark, "models", *Book.from_folder(spark, folder).paths.values())


def train_segment_models(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate and save the three segment models; returns the holdout reports."""
    from duecast.plans import models

    rows = training_set(spark, folder)
    bundle, report = models.train_segment_models(rows)
    bundle.save(spark, _bundle_path(spark, folder))
    return report


def _bundle(spark: SparkSession, folder: str):
    from duecast.plans.models import ModelBundle
    from duecast.session import read_table

    path = _bundle_path(spark, folder)
    if read_table(spark, f"{path}/manifest", "manifest string") is None:
        train_segment_models(spark, folder)
    return ModelBundle.load(spark, path)


def model_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """The saved bundle, loaded back: per segment its features, dropped columns and parameters."""
    return _bundle(spark, folder).describe(spark)


def segment_training_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled, encoded, repaired training rows per segment with that segment's kept features."""
    from duecast.operators.encoding import Vocabulary
    from duecast.plans import models

    everything = training_set(spark, folder)
    vocab = Vocabulary.fit(everything, CATEGORICAL_COLUMNS)
    rows = sampling.exact_sample(everything, DEFAULT.sample_size, ["loan_id", "label_month"], 7)
    frames = models.segment_frames(rows, vocab)
    parts = []
    for seg, (part, features, dropped) in frames.items():
        parts.append(
            part.select(
                "loan_id",
                "label_month",
                "segment",
                "label",
                F.map_from_arrays(
                    F.array(*[F.lit(c) for c in features]),
                    F.array(*[F.col(f"`{c}`").cast("double") for c in features]),
                ).alias("features"),
                F.array(*[F.lit(c) for c in dropped]).cast("array<string>").alias("dropped"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scoring_features(spark: SparkSession, folder: str) -> DataFrame:
    """Encoded feature rows of the loans that owe something in 2021-04."""
    from duecast.plans import scoring

    bundle = _bundle(spark, folder)
    rows = scoring.scoring_rows(Book.from_folder(spark, folder), DEFAULT_SCORING_MONTH)
    return scoring.scoring_features(rows, bundle)


def default_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of missing the 2021-04 installment for each loan, from its segment's model."""
    from duecast.plans import scoring

    bundle = _bundle(spark, folder)
    rows = scoring.scoring_rows(Book.from_folder(spark, folder), DEFAULT_SCORING_MONTH)
    return scoring.default_scores(rows, bundle)


def collection_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """The 2021-04 scored loans ordered for collectors, most likely to miss first."""
    from duecast.plans import scoring

    bundle = _bundle(spark, folder)
    rows = scoring.scoring_rows(Book.from_folder(spark, folder), DEFAULT_SCORING_MONTH)
    return scoring.collection_worklist(rows, bundle)


def monthly_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest, rebuild three label months, retrain, score the coming month and write the scores."""
    from duecast.plans import cycle

    from duecast.session import work_dir

    return cycle.monthly_cycle(spark, Book.from_folder(spark, folder), work_dir(spark, "cycle", _slug(folder)))


def branch_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Per branch and month: collections, paying loans, loans on book and overdue principal."""
    book = Book.from_folder(spark, folder)
    return monitoring.branch_collections(book.loans(), book.snapshots(), ledger.monthly_payments(book.payments()))


def vintage_missed_share(spark: SparkSession, folder: str) -> DataFrame:
    """Missed share of the three training label months by issue-month cohort."""
    f = _features(spark, folder, TRAINING_MONTHS)
    return monitoring.vintage_missed_share(f.label_attach, f.book.loans())


def score_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Models trained on validated 2020-12 to 2021-02 rows, checked on the labels of 2021-03 by probability band."""
    from duecast.plans import cycle, models, scoring, training

    raw = Book.from_folder(spark, folder)
    root = _kept(spark, "backtest", *raw.paths.values())
    book = cycle.ingested_book(spark, raw, root)
    rows = training.training_set(spark, book, "2020-12-01", 3, f"{root}/training")
    bundle, _ = models.train_segment_models(rows)
    held_out = training.training_month(book, "2021-03-01")
    return scoring.score_backtest(held_out, bundle)


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of 2021-02 and 2021-03 as probabilities, by models trained on 2020-11 to 2021-01, with the labels that followed.

    A summary per month and segment is written beside the models.
    """
    from duecast.plans import calibration, models, scoring, training
    from duecast.session import materialize

    book = Book.from_folder(spark, folder)
    root = _kept(spark, "calibration", *book.paths.values())
    bundle, _ = models.train_segment_models(training.training_set(spark, book, "2020-11-01", 3, f"{root}/training"))
    held_out = scoring.owing_loans(book, label_months("2021-02-01", 2), labelled=True)
    scores = materialize(calibration.calibrated_scores(held_out, bundle, keep=("label",)), "calibrated-scores")
    calibration.calibration_summary(scores).write.mode("overwrite").parquet(f"{root}/summary")
    return scores


def tune_segment_models(spark: SparkSession, folder: str) -> DataFrame:
    """Race 40 candidate parameter sets for each risk segment on the training set, and report how far each came."""
    from duecast.plans import models, tuning

    return tuning.tune_segments(training_set(spark, folder), models.candidate_grid(40))


def collection_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Per branch, how many loans will probably miss their 2021-04 installment and how much money that puts at risk."""
    from duecast.plans import calibration, scoring

    book = Book.from_folder(spark, folder)
    scores = calibration.calibrated_scores(scoring.owing_loans(book, DEFAULT_SCORING_MONTH), _bundle(spark, folder))
    return calibration.collection_outlook(scores, book.loans(), arrears.amounts_owed(book.installments(), DEFAULT_SCORING_MONTH))


def score_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """How much each feature raises or lowers the log-odds of each loan scored for 2021-04."""
    from duecast.plans import reasons, scoring

    bundle = _bundle(spark, folder)
    loans = scoring.owing_loans(Book.from_folder(spark, folder), DEFAULT_SCORING_MONTH)
    return reasons.score_reasons(loans, training_set(spark, folder), bundle)


def model_promotion(spark: SparkSession, folder: str) -> DataFrame:
    """Models of 2020-12 to 2021-02 against those of a month earlier, on 2021-03; the better ones are saved for scoring."""
    from concurrent.futures import ThreadPoolExecutor

    from duecast.plans import models, promotion, scoring, training
    from duecast.session import materialize

    book = Book.from_folder(spark, folder)
    rows = training.training_set(spark, book, "2020-11-01", 4, _kept(spark, "training", *book.paths.values()))

    def train(first: str):
        months = label_months(first, 3)
        return models.train_segment_models(rows.where(F.col("label_month").isin(months)))[0]

    with ThreadPoolExecutor(2) as pool:
        live, new = pool.map(train, ("2020-11-01", "2020-12-01"))
    comparison = materialize(promotion.compare_models(scoring.owing_loans(book, "2021-03-01", labelled=True), live, new), "promotion")
    promotion.save_promoted(spark, comparison, live, new, _kept(spark, "live-models", *book.paths.values()))
    return comparison
