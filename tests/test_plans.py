"""Physical-plan properties that keep the jobs cheap on large, skewed inputs."""

import os
import re
from datetime import date

import pytest

from builders import M, events, installments, snapshots, transactions, utc
from duecast import jobs
from duecast.functions.keyed import side_by_side
from duecast.plans import calibration, training
from duecast.plans.features import Features
from duecast.sources import panel, schemas
from duecast.sources.tables import Book


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", ["payment_cadence", "last_activity", "monthly_payments", "payment_history_pivot"])
def test_ledger_features_sort_no_window(spark, folder, name):
    assert "Window" not in plan(getattr(jobs, name)(spark, folder))


def test_ledger_window_pushes_time_bounds(spark, folder):
    p = plan(jobs.ledger_window_read(spark, folder))
    assert "PushedFilters: [IsNotNull(txn_ts), GreaterThanOrEqual(txn_ts" in p


@pytest.mark.parametrize("name", ["loan_profile", "early_payment_stats", "reschedule_features"])
def test_feature_scans_read_only_needed_columns(spark, folder, name):
    p = plan(getattr(jobs, name)(spark, folder))
    assert "memo" not in p and "product_name" not in p


def test_history_scan_prunes_months(spark, folder):
    p = plan(jobs.loan_profile(spark, folder))
    assert "LessThan(month,2021-01-01)" in p


@pytest.mark.parametrize("name", ["payment_cadence", "last_activity", "monthly_payments", "payment_label", "training_month"])
def test_ledger_features_never_read_free_text(spark, folder, name):
    import re

    p = plan(getattr(jobs, name)(spark, folder))
    for schema in re.findall(r"ReadSchema: struct<[^\n]*", p):
        assert "memo" not in schema and "channel" not in schema


NO_CROSS_JOIN = [
    "active_history", "loan_profile", "tenure_and_age", "never_overdue", "months_since_peak_overdue",
    "month_over_month_change", "balance_volatility", "maturity_flag", "open_loans", "early_payment_features",
    "reschedule_features", "next_installment_status", "reschedule_conflicts", "payment_history_pivot",
    "payment_cadence", "last_activity", "payment_label", "label_attach", "stacked_labels", "scoring_population",
    "population_funnel", "missed_share_by_tier", "segment_label_summary", "tier_migration", "table_profile",
    "correlation_matrix", "prune_correlated", "one_hot_vocabulary", "one_hot_apply", "segment_repairs",
    "branch_collections", "vintage_missed_share", "baseline_classification_report", "training_month",
]


@pytest.mark.parametrize("name", NO_CROSS_JOIN)
def test_no_cross_joins(spark, folder, name):
    p = plan(getattr(jobs, name)(spark, folder))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


@pytest.mark.parametrize("name", ["tier_counts_by_month", "tier_migration", "tier_decode"])
def test_tier_reports_read_three_columns(spark, folder, name):
    import re

    schemas = re.findall(r"ReadSchema: struct<[^\n]*", plan(getattr(jobs, name)(spark, folder)))
    assert schemas and all("wallet" not in s and "principal" not in s for s in schemas)


@pytest.fixture(scope="module")
def small_book(spark, tmp_path_factory):
    """One loan with two snapshots, two installments and a payment."""
    root = str(tmp_path_factory.mktemp("book"))
    loan = dict(loan_id="a", product_id="p", principal=1000.0, issued_at=utc(2020, 1, 1))
    product = dict(product_id="p", is_seasonal=False)
    one = lambda schema, row: spark.createDataFrame([tuple(row.get(n) for n in schema.fieldNames())], schema)
    tables = {
        "loan_snapshots": snapshots(spark, [dict(loan_id="a", month=date(2020, m, 1)) for m in (8, 12)]),
        "installments": installments(spark, [dict(loan_id="a", due_date=date(2020, 12, 5), paid_date=date(2020, 12, 4)), dict(loan_id="a", due_date=date(2021, 1, 5))]),
        "loan_transactions": transactions(spark, [dict(loan_id="a", txn_ts=utc(2020, 12, 4))]),
        "reschedule_events": events(spark, [dict(loan_id="a", installment_id=1001, kind="postponed", event_date=date(2020, 12, 20))]),
        "loans": one(schemas.TABLE_SCHEMAS["loans"], loan),
        "products": one(schemas.TABLE_SCHEMAS["products"], product),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{root}/{name}.parquet")
    return root


def test_training_rows_are_derived_without_large_joins(spark, small_book):
    rows = training.training_month(Book.from_folder(spark, small_book), M)
    # Only the two fills, of a few rows each, are joined to the loans.
    assert len(re.findall(r"\bJoin ", rows._jdf.queryExecution().optimizedPlan().toString())) <= 3
    (row,) = rows.collect()
    assert (row.label, row.is_postponed_inst, row.paid_month_1, row.earlyinst_month, row.segment) == (1, 1, 100.0, 1, "static")


def test_balances_shuffle_installments_not_their_months(spark, small_book):
    book = Book.from_folder(spark, small_book)
    p = plan(panel.snapshot_panel(book.loans(), book.installments(), "2019-01-01", "2021-03-01"))
    assert "Exchange hashpartitioning(loan_id" in p
    assert not re.search(r"hashpartitioning\(loan_id#\d+L?, month#", p)


def test_rebalancing_reads_written_rows(spark, small_book):
    assert "Join" not in plan(jobs.undersample(spark, small_book))


def test_loan_rows_take_one_join_for_all_statistics(spark, folder):
    """Each joined frame is sorted or sent to every task, and held in memory together with the others."""
    f = Features(Book.from_folder(spark, folder), M)
    p = plan(f.loan_rows)
    assert re.findall(r"(\w+Join) \[loan_id#\d+, label_month#\d+\], \[loan_id#\d+, label_month#\d+\], LeftOuter", p).count("SortMergeJoin") == 1
    assert re.findall(r"(\w+Join) \[loan_id#\d+\], \[loan_id#\d+\], LeftOuter", p) == ["SortMergeJoin"]


def test_side_by_side_keeps_every_key(spark):
    frame = lambda rows, kind: spark.createDataFrame([(loan, M, *x) for loan, *x in rows], f"loan_id string, label_month date, {kind}")
    out = side_by_side([frame([("a", 1, None), ("b", 2, "x")], "n int, t string"), frame([("b", 0.5), ("c", None)], "r double")])
    assert sorted(tuple(r) for r in out.drop("label_month").collect()) == [("a", 1, None, None), ("b", 2, "x", 0.5), ("c", None, None, None)]


def test_outlook_sends_no_loans_to_every_task(spark):
    scores = spark.sql("SELECT * FROM VALUES ('a', DATE '2021-01-01', 0.5D), ('b', DATE '2021-01-01', 0.25D) AS t(loan_id, label_month, probability)")
    loans = spark.sql("SELECT * FROM VALUES ('a', 'B1'), ('b', 'B1') AS t(loan_id, branch_code)")
    owed = spark.sql("SELECT * FROM VALUES ('a', 100) AS t(loan_id, due)")
    out = calibration.collection_outlook(scores, loans, owed)
    assert "Broadcast" not in plan(out)
    assert [tuple(r) for r in out.collect()] == [("B1", M, 2, 100.0, 0.75, 50.0)]


def test_moved_installments_are_not_sent_to_every_task(spark, folder):
    """They have few columns, but grow with the book."""
    p = plan(Features(Book.from_folder(spark, folder), M).loan_rows)
    assert "SortMergeJoin [installment_id#" in p and "BroadcastHashJoin [installment_id#" not in p


@pytest.mark.parametrize("name", ["stats", "ev_stats", "gaps"])
def test_statistics_shuffle_loans_not_their_months(spark, folder, name):
    """Pairing rows with label months multiplies them, so a loan's rows come together before."""
    p = plan(getattr(Features(Book.from_folder(spark, folder), ["2021-01-01", "2021-02-01"]), name))
    assert "Exchange hashpartitioning(loan_id" in p
    assert not re.search(r"Exchange hashpartitioning\([^)]*label_month#", p)
