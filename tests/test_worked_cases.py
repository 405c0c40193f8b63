"""Hand-worked cases of the feature, label, fill and preparation rules."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from builders import M, events, installments, snapshots, transactions, utc
from duecast.config import DAY_MS
from duecast.functions.calendar import add_months, local_date, local_midnight_ms
from duecast.operators import  history, labels, ledger, sampling, schedule
from duecast.operators.segments import risk_segments
from duecast.sources.tables import with_value_dates, normalised_type

OCT, NOV, DEC = date(2020, 10, 1), date(2020, 11, 1), date(2020, 12, 1)


def by_loan(df, col):
    return {r["loan_id"]: r[col] for r in df.collect()}


def test_calendar_bounds():
    assert local_midnight_ms(M) == 1609452000000
    assert local_midnight_ms(add_months(M, -1)) == 1606773600000
    assert add_months(M, -3) == OCT and add_months(M, -4) == date(2020, 9, 1)


def test_local_date_at_the_offset(spark):
    df = spark.createDataFrame([(utc(2020, 12, 31, 22, 0, 0),), (utc(2020, 12, 31, 21, 59, 59),)], "ts timestamp")
    got = [r[0] for r in df.select(local_date(F.col("ts"))).collect()]
    assert got == [date(2021, 1, 1), date(2020, 12, 31)]


def test_active_history_needs_a_snapshot_before_the_month(spark):
    snap = snapshots(spark, [
        {"loan_id": "a", "month": OCT}, {"loan_id": "a", "month": NOV},
        {"loan_id": "b", "month": NOV}, {"loan_id": "b", "month": DEC},
        {"loan_id": "b", "month": M},
    ])
    hist = history.active_history(snap, M).collect()
    assert {(r.loan_id, r.month) for r in hist} == {("b", NOV), ("b", DEC)}


def test_last_wallet_and_ratio_on_latest_row(spark):
    snap = snapshots(spark, [
        {"loan_id": "a", "month": OCT, "wallet": 900.0},
        {"loan_id": "a", "month": NOV, "wallet": 600.0},
        {"loan_id": "a", "month": DEC, "wallet": None},
    ])
    stats = history.snapshot_stats(snap, M).collect()[0]
    assert stats.last_wallet == 600.0
    assert stats.wallet_ratio is None


def test_tenure_filter_at_two_months(spark):
    ms = local_midnight_ms(M)
    snap = snapshots(spark, [
        {"loan_id": "a", "month": DEC, "issue_ms": ms - 89 * DAY_MS},
        {"loan_id": "b", "month": DEC, "issue_ms": ms - 90 * DAY_MS},
    ])
    tenure = history.tenure_and_age(history.snapshot_stats(snap, M))
    assert by_loan(tenure, "loan_tenure") == {"a": 2, "b": 3}
    kept = history.tenure_filter(tenure, 2).collect()
    assert [r.loan_id for r in kept] == ["b"]


def test_months_since_overdue_and_never(spark):
    snap = snapshots(spark, [
        {"loan_id": "a", "month": OCT, "installments_overdue": 1},
        {"loan_id": "a", "month": NOV, "installments_overdue": 0},
        {"loan_id": "a", "month": DEC, "installments_overdue": 0},
        {"loan_id": "b", "month": OCT}, {"loan_id": "b", "month": NOV}, {"loan_id": "b", "month": DEC},
        {"loan_id": "c", "month": DEC, "installments_overdue": None},
    ])
    stats = history.snapshot_stats(snap, M)
    assert by_loan(history.months_since_overdue(stats), "months_since_last_overdue") == {"a": 2, "b": 50, "c": 50}
    never = history.never_overdue(stats)
    assert by_loan(never, "months_since_last_overdue") == {"a": 3, "b": 999, "c": 999}
    assert by_loan(never, "never_overdue") == {"a": 0, "b": 1, "c": 1}


def test_peak_overdue_takes_the_earliest_month(spark):
    snap = snapshots(spark, [
        {"loan_id": "a", "month": OCT, "days_overdue": 20},
        {"loan_id": "a", "month": NOV, "days_overdue": 5},
        {"loan_id": "a", "month": DEC, "days_overdue": 20},
        {"loan_id": "b", "month": DEC, "days_overdue": 0},
    ])
    got = by_loan(history.months_since_peak_overdue(history.snapshot_stats(snap, M)), "months_since_last_max_days")
    assert got == {"a": 2, "b": 50}


def test_month_over_month_change(spark):
    snap = snapshots(spark, [
        {"loan_id": "a", "month": NOV, "principal_overdue": 100.0, "interest_overdue": 0.0, "days_overdue": 0,
         "installments_overdue": 0, "principal_paid": 0.0, "wallet": 0.0, "provision": 0.0},
        {"loan_id": "a", "month": DEC, "principal_overdue": 150.0, "interest_overdue": 5.0, "days_overdue": 0,
         "installments_overdue": 0, "principal_paid": -5.0, "wallet": 0.0, "provision": None},
        {"loan_id": "z", "month": NOV, "wallet": 0.0, "principal_paid": 0.0},
        {"loan_id": "z", "month": DEC, "wallet": 0.0, "principal_paid": 0.0},
    ])
    rows = {r.loan_id: r for r in history.month_over_month_change(snap, M).collect()}
    a = rows["a"]
    assert a.principal_overdue_change == pytest.approx(0.5)
    assert a.interest_overdue_change == 1.0
    assert a.principal_paid_change == 1.0
    assert a.days_overdue_change == 0.0
    assert a.provision_change == 0.0
    assert "z" not in rows


def test_balance_volatility(spark):
    snap = snapshots(spark, [
        {"loan_id": "a", "month": OCT, "wallet": 10.0},
        {"loan_id": "a", "month": NOV, "wallet": 20.0},
        {"loan_id": "a", "month": DEC, "wallet": 30.0},
        {"loan_id": "b", "month": DEC, "wallet": 30.0},
    ])
    rows = {r.loan_id: r for r in history.balance_volatility(snap, M).collect()}
    assert rows["a"].wallet_std == pytest.approx(10.0)
    assert "b" not in rows


def test_tier_decode_returns_null_for_unknown_spelling(spark):
    # Made-up tiers: one standard label, one written without the space, one null.
    snap = snapshots(spark, [
        {"loan_id": "a", "month": DEC, "overdue_tier": "(7, 30]"},
        {"loan_id": "b", "month": DEC, "overdue_tier": "(7,30]"},
        {"loan_id": "c", "month": DEC, "overdue_tier": None},
    ])
    assert by_loan(history.tier_decode(snap), "decoded_tier") == {"a": "(7, 30]", "b": None, "c": None}


def test_payment_label_rules(spark):
    inst = installments(spark, [
        {"loan_id": "a", "due_date": date(2021, 1, 10)},
        {"loan_id": "b", "due_date": date(2021, 1, 10)},
        {"loan_id": "c", "due_date": date(2021, 1, 10), "paid_date": date(2021, 1, 31)},
        {"loan_id": "d", "due_date": date(2021, 1, 10)},
    ])
    ev = events(spark, [{"loan_id": "d", "installment_id": 1003, "kind": "rescheduled", "event_date": date(2021, 1, 5)}])
    pays = with_value_dates(transactions(spark, [
        {"loan_id": "a", "amount": 1.0, "txn_ts": utc(2021, 1, 15, 10)},
        {"loan_id": "e", "amount": None, "txn_ts": utc(2021, 1, 15, 10)},
    ]))
    pl = labels.payment_label(
        schedule.installment_stats(inst, M), schedule.event_stats(ev, M), ledger.window_payments(pays, M)
    )
    got = {r.loan_id: (r.due_status, r.label) for r in pl.collect()}
    assert got == {"a": ("unpaid", 0), "b": ("unpaid", 1), "c": ("paid", 0), "d": ("paid", 0), "e": (None, 1)}


def test_label_attach_fills_from_overdue_principal(spark):
    active = spark.createDataFrame([("x", M), ("y", M), ("z", M)], "loan_id string, label_month date")
    empty = spark.createDataFrame([], "loan_id string, label_month date, label int")
    profile = spark.createDataFrame(
        [("x", M, 50.0), ("y", M, None), ("z", M, 0.0)], "loan_id string, label_month date, last_principal_overdue double"
    )
    assert by_loan(labels.label_attach(active, empty, profile), "label") == {"x": 1, "y": 1}


def test_reschedule_features_without_events(spark):
    active = spark.createDataFrame([("x", M)], "loan_id string, label_month date")
    ev = events(spark, [{"loan_id": "q", "installment_id": 1, "kind": "postponed", "event_date": date(2020, 5, 1)}])
    row = schedule.reschedule_features(active, schedule.event_stats(ev, M)).collect()[0]
    assert (row.rescheduled_insts, row.postponed_insts, row.rescheduled_times) == (0, 0, 0)
    assert row.days_since_last_rescheduled == 1096 and row.days_since_last_postponed == 1096


def test_early_days_group_fills(spark):
    rows = spark.createDataFrame(
        [("a", M, 0, 1, 1, -10.0, -10.0, 1.0), ("b", M, 0, 1, 1, 4.0, 4.0, 2.0), ("c", M, 0, 1, 1, 3.0, None, None)],
        "loan_id string, label_month date, is_mature int, ppinsts_month long, earlyinst_month long, "
        "avg_early_days_month double, avg_early_days_3m_month double, last_early_days_month double",
    ).withColumn("std_early_days_month", F.lit(None).cast("double")).withColumn(
        "std_early_days_3m_month", F.lit(None).cast("double")
    )
    c = {r.loan_id: r for r in schedule.impute_early_days(rows).collect()}["c"]
    assert c.avg_early_days_3m_month == -20.0
    assert c.last_early_days_month == -50.0
    assert c.std_early_days_month == -1.0
    assert c.avg_early_days_3m_isna_month == 1 and c.last_early_days_isna_month == 1


def test_payment_history_pivot(spark):
    active = spark.createDataFrame([("a", M)], "loan_id string, label_month date")
    monthly = spark.createDataFrame(
        [("a", OCT, 100.0, 1, 1), ("a", DEC, 40.0, 1, 1)],
        "loan_id string, value_month date, paid_amount double, payment_count long, installments_paid long",
    )
    r = ledger.payment_history_pivot(active, monthly, M).collect()[0]
    assert (r.paid_month_3, r.paid_month_2, r.paid_month_1) == (100.0, 0.0, 40.0)
    assert r.paid_month_last3 == 140.0 and r.is_paid_month_last3 == 2


def test_months_since_last_payment(spark):
    start = utc(2020, 12, 31, 22)  # local midnight of M
    pays = with_value_dates(transactions(spark, [
        {"loan_id": "a", "txn_ts": start - timedelta(days=30)},
        {"loan_id": "b", "txn_ts": start - timedelta(days=31)},
    ]))
    active = spark.createDataFrame([("a", M), ("b", M), ("c", M)], "loan_id string, label_month date")
    out = ledger.payment_cadence(active, ledger.payment_gaps(pays, M))
    assert by_loan(out, "months_since_last_payment") == {"a": 1, "b": 2, "c": 999}


def test_mean_gap_fill(spark):
    gaps = spark.createDataFrame(
        [("a", M, 20.0, 10.0, None), ("b", M, 40.0, None, None), ("c", M, None, None, None)],
        "loan_id string, label_month date, avg_time_betw_payments double, avg_time_betw_payments_3m double, "
        "last_payment_ts timestamp",
    )
    out = {r.loan_id: r for r in ledger.payment_cadence(gaps.select("loan_id", "label_month"), gaps).collect()}
    assert out["b"].avg_time_betw_payments_3m == 30.0
    assert out["c"].avg_time_betw_payments == 30.0 and out["c"].avg_time_betw_payments_3m == 30.0
    assert out["a"].avg_time_betw_payments_3m == 10.0


def test_payment_gaps_equal_consecutive_gap_means(spark):
    import random

    rng = random.Random(3)
    rows = []
    for loan in range(40):
        for _ in range(rng.randint(0, 12)):
            day = date(2020, 1, 1) + timedelta(days=rng.randint(0, 400))
            rows.append({"loan_id": f"l{loan}", "txn_ts": utc(day.year, day.month, day.day, 8)})
    pays = with_value_dates(transactions(spark, rows))
    fast = {r.loan_id: (r.avg_time_betw_payments, r.avg_time_betw_payments_3m) for r in ledger.payment_gaps(pays, M).collect()}
    # Brute force: consecutive distinct dates with lag.
    from pyspark.sql import Window

    d = pays.where(F.col("value_date") < F.lit(M)).select("loan_id", "value_date").distinct()
    w = Window.partitionBy("loan_id").orderBy("value_date")
    g = d.withColumn("gap", F.datediff("value_date", F.lag("value_date").over(w)))
    slow = g.groupBy("loan_id").agg(
        F.avg("gap").alias("a"), F.avg(F.when(F.col("value_date") >= F.lit(OCT), F.col("gap"))).alias("a3")
    )
    for r in slow.collect():
        a, a3 = fast[r.loan_id]
        assert (a is None and r.a is None) or a == pytest.approx(r.a)
        assert (a3 is None and r.a3 is None) or a3 == pytest.approx(r.a3)


def test_risk_segments(spark):
    tiers = spark.createDataFrame(
        [("a", M, "(0, 7]"), ("b", M, "(7, 30]"), ("c", M, "(-1, 0]"), ("d", M, None)],
        "loan_id string, label_month date, overdue_tier string",
    )
    never = spark.createDataFrame(
        [("a", M, 0), ("b", M, 0), ("c", M, 1), ("d", M, 1)], "loan_id string, label_month date, never_overdue int"
    )
    got = by_loan(risk_segments(tiers, never), "segment")
    assert got == {"a": "variable", "b": "provision", "c": "static", "d": "provision"}


def test_undersample_counts(spark):
    rows = [(f"p{i}", M, 1) for i in range(10)] + [(f"n{i}", M, 0) for i in range(500)]
    df = spark.createDataFrame(rows, "loan_id string, label_month date, label int")
    for ratio, expected in ((1.0, 10), (0.1, 100)):
        out = sampling.undersample(df, ratio)
        counts = {r.label: r["count"] for r in out.groupBy("label").count().collect()}
        assert counts == {1: 10, 0: expected}


def test_transaction_type_normalisation(spark):
    # Made-up type spellings as they appear in a replayed ledger.
    df = spark.createDataFrame([(" pay_installment",), ("PAY_INSTALLMENT ",), ("Late_Fee",)], "t string")
    assert [r[0] for r in df.select(normalised_type(F.col("t"))).collect()] == [
        "pay_installment", "pay_installment", "late_fee"
    ]


def test_ledger_window_bounds(spark):
    start = utc(2020, 8, 31, 22)  # local midnight of 2020-09-01
    end = utc(2021, 1, 31, 22)
    txns = transactions(spark, [
        {"loan_id": "a", "txn_ts": start},
        {"loan_id": "b", "txn_ts": start - timedelta(microseconds=1)},
        {"loan_id": "c", "txn_ts": end},
        {"loan_id": "d", "txn_ts": end - timedelta(microseconds=1)},
    ])
    got = sorted(r.loan_id for r in ledger.ledger_window(txns, "2020-09-01", "2021-02-01").collect())
    assert got == ["a", "d"]
