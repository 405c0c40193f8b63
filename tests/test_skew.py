"""Ledger features stay exact when one loan holds a third of all rows, and combine map-side."""

import random
from collections import defaultdict
from datetime import date, timedelta

from builders import M, transactions, utc
from duecast.operators import ledger
from duecast.sources.tables import with_value_dates


def _hot_ledger(spark):
    # Made-up ledger: loan "hot" posts a third of all payments, as a group loan would.
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        loan = "hot" if i % 3 == 0 else f"l{rng.randint(0, 199)}"
        day = date(2020, 6, 1) + timedelta(days=rng.randint(0, 240))
        rows.append({
            "loan_id": loan,
            "installment_id": rng.randint(1, 12),
            "amount": float(rng.randint(1, 50)) if rng.random() > 0.05 else None,
            "txn_ts": utc(day.year, day.month, day.day, rng.randint(0, 23)),
        })
    return rows, with_value_dates(transactions(spark, rows))


def test_monthly_payments_exact_under_skew(spark):
    rows, pays = _hot_ledger(spark)
    expect = defaultdict(lambda: [0.0, 0, set(), False])
    for r in rows:
        ts = r["txn_ts"] + timedelta(hours=2)
        key = (r["loan_id"], date(ts.year, ts.month, 1))
        e = expect[key]
        if r["amount"] is not None:
            e[0] += r["amount"]
            e[3] = True
        e[1] += 1
        e[2].add(r["installment_id"])
    got = {(r.loan_id, r.value_month): r for r in ledger.monthly_payments(pays).collect()}
    assert set(got) == set(expect)
    for k, (amount, n, insts, any_amount) in expect.items():
        g = got[k]
        assert g.payment_count == n and g.installments_paid == len(insts)
        assert (g.paid_amount is None) == (not any_amount)
        if any_amount:
            assert abs(g.paid_amount - amount) < 1e-6


def test_hot_loan_gaps_and_partial_aggregation(spark):
    rows, pays = _hot_ledger(spark)
    hot_days = sorted({(r["txn_ts"] + timedelta(hours=2)).date() for r in rows if r["loan_id"] == "hot"})
    hot_days = [d for d in hot_days if d < M]
    gaps = [(b - a).days for a, b in zip(hot_days, hot_days[1:])]
    g = {r.loan_id: r for r in ledger.payment_gaps(pays, M).collect()}["hot"]
    assert abs(g.avg_time_betw_payments - sum(gaps) / len(gaps)) < 1e-9
    plan = ledger.monthly_payments(pays)._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan and "partial_count" in plan


def test_loans_are_paired_with_months_in_small_parts(spark):
    _, pays = _hot_ledger(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert ledger.payment_gaps(pays, M).rdd.getNumPartitions() == parts
    assert ledger.recent_months(ledger.monthly_payments(pays), M).rdd.getNumPartitions() == parts
