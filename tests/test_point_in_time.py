"""Features of label month M do not change when data dated M or later changes."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from duecast.functions.calendar import local_midnight_ms
from duecast.operators import history, ledger, schedule
from duecast.plans.features import Features
from duecast.sources.tables import Book
from builders import M


def _cut_book(spark, folder):
    """A copy of the tables in which everything dated M or later is removed or blanked."""
    src = Book.from_folder(spark, folder)
    out = tempfile.mkdtemp(prefix="pit-")
    cut_us = local_midnight_ms(M) * 1000
    src.raw("loan_snapshots").where(F.col("month") < F.lit(M)).write.parquet(f"{out}/loan_snapshots.parquet")
    src.raw("loan_transactions").where(F.unix_micros("txn_ts") < F.lit(cut_us)).write.parquet(
        f"{out}/loan_transactions.parquet"
    )
    src.raw("reschedule_events").where(F.col("event_date") < F.lit(M)).write.parquet(f"{out}/reschedule_events.parquet")
    src.raw("installments").withColumn(
        "paid_date", F.when(F.col("paid_date") < F.lit(M), F.col("paid_date"))
    ).write.parquet(f"{out}/installments.parquet")
    for t in ("loans", "products"):
        src.raw(t).write.parquet(f"{out}/{t}.parquet")
    return src, Book.from_folder(spark, out)


def _views(book):
    f = Features(book, M)
    return {
        "stats": f.stats,
        "maturity": f.maturity,
        "open": schedule.open_loans(f.active, f.inst_stats),
        "next_due": schedule.days_to_next_installment(f.active, f.inst_stats),
        "early": schedule.early_payment_stats(f.active, f.inst_stats),
        "early_features": f.early_features,
        "reschedules": schedule.reschedule_features(f.active, f.ev_stats),
        "next_status": schedule.next_installment_status(f.active, f.inst, f.events, f.months),
        "pivot": f.pivot,
        "cadence": f.cadence,
        "activity": ledger.last_activity(f.active, book.transactions(), f.months),
        "tier": f.tier,
        "change": history.month_over_month_change(f.snap, f.months),
    }


@pytest.fixture(scope="module")
def books(spark, data_root):
    return _cut_book(spark, os.path.join(data_root, "sf0.001"))


@pytest.mark.parametrize("view", [
    "stats", "maturity", "open", "next_due", "early", "early_features", "reschedules", "next_status",
    "pivot", "cadence", "activity", "tier", "change",
])
def test_feature_ignores_later_data(books, view):
    full, cut = books
    a, b = _views(full)[view], _views(cut)[view]
    assert a.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
