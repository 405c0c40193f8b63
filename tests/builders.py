"""Small loan-book frames built inside tests, with every other column defaulted."""

from datetime import date, datetime, timezone

from duecast.functions.calendar import local_midnight_ms
from duecast.sources import schemas

M = date(2021, 1, 1)


def _rows(spark, schema, rows, defaults):
    names = schema.fieldNames()
    full = [tuple({**defaults, **r}.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schema)


def snapshots(spark, rows):
    defaults = dict(
        principal=1000.0,
        issue_ms=local_midnight_ms(date(2020, 1, 1)),
        birth_ms=local_midnight_ms(date(1980, 1, 1)),
        principal_overdue=0.0,
        interest_overdue=0.0,
        installments_overdue=0,
        days_overdue=0,
        principal_paid=0.0,
        wallet=500.0,
        provision=0.0,
        beneficiary_type="individual",
        business_sector="trade",
        gender="F",
        governorate="A",
        overdue_tier="(-1, 0]",
    )
    return _rows(spark, schemas.SNAPSHOTS, rows, defaults)


def installments(spark, rows):
    defaults = dict(principal_due=100.0, interest_due=10.0, part_paid=False, paid_date=None)
    out = []
    for i, r in enumerate(rows):
        out.append({"installment_id": 1000 + i, "n": i + 1, **r})
    return _rows(spark, schemas.INSTALLMENTS, out, defaults)


def transactions(spark, rows):
    defaults = dict(installment_id=None, amount=100.0, channel="branch", memo=None)
    out = []
    for i, r in enumerate(rows):
        d = {"txn_id": 5000 + i, "txn_type": "pay_installment", **r}
        d.setdefault("posted_ts", d["txn_ts"])
        out.append(d)
    return _rows(spark, schemas.TRANSACTIONS, out, defaults)


def events(spark, rows):
    defaults = dict(new_due_date=None, reason=None, created_ts=datetime(2020, 1, 1, tzinfo=timezone.utc))
    out = [{"event_id": 9000 + i, "n": 1, **r} for i, r in enumerate(rows)]
    return _rows(spark, schemas.RESCHEDULE_EVENTS, out, defaults)


def utc(*args):
    return datetime(*args, tzinfo=timezone.utc)
