"""Spells of arrears and amounts owed, on hand-worked schedules."""

from datetime import date

from builders import installments
from duecast.operators.arrears import amounts_owed, delinquency_episodes


def march(day):
    return date(2021, 3, day)


def test_touching_delays_are_one_episode(spark):
    inst = installments(spark, [
        {"loan_id": "a", "due_date": march(1), "paid_date": march(5), "principal_due": 100.0, "interest_due": None},
        {"loan_id": "a", "due_date": march(5), "paid_date": march(9), "principal_due": 100.0, "interest_due": None},
        {"loan_id": "a", "due_date": march(12), "paid_date": march(12)},  # on time
        {"loan_id": "a", "due_date": march(20), "paid_date": march(21)},
        {"loan_id": "b", "due_date": march(28), "paid_date": None},
        {"loan_id": "b", "due_date": march(29), "paid_date": date(2021, 4, 20)},  # paid after the day of the report
        {"loan_id": "b", "due_date": march(31), "paid_date": None},  # not overdue yet
    ])
    found = delinquency_episodes(inst.unionByName(inst), march(31)).collect()
    assert sorted(tuple(r) for r in found if r.loan_id == "a") == [
        ("a", march(2), march(9), 8, 2, 4, 100.0), ("a", march(21), march(21), 1, 1, 1, 110.0),
    ]
    assert [tuple(r) for r in found if r.loan_id == "b"] == [("b", march(29), None, 3, 2, 3, 220.0)]
    assert delinquency_episodes(inst.limit(0), march(31)).count() == 0


def test_amounts_owed_count_what_was_unpaid_at_the_start_of_the_month(spark):
    inst = installments(spark, [
        {"loan_id": "a", "due_date": date(2021, 1, 9), "paid_date": march(1)},  # paid within the month
        {"loan_id": "a", "due_date": march(31), "principal_due": 50.0, "interest_due": None},
        {"loan_id": "a", "due_date": date(2021, 4, 1)},
        {"loan_id": "b", "due_date": march(9), "paid_date": date(2021, 2, 28)},
    ])
    assert {r.loan_id: float(r.due) for r in amounts_owed(inst, "2021-03-01").collect()} == {"a": 160.0}
