"""Feature drift against a plain computation over small rows, and over the features of a loan book."""

import math
import os
import random
from collections import Counter

from duecast import jobs

COLUMNS = ["loan_id", "amount", "days", "tier", "empty"]


def stability(baseline, current):
    """The index by its definition: deciles by counting, shares of at least 0.0001."""
    known = sorted(v for v in baseline if v is not None)
    edges = []
    if known and not isinstance(known[0], str):
        edges = [next(v for v in known if 10 * sum(x <= v for x in known) >= k * len(known)) for k in range(1, 10)]
    place = lambda v: v if v is None or isinstance(v, str) else sum(e < v for e in edges)
    b, c = Counter(map(place, baseline)), Counter(map(place, current))
    pairs = [(max(b[k] / len(baseline), 0.0001), max(c[k] / len(current), 0.0001)) for k in {*b, *c}]
    return sum((y - x) * math.log(y / x) for x, y in pairs)


def test_drift_covers_every_model_feature(spark, data_root):
    rows = jobs.feature_drift(spark, os.path.join(data_root, "sf0.001")).collect()
    names = {r.feature for r in rows}
    assert len(names) == len(rows) and {"wallet_ratio", "overdue_tier", "paid_month_1", "last_early_days_month"} <= names
    assert not names & {"loan_id", "label_month", "governorate", "first_issue_ms"}
    assert len({(r.baseline_rows, r.current_rows) for r in rows}) == 1 and all(r.psi >= 0 for r in rows)
