"""Effects of features on scores, against their definition; promotion of models; the outlook per branch."""

import math
import random
from datetime import date
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from duecast.plans.calibration import collection_outlook
from duecast.plans.models import SegmentModel, assemble, gbt
from duecast.plans.reasons import segment_reasons

M = date(2021, 4, 1)
NAMES = ["c", "a", "unused", "b"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(5)
    points = []
    for k in range(60):
        a, b, c = rng.randrange(5), rng.random(), rng.randrange(2)
        points.append((f"loan{k}", M, "static", float(c), float(a), 1.0, b, float(a + 3 * b * c + rng.random() > 3.5)))
    return spark.createDataFrame(points, f"loan_id string, label_month date, segment string, {', '.join(f'{n} double' for n in NAMES)}, label double")


@pytest.fixture(scope="module")
def model(rows):
    fitted = gbt({"maxIter": 4, "maxDepth": 3}, 1).fit(assemble(rows, NAMES))
    return SegmentModel("static", NAMES, [], {}, fitted)


def test_effects_equal_their_definition(spark, rows, model):
    known = [tuple(r) for r in rows.select(*NAMES).collect()]
    few = rows.limit(4)
    loans = {r.loan_id: tuple(r[n] for n in NAMES) for r in few.collect()}
    subsets = [s for n in range(5) for s in combinations(range(4), n)]
    mixed = [
        (loan, str(s), *[x[i] if i in s else z[i] for i in range(4)]) for loan, x in loans.items() for s in subsets for z in known
    ]
    table = spark.createDataFrame(mixed, ["loan_id", "known", *NAMES])
    odds = F.ln(F.col("probability") / (1 - F.col("probability")))
    mean = {(r.loan_id, r.known): r.v for r in model.score(table).groupBy("loan_id", "known").agg(F.avg(odds).alias("v")).collect()}

    found = segment_reasons(few, rows, model).collect()
    assert len(found) == 16
    for r in found:
        i = NAMES.index(r.feature)
        expected = sum(
            math.factorial(len(s)) * math.factorial(3 - len(s)) / 24 * (mean[r.loan_id, str(tuple(sorted((*s, i))))] - mean[r.loan_id, str(s)])
            for s in subsets if i not in s
        )
        assert r.effect == pytest.approx(expected, abs=1e-9) and r.value == loans[r.loan_id][i]
        assert r.base == pytest.approx(mean[r.loan_id, "()"], abs=1e-9)


def test_effects_add_up_and_are_ranked(rows, model):
    loans = {}
    for r in segment_reasons(rows.repartition(7), rows, model).collect():
        loans.setdefault(r.loan_id, []).append(r)
    assert len(loans) == rows.count()
    for reasons in loans.values():
        score = reasons[0].score
        assert reasons[0].base + sum(r.effect for r in reasons) == pytest.approx(math.log(score / (1 - score)), abs=1e-6)
        assert next(r.effect for r in reasons if r.feature == "unused") == 0
        ranked = sorted(reasons, key=lambda r: (-r.effect, r.feature))
        assert [r.reason_rank for r in ranked] == [1, 2, 3, 4]
    assert segment_reasons(rows.limit(0), rows, model).count() == 0


def test_outlook_weighs_what_is_owed(spark):
    scores = spark.createDataFrame([("a", M, 0.5), ("b", M, 0.25), ("c", M, 1.0)], "loan_id string, label_month date, probability double")
    loans = spark.createDataFrame([("a", "X"), ("b", "X"), ("c", "Y"), ("d", "Z")], "loan_id string, branch_code string")
    owed = spark.createDataFrame([("a", Decimal(100)), ("b", Decimal("20.5")), ("d", Decimal(7))], "loan_id string, due decimal(28,6)")
    assert sorted(tuple(r) for r in collection_outlook(scores, loans, owed).collect()) == [
        ("X", M, 2, 120.5, 0.75, 55.125), ("Y", M, 1, 0.0, 1.0, 0.0),
    ]
