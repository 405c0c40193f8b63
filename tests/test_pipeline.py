"""Ingestion reruns, resumable training builds, and model bundles that reload and score alike."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from duecast import jobs
from duecast.plans import models, training
from duecast.sources.tables import Book


@pytest.fixture(scope="module")
def book(spark, data_root):
    return Book.from_folder(spark, os.path.join(data_root, "sf0.001"))


def _written(df, path):
    df.write.parquet(path)
    return path


def test_payment_windows_reach_the_scan(spark, book):
    from duecast.plans.features import Features

    f = Features(book, "2021-01-01")
    for frame in (f.payment_label, f.pivot):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"txn_ts#\d+ >= 20", plan) and re.search(r"txn_ts#\d+ < 20", plan)


def test_due_dates_reach_the_scan(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for job in (jobs.maturity_flag, jobs.days_to_next_installment, jobs.payment_label):
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"PushedFilters: [^\n]*GreaterThanOrEqual\(due_date,2021-01-01\)", plan)


def test_training_set_resumes_and_equals_stacked_months(spark, book):
    out = tempfile.mkdtemp(prefix="training-")
    one = training.training_set(spark, book, "2021-01-01", 1, out)
    n1 = one.count()
    full = training.training_set(spark, book, "2021-01-01", 3, out)
    counts = {r.label_month.isoformat(): r["count"] for r in full.groupBy("label_month").count().collect()}
    assert counts["2021-01-01"] == n1 and len(counts) == 3
    feb = training.training_month(book, "2021-02-01")
    assert feb.count() == counts["2021-02-01"]
    keys = full.groupBy("loan_id", "label_month").count().where(F.col("count") > 1)
    assert keys.count() == 0


@pytest.fixture(scope="module")
def trained(spark, book):
    out = tempfile.mkdtemp(prefix="models-")
    rows = training.training_set(spark, book, "2021-01-01", 3, f"{out}/training")
    bundle, report = models.train_segment_models(rows, params=dict(models.DEFAULT_PARAMS, maxIter=10))
    bundle.save(spark, f"{out}/bundle")
    return out, bundle, report


def test_training_frames_leave_out_correlated_features(spark, trained):
    out, bundle, _ = trained
    frames = models.segment_frames(spark.read.parquet(f"{out}/training"), bundle.vocabulary)
    for name, (part, features, dropped) in frames.items():
        assert {r.segment for r in part.select("segment").distinct().collect()} == {name}
        assert features and set(features) <= set(part.columns) and not set(features) & {*dropped, "label", "loan_id"}


def test_candidate_grid_is_a_seeded_draw():
    a, b = models.candidate_grid(40, seed=1), models.candidate_grid(40, seed=1)
    assert a == b and len({tuple(sorted(c.items())) for c in a}) == 40
    for c in a:
        for k, v in c.items():
            assert v in models.SEARCH_SPACE[k]


def test_tuning_picks_a_candidate(spark, book, trained):
    out, bundle, _ = trained
    rows = spark.read.parquet(f"{out}/training")
    frames = models.segment_frames(rows, bundle.vocabulary)
    part, features, _ = frames["provision"]
    cands = [dict(c, maxIter=3) for c in models.candidate_grid(2, seed=3)]
    best, scores = models.tune_segment(part, features, cands, folds=2, parallelism=2)
    assert best in cands and len(scores) == 2


def test_schedules_of_two_folders_stay_apart(spark, data_root):
    first = jobs.schedule_ingest(spark, os.path.join(data_root, "sf0.001"))
    before = first.count()
    assert jobs.schedule_ingest(spark, os.path.join(data_root, "odd")).count() != before == first.count()
