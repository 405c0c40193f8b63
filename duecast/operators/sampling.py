"""Reproducible sampling, splitting and rebalancing keyed by row identity.

Every decision is a function of a seeded 64-bit hash of the row's key columns,
so it does not depend on partitioning, file order or the number of executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 16


def key_hash(keys: Sequence[str], seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])


def exact_sample(df: DataFrame, n: int, keys: Sequence[str], seed: int = 0) -> DataFrame:
    """Exactly min(n, rows) rows without replacement; a larger n returns a superset.

    Rows are ranked by (unsigned hash, keys). Row counts per hash bucket (2^16
    buckets, a bounded result) locate the bucket holding the n-th row; whole
    buckets before it are kept by a filter, and only that one bucket is ranked.
    """
    if n <= 0:
        return df.limit(0)
    h = key_hash(keys, seed)
    tagged = df.withColumn("_h", h).withColumn("_b", F.shiftrightunsigned(F.col("_h"), 64 - BUCKET_BITS))
    counts = sorted((r["_b"], r["count"]) for r in tagged.groupBy("_b").count().collect())
    total = sum(c for _, c in counts)
    if n >= total:
        return df
    cum = 0
    boundary, need = None, 0
    for b, c in counts:
        if cum + c >= n:
            boundary, need = b, n - cum
            break
        cum += c
    whole = tagged.where(F.col("_b") < boundary)
    edge = tagged.where(F.col("_b") == boundary).orderBy("_h", *keys).limit(need)
    return whole.unionByName(edge).drop("_h", "_b")


def split_unit(keys: Sequence[str], seed: int) -> Column:
    """A uniform number in [0, 1) per unit, from the top 53 bits of its hash."""
    return F.shiftrightunsigned(key_hash(keys, seed), 11) / F.lit(float(1 << 53))


def train_test_split(
    df: DataFrame,
    test_fraction: float = 0.3,
    seed: int = 42,
    by_loan: bool = True,
    loan_key: str = "loan_id",
    row_keys: Sequence[str] = ("loan_id", "label_month"),
) -> DataFrame:
    """Add split = 'train' or 'test'; with by_loan every row of a loan shares one side."""
    unit = [loan_key] if by_loan else list(row_keys)
    side = F.when(split_unit(unit, seed) < test_fraction, F.lit("test")).otherwise(F.lit("train"))
    return df.withColumn("split", side)


def undersample(
    df: DataFrame,
    ratio: float,
    keys: Sequence[str] = ("loan_id", "label_month"),
    label: str = "label",
    seed: int = 0,
) -> DataFrame:
    """Keep every minority row and exactly min(majority, floor(minority / ratio)) majority rows.

    The minority class is the label with fewer rows, label 1 on a tie.
    """
    if ratio <= 0:
        raise ValueError("ratio must be positive")
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    n1, n0 = counts.get(1, 0), counts.get(0, 0)
    minority, majority = (1, 0) if n1 <= n0 else (0, 1)
    n_min, n_maj = counts.get(minority, 0), counts.get(majority, 0)
    keep = min(n_maj, math.floor(n_min / ratio + 1e-9))
    kept_major = exact_sample(df.where(F.col(label) == majority), keep, keys, seed)
    return df.where(F.col(label) == minority).unionByName(kept_major)
