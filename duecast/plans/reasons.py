"""Why a loan has its score: how much each feature adds to or takes off its log-odds.

Effects are Shapley values. A feature that isn't known takes the values it has in the segment's
training rows, so without any feature the log-odds are their mean over those rows.

A leaf of a tree is reached if a row meets one condition for each feature on the leaf's path. So all
that the effects need to know of the training rows is, for each leaf, how many rows meet which of its
conditions. One pass over the rows counts that; only the counts, whose number depends on the model
alone, reach the driver. Each loan's effects are then looked up by the conditions it meets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import factorial

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.plans.models import ModelBundle, SegmentModel
from duecast.plans.scoring import scoring_features

KEY = ["loan_id", "label_month"]
# Cells of a leaf-by-row table held at once in a task.
CELLS = 1_000_000


@dataclass
class Leaves:
    """All leaves of a boosted model; every leaf has `width` conditions low < x <= high, some of which always hold."""

    value: np.ndarray  # log-odds that the leaf adds
    feature: np.ndarray  # leaf x width
    low: np.ndarray
    high: np.ndarray

    @property
    def width(self) -> int:
        return self.feature.shape[1]

    @classmethod
    def of(cls, description: str) -> "Leaves":
        """Read the leaves from the text that a fitted boosted-tree classifier gives of its trees."""
        found: list[tuple[float, dict[int, tuple[float, float]]]] = []
        weight, path = 1.0, []
        for line in description.splitlines():
            if tree := re.search(r"Tree \d+ \(weight (\S+)\)", line):
                weight, path = float(tree[1]), []
            elif rule := re.search(r"(If|Else) \(feature (\d+) (?:<=|>) (\S+)\)", line):
                depth = len(line) - len(line.lstrip())
                path = [step for step in path if step[0] < depth] + [(depth, rule[1] == "If", int(rule[2]), float(rule[3]))]
            elif leaf := re.search(r"Predict: (\S+)", line):
                depth = len(line) - len(line.lstrip())
                bounds: dict[int, tuple[float, float]] = {}
                for _, below, feature, limit in (step for step in path if step[0] < depth):
                    low, high = bounds.get(feature, (-np.inf, np.inf))
                    bounds[feature] = (low, min(high, limit)) if below else (max(low, limit), high)
                # The classifier's log-odds are twice the sum of its trees.
                found.append((2 * weight * float(leaf[1]), bounds))
            elif "(feature" in line:
                raise ValueError(f"only thresholds on numeric features can be explained, not {line.strip()}")
        width = max([1, *(len(bounds) for _, bounds in found)])
        full = [[*((f, *b) for f, b in bounds.items()), *[(0, -np.inf, np.inf)] * (width - len(bounds))] for _, bounds in found]
        table = np.array(full, dtype=float).reshape(len(found), width, 3)
        return cls(np.array([v for v, _ in found]), table[..., 0].astype(int), table[..., 1], table[..., 2])

    def met(self, rows: np.ndarray) -> np.ndarray:
        """Which conditions of each leaf each row meets, as the bits of a number."""
        bits = np.zeros((len(rows), len(self.value)), dtype=np.int64)
        for k in range(self.width):
            x = rows[:, self.feature[:, k]]
            # A missing value goes where x > limit goes.
            bits |= (~(x <= self.low[:, k]) & ((x <= self.high[:, k]) | np.isinf(self.high[:, k]))).astype(np.int64) << k
        return bits

    def pieces(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        step = max(1, CELLS // max(1, self.feature.size))
        return (rows[i : i + step] for i in range(0, len(rows), step))


def condition_counts(rows: DataFrame, leaves: Leaves) -> np.ndarray:
    """For each leaf and each set of its conditions, how many of `rows` (with an array `x`) meet just that set."""
    sets = 1 << leaves.width
    size = len(leaves.value) * sets

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            if len(batch):
                for piece in leaves.pieces(np.stack(batch["x"])):
                    cells = leaves.met(piece) + np.arange(len(leaves.value)) * sets
                    total += np.bincount(cells.ravel(), minlength=size)
        cell = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cell, "n": total[cell]})

    counts = np.zeros(size)
    for r in rows.select("x").mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        counts[r.cell] = r.n
    return counts.reshape(len(leaves.value), sets)


def leaf_effects(leaves: Leaves, counts: np.ndarray) -> tuple[float, np.ndarray]:
    """The mean log-odds of the counted rows, and what each condition of a leaf adds for a row that meets a given set of them."""
    width, sets = leaves.width, 1 << leaves.width
    every = np.arange(sets)
    # Share of the rows that meet at least the conditions of a set.
    share = np.stack([counts[:, (every & s) == s].sum(axis=1) for s in range(sets)], axis=1) / max(counts[0].sum(), 1)

    def reached(known: int) -> np.ndarray:
        """How likely each leaf is when the features in `known` are the loan's own, by the set that the loan meets."""
        return share[:, [sets - 1 - known]] * ((every & known) == known)

    effects = np.zeros((len(leaves.value), sets, width))
    for k in range(width):
        for known in (s for s in range(sets) if not s >> k & 1):
            n = known.bit_count()
            weight = factorial(n) * factorial(width - n - 1) / factorial(width)
            effects[:, :, k] += weight * (reached(known | 1 << k) - reached(known))
    return float((leaves.value * share[:, -1]).sum()), effects * leaves.value[:, None, None]


def segment_reasons(rows: DataFrame, training: DataFrame, model: SegmentModel) -> DataFrame:
    """One row per loan and feature of the model; both inputs are encoded rows of the model's segment."""
    leaves = Leaves.of(model.model.toDebugString)
    scored = lambda df: model.score(df).withColumn("x", vector_to_array("features"))
    base, effects = leaf_effects(leaves, condition_counts(scored(training), leaves))
    names = list(model.features)
    by_name = np.argsort(np.argsort(names))
    # Entries of all leaves side by side, those of one feature together.
    order = np.argsort(leaves.feature.ravel(), kind="stable")
    used, starts = np.unique(leaves.feature.ravel()[order], return_index=True)

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            parts = []
            for piece in leaves.pieces(np.stack(batch["x"])):
                found = effects[np.arange(len(leaves.value)), leaves.met(piece)].reshape(len(piece), -1)
                part = np.zeros((len(piece), len(names)))
                part[:, used] = np.add.reduceat(np.ascontiguousarray(found[:, order]), starts, axis=1)
                parts.append(part)
            effect = np.concatenate(parts)
            ranks = np.argsort(np.lexsort((np.broadcast_to(by_name, effect.shape), -effect), axis=1), axis=1) + 1
            yield batch.assign(effect=list(effect), reason_rank=list(ranks.astype(np.int32)))

    loans = scored(rows).select(*KEY, "segment", F.col("probability").alias("score"), "x")
    explained = loans.mapInPandas(
        explain, "loan_id string, label_month date, segment string, score double, x array<double>, effect array<double>, reason_rank array<int>"
    )
    features = F.array(*[F.lit(n) for n in names])
    each = F.arrays_zip(features.alias("feature"), F.col("x").alias("value"), "effect", "reason_rank")
    return explained.select(*KEY, "segment", "score", F.lit(base).alias("base"), F.inline(each).alias("feature", "value", "effect", "reason_rank"))


def score_reasons(rows: DataFrame, training: DataFrame, bundle: ModelBundle) -> DataFrame:
    """The effect of every feature on the score of every loan in `rows`, greatest first.

    `rows` are the feature rows of the loans to explain and `training` those of the models' training months.
    A category that the models don't know counts as having none.
    """
    loans, known = (scoring_features(r, bundle, check=False) for r in (rows, training))
    out = None
    for name, model in bundle.models.items():
        is_segment = F.col("segment") == name
        part = segment_reasons(loans.where(is_segment), known.where(is_segment), model)
        out = part if out is None else out.unionByName(part)
    return out
