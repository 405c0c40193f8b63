"""Toxic passages by maximum-scoring segments over token log-odds.

Learning: a word's score is the log-odds that a document holding it is toxic,
with a Dirichlet prior centred on the odds of its 8-byte beginning, whose prior is
centred on its 5-byte beginning, whose prior is the overall rate. Rare and unseen
words so borrow the evidence of words that begin alike.

Scoring: a single scan over a text finds every maximal segment, a run of words
whose total score no longer or shorter run around it beats. How often clean texts
hold a segment of some total is read off their largest segments, whose excesses
over a high threshold are exponential by extreme-value theory. The best segments of
a text are joined by the sum statistic for several high segments, and a logistic
curve fitted on held-back labelled texts turns that surprise into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duecast.llm.words import ALNUM, Words, find_words, mix, slices
from duecast.session import materialize

PREFIXES = (5, 8)  # bytes
PRIOR_TOKENS = 8.0
#: What every word costs a segment, in log-odds, so that segments end where the evidence does.
WORD_COST = 2.0
MIN_SURPRISE = 3.0
#: Different words of one text that the model learns from; of a longer text, about so many are drawn.
SAMPLED_WORDS = 20_000


def _units(words: Words) -> np.ndarray:
    """Codes of the two beginnings of each word and of the word, told apart by level."""
    levels = [words.codes(n) for n in PREFIXES] + [words.codes()]
    return np.stack([mix(c + np.uint64(k + 1)) for k, c in enumerate(levels)], axis=1)


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, end, total) of a sequence, in one pass.

    Each positive score either stands alone or joins the nearest earlier segment
    that the sum before it has not fallen below, which is reached by links.
    """
    total = np.cumsum(scores)
    found: list[tuple[int, int, float, float, int]] = []  # first, end, sum before, sum after, link
    for i in np.flatnonzero(scores > 0).tolist():
        after = float(total[i])
        first, before = i, after - float(scores[i])
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= after:
                break
            first, before = found[j][0], found[j][2]
            del found[j:]
        found.append((first, i + 1, before, after, j))
    return [(a, b, high - low) for a, b, low, high, _ in found]


@dataclass
class ToxicityModel:
    """Scores of known word beginnings and words, and the calibration of the best segment."""

    codes: np.ndarray
    scores: np.ndarray
    decay: float = 1.0
    log_rate: float = 0.0
    slope: float = 0.0
    intercept: float = -20.0

    def token_scores(self, words: Words) -> np.ndarray:
        """The score of the longest known unit of each word."""
        out = np.full(len(words.start), -WORD_COST)
        if len(self.codes):
            for codes in _units(words).T:
                at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
                out = np.where(self.codes[at] == codes, self.scores[at], out)
        return out

    def surprise(self, totals: list[float], n_words: int) -> float:
        """Minus the log of the chance that clean text of this length has segments as good as the best r of these.

        r is the number that makes the chance smallest. 0 is no surprise at all.
        """
        excess = sorted((self.decay * t - self.log_rate - math.log(max(n_words, 1)) for t in totals), reverse=True)
        most = total = 0.0
        for r, x in enumerate(excess, 1):
            if x <= 0:
                break
            total += x
            most = max(most, total - (r - 1) * math.log(total) + math.lgamma(r + 1) + math.lgamma(r))
        return most

    def probability(self, surprise: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * surprise + self.intercept, -50, 50)))


def _scan(model: ToxicityModel, texts: pa.Array) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    words = find_words(texts, ALNUM)
    scores = model.token_scores(words)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        yield b - a, segments(scores[a:b])


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add toxicity (0 to 1) and toxic_passages (first_word, end_word, surprise) to documents.

    Passages are the segments that clean text of the same length would hold with a
    chance below exp(-MIN_SURPRISE). A null or empty text has no passage and the
    lowest score. All columns and rows are kept; existing columns of the two names
    are replaced.
    """
    docs = docs.drop("toxicity", "toxic_passages")
    added = "toxicity double, toxic_passages array<struct<first_word: bigint, end_word: bigint, surprise: double>>"
    schema = StructType([*docs.schema.fields, *StructType.fromDDL(added).fields])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("surprise", pa.float64())]))
        for part in slices(batches):
            best, spans = [], []
            for n_words, found in _scan(model, part.column("text")):
                rated = [(a, b, model.surprise([total], n_words)) for a, b, total in found]
                best.append(model.surprise([total for *_, total in found], n_words))
                spans.append([dict(zip(("first_word", "end_word", "surprise"), r)) for r in rated if r[2] >= MIN_SURPRISE])
            columns = [*part.columns, pa.array(model.probability(np.array(best))), pa.array(spans, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "toxicity", "toxic_passages"])

    return docs.mapInArrow(scored, schema)


def sample_labels(labels: DataFrame, max_rows: int) -> tuple[DataFrame, dict[int, float]]:
    """About max_rows / 2 labelled ids of each class (all of a rarer one), by a hash of the id, and the share of each class drawn."""
    shares = {r["toxic"]: min(1.0, max_rows / 2 / r["n"]) for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = F.when(F.col("toxic") == 1, shares.get(1, 1.0)).otherwise(shares.get(0, 1.0))
    return labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000), shares


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 6_000) -> ToxicityModel:
    """Learn from the texts of labelled documents (labels: doc_id, toxic 0 or 1).

    About `max_rows` labelled documents are used, whatever the size of the corpus, half of
    them toxic if there are as many: two thirds for the word scores, one third for the
    calibration, which is then corrected for the share of each class that was drawn. Rows
    without an id, a text or a label are left out. Without toxic examples, everything
    scores near 0.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    chosen, shares = sample_labels(materialize(known, "known-labels"), max_rows)
    rows = materialize(
        docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .dropDuplicates(["text"])
        .select("text", "toxic", (F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(3)) == 0).alias("held_back")),
        "toxicity-sample",
    )
    model = _calibrate(_token_model(rows.where("not held_back")), rows.where("held_back"))
    model.intercept += math.log(shares.get(0, 1.0) / shares.get(1, 1.0))
    return model


def _token_model(rows: DataFrame) -> ToxicityModel:
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = find_words(part.column("text"), ALNUM)
            toxic = part.column("toxic").to_numpy(zero_copy_only=False)[words.row]
            units = _units(words)
            # A word counts once for each text, so that repetitive texts weigh no more than others.
            once = np.unique(mix(units[:, -1]) + words.row.astype(np.uint64), return_index=True)[1]
            share = SAMPLED_WORDS / np.maximum(np.bincount(words.row[once], minlength=part.num_rows), SAMPLED_WORDS)
            once = once[mix(units[once, -1]) / 2.0**64 <= share[words.row[once]]]
            columns = [pa.array(u.view(np.int64)) for u in units[once].T.copy()]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(toxic[once], pa.int32())], names=["a", "b", "c", "toxic"])

    table = (
        rows.select("text", "toxic").mapInArrow(counts, "a bigint, b bigint, c bigint, toxic int")
        .groupBy("a", "b", "c").agg(F.sum("toxic").alias("hits"), F.count("*").alias("n")).toPandas()
    )
    if not len(table) or not table["hits"].sum():
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0))
    rate = min(table["hits"].sum() / table["n"].sum(), 0.99)
    parent, codes, scores = None, [], []
    base = np.log(rate / (1 - rate))
    for level in ("a", "b", "c"):
        unit = table.groupby(level).agg(hits=("hits", "sum"), n=("n", "sum"), up=({"a": "a", "b": "a", "c": "b"}[level], "first"))
        prior = rate if parent is None else unit["up"].map(parent)
        share = (unit["hits"] + PRIOR_TOKENS * prior) / (unit["n"] + PRIOR_TOKENS)
        # A unit that says the same as its beginning needs no entry of its own.
        differs = np.abs(np.log(share / (1 - share)) - np.log(prior / (1 - prior))).to_numpy() > 0.1
        codes.append(unit.index.to_numpy(np.int64).view(np.uint64)[differs])
        scores.append(np.log(share / (1 - share)).to_numpy()[differs] - base)
        parent = share
    codes, scores = np.concatenate(codes), np.concatenate(scores)
    order = np.argsort(codes)
    return ToxicityModel(codes[order], scores[order] - WORD_COST)


def _calibrate(model: ToxicityModel, rows: DataFrame) -> ToxicityModel:
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [(n, [t for *_, t in s]) for n, s in _scan(model, part.column("text"))]
            columns = [pa.array([n for n, _ in found], pa.int64()), pa.array([t for _, t in found], pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([*columns, part.column("toxic")], names=["n", "totals", "toxic"])

    table = rows.select("text", "toxic").mapInArrow(totals, "n bigint, totals array<double>, toxic int").toPandas()
    clean = table[table["toxic"] == 0]
    if clean["n"].sum() == 0 or not table["toxic"].any():
        return model
    segment = np.sort(np.concatenate([*clean["totals"], [0.0]]))
    threshold = segment[int(0.9 * len(segment))]
    over = segment[segment >= threshold]
    model.decay = float(1 / max((over - threshold).mean(), 0.1))
    model.log_rate = float(np.log(len(over) / clean["n"].sum()) + model.decay * threshold)
    x = np.array([model.surprise(list(t), n) for t, n in zip(table["totals"], table["n"])])
    y = table["toxic"].to_numpy(float)
    w = np.zeros(2)
    features = np.stack([x, np.ones(len(x))], axis=1)
    for _ in range(50):  # Newton steps with a small ridge, so separable labels stay finite
        p = 1 / (1 + np.exp(-np.clip(features @ w, -50, 50)))
        grad = features.T @ (p - y) + 1e-2 * w
        w = w - np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + 1e-2 * np.eye(2), grad)
    model.slope, model.intercept = float(w[0]), float(w[1])
    return model

