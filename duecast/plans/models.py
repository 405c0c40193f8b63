"""One boosted-tree classifier per risk segment: preparation, training, evaluation, storage.

Preparation follows the training rows through the same steps for every
segment: draw the sample, one-hot encode with a vocabulary fitted on it, apply
the segment repairs, drop features correlated above the threshold with an
earlier feature, split train and test by loan, rebalance the training rows and
fit `GBTClassifier`. Only small results reach the driver: the vocabulary, the
correlation matrix of the features, class counts and metrics.

`ModelBundle` keeps the three models with the vocabulary, each segment's
ordered feature list, the dropped columns and the parameters, so scoring can
rebuild exactly the training design matrix.
"""

from __future__ import annotations

import itertools
import json
import random
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Correlation
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from duecast.config import CATEGORICAL_COLUMNS, DEFAULT, SEGMENTS, TIER_LABELS, BookConfig
from duecast.operators import correlation, evaluation, sampling
from duecast.operators.encoding import Vocabulary
from duecast.operators.segments import repair_segments

KEY = ["loan_id", "label_month"]
# Columns that never enter a model: keys, the label, the segment and identifiers.
NON_FEATURES = {"loan_id", "label_month", "label", "segment", "split", "governorate", "product_id"}
TIER_FEATURES = [f"overdue_tier_{t}" for t in TIER_LABELS]

# Fixed parameters used when no search is run.
DEFAULT_PARAMS = {
    "maxIter": 100,
    "maxDepth": 4,
    "minInstancesPerNode": 2,
    "minInfoGain": 0.0,
    "subsamplingRate": 0.8,
    "featureSubsetStrategy": "0.8",
    "stepSize": 0.1,
}

# The search space: 4 x 5 x 5 x 3 x 3 x 4 = 3,600 points. Spark's minInfoGain is
# a per-row average gain, so the penalty values are rescaled from a total-gain scale.
SEARCH_SPACE = {
    "maxIter": [100, 200, 500, 750],
    "minInstancesPerNode": [1, 2, 4, 5, 10],
    "minInfoGain": [0.0005, 0.001, 0.0015, 0.002, 0.005],
    "subsamplingRate": [0.6, 0.8, 1.0],
    "featureSubsetStrategy": ["0.6", "0.8", "1.0"],
    "maxDepth": [3, 4, 5, 6],
}


def design_columns(rows: DataFrame, vocab: Vocabulary) -> list[str]:
    """Ordered numeric features: the numeric columns of the rows, then the dummies."""
    numeric = [
        f.name
        for f in rows.schema.fields
        if isinstance(f.dataType, NumericType) and f.name not in NON_FEATURES
    ]
    return numeric + vocab.feature_names


def encode(rows: DataFrame, vocab: Vocabulary, check: bool = False) -> DataFrame:
    """Drop identifiers, one-hot encode the categories and fill numeric nulls with -1."""
    if check:
        vocab.check(rows)
    out = vocab.encode_wide(rows.drop("governorate", "product_id"))
    numeric = [
        f.name for f in out.schema.fields if isinstance(f.dataType, NumericType) and f.name not in NON_FEATURES
    ]
    return out.fillna(-1, subset=numeric)


def assemble(rows: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    cast = rows.withColumns({c: F.col(f"`{c}`").cast("double") for c in features})
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="keep").transform(cast)


def correlated_features(rows: DataFrame, features: list[str], threshold: float) -> list[str]:
    """Features to drop: |r| above the threshold with any earlier feature (tier dummies exempt).

    The matrix is computed distributed by MLlib; only its n x n values come back.
    """
    if len(features) < 2:
        return []
    vec = assemble(rows, features, "_corr").select("_corr")
    matrix = Correlation.corr(vec, "_corr").head()[0].toArray().tolist()
    return correlation.dropped_columns(features, matrix, threshold, exempt=TIER_FEATURES)


def gbt(params: dict, seed: int) -> GBTClassifier:
    return GBTClassifier(featuresCol="features", labelCol="label", lossType="logistic", seed=seed, **params)


@dataclass
class SegmentModel:
    segment: str
    features: list[str]
    dropped: list[str]
    params: dict
    model: GBTClassificationModel | None = None
    report: list[dict] = field(default_factory=list)
    # Shares of the training rows of both labels that rebalancing kept.
    kept: dict = field(default_factory=lambda: {"missed": 1.0, "paid": 1.0})

    def score(self, rows: DataFrame) -> DataFrame:
        """Probability of label 1 and the predicted label for each row."""
        out = self.model.transform(assemble(rows, self.features))
        return out.withColumn("probability", vector_to_array("probability")[1])


@dataclass
class ModelBundle:
    vocabulary: Vocabulary
    models: dict[str, SegmentModel]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write every model and a manifest of vocabulary, features, dropped columns and parameters."""
        for seg, m in self.models.items():
            m.model.write().overwrite().save(f"{path}/{seg}")
        manifest = {
            "vocabulary": json.loads(self.vocabulary.to_json()),
            "segments": {
                seg: {"features": m.features, "dropped": m.dropped, "params": m.params, "report": m.report, "kept": m.kept}
                for seg, m in self.models.items()
            },
        }
        spark.createDataFrame([(json.dumps(manifest),)], "manifest string").coalesce(1).write.mode(
            "overwrite"
        ).text(f"{path}/manifest")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ModelBundle":
        text = spark.read.text(f"{path}/manifest").head()[0]
        manifest = json.loads(text)
        vocab = Vocabulary.from_json(json.dumps(manifest["vocabulary"]))
        models = {}
        for seg, d in manifest["segments"].items():
            models[seg] = SegmentModel(
                seg, d["features"], d["dropped"], d["params"], GBTClassificationModel.load(f"{path}/{seg}"), d["report"], d["kept"]
            )
        return cls(vocab, models)

    def describe(self, spark: SparkSession) -> DataFrame:
        rows = [
            (
                seg,
                len(m.features),
                m.features,
                m.dropped,
                json.dumps(m.params, sort_keys=True),
                m.model.getNumTrees,
            )
            for seg, m in self.models.items()
        ]
        return spark.createDataFrame(
            rows,
            "segment string, n_features int, features array<string>, dropped array<string>, "
            "params string, n_trees int",
        )


def segment_frames(rows: DataFrame, vocab: Vocabulary, cfg: BookConfig = DEFAULT) -> dict:
    """Per segment: the repaired, encoded rows, the kept feature list and the dropped columns."""
    enc = repair_segments(encode(rows, vocab))
    features = design_columns(rows.drop(*CATEGORICAL_COLUMNS), vocab)
    out = {}
    for seg in SEGMENTS:
        part = enc.where(F.col("segment") == seg)
        dropped = correlated_features(part, features, cfg.correlation_threshold)
        out[seg] = (part, [c for c in features if c not in dropped], dropped)
    return out


def _label_counts(rows: DataFrame) -> dict[int, int]:
    return {int(r["label"]): r["count"] for r in rows.groupBy("label").count().collect()}


def _fit_segment(seg: str, part: DataFrame, features: list[str], dropped: list[str], cfg: BookConfig,
                 params: dict, seed: int) -> SegmentModel:
    """Split, rebalance, fit and evaluate one segment's model."""
    split = sampling.train_test_split(part, cfg.test_fraction, cfg.split_seed)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    ratio = cfg.undersample_ratios.get(seg)
    before = _label_counts(train) if ratio is not None else {}
    if len(before) > 1:  # with one label only, there is nothing to balance
        train = sampling.undersample(train, ratio, KEY, seed=seed)
    fit_rows = assemble(train, features).select("features", F.col("label").cast("double")).persist()
    # Build the cache before fitting: the learner reads its input several times and
    # zips those reads, so every read must see the same partitions.
    after = _label_counts(fit_rows)
    try:
        model = gbt(params, cfg.model_seed).fit(fit_rows)
    finally:
        fit_rows.unpersist()
    seg_model = SegmentModel(seg, features, dropped, params, model)
    if len(before) > 1:
        seg_model.kept = {name: after.get(label, 0) / before[label] if before.get(label) else 1.0 for name, label in (("missed", 1), ("paid", 0))}
    scored = seg_model.score(test).select("label", F.col("prediction").cast("int"))
    seg_model.report = [r.asDict() for r in evaluation.classification_report(scored).collect()]
    return seg_model


def train_segment_models(
    rows: DataFrame,
    cfg: BookConfig = DEFAULT,
    params: dict | None = None,
    sample_size: int | None = None,
    seed: int = 7,
    parallelism: int = len(SEGMENTS),
) -> tuple[ModelBundle, DataFrame]:
    """Train the three segment models; returns the bundle and a per-segment evaluation report.

    The segments are fitted concurrently (`parallelism` threads submitting Spark
    jobs), since each boosting iteration is a small job that leaves most cores idle.
    """
    from concurrent.futures import ThreadPoolExecutor

    spark = rows.sparkSession
    params = dict(params or DEFAULT_PARAMS)
    sample = sampling.exact_sample(rows, sample_size or cfg.sample_size, KEY, seed).persist()
    # Every category of the training rows is known to the encoder, also those outside the sample.
    vocab = Vocabulary.fit(rows, CATEGORICAL_COLUMNS)
    try:
        frames = segment_frames(sample, vocab, cfg)
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            futures = {
                seg: pool.submit(_fit_segment, seg, part, features, dropped, cfg, params, seed)
                for seg, (part, features, dropped) in frames.items()
            }
            models = {seg: f.result() for seg, f in futures.items()}
    finally:
        sample.unpersist()
    report = spark.createDataFrame(
        [dict(r, segment=m.segment) for m in models.values() for r in m.report],
        "row_name string, precision double, recall double, f1 double, support bigint, segment string",
    ).select("segment", "row_name", "precision", "recall", "f1", "support")
    return ModelBundle(vocab, models), report


def candidate_grid(n: int = 40, seed: int = 42) -> list[dict]:
    """A seeded draw of n distinct points from the 3,600-point search space."""
    keys = list(SEARCH_SPACE)
    points = list(itertools.product(*[SEARCH_SPACE[k] for k in keys]))
    rng = random.Random(seed)
    return [dict(zip(keys, p)) for p in rng.sample(points, min(n, len(points)))]


def tune_segment(
    train: DataFrame, features: list[str], candidates: list[dict], cfg: BookConfig = DEFAULT, folds: int = 5,
    parallelism: int = 5,
) -> tuple[dict, list[float]]:
    """Cross-validate candidate parameters by positive-class F1; returns the best and all scores.

    Folds are assigned by a seeded hash of the loan, so a loan never sits in
    both the fitting and the validation part of a fold.
    """
    rows = assemble(train, features).withColumn(
        "fold", F.pmod(sampling.key_hash(["loan_id"], cfg.split_seed), F.lit(folds)).cast("int")
    ).select("features", F.col("label").cast("double"), "fold").persist()
    rows.count()
    est = gbt({}, cfg.model_seed)
    builder = ParamGridBuilder()
    grid = []
    for cand in candidates:
        pm = {est.getParam(k): v for k, v in cand.items()}
        grid.append(pm)
    evaluator = MulticlassClassificationEvaluator(
        labelCol="label", metricName="fMeasureByLabel", metricLabel=1.0
    )
    cv = CrossValidator(
        estimator=est, estimatorParamMaps=grid or builder.build(), evaluator=evaluator,
        numFolds=folds, foldCol="fold", parallelism=parallelism, seed=cfg.model_seed,
    )
    fitted = cv.fit(rows)
    rows.unpersist()
    scores = list(fitted.avgMetrics)
    best = candidates[max(range(len(scores)), key=scores.__getitem__)]
    return best, scores
