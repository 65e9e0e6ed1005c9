"""Cross-validated model search over classifier families.

Candidates are random forest, decision tree, logistic regression and
Gaussian naive Bayes, each with and without unit-range scaling, over a small
seeded grid.  All are judged on the precomputed stratified ``fold`` column, so
folds are identical for every candidate and independent of partitioning.
Candidates are fitted from parallel threads; each fit is itself a distributed
Spark job.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression,
                                       NaiveBayes, RandomForestClassifier)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raritas.ml.model import plain_inputs, spread, with_label
from raritas.ml.scaling import UnitRangeScaler, scaled_names

SEED = 42
FOLDS = 5


@dataclass
class Candidate:
    name: str
    family: str
    scaled: bool
    settings: dict


def _classifier(family: str):
    if family == "random_forest":
        return RandomForestClassifier(labelCol="label", featuresCol="features", seed=SEED,
                                      maxBins=128, impurity="gini", bootstrap=True,
                                      maxMemoryInMB=1024)
    if family == "decision_tree":
        return DecisionTreeClassifier(labelCol="label", featuresCol="features", seed=SEED,
                                      maxBins=128)
    if family == "logistic_regression":
        return LogisticRegression(labelCol="label", featuresCol="features", maxIter=50)
    if family == "naive_bayes":
        return NaiveBayes(labelCol="label", featuresCol="features", modelType="gaussian")
    raise ValueError(f"unknown family {family!r}")


#: Settings each family may take; the search draws a seeded budget of them.
SETTING_SPACE = {
    "random_forest": {"numTrees": [20, 50, 100], "maxDepth": [6, 10, 12],
                      "featureSubsetStrategy": ["0.2", "0.5", "sqrt"]},
    "decision_tree": {"maxDepth": [4, 8, 12], "minInstancesPerNode": [1, 2, 5]},
    "logistic_regression": {"regParam": [0.0, 0.01, 0.1], "elasticNetParam": [0.0, 0.5]},
    "naive_bayes": {"smoothing": [1.0]},
}


def candidates(budget_per_family: int = 2, seed: int = SEED) -> list[Candidate]:
    """Seeded draw of settings per family, each with and without scaling."""
    rng = random.Random(seed)
    out = []
    for family, space in SETTING_SPACE.items():
        keys = sorted(space)
        grid = [{}]
        for k in keys:
            grid = [dict(g, **{k: v}) for g in grid for v in space[k]]
        picks = rng.sample(grid, min(budget_per_family, len(grid)))
        for i, settings in enumerate(picks):
            for scaled in (False, True):
                name = f"{family}{'_scaled' if scaled else ''}_{i}"
                out.append(Candidate(name, family, scaled, settings))
    return out


def input_stages(features: Sequence[str], scaled: bool) -> list:
    """Stages that gather the feature columns, rescaled or not, in one vector."""
    stages, inputs = plain_inputs(features)
    if scaled:
        stages.append(UnitRangeScaler(inputCols=inputs))
        inputs = scaled_names(inputs)
    return [*stages, VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")]


def candidate_classifier(c: Candidate):
    clf = _classifier(c.family)
    return clf.copy({clf.getParam(k): v for k, v in c.settings.items()})


def candidate_pipeline(c: Candidate, features: Sequence[str]) -> Pipeline:
    return Pipeline(stages=[*input_stages(features, c.scaled), candidate_classifier(c)])


def cross_validate(train: DataFrame, features: Sequence[str], cands: Sequence[Candidate],
                   parallelism: int = 8) -> list[tuple[Candidate, float]]:
    """Mean fold accuracy of each candidate; ``train`` carries a ``fold`` column.

    The feature vectors of a fold are made once, scaled and unscaled, and shared by
    all candidates.  Raises ``ValueError`` unless folds 0 to 4 all have rows.
    """
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction",
                                                  metricName="accuracy")
    data = spread(with_label(train)).cache()
    totals = dict.fromkeys((c.name for c in cands), 0.0)

    def vectors(fold: int, scaled: bool) -> tuple[DataFrame, DataFrame]:
        learned, held_out = data.where(F.col("fold") != fold), data.where(F.col("fold") == fold)
        inputs = Pipeline(stages=input_stages(features, scaled)).fit(learned)
        return tuple(inputs.transform(rows).select("label", "features").cache() for rows in (learned, held_out))

    # Each fit is a chain of small Spark jobs; running candidates from several
    # threads lets the scheduler overlap them.
    try:
        folds = {r["fold"] for r in data.select("fold").distinct().limit(FOLDS + 1).collect()}
        if folds != set(range(FOLDS)):
            raise ValueError(f"folds 0 to {FOLDS - 1} must all have rows, and no others; found {folds}")
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            for fold in range(FOLDS):
                made = {scaled: vectors(fold, scaled) for scaled in {c.scaled for c in cands}}

                def score(c: Candidate) -> float:
                    learned, held_out = made[c.scaled]
                    return evaluator.evaluate(candidate_classifier(c).fit(learned).transform(held_out))

                for c, accuracy in zip(cands, pool.map(score, cands)):
                    totals[c.name] += accuracy
                for rows in sum(made.values(), ()):
                    rows.unpersist()
        return [(c, totals[c.name] / FOLDS) for c in cands]
    finally:
        data.unpersist()


def leaderboard(spark: SparkSession, scores: Sequence[tuple[Candidate, float]],
                top: int = 3) -> DataFrame:
    """candidate, family, scaled, cv_accuracy, rank (ties by name), top flag."""
    ordered = sorted(scores, key=lambda s: (-s[1], s[0].name))
    rows = [(c.name, c.family, c.scaled, acc, i + 1, i < top)
            for i, (c, acc) in enumerate(ordered)]
    return spark.createDataFrame(
        rows, "candidate string, family string, scaled boolean, cv_accuracy double, "
              "rank int, top boolean")


def refit_best(train: DataFrame, features: Sequence[str],
               scores: Sequence[tuple[Candidate, float]]) -> tuple[Candidate, PipelineModel]:
    best = sorted(scores, key=lambda s: (-s[1], s[0].name))[0][0]
    return best, candidate_pipeline(best, features).fit(spread(with_label(train)))
