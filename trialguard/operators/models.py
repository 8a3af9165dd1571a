"""Classifiers on standardized features with MLlib, and their ensembles.

Training rows carry ``weight`` (class-balanced). Fits run on a layout that
depends only on the rows (hash-partitioned and sorted by nct_id), so a refit
with the same seed and rows gives the same model. Only model parameters come
back to the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import (GBTClassifier, LinearSVC, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialguard.vocab import FEATURES

BASE_MODELS = ("logistic_regression", "random_forest", "gradient_boosting", "subsampled_boosting")


def assemble(df: DataFrame, features=FEATURES) -> DataFrame:
    """Add the ``features`` vector column."""
    return VectorAssembler(inputCols=list(features), outputCol="features",
                           handleInvalid="error").transform(df)


ROWS_PER_PARTITION = 100_000


def stable_layout(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Partition by a hash of nct_id and sort within partitions, so that
    seeded per-partition sampling sees the same rows in the same order.

    The partition count follows the row count alone (one per
    ``ROWS_PER_PARTITION`` rows), so a fit doesn't depend on session settings;
    iterative fits launch one job per iteration, and tiny partitions only add
    scheduling time.
    """
    rows = df.count() if rows is None else rows
    parts = max(1, -(-rows // ROWS_PER_PARTITION))
    return df.repartition(parts, "nct_id").sortWithinPartitions("nct_id")


def estimator(name: str, weight_sum: float | None = None, seed: int = 42):
    """An MLlib estimator by model name, with this library's settings."""
    if name == "logistic_regression":
        # sum_i w_i logloss_i + 0.5 |b|^2 equals weight_sum x (Spark's objective) for
        # regParam = 1 / weight_sum, no elastic net and no internal standardization
        return LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                                  regParam=1.0 / (weight_sum or 1.0), elasticNetParam=0.0,
                                  standardization=False, fitIntercept=True, maxIter=1000,
                                  tol=1e-10, family="binomial")
    if name == "random_forest":
        return RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                                      numTrees=40, maxDepth=6, seed=seed)
    if name == "gradient_boosting":
        return GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                             maxIter=25, maxDepth=4, stepSize=0.1, seed=seed)
    if name == "subsampled_boosting":
        return GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                             maxIter=25, maxDepth=4, stepSize=0.1, subsamplingRate=0.7,
                             featureSubsetStrategy="sqrt", seed=seed)
    if name == "linear_svm":
        return LinearSVC(featuresCol="features", labelCol="label", weightCol="weight",
                         regParam=0.01, maxIter=100, standardization=False)
    raise ValueError(f"unknown model {name}")


def fit(name: str, train: DataFrame, features=FEATURES, seed: int = 42):
    """Fit model ``name`` on weighted, standardized training rows."""
    return fit_all([name], train, features, seed)[name]


def fit_all(names, train: DataFrame, features=FEATURES, seed: int = 42) -> dict:
    """Fit several models on the same weighted, standardized training rows.

    The rows are laid out and assembled once. They are persisted for the fits
    (boosting and L-BFGS read them once per iteration) and released afterwards.
    """
    data = assemble(stable_layout(train.select("nct_id", "label", "weight", *features)),
                    features).select("label", "weight", "features")
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # also fills the cache, which fits that start together would each compute
        weight_sum = data.agg(F.sum("weight")).first()[0]
        return run_concurrently({n: (lambda n=n: estimator(n, weight_sum, seed).fit(data)) for n in names})
    finally:
        data.unpersist()


def run_concurrently(jobs: dict, parallelism: int = 4) -> dict:
    """Run independent jobs (model fits, evaluations) concurrently: ``jobs``
    maps a key to a zero-argument callable, and the result maps each key to
    its return value. Small fits and metric jobs leave most of the cluster
    idle between their stages, so running a few at once (as MLlib's
    cross-validator does) shortens the wall time without changing any result."""
    if parallelism <= 1 or len(jobs) <= 1:
        return {k: job() for k, job in jobs.items()}
    with ThreadPoolExecutor(max_workers=min(parallelism, len(jobs))) as pool:
        futures = {k: pool.submit(job) for k, job in jobs.items()}
        return {k: f.result() for k, f in futures.items()}


def class1_score(model, df: DataFrame, features=FEATURES) -> DataFrame:
    """``df`` with ``score``: the class-1 probability, or the signed margin for an SVM."""
    out = model.transform(assemble(df, features))
    if "probability" in out.columns:
        score = vector_to_array("probability")[1]
    else:
        score = vector_to_array("rawPrediction")[1]
    return out.withColumn("score", score.cast("double")).drop(
        "features", "rawPrediction", "probability", "prediction")


def margin_probability(scored: DataFrame) -> DataFrame:
    """The scored rows with an SVM's margin mapped into [0, 1] by the logistic function."""
    return scored.withColumn("score", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("score"))))


def score_rows(model, df: DataFrame, features=FEATURES) -> DataFrame:
    """nct_id, label and score of every row."""
    return class1_score(model, df, features).select("nct_id", "label", "score")


def coefficients(model, features=FEATURES) -> list[tuple[str, float]]:
    """A linear model's coefficients by feature, then the intercept."""
    coefs = model.coefficients.toArray().tolist()
    return list(zip(features, coefs)) + [("(intercept)", float(model.intercept))]


def importances(model, features=FEATURES) -> list[tuple[str, float]]:
    """A model's own importances: impurity-based (sum 1) for trees, the
    absolute coefficient for linear models."""
    if hasattr(model, "featureImportances"):
        values = model.featureImportances.toArray().tolist()
    else:
        values = [abs(v) for v in model.coefficients.toArray().tolist()]
    return list(zip(features, [float(v) for v in values]))


def base_scores(models: dict, df: DataFrame, features=FEATURES) -> DataFrame:
    """One column per base model with its class-1 score. Each model adds a
    projection to the same plan; no joins."""
    out = df.select("nct_id", "label", *features)
    for name, model in models.items():
        out = class1_score(model, out, features).withColumnRenamed("score", name)
    return out.select("nct_id", "label", *models.keys())


def weighted_score(weights: dict) -> F.Column:
    total = F.lit(0.0)
    for name, w in weights.items():
        total = total + F.lit(float(w)) * F.col(name)
    return total


def ensemble_score(df: DataFrame, models: dict, weights: dict | None = None, meta=None,
                   features=FEATURES) -> DataFrame:
    """``df`` with ``score`` of a whole ensemble: every member scores each row,
    then ``meta`` (a model over the members' scores) or, without one, the
    weighted mean combines them. All in one projection; other columns stay."""
    out = df
    for name, model in models.items():
        out = class1_score(model, out, features).withColumnRenamed("score", name)
    out = out.withColumn("score", weighted_score(weights)) if meta is None else class1_score(meta, out, list(models))
    return out.drop(*models)
