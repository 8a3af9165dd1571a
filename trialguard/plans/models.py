"""Model jobs: splits, scaling, weights, classifiers, ensembles, explanations,
the split study, the leaderboard, the dashboard and batch scoring.

Training and test rows are materialised once per job in the shared
checkpoint folder (``cut_lineage``): model fits make many passes, and a lost
executor then recomputes from that table instead of from the raw scans.
Scalers, weights, SMOTE rows, thresholds and ensemble weights are fitted on
training rows only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialguard.functions.frames import with_scalars
from trialguard.operators import explain as ex
from trialguard.operators import features as fe
from trialguard.operators import metrics as me
from trialguard.operators import models as mo
from trialguard.operators import profile as pr
from trialguard.operators import sampling as sa
from trialguard.operators.kernel_svm import kernel_svm_scores
from trialguard.operators.sampled_shap import ensemble_contributions
from trialguard.operators.tree_shap import mean_absolute, tree_importance
from trialguard.plans import common
from trialguard.session import cut_lineage, output_dir, run_dir
from trialguard.sources import model_store
from trialguard.sources.csv import write_csv
from trialguard.sources.registry import read_clean
from trialguard.vocab import FEATURES

SEED = 42
CANDIDATES = ("logistic_regression", "random_forest", "gradient_boosting",
              "subsampled_boosting", "linear_svm")


# --- training tables -----------------------------------------------------------

def _time_rows(spark: SparkSession, root: str, labelled: DataFrame | None = None) -> DataFrame:
    labelled = common.labelled(spark, root) if labelled is None else labelled
    return labelled.withColumn("split", fe.split_column()).filter(F.col("split").isNotNull())


def _random_rows(spark: SparkSession, root: str, labelled: DataFrame | None = None
                 ) -> DataFrame:
    labelled = cut_lineage(common.labelled(spark, root)) if labelled is None else labelled
    return sa.stratified_split(labelled, 0.2, SEED)


def _prepared(rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(weighted standardized training rows, standardized test rows, scaler).

    The labelled rows are materialised once; the scaler (one row) is fitted on
    that copy, and the standardized rows are a projection of it."""
    kept = cut_lineage(rows.select("nct_id", "label", "split", *FEATURES))
    scaler = cut_lineage(sa.fit_scaler(kept.filter(F.col("split") == "train")))
    z = sa.apply_scaler(kept, scaler)
    train = sa.balanced_weights(z.filter(F.col("split") == "train"))
    test = z.filter(F.col("split") == "test")
    return train, test, scaler


def _auc(scored: DataFrame) -> float | None:
    return me.roc_auc(scored).first()["auc"]


# --- small jobs ----------------------------------------------------------------

def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """20% of the labelled trials held out, in proportion per label."""
    return _random_rows(spark, root).select("nct_id", "label", "split")


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Time-split rows z-scored with training statistics."""
    rows = _time_rows(spark, root).select("nct_id", "split", *FEATURES)
    return sa.standardize(rows).select("nct_id", "split", *FEATURES)


def balanced_weights(spark: SparkSession, root: str) -> DataFrame:
    """Class-balancing weights of the time-split training rows."""
    train = _time_rows(spark, root).filter(F.col("split") == "train").select("nct_id", "label")
    return sa.balanced_weights(train).select("nct_id", "label", "weight")


def logistic_regression(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the class-balanced L2 logistic regression (time split)."""
    train, _, _ = _prepared(_time_rows(spark, root))
    model = mo.fit("logistic_regression", train)
    return spark.createDataFrame(mo.coefficients(model), "feature string, coefficient double")


def _single(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        train, test, _ = _prepared(_time_rows(spark, root))
        return mo.score_rows(mo.fit(name, train, seed=SEED), test)
    job.__name__ = name
    job.__doc__ = f"Test-row scores of {name.replace('_', ' ')} trained on the time split."
    return job


random_forest = _single("random_forest")
gradient_boosting = _single("gradient_boosting")
subsampled_boosting = _single("subsampled_boosting")
linear_svm = _single("linear_svm")


def kernel_svm(spark: SparkSession, root: str) -> DataFrame:
    """Margins of the time split's test trials under an SVM with curved boundaries."""
    train, test, _ = _prepared(_time_rows(spark, root))
    return kernel_svm_scores(train, test, seed=SEED).select("nct_id", "label", "score")


def smote(spark: SparkSession, root: str) -> DataFrame:
    """Synthetic minority rows interpolated between standardized positive training rows."""
    train, _, _ = _prepared(_time_rows(spark, root))
    return sa.smote(train, k=5, ratio=1.0, seed=SEED)


# --- ensembles -----------------------------------------------------------------

def weighted_ensemble_scores(train: DataFrame, test: DataFrame
                             ) -> tuple[DataFrame, dict, dict, DataFrame]:
    """Base models fitted on training rows less a stratified validation share;
    weights are validation AUCs over their sum. The models' scaler is fitted
    without the validation rows too. Returns (test scores, models, weights,
    scaler)."""
    # the scaler, the fits and every model's validation read the split
    inner = cut_lineage(sa.stratified_split(train.drop("weight"), 0.2, SEED))
    scaler = cut_lineage(sa.fit_scaler(inner.filter(F.col("split") == "train")))
    inner = sa.apply_scaler(inner, scaler)
    fit_rows = sa.balanced_weights(inner.filter(F.col("split") == "train").drop("split"))
    valid = inner.filter(F.col("split") == "test").drop("split")
    models = mo.fit_all(mo.BASE_MODELS, fit_rows, seed=SEED)
    aucs = mo.run_concurrently({n: (lambda n=n: _auc(mo.score_rows(models[n], valid))) for n in models})
    usable = {k: v for k, v in aucs.items() if v is not None}
    if usable:
        total = sum(usable.values())
        weights = {k: usable.get(k, 0.0) / total for k in models}
    else:
        weights = {k: 1.0 / len(models) for k in models}
    scored = mo.ensemble_score(sa.apply_scaler(test, scaler), models, weights)
    return scored.select("nct_id", "label", "score"), models, weights, scaler


def stacking_scores(train: DataFrame, test: DataFrame, folds: int = 5,
                    full_models: dict | None = None) -> tuple[DataFrame, dict, object]:
    """Out-of-fold base scores for every training row (each from a fit on the
    other folds), a logistic meta-model on them, and meta scores of the test
    rows from base models fitted on all training rows."""
    folded = cut_lineage(sa.stratified_folds(train.drop("weight"), folds, SEED))
    # each fold's scaler is refitted without it, so held-out rows stay unseen
    scalers = {f: cut_lineage(sa.fit_scaler(folded.filter(F.col("fold") != f))) for f in range(folds)}
    rests = {f: sa.balanced_weights(sa.apply_scaler(
        folded.filter(F.col("fold") != f).drop("fold"), scalers[f])) for f in range(folds)}
    # two folds at a time keep the cluster busy with only two tables in the cache
    fitted = mo.run_concurrently({f: (lambda f=f: mo.fit_all(mo.BASE_MODELS, rests[f], seed=SEED))
                                  for f in range(folds)}, parallelism=2)
    parts = []
    for f in range(folds):
        held = sa.apply_scaler(folded.filter(F.col("fold") == f).drop("fold"), scalers[f])
        parts.append(mo.base_scores(fitted[f], held))
    oof = parts[0]
    for p in parts[1:]:
        oof = oof.unionByName(p)
    oof = cut_lineage(oof)
    meta_train = sa.balanced_weights(oof)
    meta = mo.fit("logistic_regression", meta_train, features=list(mo.BASE_MODELS))
    full_models = full_models or mo.fit_all(mo.BASE_MODELS, train, seed=SEED)
    test_base = mo.base_scores(full_models, test)
    scored = mo.score_rows(meta, test_base, features=list(mo.BASE_MODELS))
    return scored, full_models, meta


def weighted_ensemble(spark: SparkSession, root: str) -> DataFrame:
    """Validation-AUC-weighted mean of base-model scores on the time-split test rows."""
    train, test, _ = _prepared(_time_rows(spark, root))
    return weighted_ensemble_scores(train, test)[0]


def stacking(spark: SparkSession, root: str) -> DataFrame:
    """Logistic meta-model over out-of-fold base scores, on the stratified split."""
    train, test, _ = _prepared(_random_rows(spark, root))
    return stacking_scores(train, test)[0]


def cross_validation(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """Stratified five-fold cross-validated ROC AUC of the class-balanced logistic model."""
    labelled = common.labelled(spark, root).select("nct_id", "label", *FEATURES)
    folded = cut_lineage(sa.stratified_folds(labelled, folds, SEED))

    def one_fold(f: int):
        parts = folded.withColumn("split", F.when(F.col("fold") == f, "test").otherwise("train"))
        train, test, _ = _prepared(parts.drop("fold"))
        scored = mo.score_rows(mo.fit("logistic_regression", train), test)
        r = me.roc_auc(scored).first()
        return (str(f), r["positives"] + r["negatives"], r["positives"], r["auc"])

    done = mo.run_concurrently({f: (lambda f=f: one_fold(f)) for f in range(folds)})
    rows = [done[f] for f in range(folds)]
    aucs = [r[3] for r in rows if r[3] is not None]
    rows.append(("mean", sum(r[1] for r in rows), sum(r[2] for r in rows),
                 sum(aucs) / len(aucs) if aucs else None))
    return spark.createDataFrame(rows, "fold string, rows bigint, positives bigint, auc double")


# --- explanations --------------------------------------------------------------

def _linear_fit(spark: SparkSession, root: str):
    train, test, _ = _prepared(_time_rows(spark, root))
    model = mo.fit("logistic_regression", train)
    coefs = dict(mo.coefficients(model))
    return model, coefs, train, test


def shap_values(spark: SparkSession, root: str) -> DataFrame:
    """Per test row and feature, the linear model's contribution in log-odds."""
    _, coefs, train, test = _linear_fit(spark, root)
    return ex.shap_values(coefs, train, test)


def shap_importance(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute contribution per feature over the test rows."""
    _, coefs, train, test = _linear_fit(spark, root)
    return ex.shap_importance(coefs, train, test)


def _ranked(spark: SparkSession, root: str) -> DataFrame:
    labelled = cut_lineage(common.labelled(spark, root))
    train, _, scaler = _prepared(_time_rows(spark, root, labelled))
    coefs = dict(mo.coefficients(mo.fit("logistic_regression", train)))
    rows = sa.apply_scaler(labelled.select("nct_id", "label", *FEATURES), scaler)
    return ex.importance_rank(ex.shap_importance(coefs, train, rows))


def importance_rank(spark: SparkSession, root: str) -> DataFrame:
    """Features ranked by mean absolute contribution over the labelled trials."""
    return _ranked(spark, root)


def describe_importance(spark: SparkSession, root: str) -> DataFrame:
    """Ranked importances with catalog descriptions and groups."""
    return ex.describe_importance(_ranked(spark, root), read_clean(spark, root, "feature_catalog"))


def model_importance(spark: SparkSession, root: str) -> DataFrame:
    """The random forest's own impurity-based importances."""
    train, _, _ = _prepared(_time_rows(spark, root))
    model = mo.fit("random_forest", train, seed=SEED)
    return spark.createDataFrame(mo.importances(model), "feature string, importance double")


def partial_dependence(spark: SparkSession, root: str) -> DataFrame:
    """Mean logistic score with high_risk_term_count forced over a 10-step grid."""
    model, _, _, test = _linear_fit(spark, root)
    return ex.partial_dependence(model, test.select("nct_id", "label", *FEATURES))


def sampled_shap_values(spark: SparkSession, root: str, permutations: int = 10) -> DataFrame:
    """Per test row and feature, the random forest's sampled Shapley
    contribution to its class-1 probability against the training means."""
    train, test, _ = _prepared(_time_rows(spark, root))
    model = mo.fit("random_forest", train, seed=SEED)
    return ex.sampled_shap_values(model, test, ex.feature_means(train), permutations, SEED,
                                  log_odds=False)


TREE_MODELS = ("random_forest", "gradient_boosting", "subsampled_boosting")


def tree_model_importance(spark: SparkSession, root: str) -> DataFrame:
    """Per tree model and feature, the mean absolute exact Shapley contribution
    to the model's output over the stratified split's test rows."""
    train, test, _ = _prepared(_random_rows(spark, root))
    means = cut_lineage(ex.feature_means(train))
    fitted = mo.fit_all(TREE_MODELS, train, seed=SEED)
    parts = [tree_importance(model, test, means).select(F.lit(name).alias("model"), "feature", "importance")
             for name, model in fitted.items()]
    return reduce(DataFrame.unionByName, parts)


def ensemble_importance(spark: SparkSession, root: str) -> DataFrame:
    """Features ranked by their mean absolute Shapley contribution to the final
    score of each whole ensemble over the stratified split's test rows."""
    train, test, _ = _prepared(_random_rows(spark, root))
    _, w_models, weights, w_scaler = weighted_ensemble_scores(train, test)
    _, s_models, meta = stacking_scores(train, test)
    ensembles = {
        "weighted_ensemble": ({"models": w_models, "weights": weights, "meta": None},
                              sa.apply_scaler(train, w_scaler), sa.apply_scaler(test, w_scaler)),
        "stacking": ({"models": s_models, "weights": None, "meta": meta}, train, test)}
    parts = [ex.importance_rank(model_contributions({"kind": name, **bundle}, *rows)).select(
        F.lit(name).alias("model"), "feature", "importance", "rank") for name, (bundle, *rows) in ensembles.items()]
    return reduce(DataFrame.unionByName, parts)


def local_explanations(spark: SparkSession, root: str, samples: int = 100) -> DataFrame:
    """Local linear explanations of the logistic model for every high-risk test
    trial (score above 0.5), one row per trial and feature."""
    model, _, _, test = _linear_fit(spark, root)
    risky = mo.class1_score(model, test).filter(F.col("score") > 0.5).select("nct_id", *FEATURES)
    return ex.local_explanations(model, risky, samples=samples, seed=SEED)


# --- study, leaderboard, dashboard, scoring ------------------------------------

def _test_metrics(scored: DataFrame) -> dict:
    m = me.classification_metrics(scored).first().asDict()
    m["auc"] = _auc(scored)
    return m


def time_split_study(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The logistic model under a stratified random split and a 2021 time split;
    writes the year profiles, the split label distribution and the comparison.
    The labelled features feed seven outputs and are materialised once."""
    out = out or run_dir(spark, root, "time_split_study")
    labelled = cut_lineage(common.labelled(spark, root))
    profiles = {
        "year_summary": pr.year_summary(labelled),
        "trials_per_year": pr.trials_per_year(labelled),
        "year_histogram": pr.year_histogram(labelled, 30),
        "positive_year_histogram": pr.year_histogram(labelled, 20, positives_only=True),
        "split_label_distribution": pr.split_label_distribution(
            labelled.withColumn("split", fe.split_column())),
    }
    for name, df in profiles.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{out}/{name}")
    rows = []
    for strategy, split_rows in (("random", _random_rows(spark, root, labelled)),
                                 ("time", _time_rows(spark, root, labelled))):
        train, test, _ = _prepared(split_rows)
        scored = mo.score_rows(mo.fit("logistic_regression", train), test)
        m = _test_metrics(scored)
        rows.append((strategy, train.count(), test.count(), m["accuracy"], m["precision"],
                     m["recall"], m["f1"], m["auc"]))
    result = spark.createDataFrame(
        rows, "strategy string, train_rows bigint, test_rows bigint, accuracy double, "
              "precision double, recall double, f1 double, auc double")
    write_csv(result, f"{out}/comparison", single_file=True)
    return result


def ensemble_training(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Train the candidates and both ensembles on the stratified training split,
    rank them on the test rows, save the scaler and the best model."""
    out = out or output_dir(spark, root, "ensemble_training")
    train, test, scaler = _prepared(_random_rows(spark, root))
    fitted = mo.fit_all(CANDIDATES, train, seed=SEED)
    scored = {n: mo.score_rows(m, test) for n, m in fitted.items()}
    scored["linear_svm"] = mo.margin_probability(scored["linear_svm"])
    w_scored, w_models, weights, w_scaler = weighted_ensemble_scores(train, test)
    scored["weighted_ensemble"] = w_scored
    base_full = {n: fitted[n] for n in mo.BASE_MODELS}
    s_scored, _, meta = stacking_scores(train, test, full_models=base_full)
    scored["stacking"] = s_scored
    def evaluate(name: str, df: DataFrame) -> tuple:
        df = cut_lineage(df)
        m = _test_metrics(df)
        interval = me.auc_interval(df).first()
        ap = me.pr_auc(df).first()["average_precision"]
        return (name, m["auc"], interval["auc_low"], interval["auc_high"], ap, m["recall"],
                m["precision"], m["f1"], m["accuracy"])

    evaluated = mo.run_concurrently(
        {name: (lambda name=name, df=df: evaluate(name, df)) for name, df in scored.items()})
    rows = [evaluated[name] for name in scored]
    ranked = sorted(rows, key=lambda r: (-(r[1] if r[1] is not None else float("-inf")), r[0]))
    best = ranked[0][0]
    board = spark.createDataFrame(
        [r + (r[0] == best,) for r in rows],
        "model string, auc double, auc_low double, auc_high double, pr_auc double, "
        "recall double, precision double, f1 double, accuracy double, is_best boolean")
    board.coalesce(1).write.mode("overwrite").parquet(f"{out}/leaderboard")
    if best == "weighted_ensemble":
        model_store.save(spark, f"{out}/model", best, "weighted_ensemble",
                         sa.chained_scaler(scaler, w_scaler), w_models, weights)
    elif best == "stacking":
        model_store.save(spark, f"{out}/model", best, "stacking", scaler, base_full, meta=meta)
    else:
        model_store.save(spark, f"{out}/model", best, "single", scaler, {best: fitted[best]})
    return board


def _bundle(spark: SparkSession, root: str) -> dict:
    path = output_dir(spark, root, "ensemble_training") + "/model"
    if not model_store.exists(spark, path):
        ensemble_training(spark, root)
    return model_store.load(spark, path)


def bundle_scores(bundle: dict, features: DataFrame) -> DataFrame:
    """Class-1 scores of the stored model for rows of raw features (nct_id, label
    optional). An SVM's margin is mapped through the logistic function."""
    rows = features if "label" in features.columns else features.withColumn("label", F.lit(None).cast("int"))
    z = sa.apply_scaler(rows.select("nct_id", "label", *FEATURES), bundle["scaler"])
    models = bundle["models"]
    if bundle["kind"] == "single":
        (name, model), = models.items()
        scored = mo.score_rows(model, z)
        if name == "linear_svm":
            scored = mo.margin_probability(scored)
        return scored
    return mo.ensemble_score(z, models, bundle["weights"], bundle["meta"]).select("nct_id", "label", "score")


def model_contributions(bundle: dict, train: DataFrame, rows: DataFrame) -> DataFrame:
    """(feature, importance): the mean absolute contribution of each feature to
    the model's own output over ``rows``, against the means of the ``train``
    rows, both scaled for the model.

    Linear models: coefficient times distance from the mean. Tree models: exact
    Shapley values. Ensembles: Shapley values of the final score, every member
    included, from sampled feature orders.
    """
    means = cut_lineage(ex.feature_means(train))
    if bundle["kind"] != "single":
        return mean_absolute(ensemble_contributions(rows, means, bundle["models"], bundle["weights"], bundle["meta"],
                                                    seed=SEED))
    (model,) = bundle["models"].values()
    if hasattr(model, "coefficients"):
        coefs = dict(mo.coefficients(model))
        return ex.shap_importance(coefs, None, rows, means={f: means.first()[f"__m_{f}"] for f in FEATURES})
    return tree_importance(model, rows, means)


def model_dashboard(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One-row summary of the saved best model on the stratified test rows;
    writes importance with descriptions, the ROC curve, correlations and
    distributions."""
    out = out or run_dir(spark, root, "model_dashboard")
    bundle = _bundle(spark, root)
    # the labelled features (the feature table plus the label) feed every part
    labelled = cut_lineage(common.labelled(spark, root))
    rows = _random_rows(spark, root, labelled)
    train, test = (rows.filter(F.col("split") == part).drop("split") for part in ("train", "test"))
    scored = cut_lineage(bundle_scores(bundle, test))
    scaled = [sa.apply_scaler(part, bundle["scaler"]) for part in (train, test)]
    ranked = cut_lineage(ex.importance_rank(model_contributions(bundle, *scaled)))
    features = labelled.drop("label")
    described = ex.describe_importance(ranked, read_clean(spark, root, "feature_catalog"))
    described.coalesce(1).write.mode("overwrite").parquet(f"{out}/importance")
    me.roc_curve(scored).write.mode("overwrite").parquet(f"{out}/roc_curve")
    pr.feature_correlation(features).coalesce(1).write.mode("overwrite").parquet(f"{out}/correlation")
    pr.feature_distributions(features).coalesce(1).write.mode("overwrite") \
        .parquet(f"{out}/distributions")
    top = ranked.filter(F.col("rank") == 1).select(F.col("feature").alias("top_feature"))
    auc = me.roc_auc(scored).select("auc", F.col("positives").alias("test_positives"),
                                    (F.col("positives") + F.col("negatives")).alias("test_rows"))
    metrics = with_scalars(me.classification_metrics(scored), auc)
    return with_scalars(metrics, top).select(
        F.lit(bundle["name"]).alias("model"), F.lit(len(FEATURES)).cast("int").alias("feature_count"),
        "test_rows", "test_positives", "top_feature", "accuracy", "precision", "recall", "f1", "auc")


def batch_scoring(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score every trial with the saved scaler and best model and write the scores."""
    out = out or run_dir(spark, root, "batch_scoring")
    bundle = _bundle(spark, root)
    scored = bundle_scores(bundle, common.features(spark, root)).select(
        "nct_id", "score", (F.col("score") > 0.5).cast("int").alias("prediction"))
    scored.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
