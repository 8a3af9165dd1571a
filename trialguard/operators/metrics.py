"""Classification metrics over scored rows (``label`` 0/1 and ``score``).

Threshold metrics are ``count_if`` columns of one aggregate. Ranking metrics
(ROC AUC, average precision, the ROC curve) first reduce the rows to one row
per distinct score with its positive and negative counts, then take running
totals in score order with bucketed windows (see ``ranking``), so no step
sorts all rows in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialguard.functions.frames import ColRef, stack_rows, with_scalars
from trialguard.operators.ranking import quantile_bucket, running_totals

STAND_IN = {"intercept": -1.5, "high_risk_term_count": 0.7, "criteria_total_len": 0.005,
            "is_obesity": 0.3, "enrollment_log": -0.1}


def stand_in_scores(labelled: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Scores of a fixed linear model on the unscaled labelled features, rounded
    to six decimals, with the prediction above ``threshold``."""
    margin = F.lit(STAND_IN["intercept"])
    for name, coef in STAND_IN.items():
        if name != "intercept":
            margin = margin + F.lit(coef) * F.col(name).cast("double")
    score = F.round(F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)), 6)
    return labelled.select("nct_id", "label", score.alias("score")).withColumn(
        "prediction", (F.col("score") > threshold).cast("int"))


def _safe(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _cells(threshold: float, prefix: str = "") -> list[Column]:
    pred = F.col("score") > threshold
    pos = F.col("label") == 1
    return [F.count_if(pred & pos).alias(f"{prefix}tp"), F.count_if(pred & ~pos).alias(f"{prefix}fp"),
            F.count_if(~pred & pos).alias(f"{prefix}fn"), F.count_if(~pred & ~pos).alias(f"{prefix}tn")]


def _prf(tp: Column, fp: Column, fn: Column) -> tuple[Column, Column, Column]:
    precision = _safe(tp, tp + fp)
    recall = _safe(tp, tp + fn)
    f1 = _safe(F.lit(2.0) * precision * recall, precision + recall)
    return precision, recall, f1


def classification_metrics(scored: DataFrame, threshold: float = 0.5,
                           group: list[str] | None = None) -> DataFrame:
    """Accuracy, and precision, recall and F1 of class 1 (0 on a zero denominator)."""
    group = group or []
    agg = (scored.groupBy(*group) if group else scored).agg(*_cells(threshold))
    precision, recall, f1 = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    rows = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    accuracy = F.try_divide((F.col("tp") + F.col("tn")).cast("double"), rows.cast("double"))
    return agg.select(*group, accuracy.alias("accuracy"), precision.alias("precision"),
                      recall.alias("recall"), f1.alias("f1"))


def confusion_matrix(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Four rows of (actual, predicted, count), zeros included."""
    wide = scored.agg(*_cells(threshold))
    return stack_rows(wide, [(1, 1, ColRef("tp")), (0, 1, ColRef("fp")), (1, 0, ColRef("fn")),
                             (0, 0, ColRef("tn"))], ["actual", "predicted", "count"])


def best_threshold(scored: DataFrame, grid=None) -> DataFrame:
    """The grid threshold with the highest F1 (ties to the lowest threshold)."""
    grid = grid or [round(0.05 * i, 2) for i in range(1, 20)]
    aggs = []
    for i, t in enumerate(grid):
        aggs += _cells(t, prefix=f"g{i}_")
    wide = scored.agg(*aggs)
    long = stack_rows(wide, [(float(t), ColRef(f"g{i}_tp"), ColRef(f"g{i}_fp"), ColRef(f"g{i}_fn"))
                             for i, t in enumerate(grid)], ["threshold", "tp", "fp", "fn"])
    precision, recall, f1 = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    scored_grid = long.select("threshold", precision.alias("precision"), recall.alias("recall"),
                              f1.alias("f1"))
    return scored_grid.orderBy(F.desc("f1"), F.asc("threshold")).limit(1)


def score_counts(scored: DataFrame, weight: str | None = None) -> DataFrame:
    """One row per distinct score with its (weighted) positive and negative counts."""
    w = F.col(weight).cast("double") if weight else F.lit(1)
    return scored.groupBy("score").agg(
        F.sum(F.when(F.col("label") == 1, w).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col("label") == 0, w).otherwise(0)).alias("neg"))


def _with_totals(counts: DataFrame) -> DataFrame:
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    cum = running_totals(counts, "score", ["pos", "neg"], descending=True)
    return with_scalars(cum, totals)


def roc_auc(scored: DataFrame) -> DataFrame:
    """Exact ROC AUC (ties count one half) with the class counts; null AUC when a class is absent."""
    counts = score_counts(scored)
    cum = _with_totals(counts)
    # positives at s beat every negative strictly below s and tie with negatives at s
    term = F.col("pos") * (F.col("N") - F.col("cum_neg") + F.lit(0.5) * F.col("neg"))
    agg = cum.agg(F.sum(term).alias("__u"), F.first("P").alias("P"), F.first("N").alias("N"))
    totals = scored.agg(F.count_if(F.col("label") == 1).alias("positives"),
                        F.count_if(F.col("label") == 0).alias("negatives"))
    out = with_scalars(totals, agg)
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("__u") / (F.col("positives").cast("double") * F.col("negatives")))
    return out.select(auc.alias("auc"), "positives", "negatives")


def pr_auc(scored: DataFrame) -> DataFrame:
    """Average precision over distinct score thresholds, descending; null without positives."""
    cum = _with_totals(score_counts(scored))
    precision = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    ap = cum.agg(F.sum(F.col("pos") * precision).alias("__s"), F.first("P").alias("P"))
    full = with_scalars(scored.agg(F.count_if(F.col("label") == 1).alias("__p")), ap)
    return full.select(F.when(F.col("__p") > 0, F.col("__s") / F.col("__p"))
                       .alias("average_precision"))


def roc_curve(scored: DataFrame) -> DataFrame:
    """False- and true-positive rate at each distinct score used as a threshold (>=)."""
    cum = _with_totals(score_counts(scored))
    return cum.select(F.col("score").alias("threshold"),
                      F.try_divide(F.col("cum_neg").cast("double"), F.col("N")).alias("fpr"),
                      F.try_divide(F.col("cum_pos").cast("double"), F.col("P")).alias("tpr"))


def _uniform(seed: int, *parts: Column) -> Column:
    """A pseudo-random uniform in (0, 1) from a hash of ``parts``."""
    h = F.xxhash64(F.lit(seed), *parts)
    return (F.pmod(h, F.lit(1 << 52)).cast("double") + F.lit(0.5)) / F.lit(float(1 << 52))


def poisson_sample(mean: Column, u1: Column, u2: Column) -> Column:
    """A Poisson(mean) draw from two uniforms: inverse CDF for small means,
    a rounded normal (Box-Muller) for large ones."""
    limit = 20
    kmax = limit * 3
    # inverse CDF: walk k = 0, 1, ... accumulating the pmf until it passes u1
    walk = F.aggregate(
        F.sequence(F.lit(1), F.lit(kmax)),
        F.struct(F.lit(0).alias("k"), F.exp(-mean).alias("p"), F.exp(-mean).alias("c"),
                 F.lit(False).alias("done")),
        lambda acc, k: F.when(acc["done"] | (acc["c"] >= u1),
                              F.struct(acc["k"].alias("k"), acc["p"].alias("p"),
                                       acc["c"].alias("c"), F.lit(True).alias("done")))
        .otherwise(F.struct(k.alias("k"), (acc["p"] * mean / k).alias("p"),
                            (acc["c"] + acc["p"] * mean / k).alias("c"),
                            F.lit(False).alias("done"))))
    small = walk["k"].cast("double")
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    large = F.greatest(F.lit(0.0), F.round(mean + F.sqrt(mean) * z))
    return F.when(mean <= 0, F.lit(0.0)).when(mean < limit, small).otherwise(large)


def auc_interval(scored: DataFrame, replicates: int = 200, seed: int = 42, level: float = 0.95,
                 buckets: int = 200) -> DataFrame:
    """ROC AUC with a Poisson-bootstrap confidence interval.

    Scores are grouped into ``buckets`` quantile buckets per class. Under the
    Poisson bootstrap a cell of ``c`` rows gets a Poisson(c) weight total, so
    each replicate draws one weight per (bucket, class) cell instead of one
    per row: the work is replicates x buckets, whatever the row count. Pairs
    inside one bucket count as ties, which moves a replicate's AUC by at most
    half the share of pairs sharing a bucket.
    """
    exact = roc_auc(scored).select("auc")
    b = quantile_bucket(scored.select("score", "label"), "score", buckets)
    cells = b.groupBy("__bucket").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    reps = cells.select("__bucket", "pos", "neg",
                        F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("rep"))
    wp = poisson_sample(F.col("pos").cast("double"),
                        _uniform(seed, F.col("rep"), F.col("__bucket"), F.lit(1)),
                        _uniform(seed, F.col("rep"), F.col("__bucket"), F.lit(2)))
    wn = poisson_sample(F.col("neg").cast("double"),
                        _uniform(seed, F.col("rep"), F.col("__bucket"), F.lit(3)),
                        _uniform(seed, F.col("rep"), F.col("__bucket"), F.lit(4)))
    weighted = reps.select("rep", "__bucket", wp.alias("wp"), wn.alias("wn"))
    below = Window.partitionBy("rep").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    per = weighted.withColumn("nbelow", F.coalesce(F.sum("wn").over(below), F.lit(0.0)))
    rep_auc = per.groupBy("rep").agg(
        F.sum(F.col("wp") * (F.col("nbelow") + F.lit(0.5) * F.col("wn"))).alias("u"),
        F.sum("wp").alias("P"), F.sum("wn").alias("N"))
    valid = rep_auc.filter((F.col("P") > 0) & (F.col("N") > 0)).select(
        (F.col("u") / (F.col("P") * F.col("N"))).alias("a"))
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    bounds = valid.agg(F.percentile(F.col("a"), F.array(F.lit(lo), F.lit(hi))).alias("q"))
    return with_scalars(exact, bounds).select(
        "auc", F.col("q")[0].alias("auc_low"), F.col("q")[1].alias("auc_high"))


# --- Oracle SQL --------------------------------------------------------------

def _oracle():
    from trialguard.operators.features import LABELLED_CTE
    margin = "(-1.5 + 0.7 * high_risk_term_count + 0.005 * criteria_total_len + 0.3 * is_obesity - 0.1 * enrollment_log)"
    scored = f"""{LABELLED_CTE},
sc AS (SELECT nct_id, label, round(1.0 / (1.0 + exp(-{margin})), 6) AS score FROM labelled)"""
    score_sql = f"""WITH {scored}
SELECT nct_id, label, score, CAST(score > 0.5 AS INTEGER) AS prediction FROM sc"""
    cells = """sum(CASE WHEN score > {t} AND label = 1 THEN 1 ELSE 0 END) AS tp,
       sum(CASE WHEN score > {t} AND label = 0 THEN 1 ELSE 0 END) AS fp,
       sum(CASE WHEN score <= {t} AND label = 1 THEN 1 ELSE 0 END) AS fn,
       sum(CASE WHEN score <= {t} AND label = 0 THEN 1 ELSE 0 END) AS tn"""
    prf = """CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall"""
    metrics = f"""WITH {scored},
c AS (SELECT {cells.format(t=0.5)} FROM sc),
p AS (SELECT *, {prf} FROM c)
SELECT CASE WHEN tp + fp + fn + tn = 0 THEN NULL ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
       precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM p"""
    confusion = f"""WITH {scored}
SELECT a.actual, a.predicted, (SELECT count(*) FROM sc WHERE label = a.actual AND CAST(score > 0.5 AS INTEGER) = a.predicted) AS count
FROM (VALUES (1, 1), (0, 1), (1, 0), (0, 0)) a(actual, predicted)"""
    auc = f"""WITH {scored},
pairs AS (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS u
          FROM sc p JOIN sc n ON p.label = 1 AND n.label = 0),
t AS (SELECT count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives FROM sc)
SELECT CASE WHEN positives > 0 AND negatives > 0 THEN u / (positives * negatives) END AS auc, positives, negatives
FROM t, pairs"""
    curve = f"""WITH {scored},
d AS (SELECT DISTINCT score AS threshold FROM sc),
t AS (SELECT count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N FROM sc)
SELECT threshold,
       CASE WHEN N = 0 THEN NULL ELSE CAST((SELECT count(*) FROM sc WHERE label = 0 AND score >= threshold) AS DOUBLE) / N END AS fpr,
       CASE WHEN P = 0 THEN NULL ELSE CAST((SELECT count(*) FROM sc WHERE label = 1 AND score >= threshold) AS DOUBLE) / P END AS tpr
FROM d, t"""
    ap = f"""WITH {scored},
d AS (SELECT score, sum(label) AS pos, count(*) - sum(label) AS neg FROM sc GROUP BY score),
c AS (SELECT score, pos, sum(pos) OVER (ORDER BY score DESC) AS cp, sum(neg) OVER (ORDER BY score DESC) AS cn FROM d),
t AS (SELECT sum(label) AS P FROM sc)
SELECT CASE WHEN P > 0 THEN sum(pos * cp / (cp + cn)) / P END AS average_precision FROM c, t GROUP BY P"""
    grid = " UNION ALL ".join(f"SELECT {round(0.05 * i, 2)} AS t" for i in range(1, 20))
    best = f"""WITH {scored},
g AS ({grid}),
c AS (SELECT t AS threshold, sum(CASE WHEN score > t AND label = 1 THEN 1 ELSE 0 END) AS tp,
             sum(CASE WHEN score > t AND label = 0 THEN 1 ELSE 0 END) AS fp,
             sum(CASE WHEN score <= t AND label = 1 THEN 1 ELSE 0 END) AS fn
      FROM g, sc GROUP BY t),
p AS (SELECT threshold, {prf} FROM c),
f AS (SELECT threshold, precision, recall,
             CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM p)
SELECT * FROM f ORDER BY f1 DESC, threshold LIMIT 1"""
    return score_sql, metrics, confusion, auc, curve, ap, best


(SCORE_TRIALS_SQL, CLASSIFICATION_METRICS_SQL, CONFUSION_MATRIX_SQL, ROC_AUC_SQL, ROC_CURVE_SQL,
 PR_AUC_SQL, BEST_THRESHOLD_SQL) = _oracle()
