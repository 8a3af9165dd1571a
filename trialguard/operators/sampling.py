"""Splits, folds, scaling, class weights and SMOTE for the labelled features.

Membership is derived from a hash of (seed, nct_id), never from row order or
``rand()``, so the same seed and rows give the same split however the data
is ordered or partitioned. Ranks within a label come from bucketed windows
(``ranking.rank_within``), so the majority class is never one task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialguard.functions.frames import with_constants, with_scalars
from trialguard.operators.neighbours import nearest_neighbours
from trialguard.operators.ranking import hash_key, rank_within
from trialguard.vocab import FEATURES


def _quotas(labelled: DataFrame, test_size: float) -> DataFrame:
    """Test rows per label: floor shares, then one more to the largest remainders
    (ties to label 1) until the test set holds ceil(test_size x n) rows."""
    frac = Fraction(str(test_size)).limit_denominator(10 ** 6)
    num, den = frac.numerator, frac.denominator
    counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("__n"))
    whole = Window.partitionBy()
    n = F.sum("__n").over(whole)
    base = F.floor(F.col("__n") * num / den).cast("long")
    rem = (F.col("__n") * num) % den
    withbase = counts.select("label", "__n", base.alias("__base"), rem.alias("__rem"),
                             ((n * num + den - 1) / den).cast("long").alias("__total"))
    missing = F.col("__total") - F.sum("__base").over(whole)
    order = F.row_number().over(Window.orderBy(F.desc("__rem"), F.desc("label")))
    return withbase.select("label", (F.col("__base") + F.when(order <= missing, 1).otherwise(0))
                           .alias("__quota"))


def stratified_split(labelled: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Every row with ``split`` 'train' or 'test'; each label's test share is
    proportional, the test set has ceil(test_size x n) rows."""
    ranked = rank_within(labelled, "label", hash_key(seed, "nct_id"), "nct_id")
    quotas = _quotas(labelled, test_size)
    out = ranked.join(F.broadcast(quotas), "label")
    split = F.when(F.col("__rank") < F.col("__quota"), "test").otherwise("train")
    return out.withColumn("split", split).drop("__rank", "__quota").select(*labelled.columns, "split")


def stratified_folds(labelled: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """Every row with ``fold`` in 0..folds-1; each label's rows are dealt
    round-robin in hash order, so fold sizes differ by at most one per label."""
    ranked = rank_within(labelled, "label", hash_key(seed, "nct_id"), "nct_id")
    return ranked.withColumn("fold", (F.col("__rank") % folds).cast("int")).drop("__rank")


def fit_scaler(train: DataFrame, features=FEATURES) -> DataFrame:
    """One row of training means and population standard deviations (0 becomes 1)."""
    aggs = []
    for f in features:
        v = F.col(f).cast("double")
        aggs += [F.avg(v).alias(f"mean_{f}"), F.stddev_pop(v).alias(f"sd_{f}")]
    stats = train.agg(*aggs)
    return stats.select(*[c for f in features for c in (
        F.col(f"mean_{f}"),
        F.when(F.coalesce(F.col(f"sd_{f}"), F.lit(0.0)) == 0, F.lit(1.0))
        .otherwise(F.col(f"sd_{f}")).alias(f"std_{f}"))])


def apply_scaler(df: DataFrame, scaler: DataFrame, features=FEATURES) -> DataFrame:
    """Replace each feature with its z-score under ``scaler`` (a one-row table)."""
    joined = with_constants(df, scaler)
    keep = [c for c in df.columns if c not in features]
    zs = [((F.col(f).cast("double") - F.col(f"mean_{f}")) / F.col(f"std_{f}")).alias(f)
          for f in features]
    return joined.select(*keep, *zs)


def chained_scaler(first: DataFrame, second: DataFrame, features=FEATURES) -> DataFrame:
    """The scaler that does what ``first`` and then ``second`` do."""
    both = with_scalars(first, second.select(*[F.col(c).alias(f"__{c}") for c in second.columns]))
    return both.select(*[c for f in features for c in (
        (F.col(f"mean_{f}") + F.col(f"std_{f}") * F.col(f"__mean_{f}")).alias(f"mean_{f}"),
        (F.col(f"std_{f}") * F.col(f"__std_{f}")).alias(f"std_{f}"))])


def standardize(rows: DataFrame, features=FEATURES) -> DataFrame:
    """Z-scores of train and test rows (``split``) with training statistics only."""
    scaler = fit_scaler(rows.filter(F.col("split") == "train"), features)
    return apply_scaler(rows, scaler, features)


def balanced_weights(train: DataFrame) -> DataFrame:
    """``weight`` = n / (2 x rows of the same label); each class sums to n / 2."""
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("__n"))
    total = counts.agg(F.sum("__n").alias("__total"))
    w = with_scalars(counts, total).select(
        "label", (F.col("__total") / (F.lit(2.0) * F.col("__n"))).alias("weight"))
    return train.join(F.broadcast(w), "label").select(*train.columns, "weight")


# --- SMOTE ---------------------------------------------------------------------

def smote(train: DataFrame, k: int = 5, ratio: float = 1.0, seed: int = 42,
          features=FEATURES) -> DataFrame:
    """Synthetic positive rows: floor(ratio x (negatives - positives)) of them,
    each ``source + u x (neighbour - source)`` for a neighbour among the source's
    ``k`` nearest positive training rows and one ``u`` in [0, 1] per row.

    Sources are dealt round-robin over the positives in hash order, and the
    neighbour and ``u`` come from hashes of (seed, source, copy), so the rows
    are reproducible.
    """
    feats = list(features)
    pos = train.filter(F.col("label") == 1).select("nct_id", "label", *feats)
    counts = train.agg(F.count_if(F.col("label") == 1).alias("__pos"),
                       F.count_if(F.col("label") == 0).alias("__neg"))
    wanted = F.floor(F.lit(ratio) * (F.col("__neg") - F.col("__pos"))).cast("long")
    ranked = with_scalars(rank_within(pos, "label", hash_key(seed, "nct_id"), "nct_id"),
                          counts.select(wanted.alias("__want"), "__pos"))
    share = (F.floor(F.col("__want") / F.col("__pos"))
             + F.when(F.col("__rank") < F.col("__want") % F.col("__pos"), 1).otherwise(0))
    copies = ranked.withColumn("__share", share.cast("long")).filter(F.col("__share") > 0).select(
        F.col("nct_id").alias("source_id"),
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("__share"))).alias("copy"))
    nn = nearest_neighbours(pos, k, feats)
    nn_lists = nn.groupBy("nct_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "neighbour_id"))).alias("nbrs"))
    pick = copies.join(nn_lists, copies["source_id"] == nn_lists["nct_id"]).select(
        "source_id", "copy",
        F.element_at("nbrs", (F.pmod(F.xxhash64(F.lit(seed), "source_id", "copy"),
                                     F.size("nbrs")) + 1).cast("int"))["neighbour_id"]
        .alias("neighbour_id"))
    u = (F.pmod(F.xxhash64(F.lit(seed + 1), "source_id", "copy"), F.lit(1 << 30)).cast("double")
         / F.lit(float((1 << 30) - 1)))
    src = pos.select(F.col("nct_id").alias("__s"), *[F.col(f).alias(f"s_{f}") for f in feats])
    nbr = pos.select(F.col("nct_id").alias("__n"), *[F.col(f).alias(f"n_{f}") for f in feats])
    rows = (pick.withColumn("__u", u)
            .join(src, F.col("source_id") == F.col("__s"))
            .join(nbr, F.col("neighbour_id") == F.col("__n")))
    return rows.select("source_id", "neighbour_id", F.lit(1).alias("label"),
                       *[(F.col(f"s_{f}") + F.col("__u") * (F.col(f"n_{f}") - F.col(f"s_{f}")))
                         .alias(f) for f in feats])
