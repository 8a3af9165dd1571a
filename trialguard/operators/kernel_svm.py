"""A support vector machine with curved boundaries.

A Gaussian kernel needs all pairs of rows. Random Fourier features (Rahimi and
Recht, 2007) replace it: cosines of random projections, whose inner products
come close to the kernel. A linear machine on them is trained like any other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialguard.operators.models import estimator, stable_layout
from trialguard.vocab import FEATURES


def with_fourier_features(df: DataFrame, features=FEATURES, size: int = 256, gamma: float | None = None,
                          seed: int = 42) -> DataFrame:
    """``df`` with the vector ``features``: ``size`` cosines for the kernel
    exp(-gamma |x - y|^2). ``gamma`` is 1 / number of features unless given,
    which suits standardized features. The same seed gives the same cosines."""
    names = list(features)
    gamma = 1.0 / len(names) if gamma is None else gamma
    draw = np.random.default_rng(seed)
    directions = draw.normal(scale=np.sqrt(2 * gamma), size=(len(names), size))
    phases = draw.uniform(0, 2 * np.pi, size)

    @F.pandas_udf("array<double>")
    def cosines(x: pd.DataFrame) -> pd.Series:
        return pd.Series(list(np.sqrt(2 / size) * np.cos(x.to_numpy(float) @ directions + phases)))

    row = F.struct(*[F.col(f).cast("double").alias(f"c{i}") for i, f in enumerate(names)])
    return df.withColumn("features", array_to_vector(cosines(row)))


def kernel_svm_scores(train: DataFrame, test: DataFrame, features=FEATURES, size: int = 256,
                      gamma: float | None = None, seed: int = 42) -> DataFrame:
    """``test`` with ``score``, the signed margin of a machine fitted on the
    weighted, standardized rows of ``train``; above 0 means class 1."""
    # the fit keeps its own copy of the cosines, so only the few features they are made from are kept here
    rows = stable_layout(train.select("nct_id", "label", "weight", *features)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        data = with_fourier_features(rows, features, size, gamma, seed).select("label", "weight", "features")
        model = estimator("linear_svm").fit(data)
    finally:
        rows.unpersist()
    scored = model.transform(with_fourier_features(test, features, size, gamma, seed))
    return scored.select(*test.columns, vector_to_array("rawPrediction")[1].alias("score"))
