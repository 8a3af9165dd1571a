"""Logistic models of training sets that grow year by year, fitted together.

Every model is the class-balanced one of ``models``: standardized features, a
penalty of half the squared coefficients, the intercept free. The sets overlap,
so one pass over the rows serves all models. Each pass gives the slope and the
curvature of their losses, and a few of Newton's steps reach the minimum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialguard.operators.sampling import apply_scaler, fit_scaler
from trialguard.vocab import FEATURES

#: The last step is the one that lowers the loss by less than this share of it.
TOLERANCE = 1e-14
MAX_STEPS = 200


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch as one matrix in order: the order column, the label, the features.

    Every training set is then a matrix's first rows, and later passes convert no columns."""
    for batch in batches:
        if batch.num_rows:
            rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], 1)
            if np.isnan(rows).any():
                raise ValueError("a label or feature to learn from is null or NaN")
            rows = rows[np.argsort(rows[:, 0], kind="stable")]
            yield pa.RecordBatch.from_arrays([pa.array([rows.tobytes()], pa.binary())], ["rows"])


def _totals(blocks: DataFrame, width: int, part, size: int) -> dict[int, np.ndarray]:
    """Sums over all blocks of ``part(rows)``, which gives (key, ``size`` numbers) pairs."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block in batch.column(0):
                for key, found in part(np.frombuffer(block.as_buffer()).reshape(-1, width)):
                    sums[key] = sums.get(key, np.zeros(size)) + found
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())],
            ["key", "sums"])

    total: dict[int, np.ndarray] = {}
    for row in blocks.mapInArrow(add, "key int, sums binary").collect():
        total[row["key"]] = total.get(row["key"], np.zeros(size)) + np.frombuffer(row["sums"])
    return total


def _loss_terms(x: np.ndarray, label: np.ndarray, weights: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """Weighted logistic loss, its slope and its curvature at ``beta``, in one array."""
    margin = x @ beta
    weight = np.where(label == 1, weights[1], weights[0])
    small = np.exp(-np.abs(margin))
    p = np.where(margin >= 0, 1, small) / (1 + small)
    loss = weight @ (np.log1p(small) + np.maximum(margin, 0) - label * margin)
    slope = x.T @ (weight * (p - label))
    return np.concatenate([[loss], slope, (x.T @ (x * (weight * small / (1 + small) ** 2)[:, None])).ravel()])


def fit_before(rows: DataFrame, order: str, limits, features=FEATURES) -> dict[int, Column]:
    """For each of ``limits`` the score (class-1 probability) of the model that
    learned from the rows with ``order`` below it, as a column over raw features.

    Every such set must hold both labels.
    """
    limits, names = sorted(limits), list(features)
    if not limits:
        return {}
    # the smallest set's scale serves all fits as a common unit; their own deviations enter through the penalty
    unit = fit_scaler(rows.where(F.col(order) < limits[0]), names)
    (scale,) = unit.collect()
    scaled = apply_scaler(rows.where(F.col(order) < limits[-1]).select(order, "label", *names), unit, names)
    blocks = scaled.select(*[F.col(c).cast("double") for c in (order, "label", *names)]).mapInArrow(
        _packed, "rows binary").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = _newton(blocks, limits, len(names))
    finally:
        blocks.unpersist()

    def score(beta: np.ndarray) -> Column:
        margin = F.lit(float(beta[0]))
        for b, f in zip(beta[1:], names):
            margin += F.lit(float(b)) * ((F.col(f).cast("double") - F.lit(scale[f"mean_{f}"])) / F.lit(scale[f"std_{f}"]))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))

    return {limit: score(beta) for limit, beta in fitted.items()}


def _newton(blocks: DataFrame, limits: list[int], size: int) -> dict[int, np.ndarray]:
    """The intercept and coefficients of every limit's model, in the blocks' units."""
    width = size + 2

    def design(rows: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        known = rows[:np.searchsorted(rows[:, 0], limit)]
        return np.concatenate([np.ones((len(known), 1)), known[:, 2:]], 1), known[:, 1]

    def moments(rows: np.ndarray):
        for limit in limits:
            x, label = design(rows, limit)
            yield limit, np.concatenate([[label.sum()], x.sum(0), (x * x).sum(0)])

    weights, penalty = {}, {}
    for limit, found in _totals(blocks, width, moments, 2 * size + 3).items():
        positives, n = found[0], found[1]
        variance = found[size + 3:] / n - (found[2:size + 2] / n) ** 2
        weights[limit] = n / 2 / np.array([n - positives, positives])
        # a feature that is constant in the set keeps its unit, as when it is standardized
        penalty[limit] = np.append(0.0, np.where(variance > 1e-18, variance, 1.0))

    now = {limit: np.zeros(size + 1) for limit in limits}
    last: dict[int, tuple[float, np.ndarray]] = {}
    open_limits = list(limits)
    for _ in range(MAX_STEPS):
        def terms(rows: np.ndarray, at=dict(now), left=tuple(open_limits)):
            for limit in left:
                yield limit, _loss_terms(*design(rows, limit), weights[limit], at[limit])

        for limit, found in _totals(blocks, width, terms, 1 + (size + 1) * (size + 2)).items():
            beta, ridge = now[limit], penalty[limit]
            loss = found[0] + ridge @ beta ** 2 / 2
            if limit in last and loss > last[limit][0] * (1 + 1e-12):
                now[limit] = (beta + last[limit][1]) / 2  # the step went too far
                continue
            slope = found[1:size + 2] + ridge * beta
            step = np.linalg.solve(found[size + 2:].reshape(size + 1, -1) + np.diag(ridge), slope)
            last[limit], now[limit] = (loss, beta), beta - step
            if slope @ step <= TOLERANCE * loss:
                open_limits.remove(limit)
        if not open_limits:
            return now
    raise RuntimeError(f"no minimum found for the models before {open_limits}")
