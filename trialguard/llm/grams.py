"""Byte n-gram models with back-off, counted on Spark and looked up with numpy.

A gram is a byte and the ``order`` bytes before it, packed in 64 bits. Texts
are preceded by boundary bytes and end with one, which UTF-8 never uses.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from trialguard.llm.words import SortedHash

BOUNDARY = 0xFF


def grams(data: np.ndarray, offsets: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The gram that ends at each byte and at each text's end, and the texts'
    bounds in it (one end per text included)."""
    texts = len(offsets) - 1
    flat = np.full(len(data) + texts * (order + 1), BOUNDARY, np.uint8)
    text = np.repeat(np.arange(texts), np.diff(offsets))
    flat[np.arange(len(data)) + text * (order + 1) + order] = data
    keys = flat.astype(np.uint64)
    total = keys.copy()
    for k in range(1, order + 1):
        total[k:] |= keys[:-k] << np.uint64(8 * k)
    scored = np.ones(len(flat), bool)
    begins = offsets[:-1] + np.arange(texts) * (order + 1)
    for k in range(order):
        scored[begins + k] = False
    return total[scored], offsets + np.arange(texts + 1)


def all_levels(keys: np.ndarray, n: np.ndarray, order: int, shortest: int = 0, distinct: bool = False) -> pd.DataFrame:
    """From counts of one model's longest grams, those of every order down to
    ``shortest``, however rare: model, level, key, n, and ``all``, the sum of n
    over the context's bytes. With ``distinct``, shorter grams count how many
    different bytes precede them, otherwise how often they occur."""
    found = []
    for k in range(order, shortest - 1, -1):
        keys, at = np.unique(keys & np.uint64((1 << 8 * (k + 1)) - 1), return_inverse=True)
        n = np.bincount(at, None if distinct and k < order else n, len(keys))
        _, of = np.unique(keys >> np.uint64(8), return_inverse=True)
        found.append(pd.DataFrame({"model": 0, "level": k, "key": keys.view(np.int64), "n": n,
                                   "all": np.bincount(of, n)[of] if len(keys) else n}))
    return pd.concat(found, ignore_index=True)


class BackOff:
    """log10 probabilities of bytes in context, for one or more models at once.

    A gram that was kept has its probability stored; any other costs what its
    context leaves for unlisted bytes and is looked up in the next shorter
    context. ``discount`` is taken from each count. With ``exclusion`` the
    shorter context is conditioned on none of the listed bytes having come, as
    in prediction by partial matching; otherwise the shorter context's
    probability is added to every listed byte, as in interpolated smoothing.
    """

    def __init__(self, rows: pd.DataFrame, models: int, order: int, discount: float, exclusion: bool):
        self.order, self.models, self.tables = order, models, []
        for level in range(order + 1):
            own = rows[rows.level == level]
            keys, at = np.unique(own.key.values.astype(np.uint64), return_inverse=True)
            contexts, of = np.unique(keys >> np.uint64(8), return_inverse=True)
            seen = np.zeros((len(keys), models))
            seen[at, own.model.values] = (own.n.values - discount) / own["all"].values
            left = np.ones((len(contexts), models))
            np.subtract.at(left, of, seen)
            left = np.clip(left, 1e-9, 1)
            below = 10.0 ** self.log10(keys, level - 1) if len(keys) else seen
            if exclusion:
                taken = np.zeros_like(left)
                np.add.at(taken, of, np.where(seen > 0, below, 0))
                left = left / np.clip(1 - taken, 1e-9, None)
                chance = np.where(seen > 0, seen, left[of] * below)
            else:
                chance = seen + left[of] * below
            self.tables.append((SortedHash(keys), np.log10(chance).astype(np.float32),
                                SortedHash(contexts), np.log10(left).astype(np.float32)))

    def log10(self, keys: np.ndarray, level: int | None = None) -> np.ndarray:
        """One row per gram, one column per model."""
        level = self.order if level is None else level
        if level < 0:
            return np.full((len(keys), self.models), -np.log10(256), np.float32)
        found, chance, contexts, left = self.tables[level]
        own = keys & np.uint64((1 << 8 * (level + 1)) - 1)
        row = found.rows(own)
        missing = np.flatnonzero(row < 0)
        if len(chance) == 0:
            return self.log10(keys, level - 1)
        out = chance[row]
        if len(missing):
            out[missing] = self.log10(keys[missing], level - 1)
            context = contexts.rows(own[missing] >> np.uint64(8))
            known = context >= 0
            out[missing[known]] += left[context[known]]
        return out
