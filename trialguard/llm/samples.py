"""Bounded samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_each(rows: DataFrame, label: str, most: int) -> tuple[DataFrame, dict]:
    """About ``most`` rows of every value of ``label``, all of them where there
    are fewer, and how many rows each value has.

    Rows (with doc_id and text) are drawn by a hash of both, so neither a rare
    label nor one whose texts are all alike can be missed. Rows without a label
    are left out.
    """
    known = rows.where(F.col(label).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(label).count().collect()}
    if not sizes:
        return known, sizes
    share = F.create_map(*[F.lit(x) for value, n in sizes.items() for x in (value, min(1.0, most / n))])
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) / float(1 << 40)
    return known.where(draw < share[F.col(label)]), sizes
