"""Helpers for reshaping small aggregate results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, float):
        return f"CAST({value!r} AS DOUBLE)"
    if isinstance(value, int):
        return repr(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def stack_rows(wide: DataFrame, rows: Sequence[Sequence], names: Sequence[str]) -> DataFrame:
    """Turn a one-row aggregate into a long table with ``stack``.

    ``rows`` lists, per output row, literal labels (Python values) and column
    names of ``wide`` (given as ``F.col`` objects wrapped in ``ColRef``).
    """
    parts = []
    for row in rows:
        for value in row:
            parts.append(f"`{value.name}`" if isinstance(value, ColRef) else _literal(value))
    expr = f"stack({len(rows)}, {', '.join(parts)}) AS ({', '.join(names)})"
    return wide.select(F.expr(expr))


class ColRef:
    """A reference to a column of the wide table in ``stack_rows``."""

    def __init__(self, name: str):
        self.name = name


def with_constants(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with the columns of ``one_row`` as literals.

    For rows of many columns, such as a scaler: the row is read once and its
    values become constants of the plan, which stays as small as without them.
    """
    (row,) = one_row.collect()
    return df.select("*", *[F.lit(row[f.name]).cast(f.dataType).alias(f.name)
                            for f in one_row.schema.fields])


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with the columns of ``one_row``, a table of exactly one row (a
    global aggregate or a parameter row).

    The row is one scalar subquery (a struct of its columns): Spark computes
    it once and uses its fields as constants in ``df``'s stages, so no join
    is planned and ``df`` is not moved. A second row is an error rather than
    a multiplication of ``df``.
    """
    row = one_row.select(F.struct(*one_row.columns).alias("__row")).scalar()
    return df.select("*", *[row.getField(c).alias(c) for c in one_row.columns])
