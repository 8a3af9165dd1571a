"""Column expressions for keyword matching and tokenising free text.

All of these are built-in Spark expressions, so they run inside whole-stage
codegen on the executors; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of characters that are not white space in the Unicode sense:
# tab to carriage return, U+001C to U+001F, U+0085 and every space separator.
WHITESPACE_TOKEN = r"[^\t-\r\x1c-\x1f\x85\p{Z}]+"

# Maximal runs of Unicode letters, digits and underscore.
WORD_RUN = r"[\p{L}\p{N}_]+"

# A word of the plain lowercase letters a to z only.
PLAIN_WORD = r"^[a-z]+$"


def lowered(text: Column) -> Column:
    """Lowercased text, null taken as empty."""
    return F.lower(F.coalesce(text, F.lit("")))


def contains_any(text: Column, terms: Iterable[str]) -> Column:
    """True when ``text`` contains any of ``terms`` as a substring (null text gives null)."""
    terms = list(terms)
    if not terms:
        return F.lit(False)
    expr = text.contains(F.lit(terms[0]))
    for term in terms[1:]:
        expr = expr | text.contains(F.lit(term))
    return expr


def count_contained(text: Column, terms: Iterable[str]) -> Column:
    """How many distinct ``terms`` occur in ``text`` (each term counted once)."""
    terms = list(dict.fromkeys(terms))
    if not terms:
        return F.lit(0)
    total = text.contains(F.lit(terms[0])).cast("int")
    for term in terms[1:]:
        total = total + text.contains(F.lit(term)).cast("int")
    return total


def flag(predicate: Column) -> Column:
    """A 0/1 integer flag; a null predicate gives 0."""
    return F.coalesce(predicate, F.lit(False)).cast("int")


def whitespace_tokens(text: Column) -> Column:
    """Array of whitespace-separated tokens; null text gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WHITESPACE_TOKEN), 0)


def plain_words(text: Column) -> Column:
    """Array of plain a-z words of the lowercased text (runs of letters, digits, underscore
    kept only when made of a to z)."""
    runs = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_RUN), 0)
    return F.filter(runs, lambda w: w.rlike(PLAIN_WORD))


def pct(part: Column, whole: Column) -> Column:
    """100 x part / whole as a double, null when ``whole`` is 0 or null."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def sql_quote(value: str) -> str:
    """A SQL string literal for ``value``."""
    return "'" + value.replace("'", "''") + "'"


def sql_contains_any(text_sql: str, terms: Iterable[str]) -> str:
    """SQL text of ``contains_any`` for the oracle queries."""
    return "(" + " OR ".join(f"contains({text_sql}, {sql_quote(t)})" for t in terms) + ")"


def sql_count_contained(text_sql: str, terms: Iterable[str]) -> str:
    """SQL text of ``count_contained`` for the oracle queries."""
    terms = list(dict.fromkeys(terms))
    return "(" + " + ".join(
        f"CAST(contains({text_sql}, {sql_quote(t)}) AS INTEGER)" for t in terms) + ")"
