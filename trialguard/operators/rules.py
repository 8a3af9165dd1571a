"""Stored label rules: reading and writing their JSON layout.

A rule record is a JSON object with ``label_definition_method`` (text),
``high_risk_criteria`` (texts), ``safety_keywords`` (at least one text, none
empty) and ``data_statistics``, an object with the label counts of the table
that the rule was written for.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNTS = ("total_studies", "high_risk_studies", "low_risk_studies", "terminated_studies_count",
          "merged_total", "merged_high_risk", "merged_low_risk")
SHARES = ("high_risk_percentage", "why_stopped_fill_rate")
TEXTS = ("label_definition_method", "high_risk_criteria", "safety_keywords")
#: The members in the order of the rule tables.
MEMBERS = (*TEXTS, *COUNTS[:3], *SHARES, *COUNTS[3:])

_SCHEMA = ", ".join(
    f"{m} " + ("string" if m == TEXTS[0] else "array<string>" if m in TEXTS
               else "double" if m in SHARES else "bigint") for m in MEMBERS)


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _texts(values) -> bool:
    return type(values) is list and all(type(v) is str for v in values)


def read_rule(document: str | None) -> tuple | None:
    """The record's members in the order of ``MEMBERS``, or None if it breaks the
    layout. Numbers that a table can't hold and text that isn't Unicode break it."""
    try:
        # a signed number is no count, so it is read as a fraction
        found = json.loads(document, parse_constant=_refuse,
                           parse_int=lambda s: float(s) if s[0] == "-" else int(s))
        members = found | found["data_statistics"] | {m: found[m] for m in TEXTS}
        method, criteria, keywords = (members[m] for m in TEXTS)
        if not (type(method) is str and _texts(criteria) and _texts(keywords) and keywords and all(keywords)):
            return None
        "".join([method, *criteria, *keywords]).encode()
        stats = found["data_statistics"]
        if not all(type(stats[m]) is int and stats[m] < 1 << 63 for m in COUNTS):
            return None
        for m in SHARES:
            if stats[m] is not None:
                if type(stats[m]) not in (int, float) or not math.isfinite(stats[m]):
                    return None
                members[m] = float(stats[m])
        return tuple(members[m] for m in MEMBERS)
    except (ValueError, KeyError, TypeError, OverflowError, RecursionError):
        return None


def parse_rules(records: DataFrame) -> DataFrame:
    """The records (with a ``document`` column) plus ``rule``, a struct of the
    members, null where the document breaks the layout."""
    return records.withColumn("rule", F.udf(read_rule, f"struct<{_SCHEMA.replace(' ', ':').replace(',:', ',')}>",
                                            useArrow=True)("document"))


def rule_document() -> Column:
    """The JSON text of a row that has the members as columns."""
    stats = F.struct(*[m for m in MEMBERS if m not in TEXTS]).alias("data_statistics")
    return F.to_json(F.struct(*TEXTS, stats), {"ignoreNullFields": "false"})
