"""Stop reasons whose safety label may be wrong.

The label goes by keywords anywhere in a reason. That misleads when only the
extended keywords occur, when a keyword is a part of another word ("harm" in
"pharmacy"), or when the reason denies it ("no safety concerns").
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialguard.functions.text import contains_any, sql_contains_any, sql_quote
from trialguard.operators.status import stopped_by_reason
from trialguard.sources.registry import CLEAN_STUDIES_CTE
from trialguard.vocab import SAFETY_20, SAFETY_37, STOPPED

_ANY = "(" + "|".join(SAFETY_37) + ")"
_EDGE = r"[^\p{L}\p{Nd}]"
#: A keyword as a word or words of its own, or their plural.
WHOLE_WORD = rf"(^|{_EDGE}){_ANY}s?({_EDGE}|$)"
#: A keyword right after a word that denies it.
DENIED = rf"(^|{_EDGE})(no|not|without) +{_ANY}"


def label_review(studies: DataFrame) -> DataFrame:
    """One row per distinct stop reason with a safety keyword and a doubt about
    it: the trials that give the reason, the keywords, and a flag per doubt.
    Reasons that differ only in case or outer white space are one."""
    reason = F.btrim(F.lower("why_stopped"), F.lit(" \t\r\n"))
    reasons = (stopped_by_reason(studies).where("has_reason").select(reason.alias("reason"))
               .where(contains_any(F.col("reason"), SAFETY_37))
               .groupBy("reason").agg(F.count(F.lit(1)).alias("trials")))
    terms = F.filter(F.array(*[F.lit(t) for t in SAFETY_37]), lambda t: F.col("reason").contains(t))
    return reasons.select(
        "reason", "trials", terms.alias("terms"), (~contains_any(F.col("reason"), SAFETY_20)).alias("extended_only"),
        (~F.col("reason").rlike(WHOLE_WORD)).alias("inside_word"), F.col("reason").rlike(DENIED).alias("negated"),
    ).where("extended_only or inside_word or negated")


LABEL_REVIEW_SQL = f"""WITH {CLEAN_STUDIES_CTE}, reasons AS (
  SELECT trim(lower(why_stopped), ' ' || chr(9) || chr(13) || chr(10)) AS reason, count(*) AS trials
  FROM clean_studies
  WHERE overall_status IN ({', '.join(map(sql_quote, STOPPED))}) AND why_stopped IS NOT NULL GROUP BY 1),
flagged AS (
  SELECT reason, trials, [t FOR t IN [{', '.join(map(sql_quote, SAFETY_37))}] IF contains(reason, t)] AS terms,
         NOT {sql_contains_any('reason', SAFETY_20)} AS extended_only,
         NOT regexp_matches(reason, {sql_quote(WHOLE_WORD)}) AS inside_word,
         regexp_matches(reason, {sql_quote(DENIED)}) AS negated
  FROM reasons)
SELECT * FROM flagged WHERE len(terms) > 0 AND (extended_only OR inside_word OR negated)"""
