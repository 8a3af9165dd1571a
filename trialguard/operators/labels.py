"""The safety-stop label and the analyses behind its keyword scheme.

A trial is a safety stop (label 1) when its status is a stopped code and its
lowercased reason contains one of the SAFETY_20 keywords. Keyword matching
is a disjunction of substring tests, evaluated JVM-side per row.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialguard.functions.frames import with_scalars
from trialguard.functions.text import contains_any, pct, plain_words, sql_contains_any, sql_quote
from trialguard.operators.status import stopped_by_reason
from trialguard.sources.registry import CLEAN_STUDIES_CTE
from trialguard.vocab import SAFETY_20, SAFETY_37, SAFETY_SEEDS, STOPPED


def label_column(status: str = "overall_status", reason: str = "why_stopped",
                 keywords=SAFETY_20, statuses=STOPPED) -> F.Column:
    """1 when the status is a stopped code and the reason names a keyword, else 0."""
    hit = F.col(status).isin(list(statuses)) & contains_any(
        F.lower(F.col(reason)), [k.lower() for k in keywords])
    return F.coalesce(hit, F.lit(False)).cast("int")


def with_safety_label(studies: DataFrame, keywords=SAFETY_20) -> DataFrame:
    """The studies table with a ``label`` column."""
    return studies.withColumn("label", label_column(keywords=keywords))


def safety_label(studies: DataFrame, keywords=SAFETY_20) -> DataFrame:
    """One row per trial: nct_id and its 0/1 safety-stop label."""
    return studies.select("nct_id", label_column(keywords=keywords).alias("label"))


def reason_words(studies: DataFrame) -> DataFrame:
    """One row per plain lowercase word occurrence in the reasons of stopped trials."""
    rows = stopped_by_reason(studies).filter("has_reason")
    return rows.select(F.explode(plain_words(F.col("why_stopped"))).alias("word"))


def reason_word_counts(studies: DataFrame) -> DataFrame:
    """Occurrences of each plain lowercase word in the stop reasons.

    The explode feeds a partial hash aggregate on every task, so a frequent
    word reaches the shuffle once per task, not once per occurrence.
    """
    return reason_words(studies).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def keyword_coverage(studies: DataFrame, keyword_sets=None) -> DataFrame:
    """Share of stopped trials with a reason matched by each keyword set, in one pass."""
    keyword_sets = keyword_sets or {"SAFETY_20": SAFETY_20, "SAFETY_37": SAFETY_37}
    rows = stopped_by_reason(studies).filter("has_reason")
    reason = F.lower("why_stopped")
    wide = rows.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(contains_any(reason, terms)).alias(name)
                      for name, terms in keyword_sets.items()])
    long = wide.unpivot(["__rows"], [F.col(f"`{n}`") for n in keyword_sets],
                        "keyword_set", "matches")
    sizes = F.create_map(*[x for name, terms in keyword_sets.items()
                           for x in (F.lit(name), F.lit(len(terms)))])
    return long.select("keyword_set", sizes[F.col("keyword_set")].cast("int").alias("keywords"),
                       "matches", pct(F.col("matches"), F.col("__rows")).alias("coverage_pct"))


def safety_word_discovery(studies: DataFrame, seeds=SAFETY_SEEDS, pool: int = 200,
                          k: int = 50) -> DataFrame:
    """Seed words among the ``pool`` most frequent reason words, top ``k`` by frequency.

    ``pct`` is occurrences over stopped trials with a reason, so it can pass 100.
    The pool is a top-k over the word-count table (``TakeOrderedAndProject``:
    a bounded heap per task), never a sort of all words.
    """
    counts = reason_word_counts(studies)
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(pool)
    kept = top.filter(F.col("word").isin(list(dict.fromkeys(seeds))))
    best = kept.orderBy(F.desc("count"), F.asc("word")).limit(k)
    reasons = stopped_by_reason(studies).filter("has_reason").agg(
        F.count(F.lit(1)).alias("__reasons"))
    ranked = with_scalars(best, reasons)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word")))
    return ranked.select("word", "count", pct(F.col("count"), F.col("__reasons")).alias("pct"),
                         rank.alias("rank"))


def label_scheme_comparison(studies: DataFrame) -> DataFrame:
    """Keyword coverage with 20 versus 37 terms and the sample lost by dropping
    stopped trials without a reason, as one row from one scan."""
    rows = stopped_by_reason(studies)
    reason = F.lower("why_stopped")
    agg = rows.agg(
        F.count(F.lit(1)).alias("stopped"),
        F.count_if("has_reason").alias("with_reason"),
        F.count_if(~F.col("has_reason")).alias("without_reason"),
        F.count_if(F.col("has_reason") & contains_any(reason, SAFETY_20)).alias("m20"),
        F.count_if(F.col("has_reason") & contains_any(reason, SAFETY_37)).alias("m37"),
    )
    c20 = pct(F.col("m20"), F.col("with_reason"))
    c37 = pct(F.col("m37"), F.col("with_reason"))
    return agg.select("stopped", "with_reason", "without_reason",
                      c20.alias("coverage_20"), c37.alias("coverage_37"),
                      (c37 - c20).alias("gain_points"),
                      F.col("with_reason").alias("kept_scheme_b"),
                      pct(F.col("without_reason"), F.col("stopped")).alias("lost_pct"))


def label_statistics(studies: DataFrame, feature_ids: DataFrame, keywords=SAFETY_20) -> DataFrame:
    """Label counts over all studies and over the studies that have a feature row.

    ``feature_ids`` holds the nct_id of every feature row. The membership test
    is a left join on nct_id against the distinct feature ids.
    """
    ids = feature_ids.select("nct_id").distinct().withColumn("__merged", F.lit(True))
    rows = (with_safety_label(studies, keywords)
            .select("nct_id", "overall_status", "why_stopped", "label")
            .join(ids, "nct_id", "left"))
    merged = F.col("__merged").isNotNull()
    agg = rows.agg(
        F.count(F.lit(1)).alias("studies"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
        F.count("why_stopped").alias("__reasons"),
        F.count_if(F.col("overall_status").isin(list(STOPPED))).alias("stopped"),
        F.count_if(merged).alias("merged"),
        F.count_if(merged & (F.col("label") == 1)).alias("merged_positives"),
        F.count_if(merged & (F.col("label") == 0)).alias("merged_negatives"),
    )
    return agg.select("studies", "positives", "negatives",
                      pct(F.col("__reasons"), F.col("studies")).alias("reason_fill_pct"),
                      "stopped", "merged", "merged_positives", "merged_negatives")


METHOD = ("A trial is high risk (label 1) when its status is a stopped code and its "
          "lowercased stop reason contains a safety keyword; otherwise 0.")
CRITERIA = ("overall_status in " + ", ".join(STOPPED),
            "why_stopped contains a safety keyword (case-insensitive substring)")


def label_definition(studies: DataFrame, feature_ids: DataFrame, keywords=SAFETY_20,
                     method: str = METHOD, criteria=CRITERIA) -> DataFrame:
    """The label rule as one record with its label counts before and after the merge."""
    stats = label_statistics(studies, feature_ids, keywords)
    return stats.select(
        F.lit(method).alias("label_definition_method"),
        F.array(*[F.lit(c) for c in criteria]).cast("array<string>").alias("high_risk_criteria"),
        F.array(*[F.lit(k) for k in keywords]).alias("safety_keywords"),
        F.col("studies").alias("total_studies"),
        F.col("positives").alias("high_risk_studies"),
        F.col("negatives").alias("low_risk_studies"),
        pct(F.col("positives"), F.col("studies")).alias("high_risk_percentage"),
        F.col("reason_fill_pct").alias("why_stopped_fill_rate"),
        F.col("stopped").alias("terminated_studies_count"),
        F.col("merged").alias("merged_total"),
        F.col("merged_positives").alias("merged_high_risk"),
        F.col("merged_negatives").alias("merged_low_risk"),
    )


def apply_label_definition(studies: DataFrame, record: DataFrame) -> DataFrame:
    """Label ``studies`` with the keywords of a stored rule record (the output of
    ``label_definition``, one row). The keyword list is a short array, read once
    on the driver to build the match expression."""
    keywords = record.select("safety_keywords").first()[0]
    return safety_label(studies, keywords=tuple(keywords))


# --- Approximate heavy hitters -------------------------------------------

_SUMMARY_SCHEMA = T.StructType([T.StructField("word", T.StringType()),
                                T.StructField("count", T.LongType())])


def _misra_gries(capacity: int):
    """Per-partition frequent-items summary with at most ``capacity`` counters.

    Each batch is counted with pandas and merged into the summary; when it
    grows past ``capacity`` the (capacity + 1)-th largest count is subtracted
    from all counters and non-positive ones are dropped. A word's counter
    undercounts its true count by at most rows / (capacity + 1).
    """
    def summarise(batches):
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["word"].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        if len(summary):
            yield pd.DataFrame({"word": summary.index.astype(str),
                                "count": summary.values.astype("int64")})
    return summarise


def reason_heavy_hitters(studies: DataFrame, k: int = 50, error: float = 0.001) -> DataFrame:
    """The most frequent reason words with a bounded count error, in one pass.

    Each task keeps a Misra-Gries summary of bounded size instead of an exact
    table of every word; the per-task summaries are summed with one small
    shuffle. Estimates undercount by at most ``error / 10`` of all words, so
    every word holding more than ``50 / k`` percent of all words is reported.
    """
    capacity = max(int(math.ceil(10.0 / error)), k)
    words = reason_words(studies)
    summaries = words.mapInPandas(_misra_gries(capacity), _SUMMARY_SCHEMA)
    merged = summaries.groupBy("word").agg(F.sum("count").alias("count"))
    return merged.orderBy(F.desc("count"), F.asc("word")).limit(k)


# --- Oracle SQL --------------------------------------------------------------

_STOPPED_LIST = ", ".join(sql_quote(s) for s in STOPPED)
_LABEL_SQL = (f"CAST(coalesce(overall_status IN ({_STOPPED_LIST}) AND "
              f"{sql_contains_any('lower(why_stopped)', SAFETY_20)}, false) AS INTEGER)")

SAFETY_LABEL_SQL = f"""WITH {CLEAN_STUDIES_CTE}
SELECT nct_id, {_LABEL_SQL} AS label FROM clean_studies"""

_REASON_WORDS_CTE = f"""{CLEAN_STUDIES_CTE},
w AS (SELECT unnest(regexp_extract_all(lower(why_stopped), '[\\p{{L}}\\p{{N}}_]+')) AS word
      FROM clean_studies WHERE overall_status IN ({_STOPPED_LIST}) AND why_stopped IS NOT NULL)"""

REASON_WORD_COUNTS_SQL = f"""WITH {_REASON_WORDS_CTE}
SELECT word, count(*) AS count FROM w WHERE regexp_full_match(word, '[a-z]+') GROUP BY word"""

KEYWORD_COVERAGE_SQL = f"""WITH {CLEAN_STUDIES_CTE},
r AS (SELECT lower(why_stopped) AS reason FROM clean_studies
      WHERE overall_status IN ({_STOPPED_LIST}) AND why_stopped IS NOT NULL)
SELECT 'SAFETY_20' AS keyword_set, 20 AS keywords,
       count(*) FILTER (WHERE {sql_contains_any('reason', SAFETY_20)}) AS matches,
       CASE WHEN count(*) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE {sql_contains_any('reason', SAFETY_20)}) AS DOUBLE) * 100.0 / count(*) END AS coverage_pct
FROM r
UNION ALL
SELECT 'SAFETY_37', 37,
       count(*) FILTER (WHERE {sql_contains_any('reason', SAFETY_37)}),
       CASE WHEN count(*) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE {sql_contains_any('reason', SAFETY_37)}) AS DOUBLE) * 100.0 / count(*) END
FROM r"""

SAFETY_WORD_DISCOVERY_SQL = f"""WITH {_REASON_WORDS_CTE},
c AS (SELECT word, count(*) AS count FROM w WHERE regexp_full_match(word, '[a-z]+') GROUP BY word),
pool AS (SELECT * FROM c ORDER BY count DESC, word LIMIT 200),
kept AS (SELECT * FROM pool WHERE word IN ({', '.join(sql_quote(s) for s in dict.fromkeys(SAFETY_SEEDS))})
         ORDER BY count DESC, word LIMIT 50),
n AS (SELECT count(*) AS reasons FROM clean_studies
      WHERE overall_status IN ({_STOPPED_LIST}) AND why_stopped IS NOT NULL)
SELECT word, count, CASE WHEN reasons = 0 THEN NULL ELSE CAST(count AS DOUBLE) * 100.0 / reasons END AS pct,
       CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank
FROM kept, n"""

LABEL_FEASIBILITY_SQL = f"""WITH {CLEAN_STUDIES_CTE},
a AS (SELECT count(*) AS stopped, count(why_stopped) AS with_reason,
             count(*) - count(why_stopped) AS without_reason,
             count(*) FILTER (WHERE why_stopped IS NOT NULL AND {sql_contains_any('lower(why_stopped)', SAFETY_20)}) AS m20,
             count(*) FILTER (WHERE why_stopped IS NOT NULL AND {sql_contains_any('lower(why_stopped)', SAFETY_37)}) AS m37
      FROM clean_studies WHERE overall_status IN ({_STOPPED_LIST})),
b AS (SELECT *, CASE WHEN with_reason = 0 THEN NULL ELSE CAST(m20 AS DOUBLE) * 100.0 / with_reason END AS c20,
                CASE WHEN with_reason = 0 THEN NULL ELSE CAST(m37 AS DOUBLE) * 100.0 / with_reason END AS c37 FROM a)
SELECT stopped, with_reason, without_reason, c20 AS coverage_20, c37 AS coverage_37,
       c37 - c20 AS gain_points, with_reason AS kept_scheme_b,
       CASE WHEN stopped = 0 THEN NULL ELSE CAST(without_reason AS DOUBLE) * 100.0 / stopped END AS lost_pct
FROM b"""
