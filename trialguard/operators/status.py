"""Trial status and stop-reason analysis over the cleaned studies table.

Every aggregate here is a single pass: counts are ``count_if`` expressions in
one ``agg`` (partial aggregation on each task, one tiny final merge), and the
one-row results are turned into long tables with ``unpivot``. Grouped results
are keyed by status, whose cardinality is a handful of codes, so the ranking
windows run over the already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialguard.functions.text import contains_any, pct, sql_contains_any, sql_quote
from trialguard.sources.registry import CLEAN_STUDIES_CTE
from trialguard.vocab import LOW_RISK, SAFETY_11, SAFETY_20, STOP_REASONS, STOPPED


def _in(col: str, values) -> F.Column:
    return F.col(col).isin(list(values))


def stopped_trials(studies: DataFrame, statuses=STOPPED) -> DataFrame:
    """Trials whose status is exactly one of the stopped codes (case and spaces count)."""
    return (studies.filter(_in("overall_status", statuses))
            .select("nct_id", "overall_status", "why_stopped"))


def stopped_by_reason(studies: DataFrame, statuses=STOPPED) -> DataFrame:
    """Stopped trials with ``has_reason``: true when a reason is given (spaces count)."""
    return (stopped_trials(studies, statuses)
            .withColumn("has_reason", F.col("why_stopped").isNotNull()))


def safety_stops(studies: DataFrame, keywords=SAFETY_11, statuses=STOPPED) -> DataFrame:
    """Stopped trials whose lowercased reason contains a safety keyword as a substring."""
    return (stopped_trials(studies, statuses)
            .filter(F.col("why_stopped").isNotNull()
                    & contains_any(F.lower("why_stopped"), keywords)))


def tier_column(status: str = "overall_status", stopped=STOPPED, low=LOW_RISK) -> F.Column:
    """``high`` for stopped codes, ``low`` for ongoing or completed ones, else ``other``."""
    return (F.when(_in(status, stopped), F.lit("high"))
            .when(_in(status, low), F.lit("low"))
            .otherwise(F.lit("other")))


def risk_tier(studies: DataFrame) -> DataFrame:
    """One row per trial with its risk tier."""
    return studies.select("nct_id", tier_column().alias("tier"))


def status_distribution(studies: DataFrame) -> DataFrame:
    """Trials per exact non-null status with shares of known and of all rows, ranked."""
    grouped = studies.groupBy("overall_status").agg(F.count(F.lit(1)).alias("trials"))
    # The grouped table has one row per distinct status, so a global window is cheap.
    whole = Window.partitionBy()
    known = F.sum(F.when(F.col("overall_status").isNotNull(), F.col("trials"))).over(whole)
    total = F.sum("trials").over(whole)
    rank = F.row_number().over(Window.orderBy(F.desc("trials"), F.asc("overall_status")))
    return (grouped
            .select("overall_status", "trials", pct(F.col("trials"), known).alias("pct_of_known"),
                    pct(F.col("trials"), total).alias("pct_of_all"))
            .filter(F.col("overall_status").isNotNull())
            .select("*", rank.alias("rank")))


def fill_rates(studies: DataFrame) -> DataFrame:
    """Non-null count and fill rate of every column, in one pass."""
    cols = studies.columns
    wide = studies.agg(F.count(F.lit(1)).alias("__rows"),
                       *[F.count(F.col(c)).alias(c) for c in cols])
    long = wide.unpivot(["__rows"], cols, "column", "filled")
    return long.select("column", F.col("filled").cast("bigint").alias("filled"),
                       F.col("__rows").alias("rows"),
                       pct(F.col("filled"), F.col("__rows")).alias("fill_pct"))


def risk_tier_distribution(studies: DataFrame) -> DataFrame:
    """Exactly three rows (high, low, other) with counts and shares of all trials."""
    tier = tier_column()
    wide = studies.agg(F.count(F.lit(1)).alias("__rows"),
                       *[F.count_if(tier == F.lit(t)).alias(t) for t in ("high", "low", "other")])
    long = wide.unpivot(["__rows"], ["high", "low", "other"], "tier", "trials")
    return long.select("tier", "trials", pct(F.col("trials"), F.col("__rows")).alias("pct"))


def _status_mix(rows: DataFrame) -> DataFrame:
    grouped = rows.groupBy("overall_status").agg(F.count(F.lit(1)).alias("trials"))
    total = F.sum("trials").over(Window.partitionBy())
    return grouped.select("overall_status", "trials", pct(F.col("trials"), total).alias("pct"))


def stopped_status_distribution(studies: DataFrame) -> DataFrame:
    """Status mix among stopped trials as counts and percent of stopped trials."""
    return _status_mix(stopped_trials(studies))


def reason_completeness(studies: DataFrame) -> DataFrame:
    """Stopped trials with and without a reason, fill rate and the loss of dropping the rest."""
    rows = stopped_by_reason(studies)
    agg = rows.agg(F.count(F.lit(1)).alias("stopped"),
                   F.count_if("has_reason").alias("with_reason"),
                   F.count_if(~F.col("has_reason")).alias("without_reason"))
    return agg.select("*", pct(F.col("with_reason"), F.col("stopped")).alias("fill_pct"),
                      pct(F.col("without_reason"), F.col("stopped")).alias("loss_pct"))


def missing_reason_by_status(studies: DataFrame) -> DataFrame:
    """Status mix among stopped trials that give no reason."""
    return _status_mix(stopped_by_reason(studies).filter(~F.col("has_reason")))


def stop_reason_categories(studies: DataFrame, taxonomy=None) -> DataFrame:
    """Share of stopped trials with a reason per stop-reason category (categories overlap).

    One ``count_if`` per category inside one aggregate: a single scan however
    many categories there are.
    """
    taxonomy = taxonomy or STOP_REASONS
    rows = stopped_by_reason(studies).filter("has_reason")
    reason = F.lower("why_stopped")
    wide = rows.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(contains_any(reason, terms)).alias(name)
                      for name, terms in taxonomy.items()])
    long = wide.unpivot(["__rows"], [F.col(f"`{n}`") for n in taxonomy], "category", "trials")
    return long.select("category", "trials", pct(F.col("trials"), F.col("__rows")).alias("pct"))


def stop_reason_categories_by_year(studies: DataFrame, taxonomy=None) -> DataFrame:
    """Per start year: stopped trials with a reason, and the number and share
    of them in each stop-reason category (categories overlap), to show how
    the reasons trials stop for move over time. Trials without a start date
    are left out. One aggregate grouped by year (a few dozen groups, combined
    on every task) with one ``count_if`` per category.
    """
    taxonomy = taxonomy or STOP_REASONS
    rows = studies.filter(_in("overall_status", STOPPED) & F.col("why_stopped").isNotNull()
                          & F.col("start_date").isNotNull())
    reason = F.lower("why_stopped")
    wide = rows.groupBy(F.year("start_date").cast("int").alias("start_year")).agg(
        F.count(F.lit(1)).alias("with_reason"),
        *[F.count_if(contains_any(reason, terms)).alias(name) for name, terms in taxonomy.items()])
    long = wide.unpivot(["start_year", "with_reason"], [F.col(f"`{n}`") for n in taxonomy],
                        "category", "trials")
    return long.select("start_year", "category", "trials", "with_reason",
                       pct(F.col("trials"), F.col("with_reason")).alias("pct"))


def stop_reason_examples(studies: DataFrame, n: int = 10, width: int = 100) -> DataFrame:
    """The ``n`` stopped trials with a reason that have the smallest registry numbers."""
    rows = stopped_by_reason(studies).filter("has_reason")
    return (rows.orderBy("nct_id").limit(n)
            .select("nct_id", "overall_status",
                    F.substring("why_stopped", 1, width).alias("reason_start")))


def safety_stop_examples(studies: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` safety stops with the smallest registry numbers, full reason."""
    return safety_stops(studies).orderBy("nct_id").limit(n).select("nct_id", "why_stopped")


def status_summary(studies: DataFrame) -> DataFrame:
    """The status report as one row: totals, fill rates, risk tiers and reason completeness.

    Every figure is a function of the status, so the table is first reduced
    to one row per distinct status (partial aggregation, one small shuffle)
    and the report is summed from those rows; no distinct-aggregate expansion.
    """
    per_status = studies.groupBy("overall_status").agg(
        F.count(F.lit(1)).alias("n"), F.count("why_stopped").alias("r"))
    tier = tier_column()
    agg = per_status.agg(
        F.sum("n").alias("total_trials"),
        F.sum(F.when(F.col("overall_status").isNotNull(), F.col("n"))).alias("status_filled"),
        F.count("overall_status").alias("distinct_statuses"),
        F.sum(F.when(tier == "high", F.col("n"))).alias("high_tier"),
        F.sum(F.when(tier == "low", F.col("n"))).alias("low_tier"),
        F.sum(F.when(tier == "other", F.col("n"))).alias("other_tier"),
        F.sum("r").alias("reason_filled"),
        F.sum(F.when(tier == "high", F.col("r"))).alias("stopped_with_reason"),
    )
    agg = agg.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in agg.columns])
    total = F.col("total_trials")
    return agg.select(
        "total_trials", "status_filled", "distinct_statuses",
        "high_tier", pct(F.col("high_tier"), total).alias("high_tier_pct"),
        "low_tier", pct(F.col("low_tier"), total).alias("low_tier_pct"),
        "other_tier", pct(F.col("other_tier"), total).alias("other_tier_pct"),
        "reason_filled", pct(F.col("reason_filled"), total).alias("reason_fill_pct"),
        "stopped_with_reason",
        F.coalesce(pct(F.col("stopped_with_reason"), F.col("high_tier")),
                   F.lit(0.0)).alias("stopped_reason_pct"),
    )


def _stop_rates(labelled: DataFrame, key: F.Column, name: str) -> DataFrame:
    grouped = labelled.groupBy(key.alias(name)).agg(
        F.count(F.lit(1)).alias("trials"),
        F.count_if(_in("overall_status", STOPPED)).alias("stopped"),
        F.count_if(F.col("label") == 1).alias("safety_stops"))
    return grouped.select(name, "trials", "stopped", "safety_stops",
                          pct(F.col("stopped"), F.col("trials")).alias("stopped_pct"),
                          pct(F.col("safety_stops"), F.col("trials")).alias("safety_pct"))


def stop_rate_by_year(labelled_studies: DataFrame) -> DataFrame:
    """Per non-null start year: trials, stopped, safety stops and their shares.

    ``labelled_studies`` is the studies table with the ``label`` column of the
    safety rule.
    """
    rows = labelled_studies.filter(F.col("start_date").isNotNull())
    return _stop_rates(rows, F.year("start_date"), "start_year")


def stop_rate_by_phase(labelled_studies: DataFrame) -> DataFrame:
    """Per exact phase (null as its own row): trials, stopped, safety stops and shares."""
    return _stop_rates(labelled_studies, F.col("phase"), "phase")


# --- Oracle SQL: what each job returns, stated over the raw tables. ---

_STOPPED_LIST = ", ".join(sql_quote(s) for s in STOPPED)
_LOW_LIST = ", ".join(sql_quote(s) for s in LOW_RISK)
_TIER_SQL = (f"CASE WHEN overall_status IN ({_STOPPED_LIST}) THEN 'high' "
             f"WHEN overall_status IN ({_LOW_LIST}) THEN 'low' ELSE 'other' END")

STOPPED_TRIALS_SQL = f"""WITH {CLEAN_STUDIES_CTE}
SELECT nct_id, overall_status, why_stopped FROM clean_studies
WHERE overall_status IN ({_STOPPED_LIST})"""

STOPPED_BY_REASON_SQL = f"""WITH {CLEAN_STUDIES_CTE}
SELECT nct_id, overall_status, why_stopped, why_stopped IS NOT NULL AS has_reason
FROM clean_studies WHERE overall_status IN ({_STOPPED_LIST})"""

SAFETY_STOPS_SQL = f"""WITH {CLEAN_STUDIES_CTE}
SELECT nct_id, overall_status, why_stopped FROM clean_studies
WHERE overall_status IN ({_STOPPED_LIST}) AND why_stopped IS NOT NULL
  AND {sql_contains_any('lower(why_stopped)', SAFETY_11)}"""

RISK_TIER_SQL = f"""WITH {CLEAN_STUDIES_CTE}
SELECT nct_id, {_TIER_SQL} AS tier FROM clean_studies"""

STATUS_DISTRIBUTION_SQL = f"""WITH {CLEAN_STUDIES_CTE},
g AS (SELECT overall_status, count(*) AS trials FROM clean_studies GROUP BY overall_status),
t AS (SELECT sum(trials) FILTER (WHERE overall_status IS NOT NULL) AS known, sum(trials) AS total FROM g)
SELECT overall_status, trials,
       CAST(trials AS DOUBLE) * 100.0 / known AS pct_of_known,
       CAST(trials AS DOUBLE) * 100.0 / total AS pct_of_all,
       CAST(row_number() OVER (ORDER BY trials DESC, overall_status) AS INTEGER) AS rank
FROM g, t WHERE overall_status IS NOT NULL"""

_STUDY_COLUMNS = ("nct_id", "overall_status", "why_stopped", "brief_title", "official_title",
                  "study_type", "phase", "start_date", "completion_date", "enrollment",
                  "enrollment_type", "last_update_posted")

FILL_RATES_SQL = f"""WITH {CLEAN_STUDIES_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count({c}) AS filled, count(*) AS rows, "
    f"CASE WHEN count(*) = 0 THEN NULL ELSE CAST(count({c}) AS DOUBLE) * 100.0 / count(*) END AS fill_pct "
    f"FROM clean_studies" for c in _STUDY_COLUMNS)

RISK_TIER_DISTRIBUTION_SQL = f"""WITH {CLEAN_STUDIES_CTE},
tiers(tier) AS (VALUES ('high'), ('low'), ('other')),
t AS (SELECT {_TIER_SQL} AS tier FROM clean_studies),
n AS (SELECT count(*) AS total FROM clean_studies)
SELECT tiers.tier, (SELECT count(*) FROM t WHERE t.tier = tiers.tier) AS trials,
       CASE WHEN n.total = 0 THEN NULL
            ELSE CAST((SELECT count(*) FROM t WHERE t.tier = tiers.tier) AS DOUBLE) * 100.0 / n.total END AS pct
FROM tiers, n"""

STOPPED_STATUS_DISTRIBUTION_SQL = f"""WITH {CLEAN_STUDIES_CTE},
s AS (SELECT overall_status FROM clean_studies WHERE overall_status IN ({_STOPPED_LIST}))
SELECT overall_status, count(*) AS trials,
       CAST(count(*) AS DOUBLE) * 100.0 / (SELECT count(*) FROM s) AS pct
FROM s GROUP BY overall_status"""

REASON_COMPLETENESS_SQL = f"""WITH {CLEAN_STUDIES_CTE},
a AS (SELECT count(*) AS stopped, count(why_stopped) AS with_reason,
             count(*) - count(why_stopped) AS without_reason
      FROM clean_studies WHERE overall_status IN ({_STOPPED_LIST}))
SELECT stopped, with_reason, without_reason,
       CASE WHEN stopped = 0 THEN NULL ELSE CAST(with_reason AS DOUBLE) * 100.0 / stopped END AS fill_pct,
       CASE WHEN stopped = 0 THEN NULL ELSE CAST(without_reason AS DOUBLE) * 100.0 / stopped END AS loss_pct
FROM a"""

MISSING_REASON_BY_STATUS_SQL = f"""WITH {CLEAN_STUDIES_CTE},
s AS (SELECT overall_status FROM clean_studies
      WHERE overall_status IN ({_STOPPED_LIST}) AND why_stopped IS NULL)
SELECT overall_status, count(*) AS trials,
       CAST(count(*) AS DOUBLE) * 100.0 / (SELECT count(*) FROM s) AS pct
FROM s GROUP BY overall_status"""

STOP_REASON_CATEGORIES_SQL = f"""WITH {CLEAN_STUDIES_CTE},
r AS (SELECT lower(why_stopped) AS reason FROM clean_studies
      WHERE overall_status IN ({_STOPPED_LIST}) AND why_stopped IS NOT NULL)
""" + "\nUNION ALL\n".join(
    f"SELECT '{cat}' AS category, count(*) FILTER (WHERE {sql_contains_any('reason', terms)}) AS trials, "
    f"CASE WHEN count(*) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE {sql_contains_any('reason', terms)}) "
    f"AS DOUBLE) * 100.0 / count(*) END AS pct FROM r"
    for cat, terms in STOP_REASONS.items())

STOP_REASON_TREND_SQL = f"""WITH {CLEAN_STUDIES_CTE},
r AS (SELECT CAST(year(start_date) AS INTEGER) AS start_year, lower(why_stopped) AS reason
      FROM clean_studies
      WHERE overall_status IN ({_STOPPED_LIST}) AND why_stopped IS NOT NULL
        AND start_date IS NOT NULL)
""" + "\nUNION ALL\n".join(
    f"SELECT start_year, '{cat}' AS category, "
    f"count(*) FILTER (WHERE {sql_contains_any('reason', terms)}) AS trials, "
    f"count(*) AS with_reason, "
    f"CAST(count(*) FILTER (WHERE {sql_contains_any('reason', terms)}) AS DOUBLE) * 100.0 "
    f"/ count(*) AS pct FROM r GROUP BY start_year"
    for cat, terms in STOP_REASONS.items())

STOP_REASON_EXAMPLES_SQL = f"""WITH {CLEAN_STUDIES_CTE}
SELECT nct_id, overall_status, substring(why_stopped, 1, 100) AS reason_start
FROM clean_studies WHERE overall_status IN ({_STOPPED_LIST}) AND why_stopped IS NOT NULL
ORDER BY nct_id LIMIT 10"""

SAFETY_STOP_EXAMPLES_SQL = f"""WITH {CLEAN_STUDIES_CTE}
SELECT nct_id, why_stopped FROM clean_studies
WHERE overall_status IN ({_STOPPED_LIST}) AND why_stopped IS NOT NULL
  AND {sql_contains_any('lower(why_stopped)', SAFETY_11)}
ORDER BY nct_id LIMIT 5"""

STATUS_SUMMARY_SQL = f"""WITH {CLEAN_STUDIES_CTE},
a AS (SELECT count(*) AS total_trials, count(overall_status) AS status_filled,
             count(DISTINCT overall_status) AS distinct_statuses,
             count(*) FILTER (WHERE {_TIER_SQL} = 'high') AS high_tier,
             count(*) FILTER (WHERE {_TIER_SQL} = 'low') AS low_tier,
             count(*) FILTER (WHERE {_TIER_SQL} = 'other') AS other_tier,
             count(why_stopped) AS reason_filled,
             count(*) FILTER (WHERE {_TIER_SQL} = 'high' AND why_stopped IS NOT NULL) AS stopped_with_reason
      FROM clean_studies)
SELECT total_trials, status_filled, distinct_statuses,
       high_tier, CASE WHEN total_trials = 0 THEN NULL ELSE CAST(high_tier AS DOUBLE) * 100.0 / total_trials END AS high_tier_pct,
       low_tier, CASE WHEN total_trials = 0 THEN NULL ELSE CAST(low_tier AS DOUBLE) * 100.0 / total_trials END AS low_tier_pct,
       other_tier, CASE WHEN total_trials = 0 THEN NULL ELSE CAST(other_tier AS DOUBLE) * 100.0 / total_trials END AS other_tier_pct,
       reason_filled, CASE WHEN total_trials = 0 THEN NULL ELSE CAST(reason_filled AS DOUBLE) * 100.0 / total_trials END AS reason_fill_pct,
       stopped_with_reason,
       CASE WHEN high_tier = 0 THEN 0.0 ELSE CAST(stopped_with_reason AS DOUBLE) * 100.0 / high_tier END AS stopped_reason_pct
FROM a"""


# The safety label over the cleaned studies columns (as in the labels module).
_LABEL_EXPR = (f"CAST(coalesce(overall_status IN ({_STOPPED_LIST}) AND "
               f"{sql_contains_any('lower(why_stopped)', SAFETY_20)}, false) AS INTEGER)")


def _stop_rate_sql(key_sql: str, name: str, where: str) -> str:
    return f"""WITH {CLEAN_STUDIES_CTE}
SELECT {key_sql} AS {name}, count(*) AS trials,
       count(*) FILTER (WHERE overall_status IN ({_STOPPED_LIST})) AS stopped,
       count(*) FILTER (WHERE {_LABEL_EXPR} = 1) AS safety_stops,
       CAST(count(*) FILTER (WHERE overall_status IN ({_STOPPED_LIST})) AS DOUBLE) * 100.0 / count(*) AS stopped_pct,
       CAST(count(*) FILTER (WHERE {_LABEL_EXPR} = 1) AS DOUBLE) * 100.0 / count(*) AS safety_pct
FROM clean_studies {where} GROUP BY {key_sql}"""


STOP_RATE_BY_YEAR_SQL = _stop_rate_sql("CAST(year(start_date) AS INTEGER)", "start_year",
                                       "WHERE start_date IS NOT NULL")
STOP_RATE_BY_PHASE_SQL = _stop_rate_sql("phase", "phase", "")
