"""The trials table and the condition analyses built on it.

``assemble_trials`` joins studies to one aggregated row of conditions and one
row of eligibilities per trial. Both aggregates are keyed by ``nct_id`` and
come out hash-partitioned on it, so the joins add no further exchange for
them. Skew in condition names (one name holds a tenth of all rows) never
meets a shuffle keyed by name: per-name counts are partially aggregated on
every task first.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialguard.functions.frames import ColRef, stack_rows, with_scalars
from trialguard.functions.text import (contains_any, lowered, pct, sql_contains_any,
                                       sql_quote, whitespace_tokens)
from trialguard.sources.registry import (CLEAN_CONDITIONS_CTE, CLEAN_ELIGIBILITIES_CTE,
                                         CLEAN_STUDIES_CTE)
from trialguard.vocab import DISEASES, GLP1, INDICATIONS, STOP_REASONS, STOPPED


def conditions_text(conditions: DataFrame) -> DataFrame:
    """One row per trial with a non-null condition: its distinct names sorted by
    code point and joined by single spaces (exact strings; case and spaces count)."""
    names = conditions.filter(F.col("name").isNotNull())
    return names.groupBy("nct_id").agg(
        F.array_join(F.array_sort(F.collect_set("name")), " ").alias("conditions_text"))


def first_criteria(eligibilities: DataFrame) -> DataFrame:
    """One row per trial: the criteria of its eligibilities row with the smallest id."""
    first = eligibilities.groupBy("nct_id").agg(
        F.min(F.struct("id", "criteria")).alias("__first"))
    return first.select("nct_id", F.col("__first.criteria").alias("criteria"))


def assemble_trials(studies: DataFrame, conditions: DataFrame,
                    eligibilities: DataFrame) -> DataFrame:
    """One row per trial with a start date and an eligibilities row: all studies
    columns, its condition text (null without conditions) and its criteria.

    Condition and eligibility rows of trials missing from studies drop out in
    the joins.
    """
    base = studies.filter(F.col("start_date").isNotNull())
    joined = (base.join(first_criteria(eligibilities), "nct_id", "inner")
              .join(conditions_text(conditions), "nct_id", "left"))
    return joined.select(*studies.columns, "conditions_text", "criteria")


def cohort_text(trials: DataFrame) -> F.Column:
    """Titles and conditions, nulls as empty, joined by spaces and lowercased."""
    parts = [F.coalesce(F.col(c), F.lit("")) for c in ("brief_title", "official_title",
                                                         "conditions_text")]
    return F.lower(F.concat_ws(" ", *parts))


def in_cohort(trials: DataFrame, keywords=GLP1) -> F.Column:
    return contains_any(cohort_text(trials), keywords)


def drug_cohort(trials: DataFrame, keywords=GLP1) -> DataFrame:
    """Trials whose titles or conditions name a drug of the class."""
    return trials.filter(in_cohort(trials, keywords)).select("nct_id", "brief_title")


def indication_match(pattern: str, column: str = "conditions_text") -> F.Column:
    """Case-insensitive (Unicode) regex search; null text does not match."""
    return F.coalesce(F.col(column).rlike("(?iu)" + pattern), F.lit(False))


def indication_filter(trials: DataFrame, pattern: str = INDICATIONS["obesity"]) -> DataFrame:
    """Trials whose condition text matches ``pattern``, ignoring case."""
    return trials.filter(indication_match(pattern)).select("nct_id", "conditions_text")


def cohort_share(trials: DataFrame, keywords=GLP1) -> DataFrame:
    """Size of the drug cohort and its share of all trials."""
    agg = trials.agg(F.count(F.lit(1)).alias("trials"),
                     F.count_if(in_cohort(trials, keywords)).alias("cohort_trials"))
    return agg.select("trials", "cohort_trials",
                      pct(F.col("cohort_trials"), F.col("trials")).alias("cohort_pct"))


def indication_share(trials: DataFrame, patterns=None) -> DataFrame:
    """Trials matching each indication pattern and their share of all trials."""
    patterns = patterns or INDICATIONS
    wide = trials.agg(F.count(F.lit(1)).alias("__rows"),
                      *[F.count_if(indication_match(p)).alias(f"i{i}")
                        for i, p in enumerate(patterns.values())])
    long = stack_rows(wide, [(name, ColRef(f"i{i}"), ColRef("__rows"))
                             for i, name in enumerate(patterns)],
                      ["indication", "trials", "__rows"])
    return long.select("indication", "trials", pct(F.col("trials"), F.col("__rows")).alias("pct"))


def condition_categories(trials: DataFrame, taxonomy=None) -> DataFrame:
    """Trials per disease category (categories overlap; zeros kept), one scan."""
    taxonomy = taxonomy or DISEASES
    text = F.lower(F.col("conditions_text"))
    wide = trials.agg(F.count(F.lit(1)).alias("__rows"),
                      *[F.count_if(contains_any(text, terms)).alias(f"d{i}")
                        for i, terms in enumerate(taxonomy.values())])
    long = stack_rows(wide, [(name, ColRef(f"d{i}"), ColRef("__rows"))
                             for i, name in enumerate(taxonomy)],
                      ["category", "count", "__rows"])
    return long.select("category", "count",
                       pct(F.col("count"), F.col("__rows")).alias("percentage"))


def condition_tokens(trials: DataFrame) -> DataFrame:
    """One row per whitespace token of the condition texts."""
    return trials.select(F.explode(whitespace_tokens(F.col("conditions_text"))).alias("word"))


def condition_word_counts(trials: DataFrame) -> DataFrame:
    """Occurrences of every whitespace token (case and punctuation kept)."""
    return condition_tokens(trials).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def token_total(trials: DataFrame) -> DataFrame:
    """One row: the number of condition tokens over all trials."""
    return trials.agg(F.coalesce(F.sum(F.size(whitespace_tokens(F.col("conditions_text")))),
                                 F.lit(0)).cast("bigint").alias("tokens"))


def top_condition_words(trials: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent condition tokens (ties by word) with their share of all tokens."""
    counts = condition_word_counts(trials)
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(k)
    # The total comes from the same word-count exchange, which Spark reuses.
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("tokens"))
    ranked = with_scalars(top, total)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word")))
    return ranked.select("word", "count", pct(F.col("count"), F.col("tokens")).alias("pct"),
                         rank.alias("rank"))


def table_overview(trials: DataFrame) -> DataFrame:
    """Rows, columns, trials with conditions and condition tokens of the trials table."""
    text = F.col("conditions_text")
    return trials.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(trials.columns)).cast("int").alias("columns"),
        F.count_if(text.isNotNull() & (text != "")).alias("trials_with_conditions"),
        F.coalesce(F.sum(F.size(whitespace_tokens(text))), F.lit(0)).cast("bigint")
        .alias("condition_tokens"))


def condition_summary(trials: DataFrame, keywords=GLP1, patterns=None) -> DataFrame:
    """The condition report row: totals, token count, cohort size and indication shares."""
    patterns = patterns or INDICATIONS
    text = F.col("conditions_text")
    agg = trials.agg(
        F.count(F.lit(1)).alias("total_trials"),
        F.count_if(text.isNotNull() & (text != "")).alias("trials_with_conditions"),
        F.coalesce(F.sum(F.size(whitespace_tokens(text))), F.lit(0)).cast("bigint")
        .alias("condition_tokens"),
        F.count_if(in_cohort(trials, keywords)).alias("glp1_trials"),
        F.count_if(indication_match(patterns["obesity"])).alias("obesity_trials"),
        F.count_if(indication_match(patterns["diabetes"])).alias("diabetes_trials"))
    total = F.col("total_trials")
    return agg.select("total_trials", "trials_with_conditions", "condition_tokens",
                      "glp1_trials", pct(F.col("glp1_trials"), total).alias("glp1_pct"),
                      "obesity_trials", pct(F.col("obesity_trials"), total).alias("obesity_pct"),
                      "diabetes_trials", pct(F.col("diabetes_trials"), total).alias("diabetes_pct"))


def category_mask(taxonomy, names) -> F.Column:
    """Bit ``i`` set when the lowercased condition text hits category ``names[i]``."""
    text = F.lower(F.col("conditions_text"))
    mask = F.lit(0)
    for i, name in enumerate(names):
        mask = mask + F.when(F.coalesce(contains_any(text, taxonomy[name]), F.lit(False)),
                             F.lit(1 << i)).otherwise(F.lit(0))
    return mask


def condition_cooccurrence(trials: DataFrame, taxonomy=None) -> DataFrame:
    """Trials per unordered pair of disease categories, with the Jaccard index.

    Each trial is reduced to a bitmask of its categories and the trials are
    counted per distinct mask (at most 2^14 groups, partially aggregated on
    every task). The category pairs are then expanded on that small mask
    table, never per trial.
    """
    taxonomy = taxonomy or DISEASES
    names = sorted(taxonomy)  # code-point order, so category_a < category_b
    masks = (trials.select(category_mask(taxonomy, names).alias("mask"))
             .groupBy("mask").agg(F.count(F.lit(1)).alias("n")))
    pairs = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                               F.lit(1 << names.index(a)).alias("ba"),
                               F.lit(1 << names.index(b)).alias("bb"))
                      for a, b in combinations(names, 2)])
    expanded = masks.select("mask", "n", F.explode(pairs).alias("p"))
    has_a = (F.col("mask").bitwiseAND(F.col("p.ba"))) != 0
    has_b = (F.col("mask").bitwiseAND(F.col("p.bb"))) != 0
    counted = expanded.groupBy(F.col("p.a").alias("category_a"), F.col("p.b").alias("category_b")) \
        .agg(F.sum(F.when(has_a & has_b, F.col("n")).otherwise(0)).alias("trials"),
             F.sum(F.when(has_a | has_b, F.col("n")).otherwise(0)).alias("either"))
    return (counted.filter(F.col("trials") > 0)
            .select("category_a", "category_b", F.col("trials").cast("bigint").alias("trials"),
                    (F.col("trials") / F.col("either")).alias("jaccard")))


def cohort_stop_reasons(trials: DataFrame, taxonomy=None, keywords=GLP1) -> DataFrame:
    """Stop-reason categories among stopped trials with a reason, inside and
    outside the drug cohort: eight rows, zeros kept."""
    taxonomy = taxonomy or STOP_REASONS
    rows = trials.filter(F.col("overall_status").isin(list(STOPPED))
                         & F.col("why_stopped").isNotNull())
    cohort = in_cohort(rows, keywords)
    reason = F.lower("why_stopped")
    aggs = [F.count_if(cohort).alias("n_in"), F.count_if(~cohort).alias("n_out")]
    for i, terms in enumerate(taxonomy.values()):
        match = contains_any(reason, terms)
        aggs.append(F.count_if(cohort & match).alias(f"in{i}"))
        aggs.append(F.count_if(~cohort & match).alias(f"out{i}"))
    wide = rows.agg(*aggs)
    spec = []
    for flag_value, prefix, total in ((True, "in", "n_in"), (False, "out", "n_out")):
        for i, name in enumerate(taxonomy):
            spec.append((flag_value, name, ColRef(f"{prefix}{i}"), ColRef(total)))
    long = stack_rows(wide, spec, ["in_cohort", "category", "trials", "__n"])
    return long.select("in_cohort", "category", "trials",
                       pct(F.col("trials"), F.col("__n")).alias("pct"))


def distinct_conditions_approx(studies: DataFrame, conditions: DataFrame,
                               lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct condition names (lowercased, trimmed) per phase and overall.

    One HLL sketch per phase is built with partial aggregation on every task;
    the overall row is the union of the per-phase sketches, so the data is
    scanned once. ``lg_config_k = 14`` gives about 0.8% relative standard error.
    """
    named = (conditions.filter(F.col("name").isNotNull())
             .select("nct_id", F.lower(F.trim(F.col("name"))).alias("name"))
             .join(studies.select("nct_id", "phase"), "nct_id", "inner"))
    sketches = named.groupBy("phase").agg(
        F.hll_sketch_agg("name", lg_config_k).alias("sketch"))
    per_phase = sketches.select("phase", F.hll_sketch_estimate("sketch").alias("distinct_names"))
    overall = sketches.agg(F.hll_union_agg("sketch").alias("sketch")).select(
        F.lit("all").alias("phase"), F.hll_sketch_estimate("sketch").alias("distinct_names"))
    return per_phase.unionByName(overall)


# --- Oracle SQL --------------------------------------------------------------

_STOPPED_LIST = ", ".join(sql_quote(s) for s in STOPPED)

TRIALS_CTE = f"""{CLEAN_STUDIES_CTE}, {CLEAN_CONDITIONS_CTE}, {CLEAN_ELIGIBILITIES_CTE},
ct AS (SELECT nct_id, array_to_string(list_sort(list(DISTINCT name)), ' ') AS conditions_text
       FROM clean_conditions WHERE name IS NOT NULL GROUP BY nct_id),
el AS (SELECT nct_id, list(criteria ORDER BY id)[1] AS criteria FROM clean_eligibilities GROUP BY nct_id),
trials AS (SELECT s.*, ct.conditions_text, el.criteria
           FROM clean_studies s JOIN el USING (nct_id) LEFT JOIN ct USING (nct_id)
           WHERE s.start_date IS NOT NULL)"""

TRIAL_ASSEMBLY_SQL = f"WITH {TRIALS_CTE} SELECT * FROM trials"

CONDITIONS_TEXT_SQL = f"""WITH {CLEAN_CONDITIONS_CTE}
SELECT nct_id, array_to_string(list_sort(list(DISTINCT name)), ' ') AS conditions_text
FROM clean_conditions WHERE name IS NOT NULL GROUP BY nct_id"""

_COHORT_TEXT_SQL = ("lower(concat_ws(' ', coalesce(brief_title, ''), coalesce(official_title, ''), "
                    "coalesce(conditions_text, '')))")

DRUG_COHORT_SQL = f"""WITH {TRIALS_CTE}
SELECT nct_id, brief_title FROM trials WHERE {sql_contains_any(_COHORT_TEXT_SQL, GLP1)}"""

INDICATION_FILTER_SQL = f"""WITH {TRIALS_CTE}
SELECT nct_id, conditions_text FROM trials
WHERE coalesce(regexp_matches(conditions_text, 'obesity|overweight|bmi', 'i'), false)"""

COHORT_SHARE_SQL = f"""WITH {TRIALS_CTE}
SELECT count(*) AS trials, count(*) FILTER (WHERE {sql_contains_any(_COHORT_TEXT_SQL, GLP1)}) AS cohort_trials,
       CASE WHEN count(*) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE {sql_contains_any(_COHORT_TEXT_SQL, GLP1)}) AS DOUBLE) * 100.0 / count(*) END AS cohort_pct
FROM trials"""

INDICATION_SHARE_SQL = f"""WITH {TRIALS_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS indication, "
    f"count(*) FILTER (WHERE coalesce(regexp_matches(conditions_text, '{p}', 'i'), false)) AS trials, "
    f"CASE WHEN count(*) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE coalesce(regexp_matches(conditions_text, '{p}', 'i'), false)) AS DOUBLE) * 100.0 / count(*) END AS pct "
    f"FROM trials" for name, p in INDICATIONS.items())

CONDITION_CATEGORIES_SQL = f"""WITH {TRIALS_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT {sql_quote(name)} AS category, "
    f"count(*) FILTER (WHERE {sql_contains_any('lower(conditions_text)', terms)}) AS count, "
    f"CASE WHEN count(*) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE {sql_contains_any('lower(conditions_text)', terms)}) AS DOUBLE) * 100.0 / count(*) END AS percentage "
    f"FROM trials" for name, terms in DISEASES.items())

_TOKENS_CTE = f"""{TRIALS_CTE},
tok AS (SELECT unnest(regexp_extract_all(conditions_text, '[^\\t-\\r\\x1c-\\x1f\\x85\\p{{Z}}]+')) AS word
        FROM trials WHERE conditions_text IS NOT NULL)"""

CONDITION_WORD_COUNTS_SQL = f"""WITH {_TOKENS_CTE}
SELECT word, count(*) AS count FROM tok GROUP BY word"""

TOP_CONDITION_WORDS_SQL = f"""WITH {_TOKENS_CTE},
c AS (SELECT word, count(*) AS count FROM tok GROUP BY word),
n AS (SELECT count(*) AS total FROM tok)
SELECT word, count, CAST(count AS DOUBLE) * 100.0 / total AS pct,
       CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank
FROM c, n ORDER BY count DESC, word LIMIT 50"""

TABLE_OVERVIEW_SQL = f"""WITH {_TOKENS_CTE}
SELECT (SELECT count(*) FROM trials) AS rows, 14 AS columns,
       (SELECT count(*) FROM trials WHERE conditions_text IS NOT NULL AND conditions_text <> '') AS trials_with_conditions,
       (SELECT count(*) FROM tok) AS condition_tokens"""

CONDITION_REPORT_SQL = f"""WITH {_TOKENS_CTE},
a AS (SELECT count(*) AS total_trials,
             count(*) FILTER (WHERE conditions_text IS NOT NULL AND conditions_text <> '') AS trials_with_conditions,
             (SELECT count(*) FROM tok) AS condition_tokens,
             count(*) FILTER (WHERE {sql_contains_any(_COHORT_TEXT_SQL, GLP1)}) AS glp1_trials,
             count(*) FILTER (WHERE coalesce(regexp_matches(conditions_text, 'obesity|overweight|bmi', 'i'), false)) AS obesity_trials,
             count(*) FILTER (WHERE coalesce(regexp_matches(conditions_text, 'diabetes', 'i'), false)) AS diabetes_trials
      FROM trials)
SELECT total_trials, trials_with_conditions, condition_tokens,
       glp1_trials, CASE WHEN total_trials = 0 THEN NULL ELSE CAST(glp1_trials AS DOUBLE) * 100.0 / total_trials END AS glp1_pct,
       obesity_trials, CASE WHEN total_trials = 0 THEN NULL ELSE CAST(obesity_trials AS DOUBLE) * 100.0 / total_trials END AS obesity_pct,
       diabetes_trials, CASE WHEN total_trials = 0 THEN NULL ELSE CAST(diabetes_trials AS DOUBLE) * 100.0 / total_trials END AS diabetes_pct
FROM a"""

CONDITION_COOCCURRENCE_SQL = f"""WITH {TRIALS_CTE},
f AS (""" + "\n  UNION ALL\n".join(
    f"SELECT nct_id, {sql_quote(name)} AS category FROM trials "
    f"WHERE coalesce({sql_contains_any('lower(conditions_text)', terms)}, false)"
    for name, terms in DISEASES.items()) + """),
cat AS (SELECT category, count(*) AS n FROM f GROUP BY category),
pair AS (SELECT a.category AS category_a, b.category AS category_b, count(*) AS trials
         FROM f a JOIN f b ON a.nct_id = b.nct_id AND a.category < b.category GROUP BY 1, 2)
SELECT category_a, category_b, trials,
       CAST(trials AS DOUBLE) / (ca.n + cb.n - trials) AS jaccard
FROM pair JOIN cat ca ON ca.category = category_a JOIN cat cb ON cb.category = category_b"""

COHORT_STOP_REASONS_SQL = f"""WITH {TRIALS_CTE},
r AS (SELECT {sql_contains_any(_COHORT_TEXT_SQL, GLP1)} AS in_cohort, lower(why_stopped) AS reason
      FROM trials WHERE overall_status IN ({_STOPPED_LIST}) AND why_stopped IS NOT NULL),
g(in_cohort) AS (VALUES (true), (false)),
c(category, ord) AS (VALUES {', '.join(f"({sql_quote(n)}, {i})" for i, n in enumerate(STOP_REASONS))})
SELECT g.in_cohort, c.category,
       (SELECT count(*) FROM r WHERE r.in_cohort = g.in_cohort AND CASE c.category
          {' '.join(f"WHEN {sql_quote(n)} THEN {sql_contains_any('r.reason', t)}" for n, t in STOP_REASONS.items())} END) AS trials,
       CASE WHEN (SELECT count(*) FROM r WHERE r.in_cohort = g.in_cohort) = 0 THEN NULL
            ELSE CAST((SELECT count(*) FROM r WHERE r.in_cohort = g.in_cohort AND CASE c.category
          {' '.join(f"WHEN {sql_quote(n)} THEN {sql_contains_any('r.reason', t)}" for n, t in STOP_REASONS.items())} END) AS DOUBLE) * 100.0
                 / (SELECT count(*) FROM r WHERE r.in_cohort = g.in_cohort) END AS pct
FROM g, c"""
