"""The eighteen model features of a trial, and the labelled feature table.

Every feature is a column expression over one trial row, so ``build_features``
is a single projection (one whole-stage-codegen stage) on top of the trials
table: no shuffle beyond the one that assembles the trials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialguard.functions.text import (contains_any, count_contained, flag, lowered,
                                       sql_contains_any, sql_count_contained)
from trialguard.operators.trials import TRIALS_CTE
from trialguard.vocab import (BMI_TERMS, CONTRAINDICATION_TERMS, EXCLUSION_MARKER, FEATURES,
                              LOW_RISK_TERMS, OBESITY_TERMS, RENAL_CUTOFF_TERMS, SAFETY_20,
                              SEMAGLUTIDE_ERA_START, T2D_TERMS, TIME_SPLIT_CUTOFF,
                              WEIGHT_LOSS_TERMS)

# A '*' or '-' bullet opening a line: preceded by a line break (LF or CR) or
# '~', with only spaces or tabs between.
BULLET = r"[\n\r~][ \t]*[*\-]"

INT_FEATURES = ("start_year", "pre_semaglutide_era", "post_semaglutide_era", "phase_Unknown",
                "phase_PHASE4", "is_obesity", "is_t2d", "is_weight_loss", "exc_count",
                "criteria_total_len", "mentions_bmi", "mentions_contraindication",
                "mentions_renal_cutoff", "high_risk_term_count")


def exclusion_count(criteria_lower: F.Column, marker: str = EXCLUSION_MARKER) -> F.Column:
    """Bullets after the first exclusion marker; numbered lines and prose give 0."""
    pos = F.instr(criteria_lower, marker)
    after = F.when(pos > 0, criteria_lower.substr(pos + F.lit(len(marker)), F.lit(1 << 30))) \
        .otherwise(F.lit(""))
    return F.regexp_count(after, F.lit(BULLET)).cast("int")


def criteria_columns(criteria: F.Column, high=SAFETY_20, low=LOW_RISK_TERMS) -> dict[str, F.Column]:
    """The eight criteria features of one criteria text (null text as empty)."""
    text = lowered(criteria)
    high_count = count_contained(text, high)
    return {
        "exc_count": exclusion_count(text),
        "criteria_total_len": F.coalesce(F.length(criteria), F.lit(0)).cast("int"),
        "mentions_bmi": flag(contains_any(text, BMI_TERMS)),
        "mentions_contraindication": flag(contains_any(text, CONTRAINDICATION_TERMS)),
        "mentions_renal_cutoff": flag(contains_any(text, RENAL_CUTOFF_TERMS)),
        "high_risk_term_count": high_count.cast("int"),
        "risk_ratio": (high_count.cast("double")
                       / (F.lit(1.0) + count_contained(text, low).cast("double"))),
    }


def criteria_features(trials: DataFrame) -> DataFrame:
    """One row per trial with its eligibility-criteria features."""
    cols = criteria_columns(F.col("criteria"))
    return trials.select("nct_id", *[c.alias(n) for n, c in cols.items()])


def build_features(trials: DataFrame, era_start: int = SEMAGLUTIDE_ERA_START,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """``nct_id`` and the eighteen features in model order; no value is null.

    Columns named in ``keep`` are carried after the features unchanged.
    """
    enrollment_log = F.log1p(F.coalesce(F.col("enrollment"), F.lit(0)).cast("double"))
    year = F.year("start_date")
    phase_unknown = F.col("phase").isNull().cast("int")
    conditions = lowered(F.col("conditions_text"))
    cols = {
        "enrollment_log": enrollment_log,
        "start_year": year.cast("int"),
        "pre_semaglutide_era": flag(year < era_start),
        "post_semaglutide_era": flag(year >= era_start),
        "phase_Unknown": phase_unknown,
        "phase_PHASE4": flag(F.col("phase") == "PHASE4"),
        "is_obesity": flag(contains_any(conditions, OBESITY_TERMS)),
        "is_t2d": flag(contains_any(conditions, T2D_TERMS)),
        "is_weight_loss": flag(contains_any(conditions, WEIGHT_LOSS_TERMS)),
        **criteria_columns(F.col("criteria")),
        "year_x_enrollment": year.cast("double") * enrollment_log,
        "enrollment_log_x_phase_Unknown": enrollment_log * phase_unknown.cast("double"),
    }
    return trials.select("nct_id", *[cols[name].alias(name) for name in FEATURES], *keep)


def attach_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Features of the trials that also have a label, with ``label`` last (inner join)."""
    return features.join(labels.select("nct_id", "label"), "nct_id", "inner") \
        .select("nct_id", *FEATURES, "label")


def changed_features(before: DataFrame, after: DataFrame, features=FEATURES) -> DataFrame:
    """The trials whose label or features differ between two labelled feature
    tables: both labels, and the names of the features that differ, in order."""
    later = after.select("nct_id", *[F.col(c).alias(f"__{c}") for c in (*features, "label")])
    names = F.array_compact(F.array(*[F.when(~F.col(f).eqNullSafe(F.col(f"__{f}")), F.lit(f)) for f in features]))
    return before.join(later, "nct_id").select(
        "nct_id", F.col("label").alias("old_label"), F.col("__label").alias("new_label"),
        names.alias("changed_features")).where("size(changed_features) > 0 or not (old_label <=> new_label)")


def split_column(cutoff: int = TIME_SPLIT_CUTOFF, year: str = "start_year") -> F.Column:
    """'train' before the cutoff year, 'test' from it, null without a year."""
    return (F.when(F.col(year) < cutoff, F.lit("train"))
            .when(F.col(year) >= cutoff, F.lit("test")))


def time_split(labelled: DataFrame, cutoff: int = TIME_SPLIT_CUTOFF) -> DataFrame:
    """Each labelled trial with its side of the time split."""
    return labelled.select("nct_id", "start_year", split_column(cutoff).alias("split"))


def conform_features(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Select, order and cast ``df`` to the catalog's feature list, as a saved model expects.

    The catalog is a small fixed table (one row per model input), so its names
    are read on the driver to build the projection. A catalog feature missing
    from ``df`` fails the job.
    """
    names = [r["feature_name"] for r in
             catalog.select("feature_name", "position").orderBy("position").collect()]
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"input lacks catalog feature(s): {', '.join(missing)}")
    return df.select("nct_id", *[F.col(n).cast("double").alias(n) for n in names])


# --- Oracle SQL --------------------------------------------------------------

def _criteria_sql(c: str) -> dict[str, str]:
    low = f"lower(coalesce({c}, ''))"
    after = (f"CASE WHEN strpos({low}, '{EXCLUSION_MARKER}') > 0 THEN "
             f"substring({low}, strpos({low}, '{EXCLUSION_MARKER}') + {len(EXCLUSION_MARKER)}) "
             f"ELSE '' END")
    return {
        "exc_count": f"CAST(len(regexp_extract_all({after}, '[\\n\\r~][ \\t]*[*\\-]')) AS INTEGER)",
        "criteria_total_len": f"CAST(coalesce(length({c}), 0) AS INTEGER)",
        "mentions_bmi": f"CAST({sql_contains_any(low, BMI_TERMS)} AS INTEGER)",
        "mentions_contraindication": f"CAST({sql_contains_any(low, CONTRAINDICATION_TERMS)} AS INTEGER)",
        "mentions_renal_cutoff": f"CAST({sql_contains_any(low, RENAL_CUTOFF_TERMS)} AS INTEGER)",
        "high_risk_term_count": f"CAST({sql_count_contained(low, SAFETY_20)} AS INTEGER)",
        "risk_ratio": f"CAST({sql_count_contained(low, SAFETY_20)} AS DOUBLE) / (1.0 + {sql_count_contained(low, LOW_RISK_TERMS)})",
    }


_CRIT = _criteria_sql("criteria")
_COND = "lower(coalesce(conditions_text, ''))"
_ENR = "ln(1 + CAST(coalesce(enrollment, 0) AS DOUBLE))"
_YEAR = "CAST(year(start_date) AS INTEGER)"
_FEATURE_SQL = {
    "enrollment_log": _ENR,
    "start_year": _YEAR,
    "pre_semaglutide_era": f"CAST({_YEAR} < {SEMAGLUTIDE_ERA_START} AS INTEGER)",
    "post_semaglutide_era": f"CAST({_YEAR} >= {SEMAGLUTIDE_ERA_START} AS INTEGER)",
    "phase_Unknown": "CAST(phase IS NULL AS INTEGER)",
    "phase_PHASE4": "CAST(coalesce(phase = 'PHASE4', false) AS INTEGER)",
    "is_obesity": f"CAST({sql_contains_any(_COND, OBESITY_TERMS)} AS INTEGER)",
    "is_t2d": f"CAST({sql_contains_any(_COND, T2D_TERMS)} AS INTEGER)",
    "is_weight_loss": f"CAST({sql_contains_any(_COND, WEIGHT_LOSS_TERMS)} AS INTEGER)",
    **_CRIT,
    "year_x_enrollment": f"CAST(year(start_date) AS DOUBLE) * {_ENR}",
    "enrollment_log_x_phase_Unknown": f"{_ENR} * CAST(phase IS NULL AS INTEGER)",
}

FEATURES_CTE = (TRIALS_CTE + ",\nfeatures AS (SELECT nct_id, "
                + ", ".join(f"{_FEATURE_SQL[n]} AS {n}" for n in FEATURES) + " FROM trials)")

CRITERIA_FEATURES_SQL = (f"WITH {TRIALS_CTE} SELECT nct_id, "
                         + ", ".join(f"{v} AS {k}" for k, v in _CRIT.items()) + " FROM trials")

FEATURE_BUILD_SQL = f"WITH {FEATURES_CTE} SELECT * FROM features"

_STOPPED_SQL = "('TERMINATED', 'WITHDRAWN', 'SUSPENDED')"
LABELLED_CTE = (FEATURES_CTE + ",\nlab AS (SELECT nct_id, CAST(coalesce(overall_status IN "
                + _STOPPED_SQL + " AND " + sql_contains_any("lower(why_stopped)", SAFETY_20)
                + ", false) AS INTEGER) AS label FROM clean_studies),\n"
                "labelled AS (SELECT features.*, lab.label FROM features JOIN lab USING (nct_id))")

ATTACH_LABELS_SQL = f"WITH {LABELLED_CTE} SELECT * FROM labelled"

TIME_SPLIT_SQL = f"""WITH {LABELLED_CTE}
SELECT nct_id, start_year,
       CASE WHEN start_year < {TIME_SPLIT_CUTOFF} THEN 'train'
            WHEN start_year >= {TIME_SPLIT_CUTOFF} THEN 'test' END AS split
FROM labelled"""

FEATURE_CONFORM_SQL = (f"WITH {FEATURES_CTE} SELECT nct_id, "
                       + ", ".join(f"CAST({n} AS DOUBLE) AS {n}" for n in FEATURES)
                       + " FROM features")

# Label counts before and after the merge with the features (label_statistics).
LABEL_STATISTICS_SQL = f"""WITH {FEATURES_CTE},
m AS (SELECT s.*, CAST(coalesce(overall_status IN {_STOPPED_SQL} AND {sql_contains_any("lower(why_stopped)", SAFETY_20)}, false) AS INTEGER) AS label,
             f.nct_id IS NOT NULL AS merged
      FROM clean_studies s LEFT JOIN (SELECT DISTINCT nct_id FROM features) f USING (nct_id))
SELECT count(*) AS studies, count(*) FILTER (WHERE label = 1) AS positives,
       count(*) FILTER (WHERE label = 0) AS negatives,
       CASE WHEN count(*) = 0 THEN NULL ELSE CAST(count(why_stopped) AS DOUBLE) * 100.0 / count(*) END AS reason_fill_pct,
       count(*) FILTER (WHERE overall_status IN {_STOPPED_SQL}) AS stopped,
       count(*) FILTER (WHERE merged) AS merged,
       count(*) FILTER (WHERE merged AND label = 1) AS merged_positives,
       count(*) FILTER (WHERE merged AND label = 0) AS merged_negatives
FROM m"""
