"""Vocabularies shared by the status, label, condition and feature jobs.

Every list here is data, not logic: callers may pass their own lists to any
operator, and these are only the defaults.
"""

from __future__ import annotations

# Text values that the registry export writes in place of a missing value.
# A string cell exactly equal to one of these (case and white space count) is null.
NULL_SPELLINGS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Status codes of a trial that stopped early (the "high" risk tier).
STOPPED = ("TERMINATED", "WITHDRAWN", "SUSPENDED")

# Status codes of a trial that is ongoing or completed (the "low" risk tier).
LOW_RISK = ("COMPLETED", "ACTIVE_NOT_RECRUITING", "RECRUITING", "NOT_YET_RECRUITING")

# The eleven core safety keywords.
SAFETY_11 = (
    "safety", "adverse", "toxicity", "side effect", "unsafe", "death", "fatal",
    "severe", "serious", "unethical", "harm",
)

# The twenty keywords of the safety label: the core eleven and nine more.
SAFETY_20 = SAFETY_11 + (
    "patient died", "mortality", "elevated liver enzymes", "pancreatitis",
    "hypoglycemia", "cardiovascular", "stroke", "hospitalization",
    "withdrawn due to ae",
)

# The extended set of thirty-seven keywords: the twenty and seventeen more.
SAFETY_37 = SAFETY_20 + (
    "hepatic failure", "renal failure", "liver injury", "kidney injury",
    "cardiac arrest", "heart attack", "myocardial infarction", "suicide", "suicidal",
    "sepsis", "infection", "gastrointestinal bleeding", "hemorrhage",
    "allergic reaction", "anaphylaxis", "drug interaction", "overdose",
)

# Single words that hint at a safety stop, matched as whole words when
# discovering frequent safety words in stop reasons.
SAFETY_SEEDS = (
    "safety", "adverse", "toxicity", "side", "effect", "unsafe", "death", "fatal",
    "severe", "serious", "unethical", "harm", "died", "mortality", "elevated", "liver",
    "enzymes", "pancreatitis", "hypoglycemia", "cardiovascular", "stroke",
    "hospitalization", "withdrawn", "due", "ae", "event", "failure", "injury",
    "cardiac", "arrest", "heart", "attack", "myocardial", "infarction", "suicide",
    "suicidal", "sepsis", "infection", "gastrointestinal", "bleeding", "hemorrhage",
    "allergic", "reaction", "anaphylaxis", "drug", "interaction", "overdose", "toxic",
    "risk", "danger", "harmful",
)

# Stop-reason categories and their keywords (substring matches on the lowercased reason).
STOP_REASONS = {
    "safety": SAFETY_11,
    "enrollment": ("enrollment", "recruitment", "patient", "subject"),
    "funding": ("funding", "sponsor", "financial", "budget"),
    "efficacy": ("efficacy", "effectiveness", "benefit", "futility"),
}

# Disease categories and their keywords (substring matches on lowercased condition text).
DISEASES = {
    "cardiovascular": ("coronary", "heart", "cardiac", "hypertension", "blood pressure", "stroke"),
    "oncology": ("cancer", "tumor", "neoplasm", "carcinoma", "leukemia", "lymphoma"),
    "neurological": ("alzheimer", "dementia", "parkinson", "epilepsy", "migraine", "stroke"),
    "metabolic": ("diabetes", "obesity", "metabolic", "lipid", "cholesterol"),
    "respiratory": ("asthma", "copd", "pulmonary", "respiratory", "lung"),
    "digestive": ("liver", "hepatic", "gastrointestinal", "ibd", "crohn"),
    "infectious": ("infection", "sepsis", "hiv", "hepatitis", "tuberculosis"),
    "psychiatric": ("depression", "anxiety", "schizophrenia", "bipolar", "mental"),
    "rheumatic/immune": ("arthritis", "rheumatoid", "lupus", "autoimmune", "inflammatory"),
    "renal": ("renal", "kidney", "nephrology", "dialysis"),
    "orthopedic": ("fracture", "osteoporosis", "bone", "orthopedic"),
    "eye": ("eye", "ocular", "retinal", "glaucoma"),
    "skin": ("psoriasis", "eczema", "dermatology", "skin"),
    "blood": ("anemia", "hemophilia", "blood", "coagulation"),
}

# Keywords that put a trial in the GLP-1 drug cohort (titles and conditions).
GLP1 = (
    "glp-1", "glp1", "glucagon-like peptide-1", "semaglutide", "liraglutide",
    "dulaglutide", "exenatide", "lixisenatide", "albiglutide", "tirzepatide",
)

# Indication patterns: case-insensitive regular expressions on the condition text.
INDICATIONS = {
    "obesity": "obesity|overweight|bmi",
    "diabetes": "diabetes",
}

# Substring tests on lowercased condition text for the indication features.
OBESITY_TERMS = ("obesity", "overweight", "bmi")
T2D_TERMS = ("type 2 diabetes", "diabetes mellitus, type 2", "t2dm")
WEIGHT_LOSS_TERMS = ("weight loss", "weight reduction")

# Substring tests on lowercased eligibility criteria.
BMI_TERMS = ("bmi", "body mass index")
CONTRAINDICATION_TERMS = ("contraindicat",)
RENAL_CUTOFF_TERMS = ("egfr", "creatinine")
LOW_RISK_TERMS = ("healthy", "stable", "mild")

# Marker after which bullets count as exclusion criteria (on lowercased criteria).
EXCLUSION_MARKER = "exclusion criteria"

# Year from which a trial counts as started in the semaglutide era.
SEMAGLUTIDE_ERA_START = 2017

# Year that separates training from test rows in the time split.
TIME_SPLIT_CUTOFF = 2021

# The eighteen model features, in model input order.
FEATURES = (
    "enrollment_log", "start_year", "pre_semaglutide_era", "post_semaglutide_era",
    "phase_Unknown", "phase_PHASE4", "is_obesity", "is_t2d", "is_weight_loss",
    "exc_count", "criteria_total_len", "mentions_bmi", "mentions_contraindication",
    "mentions_renal_cutoff", "high_risk_term_count", "risk_ratio",
    "year_x_enrollment", "enrollment_log_x_phase_Unknown",
)
