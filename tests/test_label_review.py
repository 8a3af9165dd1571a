"""Doubts about safety labels, and survival, on small made-up rows."""

import datetime as dt

from trialguard.operators.label_review import label_review
from trialguard.operators.survival import stop_survival


def test_each_doubt_is_found(spark):
    reasons = ["No safety concerns ", "no safety concerns", "Pharmacy closed", "serious harms", "Unsafe",
               "infection", "casino  safety", "not unethical; funding", "low enrollment", None]
    df = spark.createDataFrame([(f"T{i}", "TERMINATED", r) for i, r in enumerate(reasons)],
                               "nct_id string, overall_status string, why_stopped string")
    got = {r.reason: (r.trials, r.terms, r.extended_only, r.inside_word, r.negated) for r in label_review(df).collect()}
    assert got == {
        "no safety concerns": (2, ["safety"], False, False, True),
        "pharmacy closed": (1, ["harm"], False, True, False),
        "infection": (1, ["infection"], True, False, False),
        "not unethical; funding": (1, ["unethical"], False, False, True)}


def test_survival_counts_trials_that_did_not_stop(spark):
    start, last = dt.date(2020, 1, 1), dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("P1", s, start, start + dt.timedelta(d), last) for s, d in
            [("TERMINATED", 10), ("COMPLETED", 10), ("WITHDRAWN", 20), (None, 30), ("SUSPENDED", 40), ("TERMINATED", -5)]]
    df = spark.createDataFrame(rows, "phase string, overall_status string, start_date date, completion_date date, "
                                     "last_update_posted timestamp")
    got = [(r.days, r.at_risk, r.stops, round(r.running_share, 9)) for r in stop_survival(df).orderBy("days").collect()]
    assert got == [(10, 5, 1, 0.8), (20, 3, 1, round(0.8 * 2 / 3, 9)), (40, 1, 1, 0.0)]
