"""How long trials run before they are stopped.

Trials that completed or still run are part of the estimate: they are known
not to have stopped for as long as they were followed (Kaplan and Meier, 1958).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialguard.functions.text import sql_quote
from trialguard.sources.registry import CLEAN_STUDIES_CTE
from trialguard.vocab import STOPPED


def stop_survival(studies: DataFrame) -> DataFrame:
    """Per phase and day on which a trial stops: trials still followed, stops,
    and the estimated share of trials that run on beyond that day.

    A trial is followed from its start to its completion or latest update,
    whichever is earlier. Trials without a start, or followed for less than no
    time, are left out. Trials are counted per phase and day first, so the
    ordered sums see at most one row for each day.
    """
    updated = F.date_add(F.lit("1970-01-01").cast("date"),
                         F.floor(F.unix_seconds("last_update_posted") / 86400).cast("int"))
    followed = studies.select(
        "phase", F.datediff(F.least("completion_date", updated), "start_date").alias("days"),
        F.coalesce(F.col("overall_status").isin(*STOPPED), F.lit(False)).alias("stopped"))
    daily = (followed.where("days >= 0").groupBy("phase", "days")
             .agg(F.count(F.lit(1)).alias("trials"), F.count_if("stopped").alias("stops")))
    later = Window.partitionBy("phase").orderBy(F.desc("days"))
    earlier = Window.partitionBy("phase").orderBy("days")
    risk = daily.withColumn("at_risk", F.sum("trials").over(later)).where("stops > 0")
    # nobody runs on once all that are left stop; a logarithm can't say so
    lost = F.when(F.col("stops") < F.col("at_risk"), F.log1p(-F.col("stops") / F.col("at_risk")))
    share = F.when(F.col("stops") == F.col("at_risk"), F.lit(0.0)).otherwise(F.exp(F.sum(lost).over(earlier)))
    return risk.select("phase", "days", "at_risk", "stops", share.alias("running_share"))


STOP_SURVIVAL_SQL = f"""WITH {CLEAN_STUDIES_CTE}, followed AS (
  SELECT phase, coalesce(overall_status IN ({', '.join(map(sql_quote, STOPPED))}), false) AS stopped,
         least(completion_date, CAST(last_update_posted AT TIME ZONE 'UTC' AS DATE)) - start_date AS days
  FROM clean_studies),
steps AS (
  SELECT a.phase, a.days, count(*) AS at_risk, count(*) FILTER (b.stopped AND b.days = a.days) AS stops
  FROM (SELECT DISTINCT phase, days FROM followed WHERE stopped AND days >= 0) a
  JOIN followed b ON a.phase IS NOT DISTINCT FROM b.phase AND b.days >= a.days
  GROUP BY a.phase, a.days)
SELECT phase, CAST(days AS INTEGER) AS days, at_risk, stops,
       product(1 - stops / at_risk) OVER (PARTITION BY phase ORDER BY days) AS running_share
FROM steps"""
