"""The registry's change feed: deduplication, upserts, transitions, history
and arrival delays.

Per-trial computations are keyed by ``nct_id``. Aggregates are combined on
every task before the shuffle; ordered per-trial windows run per (trial,
chunk), where only trials with very many versions are split into chunks, so
no group is ever large. The latest version of a trial is a ``max`` over a
struct ordered by (updated_at, change_id): it is order-independent,
idempotent under repeated deliveries and partially aggregated on every task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialguard.functions.text import pct
from trialguard.functions.text import sql_contains_any
from trialguard.sources.registry import CLEAN_STUDIES_CTE, CLEAN_STUDY_VERSIONS_CTE, STUDIES_SCHEMA
from trialguard.session import cut_lineage
from trialguard.vocab import SAFETY_20

VERSION_FIELDS = ("overall_status", "why_stopped", "enrollment", "phase")


def count_copies(versions: DataFrame) -> DataFrame:
    """One row per change_id with its column values and ``copies``, the number
    of deliveries. Copies are identical, so any one stands for all; the
    aggregate is partial on every task, so a change delivered very many times
    never gathers its copies in one task."""
    cols = [c for c in versions.columns if c != "change_id"]
    agg = versions.groupBy("change_id").agg(
        F.first(F.struct(*cols)).alias("__row"), F.count(F.lit(1)).alias("copies"))
    return agg.select("change_id", *[F.col(f"__row.{c}").alias(c) for c in cols], "copies")


def repeated_deliveries(counted: DataFrame, chunk: int = 100_000) -> DataFrame:
    """The deliveries beyond the first, rebuilt from the copy counts.

    A change with ``copies`` deliveries yields ``copies - 1`` identical rows. The
    rows are generated in chunks of at most ``chunk``, and the chunks are spread
    over tasks, so one heavily repeated change is written by many tasks.
    """
    extra = counted.filter(F.col("copies") > 1).withColumn("__extra", F.col("copies") - 1)
    chunks = extra.withColumn("__chunk", F.explode(F.sequence(
        F.lit(0).cast("long"), ((F.col("__extra") - 1) / chunk).cast("long"))))
    spread = chunks.repartition("change_id", "__chunk")
    size = F.least(F.lit(chunk).cast("long"), F.col("__extra") - F.col("__chunk") * chunk)
    rows = spread.withColumn("__i", F.explode(F.sequence(F.lit(1).cast("long"), size)))
    return rows.drop("copies", "__extra", "__chunk", "__i")


def dedup_changes(versions: DataFrame) -> DataFrame:
    """One row per change_id (a partial aggregate; copies are identical)."""
    return versions.dropDuplicates(["change_id"])


def latest_versions(versions: DataFrame) -> DataFrame:
    """Each trial's latest version: greatest updated_at, ties by greatest change_id."""
    latest = versions.groupBy("nct_id").agg(
        F.max(F.struct("updated_at", "change_id", *VERSION_FIELDS)).alias("v"))
    return latest.select("nct_id", "v.*")


def upsert_studies(stored: DataFrame, versions: DataFrame) -> DataFrame:
    """Merge the change feed into a stored studies table.

    ``stored`` has the studies columns and ``applied``, the (updated_at,
    change_id) of the version last merged into each row (null for none). A
    trial takes its latest version unless the row already holds a later one,
    so applying a feed twice, or in pieces in any order, gives one table.
    Trials only in the feed are inserted with nulls in the other columns.

    The stored table is joined to the latest versions with a left join, and
    the feed-only trials are found among the latest versions by their keys:
    the stored rows are never the side that has to move, so when the feed is
    small AQE broadcasts it and the stored table is read in place (a full
    outer join would shuffle the whole table on every run).
    """
    return upsert_latest(stored, latest_versions(versions))


def upsert_latest(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """``upsert_studies`` from the feed's latest versions (``latest_versions``),
    which it reads three times: materialise them first when the feed is large."""
    latest = latest.select(
        "nct_id", F.struct("updated_at", "change_id").alias("__v"),
        *[F.col(c).alias(f"__{c}") for c in VERSION_FIELDS], F.col("updated_at").alias("__u"))
    updated = stored.join(latest, "nct_id", "left")
    known = stored.select("nct_id").join(latest.select("nct_id"), "nct_id", "left_semi")
    fresh = latest.join(known, "nct_id", "left_anti")
    blank = [F.lit(None).cast(stored.schema[c].dataType).alias(c)
             for c in stored.columns if c != "nct_id"]
    merged = updated.unionByName(fresh.select("nct_id", *blank, *latest.columns[1:]))
    take = F.col("__v").isNotNull() & (F.col("applied").isNull() | (F.col("__v") > F.col("applied")))
    cols = []
    for f in STUDIES_SCHEMA.fields:
        if f.name == "nct_id":
            cols.append(F.col("nct_id"))
        elif f.name in VERSION_FIELDS:
            cols.append(F.when(take, F.col(f"__{f.name}")).otherwise(F.col(f.name)).alias(f.name))
        elif f.name == "last_update_posted":
            cols.append(F.when(take, F.col("__u")).otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    cols.append(F.when(take, F.col("__v")).otherwise(F.col("applied")).alias("applied"))
    return merged.select(*cols)


def version_chunks(versions: DataFrame, chunk_rows: int = 1_000_000
                   ) -> tuple[DataFrame, bool]:
    """Add ``__c``, a chunk number that follows each trial's (updated_at,
    change_id) order, so per-trial windows can run per (trial, chunk).

    Trials with at most ``chunk_rows`` versions (nearly all) are one chunk,
    0. A small pre-pass (per-trial counts, combined on every task, summed to
    one number) measures the versions of larger trials; when there are any,
    those rows are range-partitioned on (nct_id, updated_at, change_id) into
    one partition per ``chunk_rows`` rows. Spark samples the keys, so one
    trial's versions spread over many ordered partitions whatever their
    timestamps, and the partition number (from 1) is the chunk; those rows
    are materialised with their chunk numbers (``cut_lineage``), so every
    reader sees one numbering. Without large trials the plan is the plain
    per-trial one. Returns the table and whether any trial was split.
    """
    sizes = versions.groupBy("nct_id").agg(F.count(F.lit(1)).alias("__n"))
    hot = sizes.filter(F.col("__n") > chunk_rows)
    hot_rows = hot.agg(F.sum("__n")).first()[0]
    if not hot_rows:
        return versions.withColumn("__c", F.lit(0)), False
    parts = max(2, math.ceil(hot_rows / chunk_rows))
    ids = hot.select("nct_id")
    cool = versions.join(ids, "nct_id", "left_anti").withColumn("__c", F.lit(0))
    spread = versions.join(ids, "nct_id", "left_semi") \
        .repartitionByRange(parts, "nct_id", "updated_at", "change_id") \
        .withColumn("__c", F.spark_partition_id() + 1)
    # The range bounds come from a sample, and the branches that read the
    # chunks (windows, carried boundaries, offsets) could each plan their own
    # exchange with its own sample: materialise the numbering once.
    return cool.unionByName(cut_lineage(spread)), True


def _steps(versions: DataFrame, value: str, chunk_rows: int) -> tuple[DataFrame, bool]:
    v, split = version_chunks(versions, chunk_rows)
    w = Window.partitionBy("nct_id", "__c").orderBy("updated_at", "change_id")
    inner = v.withColumn("__lag", F.lag(value).over(w)).withColumn("__pos", F.row_number().over(w))
    if not split:
        return inner.select(*versions.columns, "__c", "__pos",
                            (F.col("__pos") > 1).alias("__has_prev"),
                            F.col("__lag").alias("__prev")), False
    last = v.groupBy("nct_id", "__c").agg(
        F.max(F.struct("updated_at", "change_id", F.col(value).alias("v"))).alias("__last"))
    carry = last.select("nct_id", "__c", F.lag("__last").over(
        Window.partitionBy("nct_id").orderBy("__c")).alias("__carry"))
    out = inner.join(carry, ["nct_id", "__c"])
    first = F.col("__pos") == 1
    return out.select(
        *versions.columns, "__c", "__pos",
        (~first | F.col("__carry").isNotNull()).alias("__has_prev"),
        F.when(first, F.col("__carry.v")).otherwise(F.col("__lag")).alias("__prev")), True


def with_previous(versions: DataFrame, value: str = "overall_status",
                  chunk_rows: int = 1_000_000) -> DataFrame:
    """Each version with the previous version's ``value`` in its trial's
    (updated_at, change_id) order: ``__has_prev`` and ``__prev``.

    Windows run per (trial, chunk) (see ``version_chunks``), so a trial with
    very many versions is spread over many tasks; the first version of a
    chunk takes the last version of the trial's previous chunk from a
    per-(trial, chunk) table, whose per-trial window holds one row per chunk.
    """
    return _steps(versions, value, chunk_rows)[0]


def status_transitions(versions: DataFrame, chunk_rows: int = 1_000_000) -> DataFrame:
    """How often trials move from one status to another (null is a status of its own)."""
    steps = with_previous(versions, chunk_rows=chunk_rows)
    moves = steps.filter(F.col("__has_prev") & ~F.col("__prev").eqNullSafe(F.col("overall_status")))
    per_trial = moves.groupBy(F.col("__prev").alias("from_status"),
                              F.col("overall_status").alias("to_status"), "nct_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_trial.groupBy("from_status", "to_status").agg(
        F.sum("n").cast("bigint").alias("transitions"), F.count(F.lit(1)).alias("trials"))


def status_history(versions: DataFrame, chunk_rows: int = 1_000_000) -> DataFrame:
    """Each trial's status history as validity intervals (gaps and islands).

    Island numbers are per-chunk running counts of status changes plus the
    changes of the trial's earlier chunks (offsets from the small per-chunk
    table); each interval's end is the start of the next island, found by a
    join on (trial, island number) rather than a window over the whole trial.
    """
    steps, split = _steps(versions, "overall_status", chunk_rows)
    start = (~F.col("__has_prev") | ~F.col("__prev").eqNullSafe(F.col("overall_status")))
    marked = steps.withColumn("__start", start.cast("long"))
    if split:
        per_chunk = marked.groupBy("nct_id", "__c").agg(F.sum("__start").alias("__n"))
        before = Window.partitionBy("nct_id").orderBy("__c") \
            .rowsBetween(Window.unboundedPreceding, -1)
        offsets = per_chunk.select("nct_id", "__c", F.coalesce(F.sum("__n").over(before),
                                                               F.lit(0)).alias("__offset"))
        marked = marked.join(offsets, ["nct_id", "__c"])
    else:
        marked = marked.withColumn("__offset", F.lit(0).cast("long"))
    within = Window.partitionBy("nct_id", "__c").orderBy("updated_at", "change_id") \
        .rowsBetween(Window.unboundedPreceding, 0)
    islands = marked.withColumn(
        "__island", F.col("__offset") + F.sum("__start").over(within))
    intervals = islands.groupBy("nct_id", "__island").agg(
        F.min(F.struct("updated_at", "change_id", "overall_status")).alias("__first"),
        F.count(F.lit(1)).alias("versions"))
    starts = intervals.select("nct_id", (F.col("__island") - 1).alias("__island"),
                              F.col("__first.updated_at").alias("valid_to"))
    return intervals.join(starts, ["nct_id", "__island"], "left").select(
        "nct_id", F.col("__first.updated_at").alias("valid_from"),
        F.col("__first.overall_status").alias("overall_status"), "valid_to",
        F.col("versions").cast("bigint").alias("versions"))


def utc_month(ts: F.Column) -> F.Column:
    """First day of the UTC calendar month of a timestamp, whatever the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
    return F.trunc(day, "month")


def late_change_report(versions: DataFrame, late_seconds: int = 86400) -> DataFrame:
    """Per UTC month of change: changes, late arrivals and the largest delay."""
    delay = (F.unix_micros("received_at") - F.unix_micros("updated_at")) / F.lit(1e6)
    rows = versions.select(utc_month(F.col("updated_at")).alias("month"), delay.alias("delay"))
    agg = rows.groupBy("month").agg(F.count(F.lit(1)).alias("changes"),
                                    F.count_if(F.col("delay") > late_seconds).alias("late_changes"),
                                    F.max("delay").alias("max_delay_seconds"))
    return agg.select("month", "changes", "late_changes",
                      pct(F.col("late_changes"), F.col("changes")).alias("late_pct"),
                      "max_delay_seconds")


def safety_stop_alerts(versions: DataFrame, label: F.Column) -> DataFrame:
    """Each trial's earliest safety-stop version (by updated_at, ties smallest change_id)."""
    hits = versions.filter(label == 1)
    first = hits.groupBy("nct_id").agg(
        F.min(F.struct("updated_at", "change_id", "overall_status", "why_stopped")).alias("a"))
    return first.select("nct_id", "a.change_id", "a.updated_at", "a.overall_status",
                        "a.why_stopped")


def status_counts(latest: DataFrame) -> DataFrame:
    """Trials per current status (null as its own row)."""
    return latest.groupBy("overall_status").agg(F.count(F.lit(1)).alias("trials"))


# --- Oracle SQL --------------------------------------------------------------

_DEDUP_CTE = f"""{CLEAN_STUDY_VERSIONS_CTE},
dv AS (SELECT * FROM clean_study_versions QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY received_at) = 1)"""

CHANGE_DEDUP_SQL = f"WITH {_DEDUP_CTE} SELECT * FROM dv"

STATUS_TRANSITIONS_SQL = f"""WITH {_DEDUP_CTE},
s AS (SELECT nct_id, lag(overall_status) OVER w AS from_status, overall_status AS to_status,
             row_number() OVER w AS i
      FROM dv WINDOW w AS (PARTITION BY nct_id ORDER BY updated_at, change_id))
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT nct_id) AS trials
FROM s WHERE i > 1 AND from_status IS DISTINCT FROM to_status GROUP BY 1, 2"""

STATUS_HISTORY_SQL = f"""WITH {_DEDUP_CTE},
m AS (SELECT *, CASE WHEN row_number() OVER w = 1
                      OR lag(overall_status) OVER w IS DISTINCT FROM overall_status THEN 1 ELSE 0 END AS st
      FROM dv WINDOW w AS (PARTITION BY nct_id ORDER BY updated_at, change_id)),
i AS (SELECT *, sum(st) OVER (PARTITION BY nct_id ORDER BY updated_at, change_id ROWS UNBOUNDED PRECEDING) AS island FROM m),
g AS (SELECT nct_id, island, min(updated_at) AS valid_from,
             arg_min({{'s': overall_status}}, (updated_at, change_id)).s AS overall_status,
             count(*) AS versions
      FROM i GROUP BY nct_id, island)
SELECT nct_id, valid_from, overall_status,
       lead(valid_from) OVER (PARTITION BY nct_id ORDER BY island) AS valid_to, versions
FROM g"""

LATE_CHANGE_REPORT_SQL = f"""WITH {_DEDUP_CTE},
d AS (SELECT CAST(date_trunc('month', timezone('UTC', updated_at)) AS DATE) AS month,
             (epoch_us(received_at) - epoch_us(updated_at)) / 1e6 AS delay FROM dv)
SELECT month, count(*) AS changes, count(*) FILTER (WHERE delay > 86400) AS late_changes,
       CAST(count(*) FILTER (WHERE delay > 86400) AS DOUBLE) * 100.0 / count(*) AS late_pct,
       max(delay) AS max_delay_seconds
FROM d GROUP BY month"""

_LATEST_CTE = f"""{_DEDUP_CTE},
lv AS (SELECT nct_id, max(updated_at) AS updated_at,
              arg_max({{'s': overall_status, 'w': why_stopped, 'e': enrollment, 'p': phase}},
                      (updated_at, change_id)) AS v
       FROM dv GROUP BY nct_id),
lt AS (SELECT nct_id, v.s AS overall_status, v.w AS why_stopped, v.e AS enrollment, v.p AS phase,
              updated_at FROM lv)"""

REGISTRY_UPSERT_SQL = f"""WITH {CLEAN_STUDIES_CTE}, {_LATEST_CTE}
SELECT coalesce(s.nct_id, lt.nct_id) AS nct_id,
       CASE WHEN lt.nct_id IS NULL THEN s.overall_status ELSE lt.overall_status END AS overall_status,
       CASE WHEN lt.nct_id IS NULL THEN s.why_stopped ELSE lt.why_stopped END AS why_stopped,
       s.brief_title, s.official_title, s.study_type,
       CASE WHEN lt.nct_id IS NULL THEN s.phase ELSE lt.phase END AS phase,
       s.start_date, s.completion_date,
       CASE WHEN lt.nct_id IS NULL THEN s.enrollment ELSE lt.enrollment END AS enrollment,
       s.enrollment_type,
       CASE WHEN lt.nct_id IS NULL THEN s.last_update_posted ELSE lt.updated_at END AS last_update_posted
FROM clean_studies s FULL OUTER JOIN lt ON s.nct_id = lt.nct_id"""

STATUS_STREAM_SQL = f"""WITH {_LATEST_CTE}
SELECT overall_status, count(*) AS trials FROM lt GROUP BY overall_status"""

SAFETY_STOP_ALERT_SQL = f"""WITH {_DEDUP_CTE},
h AS (SELECT * FROM dv WHERE overall_status IN ('TERMINATED', 'WITHDRAWN', 'SUSPENDED')
      AND coalesce({sql_contains_any('lower(why_stopped)', SAFETY_20)}, false))
SELECT nct_id, a.c AS change_id, a.u AS updated_at, a.s AS overall_status, a.w AS why_stopped
FROM (SELECT nct_id, arg_min({{'c': change_id, 'u': updated_at, 's': overall_status, 'w': why_stopped}},
                             (updated_at, change_id)) AS a
      FROM h GROUP BY nct_id)"""
