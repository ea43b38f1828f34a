"""Query log jobs: statement fingerprints, slowest queries, failure rates, peak
concurrency, audit events during each query, a runtime regression and a
clustering of statement shapes by usage.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from quarry.functions.text import upper_trim
from quarry.functions.timefn import month_start
from quarry.operators.scan import bucketed_running_sum, time_bucket
from quarry.plans.audit import audit_once
from quarry.sources.tables import read_table

TOP_K = 10
MIN_GROUP_QUERIES = 20
BASE_DATABASE = "crm"
BASE_KIND = "select"
SERVICE_PREFIX = "svc_"


def _q(spark, root) -> DataFrame:
    return read_table(spark, root, "query_history")


def slow_queries_top_k(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` slowest queries per database (per-partition group limit before the shuffle)."""
    q = _q(spark, root).filter(F.col("elapsed_ms").isNotNull())
    w = Window.partitionBy("database_name").orderBy(F.col("elapsed_ms").desc(), F.col("query_id").asc())
    return q.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k) \
        .select("database_name", "rank", "query_id", "elapsed_ms", "user_name")


SLOW_QUERIES_TOP_K_SQL = """
SELECT database_name, rank, query_id, elapsed_ms, user_name FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY database_name ORDER BY elapsed_ms DESC, query_id) AS INTEGER) AS rank
  FROM query_history WHERE elapsed_ms IS NOT NULL) WHERE rank <= 10
"""


def query_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    """Monthly failure and cancellation rates per database, for groups of at least 20 queries."""
    q = _q(spark, root)
    return q.groupBy("database_name", month_start("started_at").alias("month")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled")) \
        .filter(F.col("total") >= MIN_GROUP_QUERIES) \
        .withColumn("failure_rate", F.col("failed") / F.col("total"))


QUERY_FAILURE_RATES_SQL = """
SELECT database_name, CAST(date_trunc('month', started_at) AS DATE) AS month, count(*) AS total,
       count(*) FILTER (WHERE status = 'failed') AS failed, count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE status = 'failed') / count(*) AS failure_rate
FROM query_history GROUP BY 1, 2 HAVING count(*) >= 20
"""


def query_concurrency_peak(spark: SparkSession, root: str) -> DataFrame:
    """Peak number of simultaneously running queries per database and its first instant.

    A sweep line: +1 at each start, -1 at each end of [started_at, ended_at),
    netted per instant, then an exact running sum cut into hourly buckets so
    a busy database is swept by many tasks.
    """
    q = _q(spark, root).filter(F.col("ended_at").isNotNull())
    events = q.select("database_name", F.col("started_at").alias("t"), F.lit(1).alias("d")) \
        .unionByName(q.select("database_name", F.greatest("started_at", "ended_at").alias("t"), F.lit(-1).alias("d")))
    net = events.groupBy("database_name", "t").agg(F.sum("d").alias("d")).withColumn("_b", time_bucket("t"))
    level = bucketed_running_sum(net, ["database_name"], "_b", ["t"], "d", out="level")
    peak = level.groupBy("database_name").agg(F.max("level").alias("_peak"))
    first = level.join(peak, "database_name").filter((F.col("level") == F.col("_peak")) & (F.col("_peak") > 0)) \
        .groupBy("database_name").agg(F.min("t").alias("peak_at"))
    return peak.join(first, "database_name", "left").select(
        "database_name", F.greatest(F.col("_peak"), F.lit(0)).cast("bigint").alias("peak_concurrency"), "peak_at")


QUERY_CONCURRENCY_PEAK_SQL = """
WITH q AS (SELECT * FROM query_history WHERE ended_at IS NOT NULL),
e AS (SELECT database_name, started_at AS t, 1 AS d FROM q UNION ALL SELECT database_name, greatest(started_at, ended_at), -1 FROM q),
n AS (SELECT database_name, t, sum(d) AS d FROM e GROUP BY 1, 2),
l AS (SELECT database_name, t, sum(d) OVER (PARTITION BY database_name ORDER BY t) AS level FROM n),
p AS (SELECT database_name, max(level) AS peak FROM l GROUP BY 1)
SELECT p.database_name, CAST(greatest(p.peak, 0) AS BIGINT) AS peak_concurrency,
       (SELECT min(t) FROM l WHERE l.database_name = p.database_name AND l.level = p.peak AND p.peak > 0) AS peak_at
FROM p
"""


def query_audit_interval_join(spark: SparkSession, root: str) -> DataFrame:
    """Audit events of the query's staff user that happened while the query ran.

    No (query, event) pairs are formed: events and query endpoints are merged
    per actor in time order and a running event count is read at each
    endpoint; events in [start, end] are count(end) - count(before start).
    """
    q = _q(spark, root).filter(F.col("ended_at").isNotNull())
    staff = read_table(spark, root, "staff").select("staff_id", upper_trim("emp_no").alias("_emp"))
    qs = q.select("query_id", "started_at", "ended_at", upper_trim("user_name").alias("_emp")) \
        .join(staff, "_emp", "left")
    matched = qs.groupBy("query_id").agg(F.count("staff_id").alias("matched_staff"))
    ends = qs.filter(F.col("staff_id").isNotNull())
    marks = ends.select("query_id", F.col("staff_id").alias("actor_id"), F.col("started_at").alias("t"),
                        F.lit(0).alias("kind"), F.lit(0).alias("w")) \
        .unionByName(ends.select("query_id", F.col("staff_id").alias("actor_id"), F.col("ended_at").alias("t"),
                                 F.lit(2).alias("kind"), F.lit(0).alias("w")))
    ev = audit_once(read_table(spark, root, "audit_log"), ["actor_id", "event_ts"]).filter(F.col("actor_id").isNotNull()) \
        .select(F.lit(None).cast("bigint").alias("query_id"), "actor_id", F.col("event_ts").alias("t"),
                F.lit(1).alias("kind"), F.lit(1).alias("w"))
    merged = marks.unionByName(ev).withColumn("_b", time_bucket("t"))
    counted = bucketed_running_sum(merged, ["actor_id"], "_b", ["t", "kind"], "w", out="seen") \
        .filter(F.col("kind") != 1)
    per_query = counted.groupBy("query_id").agg(
        F.sum(F.when(F.col("kind") == 2, F.col("seen")).otherwise(-F.col("seen"))).alias("audit_events"))
    return matched.join(per_query, "query_id", "left").select(
        "query_id", "matched_staff", F.greatest(F.coalesce("audit_events", F.lit(0)), F.lit(0)).cast("bigint").alias("audit_events"))


QUERY_AUDIT_INTERVAL_JOIN_SQL = """
WITH once AS (SELECT DISTINCT log_id, actor_id, event_ts FROM (
       SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY received_at) AS rn FROM audit_log) WHERE rn = 1),
q AS (SELECT * FROM query_history WHERE ended_at IS NOT NULL),
qs AS (SELECT q.query_id, q.started_at, q.ended_at, s.staff_id FROM q
       LEFT JOIN staff s ON upper(trim(s.emp_no, ' \t')) = upper(trim(q.user_name, ' \t')))
SELECT qs.query_id, count(DISTINCT qs.staff_id) AS matched_staff, count(DISTINCT o.log_id) AS audit_events
FROM qs LEFT JOIN once o ON o.actor_id = qs.staff_id AND o.event_ts BETWEEN qs.started_at AND qs.ended_at
GROUP BY qs.query_id
"""


# ---------------------------------------------------------------- models


CLUSTER_FEATURES = ["log_executions", "log_users", "failure_rate", "log_avg_elapsed", "log_avg_bytes",
                    "service_share", "night_share"]
