"""Audit trail jobs: ingest with quarantine, JSON detail fields, per-table action
pivot, approximate distinct counts and quantiles, top tables per actor, active
day islands, the latest login before each data change and monthly activity per
department.

The raw trail is redelivered (same log_id again, later received_at), so every
job first keeps the earliest copy of each log_id; that reduction is a struct
minimum, combined map-side before the shuffle on log_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.jsonfn import (array_length, int_field, is_json_object, json_object, sorted_keys,
                                     string_field)
from quarry.functions.text import lower_trim, upper_trim
from quarry.functions.timefn import month_start, seconds_between
from quarry.operators.asof import asof_join
from quarry.operators.dedup import first_copy
from quarry.operators.gaps import find_islands
from quarry.operators.reshape import pivot_table
from quarry.session import ensure_checkpoint_dir, work_dir
from quarry.sources.files import partitioned_writer, replace_partitions
from quarry.sources.tables import read_table

CHANGE_ACTIONS = ("INSERT", "UPDATE", "DELETE")
PIVOT_ACTIONS = ["SELECT", "INSERT", "UPDATE", "DELETE", "GRANT", "EXPORT"]
AUDIT_COPY_ORDER = ("received_at, event_ts, actor_id NULLS FIRST, action, table_name NULLS FIRST, "
                    "row_key NULLS FIRST, client_host NULLS FIRST, duration_ms NULLS FIRST, detail NULLS FIRST")
AUDIT_ONCE_CTE = f"""once AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY log_id
     ORDER BY {AUDIT_COPY_ORDER}) AS rn FROM audit_log) WHERE rn = 1)"""


def audit_once(audit: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per log_id: its earliest-received copy, restricted to ``cols``.

    Naming the needed columns keeps the scan pruned: the struct that picks
    the earliest copy would otherwise pull every column (including the large
    ``detail`` text) through the shuffle.
    """
    if cols is not None:
        audit = audit.select("log_id", "received_at", *[c for c in cols if c not in ("log_id", "received_at")])
    return first_copy(audit, "log_id", "received_at")


def _once(spark: SparkSession, root: str, cols: list[str] | None = None) -> DataFrame:
    return audit_once(read_table(spark, root, "audit_log"), cols)


# ---------------------------------------------------------------- ingest

def normalise_audit(once: DataFrame) -> DataFrame:
    """Normalised audit rows: event date, trimmed action and table, detail validity and rows."""
    obj = json_object("detail")
    return once.select(
        "log_id", "event_ts", F.to_date("event_ts").alias("event_date"),
        F.col("received_at").alias("first_received_at"), "actor_id",
        upper_trim("action").alias("action"), lower_trim("table_name").alias("table_name"),
        "client_host", "duration_ms", is_json_object("detail").alias("detail_valid"),
        int_field(obj, "rows").alias("rows_affected"), "detail")


INGEST_COLUMNS = ["log_id", "event_ts", "event_date", "first_received_at", "actor_id", "action",
                  "table_name", "client_host", "duration_ms", "detail_valid", "rows_affected"]


def write_audit_tables(clean: DataFrame, out_dir: str) -> None:
    """Write the clean table by event_date and the invalid-detail rows to quarantine.

    Only the event dates present in this input are replaced, so rerunning over the same
    input leaves one copy of each row.  A date's quarantine is emptied when no detail is
    invalid any more.
    """
    ensure_checkpoint_dir(clean.sparkSession)
    clean = clean.checkpoint()  # deduplicated once for both tables
    partitioned_writer(clean.select(*INGEST_COLUMNS), ["event_date"]).parquet(f"{out_dir}/audit")
    bad = clean.filter(~F.col("detail_valid")).select(*INGEST_COLUMNS, "detail")
    replace_partitions(bad, f"{out_dir}/quarantine", "event_date", clean)


AUDIT_CLEAN_SCHEMA = ("log_id bigint, event_ts timestamp_ntz, first_received_at timestamp_ntz, actor_id bigint, "
                      "action string, table_name string, client_host string, duration_ms bigint, "
                      "detail_valid boolean, rows_affected bigint, event_date date")


def read_audit_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(AUDIT_CLEAN_SCHEMA).parquet(path).select(*INGEST_COLUMNS)


def audit_log_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the raw trail into a deduplicated table partitioned by event date."""
    out_dir = out_dir or work_dir(spark, "audit_ingest")
    cols = ["event_ts", "actor_id", "action", "table_name", "client_host", "duration_ms", "detail"]
    write_audit_tables(normalise_audit(_once(spark, root, cols)), out_dir)
    return read_audit_table(spark, f"{out_dir}/audit")


AUDIT_LOG_INGEST_SQL = f"""WITH {AUDIT_ONCE_CTE},
j AS (SELECT *, CASE WHEN json_valid(detail) THEN detail END AS jd FROM once),
v AS (SELECT *, coalesce(json_type(jd) = 'OBJECT', false) AS ok FROM j)
SELECT log_id, event_ts, CAST(event_ts AS DATE) AS event_date, received_at AS first_received_at, actor_id,
       upper(trim(action, ' \t')) AS action, lower(trim(table_name, ' \t')) AS table_name, client_host,
       duration_ms, ok AS detail_valid,
       CASE WHEN ok AND json_type(jd, '$.rows') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(jd, '$.rows') AS BIGINT) END AS rows_affected
FROM v
"""


def audit_detail_fields(spark: SparkSession, root: str) -> DataFrame:
    """Fields and sorted keys of each valid JSON detail (parsed once as a VARIANT)."""
    once = _once(spark, root, ["detail"])
    obj = json_object("detail")
    notes = string_field(obj, "note")
    return once.filter(obj.isNotNull()).select(
        "log_id", int_field(obj, "rows").alias("rows"), string_field(obj, "status").alias("status"),
        array_length(obj, "cols").alias("col_count"), F.length(notes).alias("note_chars"),
        sorted_keys("detail").alias("key_list"))


AUDIT_DETAIL_FIELDS_SQL = f"""WITH {AUDIT_ONCE_CTE},
j AS (SELECT log_id, CASE WHEN json_valid(detail) THEN detail END AS jd FROM once),
ok AS (SELECT log_id, jd AS detail FROM j WHERE json_type(jd) = 'OBJECT')
SELECT log_id,
  CASE WHEN json_type(detail, '$.rows') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(detail, '$.rows') AS BIGINT) END AS rows,
  CASE WHEN json_type(detail, '$.status') = 'VARCHAR' THEN json_extract_string(detail, '$.status') END AS status,
  CAST(CASE WHEN json_type(detail, '$.cols') = 'ARRAY' THEN json_array_length(detail, '$.cols') ELSE 0 END AS INTEGER) AS col_count,
  CAST(CASE WHEN json_type(detail, '$.note') = 'VARCHAR' THEN length(json_extract_string(detail, '$.note')) END AS INTEGER) AS note_chars,
  array_to_string(list_sort(json_keys(detail)), ',') AS key_list
FROM ok
"""


# ---------------------------------------------------------------- aggregates

def audit_table_action_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Events per table, one count column per action, plus the table total."""
    once = _once(spark, root, ["table_name", "action"]).filter(F.col("table_name").isNotNull()) \
        .select(lower_trim("table_name").alias("table_name"), upper_trim("action").alias("action"))
    return pivot_table(once, ["table_name"], "action", PIVOT_ACTIONS,
                       names=[f"{a.lower()}_count" for a in PIVOT_ACTIONS], agg="count",
                       extra=[F.count(F.lit(1)).alias("total_count")])


AUDIT_TABLE_ACTION_PIVOT_SQL = f"""WITH {AUDIT_ONCE_CTE},
n AS (SELECT lower(trim(table_name, ' \t')) AS t, upper(trim(action, ' \t')) AS a FROM once WHERE table_name IS NOT NULL)
SELECT t AS table_name,
""" + ",\n".join(f"  count(*) FILTER (WHERE a = '{a}') AS {a.lower()}_count" for a in PIVOT_ACTIONS) + """,
  count(*) AS total_count
FROM n GROUP BY t
"""

DISTINCT_RSD = 0.01


def audit_daily_distinct_approx(spark: SparkSession, root: str) -> DataFrame:
    """Exact events and HyperLogLog++ estimates of distinct actors and hosts per day.

    With a relative standard deviation of 1% the stated 5% bound is five
    standard deviations; the sketches merge map-side, so a busy day costs one
    fixed-size register array per task.
    """
    once = _once(spark, root, ["event_ts", "actor_id", "client_host"])
    return once.groupBy(F.to_date("event_ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.approx_count_distinct("actor_id", DISTINCT_RSD).alias("actors_est"),
        F.approx_count_distinct("client_host", DISTINCT_RSD).alias("hosts_est"))


AUDIT_DAILY_DISTINCT_EXACT_SQL = f"""WITH {AUDIT_ONCE_CTE}
SELECT CAST(event_ts AS DATE) AS event_date, count(*) AS event_count, count(DISTINCT actor_id) AS actors,
       count(DISTINCT client_host) AS hosts FROM once GROUP BY 1
"""

QUANTILE_ACCURACY = 10_000


def audit_duration_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50/p95/p99 of durations per action (rank error about n / 10000)."""
    once = _once(spark, root, ["action", "duration_ms"]).filter(F.col("duration_ms").isNotNull())
    q = F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return once.groupBy(upper_trim("action").alias("action")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")) \
        .select("action", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                F.col("_q")[2].alias("p99"))


AUDIT_DURATIONS_SQL = f"""WITH {AUDIT_ONCE_CTE}
SELECT upper(trim(action, ' \t')) AS action, duration_ms FROM once WHERE duration_ms IS NOT NULL
"""


def audit_actor_top_tables(spark: SparkSession, root: str) -> DataFrame:
    """The three most-touched tables per actor.

    Counts are aggregated per (actor, table) first; the rank filter lets Spark
    insert a per-partition group limit before the shuffle, so even a very busy
    actor ships at most three rows per task.
    """
    once = _once(spark, root, ["actor_id", "table_name"]) \
        .filter(F.col("actor_id").isNotNull() & F.col("table_name").isNotNull())
    counts = once.groupBy("actor_id", lower_trim("table_name").alias("table_name")) \
        .agg(F.count(F.lit(1)).alias("event_count"))
    w = Window.partitionBy("actor_id").orderBy(F.col("event_count").desc(), F.col("table_name").asc())
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= 3) \
        .select("actor_id", "rank", "table_name", "event_count")


AUDIT_ACTOR_TOP_TABLES_SQL = f"""WITH {AUDIT_ONCE_CTE},
c AS (SELECT actor_id, lower(trim(table_name, ' \t')) AS table_name, count(*) AS event_count FROM once
      WHERE actor_id IS NOT NULL AND table_name IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY actor_id ORDER BY event_count DESC, table_name) AS INTEGER) AS rank FROM c)
SELECT actor_id, rank, table_name, event_count FROM r WHERE rank <= 3
"""


def audit_actor_active_islands(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive active days per actor, from a per-day aggregate."""
    once = _once(spark, root, ["actor_id", "event_ts"]).filter(F.col("actor_id").isNotNull())
    daily = once.groupBy("actor_id", F.to_date("event_ts").alias("day")).agg(F.count(F.lit(1)).alias("_n"))
    return find_islands(daily, ["actor_id"], "day", [F.sum("_n").alias("event_count")]) \
        .select("actor_id", "start_date", "end_date", "days", "event_count")


AUDIT_ACTOR_ACTIVE_ISLANDS_SQL = f"""WITH {AUDIT_ONCE_CTE},
d AS (SELECT actor_id, CAST(event_ts AS DATE) AS day, count(*) AS n FROM once WHERE actor_id IS NOT NULL GROUP BY 1, 2),
g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY actor_id ORDER BY day) AS INTEGER) AS grp FROM d)
SELECT actor_id, min(day) AS start_date, max(day) AS end_date, CAST(max(day) - min(day) + 1 AS INTEGER) AS days,
       CAST(sum(n) AS BIGINT) AS event_count FROM g GROUP BY actor_id, grp
"""


def audit_change_since_login(spark: SparkSession, root: str) -> DataFrame:
    """Each data change with the same actor's latest login at or before it.

    The as-of scan runs per (actor, day), so a very busy actor is split by
    day; changes with no login earlier that day take the actor's last login
    of an earlier day from a per-(actor, day) summary.
    """
    once = _once(spark, root, ["actor_id", "event_ts", "action"]).withColumn("action", upper_trim("action")) \
        .filter(F.col("actor_id").isNotNull())
    changes = once.filter(F.col("action").isin(*CHANGE_ACTIONS)).select("log_id", "actor_id", "event_ts")
    logins = once.filter(F.col("action") == "LOGIN").select(
        "actor_id", F.col("event_ts").alias("login_ts"), F.col("log_id").alias("login_log_id"))
    matched = asof_join(changes, logins, ["actor_id"], "event_ts", "login_ts",
                        ["login_log_id", "login_ts"], right_order=["login_log_id"], bucket=F.to_date)
    return matched.select("log_id", "actor_id", "login_log_id",
                          seconds_between("login_ts", "event_ts").alias("seconds_since_login"))


AUDIT_CHANGE_SINCE_LOGIN_SQL = f"""WITH {AUDIT_ONCE_CTE},
n AS (SELECT log_id, actor_id, event_ts, upper(trim(action, ' \t')) AS a FROM once WHERE actor_id IS NOT NULL),
c AS (SELECT * FROM n WHERE a IN ('INSERT', 'UPDATE', 'DELETE')),
l AS (SELECT * FROM n WHERE a = 'LOGIN'),
m AS (SELECT c.log_id, c.actor_id, c.event_ts, arg_max(l.log_id, (l.event_ts, l.log_id)) AS login_log_id,
             max(l.event_ts) AS login_ts
      FROM c LEFT JOIN l ON l.actor_id = c.actor_id AND l.event_ts <= c.event_ts GROUP BY 1, 2, 3)
SELECT log_id, actor_id, login_log_id, date_diff('microsecond', login_ts, event_ts) // 1000000 AS seconds_since_login FROM m
"""


def audit_dept_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Monthly events and active actors per department of the acting staff member.

    Events are first counted per (actor, month), so the staff lookup joins one
    row per active actor and month instead of one per event.
    """
    once = _once(spark, root, ["event_ts", "actor_id"])
    per_actor = once.groupBy("actor_id", month_start("event_ts").alias("month")) \
        .agg(F.count(F.lit(1)).alias("_events"))
    staff = read_table(spark, root, "staff").select(F.col("staff_id").alias("_sid"), "dept_id")
    with_dept = per_actor.join(staff, per_actor.actor_id == staff._sid, "left")
    per_dept = with_dept.groupBy("dept_id", "month").agg(
        F.sum("_events").alias("events"), F.count("actor_id").alias("actors"))
    depts = read_table(spark, root, "departments").select(F.col("dept_id").alias("_did"), "dept_name")
    return per_dept.join(depts, per_dept.dept_id == depts._did, "left") \
        .select("dept_id", "month", "dept_name", F.col("events").cast("bigint"), "actors")


AUDIT_DEPT_MONTHLY_ACTIVITY_SQL = f"""WITH {AUDIT_ONCE_CTE},
e AS (SELECT once.log_id, once.actor_id, CAST(date_trunc('month', once.event_ts) AS DATE) AS month, s.dept_id
      FROM once LEFT JOIN staff s ON s.staff_id = once.actor_id)
SELECT e.dept_id, e.month, d.dept_name, count(*) AS events, count(DISTINCT e.actor_id) AS actors
FROM e LEFT JOIN departments d ON d.dept_id = e.dept_id GROUP BY 1, 2, 3
"""
