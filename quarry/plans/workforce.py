"""Jobs over staff and everything that refers to them: masked copies for test databases,
merging duplicate records, activity after leaving, and a monthly scorecard per department.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.masking import digest_number, keyed_digest, pseudonym_id
from quarry.functions.text import code_key
from quarry.functions.timefn import month_start
from quarry.operators.dedup import first_copy, keep_latest
from quarry.plans import attendance, audit, expenses
from quarry.session import ensure_checkpoint_dir, work_dir
from quarry.sources.files import partitioned_writer
from quarry.sources.tables import read_table

# ---------------------------------------------------------------- masked copies

SYLLABLES = ("ba", "de", "fi", "go", "ha", "ke", "li", "mo", "na", "pe", "ri", "so", "ta", "ve", "wi", "zo")


def _invented_name(digest: Column) -> Column:
    """A name of two words, spelled from the digits of a digest."""
    def word(first: int, length: int) -> Column:
        digits = [F.conv(F.substring(digest, first + k, 1), 16, 10).cast("int") for k in range(length)]
        return F.initcap(F.concat(*[F.element_at(F.array(*map(F.lit, SYLLABLES)), d + 1) for d in digits]))
    return F.concat_ws(" ", word(1, 3), word(4, 4))


def _unlike(stored: Column, first: Column, second: Column) -> Column:
    """``first``, or ``second`` where the first happens to be what is stored; null stays null."""
    return F.when(stored.isNull(), F.lit(None)).when(stored == first, second).otherwise(first)


def mask_staff(staff: DataFrame, secret: str) -> DataFrame:
    """Staff with ids, numbers, names and contacts replaced; all other columns as they are."""
    digest = keyed_digest(secret, "person", F.coalesce("staff_id", F.lit(0)))
    emp_no = F.concat(F.lit("E"), F.upper(F.substring(keyed_digest(secret, "emp_no", code_key("emp_no")), 1, 32)))

    def contact(place: int) -> tuple[Column, Column]:
        number = F.lpad((digest_number(digest, place) % 10_000_000).cast("string"), 7, "0")
        return F.concat(F.lit("user"), number, F.lit("@example.com")), F.concat(F.lit("+1 555 "), number)

    masked = {"staff_id": pseudonym_id(F.col("staff_id"), secret), "manager_id": pseudonym_id(F.col("manager_id"), secret), "emp_no": emp_no,
              "full_name": _unlike(F.col("full_name"), _invented_name(digest), _invented_name(F.reverse(digest))),
              "email": _unlike(F.col("email"), contact(1)[0], F.concat(F.lit("x."), contact(1)[0])),
              "phone": _unlike(F.col("phone"), contact(2)[1], F.concat(contact(2)[1], F.lit("0")))}
    return staff.select(*[masked.get(c, F.col(c)).alias(c) for c in staff.columns])


def mask_references(table: DataFrame, ids: list[str], secret: str, emptied: tuple[str, ...] = ()) -> DataFrame:
    """``table`` with staff ids in ``ids`` replaced and the columns ``emptied`` set to null."""
    masked = {c: pseudonym_id(F.col(c), secret) for c in ids} | {c: F.lit(None).cast(table.schema[c].dataType) for c in emptied}
    return table.select(*[masked.get(c, F.col(c)).alias(c) for c in table.columns])


def masked_test_copy(spark: SparkSession, root: str, out_dir: str | None = None, secret: str | None = None) -> DataFrame:
    """Write masked copies of staff, attendance and expense claims; joins on staff ids work on them as before.

    Keep ``secret`` to get the same pseudonyms again; without one, a new one is drawn and
    forgotten.  Free text that may name people (claim memos) is dropped.  Returns the staff copy.
    """
    secret, out_dir = secret or secrets.token_hex(32), out_dir or work_dir(spark, "masked_copy")
    mask_staff(read_table(spark, root, "staff"), secret).write.mode("overwrite").parquet(f"{out_dir}/staff.parquet")
    mask_references(read_table(spark, root, "attendance"), ["staff_id"], secret).write.mode("overwrite").parquet(f"{out_dir}/attendance.parquet")
    mask_references(read_table(spark, root, "expense_claims"), ["staff_id", "approver_id"], secret, emptied=("memo",)) \
        .write.mode("overwrite").parquet(f"{out_dir}/expense_claims.parquet")
    return read_table(spark, out_dir, "staff")


# ---------------------------------------------------------------- merging duplicate records

REFERENCES = {"reports": ("staff", "manager_id"), "punches": ("attendance", "staff_id"), "claims": ("expense_claims", "staff_id"),
              "approvals": ("expense_claims", "approver_id"), "audit_rows": ("audit_log", "actor_id")}


def merged_ids(staff: DataFrame) -> DataFrame:
    """(staff_id, survivor_id) of every staff row that is not the current one of its employee number."""
    numbered = staff.withColumn("emp_no_norm", code_key("emp_no")).filter("emp_no_norm IS NOT NULL")
    current = keep_latest(numbered, ["emp_no_norm"], ["hire_date", "updated_at", "staff_id"], []) \
        .select("emp_no_norm", F.col("staff_id").alias("survivor_id"))
    return numbered.join(current, "emp_no_norm").filter(F.col("staff_id") != F.col("survivor_id")).select("staff_id", "survivor_id")


def point_at_survivors(table: DataFrame, merged: DataFrame, cols: list[str]) -> DataFrame:
    """``table`` with references to merged staff rows in ``cols`` replaced; other values stay."""
    columns = table.columns
    for c in cols:
        table = table.join(merged.select(F.col("staff_id").alias("_merged"), F.col("survivor_id").alias("_survivor")), F.col(c) == F.col("_merged"), "left") \
            .withColumn(c, F.coalesce("_survivor", c)).drop("_merged", "_survivor")
    return table.select(*columns)


def staff_merge_rekey(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge duplicate staff records and write staff and the tables that refer to them with the surviving ids.

    Returns one row for each merged record, with the number of references moved in each table.
    """
    out_dir = out_dir or work_dir(spark, "staff_merge")
    ensure_checkpoint_dir(spark)
    tables = {t: read_table(spark, root, t) for t in ("staff", "attendance", "expense_claims", "audit_log")}
    merged = merged_ids(tables["staff"]).checkpoint()
    report = merged
    for name, (table, col) in REFERENCES.items():
        counts = tables[table].groupBy(F.col(col).alias("staff_id")).agg(F.count(F.lit(1)).alias(name))
        report = report.join(counts, "staff_id", "left")
    for table, df in tables.items():
        if table == "staff":
            df = df.join(merged, "staff_id", "left_anti")
        cols = [col for t, col in REFERENCES.values() if t == table]
        point_at_survivors(df, merged, cols).write.mode("overwrite").parquet(f"{out_dir}/{table}.parquet")
    return report.select("staff_id", "survivor_id", *[F.coalesce(n, F.lit(0)).alias(n) for n in REFERENCES])


STAFF_MERGE_REKEY_SQL = """WITH r AS (
  SELECT staff_id, first_value(staff_id) OVER (PARTITION BY upper(trim(emp_no, ' \t')) ORDER BY hire_date DESC, updated_at DESC, staff_id DESC) AS survivor_id
  FROM staff)
SELECT staff_id, survivor_id, (SELECT count(*) FROM staff s WHERE s.manager_id = r.staff_id) AS reports,
       (SELECT count(*) FROM attendance a WHERE a.staff_id = r.staff_id) AS punches,
       (SELECT count(*) FROM expense_claims c WHERE c.staff_id = r.staff_id) AS claims,
       (SELECT count(*) FROM expense_claims c WHERE c.approver_id = r.staff_id) AS approvals,
       (SELECT count(*) FROM audit_log l WHERE l.actor_id = r.staff_id) AS audit_rows
FROM r WHERE staff_id <> survivor_id
"""


# ---------------------------------------------------------------- activity after leaving

def leaver_activity_audit(spark: SparkSession, root: str) -> DataFrame:
    """People who left, with the punches, audit events and queries under their name after that day.

    A person is an employee number with all its staff records, and has left when each of
    them has a leave date.
    """
    staff = read_table(spark, root, "staff").withColumn("emp_no_norm", code_key("emp_no"))
    left = staff.groupBy("emp_no_norm").agg(F.max("leave_date").alias("left_on"), F.count_if(F.col("leave_date").isNull()).alias("_here")) \
        .filter("_here = 0").select("emp_no_norm", "left_on")
    ids = staff.select("staff_id", "emp_no_norm").distinct().join(left, "emp_no_norm")
    punches = first_copy(read_table(spark, root, "attendance").select("punch_id", "received_at", "punch_ts", "staff_id"), "punch_id", "received_at") \
        .select("staff_id", F.col("punch_ts").alias("at"), F.lit("punch").alias("what"))
    events = audit.audit_once(read_table(spark, root, "audit_log"), ["event_ts", "actor_id"]) \
        .select(F.col("actor_id").alias("staff_id"), F.col("event_ts").alias("at"), F.lit("event").alias("what"))
    queries = read_table(spark, root, "query_history") \
        .select(code_key("user_name").alias("emp_no_norm"), F.col("started_at").alias("at"), F.lit("query").alias("what")).join(left, "emp_no_norm")
    seen = punches.unionByName(events).join(ids, "staff_id").drop("staff_id").unionByName(queries).filter(F.to_date("at") > F.col("left_on"))
    counts = {"punches": "punch", "audit_events": "event", "queries": "query"}
    return seen.groupBy("emp_no_norm", "left_on").agg(
        *[F.count_if(F.col("what") == what).alias(name) for name, what in counts.items()], F.min("at").alias("first_seen"), F.max("at").alias("last_seen"))


LEAVER_ACTIVITY_AUDIT_SQL = f"""WITH {audit.AUDIT_ONCE_CTE},
s AS (SELECT staff_id, upper(trim(emp_no, ' \t')) AS emp_no_norm, leave_date FROM staff),
gone AS (SELECT emp_no_norm, max(leave_date) AS left_on FROM s GROUP BY 1 HAVING count(*) = count(leave_date)),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY punch_id ORDER BY received_at, punch_ts, staff_id) AS rn FROM attendance) WHERE rn = 1),
a AS (SELECT emp_no_norm, punch_ts AS ts, 'p' AS w FROM p JOIN s USING (staff_id)
      UNION ALL SELECT emp_no_norm, event_ts, 'e' FROM once JOIN s ON s.staff_id = once.actor_id
      UNION ALL SELECT upper(trim(user_name, ' \t')), started_at, 'q' FROM query_history)
SELECT emp_no_norm, left_on, count(*) FILTER (WHERE w = 'p') AS punches, count(*) FILTER (WHERE w = 'e') AS audit_events,
       count(*) FILTER (WHERE w = 'q') AS queries, min(ts) AS first_seen, max(ts) AS last_seen
FROM a JOIN gone USING (emp_no_norm) WHERE CAST(ts AS DATE) > left_on GROUP BY 1, 2
"""


# ---------------------------------------------------------------- scorecard

FIRST_MONTH, LAST_MONTH = dt.date(2025, 1, 1), dt.date(2026, 6, 1)


def dept_monthly_scorecard(spark: SparkSession, root: str, out_dir: str | None = None,
                           first_month: dt.date = FIRST_MONTH, last_month: dt.date = LAST_MONTH) -> DataFrame:
    """Headcount, worked minutes, expenses and database activity per department and month.

    Every department has a row for every month.  The table is written by month, and only the
    months from ``first_month`` to ``last_month`` are replaced.
    """
    out_dir = out_dir or work_dir(spark, "dept_scorecard")
    months = F.sequence(F.lit(first_month), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))
    grid = read_table(spark, root, "departments").select("dept_id", F.explode(months).alias("month"))
    staff = read_table(spark, root, "staff").filter("dept_id IS NOT NULL")
    per = staff.select("dept_id", F.explode(months).alias("month"), "hire_date", "leave_date", F.last_day("month").alias("_end"))
    people = per.groupBy("dept_id", "month").agg(
        F.count_if((F.col("hire_date") <= F.col("_end")) & (F.col("leave_date").isNull() | (F.col("leave_date") > F.col("_end")))).alias("headcount"),
        F.count_if(month_start("hire_date") == F.col("month")).alias("joined"), F.count_if(month_start("leave_date") == F.col("month")).alias("left_count"))
    worked = attendance.attendance_daily_hours(spark, root).groupBy("staff_id", month_start("work_date").alias("month")) \
        .agg(F.sum("worked_minutes").alias("worked_minutes")).join(staff.select("staff_id", "dept_id"), "staff_id") \
        .groupBy("dept_id", "month").agg(F.sum("worked_minutes").alias("worked_minutes"))
    spent = expenses.expense_monthly_category_pivot(spark, root).select("dept_id", "month", F.col("total_usd").alias("expense_usd"))
    active = audit.audit_dept_monthly_activity(spark, root).select("dept_id", "month", F.col("events").alias("audit_events"))
    card = grid
    for part in (people, worked, spent, active):
        card = card.join(part, ["dept_id", "month"], "left")
    card = card.select("dept_id", "month", *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in SCORES.items()])
    partitioned_writer(card, ["month"]).parquet(f"{out_dir}/scorecard")
    columns = ", ".join(f"{c} {t}" for c, t in SCORES.items())
    return spark.read.schema(f"dept_id int, {columns}, month date").parquet(f"{out_dir}/scorecard").select("dept_id", "month", *SCORES)


SCORES = {"headcount": "bigint", "joined": "bigint", "left_count": "bigint", "worked_minutes": "bigint", "expense_usd": "double", "audit_events": "bigint"}

DEPT_MONTHLY_SCORECARD_SQL = f"""WITH h AS ({attendance.ATTENDANCE_DAILY_HOURS_SQL}),
x AS ({expenses.EXPENSE_MONTHLY_CATEGORY_PIVOT_SQL}),
a AS ({audit.AUDIT_DEPT_MONTHLY_ACTIVITY_SQL}),
w AS (SELECT s.dept_id, CAST(date_trunc('month', h.work_date) AS DATE) AS month, sum(h.worked_minutes) AS m FROM h JOIN staff s USING (staff_id) GROUP BY 1, 2),
g AS (SELECT d.dept_id, CAST(m AS DATE) AS month FROM departments d, range(TIMESTAMP '{FIRST_MONTH}', TIMESTAMP '{LAST_MONTH}' + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(m))
SELECT g.dept_id, g.month,
       (SELECT count(*) FROM staff s WHERE s.dept_id = g.dept_id AND hire_date <= last_day(g.month) AND (leave_date IS NULL OR leave_date > last_day(g.month))) AS headcount,
       (SELECT count(*) FROM staff s WHERE s.dept_id = g.dept_id AND date_trunc('month', hire_date) = g.month) AS joined,
       (SELECT count(*) FROM staff s WHERE s.dept_id = g.dept_id AND date_trunc('month', leave_date) = g.month) AS left_count,
       CAST(coalesce(w.m, 0) AS BIGINT) AS worked_minutes, coalesce(x.total_usd, 0) AS expense_usd, coalesce(a.events, 0) AS audit_events
FROM g LEFT JOIN w USING (dept_id, month) LEFT JOIN x ON x.dept_id = g.dept_id AND x.month = g.month LEFT JOIN a ON a.dept_id = g.dept_id AND a.month = g.month
"""
