"""Gate punch jobs: cleaning raw punches, pairing IN/OUT into worked time, daily
gap filling, work streaks, late arrivals and rolling presence.

Every ordered computation here is partitioned by staff member, whose punches
are bounded by what one person can tap in a day, so the windows spread over
many keys; the gap filling and streaks work on per-day aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import upper_trim
from quarry.functions.timefn import day_number, micros_between, minutes_between
from quarry.operators.dedup import first_copy
from quarry.operators.gaps import fill_date_gaps, find_islands
from quarry.session import ensure_checkpoint_dir, work_dir
from quarry.sources.files import replace_partitions
from quarry.sources.tables import read_table

DOUBLE_TAP_MICROS = 60 * 1_000_000
MAX_SHIFT_MICROS = 16 * 3600 * 1_000_000
LATE_AFTER_MICROS = (9 * 3600 + 30 * 60) * 1_000_000
PUNCH_TYPES = ("IN", "OUT")


def classify_punches(attendance: DataFrame, staff: DataFrame) -> DataFrame:
    """Each punch once, with normalised type, a quarantine reason and a double-tap flag.

    Resends (same punch_id) collapse to their earliest copy.  A usable punch is
    a double tap when the previous usable punch of the same staff member and
    type, in (punch_ts, punch_id) order, is at most 60 seconds earlier.
    """
    once = first_copy(attendance, "punch_id", "received_at")
    known = staff.select(F.col("staff_id").alias("_known")).distinct()
    p = once.withColumn("punch_type", upper_trim("punch_type")) \
        .join(known, once.staff_id == known._known, "left")
    reason = (F.when(F.col("punch_type").isNull(), "null_type")
              .when(~F.col("punch_type").isin(*PUNCH_TYPES), "unknown_type")
              .when(F.col("_known").isNull(), "unknown_staff"))
    p = p.withColumn("reason", reason).drop("_known")
    w = Window.partitionBy("staff_id", "punch_type").orderBy("punch_ts", "punch_id")
    prev = F.lag("punch_ts").over(w)
    usable = p.filter(F.col("reason").isNull())
    usable = usable.withColumn(
        "double_tap", F.coalesce(micros_between(prev, F.col("punch_ts")) <= DOUBLE_TAP_MICROS, F.lit(False)))
    rejected = p.filter(F.col("reason").isNotNull()).withColumn("double_tap", F.lit(False))
    return usable.unionByName(rejected).withColumn("punch_date", F.to_date("punch_ts"))


def clean_punches_df(attendance: DataFrame, staff: DataFrame) -> DataFrame:
    c = classify_punches(attendance, staff)
    return c.filter(F.col("reason").isNull() & ~F.col("double_tap")) \
        .select("punch_id", "staff_id", "punch_ts", "punch_type", "punch_date")


def _kept(spark: SparkSession, root: str) -> DataFrame:
    return clean_punches_df(read_table(spark, root, "attendance"), read_table(spark, root, "staff"))


def attendance_clean_punches(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw punches: write kept punches by punch_date and a quarantine with reasons.

    Loading a date again replaces it, also when none of its punches is kept any more.
    """
    out_dir = out_dir or work_dir(spark, "attendance_clean")
    ensure_checkpoint_dir(spark)
    c = classify_punches(read_table(spark, root, "attendance"), read_table(spark, root, "staff")) \
        .checkpoint()  # classified once for both tables
    c.filter(F.col("reason").isNotNull()) \
        .select("punch_id", "staff_id", "punch_ts", "punch_type", "device_id", "received_at", "reason") \
        .write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    kept = c.filter(F.col("reason").isNull() & ~F.col("double_tap")) \
        .select("punch_id", "staff_id", "punch_ts", "punch_type", "punch_date")
    replace_partitions(kept, f"{out_dir}/punches", "punch_date", c)
    back = spark.read.schema("punch_id bigint, staff_id bigint, punch_ts timestamp_ntz, "
                             "punch_type string, punch_date date").parquet(f"{out_dir}/punches")
    return back.select("punch_id", "staff_id", "punch_ts", "punch_type", "punch_date")


CLEAN_PUNCHES_CTE = """
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY punch_id ORDER BY received_at, staff_id,
             punch_ts, punch_type NULLS FIRST, device_id) AS rn FROM attendance) WHERE rn = 1),
u AS (SELECT punch_id, staff_id, punch_ts, upper(trim(punch_type, ' \t')) AS punch_type FROM d
      WHERE upper(trim(punch_type, ' \t')) IN ('IN', 'OUT') AND staff_id IN (SELECT staff_id FROM staff)),
l AS (SELECT *, lag(punch_ts) OVER (PARTITION BY staff_id, punch_type ORDER BY punch_ts, punch_id) AS prev FROM u),
kept AS (SELECT punch_id, staff_id, punch_ts, punch_type, CAST(punch_ts AS DATE) AS punch_date FROM l
         WHERE prev IS NULL OR date_diff('microsecond', prev, punch_ts) > 60000000)
"""

ATTENDANCE_CLEAN_PUNCHES_SQL = f"WITH {CLEAN_PUNCHES_CTE} SELECT * FROM kept"


# ---------------------------------------------------------------- worked time

def daily_hours_df(kept: DataFrame) -> DataFrame:
    """Pair each IN with the next punch when that is an OUT within 16 hours."""
    w = Window.partitionBy("staff_id").orderBy("punch_ts", "punch_id")
    nxt = kept.withColumn("_next_type", F.lead("punch_type").over(w)) \
        .withColumn("_next_ts", F.lead("punch_ts").over(w))
    ins = nxt.filter(F.col("punch_type") == "IN")
    paired = (F.col("_next_type") == "OUT") & (micros_between("punch_ts", "_next_ts") <= MAX_SHIFT_MICROS)
    ins = ins.withColumn("_out", F.when(paired, F.col("_next_ts")))
    return ins.groupBy("staff_id", F.to_date("punch_ts").alias("work_date")).agg(
        F.count(F.lit(1)).alias("in_count"),
        F.min("punch_ts").alias("first_in"),
        F.max("_out").alias("last_out"),
        F.coalesce(F.sum(minutes_between("punch_ts", "_out")), F.lit(0)).cast("bigint").alias("worked_minutes"),
        F.count_if(F.col("_out").isNull()).alias("unpaired_in"))


def attendance_daily_hours(spark: SparkSession, root: str) -> DataFrame:
    """Worked minutes, first IN and last OUT per staff member and work date."""
    return daily_hours_df(_kept(spark, root))


DAILY_HOURS_CTE = CLEAN_PUNCHES_CTE + """,
n AS (SELECT *, lead(punch_type) OVER w AS nt, lead(punch_ts) OVER w AS nts FROM kept
      WINDOW w AS (PARTITION BY staff_id ORDER BY punch_ts, punch_id)),
i AS (SELECT staff_id, punch_ts, CASE WHEN nt = 'OUT' AND date_diff('microsecond', punch_ts, nts) <= 57600000000
                                      THEN nts END AS o FROM n WHERE punch_type = 'IN'),
hours AS (SELECT staff_id, CAST(punch_ts AS DATE) AS work_date, count(*) AS in_count, min(punch_ts) AS first_in,
                 max(o) AS last_out,
                 CAST(coalesce(sum(date_diff('microsecond', punch_ts, o) // 60000000), 0) AS BIGINT) AS worked_minutes,
                 count(*) FILTER (WHERE o IS NULL) AS unpaired_in
          FROM i GROUP BY 1, 2)
"""

ATTENDANCE_DAILY_HOURS_SQL = f"WITH {DAILY_HOURS_CTE} SELECT * FROM hours"


def late_arrivals_df(hours: DataFrame) -> DataFrame:
    """Worked and late days per staff member and month (late = first IN after 09:30:00)."""
    since_midnight = micros_between(F.col("work_date").cast("timestamp_ntz"), F.col("first_in"))
    return hours.groupBy("staff_id", F.trunc("work_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("worked_days"),
        F.count_if(since_midnight > LATE_AFTER_MICROS).alias("late_days"))


def attendance_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Worked and late-arrival days per staff member and month."""
    return late_arrivals_df(daily_hours_df(_kept(spark, root)))


ATTENDANCE_LATE_ARRIVALS_SQL = f"""WITH {DAILY_HOURS_CTE}
SELECT staff_id, CAST(date_trunc('month', work_date) AS DATE) AS month, count(*) AS worked_days,
       count(*) FILTER (WHERE date_diff('microsecond', CAST(work_date AS TIMESTAMP), first_in) > 34200000000) AS late_days
FROM hours GROUP BY 1, 2
"""


# ---------------------------------------------------------------- calendar

def daily_gap_fill_df(kept: DataFrame) -> DataFrame:
    daily = kept.groupBy("staff_id", F.col("punch_date").alias("day")).agg(
        F.count(F.lit(1)).alias("punch_count"))
    return fill_date_gaps(daily, ["staff_id"], "day", {"punch_count": 0}) \
        .select("staff_id", "day", F.col("punch_count").cast("bigint"),
                (F.col("punch_count") > 0).alias("present"))


def attendance_daily_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """Daily kept-punch counts per staff member, days without punches filled in."""
    return daily_gap_fill_df(_kept(spark, root))


GAP_FILL_CTE = CLEAN_PUNCHES_CTE + """,
cnt AS (SELECT staff_id, punch_date AS day, count(*) AS n FROM kept GROUP BY 1, 2),
rng AS (SELECT staff_id, min(day) AS lo, max(day) AS hi FROM cnt GROUP BY 1),
cal AS (SELECT staff_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM rng),
filled AS (SELECT cal.staff_id, cal.day, coalesce(cnt.n, 0) AS punch_count, coalesce(cnt.n, 0) > 0 AS present
           FROM cal LEFT JOIN cnt USING (staff_id, day))
"""

ATTENDANCE_DAILY_GAP_FILL_SQL = f"WITH {GAP_FILL_CTE} SELECT * FROM filled"


def rolling_presence_df(filled: DataFrame) -> DataFrame:
    """Trailing 7-day presence and 30-day punch totals (range frames on the day number)."""
    base = Window.partitionBy("staff_id").orderBy(day_number("day"))
    return filled.select(
        "staff_id", "day",
        F.sum(F.col("present").cast("int")).over(base.rangeBetween(-6, 0)).cast("int").alias("present_last_7"),
        F.sum("punch_count").over(base.rangeBetween(-29, 0)).cast("bigint").alias("punches_last_30"))


def attendance_rolling_presence(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 7-day presence and 30-day punch totals per staff member and day."""
    return rolling_presence_df(daily_gap_fill_df(_kept(spark, root)))


ATTENDANCE_ROLLING_PRESENCE_SQL = f"""WITH {GAP_FILL_CTE}
SELECT staff_id, day,
  CAST(sum(CAST(present AS INTEGER)) OVER (PARTITION BY staff_id ORDER BY day
       RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS INTEGER) AS present_last_7,
  CAST(sum(punch_count) OVER (PARTITION BY staff_id ORDER BY day
       RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS punches_last_30
FROM filled
"""


def work_streaks_df(kept: DataFrame) -> DataFrame:
    """Maximal runs of consecutive days with at least one kept IN punch."""
    days = kept.filter(F.col("punch_type") == "IN").select("staff_id", F.col("punch_date").alias("day")).distinct()
    return find_islands(days, ["staff_id"], "day").select("staff_id", "start_date", "end_date", "days")


def attendance_work_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive days with an IN punch per staff member."""
    return work_streaks_df(_kept(spark, root))


ATTENDANCE_WORK_STREAKS_SQL = f"""WITH {CLEAN_PUNCHES_CTE},
dd AS (SELECT DISTINCT staff_id, punch_date AS day FROM kept WHERE punch_type = 'IN'),
g AS (SELECT staff_id, day, day - CAST(row_number() OVER (PARTITION BY staff_id ORDER BY day) AS INTEGER) AS grp FROM dd)
SELECT staff_id, min(day) AS start_date, max(day) AS end_date, CAST(max(day) - min(day) + 1 AS INTEGER) AS days
FROM g GROUP BY staff_id, grp
"""
