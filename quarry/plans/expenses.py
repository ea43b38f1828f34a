"""Expense and exchange-rate jobs: daily rates with corrections and carried-forward
days, dollar conversion, monthly category pivot, subtotals, running totals, top
claims, submission lag, robust outliers, self-approval, approver chains and
claim validation.

Exchange rates are a fixed-size table (currencies x business days), so the
daily rate calendar is materialised once, its size checked and broadcast; the
conversion of every claim is then an equi-join on (currency, day) instead of
an as-of search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import code_key, lower_trim, upper_trim
from quarry.functions.timefn import day_number, month_start
from quarry.operators.dedup import keep_latest
from quarry.operators.hierarchy import ancestors
from quarry.operators.joins import bounded_broadcast
from quarry.operators.scan import bucketed_running_sum
from quarry.operators.ranking import exact_median
from quarry.operators.reshape import pivot_table
from quarry.operators.validate import with_rule_check
from quarry.session import ensure_checkpoint_dir, work_dir
from quarry.sources.files import replace_partitions
from quarry.sources.tables import read_table

CATEGORIES = ["travel", "meals", "lodging", "software", "training", "office", "other"]
PAID_STATUSES = ("approved", "paid")
CLAIM_STATUSES = ("submitted", "approved", "rejected", "paid")


def _t(spark, root, name):
    return read_table(spark, root, name)


# ---------------------------------------------------------------- rates

def valid_rates(rates: DataFrame) -> DataFrame:
    """Per (currency, rate_date) the non-null rate with the latest published_at."""
    return keep_latest(rates.filter(F.col("units_per_usd").isNotNull()), ["currency", "rate_date"],
                       ["published_at"], ["units_per_usd"]).select("currency", "rate_date", "units_per_usd")


def daily_rates(rates: DataFrame) -> DataFrame:
    """One row per currency and day from its first to last valid rate, gaps carried forward."""
    valid = valid_rates(rates)
    span = valid.groupBy("currency").agg(F.min("rate_date").alias("_lo"), F.max("rate_date").alias("_hi"))
    days = span.select("currency", F.explode(F.sequence("_lo", "_hi")).alias("day"))
    joined = days.join(valid, (days.currency == valid.currency) & (days.day == valid.rate_date), "left") \
        .select(days.currency, "day", F.when(F.col("rate_date").isNotNull(),
                                             F.struct("rate_date", "units_per_usd")).alias("_r"))
    w = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    carried = joined.withColumn("_r", F.last("_r", ignorenulls=True).over(w))
    return carried.select("currency", "day", F.col("_r.units_per_usd").alias("units_per_usd"),
                          F.col("_r.rate_date").alias("source_date"),
                          (F.col("_r.rate_date") != F.col("day")).alias("is_filled"))


def fx_rate_daily_fill(spark: SparkSession, root: str) -> DataFrame:
    """Daily rate per currency with corrections applied and missing days carried forward."""
    return daily_rates(_t(spark, root, "exchange_rates"))


VALID_RATES_CTE = """
vr AS (SELECT currency, rate_date, arg_max(units_per_usd, published_at) AS units_per_usd
       FROM exchange_rates WHERE units_per_usd IS NOT NULL GROUP BY 1, 2)"""

FX_RATE_DAILY_FILL_SQL = f"""WITH {VALID_RATES_CTE},
span AS (SELECT currency, min(rate_date) lo, max(rate_date) hi FROM vr GROUP BY 1),
days AS (SELECT currency, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
SELECT d.currency, d.day, v.units_per_usd, v.rate_date AS source_date, v.rate_date <> d.day AS is_filled
FROM days d ASOF JOIN vr v ON d.currency = v.currency AND d.day >= v.rate_date
"""


def convert_claims(claims: DataFrame, rates: DataFrame) -> DataFrame:
    """Claims with normalised ``currency``, ``rate_date`` and ``amount_usd``.

    Claims dated after a currency's last rate use that last rate; the daily
    calendar covers every earlier day.  Both lookups are size-checked
    broadcasts of tables bounded by the rate table.
    """
    daily = bounded_broadcast(daily_rates(rates).select(
        F.col("currency").alias("_cur"), F.col("day").alias("_day"), "units_per_usd", "source_date"))
    last = bounded_broadcast(valid_rates(rates).groupBy("currency").agg(
        F.max(F.struct("rate_date", "units_per_usd")).alias("_last"))
        .select(F.col("currency").alias("_lcur"), "_last"))
    c = claims.withColumn("currency", upper_trim("currency"))
    c = c.join(daily, (c.currency == daily._cur) & (c.claim_date == daily._day), "left") \
        .join(last, (c.currency == last._lcur) & (c.claim_date > F.col("_last.rate_date")), "left")
    is_usd = F.col("currency") == "USD"
    rate = F.when(is_usd, F.lit(1.0)).otherwise(F.coalesce("units_per_usd", F.col("_last.units_per_usd")))
    rate_date = F.when(is_usd, F.col("claim_date")).otherwise(
        F.coalesce("source_date", F.col("_last.rate_date")))
    usd = F.col("amount").cast("double") / rate
    return c.withColumn("rate_date", rate_date).withColumn("amount_usd", usd) \
        .drop("_cur", "_day", "units_per_usd", "source_date", "_lcur", "_last")


def _converted(spark, root):
    return convert_claims(_t(spark, root, "expense_claims"), _t(spark, root, "exchange_rates"))


def expense_fx_convert(spark: SparkSession, root: str) -> DataFrame:
    """Every claim in US dollars at the latest valid rate on or before its claim date."""
    return _converted(spark, root).select("claim_id", "currency", "rate_date", "amount_usd")


CONVERTED_CTE = VALID_RATES_CTE + """,
cl AS (SELECT *, upper(trim(currency, ' \t')) AS cur FROM expense_claims),
conv AS (SELECT cl.*, CASE WHEN cur = 'USD' THEN claim_date ELSE v.rate_date END AS rdate,
                CAST(amount AS DOUBLE) / CASE WHEN cur = 'USD' THEN 1.0 ELSE v.units_per_usd END AS amount_usd
         FROM cl ASOF LEFT JOIN vr v ON cl.cur = v.currency AND cl.claim_date >= v.rate_date)"""

EXPENSE_FX_CONVERT_SQL = f"""WITH {CONVERTED_CTE}
SELECT claim_id, cur AS currency, rdate AS rate_date, amount_usd FROM conv
"""


# ---------------------------------------------------------------- reports

def _with_dept(spark, root, claims):
    staff = _t(spark, root, "staff").select(F.col("staff_id").alias("_sid"), "dept_id")
    return claims.join(staff, claims.staff_id == staff._sid, "left").drop("_sid")


def expense_monthly_category_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Approved and paid dollars per department and month, one column per category.

    Claims are summed per (staff, month, category) before the staff lookup,
    which then joins one row per group instead of one per claim.
    """
    conv = _converted(spark, root).filter(F.col("status").isin(*PAID_STATUSES) & F.col("amount_usd").isNotNull())
    per_staff = conv.groupBy("staff_id", month_start("claim_date").alias("month"),
                             lower_trim("category").alias("category")) \
        .agg(F.sum("amount_usd").alias("_usd"))
    dept = _with_dept(spark, root, per_staff)
    return pivot_table(dept, ["dept_id", "month"], "category", CATEGORIES, F.col("_usd"),
                       fill=0.0, extra=[F.sum("_usd").alias("total_usd")])


EXPENSE_MONTHLY_CATEGORY_PIVOT_SQL = f"""WITH {CONVERTED_CTE},
p AS (SELECT s.dept_id, CAST(date_trunc('month', conv.claim_date) AS DATE) AS month,
             lower(trim(conv.category, ' \t')) AS cat, amount_usd
      FROM conv LEFT JOIN staff s ON s.staff_id = conv.staff_id
      WHERE conv.status IN ('approved', 'paid') AND amount_usd IS NOT NULL)
SELECT dept_id, month,
""" + ",\n".join(f"  coalesce(sum(amount_usd) FILTER (WHERE cat = '{c}'), 0.0) AS {c}" for c in CATEGORIES) + """,
  sum(amount_usd) AS total_usd
FROM p GROUP BY 1, 2
"""


def expense_subtotals_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Totals by (status, category), per status, and overall via ROLLUP."""
    conv = _converted(spark, root).filter(F.col("amount_usd").isNotNull()) \
        .withColumn("category", lower_trim("category"))
    level = F.when(F.grouping_id() == 0, 0).when(F.grouping_id() == 1, 1).otherwise(2)
    return conv.rollup("status", "category").agg(
        level.alias("level"), F.count(F.lit(1)).alias("claim_count"), F.sum("amount_usd").alias("total_usd")) \
        .select("status", "category", "level", "claim_count", "total_usd")


EXPENSE_SUBTOTALS_ROLLUP_SQL = f"""WITH {CONVERTED_CTE},
c AS (SELECT status, lower(trim(category, ' \t')) AS category, amount_usd FROM conv WHERE amount_usd IS NOT NULL)
SELECT status, category, CAST(CASE grouping(status, category) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       count(*) AS claim_count, sum(amount_usd) AS total_usd
FROM c GROUP BY ROLLUP (status, category)
"""


def expense_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running and trailing 30-day dollar totals per staff member, with the previous claim.

    Claimants are skewed, so nothing is windowed over all of one person's
    claims: the running total is a month-bucketed scan, the trailing total and
    the previous day's last claim come from per-(staff, day) aggregates (at
    most one row per calendar day), and only same-day neighbours use a window
    over (staff, day).
    """
    conv = _converted(spark, root).withColumn("_usd", F.coalesce("amount_usd", F.lit(0.0))) \
        .withColumn("_month", (F.year("claim_date") * 12 + F.month("claim_date")).cast("bigint"))
    running = bucketed_running_sum(conv, ["staff_id"], "_month", ["claim_date", "claim_id"], "_usd",
                                   out="running_usd")
    daily = conv.groupBy("staff_id", "claim_date").agg(F.sum("_usd").alias("_day_usd"),
                                                       F.max("claim_id").alias("_day_last"))
    per_staff = Window.partitionBy("staff_id").orderBy(day_number("claim_date"))
    daily = daily.select("staff_id", "claim_date",
                         F.sum("_day_usd").over(per_staff.rangeBetween(-29, 0)).alias("trailing_30d_usd"),
                         F.lag("_day_last").over(per_staff).alias("_prev_day_last"))
    same_day = Window.partitionBy("staff_id", "claim_date").orderBy("claim_id")
    out = running.withColumn("_prev_same_day", F.lag("claim_id").over(same_day)) \
        .join(daily, ["staff_id", "claim_date"])
    return out.select("claim_id", "staff_id", "running_usd", "trailing_30d_usd",
                      F.coalesce("_prev_same_day", "_prev_day_last").alias("prev_claim_id"))


EXPENSE_RUNNING_TOTALS_SQL = f"""WITH {CONVERTED_CTE},
c AS (SELECT claim_id, staff_id, claim_date, coalesce(amount_usd, 0.0) AS u FROM conv)
SELECT claim_id, staff_id,
  sum(u) OVER (PARTITION BY staff_id ORDER BY claim_date, claim_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_usd,
  sum(u) OVER (PARTITION BY staff_id ORDER BY claim_date RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW) AS trailing_30d_usd,
  lag(claim_id) OVER (PARTITION BY staff_id ORDER BY claim_date, claim_id) AS prev_claim_id
FROM c
"""


def expense_top_claims_per_dept(spark: SparkSession, root: str) -> DataFrame:
    """The five largest dollar claims per department (group limit applied before the shuffle)."""
    conv = _with_dept(spark, root, _converted(spark, root).filter(F.col("amount_usd").isNotNull()))
    w = Window.partitionBy("dept_id").orderBy(F.col("amount_usd").desc(), F.col("claim_id").asc())
    return conv.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= 5) \
        .select("dept_id", "rank", "claim_id", "amount_usd")


EXPENSE_TOP_CLAIMS_PER_DEPT_SQL = f"""WITH {CONVERTED_CTE},
r AS (SELECT s.dept_id, conv.claim_id, conv.amount_usd,
             CAST(row_number() OVER (PARTITION BY s.dept_id ORDER BY conv.amount_usd DESC, conv.claim_id) AS INTEGER) AS rank
      FROM conv LEFT JOIN staff s ON s.staff_id = conv.staff_id WHERE amount_usd IS NOT NULL)
SELECT dept_id, rank, claim_id, amount_usd FROM r WHERE rank <= 5
"""


def expense_submit_lag_stats(spark: SparkSession, root: str) -> DataFrame:
    """Median, sample deviation and maximum of submission lag in days per category."""
    c = _t(spark, root, "expense_claims")
    lag = F.datediff(F.to_date("submitted_at"), F.col("claim_date"))
    return c.groupBy(lower_trim("category").alias("category")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.percentile(lag, 0.5).alias("median_lag_days"),
        F.stddev_samp(lag).alias("stddev_lag_days"),
        F.max(lag).alias("max_lag_days"))


EXPENSE_SUBMIT_LAG_STATS_SQL = """
WITH l AS (SELECT lower(trim(category, ' \t')) AS category,
                  CAST(CAST(submitted_at AS DATE) - claim_date AS INTEGER) AS lag FROM expense_claims)
SELECT category, count(*) AS claims, median(lag) AS median_lag_days, stddev_samp(lag) AS stddev_lag_days,
       max(lag) AS max_lag_days FROM l GROUP BY 1
"""

OUTLIER_MADS = 5.0


def expense_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Claims more than five median absolute deviations from their category median.

    Both medians are exact order statistics from a distributed sort: with only
    seven categories, a per-category percentile would hold a third of the
    claims' values in one task's memory.
    """
    conv = _converted(spark, root).filter(F.col("amount_usd").isNotNull()) \
        .withColumn("category", lower_trim("category"))
    med = exact_median(conv, ["category"], "amount_usd", "_m")
    dev = conv.join(med, "category").withColumn("_d", F.abs(F.col("amount_usd") - F.col("_m")))
    mad = exact_median(dev, ["category"], "_d", "_mad")
    scored = dev.join(mad, "category").filter(
        (F.col("_mad") > 0) & (F.col("_d") > OUTLIER_MADS * F.col("_mad")))
    return scored.select("claim_id", "category", "amount_usd",
                         ((F.col("amount_usd") - F.col("_m")) / F.col("_mad")).alias("robust_z"))


EXPENSE_OUTLIERS_SQL = f"""WITH {CONVERTED_CTE},
c AS (SELECT claim_id, lower(trim(category, ' \t')) AS category, amount_usd FROM conv WHERE amount_usd IS NOT NULL),
m AS (SELECT category, median(amount_usd) AS m FROM c GROUP BY 1),
d AS (SELECT c.*, m.m, abs(c.amount_usd - m.m) AS dev FROM c JOIN m USING (category)),
md AS (SELECT category, median(dev) AS mad FROM d GROUP BY 1)
SELECT claim_id, category, amount_usd, (amount_usd - m) / mad AS robust_z
FROM d JOIN md USING (category) WHERE mad > 0 AND dev > 5 * mad
"""


# ---------------------------------------------------------------- controls

def expense_self_approved(spark: SparkSession, root: str) -> DataFrame:
    """Claims approved by the claimant, directly or through a duplicate staff record."""
    c = _t(spark, root, "expense_claims").filter(F.col("approver_id").isNotNull())
    keys = _t(spark, root, "staff").select("staff_id", code_key("emp_no").alias("_emp"))
    claimant = keys.select(F.col("staff_id").alias("_cs"), F.col("_emp").alias("_cemp"))
    approver = keys.select(F.col("staff_id").alias("_as"), F.col("_emp").alias("_aemp"))
    j = c.join(claimant, c.staff_id == claimant._cs, "left").join(approver, c.approver_id == approver._as, "left")
    same_id = F.col("approver_id") == F.col("staff_id")
    return j.filter(same_id | (F.col("_cemp") == F.col("_aemp"))) \
        .select("claim_id", "staff_id", "approver_id", same_id.alias("same_id"), "status")


EXPENSE_SELF_APPROVED_SQL = """
WITH k AS (SELECT staff_id, upper(trim(emp_no, ' \t')) AS emp FROM staff)
SELECT c.claim_id, c.staff_id, c.approver_id, c.approver_id = c.staff_id AS same_id, c.status
FROM expense_claims c LEFT JOIN k a ON a.staff_id = c.staff_id LEFT JOIN k b ON b.staff_id = c.approver_id
WHERE c.approver_id IS NOT NULL AND (c.approver_id = c.staff_id OR a.emp = b.emp)
"""


def expense_approver_in_chain(spark: SparkSession, root: str) -> DataFrame:
    """Whether each approved claim's approver is above the claimant, and how many levels."""
    claims = _t(spark, root, "expense_claims").filter(
        F.col("status").isin(*PAID_STATUSES) & F.col("approver_id").isNotNull())
    chain = ancestors(_t(spark, root, "staff"), "staff_id", "manager_id", claims, "staff_id")
    hit = chain.groupBy("start", "ancestor").agg(F.min("levels").alias("levels_up"))
    j = claims.join(hit, (claims.staff_id == hit.start) & (claims.approver_id == hit.ancestor), "left")
    return j.select("claim_id", F.col("levels_up").isNotNull().alias("in_chain"),
                    F.col("levels_up").cast("int"))


EXPENSE_APPROVER_IN_CHAIN_SQL = """
WITH RECURSIVE ids AS (SELECT DISTINCT staff_id FROM staff),
up AS (SELECT s.staff_id AS node, s.manager_id AS parent FROM staff s JOIN ids ON ids.staff_id = s.manager_id),
c AS (SELECT * FROM expense_claims WHERE status IN ('approved', 'paid') AND approver_id IS NOT NULL),
walk(start, cur, lvl, seen) AS (
  SELECT DISTINCT staff_id, staff_id, 0, [staff_id] FROM c
  UNION ALL
  SELECT w.start, u.parent, w.lvl + 1, list_append(w.seen, u.parent)
  FROM walk w JOIN up u ON u.node = w.cur WHERE NOT list_contains(w.seen, u.parent)),
hit AS (SELECT start, cur, min(lvl) AS lvl FROM walk WHERE lvl > 0 GROUP BY 1, 2)
SELECT c.claim_id, hit.lvl IS NOT NULL AS in_chain, CAST(hit.lvl AS INTEGER) AS levels_up
FROM c LEFT JOIN hit ON hit.start = c.staff_id AND hit.cur = c.approver_id
"""


# ---------------------------------------------------------------- validation

def claim_rules(claims: DataFrame, staff: DataFrame, rates: DataFrame) -> DataFrame:
    known_staff = staff.select(F.col("staff_id").alias("_known")).distinct()
    known_approver = staff.select(F.col("staff_id").alias("_appr")).distinct()
    currencies = rates.select(F.col("currency").alias("_cur")).distinct()
    c = claims.withColumn("_norm_cur", upper_trim("currency"))
    c = c.join(known_staff, c.staff_id == known_staff._known, "left") \
        .join(known_approver, c.approver_id == known_approver._appr, "left") \
        .join(currencies, c._norm_cur == currencies._cur, "left")
    rules = [
        ("AMOUNT", F.col("amount").isNull()),
        ("CURRENCY", F.col("_norm_cur").isNull() | ((F.col("_norm_cur") != "USD") & F.col("_cur").isNull())),
        ("STATUS", ~F.col("status").isin(*CLAIM_STATUSES) | F.col("status").isNull()),
        ("APPROVER", (F.col("status") != "submitted")
         & (F.col("approver_id").isNull() | F.col("_appr").isNull())),
        ("STAFF", F.col("_known").isNull()),
        ("DATE", F.to_date("submitted_at") < F.col("claim_date")),
    ]
    return with_rule_check(c, rules).drop("_norm_cur", "_known", "_appr", "_cur")


def expense_claims_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate claims: clean claims by month of claim_date, the rest to quarantine.

    Loading a month again replaces it, also when none of its claims is valid any more.
    """
    out_dir = out_dir or work_dir(spark, "expense_ingest")
    ensure_checkpoint_dir(spark)
    claims = _t(spark, root, "expense_claims")
    checked = claim_rules(claims, _t(spark, root, "staff"), _t(spark, root, "exchange_rates")) \
        .withColumn("claim_month", month_start("claim_date")).checkpoint()
    replace_partitions(checked.filter("is_valid").select(*claims.columns, "claim_month"), f"{out_dir}/claims", "claim_month", checked)
    checked.filter(~F.col("is_valid")).select(*claims.columns, "failed_rules") \
        .write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    clean = spark.read.schema("claim_id bigint").parquet(f"{out_dir}/claims").select(
        "claim_id", F.lit(True).alias("is_valid"), F.array().cast("array<string>").alias("failed_rules"))
    bad = spark.read.schema("claim_id bigint, failed_rules array<string>").parquet(f"{out_dir}/quarantine") \
        .select("claim_id", F.lit(False).alias("is_valid"),
                                                             "failed_rules")
    return clean.unionByName(bad)


EXPENSE_CLAIMS_INGEST_SQL = """
WITH r AS (
  SELECT c.claim_id, list_filter([
    CASE WHEN c.amount IS NULL THEN 'AMOUNT' END,
    CASE WHEN c.status IS DISTINCT FROM 'submitted' AND (c.approver_id IS NULL OR c.approver_id NOT IN (SELECT staff_id FROM staff)) THEN 'APPROVER' END,
    CASE WHEN upper(trim(c.currency, ' \t')) IS NULL OR (upper(trim(c.currency, ' \t')) <> 'USD'
              AND upper(trim(c.currency, ' \t')) NOT IN (SELECT currency FROM exchange_rates)) THEN 'CURRENCY' END,
    CASE WHEN CAST(c.submitted_at AS DATE) < c.claim_date THEN 'DATE' END,
    CASE WHEN c.staff_id NOT IN (SELECT staff_id FROM staff) THEN 'STAFF' END,
    CASE WHEN c.status IS NULL OR c.status NOT IN ('submitted', 'approved', 'rejected', 'paid') THEN 'STATUS' END
  ], lambda x: x IS NOT NULL) AS failed_rules FROM expense_claims c)
SELECT claim_id, len(failed_rules) = 0 AS is_valid, failed_rules FROM r
"""
