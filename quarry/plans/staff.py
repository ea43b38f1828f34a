"""Staff and department jobs: profiling, validation, duplicate employee numbers,
clean-up of names and contacts, orphan references, the manager hierarchy, the
department tree and skill lists.

The staff extract is raw: employee numbers differ in case and blanks and are
re-entered under new ids, managers form cycles or point at missing ids, and
skills are free text.  Normalisation is done with built-in string functions
(JVM-side); only Unicode NFC needs a pandas UDF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import (code_key, digits_only, lower_trim, nfc_collapse, split_list,
                                   trim_blanks)
from quarry.operators.dedup import find_duplicates, keep_latest
from quarry.operators.hierarchy import expand_hierarchy
from quarry.operators.orphans import find_orphans
from quarry.operators.profile import profile_columns
from quarry.operators.reshape import concat_rows, split_to_rows
from quarry.operators.validate import with_rule_check, write_split
from quarry.session import work_dir
from quarry.sources.tables import read_table


def _staff(spark, root):
    return read_table(spark, root, "staff")


def _departments(spark, root):
    return read_table(spark, root, "departments")


# ---------------------------------------------------------------- profile

def staff_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row, null and distinct counts with typed minimum and maximum for every staff column."""
    return profile_columns(_staff(spark, root))


def _profile_sql(cols: list[tuple[str, str]]) -> str:
    parts = []
    for name, kind in cols:
        if kind == "decimal":
            lo, hi = f"printf('%.2f', min({name}))", f"printf('%.2f', max({name}))"
        elif kind == "timestamp":
            lo = f"rtrim(rtrim(strftime(min({name}), '%Y-%m-%d %H:%M:%S.%f'), '0'), '.')"
            hi = f"rtrim(rtrim(strftime(max({name}), '%Y-%m-%d %H:%M:%S.%f'), '0'), '.')"
        else:
            lo, hi = f"CAST(min({name}) AS VARCHAR)", f"CAST(max({name}) AS VARCHAR)"
        parts.append(f"SELECT '{name}' AS column_name, count(*) AS row_count, "
                     f"count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count, "
                     f"{lo} AS min_value, {hi} AS max_value FROM staff")
    return "\nUNION ALL ".join(parts)


STAFF_COLUMN_PROFILE_SQL = _profile_sql([
    ("staff_id", "int"), ("emp_no", "str"), ("full_name", "str"), ("email", "str"),
    ("phone", "str"), ("dept_id", "int"), ("manager_id", "int"), ("job_title", "str"),
    ("hire_date", "date"), ("leave_date", "date"), ("monthly_salary", "decimal"),
    ("skills", "str"), ("updated_at", "timestamp")])


# ---------------------------------------------------------------- validation

EMP_NO_PATTERN = r"^E[0-9]{8}\z"
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\z"


def staff_rules(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Staff rows with ``failed_rules`` and ``is_valid``.

    Reference rules need the known department and staff ids; both arrive by
    left joins against distinct id lists, so a dimension that outgrows the
    broadcast threshold is shuffled instead.
    """
    dept_ids = departments.select(F.col("dept_id").alias("_dept_known")).distinct()
    staff_ids = staff.select(F.col("staff_id").alias("_mgr_known")).distinct()
    s = staff.join(dept_ids, staff.dept_id == dept_ids._dept_known, "left") \
        .join(staff_ids, staff.manager_id == staff_ids._mgr_known, "left")
    email = trim_blanks("email")
    rules = [
        ("EMP_NO", ~code_key("emp_no").rlike(EMP_NO_PATTERN)),
        ("DEPT", F.col("dept_id").isNull() | F.col("_dept_known").isNull()),
        ("MANAGER", F.col("manager_id").isNotNull()
         & (F.col("_mgr_known").isNull() | (F.col("manager_id") == F.col("staff_id")))),
        ("DATES", F.col("leave_date").isNotNull() & (F.col("leave_date") < F.col("hire_date"))),
        ("EMAIL", F.col("email").isNotNull() & ~email.rlike(EMAIL_PATTERN)),
    ]
    return with_rule_check(s, rules).drop("_dept_known", "_mgr_known")


def staff_validate_quarantine(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Split staff into a clean table and a quarantine with broken rule codes.

    The staff extract is read with its declared schema (a missing or retyped
    column fails the job).  Returns the per-row verdict read back from the two
    written tables.
    """
    out_dir = out_dir or work_dir(spark, "staff_validation")
    staff = _staff(spark, root)
    checked = staff_rules(staff, _departments(spark, root))
    write_split(checked, f"{out_dir}/clean", f"{out_dir}/quarantine", staff.columns)
    clean = spark.read.schema("staff_id bigint").parquet(f"{out_dir}/clean").select(
        "staff_id", F.lit(True).alias("is_valid"), F.array().cast("array<string>").alias("failed_rules"))
    bad = spark.read.schema("staff_id bigint, failed_rules array<string>").parquet(f"{out_dir}/quarantine").select(
        "staff_id", F.lit(False).alias("is_valid"), "failed_rules")
    return clean.unionByName(bad)


STAFF_VALIDATE_QUARANTINE_SQL = """
WITH r AS (
  SELECT s.staff_id, list_filter([
    CASE WHEN s.leave_date IS NOT NULL AND s.leave_date < s.hire_date THEN 'DATES' END,
    CASE WHEN s.dept_id IS NULL OR d.dept_id IS NULL THEN 'DEPT' END,
    CASE WHEN s.email IS NOT NULL AND NOT regexp_full_match(trim(s.email, ' \t'), '[^@\\s]+@[^@\\s]+') THEN 'EMAIL' END,
    CASE WHEN NOT regexp_full_match(upper(trim(s.emp_no, ' \t')), 'E[0-9]{8}') THEN 'EMP_NO' END,
    CASE WHEN s.manager_id IS NOT NULL AND (m.staff_id IS NULL OR s.manager_id = s.staff_id) THEN 'MANAGER' END
  ], lambda x: x IS NOT NULL) AS failed_rules
  FROM staff s LEFT JOIN departments d ON s.dept_id = d.dept_id
  LEFT JOIN (SELECT DISTINCT staff_id FROM staff) m ON s.manager_id = m.staff_id)
SELECT staff_id, len(failed_rules) = 0 AS is_valid, failed_rules FROM r
"""


# ---------------------------------------------------------------- employee numbers

def staff_duplicate_emp_no(spark: SparkSession, root: str) -> DataFrame:
    """Normalised employee numbers held by more than one staff row, with their ids."""
    s = _staff(spark, root).withColumn("emp_no_norm", code_key("emp_no"))
    return find_duplicates(s, ["emp_no_norm"], ids="staff_id") \
        .select("emp_no_norm", "row_count", "staff_ids")


STAFF_DUPLICATE_EMP_NO_SQL = """
SELECT upper(trim(emp_no, ' \t')) AS emp_no_norm, count(*) AS row_count,
       list_sort(list(staff_id)) AS staff_ids
FROM staff GROUP BY 1 HAVING count(*) > 1
"""


def staff_keep_latest_per_emp_no(spark: SparkSession, root: str) -> DataFrame:
    """The current record per normalised employee number (latest hire, update, id)."""
    s = _staff(spark, root).withColumn("emp_no_norm", code_key("emp_no"))
    return keep_latest(s, ["emp_no_norm"], ["hire_date", "updated_at", "staff_id"],
                       ["leave_date", "dept_id"]) \
        .select("emp_no_norm", "staff_id", "hire_date", "leave_date", "dept_id")


STAFF_KEEP_LATEST_PER_EMP_NO_SQL = """
SELECT emp_no_norm, staff_id, hire_date, leave_date, dept_id FROM (
  SELECT upper(trim(emp_no, ' \t')) AS emp_no_norm, staff_id, hire_date, leave_date, dept_id,
         row_number() OVER (PARTITION BY upper(trim(emp_no, ' \t'))
                            ORDER BY hire_date DESC, updated_at DESC, staff_id DESC) AS rn
  FROM staff) WHERE rn = 1
"""


def staff_name_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Comparable forms of names, employee numbers, emails and phones."""
    s = _staff(spark, root)
    name = nfc_collapse("full_name")
    return s.select("staff_id", name.alias("name_clean"), F.upper(name).alias("name_key"),
                    code_key("emp_no").alias("emp_no_norm"), lower_trim("email").alias("email_norm"),
                    digits_only("phone").alias("phone_digits"))


# ---------------------------------------------------------------- references and hierarchy

def staff_orphan_refs(spark: SparkSession, root: str) -> DataFrame:
    """Department and manager references in staff that point at nothing."""
    staff = _staff(spark, root)
    dept = find_orphans(staff, _departments(spark, root), "dept_id", "dept_id") \
        .select("staff_id", F.lit("dept_id").alias("ref_column"), F.col("dept_id").cast("bigint").alias("ref_value"))
    mgr = find_orphans(staff, staff.select("staff_id"), "manager_id", "staff_id") \
        .select("staff_id", F.lit("manager_id").alias("ref_column"), F.col("manager_id").alias("ref_value"))
    return dept.unionByName(mgr)


STAFF_ORPHAN_REFS_SQL = """
SELECT staff_id, 'dept_id' AS ref_column, CAST(dept_id AS BIGINT) AS ref_value FROM staff
WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM departments WHERE dept_id IS NOT NULL)
UNION ALL
SELECT staff_id, 'manager_id', manager_id FROM staff
WHERE manager_id IS NOT NULL AND manager_id NOT IN (SELECT staff_id FROM staff)
"""


def org_chart_expand(spark: SparkSession, root: str) -> DataFrame:
    """Root, depth and id path of every staff member reachable from a top manager."""
    tree = expand_hierarchy(_staff(spark, root), "staff_id", "manager_id")
    return tree.select(F.col("node").alias("staff_id"), F.col("root").alias("root_id"), "depth", "path")


ORG_CHART_EXPAND_SQL = """
WITH RECURSIVE t(staff_id, root_id, depth, path) AS (
  SELECT staff_id, staff_id, 0, CAST(staff_id AS VARCHAR) FROM staff WHERE manager_id IS NULL
  UNION ALL
  SELECT s.staff_id, t.root_id, t.depth + 1, t.path || '/' || CAST(s.staff_id AS VARCHAR)
  FROM staff s JOIN t ON s.manager_id = t.staff_id)
SELECT staff_id, root_id, CAST(depth AS INTEGER) AS depth, path FROM t
"""


def dept_headcount_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Active headcount per department and summed over its subtree.

    The tree is expanded once (each department carries its id path); every
    department's direct count is then credited to each id on its path, which
    is one explode, one join and one aggregation.
    """
    tree = expand_hierarchy(_departments(spark, root), "dept_id", "parent_dept_id")
    direct = _staff(spark, root).filter(F.col("leave_date").isNull()) \
        .groupBy("dept_id").agg(F.count(F.lit(1)).alias("_direct"))
    nodes = tree.join(direct, tree.node == direct.dept_id, "left") \
        .select("node", "root", "depth", "path_ids", F.coalesce("_direct", F.lit(0)).alias("_direct"))
    credited = nodes.select(F.explode("path_ids").alias("_anc"), "_direct") \
        .groupBy("_anc").agg(F.sum("_direct").alias("total_headcount"))
    return nodes.join(credited, nodes.node == credited._anc).select(
        F.col("node").cast("int").alias("dept_id"), F.col("root").cast("int").alias("root_dept_id"),
        "depth", F.col("_direct").cast("bigint").alias("direct_headcount"),
        F.col("total_headcount").cast("bigint"))


DEPT_HEADCOUNT_ROLLUP_SQL = """
WITH RECURSIVE t(dept_id, root_dept_id, depth, anc) AS (
  SELECT dept_id, dept_id, 0, [dept_id] FROM departments WHERE parent_dept_id IS NULL
  UNION ALL
  SELECT d.dept_id, t.root_dept_id, t.depth + 1, list_append(t.anc, d.dept_id)
  FROM departments d JOIN t ON d.parent_dept_id = t.dept_id),
direct AS (SELECT dept_id, count(*) AS n FROM staff WHERE leave_date IS NULL GROUP BY dept_id),
nodes AS (SELECT t.*, coalesce(direct.n, 0) AS direct_headcount FROM t LEFT JOIN direct USING (dept_id)),
credit AS (SELECT unnest(anc) AS a, direct_headcount FROM nodes)
SELECT n.dept_id, n.root_dept_id, CAST(n.depth AS INTEGER) AS depth, n.direct_headcount,
       CAST((SELECT sum(direct_headcount) FROM credit WHERE a = n.dept_id) AS BIGINT) AS total_headcount
FROM nodes n
"""


def dept_staff_names_concat(spark: SparkSession, root: str) -> DataFrame:
    """Sorted '; '-joined names of the active staff of each department."""
    active = _staff(spark, root).filter(F.col("leave_date").isNull())
    return concat_rows(active, ["dept_id"], trim_blanks("full_name"), "; ",
                       count_name="staff_count", out="names")


DEPT_STAFF_NAMES_CONCAT_SQL = """
SELECT dept_id, count(*) AS staff_count,
       array_to_string(list_sort(list(trim(full_name, ' \t'))), '; ') AS names
FROM staff WHERE leave_date IS NULL GROUP BY dept_id
"""


# ---------------------------------------------------------------- skills and search

def _skill_pieces(staff: DataFrame) -> DataFrame:
    return split_to_rows(staff, ["staff_id"], split_list("skills"), item="skill")


def staff_skills_split(spark: SparkSession, root: str) -> DataFrame:
    """One row per skill of each staff member's free-text list, with its position."""
    return _skill_pieces(_staff(spark, root)).select(
        "staff_id", F.col("position").cast("int"), "skill")


STAFF_SKILLS_SPLIT_SQL = """
WITH p AS (SELECT staff_id, list_filter(list_transform(regexp_split_to_array(skills, '[,;]'),
                                                       lambda x: trim(x, ' \t')), lambda x: x <> '') AS l
           FROM staff WHERE skills IS NOT NULL)
SELECT staff_id, CAST(i AS INTEGER) AS position, l[i] AS skill
FROM p, range(1, len(l) + 1) r(i)
"""


def skill_counts(spark: SparkSession, root: str) -> DataFrame:
    """Staff and mentions per lower-cased skill."""
    pieces = _skill_pieces(_staff(spark, root)).withColumn("skill", F.lower("skill"))
    return pieces.groupBy("skill").agg(F.count_distinct("staff_id").alias("staff_count"),
                                       F.count(F.lit(1)).alias("mention_count"))


SKILL_COUNTS_SQL = """
WITH p AS (SELECT staff_id, unnest(list_filter(list_transform(regexp_split_to_array(skills, '[,;]'),
                                                lambda x: trim(x, ' \t')), lambda x: x <> '')) AS skill
           FROM staff WHERE skills IS NOT NULL)
SELECT lower(skill) AS skill, count(DISTINCT staff_id) AS staff_count, count(*) AS mention_count
FROM p GROUP BY 1
"""

SEARCH_COLUMNS = ["emp_no", "full_name", "email", "phone", "job_title", "skills"]


def search_values_df(df: DataFrame, needle: str, cols: list[str]) -> DataFrame:
    """Per column, rows containing ``needle`` literally (one aggregation, no pattern syntax)."""
    counts = df.agg(*[F.count_if(F.col(c).contains(F.lit(needle))).alias(c) for c in cols])
    stacked = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("match_count"))
                        for c in cols])
    return counts.select(F.inline(stacked))


def staff_search_values(spark: SparkSession, root: str, needle: str = "ka") -> DataFrame:
    """Count, for each text column of staff, the rows containing ``needle``."""
    return search_values_df(_staff(spark, root), needle, SEARCH_COLUMNS)


STAFF_SEARCH_VALUES_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE contains({c}, 'ka')) AS match_count FROM staff"
    for c in SEARCH_COLUMNS)
