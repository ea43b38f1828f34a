"""Jobs across several tables: reference SQL on regular and odd tables, and the laws that SQL can't state."""

import datetime as dt
import itertools

import duckdb
import pytest
from pyspark.sql import functions as F

from quarry.functions.masking import pseudonym_id
from quarry.plans import catalogue, workforce
from quarry.plans.catalogue import RAW_TABLES


# ---------------------------------------------------------------- relationships

@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_relationships_match_pairwise_comparison(spark, request, scale):
    """Every pair of columns compared one by one, which the job itself avoids."""
    root = request.getfixturevalue("sf01" if scale == "sf0.01" else "odd")
    con = request.getfixturevalue("duck_sf01" if scale == "sf0.01" else "duck_odd")
    columns = []
    for t in RAW_TABLES:
        for name, kind, *_ in con.execute(f"DESCRIBE {t}").fetchall():
            if kind in ("INTEGER", "BIGINT", "VARCHAR"):
                rows, filled, distinct = con.execute(f"SELECT count(*), count({name}), count(DISTINCT {name}) FROM {t}").fetchone()
                columns.append((t, name, kind == "VARCHAR", filled, distinct, rows == filled == distinct and rows > 0))
    want = set()
    for child, parent in itertools.product(columns, (c for c in columns if c[5])):
        if child[:2] != parent[:2] and child[2] == parent[2] and child[3]:
            rows, values = con.execute(f"SELECT count(*), count(DISTINCT {child[1]}) FROM {child[0]} "
                                       f"WHERE {child[1]} IN (SELECT {parent[1]} FROM {parent[0]})").fetchone()
            if rows / child[3] >= 0.95:
                want.add((*child[:2], *parent[:2], child[4], values, parent[4], round(rows / child[3], 9)))
    found = catalogue.schema_relationships(spark, root).collect()
    assert {(*r[:7], round(r[7], 9)) for r in found} == want and len(found) == len(want)


def test_relationships_ignore_names_and_keep_kinds_apart(spark):
    # made-up tables: the same numbers stand as text in one column
    ids = spark.createDataFrame([(1, "1"), (2, "2"), (3, "x" * 200)], "a bigint, b string")
    refs = spark.createDataFrame([(1, "1"), (1, " 1"), (None, None)], "c int, d string")
    found = {r[:4] for r in catalogue.find_relationships({"p": ids, "q": refs}, 0.5).collect()}
    assert found == {("q", "c", "p", "a"), ("q", "d", "p", "b")}
    assert catalogue.find_relationships({"p": ids.limit(0), "q": refs.limit(0)}).collect() == []


def test_usage_reads_statements_in_any_layout(spark):
    # made-up statements
    text = "select 'from no.no' FROM\n A.b -- join no.no\n join c.d using (x); delete  from e.f where 1; Insert INTO g.h select 1 from e.f; xfrom no.no"
    refs = spark.createDataFrame([(text,)], "s string").select(F.inline(catalogue.table_references(F.col("s")))).collect()
    assert sorted(map(tuple, refs)) == [("a.b", False), ("c.d", False), ("e.f", False), ("e.f", True), ("g.h", True)]


# ---------------------------------------------------------------- masked copies

def test_pseudonyms_are_one_to_one(spark):
    edge = [0, 1, -1, 2**31, 2**32, 2**63 - 1, -2**63, None]
    ids = spark.range(20000).unionByName(spark.createDataFrame([(i,) for i in edge[2:]], "id bigint"))
    got = ids.select("id", pseudonym_id(F.col("id"), "s1").alias("p"), pseudonym_id(F.col("id"), "s2").alias("q")).collect()
    assert len({r.p for r in got}) == len(got) and all((r.id is None) == (r.p is None) for r in got)
    assert sum(r.p == r.q for r in got) == 1 and not any(r.p == r.id for r in got if r.id is not None)


def test_masked_copy(spark, odd, tmp_path):
    out = str(tmp_path / "copy")
    copy = workforce.masked_test_copy(spark, odd, out, secret="made-up secret")
    again = workforce.masked_test_copy(spark, odd, str(tmp_path / "again"), secret="made-up secret")
    assert copy.exceptAll(again).isEmpty() and copy.schema == spark.read.parquet(f"{odd}/staff.parquet").schema
    con = duckdb.connect()
    for table in ("staff", "attendance", "expense_claims"):
        con.execute(f"CREATE VIEW {table} AS FROM '{odd}/{table}.parquet'")
        con.execute(f"CREATE VIEW m_{table} AS FROM '{out}/{table}.parquet/*.parquet'")
    joins = ["{0}staff a JOIN {0}attendance b USING (staff_id)", "{0}staff a JOIN {0}expense_claims b ON a.staff_id = b.approver_id",
             "{0}staff a JOIN {0}staff b ON a.staff_id = b.manager_id", "{0}attendance a JOIN {0}expense_claims b USING (staff_id)"]
    for join in joins:
        stored, masked = (con.execute(f"SELECT count(*) FROM {join.format(p)}").fetchone() for p in ("", "m_"))
        assert stored == masked
    assert con.execute("SELECT count(memo) FROM m_expense_claims").fetchone() == (0,)
    kept = "dept_id, job_title, hire_date, leave_date, monthly_salary, skills, updated_at"
    assert con.execute(f"SELECT count(*) FROM (SELECT {kept} FROM staff EXCEPT ALL SELECT {kept} FROM m_staff)").fetchone() == (0,)
    for c in ("full_name", "email", "phone", "emp_no", "staff_id"):
        assert con.execute(f"SELECT count(*) FROM staff WHERE {c} IN (SELECT {c} FROM m_staff)").fetchone() == (0,)
        assert con.execute(f"SELECT count({c}) FROM staff").fetchone() == con.execute(f"SELECT count({c}) FROM m_staff").fetchone()
    groups = "SELECT n, count(*) FROM (SELECT count(*) AS n FROM {} GROUP BY {}) GROUP BY 1 ORDER BY 1"
    assert con.execute(groups.format("staff", "upper(trim(emp_no, ' \t'))")).fetchall() == con.execute(groups.format("m_staff", "emp_no")).fetchall()


# ---------------------------------------------------------------- merging and reloading

def test_merged_tables_hold_no_merged_id(spark, odd, tmp_path):
    out = str(tmp_path / "merged")
    merged = {r.staff_id for r in workforce.staff_merge_rekey(spark, odd, out).collect()}
    assert merged
    for table, col in [("staff", "staff_id"), *workforce.REFERENCES.values()]:
        rows = spark.read.parquet(f"{out}/{table}.parquet")
        assert rows.filter(F.col(col).isin(*merged)).isEmpty()
        before = spark.read.parquet(f"{odd}/{table}.parquet")
        assert rows.count() == before.count() - (len(merged) if table == "staff" else 0) and rows.columns == before.columns
        stays = before.filter(~F.col("staff_id").isin(*merged)) if table == "staff" else before
        assert rows.filter(F.col(col).isNull()).count() == stays.filter(F.col(col).isNull()).count()
    assert workforce.staff_merge_rekey(spark, out, str(tmp_path / "twice")).isEmpty()


def test_scorecard_reloads_one_month(spark, odd, tmp_path):
    out = str(tmp_path / "card")
    before = workforce.dept_monthly_scorecard(spark, odd, out).toPandas()
    files = {p.parent.name: p.name for p in (tmp_path / "card" / "scorecard").glob("month=*/*.parquet")}
    may = dt.date(2025, 5, 1)
    after = workforce.dept_monthly_scorecard(spark, odd, out, may, may).toPandas()
    now = {p.parent.name: p.name for p in (tmp_path / "card" / "scorecard").glob("month=*/*.parquet")}
    assert {m for m in files if files[m] != now[m]} == {"month=2025-05-01"}
    assert before.sort_values(["dept_id", "month"]).round(6).values.tolist() == after.sort_values(["dept_id", "month"]).round(6).values.tolist()
