"""Staff and department jobs against DuckDB reference SQL and stated laws."""

import unicodedata

import pytest
from pyspark.sql import functions as F

from quarry.plans import staff
from quarry.sources.tables import SchemaMismatch, read_declared
from quarry.sources.schemas import STAFF
from tests.compare import assert_same

CASES = [
    (staff.staff_column_profile, staff.STAFF_COLUMN_PROFILE_SQL),
    (staff.staff_validate_quarantine, staff.STAFF_VALIDATE_QUARANTINE_SQL),
    (staff.staff_duplicate_emp_no, staff.STAFF_DUPLICATE_EMP_NO_SQL),
    (staff.staff_keep_latest_per_emp_no, staff.STAFF_KEEP_LATEST_PER_EMP_NO_SQL),
    (staff.staff_orphan_refs, staff.STAFF_ORPHAN_REFS_SQL),
    (staff.org_chart_expand, staff.ORG_CHART_EXPAND_SQL),
    (staff.dept_headcount_rollup, staff.DEPT_HEADCOUNT_ROLLUP_SQL),
    (staff.dept_staff_names_concat, staff.DEPT_STAFF_NAMES_CONCAT_SQL),
    (staff.staff_skills_split, staff.STAFF_SKILLS_SPLIT_SQL),
    (staff.skill_counts, staff.SKILL_COUNTS_SQL),
    (staff.staff_search_values, staff.STAFF_SEARCH_VALUES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, request, fn, sql, scale):
    root = request.getfixturevalue("sf01" if scale == "sf0.01" else "odd")
    con = request.getfixturevalue("duck_sf01" if scale == "sf0.01" else "duck_odd")
    assert_same(fn(spark, root), con, sql)


def test_name_cleanup_matches_python(spark, odd):
    out = {r.staff_id: r for r in staff.staff_name_cleanup(spark, odd).collect()}
    raw = spark.read.parquet(f"{odd}/staff.parquet").collect()
    for r in raw:
        got = out[r.staff_id]
        want = None if r.full_name is None else " ".join(unicodedata.normalize("NFC", r.full_name).split())
        assert got.name_clean == want
        assert got.phone_digits == (None if r.phone is None else "".join(c for c in r.phone if c in "0123456789"))
        assert got.email_norm == (None if r.email is None else r.email.strip(" \t").lower())


def test_name_cleanup_composed_equals_decomposed(spark):
    # made-up names for the test: one composed, one decomposed accent, extra blanks
    df = spark.createDataFrame([(1, "José  Ruiz "), (2, " José Ruiz")], "staff_id bigint, full_name string")
    from quarry.functions.text import nfc_collapse
    vals = [r[0] for r in df.select(nfc_collapse("full_name")).collect()]
    assert vals[0] == vals[1] == "José Ruiz"


def test_org_chart_law(spark, odd):
    rows = {r.staff_id: r for r in staff.org_chart_expand(spark, odd).collect()}
    mgr = {r.staff_id: r.manager_id for r in spark.read.parquet(f"{odd}/staff.parquet").collect()}
    for sid, r in rows.items():
        if r.depth > 0:
            m = rows[mgr[sid]]
            assert m.depth == r.depth - 1 and m.root_id == r.root_id


def test_declared_schema_rejects_retyped_column(spark, tmp_path):
    bad = spark.read.parquet(f"{__import__('os').environ['TEST_DATA_DIR']}/odd/staff.parquet") \
        .withColumn("dept_id", F.col("dept_id").cast("string"))
    bad.write.parquet(str(tmp_path / "staff.parquet"))
    with pytest.raises(SchemaMismatch):
        read_declared(spark, str(tmp_path / "staff.parquet"), STAFF)
