"""Sales and catalogue queries against DuckDB reference SQL, at sf0.01 and on odd rows."""

import pytest

from quarry.plans import sales
from tests.compare import assert_same

CASES = [
    (sales.revenue_by_region_year, sales.REVENUE_BY_REGION_YEAR_SQL, None),
    (sales.scan_parquet, sales.SCAN_PARQUET_SQL, None),
    (sales.project_case, sales.PROJECT_CASE_SQL, None),
    (sales.filter_predicates, sales.FILTER_PREDICATES_SQL, None),
    (sales.filter_subquery, sales.FILTER_SUBQUERY_SQL, None),
    (sales.join_outer, sales.JOIN_OUTER_SQL, None),
    (sales.join_semi_anti, sales.JOIN_SEMI_ANTI_SQL, None),
    (sales.join_range, sales.JOIN_RANGE_SQL, None),
    (sales.agg_distinct, sales.AGG_DISTINCT_SQL, None),
    (sales.window_rank, sales.WINDOW_RANK_SQL, ["c_custkey"]),
    (sales.sort_page, sales.SORT_PAGE_SQL, None),
    (sales.set_ops, sales.SET_OPS_SQL, None),
    (sales.fn_date, sales.FN_DATE_SQL, None),
    (sales.fn_math, sales.FN_MATH_SQL, None),
    (sales.fn_array, sales.FN_ARRAY_SQL, None),
    (sales.unpivot_lineitem, sales.UNPIVOT_LINEITEM_SQL, None),
    (sales.write_partitioned, sales.WRITE_PARTITIONED_SQL, ["o_orderkey"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, duck_sf01, fn, sql, key):
    assert_same(fn(spark, sf01), duck_sf01, sql, key_cols=key)


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, duck_odd, fn, sql, key):
    assert_same(fn(spark, odd), duck_odd, sql, key_cols=key)


def test_flagship_known_totals(spark, sf01):
    rows = sales.revenue_by_region_year(spark, sf01).collect()
    assert len(rows) == 35
    assert sum(r.order_count for r in rows) == 4933
    assert str(sum(r.revenue for r in rows)) == "1233170551.74"


def test_roundtrip_files(spark, odd):
    rows = {r.format: r for r in sales.roundtrip_files(spark, odd).collect()}
    assert set(rows) == {"csv", "json", "orc"}
    assert all(r.same_rows for r in rows.values())
    n = spark.read.parquet(f"{odd}/orders.parquet").count()
    assert all(r.row_count == n for r in rows.values())


def test_scan_pushes_filters(spark, sf01):
    plan = sales.scan_parquet(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "l_shipdate" in plan


def test_same_multiset_counts_repeats_and_nulls(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k bigint, v string")
    b = spark.createDataFrame([(1, None), (2, "x"), (1, None)], "k bigint, v string")
    c = spark.createDataFrame([(1, None), (2, "x"), (2, "x")], "k bigint, v string")
    assert sales.same_multiset(a, b) and not sales.same_multiset(a, c)


MORE = [
    (sales.agg_group_having, sales.AGG_GROUP_HAVING_SQL, None),
    (sales.agg_subtotals, sales.AGG_SUBTOTALS_SQL, None),
    (sales.top_k_per_group, sales.TOP_K_PER_GROUP_SQL, None),
    (sales.window_offset, sales.WINDOW_OFFSET_SQL, ["o_orderkey"]),
    (sales.window_frames, sales.WINDOW_FRAMES_SQL, ["o_orderkey"]),
    (sales.fn_string, sales.FN_STRING_SQL, None),
]


@pytest.mark.parametrize("fn,sql,key", MORE, ids=[c[0].__name__ for c in MORE])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_more_patterns_match_reference_sql(spark, request, fn, sql, key, scale):
    root = request.getfixturevalue("sf01" if scale == "sf0.01" else "odd")
    con = request.getfixturevalue("duck_sf01" if scale == "sf0.01" else "duck_odd")
    assert_same(fn(spark, root), con, sql, rel=1e-7, key_cols=key)
