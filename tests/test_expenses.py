"""Expense and exchange-rate jobs against DuckDB reference SQL."""

import pytest

from quarry.plans import expenses as ex
from tests.compare import assert_same

CASES = [
    (ex.fx_rate_daily_fill, ex.FX_RATE_DAILY_FILL_SQL),
    (ex.expense_fx_convert, ex.EXPENSE_FX_CONVERT_SQL),
    (ex.expense_monthly_category_pivot, ex.EXPENSE_MONTHLY_CATEGORY_PIVOT_SQL),
    (ex.expense_subtotals_rollup, ex.EXPENSE_SUBTOTALS_ROLLUP_SQL),
    (ex.expense_running_totals, ex.EXPENSE_RUNNING_TOTALS_SQL),
    (ex.expense_top_claims_per_dept, ex.EXPENSE_TOP_CLAIMS_PER_DEPT_SQL),
    (ex.expense_submit_lag_stats, ex.EXPENSE_SUBMIT_LAG_STATS_SQL),
    (ex.expense_outliers, ex.EXPENSE_OUTLIERS_SQL),
    (ex.expense_self_approved, ex.EXPENSE_SELF_APPROVED_SQL),
    (ex.expense_approver_in_chain, ex.EXPENSE_APPROVER_IN_CHAIN_SQL),
    (ex.expense_claims_ingest, ex.EXPENSE_CLAIMS_INGEST_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, request, fn, sql, scale):
    root = request.getfixturevalue("sf01" if scale == "sf0.01" else "odd")
    con = request.getfixturevalue("duck_sf01" if scale == "sf0.01" else "duck_odd")
    assert_same(fn(spark, root), con, sql, rel=1e-7)
