"""Audit jobs against DuckDB reference SQL, error bounds and stated laws."""

import math

import pytest

from quarry.plans import audit
from tests.compare import assert_same, rows_of_duck

CASES = [
    (audit.audit_log_ingest, audit.AUDIT_LOG_INGEST_SQL),
    (audit.audit_detail_fields, audit.AUDIT_DETAIL_FIELDS_SQL),
    (audit.audit_table_action_pivot, audit.AUDIT_TABLE_ACTION_PIVOT_SQL),
    (audit.audit_actor_top_tables, audit.AUDIT_ACTOR_TOP_TABLES_SQL),
    (audit.audit_actor_active_islands, audit.AUDIT_ACTOR_ACTIVE_ISLANDS_SQL),
    (audit.audit_change_since_login, audit.AUDIT_CHANGE_SINCE_LOGIN_SQL),
    (audit.audit_dept_monthly_activity, audit.AUDIT_DEPT_MONTHLY_ACTIVITY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, request, fn, sql, scale):
    root = request.getfixturevalue("sf01" if scale == "sf0.01" else "odd")
    con = request.getfixturevalue("duck_sf01" if scale == "sf0.01" else "duck_odd")
    assert_same(fn(spark, root), con, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimates_within_bound(spark, request, scale):
    root = request.getfixturevalue("sf01" if scale == "sf0.01" else "odd")
    con = request.getfixturevalue("duck_sf01" if scale == "sf0.01" else "duck_odd")
    _, exact = rows_of_duck(con, audit.AUDIT_DAILY_DISTINCT_EXACT_SQL)
    exact = {r[0]: r for r in exact}
    got = audit.audit_daily_distinct_approx(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        _, events, actors, hosts = exact[r.event_date]
        assert r.event_count == events
        for est, true in ((r.actors_est, actors), (r.hosts_est, hosts)):
            assert abs(est - true) <= (2 if true < 40 else 0.05 * true)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_bound(spark, request, scale):
    root = request.getfixturevalue("sf01" if scale == "sf0.01" else "odd")
    con = request.getfixturevalue("duck_sf01" if scale == "sf0.01" else "duck_odd")
    _, rows = rows_of_duck(con, audit.AUDIT_DURATIONS_SQL)
    groups = {}
    for a, d in rows:
        groups.setdefault(a, []).append(d)
    got = audit.audit_duration_quantiles_approx(spark, root).collect()
    assert {r.action for r in got} == set(groups)
    for r in got:
        vals = sorted(groups[r.action])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and any(abs(k - target) <= 0.01 * n for k in range(ranks[0], ranks[-1] + 1))


def test_ingest_rerun_replaces_partitions(spark, odd, tmp_path):
    out = str(tmp_path / "ingest")
    first = audit.audit_log_ingest(spark, odd, out).count()
    again = audit.audit_log_ingest(spark, odd, out).count()
    assert first == again
    assert audit.read_audit_table(spark, f"{out}/audit").select("log_id").distinct().count() == first
