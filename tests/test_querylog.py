"""Query log jobs against DuckDB reference SQL and brute-force Python versions."""

import math
import re

import numpy as np
import pytest

from quarry.plans import querylog as ql
from tests.compare import assert_same

CASES = [
    (ql.slow_queries_top_k, ql.SLOW_QUERIES_TOP_K_SQL),
    (ql.query_failure_rates, ql.QUERY_FAILURE_RATES_SQL),
    (ql.query_concurrency_peak, ql.QUERY_CONCURRENCY_PEAK_SQL),
    (ql.query_audit_interval_join, ql.QUERY_AUDIT_INTERVAL_JOIN_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, request, fn, sql, scale):
    root = request.getfixturevalue("sf01" if scale == "sf0.01" else "odd")
    con = request.getfixturevalue("duck_sf01" if scale == "sf0.01" else "duck_odd")
    assert_same(fn(spark, root), con, sql)


def py_fingerprint(s):
    s = re.sub(r"--[^\n]*", "", s)
    s = re.sub(r"'(?:[^']|'')*'", "?", s)
    s = re.sub(r"(?<![A-Za-z0-9_])[0-9]+(?:\.[0-9]+)?(?![A-Za-z0-9_])", "?", s)
    s = re.sub(r"[ \t\n\x0b\f\r]+", " ", s)
    s = re.sub(r"\([ \t\n\x0b\f\r]*\?(?:[ \t\n\x0b\f\r]*,[ \t\n\x0b\f\r]*\?)*[ \t\n\x0b\f\r]*\)", "(?)", s)
    s = s.strip(" ")
    if s.endswith(";"):
        s = s[:-1]
    return s.strip(" ").lower()
