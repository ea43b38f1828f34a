"""Events and documents jobs against DuckDB reference SQL."""

import statistics

import pytest

from quarry.operators.ranking import exact_median, trimmed_mean


def test_median_and_trimmed_mean_with_many_ties(spark):
    values = {"a": [7.0] * 400 + [1.0, 2.0, 9.0], "b": [1.0, 1.0, 4.0, 4.0], None: [3.0, 5.0, 5.0]}
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in [*vs, None]], "k string, v double").repartition(4)
    assert {r.k: r["median"] for r in exact_median(df, ["k"], "v").collect()} == {k: statistics.median(vs) for k, vs in values.items()}
    got = {r.k: (r.n, r.trimmed_mean) for r in trimmed_mean(df, ["k"], "v", 0.25).collect()}
    for k, vs in values.items():
        cut = len(vs) // 4
        assert got[k] == (len(vs), statistics.mean(sorted(vs)[cut:len(vs) - cut]))
