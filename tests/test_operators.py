"""Edge cases of the reusable operators on small hand-built tables (nulls, ties, repeats, no rows)."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators.asof import asof_join
from quarry.operators.dedup import find_duplicates, first_copy, keep_latest
from quarry.operators.diff import diff_tables
from quarry.operators.gaps import fill_date_gaps, find_islands
from quarry.operators.hierarchy import ancestors, expand_hierarchy
from quarry.operators.orphans import find_orphans
from quarry.operators.profile import profile_columns
from quarry.operators.reshape import pivot_table
from quarry.operators.scan import bucketed_running_sum


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_asof_join_ties_and_earlier_days(spark):
    logins = spark.createDataFrame(
        [(1, ts("2025-01-01 08:00:00"), 10), (1, ts("2025-01-01 08:00:00"), 12), (1, ts("2025-01-03 09:00:00"), 13),
         (2, ts("2025-01-05 09:00:00"), 20)], "actor bigint, lt timestamp_ntz, lid bigint")
    changes = spark.createDataFrame(
        [(100, 1, ts("2025-01-01 08:00:00")), (101, 1, ts("2025-01-02 23:59:59")), (102, 1, ts("2025-01-03 08:59:59")),
         (103, 1, ts("2025-01-03 09:00:00")), (104, 2, ts("2025-01-04 00:00:00")), (105, 3, ts("2025-01-04 00:00:00"))],
        "cid bigint, actor bigint, ct timestamp_ntz")
    for bucket in (None, F.to_date):
        got = {r.cid: r.lid for r in asof_join(changes, logins, ["actor"], "ct", "lt", ["lid"], ["lid"], bucket).collect()}
        assert got == {100: 12, 101: 12, 102: 12, 103: 13, 104: None, 105: None}


def test_bucketed_running_sum_equals_window(spark):
    random.seed(3)
    rows = [(random.choice(["a", "a", "a", "b"]), i, random.randint(0, 500), random.randint(-3, 5)) for i in range(800)]
    df = spark.createDataFrame(rows, "k string, id bigint, t bigint, v bigint").withColumn("b", F.floor(F.col("t") / 50))
    got = {r.id: r.running for r in bucketed_running_sum(df, ["k"], "b", ["t", "id"], "v").collect()}
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = {r.id: r.s for r in df.select("id", F.sum("v").over(w).alias("s")).collect()}
    assert got == want


def test_keep_latest_and_first_copy(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 7, "b"), (2, None, "c"), (2, 1, "d"), (None, 3, "e")],
                               "k bigint, o bigint, p string")
    got = {r.k: r.p for r in keep_latest(df, ["k"], ["o"], ["p"]).collect()}
    assert got == {1: "b", 2: "d", None: "e"}
    again = keep_latest(keep_latest(df, ["k"], ["o"], ["p"]), ["k"], ["o"], ["p"])
    assert {r.k: r.p for r in again.collect()} == got
    copies = spark.createDataFrame([(1, 3, "x"), (1, 1, "y"), (2, 2, "z")], "id bigint, arrived bigint, v string")
    assert {r.id: r.v for r in first_copy(copies, "id", "arrived").collect()} == {1: "y", 2: "z"}


def test_find_duplicates_groups_null_keys(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), (3, 3), (3, 4), (5, 5)], "k bigint, id bigint")
    got = {r.k: (r.row_count, r.ids) for r in find_duplicates(df, ["k"], "id").collect()}
    assert got == {None: (2, [1, 2]), 3: (2, [3, 4])}


def test_find_orphans_ignores_null_keys(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (3, 99)], "id bigint, ref bigint")
    parent = spark.createDataFrame([(10,)], "pk bigint")
    assert [r.id for r in find_orphans(child, parent, "ref", "pk").collect()] == [3]


def test_diff_tables_null_safe_and_self(spark):
    old = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (3, "c", "y")], "k bigint, c1 string, c2 string")
    new = spark.createDataFrame([(1, "a", None), (2, "B", "x"), (4, "d", None)], "k bigint, c1 string, c2 string")
    got = {r.k: (r.change_kind, r.changed_columns) for r in diff_tables(old, new, ["k"], ["c1", "c2"]).collect()}
    assert got == {2: ("changed", ["c1"]), 3: ("removed", []), 4: ("added", [])}
    assert diff_tables(old, old, ["k"], ["c1", "c2"]).isEmpty()


def test_gaps_and_islands(spark):
    d = dt.date
    daily = spark.createDataFrame([(1, d(2025, 1, 1), 2), (1, d(2025, 1, 2), 1), (1, d(2025, 1, 5), 3), (2, d(2025, 2, 1), 1)],
                                  "k bigint, day date, n bigint")
    filled = sorted((r.k, r.day, r.n) for r in fill_date_gaps(daily, ["k"], "day", {"n": 0}).collect())
    assert [x[2] for x in filled if x[0] == 1] == [2, 1, 0, 0, 3]
    runs = sorted((r.k, r.start_date, r.days) for r in find_islands(daily.select("k", "day"), ["k"], "day").collect())
    assert runs == [(1, d(2025, 1, 1), 2), (1, d(2025, 1, 5), 1), (2, d(2025, 2, 1), 1)]


def test_hierarchy_skips_cycles_and_missing_parents(spark):
    nodes = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 5), (5, 4), (6, 99), (7, 6)], "id bigint, parent bigint")
    tree = {r.node: (r.root, r.depth, r.path) for r in expand_hierarchy(nodes, "id", "parent").collect()}
    assert tree == {1: (1, 0, "1"), 2: (1, 1, "1/2"), 3: (1, 2, "1/2/3")}
    starts = spark.createDataFrame([(3,), (4,), (7,)], "s bigint")
    up = sorted((r.start, r.ancestor, r.levels) for r in ancestors(nodes, "id", "parent", starts, "s").collect())
    assert up == [(3, 1, 2), (3, 2, 1), (4, 5, 1), (7, 6, 1)]


def test_pivot_and_profile_on_empty_and_nulls(spark):
    df = spark.createDataFrame([("a", "x", 1.0), ("a", "y", 2.0), ("b", None, 3.0)], "r string, c string, v double")
    got = {r.r: (r.x, r.y) for r in pivot_table(df, ["r"], "c", ["x", "y"], F.col("v"), fill=0.0).collect()}
    assert got == {"a": (1.0, 2.0), "b": (0.0, 0.0)}
    empty = spark.createDataFrame([], "a bigint, b string")
    prof = {r.column_name: r for r in profile_columns(empty).collect()}
    assert prof["a"].row_count == 0 and prof["a"].min_value is None and prof["b"].distinct_count == 0
