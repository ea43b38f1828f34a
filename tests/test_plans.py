"""Physical plan checks: pushed filters, partition pruning, group limits, no Cartesian products."""

import pytest

from quarry.plans import audit, expenses, querylog, sales


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_join_streams_orders_against_broadcast_bands(spark, sf01):
    plan = executed_plan(sales.join_range(spark, sf01))
    assert "BroadcastNestedLoopJoin" in plan and "CartesianProduct" not in plan


def test_filters_and_projection_reach_the_scan(spark, sf01):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = executed_plan(sales.scan_parquet(spark, sf01))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(l_shipdate,1996-01-01T00:00)" in plan and "LessThan(l_quantity,24.0)" in plan
    assert "ReadSchema: struct<l_orderkey:bigint,l_linenumber:int,l_quantity:double,l_extendedprice:double," \
           "l_discount:double,l_shipdate:timestamp_ntz>" in plan


def test_partitioned_read_prunes_partitions(spark, sf01):
    plan = executed_plan(sales.write_partitioned(spark, sf01))
    assert "PartitionFilters: [isnotnull(order_year" in plan and "(order_year#" in plan


@pytest.mark.parametrize("fn", [querylog.slow_queries_top_k, audit.audit_actor_top_tables,
                                expenses.expense_top_claims_per_dept, sales.top_k_per_group])
def test_top_k_limits_groups_before_the_shuffle(spark, sf01, fn):
    plan = executed_plan(fn(spark, sf01))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("fn", [sales.window_rank, expenses.expense_outliers])
def test_ranking_is_not_funnelled_into_one_partition(spark, sf01, fn):
    plan = executed_plan(fn(spark, sf01))
    assert "SinglePartition" not in plan
    assert "Scan ExistingRDD" in plan or "LogicalRDD" in plan


def test_audit_scan_skips_unused_columns(spark, sf01):
    plan = executed_plan(audit.audit_dept_monthly_activity(spark, sf01))
    assert "detail" not in plan.split("ReadSchema: struct<log_id")[1].split(">")[0]
