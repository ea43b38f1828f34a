"""Streaming counts over the gate punches and the query log."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.text import lower_trim
from quarry.sources.schemas import ATTENDANCE, QUERY_HISTORY
from quarry.streaming.common import landing_stream, overwrite_table, start


def start_device_daily(spark: SparkSession, source: str, out: str, checkpoint: str,
                       available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Distinct punches and staff per gate and punch date; resends count once.

    Punch ids seen so far live in the state store, so a resend or a replayed
    file after a restart is dropped; late uploads update their punch date.
    """
    s = landing_stream(spark, source, ATTENDANCE, files_per_trigger).dropDuplicates(["punch_id"])
    daily = s.groupBy("device_id", F.to_date("punch_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("punch_count"),
        F.size(F.collect_set("staff_id")).cast("bigint").alias("staff_count"))
    return start(daily.writeStream.outputMode("complete").foreachBatch(overwrite_table(out)), checkpoint,
                 available_now)


def start_user_daily(spark: SparkSession, source: str, out: str, checkpoint: str,
                     available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Queries, failures and elapsed time per day and (trimmed, lower-cased) user."""
    s = landing_stream(spark, source, QUERY_HISTORY, files_per_trigger)
    daily = s.groupBy(F.to_date("started_at").alias("day"), lower_trim("user_name").alias("user_name")).agg(
        F.count(F.lit(1)).alias("queries"), F.count_if(F.col("status") == "failed").alias("failed"),
        F.coalesce(F.sum("elapsed_ms"), F.lit(0)).cast("bigint").alias("elapsed_ms"))
    return start(daily.writeStream.outputMode("complete").foreachBatch(overwrite_table(out)), checkpoint,
                 available_now)
