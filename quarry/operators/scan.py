"""Ordered running sums that stay parallel when one key holds most of the rows.

A plain ``sum(...).over(Window.partitionBy(key).orderBy(t))`` puts every row
of a key in one task.  Here the order is cut into time buckets: bucket totals
(one row per key and bucket) get their prefix offsets from a small window,
and the running sum inside each bucket is a window over (key, bucket).  The
largest task then holds one bucket of one key, and the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_SECONDS = 3600


def time_bucket(ts: Column | str, seconds: int = HOUR_SECONDS) -> Column:
    """Bucket number of a TIMESTAMP_NTZ (whole ``seconds`` since the epoch, wall clock)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.floor(F.timestamp_diff("SECOND", epoch, c) / F.lit(seconds)).cast("bigint")


def bucketed_running_sum(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[Column | str],
                         value: str, out: str = "running") -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same keys up to this row in ``order``.

    ``bucket`` must not decrease along ``order`` (a time bucket of the leading
    order column).  Ties in ``order`` are broken arbitrarily, so give a total
    order when ties matter.
    """
    totals = df.groupBy(*keys, bucket).agg(F.sum(value).alias("_bucket_total"))
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_bucket_total").over(before), F.lit(0))) \
        .drop("_bucket_total")
    inside = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.join(offsets, [*keys, bucket]) \
        .withColumn(out, F.col("_offset") + F.sum(value).over(inside)).drop("_offset")
