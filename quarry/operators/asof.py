"""As-of join: attach to each left row the latest right row at or before it.

Both sides are unioned and scanned in time order, carrying the last right row
forward (``last(..., ignorenulls)`` over a running frame); this is a sort,
never a pairwise match.  With ``bucket`` (for example the calendar day), the
scan runs per (key, bucket) so one busy key is spread over many tasks, and a
left row with no right row earlier in its own bucket takes the latest right
row of an earlier bucket from a per-(key, bucket) summary, which holds at most
one row per key and bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _scan(left: DataFrame, right: DataFrame, by: Sequence[str], left_ts: str, right_ts: str,
          right_cols: Sequence[str], right_order: Sequence[str]) -> DataFrame:
    lcols = left.columns
    payload = F.struct(*[F.col(c).alias(c) for c in right_cols])
    left_type = left.select(F.struct(*lcols)).schema[0].dataType
    payload_type = right.select(payload).schema[0].dataType
    r = right.select(*by, F.col(right_ts).alias("_t"), F.lit(0).alias("_side"),
                     *[F.col(o).alias(f"_ro{i}") for i, o in enumerate(right_order)],
                     payload.alias("_payload"), F.lit(None).cast(left_type).alias("_left"))
    l_ = left.select(*by, F.col(left_ts).alias("_t"), F.lit(1).alias("_side"),
                     *[F.lit(None).cast(right.schema[o].dataType).alias(f"_ro{i}") for i, o in enumerate(right_order)],
                     F.lit(None).cast(payload_type).alias("_payload"), F.struct(*lcols).alias("_left"))
    w = Window.partitionBy(*by).orderBy("_t", "_side", *[f"_ro{i}" for i in range(len(right_order))]) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = r.unionByName(l_).withColumn("_match", F.last("_payload", ignorenulls=True).over(w)) \
        .filter(F.col("_side") == 1)
    return scanned.select(*[F.col(f"_left.{c}").alias(c) for c in lcols], "_match")


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], left_ts: str, right_ts: str,
              right_cols: Sequence[str], right_order: Sequence[str] = (),
              bucket: Callable[[Column], Column] | None = None) -> DataFrame:
    """Left rows with ``right_cols`` of the latest right row whose time is <= the left time.

    At equal times right rows come first (they count as "at or before"); among
    right rows with equal time the greatest ``right_order`` wins.  Keys match
    by equality, so a null key or time matches nothing; left rows without a
    match get nulls.  ``bucket`` maps a time to a coarser ordered
    bucket (it must not decrease as time grows).  Output: all left columns
    plus ``right_cols``.
    """
    lcols = left.columns
    for k in [*by, right_ts]:
        right = right.filter(F.col(k).isNotNull())
    if bucket is None:
        out = _scan(left, right, by, left_ts, right_ts, right_cols, right_order)
        return out.select(*lcols, *[F.col(f"_match.{c}").alias(c) for c in right_cols])
    lb = left.withColumn("_bkt", bucket(F.col(left_ts)))
    rb = right.withColumn("_bkt", bucket(F.col(right_ts)))
    keys = [*by, "_bkt"]
    within = _scan(lb, rb, keys, left_ts, right_ts, right_cols, right_order)
    packed = F.struct(F.col(right_ts).alias("_t"), *[F.col(o).alias(f"_ro{i}") for i, o in enumerate(right_order)],
                      F.struct(*[F.col(c).alias(c) for c in right_cols]).alias("_payload"))
    last_per = rb.groupBy(*keys).agg(F.max(packed).alias("_last"))
    buckets = lb.select(*keys).unionByName(rb.select(*keys)).distinct() \
        .join(last_per, keys, "left")
    earlier = Window.partitionBy(*by).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.withColumn("_carry", F.last("_last._payload", ignorenulls=True).over(earlier)) \
        .select(*keys, "_carry")
    out = within.join(carry, keys, "left").withColumn("_m", F.coalesce("_match", "_carry"))
    return out.select(*lcols, *[F.col(f"_m.{c}").alias(c) for c in right_cols])
