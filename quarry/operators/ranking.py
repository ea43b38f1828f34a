"""Exact positions within groups when a group may be huge.

``Window.partitionBy(g).orderBy(v)`` sends every row of a group to one task,
so a group holding a third of the table is ranked by one core.  Here the
table is sorted globally instead: range partitioning splits even a single
group over many tasks.  The sorted table is checkpointed, so its partitions
are fixed and ``monotonically_increasing_id`` gives each row (partition,
index within partition).  A small table of (group, partition) first indices
and counts, with prefix offsets over the partitions a group spans, turns that
into the row's position within its group.  Every step is a built-in
aggregation, window over a few rows per group, or join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

ROW_BITS = 33


def positions(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Add ``_pos`` (1-based position in ``order`` within the group) and ``_n`` (group size).

    ``order`` must be a total order within each group (end it with a unique
    column) for positions to be deterministic.  Null keys form a group.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sort_keys = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    ordered = df.orderBy(*sort_keys).checkpoint()
    rid = ordered.withColumn("_rid", F.monotonically_increasing_id()) \
        .withColumn("_part", F.shiftright("_rid", ROW_BITS))
    seg = rid.groupBy(*keys, "_part").agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_c"))
    by_group = Window.partitionBy(*keys)
    seg = seg.withColumn("_off", F.coalesce(F.sum("_c").over(
        by_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) \
        .withColumn("_n", F.sum("_c").over(by_group))
    seg = seg.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_part").alias("_k_part"),
                     "_first", "_off", "_n")
    cond = F.col("_part") == F.col("_k_part")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    joined = rid.join(seg, cond)
    return joined.withColumn("_pos", F.col("_off") + (F.col("_rid") - F.col("_first")) + 1) \
        .drop("_rid", "_part", "_first", "_off", "_k_part", *[f"_k_{k}" for k in keys])


def value_positions(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Each distinct non-null ``value`` of a group with the positions ``_after`` + 1 to ``_upto`` that its rows take.

    Equal values are counted before anything is sorted, so a value that fills most of
    the table is one row here.  ``_n`` is the number of non-null values of the group.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counted = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    ordered = counted.orderBy(*[F.col(k).asc_nulls_first() for k in keys], value).checkpoint() \
        .withColumn("_part", F.spark_partition_id())
    by_group = Window.partitionBy(*keys)
    seg = ordered.groupBy(*keys, "_part").agg(F.sum("_c").alias("_in_part")) \
        .withColumn("_before", F.sum("_in_part").over(by_group.orderBy("_part")) - F.col("_in_part")) \
        .withColumn("_n", F.sum("_in_part").over(by_group)) \
        .select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_part").alias("_k_part"), "_before", "_n")
    cond = F.col("_part") == F.col("_k_part")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    inside = Window.partitionBy(*keys, "_part").orderBy(value)
    return ordered.withColumn("_sum", F.sum("_c").over(inside)).join(seg, cond) \
        .withColumn("_upto", F.col("_before") + F.col("_sum")) \
        .select(*keys, value, (F.col("_upto") - F.col("_c")).alias("_after"), "_upto", "_n")


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Per group, the median of non-null ``value`` (mean of the two middle values for even counts)."""
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    middle = value_positions(df, keys, value).filter((F.col("_after") < hi) & (F.col("_upto") >= lo))
    return middle.groupBy(*keys).agg(F.avg(value).alias(out))


def trimmed_mean(df: DataFrame, keys: Sequence[str], value: str, fraction: float) -> DataFrame:
    """Per group: ``n`` non-null values and their mean after dropping floor(fraction * n) at each end.

    ``fraction`` is below one half, so that every group keeps a value.
    """
    cut = F.floor(F.col("_n") * F.lit(fraction))
    kept = F.greatest(F.least("_upto", F.col("_n") - cut) - F.greatest("_after", cut), F.lit(0))
    return value_positions(df, keys, value).withColumn("_kept", kept).groupBy(*keys).agg(
        F.max("_n").cast("bigint").alias("n"),
        (F.sum(F.when(F.col("_kept") > 0, F.col(value) * F.col("_kept"))) / F.sum("_kept")).alias("trimmed_mean"))


def ranks(df: DataFrame, keys: Sequence[str], value: str, descending: bool, tiebreak: str) -> DataFrame:
    """Add ``row_num``, ``rnk`` (competition rank on ``value``), ``dense_rnk`` and ``_n``.

    Nulls of ``value`` sort last and tie with each other.  ``row_num`` breaks
    ties by ``tiebreak`` ascending.
    """
    val = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    pos = positions(df, keys, [val, F.col(tiebreak).asc()]).withColumnRenamed("_pos", "row_num")
    first = pos.groupBy(*keys, value).agg(F.min("row_num").alias("rnk"))
    distinct_vals = df.select(*keys, value).distinct()
    dense = positions(distinct_vals, keys, [val]).select(*keys, value, F.col("_pos").alias("dense_rnk"))
    out = pos
    for extra in (first, dense):
        ex = extra.select(*[F.col(c).alias(f"_j_{c}") for c in [*keys, value]],
                          *[c for c in extra.columns if c not in (*keys, value)])
        cond = F.lit(True)
        for c in [*keys, value]:
            cond = cond & F.col(c).eqNullSafe(F.col(f"_j_{c}"))
        out = out.join(ex, cond).drop(*[f"_j_{c}" for c in [*keys, value]])
    return out


def ntile_of(position: Column, n: Column, buckets: int) -> Column:
    """Bucket 1..buckets of a 1-based position in n rows; bucket sizes differ by at most one, larger first."""
    q = F.floor(n / buckets)
    r = n - q * buckets
    big = r * (q + 1)
    return F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1) \
        .otherwise(r + F.floor((position - big - 1) / q) + 1).cast("int")
