"""Calendar gaps and islands of consecutive days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_date_gaps(daily: DataFrame, keys: Sequence[str], day: str,
                   fills: dict[str, object]) -> DataFrame:
    """Every day from each key's first to last ``day``, missing days filled with ``fills``.

    The per-key day range is exploded from a two-row-per-key aggregate, then
    left-joined back on (keys, day).  Both sides are shuffled on the same keys.
    """
    ranges = daily.groupBy(*keys).agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    calendar = ranges.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias(day))
    filled = calendar.join(daily, [*keys, day], "left")
    for c, v in fills.items():
        filled = filled.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    return filled


def find_islands(days: DataFrame, keys: Sequence[str], day: str,
                 measures: Sequence = ()) -> DataFrame:
    """Maximal runs of consecutive days per key: ``start_date``, ``end_date``, ``days``.

    ``days`` must hold one row per (key, day); it is usually a daily aggregate,
    so each window partition holds at most one row per calendar day.  Days in a
    run share ``day - row_number``.  ``measures`` are extra aggregations per run.
    """
    w = Window.partitionBy(*keys).orderBy(day)
    grouped = days.withColumn("_grp", F.date_sub(F.col(day), F.row_number().over(w)))
    return grouped.groupBy(*keys, "_grp").agg(
        F.min(day).alias("start_date"), F.max(day).alias("end_date"), *measures) \
        .withColumn("days", (F.datediff("end_date", "start_date") + 1).cast("int")) \
        .drop("_grp")
