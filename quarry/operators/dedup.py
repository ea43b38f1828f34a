"""Duplicates, latest versions and redelivered copies.

All three reductions are aggregations (``groupBy`` with ``count``, ``max`` or
``min`` of a struct), not windows: Spark combines them map-side before the
shuffle, so a key that holds a third of the rows still ships one partial row
per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def find_duplicates(df: DataFrame, keys: Sequence[str], ids: str | None = None) -> DataFrame:
    """Key values held by more than one row, with their row count.

    Null keys group together.  With ``ids``, the sorted list of that column's
    values for the key is returned as ``<ids>s`` (the list is the output, so it
    grows with the duplicate group by design).
    """
    aggs = [F.count(F.lit(1)).alias("row_count")]
    if ids:
        aggs.append(F.array_sort(F.collect_list(ids)).alias(f"{ids}s"))
    return df.groupBy(*keys).agg(*aggs).filter(F.col("row_count") > 1)


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                payload: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    ``order`` must break all ties (end it with a unique column).  Nulls in an
    order column sort lowest.  Returns ``keys`` plus the order and payload
    columns of the chosen row.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    names = [f"_o{i}" for i in range(len(order_cols))]
    packed = F.struct(*[c.alias(n) for c, n in zip(order_cols, names)],
                      *[F.col(p).alias(p) for p in payload])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    out = [F.col(k) for k in keys]
    out += [F.col(f"_best.{n}").alias(o) for n, o in zip(names, order) if isinstance(o, str)]
    out += [F.col(f"_best.{p}").alias(p) for p in payload if p not in order]
    return best.select(*out)


def first_copy(df: DataFrame, key: str, arrival: str) -> DataFrame:
    """One row per ``key``: the copy with the earliest ``arrival``.

    Used for redelivered events whose copies agree except for the arrival
    time.  The struct minimum keeps the whole earliest row.
    """
    others = [c for c in df.columns if c not in (key, arrival)]
    packed = F.struct(F.col(arrival).alias(arrival), *[F.col(c) for c in others])
    first = df.groupBy(key).agg(F.min(packed).alias("_first"))
    return first.select(key, *[F.col(f"_first.{c}").alias(c) for c in [arrival] + others]) \
        .select(*df.columns)
