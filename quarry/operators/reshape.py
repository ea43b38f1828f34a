"""Long/wide reshaping, splitting lists into rows and joining rows into lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_table(df: DataFrame, rows: Sequence[str], pivot_col: Column | str,
                values: Sequence[str], measure: Column | None = None,
                names: Sequence[str] | None = None, agg: str = "sum",
                fill=0, extra: Sequence[Column] = ()) -> DataFrame:
    """Long to wide with the pivot values listed explicitly.

    One aggregation pass: for each listed value ``v`` the output column is
    ``agg(measure)`` over rows whose pivot column equals ``v`` (``agg='count'``
    counts rows).  Missing combinations are ``fill``.  ``extra`` aggregations
    (such as a total over all values, listed or not) run in the same pass.
    """
    pc = F.col(pivot_col) if isinstance(pivot_col, str) else pivot_col
    names = list(names or values)
    exprs = []
    for v, name in zip(values, names):
        hit = pc == F.lit(v)
        if agg == "count":
            e = F.count_if(hit)
        elif agg == "count_distinct":
            e = F.count_distinct(F.when(hit, measure))
        else:
            e = getattr(F, agg)(F.when(hit, measure))
        exprs.append(F.coalesce(e, F.lit(fill)).alias(name) if fill is not None else e.alias(name))
    return df.groupBy(*rows).agg(*exprs, *extra)


def unpivot_table(df: DataFrame, ids: Sequence[str], cols: Sequence[str],
                  name: str = "measure", value: str = "value") -> DataFrame:
    """Wide to long; null values are kept as rows."""
    return df.unpivot(list(ids), list(cols), name, value)


def split_to_rows(df: DataFrame, ids: Sequence[str], pieces: Column,
                  position: str = "position", item: str = "item") -> DataFrame:
    """One row per array element with its 1-based position (no shuffle)."""
    return df.select(*ids, F.posexplode(pieces).alias("_pos", item)) \
        .select(*ids, (F.col("_pos") + 1).alias(position), item)


def concat_rows(df: DataFrame, keys: Sequence[str], value: Column, sep: str,
                count_name: str = "row_count", out: str = "joined") -> DataFrame:
    """Per group, the values sorted by code point and joined by ``sep`` (nulls skipped).

    The joined string is the output, so the group's values necessarily meet in
    one row; the row count is computed alongside.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.array_join(F.array_sort(F.collect_list(value)), sep).alias(out))
