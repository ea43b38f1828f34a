"""Column profiles: row, null and distinct counts with typed minimum and maximum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _as_text(col, dtype):
    if isinstance(dtype, StringType):
        return col
    return col.cast("string")


def profile_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``row_count``, ``null_count``, ``distinct_count``, ``min_value``, ``max_value``.

    Everything is computed in a single aggregation over the table.  Minimum and
    maximum use the column's own ordering and are then written as text
    (decimals keep their scale, dates ISO, timestamps without trailing zeros,
    which is how Spark casts these types to text).
    """
    cols = list(cols or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count(F.col(c)).alias(f"_n{i}"),
                 F.count_distinct(F.col(c)).alias(f"_d{i}"),
                 F.min(F.col(c)).alias(f"_lo{i}"),
                 F.max(F.col(c)).alias(f"_hi{i}")]
    wide = df.agg(*aggs)
    per_col = [F.struct(F.lit(c).alias("column_name"),
                        F.col("_rows").alias("row_count"),
                        (F.col("_rows") - F.col(f"_n{i}")).alias("null_count"),
                        F.col(f"_d{i}").alias("distinct_count"),
                        _as_text(F.col(f"_lo{i}"), types[c]).alias("min_value"),
                        _as_text(F.col(f"_hi{i}"), types[c]).alias("max_value"))
               for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*per_col)))
