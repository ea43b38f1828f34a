"""Snapshot comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_tables(old: DataFrame, new: DataFrame, keys: Sequence[str],
                compare: Sequence[str], keep_unchanged: bool = False) -> DataFrame:
    """Added, removed and changed keys between two snapshots, with the changed columns.

    Keys must be unique on each side.  One full outer join on the keys; the
    comparison is null-safe (two nulls are equal) and exact.  Returns ``keys``,
    ``change_kind`` ('added', 'removed', 'changed', or 'unchanged' when
    ``keep_unchanged``) and ``changed_columns`` in the order of ``compare``.
    """
    o = old.select(*keys, *[F.col(c).alias(f"_o_{c}") for c in compare], F.lit(True).alias("_in_old"))
    n = new.select(*keys, *[F.col(c).alias(f"_n_{c}") for c in compare], F.lit(True).alias("_in_new"))
    joined = o.join(n, list(keys), "full_outer")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}")), F.lit(c)) for c in compare]))
    kind = (F.when(F.col("_in_old").isNull(), "added")
            .when(F.col("_in_new").isNull(), "removed")
            .when(F.size(differing) > 0, "changed")
            .otherwise("unchanged"))
    empty = F.array().cast("array<string>")
    out = joined.select(*keys, kind.alias("change_kind"),
                        F.when(kind == "changed", differing).otherwise(empty).alias("changed_columns"))
    return out if keep_unchanged else out.filter(F.col("change_kind") != "unchanged")
