"""Dangling references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows whose non-null ``child_key`` matches no ``parent_key``.

    A left anti join: Spark broadcasts the parent keys when they are small and
    otherwise shuffles both sides on the key.
    """
    keys = parent.select(F.col(parent_key).alias("_pk")).distinct()
    return child.filter(F.col(child_key).isNotNull()) \
        .join(keys, F.col(child_key) == F.col("_pk"), "left_anti")
