"""Writers for partitioned output tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter


def partitioned_writer(df: DataFrame, cols: Sequence[str], mode: str = "overwrite",
                       dynamic: bool = True) -> DataFrameWriter:
    """Writer for a table partitioned by ``cols``.

    Rows are first rebalanced on the partition columns (the REBALANCE hint,
    planned by adaptive execution), so each partition value is written by one
    task or, when it is very large, split over a few: the table gets a few
    well-sized files per partition instead of one file per task and value.
    With ``dynamic`` an overwrite replaces only the partition values present
    in ``df``.
    """
    w = df.hint("rebalance", *cols).write.mode(mode)
    if dynamic and mode == "overwrite":
        w = w.option("partitionOverwriteMode", "dynamic")
    return w.partitionBy(*cols)


def existing_partitions(spark, base: str, col: str, values) -> list[str]:
    """Paths ``<base>/<col>=<value>`` that exist, checked with the table's file system.

    Reading these paths directly (with ``basePath``) touches only the named
    partitions; a filter on the whole table would first list every partition.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    paths = [f"{base.rstrip('/')}/{col}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for v in values]
    out = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        if hp.getFileSystem(conf).exists(hp):
            out.append(p)
    return out


def replace_partitions(rows: DataFrame, path: str, col: str, loaded: DataFrame) -> None:
    """Write ``rows`` partitioned by ``col``, replacing the partition of every value in ``loaded``.

    A dynamic overwrite leaves a partition alone when the new rows hold nothing for it, so a
    value that was loaded but has no rows here gets its old partition overwritten with an
    empty one.  ``rows`` and ``loaded`` are read twice; checkpoint what is costly.
    """
    partitioned_writer(rows, [col]).parquet(path)
    spark = rows.sparkSession
    without = loaded.select(col).distinct().exceptAll(rows.select(col).distinct())
    for part in existing_partitions(spark, path, col, [r[0] for r in without.collect()]):
        spark.createDataFrame([], rows.drop(col).schema).write.mode("overwrite").parquet(part)
