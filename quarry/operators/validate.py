"""Rule-based validation with quarantine.

A rule is a pair (code, condition that is true when the row breaks it).  The
failed codes are computed per row as a sorted array, so valid and quarantined
rows come out of the same single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.files import partitioned_writer


def failed_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """Sorted array of the codes whose condition is true (null conditions do not fail)."""
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in sorted(rules)]
    return F.array_compact(F.array(*flags))


def with_rule_check(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``failed_rules`` and ``is_valid`` columns."""
    return df.withColumn("failed_rules", failed_rules(rules)) \
        .withColumn("is_valid", F.size("failed_rules") == 0)


def write_split(checked: DataFrame, clean_path: str, quarantine_path: str,
                data_cols: Sequence[str], partition_by: Sequence[str] = (),
                mode: str = "overwrite") -> None:
    """Write valid rows unchanged to ``clean_path`` and failing rows with their codes to quarantine."""
    clean = checked.filter("is_valid").select(*data_cols)
    bad = checked.filter(~F.col("is_valid")).select(*data_cols, "failed_rules")
    writer = partitioned_writer(clean, partition_by, mode) if partition_by else clean.write.mode(mode)
    writer.parquet(clean_path)
    bad.write.mode(mode).parquet(quarantine_path)
