"""Loading the input tables.

Each table is a Parquet dataset ``<root>/<name>.parquet`` (a file or a folder
of files).  ``read_declared`` checks the stored schema against the one a job
declares, so a renamed, dropped or retyped column fails the job up front
instead of silently producing nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarry.sources import schemas


class SchemaMismatch(ValueError):
    """Raised when a stored table lacks a declared column or stores another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``name`` under ``root``; raw tables are checked against their declared schema."""
    declared = schemas.DECLARED.get(name)
    if declared is None:
        return spark.read.parquet(table_path(root, name))
    return read_declared(spark, table_path(root, name), declared)


def read_declared(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Read Parquet at ``path`` and return exactly the declared columns.

    The check uses the file footers only (no data is scanned).  Extra stored
    columns are ignored; a missing column or a different type raises
    ``SchemaMismatch``.
    """
    stored = spark.read.parquet(path)
    stored_types = {f.name: f.dataType for f in stored.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored_types:
            problems.append(f"missing column {field.name}")
        elif stored_types[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    return stored.select(*[field.name for field in declared.fields])
