"""What the database itself can tell about its tables: which columns refer to which, and
which tables are still read or written.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from quarry.functions.sqltext import LINE_COMMENT
from quarry.functions.text import lower_trim, upper_trim
from quarry.plans.audit import AUDIT_ONCE_CTE, audit_once
from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import read_table

RAW_TABLES = ("departments", "exchange_rates", "staff", "attendance", "expense_claims", "member_snapshots",
              "member_changes", "audit_log", "query_history")


# ---------------------------------------------------------------- relationships

def _comparable(name: str, kind: str) -> Column:
    """The value as text that is equal for equal values; long texts are represented by a digest."""
    text = F.col(name).cast("string")
    if kind == "number":
        return text
    return F.when(F.octet_length(text) <= 64, F.concat(F.lit("="), text)).otherwise(F.sha2(text.cast("binary"), 256))


def column_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each value of each integer and text column with its number of rows: (table_name, column_name, kind, value, rows)."""
    parts = []
    for table, df in tables.items():
        cells = [F.struct(F.lit(f.name).alias("column_name"), F.lit(kind).alias("kind"), _comparable(f.name, kind).alias("value"))
                 for f in df.schema.fields
                 for kind in ["number" if isinstance(f.dataType, (IntegerType, LongType)) else "text" if isinstance(f.dataType, StringType) else None] if kind]
        if cells:
            parts.append(df.select(F.lit(table).alias("table_name"), F.inline(F.array(*cells))))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked.groupBy("table_name", "column_name", "kind", "value").agg(F.count(F.lit(1)).alias("rows"))


def find_relationships(tables: Mapping[str, DataFrame], min_coverage: float = 0.95) -> DataFrame:
    """Pairs of columns of which the first seems to refer to the second, judged by values alone.

    The second holds no null and no value twice; at least ``min_coverage`` of the first's
    non-null rows hold a value of the second.  All columns are compared at once: their
    values are grouped by value, and each group counts for the pairs of columns that meet in
    it.  A group has at most one entry for each column.
    """
    if not tables:
        raise ValueError("no tables to compare")
    ensure_checkpoint_dir(next(iter(tables.values())).sparkSession)
    values = column_values(tables).checkpoint()
    columns = values.groupBy("table_name", "column_name").agg(
        F.count("value").alias("values"), F.sum(F.when(F.col("value").isNotNull(), F.col("rows"))).alias("filled_rows"),
        (F.max("rows") == 1).alias("once"), F.count_if(F.col("value").isNull()).alias("nulls"))
    parents = columns.filter(F.col("once") & (F.col("nulls") == 0)) \
        .select(F.col("table_name").alias("parent_table"), F.col("column_name").alias("parent_column"), F.col("values").alias("parent_values"))
    held = values.filter("value IS NOT NULL").join(
        F.broadcast(parents.withColumn("is_parent", F.lit(True))),  # one row for each column of the schema at most
        (F.col("table_name") == F.col("parent_table")) & (F.col("column_name") == F.col("parent_column")), "left")
    entry = F.struct("table_name", "column_name", "rows")
    meetings = held.groupBy("kind", "value").agg(
        F.collect_list(entry).alias("children"), F.collect_list(F.when(F.col("is_parent"), F.struct("parent_table", "parent_column"))).alias("parents")) \
        .filter((F.size("parents") > 0) & (F.size("children") > 1))
    pairs = meetings.select("parents", F.inline("children")).select(
        F.col("table_name").alias("child_table"), F.col("column_name").alias("child_column"), "rows", F.inline("parents")) \
        .filter((F.col("child_table") != F.col("parent_table")) | (F.col("child_column") != F.col("parent_column"))) \
        .groupBy("child_table", "child_column", "parent_table", "parent_column") \
        .agg(F.count(F.lit(1)).alias("matched_values"), F.sum("rows").alias("matched_rows"))
    children = columns.select(F.col("table_name").alias("child_table"), F.col("column_name").alias("child_column"),
                              F.col("values").alias("child_values"), "filled_rows")
    return pairs.join(children, ["child_table", "child_column"]).join(parents, ["parent_table", "parent_column"]) \
        .withColumn("row_coverage", F.col("matched_rows") / F.col("filled_rows")).filter(F.col("row_coverage") >= min_coverage) \
        .select("child_table", "child_column", "parent_table", "parent_column", "child_values", "matched_values", "parent_values", "row_coverage")


def schema_relationships(spark: SparkSession, root: str, min_coverage: float = 0.95) -> DataFrame:
    """Likely foreign keys between the raw tables, from their values."""
    return find_relationships({t: read_table(spark, root, t) for t in RAW_TABLES}, min_coverage)


# ---------------------------------------------------------------- usage

TABLE_REFERENCE = r"(?i)\b(DELETE\s+FROM|FROM|JOIN|USING|INTO|UPDATE)\s+([A-Za-z0-9_]+\.[A-Za-z0-9_]+)"
WRITE_WORDS = ("INTO", "UPDATE")
AUDIT_READS, AUDIT_WRITES = ("SELECT", "EXPORT"), ("INSERT", "UPDATE", "DELETE")


def table_references(sql_text: Column) -> Column:
    """Distinct (table_name, is_write) of a statement, comments and quoted literals left out."""
    plain = F.regexp_replace(F.regexp_replace(sql_text, LINE_COMMENT, ""), "'[^']*+'", "")
    words, names = (F.regexp_extract_all(plain, F.lit(TABLE_REFERENCE), F.lit(group)) for group in (1, 2))
    return F.array_distinct(F.zip_with(words, names, lambda word, name: F.struct(
        F.lower(name).alias("table_name"), (F.upper(word).isin(*WRITE_WORDS) | F.upper(word).startswith("DELETE")).alias("is_write"))))


def table_usage_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """How often and how lately each database table was read and written, by the query log and the audit trail."""
    queries = read_table(spark, root, "query_history") \
        .select(F.lit("query").alias("source"), F.col("started_at").alias("at"), F.inline(table_references(F.col("sql_text"))))
    events = audit_once(read_table(spark, root, "audit_log"), ["event_ts", "action", "table_name"]).filter("table_name IS NOT NULL")
    action = upper_trim("action")
    audited = events.filter(action.isin(*AUDIT_READS, *AUDIT_WRITES)).select(
        F.lit("audit").alias("source"), F.col("event_ts").alias("at"), lower_trim("table_name").alias("table_name"), action.isin(*AUDIT_WRITES).alias("is_write"))

    def uses(source: str, write: bool) -> Column:
        return F.count_if((F.col("source") == source) & (F.col("is_write") == write))

    def last(write: bool) -> Column:
        return F.max(F.when(F.col("is_write") == write, F.col("at")))

    return queries.unionByName(audited).groupBy("table_name").agg(
        uses("query", False).alias("query_reads"), uses("query", True).alias("query_writes"), uses("audit", False).alias("audit_reads"),
        uses("audit", True).alias("audit_writes"), last(False).alias("last_read"), last(True).alias("last_write"))


TABLE_USAGE_CATALOGUE_SQL = f"""WITH {AUDIT_ONCE_CTE},
q AS (SELECT query_id, started_at, regexp_replace(regexp_replace(sql_text, '--[^\\n]*', '', 'g'), '''[^'']*''', '', 'g') AS s FROM query_history),
r AS (SELECT query_id, started_at, unnest(regexp_extract_all(s, '\\b(DELETE\\s+FROM|FROM|JOIN|USING|INTO|UPDATE)\\s+[A-Za-z0-9_]+\\.[A-Za-z0-9_]+', 0, 'i')) AS ref FROM q),
u AS (SELECT DISTINCT 'query' AS source, query_id AS id, started_at AS ts, lower(regexp_extract(ref, '[A-Za-z0-9_]+\\.[A-Za-z0-9_]+$')) AS table_name,
             regexp_matches(ref, '^(DELETE|INTO|UPDATE)', 'i') AS w FROM r
      UNION ALL
      SELECT 'audit', log_id, event_ts, lower(trim(table_name, ' \t')), upper(trim(action, ' \t')) IN ('INSERT', 'UPDATE', 'DELETE')
      FROM once WHERE table_name IS NOT NULL AND upper(trim(action, ' \t')) IN ('SELECT', 'EXPORT', 'INSERT', 'UPDATE', 'DELETE'))
SELECT table_name, count(*) FILTER (WHERE source = 'query' AND NOT w) AS query_reads, count(*) FILTER (WHERE source = 'query' AND w) AS query_writes,
       count(*) FILTER (WHERE source = 'audit' AND NOT w) AS audit_reads, count(*) FILTER (WHERE source = 'audit' AND w) AS audit_writes,
       max(ts) FILTER (WHERE NOT w) AS last_read, max(ts) FILTER (WHERE w) AS last_write
FROM u GROUP BY table_name
"""
