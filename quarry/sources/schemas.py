"""Declared schemas of the raw tables the jobs ingest.

Streams and text formats cannot infer types reliably, and a batch job should
fail when an upstream extract changes shape, so every raw table has its
schema written down here.
"""

from pyspark.sql.types import (DateType, DecimalType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


DEPARTMENTS = _schema(
    ("dept_id", IntegerType()), ("dept_code", StringType()), ("dept_name", StringType()),
    ("parent_dept_id", IntegerType()), ("cost_center", StringType()),
    ("opened_on", DateType()), ("closed_on", DateType()))

EXCHANGE_RATES = _schema(
    ("currency", StringType()), ("rate_date", DateType()), ("units_per_usd", DoubleType()),
    ("published_at", TimestampNTZType()))

STAFF = _schema(
    ("staff_id", LongType()), ("emp_no", StringType()), ("full_name", StringType()),
    ("email", StringType()), ("phone", StringType()), ("dept_id", IntegerType()),
    ("manager_id", LongType()), ("job_title", StringType()), ("hire_date", DateType()),
    ("leave_date", DateType()), ("monthly_salary", DecimalType(12, 2)),
    ("skills", StringType()), ("updated_at", TimestampNTZType()))

ATTENDANCE = _schema(
    ("punch_id", LongType()), ("staff_id", LongType()), ("punch_ts", TimestampNTZType()),
    ("punch_type", StringType()), ("device_id", StringType()),
    ("received_at", TimestampNTZType()))

EXPENSE_CLAIMS = _schema(
    ("claim_id", LongType()), ("staff_id", LongType()), ("claim_date", DateType()),
    ("category", StringType()), ("amount", DecimalType(14, 2)), ("currency", StringType()),
    ("status", StringType()), ("approver_id", LongType()), ("memo", StringType()),
    ("submitted_at", TimestampNTZType()))

MEMBER_SNAPSHOTS = _schema(
    ("snapshot_date", DateType()), ("member_id", LongType()), ("member_name", StringType()),
    ("email", StringType()), ("phone", StringType()), ("city", StringType()),
    ("tier", StringType()), ("points", LongType()), ("status", StringType()),
    ("updated_at", TimestampNTZType()))

MEMBER_CHANGES = _schema(
    ("change_id", LongType()), ("member_id", LongType()), ("seq", LongType()),
    ("op", StringType()), ("changed_at", TimestampNTZType()),
    ("ingested_at", TimestampNTZType()), ("member_name", StringType()),
    ("email", StringType()), ("phone", StringType()), ("city", StringType()),
    ("tier", StringType()), ("points", LongType()), ("status", StringType()))

AUDIT_LOG = _schema(
    ("log_id", LongType()), ("event_ts", TimestampNTZType()),
    ("received_at", TimestampNTZType()), ("actor_id", LongType()), ("action", StringType()),
    ("table_name", StringType()), ("row_key", StringType()), ("client_host", StringType()),
    ("duration_ms", LongType()), ("detail", StringType()))

QUERY_HISTORY = _schema(
    ("query_id", LongType()), ("started_at", TimestampNTZType()),
    ("ended_at", TimestampNTZType()), ("user_name", StringType()),
    ("database_name", StringType()), ("sql_text", StringType()), ("status", StringType()),
    ("error_code", StringType()), ("rows_returned", LongType()),
    ("bytes_scanned", LongType()), ("elapsed_ms", LongType()))

ORDERS = _schema(
    ("o_orderkey", LongType()), ("o_custkey", LongType()), ("o_orderstatus", StringType()),
    ("o_totalprice", DoubleType()), ("o_orderdate", TimestampNTZType()),
    ("o_orderpriority", StringType()))

DECLARED = {
    "departments": DEPARTMENTS,
    "exchange_rates": EXCHANGE_RATES,
    "staff": STAFF,
    "attendance": ATTENDANCE,
    "expense_claims": EXPENSE_CLAIMS,
    "member_snapshots": MEMBER_SNAPSHOTS,
    "member_changes": MEMBER_CHANGES,
    "audit_log": AUDIT_LOG,
    "query_history": QUERY_HISTORY,
    "orders": ORDERS,
}
