"""Streaming jobs over the audit trail landing folder.

Redelivered copies of an event share its log_id, and later copies are dropped,
however late they arrive.  ``start_dedup`` keeps every log_id it has seen in the
state store (RocksDB, so the state can exceed memory); the other jobs look the
ids up among the events that they have stored.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.text import lower_trim, upper_trim
from quarry.functions.timefn import as_instant, as_wall_clock, micros_between
from quarry.operators.dedup import first_copy
from quarry.plans.audit import AUDIT_CLEAN_SCHEMA, INGEST_COLUMNS, normalise_audit, read_audit_table
from quarry.sources.files import existing_partitions, partitioned_writer
from quarry.sources.schemas import AUDIT_LOG
from quarry.streaming.common import landing_stream, overwrite_table, start

SESSION_GAP_MICROS = 30 * 60_000_000
ALLOWED_DELAY = timedelta(hours=2)
ALLOWED_DELAY_MICROS = ALLOWED_DELAY // timedelta(microseconds=1)


def _audit(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    return landing_stream(spark, source, AUDIT_LOG, files_per_trigger)


def start_dedup(spark: SparkSession, source: str, out: str, checkpoint: str,
                available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Append every audit event once to a Parquet table (exactly once across restarts)."""
    s = _audit(spark, source, files_per_trigger).dropDuplicates(["log_id"]) \
        .select("log_id", "event_ts", "actor_id", "action", "table_name")
    return start(s.writeStream.format("parquet").option("path", out).outputMode("append"),
                 checkpoint, available_now)


def hourly_counts(events: DataFrame) -> DataFrame:
    return events.groupBy(F.window("event_ts", "1 hour").alias("w"), upper_trim("action").alias("action")) \
        .agg(F.count(F.lit(1)).alias("event_count")) \
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "action", "event_count")


def sliding_counts(events: DataFrame) -> DataFrame:
    """Events and distinct actors of the four one-hour windows that hold each quarter of an hour.

    An actor's quarters are taken in order, and each counts them only in the windows that
    their previous quarter did not reach, so no set of actors is built for a window.
    """
    quarters = events.groupBy("actor_id", F.window("event_ts", "15 minutes")["start"].alias("quarter")).agg(F.count(F.lit(1)).alias("n"))
    previous = F.lag("quarter").over(Window.partitionBy("actor_id").orderBy("quarter"))
    steps = quarters.withColumn("since", F.timestamp_diff("MINUTE", previous, F.col("quarter"))) \
        .withColumn("back", F.explode(F.array(*[F.lit(m) for m in (0, 15, 30, 45)])))
    is_new = F.col("actor_id").isNotNull() & (F.col("since").isNull() | (F.col("back") < F.col("since")))
    return steps.groupBy(F.timestamp_add("MINUTE", -F.col("back"), F.col("quarter")).alias("window_start")) \
        .agg(F.sum("n").alias("event_count"), F.count_if(is_new).alias("actor_count")) \
        .select("window_start", F.timestamp_add("HOUR", F.lit(1), F.col("window_start")).alias("window_end"), "event_count", "actor_count")


def sessions(events: DataFrame) -> DataFrame:
    """Per-actor sessions: a gap of more than 30 minutes starts a new one, one of exactly 30 minutes does not."""
    by_time = Window.partitionBy("actor_id").orderBy("event_ts")
    gap = micros_between(F.lag("event_ts").over(by_time), "event_ts")
    return events.filter("actor_id IS NOT NULL AND event_ts IS NOT NULL") \
        .select("actor_id", "event_ts", lower_trim("table_name").alias("table_name"), (gap > SESSION_GAP_MICROS).cast("int").alias("starts")) \
        .withColumn("session", F.coalesce(F.sum("starts").over(by_time), F.lit(0))) \
        .groupBy("actor_id", "session").agg(
            F.min("event_ts").alias("session_start"), F.max("event_ts").alias("last_event_ts"),
            F.count(F.lit(1)).alias("event_count"), F.count_distinct("table_name").alias("table_count")) \
        .drop("session")


def distinct_events_batch(out: str, seen: str, columns: list[str], result: Callable[[DataFrame], DataFrame]):
    """foreachBatch writer: ``out`` becomes ``result`` of all events so far, each log_id once.

    ``seen`` keeps the events that each batch was the first to bring.  A batch tried again
    after a failure looks at earlier batches only and replaces what its first try has written.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        once = first_copy(batch.select("log_id", "received_at", *columns), "log_id", "received_at").drop("received_at")
        earlier = existing_partitions(spark, seen, "batch", range(batch_id))
        if earlier:
            once = once.join(spark.read.schema("log_id bigint").parquet(*earlier), "log_id", "left_anti")
        once.write.mode("overwrite").parquet(f"{seen}/batch={batch_id}")
        events = spark.read.schema(once.schema).parquet(*earlier, f"{seen}/batch={batch_id}")
        overwrite_table(out)(result(events), batch_id)
    return write


def _start_result(spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool, files_per_trigger: int,
                  columns: list[str], result: Callable[[DataFrame], DataFrame]) -> StreamingQuery:
    # The events seen belong to the checkpoint: a stream that starts afresh has seen none.
    write = distinct_events_batch(out, f"{checkpoint}/seen", columns, result)
    return start(_audit(spark, source, files_per_trigger).writeStream.foreachBatch(write), checkpoint, available_now)


def start_hourly_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                        available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Distinct events per hour of event time and action; late events still count."""
    return _start_result(spark, source, out, checkpoint, available_now, files_per_trigger, ["event_ts", "action"], hourly_counts)


def start_sliding_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                         available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """One-hour windows every 15 minutes: distinct events and distinct actors."""
    return _start_result(spark, source, out, checkpoint, available_now, files_per_trigger, ["event_ts", "actor_id"], sliding_counts)


def start_sessions(spark: SparkSession, source: str, out: str, checkpoint: str,
                   available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Per-actor sessions over distinct events, late ones included."""
    return _start_result(spark, source, out, checkpoint, available_now, files_per_trigger, ["event_ts", "actor_id", "table_name"], sessions)


def late_events_batch(out: str):
    """foreachBatch writer: each log_id once (its earliest copy), flagged late or on time.

    All events go to ``{out}/events`` by block of log_ids; the late ones also go to the
    side table ``{out}/late``.  Rows whose log_id is stored already are skipped, whatever
    event time they claim, so each log_id counts once and a replayed batch adds nothing.
    Then the hours that this batch closes are counted.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        once = first_copy(batch.select("log_id", "received_at", "event_ts"), "log_id", "received_at").select(
            "log_id", "event_ts", "received_at", F.floor(F.col("log_id") / IDS_A_BLOCK).alias("id_block"),
            (micros_between("event_ts", "received_at") > ALLOWED_DELAY_MICROS).alias("is_late")).checkpoint()
        blocks = [r[0] for r in once.select("id_block").distinct().collect()]
        if not blocks:
            return
        fresh = _not_stored(spark, once, f"{out}/events", blocks, "id_block").checkpoint()
        late = _not_stored(spark, fresh.filter("is_late"), f"{out}/late", blocks, "id_block")
        partitioned_writer(late, ["id_block"], mode="append").parquet(f"{out}/late")
        partitioned_writer(fresh, ["id_block"], mode="append").parquet(f"{out}/events")
        _write_closed_hours(once, out)
    return write


def _write_closed_hours(batch: DataFrame, out: str) -> None:
    """Append to ``{out}/hourly`` the on-time count of each hour that no on-time event can still reach.

    ``batch`` is stored already.  Files land in the order of received_at, so what follows was
    received no earlier, and is late for every hour that ended two hours before.  An hour is
    written once; one whose first event comes late is written then, with a count of 0.
    """
    spark, path = batch.sparkSession, f"{out}/hourly"
    spark.createDataFrame([], HOURLY_SCHEMA).write.mode("ignore").parquet(path)
    written = spark.read.schema(HOURLY_SCHEMA).parquet(path).select("window_start")
    received = batch.agg(F.max("received_at")).first()[0]
    if received is None:
        return
    hours = _stored_events(spark, out).filter(F.col("event_ts") < _hour_of(received - ALLOWED_DELAY))
    last = written.agg(F.max("window_start")).first()[0]
    if last is not None:
        # Hours up to the last one written are settled, but for those that have their first event in this batch.
        first = batch.select(F.expr(EVENT_HOUR)).join(written, "window_start", "left_anti").agg(F.min("window_start")).first()[0]
        since = last + timedelta(hours=1)
        hours = hours.filter(F.col("event_ts") >= _hour_of(since if first is None else min(first, since)))
    # One file, so that the hours of a batch appear together or not at all.
    hours.groupBy(F.expr(EVENT_HOUR)).agg(F.count_if(~F.col("is_late")).alias("on_time_count")) \
        .join(written, "window_start", "left_anti").repartition(1).write.mode("append").parquet(path)


def _hour_of(moment: datetime) -> Column:
    return F.lit(moment.strftime("%Y-%m-%d %H:00:00")).cast("timestamp_ntz")


def start_late_drop(spark: SparkSession, source: str, out: str, checkpoint: str,
                    available_now: bool = True, files_per_trigger: int = 1) -> list[StreamingQuery]:
    """Count on-time events by hour, each hour once it is final, with late events in a side table.

    Each event is stored once by its earliest copy, and is late when that copy arrived more
    than two hours after it happened.  Nothing is kept in streaming state: an hour's count is
    taken from the stored events when no on-time event can still reach it.
    """
    return [start(_audit(spark, source, files_per_trigger).writeStream.foreachBatch(late_events_batch(out)), f"{checkpoint}/events", available_now)]


IDS_A_BLOCK = 1_000_000
EVENTS_SCHEMA = "log_id bigint, event_ts timestamp_ntz, received_at timestamp_ntz, is_late boolean, id_block bigint"
HOURLY_SCHEMA = "window_start timestamp_ntz, on_time_count bigint"
EVENT_HOUR = "CAST(date_trunc('hour', event_ts) AS timestamp_ntz) AS window_start"


def _stored_events(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(EVENTS_SCHEMA).parquet(f"{out}/events")


def late_drop_result(spark: SparkSession, out: str) -> DataFrame:
    """On-time and late events of each hour so far, open hours included, every log_id counted once."""
    return _stored_events(spark, out).groupBy(F.expr(EVENT_HOUR)) \
        .agg(F.count_if(~F.col("is_late")).alias("on_time_count"), F.count_if("is_late").alias("late_count"))


def _stored_ids(spark: SparkSession, path: str, values: list, part: str = "event_date") -> DataFrame | None:
    """log_ids already stored at ``path`` in the given partitions, or None when there are none.

    Only the batch's own partition folders are read, so the cost does not grow
    with the number of partitions the table has accumulated.
    """
    paths = existing_partitions(spark, path, part, values)
    if not paths:
        return None
    return spark.read.schema(f"log_id bigint, {part} string").option("basePath", path).parquet(*paths) \
        .select("log_id")


def _not_stored(spark: SparkSession, rows: DataFrame, path: str, values: list,
                part: str = "event_date") -> DataFrame:
    ids = _stored_ids(spark, path, values, part)
    return rows if ids is None else rows.join(ids, "log_id", "left_anti")


def ingest_batch(out: str):
    """foreachBatch writer that appends each log_id once to the clean, date-partitioned table.

    ``{out}/ids`` keeps the ids of earlier batches by block, so that a later copy is
    recognised whatever event date it claims.  A batch first notes its own ids there; tried
    again after a failure, it looks past these notes and skips what its first try has
    written, by reading the ids already stored under its event dates.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ids = f"{out}/ids"
        once = first_copy(batch, "log_id", "received_at").withColumn("id_block", F.floor(F.col("log_id") / IDS_A_BLOCK)).checkpoint()
        blocks = existing_partitions(spark, ids, "id_block", [r[0] for r in once.select("id_block").distinct().collect()])
        if blocks:
            earlier = spark.read.schema("log_id bigint, batch bigint").parquet(*blocks).filter(F.col("batch") != batch_id)
            once = once.join(earlier, "log_id", "left_anti")
        clean = normalise_audit(once).checkpoint()
        dates = [r[0] for r in clean.select("event_date").distinct().collect()]
        if not dates:
            return
        noted = clean.select("log_id", F.lit(batch_id).cast("bigint").alias("batch"), F.floor(F.col("log_id") / IDS_A_BLOCK).alias("id_block"))
        partitioned_writer(noted, ["id_block"], mode="append").parquet(ids)
        bad = _not_stored(spark, clean.filter(~F.col("detail_valid")), f"{out}/quarantine", dates)
        partitioned_writer(bad.select(*INGEST_COLUMNS, "detail"), ["event_date"], mode="append").parquet(f"{out}/quarantine")
        fresh = _not_stored(spark, clean, f"{out}/audit", dates)
        partitioned_writer(fresh.select(*INGEST_COLUMNS), ["event_date"], mode="append").parquet(f"{out}/audit")
    return write


def start_ingest(spark: SparkSession, source: str, out: str, checkpoint: str,
                 available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Continuously ingest the trail into ``{out}/audit`` (clean) and ``{out}/quarantine``."""
    return start(_audit(spark, source, files_per_trigger).writeStream.foreachBatch(ingest_batch(out)), checkpoint, available_now)


def ingest_result(spark: SparkSession, out: str) -> DataFrame:
    return read_audit_table(spark, f"{out}/audit")
