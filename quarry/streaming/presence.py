"""Database logins by staff who are not on site, from the live audit trail and the live gate punches.

Both streams arrive late and repeat themselves, so a punch can change what was already
reported.  Every copy of an event is therefore stored as it comes, and the report is kept
by login date: a batch recomputes the dates that its events can change, and no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.text import upper_trim
from quarry.functions.timefn import micros_between
from quarry.operators.asof import asof_join
from quarry.operators.dedup import first_copy
from quarry.sources.files import existing_partitions, partitioned_writer, replace_partitions
from quarry.sources.schemas import ATTENDANCE, AUDIT_LOG
from quarry.streaming.common import landing_stream, start

#: A punch tells for 16 hours where its owner is.
PUNCH_HOLDS_MICROS = 16 * 3_600_000_000
IDS_A_BLOCK = 1_000_000
COPIES = "id bigint, received_at timestamp_ntz, person_id bigint, at timestamp_ntz, what string"
REPORTED = "log_id bigint, actor_id bigint, event_ts timestamp_ntz, reason string, login_date date"


def login_copies(audit: DataFrame) -> DataFrame:
    return audit.select(F.lit("login").alias("source"), F.col("log_id").alias("id"), "received_at", F.col("actor_id").alias("person_id"),
                        F.col("event_ts").alias("at"), upper_trim("action").alias("what"))


def punch_copies(attendance: DataFrame) -> DataFrame:
    return attendance.select(F.lit("punch").alias("source"), F.col("punch_id").alias("id"), "received_at", F.col("staff_id").alias("person_id"),
                             F.col("punch_ts").alias("at"), upper_trim("punch_type").alias("what"))


def offsite_logins(events: DataFrame, punches: DataFrame) -> DataFrame:
    """Logins of ``events`` whose owner's latest punch within 16 hours is an OUT ('left') or missing ('no_punch').

    Both hold one row for each id.  Among punches of one moment the largest id counts.
    """
    logins = events.filter((F.col("what") == "LOGIN") & F.col("person_id").isNotNull()) \
        .select(F.col("id").alias("log_id"), F.col("person_id").alias("actor_id"), F.col("at").alias("event_ts"))
    gates = punches.filter(F.col("what").isin("IN", "OUT")) \
        .select(F.col("person_id").alias("actor_id"), F.col("at").alias("punch_ts"), F.col("id").alias("punch_id"), "what")
    last = asof_join(logins, gates, ["actor_id"], "event_ts", "punch_ts", ["punch_ts", "what"], ["punch_id"], bucket=F.to_date)
    holds = micros_between("punch_ts", "event_ts") <= PUNCH_HOLDS_MICROS
    reason = F.when(~F.coalesce(holds, F.lit(False)), "no_punch").when(F.col("what") == "OUT", "left")
    return last.select("log_id", "actor_id", "event_ts", reason.alias("reason")).filter("reason IS NOT NULL")


def _stored(spark: SparkSession, out: str, source: str, days: DataFrame) -> DataFrame:
    """The copy that counts of each event of ``source`` on one of ``days``.

    All copies of an id stand in one block, so the blocks that hold something for these
    days are read whole: a copy from another day may be the one that counts.
    """
    blocks = spark.read.schema("source string, id_block bigint, day date").parquet(f"{out}/blocks") \
        .filter(F.col("source") == source).join(days, "day", "left_semi").select("id_block").distinct()
    path = f"{out}/copies/source={source}"
    held = existing_partitions(spark, path, "id_block", [r[0] for r in blocks.collect()])
    copies = spark.read.schema(COPIES).parquet(*held) if held else spark.createDataFrame([], COPIES)
    once = first_copy(copies, "id", "received_at")
    return once.join(F.broadcast(days), F.to_date("at") == F.col("day"), "left_semi")


def report_batch(out: str):
    """foreachBatch writer: store the batch's copies, then renew the report of every date they touch.

    Storing a batch twice changes nothing, because copies of one id count once; so a batch
    that is tried again after a failure ends in the same tables.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        copies = batch.withColumn("id_block", F.floor(F.col("id") / IDS_A_BLOCK)).checkpoint()
        if copies.isEmpty():
            return
        # Dates on which an earlier copy of these ids stood can change too.
        earlier = [spark.read.schema(COPIES).parquet(*paths).join(copies.filter(F.col("source") == source).select("id"), "id", "left_semi")
                   .select(F.lit(source).alias("source"), F.to_date("at").alias("day"))
                   for source in ("login", "punch")
                   if (paths := existing_partitions(spark, f"{out}/copies/source={source}", "id_block", [
                       r[0] for r in copies.filter(F.col("source") == source).select("id_block").distinct().collect()]))]
        touched = copies.select("source", F.to_date("at").alias("day"))
        for rows in earlier:
            touched = touched.unionByName(rows)
        # A punch decides about logins of its own day and of the next.
        next_day = touched.filter(F.col("source") == "punch").select(F.date_add("day", 1).alias("day"))
        days = touched.select("day").unionByName(next_day).distinct().checkpoint()

        partitioned_writer(copies, ["source", "id_block"], mode="append").parquet(f"{out}/copies")
        pairs = copies.select("source", "id_block", F.to_date("at").alias("day")).distinct()
        spark.createDataFrame([], pairs.schema).write.mode("ignore").parquet(f"{out}/blocks")
        new = pairs.join(spark.read.schema(pairs.schema).parquet(f"{out}/blocks"), pairs.columns, "left_anti").checkpoint()
        if not new.isEmpty():
            new.repartition(1).write.mode("append").parquet(f"{out}/blocks")

        punch_days = days.unionByName(days.select(F.date_sub("day", 1).alias("day"))).distinct()
        report = offsite_logins(_stored(spark, out, "login", days), _stored(spark, out, "punch", punch_days)) \
            .withColumn("login_date", F.to_date("event_ts")).checkpoint()
        replace_partitions(report, f"{out}/reported", "login_date", days.select(F.col("day").alias("login_date")))
    return write


def start_offsite_logins(spark: SparkSession, audit: str, attendance: str, out: str, checkpoint: str,
                         available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Keep ``{out}/reported`` equal to what both landing folders so far say about off-site logins."""
    copies = login_copies(landing_stream(spark, audit, AUDIT_LOG, files_per_trigger)).unionByName(punch_copies(landing_stream(spark, attendance, ATTENDANCE, files_per_trigger)))
    return start(copies.writeStream.foreachBatch(report_batch(out)), checkpoint, available_now)


def offsite_result(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(REPORTED).parquet(f"{out}/reported").select("log_id", "actor_id", "event_ts", "reason")
