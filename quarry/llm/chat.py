"""Chat formatting from every participant's point of view, in DataFrame expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CLOSE = "<|end|>\n"
TURNS_A_PART = 512


def escaped(text: Column) -> Column:
    """``text`` without the opening of a marker: ``<|`` becomes ``<\\|``, and with backslashes between, one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _escaped_name(name: Column) -> Column:
    """Also without the end of a marker, so that a name stays inside its own."""
    return F.regexp_replace(escaped(name), r"\|(\\*)>", r"|$1\\>")


def rotate_perspectives(turns: DataFrame, turns_a_part: int = TURNS_A_PART) -> DataFrame:
    """One training text for each conversation and participant.

    ``turns`` has conv_id, turn, role (the speaker) and text.  For each speaker but
    "system" the dialogue is rendered with that speaker as the assistant and everyone else
    as a user under their own name.  ``learned`` lists the [start, end) code points of the
    assistant's words, with the mark that ends each turn, so that only they count in
    training.  Texts and names can't forge a turn: what looks like a marker in them is escaped.

    A very long conversation comes in parts of ``turns_a_part`` turn numbers, so its length
    does not bound what a task must hold.  A later part begins with the last system turn
    before it, which counts in its ``n_turns``.  Repeated rows count once; different rows with one
    turn number go by speaker, then text.  A null speaker is "unknown", a null text is
    empty and a null turn number comes first.  A conversation with system turns only has no
    perspective.
    """
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("speaker"), F.coalesce("text", F.lit("")).alias("text")).distinct() \
        .withColumn("part", F.coalesce(F.floor(F.col("turn") / turns_a_part), F.lit(0)).cast("long"))
    turn = F.struct("turn", "speaker", "text")
    parts = said.withColumn("own", F.lit(True)).unionByName(_prompts(said).withColumn("own", F.lit(False))) \
        .groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("own", turn.alias("turn")))).alias("said")) \
        .withColumn("said", F.transform("said", lambda s: F.struct(s["turn"]["speaker"].alias("speaker"), escaped(s["turn"]["text"]).alias("text"))))
    speakers = said.filter("speaker <> 'system'").select(F.col("conv_id").alias("_conv"), F.col("speaker").alias("perspective")).distinct()
    views = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")

    def head(s: Column) -> Column:
        role = F.when(s["speaker"] == F.col("perspective"), "assistant").when(s["speaker"] == "system", "system") \
            .otherwise(F.concat(F.lit("user name="), _escaped_name(s["speaker"])))
        return F.concat(F.lit("<|"), role, F.lit("|>\n"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("learned"))

    def advance(state: Column, s: Column) -> Column:
        begin = state["at"] + F.length(head(s))
        end = begin + F.length(s["text"]) + len(CLOSE)
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        own = F.when(s["speaker"] == F.col("perspective"), F.concat(state["learned"], span)).otherwise(state["learned"])
        return F.struct(end.alias("at"), own.alias("learned"))

    return views.select(
        "conv_id", "perspective", "part", F.size("said").cast("long").alias("n_turns"),
        F.array_join(F.transform("said", lambda s: F.concat(head(s), s["text"], F.lit(CLOSE))), "").alias("text"),
        F.aggregate("said", start, advance, lambda state: state["learned"]).alias("learned"))


def _prompts(said: DataFrame) -> DataFrame:
    """For each part but a conversation's first, the last system turn before it, as a row of that part."""
    system = F.when(F.col("speaker") == "system", F.struct("turn", "speaker", "text"))
    longer = said.filter("part > 0").select(F.col("conv_id").alias("_conv")).distinct()
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each part
    return said.join(longer, F.col("conv_id").eqNullSafe(F.col("_conv")), "left_semi").groupBy("conv_id", "part").agg(F.max(system).alias("last")) \
        .withColumn("last", F.last("last", ignorenulls=True).over(before)).filter("last IS NOT NULL") \
        .select("conv_id", "last.turn", "last.speaker", "last.text", "part")
