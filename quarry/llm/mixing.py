"""Mix sources to target weights: blocks of words, dealt to output shards by index.

The words of a source form one stream that is cut into blocks of one length.  A
source's quota of slots is scattered over the output shards, each slot to a shard
drawn at random, so that a shard's counts by source are multinomial while the sums
stay at the quotas.  Slot numbers go through a pseudorandom permutation of the source's
block numbers, pass after pass, so a block is never taken again before all others were,
and the drawn blocks are joined to the documents by block number.

Everything is a DataFrame expression; the texts themselves take no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
GROUPS = 512
SLOTS_A_ROW = 4096
MIXING_STEPS = 24


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeats: int = 3) -> DataFrame:
    """From (source, size): source, source_size and target, one row for each source.

    Sources in code point order, null last, weigh 1, 2, 3, 1, ...  The targets share the
    total size by weight; none exceeds ``max_repeats`` times its source's size, and what
    is above goes to the others by weight.
    """
    rows = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.orderBy(F.col("source").asc_nulls_last())  # one row for each source
    rows = rows.withColumn("weight", (F.row_number().over(everything) - 1) % 3 + 1) \
        .withColumn("most", F.col("source_size") * max_repeats)
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(F.lit(0))
    rows = rows.withColumn("total", F.sum("source_size").over(whole)) \
        .withColumn("others", F.sum("weight").over(whole) - F.sum("weight").over(by_room)) \
        .withColumn("full", F.sum("most").over(by_room) + F.col("most") / F.col("weight") * F.col("others") <= F.col("total"))
    left = F.col("total") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).over(whole)
    share = left / F.sum(F.when(~F.col("full"), F.col("weight"))).over(whole)
    return rows.select("source", "source_size", F.when(F.col("full"), F.col("most").cast("double")).otherwise(
        F.least(share * F.col("weight"), F.col("most"))).alias("target"))


def permuted(index: Column, n: Column, *key: Column) -> Column:
    """A pseudorandom permutation of 0 .. n - 1, for any n.

    In each step an index and its mirror image change places or stay, as a keyed hash of
    the pair says (the "swap or not" shuffle of Hoang, Morris and Rogaway).
    """
    def step(x: Column, k: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(k, *key), n) - x, n)
        return F.when(F.xxhash64(F.greatest(x, other), k, *key).bitwiseAND(F.lit(1)) == 1, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(MIXING_STEPS)), index, step)


def mix_sources(sizes: DataFrame, block_words: int = 256, shard_words: int = 1 << 22, seed: int = 1,
                max_repeats: int = 3) -> DataFrame:
    """Which words of each document the mix takes, and for which output shard.

    ``sizes`` has doc_id, source and size (a number of words; a null counts 0).  Returned
    are its rows with source_size, target and ``takes``, an array of (first_word, n_words,
    shards), where shards lists one output shard for each time the words are taken, at
    most ``max_repeats``.  Documents without words have an empty array.  Small sources
    get shorter blocks, so that rounding to whole blocks stays below about half a
    percent.  The same rows and seed give the same mix; rows that agree in doc_id, source
    and size may trade places.  Nulls in doc_id or source are values like others.
    """
    ensure_checkpoint_dir(sizes.sparkSession)
    sizes = sizes.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"),
                         F.pmod(F.xxhash64("doc_id", "size"), F.lit(GROUPS)).alias("part"))
    # A source's stream goes through its parts in order, so no task holds a whole source.
    inside = Window.partitionBy("source", "part").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    rows = sizes.withColumn("upto", F.sum("size").over(inside)).withColumn("row", F.row_number().over(inside)).checkpoint()
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("offset", F.coalesce(F.sum("words").over(before), F.lit(0))).drop("words")
    sources = source_targets(rows, max_repeats) \
        .withColumn("block", F.greatest(F.lit(1), F.least(F.lit(block_words), F.expr("source_size div 200")))) \
        .withColumn("blocks", F.ceil(F.col("source_size") / F.col("block"))) \
        .withColumn("slots", F.least(F.round(F.col("target") / F.col("block")).cast("long"), F.col("blocks") * max_repeats)) \
        .withColumn("shards", F.greatest(F.lit(1), F.ceil(F.sum("source_size").over(Window.partitionBy(F.lit(0))) / shard_words))) \
        .checkpoint()

    chunks = sources.filter("slots > 0").withColumn("chunk", F.explode(F.expr(f"sequence(0, (slots - 1) div {SLOTS_A_ROW})"))) \
        .repartition(int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source", "chunk")  # a number keeps the few rows apart
    slots = chunks.withColumn("slot", F.explode(F.expr(
        f"sequence(chunk * {SLOTS_A_ROW}, least(slots, (chunk + 1) * {SLOTS_A_ROW}) - 1)")))
    drawn = slots.select(
        "source", permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.col("source"), F.lit(seed)).alias("number"),
        F.pmod(F.xxhash64("slot", "source", F.lit(-seed)), F.col("shards")).alias("shard")) \
        .groupBy("source", "number").agg(F.sort_array(F.collect_list("shard")).alias("shards"))

    placed = rows.join(parts, rows["source"].eqNullSafe(parts["source"]) & (rows["part"] == parts["part"])) \
        .select(rows["*"], (F.col("offset") + F.col("upto") - F.col("size")).alias("start"))
    placed = placed.join(sources, placed["source"].eqNullSafe(sources["source"])) \
        .select(placed["*"], "source_size", "target", "block")
    pieces = placed.withColumn("number", F.explode_outer(F.expr(
        "if(size > 0, sequence(start div block, (start + size - 1) div block), array())")))
    first = F.greatest(F.col("number") * F.col("block"), F.col("start"))
    last = F.least((F.col("number") + 1) * F.col("block"), F.col("start") + F.col("size"))
    take = F.struct((first - F.col("start")).alias("first_word"), (last - first).alias("n_words"), "shards")
    joined = pieces.join(drawn, pieces["source"].eqNullSafe(drawn["source"]) & (pieces["number"] == drawn["number"]), "left") \
        .select(pieces["*"], "shards")
    return joined.groupBy("doc_id", pieces["source"], "part", "row", "size", "source_size", "target") \
        .agg(F.sort_array(F.collect_list(F.when(F.col("shards").isNotNull(), take))).alias("takes")).drop("part", "row")


def words_taken(takes: str = "takes") -> Column:
    return F.aggregate(takes, F.lit(0).cast("long"), lambda total, t: total + t["n_words"] * F.size(t["shards"]))


def mixed_passages(docs: DataFrame, **options: int) -> DataFrame:
    """The texts behind ``mix_sources``: a row of ``docs`` for each passage and each time it is taken.

    ``docs`` has doc_id, source and text, and its other columns stay.  Passages run from
    a word's start to the next passage's, so the blanks between words are kept.
    """
    text = F.coalesce("text", F.lit(""))
    sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    # Rows that share a doc_id, source and size are told apart by their number.
    alike = Window.partitionBy("doc_id", "source", "size")
    takes = mix_sources(sizes, **options).filter(F.size("takes") > 0).withColumn("copy", F.row_number().over(alike.orderBy("takes"))) \
        .select(F.col("doc_id").alias("_doc"), F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("copy").alias("_copy"), "takes")
    numbered = docs.withColumn("_n", word_count("text")).withColumn("_c", F.row_number().over(Window.partitionBy("doc_id", "source", "_n").orderBy("text")))
    joined = numbered.join(takes, F.col("doc_id").eqNullSafe(F.col("_doc")) & F.col("source").eqNullSafe(F.col("_source"))
                           & (F.col("_n") == F.col("_size")) & (F.col("_c") == F.col("_copy")))
    words = F.regexp_extract_all(text, F.lit(rf"({WORD}[\x20\x09-\x0D]*)"))

    def passages(found: Column) -> Column:
        return F.transform("takes", lambda t: F.struct(
            F.array_join(F.slice(found, (t["first_word"] + 1).cast("int"), t["n_words"].cast("int")), "").alias("passage"), t["shards"].alias("shards")))

    # As the one item of an array, a text's words are found once and not again for each passage.
    one = joined.withColumn("_taken", F.explode(F.transform(F.array(words), passages)[0])) \
        .select(*docs.columns, F.col("_taken.passage").alias("_passage"), F.explode("_taken.shards").alias("_shard"))
    return one.withColumn("text", F.col("_passage")).select(*docs.columns)
