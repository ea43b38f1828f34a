"""From raw documents to token ids: a training corpus in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written as
Parquet and read again as the next one's ``docs``.  All but the last keep the columns
doc_id, text, lang, source and n_chars.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import language, mixing, personal_data, pieces, queries, shingle_join
from quarry.session import ensure_checkpoint_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the model knows, with ``lang`` as predicted."""
    found = language.detect_language(docs.select(*COLUMNS), queries.language_model(docs))
    return found.filter("accepted").withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that agrees in 80 percent of its five-word shingles; repeated rows go too.

    Rows are told apart by a hash of all their columns, so a missing doc_id or one that several
    texts share loses none of them.  A group keeps its smallest doc_id, and of equal ones the smallest hash.
    """
    rows = docs.select(*COLUMNS, F.xxhash64(*COLUMNS, *[F.col(c).isNull() for c in COLUMNS]).alias("row_key"))
    groups = shingle_join.near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "text")) \
        .select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = rows.select("row_key", "doc_id").distinct().join(groups, "row_key") \
        .groupBy("component_id").agg(F.min(order).alias("first")).select("first.row_key")
    # Equal rows already lie together after the join, so dropping them moves no text again.
    return rows.join(first, "row_key", "left_semi").dropDuplicates(["row_key"]).select(*COLUMNS)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    found = personal_data.find_personal_data(docs.select(*COLUMNS), personal_data.train_tagger())
    return found.withColumn("text", F.col("redacted")).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The passages that the mix takes, once for each time it takes them, under their document's id."""
    return mixing.mixed_passages(docs.select(*COLUMNS)).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each passage."""
    tokenizer = pieces.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode_pieces(docs.select("doc_id", "source", "lang", "text"), tokenizer, keep_text=False)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; the stages' tables stay beside the checkpoints."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
