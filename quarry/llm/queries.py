"""Ready-made jobs: each reads its table below ``sf_dir`` and applies one operator to all of it."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (alignment, chat, host_rules, infill, language, mixing, personal_data, pieces, repeated_bytes,
                        repeated_words, shingle_join, token_files, vector_dedup)
from quarry.session import work_dir


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def language_model(docs: DataFrame) -> language.LanguageModel:
    """Fitted on the labelled documents outside the held-out third."""
    return language.fit(docs.filter(~_held_out()).select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("label")))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, with the held-out third marked for measuring accuracy."""
    docs = documents(spark, sf_dir)
    found = language.detect_language(docs.select("doc_id", "text"), language_model(docs))
    return found.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the pattern matches, and all spans."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.train_tagger())
    base = F.filter("spans", lambda s: s["base"])

    def of(kind: str, spans: Column) -> Column:
        return F.filter(spans, lambda s: s["kind"] == kind)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    ordered = F.flatten(F.array(*[of(k, F.col("spans")) for k in personal_data.TAGS]))
    counts = [F.size(of(k, base)).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.filter(ordered, lambda s: s["base"])), 256).alias("base_sha256"),
                        listed(ordered).alias("spans"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, beside its source's target."""
    sizes = documents(spark, sf_dir).select("doc_id", "source", mixing.word_count("text").alias("size"))
    return mixing.mix_sources(sizes).select("doc_id", "size", "source_size", "target", mixing.words_taken().alias("taken"), "source")


def document_pieces(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them; ``folder`` defaults to TOKENIZER_DIR."""
    tokenizer = pieces.load_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode_pieces(documents(spark, sf_dir).select("doc_id", "text"), tokenizer, keep_text=False)


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to at least 90 percent."""
    return shingle_join.near_duplicates(documents(spark, sf_dir), width=3, percent=90)


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9; the first of each group is kept."""
    found = vector_dedup.near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text counts of every document and whether the rules for documents and hosts keep it."""
    judged = host_rules.judge_documents(documents(spark, sf_dir).select("doc_id", "source", "text"))
    return judged.select("doc_id", *host_rules.COUNTS, "base_failed", "kept", "host_rate")


def conversation_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every conversation as a training text for each of its participants."""
    return chat.rotate_perspectives(spark.read.parquet(f"{sf_dir}/conversations.parquet"))


def document_repeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the 20-word sequences that stand earlier in the corpus, as counts and a digest."""
    found = repeated_words.remove_repeated_words(documents(spark, sf_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the 50-byte strings that documents before it hold, as counts and a digest."""
    found = repeated_bytes.remove_repeated_bytes(documents(spark, sf_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_infilling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, as its cuts, a digest and a digest of the text restored from it."""
    found = infill.fill_in_middle(documents(spark, sf_dir).select("doc_id", "text"))
    texts = {"output": F.col("output"), "restored": infill.restore(F.col("form"), F.col("output"))}
    return found.select("doc_id", F.col("n_units").alias("n"), "form", F.col("prefix_units").alias("prefix_chars"),
                        F.col("middle_units").alias("middle_chars"), *[F.sha2(t.cast("binary"), 256).alias(f"{n}_sha256") for n, t in texts.items()])


def document_token_files(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Write the token ids of all documents as one ordered table; return each document's place in it and a checksum, read back."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    path = f"{work_dir(spark, 'token_files')}/tokens"
    token_files.write_token_table(documents(spark, sf_dir), path, tokenizer, end_id=2, by_word=True)
    table = token_files.read_token_table(spark, path)
    return token_files.id_checksums(token_files.with_starts(table, table)).select("doc_id", "start", "n_tokens", "ids_crc32")


def document_token_alignment(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer line up on every document, with a digest of the groups."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    models = alignment.load_tokenizers(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    found = alignment.align_tokens(documents(spark, sf_dir), models)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
