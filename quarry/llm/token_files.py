"""Token ids in Parquet: one row for each document, written in order, read by column and by range.

Ids are a list column with dictionary pages (for vocabularies) or delta encoding; row groups
and pages have chosen sizes, and page indexes let a reader skip pages by document id.  Each
row also says which part of the corpus it is in and how many ids stand before it there, so
the place of every document in the whole token stream follows from a few sums.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.text import blocks, ragged

TOKEN_SCHEMA = "part int, before long, n_tokens long, ids array<int>"
#: Words that go through the tokenizer together; an encoding takes far more memory than its ids.
WORDS_AT_ONCE = 1 << 12
#: Texts that are encoded together.
TEXT_BYTES = 4 << 20
ENDINGS = ".,;:!?"


def strings(column: pa.Array) -> list[str]:
    """Much faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


def flatten(lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids one after the other, and their number for each list."""
    ids, sizes = array("i"), array("q")
    for x in lists:
        ids.extend(x)
        sizes.append(len(x))
    return np.array(ids, np.int32), np.array(sizes, np.int64)


def encode_texts(fast: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All ids of ``texts`` one after the other, and their number for each text."""
    # Tasks already use all cores; more threads would only wait for each other.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    slices = (texts[at:at + WORDS_AT_ONCE] for at in range(0, len(texts), WORDS_AT_ONCE))
    return flatten(e.ids for part in slices for e in fast.encode_batch_fast(part, add_special_tokens=False))


class WordEncoder:
    """Encodes texts word by word, each word once for as long as its ids are remembered.

    This gives the ids of the whole texts only with a tokenizer that drops white space and
    keeps letters apart from the marks in ENDINGS.  When the remembered words take more than
    ``most_bytes``, all are forgotten.
    """

    def __init__(self, fast: Tokenizer, most_bytes: int = 64 << 20):
        self.fast, self.model, self.most_bytes = fast, fast.model, most_bytes
        # Where preparing a text only lower-cases plain letters, these can go to the model itself.
        self.bare = all(fast.encode(w, add_special_tokens=False).ids == self._tokenize(w) for w in ("I", "the", "Reading", "ZEBRAS"))
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.bytes = 0
        self.ids, self.first = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _tokenize(self, word: str) -> list[int]:
        return [t.id for t in self.model.tokenize(word.lower())]

    def _places(self, words: list[str]) -> np.ndarray:
        """Where the ids of each word begin and end is kept at its place in ``first``."""
        known = self.places
        new = {w for w in words if w not in known}
        bare = [w for w in new if w.isascii() and w.isalpha()] if self.bare else []
        new = bare + list(new.difference(bare))
        if new:
            known.update(zip(new, range(len(known), len(known) + len(new))))
            self.bytes += sum(map(len, new)) + 180 * len(new)
            for ids, sizes in (flatten(map(self._tokenize, bare)), encode_texts(self.fast, new[len(bare):])):
                self.ids = np.concatenate([self.ids, ids])
                self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(sizes)])
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts of ``column`` one after the other, and their number for each text."""
        words = pc.ascii_split_whitespace(pc.fill_null(column, ""))
        each = words.flatten().dictionary_encode()
        whole = strings(each.dictionary)
        stems = [w.rstrip(ENDINGS) for w in whole]
        if self.bytes > self.most_bytes:
            self._forget()
        halves = self._places(stems + [w[len(s):] for w, s in zip(whole, stems, strict=True)]).reshape(2, -1).T.ravel()
        sizes = np.diff(self.first)[halves]
        ids, sizes = self.ids[ragged(self.first[halves], sizes)], sizes.reshape(-1, 2).sum(axis=1)
        word = each.indices.to_numpy()
        counts = sizes[word]
        ends = np.concatenate([[0], np.cumsum(counts)])[words.offsets.to_numpy() - words.offsets[0].as_py()]
        return ids[ragged((np.cumsum(sizes) - sizes)[word], counts)], np.diff(ends)


#: Kept between the tasks of a worker, with the words that they have learned.
_encoders: dict[str, WordEncoder] = {}


def word_encoder(tokenizer: str) -> WordEncoder:
    """The worker's encoder for the JSON of a tokenizer; only the last one stays in memory."""
    if tokenizer not in _encoders:
        _encoders.clear()
        _encoders[tokenizer] = WordEncoder(Tokenizer.from_str(tokenizer))
    return _encoders[tokenizer]


def write_token_table(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = None, key: str = "doc_id",
                      by_word: bool = False, encoding: str = "dictionary", row_group_bytes: int = 32 << 20,
                      page_bytes: int = 256 << 10) -> None:
    """Write the ids of every text of ``docs`` to ``path``, in ascending order of ``key``.

    ``tokenizer`` is the JSON of a ``tokenizers`` model; ``end_id`` is appended to each
    document.  A null text is an empty one, a null key comes first, equal keys follow each
    other in the order of their texts.  ``by_word`` encodes each word once, see WordEncoder.
    ``encoding`` is dictionary or delta.  Only the key and the text are read.
    """
    if encoding not in ("dictionary", "delta"):
        raise ValueError("encoding must be dictionary or delta")
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)  # the vocabulary, whatever the input's size

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_encoder(sent.value)
        part, before = TaskContext.get().partitionId(), 0
        for block in blocks(batches, max_bytes=TEXT_BYTES):
            texts = block.column("text")
            ids, counts = words.encode(texts) if by_word else encode_texts(words.fast, strings(pc.fill_null(texts, "")))
            if end_id is not None:
                ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
            offsets = np.concatenate([[0], np.cumsum(counts)])
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays(
                [block.column(key), pa.array(np.full(len(texts), part, np.int32)), pa.array(before + offsets[:-1]), pa.array(counts), lists],
                names=[key, "part", "before", "n_tokens", "ids"])
            before += int(offsets[-1])

    ordered = docs.select(key, "text").repartitionByRange(key).sortWithinPartitions(key, "text")
    rows = ordered.mapInArrow(encode, f"`{key}` {docs.schema[key].dataType.simpleString()}, {TOKEN_SCHEMA}")
    rows.write.options(**{
        "compression": "zstd", "parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary": str(encoding == "dictionary").lower(),
        "parquet.block.size": row_group_bytes, "parquet.page.size": page_bytes, "parquet.dictionary.page.size": 4 << 20,
    }).parquet(path)


def read_token_table(spark: SparkSession, path: str, key: str = "doc_id", key_type: str = "long") -> DataFrame:
    """The rows of a token table; selected columns and ranges of ``key`` are all that is read."""
    return spark.read.schema(f"`{key}` {key_type}, {TOKEN_SCHEMA}").parquet(path)


def with_starts(tokens: DataFrame, table: DataFrame) -> DataFrame:
    """``tokens``, any rows of the token table ``table``, with ``start``: the ids of all documents before each."""
    parts = table.groupBy("part").agg(F.sum("n_tokens").alias("_ids"))
    # One row for each file of the table, so these go to the tokens and no ids are shuffled.
    earlier = F.sum("_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return tokens.drop("start").join(F.broadcast(parts.select("part", F.coalesce(earlier, F.lit(0)).alias("_earlier"))), "part") \
        .withColumn("start", F.col("_earlier") + F.col("before")).drop("_earlier")


def id_checksums(tokens: DataFrame, key: str = "doc_id") -> DataFrame:
    """``tokens`` without ``ids`` but with ``ids_crc32``: the CRC-32 of each document's ids as little-endian 32-bit numbers."""
    tokens = tokens.select(*[c for c in tokens.columns if c not in ("ids", "ids_crc32")], "ids")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            raw = memoryview(lists.values.to_numpy().astype("<u4").view(np.uint8))
            at = (lists.offsets.to_numpy().astype(np.int64) * 4).tolist()
            sums = pa.array([zlib.crc32(raw[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], sums], names=[*batch.schema.names[:-1], "ids_crc32"])

    schema = tokens.drop("ids").schema.add("ids_crc32", "long")
    return tokens.mapInArrow(check, schema)
