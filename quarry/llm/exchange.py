"""Move numpy records between tasks by a key, packed so that one row carries many records.

Records go to buckets by their 64-bit ``key``.  Answers travel back to the texts they are
about by ``row``, a digest of a document's id and text, which also names its bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quarry.llm.text import blocks, ragged

PACKED = "bucket int, packed binary"
PACKED_ARROW = pa.schema([("bucket", pa.int32()), ("packed", pa.binary())])
FLUSH_BYTES = 24 << 20
ANSWER = np.dtype([("row", "<u8"), ("at", "<i4")])
#: A key and the bucket of texts that holds it.
KEYED = np.dtype([("key", "<u8"), ("home", "<u4")])
KEY_BITS = np.uint64(2**48 - 1)


def bucket_count(spark: SparkSession) -> int:
    """The session's shuffle partitions, which users set by the size of their input."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def pack(records: Iterator[np.ndarray], buckets: int, key: str = "key") -> Iterator[pa.RecordBatch]:
    """Rows (bucket, packed) from structured arrays; equal keys always fall in one bucket."""
    held: list[np.ndarray] = []

    def flush() -> pa.RecordBatch:
        all_ = np.concatenate(held)
        held.clear()
        bucket = (all_[key] % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        all_, bucket = all_[order], bucket[order]
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
        ends = np.append(cuts[1:], len(all_))
        # Byte by byte of all records, because equal bytes of neighbours compress well.
        planes = np.ascontiguousarray(all_).view(np.uint8).reshape(len(all_), -1)
        rows = [np.ascontiguousarray(planes[a:b].T).tobytes() for a, b in zip(cuts.tolist(), ends.tolist(), strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(bucket[cuts]), pa.array(rows, pa.binary())], schema=PACKED_ARROW)

    for r in records:
        if len(r):
            held.append(r)
        if sum(h.nbytes for h in held) > FLUSH_BYTES:
            yield flush()
    if held:
        yield flush()


def unpack(column: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    pieces = [np.frombuffer(x.as_buffer(), np.uint8).reshape(kind.itemsize, -1).T for x in column]
    return np.ascontiguousarray(np.concatenate(pieces)).view(kind)[:, 0] if pieces else np.empty(0, kind)


def by_bucket(packed: DataFrame, kind: np.dtype, work: Callable[[np.ndarray], pa.Table], schema: str = PACKED) -> DataFrame:
    """Apply ``work`` to all records of each bucket together."""
    return packed.groupBy("bucket").applyInArrow(lambda table: work(unpack(table["packed"], kind)), schema)


def as_table(batches: Iterator[pa.RecordBatch]) -> pa.Table:
    return pa.Table.from_batches(batches, schema=PACKED_ARROW)


def keyed(keys: np.ndarray, homes: np.ndarray) -> np.ndarray:
    """KEYED records; 48 bits of a key do, as a rare false match only means more to compare."""
    out = np.empty(len(keys), dtype=KEYED)
    out["key"], out["home"] = keys & KEY_BITS, homes
    return out


def shared_keys(packed: DataFrame, buckets: int) -> DataFrame:
    """Of packed KEYED records, those whose key occurs at least twice, sent to the buckets of their texts."""
    def run(places: np.ndarray) -> pa.Table:
        places = places[np.argsort(places["key"])]
        same = np.zeros(len(places) + 1, dtype=bool)
        same[1:-1] = places["key"][1:] == places["key"][:-1]
        return as_table(pack(iter([np.unique(places[same[1:] | same[:-1]])]), buckets, "home"))

    return by_bucket(packed, KEYED, run)


def known(keys: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Which keys are among the sorted ``shared`` ones."""
    keys = keys & KEY_BITS
    if not len(shared):
        return np.zeros(len(keys), dtype=bool)
    return shared[np.minimum(np.searchsorted(shared, keys), len(shared) - 1)] == keys


def with_rows(docs: DataFrame, buckets: int) -> DataFrame:
    """(doc_id, text, row, bucket) of ``docs``; a null text becomes empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.shiftrightunsigned(F.xxhash64("doc_id", text), 1).alias("row")) \
        .withColumn("bucket", F.pmod("row", F.lit(buckets)).cast("int"))


def answered(docs: DataFrame, answers: DataFrame, work: Callable[..., pa.Table],
             schema: pa.Schema, kind: np.dtype = ANSWER) -> DataFrame:
    """Apply ``work`` to blocks of texts together with the answers about them.

    It gets the block, the text (by its place in the block) of each answer, and the
    answers.  ``docs`` comes from with_rows, ``answers`` are packed records of ``kind``.
    Those of kind KEYED are about no single text: it gets the block and all keys, sorted.
    """
    def run(texts: pa.Table, packed: pa.Table) -> pa.Table:
        got = unpack(packed["packed"], kind)
        got = np.sort(got, order="key") if kind == KEYED else got[np.argsort(got["row"])]
        out = []
        for block in blocks(iter(texts.combine_chunks().to_batches())):
            if kind == KEYED:
                out.append(work(block, got["key"]))
                continue
            rows = block.column("row").to_numpy().astype(np.uint64)
            low, high = np.searchsorted(got["row"], rows), np.searchsorted(got["row"], rows, side="right")
            out.append(work(block, np.repeat(np.arange(len(rows)), high - low), got[ragged(low, high - low)]))
        return pa.concat_tables(out) if out else schema.empty_table()

    return docs.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInArrow(run, from_arrow_schema(schema))
