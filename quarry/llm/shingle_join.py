"""Near duplicates by the Jaccard similarity of word shingles, exactly and without all pairs.

The shingles of a document are ordered from rare to frequent.  Two documents that reach
the threshold must share a shingle in short prefixes of that order, and if the prefixes
are longer by k they must share k more.  Each document takes the length that an estimate
of its candidates makes cheapest, so documents of frequent phrases ask for more shared
shingles before they are compared.

Equal sets are one node from the start.  A first pass compares each document with the
least changed one on each shared shingle, which joins most of a large group of near
copies; a second pass compares what is still in different components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.exchange import PACKED, bucket_count, by_bucket, pack
from quarry.llm.text import FOLD, SMALL_BLOCK_BYTES, Words, blocks, mix, utf8, window_hashes
from quarry.operators.components import connected_components
from quarry.session import ensure_checkpoint_dir

CELLS = 1 << 20
LONGEST = 4
#: Shingles that more documents share are compared in blocks, so that pairs stay linear in the rows.
FEW = 128
#: Size of the bitmap that keeps texts out of a shuffle: 8 MB, whatever the input's size.
FILTER_BITS = 1 << 26
ENTRY = np.dtype([("key", "<u8"), ("digest", "<u8"), ("doc", "<i8"), ("size", "<i4"), ("at", "<i4"), ("need", "<i4")])


def shingle_sets(block: pa.RecordBatch, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text with fewer words has its whole sequence as one."""
    data, offsets = utf8(block.column("text"))
    words = Words(data, offsets)
    hashes = Words.hashes(_folded(words))
    all_ = window_hashes(hashes, width)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= width:
            found = np.sort(all_[a:b - width + 1])
            out.append(found[np.append(True, found[1:] != found[:-1])])
        else:
            out.append(window_hashes(hashes[a:b], b - a) if b > a else np.empty(0, np.uint64))
    return out


def _folded(words: Words) -> Words:
    words.data = FOLD[words.data]
    return words


def _least(size: np.ndarray, percent: int) -> np.ndarray:
    """Smallest overlap that a set of this size has with any partner at the threshold."""
    return -(-percent * size // 100)


def _digest(found: np.ndarray) -> int:
    return int(mix(found).sum(dtype=np.uint64)) ^ len(found)


def _summaries(docs: DataFrame, width: int) -> DataFrame:
    """A row for each document, and rows (cell, count) of shingle counts that stand out from the even share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, total = np.zeros(CELLS, dtype=np.int64), 0
        schema = pa.schema([("doc_id", pa.int64()), ("size", pa.int64()), ("digest", pa.int64()), ("cell", pa.int32())])
        for block in blocks(batches, max_bytes=SMALL_BLOCK_BYTES):
            sets = shingle_sets(block, width)
            both = np.concatenate(sets)
            cells += np.bincount((both % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
            total += len(both)
            digests = np.array([_digest(s) for s in sets], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([block.column("doc_id").cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                                              pa.array(digests), pa.nulls(len(sets), pa.int32())], schema=schema)
        mean = total / CELLS
        high = np.flatnonzero(cells > mean + 5 * np.sqrt(mean) + 2)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(high), pa.int64()), pa.array(cells[high]), pa.nulls(len(high), pa.int64()),
                                          pa.array(high.astype(np.int32))], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, size bigint, digest bigint, cell int").checkpoint()


def _prefixes(docs: DataFrame, counts: np.ndarray, width: int, percent: int, buckets: int) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(counts)  # CELLS numbers, whatever the input's size

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for block in blocks(batches, max_bytes=SMALL_BLOCK_BYTES):
            ids, seen, out = block.column("doc_id").to_pylist(), {}, []
            sets = shingle_sets(block, width)
            for doc, found in zip(ids, sets, strict=True):
                digest = _digest(found)
                if doc is not None and len(found) and doc < seen.get(digest, (doc + 1,))[0]:
                    seen[digest] = doc, found  # copies within a block: the first is enough
            for digest, (doc, found) in seen.items():
                n = len(found)
                spare = n - int(_least(np.int64(n), percent))
                if not spare and n * 100 // percent == n:
                    continue  # only an equal set reaches the threshold
                count = sent.value[(found % np.uint64(CELLS)).astype(np.int64)]
                order = np.lexsort((found, count))[:spare + LONGEST]
                cost = np.cumsum(count[order] + 1.0)
                options = [(cost[min(spare + k, n) - 1] * (1 + 20 / k), k) for k in range(1, LONGEST + 1) if spare + k <= n]
                need = min(options)[1]
                row = np.empty(spare + need, dtype=ENTRY)
                row["key"], row["digest"], row["doc"], row["size"] = found[order[:spare + need]], digest, doc, n
                row["at"], row["need"] = np.arange(spare + need), need
                out.append(row)
            yield np.concatenate(out) if out else np.empty(0, ENTRY)

    return docs.select("doc_id", "text").mapInArrow(lambda batches: pack(entries(batches), buckets), PACKED)


def _shared(entries: np.ndarray) -> pa.Table:
    """Entries of shingles that two different sets have in their prefixes; of equal sets the first document."""
    entries = entries[np.lexsort((entries["doc"], entries["digest"], entries["key"]))]
    new_key = np.append(True, entries["key"][1:] != entries["key"][:-1])
    entries = entries[new_key | np.append(True, entries["digest"][1:] != entries["digest"][:-1])]
    _, at, times = np.unique(entries["key"], return_index=True, return_counts=True)
    kept = entries[np.repeat(times > 1, times)]
    return pa.table({"key": np.ascontiguousarray(kept["key"]).view(np.int64),
                     **{c: np.ascontiguousarray(kept[c]) for c in ("doc", "size", "at", "need")}})


def _likely(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` with a doc_id of ``wanted``, and a few others whose ids hash to the same bits."""
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)) + 1
    part, place = F.bitmap_bucket_number(cell), F.bitmap_bit_position(cell)
    bits = wanted.select(part.alias("_part"), place.alias("_place")).repartition("_part") \
        .groupBy("_part").agg(F.bitmap_construct_agg("_place").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return docs.join(F.broadcast(bits), part == F.col("_part")).filter(F.getbit(byte, (place % 8).cast("int")) == 1).select(*docs.columns)


def _verified(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Of the pairs (a, b) those at the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(iter([batch.rename_columns(["a", "b", "text", "other"])]), max_bytes=SMALL_BLOCK_BYTES):
                left = shingle_sets(block, width)
                right = shingle_sets(block.select(["other"]).rename_columns(["text"]), width)
                keep = []
                for x, y in zip(left, right, strict=True):
                    both = np.sort(np.concatenate([x, y]))
                    common = int((both[1:] == both[:-1]).sum())
                    keep.append(100 * common >= percent * (len(x) + len(y) - common))
                yield block.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # The few texts that the bitmap lets through by chance drop out in the joins with the pairs.
    texts = _likely(docs.select("doc_id", "text"), wanted).checkpoint()
    one, two = texts.select(F.col("doc_id").alias("a"), "text"), texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "text", "other").mapInArrow(run, "a bigint, b bigint")


def _incidence(keys: np.ndarray, owner: np.ndarray, universe: np.ndarray, n: int) -> np.ndarray:
    out = np.zeros((n, len(universe)), dtype=np.float32)
    at = np.minimum(np.searchsorted(universe, keys), max(len(universe) - 1, 0))
    there = universe[at] == keys if len(universe) else np.zeros(len(keys), bool)
    out[owner[there], at[there]] = 1
    return out


def _across(percent: int, rows: int = 512):
    """Pairs of one shingle's documents in different components that may still reach the threshold.

    ``keys`` are the shared shingles of each document's prefix.  One of two documents has
    no shingle of its prefix in the rest of the other, so beyond what the prefixes share
    at most the rest of that document can be common.
    """
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        order = np.argsort(table["key"].to_numpy(), kind="stable")
        table = table.take(pa.array(order))
        key, doc, size, rest, reach, need, comp = (table[c].to_numpy() for c in ("key", "doc", "size", "rest", "reach", "need", "component"))
        lists = pa.concat_arrays(table["keys"].chunks)
        flat, ends = lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
        cuts = np.append(np.flatnonzero(np.append(True, key[1:] != key[:-1])), len(key))
        a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
            starts = range(lo, hi, rows)
            for x in starts:
                x_to = min(x + rows, hi)
                x_keys, x_owner = flat[ends[x]:ends[x_to]], np.repeat(np.arange(x_to - x), np.diff(ends[x:x_to + 1]))
                universe = np.unique(x_keys)
                left = _incidence(x_keys, x_owner, universe, x_to - x)
                for y in (s for s in starts if s >= x):
                    y_to = min(y + rows, hi)
                    y_owner = np.repeat(np.arange(y_to - y), np.diff(ends[y:y_to + 1]))
                    common = left @ _incidence(flat[ends[y]:ends[y_to]], y_owner, universe, y_to - y).T
                    most = np.minimum(common + np.maximum(rest[x:x_to, None], rest[None, y:y_to]), np.minimum(reach[x:x_to, None], reach[None, y:y_to]))
                    wanted = percent * (size[x:x_to, None] + size[None, y:y_to])
                    enough = common >= np.minimum(need[x:x_to, None], need[None, y:y_to])
                    i, j = np.nonzero(enough & ((100 + percent) * most >= wanted) & (comp[x:x_to, None] != comp[None, y:y_to]))
                    i, j = doc[x + i], doc[y + j]
                    a.append(np.minimum(i, j)[i != j])
                    b.append(np.maximum(i, j)[i != j])
        both = np.unique(np.stack([np.concatenate(a), np.concatenate(b)]), axis=1)
        return pa.table({"a": both[0], "b": both[1]})
    return run


def _counted(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs in different components that share enough shingles of their prefixes; no shingle may have many documents."""
    def side(name: str, values: str) -> DataFrame:
        return placed.select("key", F.col("doc").alias(name), F.struct("size", "reach", "need", "rest", "component").alias(values))

    size = F.col("x.size") + F.col("y.size")
    near = (F.col("a") < F.col("b")) & (F.col("x.component") != F.col("y.component")) \
        & ((100 + percent) * F.least("x.reach", "y.reach") >= percent * size)
    return side("a", "x").join(side("b", "y"), "key").filter(near).groupBy("a", "b") \
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.least("x.need", "y.need")).alias("need"),
             F.max(F.greatest("x.rest", "y.rest")).alias("rest"), F.min(size).alias("size")) \
        .filter((F.col("n") >= F.col("need")) & ((100 + percent) * (F.col("n") + F.col("rest")) >= percent * F.col("size"))).select("a", "b")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    Documents are linked when their sets of distinct ``width``-word shingles, with A-Z in
    lower case, reach a Jaccard similarity of ``percent`` / 100.  component_id is the
    smallest doc_id that links lead to.  A null or empty text has no shingles and only
    itself.  Rows with the same doc_id are one document with the links of each of them;
    a null doc_id keeps a null component.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    seen = _summaries(docs, width)
    counts = np.zeros(CELLS, dtype=np.int32)
    cells = seen.filter("cell IS NOT NULL").groupBy("cell").agg(F.sum("size").alias("n")).toArrow()
    counts[cells["cell"].to_numpy()] = np.minimum(cells["n"].to_numpy(), 2**31 - 1)
    rows = seen.filter("cell IS NULL").drop("cell")
    firsts = rows.filter("size > 0").groupBy("digest", "size").agg(F.min("doc_id").alias("first"))

    packed = _prefixes(docs, counts, width, percent, bucket_count(spark))
    shared = by_bucket(packed, ENTRY, _shared, "key bigint, doc bigint, size int, at int, need int").checkpoint()
    # No shingle before a document's first shared one is in any other set that could be near,
    # so at most the others can be common.  Where that is too few for any partner, it has none.
    reach = shared.groupBy("doc").agg(F.min("at").alias("skipped"))
    lists = shared.join(reach, "doc").withColumn("reach", F.col("size") - F.col("skipped")) \
        .filter(100 * F.col("reach") >= percent * F.col("size"))
    cleanest = lists.groupBy("key").agg(F.min(F.struct("skipped", "doc", "size", "reach", "need")).alias("m"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    lists = lists.join(cleanest.select("key", "m", "n"), "key").checkpoint()
    # Pairs with too few shared shingles here are left to the second pass, which sees all of them.
    overlap = percent * (F.col("size") + F.col("m.size"))
    pairs = lists.filter((F.col("doc") != F.col("m.doc")) & ((100 + percent) * F.least("reach", "m.reach") >= overlap)) \
        .groupBy(F.least("doc", "m.doc").alias("a"), F.greatest("doc", "m.doc").alias("b")) \
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.least("need", "m.need")).alias("need")).filter("n >= need").select("a", "b").checkpoint()
    links = _verified(pairs, docs, width, percent).checkpoint()

    component = _components(links)
    placed = lists.join(component, F.col("doc") == F.col("node"), "left") \
        .select("key", "n", "doc", "size", "reach", "need", (F.ceil(percent * F.col("size") / 100) - F.col("need")).alias("rest"), F.coalesce("component", "doc").alias("component"))
    mixed = placed.groupBy("key").agg((F.min("component") != F.max("component")).alias("m")).filter("m").select("key")
    placed = placed.join(mixed, "key").checkpoint()
    # A pair that shares a frequent shingle is found there, whatever else it shares.
    many = placed.filter(F.col("n") > FEW)
    own = lists.join(many.select("doc").distinct(), "doc", "left_semi").groupBy("doc").agg(F.collect_list("key").alias("keys"))  # no longer than a prefix
    in_blocks = many.join(own, "doc").withColumn("bucket", F.pmod("key", F.lit(bucket_count(spark)))) \
        .groupBy("bucket").applyInArrow(_across(percent), "a bigint, b bigint")
    left = _counted(placed.filter(F.col("n") <= FEW), percent).unionByName(in_blocks).distinct().join(pairs, ["a", "b"], "left_anti")
    more = _verified(left.checkpoint(), docs, width, percent).checkpoint()
    if not more.isEmpty():
        component = _components(links.unionByName(more))
    return _with_components(rows, firsts, component)


def _components(links: DataFrame) -> DataFrame:
    return connected_components(links).checkpoint()


def _with_components(rows: DataFrame, firsts: DataFrame, component: DataFrame) -> DataFrame:
    own: Column = F.coalesce("component", "first", "doc_id")
    return rows.join(firsts, ["digest", "size"], "left").join(component, F.col("first") == F.col("node"), "left") \
        .select("doc_id", F.col("size").alias("n_shingles"), own.alias("component_id"))
