"""Near-duplicate embeddings: random-hyperplane hashing, exact cosines, connected components.

The signs of a vector against a table's hyperplanes name its bucket.  The number of
planes grows with the input, so that buckets stay small, and the number of tables with
the planes, so that a pair right at the threshold still meets in one of them with the
wanted probability.  Within a bucket all pairs are compared in double precision, each
pair in the first table where it meets, and only counts and local components leave the
task, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.exchange import PACKED, bucket_count, by_bucket, pack
from quarry.llm.text import mix
from quarry.operators.components import connected_components
from quarry.session import ensure_checkpoint_dir

ROWS_AT_ONCE = 1024
BUCKET_ROWS = 256


def table_shape(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """(planes in a table, tables) for about BUCKET_ROWS vectors a bucket and ``recall`` at the threshold."""
    planes = min(24, max(4, round(math.log2(max(rows, 2) / BUCKET_ROWS))))
    together = (1 - math.acos(cosine) / math.pi) ** planes
    return planes, math.ceil(math.log(1 - recall) / math.log(1 - together))


def _hashed(vectors: DataFrame, kind: np.dtype, planes: int, tables: int, buckets: int) -> DataFrame:
    size = kind["vector"].shape[0]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        normals = np.random.default_rng(11).normal(size=(size, planes * tables))
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                lists = part.column("embedding")
                x, widths = np.zeros((len(lists), size)), lists.value_lengths().to_numpy()
                x[np.arange(size) < widths[:, None]] = lists.flatten().to_numpy()
                x /= np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
                x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
                names = (x @ normals > 0).reshape(len(x), tables, planes) @ (1 << np.arange(planes))
                row = np.zeros(len(x), dtype=kind)
                row["id"], row["copies"], row["names"], row["vector"] = part.column("id"), part.column("copies"), names, x
                for t in range(tables):
                    row["table"] = t
                    row["key"] = mix(((names[:, t] * tables + t) * 65537 + widths).astype(np.uint64))
                    yield row.copy()

    return vectors.mapInArrow(lambda batches: pack(records(batches), buckets), PACKED)


def _compare(cosine: float):
    def run(rows: np.ndarray) -> pa.Table:
        rows = rows[np.argsort(rows["key"], kind="stable")]
        cuts = np.append(np.flatnonzero(np.append(True, rows["key"][1:] != rows["key"][:-1])), len(rows))
        ids, links, roots = [], [], []
        for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
            group = rows[lo:hi]
            if hi - lo < 2:
                continue
            group = group[np.argsort(group["id"])]
            n, t = len(group), int(group["table"][0])
            count, root = np.zeros(n, np.int64), np.arange(n)
            for at in range(0, n, ROWS_AT_ONCE):
                near = group["vector"][at:at + ROWS_AT_ONCE] @ group["vector"].T >= cosine
                near[np.arange(len(near)), at + np.arange(len(near))] = False
                for i, j in zip(*np.nonzero(near), strict=True) if near.sum() < n else ():
                    _join(root, at + i, j)
                if near.sum() >= n:
                    for i in np.flatnonzero(near.any(axis=1)):
                        _join_all(root, at + i, np.flatnonzero(near[i]))
                for earlier in range(t):
                    near &= group["names"][at:at + ROWS_AT_ONCE, earlier][:, None] != group["names"][:, earlier]
                count[at:at + ROWS_AT_ONCE] = near @ group["copies"]
            root = np.array([_root(root, i) for i in range(n)])
            keep = (count > 0) | (root != np.arange(n))
            ids.append(group["id"][keep])
            links.append(count[keep])
            roots.append(group["id"][root][keep])
        none = [np.empty(0, np.int64)]
        return pa.table({"id": np.concatenate(ids + none), "links": np.concatenate(links + none), "root": np.concatenate(roots + none)})
    return run


def _root(root: np.ndarray, i: int) -> int:
    while root[i] != i:
        root[i] = root[root[i]]
        i = root[i]
    return int(i)


def _join(root: np.ndarray, i: int, j: int) -> None:
    a, b = _root(root, i), _root(root, j)
    root[max(a, b)] = min(a, b)


def _join_all(root: np.ndarray, i: int, others: np.ndarray) -> None:
    for r in np.unique(root[others]):
        _join(root, i, r)


def near_vectors(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.998) -> DataFrame:
    """vec_id, n_links and component_id of every row of ``vectors`` (vec_id, embedding).

    Vectors whose cosine is at least ``cosine`` are linked; a pair right at the threshold
    is found with probability ``recall``, a closer one more surely, and none below it
    ever.  n_links counts the other rows linked directly and component_id is the smallest
    vec_id that links lead to.  Null, empty and zero vectors and those with a null or
    non-finite component link with nothing, nor do vectors of different lengths.  Equal
    vectors are one node, so copies are never compared with each other.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    x = F.col("embedding")
    good = F.coalesce(F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0), F.lit(False))
    nodes = vectors.filter(good).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")).checkpoint()
    total, size = nodes.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    if not total:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    planes, tables = table_shape(total, cosine, recall)
    kind = np.dtype([("key", "<u8"), ("id", "<i8"), ("copies", "<i8"), ("table", "<i4"), ("names", "<i4", (tables,)), ("vector", "<f8", (size,))])
    packed = _hashed(nodes.filter("id IS NOT NULL"), kind, planes, tables, bucket_count(spark))
    found = by_bucket(packed, kind, _compare(cosine), "id bigint, links bigint, root bigint").checkpoint()
    component = connected_components(found.filter("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    placed = nodes.join(linked, "id", "left").join(component, F.col("id") == F.col("node"), "left") \
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return vectors.join(placed, "embedding", "left") \
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
