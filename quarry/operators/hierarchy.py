"""Trees and chains over (id, parent) rows.

Both operators iterate one level per step with joins; each level is cut from
the lineage with a reliable ``checkpoint()`` so a deep tree does not grow an
ever-longer plan, and a lost executor recomputes one level, not all of them.
The loop runs on the driver but only counts rows; the data stays distributed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def expand_hierarchy(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Every node reachable from a root (null parent): ``node, root, depth, path, path_ids``.

    ``path`` is the ids from the root down to the node joined by '/'.  Nodes
    whose parent chain ends at a missing id or runs into a cycle are never
    reached from a root and so are absent.  Ids should be unique; a repeated id is walked
    under each of its parents, but never below itself.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    edges = nodes.filter(F.col(parent_col).isNotNull()).select(
        F.col(id_col).alias("_child"), F.col(parent_col).alias("_parent")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    level = nodes.filter(F.col(parent_col).isNull()).select(
        F.col(id_col).alias("node"), F.col(id_col).alias("root"), F.lit(0).alias("depth"),
        F.array(F.col(id_col)).alias("path_ids")).checkpoint()
    levels = [level]
    depth = 0
    while True:
        depth += 1
        nxt = level.join(edges, level["node"] == edges["_parent"]).filter(~F.array_contains("path_ids", F.col("_child"))).select(
            F.col("_child").alias("node"), "root", F.lit(depth).alias("depth"),
            F.concat("path_ids", F.array("_child")).alias("path_ids")).checkpoint()
        if nxt.isEmpty():
            break
        levels.append(nxt)
        level = nxt
    edges.unpersist()
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.withColumn("path", F.array_join(F.transform("path_ids", lambda x: x.cast("string")), "/"))


def ancestors(nodes: DataFrame, id_col: str, parent_col: str, starts: DataFrame,
              start_col: str) -> DataFrame:
    """The chain above each start id: ``start, ancestor, levels`` (1 = parent).

    Walking stops at a null parent, at a parent id that is not a node, or when
    an id repeats (a cycle), so every chain is finite.  Only the given starts
    are walked, so the work is proportional to the starts times their depth.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    ids = nodes.select(F.col(id_col).alias("_pid")).distinct()
    up = nodes.filter(F.col(parent_col).isNotNull()).select(
        F.col(id_col).alias("_node"), F.col(parent_col).alias("_up")) \
        .join(ids, F.col("_up") == F.col("_pid"), "left_semi") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    frontier = starts.select(F.col(start_col).alias("start")).distinct().select(
        "start", F.col("start").alias("current"), F.lit(0).alias("levels"),
        F.array("start").alias("_seen")).checkpoint()
    found = []
    step = 0
    while True:
        step += 1
        nxt = frontier.join(up, frontier["current"] == up["_node"]).select(
            "start", F.col("_up").alias("current"), F.lit(step).alias("levels"), "_seen") \
            .filter(~F.array_contains("_seen", F.col("current"))) \
            .withColumn("_seen", F.concat("_seen", F.array("current"))).checkpoint()
        if nxt.isEmpty():
            break
        found.append(nxt.select("start", F.col("current").alias("ancestor"), "levels"))
        frontier = nxt
    up.unpersist()
    if not found:
        return starts.sparkSession.createDataFrame([], "start bigint, ancestor bigint, levels int")
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out
