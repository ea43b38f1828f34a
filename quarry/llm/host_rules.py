"""Quality rules for texts, judged by document and by host.

Each text gets simple counts in one pass.  Failures of the softer rules are summed by
host, and each host's failure rate is drawn towards the rate of all hosts by a beta
prior fitted to them, so that a host with few documents is not condemned by one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm.text import Words, blocks, covered, mix, span_hashes, utf8, window_hashes

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL = np.zeros(256, dtype=bool)
SYMBOL[[*b"#*$%&|<>"]] = True


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur twice or more, and which are not the first of their kind."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    twice, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    twice[order], later[order] = same[1:] | same[:-1], same[:-1]
    return twice, later


def _per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[bounds])


def text_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    words = Words(data, offsets)
    salt = mix(np.arange(len(offsets) - 1, dtype=np.uint64))
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[words.starts] += 1
    inside[words.ends] -= 1  # two texts may touch, so an end can be a start
    letters = (np.cumsum(inside[:-1]) > 0) & ((data & 0xC0) != 0x80)

    cuts = np.zeros(len(data) + 1, dtype=bool)
    cuts[1:] = data == 10
    cuts[offsets] = True
    starts = np.flatnonzero(cuts[:-1])
    stops = np.append(starts[1:], len(data))[:len(starts)]
    stops = stops - (data[stops - 1] == 10) if len(stops) else stops
    filled = np.searchsorted(words.starts, stops) > np.searchsorted(words.starts, starts)
    starts, stops = starts[filled], stops[filled]
    owner = np.searchsorted(offsets, starts, side="right") - 1
    _, again = _repeated(span_hashes(data, starts, stops) ^ salt[owner])

    threes, owners = window_hashes(words.hashes(), 3), words.owners()
    repeat = np.zeros(len(owners), dtype=bool)
    if len(threes):
        within = owners[2:] == owners[:-2]
        twice = np.zeros(len(threes), dtype=bool)
        twice[within] = _repeated(threes[within] ^ salt[owners[:-2][within]])[0]
        repeat = covered(twice, 3)
    return {"n_words": words.counts(), "word_chars": _per_text(letters, offsets), "n_symbols": _per_text(SYMBOL[data], offsets),
            "n_dup_lines": np.bincount(owner[again], minlength=len(offsets) - 1), "n_repeat_words": _per_text(repeat, words.first)}


def count_text(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, with the columns of COUNTS added; a null text counts as empty."""
    kept = [c for c in docs.columns if c not in (*COUNTS, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            counts = text_counts(*utf8(block.column("text")))
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in kept), *(pa.array(counts[c].astype(np.int64)) for c in COUNTS)],
                                             names=[*kept, *COUNTS])

    schema = StructType([docs.schema[c] for c in kept])
    for c in COUNTS:
        schema.add(c, "long")
    return docs.select(*kept, "text").mapInArrow(run, schema)


def host_rates(judged: DataFrame) -> DataFrame:
    """From (host, failed): host, documents, failures and ``rate``, the failure rate under the prior.

    The beta prior has the mean and the spread of the hosts' own rates beyond what chance
    explains.  Rows with a null host belong to no host; a null ``failed`` is no failure.
    """
    hosts = judged.filter("host IS NOT NULL").groupBy("host") \
        .agg(F.count(F.lit(1)).alias("documents"), F.count_if("failed").alias("failures"))
    rate, n = F.col("failures") / F.col("documents"), F.col("documents")
    k, docs, failures, squares, inverse = hosts.agg(F.count(F.lit(1)), F.sum("documents"), F.sum("failures"), F.sum(rate * rate * n), F.sum(F.lit(1.0))).first()
    mean = (failures + 0.5) / (docs + 1) if k else 0.5
    spread = squares / docs - (failures / docs) ** 2 - mean * (1 - mean) * inverse / docs if k else 0.0
    weight = min(max(mean * (1 - mean) / spread - 1, 2.0), 1e4) if spread > 0 else 1e4 if k and k > 1 else 2.0
    return hosts.withColumn("rate", (F.col("failures") + mean * weight) / (n + weight))


def judge_documents(docs: DataFrame, host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """``docs`` without its text, with COUNTS, base_failed, host_rate and kept.

    A document fails on its own with fewer than 50 words or when more than half of its
    words lie in repeated three-word runs.  It fails softly when symbols exceed a tenth
    of its words, more than three tenths of its words lie in repeated runs, or words are
    shorter than 2 or longer than 12 characters on average.  Where the host's drawn
    failure rate is above ``max_rate``, its soft failures go too; clean documents of such
    a host stay, and so do those without a host unless they fail on their own.
    """
    n = F.col("n_words")
    counted = count_text(docs).withColumn("base_failed", (n < 50) | (100 * F.col("n_repeat_words") > 50 * n)) \
        .withColumn("_soft", F.col("base_failed") | (10 * F.col("n_symbols") > n) | (10 * F.col("n_repeat_words") > 3 * n)
                    | (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 12 * n)).checkpoint()
    hosts = host_rates(counted.select(F.col(host).alias("host"), F.col("_soft").alias("failed"))).select(F.col("host").alias("_host"), F.col("rate").alias("host_rate"))
    bad = F.coalesce(F.col("host_rate") > max_rate, F.lit(False))
    return counted.join(hosts, F.col(host) == F.col("_host"), "left") \
        .withColumn("kept", ~F.col("base_failed") & ~(bad & F.col("_soft"))).drop("_host", "_soft")
