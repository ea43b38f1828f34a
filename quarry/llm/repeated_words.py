"""Remove long word sequences that stand earlier in the corpus, exactly, by recompression.

Every text is recompressed (see ``recompress``), so equal sequences hold the same symbols
wherever they stand.  A symbol that no other place has rules out all windows around it;
the rest are named as wholes and compared, which verifies what the symbols suggest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.exchange import ANSWER, KEYED, PACKED, PACKED_ARROW, answered, as_table, bucket_count, by_bucket, keyed, known, pack, shared_keys, with_rows
from quarry.llm.recompress import Symbols, recompress
from quarry.llm.text import Words, blocks, covered, ragged, utf8, window_hashes

ROUNDS = 2
SYMBOL_WORDS = 3
WINDOW = np.dtype([("key", "<u8"), ("row", "<u8"), ("doc", "<i8"), ("at", "<i4")])
LAST = 2**63 - 1
RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])


def _symbols(block: pa.RecordBatch, width: int) -> tuple[Words, np.ndarray, Symbols]:
    """Words, their names, and the symbols of at least SYMBOL_WORDS words that one window can decide."""
    words = Words(*utf8(block.column("text")))
    names = words.hashes()
    s = recompress(names, words.owners(), ROUNDS)
    kept = (np.append(s.start[1:], len(names))[:len(s.start)] - s.start >= SYMBOL_WORDS) & (s.high - s.low <= width)
    return words, names, Symbols(s.name[kept], s.owner[kept], s.start[kept], s.low[kept], s.high[kept])


def _answers(places: np.ndarray, buckets: int) -> pa.Table:
    out = np.empty(len(places), dtype=ANSWER)
    out["row"], out["at"] = places["row"], places["at"]
    return as_table(pack(iter([out]), buckets, "row"))


def _later(buckets: int):
    """Answers to the windows whose words also start earlier."""
    def run(windows: np.ndarray) -> pa.Table:
        windows = windows[np.lexsort((windows["at"], windows["doc"], windows["key"]))]
        new = np.append(True, windows["key"][1:] != windows["key"][:-1])
        first = windows[np.flatnonzero(new)[np.cumsum(new) - 1]]
        return _answers(windows[(windows["doc"] != first["doc"]) | (windows["at"] != first["at"])], buckets)
    return run


def remove_repeated_words(docs: DataFrame, width: int = 20) -> DataFrame:
    """doc_id, n_words, n_removed and the kept words, joined by one blank, as ``text``.

    A word goes when a window of ``width`` words covers it whose sequence also starts
    earlier: in a document with a smaller doc_id, or before it in the same one.  Windows
    are judged on the input, and texts are compared whole.  A null text has no words; a
    null doc_id comes after all others.  Repeated rows leave each other alone.
    """
    buckets = bucket_count(docs.sparkSession)
    rows = with_rows(docs, buckets)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for block in blocks(batches):
            _, _, s = _symbols(block, width)
            yield keyed(s.name, block.column("bucket").to_numpy()[s.owner])

    def windows(block: pa.RecordBatch, shared: np.ndarray) -> pa.Table:
        words, names, s = _symbols(block, width)
        alone = ~known(s.name, shared)
        ruled_out = np.zeros(len(names) + width + 1, dtype=np.int64)
        np.add.at(ruled_out, np.maximum(s.high[alone] - width, 0), 1)
        np.add.at(ruled_out, s.low[alone] + 1, -1)
        keys, owners = window_hashes(names, width), words.owners()
        left = np.flatnonzero((np.cumsum(ruled_out)[:len(keys)] == 0) & (owners[width - 1:] == owners[:len(keys)])) if len(keys) else np.empty(0, np.int64)
        out = np.empty(len(left), dtype=WINDOW)
        out["key"], out["row"] = keys[left], block.column("row").to_numpy()[owners[left]]
        out["doc"] = block.column("doc_id").fill_null(LAST).to_numpy()[owners[left]]
        out["at"] = left - words.first[owners[left]]
        return as_table(pack(iter([out]), buckets))

    def cut(block: pa.RecordBatch, owner: np.ndarray, found: np.ndarray) -> pa.Table:
        words = Words(*utf8(block.column("text")))
        marks = np.zeros(len(words.starts), dtype=bool)
        marks[words.first[owner] + found["at"]] = True
        gone = covered(marks, width)[:len(marks)]
        counts = words.counts()
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
        return pa.Table.from_arrays([block.column("doc_id").cast(pa.int64()), pa.array(counts), pa.array(removed), joined_words(words, ~gone)],
                                          schema=RESULT)

    shared = shared_keys(rows.mapInArrow(lambda batches: pack(places(batches), buckets), PACKED), buckets)
    later = by_bucket(answered(rows, shared, windows, PACKED_ARROW, KEYED), WINDOW, _later(buckets))
    return answered(rows, later, cut, RESULT)


def joined_words(words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's kept words with one blank between them."""
    sizes = (words.ends - words.starts + 1) * kept
    ends = np.concatenate([[0], np.cumsum(sizes)])
    data = np.append(words.data, np.uint8(32))[np.minimum(ragged(words.starts, sizes), len(words.data))]
    data[ends[1:][kept] - 1] = 32
    bounds = ends[words.first]
    raw = data.tobytes()
    return pa.array([raw[a:max(a, b - 1)].decode() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)], pa.string())
