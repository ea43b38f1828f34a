"""Remove byte strings that other documents hold too, exactly, with suffix arrays.

Each string is known by the 16-byte piece with the least hash in it, which equal strings have
in common.  Pieces that stand in one place only rule out their strings; what is left goes to
shards by these pieces, so equal strings meet.  A shard sorts its texts into suffix arrays,
shared prefixes of at least the wanted length show equal strings, and where a shard needs
several arrays they are merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.exchange import KEYED, PACKED, PACKED_ARROW, answered, as_table, bucket_count, keyed, known, pack, shared_keys, unpack, with_rows
from quarry.llm.suffixes import common_prefixes, eight_bytes, suffix_array
from quarry.llm.text import blocks, mix, ragged, span_hashes, utf8

PIECE = 16
#: Text of one suffix array; sorting and comparing takes over a hundred times as much memory.
ARRAY_BYTES = 512 << 10
LAST = 2**63 - 1
SLICE = np.dtype([("key", "<u8"), ("row", "<u8"), ("doc", "<i8"), ("at", "<i4"), ("size", "<i4")])
RANGE = np.dtype([("row", "<u8"), ("at", "<i4"), ("n", "<i4")])
RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def _pieces(data: np.ndarray) -> np.ndarray:
    """Digest of the PIECE bytes from each position."""
    eight = eight_bytes(data)
    return mix(eight[:-8] * np.uint64(0x9E3779B97F4A7C15) + mix(eight[8:])) if len(data) >= PIECE else np.empty(0, np.uint64)


def _sampled(block: pa.RecordBatch, width: int = 50) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, offsets, piece digests, and the runs of strings with one least piece: where they start, how many, which piece.

    Equal strings have the same least piece wherever they stand, so one that no other run has settles all of its run.
    """
    data, offsets = utf8(block.column("text"))
    digests = _pieces(data)
    n = max(len(data) - width + 1, 0)
    starts = np.flatnonzero(np.arange(width, n + width) <= np.repeat(offsets[1:], np.diff(offsets))[:n])
    if not len(starts):
        return data, offsets, digests, starts, starts, np.empty(0, np.uint64)
    least = least_of_next(digests, width - PIECE + 1)[starts]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (np.diff(starts) != 1) | (least[1:] != least[:-1])
    cuts = np.flatnonzero(new)
    return data, offsets, digests, starts[cuts], np.diff(np.append(cuts, len(starts))), least[cuts]


def least_of_next(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def first_documents(text: np.ndarray, starts: np.ndarray, docs: np.ndarray, width: int) -> tuple[_Run, np.ndarray]:
    """The distinct ``width``-byte strings at ``starts``, sorted, each with its smallest document; and which one each start has."""
    order = suffix_array(eight_bytes(text))
    shared = common_prefixes(text, order, width)
    place = np.full(len(text), -1, dtype=np.int64)
    place[starts] = np.arange(len(starts))
    # Suffixes that are no start may stand between two equal strings, and then share as much with both.
    group = np.cumsum(shared < width)
    wanted = place[order] >= 0
    group, which = group[wanted], place[order[wanted]]
    new = np.append(True, group[1:] != group[:-1])
    first = np.minimum.reduceat(docs[which], np.flatnonzero(new))
    number = np.empty(len(starts), dtype=np.int64)
    number[which] = np.cumsum(new) - 1
    at = starts[which[new]]
    strings = np.lib.stride_tricks.sliding_window_view(text, width)[at].view(f"S{width}").ravel()
    return _Run(strings, first), number


class _Run:
    """Sorted distinct strings with the smallest document of each."""

    def __init__(self, strings: np.ndarray, first: np.ndarray):
        self.strings, self.first = strings, first

    def merge(self, other: _Run) -> None:
        """Let both know the smaller document of every string they share, found by binary search."""
        at = np.minimum(np.searchsorted(self.strings, other.strings), len(self.strings) - 1)
        same = np.flatnonzero(self.strings[at] == other.strings)
        least = np.minimum(self.first[at[same]], other.first[same])
        self.first[at[same]], other.first[same] = least, least


def _slices(block: pa.RecordBatch, shared: np.ndarray, width: int, buckets: int) -> pa.Table:
    """The strings that may stand elsewhere, neighbours with one least piece together as one slice."""
    data, offsets, _, starts, count, least = _sampled(block, width)
    wanted = known(least, shared)
    starts, count, least = starts[wanted], count[wanted], least[wanted]
    if not len(starts):
        return SLICES.empty_table()
    owner = np.searchsorted(offsets, starts, side="right") - 1
    rows = np.empty(len(starts), dtype=SLICE)
    rows["key"], rows["row"] = mix(least), block.column("row").to_numpy()[owner]
    rows["doc"] = block.column("doc_id").fill_null(LAST).to_numpy()[owner]
    rows["at"], rows["size"] = starts - offsets[owner], count + width - 1
    bucket = (rows["key"] % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    packed = as_table(pack(iter([rows]), buckets))
    ends = np.append(0, np.cumsum(rows["size"][order].astype(np.int64)))
    text = data[ragged(starts[order], rows["size"][order].astype(np.int64))].tobytes()
    bounds = ends[np.append(np.flatnonzero(np.diff(bucket[order], prepend=-1)), len(order))].tolist()
    texts = [pa.compress(text[a:b], codec="zstd", asbytes=True) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return packed.append_column("text", pa.array(texts, pa.binary()))


SLICES = pa.schema([*PACKED_ARROW, ("text", pa.binary())])


def _elsewhere(width: int, buckets: int):
    """Ranges of strings that also start in a document with a smaller id, for one bucket of slices."""
    def run(table: pa.Table) -> pa.Table:
        parts = [unpack(pa.chunked_array([[x]], pa.binary()), SLICE) for x in table["packed"].to_pylist()]
        text = np.concatenate([np.frombuffer(pa.decompress(x, int(p["size"].sum()), codec="zstd"), np.uint8)
                               for x, p in zip(table["text"].to_pylist(), parts, strict=True)])
        rows = np.concatenate(parts)
        size = rows["size"].astype(np.int64)
        start = np.cumsum(size) - size
        same = np.concatenate([span_hashes(text[start[k[0]]:start[k[-1]] + size[k[-1]]], start[k] - start[k[0]], start[k] - start[k[0]] + size[k])
                               for k in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(start // ARRAY_BYTES)) + 1)])
        order = np.lexsort((rows["doc"], same))
        new = np.append(True, same[order[1:]] != same[order[:-1]])
        first = np.empty(len(rows), dtype=np.int64)
        first[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
        later = rows["doc"] > rows["doc"][first]  # all of such a slice stands in the first document with it
        out = [_ranges(rows["row"][later], rows["at"][later], size[later] - width + 1)]

        left = np.flatnonzero(~later)
        left = left[np.argsort(rows["key"][left], kind="stable")]
        key = rows["key"][left]
        group = np.cumsum(np.append(True, key[1:] != key[:-1])) - 1
        distinct = np.bincount(group, weights=first[left] == left)
        left = left[distinct[group] > 1]

        def finish(found: _Run, number: np.ndarray, owner: np.ndarray, offset: np.ndarray, part: np.ndarray) -> None:
            hit = np.flatnonzero(found.first[number] < rows["doc"][part][owner])
            new = np.ones(len(hit), dtype=bool)
            new[1:] = (np.diff(hit) != 1) | (owner[hit[1:]] != owner[hit[:-1]])
            cuts = np.flatnonzero(new)
            at_, own = hit[cuts], part[owner[hit[cuts]]]
            out.append(_ranges(rows["row"][own], rows["at"][own] + offset[at_], np.diff(np.append(cuts, len(hit)))))

        arrays = []
        at = np.cumsum(size[left])
        for part in np.split(left, np.flatnonzero(np.diff(at // ARRAY_BYTES)) + 1) if len(left) else []:
            # Equal strings have equal keys, and parts are in their order: arrays with smaller keys are done.
            for done in [x for x in arrays if rows["key"][x[4][-1]] < rows["key"][part[0]]]:
                finish(*done)
            arrays = [x for x in arrays if rows["key"][x[4][-1]] >= rows["key"][part[0]]]
            sizes = size[part]
            begin = np.cumsum(sizes) - sizes
            starts = ragged(begin, sizes - width + 1)
            owner = np.repeat(np.arange(len(part)), sizes - width + 1)
            found, number = first_documents(text[ragged(start[part], sizes)], starts, rows["doc"][part][owner], width)
            for other in arrays:
                other[0].merge(found)
            arrays.append((found, number, owner, starts - begin[owner], part))
        for done in arrays:
            finish(*done)
        return as_table(pack(iter(out), buckets, "row"))
    return run


def _ranges(row: np.ndarray, at: np.ndarray, n: np.ndarray) -> np.ndarray:
    out = np.empty(len(row), dtype=RANGE)
    out["row"], out["at"], out["n"] = row, at, n
    return out


def remove_repeated_bytes(docs: DataFrame, width: int = 50) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and ``kept``, the UTF-8 bytes that stay, of every document.

    A byte goes when a ``width``-byte string covers it that also starts in a document with
    a smaller doc_id.  Strings are judged on the input and never cross documents, which
    are compared whole; n_spans counts the maximal runs that go.  A null text is empty, a
    null doc_id comes after all others, and rows with one doc_id leave each other alone.
    ``width`` must be at least 16.
    """
    buckets = bucket_count(docs.sparkSession)
    rows = with_rows(docs, buckets)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for block in blocks(batches):
            _, offsets, _, starts, _, least = _sampled(block, width)
            yield keyed(least, block.column("bucket").to_numpy()[np.searchsorted(offsets, starts, side="right") - 1])

    def cut(block: pa.RecordBatch, owner: np.ndarray, found: np.ndarray) -> pa.Table:
        data, offsets = utf8(block.column("text"))
        change = np.zeros(len(data) + 1, dtype=np.int64)
        first = offsets[owner] + found["at"]
        np.add.at(change, first, 1)
        np.add.at(change, first + found["n"] + width - 1, -1)
        gone = np.cumsum(change)[:-1] > 0
        before = np.append(False, gone[:-1])[:len(gone)]
        before[offsets[offsets < len(data)]] = False
        removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[offsets]) for x in (gone, gone & ~before))
        left, ends = data[~gone].tobytes(), np.cumsum(np.diff(offsets) - removed).tolist()
        kept = [left[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        return pa.Table.from_arrays([block.column("doc_id").cast(pa.int64()), pa.array(np.diff(offsets)), pa.array(removed), pa.array(spans),
                                     pa.array(kept, pa.binary())], schema=RESULT)

    shared = shared_keys(rows.mapInArrow(lambda batches: pack(places(batches), buckets), PACKED), buckets)
    slices = answered(rows, shared, lambda block, keys: _slices(block, keys, width, buckets), SLICES, KEYED)
    found = slices.groupBy("bucket").applyInArrow(_elsewhere(width, buckets), PACKED)
    return answered(rows, found, cut, RESULT, RANGE)
