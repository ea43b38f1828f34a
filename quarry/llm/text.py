"""Whole-batch work on UTF-8 text inside tasks: numpy arrays over Arrow buffers.

A word is a maximal run of bytes other than the blank and the control characters
tab to carriage return.  Those separators are ASCII, so splitting bytes and
splitting code points give the same words.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
#: For work that takes much memory for each byte and gains nothing from longer blocks.
SMALL_BLOCK_BYTES = 512 << 10
LONG_SPAN = 128
SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Each byte, with A-Z as a-z.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32

_rng = np.random.Generator(np.random.PCG64(20240229))
BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15 | 5
INVERSE = pow(BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls up to one block's length."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        out = np.full(max(n, 1), base & (2**64 - 1), dtype=np.uint64)
        out[0] = 1
        np.multiply.accumulate(out, out=out)
        if n > 2 * BLOCK_BYTES:
            return out
        have = _powers[base] = out
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that any of their bits can be used."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that one block holds about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(at, to - at)
            at = to


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the ``len + 1`` offsets between them; a null is an empty text."""
    column = pc.fill_null(column, "") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """Words of a block of texts: byte ``starts`` and ``ends``, and ``first[i]:first[i + 1]`` for text i."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        inside = ~SEPARATOR[data]
        follows = np.empty_like(inside)
        follows[1:] = inside[:-1]
        cuts = offsets[offsets < len(data)]
        follows[cuts] = False
        self.starts = np.flatnonzero(inside & ~follows)
        follows[:-1] = inside[1:]
        cuts = offsets[offsets > 0] - 1
        follows[cuts] = False
        self.ends = np.flatnonzero(inside & ~follows) + 1
        self.first = np.searchsorted(self.starts, offsets)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """A 64-bit digest of each word's bytes, the same for equal words anywhere."""
        return span_hashes(self.data, self.starts, self.ends)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit digests of the byte spans [start, end), by prefix sums of a polynomial.

    Long texts can be built so that polynomials modulo a power of two agree on them, so
    spans of more than LONG_SPAN bytes get a cryptographic digest.  Takes 32 bytes of
    memory for each byte of ``data``.
    """
    n = len(data)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(BASE, n), out=sums[1:])
    out = mix((sums[ends] - sums[starts]) * powers(INVERSE, n + 1)[starts])
    for i in np.flatnonzero(ends - starts > LONG_SPAN).tolist():
        out[i] = int.from_bytes(blake2b(data[starts[i]:ends[i]], digest_size=8).digest())
    return out


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Digest of each run of ``width`` values; entry i covers words[i:i + width]."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        out *= np.uint64(BASE)
        out += words[k:k + n]
    return mix(out)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indexes start, start + 1, ... of each span, one span after the other."""
    total = int(lengths.sum())
    if not total:
        return np.empty(0, dtype=np.int64)
    keep = lengths > 0
    starts, lengths = starts[keep], lengths[keep]
    step = np.ones(total, dtype=np.int64)
    step[0] = starts[0]
    at = np.cumsum(lengths)[:-1]
    step[at] = starts[1:] - starts[:-1] - lengths[:-1] + 1
    return np.cumsum(step)


def covered(marks: np.ndarray, width: int) -> np.ndarray:
    """For windows marked by their start: which of the ``len(marks) + width - 1`` items they cover."""
    change = np.zeros(len(marks) + width, dtype=np.int64)
    change[:len(marks)] += marks
    change[width:] -= marks
    return np.cumsum(change)[:-1] > 0
