"""Suffix arrays in numpy."""

from __future__ import annotations

import numpy as np


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number, in the order of the bytes; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(7, np.uint8)]).astype(np.uint64)
    two = (padded[:-1] << np.uint64(8)) | padded[1:]
    four = (two[:-2] << np.uint64(16)) | two[2:]
    return (four[:-4] << np.uint64(32)) | four[4:]


def suffix_array(eight: np.ndarray) -> np.ndarray:
    """Positions in the order of the suffixes that start there, by Larsson and Sadakane's refinement.

    Sorting starts from ``eight``.  Each round sorts only the groups that are still tied,
    by the rank of what follows the known prefix, which doubles the known length.
    """
    n = len(eight)
    order = np.argsort(eight)
    new = np.append(True, eight[order[1:]] != eight[order[:-1]]) if n else np.empty(0, bool)
    leader = np.flatnonzero(new)[np.cumsum(new) - 1] if n else np.empty(0, np.int64)
    rank = np.empty(n + 1, dtype=np.int64)
    rank[order], rank[n] = leader, -1
    known = 8
    while True:
        tied = np.flatnonzero(~new | ~np.append(new[1:], True))
        if not len(tied):
            break
        at = order[tied]
        # Past the end the shorter suffix comes first.
        keys = rank[at] * (2 * n + 2) + np.where(at + known < n, rank[np.minimum(at + known, n)] + n + 1, n - at)
        by = np.argsort(keys)
        order[tied], keys = at[by], keys[by]
        new[tied[1:]] |= keys[1:] != keys[:-1]
        leader = np.flatnonzero(new)[np.cumsum(new) - 1]
        rank[order] = leader
        known *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int, lanes: int = 64) -> np.ndarray:
    """Length, up to ``most``, that each suffix of ``order`` shares with the one before it.

    As Kasai and others do it, the length for a position is at least that of the position
    before it in the text less one.  The text is walked in ``lanes`` steps, each of which
    advances one position in every stretch of ``lanes``.
    """
    n = len(order)
    before = np.full(n, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([text.astype(np.int16), np.arange(-1, -most - 2, -1, dtype=np.int16)])
    shared = np.zeros(n + 1, dtype=np.int64)
    for lane in range(lanes):
        at = np.arange(lane, n, lanes)
        length = np.maximum(shared[at - 1] - 1, 0) if lane else np.zeros(len(at), np.int64)
        length[before[at] < 0] = 0
        going = np.flatnonzero(before[at] >= 0)
        while len(going):
            x, y = at[going] + length[going], before[at[going]] + length[going]
            going = going[(padded[np.minimum(x, n + most)] == padded[np.minimum(y, n + most)]) & (x != y) & (length[going] < most)]
            length[going] += 1
        shared[at] = length
    return shared[order]
